"""Repeated lines against a version that looks at all lines at once, on rows that hold the odd cases."""

from __future__ import annotations

import collections
import random

import pytest

from sessionlake.llm import repeated_lines
from sessionlake.llm.repeated_lines import drop_repeated_lines

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, key string, id string, kept int"


def stripped(line):
    return line.strip(" \t\n\v\f\r").translate(LOWER)


def expected(rows, least, enough):
    held = collections.defaultdict(list)
    for doc, text, *_ in rows:
        for key in {stripped(line) for line in (text or "").split("\n")}:
            held[key].append(doc)
    out = []
    for doc, text, *_ in rows:
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            docs = held[stripped(line)]
            last = max((d for d in docs if d is not None), default=None)
            if len(stripped(line)) < least or len(docs) < enough or doc == last:
                kept.append(line)
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("batches", [1, 9])
def test_lines_equal_a_plain_count(spark, batches):
    rng = random.Random(3)
    usual = [f"line {k} " + "é" * rng.randint(0, 9) for k in range(12)] + ["", " ", "x"]
    rows = [(None, "Line 1 éé\n" + usual[0], "k", None, 1), (None, None, "k", None, 1), (7, "", "k", None, 1), (8, "one\n" * 3000, "k", "i", None)]
    for doc in [*range(100, 140), 100, 100]:
        lines = [rng.choice(usual) for _ in range(rng.randint(1, 9))]
        lines = [rng.choice([line, line.upper(), f"\t{line} \r"]) for line in lines]
        rows.append((doc, "\n".join(lines), "k", "i", doc))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    out = drop_repeated_lines(docs, least=8, enough=5, batches=batches)
    assert out.columns == ["doc_id", "n_lines", "n_dropped", "kept"]
    # A-Z alone are folded, so "É" in an upper-case copy makes another line.
    assert sorted(map(tuple, out.collect()), key=str) == expected(rows, 8, 5)


def test_lines_that_only_rows_without_an_id_hold_stay(spark):
    rows = [(None, "the same long line", "k", None, 0)] * 6
    out = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA), least=5, enough=2).collect()
    assert [r.n_dropped for r in out] == [0] * 6


def test_no_documents(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_settled_lines_are_not_added_again(spark):
    runs = repeated_lines.LineRuns(repeated_lines.Scratch(spark, "test"), enough=2)
    lines = lambda *rows: spark.createDataFrame([(i, k.encode()) for i, k in rows], "id long, key binary")
    runs.add(lines((9, "a"), (8, "a"), (5, "b")))
    runs.add(lines((7, "a"), (6, "b")))
    assert [sorted(bytes(r.key) for r in run.collect()) for run in runs.levels[0]] == [[b"a", b"b"], [b"b"]]
    assert sorted((bytes(r.key), r.last) for r in runs.frequent().collect()) == [(b"a", 9), (b"b", 6)]
