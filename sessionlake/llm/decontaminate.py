"""Benchmark passages in documents, by a prefix-filtered containment join.

A benchmark item is cut into windows of its words.  A document contains a window
only if it contains every shingle of it, so one shingle is a sufficient prefix:
the window's rarest over all documents.  Documents look up their shingles among
these; a match fixes where the window would lie, which must be inside the text,
and all its words are then compared.

The benchmark goes to the tasks in blocks of bounded size, each of which every
document meets, so neither side is shuffled and the benchmark may have any size.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlake.llm.words import NOT_ALPHANUMERIC, U64, as_long, chunks, find_words, windows

BLOCK_BYTES = 4_000_000  # of benchmark text that is sent to the tasks at once
SHINGLE = 5
_FILTER_BITS = 22


class Windows(NamedTuple):
    """Windows of a block of items: their words lie in ``words`` from ``start`` on."""

    words: np.ndarray
    start: np.ndarray
    length: np.ndarray
    item: np.ndarray
    names: list[str | None]


class Prefixes(NamedTuple):
    """The rarest shingle of each window, sorted; ``shift`` words into the window."""

    size: int
    shingle: np.ndarray
    window: np.ndarray
    shift: np.ndarray


def cut_items(rows: list[tuple[str | None, str]], size: int) -> Windows:
    words, start, length, item, names, base = [], [], [], [], [], 0
    for chunk in chunks(pa.array([text for _, text in rows], pa.string())):
        found = find_words(chunk, NOT_ALPHANUMERIC)
        n = np.diff(found.first)
        many = np.where(n > size, n - size + 1, n > 0)
        own = np.repeat(np.arange(len(n)), many)
        start.append(base + found.first[own] + np.arange(len(own)) - np.repeat(np.cumsum(many) - many, many))
        length.append(np.minimum(n, size)[own])
        item.append(own + chunk.start)
        words.append(found.hashes)
        base += len(found.hashes)
    names = [name for name, _ in rows]
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return Windows(join(words), join(start), join(length), join(item), names)


def _lookup(shingles: np.ndarray) -> np.ndarray:
    """A small table that rules out most values that are not among ``shingles``."""
    table = np.zeros(1 << _FILTER_BITS, dtype=bool)
    table[(shingles >> U64(64 - _FILTER_BITS)).astype(np.int64)] = True
    return table


def _matches(values: np.ndarray, shingles: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes into ``values`` that occur in the sorted ``shingles``, and where they do first."""
    at = np.flatnonzero(table[(values >> U64(64 - _FILTER_BITS)).astype(np.int64)])
    place = np.searchsorted(shingles, values[at])
    same = shingles[np.minimum(place, len(shingles) - 1)] == values[at]
    return at[same], place[same]


def _window_shingles(block: Windows) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By shingle size: hashes, windows and shifts of all shingles of the windows."""
    out = {}
    sizes = np.minimum(block.length, SHINGLE)
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        whole = type("One", (), {"hashes": block.words, "first": np.array([0, len(block.words)])})
        values, _, _ = windows(whole, int(size))
        many = block.length[own] - size + 1
        window = np.repeat(own, many)
        shift = np.arange(len(window)) - np.repeat(np.cumsum(many) - many, many)
        out[int(size)] = values[block.start[window] + shift], window, shift
    return out


def _occurrences(batches, shared):
    """How often a task's documents hold each shingle of the block."""
    tables = [(size, s := np.unique(values), _lookup(s), np.zeros(len(s), np.int64)) for size, (values, _, _) in shared.value.items()]
    for batch in batches:
        for chunk in chunks(batch.column(0)):
            found = find_words(chunk, NOT_ALPHANUMERIC)
            for size, shingles, table, counts in tables:
                _, place = _matches(windows(found, size)[0], shingles, table)
                counts += np.bincount(place, minlength=len(counts))
    for size, shingles, _, counts in tables:
        seen = counts > 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(seen.sum(), size, np.int32)), as_long(shingles[seen]), pa.array(counts[seen])], ["size", "shingle", "n"]
        )


def rarest_shingles(texts: DataFrame, block: Windows) -> list[Prefixes]:
    """For each window its rarest shingle in ``texts`` (a frame of one text column)."""
    sc = texts.sparkSession.sparkContext
    shingles = _window_shingles(block)
    shared = sc.broadcast(shingles)
    found = texts.mapInArrow(partial(_occurrences, shared=shared), "size int, shingle long, n long")
    rows = found.groupBy("size", "shingle").agg(F.sum("n")).collect()  # at most the block's shingles
    shared.destroy()
    seen = {(size, shingle): n for size, shingle, n in rows}
    out = []
    for size, (values, window, shift) in shingles.items():
        often = np.array([seen.get((size, v), 0) for v in values.view(np.int64).tolist()])
        order = np.lexsort((values, often, window))
        first = order[np.r_[True, window[order][1:] != window[order][:-1]]]
        # A window with a shingle that no document has occurs nowhere.
        first = first[often[first] > 0]
        first = first[np.argsort(values[first], kind="stable")]
        if len(first):
            out.append(Prefixes(size, values[first], window[first], shift[first]))
    return out


def _contained(found, block: Windows, prefixes: list[tuple[Prefixes, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Start words and windows of all occurrences in the texts of a chunk."""
    starts, hits = [], []
    n = np.diff(found.first)
    for prefix, table in prefixes:
        values, at, _ = windows(found, prefix.size)
        k, place = _matches(values, prefix.shingle, table)
        many = np.searchsorted(prefix.shingle, values[k], "right") - place
        own = np.repeat(np.arange(len(k)), many)
        entry = place[own] + np.arange(len(own)) - np.repeat(np.cumsum(many) - many, many)
        window, start = prefix.window[entry], at[k][own] - prefix.shift[entry]
        text = np.searchsorted(found.first, at[k][own], "right") - 1
        inside = (start >= found.first[text]) & (start + block.length[window] <= found.first[text] + n[text])
        window, start = window[inside], start[inside]
        for i in range(int(block.length.max(initial=0))):
            longer = block.length[window] > i
            same = ~longer
            same[longer] = found.hashes[start[longer] + i] == block.words[block.start[window[longer]] + i]
            window, start = window[same], start[same]
        starts.append(start)
        hits.append(window)
    return np.concatenate(starts), np.concatenate(hits)


def _mark(batches, shared, last: bool):
    """Add the block's occurrences to the spans and items of each text."""
    block, prefixes = shared.value
    prefixes = [(p, _lookup(p.shingle)) for p in prefixes]
    for batch in batches:
        ids, texts, _, spans, items = batch.columns
        spans, items, n_words = spans.to_pylist(), items.to_pylist(), np.zeros(batch.num_rows, np.int64)
        for chunk in chunks(texts):
            found = find_words(chunk, NOT_ALPHANUMERIC)
            n_words[chunk.start : chunk.stop] = np.diff(found.first)
            start, window = _contained(found, block, prefixes) if prefixes else ((), ())
            if not len(start):
                continue
            owner = np.searchsorted(found.first, start, "right") - 1
            for text in np.unique(owner):
                own = owner == text
                begin = start[own] - found.first[text]
                row = chunk.start + int(text)
                spans[row] = _merged(spans[row], begin, begin + block.length[window[own]])
                names = {block.names[i] for i in np.unique(block.item[window[own]])}
                items[row] = sorted(names.union(items[row]), key=lambda x: (x is None, x))
        kept = pa.nulls(batch.num_rows, pa.string()) if last else texts
        kind = pa.list_(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([ids, kept, pa.array(n_words), pa.array(spans, kind), pa.array(items, pa.list_(pa.string()))], batch.schema.names)


def _merged(spans: list, begin: np.ndarray, end: np.ndarray) -> list[list[int]]:
    """The union of old and new word spans as disjoint spans in order."""
    out: list[list[int]] = []
    for a, b in sorted([*map(tuple, spans), *set(zip(begin.tolist(), end.tolist(), strict=True))]):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def find_passages(
    docs: DataFrame, benchmark: DataFrame, size: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Where documents repeat ``size`` consecutive words of a benchmark item.

    Words are runs of ASCII letters, digits and characters beyond ASCII, A-Z taken
    as a-z.  An item of fewer words, but not none, is one window of all its words.

    Returns one row for each row of ``docs``: id, n_words, spans (disjoint
    [first word, word after the last] of repeated passages) and items (ids of the
    items found, as sorted strings).  A null text has no words; an empty benchmark
    gives no spans.  An item without an id counts like any other and is listed as null.
    """
    texts = docs.select(id_col, F.col(text_col).alias("text"))
    bench = benchmark.select(F.col(item_col).cast("string"), F.col(item_text_col).alias("text")).where("text is not null").distinct()
    total = bench.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    schema = f"`{id_col}` {dict(texts.dtypes)[id_col]}, text string, n_words long, spans array<array<long>>, items array<string>"
    out = texts.selectExpr(f"`{id_col}`", "text", "0L as n_words", "cast(array() as array<array<long>>) as spans", "cast(array() as array<string>) as items")
    for k in range(blocks):
        rows = bench.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()
        block = cut_items([tuple(r) for r in rows], size)
        prefixes = rarest_shingles(texts.select("text"), block) if len(block.start) else []
        shared = docs.sparkSession.sparkContext.broadcast((block, prefixes))
        out = out.mapInArrow(partial(_mark, shared=shared, last=k == blocks - 1), schema)
    return out.drop("text")
