"""Lines that many documents repeat, such as licences, menus and notices.

The lines seen so far stand in sorted runs: tables of line hashes with the number of
documents that hold the line and the largest id among them.  Documents come in batches.
A batch is merged against the runs, and only lines that they do not yet settle are added,
as a run of their own.  Whenever a level holds ``FAN`` runs, they are merged into one run
of the next level, so there are never many runs to read, and each line is rewritten only
once per level.  A licence text that a third of all documents carry is soon settled, and
costs later batches no more entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlake.llm.scratch import Scratch
from sessionlake.llm.words import LOWER

FAN = 4
BATCHES = 8
SALTS = 16  # the lines of a very frequent key are dealt over so many tasks
WHITE_SPACE = " \t\n\v\f\r"


def line_key(line: str, least: int) -> bytes | None:
    """The hash of a line without white space around it and with A-Z as a-z; None if shorter than ``least``."""
    line = line.strip(WHITE_SPACE)
    return hashlib.blake2b(line.encode().translate(LOWER.tobytes()), digest_size=16).digest() if len(line) >= least else None


def _line_keys(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The distinct keys of each text."""
    for batch in batches:
        rows, keys = [], []
        for row, text in enumerate(batch.column(1)):
            own = {line_key(line, least) for line in (text.as_py() or "").split("\n")} - {None}
            rows += [row] * len(own)
            keys += own
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(keys, pa.binary())], ["id", "key"])


def _kept(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Texts without the lines whose keys are listed beside them."""
    for batch in batches:
        texts, many, dropped = [], [], []
        for text, keys in zip(batch.column(1), batch.column(2), strict=True):
            lines = (text.as_py() or "").split("\n")
            gone = set(keys.as_py() or ())
            kept = [line for line in lines if line_key(line, least) not in gone] if gone else lines
            texts.append("\n".join(kept))
            many.append(len(lines))
            dropped.append(len(lines) - len(kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(many, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.string())],
            [batch.schema.names[0], "n_lines", "n_dropped", "kept"],
        )


class LineRuns:
    """Sorted runs of line hashes by level, for lines that ``enough`` documents must hold to be frequent."""

    def __init__(self, scratch: Scratch, enough: int):
        self.scratch, self.enough = scratch, enough
        self.levels: list[list[DataFrame]] = [[]]

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        entries = runs[0]
        for run in runs[1:]:
            entries = entries.unionAll(run)
        return entries.groupBy("key").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))

    def _put(self, entries: DataFrame, level: int) -> None:
        self.levels += [[] for _ in range(level + 1 - len(self.levels))]
        self.levels[level].append(self.scratch.store(entries.sortWithinPartitions("key")))
        if len(self.levels[level]) == FAN:
            runs, self.levels[level] = self.levels[level], []
            self._put(self._merged(runs), level + 1)

    def add(self, lines: DataFrame) -> None:
        """Add a batch of distinct (id, key), but for lines that a run settles: frequent ones with an id as large."""
        own = lines.groupBy("key").agg(F.count("*").alias("docs"), F.max("id").alias("last"))
        for run in (run for level in self.levels for run in level):
            settled = run.where(F.col("docs") >= self.enough).select(F.col("key").alias("known"), F.col("last").alias("top"))
            same = (F.col("key") == F.col("known")) & (F.col("last").isNull() | (F.col("last") <= F.col("top")))
            own = own.join(settled.hint("merge"), same, "left_anti")
        self._put(own, 0)

    def frequent(self) -> DataFrame:
        """The keys of frequent lines, with the largest id that holds each."""
        return self._merged([run for level in self.levels for run in level]).where(F.col("docs") >= self.enough).select("key", "last")


def drop_repeated_lines(
    docs: DataFrame, least: int = 40, enough: int = 5, id_col: str = "doc_id", text_col: str = "text", batches: int = BATCHES
) -> DataFrame:
    """Texts without lines that at least ``enough`` documents hold; the largest id that holds one keeps it.

    Lines end at ``\\n``.  They count as equal if they differ only in white space around them
    or in the case of A-Z.  Lines of fewer than ``least`` characters, less that white space, stay.

    Returns one row for each row of ``docs``: id, n_lines, n_dropped, kept (the lines that
    stay, joined again).  A null or empty text is one empty line.  Rows count as documents
    of their own, also if they share an id or a text; rows that share the largest id all
    keep a line, and rows without an id keep it only if no row with an id holds it.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    kind = dict(docs.dtypes)[id_col]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lines = rows.mapInArrow(partial(_line_keys, least=least), f"id {kind}, key binary")
    lines = scratch.store(lines.withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int")), "batch")
    runs = LineRuns(scratch, enough)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch).select("id", "key"))

    frequent = runs.frequent().withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = lines.select("id", "key", F.pmod(F.xxhash64("id", "key"), F.lit(SALTS)).cast("int").alias("salt"))
    gone = salted.join(frequent.hint("merge"), ["key", "salt"]).where("last is not null and (id is null or id < last)")
    gone = scratch.store(gone.groupBy(F.col("id").alias("owner")).agg(F.collect_set("key").alias("keys")))
    marked = rows.join(gone.hint("merge"), F.col("id").eqNullSafe(F.col("owner")), "left").select(F.col("id").alias(id_col), "text", "keys")
    scratch.clear(keep=1)
    return marked.mapInArrow(partial(_kept, least=least), f"`{id_col}` {kind}, n_lines long, n_dropped long, kept string")
