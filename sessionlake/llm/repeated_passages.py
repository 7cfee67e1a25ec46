"""Removal of long byte strings that occur more than once.

A string of the minimum length that occurs twice has the same content both times,
and so the same anchor: the place in it whose next bytes have the least hash.  Only
places around anchors that occur again can hold repeats.  The text around equal
anchors comes together in one task, equal stretches already merged.

There, a Burrows-Wheeler transform of that text is expanded breadth first.  The
interval of all suffixes that begin with some string is extended backwards by each
letter before it, which gives the common prefixes of neighbouring suffixes by
increasing length.  The expansion stops at the minimum length: neighbours that it
has not told apart by then share a repeat.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlake.llm.scratch import SMALL_ROWS, Scratch
from sessionlake.llm.words import U64, as_long, chunks, mix

GRAM_STEPS = 6  # an anchor is told by 2 ** 6 bytes
BLOCK = 1 << 20  # bytes of text that are transformed together
_PLACE_BITS = 28
# Sorted spans without overlaps, and the bytes outside them.
_MERGED = """aggregate(spans, cast(array() as array<struct<start: bigint, end: bigint>>), (done, s) ->
    if(size(done) > 0 and s.start <= element_at(done, -1).end,
       concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, s.end)))),
       concat(done, array(s))))"""
_KEPT = """aggregate(spans, named_struct('kept', X'', 'at', 0L), (done, s) -> named_struct(
        'kept', concat(done.kept, substring(bytes, cast(done.at + 1 as int), cast(s.start - done.at as int))), 'at', s.end),
    done -> concat(done.kept, substring(bytes, cast(done.at + 1 as int))))"""


def repeated_starts(text: np.ndarray, size: int) -> np.ndarray:
    """For each place of ``text``, whether the ``size`` bytes from there also start elsewhere."""
    n = len(text) + 1
    letters = np.r_[text.astype(np.int64) + 1, 0]
    suffixes = _sorted_suffixes(letters, size)
    before = letters[suffixes - 1]
    order = np.argsort(before.astype(np.uint16), kind="stable")
    back = np.empty(n, np.int64)  # where the suffix that is one letter longer stands
    back[order] = np.arange(n)
    apart = np.zeros(n + 1, dtype=bool)  # neighbours known to differ within the current length
    apart[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(size):
        if not len(low):
            break
        many = high - low
        own = np.repeat(np.arange(len(low)), many)
        at = np.repeat(low - np.cumsum(many) + many, many) + np.arange(len(own))
        key = own * 257 + before[at]
        order = np.argsort(key, kind="stable")
        key = key[order]
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        low = back[at[order[first]]]
        high = low + np.diff(np.r_[first, len(key)])
        new = ~apart[high]
        low, high = low[new], high[new]
        apart[high] = True
    same = ~apart
    out = np.zeros(n, dtype=bool)
    out[suffixes] = same[:-1] | same[1:]
    return out[:-1]


def _sorted_suffixes(letters: np.ndarray, size: int) -> np.ndarray:
    """Suffixes in order of their first ``size`` letters at least, by doubling."""
    n = len(letters)
    padded = np.r_[letters, np.zeros(7, np.int64)]
    rank = np.zeros(n, np.int64)
    for k in range(7):
        rank = rank * 257 + padded[k : k + n]
    known = 7
    while True:
        order = np.argsort(rank, kind="stable")
        ranked = rank[order]
        new = np.cumsum(np.r_[0, ranked[1:] != ranked[:-1]])
        if known >= size or new[-1] == n - 1:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = new
        rank = rank * (n + 1)
        rank[: n - known] += rank[known:] // (n + 1) + 1
        known *= 2


def find_anchors(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings of ``size`` bytes within a text.

    Returns for each run of strings with a common anchor: the text, the first and last
    start in it, and the anchor's hash.
    """
    gram = 1 << GRAM_STEPS
    none = (np.zeros(0, np.int64),) * 3 + (np.zeros(0, U64),)
    if len(data) < size:
        return none
    h = mix(data.astype(U64) + U64(1))
    for k in range(GRAM_STEPS):
        h = h[: len(h) - (1 << k)] * (mix(np.array([k + 77], U64)) | U64(1)) + h[1 << k :]
    h = mix(h)
    least = h >> U64(_PLACE_BITS) << U64(_PLACE_BITS) | np.arange(len(h), dtype=U64)
    width, reach = size - gram + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[: len(least) - reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: len(least) - (width - reach)], least[width - reach :])
    anchor = (least & U64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    start = np.flatnonzero(np.arange(len(anchor)) + size <= offsets[text + 1])
    if not len(start):
        return none
    anchor, text = anchor[start], text[start]
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    last = np.r_[new[1:], len(start)] - 1
    own = text[new]
    return own, start[new] - offsets[own], start[last] - offsets[own], h[anchor[new]]


def _anchors(batches, size: int):
    for batch in batches:
        ids, names = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy()
        for chunk in chunks(batch.column(2)):
            text, first, last, anchor = find_anchors(chunk.data, chunk.offsets, size)
            row = text + chunk.start
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row]), pa.array(names[row]), as_long(anchor), pa.array(first), pa.array(last)], ["id", "name", "anchor", "first", "last"]
            )


def _repeated(batches, size: int):
    """Ranges of starts of repeats in each stretch; the stretches of an anchor follow each other.

    A stretch that occurs several times is one row and a repeat as a whole.  The others
    are compared with all stretches of their anchor.
    """
    held, group, held_bytes, now = [], [], 0, None
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if row[0] != now:
                if any(n == 1 for *_, n in group) and len(group) > 1:
                    held += group
                    held_bytes += sum(len(text) for _, _, text, _ in group)
                else:
                    yield _ranges([(anchor, stretch, 0, len(text) - size) for anchor, stretch, text, n in group if n > 1])
                group, now = [], row[0]
                if held_bytes > BLOCK:
                    yield _transformed(held, size)
                    held, held_bytes = [], 0
            group.append(row)
    if held or group:
        yield _transformed(held + group, size)


def _transformed(stretches: list[tuple[int, bytes, bytes, int]], size: int) -> pa.RecordBatch:
    # No text holds the byte 255, so it parts the stretches.
    again = repeated_starts(np.frombuffer(b"\xff".join(text for _, _, text, _ in stretches), np.uint8), size)
    rows, at = [], 0
    for anchor, stretch, text, n in stretches:
        own = np.r_[False, again[at : at + len(text) - size + 1] | (n > 1), False]
        turns = np.flatnonzero(own[1:] != own[:-1]).tolist()
        rows += [(anchor, stretch, a, b - 1) for a, b in zip(turns[::2], turns[1::2], strict=True)]
        at += len(text) + 1
    return _ranges(rows)


def _ranges(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["anchor", "stretch", "low", "high"])


def remove_repeats(docs: DataFrame, size: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the bytes that a string of ``size`` bytes covers which also starts elsewhere.

    Elsewhere is any other place of any text, its own included.  Texts are UTF-8 bytes, and
    repeats are judged on the input: all occurrences go, the first included.

    Returns one row for each row of ``docs``: id, n_bytes, spans (disjoint removed runs
    [start, end) in order), kept (remaining bytes, which may cut a character).  A null text is
    empty.  Rows that share id and text are different texts with the same repeats.
    """
    if size < 2 << GRAM_STEPS:
        raise ValueError(f"the least size is {2 << GRAM_STEPS} bytes")
    scratch = Scratch(docs.sparkSession, "repeats")
    text = F.coalesce(F.col(text_col), F.lit(""))
    own = F.col(id_col).cast("long")
    rows = docs.select(F.coalesce(own, F.lit(0)).alias("id"), own.isNull().alias("no_id"), F.xxhash64(own.isNull(), text).alias("name"), text.alias("text"))
    anchors = scratch.store(rows.select("id", "name", "text").mapInArrow(partial(_anchors, size=size), "id long, name long, anchor long, first long, last long"))
    again = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    again = scratch.store(anchors.join(again, "anchor"))

    # The stretch of text that holds all strings of an anchor, for anchors that occur again.
    places = again.groupBy("id", "name", "anchor", "first", "last").agg(F.count("*").alias("copies"))
    places = places.groupBy("id", "name").agg(F.collect_list(F.struct("anchor", "first", "last", "copies")).alias("places"))
    cut = rows.dropDuplicates(["id", "name"]) if rows.groupBy("id", "name").count().where("count > 1").limit(1).count() else rows
    cut = cut.join(places, ["id", "name"]).select("id", "name", F.encode("text", "utf-8").alias("bytes"), F.explode("places").alias("p"))
    part = F.expr(f"substring(bytes, cast(p.first + 1 as int), cast(p.last - p.first + {size} as int))")
    cut = scratch.store(cut.select("id", "name", "p.anchor", "p.first", "p.copies", part.alias("part")).withColumn("stretch", F.unhex(F.md5("part"))))
    stretches = cut.groupBy("anchor", "stretch", "part").agg(F.sum("copies").alias("n"))
    stretches = stretches.repartition("anchor").sortWithinPartitions("anchor")
    ranges = stretches.mapInArrow(partial(_repeated, size=size), "anchor long, stretch binary, low long, high long")
    spans = cut.select("id", "name", "anchor", "stretch", "first").join(ranges, ["anchor", "stretch"])
    spans = spans.groupBy("id", "name").agg(F.array_sort(F.collect_list(F.struct((F.col("first") + F.col("low")).alias("start"), (F.col("first") + F.col("high") + size).alias("end")))).alias("spans"))
    spans = scratch.store(spans.withColumn("spans", F.expr(_MERGED)))
    scratch.clear(keep=1)

    few = (spans.agg(F.sum(F.size("spans") + 1)).first()[0] or 0) <= SMALL_ROWS
    out = rows.join(F.broadcast(spans) if few else spans, ["id", "name"], "left")
    out = out.withColumn("spans", F.coalesce("spans", F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)"))).withColumn("bytes", F.encode("text", "utf-8"))
    shown = F.when(F.size("spans") == 0, F.col("bytes")).otherwise(F.expr(_KEPT))
    kind = dict(docs.dtypes)[id_col]
    return out.select(F.when(~F.col("no_id"), F.col("id")).cast(kind).alias(id_col), F.octet_length("text").cast("long").alias("n_bytes"), "spans", shown.alias("kept"))
