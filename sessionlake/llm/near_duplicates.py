"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join is exact and size-aware.  All shingles have one global order, rare ones
first (by counts over all documents, kept in a table of fixed size).  Two sets as
similar as the threshold demands share their first common shingles within short
prefixes of that order:

* small sets enumerate all pairs of shingles in their prefix, so that only sets
  sharing two rare shingles meet;
* large sets enter each shingle of their prefix into an inverted list.

The boundary between both is the size at which the expected work is least.  A
list's members are first compared with one leader each, then with a few others, and
after that only with members of other classes, where the shingles that come later in the
order suffice for a link.  So a family of thousands of copies costs few comparisons for
each copy, not one for each pair, and yet no link between classes is missed.

Before texts are compared, a sketch of each set tells most pairs apart.  It holds,
for each of at least twice as many slots as the set has shingles, whether an odd
number of them falls there.  Two sets differ by no fewer shingles than their
sketches do by slots, so this excludes no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.llm.scratch import Scratch, broadcast_small
from sessionlake.llm.words import U64, as_long, chunks, find_words, mix, windows

SLOT_BITS = 21  # the table of shingle counts has this many bits of slots
BLOCKS = 32
LARGEST_SMALL_SET = 64
LIST_PART = 100_000  # longer inverted lists are dealt over several tasks
HEADS = 8  # members of each list that all others are compared with before the rest meet
HELD = 1 << 18  # a task holds about so many shingles before it counts or sends them
SKETCH_BITS = 1024  # of the smallest sketches


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingles of each text."""
    for chunk in chunks(column):
        values, _, begin = windows(find_words(chunk), size, whole_short=True)
        for k in range(chunk.stop - chunk.start):
            yield chunk.start + k, np.unique(values[begin[k] : begin[k + 1]])


def set_hash(values: np.ndarray) -> np.uint64:
    """The name of a set, by which all documents that have it are one."""
    return mix(np.array([mix(values).sum(dtype=U64)]) + U64(len(values)))[0]


def sketch(values: np.ndarray) -> bytes:
    """For each slot, whether an odd number of the shingles falls there."""
    bits = max(SKETCH_BITS, 1 << (2 * len(values) - 1).bit_length())
    return np.packbits(np.bincount((values & U64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """By how many shingles the sets of two sketches differ at least."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def _slots(values: np.ndarray) -> np.ndarray:
    return (values >> U64(64 - SLOT_BITS)).astype(np.int64)


def _profiles(batches, size: int):
    """For each document the size, the hash and the sketch of its set; at a task's end its shingle counts."""
    counts, waiting, held = np.zeros(1 << SLOT_BITS, np.int64), [], 0
    for batch in batches:
        n, names, sketches = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, U64), []
        for row, values in shingle_sets(batch.column(1), size):
            n[row] = len(values)
            names[row] = set_hash(values)
            sketches.append(sketch(values))
            waiting.append(values)
            held += len(values)
            if held > HELD:
                counts += np.bincount(_slots(np.concatenate(waiting)), minlength=len(counts))
                waiting, held = [], 0
        none = pa.nulls(batch.num_rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n), as_long(names), pa.array(sketches, pa.binary()), none.cast(pa.int32()), none.cast(pa.binary())],
            ["id", "n", "own", "sketch", "block", "counts"],
        )
    if waiting:
        counts += np.bincount(_slots(np.concatenate(waiting)), minlength=len(counts))
    none = pa.nulls(BLOCKS)
    yield pa.RecordBatch.from_arrays(
        [*3 * [none.cast(pa.int64())], none.cast(pa.binary()), pa.array(np.arange(BLOCKS, dtype=np.int32)),
         pa.array([x.astype(np.uint32).tobytes() for x in np.split(counts, BLOCKS)], pa.binary())],
        ["id", "n", "own", "sketch", "block", "counts"],
    )


def _added(batches):
    """Sum the count blocks that a task receives, one after the other."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            total[block] = total.get(block, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(total), pa.int32()), pa.array([np.minimum(x, (1 << 32) - 1).astype(np.uint32).tobytes() for x in total.values()], pa.binary())],
        ["block", "counts"],
    )


def shingle_counts(profiles: DataFrame) -> np.ndarray:
    """How often the shingles of each slot occur in all documents: a table of fixed size."""
    blocks = profiles.where("block is not null").select("block", "counts").repartition(BLOCKS, "block")
    rows = blocks.mapInArrow(_added, "block int, counts binary").collect()
    counts = np.zeros((BLOCKS, (1 << SLOT_BITS) // BLOCKS), np.uint32)
    for block, part in rows:
        counts[block] = np.frombuffer(part, np.uint32)
    return counts.reshape(-1)


def prefix_length(n: int, threshold: float, common: int) -> int:
    """Of ``n`` ordered shingles, how many hold the first ``common`` that a similar set shares."""
    return min(n, n - int(np.ceil(threshold * n - 1e-9)) + common)


def small_set_boundary(sizes: dict[int, int], counts: np.ndarray, threshold: float) -> int:
    """The size up to which sets enumerate pairs of shingles, at the least expected work.

    A pair costs one row.  A list entry costs one row and the other entries that
    it meets: by the counts, how many more there are than in an even spread.
    """
    c = counts.astype(float)
    met = 1 + max(0.0, (c @ c) / max(c.sum(), 1) - 1 - c.mean())
    costs = {}
    for most in range(1, LARGEST_SMALL_SET + 1):
        pairs = sum(m * (p := prefix_length(n, threshold, 2)) * (p - 1) / 2 for n, m in sizes.items() if n <= most)
        lists = sum(m * prefix_length(n, threshold, 1) * met for n, m in sizes.items() if n > threshold * most)
        costs[most] = pairs + lists
    return min(costs, key=costs.get)


def _postings(batches, size: int, threshold: float, boundary: int, shared):
    """Entries of the inverted lists: shingles of large sets, pairs of shingles of small ones.

    ``reach`` is how many shingles the set can share with another one whose first common
    shingles are those of the key: these and all that come later in its order.
    """
    counts = shared.value
    keys, owners, parts, reaches, sizes, held = [], [], [], [], [], 0

    def batch_of_held() -> pa.RecordBatch:
        columns = [as_long(np.concatenate(keys)), pa.array(np.concatenate(parts).astype(np.int64)), as_long(np.concatenate(owners))]
        columns += [pa.array(np.concatenate(column).astype(np.int32)) for column in (sizes, reaches)]
        for column in (keys, parts, owners, reaches, sizes):
            column.clear()
        return pa.RecordBatch.from_arrays(columns, ["key", "part", "own", "n", "reach"])

    for batch in batches:
        for _, values in shingle_sets(batch.column(0), size):
            n = len(values)
            if not n:
                continue
            name = set_hash(values)
            often = counts[_slots(values)]
            order = np.argsort((often.astype(U64) << U64(32)) | (values >> U64(32)), kind="stable")
            if n > threshold * boundary:
                own = order[: prefix_length(n, threshold, 1)]
                tasks = often[own].astype(U64) // U64(LIST_PART) + U64(1)
                keys.append(values[own])
                parts.append(np.where(tasks > 1, mix(values[own] + name) % tasks + U64(1), U64(0)))
                owners.append(np.full(len(own), name))
                reaches.append(n - np.arange(len(own)))
                sizes.append(np.full(len(own), n))
                held += len(own)
            if 1 < n <= boundary:
                a, b = np.triu_indices(prefix_length(n, threshold, 2), 1)
                keys.append(mix(values[order[a]] * U64(3) + mix(values[order[b]])))
                parts.append(np.zeros(len(a), U64))
                owners.append(np.full(len(a), name))
                reaches.append(n - b + 1)
                sizes.append(np.full(len(a), n))
                held += len(a)
            if held > HELD:
                yield batch_of_held()
                held = 0
    if keys:
        yield batch_of_held()


def _owned(batches, size: int):
    """Texts that have the set they are wanted for; an id may stand on several rows."""
    for batch in batches:
        names = np.array([set_hash(values) for _, values in shingle_sets(batch.column(1), size)], U64).view(np.int64)
        yield pa.RecordBatch.from_arrays(batch.columns, ["id", "text"]).filter(pa.array(names == batch.column(0).to_numpy()))


def _close(batches, threshold: float):
    """Pairs whose sketches allow a link, with the least difference of their sets."""
    for batch in batches:
        least = [least_difference(a, b) for a, b in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True)]
        # Sets of n shingles together link if they differ by at most (1 - t) / (1 + t) * n.
        fits = np.array(least) <= (1 - threshold) / (1 + threshold) * batch.column(2).to_numpy() + 1e-6
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(least, pa.int64())], ["id", "other", "least"]).filter(pa.array(fits))


def _compared(batches, size: int):
    """The common and the different shingles of two texts."""
    for batch in batches:
        sets = zip(shingle_sets(batch.column(2), size), shingle_sets(batch.column(3), size), strict=True)
        both, either = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
        for (row, a), (_, b) in sets:
            both[row] = len(np.intersect1d(a, b, assume_unique=True))
            either[row] = len(a) + len(b) - both[row]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(both), pa.array(either)], ["id", "other", "both", "either"])


def close_pairs(pairs: DataFrame, sets: DataFrame, threshold: float, scratch: Scratch) -> DataFrame:
    """Pairs (id, other) that may link by their sizes and sketches, with the least difference of their sets."""
    sizes, sketches = sets.select("id", "n"), sets.select("id", "sketch")
    pairs = pairs.distinct().join(sizes, "id").join(sizes.toDF("other", "m"), "other")
    pairs = pairs.where(F.least("n", "m") >= F.lit(threshold) * F.greatest("n", "m") - 1e-9).select("id", "other", (F.col("n") + F.col("m")).alias("sum"))
    pairs = pairs.join(sketches, "id").join(sketches.toDF("other", "other_sketch"), "other").select("id", "other", "sum", "sketch", "other_sketch")
    return scratch.store(pairs.mapInArrow(partial(_close, threshold=threshold), "id long, other long, least long"))


def compare(pairs: DataFrame, sets: DataFrame, texts: DataFrame, size: int, threshold: float, scratch: Scratch) -> DataFrame:
    """Those of the stored ``pairs`` (id, other) that link, by their exact sets.

    Only texts of such pairs are shuffled; texts rather than sets, which are more than
    twice as large.
    """
    wanted = pairs.select("id").unionAll(pairs.select("other")).distinct()
    wanted = scratch.store(sets.select("id", "doc").join(wanted, "id"))
    owned = texts.withColumnRenamed("id", "doc").join(broadcast_small(wanted), "doc").select("id", "text")
    owned = scratch.store(owned.mapInArrow(partial(_owned, size=size), "id long, text string").dropDuplicates(["id"]))
    pairs = broadcast_small(pairs.select("id", "other"))
    two = owned.toDF("other", "other_text").join(pairs, "other")
    both = owned.join(pairs, "id").join(two.hint("merge"), ["id", "other"]).select("id", "other", "text", "other_text")
    found = both.mapInArrow(partial(_compared, size=size), "id long, other long, both long, either long")
    return scratch.store(found.where(F.col("both") >= F.lit(threshold) * F.col("either") - 1e-9).select("id", "other"))


def between_classes(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """``pairs`` of different classes, with the classes of both as ``a`` and ``b``."""
    pairs = pairs.join(roots.toDF("id", "a"), "id", "left").join(roots.toDF("other", "b"), "other", "left")
    return pairs.withColumn("a", F.coalesce("a", "id")).withColumn("b", F.coalesce("b", "other")).where("a <> b")


def settle(close: DataFrame, links: DataFrame, roots: DataFrame, check, scratch: Scratch, groups: tuple) -> tuple[DataFrame, DataFrame]:
    """Add to ``links`` what connects classes among ``close`` pairs, and find the classes anew.

    For each of ``groups``, the closest pair by these columns is compared: ``id`` gives the
    closest partner of each set, ``a`` and ``b`` the closest pair of each two classes, and
    None every pair that is still between classes.
    """
    for group in groups:
        waiting = between_classes(close, roots)
        if group:
            waiting = waiting.groupBy(*group).agg(F.min(F.struct("least", "id", "other")).alias("pair")).select("pair.id", "pair.other")
        waiting = scratch.store(waiting.select("id", "other"))
        if waiting.isEmpty():
            break
        close = close.join(waiting, ["id", "other"], "left_anti")
        links = links.unionAll(check(waiting))
        roots = components(links, scratch)
    return links, roots


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Each linked id with the smallest id that links reach from it.

    Every round points the neighbours of a node at the smallest of them, first
    the larger neighbours and then the smaller, until all point at their root.
    """
    edges = links.select(F.greatest("id", "other").alias("high"), F.least("id", "other").alias("low")).where("high > low").distinct()
    while True:
        edges = scratch.store(edges)
        ends = edges.selectExpr("high as u", "1 as up", "0 as down").unionAll(edges.selectExpr("low", "0", "1"))
        ends = ends.groupBy("u").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if ends.where("up > 1 or up = 1 and down = 1").isEmpty():
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component"))
        both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).unionAll(edges.select(F.col("low"), F.col("high")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()
        roots = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(roots, "high").where("low > m").select(F.col("low").alias("high"), F.col("m").alias("low"))
        edges = small.unionAll(roots.select("high", "m")).distinct()


def labelled(lists: DataFrame, roots: DataFrame) -> DataFrame:
    """The members of the lists with their classes, and whether these are other than the leader's."""
    rows = lists.join(roots.toDF("id", "component"), "id", "left").join(roots.toDF("head", "head_class"), "head", "left")
    rows = rows.withColumn("component", F.coalesce("component", "id")).withColumn("outside", F.col("component") != F.coalesce("head_class", "head"))
    return rows.select("key", "id", "component", "outside", "n", "reach")


def outside_pairs(members: DataFrame, threshold: float, few: bool) -> DataFrame:
    """Pairs of a list in different classes, one of them not the leader's, that can share enough shingles.

    With ``few``, the others are at most ``HEADS`` members of each list, taken by a hash.
    """
    names = ["id", "component", "outside", "n", "reach"]
    others = members
    if few:
        others = members.groupBy("key", F.pmod(F.xxhash64("id"), F.lit(HEADS))).agg(F.min(F.struct(*names)).alias("one")).select("key", "one.*")
    others = others.select("key", *[F.col(c).alias(f"{c}_2") for c in names])
    # A linked pair has a key with its first common shingles, and there both sets reach what a link needs.
    reached = F.least("reach", "reach_2") >= F.lit(threshold / (1 + threshold)) * (F.col("n") + F.col("n_2")) - 1e-6
    once = "component <> component_2" if few else "component <> component_2 and (not outside_2 or id < id_2)"
    return members.where("outside").join(others, "key").where(reached & F.expr(once)).select("id", F.col("id_2").alias("other"))


def near_duplicates(
    docs: DataFrame, threshold: float = 0.75, size: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Classes of documents that links of at least ``threshold`` similarity connect.

    Words are runs of anything but white space, A-Z taken as a-z; a document's set
    holds its distinct runs of ``size`` words, or all its words if they are fewer.

    Returns one row for each row of ``docs`` with an id: id, n_shingles (size of the
    set), component_id (smallest id that links reach, its own included).  Documents
    without words link with nothing.  Rows without an id are left out; several rows
    of one id count as documents that stand under that id.  Ids are whole numbers.
    """
    if not 2 / 3 < threshold <= 1:
        raise ValueError("threshold must be above 2/3: below, sets may be similar that share a single shingle")
    spark: SparkSession = docs.sparkSession
    scratch = Scratch(spark, "near")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    profiles = scratch.store(texts.mapInArrow(partial(_profiles, size=size), "id long, n long, own long, sketch binary, block int, counts binary"))
    owners = profiles.where("block is null").select("id", "n", "own")

    counts = shingle_counts(profiles)
    sizes = dict(owners.where(F.col("n").between(1, LARGEST_SMALL_SET)).groupBy("n").count().collect())
    shared = spark.sparkContext.broadcast(counts)
    job = partial(_postings, size=size, threshold=threshold, boundary=small_set_boundary(sizes, counts, threshold), shared=shared)
    entries = texts.select("text").mapInArrow(job, "key long, part long, own long, n int, reach int")
    # From here on, the hash of a set stands for all documents that have it.
    entries = entries.selectExpr("*", "min(own) over (partition by key, part) as lead", "max(own) over (partition by key, part) as last")
    lists = scratch.store(entries.where("lead < last or part > 0").select("key", "part", F.col("own").alias("id"), "lead", "n", "reach").distinct())
    # A list dealt over several tasks has a leader in each; one of them leads the others.
    heads = broadcast_small(scratch.store(lists.where("part > 0").groupBy("key").agg(F.min("lead").alias("head"))))
    lists = lists.join(heads, "key", "left").withColumn("head", F.coalesce("head", "lead"))

    sets = profiles.where("block is null").join(lists.select(F.col("id").alias("own")).distinct(), "own")
    sets = scratch.store(sets.groupBy(F.col("own").alias("id"), "n").agg(F.min("id").alias("doc"), F.first("sketch").alias("sketch")))
    check = partial(compare, sets=sets, texts=texts, size=size, threshold=threshold, scratch=scratch)
    none = spark.createDataFrame([], "id long, other long")

    led = lists.selectExpr("id", "lead as other").unionAll(lists.where("part > 0").selectExpr("lead", "head")).where("id <> other")
    links, roots = settle(close_pairs(led, sets, threshold, scratch), none, none.toDF("id", "component"), check, scratch, (["id"], None))

    # Next, members outside the leader's class meet a few others of the list, which brings most of a
    # family together.  What is left then are pairs in different classes, one not that of the leader.
    for few, groups in ((True, (["id"],)), (False, (["a", "b"], None))):
        pairs = outside_pairs(scratch.store(labelled(lists, roots)), threshold, few)
        links, roots = settle(close_pairs(pairs, sets, threshold, scratch), links, roots, check, scratch, groups)

    roots = roots.select(F.col("id").alias("own"), "component")
    owners = owners.join(roots, "own", "left").withColumn("component", F.coalesce("component", "own"))
    smallest = owners.where("n > 0").groupBy("component").agg(F.min("id").alias("component_id"))
    result = owners.join(smallest, "component", "left")
    result = result.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
    result = scratch.store(result)
    shared.destroy()
    scratch.clear(keep=1)
    return result
