"""Mixing sources to target weights by capped water-filling.

Every source gets words by its weight, but no more than a number of passes over
it.  What a full source cannot take is shared among the others by their weights,
until no source is above its limit.  A source's target is then met by whole
repetitions of its documents and one more for some of them, in a seeded order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sessionlake.llm.scratch import Scratch, broadcast_small

BINS = 4096  # parts into which the seeded order of a source is cut


def word_count(text: str) -> F.Column:
    """Runs of anything but white space; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_level(sources: DataFrame, total: float, most: float) -> float:
    """The words per unit of weight at which sources (size, weight) take ``total`` together."""
    level = None
    while True:
        full = F.lit(False) if level is None else F.col("weight") * F.lit(level) >= F.lit(most) * F.col("size")
        taken, weight = sources.agg(
            F.sum(F.when(full, most * F.col("size")).otherwise(0.0)), F.sum(F.when(~full, F.col("weight").cast("double")).otherwise(0.0))
        ).first()
        if not weight:
            return float("inf")
        now = (total - taken) / weight
        if level is not None and now <= level * (1 + 1e-12):
            return now
        level = now


def mix_sources(
    docs: DataFrame, weights: DataFrame, share: float, most: float = 2.0, seed: int = 17,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """How many words of each document the mix takes, repetitions counted.

    ``weights`` has a row (source, weight) for each source, null included; a source
    without a row or with a weight of 0 gives nothing.  The mix takes ``share`` times
    the words of ``docs``, or less if all sources reach ``most`` passes.

    Returns one row for each row of ``docs``: id, source, size (words), source_size,
    target (words that the source gives), taken.  The taken words of a source differ
    from its target by less than one word; at most one of its documents is taken in
    part.  The same input and seed give the same result.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"))
    rows = scratch.store(rows.withColumn("place", F.xxhash64("id", F.lit(seed))).withColumn("bin", F.pmod("place", F.lit(BINS)).cast("int")))
    weights = weights.select(F.col("source").alias("named"), "weight")
    bins = scratch.store(rows.groupBy("source", "bin").agg(F.sum("size").alias("size")))
    sources = bins.groupBy("source").agg(F.sum("size").alias("size"))
    sources = scratch.store(sources.join(weights, F.col("source").eqNullSafe(F.col("named")), "left").drop("named").na.fill({"weight": 0}))
    total = share * (sources.agg(F.sum("size")).first()[0] or 0)
    level = water_level(sources, total, most)
    most_words = F.lit(most) * F.col("size")
    target = F.when(F.col("weight") <= 0, 0.0).when(F.lit(level == float("inf")), most_words)
    target = target.otherwise(F.least(most_words, F.col("weight") * F.lit(0.0 if level == float("inf") else level)))
    sources = sources.select("source", F.col("size").alias("source_size"), target.alias("target"))
    sources = sources.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    sources = sources.withColumn("rest", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long"))

    # The bin in which a source's last repetition ends, and its words in the bins before.
    before = F.coalesce(F.sum("size").over(Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ends = bins.withColumn("before", before).select(F.col("source").alias("named"), "bin", "before", F.col("size").alias("bin_size"))
    ends = sources.join(ends, F.col("source").eqNullSafe(F.col("named")) & (F.col("rest") >= F.col("before")) & (F.col("rest") < F.col("before") + F.col("bin_size")), "left")
    ends = scratch.store(ends.select("named", F.col("source").alias("own"), "source_size", "target", "whole", "rest", F.col("bin").alias("last"), "before").drop("named"))
    rows = rows.join(broadcast_small(ends), F.col("source").eqNullSafe(F.col("own"))).drop("own")
    order = Window.partitionBy("source", "bin").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.where("bin = last").withColumn("sofar", F.col("before") + F.coalesce(F.sum("size").over(order), F.lit(0)))
    inside = inside.withColumn("extra", F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("sofar"))))
    # Without such a bin the last repetition is empty or takes the whole source.
    outside = rows.where("last is null or bin <> last").withColumn("sofar", F.lit(0).cast("long"))
    outside = outside.withColumn("extra", F.when(F.coalesce(F.col("bin") < F.col("last"), F.col("rest") > 0), F.col("size")).otherwise(0))
    out = inside.unionByName(outside).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
        (F.col("whole") * F.col("size") + F.col("extra")).cast("long").alias("taken"),
    )
    out = scratch.store(out)
    scratch.clear(keep=1)
    return out
