"""From raw documents to a training mix, one operator after the other.

Every stage takes ``(spark, docs, data_dir)`` and returns the documents that it keeps.
The last one adds how many words the mix takes of each.  In between, a column of row
keys tells the documents apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.llm import jobs
from sessionlake.llm.decontaminate import find_passages
from sessionlake.llm.exact_duplicates import exact_duplicates
from sessionlake.llm.mixture import mix_sources
from sessionlake.llm.near_duplicates import near_duplicates
from sessionlake.llm.scratch import Scratch, broadcast_small


# Made and dropped by the stages; no table brings a column of this name.
ROW = "_corpus_pipeline_row"


def with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a stored number for each row, as ids may be null or occur again."""
    if ROW in docs.columns:
        return docs
    return Scratch(docs.sparkSession, "keyed").store(docs.withColumn(ROW, F.monotonically_increasing_id()))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose keys are in ``rejected``."""
    keys = Scratch(docs.sparkSession, "rejected").store(rejected.select(ROW))
    return docs.join(broadcast_small(keys), ROW, "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score as toxic go; those without text stay."""
    docs = with_keys(docs)
    return without(docs, jobs.toxic_rows(docs, jobs.read(spark, data_dir, "labels"), row_col=ROW).where("predicted = 1"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The row with the largest id stays of equal texts, and one row of those that share it."""
    docs = with_keys(docs)
    named = docs.select(F.struct("doc_id", ROW).alias("own"), "text")
    return without(docs, exact_duplicates(named, keep_largest=True, id_col="own").where("not kept").select(f"own.{ROW}"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The row with the smallest id stays of each class; rows without an id come last."""
    docs = with_keys(docs)
    classes = near_duplicates(docs, threshold=0.75, size=5, id_col=ROW).select(ROW, "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW)
    first = classes.join(docs.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(F.min(order).alias("first"))
    return without(docs, classes.join(first.select(f"first.{ROW}"), ROW, "left_anti"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with ten consecutive words of a benchmark item go; those without text stay."""
    docs = with_keys(docs)
    return without(docs, find_passages(docs, jobs.read(spark, data_dir, "benchmark"), size=10, id_col=ROW).where("size(spans) > 0"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mix with ``taken``, the words to take of each, repetitions counted.

    The new columns ``size`` and ``taken`` replace those that the documents bring under these names.
    """
    docs = with_keys(docs).drop("size", "taken")
    taken = mix_sources(docs, jobs.source_weights(docs), share=1.5, most=2.0, id_col=ROW).select(ROW, "size", "taken").where("taken > 0")
    return docs.join(broadcast_small(taken), ROW).select(*docs.columns, "size", "taken").drop(ROW)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each one's result is written and read again."""
    docs, scratch = jobs.read(spark, data_dir, "documents"), Scratch(spark, "pipeline")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, data_dir))
        scratch.clear(keep=1)
    return docs
