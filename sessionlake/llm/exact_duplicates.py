"""Exact duplicates: one row stays of all whose texts are equal byte for byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_duplicates(
    docs: DataFrame, keep_largest: bool = False, id_col: str = "doc_id", text_col: str = "text",
    fingerprint: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """The group of equal texts that each document belongs to.

    Rows are grouped by a 128-bit content hash together with the text itself, so a
    hash that two texts share does not merge them.  Equal texts of a task become one
    row before the shuffle: a text that a third of all rows repeat stays cheap.
    Only hashes travel on the way back to the documents.

    Returns one row for each row of ``docs``: id, keep_id (smallest id of the group,
    or the largest), group_size, kept, text_sha256.  A null text counts as empty.  A
    row without an id counts in its group's size and stays only if no row of the
    group has an id.  Rows that share id and text share the verdict.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    keep = (F.max if keep_largest else F.min)("id")
    groups = rows.groupBy(fingerprint(F.col("text")).alias("hash"), "text").agg(keep.alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    named = rows.select("id", fingerprint(F.col("text")).alias("hash"), F.sha2("text", 256).alias("text_sha256"))
    return named.join(groups, ["hash", "text_sha256"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
