"""The store's record of loads: which exports were loaded or withdrawn, and whether to the end.

Entries are small files under ``_journal`` in the store, numbered in order and never
changed.  A load writes one before it replaces the first day and one after the last, so
a load that stopped in between shows as unfinished, whichever process looks.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.sources import fs

JOURNAL_DIR = "_journal"
SCHEMA = (
    "number long, load string, status string, action string, file_name string, "
    "loaded_rows long, rejected_rows long, days array<string>"
)
UNFINISHED, COMPLETE = "unfinished", "complete"


def append(spark: SparkSession, store: str, load: str, status: str, entry: dict[str, Any]) -> None:
    """Add an entry; ``load`` names the run that it belongs to."""
    folder = f"{store}/{JOURNAL_DIR}"
    number = len([n for n in fs.list_files(spark, folder) if n.endswith(".json")]) + 1
    fs.write_text(spark, f"{folder}/{number:08d}.json", json.dumps({"number": number, "load": load, "status": status, **entry}))


def read_journal(spark: SparkSession, store: str) -> DataFrame:
    """The latest entry of each load: number, load, status, action (``load`` or ``withdraw``), file_name,
    loaded_rows, rejected_rows (those without a time) and days (that hold the export's rows)."""
    folder = f"{store}/{JOURNAL_DIR}"
    if not fs.exists(spark, folder):
        return spark.createDataFrame([], SCHEMA)
    entries = spark.read.schema(SCHEMA).json(folder)
    names = [c for c in entries.columns if c != "load"]
    return entries.groupBy("load").agg(F.max(F.struct(*names)).alias("last")).select("last.*", "load").select(*entries.columns)


def status_of_exports(spark: SparkSession, store: str) -> DataFrame:
    """Per export, how its latest load or withdrawal went."""
    latest = F.max_by(F.struct("status", "action", "loaded_rows", "rejected_rows"), "number").alias("last")
    return read_journal(spark, store).groupBy("file_name").agg(latest).select("file_name", "last.*")


def days_of_export(spark: SparkSession, store: str, export: str) -> list[str] | None:
    """Days that may hold rows of an export, by the latest entries on it, on folders that it lies in
    and on files within it; None if the journal knows none of them."""
    name, own = F.col("file_name"), F.lit(export)
    related = (name == own) | name.startswith(F.concat(own, F.lit("/"))) | own.startswith(F.concat(name, F.lit("/")))
    last = read_journal(spark, store).where(related).groupBy("file_name").agg(F.max_by("days", "number").alias("days"))
    days = last.agg(F.count("*").alias("entries"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("days")))).alias("days")).first()
    return days["days"] if days["entries"] else None
