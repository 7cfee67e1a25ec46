"""Intermediate tables in the shared scratch folder.

A table written there cuts the lineage: when an executor is lost, later steps
read the files instead of computing everything again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.sources import fs

# Most rows of a table of a few numbers per row that is sent whole to every task.
SMALL_ROWS = 1_000_000


class Scratch:
    """Tables of one operator's run.  ``clear`` removes those that the result does not read."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.label, self.made = spark, label, []

    def store(self, df: DataFrame, folders: str | None = None) -> DataFrame:
        """Write ``df`` and read it again; ``folders`` names a column whose values get a folder each."""
        path = fs.scratch_path(self.spark, self.label)
        df.write.parquet(path, partitionBy=folders)
        self.made.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self, keep: int = 0) -> None:
        """Remove this run's tables but for the last ``keep``."""
        for path in self.made[: len(self.made) - keep]:
            fs.remove_own(self.spark, path, made_by_us=True)
        self.made = self.made[len(self.made) - keep :]


def broadcast_small(table: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it has at most ``rows``;
    a larger one is left to a shuffled join."""
    return F.broadcast(table) if table.count() <= rows else table
