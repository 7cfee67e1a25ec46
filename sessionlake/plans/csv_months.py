"""CSV export files from their paths into a store of sessionized events, month after month."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sessionlake.plans.incremental import LoadResult, load_export, write_quarantine
from sessionlake.sources import fs
from sessionlake.sources.catalog import create_external_table
from sessionlake.sources.csv_exports import as_events, classify_lines, file_headers, file_lines, number_lines


@dataclass
class CsvLoad:
    """What a load did, and how many files, lines and rows without a time it rejected."""

    result: LoadResult
    rejected_files: int
    rejected_lines: int
    rejected_rows: int


def load_csv(spark: SparkSession, store: str, root: str, path: str, quarantine: str, table: str | None = None) -> CsvLoad:
    """Load the file or folder ``path`` below ``root``, and register new days in the external ``table``.

    Sessions continue those of earlier loads, in whichever order the files come.  Files are
    known by their paths below ``root``; loading one again, alone or with its folder,
    replaces its earlier rows.  What is rejected goes to ``files``, ``lines`` and
    ``timeless`` under ``quarantine``.
    """
    path = path.strip("/")
    with fs.scratch_tables(spark) as keep:
        lines = number_lines(keep(file_lines(spark, root, path), "lines"))
        files = keep(file_headers(lines).where("not header_ok").select("file_name", "header_line"), "files")
        parsed = keep(classify_lines(lines), "parsed")
        bad = parsed.where("header_ok and kind = 'data' and not accepted").select("file_name", "line_no", "line")
        write_quarantine(files, f"{quarantine}/files", path)
        write_quarantine(bad, f"{quarantine}/lines", path)
        good = parsed.where("accepted")
        registered = table is not None and spark.catalog.tableExists(table)
        result = load_export(spark, store, as_events(good), path, quarantine=f"{quarantine}/timeless", table=table if registered else None)
        if table is not None and not registered and fs.list_dirs(spark, store):
            create_external_table(spark, table, store)
        return CsvLoad(result, files.count(), bad.count(), good.where(F.col("event_time").isNull()).count())
