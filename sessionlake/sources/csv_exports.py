"""Monthly CSV exports: validate headers, parse lines, quarantine bad lines.

Input is a frame of raw text lines, ``(file_name, line_no, line)``, one row
per line of each export file, as a text-ingestion step delivers them.  Every
line is parsed on its own with built-in string and regex functions, so the
work spreads over the lines of all files and never gathers one file in one
task; only the one-row-per-file header table is joined back.

Rules:

* One trailing carriage return is stripped from every line.
* A file is read only if its line 1 equals the expected header exactly.
* Lines after line 1 that are blank or copies of a header are skipped.
* Fields are split on commas outside double quotes; ``""`` inside a quoted
  field is a quote.  A line must have exactly nine fields.
* Empty unquoted fields are null; text is kept as written.
* Non-empty fields must parse: the time as ``YYYY-MM-DD HH:MM:SS`` with an
  optional fraction of 1 to 6 digits and an optional `` UTC`` suffix, read as
  UTC; ``product_id`` as INT, ``category_id`` and ``user_id`` as BIGINT in
  decimal; ``price`` as a decimal number.  Anything else rejects the line.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sessionlake.operators.joins import broadcast_if_small
from sessionlake.schema import RAW_SCHEMA

# The header every export file must start with, fields in this order.
EXPECTED_HEADER = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# One CSV field: a double-quoted field with "" escapes, or an unquoted field without commas or quotes.
# Possessive, so that the length of a field costs no stack.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_LINE_OK = "^" + _FIELD + "(?:," + _FIELD + "){" + str(len(RAW_COLUMNS) - 1) + "}$"
# Each field preceded by a comma; lines are given a leading comma first so no match is empty.
_FIELD_AT = r",(" + _FIELD + ")"
_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(?: UTC)?$"
_INTEGER = r"^[+-]?\d+$"
_DECIMAL = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)$"


def _strip_cr(c: Column) -> Column:
    return F.regexp_replace(c, r"\r\z", "")


def _parse_time(text: Column) -> Column:
    """UTC wall clock of a well-formed time text, or null for a malformed or impossible time."""
    n = F.regexp_extract_all(text, F.lit(r"\d+"), F.lit(0))
    frac = F.when(F.size(n) > 6, F.rpad(n.getItem(6), 6, "0")).otherwise(F.lit("0"))
    sec = F.concat(n.getItem(5), F.lit("."), frac).cast("decimal(8,6)")
    ok = text.rlike(_TIME) & (n.getItem(5).cast("int") < 60)
    parts = [n.getItem(i).cast("int") for i in range(5)]
    return F.when(ok, F.try_make_timestamp_ntz(*parts, sec))


def _parse_integer(text: Column, dtype: str) -> Column:
    return F.when(text.rlike(_INTEGER), text.try_cast(dtype))


def _parse_decimal(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its line 1 (carriage return stripped) and whether it is the expected header."""
    files = lines.select("file_name").distinct()
    first = lines.where(F.col("line_no") == 1).select(
        "file_name", _strip_cr(F.col("line")).alias("header_line")
    )
    return files.join(first, "file_name", "left").select(
        "file_name",
        "header_line",
        F.coalesce(F.col("header_line") == F.lit(EXPECTED_HEADER), F.lit(False)).alias("header_ok"),
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line after line 1, with its file's header status, a ``kind`` of
    ``skipped`` (blank or a header copy) or ``data``, and the parsed fields."""
    heads = broadcast_if_small(file_headers(lines))
    body = lines.where(F.col("line_no") > 1).withColumn("line", _strip_cr(F.col("line")))
    body = body.join(heads, "file_name", "left")
    skipped = (
        (F.col("line") == F.lit(""))
        | (F.col("line") == F.lit(EXPECTED_HEADER))
        | (F.col("line") == F.col("header_line"))
    )
    body = body.withColumn("kind", F.when(skipped, F.lit("skipped")).otherwise(F.lit("data")))
    body = body.withColumn("__shape_ok", F.col("line").rlike(_LINE_OK))
    fields = F.when(
        F.col("__shape_ok"), F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(_FIELD_AT), F.lit(1))
    )
    texts = F.transform(
        fields,
        lambda raw: F.when(
            raw.startswith('"'), F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), '""', '"')
        )
        .when(raw == F.lit(""), F.lit(None))
        .otherwise(raw),
    )
    body = body.withColumn("__texts", texts)
    body = body.select(
        *body.columns, *[F.col("__texts").getItem(i).alias(f"__t_{n}") for i, n in enumerate(RAW_COLUMNS)]
    )
    t = {n: F.col(f"__t_{n}") for n in RAW_COLUMNS}
    parsed = {
        "event_time": _parse_time(t["event_time"]),
        "event_type": t["event_type"],
        "product_id": _parse_integer(t["product_id"], "int"),
        "category_id": _parse_integer(t["category_id"], "bigint"),
        "category_code": t["category_code"],
        "brand": t["brand"],
        "price": _parse_decimal(t["price"]),
        "user_id": _parse_integer(t["user_id"], "bigint"),
        "user_session": t["user_session"],
    }
    for name, expr in parsed.items():
        body = body.withColumn(name, expr.cast(RAW_SCHEMA[name].dataType))
    typed_ok = F.lit(True)
    for name in ("event_time", "product_id", "category_id", "price", "user_id"):
        typed_ok = typed_ok & ((F.coalesce(t[name], F.lit("")) == "") | F.col(name).isNotNull())
    accepted = F.col("header_ok") & (F.col("kind") == "data") & F.col("__shape_ok") & typed_ok
    body = body.withColumn("accepted", F.coalesce(accepted, F.lit(False)))
    return body.drop("__texts", "__shape_ok", *[f"__t_{n}" for n in RAW_COLUMNS])


def parse_exports(lines: DataFrame) -> DataFrame:
    """Accepted rows of well-headed files, typed to the raw schema, keyed by ``(file_name, line_no)``."""
    c = classify_lines(lines)
    return c.where(F.col("accepted")).select("file_name", "line_no", *RAW_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Data lines of well-headed files that do not parse, for quarantine."""
    c = classify_lines(lines)
    return c.where(F.col("header_ok") & (F.col("kind") == "data") & ~F.col("accepted")).select(
        "file_name", "line_no", "line"
    )


def header_report(lines: DataFrame) -> DataFrame:
    """Per file: header status and an account of every line (data, accepted, rejected).

    A partial aggregate per file, so a very large file does not gather in one task.
    """
    c = classify_lines(lines)
    per_file = c.groupBy("file_name").agg(
        F.count(F.when(F.col("kind") == "data", 1)).alias("data_lines"),
        F.count(F.when(F.col("accepted"), 1)).alias("accepted_rows"),
    )
    heads = file_headers(lines).select("file_name", "header_ok")
    out = heads.join(per_file, "file_name", "left")
    data = F.coalesce(F.col("data_lines"), F.lit(0)).cast("long")
    acc = F.when(F.col("header_ok"), F.coalesce(F.col("accepted_rows"), F.lit(0))).otherwise(F.lit(0)).cast("long")
    return out.select("file_name", "header_ok", data.alias("data_lines"), acc.alias("accepted_rows"), (data - acc).alias("rejected_rows"))


def files_of_month(lines: DataFrame, month: str, root: str = "exports") -> DataFrame:
    """Lines of the files of one month, ``<root>/YYYY-MM/...``; the prefix filter reaches the scan."""
    return lines.where(F.col("file_name").startswith(f"{root}/{month}/"))


def as_events(parsed: DataFrame) -> DataFrame:
    """Parsed rows as typed events: the delivering file becomes ``export_file``."""
    return parsed.select(*RAW_COLUMNS, F.col("file_name").alias("export_file"))


def file_lines(spark: SparkSession, root: str, path: str) -> DataFrame:
    """The lines of the files under ``root/path``, with ``file_name`` relative to ``root`` (an absolute
    path) and their place: the start of the file's block, and an id that rises within it.

    Large files are split over tasks.  Store the result before numbering its lines.
    """
    # The path part alone, as file systems write the rest in several ways.
    base = re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", root).rstrip("/")
    full = F.regexp_replace(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "")
    rows = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(f"{root.rstrip('/')}/{path}")
    return rows.select(
        F.substring(full, F.lit(len(base) + 2), F.length(full)).alias("file_name"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"),
    )


def number_lines(stored: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` from stored :func:`file_lines`; only one row per block is ordered."""
    blocks = stored.groupBy("file_name", "start").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    number = F.col("before") + F.col("id") - F.col("first") + 1
    return stored.join(broadcast_if_small(blocks), ["file_name", "start"]).select("file_name", number.alias("line_no"), "line")


# Reading CSV files directly, with Spark's header handling and type inference.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS][ 'UTC']"


def files_by_header(spark: SparkSession, paths: list[str] | str) -> dict[str, list[str]]:
    """The files under ``paths`` by their first line: a file name and a line from each, for the driver."""
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("id")
    )
    first = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "id").alias("header"))
    groups: dict[str, list[str]] = {}
    for file, header in first.orderBy("file").collect():
        groups.setdefault(header.removesuffix("\r"), []).append(file)
    return groups


def infer_types(rows: DataFrame, misfits: float) -> DataFrame:
    """Text columns with the narrowest type that fits their values but for a share of ``misfits``, which become null."""
    readers = {
        "int": lambda c: _parse_integer(c, "int"),
        "bigint": lambda c: _parse_integer(c, "bigint"),
        "double": _parse_decimal,
        "timestamp_ntz": _parse_time,
    }
    fits = [F.count(read(F.col(f"`{c}`"))).alias(f"{c} {kind}") for c in rows.columns for kind, read in readers.items()]
    found = rows.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in rows.columns], *fits).first().asDict()
    columns = []
    for c in rows.columns:
        kinds = [kind for kind in readers if found[c] and found[f"{c} {kind}"] >= (1 - misfits) * found[c]]
        columns.append((readers[kinds[0]](F.col(f"`{c}`")) if kinds else F.col(f"`{c}`")).alias(c))
    return rows.select(*columns)


def read_csv_inferred(spark: SparkSession, paths: list[str] | str, misfits: float = 0.01) -> DataFrame:
    """Read export files by the column names in their headers, with types inferred from the values.

    Files may order their columns differently or lack some.  Copies of a header within a
    file are dropped.  A few damaged values do not turn a column into text: see
    :func:`infer_types`.  Times are taken as UTC.
    """
    rows = None
    for files in files_by_header(spark, paths).values():
        part = spark.read.option("header", True).option("escape", '"').csv(files)
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    if rows is None:
        return spark.createDataFrame([], RAW_SCHEMA)
    header = F.lit(True)
    for c in rows.columns:
        header &= F.col(f"`{c}`").isNull() | (F.col(f"`{c}`") == F.lit(c))
    filled = F.coalesce(*[F.col(f"`{c}`") for c in rows.columns]).isNotNull()
    return infer_types(rows.where(filled & ~header), misfits)


def read_csv_declared(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read export files with the declared raw schema; a header with other
    names or another column order is an error instead of silently swapped values."""
    return (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("timestampNTZFormat", TIME_FORMAT)
        .option("mode", "DROPMALFORMED")
        .schema(RAW_SCHEMA)
        .csv(paths)
    )
