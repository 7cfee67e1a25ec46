"""External tables over the day store.

The table is a catalog entry over files it does not own: dropping it leaves
the day directories in place.  ``USING PARQUET ... LOCATION`` works with both
the in-memory and the Hive catalog.  A table of the same name that the
catalog manages is never dropped, because dropping it would delete its data.

A new partitioned table reads no rows until its partitions are registered;
``MSCK REPAIR TABLE ... SYNC PARTITIONS`` adds new day directories and drops
partitions whose directory has gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sessionlake.schema import DAY_KEY, STORED_SCHEMA


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def _ddl_columns(schema: T.StructType, zoned_times: bool = False) -> str:
    cols = []
    for f in schema.fields:
        t = f.dataType.simpleString()
        if zoned_times and isinstance(f.dataType, T.TimestampNTZType):
            t = "timestamp"
        cols.append(f"`{f.name}` {t.upper()}")
    return ", ".join(cols)


def drop_external_table(spark: SparkSession, table: str) -> None:
    """Drop the table entry if it exists; refuse when the catalog manages its data."""
    if not spark.catalog.tableExists(table):
        return
    kind = spark.catalog.getTable(table).tableType
    if kind and kind.upper() == "MANAGED":
        raise ValueError(f"{table} is a managed table; dropping it would delete its data")
    spark.sql(f"DROP TABLE IF EXISTS {_quote(table)}")


def sync_partitions(spark: SparkSession, table: str) -> None:
    """Register new day directories as partitions, and drop days whose directory has gone or holds no rows."""
    spark.sql(f"MSCK REPAIR TABLE {_quote(table)} SYNC PARTITIONS")
    registered = {r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {_quote(table)}").collect()}
    filled = {r[0] for r in spark.table(table).select(DAY_KEY).distinct().collect()}
    for day in sorted(registered - filled):
        spark.sql(f"ALTER TABLE {_quote(table)} DROP IF EXISTS PARTITION ({DAY_KEY} = '{day}')")


def point_days(spark: SparkSession, table: str, days: list[str], root: str) -> None:
    """Let the registered ones of ``days`` read from their directories under ``root``, one day at a time."""
    registered = {r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {_quote(table)}").collect()}
    for day in (d for d in days if d in registered):
        spark.sql(f"ALTER TABLE {_quote(table)} PARTITION ({DAY_KEY} = '{day}') SET LOCATION '{root}/{DAY_KEY}={day}'")


def create_external_table(
    spark: SparkSession,
    table: str,
    path: str,
    schema: T.StructType = STORED_SCHEMA,
    sync: bool = True,
) -> None:
    """Drop and re-create a partitioned external Parquet table over ``path``."""
    drop_external_table(spark, table)
    spark.sql(
        f"CREATE TABLE {_quote(table)} ({_ddl_columns(schema)}) USING PARQUET "
        f"PARTITIONED BY ({DAY_KEY}) LOCATION '{path}'"
    )
    if sync:
        sync_partitions(spark, table)


def has_hive_catalog(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive"


def create_zoned_time_table(
    spark: SparkSession,
    table: str,
    path: str,
    schema: T.StructType = STORED_SCHEMA,
) -> None:
    """Publish the store for catalogs that cannot hold zone-less timestamps.

    The NTZ columns are declared as zoned ``TIMESTAMP``; Spark reads the
    stored wall-clock values as those instants in UTC.  With a Hive catalog
    the table is a Hive-format ``STORED AS PARQUET`` table; a session without
    Hive support cannot create Hive-format tables, so there the same
    declaration is made as a ``USING PARQUET`` table.  Read it back with
    :func:`read_zoned_time_table`.
    """
    drop_external_table(spark, table)
    data = T.StructType([f for f in schema.fields if f.name != DAY_KEY])
    if has_hive_catalog(spark):
        spark.sql(
            f"CREATE EXTERNAL TABLE {_quote(table)} ({_ddl_columns(data, zoned_times=True)}) "
            f"PARTITIONED BY (`{DAY_KEY}` STRING) STORED AS PARQUET LOCATION '{path}'"
        )
    else:
        spark.sql(
            f"CREATE TABLE {_quote(table)} ({_ddl_columns(schema, zoned_times=True)}) USING PARQUET "
            f"PARTITIONED BY ({DAY_KEY}) LOCATION '{path}'"
        )
    sync_partitions(spark, table)


def read_zoned_time_table(spark: SparkSession, table: str, schema: T.StructType = STORED_SCHEMA) -> DataFrame:
    """Rows of a zoned-time table with its times turned back into wall-clock NTZ values."""
    from sessionlake.functions.time import from_zoned

    df = spark.table(table)
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.TimestampNTZType):
            cols.append(from_zoned(f.name).alias(f.name))
        else:
            cols.append(df[f.name].cast(f.dataType).alias(f.name))
    return df.select(*cols)
