"""Clickstream sessions and weekly activity on Spark.

Events are placed on a local calendar day, cut into per-user sessions by an
inactivity gap, stored as day-partitioned Snappy Parquet behind an external
table, and reported as weekly and daily active users and sessions.  Every
step is a DataFrame transformation or a Spark write; nothing is collected to
the driver beyond small metadata (day lists, file listings).
"""

from sessionlake.schema import EVENT_COLUMNS, STORED_COLUMNS, RAW_SCHEMA, STORED_SCHEMA

__all__ = ["EVENT_COLUMNS", "STORED_COLUMNS", "RAW_SCHEMA", "STORED_SCHEMA"]
