"""Column names and types of raw events and of the stored event table."""

from pyspark.sql import types as T

# Raw event columns in export order, as the monthly CSV exports declare them.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
    ]
)

# Typed events carry the name of the export that delivered them.
EVENT_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("export_file", T.StringType())])
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# Stored rows: the event columns, the local wall clock, the session and the day key.
STORED_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields
    + [
        T.StructField("event_time_kst", T.TimestampNTZType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("partition_date", T.StringType()),
    ]
)
STORED_COLUMNS = [f.name for f in STORED_SCHEMA.fields]

DAY_KEY = "partition_date"
TIME = "event_time"
USER = "user_id"
LOCAL_TIME = "event_time_kst"
SESSION = "session_id"


def stored_schema_for(events_schema: T.StructType) -> T.StructType:
    """Stored schema for any event schema: its columns plus the derived three."""
    extra = [f for f in STORED_SCHEMA.fields if f.name in (LOCAL_TIME, SESSION, DAY_KEY)]
    own = [f for f in events_schema.fields if f.name not in (LOCAL_TIME, SESSION, DAY_KEY)]
    return T.StructType(own + extra)
