"""Key columns and schemas for the event tables."""

from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Events need a composite key: ``event_id`` is the event type, not a unique identifier.
EVENT_KEY = ("user_id", "event_id", "event_ts", "product_code")
SESSION_KEY = ("user_id", "product_code")
SESSION_ID_COLUMNS = (*SESSION_KEY, "start_second")

LANDING = StructType(
    [
        StructField("user_id", StringType()),
        StructField("event_id", StringType()),
        StructField("event_ts", TimestampNTZType()),
        StructField("product_code", StringType()),
    ]
)

_LINEAGE_FIELDS = [
    StructField("source_file", StringType(), nullable=False),
    StructField("ingest_ts", TimestampType(), nullable=False),
    StructField("ingest_date", DateType(), nullable=False),
]

BRONZE = StructType([*LANDING, StructField("event_date", DateType()), *_LINEAGE_FIELDS])

SILVER = BRONZE

GOLD = StructType(
    [
        StructField("user_id", StringType(), nullable=False),
        StructField("event_id", StringType(), nullable=False),
        StructField("event_ts", TimestampNTZType(), nullable=False),
        StructField("product_code", StringType()),
        StructField("event_date", DateType()),
        StructField("session_uid", StringType(), nullable=False),
        *_LINEAGE_FIELDS,
    ]
)

# Column definitions shared by several derived tables.
DATED_EVENT_DDL = "user_id string, event_id string, event_ts timestamp_ntz, product_code string, event_date date"
SESSION_DDL = (
    "user_id string NOT NULL, product_code string NOT NULL, start_second bigint NOT NULL, "
    "end_second bigint NOT NULL, n_actions bigint NOT NULL"
)
