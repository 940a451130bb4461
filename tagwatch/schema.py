"""Fixed schemas of the event table, the landing lines, the check log and the mart.

Schemas are declared, never inferred, so that a scan of any size reads exactly
these columns with these types.
"""

from __future__ import annotations

from pyspark.sql import types as T

EVENT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("event_id", T.StringType(), True),
    T.StructField("event_ts", T.TimestampNTZType(), False),
    T.StructField("event_date", T.DateType(), False),
    T.StructField("user_pseudo_id", T.StringType(), False),
    T.StructField("session_id", T.LongType(), True),
    T.StructField("event_name", T.StringType(), False),
    T.StructField("source_medium", T.StringType(), True),
    T.StructField("page_location", T.StringType(), True),
    T.StructField("transaction_id", T.StringType(), True),
    T.StructField("items", T.IntegerType(), True),
    T.StructField("value", T.DecimalType(10, 2), True),
    T.StructField("currency", T.StringType(), True),
    T.StructField("is_mobile", T.BooleanType(), False),
    T.StructField("user_agent", T.StringType(), True),
    T.StructField("ingested_at", T.TimestampNTZType(), False),
])

EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# A loaded event with the landing line it came from.
LOADED_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
                              *EVENT_SCHEMA.fields])

# Maximum text lengths of the stored event table, in characters.
EVENT_TEXT_LIMITS = {
    "event_id": 64,
    "user_pseudo_id": 64,
    "event_name": 64,
    "source_medium": 128,
    "page_location": 512,
    "transaction_id": 64,
    "currency": 10,
    "user_agent": 255,
}

AGENT_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType(), False),
    T.StructField("user_agent", T.StringType(), False),
    T.StructField("device_type", T.StringType(), True),
    T.StructField("listed_at", T.TimestampNTZType(), False),
])

LANDING_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("received_at", T.TimestampNTZType(), False),
    T.StructField("event_id", T.StringType(), True),
    T.StructField("event_ts", T.TimestampNTZType(), True),
    T.StructField("event_date", T.DateType(), True),
    T.StructField("user_pseudo_id", T.StringType(), True),
    T.StructField("session_id", T.LongType(), True),
    T.StructField("event_name", T.StringType(), True),
    T.StructField("source_medium", T.StringType(), True),
    T.StructField("page_location", T.StringType(), True),
    T.StructField("transaction_id", T.StringType(), True),
    T.StructField("items", T.IntegerType(), True),
    T.StructField("value", T.StringType(), True),
    T.StructField("currency", T.StringType(), True),
    T.StructField("is_mobile", T.BooleanType(), True),
    T.StructField("user_agent", T.StringType(), True),
])

CHECK_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("run_at", T.TimestampNTZType(), False),
    T.StructField("check_name", T.StringType(), False),
    T.StructField("description", T.StringType(), False),
    T.StructField("severity", T.StringType(), False),
    T.StructField("threshold_violations", T.LongType(), False),
    T.StructField("violations", T.LongType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("sample_json", T.StringType(), True),
])

CHECK_LOG_COLUMNS = [f.name for f in CHECK_LOG_SCHEMA.fields]

RATIO_TYPE = T.DecimalType(18, 6)

MART_COLUMNS = [
    "source_medium",
    "quality_sessions",
    "quality_purchases",
    "quality_conversion_rate",
    "all_sessions",
    "all_purchases",
    "all_conversion_rate",
    "pct_quality_records",
    "pct_all_records",
    "pct_diff_quality_minus_all",
    "quality_records_by_source",
    "all_records_by_source",
    "updated_at",
]
