"""Declared schemas of every layer, so no reader ever infers one."""

from pyspark.sql import types as T

# Rows delivered by the ingest channels, as stored in the landing feed.
LOG_RECORDS = T.StructType([
    T.StructField("raw_payload", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("channel", T.StringType()),
    T.StructField("offset_token", T.LongType()),
])

# Progress polls of the ingest channels.
CHANNEL_STATUS = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("sent", T.LongType()),
    T.StructField("append_errors", T.LongType()),
    T.StructField("committed_offset_token", T.StringType()),
    T.StructField("rows_error_count", T.LongType()),
])

SERVICE_CATALOG = T.StructType([
    T.StructField("service", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("tier", T.IntegerType()),
    T.StructField("endpoints", T.ArrayType(T.StringType())),
    T.StructField("regions", T.ArrayType(T.StringType())),
    T.StructField("added_at", T.TimestampNTZType()),
    T.StructField("retired_at", T.TimestampNTZType()),
])

BRONZE = T.StructType([
    T.StructField("raw_payload", T.VariantType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("channel", T.StringType()),
    T.StructField("offset_token", T.LongType()),
])

REJECTED = T.StructType([
    T.StructField("raw_payload", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("channel", T.StringType()),
    T.StructField("offset_token", T.LongType()),
    T.StructField("reason", T.StringType()),
])

# Silver columns in their stored order; dedup tie-breaks follow this order.
SILVER = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("service", T.StringType()),
    T.StructField("log_level", T.StringType()),
    T.StructField("status_code", T.LongType()),
    T.StructField("latency_ms", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("trace_id", T.StringType()),
    T.StructField("dependency", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])
SILVER_COLUMNS = tuple(f.name for f in SILVER.fields)

# Changes made to events at their source, as its feed sends them.
EVENT_CHANGES = T.StructType([
    T.StructField("change_seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    *SILVER.fields[:-1],
])

GOLD = T.StructType([
    T.StructField("service", T.StringType()),
    T.StructField("minute_bucket", T.TimestampNTZType()),
    T.StructField("request_count", T.LongType()),
    T.StructField("error_count", T.LongType()),
    T.StructField("error_rate", T.DoubleType()),
    T.StructField("p95_latency_ms", T.DoubleType()),
])
GOLD_COLUMNS = tuple(f.name for f in GOLD.fields)

# How often each latency occurred, per service and minute.
LATENCY_COUNTS = T.StructType([
    T.StructField("service", T.StringType()),
    T.StructField("minute_bucket", T.TimestampNTZType()),
    T.StructField("latency_ms", T.LongType()),
    T.StructField("requests", T.LongType()),
    T.StructField("errors", T.LongType()),
])

# Runs of consecutive degraded minutes per service.
INCIDENTS = T.StructType([
    T.StructField("service", T.StringType()),
    T.StructField("incident_start", T.TimestampNTZType()),
    T.StructField("incident_end", T.TimestampNTZType()),
    T.StructField("minutes", T.LongType()),
])
