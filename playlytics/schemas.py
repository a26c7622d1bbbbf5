"""Declared schemas for every layer. Nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_EVENT_COLUMNS = ["media_id", "visitor_id", "ip_address", "country", "event_key",
                     "watched_percent", "event_timestamp", "event_date"]

RAW_EVENTS = T.StructType([
    T.StructField("media_id", T.StringType()),
    T.StructField("visitor_id", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("event_key", T.StringType()),
    T.StructField("watched_percent", T.DoubleType()),
    T.StructField("event_timestamp", T.StringType()),
    T.StructField("event_date", T.DateType()),
])

# The body of a raw JSON line; the landed day lives in the folder name, not the line.
RAW_EVENT_LINE = T.StructType([f for f in RAW_EVENTS.fields if f.name != "event_date"])

CURATED_EVENT_COLUMNS = ["media_id", "visitor_id", "event_key", "watched_percent",
                         "event_timestamp", "ip_address", "country", "event_date"]

CURATED_EVENTS = T.StructType([
    T.StructField("media_id", T.StringType()),
    T.StructField("visitor_id", T.StringType()),
    T.StructField("event_key", T.StringType()),
    T.StructField("watched_percent", T.DoubleType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("event_date", T.DateType()),
])

# One event object of an API page, as the events API sends it.
PAGE_EVENT = T.StructType([
    T.StructField("event_key", T.StringType()),
    T.StructField("visitor_key", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("percent_viewed", T.DoubleType()),
    T.StructField("received_at", T.StringType()),
])
PAGE_BODY = T.ArrayType(PAGE_EVENT)

EVENT_PAGES = T.StructType([
    T.StructField("media_id", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("per_page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

ASSET = T.StructType([T.StructField("url", T.StringType()), T.StructField("type", T.StringType())])

MEDIA_FETCHES = T.StructType([
    T.StructField("media_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("created", T.StringType()),
    T.StructField("updated", T.StringType()),
    T.StructField("assets", T.ArrayType(ASSET)),
])

MEDIA_RECORD_COLUMNS = ["media_id", "id", "name", "url", "channel", "duration",
                        "created_at", "updated_at"]

MEDIA_RECORD = T.StructType([
    T.StructField("media_id", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
])

CHANNEL_MAP = T.StructType([
    T.StructField("media_id", T.StringType()),
    T.StructField("channel", T.StringType()),
])

MEDIA_INFO_COLUMNS = ["media_id", "name", "url", "channel", "duration", "created_at",
                      "updated_at"]

ERASURE_REQUESTS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("visitor_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])
