"""Readers for the landed input tables, one Parquet dataset per table under a folder.

Each reader selects and casts to the declared schema, so a reader never depends on
inference and every later projection prunes columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlytics import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType) -> DataFrame:
    """Read table ``name`` under ``tables_dir`` as exactly the columns of ``schema``."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View events as landed: one row per raw JSON line, with its landed day."""
    return read_table(spark, tables_dir, "raw_events", schemas.RAW_EVENTS)


def event_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded responses of the paged events API."""
    return read_table(spark, tables_dir, "event_pages", schemas.EVENT_PAGES)


def media_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded attempts of the media-metadata API."""
    return read_table(spark, tables_dir, "media_fetches", schemas.MEDIA_FETCHES)


def media_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored raw media records before any new fetch is applied."""
    return read_table(spark, tables_dir, "media_stored", schemas.MEDIA_RECORD)


def channel_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand-kept lookup from media to channel."""
    return read_table(spark, tables_dir, "channel_map", schemas.CHANNEL_MAP)


def erasure_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log of visitors' requests to have their data erased."""
    return read_table(spark, tables_dir, "erasure_requests", schemas.ERASURE_REQUESTS)
