"""Media loads: upsert the stored raw media records and curate the media dimension.

Stored records are JSON lines, one folder per ingest with the records that it changed. An
ingest computes these from the stored set and the recorded API answers and adds them as the
next version; the latest version of a media counts, and files of unchanged media are not
rewritten. The number of files thus follows the ingests, not the media. Curation parses the
version times and replaces the Parquet dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlytics import schemas
from playlytics.operators import media as media_ops
from playlytics.plans import lake as lk
from playlytics.sources import media_api


def read_store(spark: SparkSession, lake: lk.Lake) -> DataFrame:
    """The stored raw media records; none before the first ingest."""
    if not lk._exists(spark, lake.raw_media):
        return spark.createDataFrame([], schemas.MEDIA_RECORD)
    versions = T.StructType(schemas.MEDIA_RECORD.fields + [T.StructField("version", T.LongType())])
    newest_first = Window.partitionBy("media_id").orderBy(F.desc("version"))
    return (spark.read.schema(versions).json(lake.raw_media).withColumn("age", F.rank().over(newest_first))
            .where("age = 1").select(schemas.MEDIA_RECORD_COLUMNS))


def write_store(records: DataFrame, lake: lk.Lake) -> None:
    """Add records to the store, each in place of the one its media had."""
    stored = lk.subfolders(records.sparkSession, lake.raw_media)
    version = 1 + max((int(name.removeprefix("version=")) for name in stored if name.startswith("version=")), default=0)
    (records.select(schemas.MEDIA_RECORD_COLUMNS).write.mode("errorifexists")
     .option("ignoreNullFields", "false").json(f"{lake.raw_media}/version={version}"))


def seed_store(records: DataFrame, lake: lk.Lake) -> None:
    """Land an existing set of stored media records into the lake."""
    write_store(records, lake)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Media records from files of one JSON document each, which may be indented over many lines."""
    return spark.read.schema(schemas.MEDIA_RECORD).option("multiLine", True).option(
        "recursiveFileLookup", True).json(path).select(schemas.MEDIA_RECORD_COLUMNS)


def ingest(spark: SparkSession, fetches: DataFrame, channels: DataFrame, lake: lk.Lake) -> DataFrame:
    """Apply every ingest run to the store; returns the store afterwards.

    Media whose runs all failed, or whose incoming records are not newer, are left
    untouched, and an ingest that changes nothing adds no version.
    """
    stored = read_store(spark, lake)
    changed = media_ops.changed_media(stored, fetches, channels)
    with lk.staging(spark, lake) as stage:
        staged = stage(changed, "media")
        if staged.limit(1).count() > 0:
            write_store(staged, lake)
    return read_store(spark, lake)


def ingest_from_api(spark: SparkSession, media: DataFrame, api: media_api.MediaApi, channels: DataFrame, lake: lk.Lake,
                    patience: media_api.Patience = media_api.Patience(), at_once: int = 16) -> DataFrame:
    """Fetch every ``media_id`` of ``media`` and apply the answers to the store.

    Media that could not be fetched keep their stored record. Returns one row per media:
    media_id, attempts, fetched, and the last ``error``, NULL for those fetched.
    """
    report = f"{lake.table('media_fetch_reports')}/{lk.new_version()}"
    with lk.staging(spark, lake) as stage:
        attempts = stage(media_api.fetch_media(media, api, patience, at_once), "attempts")
        ingest(spark, attempts.drop("error"), channels, lake)
        (attempts.groupBy("media_id").agg(F.count("*").alias("attempts"), F.max_by("error", "attempt").alias("error"))
         .select("media_id", "attempts", F.col("error").isNull().alias("fetched"), "error").write.parquet(report))
    return spark.read.parquet(report)


def curate(spark: SparkSession, lake: lk.Lake) -> DataFrame:
    """Rebuild the curated media dimension from the store; returns it as written."""
    media_ops.media_curate(read_store(spark, lake)).write.mode("overwrite") \
        .parquet(lake.media_info)
    return spark.read.parquet(lake.media_info).select(schemas.MEDIA_INFO_COLUMNS)
