"""Merging the small files of the curated events, with every row readable exactly once.

Frequent small writes leave many files in a day's folder. Compaction copies such days into
few files aside, turns readers to the copies by writing one journal file, replaces the days'
folders, and turns readers back by emptying the journal. A run that stops anywhere leaves
each day readable in one place; the next one, or the next write, finishes what was begun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics import schemas
from playlytics.plans import lake as lk

TARGET_SIZE = 128 << 20


def day_files(spark: SparkSession, path: str) -> DataFrame:
    """Data files and bytes per event_date below ``path``; file contents are not read."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
            .groupBy(F.col("event_date").cast("date").alias("event_date"))
            .agg(F.count("*").alias("files"), F.sum("length").alias("bytes")))


def most_files(size, target_size: int):
    """How many files a day of ``size`` bytes may have: one if it fits, else twice the least."""
    return F.when(size <= target_size, 1).otherwise(F.ceil(size * 2 / target_size))


def _repack(days: DataFrame, sizes: DataFrame, path: str, target_size: int) -> None:
    """Write rows of ``days`` into files of about ``target_size``, judging by ``sizes`` (stored)."""
    # A day's share of a task becomes one file, and a big day is dealt to as many tasks as it needs.
    share = sizes.select("event_date", F.ceil(F.greatest("bytes", F.lit(1)) / target_size).alias("shares"))
    row = F.xxhash64("media_id", "visitor_id", "event_key", "event_timestamp")
    dealt = days.join(F.broadcast(share), "event_date").withColumn("share", F.pmod(row, F.col("shares")))
    (dealt.repartition("event_date", "share").sortWithinPartitions("event_date", "media_id", "event_timestamp")
     .select(schemas.CURATED_EVENT_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(path))


def _point_table(spark: SparkSession, table: str | None, days: list, root: str) -> None:
    """Let the catalog table read ``days`` below ``root``; each day moves in one step."""
    for day in days if table else ():
        spark.sql(f"ALTER TABLE {table} PARTITION (event_date = DATE '{day}') "
                  f"SET LOCATION '{root}/event_date={day}'")
    if table:
        spark.catalog.refreshTable(table)


def finish(spark: SparkSession, lake: lk.Lake, target_size: int = TARGET_SIZE) -> None:
    """Bring a compaction that was begun to its end: copies go back to where the days belong."""
    days, table = lk.days_aside(spark, lake)
    if not days:
        return
    _point_table(spark, table, days, lake.compacted)
    copies = spark.read.schema(schemas.CURATED_EVENTS).parquet(lake.compacted).where(F.col("event_date").isin(days))
    sizes = day_files(spark, lake.compacted)
    _repack(copies, sizes, lake.curated_events, target_size)
    _point_table(spark, table, days, lake.curated_events)
    lk.set_days_aside(spark, lake, [])
    _drop_copies(spark, lake)


def _drop_copies(spark: SparkSession, lake: lk.Lake) -> None:
    """Replace the copies, which nothing reads any more, by an empty table."""
    (spark.createDataFrame([], schemas.CURATED_EVENTS).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("event_date").parquet(lake.compacted))


def compact(spark: SparkSession, lake: lk.Lake, table: str | None = None,
            target_size: int = TARGET_SIZE) -> DataFrame:
    """Merge the files of days that have too many of them; returns one row per day.

    A day that fits into ``target_size`` bytes gets one file, others no more than twice as many
    as they need; days already in shape are left alone. The report has event_date, rows,
    files_before and files_after. ``table`` names the catalog table over the events, if any.
    """
    finish(spark, lake, target_size)
    before = day_files(spark, lake.curated_events)
    # One row per day, so the report and the list of days stay small however large the days are.
    before = spark.createDataFrame(before.collect(), before.schema)
    days = sorted(r.event_date for r in before.where(
        F.col("files") > most_files(F.col("bytes"), target_size)).select("event_date").collect())
    if days:
        _drop_copies(spark, lake)  # what an interrupted run left before it turned any reader
        _repack(lk.read_curated(spark, lake).where(F.col("event_date").isin(days)),
                before, lake.compacted, target_size)
        # Days without rows have no copy and stay as they are.
        copied = {r.event_date for r in day_files(spark, lake.compacted).select("event_date").collect()}
        lk.set_days_aside(spark, lake, [day for day in days if day in copied], table)
        finish(spark, lake, target_size)
    rows = lk.read_curated(spark, lake).groupBy("event_date").agg(F.count("*").alias("rows"))
    after = day_files(spark, lake.curated_events)
    return rows.join(before, "event_date").join(after.select("event_date", F.col("files").alias("files_after")), "event_date").select(
        "event_date", "rows", F.col("files").alias("files_before"), "files_after")
