"""Stored audiences: exact distinct viewers per channel for any span of dates.

Every viewer has a number, and each channel's viewers of a day are bits at these numbers, in
blocks of 32,768. Blocks of several days merge by a bitwise or, so a span of any length is
answered from the stored blocks, without its events and without counting anybody twice.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.functions import is_play, ratio_half_up
from playlytics.operators.curate import CURATED_EVENTS_CTE
from playlytics.operators.joins import join_dimension
from playlytics.operators.media import MEDIA_CTE

AUDIENCES = "channel STRING, block BIGINT, viewers BINARY, event_date DATE"
NUMBERS = "visitor_id STRING, number BIGINT"
#: Bits of a block that are compared at a time; bounds the memory of a task by the channels.
SLICE_BYTES = 512


def create_store(spark: SparkSession, folder: str) -> None:
    """Create a store without viewers or audiences in a new ``folder``."""
    spark.createDataFrame([], NUMBERS).write.parquet(f"{folder}/numbers")
    spark.createDataFrame([], AUDIENCES).write.parquet(f"{folder}/audiences")


def store_days(events: DataFrame, media: DataFrame, folder: str) -> None:
    """Replace the stored audiences of the days that ``events`` holds; other days stay.

    Viewers new to the store get the numbers after the highest one. Numbers are never given
    again, so a run that was stopped can be repeated.
    """
    spark = events.sparkSession
    plays = join_dimension(events.where(is_play() & F.col("visitor_id").isNotNull()),
                           media.select("media_id", "channel"), "media_id").select("event_date", "channel", "visitor_id")
    known = spark.read.schema(NUMBERS).parquet(f"{folder}/numbers")
    last = known.agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
    (plays.select("visitor_id").distinct().join(known, "visitor_id", "left_anti")
     .withColumn("number", F.monotonically_increasing_id() + F.lit(last + 1))
     .write.mode("append").parquet(f"{folder}/numbers"))
    numbers = spark.read.schema(NUMBERS).parquet(f"{folder}/numbers")
    (plays.distinct().join(numbers, "visitor_id")
     .groupBy("event_date", "channel", F.bitmap_bucket_number("number").alias("block"))
     .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("viewers"))
     .repartitionByRange("event_date", "channel", "block")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(f"{folder}/audiences"))


def _shared_in_block(block: pa.Table) -> pa.Table:
    """How many viewers of one block each two channels share, where they share any."""
    channels = np.array(block["channel"].to_pylist(), dtype=object)
    bits = np.frombuffer(b"".join(block["viewers"].to_pylist()), np.uint8).reshape(len(channels), -1)
    shared = np.zeros((len(channels), len(channels)), np.float64)
    for start in range(0, bits.shape[1], SLICE_BYTES):
        part = np.unpackbits(bits[:, start:start + SLICE_BYTES], axis=1).astype(np.float32)
        shared += part @ part.T
    a, b = np.nonzero(np.triu(shared, 1))
    return pa.table({"channel_a": pa.array(channels[a], pa.string()), "channel_b": pa.array(channels[b], pa.string()),
                     "shared": pa.array(shared[a, b].astype(np.int64))})


def channel_overlap(spark: SparkSession, folder: str, first_day: dt.date | None = None,
                    last_day: dt.date | None = None) -> DataFrame:
    """Viewers that each two channels share between two days, both included, from the store.

    One row per two channels with viewers in the span, also where they share none, so the
    result itself grows with the square of the channels; its join pairs only their totals.
    """
    stored = spark.read.schema(AUDIENCES).parquet(f"{folder}/audiences")
    if first_day:
        stored = stored.where(F.col("event_date") >= F.lit(first_day))
    if last_day:
        stored = stored.where(F.col("event_date") <= F.lit(last_day))
    merged = stored.groupBy("channel", "block").agg(F.bitmap_or_agg("viewers").alias("viewers"))
    totals = merged.groupBy("channel").agg(F.sum(F.bitmap_count("viewers")).alias("viewers"))
    found = merged.groupBy("block").applyInArrow(
        _shared_in_block, "channel_a STRING, channel_b STRING, shared BIGINT")
    shared = found.groupBy(F.least("channel_a", "channel_b").alias("channel_a"),
                           F.greatest("channel_a", "channel_b").alias("channel_b")).agg(F.sum("shared").alias("shared"))
    a, b = (totals.select(F.col("channel").alias(f"channel_{x}"), F.col("viewers").alias(f"viewers_{x}")) for x in "ab")
    both = F.coalesce("shared", F.lit(0))
    return a.join(b, F.col("channel_a") < F.col("channel_b")).join(shared, ["channel_a", "channel_b"], "left").select(
        "channel_a", "channel_b", "viewers_a", "viewers_b", both.alias("shared_viewers"),
        ratio_half_up(both, F.col("viewers_a") + F.col("viewers_b") - both, 4).alias("overlap"))


# --- DuckDB statement of the same result, for the whole period ---------------------------

CHANNEL_AUDIENCE_OVERLAP_SQL = "WITH " + CURATED_EVENTS_CTE + "," + MEDIA_CTE + r""",
viewers AS (
  SELECT DISTINCT channel, visitor_id FROM events JOIN media USING (media_id)
  WHERE visitor_id IS NOT NULL AND watched_percent > 0.01
),
totals AS (SELECT channel, COUNT(*) AS n FROM viewers GROUP BY channel),
common AS (
  SELECT a.channel AS channel_a, b.channel AS channel_b, COUNT(*) AS n
  FROM viewers a JOIN viewers b ON a.visitor_id = b.visitor_id AND a.channel < b.channel GROUP BY ALL
),
pairs AS (
  SELECT a.channel AS channel_a, b.channel AS channel_b, a.n AS viewers_a, b.n AS viewers_b,
         COALESCE(c.n, 0) AS shared_viewers
  FROM totals a JOIN totals b ON a.channel < b.channel
  LEFT JOIN common c ON c.channel_a = a.channel AND c.channel_b = b.channel
)
SELECT *, CAST((20000 * shared_viewers + viewers_a + viewers_b - shared_viewers)
               // (2 * (viewers_a + viewers_b - shared_viewers)) AS DOUBLE) / 10000 AS overlap
FROM pairs
"""
