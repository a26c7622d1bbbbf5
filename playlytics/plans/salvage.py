"""Rebuilding the curated events from a raw tree in which some lines are broken.

A writer that was stopped leaves half a line, and two writers can glue theirs together. Such
lines are kept as text for repair and never cost their neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.plans import event_loads
from playlytics.plans import lake as lk

BROKEN_LINES = "line STRING, event_date DATE"


def read_broken_lines(spark: SparkSession, lake: lk.Lake) -> DataFrame:
    """The quarantined text of broken lines, by landed day."""
    return spark.read.schema(BROKEN_LINES).parquet(lake.rejects("broken_lines"))


def salvage_raw_tree(spark: SparkSession, lake: lk.Lake, table: str | None = None) -> DataFrame:
    """Rebuild the curated events from every whole line of the raw tree and quarantine the rest.

    Both quarantines, of broken lines and of lines whose time does not parse, are replaced, so a
    second run adds nothing. Returns one row per landed day: lines, broken_lines, rejected_lines
    and loaded_lines, which together are all lines.
    """
    with lk.staging(spark, lake) as stage:  # the lines are parsed once for events and rejects
        event_loads.backfill(spark, stage(lk.read_raw(spark, lake), "whole_lines"), lake, table)
    (lk.broken_lines(spark, lake).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("event_date").parquet(lake.rejects("broken_lines")))
    count = lambda df, name: df.groupBy("event_date").agg(F.count("*").alias(name))
    report = (count(lk.read_raw_lines(spark, lake), "lines")
              .join(count(read_broken_lines(spark, lake), "broken_lines"), "event_date", "left")
              .join(count(lk.read_rejects(spark, lake, "events"), "rejected_lines"), "event_date", "left")
              .fillna(0))
    return report.withColumn("loaded_lines", F.col("lines") - F.col("broken_lines") - F.col("rejected_lines"))
