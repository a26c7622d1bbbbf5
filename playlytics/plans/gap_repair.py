"""Landing the views that the events API has and the raw tree lacks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.functions import parse_event_time, utc_date
from playlytics.plans import event_loads
from playlytics.plans import lake as lk
from playlytics.plans.catalog import register_event_partitions
from playlytics.schemas import RAW_EVENT_COLUMNS
from playlytics.sources.event_pages import REQUEST_KEY, counted_pages, page_objects, request_audit

VIEW = ["media_id", "event_key"]


def _missing_views(raw: DataFrame, views: DataFrame) -> DataFrame:
    """The ``views`` of a few days that the whole raw history lacks.

    The history is first cut down to the views asked about, so that only matches are shuffled
    where the views are few enough for the planner to broadcast.
    """
    present = raw.select(*VIEW).join(views, VIEW, "left_semi").distinct()
    return views.join(present, VIEW, "left_anti")


def repair_gaps(spark: SparkSession, pages: DataFrame, lake: lk.Lake, first_day: dt.date | None = None,
                last_day: dt.date | None = None, table: str | None = None,
                maintain: Callable[[list], None] | None = None) -> DataFrame:
    """Add the missing views of every dated request between two days, and update the curated events.

    ``pages`` are the API's responses, recorded or fetched as they are read; the days limit what
    is fetched. A view is missing if no raw line of its media has its event key, on any day. All
    its rows land under the day requested. Nothing lands from an incomplete request, which does
    not stop the others. ``maintain`` gets the curated dates that were rewritten. A run that was
    stopped is made good by the next one.

    Returns one row per request: media_id, start_date, outcome ('repaired', 'whole' or
    'unreachable'), api_views and missing_views, both NULL for an unreachable one.
    """
    asked = pages.where(F.col("start_date").isNotNull())
    if first_day:
        asked = asked.where(F.col("start_date") >= F.lit(first_day))
    if last_day:
        asked = asked.where(F.col("start_date") <= F.lit(last_day))
    with lk.staging(spark, lake) as stage:
        responses = stage(asked, "responses")
        requests = stage(request_audit(responses).select(*REQUEST_KEY, "complete"), "requests")
        rows = stage(page_objects(counted_pages(responses)).where("event_key is not null").join(
            requests.where("complete"), REQUEST_KEY, "left_semi"), "rows")
        missing = stage(_missing_views(lk.read_raw(spark, lake), rows.select(*VIEW).distinct()), "missing")
        new = stage(rows.join(missing, VIEW, "left_semi").withColumn("event_date", F.col("start_date"))
                    .select(RAW_EVENT_COLUMNS), "new")

        views = (rows.select(*REQUEST_KEY, "event_key").distinct()
                 .join(missing.withColumn("missing", F.lit(1)), VIEW, "left").groupBy(*REQUEST_KEY)
                 .agg(F.count("*").alias("api_views"), F.count("missing").alias("missing_views")))
        counts = [F.when(F.col("complete"), F.coalesce(c, F.lit(0))).alias(c) for c in ("api_views", "missing_views")]
        outcome = (F.when(~F.col("complete"), "unreachable").when(F.col("missing_views") > 0, "repaired")
                   .otherwise("whole"))
        report = f"{lake.table('gap_repairs')}/{lk.new_version()}"
        requests.join(views, REQUEST_KEY, "left").select(
            *REQUEST_KEY, outcome.alias("outcome"), *counts).write.parquet(report)
        _land(spark, lake, new, table, maintain)
    return spark.read.parquet(report)


def _land(spark: SparkSession, lake: lk.Lake, new: DataFrame, table: str | None,
          maintain: Callable[[list], None] | None) -> None:
    """Append raw rows to their days and rebuild every curated date they reach."""
    open_days, open_dates = lk.open_change(spark, lake)
    touched = new.select("event_date", utc_date(parse_event_time("event_timestamp")).alias("utc")).distinct().collect()
    days = sorted({r.event_date for r in touched} | open_days)
    dates = sorted({r.utc for r in touched if r.utc} | open_dates)
    if not days and not dates:
        return
    lk.begin_change(spark, lake, days, dates)
    lk.append_raw(new, lake)
    lk.write_landings(lk.read_raw(spark, lake, days), lake)
    event_loads.rebuild_dates(spark, lake, dates)
    if table:
        register_event_partitions(spark, table, dates)
    if maintain:
        maintain(dates)
    lk.end_change(spark, lake)
