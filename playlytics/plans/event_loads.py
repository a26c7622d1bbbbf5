"""Event loads: bulk history load, full backfill, daily load and restartable catch-up.

* The bulk load lands the undated full-history requests as raw JSON lines by the date
  written in each event's time.
* The backfill rebuilds the whole curated table from a raw set.
* The daily load lands one requested day and rewrites exactly the curated UTC dates that
  day's old and new rows touch. It finds the other raw folders holding those dates in the
  landing index, so it re-reads a few folders rather than the raw history.
* The catch-up runs daily loads for a range of days in order, records each outcome, and
  resumes after the last day it loaded.

No rows pass through the driver: the driver only sees per-request completeness flags and
short lists of dates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlytics import schemas
from playlytics.functions import parse_event_time, utc_date, written_date
from playlytics.operators.curate import curate_events, timestamp_rejects
from playlytics.plans import compaction
from playlytics.plans import lake as lk
from playlytics.plans.catalog import register_event_partitions
from playlytics.sources.event_pages import counted_pages, page_objects, request_audit
from playlytics.sources.event_pages import COUNTED_PAGES_CTE


class IncompleteRequests(RuntimeError):
    """Some API request of the load has a missing page or never reached a short page."""


def _require_complete(pages: DataFrame) -> None:
    incomplete = request_audit(pages).where(~F.col("complete"))
    if incomplete.limit(1).count() > 0:
        sample = [r.media_id for r in incomplete.select("media_id").limit(5).collect()]
        raise IncompleteRequests(f"incomplete API requests, e.g. for media {sample}")


def _raw_columns(objects: DataFrame, event_date) -> DataFrame:
    return objects.select("media_id", "visitor_id", "ip_address", "country", "event_key",
                          "watched_percent", "event_timestamp",
                          event_date.alias("event_date"))


# --- bulk load ------------------------------------------------------------------------

@dataclass
class BulkLoadResult:
    landed: DataFrame       # the rows landed, with their landed day
    rows_per_day: DataFrame  # rows landed per day
    rejects: DataFrame      # objects without a parseable time


def bulk_load(spark: SparkSession, pages: DataFrame, lake: lk.Lake) -> BulkLoadResult:
    """Land the objects of the undated requests as raw rows by the date in their time.

    Fails without writing when any request is incomplete. Replaces only the days
    present; objects whose time does not parse are quarantined, not landed.
    """
    undated = pages.where(F.col("start_date").isNull())
    _require_complete(undated)
    objects = page_objects(counted_pages(undated))
    rows = _raw_columns(objects, written_date("event_timestamp"))
    good = rows.where(F.col("event_date").isNotNull())
    bad = rows.where(F.col("event_date").isNull())
    lk.write_raw_days(good, lake)
    days = [r.event_date for r in good.select("event_date").distinct().collect()]
    landed = lk.read_raw(spark, lake, days)
    lk.write_landings(landed, lake)
    with lk.staging(spark, lake) as stage:
        # Requests loaded again replace their own quarantined rows and leave those of others.
        others = lk.read_rejects(spark, lake, "bulk_load").join(
            undated.select("media_id").distinct(), "media_id", "left_anti").drop("slot")
        rejects = stage(others.unionByName(timestamp_rejects(bad), allowMissingColumns=True), "rejects")
        lk.replace_rejects(spark, rejects, ["undated"], lake, "bulk_load")
    per_day = landed.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))
    return BulkLoadResult(landed, per_day, bad.drop("event_date"))


# --- backfill ---------------------------------------------------------------------------

def import_raw(raw: DataFrame, lake: lk.Lake) -> None:
    """Land an existing raw set (one row per line, with its landed day) into the lake."""
    lk.write_raw_days(raw, lake)
    lk.write_landings(raw, lake)


def start_events(spark: SparkSession, raw: DataFrame, lake: lk.Lake) -> None:
    """Land an existing raw set in a new lake and build its curated events.

    The raw tree then holds just these rows, so they are not parsed back from its lines.
    """
    import_raw(raw, lake)
    backfill(spark, raw, lake)


def backfill(spark: SparkSession, raw: DataFrame, lake: lk.Lake, table: str | None = None) -> list:
    """Rebuild the curated events table from the whole raw set; returns the days written.

    Replaces the table, quarantines lines whose time does not parse, and registers every
    partition written when a catalog ``table`` is given.
    """
    compaction.finish(spark, lake)
    lk.write_curated(curate_events(raw), lake, replace_all=True)
    lk.write_rejects(timestamp_rejects(raw), lake, "events")
    days = sorted(r.event_date for r in
                  lk.read_curated(spark, lake).select("event_date").distinct().collect())
    if table:
        register_event_partitions(spark, table)
    return days


# --- daily load -------------------------------------------------------------------------

@dataclass
class DailyLoadResult:
    load_date: dt.date
    outcome: str                 # 'loaded' or 'empty'
    raw_rows: int
    rewritten_dates: list


def daily_rows(pages: DataFrame, day: dt.date) -> DataFrame:
    """Raw rows of the requests for ``day``: every object, landed under that day."""
    dated = pages.where(F.col("start_date") == F.lit(day))
    return _raw_columns(page_objects(counted_pages(dated)), F.lit(day).cast("date"))


def _utc_dates(df: DataFrame) -> set:
    return {r[0] for r in df.collect() if r[0] is not None}


def daily_load(spark: SparkSession, pages: DataFrame, lake: lk.Lake, run_date: dt.date,
               table: str | None = None, maintain: Callable[[list], None] | None = None) -> DailyLoadResult:
    """Load the day before ``run_date``: land its raw rows and update the curated table.

    Fails without writing when a request for the day is incomplete; changes nothing when
    the day holds no events. Otherwise the raw day is replaced by exactly the fetched
    rows, and every curated UTC date that the day's old or new rows reach is rebuilt from
    all raw rows of that date, so the table equals a backfill over the new raw set.
    ``maintain`` brings tables built from the curated events up to date for the dates
    rewritten. A load that was interrupted at any point is made good by the next one.
    """
    day = run_date - dt.timedelta(days=1)
    dated = pages.where(F.col("start_date") == F.lit(day))
    _require_complete(dated)
    rows = daily_rows(pages, day)
    n = rows.count()
    open_days, open_dates = lk.open_change(spark, lake)
    if n == 0 and not open_dates:
        return DailyLoadResult(day, "empty", 0, [])
    if open_days:  # an interrupted load may have replaced raw days but not their index
        lk.write_landings(lk.read_raw(spark, lake, sorted(open_days)), lake)

    landings = lk.read_landings(spark, lake)
    old_dates = _utc_dates(landings.where(F.col("event_date") == F.lit(day))
                           .select("utc_date").distinct()) if n else set()
    new_dates = _utc_dates(rows.select(utc_date(parse_event_time("event_timestamp"))).distinct())
    affected = sorted(old_dates | new_dates | open_dates)
    if n:
        lk.begin_change(spark, lake, [day], affected)
        lk.write_raw_days(rows, lake)
        lk.write_landings(lk.read_raw(spark, lake, [day]), lake)
    rebuild_dates(spark, lake, affected)
    if table:
        register_event_partitions(spark, table, affected)
    if maintain:
        maintain(affected)
    lk.end_change(spark, lake)
    return DailyLoadResult(day, "loaded" if n else "empty", n, affected)


def rebuild_dates(spark: SparkSession, lake: lk.Lake, dates: list, landed: DataFrame | None = None,
                  landed_days: list | None = None) -> None:
    """Recompute the curated rows of the given UTC dates from every raw folder holding them.

    ``landed`` are all rows of the folders ``landed_days``, if a caller that has just written
    these still holds them; their lines are then not parsed again.
    """
    if not dates:
        return
    compaction.finish(spark, lake)
    index = lk.read_landings(spark, lake).where(F.col("utc_date").isin(dates))
    sources = sorted({r.event_date for r in index.select("event_date").distinct().collect()})
    present = {r.utc_date for r in index.where(F.col("rows") > 0)
               .select("utc_date").distinct().collect()}
    if sources:
        held = set(landed_days or []) if landed is not None else set()
        others = [day for day in sources if day not in held]
        raw = lk.read_raw(spark, lake, others) if others or not held else None
        if held:
            landed = landed.select(schemas.RAW_EVENT_COLUMNS)
            raw = landed if raw is None else raw.unionByName(landed)
        curated = curate_events(raw).where(F.col("event_date").isin(dates))
        lk.write_curated(curated, lake, replace_all=False)
    lk.clear_curated_days(spark, lake, [d for d in dates if d not in present])


# --- catch-up -------------------------------------------------------------------------

LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("load_date", T.DateType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("raw_rows", T.LongType()),
])


def _load_log(spark: SparkSession, lake: lk.Lake) -> dict:
    path = f"{lake.state}/daily_loads"
    if not lk._exists(spark, path):
        return {}
    return {r.load_date: (r.outcome, r.raw_rows)
            for r in spark.read.schema(LOAD_LOG_SCHEMA).parquet(path).collect()}


def _record(spark: SparkSession, lake: lk.Lake, day: dt.date, outcome: str, rows: int) -> None:
    (spark.createDataFrame([(day, outcome, rows)], LOAD_LOG_SCHEMA)
     .write.mode("append").parquet(f"{lake.state}/daily_loads"))


def catchup(spark: SparkSession, pages: DataFrame, lake: lk.Lake, first_day: dt.date,
            last_day: dt.date, table: str | None = None) -> DataFrame:
    """Run the daily load for every day from ``first_day`` to ``last_day`` in order.

    The first day with an incomplete request stops the run; it and later days are not
    loaded. Days already loaded by an earlier run are skipped and reported as they were.
    Returns one row per day: load_date, outcome ('loaded', 'empty', 'failed', 'not_run')
    and raw_rows.
    """
    done = _load_log(spark, lake)
    report, stopped = [], False
    day = first_day
    while day <= last_day:
        if day in done:
            outcome, rows = done[day]
        elif stopped:
            outcome, rows = "not_run", 0
        else:
            try:
                res = daily_load(spark, pages, lake, day + dt.timedelta(days=1), table)
                outcome, rows = res.outcome, res.raw_rows
                _record(spark, lake, day, outcome, rows)
            except IncompleteRequests:
                outcome, rows, stopped = "failed", 0, True
        report.append((day, outcome, int(rows)))
        day += dt.timedelta(days=1)
    return spark.createDataFrame(report, LOAD_LOG_SCHEMA)


# --- DuckDB statement of the same result -----------------------------------------
# An independent check for the tests: plain SQL over the input tables registered as
# views under their own names. Timestamps come back as UTC wall-clock values.


EVENTS_BULK_LOAD_SQL = "WITH " + COUNTED_PAGES_CTE + r""",
flat AS (
  SELECT media_id, o.visitor_key AS visitor_id, o.ip AS ip_address, o.country AS country,
         o.event_key AS event_key, o.percent_viewed AS watched_percent,
         o.received_at AS event_timestamp
  FROM (SELECT media_id, unnest(arr) AS o FROM objects WHERE start_date IS NULL)
)
SELECT *, CAST(substr(event_timestamp, 1, 10) AS DATE) AS event_date FROM flat
WHERE regexp_full_match(event_timestamp,
        '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
  AND try_cast(CASE WHEN regexp_matches(event_timestamp, '(Z|[+-]\d{2}:\d{2})$')
                    THEN event_timestamp ELSE event_timestamp || 'Z' END AS TIMESTAMPTZ)
      IS NOT NULL
"""
