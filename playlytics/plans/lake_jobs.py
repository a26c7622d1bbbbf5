"""Write-side jobs over a folder of landed input tables.

Each job builds a lake in a fresh folder below the session's shared checkpoint folder,
lands the given raw tables there (as an existing deployment would already have them),
runs the load, refresh or publication, and returns what it stored, read back from the
written files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.operators import audiences, engagement, media_versions
from playlytics.plans import (catalog, erasure, event_loads, gap_repair, jobs, media_loads, refresh,
                              report_updates)
from playlytics.plans import lake as lk
from playlytics.session import use_utc, work_root
from playlytics.sources import tables
from playlytics.sources.event_pages import request_audit
from playlytics.operators.curate import CURATED_EVENTS_CTE

NAMESPACE = "media_analytics"


def new_lake(spark: SparkSession, job: str) -> lk.Lake:
    use_utc(spark)
    return lk.Lake(work_root(spark, job))


def seeded_lake(spark: SparkSession, tables_dir: str, job: str) -> lk.Lake:
    """A lake holding the given raw events, their curated table and the media dimension."""
    lake = new_lake(spark, job)
    event_loads.start_events(spark, tables.raw_events(spark, tables_dir), lake)
    media_loads.seed_store(tables.media_stored(spark, tables_dir), lake)
    media_loads.ingest(spark, tables.media_fetches(spark, tables_dir),
                       tables.channel_map(spark, tables_dir), lake)
    media_loads.curate(spark, lake)
    return lake


def _events_table(spark: SparkSession, lake: lk.Lake) -> str:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {NAMESPACE}")
    name = f"{NAMESPACE}.events"
    catalog.declare_table(spark, name, catalog.EVENTS_DDL, lake.curated_events, "event_date")
    return name


def events_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the curated events table from the raw events; returns the written table."""
    lake = new_lake(spark, "events_backfill")
    raw = tables.raw_events(spark, tables_dir)
    event_loads.backfill(spark, raw, lake)
    catalog.register_event_partitions(spark, _events_table(spark, lake))
    return lk.read_curated(spark, lake)


def events_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every curated event with its media's metadata at that moment, by day."""
    lake = new_lake(spark, "events_enriched")
    rows = media_versions.events_enriched(jobs.curated_events(spark, tables_dir),
                                          jobs.media_info_history(spark, tables_dir))
    lk.write_by_day(rows, lake.table("events_enriched"))
    return spark.read.schema(rows.schema).parquet(lake.table("events_enriched")).select(rows.columns)


def partition_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day partitions a backfill writes, with events and first and last event times."""
    lake = new_lake(spark, "partition_manifest")
    event_loads.backfill(spark, tables.raw_events(spark, tables_dir), lake)
    curated = lk.read_curated(spark, lake)
    return (curated.groupBy("event_date")
            .agg(F.count(F.lit(1)).cast("long").alias("events"),
                 F.min("event_timestamp").alias("first_event"),
                 F.max("event_timestamp").alias("last_event")))


def events_bulk_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the undated full-history API requests as raw rows; returns the rows landed."""
    lake = new_lake(spark, "events_bulk_load")
    result = event_loads.bulk_load(spark, tables.event_pages(spark, tables_dir), lake)
    return result.landed


def loadable_days(pages: DataFrame) -> list:
    """Requested days whose API requests are all complete, oldest first."""
    audit = request_audit(pages.where(F.col("start_date").isNotNull()))
    days = audit.groupBy("start_date").agg(F.min(F.col("complete").cast("int")).alias("ok"))
    return sorted(r.start_date for r in days.where("ok = 1").collect())


def next_run_date(pages: DataFrame) -> dt.date | None:
    """The run date that loads the latest loadable day; None without such a day."""
    days = loadable_days(pages)
    return days[-1] + dt.timedelta(days=1) if days else None


def requested_days(pages: DataFrame) -> list:
    return sorted(r.start_date for r in pages.where(F.col("start_date").isNotNull())
                  .select("start_date").distinct().collect())


def events_daily_load(spark: SparkSession, tables_dir: str,
                      run_date: dt.date | None = None) -> DataFrame:
    """Daily load of the day before ``run_date`` (by default the latest loadable day, if any);
    returns the curated events table afterwards."""
    pages = tables.event_pages(spark, tables_dir)
    run_date = run_date or next_run_date(pages)
    lake = seeded_lake(spark, tables_dir, "events_daily_load")
    if run_date:
        event_loads.daily_load(spark, pages, lake, run_date, _events_table(spark, lake))
    return lk.read_curated(spark, lake)


def events_daily_catchup(spark: SparkSession, tables_dir: str, first_day: dt.date | None = None,
                         last_day: dt.date | None = None) -> DataFrame:
    """Daily loads for every day of a range (by default every requested day), in order."""
    pages = tables.event_pages(spark, tables_dir)
    days = requested_days(pages)
    first_day = first_day or days[0]
    last_day = last_day or days[-1]
    lake = seeded_lake(spark, tables_dir, "events_daily_catchup")
    return event_loads.catchup(spark, pages, lake, first_day, last_day,
                               _events_table(spark, lake))


def events_gap_repair(spark: SparkSession, tables_dir: str, first_day: dt.date | None = None,
                      last_day: dt.date | None = None) -> DataFrame:
    """Land the views that the API has and the raw events lack, for a range of requested days (by
    default all), and update the curated events; returns the outcome per request."""
    lake = new_lake(spark, "events_gap_repair")
    event_loads.start_events(spark, tables.raw_events(spark, tables_dir), lake)
    return gap_repair.repair_gaps(spark, tables.event_pages(spark, tables_dir), lake, first_day, last_day,
                                  _events_table(spark, lake))


def channel_audience_overlap(spark: SparkSession, tables_dir: str, first_day: dt.date | None = None,
                             last_day: dt.date | None = None) -> DataFrame:
    """Store every channel's daily audience, then count the viewers that each two channels share
    in a span of days (by default all)."""
    folder = new_lake(spark, "channel_audience_overlap").table("channel_audiences")
    audiences.create_store(spark, folder)
    audiences.store_days(jobs.parsed_events(spark, tables_dir), jobs.media_dimension(spark, tables_dir), folder)
    return audiences.channel_overlap(spark, folder, first_day, last_day)


def daily_vs_backfill_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, rows of the table built by daily loads against one backfill, and the rows
    found in only one of them."""
    pages = tables.event_pages(spark, tables_dir)
    days = requested_days(pages)
    lake = seeded_lake(spark, tables_dir, "daily_vs_backfill_reconcile")
    event_loads.catchup(spark, pages, lake, days[0], days[-1])
    daily = lk.read_curated(spark, lake)
    base = new_lake(spark, "daily_vs_backfill_reconcile_base")
    event_loads.backfill(spark, tables.raw_events(spark, tables_dir), base)
    full = lk.read_curated(spark, base)

    def per_date(df, name):
        return df.groupBy("event_date").agg(F.count(F.lit(1)).alias(name))

    out = (per_date(daily, "rows_daily")
           .join(per_date(full, "rows_backfill"), "event_date", "full")
           .join(per_date(daily.exceptAll(full), "only_daily"), "event_date", "left")
           .join(per_date(full.exceptAll(daily), "only_backfill"), "event_date", "left"))
    return out.select("event_date", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                      for c in ["rows_daily", "rows_backfill", "only_daily",
                                                "only_backfill"]])


def media_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the recorded media-API runs to the stored media; returns the store."""
    lake = new_lake(spark, "media_ingest")
    media_loads.seed_store(tables.media_stored(spark, tables_dir), lake)
    return media_loads.ingest(spark, tables.media_fetches(spark, tables_dir),
                              tables.channel_map(spark, tables_dir), lake)


def media_curate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest, then rebuild and declare the curated media dimension; returns it."""
    lake = new_lake(spark, "media_curate")
    media_loads.seed_store(tables.media_stored(spark, tables_dir), lake)
    media_loads.ingest(spark, tables.media_fetches(spark, tables_dir),
                       tables.channel_map(spark, tables_dir), lake)
    curated = media_loads.curate(spark, lake)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {NAMESPACE}")
    name = f"{NAMESPACE}.media_info"
    catalog.declare_table(spark, name, catalog.MEDIA_INFO_DDL, lake.media_info)
    spark.sql(f"REFRESH TABLE {name}")
    return curated


def catalog_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill and curate into a lake, then publish tables and views; returns row counts."""
    lake = seeded_lake(spark, tables_dir, "catalog_publish")
    return catalog.publish(spark, NAMESPACE, lake.curated_events, lake.media_info)


def reports_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute and store the three dashboard reports; returns rows stored per report."""
    lake = seeded_lake(spark, tables_dir, "reports_refresh")
    events = lk.read_curated(spark, lake)
    media = spark.read.parquet(lake.media_info)
    return refresh.refresh_reports(spark, events, engagement.media_engagement_daily(events),
                                   media, f"{lake.root}/reports", NAMESPACE)


def engagement_incremental_refresh(spark: SparkSession, tables_dir: str,
                                   run_date: dt.date | None = None) -> DataFrame:
    """Store the daily engagement tables, run a daily load, and refresh only the dates it
    changed; returns the stored media engagement table."""
    pages = tables.event_pages(spark, tables_dir)
    if run_date is None:
        run_date = loadable_days(pages)[-1] + dt.timedelta(days=1)
    lake = seeded_lake(spark, tables_dir, "engagement_incremental_refresh")
    media = spark.read.parquet(lake.media_info)
    refresh.write_engagement(lk.read_curated(spark, lake), media, lake)
    event_loads.daily_load(spark, pages, lake, run_date, maintain=lambda dates:
                           refresh.refresh_engagement_dates(spark, lake, media, dates))
    return refresh.read_media_daily(spark, lake)


def reports_daily_update(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Store the dashboard reports, run a daily load (by default of the latest requested day),
    update the reports from the changed days alone; returns the report lines that moved."""
    pages = tables.event_pages(spark, tables_dir)
    run_date = run_date or requested_days(pages)[-1] + dt.timedelta(days=1)
    lake = seeded_lake(spark, tables_dir, "reports_daily_update")
    media = spark.read.parquet(lake.media_info)
    report_updates.store_days(spark, lake)
    report_updates.store_reports(spark, lake, media, NAMESPACE)
    return report_updates.update_reports(spark, pages, lake, run_date, media, NAMESPACE)


def erasure_requests_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work through the log of erasure requests: remove each visitor's data up to the request
    from every stored table; returns what went per request, without naming visitors."""
    lake = seeded_lake(spark, tables_dir, "erasure_requests_run")
    media = spark.read.parquet(lake.media_info)
    refresh.write_engagement(lk.read_curated(spark, lake), media, lake)
    return erasure.erase_requested(spark, lake, tables.erasure_requests(spark, tables_dir), lambda dates:
                                   refresh.refresh_engagement_dates(spark, lake, media, dates))


# --- DuckDB statement of the same result -----------------------------------------
# An independent check for the tests: plain SQL over the input tables registered as
# views under their own names. Timestamps come back as UTC wall-clock values.


PARTITION_MANIFEST_SQL = "WITH " + CURATED_EVENTS_CTE + r"""
SELECT event_date, COUNT(*) AS events, MIN(event_timestamp) AS first_event,
       MAX(event_timestamp) AS last_event
FROM events GROUP BY event_date
"""
