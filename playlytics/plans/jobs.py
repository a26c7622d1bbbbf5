"""Jobs over a folder of landed input tables.

Each job takes a session and the folder holding the input tables (``raw_events``,
``event_pages``, ``media_fetches``, ``media_stored``, ``channel_map``, one Parquet dataset
each) and returns a lazy DataFrame; nothing runs until the caller acts on it. Jobs that
must write tables (loads, backfills, catalog, refreshes) live in the neighbouring modules
and write below the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlytics.operators import (analytics, concurrency, curate, engagement, graph, media, media_versions,
                                  models, reports, sketches)
from playlytics.session import use_utc
from playlytics.sources import event_pages, tables


def curated_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated events: raw lines with parsed times, UTC days and repeats removed."""
    use_utc(spark)
    return curate.curate_events(tables.raw_events(spark, tables_dir))


def parsed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with parsed times, repeats included.

    Distinct counts and maxima are the same with and without repeats, so the jobs that need
    nothing else read this and save the shuffle that removes them.
    """
    use_utc(spark)
    return curate.parseable(tables.raw_events(spark, tables_dir))


def stored_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored raw media records after applying every media-API ingest run."""
    use_utc(spark)
    return media.media_ingest(tables.media_stored(spark, tables_dir),
                              tables.media_fetches(spark, tables_dir),
                              tables.channel_map(spark, tables_dir))


def media_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated media dimension built from the stored records.

    It is small and read by several joins, so it is materialised once in the shared
    checkpoint folder; its lineage (windows over every ingest run) is cut there.
    """
    return media.media_curate(stored_media(spark, tables_dir)).checkpoint(eager=True)


# --- curation ---------------------------------------------------------------------------

def events_dedup_visit_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return curate.curate_events_visit_key(tables.raw_events(spark, tables_dir))


def timestamp_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return curate.timestamp_rejects(tables.raw_events(spark, tables_dir))


def event_date_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return curate.event_date_rules(tables.raw_events(spark, tables_dir))


# --- engagement facts and dimension -----------------------------------------------------

def media_engagement_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.media_engagement_daily(parsed_events(spark, tables_dir))


def visitor_engagement_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.visitor_engagement_daily(curated_events(spark, tables_dir),
                                               media_dimension(spark, tables_dir))


def visitor_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.visitor_info(curated_events(spark, tables_dir))


# --- reports ----------------------------------------------------------------------------

def monthly_plays_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_plays_by_title(media_engagement_daily(spark, tables_dir),
                                          media_dimension(spark, tables_dir))


def play_rate_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.play_rate_by_channel(media_engagement_daily(spark, tables_dir),
                                        media_dimension(spark, tables_dir))


def top_countries_by_viewers(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return reports.top_countries_by_viewers(curated_events(spark, tables_dir), k)


def engagement_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.engagement_cube(parsed_events(spark, tables_dir), media_dimension(spark, tables_dir),
                                   visitor_info(spark, tables_dir))


# --- media ------------------------------------------------------------------------------

def media_doc_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return media.media_doc_flatten(tables.media_fetches(spark, tables_dir),
                                   tables.channel_map(spark, tables_dir))


def media_ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return media.media_ingest_audit(tables.media_stored(spark, tables_dir),
                                    tables.media_fetches(spark, tables_dir),
                                    tables.channel_map(spark, tables_dir))


def media_info_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return media.media_info_history(tables.media_stored(spark, tables_dir),
                                    tables.media_fetches(spark, tables_dir),
                                    tables.channel_map(spark, tables_dir))


def title_change_impact(spark: SparkSession, tables_dir: str, days: int = 14) -> DataFrame:
    return media_versions.title_change_impact(parsed_events(spark, tables_dir),
                                              media_info_history(spark, tables_dir), days)


# --- analytics --------------------------------------------------------------------------

def media_lifetime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = curated_events(spark, tables_dir)
    return analytics.media_lifetime_summary(
        events, engagement.visitor_engagement_daily(events, media_dimension(spark, tables_dir)))


def channel_daily_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.channel_daily_engagement(curated_events(spark, tables_dir),
                                              media_dimension(spark, tables_dir))


def country_daily_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = curated_events(spark, tables_dir)
    return analytics.country_daily_viewers(events, engagement.visitor_info(events))


def monthly_unique_viewers_by_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_unique_viewers_by_media(parsed_events(spark, tables_dir))


def top_media_by_monthly_plays(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return analytics.top_media_by_monthly_plays(media_engagement_daily(spark, tables_dir), k)


def audience_retention_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.audience_retention_curve(curated_events(spark, tables_dir))


def completion_rate_daily(spark: SparkSession, tables_dir: str,
                          threshold: float = 0.95) -> DataFrame:
    return analytics.completion_rate_daily(curated_events(spark, tables_dir), threshold)


def media_daily_watch_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.media_daily_watch_time(visitor_engagement_daily(spark, tables_dir))


def watch_time_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = curated_events(spark, tables_dir)
    daily = engagement.visitor_engagement_daily(events, media_dimension(spark, tables_dir))
    return analytics.watch_time_by_country(daily, engagement.visitor_info(events))


def hourly_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.hourly_engagement(curated_events(spark, tables_dir))


def new_vs_returning_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.new_vs_returning_daily(curated_events(spark, tables_dir))


def weekly_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.weekly_cohort_retention(curated_events(spark, tables_dir))


def viewer_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    return analytics.viewer_sessions(curated_events(spark, tables_dir), gap_minutes)


def media_next_play(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    return analytics.media_next_play(curated_events(spark, tables_dir), gap_minutes)


def rolling_7day_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rolling_7day_engagement(parsed_events(spark, tables_dir))


def heavy_visitors_daily(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return analytics.heavy_visitors_daily(curated_events(spark, tables_dir), k)


def shared_ip_visitors(spark: SparkSession, tables_dir: str, min_visitors: int = 10) -> DataFrame:
    return analytics.shared_ip_visitors(curated_events(spark, tables_dir), min_visitors)


def play_rate_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.play_rate_anomalies(media_engagement_daily(spark, tables_dir))


def first_play_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.first_play_latency(curated_events(spark, tables_dir))


def peak_concurrent_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concurrency.peak_concurrent_viewers(curated_events(spark, tables_dir), media_dimension(spark, tables_dir))


def visitor_country_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.visitor_country_history(curated_events(spark, tables_dir))


def raw_rows_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return analytics.raw_rows_per_day(tables.raw_events(spark, tables_dir))


def late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return analytics.late_landings(tables.raw_events(spark, tables_dir))


def data_quality_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return analytics.data_quality_daily(tables.raw_events(spark, tables_dir))


def media_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.media_coverage(curated_events(spark, tables_dir),
                                    media_dimension(spark, tables_dir))


def events_dedup_key_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    raw = tables.raw_events(spark, tables_dir)
    return analytics.events_dedup_key_disagreement(curate.curate_events(raw),
                                                   curate.curate_events_visit_key(raw))


# --- API pages --------------------------------------------------------------------------

def event_field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return event_pages.field_drift(tables.event_pages(spark, tables_dir))


def event_page_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event object of every counted API page response."""
    use_utc(spark)
    counted = event_pages.counted_pages(tables.event_pages(spark, tables_dir))
    return event_pages.page_objects(counted)


def event_page_request_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per API request: attempts, pages, events, completeness and pages needed."""
    use_utc(spark)
    return event_pages.request_audit(tables.event_pages(spark, tables_dir))


# --- approximate summaries ----------------------------------------------------------------

def approx_daily_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_daily_viewers(curated_events(spark, tables_dir))


def approx_monthly_viewers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = curated_events(spark, tables_dir)
    return sketches.approx_monthly_viewers_by_country(events, engagement.visitor_info(events))


def watch_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.watch_time_quantiles(curated_events(spark, tables_dir),
                                         media_dimension(spark, tables_dir))


def approx_top_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_top_visitors(curated_events(spark, tables_dir))


def approx_top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = curated_events(spark, tables_dir)
    return sketches.approx_top_countries(events, engagement.visitor_info(events))


# --- graphs -------------------------------------------------------------------------------

def visitor_identity_clusters(spark: SparkSession, tables_dir: str,
                              max_visitors: int = 50) -> DataFrame:
    return graph.visitor_identity_clusters(curated_events(spark, tables_dir), max_visitors)


def media_coview_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.media_coview_rank(curated_events(spark, tables_dir))


# --- models -------------------------------------------------------------------------------

def visitor_segments(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    return models.visitor_segments(curated_events(spark, tables_dir), k)


def play_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.play_propensity(curated_events(spark, tables_dir),
                                  media_dimension(spark, tables_dir))


def daily_loads_forecast(spark: SparkSession, tables_dir: str, horizon: int = 7) -> DataFrame:
    return models.daily_loads_forecast(media_engagement_daily(spark, tables_dir), horizon)


def visitor_return_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores, _ = models.visitor_return(curated_events(spark, tables_dir))
    return scores


def media_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return models.media_recommendations(curated_events(spark, tables_dir), k)
