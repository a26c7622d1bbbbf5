"""Analytics and page jobs agree with their DuckDB statements on the small and odd tables."""

from __future__ import annotations

import datetime as dt

import pytest

from playlytics.operators import analytics
from playlytics.operators.analytics import (AUDIENCE_RETENTION_CURVE_SQL,
                                            CHANNEL_DAILY_ENGAGEMENT_SQL,
                                            COMPLETION_RATE_DAILY_SQL,
                                            COUNTRY_DAILY_VIEWERS_SQL, DATA_QUALITY_DAILY_SQL,
                                            EVENTS_DEDUP_KEY_DISAGREEMENT_SQL,
                                            FIRST_PLAY_LATENCY_SQL, HEAVY_VISITORS_DAILY_SQL,
                                            HOURLY_ENGAGEMENT_SQL, LATE_LANDINGS_SQL,
                                            MEDIA_COVERAGE_SQL, MEDIA_DAILY_WATCH_TIME_SQL,
                                            MEDIA_LIFETIME_SUMMARY_SQL, MEDIA_NEXT_PLAY_SQL,
                                            MONTHLY_UNIQUE_VIEWERS_BY_MEDIA_SQL,
                                            NEW_VS_RETURNING_DAILY_SQL,
                                            PLAY_RATE_ANOMALIES_SQL, RAW_ROWS_PER_DAY_SQL,
                                            ROLLING_7DAY_ENGAGEMENT_SQL,
                                            SHARED_IP_VISITORS_SQL,
                                            TOP_MEDIA_BY_MONTHLY_PLAYS_SQL,
                                            VIEWER_SESSIONS_SQL, VISITOR_COUNTRY_HISTORY_SQL,
                                            WATCH_TIME_BY_COUNTRY_SQL,
                                            WEEKLY_COHORT_RETENTION_SQL)
from playlytics.operators.curate import EVENTS_DEDUP_VISIT_KEY_SQL, EVENT_DATE_RULES_SQL
from playlytics.plans.lake_jobs import PARTITION_MANIFEST_SQL
from playlytics.sources.event_pages import EVENT_PAGE_FLATTEN_SQL, EVENT_PAGE_REQUEST_AUDIT_SQL
from playlytics.plans import jobs, lake_jobs
from tests.compare import assert_same_rows

CASES = [
    (jobs.events_dedup_visit_key, EVENTS_DEDUP_VISIT_KEY_SQL),
    (jobs.event_date_rules, EVENT_DATE_RULES_SQL),
    (jobs.late_landings, LATE_LANDINGS_SQL),
    (jobs.data_quality_daily, DATA_QUALITY_DAILY_SQL),
    (jobs.raw_rows_per_day, RAW_ROWS_PER_DAY_SQL),
    (jobs.events_dedup_key_disagreement, EVENTS_DEDUP_KEY_DISAGREEMENT_SQL),
    (jobs.hourly_engagement, HOURLY_ENGAGEMENT_SQL),
    (jobs.completion_rate_daily, COMPLETION_RATE_DAILY_SQL),
    (jobs.audience_retention_curve, AUDIENCE_RETENTION_CURVE_SQL),
    (jobs.monthly_unique_viewers_by_media, MONTHLY_UNIQUE_VIEWERS_BY_MEDIA_SQL),
    (jobs.top_media_by_monthly_plays, TOP_MEDIA_BY_MONTHLY_PLAYS_SQL),
    (jobs.channel_daily_engagement, CHANNEL_DAILY_ENGAGEMENT_SQL),
    (jobs.country_daily_viewers, COUNTRY_DAILY_VIEWERS_SQL),
    (jobs.new_vs_returning_daily, NEW_VS_RETURNING_DAILY_SQL),
    (jobs.weekly_cohort_retention, WEEKLY_COHORT_RETENTION_SQL),
    (jobs.heavy_visitors_daily, HEAVY_VISITORS_DAILY_SQL),
    (jobs.shared_ip_visitors, SHARED_IP_VISITORS_SQL),
    (jobs.first_play_latency, FIRST_PLAY_LATENCY_SQL),
    (jobs.viewer_sessions, VIEWER_SESSIONS_SQL),
    (jobs.media_next_play, MEDIA_NEXT_PLAY_SQL),
    (jobs.visitor_country_history, VISITOR_COUNTRY_HISTORY_SQL),
    (jobs.rolling_7day_engagement, ROLLING_7DAY_ENGAGEMENT_SQL),
    (jobs.play_rate_anomalies, PLAY_RATE_ANOMALIES_SQL),
    (jobs.media_daily_watch_time, MEDIA_DAILY_WATCH_TIME_SQL),
    (jobs.watch_time_by_country, WATCH_TIME_BY_COUNTRY_SQL),
    (jobs.media_lifetime_summary, MEDIA_LIFETIME_SUMMARY_SQL),
    (jobs.media_coverage, MEDIA_COVERAGE_SQL),
    (jobs.event_page_flatten, EVENT_PAGE_FLATTEN_SQL),
    (jobs.event_page_request_audit, EVENT_PAGE_REQUEST_AUDIT_SQL),
    (lake_jobs.partition_manifest, PARTITION_MANIFEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_duckdb_statement(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def test_rolling_engagement_takes_windows_of_any_length(spark):
    # Made-up views: one visitor comes back, the other never plays.
    rows = [("m", "a", 1, 0.0), ("m", "a", 3, 0.5), ("m", "b", 3, 0.0), ("m", None, 6, 0.9)]
    events = spark.createDataFrame([(m, v, dt.date(2024, 1, d), w) for m, v, d, w in rows],
                                   "media_id string, visitor_id string, event_date date, watched_percent double")

    def counts(days):
        return [tuple(r)[2:] for r in analytics.rolling_7day_engagement(events, days).orderBy("event_date").collect()]

    assert counts(2) == [(1, 0), (1, 0), (2, 1), (2, 1), (0, 0), (0, 0)]
    assert counts(2_000_000_000) == [(1, 0), (1, 0), (2, 1), (2, 1), (2, 1), (2, 1)]
