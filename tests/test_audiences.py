"""Shared audiences and concurrent viewers, against DuckDB and hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest

from playlytics.operators import audiences
from playlytics.operators.audiences import CHANNEL_AUDIENCE_OVERLAP_SQL
from playlytics.operators.concurrency import PEAK_CONCURRENT_VIEWERS_SQL, peak_concurrent_viewers
from playlytics.plans import jobs, lake_jobs
from playlytics.session import work_root
from tests.compare import assert_same_rows

EVENTS = "event_date DATE, media_id STRING, visitor_id STRING, watched_percent DOUBLE, event_timestamp TIMESTAMP"


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [(lake_jobs.channel_audience_overlap, CHANNEL_AUDIENCE_OVERLAP_SQL),
                                     (jobs.peak_concurrent_viewers, PEAK_CONCURRENT_VIEWERS_SQL)],
                         ids=["channel_audience_overlap", "peak_concurrent_viewers"])
def test_matches_duckdb_statement(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def test_stored_audiences_answer_any_span(spark):
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = lambda day, plays: spark.createDataFrame([(day, m, v, 0.5, None) for m, v in plays], EVENTS)
    media = spark.createDataFrame([("m1", "A"), ("m2", "A"), ("m3", "a"), ("m4", "B")], "media_id STRING, channel STRING")
    folder = work_root(spark, "audiences")
    audiences.create_store(spark, folder)
    assert audiences.channel_overlap(spark, folder).collect() == []
    audiences.store_days(rows(first, [("m1", "x"), ("m2", "x"), ("m3", "x"), ("m1", "y"), ("m4", None)]), media, folder)
    second_day = rows(second, [("m3", "y"), ("m1", "x"), ("m4", "z"), ("unknown", "x")])
    for _ in range(2):  # a repeated load changes nothing
        audiences.store_days(second_day, media, folder)

    def overlap(*span):
        return sorted(map(tuple, audiences.channel_overlap(spark, folder, *span).collect()))

    assert overlap(first, first) == [("A", "a", 2, 1, 1, 0.5)]
    assert overlap(second, second) == [("A", "B", 1, 1, 0, 0.0), ("A", "a", 1, 1, 0, 0.0), ("B", "a", 1, 1, 0, 0.0)]
    assert overlap() == [("A", "B", 2, 1, 0, 0.0), ("A", "a", 2, 2, 2, 1.0), ("B", "a", 1, 2, 0, 0.0)]


def test_peak_counts_visitors_once_and_across_midnight(spark):
    at = lambda text: dt.datetime.fromisoformat(f"{text}+00:00")
    media = spark.createDataFrame([("m", 7200.0), ("short", 0.9), ("n", None)], "media_id STRING, duration DOUBLE")
    events = spark.createDataFrame([(None, m, v, w, at(t)) for m, v, w, t in [
        ("m", "x", 1.0, "2024-01-02 00:30:00"),   # from 22:30
        ("m", "x", 0.5, "2024-01-02 00:10:00"),   # overlaps the same visitor's
        ("m", "y", 0.25, "2024-01-02 00:20:00"),  # from 23:50
        ("m", "z", 0.25, "2024-01-01 23:50:00"),  # leaves as y starts
        ("m", None, 1.0, "2024-01-02 00:30:00"), ("n", "w", 1.0, "2024-01-02 00:30:00"),
        ("short", "w", 1.0, "2024-01-03 00:30:00")]], EVENTS)
    got = peak_concurrent_viewers(events, media).selectExpr("event_date", "peak_viewers", "string(peak_at)").collect()
    assert sorted(map(tuple, got)) == [(dt.date(2024, 1, 1), 2, "2024-01-01 23:20:00"),
                                       (dt.date(2024, 1, 2), 2, "2024-01-02 00:00:00")]
