"""The engagement tables over a few made-up events, with the expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from playlytics.functions.numeric import ratio_half_up
from playlytics.functions.timestamps import parse_offset_time
from playlytics.operators import engagement
from playlytics.schemas import CURATED_EVENTS

DAY, NEXT = dt.date(2024, 3, 1), dt.date(2024, 3, 2)


def _at(day, hour):
    return dt.datetime.combine(day, dt.time(hour), tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def events(spark):
    # Made-up visitors: v1 loads twice and plays once, v2 only loads, one viewer is anonymous.
    rows = [("m1", "v1", "e1", DAY, 9, 0.5, "1.1.1.1", "DE"), ("m1", "v1", "e2", DAY, 10, 0.01, "1.1.1.2", "FR"),
            ("m1", "v2", "e3", DAY, 9, 0.0, "2.2.2.2", None), ("m1", "v3", "e4", DAY, 9, None, None, "ES"),
            ("m1", None, "e5", NEXT, 9, 0.9, "3.3.3.3", "IT"), ("m2", "v2", "e6", NEXT, 9, 1.0, None, "PT")]
    named = [dict(media_id=m, visitor_id=v, event_key=k, event_date=d, event_timestamp=_at(d, h),
                  watched_percent=w, ip_address=ip, country=c) for m, v, k, d, h, w, ip, c in rows]
    return spark.createDataFrame([tuple(r[f] for f in CURATED_EVENTS.names) for r in named], CURATED_EVENTS)


def test_media_days_count_visitors(events):
    got = {(r.event_date, r.media_id): (r.unique_plays, r.unique_loads)
           for r in engagement.media_engagement_daily(events).collect()}
    assert got == {(DAY, "m1"): (1, 3), (NEXT, "m1"): (0, 0), (NEXT, "m2"): (1, 1)}


def test_visitor_days_count_events_and_watch_time(spark, events):
    # Plays and watch time belong to a known visitor; anonymous events only count as loads.
    media = spark.createDataFrame([("m1", 100.0), ("m2", None)], "media_id string, duration double")
    got = {(r.event_date, r.media_id, r.visitor_id): (r.unique_plays, r.unique_loads, r.play_rate, r.watch_time)
           for r in engagement.visitor_engagement_daily(events, media).collect()}
    assert got == {(DAY, "m1", "v1"): (1, 2, 0.5, 50.0), (DAY, "m1", "v2"): (0, 1, 0.0, 0.0),
                   (DAY, "m1", "v3"): (0, 1, 0.0, 0.0), (NEXT, "m1", None): (0, 1, 0.0, 0.0),
                   (NEXT, "m2", "v2"): (1, 1, 1.0, 0.0)}


def test_watch_time_sums_distinct_seconds_of_a_key_without_sorting(spark):
    # One made-up event key with three plays, two of them equally long, and a load.
    rows = [("m", "v", "e", w, _at(DAY, hour), None, None, DAY) for hour, w in enumerate([0.5, 0.5, 0.2, 0.0])]
    named = [dict(zip(["media_id", "visitor_id", "event_key", "watched_percent", "event_timestamp", "ip_address",
                       "country", "event_date"], r)) for r in rows]
    events = spark.createDataFrame([tuple(r[f] for f in CURATED_EVENTS.names) for r in named], CURATED_EVENTS)
    media = spark.createDataFrame([("m", 100.0)], "media_id string, duration double")
    daily = engagement.visitor_engagement_daily(events, media)
    assert [tuple(r) for r in daily.collect()] == [(DAY, "m", "v", 1, 1, 1.0, 70.0)]
    plan = daily._jdf.queryExecution().sparkPlan().toString()
    assert "ObjectHashAggregate" not in plan and "SortAggregate" not in plan


def test_visitor_info_is_the_latest_event(events):
    got = {r.visitor_id: (r.country, r.ip_address) for r in engagement.visitor_info(events).collect()}
    assert got == {"v1": ("FR", "1.1.1.2"), "v2": ("PT", None), "v3": ("ES", None), None: ("IT", "3.3.3.3")}


def test_ratio_of_very_large_sums(spark):
    big = spark.createDataFrame([(10 ** 18, 3 * 10 ** 18), (201, 400), (1, 0)], "a long, b long")
    assert [r[0] for r in big.select(ratio_half_up("a", "b", 3)).collect()] == [0.333, 0.503, None]


def test_version_time_with_a_trailing_newline_is_no_time(spark):
    rows = spark.createDataFrame([("2024-01-01T00:00:00Z\n",), ("2024-01-01T00:00:00Z",)], "t string")
    assert [r[0] is None for r in rows.select(parse_offset_time("t")).collect()] == [True, False]
