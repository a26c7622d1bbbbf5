"""Events with the metadata of their time, the engagement cube and the field profile, on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import json

from playlytics import schemas
from playlytics.operators import engagement, media_versions
from playlytics.sources.event_pages import field_drift

EVENT = "media_id string, visitor_id string, event_key string, watched_percent double, " \
        "event_timestamp timestamp, ip_address string, country string, event_date date"
VERSION = "media_id string, name string, url string, channel string, duration double, " \
          "updated_at string, valid_from timestamp, valid_to timestamp"


def _at(month, day, hour=0):
    return dt.datetime(2024, month, day, hour, tzinfo=dt.timezone.utc)


def _events(spark, rows):
    return spark.createDataFrame([(m, v, f"e{i}", w, t, None, c, t.date()) for i, (m, v, w, t, c) in enumerate(rows)], EVENT)


def _history(spark):
    return spark.createDataFrame([
        ("a", "Old", "u", "Web", 100.0, "", None, _at(3, 10)),
        ("a", "New", "u", "Web", 200.0, "2024-03-09T00:00:00Z", _at(3, 10), _at(3, 20)),
        ("a", "New", "u", "Mail", None, "", _at(3, 20), None),
        ("b", "Late", None, "Web", 10.0, "", _at(3, 15), None)], VERSION)


def test_events_take_the_version_of_their_time(spark):
    events = _events(spark, [("a", "x", 0.5, _at(3, 9, 23), "DE"), ("a", "x", 0.5, _at(3, 10), "DE"),
                             ("a", None, 0.5, _at(3, 25), None), ("b", "x", 0.01, _at(3, 1), "DE"),
                             ("c", "x", None, _at(3, 1), "DE")])
    rows = media_versions.events_enriched(events, _history(spark)).orderBy("event_key").collect()
    assert [(r.name, r.channel, r.duration, r.is_play, r.watch_seconds) for r in rows] == [
        ("Old", "Web", 100.0, True, 50.0), ("New", "Web", 200.0, True, 100.0), ("New", "Mail", None, True, 0.0),
        ("Late", "Web", 10.0, False, 0.0), (None, None, None, False, 0.0)]


def test_title_changes_compare_the_days_around_them(spark):
    events = _events(spark, [("a", "x", 0.5, _at(3, 8), "DE"), ("a", "y", 0.0, _at(3, 8), "DE"),
                             ("a", "x", 0.0, _at(3, 9), "DE"), ("a", None, 0.9, _at(3, 9), "DE"),
                             ("a", "z", 0.9, _at(3, 11), "DE"), ("b", "x", 0.9, _at(3, 9), "DE")])
    rows = media_versions.title_change_impact(events, _history(spark), days=2).collect()
    assert [tuple(r)[3:] for r in rows] == [(True, False, 2, 1, 0.5, 1, 0, 0.0)]
    empty = media_versions.title_change_impact(events.limit(0), _history(spark)).first()
    assert tuple(empty)[5:] == (0, 0, None, 0, 0, None)


def test_fields_are_profiled_by_day_and_type(spark):
    day = dt.date(2024, 3, 1)
    body = '[{"k": 1, "p": 1.0, "s": "1"}, {"k": null, "p": 1e2, "o": {"x": []}}, {"k": true, "p": 0, "s": []}]'
    page = lambda start, n, status, text: ("m", start, start, n, 100, _at(3, 2), status, text)
    pages = spark.createDataFrame([page(day, 1, 200, body), page(None, 1, 200, json.dumps([{"k": 12345678901234567890}])),
                                   page(day, 2, 500, "error"), page(dt.date(2024, 3, 2), 1, 200, "[]")], schemas.EVENT_PAGES)
    got = {tuple(r) for r in field_drift(pages).collect()}
    assert got == {(day, f, t, n, 3) for f, t, n in [
        ("k", "integer", 1), ("k", "null", 1), ("k", "boolean", 1), ("p", "decimal", 2), ("p", "integer", 1),
        ("s", "string", 1), ("s", "array", 1), ("s", "missing", 1), ("o", "object", 1), ("o", "missing", 2)]} | {
        (None, "k", "integer", 1, 1)} | {(None, f, "missing", 1, 1) for f in "pso"}
