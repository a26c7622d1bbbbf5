"""Broken lines of the raw tree: kept as text, counted, and never a cost to their neighbours."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from playlytics.plans import lake as lk
from playlytics.plans import lake_jobs, salvage
from tests.compare import counted


def test_broken_lines_are_kept_and_whole_ones_loaded(spark):
    """All lines are made up; the broken ones are deliberately corrupted."""
    lake = lake_jobs.new_lake(spark, "salvage_test")
    good = '{"media_id":"m1","event_key":"k%d","watched_percent":0.5,"event_timestamp":"2024-05-0%dT23:30:00-01:00"}'
    broken = [good[:-1] % (3, 1), (good % (4, 1)) + (good % (5, 1)), (good % (6, 1)) + " x", "[1]", "null", "", "é{", '{"media_id":"m']
    whole = [good % (1, 1), good % (1, 1), good % (2, 1), '{"media_id":"m2","event_timestamp":"N/A"}', "{}",
             '{"media_id":"m3","watched_percent":"much","event_timestamp":"2024-05-01 10:00:00","new_field":{"a":[1]}}']
    days = {dt.date(2024, 5, 1): whole + broken, dt.date(2024, 5, 2): [good % (9, 2)], dt.date(2024, 5, 3): ["{"]}
    lines = [(line, day) for day, lines in days.items() for line in lines]
    spark.createDataFrame(lines, "value STRING, event_date DATE").write.partitionBy("event_date").text(lake.raw_events)
    for _ in range(2):  # a second run changes nothing
        report = {tuple(r) for r in salvage.salvage_raw_tree(spark, lake).collect()}
        assert report == {(dt.date(2024, 5, 1), 14, 8, 2, 4), (dt.date(2024, 5, 2), 1, 0, 0, 1), (dt.date(2024, 5, 3), 1, 1, 0, 0)}
        kept = salvage.read_broken_lines(spark, lake).collect()
        assert Counter(r.line for r in kept) == Counter([*broken, "{"])
        events = {(r.media_id, r.event_key, r.watched_percent, r.event_date.isoformat()) for r in lk.read_curated(spark, lake).collect()}
        assert events == {("m1", "k1", 0.5, "2024-05-02"), ("m1", "k2", 0.5, "2024-05-02"), ("m1", "k9", 0.5, "2024-05-03"),
                          ("m3", None, None, "2024-05-01")}


def test_whole_lines_are_parsed_once(spark, monkeypatch):
    """The lines are made up; the last is deliberately cut short."""
    lake = lake_jobs.new_lake(spark, "salvage_once")
    lines = ['{"media_id":"m","event_timestamp":"2024-05-01T10:00:00Z"}', '{"media_id":"m","event_timestamp":"N/A"}', '{"media']
    spark.createDataFrame([(line, dt.date(2024, 5, 1)) for line in lines], "value STRING, event_date DATE").write.partitionBy(
        "event_date").text(lake.raw_events)
    raw, computed = counted(lk.read_raw(spark, lake))
    monkeypatch.setattr(lk, "read_raw", lambda *_: raw)
    assert [tuple(r) for r in salvage.salvage_raw_tree(spark, lake).collect()] == [(dt.date(2024, 5, 1), 3, 1, 1, 1)]
    assert computed.value == 2
