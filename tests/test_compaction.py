"""Compaction of the curated events: file counts, untouched days, and stops at any point."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import pytest

from playlytics.plans import catalog, compaction, event_loads, lake_jobs
from playlytics.plans import lake as lk
from playlytics.schemas import CURATED_EVENTS


def _files(lake):
    found = glob.glob(f"{lake.curated_events.replace('file:', '')}/event_date=*/*.parquet")
    return {p: os.path.getmtime(p) for p in found}


def _scattered(spark, name):
    """A lake of made-up events: two days in many files, one repeated and NULL row, one day in one file."""
    lake = lake_jobs.new_lake(spark, name)
    at = lambda day, i: dt.datetime(2024, 5, day, i % 24, tzinfo=dt.timezone.utc)
    rows = [(f"m{i % 7}", f"v{i}", f"k{i}", 0.5, at(day, i), "1.2.3.4", "DE", dt.date(2024, 5, day))
            for day in (1, 2) for i in range(300)]
    rows += [("m1", None, None, None, at(1, 0), None, None, dt.date(2024, 5, 1))] * 2
    events = spark.createDataFrame(rows, CURATED_EVENTS)
    events.repartition(9).write.partitionBy("event_date").parquet(lake.curated_events)
    (events.limit(5).coalesce(1).drop("event_date").write.parquet(f"{lake.curated_events}/event_date=2024-05-03"))
    table = f"{name}.events"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name}")
    catalog.declare_table(spark, table, catalog.EVENTS_DDL, lake.curated_events, "event_date")
    catalog.register_event_partitions(spark, table)
    return lake, table


def _rows(df):
    return Counter(tuple(r) for r in df.select(CURATED_EVENTS.names).collect())


def test_days_get_as_few_files_as_they_need(spark):
    lake, table = _scattered(spark, "compact_sizes")
    before, files = _rows(lk.read_curated(spark, lake)), _files(lake)
    whole = {r.event_date: tuple(r)[1:] for r in compaction.compact(spark, lake, table).collect()}
    assert whole == {dt.date(2024, 5, 1): (302, 9, 1), dt.date(2024, 5, 2): (300, 9, 1), dt.date(2024, 5, 3): (5, 1, 1)}
    assert _rows(lk.read_curated(spark, lake)) == before == _rows(spark.table(table))
    packed = _files(lake)
    assert len(packed) == 3 and len(packed.keys() & files.keys()) == 1  # the third day was left alone
    compaction.compact(spark, lake, table)
    assert _files(lake) == packed


def test_big_days_stay_in_several_files(spark):
    lake, table = _scattered(spark, "compact_big")
    before = _rows(lk.read_curated(spark, lake))
    sizes = {r.event_date: r.bytes for r in compaction.day_files(spark, lake.curated_events).collect()}
    target = sizes[dt.date(2024, 5, 1)] // 6
    report = {r.event_date: r for r in compaction.compact(spark, lake, table, target).collect()}
    left = {r.event_date: r for r in compaction.day_files(spark, lake.curated_events).collect()}
    for day, size in ((d, left[d].bytes) for d in report):
        assert 1 <= report[day].files_after <= max(1, -(-2 * size // target)) and report[day].files_after <= report[day].files_before
    assert _rows(lk.read_curated(spark, lake)) == before


@pytest.mark.parametrize("stop_before", [True, False])
@pytest.mark.parametrize("step, call", [("_repack", 1), ("set_days_aside", 1), ("_point_table", 1), ("_repack", 2),
                                        ("_point_table", 2), ("set_days_aside", 2), ("_drop_copies", 2)])
def test_a_stop_leaves_every_row_readable_once(spark, monkeypatch, step, call, stop_before):
    name = f"compact_{step.strip('_')}_{call}_{stop_before}".lower()
    lake, table = _scattered(spark, name)
    before = _rows(lk.read_curated(spark, lake))
    module = lk if step == "set_days_aside" else compaction
    whole, calls = getattr(module, step), []

    def stop(*args, **kwargs):
        calls.append(1)
        if len(calls) == call and stop_before:
            raise KeyboardInterrupt
        whole(*args, **kwargs)
        if len(calls) == call:
            raise KeyboardInterrupt

    monkeypatch.setattr(module, step, stop)
    with pytest.raises(KeyboardInterrupt):
        compaction.compact(spark, lake, table)
    monkeypatch.setattr(module, step, whole)
    spark.catalog.refreshTable(table)
    assert _rows(lk.read_curated(spark, lake)) == before == _rows(spark.table(table))
    event_loads.rebuild_dates(spark, lake, [])
    compaction.compact(spark, lake, table)
    assert _rows(lk.read_curated(spark, lake)) == before == _rows(spark.table(table))
    assert len(_files(lake)) == 3 and lk.days_aside(spark, lake) == ([], None)
