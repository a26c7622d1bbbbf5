"""Loads, publication and refresh jobs: round trips against backfills and failure rules."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playlytics.operators import engagement
from playlytics.operators.media import MEDIA_INGEST_SQL
from playlytics.plans.event_loads import EVENTS_BULK_LOAD_SQL
from playlytics.operators.curate import curate_events
from playlytics.plans import catalog, event_loads, jobs, lake_jobs, media_loads
from playlytics.plans import lake as lk
from playlytics.schemas import ERASURE_REQUESTS, EVENT_PAGES, RAW_EVENTS
from playlytics.sources import event_pages, tables
from tests.compare import assert_same_rows


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _local_path(path: str) -> str:
    return path.replace("file:", "")


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_bulk_load_matches_duckdb_statement(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(lake_jobs.events_bulk_load(spark, tables_dir), tables_dir,
                     EVENTS_BULK_LOAD_SQL)


def test_bulk_load_fails_without_writing_when_a_request_is_incomplete(spark):
    # Made-up responses: media "m1" has a full page 1 and no page 2, so it is incomplete.
    body = "[" + ",".join('{"event_key":"k%d","received_at":"2024-01-0%dT00:00:00Z"}'
                          % (i, 1 + i % 3) for i in range(2)) + "]"
    ts = dt.datetime(2024, 1, 5)
    pages = spark.createDataFrame(
        [("m1", None, None, 1, 2, ts, 200, body),
         ("m2", None, None, 1, 2, ts, 200, "[]"),
         ("m2", None, None, 1, 2, ts - dt.timedelta(hours=1), 503, "<html>busy</html>")],
        EVENT_PAGES)
    lake = lake_jobs.new_lake(spark, "bulk_incomplete")
    with pytest.raises(event_loads.IncompleteRequests):
        event_loads.bulk_load(spark, pages, lake)
    assert not os.path.exists(_local_path(lake.raw_events))


def test_an_unreadable_response_makes_its_request_incomplete(spark):
    # Made-up responses, deliberately corrupted: cut off, no JSON, an object in place of an array.
    good = '[{"event_key":"k1","received_at":"2024-01-01T00:00:00Z"}]'
    ts = dt.datetime(2024, 1, 5)
    bodies = {"cut": good[:-9], "cut2": good[:-1], "html": "<html>", "object": '{"error":"busy"}', "null": "null",
              "empty": "", "fine": good, "none": "[]"}
    rows = [(m, None, None, 1, 2, ts, 200, body) for m, body in bodies.items()]
    rows += [("again", None, None, 1, 2, ts, 200, good), ("again", None, None, 1, 2, ts + dt.timedelta(hours=1), 200, "[{")]
    audit = event_pages.request_audit(spark.createDataFrame(rows, EVENT_PAGES)).collect()
    assert {r.media_id: r.events for r in audit if r.complete} == {"fine": 1, "none": 0, "again": 1}
    assert len(audit) == 9


def test_a_repeated_bulk_load_leaves_the_quarantine_as_it_was(spark):
    # Made-up responses; "x" is no time.
    body = '[{"event_key":"k1","received_at":"2024-01-01T00:00:00Z"},{"event_key":"k2","received_at":"x"}]'
    page = lambda media: spark.createDataFrame([(media, None, None, 1, 5, dt.datetime(2024, 1, 5), 200, body)], EVENT_PAGES)
    lake = lake_jobs.new_lake(spark, "bulk_twice")
    for media in ("m1", "m2", "m1"):
        event_loads.bulk_load(spark, page(media), lake)
    kept = [(r.media_id, r.event_key, r.reason) for r in lk.read_rejects(spark, lake, "bulk_load").collect()]
    assert sorted(kept) == [("m1", "k2", "unparseable"), ("m2", "k2", "unparseable")]


def test_first_media_ingest_and_indented_documents(spark, small_dir, tmp_path):
    lake = lake_jobs.new_lake(spark, "media_first")
    assert media_loads.read_store(spark, lake).count() == 0
    stored = media_loads.ingest(spark, tables.media_fetches(spark, small_dir), tables.channel_map(spark, small_dir), lake)
    assert stored.count() > 0
    lines = media_loads.curate(spark, lake).collect()
    for i, record in enumerate(stored.collect()):
        (tmp_path / f"{i}.json").write_text(json.dumps(record.asDict(), indent=2, ensure_ascii=False), encoding="utf-8")
    other = lake_jobs.new_lake(spark, "media_documents")
    media_loads.seed_store(media_loads.read_documents(spark, str(tmp_path)), other)
    assert sorted(map(repr, media_loads.curate(spark, other).collect())) == sorted(map(repr, lines))


def _expected_after_daily(spark, tables_dir, day):
    raw = tables.raw_events(spark, tables_dir)
    new_rows = event_loads.daily_rows(tables.event_pages(spark, tables_dir), day)
    raw2 = raw.where(F.col("event_date") != F.lit(day)).unionByName(new_rows)
    return curate_events(raw2)


def test_daily_load_equals_backfill_over_new_raw_and_is_repeatable(spark, small_dir):
    pages = tables.event_pages(spark, small_dir)
    day = lake_jobs.loadable_days(pages)[-1]
    lake = lake_jobs.seeded_lake(spark, small_dir, "daily_test")
    res = event_loads.daily_load(spark, pages, lake, day + dt.timedelta(days=1))
    assert res.outcome == "loaded" and res.raw_rows > 0
    expected = _expected_after_daily(spark, small_dir, day)
    _same(lk.read_curated(spark, lake), expected)
    event_loads.daily_load(spark, pages, lake, day + dt.timedelta(days=1))
    _same(lk.read_curated(spark, lake), expected)
    raw_day = lk.read_raw(spark, lake, [day])
    assert raw_day.count() == event_loads.daily_rows(pages, day).count()


def test_empty_day_changes_nothing(spark, small_dir):
    pages = tables.event_pages(spark, small_dir)
    lake = lake_jobs.seeded_lake(spark, small_dir, "daily_empty")
    before = lk.read_curated(spark, lake).count()
    res = event_loads.daily_load(spark, pages, lake, dt.date(2023, 1, 2))
    assert res.outcome == "empty"
    assert lk.read_curated(spark, lake).count() == before


def test_catchup_stops_at_failure_and_resumes(spark, small_dir):
    pages = tables.event_pages(spark, small_dir)
    days = lake_jobs.requested_days(pages)
    lake = lake_jobs.seeded_lake(spark, small_dir, "catchup_test")
    first = {r.load_date: (r.outcome, r.raw_rows) for r in
             event_loads.catchup(spark, pages, lake, days[0], days[-1]).collect()}
    outcomes = [first[d][0] for d in days]
    if "failed" in outcomes:
        i = outcomes.index("failed")
        assert all(o == "not_run" for o in outcomes[i + 1:])
        assert all(o in ("loaded", "empty") for o in outcomes[:i])
    second = {r.load_date: (r.outcome, r.raw_rows) for r in
              event_loads.catchup(spark, pages, lake, days[0], days[-1]).collect()}
    for d in days:
        if first[d][0] in ("loaded", "empty"):
            assert second[d] == first[d]
    _same(lk.read_curated(spark, lake), curate_events(lk.read_raw(spark, lake)))


def test_catalog_views_equal_dataframe_jobs_and_republish_is_stable(spark, small_dir):
    lake = lake_jobs.seeded_lake(spark, small_dir, "catalog_test")
    counts1 = {r.object_name: r.row_count for r in
               catalog.publish(spark, "catalog_test", lake.curated_events, lake.media_info).collect()}
    counts2 = {r.object_name: r.row_count for r in
               catalog.publish(spark, "catalog_test", lake.curated_events, lake.media_info).collect()}
    assert counts1 == counts2
    events = lk.read_curated(spark, lake)
    media = spark.read.parquet(lake.media_info)
    _same(spark.table("catalog_test.fact_media_engagement_daily"),
          engagement.media_engagement_daily(events))
    _same(spark.table("catalog_test.fact_visitor_engagement_daily"),
          engagement.visitor_engagement_daily(events, media))
    _same(spark.table("catalog_test.visitor_info"), engagement.visitor_info(events))
    assert counts1["events"] == events.count()


def test_incremental_refresh_equals_recompute(spark, small_dir):
    stored = lake_jobs.engagement_incremental_refresh(spark, small_dir)
    pages = tables.event_pages(spark, small_dir)
    day = lake_jobs.loadable_days(pages)[-1]
    expected = engagement.media_engagement_daily(_expected_after_daily(spark, small_dir, day))
    _same(stored, expected)


def test_event_times_are_parsed_once(spark):
    raw = spark.createDataFrame([("m", "v", None, "DE", "e", 0.5, "2024-03-01T23:00:00-02:00", dt.date(2024, 3, 1)),
                                 ("m", "v", None, "DE", "e", 0.5, "N/A", dt.date(2024, 3, 1))], RAW_EVENTS)
    events = curate_events(raw)
    assert events._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1
    assert [r.event_date for r in events.collect()] == [dt.date(2024, 3, 2)]


def test_media_ingest_leaves_unchanged_media_files_alone(spark, small_dir):
    lake = lake_jobs.new_lake(spark, "media_files_test")
    media_loads.seed_store(tables.media_stored(spark, small_dir), lake)
    store = _local_path(lake.raw_media)
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{store}/*/*.json")}
    media_loads.ingest(spark, tables.media_fetches(spark, small_dir),
                       tables.channel_map(spark, small_dir), lake)
    audit = jobs.media_ingest_audit(spark, small_dir)
    changed = {r.media_id for r in audit.where("outcome IN ('inserted', 'replaced')").collect()}
    after = {p: os.path.getmtime(p) for p in glob.glob(f"{store}/*/*.json")}
    assert before and all(after.get(p) == t for p, t in before.items())
    written = [json.loads(line)["media_id"] for p in set(after) - set(before) for line in open(p, encoding="utf-8")]
    assert sorted(written) == sorted(changed)
    assert_same_rows(media_loads.read_store(spark, lake), small_dir, MEDIA_INGEST_SQL)


def test_media_files_do_not_grow_with_the_number_of_media(spark):
    lake = lake_jobs.new_lake(spark, "media_many")
    records = lambda n, name: spark.range(n).selectExpr(
        "concat('m', id) AS media_id", "id", f"'{name}' AS name", "'' AS url", "'Unknown' AS channel",
        "1.0D AS duration", "'' AS created_at", "'' AS updated_at")
    media_loads.seed_store(records(500, "old"), lake)
    media_loads.write_store(records(200, "new"), lake)
    assert len(glob.glob(f"{_local_path(lake.raw_media)}/*/*.json")) < 50
    stored = media_loads.read_store(spark, lake).groupBy("name").count().collect()
    assert sorted(map(tuple, stored)) == [("new", 200), ("old", 300)]


def test_rows_written_by_day_are_computed_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def row(i):
        computed.add(1)
        return dt.date(2024, 5, 1 + i % 3), i

    rows = spark.createDataFrame(spark.sparkContext.range(60).map(row), "event_date DATE, n BIGINT")
    lk.write_by_day(rows, str(tmp_path / "by_day"))
    assert spark.read.parquet(str(tmp_path / "by_day")).agg(F.sum("n"), F.count("*")).first() == (1770, 60)
    assert computed.value == 60


def test_raw_lines_are_parsed_once(spark):
    lake = lake_jobs.new_lake(spark, "parsed_once")
    at = lambda s: f"2024-01-01T00:00:0{s}Z"
    rows = [("m1", "v1", None, "DE", "e1", 0.5, at(1), dt.date(2024, 1, 1)),
            ("m1", None, "1.2.3.4", None, None, None, at(2), dt.date(2024, 1, 2))]
    lk.write_raw_days(spark.createDataFrame(rows, RAW_EVENTS), lake)
    raw = lk.read_raw(spark, lake)
    assert raw._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    assert sorted(map(tuple, raw.select(RAW_EVENTS.names).collect()), key=repr) == sorted(rows, key=repr)


@pytest.mark.parametrize("step", ["write_raw_days", "write_landings", "write_curated", "clear_curated_days"])
def test_interrupted_daily_load_is_made_good_by_the_next(spark, small_dir, monkeypatch, step):
    pages = tables.event_pages(spark, small_dir)
    day = lake_jobs.loadable_days(pages)[-1]
    lake = lake_jobs.seeded_lake(spark, small_dir, f"interrupted_{step}")
    whole = getattr(lk, step)

    def stop_after(*args, **kwargs):
        whole(*args, **kwargs)
        raise KeyboardInterrupt

    monkeypatch.setattr(lk, step, stop_after)
    with pytest.raises(KeyboardInterrupt):
        event_loads.daily_load(spark, pages, lake, day + dt.timedelta(days=1))
    monkeypatch.setattr(lk, step, whole)
    maintained = []
    event_loads.daily_load(spark, pages, lake, day + dt.timedelta(days=1), maintain=maintained.extend)
    _same(lk.read_curated(spark, lake), _expected_after_daily(spark, small_dir, day))
    assert maintained and lk.open_change(spark, lake) == (set(), set())
