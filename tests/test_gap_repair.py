"""Missing views are landed once, and the curated events follow."""

from __future__ import annotations

import datetime as dt
import json

from playlytics.operators.curate import curate_events
from playlytics.plans import event_loads, gap_repair
from playlytics.plans import lake as lk
from playlytics.schemas import EVENT_PAGES, RAW_EVENT_COLUMNS
from playlytics.session import use_utc, work_root

DAY = dt.date(2024, 3, 2)
RAW = ("media_id STRING, visitor_id STRING, ip_address STRING, country STRING, event_key STRING, "
       "watched_percent DOUBLE, event_timestamp STRING, event_date DATE")


def _page(media, keys, status=200, day=DAY, per_page=100):
    body = json.dumps([{"event_key": k, "visitor_key": "v", "percent_viewed": 0.5,
                        "received_at": f"2024-03-01T23:00:0{i}Z"} for i, k in enumerate(keys)])
    return media, day, day, 1, per_page, dt.datetime(2024, 3, 5), status, body


def test_repairs_only_what_is_missing(spark):
    use_utc(spark)
    lake = lk.Lake(work_root(spark, "gap_repair"))
    raw = spark.createDataFrame(
        [("m1", "v", None, None, "K1", 0.1, "2024-03-01T22:00:00Z", dt.date(2024, 2, 27)),
         ("m2", "v", None, None, "K2", 0.1, "2024-03-02T01:00:00Z", DAY)], RAW).select(RAW_EVENT_COLUMNS)
    event_loads.import_raw(raw, lake)
    event_loads.backfill(spark, raw, lake)
    pages = spark.createDataFrame([
        _page("m1", ["K1", "K2", "k1", "K2", None]), _page("m2", ["K2"]), _page("m3", ["K9"], status=500),
        _page("m4", ["K4", "K5"], per_page=2), _page("m5", []), _page("m2", ["K8"], day=dt.date(2024, 3, 4))], EVENT_PAGES)

    def repair():
        report = gap_repair.repair_gaps(spark, pages, lake, last_day=DAY)
        return sorted((r.media_id, r.outcome, r.api_views, r.missing_views) for r in report.collect())

    rest = [("m2", "whole", 1, 0), ("m3", "unreachable", None, None), ("m4", "unreachable", None, None), ("m5", "whole", 0, 0)]
    assert repair() == [("m1", "repaired", 3, 2), *rest]
    landed = lk.read_raw(spark, lake)
    assert landed.exceptAll(raw).count() == 3 and raw.exceptAll(landed).count() == 0
    assert {r.event_date for r in landed.exceptAll(raw).collect()} == {DAY}
    full, curated = curate_events(landed), lk.read_curated(spark, lake)
    assert full.exceptAll(curated).count() == 0 and curated.exceptAll(full).count() == 0

    assert repair() == [("m1", "whole", 3, 0), *rest]
    assert lk.read_raw(spark, lake).count() == landed.count() == 5


def test_a_stopped_repair_is_made_good(spark, monkeypatch):
    use_utc(spark)
    lake = lk.Lake(work_root(spark, "gap_repair"))
    raw = spark.createDataFrame([("m1", "v", None, None, "K1", 0.1, "2024-03-02T01:00:00Z", DAY)], RAW)
    event_loads.import_raw(raw, lake)
    event_loads.backfill(spark, raw, lake)
    pages = spark.createDataFrame([_page("m1", ["K2"])], EVENT_PAGES)
    with monkeypatch.context() as m:
        m.setattr(event_loads, "rebuild_dates", lambda *_: 1 / 0)
        try:
            gap_repair.repair_gaps(spark, pages, lake)
        except ZeroDivisionError:
            pass
    assert lk.read_curated(spark, lake).count() == 1
    assert [r.outcome for r in gap_repair.repair_gaps(spark, pages, lake).collect()] == ["whole"]
    assert lk.read_curated(spark, lake).count() == 2
