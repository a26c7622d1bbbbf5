"""The events API as a data source, with a made-up API that runs inside the tests."""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field

import pytest

from playlytics.plans import event_loads, lake_jobs
from playlytics.plans import lake as lk
from playlytics.sources import event_pages
from playlytics.sources.events_api import (MAX_PARTITIONS, ApiReads, FailedPage, Request, fetch_request,
                                           read_events_api, runs)

FIRST, LAST = dt.date(2024, 5, 1), dt.date(2024, 5, 3)


@dataclass
class MadeUpApi:
    """``events`` per media and day; pages listed in ``failing`` answer so many times with an error."""

    events: dict
    failing: dict = field(default_factory=dict)
    last: dt.date = LAST
    calls: list = field(default_factory=list)

    def last_day(self):
        return self.last

    def page(self, media_id, day, page, per_page):
        self.calls.append((media_id, day, page))
        if self.failing.get((media_id, page), 0) > 0:
            self.failing[media_id, page] -= 1
            return 503, "busy"
        n = self.events.get(media_id, 0)
        keys = range(n)[(page - 1) * per_page:page * per_page]
        return 200, json.dumps([{"event_key": f"{media_id}-{day}-{k}", "visitor_key": f"v{k}", "percent_viewed": 0.5,
                                 "received_at": f"{day or FIRST}T10:00:{k:02}Z"} for k in keys])


def _reads(api, **kwargs):
    return ApiReads(api, ("m0", "m3", "m4"), FIRST, LAST, per_page=2, backoff=0, **kwargs)


def test_pages_are_fetched_until_a_short_one():
    for media, pages in (("m0", 1), ("m3", 2), ("m4", 3)):  # a full last page costs one more request
        api = MadeUpApi({"m3": 3, "m4": 4})
        assert len(list(fetch_request(_reads(api), Request(media, FIRST)))) == pages == len(api.calls)


def test_failed_pages_are_tried_again_then_stop_the_read():
    pauses = []
    api = MadeUpApi({"m3": 3}, {("m3", 2): 2})
    assert len(list(fetch_request(_reads(api, sleep=pauses.append), Request("m3", FIRST)))) == 2
    assert len(api.calls) == 4 and len(pauses) == 2
    with pytest.raises(FailedPage):
        list(fetch_request(_reads(MadeUpApi({"m3": 3}, {("m3", 2): 3})), Request("m3", FIRST)))
    kept = list(fetch_request(_reads(MadeUpApi({"m4": 4}, {("m4", 2): 3}), keep_failures=True), Request("m4", FIRST)))
    assert [r[6] for r in kept] == [200, 503]


def test_filters_decide_which_requests_are_made(spark):
    # m3 fails for ever, so only a read that never asks for it succeeds.
    api = MadeUpApi({"m4": 4}, {("m3", 1): 10 ** 6})
    pages = read_events_api(spark, _reads(api)).where("media_id IN ('m0', 'm4') AND start_date >= '2024-05-02'")
    assert pages.count() == 2 * (1 + 3) and pages.rdd.getNumPartitions() == 4
    assert event_pages.page_objects(event_pages.counted_pages(pages)).count() == 8
    assert read_events_api(spark, _reads(api)).where("start_date > '2025-01-01'").count() == 0
    with pytest.raises(Exception, match="FailedPage"):
        read_events_api(spark, _reads(api)).count()


def test_daily_load_straight_from_the_api(spark):
    lake = lake_jobs.new_lake(spark, "api_daily")
    pages = read_events_api(spark, _reads(MadeUpApi({"m3": 3, "m4": 4})))
    assert event_loads.daily_load(spark, pages, lake, LAST).raw_rows == 7
    assert {r.event_date for r in lk.read_curated(spark, lake).collect()} == {dt.date(2024, 5, 2)}


def test_very_many_requests_share_a_bounded_number_of_partitions():
    media, days = [f"m{i}" for i in range(3001)], [FIRST, FIRST + dt.timedelta(days=1)]
    parts = runs(media, days)
    assert len(parts) == MAX_PARTITIONS
    made = [(r.media_id, r.day) for part in parts for r in part.requests(media)]
    assert made == [(m, day) for m in media for day in days]
    assert runs([], days) == []
