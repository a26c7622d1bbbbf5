"""Fetching media documents on the executors, with a made-up API that runs inside the tests."""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from playlytics.plans import lake_jobs, media_loads
from playlytics.schemas import MEDIA_RECORD
from playlytics.sources.media_api import Patience, fetch_document


@dataclass
class MadeUpApi:
    """``failing`` gives the answers before a media's document; an exception is raised."""

    failing: dict = field(default_factory=dict)

    def media(self, media_id):
        answers = self.failing.get(media_id, [])
        if answers:
            answer = answers.pop(0)
            if isinstance(answer, Exception):
                raise answer
            return answer
        return 200, json.dumps({"id": 7, "name": f"New {media_id}", "duration": 12.5, "created": "2024-01-01T00:00:00Z",
                                "updated": "2024-05-01T00:00:00Z", "more": [1], "assets": []}, indent=2)


def test_attempts_and_pauses():
    def attempts(*answers):
        pauses = []
        rows = fetch_document(MadeUpApi({"m": list(answers)}), "m", Patience(3, 0.5, pauses.append))
        return [(r["http_status"], r["error"]) for r in rows], pauses

    assert attempts() == ([(200, None)], [])
    assert attempts((503, "busy"), (429, "")) == ([(503, "status 503"), (429, "status 429"), (200, None)], [0.5, 1.0])
    rows, _ = attempts(TimeoutError("slow"), (200, '{"id": 7'), (200, "[]"))
    assert [status for status, _ in rows] == [0, 0, 0] and rows[0][1] == "TimeoutError: slow"


def test_a_media_that_keeps_failing_is_skipped(spark):
    lake = lake_jobs.new_lake(spark, "media_api")
    record = lambda m: (m, 7, f"Old {m}", "", "unknown", 1.0, "2024-01-01T00:00:00Z", "2024-02-01T00:00:00Z")
    media_loads.seed_store(spark.createDataFrame([record("m1"), record("m2")], MEDIA_RECORD), lake)
    asked = spark.createDataFrame([("m1",), ("m2",), ("m3",), ("m3",), (None,), ("m4",)], "media_id STRING")
    api = MadeUpApi({"m1": [(503, "busy")] * 3, "m3": [OSError("reset")], "m4": [(404, "")] * 3})
    channels = spark.createDataFrame([("m3", "News")], "media_id STRING, channel STRING")
    report = media_loads.ingest_from_api(spark, asked, api, channels, lake, Patience(backoff=0), at_once=2)
    assert sorted(map(tuple, report.collect())) == [
        ("m1", 3, False, "status 503"), ("m2", 1, True, None), ("m3", 2, True, None), ("m4", 3, False, "status 404")]
    stored = {r.media_id: (r.name, r.channel, r.duration) for r in media_loads.read_store(spark, lake).collect()}
    assert {m: name for m, (name, *_) in stored.items()} == {"m1": "Old m1", "m2": "New m2", "m3": "New m3"}
    assert stored["m3"][1:] == ("News", 12.5)
