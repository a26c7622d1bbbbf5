"""The window-based media upsert agrees with a plain sequential replay of the runs."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from playlytics.functions.media import first_asset_url
from playlytics.plans import jobs

OFFSET_TIME = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$")


def _instant(text):
    if text is None or not OFFSET_TIME.match(text):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None


def _flatten(row, channels):
    return {"media_id": row["media_id"], "id": row["id"],
            "name": "" if row["name"] is None else row["name"],
            "channel": channels.get(row["media_id"], "Unknown"), "duration": row["duration"],
            "created_at": "" if row["created"] is None else row["created"],
            "updated_at": "" if row["updated"] is None else row["updated"]}


def replay(tables_dir):
    """Apply every ingest run in time order, one media at a time, as a loop."""
    read = lambda t: pq.read_table(os.path.join(tables_dir, f"{t}.parquet")).to_pylist()
    fetches, stored, cmap = read("media_fetches"), read("media_stored"), read("channel_map")
    channels = {r["media_id"]: r["channel"] for r in cmap}
    current = {r["media_id"]: dict(r) for r in stored}
    audit, history = [], [dict(r, valid_from=None) for r in current.values()]
    by_media = {}
    for r in fetches:
        by_media.setdefault(r["media_id"], []).append(r)
    for media_id, group in sorted(by_media.items()):
        group = sorted(group, key=lambda r: r["fetched_at"])
        runs, run = [], []
        for r in group:
            if r["attempt"] == 1 and run:
                runs.append(run)
                run = []
            run.append(r)
        runs.append(run)
        for run in runs:
            ok = [r for r in run if r["http_status"] == 200]
            start = run[0]["fetched_at"]
            if not ok:
                audit.append((media_id, start, len(run), "failed"))
                continue
            incoming = _flatten(ok[-1], channels)
            old = current.get(media_id)
            if old is None:
                outcome = "inserted"
            else:
                a, b = _instant(incoming["updated_at"]), _instant(old["updated_at"])
                outcome = "replaced" if a is None or b is None or a > b else "kept"
            if outcome != "kept":
                current[media_id] = incoming
                history.append(dict(incoming, valid_from=ok[-1]["fetched_at"]))
            audit.append((media_id, start, len(run), outcome))
    return current, audit, history


@pytest.mark.parametrize("urls,expected", [
    (["a.bin"], "a.mp4"), (["a.bin.bin", "b.bin"], "a.bin.mp4"), (["a.BIN"], "a.BIN"),
    (["a.bin?x=1"], "a.bin?x=1"), (["a.mp4"], "a.mp4"), ([None, "b.bin"], ""), ([], ""), (None, ""),
])
def test_stored_url_of_assets(spark, urls, expected):
    assets = None if urls is None else [(u, "original") for u in urls]
    df = spark.createDataFrame([(assets,)], "assets array<struct<url:string,type:string>>")
    assert df.select(first_asset_url("assets")).first()[0] == expected


def _nan_none(v):
    return None if v is None or (isinstance(v, float) and v != v) else v


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_media_ingest_matches_replay(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    current, _, _ = replay(tables_dir)
    got = {r["media_id"]: r.asDict() for r in jobs.stored_media(spark, tables_dir).collect()}
    assert set(got) == set(current)
    for media_id, expected in current.items():
        for col in ["id", "name", "channel", "duration", "created_at", "updated_at"]:
            assert _nan_none(got[media_id][col]) == _nan_none(expected[col]), (media_id, col)


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_media_ingest_audit_matches_replay(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    _, audit, _ = replay(tables_dir)
    expected = sorted((m, s.astimezone(dt.timezone.utc).replace(tzinfo=None), n, o)
                      for m, s, n, o in audit)
    got = sorted((r.media_id, r.run_started_at, r.attempts, r.outcome)
                 for r in jobs.media_ingest_audit(spark, tables_dir).collect())
    assert got == expected


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_media_history_periods(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    _, _, history = replay(tables_dir)
    rows = jobs.media_info_history(spark, tables_dir).collect()
    assert len(rows) == len(history)
    current = [r for r in rows if r.is_current]
    assert len(current) == len({r.media_id for r in rows})
    for r in rows:
        assert (r.valid_to is None) == r.is_current
