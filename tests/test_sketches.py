"""Approximate jobs stay within their stated error of exact answers from DuckDB."""

from __future__ import annotations

import pytest

from playlytics.operators.analytics import LATEST_COUNTRY_CTE
from playlytics.operators.curate import CURATED_EVENTS_CTE
from playlytics.operators.engagement import MEDIA_DAILY_CTE
from playlytics.operators.media import MEDIA_CTE
from playlytics.plans import jobs
from tests.compare import duckdb_rows


def _within(approx, exact, rel=0.05, small=2, small_below=40):
    if exact < small_below:
        return abs(approx - exact) <= small
    return abs(approx - exact) <= rel * exact


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_approx_daily_viewers(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    _, exact = duckdb_rows(
        tables_dir, "WITH " + CURATED_EVENTS_CTE + "," + MEDIA_DAILY_CTE +
        " SELECT event_date, media_id, unique_plays, unique_loads FROM media_days")
    truth = {(r[0], r[1]): (r[3], r[2] or 0) for r in exact}
    got = jobs.approx_daily_viewers(spark, tables_dir).collect()
    assert len(got) == len(truth)
    for r in got:
        loads, plays = truth[(r.event_date, r.media_id)]
        assert _within(r.approx_loads, loads) and _within(r.approx_plays, plays)


@pytest.mark.parametrize("which", ["mid_dir"])
def test_approx_monthly_viewers_by_country(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    sql = ("WITH " + CURATED_EVENTS_CTE + LATEST_COUNTRY_CTE + """
        SELECT strftime(e.event_date, '%Y-%m') AS ym, l.country, COUNT(DISTINCT e.visitor_id)
        FROM events e JOIN latest l USING (visitor_id)
        WHERE e.visitor_id IS NOT NULL AND e.watched_percent > 0.01 GROUP BY ALL""")
    _, exact = duckdb_rows(tables_dir, sql)
    truth = {(r[0], r[1]): r[2] for r in exact}
    got = jobs.approx_monthly_viewers_by_country(spark, tables_dir).collect()
    assert len(got) == len(truth)
    for r in got:
        assert _within(r.approx_viewers, truth[(r.year_month, r.country)])


def test_watch_time_quantiles_between_neighbour_ranks(spark, mid_dir):
    sql = ("WITH " + CURATED_EVENTS_CTE + "," + MEDIA_CTE + """,
        views AS (SELECT media_id, event_key, MAX(watched_percent) AS reach FROM events
                  WHERE event_key IS NOT NULL AND watched_percent IS NOT NULL GROUP BY ALL)
        SELECT media_id, list(reach * duration ORDER BY reach * duration)
        FROM views JOIN media USING (media_id) WHERE duration IS NOT NULL GROUP BY media_id""")
    _, exact = duckdb_rows(mid_dir, sql)
    values = {r[0]: r[1] for r in exact}
    got = jobs.watch_time_quantiles(spark, mid_dir).collect()
    assert {r.media_id for r in got} == set(values)
    for r in got:
        xs = values[r.media_id]
        assert r.views == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = xs[max(0, int((q - 0.01) * len(xs)) - 1)]
            hi = xs[min(len(xs) - 1, int((q + 0.01) * len(xs)))]
            assert lo - 1e-9 <= v <= hi + 1e-9


def test_approx_top_visitors_finds_heavy_hitters(spark, mid_dir):
    sql = "WITH " + CURATED_EVENTS_CTE + """
        SELECT visitor_id, COUNT(*) FROM events WHERE visitor_id IS NOT NULL GROUP BY ALL"""
    _, exact = duckdb_rows(mid_dir, sql)
    counts = dict(exact)
    n = sum(counts.values())
    got = {r.visitor_id: r.approx_loads for r in jobs.approx_top_visitors(spark, mid_dir).collect()}
    assert len(got) <= 20
    for v, c in counts.items():
        if c > n / 20:
            assert v in got
    for v, a in got.items():
        assert abs(a - counts[v]) <= n / 1000
