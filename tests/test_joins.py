"""Dimension joins broadcast only proven-small sides; NULL-safe joins match NULL keys."""

from __future__ import annotations

from playlytics.operators.joins import is_small, join_dimension, join_null_safe


def _hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_small_side_is_broadcast_and_large_side_is_not(spark):
    fact = spark.createDataFrame([(i % 3, i) for i in range(30)], "k INT, v INT")
    dim = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "k INT, name STRING")
    assert is_small(dim, 3) and not is_small(dim, 2)
    assert _hinted(join_dimension(fact, dim, "k", max_rows=3))
    over = join_dimension(fact, dim, "k", max_rows=2)
    assert not _hinted(over)
    assert sorted(over.collect()) == sorted(join_dimension(fact, dim, "k").collect())
    assert over.count() == 30


def test_semi_and_anti_joins_keep_only_the_fact_side(spark):
    fact = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k STRING, v INT")
    keys = spark.createDataFrame([("a",), (None,)], "k STRING")
    semi = join_dimension(fact, keys, "k", "left_semi")
    anti = join_dimension(fact, keys, "k", "left_anti")
    assert semi.columns == ["k", "v"]
    assert sorted(r.v for r in semi.collect()) == [1]
    assert sorted(r.v for r in anti.collect()) == [2, 3]


def test_null_safe_join_matches_null_keys(spark):
    left = spark.createDataFrame([("m", None, 1), ("m", "2024-01-01", 2)],
                                 "media STRING, day STRING, v INT")
    right = spark.createDataFrame([("m", None, "x"), ("n", None, "y")],
                                  "media STRING, day STRING, tag STRING")
    inner = join_null_safe(left, right, ["media", "day"])
    assert [(r.media, r.day, r.v, r.tag) for r in inner.collect()] == [("m", None, 1, "x")]
    full = join_null_safe(left, right, ["media", "day"], "full")
    assert sorted((r.media, r.day or "", r.v or 0, r.tag or "") for r in full.collect()) == [
        ("m", "", 1, "x"), ("m", "2024-01-01", 2, ""), ("n", "", 0, "y")]
