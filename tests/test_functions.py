"""Column expressions on hand-written edge cases: time parsing, UTC days and rounding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playlytics.functions import parse_event_time, parse_offset_time, utc_date
from playlytics.functions.numeric import ratio_half_up, round_half_up

UTC = dt.timezone.utc

# Event-time text and the UTC instant it names; None where the text must be rejected.
EVENT_TIMES = [
    ("2024-01-01T10:00:00Z", dt.datetime(2024, 1, 1, 10, tzinfo=UTC)),
    ("2024-01-01 10:00:00", dt.datetime(2024, 1, 1, 10, tzinfo=UTC)),
    ("2024-01-01T10:00:00", dt.datetime(2024, 1, 1, 10, tzinfo=UTC)),
    ("2024-01-01T10:00:00.123", dt.datetime(2024, 1, 1, 10, 0, 0, 123000, tzinfo=UTC)),
    ("2024-01-01T10:00:00.123456Z", dt.datetime(2024, 1, 1, 10, 0, 0, 123456, tzinfo=UTC)),
    ("2024-01-01T10:00:00.5+02:00", dt.datetime(2024, 1, 1, 8, 0, 0, 500000, tzinfo=UTC)),
    ("2023-12-31T20:43:38-04:00", dt.datetime(2024, 1, 1, 0, 43, 38, tzinfo=UTC)),
    ("2024-01-01T23:30:00-00:30", dt.datetime(2024, 1, 2, 0, 0, tzinfo=UTC)),
    ("2024-02-29T00:00:00Z", dt.datetime(2024, 2, 29, tzinfo=UTC)),
    ("2023-02-29T00:00:00Z", None),
    ("2024-13-01T00:00:00Z", None),
    ("2024-01-01T10:00:00+0200", None),
    ("2024-01-01T10:00", None),
    ("2024-01-01", None),
    (" 2024-01-01T10:00:00Z", None),
    ("2024-01-01T10:00:00Z ", None),
    ("01/01/2024 10:00:00", None),
    ("1704103200", None),
    ("N/A", None),
    ("", None),
    (None, None),
]


def _eval(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_event_time_parsing_accepts_only_iso_text(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = _eval(spark, [(t,) for t, _ in EVENT_TIMES], "t STRING",
                F.unix_micros(parse_event_time("t")))
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
    want = [None if ts is None else (ts - epoch) // dt.timedelta(microseconds=1)
            for _, ts in EVENT_TIMES]
    assert list(zip([t for t, _ in EVENT_TIMES], got)) == list(
        zip([t for t, _ in EVENT_TIMES], want))


def test_text_without_zone_is_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _eval(spark, [("2024-01-01 10:00:00",), ("2024-01-01T10:00:00Z",)], "t STRING",
                    F.unix_micros(parse_event_time("t")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[0] == got[1]


def test_version_times_need_a_zone(spark):
    got = _eval(spark, [("2024-01-01T10:00:00Z",), ("2024-01-01T10:00:00",),
                        ("2024-01-01 10:00:00Z",), ("",)], "t STRING",
                parse_offset_time("t").isNotNull())
    assert got == [True, False, False, False]


def test_utc_day_of_instants_near_midnight(spark):
    got = _eval(spark, [("2023-12-31T23:59:59.999999Z",), ("2024-01-01T00:00:00Z",),
                        ("1969-12-31T23:00:00Z",)], "t STRING",
                utc_date(parse_event_time("t")))
    assert got == [dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(1969, 12, 31)]


@pytest.mark.parametrize("n,d,places,want", [
    (201, 400, 3, 0.503), (1, 3, 3, 0.333), (2, 3, 3, 0.667), (1, 8, 2, 0.13),
    (0, 5, 3, 0.0), (5, 5, 3, 1.0), (3, 0, 3, None), (None, 4, 3, None),
])
def test_ratio_rounds_half_up(spark, n, d, places, want):
    got = _eval(spark, [(n, d)], "n BIGINT, d BIGINT", ratio_half_up("n", "d", places))
    assert got == [want]


def test_doubles_round_half_up_on_their_written_value(spark):
    got = _eval(spark, [(0.125,), (2.675,), (1.005,), (-0.5,)], "x DOUBLE",
                round_half_up("x", 2))
    assert got == [0.13, 2.68, 1.01, -0.5]
