"""Daily engagement facts and the visitor dimension, computed from curated events.

Every event is a load; a play is an event watched beyond 1% (``watched_percent > 0.01``).

* ``media_engagement_daily`` counts distinct **visitors** per media and day.
* ``visitor_engagement_daily`` counts distinct **event keys** per media, visitor and day,
  with watch time from the media's duration.
* ``visitor_info`` keeps each visitor's country and IP address from their latest event.

Each is one scan of the events and a chain of grouped aggregates. Aggregating in two
levels (first per visitor or per event key, then per group) replaces the two or three
scans and joins of a loads/plays formulation and avoids the row expansion of several
distinct counts; partial aggregation before every shuffle keeps heavy visitors and media
from skewing tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.functions import is_play, product_half_up, ratio_half_up
from playlytics.operators.joins import join_dimension

DAY_MEDIA = ["event_date", "media_id"]
DAY_MEDIA_VISITOR = ["event_date", "media_id", "visitor_id"]


def visitor_day_flags(events: DataFrame) -> DataFrame:
    """One row per (day, media, visitor) with ``played``: whether any of its events played."""
    return (events.groupBy(*DAY_MEDIA_VISITOR)
            .agg(F.max(is_play()).alias("played")))


def media_engagement_daily(events: DataFrame) -> DataFrame:
    """Daily distinct loaders and players per media.

    ``unique_loads`` counts non-NULL visitors; ``unique_plays`` counts non-NULL visitors
    with a play, NULL when the day had no play at all and 0 when only anonymous visitors
    played; ``play_rate`` is their ratio rounded half up to 3 places.
    """
    daily = (visitor_day_flags(events)
             .groupBy(*DAY_MEDIA)
             .agg(F.count("visitor_id").alias("unique_loads"),
                  F.count(F.when(F.col("played"), F.col("visitor_id"))).alias("plays"),
                  F.max("played").alias("any_play")))
    unique_plays = F.when(F.col("any_play"), F.col("plays"))
    return daily.select(
        "event_date", "media_id",
        unique_plays.cast("long").alias("unique_plays"),
        F.col("unique_loads").cast("long").alias("unique_loads"),
        ratio_half_up(unique_plays, "unique_loads", 3).alias("play_rate"),
    )


def media_durations(media: DataFrame) -> DataFrame:
    """The media dimension narrowed to what watch time needs."""
    return media.select("media_id", "duration")


def visitor_engagement_daily(events: DataFrame, media: DataFrame) -> DataFrame:
    """Daily loads, plays, play rate and watch time per media and visitor.

    Loads and plays count distinct non-NULL event keys; anonymous events form one row
    per media and day whose plays and watch time are 0. Watch time sums the distinct
    (event key, seconds) pairs of a visitor's plays, seconds being ``watched_percent ×
    duration`` rounded half up to 3 places; media without a duration contribute 0.
    """
    joined = join_dimension(events.select(*DAY_MEDIA_VISITOR, "event_key", "watched_percent"),
                            media_durations(media), "media_id", "left")
    counted_play = is_play() & F.col("visitor_id").isNotNull()
    # Seconds of a play in integer thousandths, so sums are exact and stay in longs.
    millis = F.when(counted_play, (product_half_up("watched_percent", "duration", 3)
                                   * F.lit(1000)).cast("long"))
    # Sets of seconds per key would be sorted; plain groups with numbers alone are hashed.
    per_key = (joined
               .groupBy(*DAY_MEDIA_VISITOR, "event_key", millis.alias("millis"))
               .agg(F.max(counted_play).alias("played"))
               .groupBy(*DAY_MEDIA_VISITOR, "event_key")
               .agg(F.max("played").alias("played"), F.sum("millis").alias("millis")))
    per_visitor = (per_key
                   .groupBy(*DAY_MEDIA_VISITOR)
                   .agg(F.count("event_key").alias("unique_loads"),
                        F.count(F.when(F.col("played"), F.col("event_key"))).alias("unique_plays"),
                        F.sum("millis").alias("watch_ms")))
    rate = ratio_half_up("unique_plays", "unique_loads", 3)
    watch = (F.col("watch_ms").cast("decimal(38,0)") / F.lit(1000)).cast("double")
    return per_visitor.select(
        *DAY_MEDIA_VISITOR,
        F.col("unique_plays").cast("long").alias("unique_plays"),
        F.col("unique_loads").cast("long").alias("unique_loads"),
        F.when(F.col("unique_plays") > 0, rate).otherwise(F.lit(0.0)).alias("play_rate"),
        F.coalesce(watch, F.lit(0.0)).alias("watch_time"),
    )


def latest_event_struct(prefix_cols: list[str] | None = None):
    """Aggregate picking a visitor's latest event: greatest time, then event key, country,
    IP address, NULLs lowest. Fields beyond those four may be appended."""
    cols = ["event_timestamp", "event_key", "country", "ip_address"] + (prefix_cols or [])
    return F.max(F.struct(*[F.col(c) for c in cols]))


def visitor_info(events: DataFrame) -> DataFrame:
    """Each visitor's country and IP address from their latest event over all media.

    All anonymous events form one row with ``visitor_id`` NULL. Values are copied as
    they are, NULLs included.
    """
    latest = events.groupBy("visitor_id").agg(latest_event_struct().alias("latest"))
    return latest.select("visitor_id",
                         F.col("latest.country").alias("country"),
                         F.col("latest.ip_address").alias("ip_address"))


# --- DuckDB check of media days ------------------------------------------------------------

#: ``media_days``: loaders, viewers and play rate per media and day in one grouped scan, for
#: the statements that check the reports built on them.
MEDIA_DAILY_CTE = r"""
media_days AS (
  SELECT event_date, media_id, unique_plays, unique_loads,
         floor(1000 * unique_plays / nullif(unique_loads, 0)::DECIMAL(18, 0) + 0.5) / 1000 AS play_rate
  FROM (SELECT event_date, media_id, COUNT(DISTINCT visitor_id) AS unique_loads,
               CASE WHEN bool_or(watched_percent > 0.01)
                    THEN COUNT(DISTINCT visitor_id) FILTER (watched_percent > 0.01) END AS unique_plays
        FROM events GROUP BY event_date, media_id)
)"""
