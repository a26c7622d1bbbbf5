"""Engagement analytics over curated events and the daily tables.

Every function is a composition of grouped aggregates, joins and windows. Distinct counts
are taken in two levels (first one row per counted entity, then a plain count), which
keeps partial aggregation in front of every shuffle and spreads heavy visitors and media
over many tasks. Windows are only partitioned by keys whose groups stay small (a month,
a media's days, a time chunk) or, for a visitor, over rows already summed up by hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlytics.functions import (is_play, parse_event_time, ratio_half_up, utc_date,
                                  utc_hour_start, week_start, year_month)
from playlytics.operators import sequences
from playlytics.operators.joins import join_dimension
from playlytics.operators.curate import CURATED_EVENTS_CTE, PARSED_RAW_EVENTS_CTE
from playlytics.operators.engagement import MEDIA_DAILY_CTE
from playlytics.operators.media import MEDIA_CTE

DAY_MEDIA = ["event_date", "media_id"]


def _played_visitors(events: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (keys, non-NULL visitor) with ``played``."""
    return (events.where(F.col("visitor_id").isNotNull())
            .groupBy(*keys, "visitor_id")
            .agg(F.max(is_play()).alias("played")))


def _loaders_viewers(events: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct non-NULL loaders and viewers (visitors with a play) per ``keys``."""
    return (_played_visitors(events, keys).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("loaders"),
                 F.count(F.when(F.col("played"), True)).alias("viewers")))


# --- per media --------------------------------------------------------------------------

def media_lifetime_summary(events: DataFrame, visitor_daily: DataFrame) -> DataFrame:
    """One row per media over its whole life: days active, loaders, viewers, play keys
    and total watch time."""
    span = (events.groupBy("media_id")
            .agg(F.min("event_date").alias("first_date"),
                 F.max("event_date").alias("last_date"),
                 F.count_distinct("event_date").alias("active_days"),
                 F.count_distinct(F.when(is_play(), F.col("event_key"))).alias("play_keys")))
    people = _loaders_viewers(events, ["media_id"])
    watch = (visitor_daily.groupBy("media_id")
             .agg(F.sum(F.col("watch_time").cast("decimal(38,3)")).alias("watch")))
    out = span.join(people, "media_id", "left").join(watch, "media_id", "left")
    return out.select(
        "media_id", "first_date", "last_date",
        F.col("active_days").cast("long").alias("active_days"),
        F.coalesce(F.col("loaders"), F.lit(0)).cast("long").alias("loaders"),
        F.coalesce(F.col("viewers"), F.lit(0)).cast("long").alias("viewers"),
        F.col("play_keys").cast("long").alias("play_keys"),
        F.coalesce(F.round("watch", 3), F.lit(0)).cast("double").alias("watch_time"))


def channel_daily_engagement(events: DataFrame, media: DataFrame) -> DataFrame:
    """Daily distinct loaders and viewers per channel and their pooled play rate."""
    joined = join_dimension(events.select("event_date", "media_id", "visitor_id",
                                          "watched_percent"),
                            media.select("media_id", "channel"), "media_id")
    flags = (joined.groupBy("event_date", "channel", "visitor_id")
             .agg(F.max(is_play()).alias("played")))
    out = (flags.groupBy("event_date", "channel")
           .agg(F.count("visitor_id").alias("loaders"),
                F.count(F.when(F.col("played"), F.col("visitor_id"))).alias("viewers")))
    return out.select("event_date", "channel",
                      F.col("loaders").cast("long").alias("loaders"),
                      F.col("viewers").cast("long").alias("viewers"),
                      ratio_half_up("viewers", "loaders", 3).alias("play_rate"))


def monthly_unique_viewers_by_media(events: DataFrame) -> DataFrame:
    """True monthly distinct loaders and viewers per media (a visitor counts once)."""
    monthly = events.withColumn("year_month", year_month("event_date"))
    keys = ["media_id", "year_month"]
    months = monthly.select(*keys).distinct()
    counts = _loaders_viewers(monthly, keys)
    out = months.join(counts, keys, "left")
    return out.select(*keys,
                      F.coalesce(F.col("loaders"), F.lit(0)).cast("long").alias("loaders"),
                      F.coalesce(F.col("viewers"), F.lit(0)).cast("long").alias("viewers"))


def top_media_by_monthly_plays(media_daily: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the ``k`` media with most plays (sum of daily unique plays), ranked."""
    monthly = (media_daily.groupBy(year_month("event_date").alias("year_month"), "media_id")
               .agg(F.sum(F.coalesce(F.col("unique_plays"), F.lit(0))).alias("plays")))
    w = Window.partitionBy("year_month").orderBy(F.desc("plays"), F.asc("media_id"))
    ranked = monthly.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("year_month", F.col("rank").cast("int").alias("rank"), "media_id",
                         F.col("plays").cast("long").alias("plays"))


def audience_retention_curve(events: DataFrame, steps: int = 10) -> DataFrame:
    """Per media and tenth of the video, the share of views that reached it."""
    views = (events.where(F.col("event_key").isNotNull() & F.col("watched_percent").isNotNull())
             .groupBy("media_id", "event_key")
             .agg(F.max("watched_percent").alias("reach")))
    reached = [F.count(F.when(F.col("reach") >= F.lit(s / steps), True)).alias(f"s{s}")
               for s in range(1, steps + 1)]
    per_media = views.groupBy("media_id").agg(F.count(F.lit(1)).alias("views"), *reached)
    pairs = ", ".join(f"{s}, s{s}" for s in range(1, steps + 1))
    long = per_media.selectExpr("media_id", "views",
                                f"stack({steps}, {pairs}) as (step, views_reached)")
    return long.select("media_id", F.col("step").cast("int").alias("step"),
                       F.col("views_reached").cast("long").alias("views_reached"),
                       ratio_half_up("views_reached", "views", 4).alias("share"))


def completion_rate_daily(events: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Per media and day, the share of views watched to at least ``threshold``."""
    views = (events.where(F.col("event_key").isNotNull())
             .groupBy("event_date", "media_id", "event_key")
             .agg(F.max("watched_percent").alias("reach")))
    out = (views.groupBy(*DAY_MEDIA)
           .agg(F.count(F.lit(1)).alias("views"),
                F.count(F.when(F.col("reach") >= F.lit(threshold), True)).alias("completed")))
    return out.select(*DAY_MEDIA, F.col("views").cast("long").alias("views"),
                      F.col("completed").cast("long").alias("completed"),
                      ratio_half_up("completed", "views", 3).alias("completion_rate"))


def _thousandths(c) -> F.Column:
    return F.round(F.col(c).cast("decimal(38,3)") * F.lit(1000), 0).cast("long")


def media_daily_watch_time(visitor_daily: DataFrame) -> DataFrame:
    """Daily total watch time, viewers and watch time per viewer for each media."""
    viewer = F.col("visitor_id").isNotNull() & (F.col("unique_plays") > 0)
    out = (visitor_daily.groupBy(*DAY_MEDIA)
           .agg(F.sum(_thousandths("watch_time")).alias("watch_ms"),
                F.count(F.when(viewer, True)).alias("viewers")))
    return out.select(
        *DAY_MEDIA,
        (F.col("watch_ms").cast("decimal(38,0)") / F.lit(1000)).cast("double").alias("watch_time"),
        F.col("viewers").cast("long").alias("viewers"),
        (ratio_half_up("watch_ms", "viewers", 0) / F.lit(1000)).alias("avg_watch_per_viewer"))


def watch_time_by_country(visitor_daily: DataFrame, visitors: DataFrame) -> DataFrame:
    """Total watch time and viewers per viewer country, with each country's share."""
    per_visitor = (visitor_daily.where(F.col("visitor_id").isNotNull())
                   .groupBy("visitor_id")
                   .agg(F.sum(_thousandths("watch_time")).alias("watch_ms"),
                        F.max(F.col("unique_plays") > 0).alias("viewer")))
    joined = per_visitor.join(visitors.select("visitor_id", "country"), "visitor_id")
    per_country = (joined.groupBy("country")
                   .agg(F.sum("watch_ms").alias("watch_ms"),
                        F.count(F.when(F.col("viewer"), True)).alias("viewers")))
    # One row per country: the grand total is a single-partition window over a tiny frame.
    total = F.sum("watch_ms").over(Window.partitionBy())
    return per_country.select(
        "country",
        (F.col("watch_ms").cast("decimal(38,0)") / F.lit(1000)).cast("double").alias("watch_time"),
        F.col("viewers").cast("long").alias("viewers"),
        ratio_half_up("watch_ms", total, 2, scale=100).alias("share"))


def hourly_engagement(events: DataFrame) -> DataFrame:
    """Per media and UTC hour: events, plays, distinct loaders and viewers."""
    hourly = events.withColumn("hour_start", utc_hour_start("event_timestamp"))
    keys = ["hour_start", "media_id"]
    per_visitor = (hourly.groupBy(*keys, "visitor_id")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.count(F.when(is_play(), True)).alias("p")))
    out = (per_visitor.groupBy(*keys)
           .agg(F.sum("n").alias("events"), F.sum("p").alias("plays"),
                F.count("visitor_id").alias("loaders"),
                F.count(F.when(F.col("p") > 0, F.col("visitor_id"))).alias("viewers")))
    return out.select(*keys, *[F.col(c).cast("long").alias(c)
                               for c in ["events", "plays", "loaders", "viewers"]])


# --- per country and per day ------------------------------------------------------------

def country_daily_viewers(events: DataFrame, visitors: DataFrame) -> DataFrame:
    """Daily viewers per latest country and their share of that day's viewers."""
    viewers = (events.where(F.col("visitor_id").isNotNull() & is_play())
               .select("event_date", "visitor_id").distinct())
    joined = viewers.join(visitors.select("visitor_id", "country"), "visitor_id")
    per = joined.groupBy("event_date", "country").agg(F.count(F.lit(1)).alias("viewers"))
    day_total = F.sum("viewers").over(Window.partitionBy("event_date"))
    return per.select("event_date", "country", F.col("viewers").cast("long").alias("viewers"),
                      ratio_half_up("viewers", day_total, 2, scale=100).alias("share"))


def new_vs_returning_daily(events: DataFrame) -> DataFrame:
    """Per day: viewers, those playing for the first time, and those coming back."""
    days = (events.where(F.col("visitor_id").isNotNull() & is_play())
            .select("event_date", "visitor_id").distinct())
    first = days.groupBy("visitor_id").agg(F.min("event_date").alias("first_date"))
    joined = days.join(first, "visitor_id")
    out = (joined.groupBy("event_date")
           .agg(F.count(F.lit(1)).alias("viewers"),
                F.count(F.when(F.col("event_date") == F.col("first_date"), True))
                .alias("new_viewers")))
    return out.select("event_date", F.col("viewers").cast("long").alias("viewers"),
                      F.col("new_viewers").cast("long").alias("new_viewers"),
                      (F.col("viewers") - F.col("new_viewers")).cast("long")
                      .alias("returning_viewers"))


def weekly_cohort_retention(events: DataFrame) -> DataFrame:
    """Weekly cohorts by first play week and the share active in each later week."""
    weeks = (events.where(F.col("visitor_id").isNotNull() & is_play())
             .select(week_start("event_date").alias("week"), "visitor_id").distinct())
    cohort = weeks.groupBy("visitor_id").agg(F.min("week").alias("cohort_week"))
    joined = weeks.join(cohort, "visitor_id")
    offset = (F.datediff("week", "cohort_week") / F.lit(7)).cast("int")
    active = (joined.groupBy("cohort_week", offset.alias("week_offset"))
              .agg(F.count(F.lit(1)).alias("active")))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = active.join(sizes, "cohort_week")
    return out.select("cohort_week", "week_offset",
                      F.col("cohort_size").cast("long").alias("cohort_size"),
                      F.col("active").cast("long").alias("active"),
                      ratio_half_up("active", "cohort_size", 4).alias("retention"))


def rolling_7day_engagement(events: DataFrame, days: int = 7) -> DataFrame:
    """Per media and day, distinct loaders and viewers over the ``days`` days ending then.

    A visitor counts from an active day until ``days`` later. Only the days on which someone
    begins or ceases to count are added up, so a fact costs the same for any length of window;
    days without events inside a media's span are kept.
    """
    daily = _played_visitors(events, ["media_id", "event_date"])
    earlier = (Window.partitionBy("media_id", "visitor_id").orderBy("event_date")
               .rowsBetween(Window.unboundedPreceding, -1))
    day, played = F.col("event_date"), F.col("played")

    def begins(last_active):  # a visitor who still counts from an earlier day is not counted twice
        return F.greatest(day, F.date_add(last_active, days))

    def step(at, loaders, viewers):
        return F.struct(at.alias("event_date"), loaders.alias("loaders"), viewers.alias("viewers"))

    one, none = F.lit(1), F.lit(0)
    steps = daily.select("media_id", F.array(
        step(begins(F.max(day).over(earlier)), one, none),
        step(begins(F.max(F.when(played, day)).over(earlier)), none, F.when(played, one).otherwise(none)),
        step(F.date_add(day, days), -one, F.when(played, -one).otherwise(none))).alias("steps"))
    changes = (steps.select("media_id", F.inline("steps")).groupBy("media_id", "event_date")
               .agg(F.sum("loaders").alias("loaders"), F.sum("viewers").alias("viewers")))
    span = events.groupBy("media_id").agg(F.min("event_date").alias("lo"),
                                          F.max("event_date").alias("hi"))
    calendar = span.select("media_id", F.explode(F.sequence("lo", "hi")).alias("event_date"))
    so_far = Window.partitionBy("media_id").orderBy("event_date")
    return calendar.join(changes, ["media_id", "event_date"], "left").select(
        "media_id", "event_date",
        *[F.sum(F.coalesce(F.col(c), none)).over(so_far).cast("long").alias(f"{c}_7d")
          for c in ("loaders", "viewers")])


def heavy_visitors_daily(events: DataFrame, k: int = 20) -> DataFrame:
    """Per day, the ``k`` visitors with most loads (distinct event keys), ranked."""
    per = (events.where(F.col("visitor_id").isNotNull())
           .groupBy("event_date", "visitor_id")
           .agg(F.count_distinct("event_key").alias("loads"),
                F.count_distinct("media_id").alias("media")))
    w = Window.partitionBy("event_date").orderBy(F.desc("loads"), F.asc("visitor_id"))
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("event_date", F.col("rank").cast("int").alias("rank"), "visitor_id",
                         F.col("loads").cast("long").alias("loads"),
                         F.col("media").cast("long").alias("media"))


def shared_ip_visitors(events: DataFrame, min_visitors: int = 10) -> DataFrame:
    """IP addresses used by at least ``min_visitors`` distinct visitors."""
    known = events.where(F.col("ip_address").isNotNull() & F.col("visitor_id").isNotNull())
    per_visitor = (known.groupBy("ip_address", "visitor_id")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.min("event_timestamp").alias("lo"),
                        F.max("event_timestamp").alias("hi")))
    out = (per_visitor.groupBy("ip_address")
           .agg(F.count(F.lit(1)).alias("visitors"), F.sum("n").alias("events"),
                F.min("lo").alias("first_seen"), F.max("hi").alias("last_seen"))
           .where(F.col("visitors") >= min_visitors))
    return out.select("ip_address", F.col("visitors").cast("long").alias("visitors"),
                      F.col("events").cast("long").alias("events"), "first_seen", "last_seen")


def play_rate_anomalies(media_daily: DataFrame, lookback_days: int = 28, min_days: int = 7,
                        z_limit: float = 3.0) -> DataFrame:
    """Media days whose play rate is more than ``z_limit`` deviations from the media's
    previous ``lookback_days`` days (at least ``min_days`` of them)."""
    rated = media_daily.where(F.col("play_rate").isNotNull()).select(
        "event_date", "media_id", "play_rate",
        F.unix_date("event_date").cast("long").alias("day"))
    w = (Window.partitionBy("media_id").orderBy("day")
         .rangeBetween(-lookback_days, -1))
    stats = rated.select(
        "event_date", "media_id", "play_rate",
        F.count("play_rate").over(w).alias("n"),
        F.avg("play_rate").over(w).alias("baseline_mean"),
        F.stddev_pop("play_rate").over(w).alias("baseline_sd"))
    z = (F.col("play_rate") - F.col("baseline_mean")) / F.col("baseline_sd")
    out = (stats.where((F.col("n") >= min_days) & (F.col("baseline_sd") > 0))
           .withColumn("z", z).where(F.abs("z") > z_limit))
    return out.select("event_date", "media_id", "play_rate", "baseline_mean", "baseline_sd", "z")


def first_play_latency(events: DataFrame) -> DataFrame:
    """Per media: loaders, players, median seconds from first load to first play, and
    players whose first play was at their first load."""
    pairs = (events.where(F.col("visitor_id").isNotNull())
             .groupBy("media_id", "visitor_id")
             .agg(F.min("event_timestamp").alias("first_load"),
                  F.min(F.when(is_play(), F.col("event_timestamp"))).alias("first_play")))
    secs = F.floor((F.unix_micros("first_play") - F.unix_micros("first_load"))
                   / F.lit(1_000_000)).cast("long")
    # Counted per second first, so a media's median reads at most one row per second of its life.
    by_second = (pairs.groupBy("media_id", secs.alias("secs"))
                 .agg(F.count(F.lit(1)).alias("loaders"), F.count("first_play").alias("players"),
                      F.count_if(F.col("first_play") == F.col("first_load")).alias("same_event")))
    totals = by_second.groupBy("media_id").agg(
        *[F.sum(c).alias(c) for c in ("loaders", "players", "same_event")])
    so_far = F.sum("players").over(Window.partitionBy("media_id").orderBy("secs"))
    median = (by_second.where(F.col("secs").isNotNull()).select("media_id", "secs", so_far.alias("so_far"))
              .join(totals.select("media_id", "players"), "media_id")
              .where(F.col("so_far") * 2 >= F.col("players"))
              .groupBy("media_id").agg(F.min("secs").alias("median_seconds")))
    return totals.join(median, "media_id", "left").select(
        "media_id", "loaders", "players", "median_seconds", "same_event")


def _session_pieces(events: DataFrame, gap: int) -> DataFrame:
    """Known visitors' events with their hour (``chunk``) and a ``piece`` number within it.

    A new piece begins after each pause longer than ``gap`` microseconds. An hour holds few
    pieces, so joining them to sessions afterwards moves one row per piece, not per event.
    """
    rows = (events.where(F.col("visitor_id").isNotNull())
            .select("visitor_id", "media_id", "event_key", "event_timestamp", is_play().alias("play"),
                    F.unix_micros("event_timestamp").alias("us"),
                    sequences.time_bucket("event_timestamp").alias("chunk")))
    hour = Window.partitionBy("visitor_id", "chunk").orderBy("us")
    pause = F.col("us") - F.lag("us").over(hour) > gap
    # The running sum's frame includes ties, so events of one instant share a piece.
    return rows.withColumn("pause", F.when(pause, 1).otherwise(0)).withColumn("piece", F.sum("pause").over(hour))


def _number_sessions(pieces: DataFrame, gap: int) -> DataFrame:
    """Add ``session``, a number per visitor, to pieces with ``first_us`` and ``last_us``."""
    visitor = Window.partitionBy("visitor_id").orderBy("first_us")
    pause = F.col("first_us") - F.lag("last_us").over(visitor) > gap
    return pieces.withColumn("pause", F.when(pause, 1).otherwise(0)).withColumn(
        "session", F.sum("pause").over(visitor))


def viewer_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visitor sessions: runs of events with no pause longer than ``gap_minutes``."""
    gap = gap_minutes * 60 * 1_000_000
    pieces = (_session_pieces(events, gap).groupBy("visitor_id", "chunk", "piece")
              .agg(F.min("us").alias("first_us"), F.max("us").alias("last_us"),
                   F.count(F.lit(1)).alias("events"), F.count_if("play").alias("plays"),
                   F.collect_set("media_id").alias("media")))
    # One row per piece and media; a piece's counts stay on the first of its rows.
    rows = _number_sessions(pieces, gap).select("*", F.posexplode_outer("media").alias("pos", "media_id"))
    counts = [F.sum(F.when(F.coalesce("pos", F.lit(0)) == 0, F.col(c)).otherwise(0)).alias(c)
              for c in ("events", "plays")]
    out = rows.groupBy("visitor_id", "session").agg(
        F.timestamp_micros(F.min("first_us")).alias("session_start"),
        F.timestamp_micros(F.max("last_us")).alias("session_end"),
        F.count_distinct("media_id").alias("media"), *counts)
    return out.select("visitor_id", "session_start", "session_end", "events", "media", "plays")


def media_next_play(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """What viewers play after each media in the same session, to choose the follow-up video.

    Neighbouring plays of one media are one stay. ``transitions`` counts the stays on
    ``media_id`` followed by one on ``next_media_id`` (NULL: the session had no further play)
    and ``share`` is their part of all stays on ``media_id``.
    """
    gap = gap_minutes * 60 * 1_000_000
    rows = _session_pieces(events, gap)
    piece = ["visitor_id", "chunk", "piece"]
    order = [F.col("us"), F.col("event_key").isNull(), F.col("event_key"), F.col("media_id").isNull(), F.col("media_id")]
    within = Window.partitionBy(*piece).orderBy(*order)
    following = rows.where("play").select("media_id", F.lead(F.struct("media_id")).over(within).alias("next"))
    inner = following.where(F.col("next").isNotNull()).select("media_id", F.col("next.media_id").alias("next_media_id"))

    # The last play of a piece is followed by the first one of the session's next piece with plays.
    place = F.when(F.col("play"), F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)]))
    pieces = rows.groupBy(*piece).agg(F.min("us").alias("first_us"), F.max("us").alias("last_us"),
                                      F.min(place).alias("first"), F.max(place).alias("last"))
    played = _number_sessions(pieces, gap).where(F.col("first").isNotNull())
    session = Window.partitionBy("visitor_id", "session").orderBy("first_us")
    outer = played.select(F.col("last.o4").alias("media_id"), F.lead("first").over(session).alias("next"))

    same = F.col("media_id").eqNullSafe(F.col("next_media_id"))
    ends = outer.where(F.col("next").isNull()).select("media_id", F.lit(None).cast("string").alias("next_media_id"))
    moves = inner.unionByName(outer.where(F.col("next").isNotNull()).select(
        "media_id", F.col("next.o4").alias("next_media_id"))).where(~same)
    out = moves.unionByName(ends).groupBy("media_id", "next_media_id").agg(F.count(F.lit(1)).alias("transitions"))
    stays = F.sum("transitions").over(Window.partitionBy("media_id"))
    return out.withColumn("stays", stays).select(
        "media_id", "next_media_id", "transitions", ratio_half_up("transitions", "stays", 4).alias("share"))


def visitor_country_history(events: DataFrame) -> DataFrame:
    """Periods during which each visitor had one (country, IP address).

    Events are ordered by time; at one instant the event the visitor dimension would
    call latest comes last, so the current period agrees with it.
    """
    rows = (events.where(F.col("visitor_id").isNotNull())
            .select("visitor_id", "event_timestamp", "event_key", "country", "ip_address")
            .withColumn("chunk", sequences.time_bucket("event_timestamp")))
    order = ["event_timestamp", "event_key", "country", "ip_address"]
    rows = sequences.previous_values(rows, ["visitor_id"], order,
                                     ["event_timestamp", "country", "ip_address"], "chunk")
    changed = (F.col("prev_event_timestamp").isNull()
               | ~F.col("country").eqNullSafe(F.col("prev_country"))
               | ~F.col("ip_address").eqNullSafe(F.col("prev_ip_address")))
    starts = rows.where(changed).select("visitor_id", "event_timestamp", "event_key",
                                        "country", "ip_address", "chunk")
    starts = sequences.previous_values(starts, ["visitor_id"], order, ["event_timestamp"],
                                       "chunk", reverse=True, prefix="next_")
    return starts.select("visitor_id", "country", "ip_address",
                         F.col("event_timestamp").alias("valid_from"),
                         F.col("next_event_timestamp").alias("valid_to"),
                         F.col("next_event_timestamp").isNull().alias("is_current"))


# --- raw-layer quality ------------------------------------------------------------------

def raw_rows_per_day(raw: DataFrame) -> DataFrame:
    """Lines and distinct media per landed day."""
    per_media = raw.groupBy("event_date", "media_id").agg(F.count(F.lit(1)).alias("n"))
    out = per_media.groupBy("event_date").agg(F.sum("n").alias("rows"),
                                              F.count(F.lit(1)).alias("media"))
    return out.select("event_date", F.col("rows").cast("long").alias("rows"),
                      F.col("media").cast("long").alias("media"))


def late_landings(raw: DataFrame) -> DataFrame:
    """Lines per landed day by lag: landed day minus the UTC date of their time."""
    parsed = raw.select("event_date", parse_event_time("event_timestamp").alias("ts"))
    lag = F.datediff("event_date", utc_date("ts")).cast("int")
    out = (parsed.where(F.col("ts").isNotNull())
           .groupBy("event_date", lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("rows")))
    return out.select("event_date", "lag_days", F.col("rows").cast("long").alias("rows"))


def data_quality_daily(raw: DataFrame) -> DataFrame:
    """Raw defects per landed day: missing values, bad times, exact repeats, bad fractions."""
    lines = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    wp = F.col("watched_percent")

    def weighted(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(0))

    out = lines.groupBy("event_date").agg(
        F.sum("n").alias("rows"),
        weighted(F.col("visitor_id").isNull()).alias("null_visitor"),
        weighted(F.col("country").isNull()).alias("null_country"),
        weighted(F.col("event_key").isNull()).alias("null_event_key"),
        weighted(wp.isNull()).alias("null_fraction"),
        weighted(parse_event_time("event_timestamp").isNull()).alias("bad_timestamp"),
        F.sum(F.col("n") - 1).alias("exact_repeats"),
        weighted(wp.isNotNull() & ((wp < 0) | (wp > 1))).alias("fraction_out_of_range"))
    return out.select("event_date", *[F.col(c).cast("long").alias(c) for c in out.columns[1:]])


def media_coverage(events: DataFrame, media: DataFrame) -> DataFrame:
    """Media with events but no metadata (orphan), metadata but no events (unused), or both."""
    counts = events.groupBy("media_id").agg(F.count(F.lit(1)).alias("events"))
    known = media.select("media_id").distinct().withColumn("in_media", F.lit(True))
    out = counts.join(known, "media_id", "full")
    events_n = F.coalesce(F.col("events"), F.lit(0))
    in_media = F.coalesce(F.col("in_media"), F.lit(False))
    status = (F.when(~in_media, "orphan").when(events_n == 0, "unused").otherwise("ok"))
    return out.select("media_id", events_n.cast("long").alias("events"),
                      in_media.alias("in_media"), status.alias("status"))


def events_dedup_key_disagreement(four_keys: DataFrame, three_keys: DataFrame) -> DataFrame:
    """Per day, rows kept by the four-key and three-key rules and groups they split."""
    a = four_keys.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows_four_keys"))
    b = three_keys.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows_three_keys"))
    groups = (four_keys.groupBy("event_date", "visitor_id", "media_id", "event_timestamp")
              .agg(F.count(F.lit(1)).alias("keys"))
              .groupBy("event_date")
              .agg(F.count(F.when(F.col("keys") > 1, True)).alias("groups_with_several_keys")))
    out = a.join(b, "event_date", "full").join(groups, "event_date", "left")
    four = F.coalesce(F.col("rows_four_keys"), F.lit(0))
    three = F.coalesce(F.col("rows_three_keys"), F.lit(0))
    return out.select("event_date", four.cast("long").alias("rows_four_keys"),
                      three.cast("long").alias("rows_three_keys"),
                      (four - three).cast("long").alias("removed_by_three_keys"),
                      F.coalesce(F.col("groups_with_several_keys"), F.lit(0)).cast("long")
                      .alias("groups_with_several_keys"))


# --- DuckDB statement of the same result -----------------------------------------
# An independent check for the tests: plain SQL over the input tables registered as
# views under their own names. Timestamps come back as UTC wall-clock values.


RAW_ROWS_PER_DAY_SQL = r"""
SELECT event_date, COUNT(*) AS rows, COUNT(DISTINCT media_id) AS media
FROM raw_events GROUP BY event_date
"""



LATE_LANDINGS_SQL = "WITH " + PARSED_RAW_EVENTS_CTE + r"""
SELECT event_date, CAST(event_date - CAST(timezone('UTC', ts) AS DATE) AS INTEGER) AS lag_days,
       COUNT(*) AS rows
FROM parsed WHERE ts IS NOT NULL GROUP BY ALL
"""



DATA_QUALITY_DAILY_SQL = "WITH " + PARSED_RAW_EVENTS_CTE + r""",
distinct_lines AS (
  SELECT event_date, COUNT(*) AS n FROM (SELECT DISTINCT * FROM raw_events) GROUP BY event_date
)
SELECT p.event_date, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE visitor_id IS NULL) AS null_visitor,
  COUNT(*) FILTER (WHERE country IS NULL) AS null_country,
  COUNT(*) FILTER (WHERE event_key IS NULL) AS null_event_key,
  COUNT(*) FILTER (WHERE watched_percent IS NULL) AS null_fraction,
  COUNT(*) FILTER (WHERE ts IS NULL) AS bad_timestamp,
  COUNT(*) - ANY_VALUE(d.n) AS exact_repeats,
  COUNT(*) FILTER (WHERE watched_percent < 0 OR watched_percent > 1) AS fraction_out_of_range
FROM parsed p JOIN distinct_lines d USING (event_date)
GROUP BY p.event_date
"""



EVENTS_DEDUP_KEY_DISAGREEMENT_SQL = "WITH " + CURATED_EVENTS_CTE + r""",
three AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS event_date,
         row_number() OVER (PARTITION BY visitor_id, media_id, ts) AS rn
  FROM parsed WHERE ts IS NOT NULL
),
a AS (SELECT event_date, COUNT(*) AS n4 FROM events GROUP BY ALL),
b AS (SELECT event_date, COUNT(*) AS n3 FROM three WHERE rn = 1 GROUP BY ALL),
g AS (
  SELECT event_date, COUNT(*) FILTER (WHERE k > 1) AS several
  FROM (SELECT event_date, visitor_id, media_id, event_timestamp, COUNT(*) AS k
        FROM events GROUP BY ALL)
  GROUP BY event_date
)
SELECT COALESCE(a.event_date, b.event_date) AS event_date,
       COALESCE(n4, 0) AS rows_four_keys, COALESCE(n3, 0) AS rows_three_keys,
       COALESCE(n4, 0) - COALESCE(n3, 0) AS removed_by_three_keys,
       COALESCE(several, 0) AS groups_with_several_keys
FROM a FULL JOIN b ON a.event_date = b.event_date
LEFT JOIN g ON g.event_date = COALESCE(a.event_date, b.event_date)
"""



HOURLY_ENGAGEMENT_SQL = "WITH " + CURATED_EVENTS_CTE + r"""
SELECT date_trunc('hour', event_timestamp) AS hour_start, media_id,
       COUNT(*) AS events,
       COUNT(*) FILTER (WHERE watched_percent > 0.01) AS plays,
       COUNT(DISTINCT visitor_id) AS loaders,
       COUNT(DISTINCT visitor_id) FILTER (WHERE watched_percent > 0.01) AS viewers
FROM events GROUP BY ALL
"""



COMPLETION_RATE_DAILY_SQL = "WITH " + CURATED_EVENTS_CTE + r""",
views AS (
  SELECT event_date, media_id, event_key, MAX(watched_percent) AS reach
  FROM events WHERE event_key IS NOT NULL GROUP BY ALL
)
SELECT event_date, media_id, COUNT(*) AS views,
       COUNT(*) FILTER (WHERE reach >= 0.95) AS completed,
       CAST((2000 * COUNT(*) FILTER (WHERE reach >= 0.95) + COUNT(*)) // (2 * COUNT(*))
            AS DOUBLE) / 1000 AS completion_rate
FROM views GROUP BY ALL
"""



AUDIENCE_RETENTION_CURVE_SQL = "WITH " + CURATED_EVENTS_CTE + r""",
views AS (
  SELECT media_id, event_key, MAX(watched_percent) AS reach
  FROM events WHERE event_key IS NOT NULL AND watched_percent IS NOT NULL GROUP BY ALL
),
steps AS (SELECT CAST(range AS INTEGER) AS step FROM range(1, 11))
SELECT media_id, step, COUNT(*) FILTER (WHERE reach >= step / 10) AS views_reached,
       CAST((20000 * COUNT(*) FILTER (WHERE reach >= step / 10) + COUNT(*)) // (2 * COUNT(*))
            AS DOUBLE) / 10000 AS share
FROM views, steps GROUP BY media_id, step
"""



MONTHLY_UNIQUE_VIEWERS_BY_MEDIA_SQL = "WITH " + CURATED_EVENTS_CTE + r"""
SELECT media_id, strftime(event_date, '%Y-%m') AS year_month,
       COUNT(DISTINCT visitor_id) AS loaders,
       COUNT(DISTINCT visitor_id) FILTER (WHERE watched_percent > 0.01) AS viewers
FROM events GROUP BY ALL
"""



TOP_MEDIA_BY_MONTHLY_PLAYS_SQL = "WITH " + CURATED_EVENTS_CTE + "," + MEDIA_DAILY_CTE + r""",
monthly AS (
  SELECT strftime(event_date, '%Y-%m') AS year_month, media_id,
         SUM(COALESCE(unique_plays, 0)) AS plays
  FROM media_days GROUP BY ALL
),
top_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY plays DESC, media_id) AS rank
  FROM monthly
)
SELECT year_month, CAST(rank AS INTEGER) AS rank, media_id, CAST(plays AS BIGINT) AS plays
FROM top_ranked WHERE rank <= 10
"""



CHANNEL_DAILY_ENGAGEMENT_SQL = "WITH " + CURATED_EVENTS_CTE + "," + MEDIA_CTE + r""",
agg AS (
  SELECT e.event_date, m.channel, COUNT(DISTINCT e.visitor_id) AS loaders,
         COUNT(DISTINCT e.visitor_id) FILTER (WHERE e.watched_percent > 0.01) AS viewers
  FROM events e JOIN media m USING (media_id) GROUP BY ALL
)
SELECT event_date, channel, loaders, viewers,
       CASE WHEN loaders > 0 THEN CAST((2000 * viewers + loaders) // (2 * loaders) AS DOUBLE)
            / 1000 END AS play_rate
FROM agg
"""



LATEST_COUNTRY_CTE = r""",
latest AS (
  SELECT visitor_id, country, ip_address FROM (
    SELECT visitor_id, country, ip_address,
           row_number() OVER (PARTITION BY visitor_id
                              ORDER BY event_timestamp DESC, event_key DESC NULLS LAST,
                                       country DESC NULLS LAST,
                                       ip_address DESC NULLS LAST) AS rn
    FROM events) WHERE rn = 1
)"""



COUNTRY_DAILY_VIEWERS_SQL = "WITH " + CURATED_EVENTS_CTE + LATEST_COUNTRY_CTE + r""",
viewers AS (
  SELECT DISTINCT event_date, visitor_id FROM events
  WHERE visitor_id IS NOT NULL AND watched_percent > 0.01
),
per AS (
  SELECT v.event_date, l.country, COUNT(*) AS viewers
  FROM viewers v JOIN latest l USING (visitor_id) GROUP BY ALL
)
SELECT event_date, country, viewers,
       CAST((20000 * viewers + SUM(viewers) OVER (PARTITION BY event_date))
            // (2 * SUM(viewers) OVER (PARTITION BY event_date)) AS DOUBLE) / 100 AS share
FROM per
"""



NEW_VS_RETURNING_DAILY_SQL = "WITH " + CURATED_EVENTS_CTE + r""",
days AS (
  SELECT DISTINCT event_date, visitor_id FROM events
  WHERE visitor_id IS NOT NULL AND watched_percent > 0.01
),
firsts AS (SELECT visitor_id, MIN(event_date) AS first_date FROM days GROUP BY ALL)
SELECT event_date, COUNT(*) AS viewers,
       COUNT(*) FILTER (WHERE event_date = first_date) AS new_viewers,
       COUNT(*) FILTER (WHERE event_date <> first_date) AS returning_viewers
FROM days JOIN firsts USING (visitor_id) GROUP BY event_date
"""



WEEKLY_COHORT_RETENTION_SQL = "WITH " + CURATED_EVENTS_CTE + r""",
weeks AS (
  SELECT DISTINCT CAST(date_trunc('week', event_date) AS DATE) AS week, visitor_id
  FROM events WHERE visitor_id IS NOT NULL AND watched_percent > 0.01
),
cohorts AS (SELECT visitor_id, MIN(week) AS cohort_week FROM weeks GROUP BY ALL),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM cohorts GROUP BY ALL),
active AS (
  SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
         COUNT(*) AS active
  FROM weeks w JOIN cohorts c USING (visitor_id) GROUP BY ALL
)
SELECT a.cohort_week, a.week_offset, s.cohort_size, a.active,
       CAST((20000 * a.active + s.cohort_size) // (2 * s.cohort_size) AS DOUBLE) / 10000
         AS retention
FROM active a JOIN sizes s USING (cohort_week)
"""



HEAVY_VISITORS_DAILY_SQL = "WITH " + CURATED_EVENTS_CTE + r""",
per AS (
  SELECT event_date, visitor_id, COUNT(DISTINCT event_key) AS loads,
         COUNT(DISTINCT media_id) AS media
  FROM events WHERE visitor_id IS NOT NULL GROUP BY ALL
),
top_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY loads DESC, visitor_id) AS rank
  FROM per
)
SELECT event_date, CAST(rank AS INTEGER) AS rank, visitor_id, loads, media
FROM top_ranked WHERE rank <= 20
"""



SHARED_IP_VISITORS_SQL = "WITH " + CURATED_EVENTS_CTE + r"""
SELECT ip_address, COUNT(DISTINCT visitor_id) AS visitors, COUNT(*) AS events,
       MIN(event_timestamp) AS first_seen, MAX(event_timestamp) AS last_seen
FROM events WHERE ip_address IS NOT NULL AND visitor_id IS NOT NULL
GROUP BY ip_address HAVING COUNT(DISTINCT visitor_id) >= 10
"""



FIRST_PLAY_LATENCY_SQL = "WITH " + CURATED_EVENTS_CTE + r""",
pairs AS (
  SELECT media_id, visitor_id, MIN(event_timestamp) AS first_load,
         MIN(event_timestamp) FILTER (WHERE watched_percent > 0.01) AS first_play
  FROM events WHERE visitor_id IS NOT NULL GROUP BY ALL
)
SELECT media_id, COUNT(*) AS loaders, COUNT(first_play) AS players,
       CAST(quantile_disc(CAST(floor((epoch_us(first_play) - epoch_us(first_load)) / 1e6)
                               AS BIGINT), 0.5) AS BIGINT) AS median_seconds,
       COUNT(*) FILTER (WHERE first_play = first_load) AS same_event
FROM pairs GROUP BY media_id
"""



VIEWER_SESSIONS_SQL = "WITH " + CURATED_EVENTS_CTE + r""",
ordered AS (
  SELECT *, LAG(event_timestamp) OVER (PARTITION BY visitor_id ORDER BY event_timestamp)
            AS prev_ts
  FROM events WHERE visitor_id IS NOT NULL
),
marked AS (
  SELECT *, SUM(CASE WHEN prev_ts IS NULL OR event_timestamp - prev_ts > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END)
              OVER (PARTITION BY visitor_id ORDER BY event_timestamp
                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM ordered
)
SELECT visitor_id, MIN(event_timestamp) AS session_start, MAX(event_timestamp) AS session_end,
       COUNT(*) AS events, COUNT(DISTINCT media_id) AS media,
       COUNT(*) FILTER (WHERE watched_percent > 0.01) AS plays
FROM marked GROUP BY visitor_id, session
"""


MEDIA_NEXT_PLAY_SQL = "WITH " + CURATED_EVENTS_CTE + r""",
ordered AS (
  SELECT *, LAG(event_timestamp) OVER (PARTITION BY visitor_id ORDER BY event_timestamp)
            AS prev_ts
  FROM events WHERE visitor_id IS NOT NULL
),
marked AS (
  SELECT *, SUM(CASE WHEN event_timestamp - prev_ts > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY visitor_id ORDER BY event_timestamp
                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM ordered
),
plays AS (
  SELECT media_id, LEAD(media_id) OVER w AS next_media_id, LEAD(1) OVER w IS NULL AS ends
  FROM marked WHERE watched_percent > 0.01
  WINDOW w AS (PARTITION BY visitor_id, session
               ORDER BY event_timestamp, event_key NULLS LAST, media_id NULLS LAST)
),
moves AS (
  SELECT media_id, next_media_id, COUNT(*) AS transitions FROM plays
  WHERE ends OR media_id IS DISTINCT FROM next_media_id GROUP BY ALL
)
SELECT media_id, next_media_id, transitions,
       FLOOR((transitions * 20000 + stays) / (2 * stays)) / 10000 AS share
FROM (SELECT *, SUM(transitions) OVER (PARTITION BY media_id) AS stays FROM moves)
"""


VISITOR_COUNTRY_HISTORY_SQL = "WITH " + CURATED_EVENTS_CTE + r""",
ordered AS (
  SELECT visitor_id, country, ip_address, event_timestamp,
         LAG(country) OVER w AS prev_country, LAG(ip_address) OVER w AS prev_ip,
         row_number() OVER w AS pos
  FROM events WHERE visitor_id IS NOT NULL
  WINDOW w AS (PARTITION BY visitor_id ORDER BY event_timestamp, event_key NULLS FIRST,
               country NULLS FIRST, ip_address NULLS FIRST)
),
starts AS (
  SELECT * FROM ordered
  WHERE pos = 1 OR prev_country IS DISTINCT FROM country OR prev_ip IS DISTINCT FROM ip_address
)
SELECT visitor_id, country, ip_address, event_timestamp AS valid_from,
       LEAD(event_timestamp) OVER (PARTITION BY visitor_id ORDER BY pos) AS valid_to,
       LEAD(event_timestamp) OVER (PARTITION BY visitor_id ORDER BY pos) IS NULL AS is_current
FROM starts
"""



ROLLING_7DAY_ENGAGEMENT_SQL = "WITH " + CURATED_EVENTS_CTE + r""",
spans AS (SELECT media_id, MIN(event_date) AS lo, MAX(event_date) AS hi FROM events GROUP BY ALL),
calendar AS (
  SELECT media_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS event_date
  FROM spans
),
per AS (
  SELECT c.media_id, c.event_date, COUNT(DISTINCT e.visitor_id) AS loaders_7d,
         COUNT(DISTINCT e.visitor_id) FILTER (WHERE e.watched_percent > 0.01) AS viewers_7d
  FROM calendar c LEFT JOIN events e
    ON e.media_id = c.media_id AND e.event_date BETWEEN c.event_date - 6 AND c.event_date
  GROUP BY ALL
)
SELECT media_id, event_date, loaders_7d, viewers_7d FROM per
"""



PLAY_RATE_ANOMALIES_SQL = "WITH " + CURATED_EVENTS_CTE + "," + MEDIA_DAILY_CTE + r""",
stats AS (
  SELECT event_date, media_id, play_rate,
         COUNT(play_rate) OVER w AS n, AVG(play_rate) OVER w AS baseline_mean,
         STDDEV_POP(play_rate) OVER w AS baseline_sd
  FROM media_days WHERE play_rate IS NOT NULL
  WINDOW w AS (PARTITION BY media_id ORDER BY event_date
               RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT event_date, media_id, play_rate, baseline_mean, baseline_sd,
       (play_rate - baseline_mean) / baseline_sd AS z
FROM stats
WHERE n >= 7 AND baseline_sd > 0 AND abs((play_rate - baseline_mean) / baseline_sd) > 3
"""



VISITOR_DAILY_CTE = r""",
vplays AS (
  SELECT event_date, media_id, visitor_id, COUNT(DISTINCT event_key) AS unique_plays
  FROM events WHERE watched_percent > 0.01 GROUP BY ALL
),
vloads AS (
  SELECT event_date, media_id, visitor_id, COUNT(DISTINCT event_key) AS unique_loads
  FROM events GROUP BY ALL
),
vwatch AS (
  SELECT event_date, media_id, visitor_id, SUM(w) AS watch_time FROM (
    SELECT DISTINCT event_key, event_date, media_id, visitor_id,
      ROUND(CAST(watched_percent AS DECIMAL(20,8)) * CAST(duration AS DECIMAL(20,8)), 3) AS w
    FROM events INNER JOIN media USING (media_id)
    WHERE watched_percent > 0.01 AND duration IS NOT NULL) GROUP BY ALL
),
v2 AS (
  SELECT event_date, media_id, visitor_id, COALESCE(unique_plays, 0) AS unique_plays,
         unique_loads, COALESCE(watch_time, 0) AS watch_time
  FROM vloads LEFT JOIN vplays USING (event_date, media_id, visitor_id)
  LEFT JOIN vwatch USING (event_date, media_id, visitor_id)
)"""



MEDIA_DAILY_WATCH_TIME_SQL = ("WITH " + CURATED_EVENTS_CTE + "," + MEDIA_CTE
                              + VISITOR_DAILY_CTE + r"""
SELECT event_date, media_id, CAST(ms AS DOUBLE) / 1000 AS watch_time, viewers,
       CASE WHEN viewers > 0 THEN CAST((2 * ms + viewers) // (2 * viewers) AS DOUBLE) / 1000
       END AS avg_watch_per_viewer
FROM (
  SELECT event_date, media_id, CAST(SUM(watch_time) * 1000 AS BIGINT) AS ms,
         COUNT(*) FILTER (WHERE visitor_id IS NOT NULL AND unique_plays > 0) AS viewers
  FROM v2 GROUP BY event_date, media_id)
""")



WATCH_TIME_BY_COUNTRY_SQL = ("WITH " + CURATED_EVENTS_CTE + "," + MEDIA_CTE + VISITOR_DAILY_CTE
                             + LATEST_COUNTRY_CTE + r""",
per AS (
  SELECT l.country, SUM(v2.watch_time) AS watch_time,
         COUNT(DISTINCT v2.visitor_id) FILTER (WHERE v2.unique_plays > 0) AS viewers
  FROM v2 JOIN latest l USING (visitor_id) WHERE v2.visitor_id IS NOT NULL GROUP BY ALL
)
SELECT country, CAST(watch_time AS DOUBLE) AS watch_time, viewers,
       CASE WHEN SUM(ms) OVER () > 0
            THEN CAST((20000 * ms + SUM(ms) OVER ()) // (2 * SUM(ms) OVER ()) AS DOUBLE) / 100
       END AS share
FROM (SELECT *, CAST(watch_time * 1000 AS BIGINT) AS ms FROM per)
""")



MEDIA_LIFETIME_SUMMARY_SQL = ("WITH " + CURATED_EVENTS_CTE + "," + MEDIA_CTE + VISITOR_DAILY_CTE
                              + r""",
base AS (
  SELECT media_id, MIN(event_date) AS first_date, MAX(event_date) AS last_date,
         COUNT(DISTINCT event_date) AS active_days, COUNT(DISTINCT visitor_id) AS loaders,
         COUNT(DISTINCT visitor_id) FILTER (WHERE watched_percent > 0.01) AS viewers,
         COUNT(DISTINCT event_key) FILTER (WHERE watched_percent > 0.01) AS play_keys
  FROM events GROUP BY media_id
),
w AS (SELECT media_id, SUM(watch_time) AS watch_time FROM v2 GROUP BY media_id)
SELECT b.*, CAST(COALESCE(w.watch_time, 0) AS DOUBLE) AS watch_time
FROM base b LEFT JOIN w USING (media_id)
""")



MEDIA_COVERAGE_SQL = "WITH " + CURATED_EVENTS_CTE + "," + MEDIA_CTE + r""",
counts AS (SELECT media_id, COUNT(*) AS events FROM events GROUP BY ALL)
SELECT COALESCE(c.media_id, m.media_id) AS media_id, COALESCE(c.events, 0) AS events,
       m.media_id IS NOT NULL AS in_media,
       CASE WHEN m.media_id IS NULL THEN 'orphan'
            WHEN COALESCE(c.events, 0) = 0 THEN 'unused' ELSE 'ok' END AS status
FROM counts c FULL JOIN media m ON c.media_id = m.media_id
"""
