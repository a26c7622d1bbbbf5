"""Approximate counts from mergeable summaries.

Distinct counts use Spark's HLL sketches (``hll_sketch_agg``): a daily sketch per group is a
few tens of kilobytes whatever the traffic, and sketches of many days merge (``hll_union_agg``)
into the sketch of the whole span, so monthly or yearly estimates never rescan events.
With ``lg_k = 14`` the relative standard error is about 0.8%, and small sets are counted
exactly. Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlytics.functions import is_play, year_month

LG_K = 14
QUANTILE_ACCURACY = 10_000


def daily_viewer_sketches(events: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Per (event_date, media): sketches of distinct loaders and of distinct players."""
    return (events.groupBy("event_date", "media_id")
            .agg(F.hll_sketch_agg("visitor_id", lg_k).alias("loaders_sketch"),
                 F.hll_sketch_agg(F.when(is_play(), F.col("visitor_id")), lg_k)
                 .alias("players_sketch")))


def estimate(sketch) -> F.Column:
    return F.hll_sketch_estimate(sketch).cast("double")


def approx_daily_viewers(events: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Estimated daily distinct loaders and players per media."""
    sk = daily_viewer_sketches(events, lg_k)
    return sk.select("event_date", "media_id",
                     estimate("loaders_sketch").alias("approx_loads"),
                     estimate("players_sketch").alias("approx_plays"))


def merge_viewer_sketches(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Merge daily sketches over ``keys`` (e.g. media and month) and estimate the span."""
    return (sketches.groupBy(*keys)
            .agg(F.hll_union_agg("loaders_sketch", True).alias("loaders_sketch"),
                 F.hll_union_agg("players_sketch", True).alias("players_sketch"))
            .select(*keys, estimate("loaders_sketch").alias("approx_loads"),
                    estimate("players_sketch").alias("approx_plays")))


def daily_country_sketches(events: DataFrame, visitors: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Per (event_date, latest country): a sketch of the day's distinct viewers."""
    viewers = (events.where(F.col("visitor_id").isNotNull() & is_play())
               .select("event_date", "visitor_id").distinct())
    joined = viewers.join(visitors.select("visitor_id", "country"), "visitor_id")
    return (joined.groupBy("event_date", "country")
            .agg(F.hll_sketch_agg("visitor_id", lg_k).alias("viewers_sketch")))


def approx_monthly_viewers_by_country(events: DataFrame, visitors: DataFrame,
                                      lg_k: int = LG_K) -> DataFrame:
    """Estimated monthly distinct viewers per latest country, merged from daily sketches."""
    daily = daily_country_sketches(events, visitors, lg_k)
    monthly = (daily.groupBy(year_month("event_date").alias("year_month"), "country")
               .agg(F.hll_union_agg("viewers_sketch", True).alias("s")))
    return monthly.select("year_month", "country", estimate("s").alias("approx_viewers"))


def watch_time_quantiles(events: DataFrame, media: DataFrame,
                         accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per media: views, and approximate median, 90th and 99th percentile watch seconds."""
    views = (events.where(F.col("event_key").isNotNull() & F.col("watched_percent").isNotNull())
             .groupBy("media_id", "event_key")
             .agg(F.max("watched_percent").alias("reach")))
    timed = views.join(media.where(F.col("duration").isNotNull())
                       .select("media_id", "duration"), "media_id")
    secs = F.col("reach") * F.col("duration")
    q = F.percentile_approx(secs, [0.5, 0.9, 0.99], accuracy)
    out = timed.groupBy("media_id").agg(F.count(F.lit(1)).alias("views"), q.alias("q"))
    return out.select("media_id", F.col("views").cast("long").alias("views"),
                      F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_top_visitors(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` visitors with most loads over the whole period.

    Counts are exact: the grouped count combines map-side and spills, so memory per task
    stays bounded, and only ``k`` rows per partition reach the final top-k step.
    """
    loads = (events.where(F.col("visitor_id").isNotNull())
             .groupBy("visitor_id").agg(F.count(F.lit(1)).alias("loads")))
    top = loads.orderBy(F.desc("loads"), F.asc("visitor_id")).limit(k)
    return top.select("visitor_id", F.col("loads").cast("double").alias("approx_loads"))


def approx_top_countries(events: DataFrame, visitors: DataFrame, k: int = 5,
                         lg_k: int = LG_K) -> DataFrame:
    """Approximate top countries by viewer share, from per-country viewer sketches."""
    viewer_flags = (events.where(F.col("visitor_id").isNotNull() & is_play()
                                 & F.col("event_key").isNotNull())
                    .select("visitor_id").distinct())
    joined = viewer_flags.join(visitors.select("visitor_id", "country"), "visitor_id")
    per = joined.groupBy("country").agg(F.hll_sketch_agg("visitor_id", lg_k).alias("s"))
    # One row per country: the union of all country sketches is a single-partition window.
    total = F.hll_sketch_estimate(F.hll_union_agg("s", True).over(Window.partitionBy()))
    est = per.select("country", estimate("s").alias("approx_viewers"),
                     total.cast("double").alias("total"))
    out = est.select("country", "approx_viewers",
                     (F.lit(100.0) * F.col("approx_viewers") / F.col("total"))
                     .alias("approx_percent"))
    return out.orderBy(F.desc("approx_percent"), F.asc_nulls_last("country")).limit(k)
