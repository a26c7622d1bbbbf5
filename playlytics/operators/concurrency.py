"""How many people watch at the same moment.

Watching is cut at full hours, so every hour is counted on its own and a visitor with very many
events is spread over hours. Within an hour, changes are summed minute by minute, and only one
row per minute goes on to find the peak; no task holds more than a minute of all traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlytics.functions import is_play
from playlytics.operators.curate import CURATED_EVENTS_CTE
from playlytics.operators.joins import join_dimension
from playlytics.operators.media import MEDIA_CTE

SECOND = 1_000_000
MINUTE, HOUR = 60 * SECOND, 3600 * SECOND


def _watching(events: DataFrame, media: DataFrame) -> DataFrame:
    """Each visitor's time spent watching, in microseconds, cut at full hours."""
    plays = join_dimension(events.where(is_play() & F.col("visitor_id").isNotNull()),
                           media.where("duration is not null").select("media_id", "duration"), "media_id")
    seconds = F.floor(F.col("watched_percent").cast("decimal(20,8)") * F.col("duration").cast("decimal(20,8)"))
    spans = plays.select("visitor_id", F.unix_micros("event_timestamp").alias("stop"), seconds.cast("long").alias("s")
                         ).where("s >= 1").withColumn("start", F.col("stop") - F.col("s") * SECOND)
    hours = F.sequence(F.floor(F.col("start") / HOUR), F.floor((F.col("stop") - 1) / HOUR))
    return spans.withColumn("hour", F.explode(hours)).select(
        "visitor_id", "hour", F.greatest("start", F.col("hour") * HOUR).alias("start"),
        F.least("stop", (F.col("hour") + 1) * HOUR).alias("stop"))


def peak_concurrent_viewers(events: DataFrame, media: DataFrame) -> DataFrame:
    """Per UTC date, the most visitors watching at one instant, and the first such instant.

    An event is received when its watching ends, so it covers the whole seconds watched before
    its time, the end excluded. A visitor counts once, however many of their events overlap.
    """
    # Of each event, only what the visitor's earlier ones leave uncovered.
    earlier = (Window.partitionBy("visitor_id", "hour").orderBy("start", "stop")
               .rowsBetween(Window.unboundedPreceding, -1))
    own = (_watching(events, media).withColumn("reach", F.max("stop").over(earlier))
           .where("reach is null or stop > reach").withColumn("start", F.greatest("start", "reach")))
    changes = own.select("hour", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("stop").alias("at"), F.lit(-1).alias("change")))).alias("c")).select("hour", "c.*").where(
            F.col("at") < (F.col("hour") + 1) * HOUR)  # the next hour starts from nobody
    minute = F.floor(F.col("at") / MINUTE)
    # The frame takes in all changes of the same instant, so leaving and starting at once cancel out.
    level = F.sum("change").over(Window.partitionBy("hour", "minute").orderBy("at"))
    minutes = (changes.withColumn("minute", minute).withColumn("level", level).groupBy("hour", "minute")
               .agg(F.sum("change").alias("change"), F.max(F.struct("level", (-F.col("at")).alias("negated"))).alias("top")))
    before = F.sum("change").over(Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1))
    peaks = minutes.select(F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")).alias("event_date"), F.struct(
        (F.coalesce(before, F.lit(0)) + F.col("top")["level"]).alias("viewers"), F.col("top")["negated"].alias("at")).alias("peak"))
    return peaks.groupBy("event_date").agg(F.max("peak").alias("peak")).select(
        "event_date", F.col("peak.viewers").alias("peak_viewers"), F.timestamp_micros(-F.col("peak.at")).alias("peak_at"))


# --- DuckDB statement of the same result -------------------------------------------------

PEAK_CONCURRENT_VIEWERS_SQL = "WITH " + CURATED_EVENTS_CTE + "," + MEDIA_CTE + r""",
lengths AS (
  SELECT visitor_id, event_timestamp AS stop,
         CAST(floor(CAST(watched_percent AS DECIMAL(20,8)) * CAST(duration AS DECIMAL(20,8))) AS BIGINT) AS s
  FROM events JOIN media USING (media_id)
  WHERE visitor_id IS NOT NULL AND watched_percent > 0.01 AND duration IS NOT NULL
),
spans AS (SELECT visitor_id, stop - to_seconds(s) AS start, stop FROM lengths WHERE s >= 1),
moments AS (
  SELECT start AS moment FROM spans
  UNION
  SELECT unnest(generate_series(date_trunc('day', start) + INTERVAL 1 DAY, stop - INTERVAL 1 MICROSECOND,
                                INTERVAL 1 DAY)) FROM spans
),
levels AS (
  SELECT moment, COUNT(DISTINCT visitor_id) AS viewers
  FROM moments JOIN spans ON start <= moment AND moment < stop GROUP BY moment
)
SELECT CAST(moment AS DATE) AS event_date, viewers AS peak_viewers, moment AS peak_at
FROM levels QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY viewers DESC, moment) = 1
"""
