"""Events beside the version of their media's metadata that held at the time.

A media has as many versions as ingest runs changed it, so joining events to the versions of
their media by time multiplies nothing: every event meets one version, or one per change whose
neighbourhood it falls into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlytics.functions import is_play, parse_offset_time, ratio_half_up
from playlytics.operators.joins import join_dimension
from playlytics.schemas import CURATED_EVENT_COLUMNS


def events_enriched(events: DataFrame, history: DataFrame) -> DataFrame:
    """Curated events with the name, channel and duration their media had at that moment.

    An event before its media's first version takes that one; media without any version give
    NULLs. ``watch_seconds`` is 0 for events that are no play and where the duration is unknown.
    """
    first = F.min(F.coalesce("valid_from", F.lit("0001-01-01").cast("timestamp"))).over(Window.partitionBy("media_id"))
    versions = history.select(
        F.col("media_id").alias("_media"), "name", "channel", "duration", "valid_to",
        F.when(F.col("valid_from") > first, F.col("valid_from")).alias("valid_from"))
    time = F.col("event_timestamp")
    held = ((F.col("media_id") == F.col("_media")) & (F.col("valid_from").isNull() | (time >= F.col("valid_from")))
            & (F.col("valid_to").isNull() | (time < F.col("valid_to"))))
    watched = F.when(is_play(), F.col("watched_percent") * F.col("duration"))
    return join_dimension(events, versions, held, "left").select(
        *CURATED_EVENT_COLUMNS, "name", "channel", "duration", is_play().alias("is_play"),
        F.coalesce(watched, F.lit(0.0)).alias("watch_seconds"))


def title_change_impact(events: DataFrame, history: DataFrame, days: int = 14) -> DataFrame:
    """Loaders, viewers and play rate in the ``days`` before and after a media's title or video
    file changed; one row per change, also without events."""
    order = Window.partitionBy("media_id").orderBy(F.col("valid_from").asc_nulls_first())
    changed = [(~F.col(c).eqNullSafe(F.lag(c).over(order))).alias(f"{c}_changed") for c in ("name", "url")]
    changes = history.select(
        "media_id", "valid_from", F.coalesce(parse_offset_time("updated_at"), "valid_from").alias("changed_at"),
        *changed, F.row_number().over(order).alias("version")).where(
        "version > 1 and (name_changed or url_changed)").drop("version")

    span = F.expr(f"interval {days * 24} hours")
    spans = changes.select(F.col("media_id").alias("_media"), "valid_from", "changed_at")
    near = ((F.col("media_id") == F.col("_media")) & (F.col("event_timestamp") >= F.col("changed_at") - span)
            & (F.col("event_timestamp") < F.col("changed_at") + span))
    seen = join_dimension(events.where(F.col("visitor_id").isNotNull()), spans, near)
    later = F.col("event_timestamp") >= F.col("changed_at")
    visitors = seen.groupBy("media_id", "valid_from", later.alias("later"), "visitor_id").agg(
        F.max(is_play()).alias("played"))
    counts = visitors.groupBy(F.col("media_id").alias("_media"), F.col("valid_from").alias("_from")).agg(*[
        F.count_if(side & counted).alias(f"{name}_{when}")
        for when, side in (("before", ~F.col("later")), ("after", F.col("later")))
        for name, counted in (("loaders", F.lit(True)), ("viewers", F.col("played")))])
    out = changes.join(counts, (F.col("media_id") == F.col("_media")) & F.col("valid_from").eqNullSafe(F.col("_from")), "left")
    columns = []
    for when in ("before", "after"):
        loaders, viewers = (F.coalesce(f"{name}_{when}", F.lit(0)) for name in ("loaders", "viewers"))
        columns += [loaders.alias(f"loaders_{when}"), viewers.alias(f"viewers_{when}"),
                    ratio_half_up(viewers, loaders, 3).alias(f"play_rate_{when}")]
    return out.select("media_id", "valid_from", "changed_at", "name_changed", "url_changed", *columns)
