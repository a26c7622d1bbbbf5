"""Ordered per-entity scans that stay parallel when one entity holds most rows.

Change histories need each row's neighbour in its entity's time
order. A window partitioned by the entity alone sends all of a heavy entity's rows (a
shared kiosk, a bot) to one task. These helpers split every entity's timeline into time
buckets, scan each (entity, bucket) chunk in parallel, and stitch chunk boundaries from a
small per-chunk summary, so no task holds more than one chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MICROS = 3_600_000_000  # one hour


def time_bucket(ts, micros: int = DEFAULT_BUCKET_MICROS) -> Column:
    """A chunk number for an instant: its position in fixed-width time buckets."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(micros)).cast("long")


def _order(cols: list[str], reverse: bool) -> list[Column]:
    if reverse:
        return [F.col(c).desc_nulls_last() for c in cols]
    return [F.col(c).asc_nulls_first() for c in cols]


def previous_values(df: DataFrame, entity: list[str], order: list[str], values: list[str],
                    bucket: str, reverse: bool = False, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<v>``: each value of the row before, in the entity's order by ``order``.

    ``order`` should order an entity's rows totally, or ties should agree on ``values``.

    ``bucket`` must be non-decreasing along ``order`` (a time bucket of the first order
    column). With ``reverse`` the neighbour is the next row instead. The first row of an
    entity gets NULLs.
    """
    chunk = entity + [bucket]
    w = Window.partitionBy(*chunk).orderBy(*_order(order, reverse))
    pos = "__pos"
    rows = df.withColumn(pos, F.row_number().over(w))
    for v in values:
        rows = rows.withColumn(prefix + v, F.lag(v).over(w))
    # Last row of each chunk, carried to the first row of the entity's next chunk.
    key = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                   *[F.col(v).alias(f"v_{v}") for v in values])
    edge = F.min(key) if reverse else F.max(key)
    summary = df.groupBy(*chunk).agg(edge.alias("__edge"))
    sw = Window.partitionBy(*entity).orderBy(F.col(bucket).desc() if reverse else F.col(bucket))
    carried = summary.select(*chunk, F.lag("__edge").over(sw).alias("__carry"))
    # Both sides are already clustered by chunk; no broadcast is forced here.
    rows = rows.join(carried, chunk, "left")
    for v in values:
        first_in_chunk = F.col(pos) == 1
        rows = rows.withColumn(prefix + v, F.when(first_in_chunk, F.col("__carry").getField(f"v_{v}"))
                               .otherwise(F.col(prefix + v)))
    return rows.drop(pos, "__carry")
