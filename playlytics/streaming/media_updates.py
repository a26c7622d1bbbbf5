"""Media-API answers applied to the stored media records as they arrive.

Attempts arrive as files; each micro-batch is logged under its batch id (a replayed batch
overwrites its own log entry), and every media touched by the batch is recomputed from
its initial stored record and its whole attempt log. Recomputing from the log keeps runs
whose attempts straddle batches exact, and makes replays harmless: a restart never
applies a run twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlytics import schemas
from playlytics.operators import media as media_ops
from playlytics.operators.joins import join_dimension
from playlytics.plans import lake as lk
from playlytics.plans import media_loads


def initial_path(lake: lk.Lake) -> str:
    return f"{lake.state}/media_initial"


def log_path(lake: lk.Lake) -> str:
    return f"{lake.state}/media_fetch_log"


def start(spark: SparkSession, stored: DataFrame, lake: lk.Lake) -> None:
    """Keep the stored records the stream starts from, and land them as the store."""
    stored.select(schemas.MEDIA_RECORD_COLUMNS).write.mode("overwrite").parquet(initial_path(lake))
    media_loads.seed_store(spark.read.parquet(initial_path(lake)), lake)


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, channels: DataFrame,
                lake: lk.Lake) -> None:
    (batch.select([f.name for f in schemas.MEDIA_FETCHES.fields]).write.mode("overwrite")
     .parquet(f"{log_path(lake)}/batch={batch_id}"))
    with lk.staging(spark, lake) as stage:
        touched = stage(batch.select("media_id").distinct(), "media_touched")
        if touched.limit(1).count() == 0:
            return
        # Only the touched media's attempts are replayed; copies of an attempt count once.
        log = join_dimension(spark.read.schema(schemas.MEDIA_FETCHES).parquet(log_path(lake)),
                             touched, "media_id", "left_semi").dropDuplicates(["media_id", "fetched_at"])
        initial = join_dimension(spark.read.parquet(initial_path(lake)), touched, "media_id",
                                 "left_semi")
        changed = media_ops.changed_media(initial, log, channels)
        staged = stage(changed, "media_changed")
        if staged.limit(1).count() > 0:
            media_loads.write_store(staged, lake)


def run(spark: SparkSession, source_dir: str, channels: DataFrame, lake: lk.Lake,
        checkpoint: str, files_per_batch: int = 1, wait: bool = True):
    """Stream media-API attempt files from ``source_dir`` into the stored records."""
    stream = (spark.readStream.schema(schemas.MEDIA_FETCHES)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: apply_batch(spark, df, batch_id, channels, lake))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    if wait:
        query.awaitTermination()
    return query
