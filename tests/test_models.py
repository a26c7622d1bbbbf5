"""Model jobs: held-out quality and structural guarantees."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from playlytics.plans import jobs
from playlytics.schemas import CURATED_EVENTS


def _auc(df):
    return BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label") \
        .evaluate(df.withColumn("label", F.col("label").cast("double")))


def test_segments_cover_every_visitor(spark, mid_dir):
    seg = jobs.visitor_segments(spark, mid_dir)
    events = jobs.curated_events(spark, mid_dir)
    assert seg.count() == events.where("visitor_id IS NOT NULL").select("visitor_id").distinct().count()
    means = {r.segment: r.m for r in seg.groupBy("segment").agg(F.avg("loads").alias("m")).collect()}
    assert sorted(means) == [0, 1, 2, 3]
    assert [means[s] for s in sorted(means)] == sorted(means.values())


def _log_loss(p, y):
    p = F.least(F.greatest(p, F.lit(1e-9)), F.lit(1 - 1e-9))
    return -(y * F.log(p) + (1 - y) * F.log(1 - p))


def test_play_propensity_no_worse_than_base_rate_on_later_days(spark, mid_dir):
    scored = jobs.play_propensity_model(spark, mid_dir)
    assert scored.count() > 0
    events = jobs.curated_events(spark, mid_dir)
    first_scored = scored.agg(F.min("event_date")).first()[0]
    base = (events.where(F.col("event_date") < F.lit(first_scored))
            .agg(F.avg((F.col("watched_percent") > 0.01).cast("double"))).first()[0])
    y = F.col("label").cast("double")
    losses = scored.agg(F.avg(_log_loss(F.col("probability"), y)).alias("model"),
                        F.avg(_log_loss(F.lit(base), y)).alias("base")).first()
    assert losses.model <= losses.base * 1.01
    assert _auc(scored) > 0.5


def test_recommendations_are_unplayed_and_ranked(spark, mid_dir):
    recs = jobs.media_recommendations(spark, mid_dir, k=5)
    events = jobs.curated_events(spark, mid_dir)
    played = (events.where("visitor_id IS NOT NULL AND watched_percent > 0.01")
              .select("visitor_id", "media_id").distinct())
    assert recs.join(played, ["visitor_id", "media_id"]).count() == 0
    per = recs.groupBy("visitor_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("r"))
    assert per.where("n > 5 OR n <> r").count() == 0
    # Every player with unplayed media gets min(5, unplayed media seen in plays) rows.
    media = played.select("media_id").distinct().count()
    counts = played.groupBy("visitor_id").agg(F.count(F.lit(1)).alias("p"))
    got = counts.join(per, "visitor_id", "left").fillna(0, ["n"])
    short = got.where(F.col("n") < F.least(F.lit(5), F.lit(media) - F.col("p")))
    assert short.count() == 0
