"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of the mix by weight. A document's expected number of copies is its
source's target over its source's size: the whole part is taken for certain, the rest is its
inclusion probability. Documents are ranked by random odds over inclusion odds, and each
source takes its lowest ranks until the words it still needs are reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlytics.llm.storage import materialize

#: Ranks are counted in this many bins per source; only the bin that holds the cut is sorted.
RANK_BINS = 65536


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float,
                   most: float) -> DataFrame:
    """Targets per source from ``sizes`` (source, source_size), one row per source.

    Sources in code-point order, null last, take ``weights`` in turn and share ``share`` times
    all sizes. No target passes ``most`` times its source's size; what a full source leaves is
    shared among the others by weight. Sources fill up in order of size over weight, so one
    ordered pass finds the common level at which the rest is shared.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))).withColumn(
        "cap", F.col("source_size") * F.lit(float(most)))
    every = Window.partitionBy()
    earlier = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()
                             ).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(
        F.sum("cap").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levels = weighed.withColumn("level", left / open_weight)
    # The first source that the level does not fill sets the level for all that follow.
    open_level = F.min(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.struct(
        (F.col("cap") / F.col("weight")).alias("order"), F.col("level").alias("level")))).over(every)
    target = F.least(F.col("cap"), F.col("weight") * open_level["level"])
    return levels.select("source", "source_size", F.coalesce(target, F.col("cap")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5,
                most: float = 2.0, seed: int = 17, draw_by: str = "doc_id", carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document of ``docs`` (doc_id, source, size): how much of it the mix takes.

    Returns doc_id, source, size, source_size, target, copies and taken (copies times size).
    Within a source, documents are taken in rank order while their words fit what is left of
    the target; then the one document whose size best closes the remaining gap is added. The
    draw depends only on the column ``draw_by`` and ``seed``, so reruns agree; rows that are equal
    in it are told apart by their place. Documents of size 0 may be taken but add no words; null
    sources form one source; an empty table gives an empty mix. Columns named in ``carry`` come
    back in a struct ``carried``.
    """
    carried = ["carried"] if carry else []
    docs = docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
                       F.xxhash64(draw_by, F.lit(seed)).alias("draw"), F.monotonically_increasing_id().alias("row"),
                       *([F.struct(*carry).alias("carried")] if carry else []))
    docs = materialize(docs, "mix-sizes")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = source_targets(sizes, weights, share, most)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = plan.withColumn("certain", F.floor(expected + F.lit(1e-12)).cast("int")).withColumn(
        "rest", F.greatest(F.lit(0.0), F.col("target") - F.col("certain") * F.col("source_size")))
    plan = materialize(plan, "mix-plan")

    chance = F.col("rest") / F.col("source_size")
    draw = (F.pmod("draw", F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    odds = (draw / (1 - draw)) / (chance / (1 - chance))
    ranked = _with_source(docs, plan).withColumn(
        "rank", F.when(F.col("rest") > 0, odds / (1 + odds))).withColumn(
        "bin", F.floor(F.col("rank") * RANK_BINS).cast("int"))

    # The bin in which each source's running size passes what it still needs.
    upto = Window.partitionBy("source").orderBy("bin")
    bins = ranked.where(F.col("rank").isNotNull()).groupBy("source", "rest", "bin").agg(
        F.sum("size").alias("words")).withColumn("upto", F.sum("words").over(upto))
    edge = materialize(bins.where(F.col("upto") > F.col("rest")).groupBy("source").agg(
        F.min(F.struct("bin", (F.col("upto") - F.col("words")).alias("before"))).alias("edge")),
        "mix-edges")

    # Within that bin, the last document that still fits.
    order = [F.col("rank"), F.col("row")]
    inside = _with_source(ranked, edge).where(F.col("bin") == F.col("edge.bin")).withColumn(
        "upto", F.col("edge.before") + F.sum("size").over(
            Window.partitionBy("source").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
    last = inside.groupBy("source").agg(
        F.max(F.when(F.col("upto") <= F.col("rest"), F.struct("rank", "row"))).alias("last"),
        (F.first("rest") - F.coalesce(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("upto"))),
                                      F.first("edge.before"))).alias("gap"),
        F.first("edge.bin").alias("edge_bin"))
    cut = _with_source(ranked, materialize(last, "mix-cuts")).withColumn(
        "drawn", F.col("rank").isNotNull() & (
            F.col("edge_bin").isNull() | (F.col("bin") < F.col("edge_bin")) |
            F.coalesce(F.struct("rank", "row") <= F.col("last"), F.lit(False))))

    # The document that best closes the gap, if taking it comes nearer than leaving it out.
    off = F.abs(F.col("size") - F.col("gap"))
    closing = cut.where(~F.col("drawn") & (off < F.col("gap"))).groupBy("source").agg(
        F.min(F.struct(off.alias("off"), "rank", "row"))["row"].alias("closing"))
    result = _with_source(cut, materialize(closing, "mix-closing"))
    drawn = F.col("drawn") | F.coalesce(F.col("row") == F.col("closing"), F.lit(False))
    copies = F.col("certain") + drawn.cast("int")
    return result.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                         (copies * F.col("size")).cast("bigint").alias("taken"), *carried)


def _with_source(docs: DataFrame, facts: DataFrame) -> DataFrame:
    """Left join of per-source ``facts``, null sources included.

    The facts are stored tables of one row per source, so the planner sees their size and
    broadcasts them while they are small.
    """
    facts = facts.withColumnRenamed("source", "_source")
    return docs.join(facts, docs["source"].eqNullSafe(facts["_source"]), "left").drop("_source")
