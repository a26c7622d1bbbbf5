"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, tables) and returns the documents it keeps, with the columns of
``docs``; the last one adds how often each document is repeated. ``run`` stores every stage's
result before the next one reads it, so a lost executor never repeats an earlier stage.

Every row is a document of its own, also where ids are null or repeated. So most stages carry
the documents' columns through their operator; near copies, which are found across documents,
are joined back by row numbers that are stored with the documents first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.llm import decontaminate, language_id, mixing, private_data, simhash
from playlytics.llm.storage import materialize, store_result

#: Below this calibrated probability a document's language counts as none of those known.
LEAST_LANGUAGE_SCORE = 0.5


def _draw_key() -> Column:
    """What random draws depend on: the same in every run, and different where ids are not."""
    return F.xxhash64("doc_id", "text")


def identify_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Set ``lang`` to the identified language; documents without a recognised one go.

    If no document has a language to learn from, all stay as they are.
    """
    model = language_id.train(docs.select(_draw_key().alias("doc_id"), "text", "lang"))
    if not model.languages:
        return docs
    found = language_id.identify(docs, model, carry=tuple(docs.columns), names=("_language", "_certainty"))
    known = (F.col("_language") != language_id.UNKNOWN) & (F.col("_certainty") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).withColumn("lang", F.col("_language")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id stays; null ids come last."""
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"),
                                   F.struct(*docs.columns).alias("document")), "corpus-rows")
    found = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"), shingle=3, distance=2)
    groups = found.select(F.col("doc_id").alias("row"), "component_id").join(
        rows.select("row", "document.doc_id"), "row")
    groups = materialize(groups, "near-copy-groups")
    first = groups.groupBy("component_id").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))["row"].alias("row"))
    extra = materialize(groups.join(first, "row", "left_anti").select("row"), "near-copies")
    return rows.join(extra, "row", "left_anti").select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that repeat benchmark items in a twentieth of their words or more go."""
    found = decontaminate.find_contamination(docs, spark.read.parquet(f"{tables}/benchmark.parquet"),
                                             carry=tuple(docs.columns))
    return found.where(~decontaminate.is_contaminated()).select("carried.*")


def mask_private_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Personal data in texts is replaced by its kind in brackets; ``n_chars`` follows."""
    found = private_data.find_private(docs, carry=tuple(docs.columns))
    text = private_data.mask_spans(F.col("carried.text"), F.col("spans"))
    size = F.when(F.size("spans") > 0, F.length(text)).otherwise(F.col("carried.n_chars")).cast("bigint")
    changed = {"text": text, "n_chars": size}
    return found.select(*[changed.get(c, F.col("carried")[c]).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that the mix takes, with ``copies``: how often each one is repeated."""
    docs = docs.drop("copies")
    rows = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"), _draw_key().alias("key"),
                       F.struct(*docs.columns).alias("document"))
    mix = mixing.mix_sources(rows, draw_by="key", carry=("document",))
    return mix.where("copies > 0").select("carried.document.*", "copies")


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("private_data", mask_private_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table below ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = store_result(spark, lambda: stage(spark, docs, tables), f"corpus-{name}")
    return docs
