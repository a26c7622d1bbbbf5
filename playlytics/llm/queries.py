"""Jobs over the document tables: each reads whole tables and returns one row per item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.llm import (decontaminate, hard_negatives, language_id, language_model, mixing, packing,
                             private_data, quality, secret_scan, simhash, token_alignment, toxicity,
                             vector_duplicates)
from playlytics.llm.spans import count_kind, spans_text
from playlytics.llm.vocabulary import default_path
from playlytics.session import work_root


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the base findings, and all spans."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    found = secret_scan.scan_versions(docs, "text", f"{work_root(spark, 'secret-scan')}/ledger")
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id", *[count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    docs = _table(spark, tables, "documents")
    mix = mixing.mix_sources(docs.select("doc_id", "source", F.xxhash64("doc_id", "text").alias("key"),
                                         mixing.word_count(F.col("text")).alias("size")), draw_by="key")
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_private_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the strict matches, and all spans."""
    found = private_data.find_private(_table(spark, tables, "documents").select("doc_id", "text"))
    kinds = [rule.kind for rule in private_data.STRICT_RULES]
    return found.select(
        "doc_id", *[count_kind(F.col("strict"), kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(spans_text(F.col("strict")), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"))


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint in hexadecimal and the group of its near copies."""
    found = simhash.near_duplicates(_table(spark, tables, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that repeat test items, and whether they make up a twentieth."""
    found = decontaminate.find_contamination(_table(spark, tables, "documents"),
                                             _table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", decontaminate.words_hit().alias("n_hit"),
                        F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontaminate.is_contaminated().alias("contaminated"))


def document_language(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from two folds of three of the labelled ones."""
    docs = _table(spark, tables, "documents")
    aside = language_id.in_fold(1, 3)
    model = language_id.train(docs.where(~aside))
    return language_id.identify(docs, model).select("doc_id", aside.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """How toxic every document is, learned from four folds of five of the labelled ones."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    aside = language_id.in_fold(0, 5)
    labels = _table(spark, tables, "labels").select("doc_id", "toxic").where(~aside)
    # The sample's size is bounded by a parameter, so texts need no shuffle to meet it.
    sample, kept = toxicity.sample_labels(labels)
    model = toxicity.train(docs.where(~aside).join(F.broadcast(sample), "doc_id"), kept)
    return toxicity.score_texts(docs, model).select(
        "doc_id", aside.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """How good every document is, learned from four folds of five of the labelled ones."""
    docs = _table(spark, tables, "documents")
    aside = language_id.in_fold(0, 5)
    scored = quality.score_quality(docs, _table(spark, tables, "labels").where(~aside))
    return scored.select("doc_id", aside.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def vector_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's near copies: their number, their group, and whether it is the one kept."""
    return vector_duplicates.near_vectors(_table(spark, tables, "embeddings"))


def document_language_model(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's log probability, by a model of six folds of seven of the documents."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    aside = language_id.in_fold(2, 7)
    return language_model.score_texts(docs, ~aside).select(
        "doc_id", aside.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two vocabularies, byte-level BPE and sentence pieces, overlap in every document."""
    return token_alignment.align_tokenizers(_table(spark, tables, "documents").select("doc_id", "text"),
                                            default_path("byte_bpe_50k.json"), default_path("piece_bpe_32k.model"))


def embedding_hard_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, with a seventh of the labels moved on by one.

    Components are rounded down to 256ths, so that scores are exact integers.
    """
    vectors = _table(spark, tables, "embeddings").where(F.forall("embedding", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(vectors.select(
        F.col("vec_id").alias("item_id"), label.alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"),
        (F.col("vec_id") % 50 == 0).alias("is_anchor")))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document's tokens stand in training sequences of 1024, with a checksum of each piece."""
    pieces = packing.pack_documents(_table(spark, tables, "documents").select("doc_id", "text"),
                                    default_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
