"""Secret scanning with an incremental ledger of content-addressed blobs.

Every version of every file is addressed by the SHA-256 of its content. The ledger records
which rule versions have seen which blob, so a scan reads only blobs that are new, or that a
changed rule has not seen, and each distinct text is searched once however many paths hold
it. Findings then join back to all paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.llm.spans import SPAN_TYPE, SpanRule, with_spans
from playlytics.llm.storage import materialize

_ASSIGN = (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
           r"([A-Za-z0-9+/_.=-]+)")

#: A value assigned to a secret's name, an access-key id, and a long hexadecimal value.
ASSIGNED = SpanRule("assign", _ASSIGN,
                    accept=lambda m: F.length(F.regexp_extract(m, _ASSIGN, 2)) >= 8)
ACCESS_KEY = SpanRule("access", r"AKIA[A-Z0-9]{12,}", needs="AKIA")
HEX_VALUE = SpanRule("hex", r"[0-9a-f]{32,}")
#: Values whose issuer's prefix gives them away: repository and chat tokens, web tokens.
ISSUED = SpanRule("issued", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}"
                            r"|eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,})")
PRIVATE_KEY = SpanRule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----", needs="-----BEGIN ")

BASE_RULES = (ASSIGNED, ACCESS_KEY, HEX_VALUE)
RULES = (*BASE_RULES, ISSUED, PRIVATE_KEY)

LEDGER_SCHEMA = f"blob string, rules array<string>, spans {SPAN_TYPE}"


def _stored(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger so far; an empty table before the first scan."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ledger)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return spark.range(0).select(F.from_json(F.lit("{}"), LEDGER_SCHEMA).alias("row")).select("row.*")
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)


def scan_versions(versions: DataFrame, content: str, ledger: str,
                  rules: tuple[SpanRule, ...] = RULES) -> DataFrame:
    """Add ``spans`` to every row of ``versions``: the secrets in its ``content`` column.

    ``ledger`` is a folder that grows with each scan; pass the same one again to search only
    unseen blobs and rule versions. One scan at a time may write to it. Null content counts
    as empty text and has no spans. Other columns pass through unchanged (but not ones named
    ``spans``, which is replaced). Repeated rows stay repeated. An empty table gives an empty
    result.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(content), F.lit(""))
    address = F.sha2(text, 256)
    keys = [rule.key for rule in rules]

    before = _stored(spark, ledger)
    seen = before.select("blob", F.explode("rules").alias("rule")).where(
        F.col("rule").isin(keys)).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    blobs = versions.select(address.alias("blob"), text.alias("text")).groupBy("blob").agg(
        F.first("text").alias("text"))
    seen_rules = F.coalesce("seen", F.array().cast("array<string>"))
    unseen = blobs.join(seen, "blob", "left").where(F.size(seen_rules) < len(keys))
    unseen = unseen.select("blob", "text", F.array_except(
        F.array(*map(F.lit, keys)), seen_rules).alias("rules"))
    with_spans(unseen, "text", rules, "spans", unless={
        key: ~F.array_contains("rules", key) for key in keys}).drop("text").write.mode("append").parquet(ledger)

    # An older version of a rule keeps its findings in the ledger, but they no longer count.
    current = F.transform(F.filter("rules", lambda r: r.isin(keys)), lambda r: F.split_part(r, F.lit("/"), F.lit(1)))
    found = _stored(spark, ledger).select("blob", F.filter(
        "spans", lambda s: F.array_contains(current, s["kind"])).alias("found")).where(F.size("found") > 0)
    found = found.groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("spans"))
    found = materialize(found, "secret-findings").withColumnRenamed("blob", "_blob")
    paths = versions.drop("spans").withColumn("_address", address)
    joined = paths.join(found, F.col("_address") == F.col("_blob"), "left").drop("_address", "_blob")
    return joined.withColumn("spans", F.coalesce("spans", F.array().cast(SPAN_TYPE)))
