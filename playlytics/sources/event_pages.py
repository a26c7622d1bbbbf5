"""Responses of the paged events API: which count, what they hold, which requests are complete.

A request is one (media, start_date) pair; undated full-history requests have a NULL
start_date. Pages are fetched from 1 and a request ends at its first short page, so a
request whose events fill its last page costs one more request for an empty page. A failed
page is fetched again later; the latest successful response of a page is the one that
counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.functions import int_div
from playlytics.operators.joins import join_null_safe
from playlytics.schemas import PAGE_BODY

OK = 200
PAGE_KEY = ["media_id", "start_date", "page"]
REQUEST_KEY = ["media_id", "start_date"]


def _objects() -> Column:
    """The event objects of a response, NULL if its body is no whole JSON array."""
    return F.when(F.ltrim("body").startswith("["), F.from_json("body", PAGE_BODY, {"mode": "PERMISSIVE"}))


def _latest(pages: DataFrame, *values: str) -> DataFrame:
    """``values`` of the latest response of every page that succeeded with a readable body."""
    answer = F.when(F.col("objects").isNotNull(), F.struct("fetched_at", *values))
    return (pages.where(F.col("http_status") == OK).withColumn("objects", _objects())
            .groupBy(*PAGE_KEY).agg(F.max(answer).alias("r")).where(F.col("r").isNotNull()))


def counted_pages(pages: DataFrame) -> DataFrame:
    """The latest successful response of every (media, start_date, page), parsed.

    Adds ``objects``, the parsed event objects, and ``n_objects``. A response that was cut off
    or holds no JSON array counts as failed, whatever its status, so its request stays
    incomplete until the page is fetched again.
    """
    return _latest(pages, "per_page", "objects").select(
        *PAGE_KEY, "r.fetched_at", "r.per_page", "r.objects", F.size("r.objects").alias("n_objects"))


def page_objects(counted: DataFrame) -> DataFrame:
    """One row per event object of the counted pages, repeats kept, fields renamed.

    Absent or null fields give NULL; an empty array gives no rows."""
    rows = counted.select(*PAGE_KEY, F.explode("objects").alias("o"))
    return rows.select(
        *PAGE_KEY,
        F.col("o.visitor_key").alias("visitor_id"),
        F.col("o.ip").alias("ip_address"),
        F.col("o.country").alias("country"),
        F.col("o.event_key").alias("event_key"),
        F.col("o.percent_viewed").alias("watched_percent"),
        F.col("o.received_at").alias("event_timestamp"))


def request_audit(pages: DataFrame) -> DataFrame:
    """Per request: attempts, pages with a success, events, completeness, pages needed."""
    attempts = pages.groupBy(*REQUEST_KEY).agg(F.count(F.lit(1)).alias("attempts"),
                                               F.max("per_page").alias("per_page_any"))
    counted = counted_pages(pages)
    per_request = (counted.groupBy(*REQUEST_KEY)
                   .agg(F.count(F.lit(1)).alias("pages_ok"),
                        F.sum("n_objects").alias("events"),
                        F.max("page").alias("last_page"),
                        F.min("page").alias("first_page"),
                        F.max(F.struct("page", "n_objects", "per_page")).alias("last")))
    out = join_null_safe(attempts, per_request, REQUEST_KEY, "left")
    pages_ok = F.coalesce(F.col("pages_ok"), F.lit(0))
    events = F.coalesce(F.col("events"), F.lit(0))
    per_page = F.coalesce(F.col("last.per_page"), F.col("per_page_any"))
    complete = F.coalesce(
        (F.col("first_page") == 1) & (pages_ok == F.col("last_page"))
        & (F.col("last.n_objects") < per_page), F.lit(False))
    pages_needed = F.when(complete, int_div(events, per_page) + 1)
    return out.select(*REQUEST_KEY,
                      F.col("attempts").cast("long").alias("attempts"),
                      pages_ok.cast("long").alias("pages_ok"),
                      events.cast("long").alias("events"),
                      complete.alias("complete"),
                      pages_needed.cast("long").alias("pages_needed"))


def field_drift(pages: DataFrame) -> DataFrame:
    """Per requested day, field and JSON type: how many of the day's event objects have it.

    Objects without a field that occurs on any day count as 'missing'. The field names, a
    handful set by the API, are the only thing read back while the job is built.
    """
    objects = _latest(pages, "body").select("start_date", F.explode(
        F.try_parse_json("r.body").cast("array<map<string,variant>>")).alias("o"))
    kind = F.schema_of_variant("value")
    json_type = (F.when(F.col("value").isNull() | (kind == "VOID"), "null")
                 .when(kind == "BOOLEAN", "boolean").when(kind == "STRING", "string")
                 .when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object")
                 # whole numbers beyond 64 bits are held as decimals of 19 digits or more
                 .when((kind == "BIGINT") | kind.rlike(r"^DECIMAL\((19|[23]\d),0\)$"), "integer").otherwise("decimal"))
    typed = objects.select("start_date", F.explode("o").alias("field", "value")).groupBy(
        "start_date", "field", json_type.alias("value_type")).agg(F.count("*").alias("objects"))
    days = objects.groupBy("start_date").agg(F.count("*").alias("all_objects"))
    names = sorted(r.field for r in typed.select("field").distinct().collect())
    every = days.select("*", F.explode(F.array(*map(F.lit, names)).cast("array<string>")).alias("field"))
    present = typed.groupBy("start_date", "field").agg(
        F.collect_list(F.struct("value_type", "objects")).alias("types"), F.sum("objects").alias("present"))
    joined = join_null_safe(every, present, ["start_date", "field"], "left")
    missing = F.array(F.struct(F.lit("missing").alias("value_type"), (
        F.col("all_objects") - F.coalesce("present", F.lit(0))).alias("objects")))
    types = F.concat(F.coalesce("types", F.array().cast("array<struct<value_type:string,objects:bigint>>")), missing)
    return joined.select("start_date", "field", F.explode(types).alias("t"), "all_objects").where("t.objects > 0").select(
        "start_date", "field", "t.value_type", "t.objects", "all_objects")


# --- DuckDB statement of the same result -----------------------------------------
# An independent check for the tests: plain SQL over the input tables registered as
# views under their own names. Timestamps come back as UTC wall-clock values.


COUNTED_PAGES_CTE = r"""
counted AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY media_id, start_date, page
                                 ORDER BY fetched_at DESC) AS rn
    FROM event_pages WHERE http_status = 200) WHERE rn = 1
),
objects AS (
  SELECT media_id, start_date, page, per_page,
         json_transform(body, '[{"event_key":"VARCHAR","visitor_key":"VARCHAR","ip":"VARCHAR",
           "country":"VARCHAR","percent_viewed":"DOUBLE","received_at":"VARCHAR"}]') AS arr
  FROM counted
)"""



EVENT_PAGE_FLATTEN_SQL = "WITH " + COUNTED_PAGES_CTE + r"""
SELECT media_id, start_date, page, o.visitor_key AS visitor_id, o.ip AS ip_address,
       o.country AS country, o.event_key AS event_key, o.percent_viewed AS watched_percent,
       o.received_at AS event_timestamp
FROM (SELECT media_id, start_date, page, unnest(arr) AS o FROM objects)
"""



EVENT_PAGE_REQUEST_AUDIT_SQL = "WITH " + COUNTED_PAGES_CTE + r""",
attempts AS (
  SELECT media_id, start_date, COUNT(*) AS attempts, MAX(per_page) AS per_page_any
  FROM event_pages GROUP BY ALL
),
pages AS (
  SELECT media_id, start_date, page, per_page, COALESCE(len(arr), 0) AS n FROM objects
),
req AS (
  SELECT media_id, start_date, COUNT(*) AS pages_ok, SUM(n) AS events, MAX(page) AS last_page,
         MIN(page) AS first_page, arg_max(n, page) AS last_n, arg_max(per_page, page) AS last_pp
  FROM pages GROUP BY ALL
)
SELECT a.media_id, a.start_date, a.attempts, COALESCE(r.pages_ok, 0) AS pages_ok,
       CAST(COALESCE(r.events, 0) AS BIGINT) AS events,
       COALESCE(r.first_page = 1 AND r.pages_ok = r.last_page AND r.last_n < r.last_pp, FALSE)
         AS complete,
       CASE WHEN COALESCE(r.first_page = 1 AND r.pages_ok = r.last_page
                          AND r.last_n < r.last_pp, FALSE)
            THEN CAST(r.events // r.last_pp + 1 AS BIGINT) END AS pages_needed
FROM attempts a LEFT JOIN req r
  ON a.media_id = r.media_id AND a.start_date IS NOT DISTINCT FROM r.start_date
"""
