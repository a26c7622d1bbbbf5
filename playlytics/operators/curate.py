"""Curation of raw events: parse times, derive the UTC day, remove repeats, quarantine.

Raw lines carry their receipt time as text. Curation keeps lines whose time parses, sets
``event_date`` to the UTC date of that instant (the landed folder is ignored) and keeps one
row per event. Repeats are collapsed with a grouped aggregate whose survivor is chosen by
a fixed ordering, so the result never depends on input order or partitioning, and map-side
partial aggregation keeps hot keys (a kiosk visitor, a viral media) from piling onto one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.functions import parse_event_time, utc_date, written_date
from playlytics.schemas import CURATED_EVENT_COLUMNS, RAW_EVENT_COLUMNS

# Duplicate rules: the backfill treats rows equal in four keys as one event; the daily
# job used three keys and ignored the event key.
FULL_KEYS = ["media_id", "visitor_id", "event_key", "event_timestamp"]
VISIT_KEYS = ["visitor_id", "media_id", "event_timestamp"]


def with_parsed_time(raw: DataFrame) -> DataFrame:
    """Raw rows with ``parsed_ts``, the instant their text names (NULL when it does not parse).

    An exploded instant is parsed once; a plain column would be parsed anew by every filter on it.
    """
    return raw.select("*", F.explode(F.array(parse_event_time("event_timestamp"))).alias("parsed_ts"))


def parseable(raw: DataFrame) -> DataFrame:
    """Raw rows whose time parses, with ``event_timestamp`` as that instant and the UTC day."""
    return (with_parsed_time(raw)
            .where(F.col("parsed_ts").isNotNull())
            .withColumn("event_timestamp", F.col("parsed_ts"))
            .withColumn("event_date", utc_date("parsed_ts"))
            .drop("parsed_ts"))


def _dedup(rows: DataFrame, keys: list[str], survivor_order: list[str]) -> DataFrame:
    """One row per distinct ``keys`` (NULLs equal); the survivor is the greatest by
    ``survivor_order`` with NULLs lowest in each column."""
    best = F.max(F.struct(*[F.col(c) for c in survivor_order])).alias("best")
    out = rows.groupBy(*keys).agg(best)
    out = out.select(*keys, *[F.col("best").getField(c).alias(c) for c in survivor_order])
    return out.withColumn("event_date", utc_date("event_timestamp")).select(CURATED_EVENT_COLUMNS)


def curate_events(raw: DataFrame) -> DataFrame:
    """Curated events under the four-key rule.

    Rows equal in media, visitor, event key and instant are one event; the survivor has
    the highest ``watched_percent``, then the greatest ``ip_address``, then ``country``.
    """
    rows = parseable(raw.select(RAW_EVENT_COLUMNS))
    return _dedup(rows, FULL_KEYS, ["watched_percent", "ip_address", "country"])


def curate_events_visit_key(raw: DataFrame) -> DataFrame:
    """Curated events under the three-key rule: one row per visitor, media and instant.

    The survivor has the highest ``watched_percent``, then the greatest ``event_key``,
    ``ip_address`` and ``country``. Every row it keeps is also kept by the four-key rule.
    """
    rows = parseable(raw.select(RAW_EVENT_COLUMNS))
    return _dedup(rows, VISIT_KEYS, ["watched_percent", "event_key", "ip_address", "country"])


def timestamp_rejects(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Raw rows whose time does not parse, unchanged, with the ``extra`` columns and the reason.

    ``null`` for a NULL time, ``empty`` for blank text, ``unparseable`` otherwise.
    """
    ts = F.col("event_timestamp")
    reason = (F.when(ts.isNull(), "null")
              .when(ts.rlike(r"^\s*$"), "empty")
              .otherwise("unparseable"))
    return (with_parsed_time(raw.select(*RAW_EVENT_COLUMNS, *extra))
            .where(F.col("parsed_ts").isNull())
            .select(*RAW_EVENT_COLUMNS, *extra, reason.alias("reason")))


def event_date_rules(raw: DataFrame) -> DataFrame:
    """Per raw line, the three day rules: landed day, date in the text's own offset, UTC date."""
    parsed = parse_event_time("event_timestamp")
    udate = utc_date(parsed)
    return raw.select(
        "event_key", "event_timestamp", "event_date",
        written_date("event_timestamp").alias("offset_date"),
        udate.alias("utc_date"),
        (F.col("event_date") == udate).alias("agree"),
    )


# --- DuckDB statement of the same result -----------------------------------------
# An independent check for the tests: plain SQL over the input tables registered as
# views under their own names. Timestamps come back as UTC wall-clock values.


# Raw lines with a valid time, parsed to an instant; text without a zone is UTC.
PARSED_RAW_EVENTS_CTE = r"""
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(event_timestamp,
              '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
         THEN try_cast(CASE WHEN regexp_matches(event_timestamp, '(Z|[+-]\d{2}:\d{2})$')
                            THEN event_timestamp ELSE event_timestamp || 'Z' END
                       AS TIMESTAMPTZ)
    END AS ts
  FROM raw_events
)"""



# Curated events: four-key duplicates removed, survivor by fraction, IP, country.
CURATED_EVENTS_CTE = PARSED_RAW_EVENTS_CTE + r""",
ranked AS (
  SELECT media_id, visitor_id, event_key, watched_percent,
         timezone('UTC', ts) AS event_timestamp, ip_address, country,
         CAST(timezone('UTC', ts) AS DATE) AS event_date,
         row_number() OVER (PARTITION BY media_id, visitor_id, event_key, ts
                            ORDER BY watched_percent DESC NULLS LAST,
                                     ip_address DESC NULLS LAST,
                                     country DESC NULLS LAST) AS rn
  FROM parsed WHERE ts IS NOT NULL
),
events AS (
  SELECT media_id, visitor_id, event_key, watched_percent, event_timestamp,
         ip_address, country, event_date
  FROM ranked WHERE rn = 1
)"""



EVENTS_BACKFILL_SQL = "WITH " + CURATED_EVENTS_CTE + "\nSELECT * FROM events"



TIMESTAMP_REJECTS_SQL = "WITH " + PARSED_RAW_EVENTS_CTE + r"""
SELECT media_id, visitor_id, ip_address, country, event_key, watched_percent,
       event_timestamp, event_date,
       CASE WHEN event_timestamp IS NULL THEN 'null'
            WHEN regexp_full_match(event_timestamp, '\s*') THEN 'empty'
            ELSE 'unparseable' END AS reason
FROM parsed WHERE ts IS NULL
"""



EVENTS_DEDUP_VISIT_KEY_SQL = "WITH " + PARSED_RAW_EVENTS_CTE + r""",
ranked AS (
  SELECT media_id, visitor_id, event_key, watched_percent,
         timezone('UTC', ts) AS event_timestamp, ip_address, country,
         CAST(timezone('UTC', ts) AS DATE) AS event_date,
         row_number() OVER (PARTITION BY visitor_id, media_id, ts
                            ORDER BY watched_percent DESC NULLS LAST,
                                     event_key DESC NULLS LAST,
                                     ip_address DESC NULLS LAST,
                                     country DESC NULLS LAST) AS rn
  FROM parsed WHERE ts IS NOT NULL
)
SELECT media_id, visitor_id, event_key, watched_percent, event_timestamp, ip_address,
       country, event_date
FROM ranked WHERE rn = 1
"""



EVENT_DATE_RULES_SQL = "WITH " + PARSED_RAW_EVENTS_CTE + r"""
SELECT event_key, event_timestamp, event_date,
       CASE WHEN ts IS NOT NULL THEN CAST(substr(event_timestamp, 1, 10) AS DATE) END
         AS offset_date,
       CAST(timezone('UTC', ts) AS DATE) AS utc_date,
       event_date = CAST(timezone('UTC', ts) AS DATE) AS agree
FROM parsed
"""
