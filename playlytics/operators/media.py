"""Media metadata: flatten API answers, apply them to stored records, curate the dimension.

The media API is polled in ingest runs; a run is up to three attempts and starts at
attempt 1. A run's incoming record is its last successful answer. Runs apply to the
stored record in time order, and an incoming record replaces the stored one when nothing
is stored, when either ``updated_at`` is not a valid ISO-8601 time with an offset, or
when the incoming one is strictly later. Equal instants written with other offsets keep
the stored record; nothing is deleted.

That sequential rule is evaluated with windows per media rather than a loop: after an
invalid time the next record is always taken, so the sequence splits into segments that
each start with a forced take, and inside a segment a record is taken exactly when its
time beats every earlier time of the segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlytics.functions import first_asset_url, parse_offset_time, text_or_empty
from playlytics.functions.media import UNKNOWN_CHANNEL
from playlytics.operators.joins import join_dimension
from playlytics.schemas import MEDIA_INFO_COLUMNS, MEDIA_RECORD_COLUMNS

OK = 200


def media_doc_flatten(fetches: DataFrame, channels: DataFrame) -> DataFrame:
    """One media record per successful API answer, with defaults and the channel lookup."""
    ok = fetches.where(F.col("http_status") == OK)
    joined = join_dimension(ok, channels.withColumnRenamed("channel", "mapped_channel"),
                            "media_id", "left")
    return joined.select(
        "media_id", "fetched_at", "id",
        text_or_empty("name").alias("name"),
        first_asset_url("assets").alias("url"),
        F.coalesce(F.col("mapped_channel"), F.lit(UNKNOWN_CHANNEL)).alias("channel"),
        "duration",
        text_or_empty("created").alias("created_at"),
        text_or_empty("updated").alias("updated_at"),
    )


def ingest_runs(fetches: DataFrame) -> DataFrame:
    """One row per (media, run): start time, attempts, and the successful attempt's time.

    Attempts of a media in ``fetched_at`` order form runs, each starting at attempt 1.
    """
    by_media = Window.partitionBy("media_id").orderBy("fetched_at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    numbered = fetches.select(
        "media_id", "fetched_at", "http_status",
        F.sum(F.when(F.col("attempt") == 1, 1).otherwise(0)).over(by_media).alias("run_no"))
    return (numbered.groupBy("media_id", "run_no")
            .agg(F.min("fetched_at").alias("run_started_at"),
                 F.count(F.lit(1)).alias("attempts"),
                 F.max(F.when(F.col("http_status") == OK, F.col("fetched_at")))
                 .alias("ok_fetched_at")))


def _sequence(stored: DataFrame, fetches: DataFrame, channels: DataFrame) -> DataFrame:
    """Stored records and incoming run records per media, in application order, with
    ``taken`` (the record became the stored one) and ``inserted`` flags."""
    runs = ingest_runs(fetches)
    docs = media_doc_flatten(fetches, channels)
    incoming = (runs.where(F.col("ok_fetched_at").isNotNull())
                .join(docs.withColumnRenamed("fetched_at", "ok_fetched_at"),
                      ["media_id", "ok_fetched_at"])
                .select(*MEDIA_RECORD_COLUMNS, "run_started_at",
                        F.col("ok_fetched_at").alias("valid_from"),
                        F.lit(True).alias("is_incoming")))
    initial = stored.select(*MEDIA_RECORD_COLUMNS,
                            F.lit(None).cast("timestamp").alias("run_started_at"),
                            F.lit(None).cast("timestamp").alias("valid_from"),
                            F.lit(False).alias("is_incoming"))
    seq = initial.unionByName(incoming).withColumn("t", parse_offset_time("updated_at"))

    order = [F.col("is_incoming"), F.col("run_started_at")]
    w = Window.partitionBy("media_id").orderBy(*order)
    invalid = F.col("t").isNull()
    seq = seq.withColumn("pos", F.row_number().over(w))
    seq = seq.withColumn("prev_invalid", F.coalesce(F.lag(invalid).over(w), F.lit(False)))
    seq = seq.withColumn("forced", (F.col("pos") == 1) | invalid | F.col("prev_invalid"))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seq = seq.withColumn("segment", F.sum(F.col("forced").cast("int")).over(running))
    in_segment = (Window.partitionBy("media_id", "segment").orderBy(*order)
                  .rowsBetween(Window.unboundedPreceding, -1))
    best_before = F.max("t").over(in_segment)
    seq = seq.withColumn("taken", F.col("forced") | F.coalesce(F.col("t") > best_before,
                                                               F.lit(False)))
    has_stored = F.max(F.when(~F.col("is_incoming"), F.lit(True))).over(
        Window.partitionBy("media_id"))
    seq = seq.withColumn("inserted", F.col("is_incoming") & (F.col("pos") == 1)
                         & F.coalesce(has_stored, F.lit(False)).eqNullSafe(False))
    return seq


def media_ingest(stored: DataFrame, fetches: DataFrame, channels: DataFrame) -> DataFrame:
    """The stored media records after every ingest run is applied: one row per media."""
    seq = _sequence(stored, fetches, channels).where("taken")
    latest = (seq.groupBy("media_id")
              .agg(F.max(F.struct("pos", *[c for c in MEDIA_RECORD_COLUMNS if c != "media_id"]))
                   .alias("r")))
    return latest.select("media_id", *[F.col(f"r.{c}").alias(c)
                                       for c in MEDIA_RECORD_COLUMNS if c != "media_id"])


def changed_media(stored: DataFrame, fetches: DataFrame, channels: DataFrame) -> DataFrame:
    """Media whose stored record an incoming record replaced or inserted, with the result."""
    final = media_ingest(stored, fetches, channels)
    touched = (_sequence(stored, fetches, channels)
               .where(F.col("taken") & F.col("is_incoming")).select("media_id").distinct())
    return final.join(touched, "media_id", "left_semi")


def media_ingest_audit(stored: DataFrame, fetches: DataFrame, channels: DataFrame) -> DataFrame:
    """Per media and run: attempts, and whether the run inserted, replaced, kept or failed."""
    runs = ingest_runs(fetches)
    seq = (_sequence(stored, fetches, channels).where("is_incoming")
           .select("media_id", "run_started_at", "taken", "inserted"))
    joined = runs.join(seq, ["media_id", "run_started_at"], "left")
    outcome = (F.when(F.col("ok_fetched_at").isNull(), "failed")
               .when(F.col("inserted"), "inserted")
               .when(F.col("taken"), "replaced")
               .otherwise("kept"))
    return joined.select("media_id", "run_started_at",
                         F.col("attempts").cast("long").alias("attempts"),
                         outcome.alias("outcome"))


def media_info_history(stored: DataFrame, fetches: DataFrame, channels: DataFrame) -> DataFrame:
    """Every stored version of each media as a validity period.

    The initial stored record is valid from NULL; each record an ingest run wrote is valid
    from the time of that run's successful attempt until the next version.
    """
    versions = _sequence(stored, fetches, channels).where("taken")
    w = Window.partitionBy("media_id").orderBy("pos")
    nxt = F.lead("valid_from").over(w)
    last = F.lead("pos").over(w).isNull()
    return versions.select(*MEDIA_RECORD_COLUMNS, "valid_from",
                           nxt.alias("valid_to"), last.alias("is_current"))


def media_curate(records: DataFrame) -> DataFrame:
    """The curated media dimension: stored records with their version times parsed.

    Times must name an instant with a ``Z`` or ``±hh:mm`` offset; ``""`` and other text
    give NULL.
    """
    return records.select(
        "media_id", "name", "url", "channel", "duration",
        parse_offset_time("created_at").alias("created_at"),
        parse_offset_time("updated_at").alias("updated_at"),
    ).select(MEDIA_INFO_COLUMNS)


# --- DuckDB statement of the same result -----------------------------------------
# An independent check for the tests: plain SQL over the input tables registered as
# views under their own names. Timestamps come back as UTC wall-clock values.


MEDIA_DOC_FLATTEN_SQL = r"""
SELECT f.media_id, timezone('UTC', f.fetched_at) AS fetched_at, f.id,
       COALESCE(f.name, '') AS name,
       COALESCE(regexp_replace(f.assets[1].url, '\.bin$', '.mp4'), '') AS url,
       COALESCE(c.channel, 'Unknown') AS channel,
       f.duration,
       COALESCE(f.created, '') AS created_at,
       COALESCE(f.updated, '') AS updated_at
FROM media_fetches f LEFT JOIN channel_map c USING (media_id)
WHERE f.http_status = 200
"""



# Stored media after replaying every ingest run one step at a time (recursive), then
# curated: the media dimension ``media`` with parsed version times.
MEDIA_CTE = r"""
docs AS (
  SELECT f.media_id, f.fetched_at, f.id, COALESCE(f.name, '') AS name,
         COALESCE(regexp_replace(f.assets[1].url, '\.bin$', '.mp4'), '') AS url,
         COALESCE(c.channel, 'Unknown') AS channel, f.duration,
         COALESCE(f.created, '') AS created_at, COALESCE(f.updated, '') AS updated_at
  FROM media_fetches f LEFT JOIN channel_map c USING (media_id)
  WHERE f.http_status = 200
),
numbered AS (
  SELECT *, SUM(CASE WHEN attempt = 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY media_id ORDER BY fetched_at
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
  FROM media_fetches
),
runs AS (
  SELECT media_id, run_no, MIN(fetched_at) AS started,
         MAX(CASE WHEN http_status = 200 THEN fetched_at END) AS ok_at
  FROM numbered GROUP BY media_id, run_no
),
incoming AS (
  SELECT d.*, row_number() OVER (PARTITION BY d.media_id ORDER BY r.started) AS seq
  FROM runs r JOIN docs d ON d.media_id = r.media_id AND d.fetched_at = r.ok_at
),
all_media AS (SELECT media_id FROM media_stored UNION SELECT media_id FROM incoming),
fold AS (
  WITH RECURSIVE step(media_id, seq, present, id, name, url, channel, duration,
                      created_at, updated_at) AS (
    SELECT a.media_id, 0, s.media_id IS NOT NULL, s.id, s.name, s.url, s.channel,
           s.duration, s.created_at, s.updated_at
    FROM all_media a LEFT JOIN media_stored s USING (media_id)
    UNION ALL
    SELECT p.media_id, p.seq + 1, TRUE,
           CASE WHEN r.take THEN r.id ELSE p.id END,
           CASE WHEN r.take THEN r.name ELSE p.name END,
           CASE WHEN r.take THEN r.url ELSE p.url END,
           CASE WHEN r.take THEN r.channel ELSE p.channel END,
           CASE WHEN r.take THEN r.duration ELSE p.duration END,
           CASE WHEN r.take THEN r.created_at ELSE p.created_at END,
           CASE WHEN r.take THEN r.updated_at ELSE p.updated_at END
    FROM step p
    JOIN LATERAL (
      SELECT i.*,
        (NOT p.present
         OR NOT regexp_full_match(COALESCE(i.updated_at, ''),
              '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
         OR NOT regexp_full_match(COALESCE(p.updated_at, ''),
              '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
         OR try_cast(i.updated_at AS TIMESTAMPTZ) IS NULL
         OR try_cast(p.updated_at AS TIMESTAMPTZ) IS NULL
         OR try_cast(i.updated_at AS TIMESTAMPTZ) > try_cast(p.updated_at AS TIMESTAMPTZ))
        AS take
      FROM incoming i WHERE i.media_id = p.media_id AND i.seq = p.seq + 1
    ) r ON TRUE
  )
  SELECT * FROM step
),
stored AS (
  SELECT media_id, id, name, url, channel, duration, created_at, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY media_id ORDER BY seq DESC) AS rn FROM fold)
  WHERE rn = 1 AND present
),
media AS (
  SELECT media_id, name, url, channel, duration,
    CASE WHEN regexp_full_match(created_at,
              '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
         THEN timezone('UTC', try_cast(created_at AS TIMESTAMPTZ)) END AS created_at,
    CASE WHEN regexp_full_match(updated_at,
              '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
         THEN timezone('UTC', try_cast(updated_at AS TIMESTAMPTZ)) END AS updated_at
  FROM stored
)"""



MEDIA_INGEST_SQL = "WITH " + MEDIA_CTE + "\nSELECT * FROM stored"



MEDIA_CURATE_SQL = "WITH " + MEDIA_CTE + "\nSELECT * FROM media"
