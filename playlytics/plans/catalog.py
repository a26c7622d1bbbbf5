"""Catalog publishing: namespace, external tables over the lake, partitions and views.

The curated events table is declared over its folder and partitioned by day; the media
dimension is declared over its folder. Partitions found on storage are registered after
every good write, idempotently. The three engagement views are plain Spark SQL over the
declared tables, in the same single-scan forms as the DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from playlytics.operators.curate import CURATED_EVENTS_CTE, EVENTS_BACKFILL_SQL
from playlytics.operators.media import MEDIA_CURATE_SQL

EVENTS_DDL = ("media_id STRING, visitor_id STRING, event_key STRING, watched_percent DOUBLE, "
              "event_timestamp TIMESTAMP, ip_address STRING, country STRING, event_date DATE")
MEDIA_INFO_DDL = ("media_id STRING, name STRING, url STRING, channel STRING, duration DOUBLE, "
                  "created_at TIMESTAMP, updated_at TIMESTAMP")

MEDIA_DAILY_VIEW = """
WITH per_visitor AS (
  SELECT event_date, media_id, visitor_id,
         MAX(COALESCE(watched_percent > 0.01, FALSE)) AS played
  FROM {ns}.events GROUP BY event_date, media_id, visitor_id
),
daily AS (
  SELECT event_date, media_id, COUNT(visitor_id) AS unique_loads,
         COUNT(CASE WHEN played THEN visitor_id END) AS plays, MAX(played) AS any_play
  FROM per_visitor GROUP BY event_date, media_id
)
SELECT event_date, media_id,
       CAST(CASE WHEN any_play THEN plays END AS BIGINT) AS unique_plays,
       CAST(unique_loads AS BIGINT) AS unique_loads,
       CASE WHEN any_play AND unique_loads > 0
            THEN CAST(CAST((2000 * plays + unique_loads) DIV (2 * unique_loads) AS DECIMAL(38,0))
                      / 1000 AS DOUBLE) END AS play_rate
FROM daily
"""

VISITOR_DAILY_VIEW = """
WITH joined AS (
  SELECT e.event_date, e.media_id, e.visitor_id, e.event_key,
         COALESCE(e.watched_percent > 0.01, FALSE) AND e.visitor_id IS NOT NULL AS counted,
         e.watched_percent, m.duration
  FROM {ns}.events e LEFT JOIN {ns}.media_info m ON e.media_id = m.media_id
),
per_key AS (
  SELECT event_date, media_id, visitor_id, event_key, MAX(counted) AS played,
         SUM(DISTINCT CASE WHEN counted THEN ROUND(CAST(watched_percent AS DECIMAL(20,8))
                                                   * CAST(duration AS DECIMAL(20,8)), 3) END)
           AS seconds
  FROM joined GROUP BY event_date, media_id, visitor_id, event_key
),
per_visitor AS (
  SELECT event_date, media_id, visitor_id, COUNT(event_key) AS unique_loads,
         COUNT(CASE WHEN played THEN event_key END) AS unique_plays, SUM(seconds) AS watch
  FROM per_key GROUP BY event_date, media_id, visitor_id
)
SELECT event_date, media_id, visitor_id,
       CAST(unique_plays AS BIGINT) AS unique_plays,
       CAST(unique_loads AS BIGINT) AS unique_loads,
       CASE WHEN unique_plays > 0
            THEN CAST(CAST((2000 * unique_plays + unique_loads) DIV (2 * unique_loads)
                           AS DECIMAL(38,0)) / 1000 AS DOUBLE)
            ELSE 0.0 END AS play_rate,
       COALESCE(CAST(ROUND(watch, 3) AS DOUBLE), 0.0) AS watch_time
FROM per_visitor
"""

VISITOR_INFO_VIEW = """
SELECT visitor_id, latest.country AS country, latest.ip_address AS ip_address
FROM (
  SELECT visitor_id, MAX(STRUCT(event_timestamp, event_key, country, ip_address)) AS latest
  FROM {ns}.events GROUP BY visitor_id
)
"""

VIEWS = {
    "fact_media_engagement_daily": MEDIA_DAILY_VIEW,
    "fact_visitor_engagement_daily": VISITOR_DAILY_VIEW,
    "visitor_info": VISITOR_INFO_VIEW,
}


def register_event_partitions(spark: SparkSession, table: str, days: list | None = None) -> None:
    """Register the folders of ``days`` in the events table, or every one that is not registered yet."""
    if days is None:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    elif days:
        parts = " ".join(f"PARTITION (event_date = DATE '{day}')" for day in days)
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {parts}")
        spark.catalog.refreshTable(table)


def _location(spark: SparkSession, table: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    for r in rows:
        if r.col_name == "Location":
            return r.data_type
    return None


def _same_path(a: str | None, b: str) -> bool:
    strip = lambda p: (p or "").replace("file://", "").replace("file:", "").rstrip("/")
    return strip(a) == strip(b)


def declare_table(spark: SparkSession, name: str, ddl: str, location: str,
                  partition_col: str | None = None) -> None:
    """Declare an external Parquet table over ``location``, leaving the data files alone.

    A table of the same columns is moved to the folder in one step, so readers always find it.
    One with other columns, or with partitions registered elsewhere, is declared anew.
    """
    if spark.catalog.tableExists(name):
        if _same_path(_location(spark, name), location):
            return
        columns = T.StructType.fromDDL(ddl).simpleString()
        if partition_col is None and spark.table(name).schema.simpleString() == columns:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    part = f" PARTITIONED BY ({partition_col})" if partition_col else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet{part} "
              f"LOCATION '{location}'")


def publish(spark: SparkSession, namespace: str, events_path: str,
            media_info_path: str) -> DataFrame:
    """Create the namespace, declare ``events`` and ``media_info``, register partitions and
    create or replace the three views. Returns each object's row count through the catalog.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    events = f"{namespace}.events"
    media_info = f"{namespace}.media_info"
    declare_table(spark, events, EVENTS_DDL, events_path, "event_date")
    register_event_partitions(spark, events)
    declare_table(spark, media_info, MEDIA_INFO_DDL, media_info_path)
    for view, sql in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{view} AS {sql.format(ns=namespace)}")
    objects = [("events", "table"), ("media_info", "table")] + [(v, "view") for v in VIEWS]
    counts = [(name, kind, spark.table(f"{namespace}.{name}").count())
              for name, kind in objects]
    schema = T.StructType([T.StructField("object_name", T.StringType()),
                           T.StructField("object_type", T.StringType()),
                           T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(counts, schema)


# --- DuckDB statement of the same result -----------------------------------------
# An independent check for the tests: plain SQL over the input tables registered as
# views under their own names. Timestamps come back as UTC wall-clock values.


# Each view has one row per group of events.
def _groups(keys: str) -> str:
    return "WITH " + CURATED_EVENTS_CTE + f" SELECT DISTINCT {keys} FROM events"


CATALOG_PUBLISH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS object_name, '{kind}' AS object_type, "
    f"CAST(COUNT(*) AS BIGINT) AS row_count FROM ({sql})"
    for name, kind, sql in [
        ("events", "table", EVENTS_BACKFILL_SQL),
        ("media_info", "table", MEDIA_CURATE_SQL),
        ("fact_media_engagement_daily", "view", _groups("event_date, media_id")),
        ("fact_visitor_engagement_daily", "view", _groups("event_date, media_id, visitor_id")),
        ("visitor_info", "view", _groups("visitor_id")),
    ])
