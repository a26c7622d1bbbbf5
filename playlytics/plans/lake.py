"""Storage layout of the engagement lake and the reads and writes on it.

Under one root folder:

* ``raw/events/event_date=D/``   raw JSON lines as landed, one folder per landed day
* ``index/landings/event_date=D/`` rows per (landed day, UTC day): which raw folders hold
  the events of a UTC date, so a reload re-reads only those folders
* ``curated/events/event_date=D/`` curated events as Parquet, one folder per UTC day
* ``curated/compacted/event_date=D/`` copies of days whose folder is being replaced
* ``rejects/SOURCE/slot=D/``     raw lines whose time does not parse, by landed day
* ``rejects/broken_lines/event_date=D/`` raw lines that are no whole JSON object, as text
* ``raw/media/version=N/``        one JSON record per media that the N-th ingest changed
* ``curated/media_info/``         the curated media dimension as Parquet

Every write replaces whole partitions through Spark's overwrite modes; days not present
in a write are left as they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlytics import schemas
from playlytics.functions import parse_event_time, utc_date

# Rows per written file; large days are split over several files and tasks.
MAX_RECORDS_PER_FILE = 5_000_000


@dataclass(frozen=True)
class Lake:
    root: str

    @property
    def raw_events(self) -> str:
        return f"{self.root}/raw/events"

    @property
    def landings(self) -> str:
        return f"{self.root}/index/landings"

    @property
    def curated_events(self) -> str:
        return f"{self.root}/curated/events"

    @property
    def compacted(self) -> str:
        return f"{self.root}/curated/compacted"

    def rejects(self, source: str) -> str:
        return f"{self.root}/rejects/{source}"

    @property
    def raw_media(self) -> str:
        return f"{self.root}/raw/media"

    @property
    def media_info(self) -> str:
        return f"{self.root}/curated/media_info"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    @property
    def state(self) -> str:
        return f"{self.root}/state"


def _spread(df: DataFrame, key: str) -> DataFrame:
    """Gather the rows of each ``key`` before a partitioned write.

    Each task then holds whole days, so it writes few files; adaptive execution merges light
    days into one task and cuts a heavy day into several. The rows are computed once, where
    ranges would need a first pass to find their bounds.
    """
    return df.hint("rebalance", key)


def _writer(df: DataFrame, mode: str, dynamic: bool):
    w = df.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    return w.option("partitionOverwriteMode", "dynamic" if dynamic else "static")


# --- raw events ----------------------------------------------------------------------

# Lines landed from API page responses also record the response they came from, so a
# later response of the same page can replace them.
SOURCE_COLUMNS = ["src_start_date", "src_page", "src_fetched_at"]
SOURCE_FIELDS = [T.StructField("src_start_date", T.DateType()),
                 T.StructField("src_page", T.IntegerType()),
                 T.StructField("src_fetched_at", T.TimestampType())]


def write_raw_days(raw: DataFrame, lake: Lake, with_sources: bool = False) -> None:
    """Replace the raw folders of the landed days present in ``raw``; others stay."""
    cols = schemas.RAW_EVENT_COLUMNS + (SOURCE_COLUMNS if with_sources else [])
    rows = raw.select(cols)
    (_writer(_spread(rows, "event_date"), "overwrite", dynamic=True)
     .option("ignoreNullFields", "false")
     .partitionBy("event_date")
     .json(lake.raw_events))


def append_raw(raw: DataFrame, lake: Lake) -> None:
    """Add lines to the raw folders of their landed days; the lines there stay as they are."""
    (_writer(_spread(raw.select(schemas.RAW_EVENT_COLUMNS), "event_date"), "append", dynamic=False)
     .option("ignoreNullFields", "false").partitionBy("event_date").json(lake.raw_events))


def read_raw_lines(spark: SparkSession, lake: Lake) -> DataFrame:
    """Every line of the raw tree as text, with its landed day; none in a new lake."""
    schema = "line STRING, event_date DATE"
    if not raw_tree_exists(spark, lake):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).text(lake.raw_events)


def whole_object(line: Column, fields: list[T.StructField]) -> Column:
    """``fields`` of a line that is one whole JSON object; NULL for any other line.

    A line cut short, two glued together, or text after the object make it no whole object. The
    brackets let the parser see these; on its own it stops at the first object's end. Values are
    read as text first, so one of the wrong type costs only itself.
    """
    texts = T.ArrayType(T.StructType([T.StructField(f.name, T.StringType()) for f in fields]))
    found = F.from_json(F.concat(F.lit("["), line, F.lit("]")), texts, {"allowSingleQuotes": "false"})
    # Bound to a name, so that a line is parsed once for both its number of objects and the object.
    return F.transform(F.array(found), lambda objects: F.when(F.size(objects) == 1, objects[0]))[0]


def _read_objects(spark: SparkSession, lake: Lake, fields: list[T.StructField]) -> DataFrame:
    # An exploded object is parsed once; as a plain column it would be parsed anew for every field.
    once = F.transform(F.array("line"), lambda line: whole_object(line, fields))
    objects = read_raw_lines(spark, lake).select(F.explode(once).alias("o"), "event_date")
    return objects.where(F.col("o").isNotNull()).select(
        *[F.col("o")[f.name].try_cast(f.dataType).alias(f.name) for f in fields], "event_date")


def read_raw(spark: SparkSession, lake: Lake, days: list | None = None) -> DataFrame:
    """The raw tree as rows with their landed day; ``days`` prunes the folders read.

    Broken lines give no row; ``broken_lines`` returns their text.
    """
    df = _read_objects(spark, lake, schemas.RAW_EVENT_LINE.fields).select(schemas.RAW_EVENT_COLUMNS)
    if days is not None:
        df = df.where(F.col("event_date").isin(list(days)))
    return df


def broken_lines(spark: SparkSession, lake: Lake) -> DataFrame:
    """Lines of the raw tree that are no whole JSON object, unchanged, with their landed day."""
    return read_raw_lines(spark, lake).where(whole_object(F.col("line"), schemas.RAW_EVENT_LINE.fields).isNull())


def read_raw_with_sources(spark: SparkSession, lake: Lake, days: list) -> DataFrame:
    """Raw rows of ``days`` with the API response each came from (NULL for other lines)."""
    return (_read_objects(spark, lake, schemas.RAW_EVENT_LINE.fields + SOURCE_FIELDS)
            .where(F.col("event_date").isin(list(days)))
            .select(*schemas.RAW_EVENT_COLUMNS, *SOURCE_COLUMNS))


def clear_raw_days(spark: SparkSession, lake: Lake, days: list) -> None:
    """Replace the given raw folders, and their index rows, with no lines."""
    line = T.StructType(schemas.RAW_EVENT_LINE.fields)
    for day in days:
        (spark.createDataFrame([], line).write.mode("overwrite")
         .json(f"{lake.raw_events}/event_date={day.isoformat()}"))
        (spark.createDataFrame([], "utc_date DATE, rows BIGINT").write.mode("overwrite")
         .parquet(f"{lake.landings}/event_date={day.isoformat()}"))


def raw_tree_exists(spark: SparkSession, lake: Lake) -> bool:
    return _exists(spark, lake.raw_events)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders and files in ``path``; none if it does not exist."""
    if not _exists(spark, path):
        return []
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    listed = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    return [status.getPath().getName() for status in listed]


# --- landing index -------------------------------------------------------------------

def landing_counts(raw: DataFrame) -> DataFrame:
    """Rows per (landed day, UTC day of the parsed time); unparseable times have NULL."""
    return (raw.select("event_date", utc_date(parse_event_time("event_timestamp"))
                       .alias("utc_date"))
            .groupBy("event_date", "utc_date").agg(F.count(F.lit(1)).alias("rows")))


def write_landings(raw: DataFrame, lake: Lake) -> None:
    """Replace the index rows of the landed days present in ``raw``."""
    # One file per landed day; the counting itself stays spread over many tasks.
    (_writer(landing_counts(raw).repartition("event_date"), "overwrite", dynamic=True)
     .partitionBy("event_date").parquet(lake.landings))


def read_landings(spark: SparkSession, lake: Lake) -> DataFrame:
    schema = "utc_date DATE, rows BIGINT, event_date DATE"
    if not _exists(spark, lake.landings):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(lake.landings)


# --- changes under way ---------------------------------------------------------------

CHANGE_SCHEMA = "event_date DATE, utc_date DATE"


def begin_change(spark: SparkSession, lake: Lake, landed: list, dates: list) -> None:
    """Record the raw days about to be replaced and the UTC dates this affects.

    The record outlives an interrupted job, so the next one rebuilds those dates even though
    the replaced rows, and with them the index of what they touched, are gone.
    """
    rows = [(day, None) for day in landed] + [(None, day) for day in dates]
    (spark.createDataFrame(rows, CHANGE_SCHEMA).coalesce(1).write.mode("append")
     .parquet(f"{lake.state}/changes"))


def open_change(spark: SparkSession, lake: Lake) -> tuple[set, set]:
    """Raw days and UTC dates of changes that were begun and not finished."""
    path = f"{lake.state}/changes"
    if not _exists(spark, path):
        return set(), set()
    rows = spark.read.schema(CHANGE_SCHEMA).parquet(path).distinct().collect()
    return ({r.event_date for r in rows if r.event_date}, {r.utc_date for r in rows if r.utc_date})


def end_change(spark: SparkSession, lake: Lake) -> None:
    """Forget the recorded changes once everything built from the raw rows is up to date."""
    spark.createDataFrame([], CHANGE_SCHEMA).write.mode("overwrite").option(
        "partitionOverwriteMode", "static").parquet(f"{lake.state}/changes")


def write_by_day(rows: DataFrame, path: str) -> None:
    """Replace a table of events, partitioned by ``event_date``."""
    _writer(_spread(rows, "event_date"), "overwrite", dynamic=False).partitionBy("event_date").parquet(path)


def replace_days(spark: SparkSession, rows: DataFrame, days: list, path: str) -> None:
    """Let the partitions ``days`` of a table by ``event_date`` hold exactly ``rows``."""
    rows = rows.where(F.col("event_date").isin(days))
    _writer(_spread(rows, "event_date"), "overwrite", dynamic=True).partitionBy("event_date").parquet(path)
    present = {r.event_date for r in rows.select("event_date").distinct().collect()}
    empty = spark.createDataFrame([], rows.drop("event_date").schema)
    for day in set(days) - present:
        folder = f"{path}/event_date={day}"
        if _exists(spark, folder):
            empty.write.mode("overwrite").parquet(folder)


# --- curated events ------------------------------------------------------------------

def write_curated(events: DataFrame, lake: Lake, replace_all: bool) -> None:
    """Write curated events by UTC day: the whole table, or only the days present."""
    rows = _spread(events.select(schemas.CURATED_EVENT_COLUMNS), "event_date")
    (_writer(rows, "overwrite", dynamic=not replace_all)
     .partitionBy("event_date").parquet(lake.curated_events))


def clear_curated_days(spark: SparkSession, lake: Lake, days: list) -> None:
    """Replace the given curated days with no rows (they lost all their events)."""
    empty = spark.createDataFrame([], schemas.CURATED_EVENTS)
    for day in days:
        (_writer(empty.drop("event_date"), "overwrite", dynamic=False)
         .parquet(f"{lake.curated_events}/event_date={day.isoformat()}"))


ASIDE_SCHEMA = "event_date DATE, table_name STRING"


def days_aside(spark: SparkSession, lake: Lake) -> tuple[list, str | None]:
    """Days to be read from their copies, as their folders are being replaced, and the catalog
    table that is to follow, if any."""
    path = f"{lake.state}/days_aside"
    if not _exists(spark, path):
        return [], None
    rows = spark.read.schema(ASIDE_SCHEMA).parquet(path).collect()
    return sorted(r.event_date for r in rows), rows[0].table_name if rows else None


def set_days_aside(spark: SparkSession, lake: Lake, days: list, table: str | None = None) -> None:
    """Turn readers to the copies of exactly these days, by one file that appears or goes."""
    (spark.createDataFrame([(day, table) for day in days], ASIDE_SCHEMA).coalesce(1).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").parquet(f"{lake.state}/days_aside"))


def read_curated(spark: SparkSession, lake: Lake) -> DataFrame:
    read = lambda path: spark.read.schema(schemas.CURATED_EVENTS).parquet(path).select(schemas.CURATED_EVENT_COLUMNS)
    events, (aside, _) = read(lake.curated_events), days_aside(spark, lake)
    if not aside:
        return events
    moved = F.col("event_date").isin(aside)
    return events.where(~moved).unionByName(read(lake.compacted).where(moved))


# --- quarantines -----------------------------------------------------------------------

#: What quarantines lines: backfills, bulk loads and streams.
REJECT_SOURCES = ("events", "bulk_load", "stream")
REJECT_SCHEMA = T.StructType(
    schemas.RAW_EVENT_LINE.fields + SOURCE_FIELDS
    + [T.StructField("event_date", T.DateType()), T.StructField("reason", T.StringType()),
       T.StructField("slot", T.StringType())])


def day_slot(day) -> F.Column:
    """The partition of a day; rows without one share a partition."""
    return F.coalesce(F.date_format(day, "yyyy-MM-dd"), F.lit("undated"))


def write_rejects(rejects: DataFrame, lake: Lake, source: str, mode: str = "overwrite",
                  dynamic: bool = False) -> None:
    """Quarantine lines by landed day: all anew, appended, or only the days present."""
    rows = _spread(rejects.withColumn("slot", day_slot(F.col("event_date"))), "slot")
    _writer(rows, mode, dynamic).partitionBy("slot").parquet(lake.rejects(source))


def read_rejects(spark: SparkSession, lake: Lake, source: str) -> DataFrame:
    if not _exists(spark, lake.rejects(source)):
        return spark.createDataFrame([], REJECT_SCHEMA)
    return spark.read.schema(REJECT_SCHEMA).parquet(lake.rejects(source))


def replace_rejects(spark: SparkSession, rejects: DataFrame, slots: list, lake: Lake, source: str) -> None:
    """Let the partitions ``slots`` of a quarantine hold exactly ``rejects``, which must be staged."""
    present = {r.slot for r in rejects.select(day_slot(F.col("event_date")).alias("slot")).distinct().collect()}
    if present:
        write_rejects(rejects.drop("slot"), lake, source, dynamic=True)
    empty = spark.createDataFrame([], T.StructType(REJECT_SCHEMA.fields[:-1]))
    for slot in set(slots) - present:
        path = f"{lake.rejects(source)}/slot={slot}"
        if _exists(spark, path):
            empty.write.mode("overwrite").parquet(path)


def new_version() -> str:
    """A folder name that no other write uses."""
    return uuid.uuid4().hex


# --- staging ---------------------------------------------------------------------------

@contextmanager
def staging(spark: SparkSession, lake: Lake) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function that stores a table under a name for the length of one job.

    Staging cuts the lineage before a folder that was read is replaced, and makes a
    retried task see the same rows. The staged tables go when the job ends, also by an error,
    so no copy of an erased row stays behind.
    """
    root = f"{lake.state}/staging/{new_version()}"

    def stage(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    try:
        yield stage
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
