"""Intermediate tables in the cluster's shared folder.

Writing a table and reading it back cuts lineage, so a lost executor costs one task and
never a whole chain of jobs, and it gives the planner the true size of the table: a small
one is then broadcast only because its files prove it small.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from playlytics.session import work_root


#: Folders written while a result is being built, or None where nobody will delete them.
_made: ContextVar[list[str] | None] = ContextVar("working_tables", default=None)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and return the stored table."""
    spark = df.sparkSession
    path = work_root(spark, job)
    made = _made.get()
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def store_result(spark: SparkSession, build: Callable[[], DataFrame], job: str) -> DataFrame:
    """Store the table that ``build`` returns, then delete the working tables made on the way."""
    made: list[str] = []
    token = _made.set(made)
    try:
        df = build()
        path = work_root(spark, job)
        df.write.parquet(path)
    finally:
        _made.reset(token)
        for folder in made:
            place = spark._jvm.org.apache.hadoop.fs.Path(folder)
            place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def bucketed(df: DataFrame, key: str, name: str) -> Iterator[DataFrame]:
    """Store ``df`` in buckets of ``key``, so that joins on it leave these rows where they are.

    The table lies in the shared warehouse and is dropped on leaving the context.
    """
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex}"
    try:
        df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).saveAsTable(table)
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
