"""The paged events API as a Spark data source, read in batches or as a stream.

Every (media, day) is one request: its pages are fetched one after another until a short page,
while other requests run beside it. A partition makes one request or, when there are very many,
a run of them, so that starting tasks never outweighs the fetching. Rows are the API's responses, of the
same form as recorded ones, so loads, audits and streams take either. How a page is fetched is
up to an ``EventsApi`` that the caller passes in; it travels to the executors.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceStreamReader, EqualTo, Filter,
                                    GreaterThan, GreaterThanOrEqual, In, InputPartition, LessThan,
                                    LessThanOrEqual)
from pyspark.sql.types import StructType

from playlytics.schemas import EVENT_PAGES

OK = 200

#: Partitions that one read is cut into at most.
MAX_PARTITIONS = 256


class EventsApi(Protocol):
    """What the source needs of the API; both methods must be safe to repeat."""

    def page(self, media_id: str, day: dt.date | None, page: int, per_page: int) -> tuple[int, str]:
        """HTTP status and body of one page; ``day`` is None for a media's full history."""

    def last_day(self) -> dt.date:
        """The latest day that is complete, up to which a stream may read."""


@dataclass(frozen=True)
class ApiReads:
    """What to read and how patiently.

    Without ``first_day`` the full history of each media is one undated request. ``keep_failures``
    returns a page's last failed response and ends its request there; otherwise it stops the read.
    """

    api: EventsApi
    media: tuple[str, ...]
    first_day: dt.date | None = None
    last_day: dt.date | None = None
    per_page: int = 100
    attempts: int = 3
    backoff: float = 1.0
    keep_failures: bool = False
    sleep: Callable[[float], None] = time.sleep


class FailedPage(RuntimeError):
    """A page that could not be fetched within the attempts allowed."""


@dataclass
class Request:
    media_id: str
    day: dt.date | None


@dataclass
class Run(InputPartition):
    """Requests from place ``start`` up to ``stop`` in the list of every media's ``days``."""

    start: int
    stop: int
    days: list

    def requests(self, media: Sequence[str]) -> Iterator[Request]:
        for place in range(self.start, self.stop):
            yield Request(media[place // len(self.days)], self.days[place % len(self.days)])


def runs(media: Sequence[str], days: list) -> list[Run]:
    """Every media's ``days`` in runs of about equal length."""
    total = len(media) * len(days)
    parts = min(total, MAX_PARTITIONS)
    return [Run(total * i // parts, total * (i + 1) // parts, days) for i in range(parts)]


def _events_in(body: str) -> int | None:
    """How many events a body lists; None if it is no whole JSON array."""
    try:
        events = json.loads(body)
    except ValueError:
        return None
    return len(events) if isinstance(events, list) else None


def fetch_request(reads: ApiReads, request: Request) -> Iterator[tuple]:
    """The responses of one request, in the columns of recorded ones.

    Pages are fetched until one holds fewer events than it could, so a full last page costs one
    more request. A failed or unreadable page is tried again after a growing pause.
    """
    page, full = 1, True
    while full:
        for attempt in range(reads.attempts):
            if attempt:
                reads.sleep(reads.backoff * 2 ** (attempt - 1))
            status, body = reads.api.page(request.media_id, request.day, page, reads.per_page)
            events = _events_in(body) if status == OK else None
            if events is not None:
                break
        if events is None and not reads.keep_failures:
            raise FailedPage(f"page {page} of media {request.media_id} on {request.day}: status {status}")
        yield (request.media_id, request.day, request.day, page, reads.per_page,
               dt.datetime.now(dt.timezone.utc), status, body)
        page, full = page + 1, events is not None and events >= reads.per_page


def _days(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


class _Reader(DataSourceReader):
    """Requests for every media and day that the query's filters leave."""

    def __init__(self, reads: ApiReads):
        self.reads, self.media = reads, list(reads.media)
        self.days = [None] if reads.first_day is None else _days(
            reads.first_day, reads.last_day or reads.api.last_day())

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        tests = {EqualTo: lambda a, b: a == b, GreaterThan: lambda a, b: a > b, GreaterThanOrEqual: lambda a, b: a >= b,
                 LessThan: lambda a, b: a < b, LessThanOrEqual: lambda a, b: a <= b, In: lambda a, b: a in b}
        for f in filters:
            test, column = tests.get(type(f)), getattr(f, "attribute", None)
            if test and column in (("start_date",), ("end_date",)):
                self.days = [day for day in self.days if day is not None and test(day, f.value)]
            elif test and column == ("media_id",):
                self.media = [media for media in self.media if test(media, f.value)]
            else:
                yield f

    def partitions(self) -> Sequence[InputPartition]:
        return runs(self.media, self.days)

    def read(self, partition: Run | None) -> Iterator[tuple]:
        for request in partition.requests(self.media) if partition else ():
            yield from fetch_request(self.reads, request)


class _StreamReader(DataSourceStreamReader):
    """Days as they become complete; the offset is the last day read."""

    def __init__(self, reads: ApiReads):
        self.reads = reads

    def initialOffset(self) -> dict:
        return {"day": (self.reads.first_day - dt.timedelta(days=1)).isoformat()}

    def latestOffset(self) -> dict:
        return {"day": (self.reads.last_day or self.reads.api.last_day()).isoformat()}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        after, last = (dt.date.fromisoformat(offset["day"]) for offset in (start, end))
        return runs(self.reads.media, _days(after + dt.timedelta(days=1), last))

    def read(self, partition: Run) -> Iterator[tuple]:
        for request in partition.requests(self.reads.media):
            yield from fetch_request(self.reads, request)


def _register(spark: SparkSession, reads: ApiReads) -> str:
    class Source(DataSource):
        @classmethod
        def name(cls) -> str:
            return "events_api"

        def schema(self) -> StructType:
            return EVENT_PAGES

        def reader(self, schema: StructType) -> DataSourceReader:
            return _Reader(reads)

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return _StreamReader(reads)

    # Lets filters on media_id and start_date decide which requests are made at all.
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(Source)
    return Source.name()


def read_events_api(spark: SparkSession, reads: ApiReads) -> DataFrame:
    """Responses of every request that ``reads`` and later filters ask for.

    Each action fetches anew, so store the responses before using them twice.
    """
    return spark.read.format(_register(spark, reads)).load()


def stream_events_api(spark: SparkSession, reads: ApiReads) -> DataFrame:
    """A stream of responses, day by day from ``first_day`` on, which resumes after the last day read."""
    return spark.readStream.format(_register(spark, reads)).load()
