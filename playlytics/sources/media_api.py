"""The media-metadata API, asked on the executors.

Every media is one document. Attempts come back in the form of recorded ones, failed ones with
what went wrong, so one media that cannot be fetched never costs the others. How a document is
fetched is up to a ``MediaApi`` that the caller passes in; it travels to the executors.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlytics.schemas import MEDIA_FETCHES

OK = 200
#: The status of an attempt without a usable answer: no connection, or a body that is no JSON object.
NO_ANSWER = 0

_ATTEMPT = {"media_id": pa.string(), "fetched_at": pa.timestamp("us", "UTC"), "attempt": pa.int32(),
            "http_status": pa.int32(), "body": pa.string(), "error": pa.string()}
_DOCUMENT = T.StructType([f for f in MEDIA_FETCHES.fields if f.name not in _ATTEMPT])


class MediaApi(Protocol):
    def media(self, media_id: str) -> tuple[int, str]:
        """HTTP status and body of one media's document; must be safe to repeat."""


@dataclass(frozen=True)
class Patience:
    """How often each media is asked for, and the first pause, which doubles from then on."""

    attempts: int = 3
    backoff: float = 1.0
    sleep: Callable[[float], None] = time.sleep


def fetch_document(api: MediaApi, media_id: str, patience: Patience = Patience()) -> Iterator[dict]:
    """The attempts for one media, up to the first that succeeds."""
    for attempt in range(1, patience.attempts + 1):
        if attempt > 1:
            patience.sleep(patience.backoff * 2 ** (attempt - 2))
        status, body, error = NO_ANSWER, None, None
        try:
            status, body = api.media(media_id)
            if status != OK:
                body, error = None, f"status {status}"
            elif not isinstance(json.loads(body), dict):
                raise ValueError("no JSON object")
        except Exception as e:  # whatever a transport raises is a failed attempt
            status, body, error = NO_ANSWER, None, f"{type(e).__name__}: {e}"
        yield {"media_id": media_id, "fetched_at": dt.datetime.now(dt.timezone.utc), "attempt": attempt,
               "http_status": status, "body": body, "error": error}
        if error is None:
            return


def fetch_media(media: DataFrame, api: MediaApi, patience: Patience = Patience(), at_once: int = 16) -> DataFrame:
    """Fetch the document of every distinct ``media_id`` of ``media``, ``at_once`` of them at a time.

    One row per attempt, in the columns of recorded attempts and ``error``, which is NULL for a
    success. Each action fetches anew, so store the attempts before using them twice.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for media_id in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_pylist(list(fetch_document(api, media_id, patience)), pa.schema(_ATTEMPT))

    ids = media.where("media_id is not null").select("media_id").distinct().repartition(at_once)
    attempts = ids.mapInArrow(run, "media_id STRING, fetched_at TIMESTAMP, attempt INT, http_status INT, "
                                   "body STRING, error STRING")
    parsed = attempts.withColumn("document", F.from_json("body", _DOCUMENT))
    return parsed.select(*[F.col(f.name if f.name in _ATTEMPT else f"document.{f.name}") for f in MEDIA_FETCHES.fields],
                         "error")
