"""Media-record expressions: asset URL rewrite and defaults for missing API fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A final ".bin" (exactly, case-sensitive, at the very end of the text) becomes ".mp4".
_FINAL_BIN = r"\.bin\z"
UNKNOWN_CHANNEL = "Unknown"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_asset_url(assets) -> Column:
    """URL of the first asset with its final ``.bin`` made ``.mp4``; ``""`` when there is none.

    NULL or empty asset arrays and a NULL first URL all give ``""``.
    """
    url = F.get(_col(assets), 0).getField("url")
    return F.coalesce(F.regexp_replace(url, _FINAL_BIN, ".mp4"), F.lit(""))


def text_or_empty(c) -> Column:
    """The text, or ``""`` when it is NULL."""
    return F.coalesce(_col(c), F.lit(""))
