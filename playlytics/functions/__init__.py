"""Column expressions shared by the jobs: time parsing, exact rounding, media fields."""

from playlytics.functions.media import first_asset_url, text_or_empty
from playlytics.functions.numeric import (int_div, mean_of_thousandths_as_percent,
                                          product_half_up, ratio_half_up, round_half_up)
from playlytics.functions.timestamps import (parse_event_time, parse_offset_time, utc_date,
                                             utc_hour_start, week_start, written_date,
                                             year_month)

PLAY_THRESHOLD = 0.01


def is_play(watched_percent="watched_percent", threshold: float = PLAY_THRESHOLD):
    """A play is an event watched strictly beyond the threshold; NULL is no play."""
    from pyspark.sql import functions as F
    c = F.col(watched_percent) if isinstance(watched_percent, str) else watched_percent
    return F.coalesce(c > F.lit(threshold), F.lit(False))


__all__ = [
    "PLAY_THRESHOLD", "first_asset_url", "int_div", "is_play", "mean_of_thousandths_as_percent",
    "parse_event_time", "parse_offset_time", "product_half_up", "ratio_half_up",
    "round_half_up", "text_or_empty", "utc_date", "utc_hour_start", "week_start",
    "written_date", "year_month",
]
