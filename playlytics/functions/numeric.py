"""Exact rounding for rates, shares and watch time.

Ratios of counts are rounded half up in integer arithmetic, so ties such as 201/400 to
three places give 0.503 on every engine. Products of fractions and durations are rounded
half up in decimal arithmetic on the values as written, not on their binary doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_half_up(numerator, denominator, places: int, scale: int = 1) -> Column:
    """``scale × numerator / denominator`` rounded half up to ``places`` as a double.

    Both inputs are non-negative counts. The result is NULL when either is NULL or the
    denominator is 0.
    """
    n = _col(numerator).cast("decimal(19,0)")
    d = _col(denominator).cast("decimal(19,0)")
    unit = 10 ** places
    # Decimals throughout: sums of watch time times the unit pass the range of longs.
    twice = (n * F.lit(2 * scale * unit).cast("decimal(12,0)")).cast("decimal(38,0)") + d
    whole = (twice - twice % (d * 2)) / (d * 2).cast("decimal(20,0)")
    return F.when(d > 0, (whole.cast("decimal(38,0)") / F.lit(unit)).cast("double"))


def int_div(n, d) -> Column:
    """Exact floor division of non-negative longs, without passing through doubles."""
    n, d = _col(n), _col(d)
    return ((n - n % d).cast("decimal(38,0)") / d.cast("decimal(38,0)")).cast("long")


def decimal_of(c) -> Column:
    """A double as an exact decimal of the value as written (shortest representation)."""
    return _col(c).cast("decimal(38,12)")


def round_half_up(c, places: int) -> Column:
    """A double rounded half up (ties away from zero) to ``places`` as a double."""
    return F.round(decimal_of(c), places).cast("double")


def product_half_up(a, b, places: int) -> Column:
    """``a × b`` computed exactly on the written values, rounded half up to ``places``."""
    product = _col(a).cast("decimal(20,8)") * _col(b).cast("decimal(20,8)")
    return F.round(product, places)


def mean_of_thousandths_as_percent(rate) -> Column:
    """Aggregate: mean of rates with three decimals, × 100, rounded half up to a whole number.

    The rates are summed as integer thousandths, so the mean is exact. NULL rates are
    ignored; a group with none gives NULL.
    """
    thousandths = F.round(decimal_of(rate) * F.lit(1000), 0).cast("long")
    total = F.sum(thousandths)
    count = F.count(thousandths)
    # mean × 100 = total / (10 × count); half up: floor((2·total + 10·count) / (20·count))
    return F.when(count > 0, int_div(F.lit(2) * total + F.lit(10) * count,
                                     F.lit(20) * count).cast("double"))
