"""Column expressions used across the profile, clean, star and report operators.

Each function returns a `Column`; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paleoframe import schemas as S


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A double with NaN read as missing; other values unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_placeholder(c: str | Column) -> Column:
    """True for a whole-value source placeholder such as NO_ORDER_SPECIFIED (null stays null)."""
    return _col(c).rlike(S.PLACEHOLDER_PATTERN)


def is_known(c: str | Column) -> Column:
    """True for a value other than the fill label, compared exactly; false for null."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(S.UNKNOWN))


def period_group(max_ma: str | Column) -> Column:
    """Triassic, Jurassic or Cretaceous from the oldest age; a missing age is Cretaceous."""
    m = _col(max_ma)
    return (
        F.when(m >= F.lit(S.TRIASSIC_FROM_MA), F.lit("Triassic"))
        .when(m >= F.lit(S.JURASSIC_FROM_MA), F.lit("Jurassic"))
        .otherwise(F.lit("Cretaceous"))
    )


def period_rank(period: str | Column) -> Column:
    """1 for Triassic, 2 for Jurassic, 3 for Cretaceous: chronological, not alphabetical."""
    return F.array_position(F.array(*[F.lit(p) for p in S.PERIODS]), _col(period))


def cell_lat(lat: str | Column, degrees: float = 5.0) -> Column:
    return F.floor(_col(lat) / F.lit(degrees)).cast("bigint")


def cell_lng(lng: str | Column, degrees: float = 5.0) -> Column:
    return F.floor(_col(lng) / F.lit(degrees)).cast("bigint")


def timeline_bin(mid_ma: str | Column, start: float = 66.0, stop: float = 251.0, width: float = 5.0) -> Column:
    """Lower edge of the right-closed bin (e, e + width] holding mid_ma; null outside (start, stop].

    `floor` would close the wrong side: 71 belongs to the bin starting at 66.
    """
    m = _col(mid_ma)
    inside = (m > F.lit(start)) & (m <= F.lit(stop))
    edge = F.lit(start) + F.lit(width) * (F.ceil((m - F.lit(start)) / F.lit(width)) - F.lit(1))
    return F.when(inside, edge.cast("bigint"))


def round_half_even(x: str | Column, decimals: int = 2) -> Column:
    """Scale, round half to even on the scaled double, unscale: the NumPy rounding of a share."""
    scale = float(10**decimals)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def round_half_away(x: str | Column, decimals: int) -> Column:
    """Round half away from zero on the shortest decimal text of the double (69.125 -> 69.13)."""
    return F.round(_col(x), decimals)


def safe_share(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def trim_whitespace(c: str | Column) -> Column:
    """Removes leading and trailing white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")
