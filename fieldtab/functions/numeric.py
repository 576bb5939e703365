"""Arithmetic and formatting expressions for shares and means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(a, b) -> Column:
    """Floating division that gives missing instead of failing on a zero divisor."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def round_half_even(x, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, ties to even, on the binary double."""
    scale = 10.0 ** digits
    return F.rint(_col(x) * scale) / scale


def format_percent(x, decimals: int = 1) -> Column:
    """A share as a percent string (``0.125`` gives ``12.5%`` or ``12%``); missing stays missing."""
    col = _col(x)
    if decimals == 0:
        text = F.format_string("%d%%", F.rint(col * 100).cast("bigint"))
    else:
        scale = 10.0 ** decimals
        text = F.format_string(f"%.{decimals}f%%", F.rint(col * (100.0 * scale)) / scale)
    return F.when(col.isNotNull(), text)


def finite(x) -> Column:
    """True for a value that is neither missing, NaN nor infinite."""
    col = _col(x)
    return (col.isNotNull() & ~F.isnan(col)
            & (col != F.lit(float("inf"))) & (col != F.lit(float("-inf"))))
