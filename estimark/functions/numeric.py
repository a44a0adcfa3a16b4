"""Post-processing of raw scores as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp_nonnegative(x: Column | str) -> Column:
    """Floor at zero: negatives and NaN become 0.0, null stays null.

    ``greatest`` is not used: it keeps NaN and replaces null.
    """
    x = _col(x)
    return F.when(F.isnan(x) | (x < 0), F.lit(0.0)).otherwise(x)


def round_to_half(x: Column | str) -> Column:
    """Nearest multiple of 0.5, exact ties to the even multiple (0.25 -> 0.0)."""
    return F.bround(_col(x) * 2, 0) / 2


def format_fixed(x: Column | str, decimals: int) -> Column:
    """Fixed-point text with ``decimals`` digits, half-even on the exact binary
    value, a leading '-' for negatives and no digit grouping."""
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    return F.call_function("format_number", _col(x), F.lit(pattern))
