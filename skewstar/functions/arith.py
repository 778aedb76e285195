"""Arithmetic that stays defined on dirty data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null when either is null or the
    denominator is 0 (ANSI mode would raise on the zero)."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def unit_interval(h: Column) -> Column:
    """Map a 64-bit hash to a double in [0, 1) using its low 53 bits."""
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
