"""Rounding and guarded statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(value: Column, digits: int) -> Column:
    """Round half away from zero, the way a decimal column rounds.

    The double is first fixed to 10 decimals, so 1.005 (stored as
    1.00499999...) rounds to 1.01 the same way on every engine.
    """
    return F.round(value.try_cast("decimal(38,10)"), digits).cast("double")


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation as an aggregate; NULL with fewer than two rows or
    when either side is constant, instead of a division error."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
