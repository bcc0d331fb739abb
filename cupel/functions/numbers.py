"""Monetary totals, ratios and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal types for summed amounts and for rollups of those sums.
TOTAL_TYPE = "decimal(28,2)"
GRAND_TOTAL_TYPE = "decimal(38,2)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding. Returns null if the denominator is 0 or either operand is null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent_valid(total: Column, invalid: Column) -> Column:
    """Return the percentage of valid rows, rounded half up to two decimals, or 0 for no rows.

    Uses decimal division because a double can fall just below an exact half and round down.
    """
    percent = F.try_divide(
        (total - invalid).cast("decimal(19,0)") * 100, total.cast("decimal(19,0)")
    )
    return zero_if_null(F.round(percent, 2).cast("double"))
