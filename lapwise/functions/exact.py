"""Time arithmetic that avoids floating-point error, so ties and threshold comparisons are deterministic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TICKS_PER_UNIT = 1e9


def to_ticks(value: Column) -> Column:
    """Convert a value to a whole number of ticks (billionths of a unit), stored as a double.

    Sums, differences and small multiples of ticks are exact for any value a timing system records.
    Extreme values lose precision instead of overflowing.
    """
    return F.rint(value * TICKS_PER_UNIT)


def exact_mean(column: str, scale: int, weight: str = "1") -> Column:
    """Aggregate a double column to its decimal mean, rounded half to even at ``scale`` places. Nulls are ignored.

    ``weight`` names a column of frequency weights. Groups with a value that overflows the decimal
    type fall back to the floating-point mean, with the same rounding.
    """
    total_weight = f"sum({weight}) FILTER (WHERE {column} IS NOT NULL)"
    weighted_sum = f"try_sum(try_cast({column} AS DECIMAL(24, 12)) * cast({weight} AS DECIMAL(13, 0)))"
    decimal_mean = f"double(bround(try_cast({weighted_sum} AS DECIMAL(30, 12)) / {total_weight}, {scale}))"
    float_mean = f"bround(sum({column} * {weight}) / {total_weight}, {scale})"
    return F.expr(
        f"coalesce(if(max(abs({column})) < 1e12, {decimal_mean}, NULL), {float_mean})"
    )
