"""Money aggregates that do not depend on row order.

Summing doubles gives results that differ in the last bits with the order of
rows, and so with partitioning. Money is summed as a wide decimal instead and
returned as the nearest double, exact to a millionth of the currency unit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY_DECIMAL = T.DecimalType(38, 6)


def exact_sum(col: Column | str) -> Column:
    """Sum of the non-null values; null when all are null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(MONEY_DECIMAL)).cast("double")


def exact_mean(col: Column | str) -> Column:
    """Mean of the non-null values, computed from an exact sum; null when there are none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(c.cast(MONEY_DECIMAL)).cast("double"), F.count(c))
