"""Fixed-point rounding of temperature figures.

Report marts store means and trends as decimals with two places.  The cast
rounds half away from zero; a value whose rounded magnitude does not fit the
precision becomes NULL instead of failing the job, whatever the session's ANSI
setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_place_decimal(value: Column | str, precision: int = 3) -> Column:
    """Round to two places as ``decimal(precision, 2)``; NULL on overflow."""
    if precision < 3:
        raise ValueError("precision must be at least 3")
    v = F.col(value) if isinstance(value, str) else value
    return v.try_cast(f"decimal({precision},2)")
