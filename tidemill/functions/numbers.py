"""Column expressions for numeric measurements."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def finite(column: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    value = col(column).cast("double")
    return when(F.abs(value) < math.inf, value)
