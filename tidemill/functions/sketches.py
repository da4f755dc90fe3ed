"""Approximate aggregates with fixed-size state, regardless of input cardinality."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

# 2**14 registers: 16 KB per sketch and a standard error of 0.8%.
_HLL_PRECISION = 14

# The error of a frequent-items sketch with m counters is at most this factor times N / m.
_FREQUENT_ITEMS_ERROR = 3.5


def distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of the non-null values.

    Values are hashed first because the built-in sketch would skip empty strings.
    """
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, _HLL_PRECISION)


def merged_distinct_count(sketch_column: str) -> Column:
    """Merge sketches from :func:`distinct_sketch` and estimate the distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch_column))


def frequent_values(column: str, min_share: float, error: float) -> Column:
    """Return an ``(item, count)`` array including every value in at least ``min_share`` of rows.

    Each count is accurate to within ``error`` times the row count, regardless of the order in
    which rows arrive or partial aggregates are merged.
    """
    if not 0 < error < min_share <= 1:
        raise ValueError("need 0 < error < min_share <= 1")
    top_k = math.ceil(1 / (min_share - error))
    num_counters = max(top_k, math.ceil(_FREQUENT_ITEMS_ERROR / error))
    return call_function("approx_top_k", col(column), lit(top_k), lit(num_counters))
