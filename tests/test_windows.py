"""Tests for time windows and patterns, checked against brute force and Spark's native windows."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import desc, session_window

from tests.support import at, multiset, physical_plan, rows
from tidemill import RunOptions
from tidemill.functions.time import DAY, HOUR, MINUTE
from tidemill.operators.activity import activity_spans, merge_spans_into_sessions
from tidemill.operators.ranking import top_n_per_key
from tidemill.operators.sales import (
    sum_quantity_per_window,
    sum_columns,
    total_quantity,
)
from tidemill.operators.windows import (
    aggregate_windows,
    merge_panes_into_windows,
    compute_sliding_sum,
)
from tidemill.plans.best_sellers import item_daily_ranking, item_sliding_ranking
from tidemill.plans.sales_totals import purchase_daily_totals, purchase_sliding_totals
from tidemill.session import scoped_settings

PURCHASE_SCHEMA = "purchased_at timestamp, item string, quantity int"

purchases = st.lists(
    st.tuples(
        st.builds(
            at,
            minutes=st.integers(-30, 30).map((30).__mul__),
            seconds=st.integers(-1, 1),
        ),
        st.sampled_from(["a", "b", None]),
        st.sampled_from([1, -1, 0, 2**31 - 1, None]),
    ),
    min_size=15,
    max_size=60,
)


@given(purchases, st.sampled_from([1, 3, 24]))
def test_pane_based_sliding_windows_match_brute_force(spark, records, hours):
    quantities = defaultdict(list)
    for event_time, item, quantity in records:
        for hours_back in range(hours):
            start = event_time.replace(minute=0, second=0) - hours_back * HOUR
            quantities[start, start + hours * HOUR, item] += (
                [] if quantity is None else [quantity]
            )
    expected = multiset(
        *((*key, sum(values) if values else None) for key, values in quantities.items())
    )

    df = spark.createDataFrame([*records, (None, "a", 5)], PURCHASE_SCHEMA)
    panes_df = sum_quantity_per_window(df, HOUR, ["item"])
    duration = hours * HOUR
    assert (
        rows(compute_sliding_sum(panes_df, duration, HOUR, "total_quantity", ["item"]))
        == expected
    )
    assert (
        rows(
            merge_panes_into_windows(
                panes_df, duration, HOUR, sum_columns("total_quantity"), ["item"]
            )
        )
        == expected
    )
    direct_df = aggregate_windows(
        df, "purchased_at", duration, [total_quantity()], ["item"], HOUR
    )
    assert rows(direct_df) == expected


def test_window_duration_must_be_a_multiple_of_slide(spark):
    panes_df = sum_quantity_per_window(spark.createDataFrame([], PURCHASE_SCHEMA), HOUR)
    with pytest.raises(ValueError, match="multiple of its slide"):
        merge_panes_into_windows(
            panes_df, 90 * MINUTE, HOUR, sum_columns("total_quantity")
        )


def test_offset_shifts_window_boundaries(spark):
    df = spark.createDataFrame(
        [(at(hours=5), "a", 1), (at(hours=6), "a", 2)], PURCHASE_SCHEMA
    )
    totals_df = aggregate_windows(
        df, "purchased_at", DAY, [total_quantity()], offset=6 * HOUR
    )
    assert rows(totals_df) == multiset(
        (at(hours=-18), at(hours=6), 1), (at(hours=6), at(hours=30), 2)
    )


@given(purchases)
def test_merged_sessions_match_native_session_windows(spark, records):
    df = spark.createDataFrame(records, PURCHASE_SCHEMA)
    gap = timedelta(minutes=30)
    spans_df = activity_spans(df, ["item"], "purchased_at", gap, [total_quantity()])
    native = df.groupBy("item", session_window("purchased_at", "30 minutes"))
    expected_df = native.agg(total_quantity()).select(
        "item", "session_window.*", "total_quantity"
    )
    assert rows(
        merge_spans_into_sessions(
            spans_df, ["item"], gap, sum_columns("total_quantity")
        )
    ) == rows(expected_df)


def test_top_n_keeps_ties_and_applies_partial_limit_before_shuffle(spark):
    df = spark.createDataFrame(
        [(1, n) for n in (9, 7, 7, 3)] + [(None, 1)], "key int, n int"
    )
    top_df = top_n_per_key(df, ["key"], [desc("n")], 2, keep_ties=True)
    assert "Partial" in physical_plan(top_df).partition("Exchange")[2]
    assert rows(top_df) == multiset((1, 9, 1), (1, 7, 2), (1, 7, 2), (None, 1, 1))


@pytest.mark.parametrize(
    "job",
    [
        purchase_daily_totals,
        purchase_sliding_totals,
        item_daily_ranking,
        item_sliding_ranking,
    ],
)
def test_output_is_sorted_by_window_then_descending_total(spark, recordings, job):
    # AQE would coalesce the small sorted partitions into one file, making the order check trivial.
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        published_df = job(
            spark, str(recordings / "sf0.001"), RunOptions(state_partitions=3)
        )
    assert len(published_df.inputFiles()) == 3
    sort_keys = [(r[0], r[-1] is None, -(r[-1] or 0)) for r in published_df.collect()]
    assert sort_keys == sorted(sort_keys)
