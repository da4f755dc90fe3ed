"""Tests for physical plan properties that determine whether a job scales to large input."""

from __future__ import annotations

import re

import pytest

from tests.support import physical_plan
from tidemill.catalog import discover_jobs
from tidemill.session import scoped_settings

UNSCALABLE_OPERATOR_PATTERN = (
    "CartesianProduct|NestedLoopJoin|BroadcastExchange|EvalPython|SinglePartition"
)


@pytest.fixture
def plan_of(spark, recordings):
    """Return a function that gets a batch job's plan, root first, with auto-broadcast disabled."""

    def get_plan(name: str) -> str:
        with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            return physical_plan(
                discover_jobs()[name](spark, str(recordings / "sf0.001"))
            )

    return get_plan


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("arrival_delay_quantiles", 1),
        ("band_static_join", 2),
        ("best_seller_reigns", 4),
        ("item_daily_series", 2),
        ("player_band_as_of", 4),
        ("purchase_resend_audit", 1),
        ("purchase_week_sliding_stats", 2),
        ("top_items_per_day", 2),
        ("topic_offset_audit", 3),
    ],
)
def test_batch_jobs_avoid_unscalable_operators_and_extra_shuffles(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert not re.search(UNSCALABLE_OPERATOR_PATTERN, plan)
    assert plan.count("Exchange ") <= shuffles


def test_purchases_are_preaggregated_by_hour_before_exploding_into_windows(plan_of):
    pre_explode_plan = plan_of("purchase_week_sliding_stats").rpartition("Generate")[2]
    assert "partial_sum" in pre_explode_plan
    assert "PushedFilters: [IsNotNull(purchased_at)]" in pre_explode_plan
    assert "ReadSchema: struct<purchased_at:timestamp,quantity:int>" in pre_explode_plan
