"""Tests that approximate aggregations stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from random import Random

import pytest

from tests.support import at
from tidemill import RunOptions
from tidemill.plans.lateness import arrival_delay_quantiles
from tidemill.plans.sales_totals import distinct_purchases_sliding_approx
from tidemill.plans.text_counts import distinct_names_approx, frequent_names_approx
from tidemill.sources.feeds import PURCHASES, TEXT_LINES, TIMED_LINES


def near(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_name_counts_are_within_five_percent(spark, feeds):
    batches = {
        1: ["", " ", "a", "A", "a"],
        4: map(str, range(900)),
        9: map(str, range(40_000)),
    }
    seen, expected = [], []
    for batch_no, names in batches.items():
        names = list(names)
        feeds.deliver(TEXT_LINES, batch_no, names)
        seen += names
        expected.append((batch_no, len(seen), near(len(set(seen)))))
    assert (
        sorted(map(tuple, distinct_names_approx(spark, feeds.path).collect()))
        == expected
    )


def test_finds_frequent_names_in_high_cardinality_input(spark, feeds):
    name_counts = {"": 300, "hot": 20_000, "just enough": 300, "too rare": 239}
    lines = list(Counter(name_counts).elements())
    lines += [f"rare {n}" for n in range(60_000 - len(lines))]
    for batch_no in range(3):
        feeds.deliver(TEXT_LINES, batch_no, lines[20_000 * batch_no :][:20_000])
    result_df = frequent_names_approx(spark, feeds.path, RunOptions(files_per_batch=1))
    del name_counts["too rare"]
    assert dict(result_df.collect()) == pytest.approx(name_counts, abs=60)


def test_distinct_purchase_counts_per_window_are_within_five_percent(spark, feeds):
    rng = Random(1)
    purchases = [
        (str(rng.randrange(9000)), n % 30, str(n % 700)) for n in range(15_000)
    ]
    purchases += [(None, 100, None), ("", 200, "")]
    feeds.add(
        PURCHASES, [(key, at(hours=hour), item, 1, 0) for key, hour, item in purchases]
    )
    feeds.add(PURCHASES, [("timeless", None, "a", 1, 1)])

    expected = []
    for start in range(-23, 201):
        if window_rows := [row for row in purchases if start <= row[1] < start + 24]:
            keys, _, items = (set(column) - {None} for column in zip(*window_rows))
            expected.append(
                (at(hours=start), len(window_rows), near(len(keys)), near(len(items)))
            )
    result = distinct_purchases_sliding_approx(spark, feeds.path).collect()
    assert sorted(map(tuple, result)) == expected


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, feeds):
    rng = Random(2)
    start_ms = int(at().timestamp() * 1000)
    delays = {
        "red": sorted(int(rng.lognormvariate(7, 2)) - 3000 for _ in range(20_000)),
        "Red": [-1],
        " red": [5, 5, 5, 9],
    }
    lines = [
        f"{start_ms - delay},{color}" for color in delays for delay in delays[color]
    ]
    feeds.deliver(TIMED_LINES, 0, rng.sample([*lines, "broken"], len(lines) + 1))

    result = arrival_delay_quantiles(spark, feeds.path).collect()
    assert sorted(row.color for row in result) == sorted(delays)
    for color, count, *quantiles, max_delay in result:
        color_delays = delays[color]
        tolerance = 0.005 * count + 1
        assert (count, max_delay) == (len(color_delays), color_delays[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(color_delays, value) + 1
            max_rank = bisect_right(color_delays, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )
