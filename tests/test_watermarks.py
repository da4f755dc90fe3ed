"""Tests for how watermarks drop late data and when results are emitted. All input is synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest

from tests.support import at, multiset, rows
from tidemill.plans.band_joins import band_join_outer_timeout
from tidemill.plans.color_counts import color_counts_grace_delivery, color_window_counts
from tidemill.plans.item_activity import item_silence_alerts
from tidemill.plans.lateness import late_lines_audit
from tidemill.plans.monitoring import stream_progress_log
from tidemill.plans.sales_totals import item_sliding_closed_windows
from tidemill.sinks.tables import SnapshotTable
from tidemill.sources.feeds import BAND_LINES, PLAYER_LINES, PURCHASES, TIMED_LINES
from tidemill.storage import Location

# Out-of-order event times from an unstable producer clock. Each line arrives in its own batch.
OUT_OF_ORDER_LINES = [
    "7000,blue",
    "8000,green",
    "14000,blue",
    "9000,red",
    "150000,red",
    "80000,blue",
    "13000,green",
    "210000,green",
    "40000, purple",
    "17000,green",
]
EXPECTED_CLOSED_WINDOWS = [
    (6, "blue", 1),
    (8, "green", 1),
    (14, "blue", 1),
    (150, "red", 1),
]


@pytest.fixture
def jumpy(feeds) -> str:
    for batch_no, line in enumerate(OUT_OF_ORDER_LINES):
        feeds.deliver(TIMED_LINES, batch_no, [line])
    return feeds.path


def seconds(instant: datetime | None) -> float | None:
    return instant and instant.timestamp()


def counts(windows_df) -> list[tuple]:
    return sorted(
        (seconds(w.window_start), w.color, w.line_count) for w in windows_df.collect()
    )


def test_strict_watermark_drops_lines_for_closed_windows(spark, jumpy):
    assert counts(color_window_counts(spark, jumpy)) == EXPECTED_CLOSED_WINDOWS


def test_grace_period_accepts_late_lines_for_one_more_batch(spark, jumpy):
    accepted = [(8, "red", 1), (80, "blue", 1)]
    assert counts(color_counts_grace_delivery(spark, jumpy)) == sorted(
        EXPECTED_CLOSED_WINDOWS + accepted
    )


def test_audit_lists_lines_that_spark_reports_as_dropped(spark, jumpy):
    log = sorted(stream_progress_log(spark, jumpy).collect())
    assert [seconds(row.watermark) for row in log] == [
        None,
        5,
        6,
        12,
        12,
        148,
        148,
        148,
        208,
        208,
    ]
    assert log[-1].state_rows == 1

    dropped = [row.batch_no for row in log if row.dropped_rows]
    assert dropped == [3, 5, 6, 8, 9]
    assert (
        sorted(row.batch_no for row in late_lines_audit(spark, jumpy).collect())
        == dropped
    )


def test_progress_log_counts_malformed_lines_but_uses_only_valid_event_times(
    spark, feeds
):
    batches = {
        3: ["broken", ""],
        5: ["9000,a", "4000,a", "1"],
        6: ["x"],
        9: ["1000,late"],
    }
    for batch_no, lines in batches.items():
        feeds.deliver(TIMED_LINES, batch_no, lines)
    log = sorted(stream_progress_log(spark, feeds.path).collect())
    assert [(*row[:2], *map(seconds, row[2:5])) for row in log] == [
        (3, 2, None, None, None),
        (5, 3, 4, 9, None),
        (6, 1, None, None, 7),
        (9, 1, 1, 1, 7),
    ]


def test_late_purchase_counts_in_open_windows_and_expired_state_is_evicted(
    spark, feeds, resumable
):
    for batch_no, (hour, item) in enumerate(
        [(23, "clock"), (0, "late"), (99, "clock"), (99, "x")]
    ):
        feeds.add(PURCHASES, [(None, at(hours=hour), item, 1, batch_no)])
    closed_windows_df = item_sliding_closed_windows(spark, feeds.path, resumable)
    assert rows(
        closed_windows_df.where("item = 'late'").select("window_end")
    ) == multiset((at(hours=23),), (at(hours=24),))
    state_dir = (
        Location(spark, resumable.work_dir)
        / "item_sliding_closed_windows"
        / "open_hours"
    )
    assert {row.window_start for row in SnapshotTable(state_dir).read().collect()} == {
        at(hours=99)
    }


def test_inactivity_emits_one_alert_without_waiting_for_next_purchase(
    spark, feeds, resumable
):
    def ingest_and_get_alerts(*purchases):
        feeds.add(
            PURCHASES, [(None, at(hours=hour), item, 1, 0) for hour, item in purchases]
        )
        return rows(item_silence_alerts(spark, feeds.path, resumable))

    assert ingest_and_get_alerts((0, "quiet"), (12, "busy")) == multiset()
    alert = ("quiet", at(), at(hours=12))
    assert ingest_and_get_alerts((13, "busy")) == multiset(alert)
    assert ingest_and_get_alerts((20, "busy"), (30, "quiet")) == multiset(alert)


def test_outer_join_emits_unmatched_rows_on_timeout_or_last_run(
    spark, feeds, resumable
):
    def ingest_and_join(hour: int, band: int, player_band: int, options=resumable):
        feeds.deliver(BAND_LINES, 0, [(at(hours=hour), {"id": band})])
        feeds.deliver(PLAYER_LINES, 0, [(at(hours=hour), {"band": player_band})])
        return rows(
            band_join_outer_timeout(spark, feeds.path, options).select(
                "band_id", "status"
            )
        )

    assert ingest_and_join(0, band=1, player_band=2) == multiset()
    assert ingest_and_join(1, band=2, player_band=3) == multiset((2, "matched"))
    timed_out = [(2, "matched"), (1, "band_only"), (3, "player_only")]
    assert ingest_and_join(9, band=3, player_band=1) == multiset(*timed_out)

    checkpoint = f"{resumable.work_dir}/band_join_outer_timeout/checkpoints/main"
    state_df = (
        spark.read.format("statestore").option("joinSide", "right").load(checkpoint)
    )
    assert rows(state_df.select("value.band_id")) == multiset((1,))

    result = ingest_and_join(
        10, band=5, player_band=5, options=replace(resumable, last_run=True)
    )
    assert result == multiset(
        *timed_out, (3, "band_only"), (1, "player_only"), (5, "matched")
    )
    with pytest.raises(ValueError, match="has had its last run"):
        ingest_and_join(11, band=6, player_band=6)
