"""Test jobs that assign line IDs on directories of raw text. The malformed input is synthetic."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from tests.support import multiset, rows
from tidemill import RunOptions
from tidemill.catalog import discover_jobs
from tidemill.plans.car_exports import car_store_upsert
from tidemill.plans.purchase_intake import purchase_parse_lines
from tidemill.sources.feeds import (
    BAND_LINES,
    CAR_LINES,
    PLAYER_LINES,
    PURCHASE_LINES,
    TIMED_LINES,
)

EXPECTED_ROW_COUNTS = {
    "band_join_time_bounded": 1,
    "car_fanout": 3,
    "car_schema_validation": 2,
    "late_lines_audit": 1,
    "purchase_ingest_by_day": 1,
    "purchase_parse_lines": 2,
    "stream_schema_drift": 1,
    "timed_lines_parse": 2,
}


def test_ingestion_jobs_run_on_raw_text_directories(spark, feeds):
    purchase = {"id": "p", "time": "2024-03-04T10:00", "item": "a", "quantity": 1}
    feeds.drop_file(PURCHASE_LINES, [purchase, "broken"])
    feeds.drop_file(CAR_LINES, [{"Name": "a"}, "broken"])
    feeds.drop_file(BAND_LINES, [{"id": 1, "label": "x"}])
    feeds.drop_file(PLAYER_LINES, [{"band": 1}])
    for line in ("90000,red", "1000,red"):
        feeds.drop_file(TIMED_LINES, [line])

    def count_rows(job_name: str) -> int:
        return discover_jobs()[job_name](
            spark, feeds.path, RunOptions(files_per_batch=1)
        ).count()

    with ThreadPoolExecutor(4) as pool:
        assert (
            dict(zip(EXPECTED_ROW_COUNTS, pool.map(count_rows, EXPECTED_ROW_COUNTS)))
            == EXPECTED_ROW_COUNTS
        )


def test_upsert_keeps_last_line_of_latest_file(spark, feeds):
    for hp_values in ([1], range(2, 30), [30, 31]):
        feeds.drop_file(
            CAR_LINES, [{"Name": "a", "Horsepower": hp} for hp in hp_values]
        )
    assert rows(car_store_upsert(spark, feeds.path)) == multiset(("a", 31, 30))


def test_live_run_assigns_line_ids_in_arrival_order(spark, feeds, resumable):
    feeds.drop_file(PURCHASE_LINES, [{"item": "a"}, {"item": "b"}])
    live_options = replace(
        resumable, live=True, interval_seconds=0.2, time_limit_seconds=5
    )
    purchase_parse_lines(spark, feeds.path, live_options)
    assert not spark.streams.active
    parsed_df = purchase_parse_lines(spark, feeds.path, resumable)
    assert rows(parsed_df.select("line_id", "item")) == multiset((0, "a"), (1, "b"))
