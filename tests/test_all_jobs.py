"""End-to-end tests for all jobs on recorded, edge-case and empty feeds."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest

from tests.awkward_feeds import write_awkward_feeds, write_empty_feeds
from tests.support import FeedFolder
from tidemill import RunOptions
from tidemill.catalog import discover_jobs
from tidemill.plans.sql import list_jobs_with_sql

# Edge-case feeds are read in small micro-batches and time slices, which must not affect results.
SCENARIOS = {
    "recorded": (None, RunOptions()),
    "awkward": (write_awkward_feeds, RunOptions(files_per_batch=2, time_slices=3)),
    "empty": (write_empty_feeds, RunOptions()),
}

# These jobs have no fallback target, so the sink tests run them against real targets.
JOBS_REQUIRING_TARGET = {"cars_into_existing_table"}


class JobRuns(NamedTuple):
    scenario: str
    data_dir: str
    results: dict[str, Future]


@pytest.fixture(scope="module", params=SCENARIOS)
def runs(request, spark, recordings, tmp_path_factory) -> Iterator[JobRuns]:
    """Run the selected jobs concurrently, which also checks they can share a SparkSession safely."""
    write_feeds, options = SCENARIOS[request.param]
    data_dir = recordings / "sf0.001"
    if write_feeds:
        data_dir = tmp_path_factory.mktemp(request.param)
        write_feeds(FeedFolder(data_dir))
    selected_tests = {item.name for item in request.session.items}

    def run_job(job):
        return job(spark, str(data_dir), options).toArrow()

    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(run_job, job)
            for name, job in discover_jobs().items()
            if f"test_job[{request.param}-{name}]" in selected_tests
        }
        yield JobRuns(request.param, str(data_dir), futures)
        pool.shutdown(cancel_futures=True)


def test_every_sql_file_belongs_to_a_job():
    assert set(list_jobs_with_sql()) <= set(discover_jobs())
