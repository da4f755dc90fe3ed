"""Tests for scratch storage, session settings and state store layout."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tidemill import Job
from tidemill.plans.color_counts import color_window_counts
from tidemill.session import default_settings, scoped_settings
from tidemill.sources.feeds import GUITAR_LINES, PURCHASES, TIMED_LINES
from tidemill.storage import materialize, create_scratch_folder
from tidemill.streaming.settings import StateLayout


def cluster() -> SimpleNamespace:
    """Return a minimal SparkSession stub for a 4000-core cluster with an empty config."""
    context = SimpleNamespace(
        master="yarn", defaultParallelism=4000, getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_folder_requires_checkpoint_dir_on_a_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster(), "table")


def test_write_text_does_not_overwrite_existing_file(folder):
    (folder / "note").write_text("é")
    with pytest.raises(FileExistsError):
        (folder / "note").write_text("other")
    assert folder.children() == ["note"] and (folder / "note").read_text() == "é"


@pytest.mark.parametrize(
    "input_bytes, is_compact, expected",
    [
        (1 << 10, False, StateLayout(1, on_heap=False)),
        (1 << 30, False, StateLayout(4000, on_heap=False)),
        (100 << 40, False, StateLayout(32_768, on_heap=False)),
        (100 << 40, True, StateLayout(640, on_heap=True)),
    ],
)
def test_state_layout_depends_on_input_size(input_bytes, is_compact, expected):
    assert StateLayout.for_input(cluster(), input_bytes, 1, is_compact) == expected


def test_state_partition_count_accounts_for_static_table_size(spark, recordings):
    job = Job(spark, "enrich", str(recordings / "sf0.1"))
    job.inputs.stream(GUITAR_LINES)
    job.inputs.table(PURCHASES)
    assert job.state_layout.partitions == spark.sparkContext.defaultParallelism


def test_explicit_session_setting_overrides_default(spark):
    with scoped_settings(spark, {"test.a": "chosen"}):
        with default_settings(spark, {"test.a": "default", "test.b": "default"}):
            assert [spark.conf.get(key) for key in ("test.a", "test.b")] == [
                "chosen",
                "default",
            ]


def test_job_restores_session_config_and_stops_its_queries(spark, feeds):
    feeds.deliver(TIMED_LINES, 0, ["1,a"])
    original_conf = spark.conf.getAll
    color_window_counts(spark, feeds.path)
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active
