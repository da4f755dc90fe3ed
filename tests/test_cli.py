"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.support import at, multiset, rows
from tidemill import cli
from tidemill.catalog import discover_jobs
from tidemill.sources.feeds import PURCHASE_LINES, TEXT_LINES
from tidemill.sources.files import LineFileSource, ParquetSource
from tidemill.sources.network import KafkaSource, SocketSource


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test SparkSession and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)

    def run_cli(command_line: str) -> str:
        cli.main(command_line.split())
        return capsys.readouterr().out

    return run_cli


def test_lists_and_describes_jobs(command):
    assert [line.split()[0] for line in command("list").splitlines()] == list(
        discover_jobs()
    )
    assert "--set zone=...  (default: Europe/Amsterdam)" in command(
        "describe local_day_totals"
    )


def test_run_accepts_source_and_parameters_and_writes_output(
    spark, command, feeds, folder
):
    feeds.drop_file(PURCHASE_LINES, [{"time": "2024-03-04T00:10:00Z", "quantity": 3}])
    command(
        f"run purchase_sliding_totals --source purchase_lines={feeds.path}/purchase_lines "
        f"--set width=1h --set slide=30m --output {folder.path}"
    )
    assert rows(spark.read.parquet(folder.path)) == multiset(
        (at(hours=-0.5), at(hours=0.5), 3), (at(), at(hours=1), 3)
    )


def test_recorded_feed_can_be_used_as_job_input(command, feeds, tmp_path):
    feeds.drop_file(TEXT_LINES, ["a", "", "b"])
    path_args = f"--data {tmp_path}/recorded --work-dir {tmp_path}/work"
    command(
        f"record text_lines --source text_lines={feeds.path}/text_lines {path_args}"
    )
    assert "|3|" in command(f"run line_count {path_args}").replace(" ", "")


def test_infers_source_type_from_uri():
    expected = {
        "socket://host:99": SocketSource("host", 99),
        "kafka://a:1,b:2": KafkaSource("a:1,b:2"),
        "kafka://a:1/news": KafkaSource("a:1", topic="news"),
        "hdfs://name/lines.parquet/": ParquetSource("hdfs://name/lines.parquet/"),
        "incoming": LineFileSource("incoming"),
    }
    assert {uri: cli.parse_source(uri, {}) for uri in expected} == expected


def test_infers_target_type_from_uri(spark):
    def parse_target(uri: str):
        return cli.parse_target(spark, uri, {"ttl": "5"})

    assert parse_target("kafka://a:1/news").topic == "news"
    assert parse_target("cassandra://a/b").options == {
        "keyspace": "a",
        "table": "b",
        "ttl": "5",
    }
    assert parse_target("jdbc:postgresql://host/db#public.cars").table == "public.cars"
    with pytest.raises(ValueError, match="a target is one of"):
        parse_target("elsewhere")


@pytest.mark.parametrize(
    "job, name, text, value",
    [
        ("item_demand_forecast", "cutoff", "2024-03-11", date(2024, 3, 11)),
        ("color_window_counts", "delay", "500ms", timedelta(seconds=0.5)),
        ("watermark_delay_tradeoff", "delay_seconds", "[1, 5]", [1, 5]),
        ("numeric_aggregates", "aggregates", '{"most": "max"}', {"most": "max"}),
        ("topic_key_values", "topic", "7", "7"),
    ],
)
def test_infers_parameter_type_from_default(job, name, text, value):
    assert cli.parse_parameters(discover_jobs()[job], [(name, text)]) == {name: value}


def test_rejects_unknown_parameter():
    with pytest.raises(ValueError, match="takes places, not place"):
        cli.parse_parameters(discover_jobs()["top_items_per_day"], [("place", "3")])


def test_rejects_source_for_unknown_feed(command):
    with pytest.raises(ValueError, match="no feed called lines"):
        command("run line_count --source lines=incoming")
