"""Tests for table, JDBC, row writer and connector sinks. Malformed input is synthetic."""

from __future__ import annotations

import sqlite3
import uuid
from contextlib import closing
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from tests.support import at, multiset, delete_last_commit, rows
from tidemill import RunOptions
from tidemill.operators.sales import sum_columns
from tidemill.plans import car_exports
from tidemill.plans.color_counts import timed_lines_parse
from tidemill.plans.purchase_intake import (
    purchase_ingest_by_day,
    raw_sales_to_sql_table,
)
from tidemill.plans.schema_checks import car_schema_validation
from tidemill.plans.text_counts import name_counts
from tidemill.plans.topics import topic_cars_to_table
from tidemill.sinks.external import (
    ConnectorTable,
    ConsoleSink,
    KafkaSink,
    create_cassandra_sink,
)
from tidemill.sinks.jdbc import JdbcTable
from tidemill.sinks.row_writers import JsonFileWriter, StatementWriter
from tidemill.sinks.tables import BatchLog, DailyMergeTable, UpsertTable, SnapshotTable
from tidemill.sources.feeds import (
    CAR_LINES,
    PURCHASE_LINES,
    TEXT_LINES,
    TIMED_LINES,
    TOPIC_RECORDS,
)
from tidemill.storage import Location

# Synthetic names that would break a SQL statement built by string concatenation.
EDGE_CASE_NAMES = ["", "o'car", 'é "\\', "x'); DROP TABLE cars; --", "long " * 8000]


def add_up(frame):
    return frame.groupBy("day").agg(*sum_columns("n"))


@pytest.fixture
def days(spark):
    """Return a DataFrame factory that creates one row with ``n`` = 1 per given day in March."""
    return lambda *day_numbers: spark.createDataFrame(
        [(date(2024, 3, day), 1) for day in day_numbers], "day date, n bigint"
    )


@pytest.mark.parametrize(
    "open_table, expected",
    [
        (BatchLog, [(1, 1), (1, 1), (2, 1), (2, 1), (3, 1)]),
        (SnapshotTable, [(1, 1), (3, 1)]),
        (lambda folder: UpsertTable(folder, add_up), [(1, 2), (2, 2), (3, 1)]),
        (
            lambda folder: UpsertTable(folder, add_up, max_parts=2),
            [(1, 2), (2, 2), (3, 1)],
        ),
        (
            lambda folder: DailyMergeTable(folder, "day", add_up),
            [(1, 2), (2, 2), (3, 1)],
        ),
    ],
    ids=["log", "snapshot", "keyed", "keyed and folded", "daily"],
)
def test_batch_writes_are_idempotent(folder, days, open_table, expected):
    table = open_table(folder)
    for batch_id, batch_df in enumerate([days(1, 2), days(), days(2), days(1, 3)]):
        table.write(batch_df, batch_id)
        open_table(folder).write(batch_df, batch_id)
    assert rows(open_table(folder).read().select(F.day("day"), "n")) == multiset(
        *expected
    )


def test_failed_write_is_not_visible_to_readers(folder, days):
    table = SnapshotTable(folder)
    table.write(days(1), 0)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.write(days(2, 3).withColumn("n", expr("1 div (day(day) - 3)")), 1)
    assert rows(SnapshotTable(folder).read()) == rows(days(1))


def test_snapshot_table_retains_two_versions_and_unrelated_files(folder, days):
    (folder / "notes").write_text("someone else's")
    table = SnapshotTable(folder)
    for batch_id in range(4):
        table.write(days(1), batch_id)
    prefixes = [name.partition("-")[0] for name in folder.children()]
    assert prefixes == ["batch2", "batch3", "ledger", "notes"]


def test_merge_rewrites_only_affected_day_partitions(folder, days):
    table = DailyMergeTable(folder, "day", add_up)
    table.write(days(1, 2), 0)
    files_before = set(table.read().inputFiles())
    table.write(days(2, 3), 1)
    (unchanged_file,) = files_before & set(table.read().inputFiles())
    assert "2024-03-01" in unchanged_file
    assert rows(table.read_changed(1).select(F.day("day"), "n")) == multiset(
        (2, 2), (3, 1)
    )


def test_purchase_lines_are_partitioned_by_day_or_quarantined(spark, feeds, resumable):
    purchase = {
        "id": "p",
        "time": "2024-03-05T01:00:00+02:00",
        "item": "",
        "quantity": -1,
    }
    feeds.deliver(PURCHASE_LINES, 0, [purchase, "", '{"id":', '{"quantity":"1"}'])
    assert purchase_ingest_by_day(spark, feeds.path, resumable).count() == 1
    table = Location(spark, resumable.work_dir) / "purchase_ingest_by_day" / "purchases"
    assert (table / "outcome=accepted").children() == ["purchase_day=2024-03-04"]
    quarantine_df = spark.read.parquet(table.path).where("outcome = 'rejected'")
    assert rows(quarantine_df.select("line", "status", "bad_fields")) == multiset(
        ("", "blank", None),
        ('{"id":', "malformed", None),
        ('{"quantity":"1"}', "mistyped", "quantity"),
    )


@pytest.mark.parametrize(
    "job, feed, table, good_line, rejected",
    [
        (
            timed_lines_parse,
            TIMED_LINES,
            "events",
            "1,a",
            [("7", "no_color"), (" ", "bad_time")],
        ),
        (
            car_schema_validation,
            CAR_LINES,
            "cars",
            {"Name": "", "Year": "", "Origin": ""},
            [("7", "malformed")],
        ),
    ],
)
def test_rejected_lines_preserve_raw_text(
    spark, feeds, resumable, job, feed, table, good_line, rejected
):
    feeds.deliver(feed, 0, [good_line, "7", " "])
    job(spark, feeds.path, resumable)
    stored_df = spark.read.parquet(f"{resumable.work_dir}/{job.__name__}/{table}")
    assert stored_df.where("outcome = 'accepted'").count() == 1
    assert rows(
        stored_df.where("outcome = 'rejected'").select("line", "status")
    ) == multiset(*rejected)


def test_dead_letters_preserve_raw_bytes(spark, feeds, resumable):
    values = [b"{}", b"\xffbare name", None]
    records = [
        (None, value, "carsHistory", 0, n, at(), 0) for n, value in enumerate(values)
    ]
    feeds.add(TOPIC_RECORDS, records * 2)
    assert topic_cars_to_table(spark, feeds.path, resumable).count() == 1
    dlq = BatchLog(
        Location(spark, resumable.work_dir) / "topic_cars_to_table" / "dead_letters"
    )
    assert rows(dlq.read().select("record_value")) == multiset(
        (b"\xffbare name",), (None,)
    )


def test_upsert_rejects_cars_without_a_key(spark, feeds, resumable):
    feeds.deliver(
        CAR_LINES, 0, [{"Name": "a"}, {"Name": "", "Horsepower": 1}, {"Horsepower": 2}]
    )
    car_exports.car_store_upsert(spark, feeds.path, resumable)
    rejects = BatchLog(
        Location(spark, resumable.work_dir) / "car_store_upsert" / "rejects"
    )
    assert rows(rejects.read().select("car_name", "horsepower")) == multiset(
        ("", 1), (None, 2)
    )


@pytest.fixture
def url() -> str:
    """Return the JDBC URL of a new database. Derby ships with Spark and runs in its JVM."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def test_existing_table_keeps_its_schema_and_is_read_in_partitions(
    spark, feeds, resumable, url
):
    existing_rows = [(n, 100 * n, "old") for n in range(20)]
    schema = "Horsepower int, StockNo bigint, Name string"
    spark.createDataFrame(existing_rows, schema).write.jdbc(url, "cars")
    feeds.drop_file(
        CAR_LINES, [{"Name": "", "Horsepower": 90, "Cylinders": 4}, "broken", " "]
    )
    options = replace(resumable, target=JdbcTable(spark, url, "cars"))
    for bad_mapping in (
        {"car_name": "Model"},
        {"car_name": "StockNo"},
        {"price": "StockNo"},
        {},
    ):
        with pytest.raises(ValueError, match="column"):
            car_exports.cars_into_existing_table(
                spark, feeds.path, options, columns=bad_mapping
            )

    car_exports.cars_into_existing_table(spark, feeds.path, options)
    delete_last_commit(Path(options.work_dir, "cars_into_existing_table"))
    stored_df = car_exports.cars_into_existing_table(spark, feeds.path, options)
    assert stored_df.dtypes == spark.createDataFrame([], schema).dtypes
    assert rows(stored_df) == multiset(
        *existing_rows, (90, None, ""), (None, None, None)
    )
    assert len(rows(stored_df.select(spark_partition_id()))) > 1


def test_raw_sales_are_upserted_exactly_once_into_a_database(
    spark, feeds, resumable, url
):
    sink = JdbcTable(
        spark, url, "sales", options={"createTableColumnTypes": "item VARCHAR(99)"}
    )
    options = replace(resumable, target=sink)
    sale = {"id": "p", "time": "2024-03-04T10:00:00Z", "item": "a", "quantity": 2}
    feeds.drop_file(PURCHASE_LINES, [sale, sale, sale | {"item": "b"}, "broken"])
    raw_sales_to_sql_table(spark, feeds.path, options)
    delete_last_commit(Path(options.work_dir, "raw_sales_to_sql_table"))

    duplicate_sale = sale | {"time": "2024-03-04T11:00+01"}
    feeds.drop_file(PURCHASE_LINES, [duplicate_sale, sale | {"quantity": -5}])
    totals_df = raw_sales_to_sql_table(spark, feeds.path, options)
    assert rows(totals_df) == multiset(
        (date(2024, 3, 4), "a", 4, 2, -3), (date(2024, 3, 4), "b", 1, 1, 2)
    )
    quarantine = BatchLog(
        Location(spark, options.work_dir) / "raw_sales_to_sql_table/quarantine"
    )
    assert rows(quarantine.read()) == multiset(("broken", "malformed", None))


def test_jdbc_sink_writes_each_batch_once_without_truncating_text(
    spark, feeds, resumable, url
):
    options = replace(resumable, files_per_batch=1)
    for names in (EDGE_CASE_NAMES[:2], EDGE_CASE_NAMES[2:]):
        feeds.drop_file(CAR_LINES, [{"Name": name, "Horsepower": 90} for name in names])
    car_exports.cars_to_sql_table(spark, feeds.path, options, url=url)
    delete_last_commit(Path(options.work_dir, "cars_to_sql_table"))

    feeds.drop_file(CAR_LINES, ["broken"])
    stored_df = car_exports.cars_to_sql_table(spark, feeds.path, options, url=url)
    expected = multiset(*((name, 90) for name in EDGE_CASE_NAMES), (None, None))
    assert rows(stored_df.select("car_name", "horsepower")) == expected

    # Another stream's batch IDs also start at 0 and must not be treated as duplicates.
    stored_df = car_exports.cars_to_sql_table(spark, feeds.path, url=url)
    assert rows(stored_df.select("car_name", "horsepower")) == expected + expected


def test_statement_writer_prevents_sql_injection(spark, feeds, tmp_path):
    path = str(tmp_path / "store.db")
    feeds.drop_file(CAR_LINES, [{"Name": name} for name in [*EDGE_CASE_NAMES, None]])
    writer = StatementWriter(
        lambda: sqlite3.connect(path),
        "INSERT INTO cars VALUES (?, ?)",
        ["car_name", "horsepower"],
    )
    with closing(sqlite3.connect(path)) as conn:
        conn.execute("CREATE TABLE cars (name TEXT, horsepower INTEGER)")

        def read_back(schema):
            return spark.createDataFrame(
                conn.execute("SELECT * FROM cars").fetchall(), schema
            )

        stored_df = car_exports.car_store_row_writer(
            spark, feeds.path, writer=writer, read_back=read_back
        )
        with pytest.raises(ValueError, match="read_back"):
            car_exports.car_store_row_writer(spark, feeds.path, writer=writer)
        assert rows(stored_df) == multiset(*((n, None) for n in EDGE_CASE_NAMES))


def test_writer_opens_once_per_partition_and_closes_on_error(spark, feeds, tmp_path):
    event_log = tmp_path / "journal"

    class FailingWriter:
        def note(self, event):
            with event_log.open("a") as file:
                print(event, file=file)

        def open(self, partition_id, batch_id):
            self.note("open")
            return True

        def process(self, row):
            if row.car_name == "bad":
                raise ValueError("refused")
            self.note(row.car_name)

        def close(self, error):
            self.note(f"close:{error}")

    feeds.drop_file(CAR_LINES, [{"Name": name} for name in ("a", "b", "bad")])
    with pytest.raises(StreamingQueryException):
        car_exports.car_store_row_writer(
            spark, feeds.path, writer=FailingWriter(), read_back=pytest.fail
        )
    assert event_log.read_text().split()[:4] == ["open", "a", "b", "close:refused"]


def test_task_retry_after_write_does_not_duplicate_rows(spark, feeds, folder):
    class FailOnceWriter(JsonFileWriter):
        def close(self, error):
            super().close(error)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost")

    feeds.drop_file(CAR_LINES, [{"Name": "a"}] * 2)
    stored_df = car_exports.car_store_row_writer(
        spark,
        feeds.path,
        writer=FailOnceWriter(folder.make_folder().uri),
        read_back=lambda schema: spark.read.json(folder.path, schema),
    )
    assert rows(stored_df.select("car_name")) == multiset(("a",), ("a",))


def test_connector_sink_writes_to_a_batch_data_source(spark, feeds, folder):
    for horsepower in (90, 150):
        feeds.drop_file(
            CAR_LINES, [{"Name": "a", "Horsepower": horsepower, "Cylinders": 4}]
        )
    sink = ConnectorTable(spark, "orc", {"path": folder.path})
    car_exports.car_store_append(
        spark, feeds.path, RunOptions(target=sink, files_per_batch=1)
    )
    assert rows(spark.read.orc(folder.path)) == multiset(("a", 90), ("a", 150))


def test_cassandra_sink_sets_keyspace_and_table_options(spark):
    sink = create_cassandra_sink(spark, "public", "cars", {"ttl": "60"})
    assert sink.data_source == "org.apache.spark.sql.cassandra"
    assert sink.options == {"keyspace": "public", "table": "cars", "ttl": "60"}


def test_kafka_records_are_keyed_by_uppercase_car_name(spark, feeds):
    feeds.drop_file(CAR_LINES, [{"Name": " groß ﬁ"}, {"Name": ""}, "broken", ""])
    messages_df = car_exports.car_names_to_topic(spark, feeds.path)
    pairs = [(" GROSS FI", " groß ﬁ"), ("", ""), (None, None)]
    assert rows(messages_df) == multiset(*(("carsHistory", *pair) for pair in pairs))

    records_df = KafkaSink(spark, "broker:9092", "elsewhere").records(messages_df)
    assert records_df.columns == ["topic", "key", "value"]
    assert rows(records_df) == multiset(*(("elsewhere", *pair) for pair in pairs))


def test_batch_number_round_trips_through_kafka_header(spark):
    sink = KafkaSink(spark, "broker:9092", "t")
    sent_df = spark.createDataFrame(
        [(7, "k", "v")], ["batch_no", "message_key", "message_value"]
    )
    fetched_df = sink.records(sent_df).withColumn("offset", lit(3))
    assert rows(sink.messages(fetched_df)) == multiset(("t", "k", "v", 3, 7))


def test_console_sink_prints_complete_result_after_each_batch(spark, feeds, capsys):
    for lines in (["ann"], ["ann", "bo"]):
        feeds.drop_file(TEXT_LINES, lines)
    name_counts(
        spark, feeds.path, RunOptions(target=ConsoleSink(spark), files_per_batch=1)
    )
    last_output = (
        capsys.readouterr().out.partition("Micro-batch 1: 2 rows")[2].replace(" ", "")
    )
    assert "|ann|2|" in last_output and "|bo|1|" in last_output


def test_job_with_its_own_tables_rejects_custom_target(spark, feeds):
    feeds.deliver(TIMED_LINES, 0, ["1,a"])
    with pytest.raises(ValueError, match="takes no other target"):
        timed_lines_parse(spark, feeds.path, RunOptions(target=ConsoleSink(spark)))
