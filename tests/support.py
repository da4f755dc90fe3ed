"""Helpers for writing small test feeds and comparing results."""

from __future__ import annotations

import itertools
import json
import time
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tidemill.plans.sql import build_equivalent_sql
from tidemill.sources.feeds import Feed

START = datetime(2024, 3, 4)


def at(**offset: float) -> datetime:
    """Return the timestamp at ``offset`` from ``START`` (a Monday at midnight UTC)."""
    return START + timedelta(**offset)


def rows(df: DataFrame) -> Counter:
    """Collect the rows of ``df`` as a multiset of tuples."""
    records = df.collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in records
    )


def multiset(*values: tuple) -> Counter:
    return Counter(values)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class FeedFolder:
    """An append-only test data directory where each write adds a new file to a feed."""

    def __init__(self, root: Path) -> None:
        self.root = root
        self.path = str(root)
        self._numbers = itertools.count(1)

    def add(self, feed: Feed, records: Iterable[Sequence]) -> None:
        """Write records matching the schema of ``feed`` to a new Parquet file."""
        row_dicts = [
            dict(zip(feed.schema.names, record, strict=True)) for record in records
        ]
        table = pa.Table.from_pylist(row_dicts, to_arrow_schema(feed.schema))
        pq.write_table(table, self._new_file(f"{feed.name}.parquet", "parquet"))

    def deliver(self, feed: Feed, batch_no: int, lines: Iterable) -> None:
        """Write one batch of strings or JSON objects, each optionally as ``(received_at, line)``."""
        records = []
        for entry in lines:
            received_at, line = entry if isinstance(entry, tuple) else (START, entry)
            envelope = {
                "line_id": next(self._numbers),
                "batch_no": batch_no,
                "received_at": received_at,
                "line": _serialize_line(line),
            }
            records.append([envelope[name] for name in feed.schema.names])
        self.add(feed, records)

    def drop_file(self, feed: Feed, lines: Iterable) -> None:
        """Write ``lines`` to a new text file in the feed's directory."""
        text = "".join(f"{_serialize_line(line)}\n" for line in lines)
        self._new_file(feed.name, "txt").write_text(text, encoding="utf-8")

    def _new_file(self, subdir: str, suffix: str) -> Path:
        # The streaming file source orders files by modification time, so each needs a distinct one.
        time.sleep(0.005)
        (self.root / subdir).mkdir(parents=True, exist_ok=True)
        return self.root / subdir / f"{next(self._numbers):06}.{suffix}"


def _serialize_line(line: str | dict) -> str:
    return line if isinstance(line, str) else json.dumps(line)


def delete_last_commit(job_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the last micro-batch write."""
    commits_dir = job_dir / "checkpoints" / "main" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet dataset in ``data_dir``."""
    conn = duckdb.connect(config={"threads": 2})
    conn.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/**/*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return conn


def assert_matches_sql(
    result: DataFrame | pa.Table, job_name: str, data_dir: str | Path
) -> None:
    """Assert that columns and rows match the job's SQL, comparing floats at single precision."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    with connect_duckdb(data_dir) as conn:
        conn.register("actual", actual)
        conn.execute(f"CREATE TABLE expected AS {build_equivalent_sql(job_name)}")
        assert actual.column_names == conn.table("expected").columns
        columns = ", ".join(
            (
                f'"{field.name}"::FLOAT'
                if pa.types.is_floating(field.type)
                else f'"{field.name}"'
            )
            for field in actual.schema
        )

        def sample_diff(left: str, right: str) -> list:
            diff_sql = (
                f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}"
            )
            return conn.sql(f"SELECT d::VARCHAR FROM ({diff_sql}) d LIMIT 5").fetchall()

        mismatches = {
            "extra": sample_diff("actual", "expected"),
            "missing": sample_diff("expected", "actual"),
        }
        assert not any(mismatches.values()), mismatches
