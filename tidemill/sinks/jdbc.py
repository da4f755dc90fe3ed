"""Exactly-once appends and upserts to a relational table."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, LongType, StringType, StructType

from tidemill.session import cached
from tidemill.sinks.base import BatchSink, consume
from tidemill.sources.rows import create_empty_dataframe

_COMMIT_LOG_SCHEMA = (
    StructType().add("stream_id", StringType()).add("batch_id", LongType())
)
_MAX_LOAD_ATTEMPTS = 3


class JdbcTable(BatchSink):
    """Writes each micro-batch exactly once to a database table, creating the table if needed.

    Tasks load a micro-batch into a staging table in parallel. A single transaction then copies
    it to the target and records the batch ID in the ``<table>_receipts`` commit log, so each
    batch becomes visible atomically and replayed batches are skipped.

    ``options`` are Spark JDBC options, such as ``numPartitions`` and ``batchsize``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        user: str | None = None,
        password: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self._url = url
        self.table = table
        self._receipts = f"{table}_receipts"
        jdbc_options = {"user": user, "password": password, **(options or {})}
        self._options = {
            key: value for key, value in jdbc_options.items() if value is not None
        }
        self._has_tables = False
        self._key: Sequence[str] = ()

    def keyed_by(self, *key_columns: str) -> JdbcTable:
        """Return a copy of this sink that upserts on ``key_columns``."""
        upsert_sink = copy.copy(self)
        upsert_sink._key = key_columns
        return upsert_sink

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self._create_tables(batch.schema)
        # Batch IDs are only unique within a checkpoint, which the query ID identifies.
        stream_id = (
            self._spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"
        )
        with self._transaction() as db:
            stream_col, batch_col = map(db.quote, _COMMIT_LOG_SCHEMA.names)
            is_committed = db.count(
                f"{self._receipts} WHERE {stream_col} = ? AND {batch_col} >= ?",
                stream_id,
                batch_id,
            )
        if is_committed:
            consume(batch)
            return
        with self._staged(batch) as staging_table, self._transaction() as db:
            if self._key:
                keys = map(db.quote, self._key)
                join_condition = " AND ".join(
                    f"s.{key} = {self.table}.{key}" for key in keys
                )
                match_sql = f"SELECT 1 FROM {staging_table} s WHERE {join_condition}"
                db.update(f"DELETE FROM {self.table} WHERE EXISTS ({match_sql})")
            columns = ", ".join(map(db.quote, batch.columns))
            db.update(
                f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {staging_table}"
            )
            update_log_sql = (
                f"UPDATE {self._receipts} SET {batch_col} = ? WHERE {stream_col} = ?"
            )
            if not db.update(update_log_sql, batch_id, stream_id):
                db.update(
                    f"INSERT INTO {self._receipts} VALUES (?, ?)", stream_id, batch_id
                )

    def read(self) -> DataFrame:
        """Read in parallel on ``partitionColumn`` or the integer column with the widest range."""
        df = self._spark.read.jdbc(self._url, self.table, properties=self._options)
        integer_columns = [
            f.name for f in df.schema if isinstance(f.dataType, IntegralType)
        ]
        if "partitionColumn" in self._options or not integer_columns:
            return df
        with self._transaction() as db:
            bounds = {
                name: db.value_range(self.table, name) for name in integer_columns
            }
        column = max(bounds, key=lambda name: bounds[name][1] - bounds[name][0])
        num_partitions = int(
            self._options.get(
                "numPartitions", self._spark.sparkContext.defaultParallelism
            )
        )
        return self._spark.read.jdbc(
            self._url,
            self.table,
            column,
            *bounds[column],
            num_partitions,
            properties=self._options,
        )

    def _create_tables(self, schema: StructType) -> None:
        if not self._has_tables:
            self._append(create_empty_dataframe(self._spark, schema), self.table)
            log_df = create_empty_dataframe(self._spark, _COMMIT_LOG_SCHEMA)
            self._append(
                log_df, self._receipts, createTableColumnTypes="stream_id VARCHAR(36)"
            )
            self._has_tables = True

    def _append(self, df: DataFrame, table: str, **options: str) -> None:
        df.write.jdbc(
            self._url, table, mode="append", properties=self._options | options
        )

    @contextmanager
    def _staged(self, batch: DataFrame) -> Iterator[str]:
        """Load ``batch`` into a new staging table, yield its name, and drop it on exit.

        If an executor is lost just after a task commits, the retried task inserts duplicate
        rows. A row count check detects this and restarts the load.
        """
        with cached(batch) as df:
            expected_count = df.count()
            for _ in range(_MAX_LOAD_ATTEMPTS):
                staging_table = f"{self.table}_{uuid.uuid4().hex[:12]}"
                self._append(
                    create_empty_dataframe(self._spark, df.schema), staging_table
                )
                try:
                    self._append(df, staging_table)
                    with self._transaction() as db:
                        count_matches = db.count(staging_table) == expected_count
                    if count_matches:
                        yield staging_table
                        return
                finally:
                    with self._transaction() as db:
                        db.update(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"could not stage exactly {expected_count} rows for {self.table}"
        )

    @contextmanager
    def _transaction(self) -> Iterator[_StatementExecutor]:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._options.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            connection.setAutoCommit(False)
            yield _StatementExecutor(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


class _StatementExecutor:
    """Executes parameterized SQL statements on an open JDBC connection."""

    def __init__(self, connection) -> None:
        self._connection = connection

    def quote(self, identifier: str) -> str:
        quote_char = self._connection.getMetaData().getIdentifierQuoteString()
        return quote_char + identifier.replace(quote_char, quote_char * 2) + quote_char

    def update(self, sql: str, *params: object) -> int:
        return self._prepare(sql, params).executeUpdate()

    def count(self, from_clause: str, *params: object) -> int:
        result = self._prepare(
            f"SELECT COUNT(*) FROM {from_clause}", params
        ).executeQuery()
        result.next()
        return result.getLong(1)

    def value_range(self, table: str, column: str) -> tuple[int, int]:
        name = self.quote(column)
        result = self._prepare(
            f"SELECT MIN({name}), MAX({name}) FROM {table}", ()
        ).executeQuery()
        result.next()
        return result.getLong(1), result.getLong(2)

    def _prepare(self, sql: str, params: tuple[object, ...]):
        statement = self._connection.prepareStatement(sql)
        for index, value in enumerate(params, start=1):
            statement.setObject(index, value)
        return statement
