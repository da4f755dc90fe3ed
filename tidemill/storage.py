"""Paths on shared storage, and scratch space for intermediate tables."""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from functools import cache, cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tidemill.session import default_settings, is_local

# Spark defaults to legacy INT96 timestamps, which are slower and have no column statistics.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Shuffle files are not read again once a table is written, so they can be deleted immediately.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_SCRATCH_SETTINGS = {
    **PARQUET_SETTINGS,
    **SHUFFLE_CLEANUP_SETTINGS,
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Multi-terabyte tables need more than Spark's default limit of 100,000 buckets.
_UNLIMITED_BUCKETS_SETTINGS = {"spark.sql.sources.bucketing.maxBuckets": str(2**31 - 1)}

# File systems with atomic directory renames. Object stores copy file by file instead.
ATOMIC_MOVE_SCHEMES = frozenset({"file", "hdfs", "viewfs", "webhdfs"})


class Location:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self._hadoop_path.getParent().toString())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._hadoop_path).toString()

    @property
    def scheme(self) -> str:
        return self._files.getUri().getScheme()

    @property
    def moves_atomically(self) -> bool:
        return self.scheme in ATOMIC_MOVE_SCHEMES

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._files.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def children(self) -> list[str]:
        """Return the sorted names in this directory, excluding those Spark treats as hidden."""
        return sorted(name for name, _ in self._visible())

    def has_children(self) -> bool:
        return any(self._visible())

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each non-hidden entry in this directory."""
        return [status.getLen() for _, status in self._visible()]

    def _visible(self) -> Iterator[tuple]:
        entries = self._files.listStatus(self._hadoop_path) if self.exists() else []
        named_entries = ((entry.getPath().getName(), entry) for entry in entries)
        return (
            (name, entry)
            for name, entry in named_entries
            if not name.startswith(("_", "."))
        )

    def make_folder(self) -> Location:
        self._files.mkdirs(self._hadoop_path)
        return self

    def new_child(self, label: str) -> ManagedFolder:
        return ManagedFolder(self, label)

    def move_to(self, target: Location) -> None:
        if target.exists():
            raise FileExistsError(target.path)
        target.parent.make_folder()
        if not self._files.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically. Raise an error if it already exists."""
        temp_file = self.parent / f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(temp_file._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)


class ManagedFolder(Location):
    """A directory with a unique random name. This is the only location type that can be deleted."""

    def __init__(self, parent: Location, label: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{label}-{uuid.uuid4().hex}")

    def discard(self) -> None:
        self._files.delete(self._hadoop_path, True)


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """A new folder below ``spark.checkpoint.dir``, which every executor can reach."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Location(spark, root or _local_scratch_root()).new_child(label)


@cache
def _local_scratch_root() -> str:
    return Path(tempfile.mkdtemp(prefix="tidemill-")).as_uri()


def materialize(frame: DataFrame, label: str = "table") -> DataFrame:
    """Write ``frame`` to scratch space and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner
    accurate size statistics.
    """
    return _store(frame, create_scratch_folder(frame.sparkSession, label))


def materialize_by(
    frame: DataFrame, key: str, num_buckets: int, label: str = "table"
) -> DataFrame:
    """Like :func:`materialize`, but bucketed by ``key`` so that grouping by it avoids a shuffle.

    Spark reads bucketing metadata only from the catalog, so the table is registered there until
    it is loaded. Dropping the catalog entry leaves the files in place.
    """
    spark = frame.sparkSession
    folder = create_scratch_folder(spark, label)
    name = f"tidemill_{uuid.uuid4().hex}"
    writer = frame.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    with default_settings(spark, _SCRATCH_SETTINGS | _UNLIMITED_BUCKETS_SETTINGS):
        try:
            writer.saveAsTable(name, format="parquet", path=folder.uri)
            return spark.table(name)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {name}")


def _store(frame: DataFrame, folder: Location) -> DataFrame:
    with default_settings(folder.spark, _SCRATCH_SETTINGS):
        frame.write.parquet(folder.path)
    return folder.spark.read.schema(frame.schema).parquet(folder.path)


class ScratchTables:
    """Context manager for intermediate tables that are deleted on exit."""

    def __init__(self) -> None:
        self._folders: list[ManagedFolder] = []

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for folder in self._folders:
            folder.discard()

    def table(self, frame: DataFrame, label: str = "table") -> DataFrame:
        """Like :func:`materialize`, but the result is only valid inside the ``with`` block."""
        self._folders.append(create_scratch_folder(frame.sparkSession, label))
        return _store(frame, self._folders[-1])


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    package_dir = Path(__file__).parent
    name = f"{package_dir.name}.zip"
    if any(file.endswith(f"/{name}") for file in spark.sparkContext.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    target = create_scratch_folder(spark, "code") / name
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.uri)
