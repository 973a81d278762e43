"""Utilities for scratch tables and small control files on shared cluster storage."""

import json
import tempfile
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import is_local

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a fresh folder under ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="shoplens-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read them back. Fails if ``path`` exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_once(rows: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Atomically write one numbered part of a table, unless it already exists."""
    if not exists(rows.sparkSession, path):
        with _atomic_write_path(rows.sparkSession, path) as staging_path:
            # The rename commits the write, so no _SUCCESS marker is needed.
            rows.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
            ).save(staging_path, file_format)


def replace_partitions(
    rows: DataFrame,
    path: str,
    column: str,
    also_if_empty: Callable[[str], bool] | None = None,
) -> None:
    """Write ``rows`` to a table partitioned by ``column``, using dynamic partition overwrite.

    Existing partitions whose value satisfies ``also_if_empty`` are overwritten even if they receive no rows.
    """
    rows.write.partitionBy(column).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)
    if also_if_empty:
        written_values = rows.agg(F.collect_set(F.col(column).cast("string"))).first()[
            0
        ]
        for name in list_names(rows.sparkSession, path):
            key, _, value = name.partition("=")
            if (
                key == column
                and value not in (*written_values, _NULL_PARTITION)
                and also_if_empty(value)
            ):
                rows.drop(column).limit(0).write.mode("overwrite").parquet(
                    f"{path}/{name}"
                )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared scratch storage. The data survives executor loss and is deleted on exit."""
    return _materialize_until_exit(rows, new_scratch_path(rows.sparkSession, "table"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class WorkDirManager:
    """Allocates unique working directories under one parent, and deletes only those it allocated."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self.parent = parent
        self._made: set[str] = set()

    def fresh(self, label: str) -> str:
        folder = f"{self.parent}/{label}-{uuid.uuid4().hex}"
        self._made.add(folder)
        return folder

    def discard(self, *folders: str) -> None:
        for folder in self._made.intersection(folders):
            fs, hadoop_path = _get_fs_and_path(self._spark, folder)
            fs.delete(hadoop_path, True)
            self._made.remove(folder)


class RollingWorkDirs:
    """Retains the ``kept`` most recent working directories. Pre-existing directories are never deleted."""

    def __init__(self, kept: int) -> None:
        self._kept = kept
        self._made: deque[str] = deque()

    @contextmanager
    def adding(self, spark: SparkSession, folder: str) -> Iterator[str]:
        """Wrap a write to ``folder``. Older directories are deleted only after the write succeeds."""
        is_new = not exists(spark, folder)
        yield folder
        if is_new:
            self._made.append(folder)
        if len(self._made) > self._kept:
            fs, hadoop_path = _get_fs_and_path(spark, self._made.popleft())
            fs.delete(hadoop_path, True)


class IterationCheckpointer:
    """Checkpoints the state of each loop iteration, retaining only the latest."""

    def __init__(self) -> None:
        self._recent = RollingWorkDirs(kept=1)

    def advance(self, state: DataFrame) -> DataFrame:
        """Checkpoint the next state. The previously returned DataFrame can no longer be read."""
        spark = state.sparkSession
        with self._recent.adding(spark, new_scratch_path(spark, "iteration")) as folder:
            return _materialize_until_exit(state, folder)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of the files and directories matching the glob ``pattern``, or 0 if none match."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(hadoop_path) or ()
    )


def write_json_once(spark: SparkSession, path: str, content: dict) -> None:
    """Atomically create a small JSON file, unless it already exists."""
    if not exists(spark, path):
        with _atomic_write_path(spark, path) as staging_path:
            fs, hadoop_path = _get_fs_and_path(spark, staging_path)
            with closing(fs.create(hadoop_path)) as stream:
                stream.write(json.dumps(content).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(*read_lines(spark, path))


def read_lines(spark: SparkSession, path: str) -> list[bytes]:
    """Read all lines of a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).splitlines()


def _materialize_until_exit(rows: DataFrame, scratch_path: str) -> DataFrame:
    materialized_df = store(rows, scratch_path)
    fs, hadoop_path = _get_fs_and_path(rows.sparkSession, scratch_path)
    fs.deleteOnExit(hadoop_path)
    return materialized_df


@contextmanager
def _atomic_write_path(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that Spark readers ignore, and rename it to ``path`` once the write succeeds."""
    staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    yield staging_path
    (fs, source), (_, target) = _get_fs_and_path(spark, staging_path), _get_fs_and_path(
        spark, path
    )
    if not fs.rename(source, target):
        raise OSError(f"could not create {path}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
