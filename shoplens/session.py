"""Spark session helpers for the CLI and local runs. The library itself works with any session."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

# Jobs rebuild their query plans in every micro-batch, so reduce planning overhead and reuse generated code.
_JOB_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# On a local disk, checksum files and Hadoop's FileContext cost more than writing the small files themselves.
_LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_job_session(app_name: str) -> SparkSession:
    """Get or create a session using the master set by ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name).config(map=_JOB_SETTINGS).getOrCreate()
    )
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def create_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for local mode."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("shoplens")
    spark = builder.config(
        map={**_JOB_SETTINGS, **_LOCAL_SETTINGS, **(settings or {})}
    ).getOrCreate()
    spark._jvm.org.apache.hadoop.fs.FileSystem.getLocal(
        spark._jsc.hadoopConfiguration()
    ).setWriteChecksum(False)
    return spark


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH`` in local mode. On a cluster, it must be installed."""
    worker_env = spark.sparkContext.environment
    import_root = str(Path(__file__).resolve().parents[1])
    python_paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if is_local(spark) and import_root not in python_paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*python_paths, import_root])


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
