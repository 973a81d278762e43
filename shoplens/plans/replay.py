"""Helper for running a job over stored tables."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

from shoplens.sources.feeds import Feed
from shoplens.sources.streams import Source
from shoplens.storage import new_scratch_path

Result = TypeVar("Result")


def run_job(
    job: Callable[..., Result],
    spark: SparkSession,
    data_dir: str,
    *feeds: Feed,
    **job_kwargs
) -> Result:
    """Run ``job`` on all data for ``feeds`` in ``data_dir``, writing to a new scratch directory."""
    sources = (Source(feed.path(data_dir)) for feed in feeds)
    return job(spark, *sources, new_scratch_path(spark, job.__name__), **job_kwargs)
