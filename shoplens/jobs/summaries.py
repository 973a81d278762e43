"""Batch jobs that maintain traffic summary tables, so totals can be computed without rescanning raw events."""

from pyspark.sql import DataFrame, SparkSession

from shoplens import storage
from shoplens.analytics import audience, traffic
from shoplens.analytics.traffic_table import TrafficTable
from shoplens.functions.times import HOUR, SHOP_UTC_OFFSET
from shoplens.sources.feeds import BEHAVIOR
from shoplens.sources.streams import Source


def merge_traffic_load(
    spark: SparkSession, source: Source, output: str, load_no: int
) -> DataFrame:
    """Merge one load of behaviour events into the stored table of exact hourly views and visitors."""
    table = TrafficTable(spark, output)
    table.merge(source.read(spark, BEHAVIOR), load_no)
    return table.read()


def sketch_visitors(
    spark: SparkSession,
    source: Source,
    output: str,
    load_no: int,
    *,
    utc_offset: int = SHOP_UTC_OFFSET,
) -> DataFrame:
    """Write one load's hourly visitor sketches, then estimate hourly, daily and total visitors across all loads."""
    sketches = audience.build_hourly_sketches(source.read(spark, BEHAVIOR), utc_offset)
    storage.write_once(sketches, f"{output}/load_no={load_no}")
    return audience.roll_up_sketches(spark.read.parquet(output))


def count_new_visitors(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    utc_offset: int = SHOP_UTC_OFFSET,
) -> DataFrame:
    """Count first-time visitors for complete local days, and add them to the Bloom filter at ``output``."""
    return audience.count_new_visitors(
        source.read(spark, BEHAVIOR),
        audience.VisitorBloomFilter(spark, output),
        utc_offset,
    )


def page_view_partials(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: int = HOUR,
    shards: int = traffic.VIEW_SHARDS,
) -> DataFrame:
    """Write evenly sharded partial view counts per window to a new table, and return the merged totals."""
    partials = traffic.count_page_views_by_shard(
        source.read(spark, BEHAVIOR), size, shards
    )
    return traffic.merge_partial_counts(storage.store(partials, output))
