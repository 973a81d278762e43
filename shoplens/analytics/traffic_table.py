"""A persisted table of hourly views and visitors, updated by incremental loads."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import storage
from shoplens.functions.events import all_not_null, is_view
from shoplens.functions.times import HOUR, period_end

_VISITS_SCHEMA = "window_end bigint, user_id bigint, views bigint, load_no bigint"
_HOURS_SCHEMA = "views bigint, visitors bigint, window_end bigint"


@dataclass(frozen=True)
class TrafficTable:
    """Hourly traffic under ``folder``: ``hours`` holds the totals and ``visits`` each load's views per hour and user.

    Distinct visitor counts are not additive across loads, so affected hours are recomputed from ``visits``. A merge
    depends only on those stored summaries, so it is idempotent and loads can be retried or replayed in any order.
    """

    spark: SparkSession
    folder: str

    def merge(self, events: DataFrame, load_no: int) -> None:
        """Merge behaviour events, which may include late data for any hour. ``load_no`` identifies the load."""
        summary = (
            events.where(is_view() & all_not_null("epoch_s"))
            .groupBy(period_end(HOUR).alias("window_end"), "user_id")
            .agg(F.count("*").alias("views"))
            .sortWithinPartitions("window_end")
        )
        storage.write_once(summary, f"{self.folder}/visits/load_no={load_no}")

        visits = self.spark.read.schema(_VISITS_SCHEMA).parquet(f"{self.folder}/visits")
        affected_hours = (
            visits.where(F.col("load_no") == load_no)
            .agg(F.collect_set("window_end"))
            .first()[0]
        )
        hourly_totals = (
            visits.where(F.col("window_end").isin(affected_hours))
            .groupBy("window_end")
            .agg(
                F.sum("views").alias("views"),
                F.count_distinct("user_id").alias("visitors"),
            )
            .repartition(self.spark.sparkContext.defaultParallelism, "window_end")
        )
        storage.replace_partitions(hourly_totals, f"{self.folder}/hours", "window_end")

    def read(self) -> DataFrame:
        hourly_totals = self.spark.read.schema(_HOURS_SCHEMA).parquet(
            f"{self.folder}/hours"
        )
        return hourly_totals.select("window_end", "views", "visitors")
