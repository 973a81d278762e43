"""Streaming readers for typed feeds, text lines and topic messages."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens import storage
from shoplens.sources.feeds import BEHAVIOR_TOPIC, FEED_LINES, Feed

_FORMATS = ("parquet", "orc", "json", "text", "kafka", "socket")

# By default, Spark silently skips new files more than a week older than the newest one, which breaks backfills.
_FILE_OPTIONS = {"maxFileAge": "3650000d"}


@dataclass(frozen=True)
class Source:
    """A streaming source, defined by a path, a Spark format and reader options.

    ``kafka`` and ``socket`` sources have no path and are configured through options only.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def parse(cls, spec: str) -> "Source":
        """Read ``[FORMAT:]PATH[?OPTION=VALUE&...]``, such as ``text:/data/logins?maxFilesPerTrigger=10``."""
        location, _, options = spec.partition("?")
        prefix, _, path = location.partition(":")
        if prefix not in _FORMATS:
            prefix, path = "parquet", location
        return cls(path or None, prefix, dict(parse_qsl(options)))

    @property
    def is_text(self) -> bool:
        return self.format in ("text", "socket")

    @property
    def is_paced(self) -> bool:
        """Whether a rate limit such as ``maxFilesPerTrigger`` caps the size of each micro-batch."""
        return self != self.unpaced()

    def unpaced(self) -> "Source":
        unthrottled_options = {
            name: value
            for name, value in self.options.items()
            if not name.lower().endswith("pertrigger")
        }
        return replace(self, options=unthrottled_options)

    def read(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Read a typed table as a batch DataFrame."""
        return spark.read.load(
            self.path, self.format, feed.schema, **self.options
        ).select(*feed.columns)

    def open(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """Read the source as a stream."""
        path = self.path
        if path and storage.is_file(spark, path):
            # File streams only accept directories and globs, so use a glob that matches just this file.
            directory, separator, file_name = path.rpartition("/")
            path = f"{directory}{separator}{{{file_name}}}"
        options = {**_FILE_OPTIONS, **self.options} if path else self.options
        return spark.readStream.load(path, self.format, schema, **options)


def stream_files(
    spark: SparkSession, pattern: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Stream the files that match ``pattern``. No matching files need to exist yet."""
    return spark.readStream.load(pattern, file_format, schema, **_FILE_OPTIONS)


def stream_feed(spark: SparkSession, source: Source, feed: Feed) -> DataFrame:
    """Stream a typed table with its declared schema."""
    return source.open(spark, feed.schema).select(*feed.columns)


def stream_lines(
    spark: SparkSession, source: Source, feed_name: str | None = None
) -> DataFrame:
    """Stream raw lines as ``file_name`` and ``line``.

    Table sources already include ``seq`` and can be filtered by ``feed_name``. Text files and sockets provide
    ``split_start`` instead, from which :func:`shoplens.sources.lines.add_line_numbers` derives ``seq``.
    """
    if not source.is_text:
        lines = stream_feed(spark, source, FEED_LINES)
        return (lines.where(F.col("feed") == feed_name) if feed_name else lines).drop(
            "feed"
        )
    if source.format == "socket":
        # Use one partition; otherwise Spark distributes the connection's lines across partitions and loses their order.
        source = replace(source, options={**source.options, "numPartitions": "1"})
        file_name, split_start = F.lit("socket"), F.lit(0)
    else:
        file_name = F.col("_metadata.file_path")
        split_start = F.col("_metadata.file_block_start")
    return source.open(spark).select(
        file_name.alias("file_name"),
        split_start.alias("split_start"),
        F.col("value").alias("line"),
    )


def stream_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Stream topic messages from Kafka, or from a table that simulates the broker."""
    if source.format == "kafka":
        return from_kafka_records(source.open(spark))
    return stream_feed(spark, source, BEHAVIOR_TOPIC)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka source columns to the topic table schema."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("topic_partition"),
        F.col("timestamp").alias("appended_at"),
        F.col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Map messages to the columns that the Kafka sink expects."""
    return messages.select(
        "topic", F.col("msg_key").alias("key"), F.col("payload").alias("value")
    )
