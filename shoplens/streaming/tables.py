"""Output tables written with one partition per micro-batch, so that batch retries are idempotent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens import storage
from shoplens.operators.ranking import top_n

# Session config that makes jobs also print each written batch to the console.
CONSOLE_CONF_KEY = "spark.shoplens.console"

_RETAINED_SNAPSHOTS = 3


class AppendTable:
    """Table to which each micro-batch appends rows."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self._schema: StructType | None = None

    def write(self, batch_id: int, df: DataFrame) -> None:
        self._schema = df.schema
        storage.write_once(df, self.folder(batch_id), self.file_format)
        if self.spark.conf.get(CONSOLE_CONF_KEY, "false").lower() == "true":
            print(self.folder(batch_id))
            self.spark.read.load(
                self.folder(batch_id), self.file_format, self._schema
            ).show(truncate=False)

    def read(self) -> DataFrame:
        return self.history().drop("batch_id")

    def history(self) -> DataFrame:
        """Return all stored rows with their ``batch_id``."""
        return self.spark.read.load(self.path, self.file_format, self._schema)

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def _batch_ids(self) -> list[int]:
        names = storage.list_names(self.spark, self.path)
        return sorted(
            int(name.removeprefix("batch_id="))
            for name in names
            if name.startswith("batch_id=")
        )


class UpsertTable(AppendTable):
    """Table whose reads return the latest row per key. Each batch must write at most one row per key."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        super().__init__(spark, path)
        self.keys = keys

    def read(self) -> DataFrame:
        history_df = self.history()
        nested_df = history_df.select(
            "batch_id", F.struct(*history_df.drop("batch_id").columns).alias("row")
        )
        return top_n(
            nested_df, [f"row.{key}" for key in self.keys], [F.desc("batch_id")], 1
        ).select("row.*")


class SnapshotTable(AppendTable):
    """Table that each batch fully replaces. Only the last few snapshots written by this instance are retained."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._recent = storage.RollingWorkDirs(_RETAINED_SNAPSHOTS)

    def write(self, batch_id: int, df: DataFrame) -> None:
        with self._recent.adding(self.spark, self.folder(batch_id)):
            super().write(batch_id, df)

    def read(self) -> DataFrame:
        if not (batch_ids := self._batch_ids()):
            raise FileNotFoundError(f"{self.path} holds no snapshot yet")
        return self.spark.read.parquet(self.folder(batch_ids[-1]))

    def before(self, batch_id: int, schema: str) -> DataFrame:
        """Return the latest snapshot before ``batch_id``, so that a retried batch sees the same state."""
        earlier_paths = [
            self.folder(stored_id)
            for stored_id in self._batch_ids()
            if stored_id < batch_id
        ]
        snapshot_df = self.spark.read.schema(schema).parquet(*earlier_paths[-1:])
        return snapshot_df if earlier_paths else snapshot_df.limit(0)
