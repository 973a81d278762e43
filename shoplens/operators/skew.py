"""Hot key detection and salted joins for skewed data."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Session config: keys with fewer rows than this are not worth splitting across tasks.
MIN_HOT_ROWS_CONF = "spark.shoplens.minHotKeyRows"
_DEFAULT_MIN_HOT_ROWS = 5000

_SAMPLE_ROWS_PER_PARTITION = 64
_MIN_SAMPLE_ROWS = 2_048
_MAX_SAMPLE_ROWS = 262_144
_SLICES_PER_HOT_SHARE = 4

SALT_COL = "_salt"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys that would each fill more than half of an average shuffle partition.

    Hot keys are detected from a bounded sample. Sampling only affects partitioning, never the results.
    ``cuts`` are range boundaries on the ordering columns that split hot key rows into slices of roughly equal size.
    """

    keys: Sequence[str]
    hashes: Sequence[int] = ()
    cuts: Sequence[tuple] = ()

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = (),
        total: int | None = None,
    ):
        """Detect hot keys by sampling ``df``. Scans the given columns once, plus a count unless ``total`` is given."""
        spark = df.sparkSession
        min_rows = int(spark.conf.get(MIN_HOT_ROWS_CONF, str(_DEFAULT_MIN_HOT_ROWS)))
        total = df.count() if total is None else total
        if total < max(min_rows, 1):
            return cls(keys)

        num_partitions = get_shuffle_partitions(spark)
        sample_size = min(
            max(_SAMPLE_ROWS_PER_PARTITION * num_partitions, _MIN_SAMPLE_ROWS),
            _MAX_SAMPLE_ROWS,
        )
        fraction = min(1.0, sample_size / total)
        sample = df.select(_key_hash(keys), *order).sample(fraction, seed=0).collect()

        hot_threshold = max(
            fraction * max(min_rows, total / num_partitions / 2), _SLICES_PER_HOT_SHARE
        )
        hashes = {
            key
            for key, count in Counter(row[0] for row in sample).items()
            if count >= hot_threshold
        }
        order_values = sorted(row[1:] for row in sample if row[0] in hashes)
        stride = int(hot_threshold / _SLICES_PER_HOT_SHARE)
        return cls(keys, sorted(hashes), order_values[stride::stride])

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def is_hot(self) -> Column:
        return _key_hash(self.keys).isin(*self.hashes)

    def salted(self, df: DataFrame) -> DataFrame:
        """Salt hot key rows, using a row hash so the salt is deterministic across task retries."""
        return df.withColumn(
            SALT_COL, F.pmod(F.hash(*df.columns), self._salts(df.sparkSession))
        )

    def replicated(self, df: DataFrame) -> DataFrame:
        """Replicate each hot key row once per salt value."""
        return df.withColumn(
            SALT_COL, F.explode(F.sequence(F.lit(0), self._salts(df.sparkSession) - 1))
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to a lookup table with few rows per key. Supports inner, left, semi and anti joins."""
        if not self:
            return df.join(lookup_df, list(self.keys), how)
        return (
            self.salted(df)
            .join(self.replicated(lookup_df), [*self.keys, SALT_COL], how)
            .drop(SALT_COL)
        )

    def _salts(self, spark: SparkSession) -> Column:
        return F.when(self.is_hot(), get_shuffle_partitions(spark)).otherwise(1)


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table of any size with few rows per key, salting any hot keys."""
    return HotKeys.find(df, keys).join(df, lookup_df, how)


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join with skew on either side. Each hot key is salted on its skewed side and replicated on the other."""
    left_hot_keys = HotKeys.find(left, keys)
    salt_cols = []
    right_only_hot_keys = HotKeys(
        keys, sorted(set(HotKeys.find(right, keys).hashes) - set(left_hot_keys.hashes))
    )
    if left_hot_keys:
        salt_cols.append(f"{SALT_COL}_of_left")
        left = left_hot_keys.salted(left).withColumnRenamed(SALT_COL, *salt_cols)
        right = left_hot_keys.replicated(right).withColumnRenamed(SALT_COL, *salt_cols)
    if right_only_hot_keys:
        salt_cols.append(SALT_COL)
        left, right = right_only_hot_keys.replicated(left), right_only_hot_keys.salted(
            right
        )
    if salt_cols:
        # Small inputs can fan out into many rows, so repartition explicitly to stop AQE coalescing the partitions.
        left, right = (
            side.repartition(
                get_shuffle_partitions(side.sparkSession), *keys, *salt_cols
            )
            for side in (left, right)
        )
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0)
