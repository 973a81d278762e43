"""Approximate visitor counts using HyperLogLog sketches and Bloom filters instead of user lists."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import storage
from shoplens.analytics.traffic import (
    explode_by_grain,
    hour_and_day_ends,
    filter_visitor_views,
)
from shoplens.functions.events import all_not_null, is_view
from shoplens.functions.times import DAY, SHOP_UTC_OFFSET, floor_div
from shoplens.operators.skew import salted_lookup_join, get_shuffle_partitions
from shoplens.operators.timeline import Timeline, running_row_number

# 2^15 HyperLogLog registers: 16 kB per sketch and a standard error of 0.6%.
_SKETCH_LOG_SIZE = 15
_SKETCHES_PER_BLOCK = 64

# Each Bloom filter shard is one Spark bitmap. 16 bits per user and 8 hash probes give a false positive rate of
# about 1 in 1,700.
_SHARD_BITS = 32_768
_USERS_PER_SHARD = _SHARD_BITS // 16
_PROBES = 8

_SHARDS_SCHEMA = "layer int, shard bigint, bitmap binary"


def build_hourly_sketches(
    events: DataFrame, utc_offset: int = SHOP_UTC_OFFSET
) -> DataFrame:
    """Compute an exact view count and a mergeable visitor sketch for each hour."""
    by_hour = filter_visitor_views(events).groupBy(*hour_and_day_ends(utc_offset))
    return by_hour.agg(F.count("*").alias("views"), _visitor_sketch())


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up :func:`build_hourly_sketches` output into views and estimated visitors by hour, by day and in total."""
    visitors = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    by_period = explode_by_grain(sketches).groupBy("grain", "period_end")
    return by_period.agg(F.sum("views").alias("views"), visitors.alias("visitors"))


def estimate_audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of viewers for each pair of categories.

    Events are first aggregated to one sketch per category, so pairing costs one merge per output row, regardless of
    traffic or how many categories a user visits. Sketches are shuffled in blocks and paired after the shuffle.
    """
    views = events.where(is_view() & all_not_null("user_id", "category_id"))
    sketches = storage.materialize(views.groupBy("category_id").agg(_visitor_sketch()))
    numbered = (
        Timeline.of(sketches, [], ["category_id"])
        .running(number=running_row_number())
        .rows
    )
    blocks = numbered.groupBy(
        floor_div(F.col("number") - 1, _SKETCHES_PER_BLOCK).alias("block")
    ).agg(F.collect_list(F.struct("category_id", "sketch")).alias("sketches"))
    last_block_id = F.lit((sketches.count() - 1) // _SKETCHES_PER_BLOCK)
    block_id = F.col("block")
    left_blocks = blocks.select(
        block_id, F.explode(F.sequence(block_id, last_block_id)), "sketches"
    ).toDF("row", "column", "lower")
    right_blocks = blocks.select(
        F.explode(F.sequence(F.lit(0), block_id)), block_id, "sketches"
    ).toDF("row", "column", "higher")
    pairs = (
        left_blocks.join(right_blocks, ["row", "column"])
        .select(F.inline("lower").alias("category_a", "sketch_a"), "higher")
        .select(
            "category_a", "sketch_a", F.inline("higher").alias("category_b", "sketch_b")
        )
        .where(F.col("category_a") < F.col("category_b"))
    )
    size_a = F.hll_sketch_estimate("sketch_a")
    size_b = F.hll_sketch_estimate("sketch_b")
    union_size = F.greatest(
        F.hll_sketch_estimate(F.hll_union("sketch_a", "sketch_b")), size_a, size_b
    )
    intersection_size = F.greatest(size_a + size_b - union_size, F.lit(0))
    return pairs.select(
        "category_a",
        "category_b",
        union_size.alias("either_visitors"),
        intersection_size.alias("shared_visitors"),
    )


@dataclass(frozen=True)
class _BloomLayer:
    shards: int
    users: int = 0

    @property
    def room(self) -> int:
        return self.shards * _USERS_PER_SHARD - self.users


@dataclass(frozen=True)
class VisitorBloomFilter:
    """Sharded Bloom filter of previously seen visitors, using a few bytes per user and persisted after each day.

    A returning user is never reported as new. When the filter is full, a layer twice its size is added, so the false
    positive rate stays low without knowing the number of users in advance. Days are counted from 1970-01-01.
    """

    spark: SparkSession
    folder: str

    def days(self) -> list[int]:
        """Return the stored days in ascending order."""
        names = storage.list_names(self.spark, f"{self.folder}/summaries")
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def add_day(self, day: int, users: DataFrame) -> None:
        """Check a day's distinct ``users`` against the latest snapshot and write a new one. Add days in order."""
        latest_day = max(self.days(), default=None)
        if latest_day is not None and latest_day >= day:
            raise ValueError(
                f"cannot add day {day}: the memory in {self.folder} already reaches to day {latest_day}"
            )
        layers, shards, flagged_users = (
            [],
            None,
            users.withColumn("is_new", F.lit(True)),
        )
        if latest_day is not None:
            layers = [
                _BloomLayer(**layer)
                for layer in storage.read_json(self.spark, self._summary(latest_day))[
                    "layers"
                ]
            ]
            shards = self.spark.read.schema(_SHARDS_SCHEMA).parquet(
                self._shards(latest_day)
            )
            flagged_users = _flag_new_users(users, shards, layers)
        flagged_users = flagged_users.persist()
        try:
            visitors, checksum, new_visitors = flagged_users.agg(
                F.count("*"), _users_checksum(), F.count_if("is_new")
            ).first()
            if not layers or layers[-1].room < new_visitors:
                capacity = 2 * (new_visitors + sum(layer.users for layer in layers))
                layers.append(
                    _BloomLayer(max(1, math.ceil(capacity / _USERS_PER_SHARD)))
                )
            layers[-1] = _BloomLayer(layers[-1].shards, layers[-1].users + new_visitors)
            storage.write_once(
                _add_users_to_filter(shards, flagged_users.where("is_new"), layers),
                self._shards(day),
            )
        finally:
            flagged_users.unpersist()
        summary = dict(
            day=day, visitors=visitors, new_visitors=new_visitors, digest=checksum
        )
        storage.write_json_once(
            self.spark,
            self._summary(day),
            summary | {"layers": list(map(vars, layers))},
        )

    def digest(self, day: int) -> int:
        """Return the checksum of the set of users that was added for ``day``."""
        return storage.read_json(self.spark, self._summary(day))["digest"]

    def daily_counts(self) -> DataFrame:
        """Return ``visitors`` and ``new_visitors`` for each stored ``local_day``."""
        schema = "day bigint, visitors bigint, new_visitors bigint"
        summaries = self.spark.read.schema(schema).json(
            [f"{self.folder}/summaries"] if self.days() else []
        )
        local_day = F.date_from_unix_date(F.col("day").try_cast("int")).alias(
            "local_day"
        )
        return summaries.select(local_day, "visitors", "new_visitors")

    def _shards(self, day: int) -> str:
        return f"{self.folder}/shards/{day}"

    def _summary(self, day: int) -> str:
        return f"{self.folder}/summaries/{day}.json"


def count_new_visitors(
    events: DataFrame,
    bloom_filter: VisitorBloomFilter,
    utc_offset: int = SHOP_UTC_OFFSET,
) -> DataFrame:
    """Add each day of ``events`` to ``bloom_filter`` in order and return the counts for all stored days.

    Each day must be complete. A day already stored with the same users is skipped, so loads are idempotent. A stored
    day with different users raises an error before anything is written, since the filter cannot correct its counts.
    """
    local_day = floor_div(F.col("epoch_s") + utc_offset, DAY).alias("day")
    visits = filter_visitor_views(events).select("user_id", local_day).distinct()
    daily_visitors = storage.materialize(visits.sortWithinPartitions("day"))
    checksums = dict(daily_visitors.groupBy("day").agg(_users_checksum()).collect())
    stored_days = bloom_filter.days()
    if changed_days := [
        day
        for day in stored_days
        if day in checksums and checksums[day] != bloom_filter.digest(day)
    ]:
        raise ValueError(
            f"{bloom_filter.folder} holds the days {changed_days} with other visitors; recount in a new folder"
        )
    for day in sorted(checksums.keys() - stored_days):
        bloom_filter.add_day(
            day, daily_visitors.where(F.col("day") == day).select("user_id")
        )
    return bloom_filter.daily_counts()


def _users_checksum() -> Column:
    return F.bit_xor(F.xxhash64("user_id"))


def _visitor_sketch() -> Column:
    return F.hll_sketch_agg("user_id", _SKETCH_LOG_SIZE).alias("sketch")


def _user_shard(layers: list[_BloomLayer], layer_index: int) -> Column:
    shard = F.pmod(F.xxhash64("user_id"), F.lit(layers[layer_index].shards))
    return F.struct(F.lit(layer_index).alias("layer"), shard.alias("shard"))


def _bloom_bit_positions() -> Column:
    def bit_position(probe: Column) -> Column:
        return F.pmod(F.xxhash64("user_id", "layer", probe), F.lit(_SHARD_BITS)).cast(
            "int"
        )

    return F.transform(F.sequence(F.lit(1), F.lit(_PROBES)), bit_position)


def _is_bit_set(bit: Column) -> Column:
    byte = F.substring("bitmap", F.shiftright(bit, 3) + 1, F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), bit % 8) == 1


def _flag_new_users(
    users: DataFrame, shards: DataFrame, layers: list[_BloomLayer]
) -> DataFrame:
    """Flag each user with ``is_new``, which is true unless all their bits are set in at least one layer."""
    shard_keys = F.array(
        *(_user_shard(layers, layer_index) for layer_index in range(len(layers)))
    )
    user_bitmaps = salted_lookup_join(
        users.select("user_id", F.inline(shard_keys)),
        shards,
        ["layer", "shard"],
        "left",
    )
    return user_bitmaps.groupBy("user_id").agg(
        (F.count_if(F.forall(_bloom_bit_positions(), _is_bit_set)) == 0).alias("is_new")
    )


def _add_users_to_filter(
    shards: DataFrame | None, users: DataFrame, layers: list[_BloomLayer]
) -> DataFrame:
    """Set the bits for ``users`` in the newest layer and return the filter's updated shards."""
    new_bitmaps = (
        users.select("user_id", F.inline(F.array(_user_shard(layers, len(layers) - 1))))
        .select("layer", "shard", F.explode(_bloom_bit_positions()).alias("bit"))
        .groupBy("layer", "shard")
        .agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    )
    if shards is None:
        return new_bitmaps
    return (
        shards.unionByName(new_bitmaps)
        .groupBy("layer", "shard")
        .agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
    )
