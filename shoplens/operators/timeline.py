"""Skew-aware window functions that spread each hot key across multiple tasks.

Non-skewed keys use a regular window. Hot key rows are range-partitioned into slices that are sorted independently.
Each slice gets the context it needs from other slices as a few extra rows: their boundary rows or their aggregate.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shoplens.operators.ranking import top_n
from shoplens.operators.skew import HotKeys, get_shuffle_partitions
from shoplens.storage import materialize

EVENT_ORDER = ("epoch_s", "seq")

_SLICE_COL = "_slice"
_OWN_COL = "_own"

MergeFunction = Callable[[str], Column]
ColumnMap = dict[str, Column]


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate. ``merge`` must also combine partial results, as ``F.sum``, ``F.min`` and ``F.max`` do."""

    merge: MergeFunction
    value: Column
    backwards: bool = False
    inclusive: bool = False


def before(merge: MergeFunction, value: Column) -> RunningAggregate:
    """Aggregate ``value`` over the preceding rows of each key."""
    return RunningAggregate(merge, value)


def cumulative(merge: MergeFunction, value: Column) -> RunningAggregate:
    """Aggregate ``value`` over the preceding rows of each key and the current row."""
    return RunningAggregate(merge, value, inclusive=True)


def after(merge: MergeFunction, value: Column) -> RunningAggregate:
    """Aggregate ``value`` over the following rows of each key."""
    return RunningAggregate(merge, value, backwards=True)


def running_row_number() -> RunningAggregate:
    """Number the rows of each key, starting at 1."""
    return cumulative(F.sum, F.lit(1))


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key and ordered within each key. The ordering columns must not contain nulls."""

    hot_keys: HotKeys
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str] = EVENT_ORDER
    ) -> "Timeline":
        """Build a timeline from ``df``. Sampling is eager, so materialize ``df`` first if it is expensive to compute."""
        hot_keys = HotKeys.find(df, keys, order)
        if not hot_keys:
            return cls(hot_keys, order, df)
        is_hot = hot_keys.is_hot()
        return cls(
            hot_keys,
            order,
            df.where(~is_hot),
            _with_slice_id(df.where(is_hot), order, hot_keys.cuts),
        )

    @property
    def rows(self) -> DataFrame:
        return (
            self.ordinary.unionByName(self.sliced.drop(_SLICE_COL))
            if self.hot_keys
            else self.ordinary
        )

    def where(self, condition: Column) -> "Timeline":
        return self._each_part(lambda df: df.where(condition))

    def with_hot_rows_stored(self) -> "Timeline":
        """Materialize the hot key rows, since each downstream step reads them two or three times."""
        return replace(self, sliced=materialize(self.sliced)) if self.hot_keys else self

    def nearby(
        self,
        build_columns: Callable[[WindowSpec], ColumnMap],
        behind: int = 0,
        ahead: int = 0,
    ) -> "Timeline":
        """Add window expressions that read at most ``behind`` preceding and ``ahead`` following rows."""
        counts_by_direction = {False: behind, True: ahead}
        return self._with_columns(
            lambda partition_cols: build_columns(
                _ordered_window(partition_cols, self.order)
            ),
            lambda: [
                self._borrowed_rows(count, backwards)
                for backwards, count in counts_by_direction.items()
                if count
            ],
        )

    def running(self, **aggregates: RunningAggregate) -> "Timeline":
        """Add running aggregates over all rows of each key. The result is null where there is nothing to aggregate."""
        with_values = self._each_part(
            lambda df: df.withColumns(
                {name: spec.value for name, spec in aggregates.items()}
            )
        )
        return with_values._with_columns(
            lambda partition_cols: {
                name: spec.merge(name).over(
                    _cumulative_window(
                        partition_cols, self.order, spec.backwards, spec.inclusive
                    )
                )
                for name, spec in aggregates.items()
            },
            lambda: [with_values._carried_totals(aggregates)],
        )

    @property
    def _slices(self) -> list[str]:
        return [*self.hot_keys.keys, _SLICE_COL]

    def _each_part(self, transform: Callable[[DataFrame], DataFrame]) -> "Timeline":
        return replace(
            self,
            ordinary=transform(self.ordinary),
            sliced=transform(self.sliced) if self.hot_keys else None,
        )

    def _with_columns(
        self,
        build_columns: Callable[[Sequence[str]], ColumnMap],
        build_context: Callable[[], list[DataFrame]],
    ) -> "Timeline":
        """Apply ``build_columns`` per key, or per slice for hot keys, using extra rows from ``build_context``."""
        ordinary_df = self.ordinary.withColumns(build_columns(self.hot_keys.keys))
        if not self.hot_keys:
            return replace(self, ordinary=ordinary_df)
        sliced_df = self.sliced.withColumn(_OWN_COL, F.lit(True))
        for context_df in build_context():
            sliced_df = sliced_df.unionByName(context_df, allowMissingColumns=True)
        # Slices are equally sized, so assigning them round-robin balances partitions better than hashing.
        sliced_df = sliced_df.repartitionById(
            get_shuffle_partitions(sliced_df.sparkSession), _SLICE_COL
        )
        return replace(
            self,
            ordinary=ordinary_df,
            sliced=sliced_df.withColumns(build_columns(self._slices))
            .where(_OWN_COL)
            .drop(_OWN_COL),
        )

    def _borrowed_rows(self, count: int, backwards: bool) -> DataFrame:
        """Return overlap rows for each slice: the last ``count`` rows of each of the ``count`` preceding slices."""
        boundary_df = (
            top_n(
                self.sliced,
                self._slices,
                _sort_columns(self.order, not backwards),
                count,
            )
            .groupBy(*self._slices)
            .agg(
                F.collect_list(
                    F.struct(*self.sliced.drop(*self._slices).columns)
                ).alias("_edge")
            )
        )
        neighbor_window = _ordered_window(
            self.hot_keys.keys, [_SLICE_COL], backwards
        ).rowsBetween(-count, -1)
        overlap_df = boundary_df.withColumn(
            "_edge", F.flatten(F.collect_list("_edge").over(neighbor_window))
        )
        return overlap_df.select(*self._slices, F.inline("_edge"))

    def _carried_totals(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame:
        """Return one row per slice that aggregates the preceding slices. Its null ordering columns make it sort first."""
        totals_df = self.sliced.groupBy(*self._slices).agg(
            *(spec.merge(name).alias(name) for name, spec in aggregates.items())
        )
        return totals_df.withColumns(
            {
                name: spec.merge(name).over(
                    _cumulative_window(self.hot_keys.keys, [_SLICE_COL], spec.backwards)
                )
                for name, spec in aggregates.items()
            }
        )


def with_max_event_time(
    df: DataFrame, time_col: str, output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``output_col`` with the maximum ``time_col`` over the preceding rows in arrival order (``seq``)."""
    return (
        Timeline.of(df, keys, ["seq"])
        .running(**{output_col: before(F.max, F.col(time_col))})
        .rows
    )


def _sort_columns(order: Sequence[str], backwards: bool) -> list[Column]:
    return [
        F.desc_nulls_first(name) if backwards else F.asc_nulls_first(name)
        for name in order
    ]


def _ordered_window(
    partition_cols: Sequence[str], order: Sequence[str], backwards: bool = False
) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(*_sort_columns(order, backwards))


def _cumulative_window(
    partition_cols: Sequence[str],
    order: Sequence[str],
    backwards: bool,
    inclusive: bool = False,
) -> WindowSpec:
    return _ordered_window(partition_cols, order, backwards).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )


def _with_slice_id(
    df: DataFrame, order: Sequence[str], boundaries: Sequence[tuple]
) -> DataFrame:
    """Add a slice ID: the number of sorted ``boundaries`` less than or equal to the row's sort key.

    Uses a binary search over a constant array, unrolled so that Spark can generate code for it.
    """
    boundaries_json = json.dumps(
        [dict(zip(order, boundary)) for boundary in boundaries]
    )
    boundary_array = F.from_json(
        F.lit(boundaries_json), ArrayType(df.select(*order).schema)
    )
    sliced_df = df.withColumns({"_position": F.struct(*order), _SLICE_COL: F.lit(0)})
    slice_id = F.col(_SLICE_COL)
    for power in reversed(range(len(boundaries).bit_length())):
        should_advance = F.get(boundary_array, slice_id + (2**power - 1)) <= F.col(
            "_position"
        )
        sliced_df = sliced_df.withColumn(
            _SLICE_COL, F.when(should_advance, slice_id + 2**power).otherwise(slice_id)
        )
    return sliced_df.drop("_position")
