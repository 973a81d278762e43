"""Fixed-length episodes: a key's first event starts one, and the first event after it ends starts the next.

Each start depends on the previous one, which no window function can express, so a key's timestamps are folded in time
blocks instead. The only state carried between blocks is the end time of the last episode, which can overlap only the
first seconds of the next block. Each block therefore precomputes, in parallel, a small transition table from incoming
to outgoing end time. These tables are composed in groups of bounded size, each yielding one table for the next level.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.times import DISTANT_PAST, HOUR, floor_div

_EPISODES_PER_BLOCK = 8
_LINKS_PER_CHAIN = 256
_SCAN_CHUNK_SIZE = 64


def with_episode_start(
    per_second: DataFrame,
    keys: Sequence[str],
    length: int,
    block_size: int | None = None,
    events: DataFrame | None = None,
) -> DataFrame:
    """Add ``opened_s``; an episode contains the events with ``opened_s <= epoch_s < opened_s + length``.

    ``per_second`` must have one row per key and ``epoch_s``, both non-null, so a block has at most ``block_size`` rows.
    The time range is computed eagerly; pass the source ``events`` for this if they are cheaper to scan.
    """
    block_size = block_size or max(HOUR, _EPISODES_PER_BLOCK * length)
    if not 0 < length <= block_size:
        raise ValueError("an episode must last at least a second and at most a block")

    def update_end(end: Column, event_time: Column) -> Column:
        return F.when(event_time >= end, event_time + length).otherwise(end)

    row = F.struct("epoch_s", *per_second.drop(*keys, "epoch_s").columns)
    block_id = F.coalesce(floor_div(F.col("epoch_s"), block_size), F.lit(0))
    blocks = per_second.groupBy(*keys, block_id.alias("_number")).agg(
        F.sort_array(F.collect_list(row)).alias("_rows")
    )
    min_time, max_time = (
        time or 0
        for time in (events or per_second)
        .agg(F.min("epoch_s"), F.max("epoch_s"))
        .first()
    )
    incoming_ends = _propagate_episode_ends(
        _build_block_transitions(blocks, keys, length, block_size, update_end),
        keys,
        max_time // block_size - min_time // block_size + 1,
    )
    with_incoming_end = blocks.join(incoming_ends, [*keys, "_number"], "left")

    ends = F.slice(
        _scan(
            F.col("_rows.epoch_s"),
            F.coalesce("_overhang", F.lit(DISTANT_PAST)),
            update_end,
        ),
        2,
        block_size,
    )
    exploded = with_incoming_end.withColumn("_ends", ends).select(
        *keys, F.inline(F.arrays_zip("_rows", "_ends"))
    )
    return exploded.select(
        *keys, "_rows.*", (F.col("_ends") - length).alias("opened_s")
    )


def _build_block_transitions(
    blocks: DataFrame,
    keys: Sequence[str],
    length: int,
    block_size: int,
    update_end: Callable[[Column, Column], Column],
) -> DataFrame:
    """Map incoming to outgoing episode end times for each block whose boundaries an episode may cross."""
    times = F.col("_rows.epoch_s")
    block_start = F.col("_number") * block_size
    is_near_boundary = (F.array_min(times) < block_start + length) | (
        F.array_max(times) > block_start + (block_size - length)
    )
    input_states = F.array_append(
        F.filter(times, lambda time: time < block_start + length), block_start + length
    )
    transition_table = _build_transition_table(
        input_states, lambda state: F.aggregate(times, state, update_end)
    )
    return blocks.where(is_near_boundary).select(*keys, "_number", transition_table)


def _build_transition_table(
    input_states: Column, transition_fn: Callable[[Column], Column]
) -> Column:
    table = F.transform(
        input_states,
        lambda state: F.struct(
            state.alias("free_from"), transition_fn(state).alias("passes_on")
        ),
    )
    return table.alias("outcomes")


def _apply_transition(end: Column, link: Column) -> Column:
    return F.filter(link["outcomes"], lambda entry: entry["free_from"] >= end)[0][
        "passes_on"
    ]


def _propagate_episode_ends(
    transitions: DataFrame, keys: Sequence[str], span: int
) -> DataFrame:
    """Compute the end of the last episode before each block. Block IDs cover at most ``span`` consecutive values."""
    is_top_level = span <= _LINKS_PER_CHAIN
    group_id = (
        F.lit(0) if is_top_level else floor_div(F.col("_number"), _LINKS_PER_CHAIN)
    )
    groups = transitions.groupBy(*keys, group_id.alias("_chain")).agg(
        F.sort_array(F.collect_list(F.struct("_number", "outcomes"))).alias("_links")
    )
    if is_top_level:
        with_incoming_end = groups.withColumn("_overhang", F.lit(DISTANT_PAST))
    else:
        input_states = F.col("_links")[0]["outcomes"]["free_from"]
        composed_table = _build_transition_table(
            input_states, lambda state: F.aggregate("_links", state, _apply_transition)
        )
        group_transitions = groups.select(
            *keys, F.col("_chain").alias("_number"), composed_table
        )
        incoming_ends = _propagate_episode_ends(
            group_transitions, keys, span // _LINKS_PER_CHAIN + 2
        )
        with_incoming_end = groups.join(
            incoming_ends.withColumnRenamed("_number", "_chain"), [*keys, "_chain"]
        )
    ends = F.slice(
        _scan(F.col("_links"), F.col("_overhang"), _apply_transition),
        1,
        F.size("_links"),
    )
    exploded = with_incoming_end.withColumn("_overhang", ends).select(
        *keys, F.inline(F.arrays_zip("_links", "_overhang"))
    )
    return exploded.select(*keys, "_links._number", "_overhang")


def _scan(
    items: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Return every state of a fold, starting with ``initial``. Works in chunks because appending copies the array."""

    def append_state(states: Column, item: Column) -> Column:
        return F.array_append(states, step(F.element_at(states, -1), item))

    def scan_chunk(state_chunks: Column, chunk: Column) -> Column:
        last_state = F.slice(F.element_at(state_chunks, -1), -1, 1)
        return F.array_append(
            state_chunks,
            F.slice(F.aggregate(chunk, last_state, append_state), 2, _SCAN_CHUNK_SIZE),
        )

    chunks = F.transform(
        F.sequence(F.lit(1), F.size(items), F.lit(_SCAN_CHUNK_SIZE)),
        lambda start: F.slice(items, start, _SCAN_CHUNK_SIZE),
    )
    return F.flatten(F.aggregate(chunks, F.array(F.array(initial)), scan_chunk))
