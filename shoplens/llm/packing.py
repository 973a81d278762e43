"""Pack tokenised documents into training sequences of several context sizes.

Documents are hash-partitioned into pools of bounded size, which also mixes them, and each pool is packed independently.
Texts are therefore shuffled once and tokenised once, and the result does not depend on the input partitioning. The
exception is when many rows share an id: they are salted by input position to spread the duplicates across pools.

Leftover sequences that cannot fill a training step in their own pool are combined into steps with the leftovers of
other pools in the same district (a group of ``district_pools`` pools).
"""

import bisect
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.batches import to_binary_array, lengths_to_offsets, release_memory
from shoplens.llm.columns import text_or_empty, with_duplicate_salt
from shoplens.llm.tokens import Encoder, load_encoder, read_tokenizer_file
from shoplens.session import add_package_to_worker_path
from shoplens.storage import materialize

_ROW_OVERHEAD_BYTES = 64
_NO_STEP = -1
_PIECE_FIELDS = (
    "doc_id long, doc_tokens long, start long, length long, sequence_id long, offset long, tier long, step_id long, "
    "rank long, ids binary"
)


@dataclass(frozen=True)
class PackingLayout:
    """Sequence packing configuration.

    ``tiers`` are the context sizes. Each of the ``ranks`` devices has a per-step token budget of the largest tier.
    """

    tiers: Sequence[int] = (128, 256, 512, 1024)
    ranks: int = 8
    end_id: int = 0
    pool_bytes: int = 8 << 20
    district_pools: int = 1024

    def __post_init__(self) -> None:
        if (
            not self.tiers
            or list(self.tiers) != sorted(set(self.tiers))
            or min(self.tiers[0], self.ranks) < 1
        ):
            raise ValueError(
                "tiers must be positive and rising, and there must be a rank"
            )

    def sequences_per_step(self, tier: int) -> int:
        return self.ranks * (self.tiers[-1] // tier)


class Piece(NamedTuple):
    length: int
    doc: int
    start: int


class Window(NamedTuple):
    tier: int
    pieces: list[Piece]

    @property
    def attention_cost(self) -> int:
        return sum(piece.length**2 for piece in self.pieces)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, layout: PackingLayout = PackingLayout()
) -> DataFrame:
    """Tokenise documents, append ``end_id`` to each and pack them into sequences, returning one row per piece.

    A piece holds ``length`` of the document's ``doc_tokens`` tokens from ``start`` on, as little-endian 32-bit ``ids``.
    It is placed at ``offset`` in sequence ``sequence_id``, which has context size ``tier`` and is assigned to step
    ``step_id`` on device ``rank``. At most one sequence per pool and one step per tier and district are incomplete.
    A null or empty text yields only ``end_id``, duplicate rows are each packed, and other columns are ignored. The
    tokenizer file is read on the driver and broadcast. Each text is processed in full by a single task, regardless of
    length. Empty input returns no rows.
    """
    add_package_to_worker_path(docs.sparkSession)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_file(tokenizer_path)
    )
    texts = with_duplicate_salt(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")), "copy"
    )
    total_bytes = (
        texts.agg(
            F.sum(F.octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 1
    )
    n_pools = math.ceil(total_bytes / layout.pool_bytes)
    pool_id = F.pmod(F.xxhash64("doc_id", "text", "copy"), n_pools)

    def pack(rows: pa.Table) -> pa.Table:
        sorted_rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        packed = _pack_pool(
            sorted_rows, load_encoder(broadcast_tokenizer.value), layout
        )
        release_memory()
        return packed

    pieces = materialize(
        texts.withColumn("pool", pool_id)
        .groupBy("pool")
        .applyInArrow(pack, _PIECE_FIELDS)
    )
    is_leftover = F.col("step_id") == _NO_STEP
    return pieces.where(~is_leftover).unionByName(
        _balance_leftover_sequences(pieces.where(is_leftover), n_pools, layout)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the piece ``lengths`` for the attention mask."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = pieces.groupBy("sequence_id", "tier", "step_id", "rank")
    return sequences.agg(
        concatenated_ids.alias("ids"), sorted_pieces["length"].alias("lengths")
    )


def _balance_leftover_sequences(
    pieces: DataFrame, n_pools: int, layout: PackingLayout
) -> DataFrame:
    """Sort leftover sequences by attention cost within each district and tier, and assign ranks in snake order.

    Each pool contributes less than one step to a window partition (``line``), which bounds the partition size.
    The new steps are numbered after the per-pool steps.
    """
    tier_index = (
        F.array_position(F.lit(list(layout.tiers)), F.col("tier")).cast("int") - 1
    )
    sequences_per_step = F.lit([*map(layout.sequences_per_step, layout.tiers)])[
        tier_index
    ]
    district_id = F.floor(F.shiftright("sequence_id", 32) / layout.district_pools)
    position = F.col("place")
    cycle_position = position % (2 * layout.ranks)
    return (
        pieces.withColumn(
            "line", n_pools + district_id * len(layout.tiers) + tier_index
        )
        .repartition("line")
        .withColumn(
            "cost", F.expr("sum(length * length) OVER (PARTITION BY line, sequence_id)")
        )
        .withColumn(
            "place",
            F.expr(
                "dense_rank() OVER (PARTITION BY line ORDER BY cost DESC, sequence_id) - 1L"
            ),
        )
        .withColumn(
            "step_id", F.shiftleft("line", 32) + F.floor(position / sequences_per_step)
        )
        .withColumn(
            "rank", F.least(cycle_position, 2 * layout.ranks - 1 - cycle_position)
        )
        .select(pieces.columns)
    )


def _pack_pool(rows: pa.Table, encode: Encoder, layout: PackingLayout) -> pa.Table:
    token_ids, offsets = encode(rows["text"].combine_chunks())
    token_ids, offsets = np.insert(
        token_ids, offsets[1:], layout.end_id
    ), offsets + np.arange(len(offsets))
    doc_lengths = np.diff(offsets)
    base_id = rows["pool"][0].as_py() << 32

    piece_rows = []
    assignments = list(
        balance_steps(fill_windows(doc_lengths.tolist(), layout.tiers), layout)
    )
    step_sizes = Counter(step for step, _, _ in assignments)
    for sequence_id, (step, rank, window) in enumerate(assignments, base_id):
        step_id = (
            base_id + step
            if step_sizes[step] == layout.sequences_per_step(window.tier)
            else _NO_STEP
        )
        offset = 0
        for length, doc_index, start in window.pieces:
            piece_rows.append(
                (
                    doc_index,
                    start,
                    length,
                    sequence_id,
                    offset,
                    window.tier,
                    step_id,
                    rank,
                )
            )
            offset += length

    doc_index, *values = np.array(piece_rows, np.int64).T
    columns = dict(
        zip(
            ("start", "length", "sequence_id", "offset", "tier", "step_id", "rank"),
            values,
        )
    )
    positions = offsets[doc_index] + columns["start"]
    lengths = columns["length"]
    piece_token_ids = np.concatenate(
        [token_ids[pos : pos + length] for pos, length in zip(positions, lengths)]
    )
    columns["ids"] = to_binary_array(
        piece_token_ids, token_ids.itemsize * lengths_to_offsets(lengths)
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"].take(doc_index),
            "doc_tokens": doc_lengths[doc_index],
            **columns,
        }
    )


class _TierQueues:
    """Per-tier queues of pending pieces, sorted by length. Each piece is queued in the smallest tier that fits it."""

    def __init__(self, tiers: Sequence[int]) -> None:
        self._tiers = tiers
        self.by_tier: dict[int, list[Piece]] = {tier: [] for tier in tiers}

    def route(self, piece: Piece) -> None:
        bisect.insort(
            self.by_tier[self._tiers[bisect.bisect_left(self._tiers, piece.length)]],
            piece,
        )

    def take_filler(self, gap: int) -> Piece | None:
        """Pop the longest piece that fits in ``gap``, or return ``None`` if all queues are empty.

        If none fits, split the shortest piece and requeue its remainder, so that few documents are split.
        """
        for queue in reversed(self.by_tier.values()):
            if n_fitting := bisect.bisect_left(queue, (gap + 1,)):
                return queue.pop(n_fitting - 1)
        for queue in self.by_tier.values():
            if queue:
                length, doc_index, start = queue.pop(0)
                self.route(Piece(length - gap, doc_index, start + gap))
                return Piece(gap, doc_index, start)
        return None


def fill_windows(doc_lengths: Sequence[int], tiers: Sequence[int]) -> list[Window]:
    """Bin-pack documents into context windows, largest tier first, filling gaps with pieces from smaller tiers."""
    queues, max_tier = _TierQueues(tiers), tiers[-1]
    for doc_index, length in enumerate(doc_lengths):
        for start in range(0, length, max_tier):
            queues.route(Piece(min(max_tier, length - start), doc_index, start))

    windows = []
    for tier, queue in reversed(queues.by_tier.items()):
        while queue:
            pieces = [queue.pop()]
            gap = tier - pieces[0].length
            while gap and (filler := queues.take_filler(gap)):
                pieces.append(filler)
                gap -= filler.length
            windows.append(Window(tier, pieces))
    return windows


def balance_steps(
    windows: list[Window], layout: PackingLayout
) -> Iterator[tuple[int, int, Window]]:
    """Assign each window a step and a rank, balancing load across devices to avoid stragglers.

    A step holds windows of one tier with similar attention cost. Each goes to the least-loaded rank with capacity.
    """
    step = 0
    sorted_windows = sorted(
        windows, key=lambda window: (window.tier, window.attention_cost), reverse=True
    )
    for tier, tier_windows in groupby(sorted_windows, lambda window: window.tier):
        for step_windows in batched(tier_windows, layout.sequences_per_step(tier)):
            loads = [0] * layout.ranks
            for round_windows in batched(step_windows, layout.ranks):
                for rank, window in zip(
                    sorted(range(layout.ranks), key=loads.__getitem__), round_windows
                ):
                    loads[rank] += window.attention_cost
                    yield step, rank, window
            step += 1
