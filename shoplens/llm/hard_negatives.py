"""Mine hard negatives for contrastive training: rows with a different label that score almost as high as a positive.

A cover tree is built for each slice of the table without a shuffle, so skewed labels and duplicate vectors are never
collected in one task. The trees are materialized and sharded, and each block of anchors searches every shard: once for
positives, and once for negatives in the score window below each positive. Both searches are exact.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.batches import map_slices
from shoplens.llm.cover_tree import MAX_SCORE, NO_SCORE, CoverTree, Points, TopKSearch
from shoplens.operators.ranking import top_n
from shoplens.storage import materialize

# Per-row memory overhead, expressed as an equivalent number of vector components.
_ROW_OVERHEAD = 64


@dataclass(frozen=True)
class MiningRule:
    """Number of ``positives`` per anchor and ``negatives`` per positive, which must reach ``min_percent`` of its score.

    Scores are inner products of vectors quantized as ``floor(scale * x)``.
    """

    positives: int = 5
    negatives: int = 5
    min_percent: int = 80
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives) < 1 or not 0 <= self.min_percent <= 100:
            raise ValueError(
                "at least one positive and one negative are needed, at 0 to 100 percent"
            )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    rule: MiningRule = MiningRule(),
    task_bytes: int = 32 << 20,
) -> DataFrame:
    """Find hard negatives for each anchor among all ``embeddings`` (``vec_id``, integer ``label``, ``embedding``).

    An anchor's positives are the top-scoring other rows with its label. A positive's negatives are the top-scoring rows
    with other labels that score between ``min_percent`` and 100 percent of it. Ties are broken by smallest id. Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, or a null or non-finite component, are skipped. Shorter vectors, including
    empty ones, are zero-padded. Components and scores are clamped to the 64-bit range. Duplicate rows count as separate
    candidates but are deduplicated as anchors, and no row is paired with its own id. Other columns are ignored, and
    empty input returns no rows. Each task holds about ``task_bytes`` of trees and ``task_bytes`` of anchors.
    """
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    valid_embeddings = embeddings.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite
    )
    columns = F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding"
    anchors = valid_embeddings.where(is_anchor).select(*columns).distinct()
    anchors = materialize(anchors.withColumn("anchor", F.monotonically_increasing_id()))
    forest = _CoverTreeForest(
        valid_embeddings.select(*columns), anchors, rule.scale, task_bytes
    )

    full_range = F.struct(
        F.lit(-MAX_SCORE).alias("low"), F.lit(MAX_SCORE).alias("high")
    )
    positives = forest.search(
        anchors.withColumn("windows", F.array(full_range)),
        rule.positives,
        same_label=True,
    )
    low = F.ceil(F.col("score").cast("decimal(19, 0)") * rule.min_percent / 100).cast(
        "long"
    )
    window = F.struct(
        "rank_no",
        F.col("found_id").alias("positive_id"),
        low.alias("low"),
        F.col("score").alias("high"),
    )
    windows = positives.groupBy("anchor").agg(
        F.sort_array(F.collect_list(window)).alias("windows")
    )
    queries = materialize(anchors.join(windows, "anchor"))

    pairs = queries.select(
        "anchor",
        F.col("vec_id").alias("anchor_id"),
        F.posexplode("windows").alias("slot", "window"),
    )
    return pairs.join(
        forest.search(queries, rule.negatives, same_label=False), ["anchor", "slot"]
    ).select(
        "anchor_id",
        "window.positive_id",
        F.col("rank_no").alias("rank"),
        F.col("found_id").alias("negative_id"),
        F.col("window.high").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )


class _CoverTreeForest:
    """Materialized cover trees over all candidates, searched in tiles of one tree shard and one anchor block."""

    def __init__(
        self, candidates: DataFrame, anchors: DataFrame, scale: int, task_bytes: int
    ) -> None:
        def build_tree(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            points = _points(batch, scale)
            min_dtype = np.min_scalar_type(
                -int(np.abs(points.vectors).max(initial=0)) - 1
            )
            vectors = points.vectors.astype(
                min_dtype if min_dtype.itemsize < 8 else float
            )
            pickled_tree = pickle.dumps(
                CoverTree(Points(points.ids, points.labels, vectors))
            )
            yield pa.record_batch({"size": [len(pickled_tree)], "tree": [pickled_tree]})

        trees = map_slices(
            candidates,
            build_tree,
            "size long, tree binary",
            measured="embedding",
            size=task_bytes // 16,
        )
        self._trees = materialize(
            trees.withColumn("number", F.monotonically_increasing_id())
        )
        self._scale = scale
        tree_bytes, n_trees = self._trees.agg(F.sum("size"), F.count("*")).first()
        anchor_bytes = anchors.agg(
            F.sum(8 * (F.size("embedding") + _ROW_OVERHEAD))
        ).first()[0]
        parallelism = candidates.sparkSession.sparkContext.defaultParallelism
        self._blocks = math.ceil((anchor_bytes or 1) / task_bytes)
        self._shelves = max(
            math.ceil((tree_bytes or 1) / task_bytes),
            min(n_trees, parallelism // self._blocks),
        )

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` matches (``found_id``, ``score``) for each ``slot`` in each anchor's ``windows``."""
        scale = self._scale

        def search_tile(trees: pa.Table, block: pa.Table) -> pa.Table:
            windows = block["windows"].combine_chunks()
            anchor_idx = pc.list_parent_indices(windows).to_numpy()
            low, high = (
                windows.flatten().field(name).to_numpy() for name in ("low", "high")
            )
            search = TopKSearch(
                _points(block, scale), anchor_idx, low, high, k, same_label
            )
            for pickled_tree in trees["tree"]:
                pickle.loads(pickled_tree.as_buffer()).search(search)
            hits = np.nonzero(search.scores != NO_SCORE)
            slots = np.arange(len(anchor_idx)) - np.searchsorted(anchor_idx, anchor_idx)
            keys = dict(
                anchor=block["anchor"].to_numpy()[anchor_idx][hits[0]],
                slot=slots[hits[0]].astype(np.int32),
            )
            return pa.table(
                {**keys, "found_id": search.ids[hits], "score": search.scores[hits]}
            )

        shard_id = F.pmod(F.xxhash64("number"), self._shelves)
        block_id = F.pmod(F.xxhash64("anchor"), self._blocks)
        tree_tiles = self._tiles(self._trees, shard_id * self._blocks, self._blocks, 1)
        matches = tree_tiles.cogroup(
            self._tiles(anchors, block_id, self._shelves, self._blocks)
        ).applyInArrow(search_tile, "anchor long, slot int, found_id long, score long")
        return top_n(matches, ["anchor", "slot"], [F.desc("score"), "found_id"], k)

    def _tiles(self, df: DataFrame, first: Column, count: int, step: int):
        """Replicate rows to one partition per tile. Tiles are small but CPU-heavy, so Spark must not coalesce them."""
        tile_id = F.explode(
            F.sequence(first, first + (count - 1) * step, F.lit(step)).cast(
                "array<int>"
            )
        )
        return (
            df.withColumn("tile", tile_id)
            .repartitionById(self._shelves * self._blocks, "tile")
            .groupBy("tile")
        )


def _points(batch: pa.RecordBatch | pa.Table, scale: int) -> Points:
    lengths = pc.list_value_length(batch["embedding"]).to_numpy()
    vectors = np.zeros((len(lengths), lengths.max(initial=0)))
    components = (
        pc.list_flatten(batch["embedding"]).cast(pa.float64(), safe=False).to_numpy()
    )
    limit = MAX_SCORE / scale
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = np.floor(
        scale * components.clip(-limit, limit)
    )
    return Points(batch["vec_id"].to_numpy(), batch["label"].to_numpy(), vectors)
