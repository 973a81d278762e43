"""Near-duplicate detection with SimHash, using deletion variants as join keys to generate candidates.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, some segment differs by at
most one bit. That segment therefore matches either exactly or on the variant with a wildcard at the differing bit.
These long join keys produce far fewer false candidates than exact matching on ``d + 1`` short segments.
"""

from collections.abc import Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.batches import map_slices
from shoplens.llm.columns import (
    DOC_KEY,
    DOC_KEY_FIELD,
    doc_key,
    unused_column_name,
    text_or_empty,
)
from shoplens.operators.graphs import find_connected_components
from shoplens.operators.skew import salted_lookup_join
from shoplens.storage import cached, materialize

_SEED = 42
_NO_WILDCARD = -1
_MAX_PAIRS_CHECKED_IN_JOIN = 64


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``doc_key``, ``fingerprint``, ``leader`` and ``component_id`` for every row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` share an edge. ``component_id`` is the smallest ``doc_id`` in
    the connected component (null only if all ids are null), and ``leader`` is that document's key. Texts with no words
    have fingerprint 0 and are matched like any other. Fingerprints are deduplicated before the search, and
    ``block_size`` only bounds the number of fingerprints per row during the search.
    A very long text is read whole by one task, and empty input returns no rows.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    fingerprints_df = materialize(fingerprints(docs, shingle_words))
    with cached(
        fingerprints_df.groupBy("fingerprint").agg(_min_doc_key(DOC_KEY).alias("first"))
    ) as distinct_fingerprints:
        with cached(
            _build_segment_blocks(
                distinct_fingerprints, max_distance // 2 + 1, block_size
            )
        ) as blocks:
            roots = find_connected_components(
                _find_near_duplicate_edges(blocks, max_distance)
            ).toDF("fingerprint", "root")
        with_roots = distinct_fingerprints.join(roots, "fingerprint", "left")
        members = materialize(
            with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
        )
    leaders = salted_lookup_join(
        members,
        members.groupBy("root").agg(_min_doc_key("first").alias("leader")),
        ["root"],
    )
    return salted_lookup_join(
        fingerprints_df, leaders.select("fingerprint", "leader"), ["fingerprint"]
    ).select(
        f"{DOC_KEY}.doc_id",
        DOC_KEY,
        "fingerprint",
        "leader",
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the row with the smallest ``doc_id`` in each group, unchanged. Identical rows are deduplicated too."""
    key = unused_column_name(docs, DOC_KEY)
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    leaders = groups.where(F.col(DOC_KEY) == F.col("leader")).select(
        F.col("leader").alias(key)
    )
    return (
        docs.withColumn(key, doc_key())
        .join(leaders, key, "semi")
        .dropDuplicates([key])
        .drop(key)
    )


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_key`` and the 64-bit SimHash ``fingerprint`` of each document.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. A-Z are lowercased and
    repeated shingles count each time. A text with fewer than ``shingle_words`` words is a single shingle.
    """

    def hash_texts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        simhashes = b"".join(
            _compute_simhash(text, shingle_words) for text in batch["text"].to_pylist()
        )
        yield pa.record_batch(
            {DOC_KEY: batch[DOC_KEY], "fingerprint": np.frombuffer(simhashes, "<i8")}
        )

    texts = docs.select(doc_key(), text_or_empty().cast("binary").alias("text"))
    return map_slices(texts, hash_texts, f"{DOC_KEY_FIELD}, fingerprint long")


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    # On bytes, lower() only affects A-Z and split() only splits on ASCII whitespace.
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _min_doc_key(key: str) -> Column:
    return F.min(F.struct(F.col(key)["doc_id"].isNull(), F.col(key).alias("key")))[
        "key"
    ]


def _find_near_duplicate_edges(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that give the same connected components as all fingerprint pairs within ``max_distance``."""
    left_members = F.col("one.members")
    right_members = F.col("other.members")

    def has_near_duplicate(member: Column) -> Column:
        return F.exists(
            right_members,
            lambda candidate: F.bit_count(member.bitwiseXOR(candidate)).between(
                1, max_distance
            ),
        )

    # Different segments match on a variant only if one has a 0 and the other a 1 at the wildcard bit.
    # Spark's size estimate ignores the exploded variants, so without the hint it might broadcast them.
    candidate_pairs = (
        _expand_wildcard_variants(blocks, 0, "one")
        .join(
            _expand_wildcard_variants(blocks, 1, "other").hint("merge"),
            ["low", "wildcard", "variant"],
        )
        .where(
            (F.col("wildcard") != _NO_WILDCARD)
            | (F.col("one.block") <= F.col("other.block"))
        )
        .where(
            (
                F.size(left_members).cast("long") * F.size(right_members)
                > _MAX_PAIRS_CHECKED_IN_JOIN
            )
            | F.exists(left_members, has_near_duplicate)
        )
        .select(left_members.alias("one"), right_members.alias("other"))
    )

    def verify_candidates(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        edges = [
            _find_spanning_edges(
                left.values.to_numpy(), right.values.to_numpy(), max_distance
            )
            for left, right in zip(batch["one"], batch["other"])
        ]
        yield pa.record_batch(list(np.hstack(edges)), ["one", "other"])

    return map_slices(
        candidate_pairs.repartition("one", "other"),
        verify_candidates,
        "one long, other long",
        "one",
    )


def _build_segment_blocks(
    distinct_fingerprints: DataFrame, n_segments: int, block_size: int
) -> DataFrame:
    """Group fingerprints that share a segment into blocks, salting hot segments across as many blocks as needed."""
    segment_structs = [
        F.struct(
            F.lit(low).alias("low"),
            F.lit(high - low).alias("width"),
            F.shiftrightunsigned(
                F.shiftleft("fingerprint", 64 - high), 64 - high + low
            ).alias("value"),
        )
        for low, high in pairwise(
            64 * index // n_segments for index in range(n_segments + 1)
        )
    ]
    segments = distinct_fingerprints.select(
        "fingerprint", F.inline(F.array(*segment_structs))
    )
    hot_segments = (
        segments.groupBy("low", "value").count().where(F.col("count") > block_size)
    )
    salt = F.pmod(
        F.xxhash64("fingerprint"), F.ceil(F.coalesce("count", F.lit(1)) / block_size)
    )
    return (
        salted_lookup_join(segments, hot_segments, ["low", "value"], "left")
        .groupBy("low", "width", "value", salt.alias("block"))
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
    )


def _expand_wildcard_variants(
    blocks: DataFrame, bit_value: int, alias: str
) -> DataFrame:
    """Explode each block into its exact segment plus one wildcard variant per bit that equals ``bit_value``."""
    mask = F.when(
        F.col("wildcard") != _NO_WILDCARD, F.expr("shiftleft(1L, wildcard)")
    ).otherwise(0)
    return (
        blocks.withColumn(
            "wildcard", F.explode(F.sequence(F.lit(_NO_WILDCARD), F.col("width") - 1))
        )
        .where(F.col("value").bitwiseAND(mask) == mask * bit_value)
        .withColumn("variant", F.col("value").bitwiseOR(mask))
        .select("low", "wildcard", "variant", F.struct("block", "members").alias(alias))
    )


def _find_spanning_edges(
    left_block: np.ndarray, right_block: np.ndarray, max_distance: int
) -> np.ndarray:
    """Compare two blocks pairwise and return only the edge from each member to the root of its connected component."""
    members = np.concatenate([left_block, right_block])
    left, right = np.nonzero(
        np.bitwise_count((left_block[:, None] ^ right_block).view(np.uint64))
        <= max_distance
    )
    right = right + len(left_block)
    roots = np.arange(len(members))
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, right, roots[left])
        np.minimum.at(roots, left, roots[right])
        roots = roots[roots]
    return np.stack([members, members[roots]])[:, members != members[roots]]
