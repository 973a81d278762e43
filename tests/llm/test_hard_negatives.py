"""Test hard-negative mining and the cover tree against brute-force pairwise scoring. The vectors are synthetic."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplens.llm import queries, queries_sql
from shoplens.llm.cover_tree import (
    MAX_SCORE,
    NO_SCORE,
    CoverTree,
    Points,
    TopKSearch,
    exact_inner_products,
)
from shoplens.llm.hard_negatives import MiningRule, mine_hard_negatives
from tests.llm.corpus import assert_rows
from tests.support import assert_matches_sql

COLUMNS = "anchor_id positive_id rank negative_id positive_score negative_score"
EMBEDDING_SCHEMA = pa.schema(
    dict(vec_id=pa.int64(), label=pa.int32(), embedding=pa.list_(pa.float64()))
)


def make_embeddings_df(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(EMBEDDING_SCHEMA.names, row)) for row in rows], EMBEDDING_SCHEMA
    )
    conflicting_columns = {
        name: F.lit("extra")
        for name in "anchor windows tile score rank slot size tree".split()
    }
    return spark.createDataFrame(table).withColumns(conflicting_columns)


def reference_hard_negatives(rows, anchor_stride, rule=MiningRule()):
    valid_rows = [
        (vec_id, label, tuple(math.floor(rule.scale * x) for x in vector))
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for anchor_id, anchor_label, anchor_vector in {
        row for row in valid_rows if row[0] % anchor_stride == 0
    }:
        candidates = [
            (
                -math.sumprod(
                    anchor_vector[: len(vector)], vector[: len(anchor_vector)]
                ),
                vec_id,
                label,
            )
            for vec_id, label, vector in valid_rows
        ]
        ranked = [
            (vec_id, -score, label == anchor_label)
            for score, vec_id, label in sorted(candidates)
            if vec_id != anchor_id
        ]
        for positive_id, positive_score, _ in [row for row in ranked if row[2]][
            : rule.positives
        ]:
            negatives = [
                row
                for row in ranked
                if not row[2]
                and rule.min_percent * positive_score
                <= 100 * row[1]
                <= 100 * positive_score
            ]
            for rank, (negative_id, score, _) in enumerate(
                negatives[: rule.negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


def generate_clustered_vectors(seed, count, dim, clusters=30):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(clusters, dim)) * rng.uniform(0.5, 1.0, (clusters, 1))
    return centroids[rng.integers(0, clusters, count)] + 0.05 * rng.normal(
        size=(count, dim)
    )


def run_search(vectors, min_scores, max_scores, leaf_size):
    points = Points(
        np.arange(len(vectors))[::-1].copy(), np.arange(len(vectors)) % 3, vectors
    )
    anchors = points[np.arange(len(min_scores))]
    search = TopKSearch(
        anchors, np.arange(len(min_scores)), min_scores, max_scores, 4, same_label=False
    )
    CoverTree(points, leaf_size).search(search)
    for i, scores in enumerate(exact_inner_products(anchors.vectors, vectors)):
        candidate_mask = (
            (points.labels != anchors.labels[i])
            & (scores >= min_scores[i])
            & (scores <= max_scores[i])
        )
        result_mask = search.scores[i] != NO_SCORE
        expected = sorted(zip(-scores[candidate_mask], points.ids[candidate_mask]))[:4]
        assert (
            list(zip(-search.scores[i][result_mask], search.ids[i][result_mask]))
            == expected
        )
    return search


@pytest.mark.parametrize(
    ("width", "scale"), [(1, 3), (2, 2), (3, 256), (64, 256), (5, 1e9), (4, 0)]
)
def test_cover_tree_finds_exact_top_k_in_each_score_range(width, scale):
    vectors = np.floor(scale * generate_clustered_vectors(width, 900, width))
    scores = np.sort(exact_inner_products(vectors[:60], vectors), axis=1)
    bound_indices = np.sort(np.random.default_rng(0).integers(0, 900, (60, 2)), axis=1)
    run_search(
        vectors, *np.take_along_axis(scores, bound_indices, axis=1).T, leaf_size=10
    )


@pytest.mark.parametrize(("quantile", "share"), [(1.0, 0.1), (0.7, 1 / 3)])
def test_cover_tree_prunes_most_points_outside_score_range(quantile, share):
    """Where scores are dense, about a third of the clusters lie within their radius of the range's upper bound."""
    vectors = np.floor(256 * generate_clustered_vectors(1, 20_000, 16, clusters=100))
    max_scores = np.quantile(
        exact_inner_products(vectors[:50], vectors), quantile, axis=1
    ).astype(np.int64)
    assert (
        run_search(vectors, max_scores * 4 // 5, max_scores, leaf_size=64).verified
        < share * 50 * 20_000
    )


def test_inner_products_are_exact_beyond_float64_and_saturate_at_64_bits():
    left = np.array([[2.0**31 + 1, 1]])
    right = np.array([[2.0**31 + 1, 2], [2.0**40, 0], [-(2.0**40), 0]])
    assert exact_inner_products(left, right).tolist() == [
        [(2**31 + 1) ** 2 + 2, MAX_SCORE, -MAX_SCORE]
    ]


def ordinary_rows():
    return [
        (i - 50, i % 4, vector)
        for i, vector in enumerate(generate_clustered_vectors(2, 1500, 6).tolist())
    ]


def tied_rows():
    """Return rows with tied scores: a third share one vector and the rest lie on a coarse grid. Most share a label."""
    grid = np.random.default_rng(3).integers(-2, 3, (900, 3)) / 2
    return [
        (i, max(i % 7 - 4, 0), [0.5, 1.0, 0.0] if i % 3 == 0 else grid[i].tolist())
        for i in range(900)
    ]


def odd_rows():
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [math.inf], [-math.inf, 0.0]]
    rows = [(10_000 + 25 * i, 1, vector) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (None, 1, [9.0] * 6),
        (20_000, None, [9.0] * 6),
        (20_025, 2, []),
        (20_050, 99, [1.0] * 6),
    ]
    rows += [
        (20_075, 0, [0.5, -0.001]),
        (20_100, 3, [0.1] * 3000),
        (-(2**63), 0, [1e6] * 6),
        (2**63 - 8, 1, [-1e6]),
    ]
    return [*rows, *ordinary_rows()[:200], *ordinary_rows()[45:55]]


@pytest.mark.parametrize("task_bytes", [32 << 20, 12_000])
@pytest.mark.parametrize("make_rows", [ordinary_rows, tied_rows, odd_rows])
def test_mining_matches_brute_force_reference(side_by_side, make_rows, task_bytes):
    def check(spark, make_rows, task_bytes):
        rows = make_rows()
        negatives_df = mine_hard_negatives(
            make_embeddings_df(spark, rows),
            F.col("vec_id") % 25 == 0,
            task_bytes=task_bytes,
        )
        assert_rows(
            negatives_df, COLUMNS, expected := list(reference_hard_negatives(rows, 25))
        )
        return len(expected)

    assert side_by_side(check) > 20


def test_score_range_bounds_are_inclusive(spark):
    scores = {1: 100, 2: 101, 3: 100, 4: 80, 5: 79}
    rows = [
        (0, 0, [1.0]),
        *(
            (vec_id, int(vec_id > 1), [float(score)])
            for vec_id, score in scores.items()
        ),
    ]
    negatives_df = mine_hard_negatives(
        make_embeddings_df(spark, rows), F.col("vec_id") == 0, MiningRule(scale=1)
    )
    assert_rows(negatives_df, COLUMNS, [(0, 1, 1, 3, 100, 100), (0, 1, 2, 4, 100, 80)])


@pytest.mark.parametrize("rows", [[], [(1, 1, [1.0])], [(0, 1, [1.0])]])
def test_returns_no_rows_without_anchors_or_positives(spark, rows):
    assert (
        mine_hard_negatives(
            make_embeddings_df(spark, rows), queries.is_anchor()
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, small_dir):
    assert (
        assert_matches_sql(
            queries.hard_negatives(spark, small_dir),
            small_dir,
            queries_sql.HARD_NEGATIVES,
        )
        > 0
    )
