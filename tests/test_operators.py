import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.functions.hashing import visitor_bit_index
from shoplens.functions.times import local_day, format_utc_timestamp, to_epoch_seconds
from shoplens.operators import graphs, ranking
from shoplens.operators.episodes import with_episode_start
from shoplens.operators.skew import SALT_COL, HotKeys, salted_lookup_join
from shoplens.operators.timeline import Timeline, after, before, running_row_number
from shoplens.operators.windows import (
    SlidingWindows,
    count_per_window,
    window_totals,
    with_span,
)
from shoplens.session import session_settings
from tests import brute_force
from tests.support import make_df, add_sequence_numbers, get_physical_plan, values


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame: key 1 has half the rows (most with the same timestamp) and the null key a quarter."""
    rng = random.Random(3)
    rows = [(1, 50, rng.randint(0, 9)) for _ in range(400)]
    rows += [
        (
            rng.choice([1, 1, None, None, None, *rng.sample(range(2, 60), 3)]),
            rng.randint(-100, 100),
            value,
        )
        for value in rng.choices([None, *range(9)], k=800)
    ]
    rng.shuffle(rows)
    return make_df(
        spark,
        add_sequence_numbers(rows),
        seq="bigint",
        key="int",
        epoch_s="bigint",
        value="bigint",
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_timeline_with_split_hot_keys_matches_native_window_functions(
    skewed, split_hot_keys, keys
):
    def build_lag_lead_columns(window_spec):
        return {
            "back": F.lag("value", 30).over(window_spec),
            "on": F.lead("seq", 2).over(window_spec),
        }

    value = F.col("value")
    timeline = Timeline.of(skewed, keys).nearby(
        build_lag_lead_columns, behind=30, ahead=2
    )
    timeline = timeline.running(
        place=running_row_number(),
        total=before(F.sum, value),
        least=after(F.min, value * F.col("seq")),
    )

    window_spec = Window.partitionBy(*keys).orderBy("epoch_s", "seq")
    expected = skewed.withColumns(build_lag_lead_columns(window_spec)).select(
        "*",
        F.row_number().over(window_spec),
        F.sum(value).over(window_spec.rowsBetween(Window.unboundedPreceding, -1)),
        F.min(value * F.col("seq")).over(
            window_spec.rowsBetween(1, Window.unboundedFollowing)
        ),
    )
    assert timeline.hot_keys
    assert values(timeline.rows) == values(expected)


def test_hot_key_window_partitions_stay_small_despite_timestamp_ties(
    skewed, split_hot_keys
):
    def count_partition_rows(window_spec):
        unbounded_window = window_spec.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {"size": F.count("*").over(unbounded_window)}

    assert (
        max(
            values(
                Timeline.of(skewed, ["key"]).nearby(count_partition_rows).rows, "size"
            )
        )
        <= skewed.count() / 16
    )


def test_uniform_keys_require_single_shuffle(spark):
    df = spark.range(50_000).select(
        (F.col("id") % 1000).alias("key"), F.col("id").alias("seq")
    )
    assert (
        get_physical_plan(
            Timeline.of(df, ["key"], ["seq"]).running(place=running_row_number()).rows
        ).count("Exchange")
        == 1
    )


def test_sampling_detects_hot_key_and_salting_reduces_skew(spark):
    df = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key"), "id"
    )
    hot_keys = HotKeys.find(df, ["key"])
    assert values(df.where(hot_keys.is_hot()).select("key").distinct(), "key") == [-1]
    assert (
        hot_keys.salted(df)
        .groupBy("key", SALT_COL)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 300_000 / 16
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, skewed, split_hot_keys, how):
    lookup_df = make_df(
        spark,
        [(1, "hot"), (5, "cold"), (None, "null"), (99, "unused")],
        key="int",
        name="string",
    )
    assert values(salted_lookup_join(skewed, lookup_df, ["key"], how)) == values(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(("size", "slide"), [(10, 10), (6, 2), (21, 7)])
def test_window_counts_match_native_time_windows(skewed, size, slide):
    window = F.window(
        F.timestamp_seconds("epoch_s"), f"{size} seconds", f"{slide} seconds"
    )
    expected = (
        skewed.groupBy(window, "key")
        .count()
        .select(F.unix_seconds("window.end"), "key", "count")
    )
    assert values(
        count_per_window(skewed, SlidingWindows(size, slide), ["key"])
    ) == values(expected)


@pytest.mark.parametrize(("size", "slide"), [(10, 3), (10, 0), (5, 10), (-4, -2)])
def test_window_size_must_be_positive_multiple_of_slide(size, slide):
    with pytest.raises(ValueError, match="multiple of the slide"):
        SlidingWindows(size, slide)


def test_top_per_window_matches_brute_force_ranking(skewed):
    windows = SlidingWindows(40, 1)
    df = skewed.dropna(subset="key")
    counts = Counter(
        (end, key)
        for key, time in values(df, "key", "epoch_s")
        for end in range(time + 1, time + 41)
    )
    entries_by_window = brute_force.group_by_key(
        (end, (-cnt, key)) for (end, key), cnt in counts.items()
    )
    expected = [
        (end, rank_no, key, -neg_cnt)
        for end in sorted(entries_by_window)
        for rank_no, (neg_cnt, key) in enumerate(
            sorted(entries_by_window[end])[:3], start=1
        )
    ]
    totals = window_totals(with_span(df, windows), windows, ["key"], cnt=F.count("*"))
    assert values(ranking.top_per_window(totals, windows, "key", "cnt", 3)) == expected


def test_top_n_uses_window_group_limit_or_falls_back_to_salting(spark, skewed):
    repartitioned = skewed.repartition(4)
    group_limited = ranking.top_n(repartitioned, ["key"], ["seq"], 20)
    assert "row_number(), 20, Partial" in get_physical_plan(group_limited)
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "10"}
    ):
        assert values(ranking.top_n(repartitioned, ["key"], ["seq"], 20)) == values(
            group_limited
        )


@pytest.mark.parametrize(
    ("length", "block"), [(1, 1), (3, 3), (3, 7), (10, 25), (10, None)]
)
@pytest.mark.parametrize("links_per_chain", [4, 256])
def test_sessionization_matches_brute_force_across_block_boundaries(
    spark, monkeypatch, length, block, links_per_chain
):
    monkeypatch.setattr("shoplens.operators.episodes._LINKS_PER_CHAIN", links_per_chain)
    rng = random.Random(length)
    times_by_key = {
        key: rng.sample(range(-150, 150), count)
        for key, count in enumerate([300, 200, 100, 30, 5, 1])
    }
    df = make_df(
        spark,
        [(key, time) for key in times_by_key for time in times_by_key[key]],
        key="int",
        epoch_s="bigint",
    )
    expected = [
        (key, *row)
        for key in times_by_key
        for row in brute_force.assign_session_starts(times_by_key[key], length)
    ]
    assert values(with_episode_start(df, ["key"], length, block)) == expected


def test_connected_components_with_long_chain_hub_self_loop_and_duplicate_edge(
    spark, split_hot_keys
):
    chain_nodes = random.Random(5).sample(range(-100, 100), 200)
    hub_edges = [(900, leaf) for leaf in range(500, 700)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *hub_edges,
        (2000, 2000),
        (7000, 7001),
        (7001, 7000),
    ]
    expected = sorted(
        (node, min(nodes))
        for nodes in brute_force.components(edges)
        for node in nodes - {min(nodes)}
    )
    assert (
        values(
            graphs.find_connected_components(
                make_df(spark, edges, one="bigint", other="bigint")
            )
        )
        == expected
    )


def test_bipartite_core_iteratively_prunes_low_degree_nodes(spark, split_hot_keys):
    core_edges = [(left, right) for left in (1, 2) for right in (1, 2)]
    tail_edges = [(3, 2), (3, 3), (4, 3), (4, 4), (5, 4)]
    edges_df = make_df(spark, core_edges + tail_edges, user="int", ad="int")
    assert (
        values(graphs.find_bipartite_core(edges_df, "user", "ad", 2, 2), "user", "ad")
        == core_edges
    )
    assert graphs.find_bipartite_core(edges_df, "user", "ad", 3, 2).isEmpty()


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_page_rank_with_hub_and_dangling_nodes(spark, split_hot_keys, iterations):
    edges = [("hub", f"leaf {i}", 0.05) for i in range(20)]
    edges += [("leaf 0", "hub", 0.75), ("leaf 0", "", 0.25), ("unreached", "hub", 1.0)]
    scores = graphs.page_rank(
        spark.createDataFrame(edges, ["source", "target", "share"]), iterations, 0.85
    )
    assert dict(values(scores)) == pytest.approx(
        brute_force.page_rank(edges, iterations, 0.85), rel=1e-12
    )


@pytest.mark.parametrize(
    ("bits", "multiplier"), [(2**29, 61), (64, 61), (1_000_003, 31), (2**52, 2**40 + 1)]
)
def test_visitor_bit_index_matches_polynomial_hash(spark, bits, multiplier):
    def compute_polynomial_hash(user_id):
        hash_value = 0
        for char in str(user_id):
            hash_value = (hash_value * multiplier + ord(char)) % bits
        return hash_value

    user_ids = [-(2**63), -1, 0, 12, 543_210, 2**63 - 1]
    hashed = make_df(
        spark, [(user_id,) for user_id in user_ids], user_id="bigint"
    ).select("*", visitor_bit_index(bits, multiplier))
    assert values(hashed) == [
        (user_id, compute_polynomial_hash(user_id)) for user_id in user_ids
    ]


def test_timestamps_are_floored_and_ignore_session_time_zone(spark):
    timestamps_ms = [-1, 57_599_999, 57_600_000, 1_741_487_400_000, 4_102_444_800_000]
    df = make_df(spark, [(epoch_ms,) for epoch_ms in timestamps_ms], epoch_ms="bigint")
    formatted = df.select(to_epoch_seconds().alias("epoch_s")).select(
        "*", local_day().cast("string"), format_utc_timestamp("epoch_s")
    )
    assert values(formatted) == [
        (-1, "1970-01-01", "1969-12-31 23:59:59.0"),
        (57_599, "1970-01-01", "1970-01-01 15:59:59.0"),
        (57_600, "1970-01-02", "1970-01-01 16:00:00.0"),
        (1_741_487_400, "2025-03-09", "2025-03-09 02:30:00.0"),
        (4_102_444_800, "2100-01-01", "2100-01-01 00:00:00.0"),
    ]
