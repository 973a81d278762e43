import random
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplens.llm import queries
from shoplens.llm.queries import document_shards
from shoplens.llm.sharding import assign_shards, find_splitters, write_shards
from tests.llm.corpus import (
    assert_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    write_tables,
)


def collect_shard_bytes(sharded_df):
    """Return the total bytes of each non-empty shard, asserting that its slots are contiguous from zero."""
    rows_by_shard = defaultdict(list)
    for row in sharded_df.select("shard", "slot", "size").collect():
        rows_by_shard[row.shard].append(row)
    for rows in rows_by_shard.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return {
        shard: sum(row.size for row in rows) for shard, rows in rows_by_shard.items()
    }


def test_stored_documents_fill_all_shards_evenly(spark, small_dir):
    sizes = collect_shard_bytes(document_shards(spark, small_dir))
    max_doc_size = max(
        len(text.encode()) + 8 for _, text in read_stored_rows(small_dir)
    )
    assert sorted(sizes) == list(range(24))
    assert all(
        abs(size - sum(sizes.values()) / 24) <= max_doc_size for size in sizes.values()
    )


def test_assigns_slot_to_every_edge_case_row(spark, tmp_path):
    result = document_shards(spark, write_tables(tmp_path, make_edge_case_rows()))
    encoded_rows = [
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_rows()
    ]
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded_rows
    ]
    assert_rows(result, "doc_id size text_crc32 law grown_shard", expected)
    assert set(collect_shard_bytes(result)) <= set(range(24))


def test_checksum_is_computed_after_sharding(spark, tmp_path, monkeypatch):
    # Simulate text corruption during sharding.
    def assign_shards_with_corruption(docs, shards):
        return assign_shards(docs, shards).withColumn("text", F.reverse("text"))

    monkeypatch.setattr(queries, "assign_shards", assign_shards_with_corruption)
    result = document_shards(spark, write_tables(tmp_path, [(1, "abc"), (2, "de")]))
    assert_rows(
        result, "doc_id text_crc32", [(1, zlib.crc32(b"cba")), (2, zlib.crc32(b"ed"))]
    )


@pytest.mark.parametrize("shards", [1, 3, 10])
def test_distributes_duplicate_texts_across_shards(spark, shards):
    rows = [(i, generate_text(i if i % 2 else "copy", 10)) for i in range(6000)]
    sizes = collect_shard_bytes(
        assign_shards(make_documents_df(spark, rows), shards, tolerance=0.005)
    )
    assert len(sizes) == shards
    assert all(
        size == pytest.approx(sum(sizes.values()) / shards, rel=0.01)
        for size in sizes.values()
    )


def test_shards_and_slots_follow_custom_sort_key(spark):
    rows = [
        (doc_id, "text") for doc_id in [-(2**63), *range(-50, 50), *[2**63 - 1] * 40]
    ]
    sharded_df = assign_shards(
        make_documents_df(spark, rows), 3, F.col("doc_id")
    ).orderBy("shard", "slot")
    assert [row.doc_id for row in sharded_df.select("doc_id").collect()] == [
        doc_id for doc_id, _ in rows
    ]


def test_writes_all_documents_in_slot_order(spark, tmp_path):
    rows = [(i, generate_text(i, 10)) for i in range(200)]
    path = tmp_path / "shards"
    write_shards(make_documents_df(spark, rows), str(path), 3)
    assert_rows(spark.read.parquet(str(path)), "doc_id text", rows)
    assert len(list(path.glob("shard=*"))) == 3
    for file in path.glob("shard=*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == sorted(slots)


def test_splitters_report_exact_counts(spark):
    rng = random.Random(0)
    rows = [
        (rng.randrange(-(4**power), 4**power), rng.randrange(1, 50))
        for power in range(31)
        for _ in range(60)
    ]
    total_bytes = sum(size for _, size in rows)
    splitters = find_splitters(
        spark.createDataFrame(rows, "key long, size long"), 7, 0.001
    )
    for shard, splitter in enumerate(splitters, 1):
        sizes_below = [size for key, size in rows if key < splitter.key]
        assert (splitter.bytes_below, splitter.rows_below) == (
            sum(sizes_below),
            len(sizes_below),
        )
        assert (
            abs(splitter.bytes_below - total_bytes * shard / 7)
            <= 0.001 * total_bytes + 1
        )


def test_distributes_duplicate_rows_across_shards(spark):
    rows = [(i, f"{i:06}") if i % 2 else (None, "copied") for i in range(24_000)]
    sizes = collect_shard_bytes(assign_shards(make_documents_df(spark, rows), 24))
    assert [sizes[shard] for shard in range(24)] == pytest.approx(
        [14_000] * 24, rel=0.01
    )


def test_shards_match_reference_range_partitioning(spark):
    rows = [(i * 7919 % 1000, "x" * (i % 37)) for i in range(1000)]
    sizes = [len(text) + 8 for _, text in sorted(rows)]
    prefix_sums = [sum(sizes[:i]) for i in range(1001)]
    bounds = [
        min(
            range(1001),
            key=lambda i: abs(prefix_sums[i] - prefix_sums[-1] * shard // 24),
        )
        for shard in range(25)
    ]
    expected = [
        (i, shard, i - bounds[shard])
        for shard in range(24)
        for i in range(bounds[shard], bounds[shard + 1])
    ]
    assert_rows(
        assign_shards(make_documents_df(spark, rows), 24, F.col("doc_id"), tolerance=0),
        "doc_id shard slot",
        expected,
    )
