"""Tests for the size of Arrow batches sent to Python workers. All texts are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("own_limit", [None, 1 << 19])
def test_language_stage_caps_batch_size_and_respects_session_limit(
    spark, tmp_path, own_limit
):
    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    session = spark.newSession()
    if own_limit:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_limit)
    docs_df = session.range(0, 1000, 1, 1).selectExpr(
        "id AS doc_id", "repeat('some words ', 900) AS text", "'en' AS lang"
    )
    filtered_df = corpus_pipeline.filter_by_language(session, docs_df, str(tmp_path))
    row_count, max_batch_bytes = (
        filtered_df.select(batch_bytes("text").alias("size"))
        .agg(F.count("*"), F.max("size"))
        .first()
    )
    assert row_count == 1000
    assert max_batch_bytes < 1.1 * (own_limit or 2 << 20)
