"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the directory containing the tables. Its result is
checkpointed to shared storage before the next stage starts, so losing an executor recomputes at most part of one stage.

All stages process texts without truncation and return empty output for empty input. All but the last preserve the
input columns; extra columns pass through unchanged, regardless of their names or null values.

Stages that run Python set an Arrow batch size limit in bytes unless the session already has one. Because results are
lazy, the limit stays set after calling a stage on its own; :func:`run` restores the original setting.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.columns import quote_column_names
from shoplens.llm.decontamination import drop_contaminated
from shoplens.llm.language import LanguageModel, filter_identified_docs
from shoplens.llm.line_dedup import drop_common_lines
from shoplens.llm.packing import pack_documents
from shoplens.llm.queries import (
    default_tokenizer_path,
    train_language_model,
    compute_piece_digests,
    read_table,
)
from shoplens.llm.simhash import drop_near_duplicates
from shoplens.session import session_settings
from shoplens.storage import IterationCheckpointer, exists

# Each running task holds several off-heap copies of a batch, some in the JVM and some in its Python worker.
ARROW_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the corpus's labelled languages.

    Null texts, texts without letters and texts where two languages tie are dropped. Documents without ``lang`` are
    excluded from training but still classified, and duplicate rows get the same result. If ``sf_dir`` contains a
    ``language_model`` table, as produced by ``count_grams``, it is used instead of the labels. Raises an error if
    there are texts but neither labels nor a model.
    """
    spark.conf.set(ARROW_BATCH_LIMIT, _get_arrow_batch_limit(spark))
    if exists(spark, f"{sf_dir}/language_model.parquet"):
        return filter_identified_docs(
            docs, LanguageModel(read_table(spark, sf_dir, "language_model"))
        )
    return filter_identified_docs(docs, train_language_model(docs))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in at least ten documents and recompute ``n_chars``.

    No rows are dropped; a null text, or one with all its lines removed, becomes empty. Rows with the same ``doc_id``,
    including null, count as one document.
    """
    cleaned = drop_common_lines(
        docs.select(
            "doc_id",
            "text",
            F.struct(*quote_column_names(docs.drop("text"))).alias("rest"),
        )
    )
    with_lengths = cleaned.select("rest.*", "text").withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return with_lengths.select(quote_column_names(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` (nulls last) in each cluster of SimHash near-duplicates.

    Ties are broken by a hash of the text, and one copy of identical rows is kept. All texts without words form a
    single cluster.
    """
    spark.conf.set(ARROW_BATCH_LIMIT, _get_arrow_batch_limit(spark))
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark question.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    spark.conf.set(ARROW_BATCH_LIMIT, _get_arrow_batch_limit(spark))
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the remaining documents and pack them as pieces of training sequences.

    A null or empty text yields only the end token. Every row is packed, including duplicates and rows without an id.
    """
    spark.conf.set(ARROW_BATCH_LIMIT, _get_arrow_batch_limit(spark))
    return compute_piece_digests(pack_documents(docs, default_tokenizer_path()))


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed pieces."""
    df = read_table(spark, sf_dir)
    checkpointer = IterationCheckpointer()
    with session_settings(spark, {ARROW_BATCH_LIMIT: _get_arrow_batch_limit(spark)}):
        for _, stage in STAGES:
            df = checkpointer.advance(stage(spark, df, sf_dir))
    return df


def _get_arrow_batch_limit(spark: SparkSession) -> str:
    return spark.conf.get(ARROW_BATCH_LIMIT, str(ARROW_BATCH_BYTES))
