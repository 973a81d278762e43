"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.storage import materialize

# Computed and stored keys must have identical types: casting a join key would hide its partitioning from later steps.
_DOC_KEY_TYPE = "struct<doc_id: long, text_hash: long>"
DOC_KEY = "doc_key"
DOC_KEY_FIELD = f"{DOC_KEY} {_DOC_KEY_TYPE}"

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

_DUPLICATE_SKEW_THRESHOLD = 16


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def doc_key() -> Column:
    """Build a join key that identifies a document even if its id is null or shared with a different text."""
    return F.struct("doc_id", F.xxhash64("text")).cast(_DOC_KEY_TYPE).alias(DOC_KEY)


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def quote_column_names(df: DataFrame) -> list[str]:
    """Return all column names, quoted so that dots and backticks are treated literally."""
    return [f"`{name.replace('`', '``')}`" for name in df.columns]


def with_duplicate_salt(docs: DataFrame, salt_col: str) -> DataFrame:
    """Add a salt column for spreading duplicate rows across partitions. It is null unless some ``doc_id`` is skewed."""
    if (
        docs.groupBy("doc_id")
        .count()
        .where(F.col("count") > _DUPLICATE_SKEW_THRESHOLD)
        .isEmpty()
    ):
        return docs.withColumn(salt_col, F.lit(None).cast("long"))
    return materialize(docs.withColumn(salt_col, F.monotonically_increasing_id()))


def join_on_doc_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``results``, which must have at most one row per ``doc_key``."""
    join_key = unused_column_name(docs, DOC_KEY)
    keyed_docs = docs.withColumn(join_key, doc_key()).drop(
        *(name for name in results.columns if name != DOC_KEY)
    )
    return keyed_docs.join(
        results.withColumnRenamed(DOC_KEY, join_key), join_key, "left"
    ).drop(join_key)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would re-evaluate it per element in an array lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def shingles(words: Column, size: int) -> Column:
    """Return all n-grams of ``size`` words, joined by spaces, or an empty array if there are too few words."""

    def build_ngrams(tokens: Column) -> Column:
        start_tokens = F.slice(
            tokens, 1, F.greatest(F.size(tokens) - (size - 1), F.lit(0))
        )
        return F.transform(
            start_tokens,
            lambda _, index: F.concat_ws(" ", F.slice(tokens, index + 1, size)),
        )

    return let(words, build_ngrams)
