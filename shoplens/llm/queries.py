"""Predefined corpus queries. Each applies one operator to an entire stored table and returns a summary per row."""

import hashlib
import itertools
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoplens.llm.chat import (
    END,
    START,
    format_chats,
    extract_trained_text,
    parse_turns,
    parse_part_turns,
)
from shoplens.llm.columns import (
    DOC_KEY,
    split_on_whitespace,
    doc_key,
    let,
    text_or_empty,
)
from shoplens.llm.decontamination import find_benchmark_leaks
from shoplens.llm.hard_negatives import mine_hard_negatives
from shoplens.llm.language import LanguageModel, count_grams, identify_language
from shoplens.llm.license_templates import BASE_PHRASES
from shoplens.llm.licenses import find_license_spans, split_license_words
from shoplens.llm.line_dedup import drop_common_lines
from shoplens.llm.packing import pack_documents
from shoplens.llm.phrases import mine_collocations
from shoplens.llm.quality import judge_quality
from shoplens.llm.sharding import assign_shards
from shoplens.llm.simhash import near_duplicate_groups
from shoplens.llm.substring_dedup import remove_repeats
from shoplens.llm.window_dedup import remove_repeated_windows
from shoplens.operators.skew import HotKeys
from shoplens.storage import materialize

NUM_SHARDS = 24
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def is_held_out() -> Column:
    """Flag the third of documents held out from language model training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_language_model(docs: DataFrame) -> LanguageModel:
    return LanguageModel(count_grams(docs.where(~is_held_out())))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, base phrase positions and highest match coverage as ``score``."""
    docs = read_table(spark, data_dir)
    is_base = F.col("template").isin([phrase.name for phrase in BASE_PHRASES])
    match_stats = (
        find_license_spans(docs)
        .groupBy(DOC_KEY)
        .agg(
            F.count_if(is_base).alias("n_base"),
            F.min(F.when(is_base, F.col("start_word"))).alias("first_word"),
            F.max(F.when(is_base, F.col("start_word"))).alias("last_word"),
            F.array_join(
                F.sort_array(F.collect_set(F.when(is_base, F.col("label")))), ","
            ).alias("base_labels"),
            F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
            F.max("coverage").alias("score"),
        )
    )
    word_counts = docs.select(
        doc_key(),
        "doc_id",
        F.size(split_license_words(text_or_empty())).cast("long").alias("n_words"),
    )
    return (
        word_counts.join(match_stats, DOC_KEY, "left")
        .drop(DOC_KEY)
        .fillna(dict(n_base=0, base_labels="", labels="", score=0.0))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark questions and maximum coverage."""
    docs = read_table(spark, data_dir)
    leak_stats = (
        find_benchmark_leaks(docs, read_table(spark, data_dir, "benchmark"))
        .groupBy(DOC_KEY)
        .agg(
            F.count("*").alias("n_items"),
            F.count_if(F.col("changed_slots") > 0).alias("n_reparameterised"),
            F.max("coverage").alias("coverage"),
        )
    )
    report = docs.select(doc_key()).join(leak_stats, DOC_KEY, "left").fillna(0)
    return report.select(
        f"{DOC_KEY}.doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        *leak_stats.columns[1:],
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by at least ten documents and return line counts and a hash of the remaining text."""
    deduplicated = drop_common_lines(read_table(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, whether it is too short or repetitive, and whether it passes all rules."""
    counts = F.col("quality.counts")
    base_failed = (counts["n_words"] < 20) | (
        100 * counts["n_repeat_words"] > 30 * counts["n_words"]
    )
    return judge_quality(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            counts[name].alias(name)
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ),
        base_failed.alias("base_failed"),
        (~base_failed & F.col("quality.kept")).alias("kept"),
        F.array_join("quality.failed", ",").alias("failed_rules"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using a model trained on those that are not held out."""
    docs = read_table(spark, data_dir)
    predictions = identify_language(docs, train_language_model(docs))
    return predictions.select("doc_id", is_held_out().alias("held_out"), "language.*")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 1,024 tokens and return the position of each piece."""
    return compute_piece_digests(
        pack_documents(read_table(spark, data_dir), default_tokenizer_path())
    ).drop("ids")


def compute_piece_digests(pieces: DataFrame) -> DataFrame:
    """Return the packed pieces with a checksum of their token ids."""
    placement_cols = ("doc_tokens", "sequence_id", "offset", "tier", "step_id", "rank")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        *placement_cols,
        "ids",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    fingerprint_hex = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return near_duplicate_groups(read_table(spark, data_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation as training text with a loss mask."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def compute_chat_digests(turns: DataFrame, gathered_bytes: int = 1 << 20) -> DataFrame:
    """Format conversations, then parse the turns and trained text from the output and hash them.

    Spark's SHA-256 needs its input as one value, so conversations of up to about ``gathered_bytes`` are reassembled in
    memory. Larger ones are hashed incrementally and never fully held in memory. Both paths give the same result.
    """
    turns = turns.select(
        "conv_id", "turn", "role", "text", F.struct("conv_id").alias("chat")
    )
    turn_bytes = F.octet_length(F.concat_ws("\n", "role", "text")) + len(START + END)
    large_chats = (
        turns.groupBy("chat")
        .agg(F.sum(turn_bytes).alias("size"))
        .where(F.col("size") > gathered_bytes)
    )
    large_chats = materialize(large_chats.select("chat"))
    if large_chats.isEmpty():
        return _compute_digests_in_memory(turns)
    hot_keys = HotKeys.find(turns, ["chat"])
    small_digests = _compute_digests_in_memory(
        hot_keys.join(turns, large_chats, "anti")
    )
    return small_digests.unionByName(
        _compute_digests_incrementally(
            hot_keys.join(turns, large_chats, "semi"), small_digests.schema
        )
    )


def _compute_digests_incrementally(turns: DataFrame, schema: StructType) -> DataFrame:
    """Hash each conversation part by part. Formatting and parsing run in parallel; only hashing is sequential."""
    arrow_schema = to_arrow_schema(schema)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for conv_id, parts in itertools.groupby(
            records, lambda record: record["conv_id"]
        ):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            role = None
            n_turns = loss_chars = length = 0
            for part in parts:
                for turn in part["turns"]:
                    role = role if turn["role"] is None else turn["role"]
                    turns_hash.update(b"%b\n%b\n" % (role, turn["text"]))
                loss_hash.update(part["loss"])
                n_turns += len(part["turns"])
                loss_chars += part["loss_chars"]
                length += part["length"]
            values = (
                conv_id,
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                length,
            )
            yield pa.record_batch([[value] for value in values], schema=arrow_schema)

    trained_text = extract_trained_text(F.col("text"), F.col("loss_spans"))
    parsed_parts = format_chats(turns).select(
        "conv_id",
        "part",
        parse_part_turns(F.col("text"))
        .cast("array<struct<role: binary, text: binary>>")
        .alias("turns"),
        trained_text.cast("binary").alias("loss"),
        F.length(trained_text).alias("loss_chars"),
        F.length("text").alias("length"),
    )
    return (
        parsed_parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(hash_partition, schema)
    )


def _compute_digests_in_memory(turns: DataFrame) -> DataFrame:
    record = F.struct("part", "text", "loss_spans")
    is_single_part = F.col("is_whole")
    chats = format_chats(turns).select(
        "conv_id",
        F.when(is_single_part, _chat_digest(F.array(record))).alias("digest"),
        F.when(~is_single_part, record).alias("record"),
    )
    digest = F.coalesce(
        F.first("digest"), _chat_digest(F.sort_array(F.collect_list("record")))
    )
    return (
        chats.groupBy("conv_id")
        .agg(digest.alias("digest"))
        .select("conv_id", "digest.*")
    )


def _chat_digest(records: Column) -> Column:
    def parse_parts(parts: Column) -> Column:
        text = F.concat_ws("", parts["text"])
        trained_text = F.concat_ws(
            "",
            F.transform(
                parts,
                lambda part: extract_trained_text(part["text"], part["loss_spans"]),
            ),
        )
        return F.struct(
            parse_turns(text).alias("turns"),
            trained_text.alias("loss"),
            F.length(text).alias("length"),
        )

    def build_digest(chat: Column) -> Column:
        serialized_turns = F.transform(
            chat["turns"],
            lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
        )
        return F.struct(
            F.size(chat["turns"]).cast("long").alias("n_turns"),
            F.sha2(F.concat_ws("", serialized_turns), 256).alias("turns_sha256"),
            F.length(chat["loss"]).cast("long").alias("loss_chars"),
            F.sha2(chat["loss"], 256).alias("loss_sha256"),
            chat["length"].cast("long").alias("formatted_chars"),
        )

    return let(let(records, parse_parts), build_digest)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 size-balanced shards and return each one's position and post-shuffle text checksum."""
    sharded = assign_shards(
        read_table(spark, data_dir).select("doc_id", "text"), NUM_SHARDS
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        F.crc32(text_or_empty()).alias("text_crc32"),
        balance_metric,
        "shard",
        "slot",
        grown_shard,
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document and return counts and a hash of the remaining bytes."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_repeats(read_table(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word windows found earlier in the corpus and return counts and a hash of the remaining words."""
    n_removed = F.aggregate(
        "repeats.n_words", F.lit(0).cast("long"), lambda acc, n_words: acc + n_words
    )
    deduplicated = remove_repeated_windows(read_table(spark, data_dir)).select(
        "doc_id",
        n_removed.alias("n_removed"),
        split_on_whitespace(F.col("kept_text")).alias("kept"),
    )
    n_words = F.size("kept") + F.col("n_removed")
    digest = F.sha2(F.concat_ws(" ", "kept"), 256)
    return deduplicated.select(
        "doc_id", n_words.alias("n_words"), "n_removed", digest.alias("kept_sha256")
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, with the phrase count ``a`` and the counts of both parts."""
    short_names = dict(count="a", left_count="l", right_count="r", total_words="n")
    return mine_collocations(read_table(spark, data_dir)).withColumnsRenamed(
        short_names
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine up to five hard negatives for each of the top five positives of every hundredth embedding."""
    return mine_hard_negatives(read_table(spark, data_dir, "embeddings"), is_anchor())


def is_anchor() -> Column:
    return F.col("vec_id") % 100 == 0
