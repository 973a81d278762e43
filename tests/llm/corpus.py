"""Small synthetic corpora with edge-case rows, and helpers for comparing results."""

import random
import string
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(dict(doc_id=pa.int64(), text=pa.string(), lang=pa.string()))

# Extra columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "doc_key position gram template label line line_hash kept_lines n_lines n_dropped quality language leaks pool "
    "fingerprint hashes order key_range size shard slot start home version group removed_spans kept_bytes score count"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def generate_text(seed, n_words, alphabet="abcdefghilmnoprstué"):
    """Generate random words. Texts from different seeds share no long word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(n_words)
    )


def make_edge_case_rows():
    """Return rows with null, empty, blank and very long texts, null and extreme ids, and duplicate rows and ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c\n"),
        (9004, "İSTANBUL ÄÖ ß 漢字 🙂 \x00 \x1f\x85 <|endoftext|>  x \n\n y's"),
        (9005, generate_text("long", 40_000)),
        (9006, generate_text("twice", 60)),
        (9006, generate_text("twice", 60)),
        (9007, generate_text("one text", 60)),
        (9007, generate_text("another text", 70)),
        (None, generate_text("no id", 60)),
        (None, None),
        (-(2**63), "one"),
        (2**63 - 1, "Two words"),
    ]


def make_documents_table(rows):
    """Build an Arrow table from ``(doc_id, text[, lang])`` rows and append ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return table


def make_documents_df(spark, rows):
    return spark.createDataFrame(make_documents_table(rows))


def write_tables(data_dir, rows, questions=()):
    pq.write_table(make_documents_table(rows), data_dir / "documents.parquet")
    items = {
        "item_id": pa.array(range(len(questions)), pa.int64()),
        "text": pa.array(questions, pa.string()),
    }
    pq.write_table(pa.table(items), data_dir / "benchmark.parquet")
    return str(data_dir)


def read_stored_rows(data_dir, table_name="documents", columns=("doc_id", "text")):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(result_df, columns, expected):
    actual = Counter(map(tuple, result_df.select(columns.split()).collect()))
    expected = Counter(expected)
    assert (actual - expected, expected - actual) == ({}, {})
