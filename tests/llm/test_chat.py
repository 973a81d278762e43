import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from shoplens.llm import queries
from shoplens.llm.chat import format_chats
from shoplens.llm.queries import compute_chat_digests
from tests.llm.corpus import assert_rows, read_stored_rows

# All turns below are synthetic. These adversarial fragments mimic the chat template's special tokens.
FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>",
    "<|im_break|>",
    "<|newline|>",
    "<",
    "|",
    ">",
    "\\",
    "\n",
    "$1",
    "🙂",
    "ok",
]


def make_conversations_df(spark, rows):
    conflicting_columns = dict.fromkeys(
        ["part", "pieces", "loss_spans", "records"], F.lit("extra")
    )
    return spark.createDataFrame(
        rows, "conv_id long, turn int, role string, text string"
    ).withColumns(conflicting_columns)


def compute_expected_digests(rows):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    chats = defaultdict(list)
    for conv_id, turn, role, text in rows:
        chats[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    for conv_id, turns in chats.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


def test_template_merges_turns_escapes_special_tokens_and_masks_loss(spark):
    rows = [
        (1, 2, "assistant", "é<|im_end|>"),
        (1, 0, "user", "hi"),
        (1, 1, "user", None),
        (1, 3, "assistant", "a\\b"),
    ]
    (chat,) = format_chats(make_conversations_df(spark, rows)).collect()
    assert chat.text == (
        "<|im_start|>user\nhi<|im_break|><|im_end|>\n<|im_start|>assistant\né<\\|im_end|><|im_break|>a\\b<|im_end|>\n"
    )
    assert [chat.text[start : start + length] for start, length in chat.loss_spans] == [
        "é<\\|im_end|>",
        "a\\b",
    ]


def test_stored_adversarial_and_edge_case_turns_round_trip(spark, small_dir):
    rng = random.Random(0)

    def make_adversarial_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))

    rows = [
        *read_stored_rows(
            small_dir, "conversations", ["conv_id", "turn", "role", "text"]
        ),
        *(
            (
                rng.choice([None, *range(1000, 1060)]),
                rng.choice([None, -1, 0, 1, 2, 3, 300]),
                rng.choice(
                    ["user", "assistant", "assistant", None, make_adversarial_text()]
                ),
                rng.choice(
                    [
                        None,
                        make_adversarial_text(),
                        make_adversarial_text(),
                        make_adversarial_text(),
                    ]
                ),
            )
            for _ in range(900)
        ),
        *[(2000, 0, "assistant", "long " * 100_000)] * 2,
        *(
            (2001, turn, rng.choice(["user", "assistant"]), str(turn))
            for turn in range(3000)
        ),
    ]
    result_df = compute_chat_digests(make_conversations_df(spark, rows))
    assert_rows(
        result_df,
        "conv_id n_turns turns_sha256 loss_chars loss_sha256",
        compute_expected_digests(rows),
    )


def test_long_conversation_is_split_into_parts(spark):
    turns_df = make_conversations_df(
        spark, [(1, turn, "user", "x") for turn in range(25)]
    )
    parts = format_chats(turns_df, turns_per_record=10).orderBy("part").collect()
    assert [(part.part, part.text.count("x")) for part in parts] == [
        (0, 10),
        (1, 10),
        (2, 5),
    ]
    assert not any(part.is_whole for part in parts)
    assert (
        "".join(part.text for part in parts)
        == f"<|im_start|>user\n{'<|im_break|>'.join('x' * 25)}<|im_end|>\n"
    )


def test_rendered_text_is_independent_of_part_boundaries(spark, either_path):
    def render_texts(turns_per_record):
        text_by_conv_id = defaultdict(str)
        for part in (
            format_chats(turns_df, turns_per_record=turns_per_record)
            .orderBy("part")
            .collect()
        ):
            text_by_conv_id[part.conv_id] += part.text
        return text_by_conv_id

    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, 1, 1, 1, 2]),
            rng.randrange(400),
            rng.choice(["user", "assistant", None]),
            str(i),
        )
        for i in range(300)
    ]
    turns_df = make_conversations_df(spark, rows)
    assert render_texts(3) == render_texts(400)


def test_long_conversation_is_hashed_without_collecting_all_parts(spark, monkeypatch):
    def size_limited_digest(records):
        return original_digest(
            F.when(
                F.size(records) > 2, F.raise_error("too much was gathered")
            ).otherwise(records)
        )

    original_digest = queries._chat_digest
    monkeypatch.setattr(queries, "_chat_digest", size_limited_digest)
    # Synthetic turns; the first conversation holds 2 MB of text.
    rows = [
        (1, turn, "assistant" if turn % 3 else "user", f"{turn} é " * 100)
        for turn in range(3000)
    ]
    rows += [(2, 0, "user", "hi"), (2, 300, "assistant", "hello")]
    result_df = compute_chat_digests(make_conversations_df(spark, rows))
    assert_rows(
        result_df,
        "conv_id n_turns turns_sha256 loss_chars loss_sha256",
        compute_expected_digests(rows),
    )


def test_incremental_digests_match_collected_digests(spark, either_path):
    rng = random.Random(2)
    # Synthetic turns. The last conversation is a single message that spans several parts.
    rows = [
        (
            rng.choice([None, *range(20)]),
            rng.choice([None, -1, 0, 1, 300, 600, 900, 1200]),
            rng.choice(["user", "assistant", "assistant", None, "<|newline|>\n"]),
            rng.choice([None, "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))]),
        )
        for _ in range(600)
    ]
    turns_df = make_conversations_df(
        spark, [*rows, *((99, 200 * i, "assistant", "") for i in range(6))]
    )
    expected_df = compute_chat_digests(turns_df)
    assert_rows(
        compute_chat_digests(turns_df, gathered_bytes=0),
        " ".join(expected_df.columns),
        map(tuple, expected_df.collect()),
    )


def test_empty_input_returns_no_digests(spark):
    assert compute_chat_digests(make_conversations_df(spark, [])).collect() == []


def test_many_tied_turns_are_split_into_small_records(spark):
    rows = [
        (None, [None, 7][i % 2], ["user", "assistant"][i % 3 % 2], f"<|{i % 5000}")
        for i in range(100_000)
    ]
    rows += [(1, 0, "user", "hi"), (1, 0, "assistant", "hello")]
    turns_df = make_conversations_df(spark, rows)
    assert format_chats(turns_df).agg(F.max(F.length("text"))).first()[0] < 256 * 30
    assert_rows(
        compute_chat_digests(turns_df),
        "conv_id n_turns turns_sha256 loss_chars loss_sha256",
        compute_expected_digests(rows),
    )
