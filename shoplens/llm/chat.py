"""Format conversations as training text with a loss mask, and parse them back, using only native Spark expressions.

Consecutive turns with the same role are merged into one message::

    <|im_start|>user
    first turn<|im_break|>second turn<|im_end|>

Every control marker begins with ``<|``. Roles and texts are escaped by inserting a backslash between those two
characters (one more if some are already there). This prevents marker injection and leaves all other text unchanged.
"""

import re

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from shoplens.llm.columns import let, text_or_empty
from shoplens.operators.skew import HotKeys
from shoplens.operators.timeline import Timeline, running_row_number
from shoplens.storage import materialize

START = "<|im_start|>"
BREAK = "<|im_break|>"
END = "<|im_end|>\n"
_NEWLINE_IN_ROLE = "<|newline|>"
_MAX_TIES_PER_RECORD = 256


def format_chats(
    turns: DataFrame, trained_role: str = "assistant", turns_per_record: int = 256
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as records of ``text`` and ``loss_spans``.

    Each record covers ``turns_per_record`` consecutive turn numbers, so very long conversations are split across tasks.
    Records include ``conv_id``, a ``part`` number and an ``is_whole`` flag. Concatenating the parts gives the same text
    regardless of the split points. ``loss_spans`` holds the ``start`` (zero-based, within the record) and ``length``,
    in code points, of each text from ``trained_role``.

    Null roles and texts are treated as empty, null turn numbers form a part that sorts first, and rows with a null
    ``conv_id`` form one conversation. Ties on turn number are broken by role and text; if ties would make a record too
    large, the conversation is split by row position instead. Duplicate rows are each rendered, other columns are
    ignored, and empty input returns no rows.
    """
    record_key = F.struct(
        "conv_id", F.floor(F.col("turn") / turns_per_record).alias("part")
    ).alias("record")
    turns = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    turns = _renumber_tied_turns(turns, record_key, turns_per_record).select(
        record_key, "turn", "role", "text"
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return (
        turns.groupBy("record")
        .agg(_merge_turns_into_messages(sorted_turns).alias("messages"))
        .join(_find_message_continuations(turns).hint("shuffle_hash"), "record", "left")
        .withColumn(
            "pieces", _render_segments(F.col("messages"), F.col("seam"), trained_role)
        )
        .select(
            "record.*",
            F.col("seam").isNull().alias("is_whole"),
            F.concat_ws("", "pieces.text").alias("text"),
            _compute_loss_spans(F.col("pieces")).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into the original ``role`` and ``text`` of each turn."""

    def parse_message(message: Column) -> Column:
        role = unescape(F.replace(message[0], F.lit(_NEWLINE_IN_ROLE), F.lit("\n")))
        texts = F.split(F.substring_index(message[1], END, 1), re.escape(BREAK))
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    messages = F.array_remove(F.split(formatted, re.escape(START)), "")
    return F.flatten(
        F.transform(
            messages, lambda message: let(F.split(message, "\n", 2), parse_message)
        )
    )


def parse_part_turns(formatted: Column) -> Column:
    """Like ``parse_turns``, for a single part. Turns of a message that began in an earlier part have a null role."""
    terminated = F.regexp_replace(formatted, rf"{re.escape(BREAK)}\z", END)
    prefix = F.substring_index(terminated, START, 1)
    continued_turns = parse_turns(
        F.when(prefix == "", "").otherwise(F.concat(F.lit(f"{START}\n"), prefix))
    )
    return F.concat(
        F.transform(
            continued_turns,
            lambda turn: turn.withField("role", F.lit(None).cast("string")),
        ),
        parse_turns(F.substr(terminated, F.length(prefix) + 1)),
    )


def extract_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """Unescape and concatenate the text covered by the loss mask."""
    texts = F.transform(
        loss_spans,
        lambda span: unescape(
            F.substring(formatted, span["start"] + 1, span["length"])
        ),
    )
    return F.concat_ws("", texts)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def _renumber_tied_turns(
    turns: DataFrame, record_key: Column, turns_per_record: int
) -> DataFrame:
    """Renumber turns from 0, preserving order, in conversations with too many tied turn numbers."""
    chat_key = F.struct("conv_id").alias("chat")
    columns = turns.columns
    record_sizes = turns.groupBy(chat_key, record_key).count()
    skewed_chats = materialize(
        record_sizes.where(F.col("count") > turns_per_record + _MAX_TIES_PER_RECORD)
        .select("chat")
        .distinct()
    )
    if skewed_chats.isEmpty():
        return turns
    turns = turns.withColumns(
        {
            "chat": chat_key,
            "is_numbered": F.isnotnull("turn"),
            "number": F.zeroifnull("turn"),
        }
    )
    hot_keys = HotKeys.find(turns, ["chat"])
    tied = materialize(
        hot_keys.join(turns, skewed_chats, "semi").withColumn(
            "copy", F.monotonically_increasing_id()
        )
    )
    ordered = Timeline.of(
        tied, ["chat"], ["is_numbered", "number", "role", "text", "copy"]
    ).running(place=running_row_number())
    renumbered = materialize(
        ordered.rows.withColumn("turn", F.col("place") - 1).select(columns)
    )
    return hot_keys.join(turns, skewed_chats, "anti").select(columns).union(renumbered)


def _find_message_continuations(turns: DataFrame) -> DataFrame:
    """For records with neighbours, flag whether a message continues across either boundary. No text is read."""

    def continuation_flags(window: WindowSpec) -> dict[str, Column]:
        from_previous = F.col("first_role") == F.lag("last_role").over(window)
        into_next = F.col("last_role") == F.lead("first_role").over(window)
        return {
            "seam": F.struct(
                from_previous.alias("runs_in"), into_next.alias("runs_out")
            )
        }

    turn_role = F.struct("turn", "role")
    boundary_roles = turns.groupBy("record").agg(
        F.min(turn_role)["role"].alias("first_role"),
        F.max(turn_role)["role"].alias("last_role"),
    )
    keyed = boundary_roles.select(
        "*",
        "record.conv_id",
        F.coalesce("record.part", F.lit(-(1 << 63))).alias("place"),
    )
    flagged = (
        Timeline.of(materialize(keyed), ["conv_id"], ["place"])
        .nearby(continuation_flags, behind=1, ahead=1)
        .rows
    )
    return flagged.where(
        F.coalesce("seam.runs_in", "seam.runs_out").isNotNull()
    ).select("record", "seam")


def _merge_turns_into_messages(turns: Column) -> Column:
    """Merge consecutive turns with the same role into messages of ``role`` and ``texts``. Turns must be sorted."""

    def append_turn(messages: Column, turn: Column) -> Column:
        def build_message(texts: Column) -> Column:
            return F.array(F.struct(turn["role"].alias("role"), texts.alias("texts")))

        last = F.try_element_at(messages, F.lit(-1))
        text = F.array(turn["text"])
        merged = F.concat(
            F.slice(messages, 1, F.size(messages) - 1),
            build_message(F.concat(last["texts"], text)),
        )
        return F.when(last["role"] == turn["role"], merged).otherwise(
            F.concat(messages, build_message(text))
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _render_segments(
    messages: Column, continuation: Column, trained_role: str
) -> Column:
    """Return the markers and escaped texts in order, each with a ``trained`` flag."""

    def build_segment(text: Column, trained: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(trained).alias("trained"))

    def render_message(message: Column, position: Column) -> Column:
        from_previous = continuation["runs_in"] & (position == 0)
        into_next = continuation["runs_out"] & (position + 1 == F.size(messages))

        def with_marker(text: Column, index: Column) -> Column:
            marker = F.when(
                into_next | (index + 1 < F.size(message["texts"])), BREAK
            ).otherwise(END)
            return F.array(
                build_segment(escape(text), message["role"] == trained_role),
                build_segment(marker),
            )

        role = F.replace(escape(message["role"]), F.lit("\n"), F.lit(_NEWLINE_IN_ROLE))
        header = build_segment(
            F.when(from_previous, "").otherwise(
                F.concat(F.lit(START), role, F.lit("\n"))
            )
        )
        return F.concat(
            F.array(header), F.flatten(F.transform(message["texts"], with_marker))
        )

    return F.flatten(F.transform(messages, render_message))


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        length = F.length(segment["text"])
        span = F.array(F.struct(acc["position"].alias("start"), length.alias("length")))
        spans = F.when(segment["trained"], F.concat(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return F.struct(
            (acc["position"] + length).alias("position"), spans.alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    initial = F.struct(F.lit(0).alias("position"), empty_spans.alias("spans"))
    return F.aggregate(segments, initial, accumulate_spans, lambda acc: acc["spans"])
