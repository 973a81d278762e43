"""Parse raw text lines into typed rows.

The parsers never raise on malformed input or drop rows. They add the typed columns and a ``reason`` column, which is
null for valid lines and otherwise identifies the parse error.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.times import DAY, HOUR, MINUTE
from shoplens.sources.feeds import DELIMITED_FEEDS, Feed

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Access log fields are separated by single spaces. The time is dd/MM/yyyy:HH:mm:ss and the offset is +HHMM or -HHMM.
_ACCESS_FIELDS = (
    "ip",
    "user_name",
    "unused",
    "local_time",
    "utc_offset",
    "http_method",
    "url",
)
_LOG_TIME_PATTERN = r"\A\d{2}/\d{2}/\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_LOG_OFFSET_PATTERN = r"\A[+-]((0\d|1[0-7])[0-5]\d|1800)\z"


def parse_delimited(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse ``line`` using the comma-separated layout of ``feed``, with no header, quoting or trimming.

    Extra fields are ignored. For malformed lines, ``reason`` is ``too_few_fields`` or ``bad_number``. For
    ``bad_number``, ``field_no`` is the 1-based position of the first invalid numeric field.
    """
    typed_cols = {
        name: _cast_field(F.get("_fields", index), data_type)
        for index, (name, data_type) in enumerate(feed.fields.items())
    }
    parsed = _evaluate_once(
        _split_fields(lines, ",", len(typed_cols)),
        **typed_cols,
        _complete=F.size("_fields") >= len(typed_cols),
    )
    invalid_positions = [
        F.when(F.col(name).isNull(), position)
        for position, (name, data_type) in enumerate(feed.fields.items(), start=1)
        if data_type != "string"
    ]
    field_no = F.when(F.col("_complete"), F.coalesce(*invalid_positions))
    reason = F.when(~F.col("_complete"), "too_few_fields").when(
        field_no.isNotNull(), "bad_number"
    )
    return parsed.withColumns({"reason": reason, "field_no": field_no}).drop(
        "_fields", "_complete"
    )


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Parse ``line`` as an access log entry, deriving ``epoch_ms`` from its local time and UTC offset.

    For malformed lines, ``reason`` is ``too_few_fields``, ``bad_time``, ``bad_offset`` or ``empty_url``.
    """
    fields = {
        name: F.get("_fields", index) for index, name in enumerate(_ACCESS_FIELDS)
    }
    parsed = _evaluate_once(
        _split_fields(lines, " ", len(fields)),
        **{name: fields[name] for name in ("ip", "user_name", "http_method", "url")},
        _local_s=_parse_local_seconds(fields["local_time"]),
        _offset_s=_parse_offset_seconds(fields["utc_offset"]),
    )
    reason = (
        F.when(F.col("url").isNull(), "too_few_fields")
        .when(F.col("_local_s").isNull(), "bad_time")
        .when(F.col("_offset_s").isNull(), "bad_offset")
        .when(F.col("url") == "", "empty_url")
    )
    epoch_ms = (F.col("_local_s") - F.col("_offset_s")) * 1000
    return parsed.withColumns({"epoch_ms": epoch_ms, "reason": reason}).drop(
        "_fields", "_local_s", "_offset_s"
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed rows of a multi-feed table in one pass, using ``feed`` to determine each row's layout."""
    field_count = F.coalesce(
        *(
            F.when(F.col("feed") == layout, len(feed.fields))
            for layout, feed in DELIMITED_FEEDS.items()
        )
    )
    first_invalid_position = F.coalesce(
        *(
            F.when(
                (F.col("feed") == layout)
                & _cast_field(F.get("_fields", index), data_type).isNull(),
                index + 1,
            )
            for layout, feed in DELIMITED_FEEDS.items()
            for index, data_type in enumerate(feed.fields.values())
            if data_type != "string"
        )
    )
    max_field_count = max(len(feed.fields) for feed in DELIMITED_FEEDS.values())
    has_all_fields = F.size("_fields") >= field_count
    validated = _evaluate_once(
        _split_fields(lines, ",", max_field_count),
        field_no=F.when(has_all_fields, first_invalid_position),
    )
    reason = (
        F.when(field_count.isNull(), "unknown_feed")
        .when(~has_all_fields, "too_few_fields")
        .when(F.col("field_no").isNotNull(), "bad_number")
    )
    return filter_malformed(
        validated.select(*lines.columns, reason.alias("reason"), "field_no")
    )


def filter_valid(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def filter_malformed(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull())


def add_line_numbers(lines: DataFrame, first: int = 0) -> DataFrame:
    """Add consecutive ``seq`` numbers to freshly read text lines, ordered by ``file_name`` and position in the file.

    Spark reads file splits in arbitrary order, and ``split_start`` is the byte offset of a line's split. Lines are
    numbered within each split, so only the per-split totals need a global sort.
    """
    split_keys = ["file_name", "split_start"]
    indexed = lines.withColumn("_read_no", F.monotonically_increasing_id())
    preceding_splits = Window.orderBy(*split_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_line_count = F.coalesce(F.sum("_lines").over(preceding_splits), F.lit(0))
    seq_offsets = (
        indexed.groupBy(*split_keys)
        .agg(F.min("_read_no").alias("_lowest"), F.count("*").alias("_lines"))
        .select(*split_keys, (preceding_line_count - F.col("_lowest")).alias("_shift"))
    )
    seq = F.col("_read_no") + F.col("_shift") + first
    return (
        indexed.join(seq_offsets, split_keys)
        .withColumn("seq", seq)
        .drop("split_start", "_read_no", "_shift")
    )


def _split_fields(lines: DataFrame, separator: str, field_count: int) -> DataFrame:
    return _evaluate_once(
        lines,
        _fields=F.split(F.coalesce("line", F.lit("")), separator, field_count + 1),
    )


def _evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so that predicate pushdown does not duplicate their expensive expressions."""
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )


def _cast_field(text: Column, data_type: str) -> Column:
    return (
        text
        if data_type == "string"
        else F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    )


def _parse_two_digits(text: Column, position: int) -> Column:
    return F.substring(text, position, 2).try_cast("long")


def _parse_local_seconds(text: Column) -> Column:
    day = F.substring(text, 1, 2)
    month = F.substring(text, 4, 2)
    year = F.substring(text, 7, 4)
    day_start_s = (
        F.unix_date(F.concat_ws("-", year, month, day).try_cast("date")).cast("long")
        * DAY
    )
    time_of_day_s = (
        _parse_two_digits(text, 12) * HOUR
        + _parse_two_digits(text, 15) * MINUTE
        + _parse_two_digits(text, 18)
    )
    return F.when(text.rlike(_LOG_TIME_PATTERN), day_start_s + time_of_day_s)


def _parse_offset_seconds(text: Column) -> Column:
    sign = F.when(text.startswith("-"), -1).otherwise(1)
    return F.when(
        text.rlike(_LOG_OFFSET_PATTERN),
        sign
        * (_parse_two_digits(text, 2) * HOUR + _parse_two_digits(text, 4) * MINUTE),
    )
