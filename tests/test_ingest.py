"""Tests for text ingestion. All input lines, including the malformed ones, are synthetic."""

import os

import pytest
from pyspark.sql import functions as F

from shoplens.jobs import ingest, logins, pages, trending
from shoplens.session import session_settings
from shoplens.sources import lines
from shoplens.sources.feeds import BEHAVIOR, BEHAVIOR_TOPIC
from shoplens.sources.streams import Source, from_kafka_records, to_kafka_records
from tests import odd_feeds
from tests.support import FeedDirectory, make_df, values


@pytest.fixture
def text_folder(tmp_path):
    folder = tmp_path / "text"
    folder.mkdir()
    return folder


def make_lines_df(spark, raw_lines):
    return make_df(spark, list(enumerate(raw_lines)), seq="bigint", line="string")


def test_parse_delimited_lines(spark):
    expected = {
        "1,2,3,pv,4": (None, None),
        "+01,-2,003,,4,extra,": (None, None),
        "-9223372036854775808,2,2147483647,pv,4": (None, None),
        "": ("too_few_fields", None),
        None: ("too_few_fields", None),
        "x,2,3,pv": ("too_few_fields", None),
        "1;2;3;pv;4": ("too_few_fields", None),
        "9223372036854775808,x,3,pv,4": ("bad_number", 1),
        '1,"2",3,pv,4': ("bad_number", 2),
        "1,2,2147483648,pv,4": ("bad_number", 3),
        "1,2,3,pv,": ("bad_number", 5),
        "1,2,3,pv, 4": ("bad_number", 5),
        "1,2,3,pv,4\n": ("bad_number", 5),
        "1,2,3,pv,4.0": ("bad_number", 5),
    }
    parsed = lines.parse_delimited(make_lines_df(spark, expected), BEHAVIOR)
    assert {
        line: tuple(error)
        for line, *error in values(parsed, "line", "reason", "field_no")
    } == expected
    assert values(parsed.where("seq = 1"), *BEHAVIOR.fields) == [(1, -2, 3, "", 4)]


def test_parse_access_log_lines(spark):
    expected = {
        "ip - - 01/01/1970:08:00:01 +0800 GET / HTTP/1.1": 1000,
        "ip - - 31/12/1969:20:30:00 -0330 GET /": 0,
        "ip - - 29/02/1972:18:00:00 +1800  /": 789 * 86_400_000,
        "ip - - 01/01/1970:00:00:00 +0000 GET": "too_few_fields",
        "ip\t-\t-\t01/01/1970:00:00:00\t+0000\tGET\t/": "too_few_fields",
        "ip  - - 01/01/1970:00:00:00 +0000 GET /": "bad_time",
        "ip - - 29/02/1970:00:00:00 +0000 GET /": "bad_time",
        "ip - - 01/01/1970:24:00:00 +0000 GET /": "bad_time",
        "ip - - [01/01/1970:00:00:00 +0000] GET /": "bad_time",
        "ip - - 01/01/1970:00:00:00 +1801 GET /": "bad_offset",
        "ip - - 01/01/1970:00:00:00 +0000 GET ": "empty_url",
    }
    parsed = values(
        lines.parse_access_log(make_lines_df(spark, expected)),
        "line",
        "reason",
        "epoch_ms",
    )
    assert {line: reason or epoch_ms for line, reason, epoch_ms in parsed} == expected


def test_loads_files_once_and_quarantines_malformed_lines_with_file_name(
    spark, tmp_path, text_folder
):
    def load():
        return ingest.load_lines(
            spark, Source(str(text_folder), "text"), str(tmp_path / "out"), "receipt"
        )

    (text_folder / "monday.csv").write_text(
        "007,card,1\ntx_id,channel,epoch_s\n\n007,card,1\n"
    )
    load()
    (text_folder / "tuesday.csv").write_text(" b ,,2\r\n")
    load()
    job = load()
    assert values(job.table("events")) == [
        (0, "007", "card", 1),
        (3, "007", "card", 1),
        (4, " b ", "", 2),
    ]
    quarantined = job.table("quarantine").select(
        "seq", F.substring_index("file_name", "/", -1), "line", "reason"
    )
    assert values(quarantined) == [
        (1, "monday.csv", "tx_id,channel,epoch_s", "bad_number"),
        (2, "monday.csv", "", "too_few_fields"),
    ]


def test_loads_backdated_file_after_restart(spark, tmp_path, text_folder):
    for i, days_old in enumerate([0, 30, 20_000]):
        file = text_folder / f"{i}.csv"
        file.write_text(f"tx,card,{i}\n")
        mtime = file.stat().st_mtime - days_old * 86_400
        os.utime(file, (mtime, mtime))
        job = ingest.load_lines(
            spark, Source(str(text_folder), "text"), str(tmp_path / "out"), "receipt"
        )
    assert values(job.table("events"), "epoch_s") == [0, 1, 2]


def test_sequence_numbers_follow_file_order_across_splits(spark, tmp_path, text_folder):
    for name, times in {
        "a.csv": range(100),
        "b.csv": range(100, 900),
        "c.csv": range(900, 1000),
    }.items():
        (text_folder / name).write_text("".join(f"tx,card,{time}\n" for time in times))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        job = ingest.load_lines(
            spark, Source(str(text_folder), "text"), str(tmp_path / "out"), "receipt"
        )
    assert values(job.table("events"), "seq", "epoch_s") == [
        (i, i) for i in range(1000)
    ]


def test_strict_load_fails_before_writing(spark, tmp_path, text_folder):
    (text_folder / "access.log").write_text(
        "ip - - 01/01/1970:00:00:00 +0000 GET /\nnonsense\n"
    )
    args = (
        spark,
        Source(str(text_folder), "text"),
        str(tmp_path / "out"),
        "access_log",
    )
    with pytest.raises(
        ingest.MalformedLineError, match="too_few_fields in .*access.log: 'nonsense'"
    ):
        ingest.load_lines(*args, strict=True)
    assert not (tmp_path / "out" / "events").exists()
    assert values(ingest.load_lines(*args).table("events")) == [
        (0, "ip", "-", 0, "GET", "/")
    ]


def test_ranks_and_reports_items_from_text_files(spark, tmp_path, text_folder):
    (text_folder / "views.csv").write_text(
        "1,8,1,pv,0\n2,8,1,pv,5\n1,9,1,pv,9\n1,9,1,buy,9\n"
    )
    (text_folder / "bad.csv").write_text(f"oops\n1,9,1,pv,{2**63 - 1}")
    source = Source(str(text_folder), "text")
    job = trending.hot_items_from_files(
        spark, source, str(tmp_path / "out"), size=60, slide=60
    )
    assert values(job.table("rankings")) == [(60, 1, 8, 2), (60, 2, 9, 1)]
    assert values(job.table("quarantine"), "reason") == [
        "time_overflow",
        "too_few_fields",
    ]
    report = "".join(
        file.read_text() for file in (tmp_path / "out" / "reports").rglob("*.txt")
    )
    assert (
        report
        == "Window end: 1970-01-01 00:01:00.0\nNo 1: Item = 8 count = 2\nNo 2: Item = 9 count = 1\n\n"
    )


def test_late_event_detection_follows_line_order(spark, tmp_path, text_folder):
    log = [
        ("00:00:00", "/first"),
        ("01:00:00", "/style.css"),
        ("00:00:01", "/straggler"),
    ]
    (text_folder / "access.log").write_text(
        "".join(f"ip - - 01/01/1970:{time} +0000 GET {url}\n" for time, url in log)
    )
    job = pages.hot_pages(
        spark, Source(str(text_folder / "access.log"), "text"), str(tmp_path / "out")
    )
    assert set(values(job.table("rankings"), "url")) == {"/first"}
    assert values(job.table("too_late"), "url") == ["/straggler"]


def test_typed_job_accepts_text_and_preserves_order_on_timestamp_ties(
    spark, tmp_path, text_folder
):
    (text_folder / "logins.csv").write_text(
        "1,ip,fail,5\n1,ip,fail,6\n1,ip,success,6\n1,ip,fail,7\n1,ip,fail,8\n"
    )
    job = logins.login_fail_pairs(
        spark, Source(str(text_folder), "text"), str(tmp_path / "out")
    )
    assert values(job.table("warnings"), "first_fail_s", "last_fail_s") == [
        (5, 6),
        (7, 8),
    ]


def test_redelivered_malformed_message_is_quarantined_once(spark, tmp_path):
    topic = FeedDirectory(tmp_path, BEHAVIOR_TOPIC)
    appended_at = odd_feeds.get_feed_rows(BEHAVIOR_TOPIC)[0][2]
    messages = [
        (4, 0, appended_at, None),
        (5, 0, appended_at, "1,8,1,pv,0"),
        (5, 1, appended_at, "1,8,1,pv,0"),
    ]
    for mode in ("catch-up", "finish"):
        topic.deliver(messages)
        job = trending.hot_items_from_topic(
            spark, topic.source, str(tmp_path / "out"), mode=mode
        )
    assert values(job.table("quarantine")) == [(0, 4, None, "too_few_fields")]
    assert values(job.table("rankings"), "cnt") == [2] * 12


def test_deduplication_is_idempotent(spark, tmp_path, odd_dir):
    first_job = ingest.deduplicate_behavior(
        spark, Source(BEHAVIOR.path(odd_dir)), str(tmp_path / "first")
    )
    second_job = ingest.deduplicate_behavior(
        spark, Source(str(tmp_path / "first" / "events")), str(tmp_path / "second")
    )
    assert values(second_job.table("events")) == values(first_job.table("events"))
    null_timestamp_seqs = [
        row[0] for row in odd_feeds.get_feed_rows(BEHAVIOR) if row[-1] is None
    ]
    assert values(first_job.table("quarantine"), "seq") == null_timestamp_seqs


def test_kafka_record_round_trip(spark):
    messages = make_df(
        spark,
        [("clicks", None, "1,2,3,页面,4")],
        topic="string",
        msg_key="string",
        payload="string",
    )
    records = to_kafka_records(messages)
    assert records.columns == ["topic", "key", "value"]
    consumer_records = records.selectExpr(
        "binary(value) AS value", "3 AS partition", "7L AS offset", "now() AS timestamp"
    )
    decoded = from_kafka_records(consumer_records)
    assert decoded.dtypes == list(BEHAVIOR_TOPIC.columns.items())
    assert values(decoded.drop("appended_at")) == [(7, 3, "1,2,3,页面,4")]


def test_socket_source_requires_follow_mode_and_preserves_line_order(
    spark, tmp_path, text_folder, monkeypatch
):
    socket_source = Source.parse("socket:?host=localhost&port=9000")
    original_open = Source.open
    with pytest.raises(ValueError, match="use the mode 'follow'"):
        pages.hot_pages(spark, socket_source, str(tmp_path / "out"))

    def fake_open(source, spark):
        # The socket stream only provides the schema and never connects. The lines come from a text file instead.
        assert source.options["numPartitions"] == "1"
        return spark.readStream.text(str(text_folder)).to(
            original_open(source, spark).schema
        )

    monkeypatch.setattr(Source, "open", fake_open)
    log = [
        ("00:00:00", "/first"),
        ("01:00:00", "/style.css"),
        ("00:00:01", "/straggler"),
    ]
    (text_folder / "sent").write_text(
        "".join(f"ip - - 01/01/1970:{time} +0000 GET {url}\n" for time, url in log)
    )
    job = pages.hot_pages(
        spark, socket_source, str(tmp_path / "out"), size=10, slide=10, mode="follow"
    )
    try:
        job.process_available()
    finally:
        job.stop()
    assert values(job.table("rankings")) == [(10, 1, "/first", 1)]
    assert values(job.table("too_late"), "url") == ["/straggler"]


@pytest.mark.parametrize(
    ("text", "source"),
    [
        ("s3a://bucket/logins", Source("s3a://bucket/logins")),
        (
            "text:/data/logins?maxFilesPerTrigger=5",
            Source("/data/logins", "text", {"maxFilesPerTrigger": "5"}),
        ),
        (
            "socket:?host=localhost&port=9000",
            Source(None, "socket", {"host": "localhost", "port": "9000"}),
        ),
    ],
)
def test_parse_source_spec(text, source):
    assert Source.parse(text) == source
