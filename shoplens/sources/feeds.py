"""Explicit schemas for the input tables. Jobs never use schema inference.

``seq`` is a sequence number that is unique within its table and increases in arrival order. It breaks timestamp ties.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Feed:
    """An input table definition. ``layout`` names its comma-separated text format, if it has one."""

    table: str
    columns: Mapping[str, str]
    layout: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def fields(self) -> dict[str, str]:
        """The columns supplied by the producer (all except ``seq``), in the order they appear in a text line."""
        return {
            name: data_type for name, data_type in self.columns.items() if name != "seq"
        }

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.table}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read ``<table>.parquet`` from ``data_dir`` using the declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


BEHAVIOR = Feed(
    "behavior_events",
    dict(
        seq="bigint",
        user_id="bigint",
        item_id="bigint",
        category_id="int",
        behavior="string",
        epoch_s="bigint",
    ),
    layout="behavior",
)
WEB_REQUESTS = Feed(
    "web_requests",
    dict(
        seq="bigint",
        ip="string",
        user_name="string",
        epoch_ms="bigint",
        http_method="string",
        url="string",
    ),
)
AD_CLICKS = Feed(
    "ad_clicks",
    dict(
        seq="bigint",
        user_id="bigint",
        ad_id="bigint",
        province="string",
        city="string",
        epoch_s="bigint",
    ),
    layout="ad_click",
)
MARKETING = Feed(
    "app_marketing",
    dict(
        seq="bigint",
        user_id="bigint",
        behavior="string",
        channel="string",
        epoch_ms="bigint",
    ),
)
LOGINS = Feed(
    "login_events",
    dict(
        seq="bigint",
        user_id="bigint",
        ip="string",
        login_state="string",
        epoch_s="bigint",
    ),
    layout="login",
)
ORDERS = Feed(
    "order_events",
    dict(
        seq="bigint",
        order_id="bigint",
        event_type="string",
        tx_id="string",
        epoch_s="bigint",
    ),
    layout="order",
)
RECEIPTS = Feed(
    "receipt_events",
    dict(seq="bigint", tx_id="string", channel="string", epoch_s="bigint"),
    layout="receipt",
)

FEED_LINES = Feed(
    "feed_lines", dict(seq="bigint", feed="string", file_name="string", line="string")
)
ACCESS_LINES = Feed("access_lines", dict(seq="bigint", line="string"))
BEHAVIOR_TOPIC = Feed(
    "behavior_topic",
    dict(
        msg_offset="bigint",
        topic_partition="int",
        appended_at="timestamp",
        payload="string",
    ),
)
LOGIN_HISTORY = Feed("login_history", LOGINS.columns, LOGINS.layout)
CLICK_REVIEWS = Feed("click_reviews", dict(user_id="bigint", is_fraud="boolean"))

TYPED_FEEDS = (BEHAVIOR, WEB_REQUESTS, AD_CLICKS, MARKETING, LOGINS, ORDERS, RECEIPTS)
DELIMITED_FEEDS = {feed.layout: feed for feed in TYPED_FEEDS if feed.layout}
