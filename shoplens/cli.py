"""Command-line interface. Each job's arguments and options are derived from its function signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shoplens.jobs import (
    ads,
    alerts,
    ingest,
    logins,
    marketing,
    models,
    orders,
    pages,
    patterns,
    payments,
    summaries,
    traffic,
    trending,
)
from shoplens.operators.patterns import Step
from shoplens.plans.catalog import discover_queries
from shoplens.session import create_job_session
from shoplens.sources.streams import Source
from shoplens.storage import store
from shoplens.streaming.job import Job, Mode
from shoplens.streaming.tables import CONSOLE_CONF_KEY


def query(
    spark: SparkSession, name: str, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run a predefined query over a directory of feed tables, optionally saving to a new table at ``output``."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(f"unknown query {name!r}; choose from {sorted(queries)}")
    result = queries[name](spark, data_dir)
    return store(result, output) if output else result


COMMANDS = (
    query,
    ingest.load_lines,
    ingest.validate_lines,
    ingest.publish_behavior_lines,
    ingest.land_topic,
    ingest.deduplicate_behavior,
    trending.hot_items_from_files,
    trending.hot_items_from_topic,
    trending.hot_items_sql,
    trending.behavior_stream_sql,
    trending.raw_event_sql,
    trending.hot_items_live_board,
    trending.hot_items_backfill,
    pages.hot_pages,
    pages.too_late_requests,
    pages.hot_pages_report,
    traffic.page_views,
    traffic.unique_visitors,
    traffic.sliding_visitors,
    traffic.bitmap_visitors,
    traffic.user_sessions,
    summaries.merge_traffic_load,
    summaries.sketch_visitors,
    summaries.count_new_visitors,
    summaries.page_view_partials,
    marketing.marketing_by_channel,
    marketing.marketing_totals,
    ads.ad_clicks_by_province,
    ads.click_blacklist,
    ads.capped_ad_clicks,
    ads.store_blacklist,
    ads.blocked_user_clicks,
    logins.login_fail_pairs,
    logins.login_fail_runs,
    logins.login_fail_bursts,
    logins.ip_spraying_alerts,
    logins.new_address_logins,
    patterns.event_pattern_matches,
    orders.order_pay_timeouts,
    orders.order_status,
    orders.order_status_with_grace,
    payments.payment_reconciliation,
    payments.payment_receipt_join,
    alerts.alert_feed,
    models.train_click_fraud,
    models.train_propensity,
    models.train_recommender,
    models.train_segments,
    models.train_forecast,
    models.apply_model,
)

_CONVERTERS = {Source: Source.parse, Step: Step.parse, date: date.fromisoformat}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shoplens", description="Event analytics for an online shop."
    )
    parser.add_argument(
        "--console", action="store_true", help="also print what streaming jobs write"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        description = inspect.getdoc(command).replace("``", "").replace(":func:", "")
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=description.partition("\n\n")[0],
            description=description,
        )
        subparser.set_defaults(command=command)
        _add_arguments(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    spark = create_job_session(f"shoplens {command.__name__}")
    if arguments.pop("console"):
        spark.conf.set(CONSOLE_CONF_KEY, "true")
    try:
        result = command(spark, **arguments)
        if isinstance(result, Job):
            result.wait()
        else:
            result.show(truncate=100)
    except (ValueError, AnalysisException) as error:
        raise SystemExit(f"shoplens: {error}") from error


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    _session, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        converter = _CONVERTERS.get(param_type, param_type)
        option = "--" + parameter.name.replace("_", "-")
        nargs = "+" if get_origin(parameter.annotation) is Sequence else None
        if parameter.default is parameter.empty:
            usage = "[FORMAT:]PATH[?OPTION=VALUE&...]" if param_type is Source else None
            parser.add_argument(parameter.name, type=converter, nargs=nargs, help=usage)
        elif param_type is bool:
            parser.add_argument(option, action="store_true")
        else:
            kwargs = dict(
                type=converter,
                nargs=nargs,
                choices=list(Mode) if param_type is Mode else None,
            )
            parser.add_argument(
                option, default=parameter.default, help="default: %(default)s", **kwargs
            )
