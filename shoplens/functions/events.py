"""Predicates that identify views, page requests, failed logins and other events. String comparisons are exact."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event type values used by the feeds.
VIEW = "pv"
CART = "cart"
FAVOURITE = "fav"
BUY = "buy"
CLICK = "CLICK"
DOWNLOAD = "DOWNLOAD"
INSTALL = "INSTALL"
UNINSTALL = "UNINSTALL"
SUCCESS, FAIL = "success", "fail"
CREATE, PAY = "create", "pay"

# URLs with these suffixes are static assets, not pages.
STATIC_SUFFIXES = (".css", ".js", ".png", ".ico")


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*col_names: str) -> Column:
    """Check that all the named columns are non-null."""
    return all_of(F.col(name).isNotNull() for name in col_names)


def is_view() -> Column:
    return F.col("behavior") == VIEW


def is_buy() -> Column:
    return F.col("behavior") == BUY


def is_page_request() -> Column:
    """Match GET requests for anything except static assets. ``/a.css?v=1`` and ``/a.CSS`` count as pages."""
    is_static = any_of(F.col("url").endswith(suffix) for suffix in STATIC_SUFFIXES)
    return (F.col("http_method") == "GET") & ~is_static


def is_promotion() -> Column:
    """Match all marketing events except uninstalls. Events with a null ``behavior`` also match."""
    return ~F.col("behavior").eqNullSafe(UNINSTALL)


def is_failure() -> Column:
    """Match failed logins. Never null: a null or unknown login state is not a failure."""
    return F.col("login_state").eqNullSafe(FAIL)


def is_create() -> Column:
    return F.col("event_type") == CREATE


def is_pay() -> Column:
    return F.col("event_type") == PAY


def has_transaction() -> Column:
    return F.col("tx_id") != ""


def has_ip_address() -> Column:
    return F.col("ip") != ""
