"""Test each exact-result query against its reference SQL."""

import re

import pytest
from shoplens.plans import (
    ads,
)
from shoplens.plans.catalog import discover_queries


@pytest.mark.parametrize("query", discover_queries().values(), ids=discover_queries())
def test_query_handles_empty_tables(side_by_side, empty_dir, query):
    current_limit_rows = [(100, 0, 0, 0, 0, 0, None, None)]
    rows = side_by_side(lambda spark, query: query(spark, empty_dir).collect())
    assert rows == (current_limit_rows if query is ads.click_limit_backtest else [])
