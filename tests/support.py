"""Helpers for building inputs and comparing results."""

import os
from collections import Counter, namedtuple
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shoplens.sources.feeds import BEHAVIOR
from shoplens.sources.streams import Source

_FIRST_DELIVERY_TIME = 1_700_000_000

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def make_arrow_table(columns, rows):
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def make_df(spark, rows, **columns):
    return spark.createDataFrame(make_arrow_table(columns, rows))


def add_sequence_numbers(rows, start=1):
    return [(seq, *row) for seq, row in enumerate(rows, start)]


def events(spark, feed, rows):
    """Create a DataFrame with the feed's schema, assigning ``seq`` in input order."""
    return make_df(spark, add_sequence_numbers(rows), **feed.columns)


def write_rows(path, feed, rows):
    pq.write_table(make_arrow_table(feed.columns, rows), path)


def values(rows, *columns):
    """Collect a DataFrame as sorted tuples, or as sorted scalars if one column is given. Nulls sort first."""
    collected = [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]
    collected.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in collected] if len(columns) == 1 else collected


class FeedDirectory:
    """A file source directory that receives a feed's rows one Parquet file at a time."""

    def __init__(self, parent_dir, feed):
        self.feed = feed
        self.folder = Path(feed.path(parent_dir))
        self.folder.mkdir(parents=True)
        self.source = Source(str(self.folder))
        self._delivered = 0

    def deliver(self, rows):
        """Atomically add a file with a later modification time than all previous files."""
        temp_path = self.folder / "_draft"
        write_rows(temp_path, self.feed, rows)
        mtime = _FIRST_DELIVERY_TIME + self._delivered
        os.utime(temp_path, (mtime, mtime))
        temp_path.rename(self.folder / f"{self._delivered:06}.parquet")
        self._delivered += len(rows)

    def send(self, *rows):
        """Assign the next ``seq`` values to the rows and write them as one file."""
        self.deliver(add_sequence_numbers(rows, self._delivered + 1))


@contextmanager
def tables_in(data_dir):
    """Yield an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        yield connection


def read_table_rows(data_dir, feed, *required_columns):
    """Read a feed's table as named tuples, dropping rows with a null in any of ``required_columns``."""
    row_type = namedtuple("Row", feed.columns)
    rows = pq.read_table(feed.path(data_dir)).to_pylist()
    return [
        row_type(**row)
        for row in rows
        if all(row[name] is not None for name in required_columns)
    ]


def read_page_views(data_dir, *required_columns):
    return [
        event
        for event in read_table_rows(data_dir, BEHAVIOR, *required_columns)
        if event.behavior == "pv"
    ]


def fetch_sql_rows(data_dir, sql):
    with tables_in(data_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(result_df, data_dir, sql):
    """Assert that column names and rows, including duplicates, match the reference SQL. Return the row count."""
    with tables_in(data_dir) as connection:
        expected = connection.execute(sql).fetchall()
        assert result_df.columns == [column[0] for column in connection.description]
    actual = zip(*(column.to_pylist() for column in result_df.toArrow().columns))
    actual_counts = _to_multiset(actual)
    expected_counts = _to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert (unexpected, missing) == (
        [],
        [],
    ), f"unexpected {unexpected}, missing {missing}"
    return len(expected)


def get_physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def _to_multiset(rows):
    return Counter(
        tuple(f"{value:.8g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )
