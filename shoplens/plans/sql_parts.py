"""Shared SQL fragments for building queries."""


def floor_to(expr: str, step: int) -> str:
    return f"(({expr}) - ((({expr}) % {step}) + {step}) % {step})"


def period_end(time_expr: str, size: int, utc_offset: int = 0) -> str:
    return f"({floor_to(f'{time_expr} + {utc_offset}', size)} + {size - utc_offset})"


def window_ends(time_expr: str, size: int, slide: int) -> str:
    """Build an expression that yields one row with the end time of each sliding window containing ``time_expr``."""
    first_end = period_end(time_expr, slide)
    return f"unnest(range({first_end}, {first_end} + {size}, {slide}))"


def local_day(time_expr: str) -> str:
    return f"(DATE '1970-01-01' + ({floor_to(f'{time_expr} + 28800', 86400)} // 86400)::INTEGER)"


def top_n_per_group(
    query: str, order: str, n: int, partition_by: str = "window_end"
) -> str:
    """Build a subquery that selects the top ``n`` rows per group from ``query`` and adds ``rank_no``."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {order})::INTEGER AS rank_no
        FROM ({query}) QUALIFY rank_no <= {n}
    )"""


EPOCH_SECONDS = f"({floor_to('epoch_ms', 1000)} // 1000)"
PRECEDING_ROWS_WINDOW = (
    "(ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
