"""Login anomaly scores based on each account's login history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.analytics.logins import LOGIN_REQUIRED_COLUMNS, PAIR_SPAN
from shoplens.functions.events import SUCCESS, all_not_null, has_ip_address, is_failure
from shoplens.functions.times import DAY, SHOP_UTC_OFFSET, floor_div
from shoplens.operators.timeline import EVENT_ORDER, RunningAggregate, Timeline, before

_DAY_PARTS = 6

# Smoothing prior for each account: a pseudo-count of logins, uniform over the day, with this failure rate.
_PRIOR_LOGINS = 4
_PRIOR_FAILURE_RATE = 0.15


def compute_anomaly_scores(
    logins: DataFrame, utc_offset: int = SHOP_UTC_OFFSET
) -> DataFrame:
    """Score each login by its surprisal in bits, summed over three components, using only the account's earlier logins.

    ``hour_bits`` measures how rare this part of the day is relative to the account's most common one. ``address_bits``
    applies to an IP with no earlier successful login for the account, and is high if it rarely uses new IPs.
    ``failure_bits`` applies to failed logins, and is high if the account rarely fails. Only successful logins update
    the time and IP baselines, so failed attacks cannot poison them. ``rule_fired`` flags logins that the failed-pair
    rule already reports.
    """
    succeeded = F.col("login_state").eqNullSafe(SUCCESS)
    failed = is_failure()
    day_part = floor_div(
        F.pmod(F.col("epoch_s") + utc_offset, F.lit(DAY)), DAY // _DAY_PARTS
    ).cast("int")
    count_conditions = {
        "logins": F.lit(True),
        "failures": failed,
        "successes": succeeded,
        **{
            f"part_{part}": succeeded & (day_part == part) for part in range(_DAY_PARTS)
        },
    }
    valid_logins = logins.where(all_not_null(*LOGIN_REQUIRED_COLUMNS))

    with_ip_counts = (
        Timeline.of(valid_logins, ["user_id", "ip"])
        .running(successes_here=_count_preceding(succeeded))
        .rows
    )
    is_new_address = has_ip_address() & (_zero_if_null("successes_here") == 0)
    history = Timeline.of(with_ip_counts, ["user_id"]).running(
        **{
            name: _count_preceding(condition)
            for name, condition in count_conditions.items()
        },
        addresses=_count_preceding(succeeded & is_new_address),
        previous=before(F.max, F.struct(*EVENT_ORDER, failed.alias("failed"))),
    )

    def smoothed_rate(count_col: str, total_col: str, prior: float) -> Column:
        return (_zero_if_null(count_col) + _PRIOR_LOGINS * prior) / (
            _zero_if_null(total_col) + _PRIOR_LOGINS
        )

    day_part_probs = F.array(
        *(
            smoothed_rate(f"part_{part}", "successes", 1 / _DAY_PARTS)
            for part in range(_DAY_PARTS)
        )
    )
    inverse_new_address_rate = (_zero_if_null("successes") + 1) / (
        _zero_if_null("addresses") + 1
    )
    surprisals = {
        "hour_bits": F.log2(
            F.array_max(day_part_probs) / F.get(day_part_probs, day_part)
        ),
        "address_bits": F.when(
            is_new_address, F.log2(inverse_new_address_rate)
        ).otherwise(0.0),
        "failure_bits": F.when(
            failed, -F.log2(smoothed_rate("failures", "logins", _PRIOR_FAILURE_RATE))
        ).otherwise(0.0),
    }
    rule_fired = (
        failed
        & F.col("previous.failed")
        & (F.col("epoch_s") - F.col("previous.epoch_s") <= PAIR_SPAN)
    )
    return history.rows.withColumns(surprisals).select(
        "seq",
        "user_id",
        "ip",
        "login_state",
        "epoch_s",
        *surprisals,
        sum(map(F.col, surprisals)).alias("score"),
        rule_fired.eqNullSafe(True).alias("rule_fired"),
    )


def _count_preceding(condition: Column) -> RunningAggregate:
    return before(F.sum, F.when(condition, 1))


def _zero_if_null(name: str) -> Column:
    return F.coalesce(name, F.lit(0))
