"""Validation and filtering of streaming input, with a quarantine for invalid rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.events import any_of

# Side-output rows are carried alongside a job's results, in a struct column named with this prefix plus the table name.
SIDE_OUTPUT_PREFIX = "_to_"
LATE_OUTPUT_COLUMN = f"{SIDE_OUTPUT_PREFIX}late"


@dataclass(frozen=True)
class Intake:
    """A ``raw`` stream and the rules for validating its rows and converting them to events.

    Rows matching ``is_faulty`` go to the ``quarantine`` table with their ``shown`` columns and a ``reason``. Valid rows
    matching ``wanted`` become events with the given ``columns``. All expressions are evaluated against the raw rows.
    """

    raw: DataFrame
    is_faulty: Column
    reason: Column
    shown: Sequence[str]
    quarantine: str = "quarantine"
    wanted: Column = field(default_factory=lambda: F.lit(True))
    columns: Mapping[str, Column] = field(default_factory=dict)

    def where(self, condition: Column) -> "Intake":
        return replace(self, wanted=self.wanted & condition)

    def select(self, *names: str, **derived_columns: Column) -> "Intake":
        return replace(
            self, columns={name: F.col(name) for name in names} | derived_columns
        )

    def without_overflow(self, overflows: Column) -> "Intake":
        """Also quarantine ``wanted`` rows whose window end or deadline would overflow a 64-bit integer."""
        is_faulty = self.is_faulty | (self.wanted & overflows)
        return replace(
            self,
            is_faulty=is_faulty,
            reason=F.coalesce(self.reason, F.lit("time_overflow")),
        )

    @property
    def events(self) -> DataFrame:
        event_columns = (column.alias(name) for name, column in self.columns.items())
        return self.raw.where(~self.is_faulty & self.wanted).select(*event_columns)

    @property
    def rejects(self) -> DataFrame:
        return self.raw.where(self.is_faulty).select(self._rejected)

    @property
    def events_and_rejects(self) -> DataFrame:
        """Events and rejected rows from a single scan of the source. Event columns are null for rejected rows."""
        event_columns = (
            F.when(~self.is_faulty, column).alias(name)
            for name, column in self.columns.items()
        )
        return self.raw.where(self.is_faulty | self.wanted).select(
            *event_columns, self._rejected
        )

    @property
    def _rejected(self) -> Column:
        return F.when(
            self.is_faulty, F.struct(*self.shown, self.reason.alias("reason"))
        ).alias(SIDE_OUTPUT_PREFIX + self.quarantine)


def validate_rows(
    df: DataFrame,
    required_columns: Sequence[str],
    quarantine: str = "quarantine",
    **rules: Column,
) -> Intake:
    """Accept rows that have no nulls in ``required_columns`` and satisfy all ``rules``.

    Other rows are quarantined with the reason ``missing_<column>`` or the name of the failed rule.
    """
    violations = {
        f"missing_{name}": F.col(name).isNull() for name in required_columns
    } | {name: ~rule for name, rule in rules.items()}
    reason = F.coalesce(
        *(F.when(is_violated, name) for name, is_violated in violations.items())
    )
    return Intake(
        df, any_of(violations.values()), reason, df.columns, quarantine
    ).select(*df.columns)


def get_side_output_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.startswith(SIDE_OUTPUT_PREFIX)]
