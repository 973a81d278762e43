"""Sequential pattern matching over each key's events, with one condition per step."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.events import all_not_null
from shoplens.operators.timeline import EVENT_ORDER, Timeline, after


@dataclass(frozen=True)
class Step:
    """A pattern step that matches an event satisfying ``condition``, a Column or SQL expression.

    It matches the first such event after the previous step. If ``directly`` is set, that must be the very next event.
    """

    name: str
    condition: Column | str
    directly: bool = False

    @classmethod
    def parse(cls, text: str) -> "Step":
        """Parse ``[directly ]NAME: CONDITION``, such as ``directly save: behavior IN ('cart', 'fav')``."""
        head, _, condition = text.partition(":")
        return cls(
            head.removeprefix("directly ").strip(),
            condition.strip(),
            head.startswith("directly "),
        )

    @property
    def fits(self) -> Column:
        """The condition as a boolean column, with null treated as false."""
        return F.coalesce(
            (
                F.expr(self.condition)
                if isinstance(self.condition, str)
                else self.condition
            ),
            F.lit(False),
        )


@dataclass(frozen=True)
class Pattern:
    """Steps that must complete in under ``within`` seconds. Each event matching the first starts a candidate match."""

    steps: Sequence[Step]
    within: int

    def __post_init__(self) -> None:
        names = {
            step.name.lower() for step in self.steps if step.name.isidentifier()
        } - {"epoch"}
        if not 0 < len(names) == len(self.steps) or self.within < 1:
            raise ValueError(
                "a pattern needs a time limit and steps with plain, different names other than 'epoch'"
            )

    @property
    def columns(self) -> list[str]:
        """The output columns of a match: each step's sequence number, followed by each step's timestamp."""
        return [
            f"{step.name}_{suffix}" for suffix in ("seq", "s") for step in self.steps
        ]


def find_pattern_matches(
    events: DataFrame, keys: Sequence[str], pattern: Pattern
) -> DataFrame:
    """Return the keys and pattern columns of every match in a batch DataFrame. Handles skewed keys.

    Steps are evaluated in reverse: an event matching one step takes the remainder of its match from the event
    matching the next step.
    """
    timeline = Timeline.of(events.where(all_not_null(*keys, "epoch_s")), keys)
    next_match = None
    for step in reversed(pattern.steps):
        rest = [] if next_match is None else [next_match.alias("rest")]
        match, name = (
            F.when(step.fits, F.struct(*EVENT_ORDER, *rest)),
            f"_next_{step.name}",
        )
        if step is pattern.steps[0]:
            break
        if step.directly:
            timeline = timeline.nearby(
                lambda window_spec, n=name, m=match: {n: F.lead(m).over(window_spec)},
                ahead=1,
            )
        else:
            timeline = timeline.running(**{name: after(F.min, match)})
        timeline = timeline.with_hot_rows_stored()
        next_match = F.col(name)

    match_cols = {}
    for step in pattern.steps:
        match_cols |= {
            f"{step.name}_seq": match["seq"],
            f"{step.name}_s": (last_s := match["epoch_s"]),
        }
        match = match["rest"]
    is_within_limit = F.try_subtract(last_s, "epoch_s") < pattern.within
    return timeline.rows.where(is_within_limit).select(
        *keys, *(match_cols[name].alias(name) for name in pattern.columns)
    )
