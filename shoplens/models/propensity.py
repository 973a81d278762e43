"""Purchase propensity model: the probability that a user buys within the next day, given their past behaviour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens import storage
from shoplens.functions.events import BUY, CART, FAVOURITE, VIEW, all_not_null, is_buy
from shoplens.functions.times import DAY, HOUR
from shoplens.models import classifier

_WEEKLY_RATES = {
    "view_rate": VIEW,
    "cart_rate": CART,
    "favourite_rate": FAVOURITE,
    "buy_rate": BUY,
}
FEATURES = (*_WEEKLY_RATES, "recent_actions", "recent_saves", "idle_hours")


def build_user_features(
    events: DataFrame, start: int, cutoff: int, horizon: int = DAY
) -> DataFrame:
    """Build features as of ``cutoff`` for each user active by then, plus a ``bought`` label for the following
    ``horizon``. Counts are normalized to weekly rates since ``start``, so histories of any length are comparable.
    """
    event_time = F.col("epoch_s")
    behavior = F.col("behavior")
    is_observed = event_time <= cutoff
    is_recent = is_observed & (event_time > cutoff - horizon)
    weeks = max(cutoff - start, horizon) / (7 * DAY)

    def log_count(condition: Column, divisor: float = 1.0) -> Column:
        return F.log1p(F.count_if(condition) / divisor)

    features = (
        _filter_valid_events(events)
        .groupBy("user_id")
        .agg(
            *(
                log_count(is_observed & (behavior == event_type), weeks).alias(name)
                for name, event_type in _WEEKLY_RATES.items()
            ),
            log_count(is_recent).alias("recent_actions"),
            log_count(is_recent & behavior.isin(CART, FAVOURITE)).alias("recent_saves"),
            F.log1p((cutoff - F.max(F.when(is_observed, event_time))) / HOUR).alias(
                "idle_hours"
            ),
            (
                F.count_if(is_buy() & ~is_observed & (event_time <= cutoff + horizon))
                > 0
            ).alias("bought"),
        )
    )
    return features.where(all_not_null("idle_hours"))


def train(events: DataFrame, folder: str, horizon: int = DAY) -> DataFrame:
    """Train the model, backtest it on the last ``horizon`` of events, and return the scores with the actual labels.

    The training cutoff is one horizon earlier, so the evaluation period cannot leak into the model. Writes
    ``model``, ``scores`` and ``quality.json`` to a new ``folder``.
    """
    start, end = _get_time_range(events)
    cutoff = end - horizon
    history = events.where(F.col("epoch_s") <= cutoff)
    classifier.fit(
        build_user_features(history, start, cutoff - horizon, horizon),
        FEATURES,
        "bought",
        f"{folder}/model",
    )

    scored = classifier.with_score(
        build_user_features(events, start, cutoff, horizon), FEATURES, f"{folder}/model"
    )
    scores = storage.store(
        scored.select("user_id", "bought", "score"), f"{folder}/scores"
    )
    storage.write_json_once(
        events.sparkSession,
        f"{folder}/quality.json",
        classifier.quality(scores, "bought"),
    )
    return scores


def score(events: DataFrame, folder: str, horizon: int = DAY) -> DataFrame:
    """Score users for the ``horizon`` following the latest of ``events``, with the model saved by :func:`train`."""
    features = build_user_features(events, *_get_time_range(events), horizon)
    return classifier.with_score(features, FEATURES, f"{folder}/model").select(
        "user_id", "score"
    )


def _filter_valid_events(events: DataFrame) -> DataFrame:
    return events.where(all_not_null("user_id", "epoch_s"))


def _get_time_range(events: DataFrame) -> tuple[int, int]:
    start, end = (
        _filter_valid_events(events).agg(F.min("epoch_s"), F.max("epoch_s")).first()
    )
    return start or 0, end or 0
