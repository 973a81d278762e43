"""Batch jobs that train a model and save it to a new directory, or score new events with a saved model."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.models import click_fraud, forecast, propensity, recommender, segments
from shoplens.sources.feeds import AD_CLICKS, BEHAVIOR, CLICK_REVIEWS
from shoplens.sources.streams import Source
from shoplens.storage import store

_SCORERS = {
    "click_fraud": (click_fraud.score, AD_CLICKS),
    "propensity": (propensity.score, BEHAVIOR),
    "segments": (segments.score, BEHAVIOR),
    "forecast": (forecast.score, BEHAVIOR),
}


def train_click_fraud(
    spark: SparkSession, clicks: Source, verdicts: Source, output: str
) -> DataFrame:
    """Train a model that scores users for click fraud, using analysts' verdicts as labels."""
    return click_fraud.train(
        clicks.read(spark, AD_CLICKS), verdicts.read(spark, CLICK_REVIEWS), output
    )


def train_propensity(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Train a model that predicts which users will purchase within a day."""
    return propensity.train(source.read(spark, BEHAVIOR), output)


def train_recommender(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    n: int = recommender.NUM_RECOMMENDATIONS,
    held_back: int = 0,
) -> DataFrame:
    """Train a recommender and write ``n`` item recommendations per user."""
    return recommender.train(source.read(spark, BEHAVIOR), output, n, held_back)


def train_segments(
    spark: SparkSession, source: Source, output: str, *, n: int = segments.NUM_SEGMENTS
) -> DataFrame:
    """Cluster users into ``n`` segments by activity."""
    return store(
        segments.train(source.read(spark, BEHAVIOR), output, n), f"{output}/segments"
    )


def train_forecast(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Fit each category's daily seasonality and forecast the next 24 hours."""
    return store(
        forecast.train(source.read(spark, BEHAVIOR), output), f"{output}/forecast"
    )


def apply_model(
    spark: SparkSession, kind: str, trained: str, source: Source, output: str
) -> DataFrame:
    """Score new events with the model saved in the ``trained`` directory and write a new table at ``output``.

    ``kind`` is ``click_fraud``, ``propensity``, ``segments`` or ``forecast``.
    """
    if kind not in _SCORERS:
        raise ValueError(f"unknown model {kind!r}; choose from {list(_SCORERS)}")
    score, feed = _SCORERS[kind]
    return store(score(source.read(spark, feed), trained), output)
