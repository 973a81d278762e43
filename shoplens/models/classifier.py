"""Logistic regression for fraud and purchase scoring."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_REG_PARAM = 0.005
_PRIOR_WEIGHT = 0.01
_SCORE_BINS = 10_000


def fit(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, path: str
) -> None:
    """Train a model to predict the boolean ``label_col`` and save it to ``path``, which must not exist yet.

    A weak prior of one low-weight example per class keeps the fit well defined on any data.
    """
    weighted_df = train_df.select(
        *feature_cols,
        F.col(label_col).cast("double").alias("label"),
        F.lit(1.0).alias("weight"),
    )
    prior_df = train_df.sparkSession.range(0, 2, 1, 1).select(
        *(F.lit(0.0).alias(name) for name in feature_cols),
        F.col("id").cast("double").alias("label"),
        F.lit(_PRIOR_WEIGHT).alias("weight"),
    )
    estimator = LogisticRegression(weightCol="weight", regParam=_REG_PARAM, tol=1e-4)
    estimator.fit(
        _with_feature_vector(weighted_df.unionByName(prior_df), feature_cols)
    ).save(path)


def with_score(df: DataFrame, feature_cols: Sequence[str], path: str) -> DataFrame:
    """Add ``score``, the positive-class probability predicted by the model at ``path``."""
    predictions = LogisticRegressionModel.load(path).transform(
        _with_feature_vector(df, feature_cols)
    )
    return predictions.select(
        *df.columns, vector_to_array("probability")[1].alias("score")
    )


def quality(scored_df: DataFrame, label_col: str) -> dict:
    """Compute class counts, mean score and ROC AUC from a histogram of the scores."""
    histogram = scored_df.groupBy(F.floor(F.col("score") * _SCORE_BINS)).agg(
        F.count_if(F.col(label_col)), F.count_if(~F.col(label_col)), F.sum("score")
    )
    positives = negatives = 0
    concordant_pairs = score_sum = 0.0
    for _, bin_positives, bin_negatives, bin_score_sum in sorted(histogram.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
        score_sum += bin_score_sum
    return {
        "positives": positives,
        "negatives": negatives,
        "mean_score": (
            score_sum / (positives + negatives) if positives or negatives else None
        ),
        "auc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
    }


def _with_feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*feature_cols)))
