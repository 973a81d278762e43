"""User segmentation by view, cart, favourite and purchase counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens import storage
from shoplens.functions.events import BUY, CART, FAVOURITE, VIEW, all_not_null

NUM_SEGMENTS = 5

_BEHAVIOR_BY_COLUMN = {"views": VIEW, "carts": CART, "favs": FAVOURITE, "buys": BUY}


def count_user_activity(events: DataFrame) -> DataFrame:
    """Count each user's views, cart additions, favourites and purchases."""
    counts = (
        F.count_if(F.col("behavior") == event_type).alias(name)
        for name, event_type in _BEHAVIOR_BY_COLUMN.items()
    )
    return events.where(all_not_null("user_id")).groupBy("user_id").agg(*counts)


def train(
    events: DataFrame, folder: str, num_segments: int = NUM_SEGMENTS, num_runs: int = 2
) -> DataFrame:
    """Run k-means on log-scaled activity counts, save the centroids and assign each user to a segment.

    Users with identical counts are clustered as one weighted point. The best of ``num_runs`` random initializations is
    kept. With at most ``num_segments`` points, each is its own centroid. ``folder`` must not already contain centroids.
    """
    if storage.exists(events.sparkSession, f"{folder}/centres.json"):
        raise ValueError(f"{folder} already holds a model")
    users = storage.materialize(count_user_activity(events))
    points = storage.materialize(
        users.groupBy(*_BEHAVIOR_BY_COLUMN).count().select(_feature_vector(), "count")
    )
    centroids = [row.point for row in points.orderBy("point").take(num_segments + 1)]
    if len(centroids) > num_segments:
        # Spark fails if it samples fewer than k initial centroids, and each initialization step adds at least one.
        k_means = KMeans(
            k=num_segments,
            initSteps=num_segments,
            maxIter=50,
            tol=1e-3,
            weightCol="count",
        )
        vectors = points.withColumn("features", array_to_vector("point"))
        models = (k_means.setSeed(seed).fit(vectors) for seed in range(num_runs))
        centroids = [
            centroid.tolist()
            for centroid in min(
                models, key=lambda model: model.summary.trainingCost
            ).clusterCenters()
        ]
    storage.write_json_once(
        events.sparkSession,
        f"{folder}/centres.json",
        {"centres": centroids or [[0.0] * len(_BEHAVIOR_BY_COLUMN)]},
    )
    return _assign_segments(users, folder)


def score(events: DataFrame, folder: str) -> DataFrame:
    """Assign the users in new events to the segments saved by :func:`train`."""
    return _assign_segments(count_user_activity(events), folder)


def _feature_vector() -> Column:
    return F.array(*map(F.log1p, _BEHAVIOR_BY_COLUMN)).alias("point")


def _assign_segments(users: DataFrame, folder: str) -> DataFrame:
    centroids = storage.read_json(users.sparkSession, f"{folder}/centres.json")[
        "centres"
    ]
    distances = F.array(
        *(
            sum(
                (F.log1p(name) - coord) ** 2
                for name, coord in zip(_BEHAVIOR_BY_COLUMN, centroid)
            )
            for centroid in centroids
        )
    )
    return users.withColumn(
        "segment_no",
        (F.array_position(distances, F.array_min(distances)) - 1).cast("int"),
    )
