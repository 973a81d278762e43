"""Per-user click fraud scores, trained on analyst labels. Also detects users who stay under the daily cap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens import storage
from shoplens.functions.events import all_not_null
from shoplens.functions.times import DAY, HOUR, SHOP_UTC_OFFSET
from shoplens.models import classifier

FEATURES = (
    "clicks",
    "ads",
    "top_ad_clicks",
    "habitual_ads",
    "habitual_share",
    "repeat_share",
    "top_share",
    "night_share",
)

_MIN_HABITUAL_CLICKS = 3
_NIGHT_END = 6 * HOUR
_HOLDOUT_MODULUS = 5


def build_click_features(
    clicks: DataFrame, utc_offset: int = SHOP_UTC_OFFSET
) -> DataFrame:
    """Build per-user features for click volume, ad concentration and night activity. Counts are log-scaled."""
    is_night = F.pmod(F.col("epoch_s") + utc_offset, F.lit(DAY)) < _NIGHT_END
    user_ad_counts = (
        clicks.where(all_not_null("user_id"))
        .groupBy("user_id", "ad_id")
        .agg(F.count("*").alias("n"), F.count_if(is_night).alias("at_night"))
    )
    total_clicks = F.sum("n")
    ad_count = F.count("*")
    top_ad_clicks = F.max("n")
    is_habitual = F.col("n") >= _MIN_HABITUAL_CLICKS
    return user_ad_counts.groupBy("user_id").agg(
        F.log(total_clicks).alias("clicks"),
        F.log(ad_count).alias("ads"),
        F.log(top_ad_clicks).alias("top_ad_clicks"),
        F.log1p(F.count_if(is_habitual)).alias("habitual_ads"),
        (F.sum(F.when(is_habitual, F.col("n")).otherwise(0)) / total_clicks).alias(
            "habitual_share"
        ),
        (1 - ad_count / total_clicks).alias("repeat_share"),
        (top_ad_clicks / total_clicks).alias("top_share"),
        (F.sum("at_night") / total_clicks).alias("night_share"),
    )


def train(clicks: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Train on 80% of the labelled users and score every user with clicks.

    Writes ``model``, ``scores`` and ``quality.json`` (metrics on the 20% holdout set) to a new ``folder``.
    """
    is_holdout = all_not_null("is_fraud") & (
        F.pmod(F.xxhash64("user_id"), F.lit(_HOLDOUT_MODULUS)) == 0
    )
    labelled = build_click_features(clicks).join(labels, "user_id", "left")
    users = storage.materialize(labelled.withColumn("held_out", is_holdout))
    classifier.fit(
        users.where(all_not_null("is_fraud") & ~F.col("held_out")),
        FEATURES,
        "is_fraud",
        f"{folder}/model",
    )

    scored = classifier.with_score(users, FEATURES, f"{folder}/model")
    scores = storage.store(
        scored.select("user_id", "is_fraud", "held_out", "score"), f"{folder}/scores"
    )
    metrics = classifier.quality(scores.where("held_out"), "is_fraud")
    storage.write_json_once(clicks.sparkSession, f"{folder}/quality.json", metrics)
    return scores


def score(clicks: DataFrame, folder: str) -> DataFrame:
    """Score the users in new click data with the model saved by :func:`train`."""
    return classifier.with_score(
        build_click_features(clicks), FEATURES, f"{folder}/model"
    ).select("user_id", "score")
