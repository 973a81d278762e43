"""Personalized item recommendations based on the item communities a user has viewed.

Items are ranked by distinct viewers within *scopes* (the ``shelf`` column): one global scope, and one per community
of co-viewed items within a category. A broad category therefore splits into one scope per distinct audience. The model
assumes that a user picks a community in proportion to the items they have viewed in it, or the global scope with a
fixed prior weight, and then picks an item by its share of that scope. An item's score is the resulting probability.
"""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens import storage
from shoplens.functions.events import all_not_null, is_view
from shoplens.functions.times import DAY, floor_div
from shoplens.operators.ranking import top_n
from shoplens.operators.skew import HotKeys, salted_lookup_join
from shoplens.operators.timeline import Timeline, running_row_number

NUM_RECOMMENDATIONS = 10

# Community scope IDs are always odd, so they cannot collide with this one.
GLOBAL_SCOPE = 0

_LABEL_PROPAGATION_ITERATIONS = 4
_GLOBAL_WEIGHT = 4.0
_RANKS_PER_PAGE = 32


@dataclass(frozen=True)
class TasteModel:
    """Item rankings (``shelves``), item counts per user and scope (``tastes``) and viewed user-item pairs (``seen``)."""

    shelves: DataFrame
    tastes: DataFrame
    seen: DataFrame

    @classmethod
    def train(cls, views: DataFrame, folder: str) -> "TasteModel":
        """Train on ``views`` and save the model to a new ``folder``."""
        user_items = storage.store(
            views.select("user_id", "item_id").distinct(), f"{folder}/seen"
        )
        categories = views.groupBy("item_id").agg(
            F.mode("category_id", deterministic=True).alias("category")
        )
        scoped_views = storage.materialize(
            salted_lookup_join(
                user_items, _detect_communities(user_items, categories), ["item_id"]
            )
        ).withColumn("shelf", F.explode(F.array("community", F.lit(GLOBAL_SCOPE))))
        affinities = scoped_views.groupBy("user_id", "shelf").agg(
            F.count("*").alias("items_seen")
        )

        item_counts = storage.materialize(
            scoped_views.groupBy("shelf", "item_id").agg(
                (-F.count("*")).alias("minus_viewers")
            )
        )
        ranked = Timeline.of(
            item_counts, ["shelf"], ["minus_viewers", "item_id"]
        ).running(place=running_row_number())
        totals = item_counts.groupBy("shelf").agg(
            F.sum("minus_viewers").alias("minus_total")
        )
        share = F.col("minus_viewers") / F.col("minus_total")
        rankings = ranked.hot_keys.join(ranked.rows, totals).select(
            "shelf", "place", "item_id", share.alias("share")
        )
        return cls(
            storage.store(rankings, f"{folder}/shelves"),
            storage.store(affinities, f"{folder}/tastes"),
            user_items,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TasteModel":
        return cls(
            *(spark.read.parquet(f"{folder}/{table.name}") for table in fields(cls))
        )

    def suggest(self, n: int = NUM_RECOMMENDATIONS) -> DataFrame:
        """Return the exact top ``n`` unseen items per user, without scoring every user-item pair.

        If a user has seen k items in a scope, its top ``n`` unseen items are within the first ``n + k`` ranks, and
        the global scope covers all categories the user has never visited. The weight of the item at rank ``n + k``
        also serves as a threshold for pruning the user's candidates from other scopes.
        """
        is_global = F.col("shelf") == GLOBAL_SCOPE
        global_shares = self.shelves.where(is_global).select(
            "item_id", F.col("share").alias("shop_share")
        )
        rankings = self.shelves.join(global_shares, "item_id")
        affinity = F.when(is_global, 0).otherwise(F.col("items_seen"))
        weight = affinity * F.col("share") + _GLOBAL_WEIGHT * F.col("shop_share")

        cutoff_ranks = self.tastes.withColumn("place", F.col("items_seen") + n)
        page = floor_div(F.col("place") - 1, _RANKS_PER_PAGE)
        candidate_pages = storage.materialize(
            salted_lookup_join(cutoff_ranks, rankings, ["shelf", "place"], "left")
            .withColumn(
                "bar",
                F.coalesce(
                    F.max(weight).over(Window.partitionBy("user_id")), F.lit(0.0)
                ),
            )
            .select(
                "user_id",
                "shelf",
                "items_seen",
                "bar",
                F.explode(F.sequence(F.lit(0), page)).alias("page"),
            )
        )
        pages = rankings.groupBy("shelf", page.alias("page")).agg(
            F.collect_list(F.struct("item_id", "share", "shop_share")).alias("items")
        )
        candidates = (
            salted_lookup_join(candidate_pages, pages, ["shelf", "page"])
            .select("user_id", "shelf", "items_seen", "bar", F.inline("items"))
            .where(weight >= F.col("bar"))
            .groupBy("user_id", "item_id")
            .agg(F.max(weight).alias("weight"))
            .join(self.seen, ["user_id", "item_id"], "anti")
        )
        top_items = top_n(candidates, ["user_id"], [F.desc("weight"), "item_id"], n)
        score = F.col("weight") / (F.col("items_seen") + _GLOBAL_WEIGHT)
        with_totals = top_items.join(self.tastes.where(is_global), "user_id")
        return with_totals.select("user_id", "rank_no", "item_id", score.alias("score"))


def _detect_communities(user_items: DataFrame, categories: DataFrame) -> DataFrame:
    """Assign each item a ``community`` by label propagation on its category's bipartite viewer-item graph.

    Every item starts with a unique label. In each iteration, viewers adopt the most frequent label among their items,
    then items adopt the most frequent label among their viewers. Ties go to the label of the more viewed item. An
    iteration costs one row per user-item pair, regardless of how many items a single user has seen.
    """
    viewer = F.xxhash64("user_id", "category").alias("viewer")
    edges = storage.materialize(
        salted_lookup_join(user_items, categories, ["item_id"]).select(
            viewer, "item_id"
        )
    )
    edge_count = edges.count()
    hot_keys = {
        column: HotKeys.find(edges, [column], total=edge_count)
        for column in edges.columns
    }

    def propagate_labels(
        labels: DataFrame, source_col: str, target_col: str
    ) -> DataFrame:
        label_counts = (
            hot_keys[source_col]
            .join(edges, labels)
            .groupBy(target_col, "label")
            .count()
        )
        return label_counts.groupBy(target_col).agg(
            F.max(F.struct("count", "label"))["label"].alias("label")
        )

    labels = edges.groupBy("item_id").agg(
        F.struct(F.count("*"), "item_id").alias("label")
    )
    checkpointer = storage.IterationCheckpointer()
    for _ in range(_LABEL_PROPAGATION_ITERATIONS):
        labels = checkpointer.advance(
            propagate_labels(
                propagate_labels(labels, "item_id", "viewer"), "viewer", "item_id"
            )
        )
    return labels.select("item_id", F.xxhash64("label").bitwiseOR(1).alias("community"))


def train(
    events: DataFrame,
    folder: str,
    n: int = NUM_RECOMMENDATIONS,
    holdout_seconds: int = DAY,
) -> DataFrame:
    """Train on all views except the last ``holdout_seconds``, which are reserved for evaluating the recommendations.

    Writes ``model`` and ``suggestions`` to a new ``folder``.
    """
    views = events.where(is_view() & all_not_null("user_id", "item_id", "epoch_s"))
    max_time = views.agg(F.max("epoch_s")).first()[0] or 0
    model = TasteModel.train(
        views.where(F.col("epoch_s") <= max_time - holdout_seconds), f"{folder}/model"
    )
    return storage.store(model.suggest(n), f"{folder}/suggestions")
