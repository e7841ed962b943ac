"""Recommend product pages to each user with collaborative filtering.

Implicit ALS learns latent factors from user-page interactions, and k-means on the normalized item factors
clusters co-viewed pages into topics. Paths are treated as opaque identifiers. The model assumes a user picks
a topic in proportion to their own views plus a global prior, then a page by its popularity in that topic:

    score(user, page) = viewers(page) * (user views in topic / total topic views + prior / total views)

The page ranking within a topic is therefore the same for all users. A user's exact top unseen pages can be
found among the top pages of their own topics and of the whole site, which avoids pairwise comparisons of
users or pages.
"""

from __future__ import annotations

from typing import Any

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from trailhouse.operators.joins import lookup_join
from trailhouse.operators.ordering import Ordering
from trailhouse.operators.ranking import top_n_per_group
from trailhouse.plans.analytics.periods import DaySpan
from trailhouse.plans.models.classifier import report_metrics
from trailhouse.schemas import PAGEVIEW
from trailhouse.session import checkpoint_df, checkpoint_with_metrics

PRODUCT_PREFIX = "/p/"
HOLDOUT_DAYS = 14

# Strength of the prior, as a pseudocount of user views.
SMOOTHING_VIEWS = 1.0

NUM_TOPICS = 24
ALS_PARAMS = {
    "rank": 12,
    "alpha": 20.0,
    "regParam": 1.0,
    "maxIter": 5,
    "implicitPrefs": True,
    "seed": 0,
}

# Sentinel topic ID for the site-wide page ranking.
_GLOBAL_TOPIC = -1

_TIE_BREAK_BUCKETS = 256


def recommend_product_pages(
    events: DataFrame, output: str, prefix: str = PRODUCT_PREFIX, limit: int = 10
) -> DataFrame:
    """Recommend pages from views before the table's last two weeks, and evaluate on that holdout period.

    Writes the recommendations to ``output/recommendations`` and the hit rate to ``output/quality.json``.
    """
    spark = events.sparkSession
    holdout_start = DaySpan.of(events).start_of_last(HOLDOUT_DAYS)
    views = events.filter(
        (col("event_type") == PAGEVIEW)
        & col("user_id").isNotNull()
        & col("path").startswith(prefix)
    )
    train_views = checkpoint_df(
        views.filter(col("event_time") < holdout_start)
        .select("user_id", "path")
        .distinct()
    )
    recommend(with_topics(train_views), limit).write.parquet(
        f"{output}/recommendations"
    )
    recommendations = spark.read.parquet(f"{output}/recommendations")

    test_views = (
        views.filter(col("event_time") >= holdout_start)
        .select("user_id", "path")
        .distinct()
    )
    report_metrics(
        spark, output, _compute_hit_rate(recommendations, train_views, test_views)
    )
    return recommendations


def with_topics(views: DataFrame, num_topics: int = NUM_TOPICS) -> DataFrame:
    """Add the learned ``topic`` of each ``path``. ALS needs integer IDs; hash collisions only cause shared factors."""
    if views.isEmpty():
        return views.withColumn("topic", lit(0))
    hashed = views.withColumn("id", F.hash("path"))
    num_blocks = views.sparkSession.sparkContext.defaultParallelism
    ratings = hashed.select(
        F.hash("user_id").alias("user"),
        col("id").alias("item"),
        lit(1.0).alias("rating"),
    )
    item_factors = (
        ALS(numUserBlocks=num_blocks, numItemBlocks=num_blocks, **ALS_PARAMS)
        .fit(ratings)
        .itemFactors
    )
    vectors = item_factors.select(
        "id", array_to_vector(col("features")).alias("factors")
    )
    normalized, metrics = checkpoint_with_metrics(
        Normalizer(inputCol="factors", outputCol="features").transform(vectors),
        pages=count("*"),
    )
    kmeans = KMeans(
        k=max(2, min(num_topics, metrics["pages"])),
        maxIter=10,
        seed=0,
        predictionCol="topic",
    )
    page_topics = kmeans.fit(normalized).transform(normalized).select("id", "topic")
    return lookup_join(hashed, page_topics, ["id"]).drop("id")


def recommend(views: DataFrame, limit: int) -> DataFrame:
    """Return each user's top ``limit`` unseen paths by ``page_rank``, from distinct ``(user_id, path, topic)`` rows."""
    topic_views = views.withColumn("list", explode(array("topic", lit(_GLOBAL_TOPIC))))
    # A user's top unseen pages in a topic always rank within the first own_views + limit positions.
    candidate_ranks = (
        topic_views.groupBy("user_id", "list")
        .agg(count("*").alias("own_views"))
        .withColumn("place", explode(sequence(lit(1), col("own_views") + limit)))
    )
    prior = SMOOTHING_VIEWS * col("viewers") / views.agg(count("*")).scalar()
    interest = when(
        col("list") != _GLOBAL_TOPIC,
        col("own_views") * col("viewers") / col("list_views"),
    )
    candidates = (
        lookup_join(
            candidate_ranks,
            _rank_pages_by_viewers(topic_views),
            ["list", "place"],
            "inner",
        )
        .groupBy("user_id", "path")
        .agg(
            F.max(coalesce(interest, lit(0.0))).alias("interest"),
            F.max("viewers").alias("viewers"),
        )
        .join(views, ["user_id", "path"], "left_anti")
        .withColumn("score", col("interest") + prior)
    )
    top_pages = top_n_per_group(
        candidates, ["user_id"], [desc("score"), asc("path")], limit, "page_rank"
    )
    return top_pages.select("user_id", "page_rank", "path")


def _rank_pages_by_viewers(topic_views: DataFrame) -> DataFrame:
    """Rank each topic's pages by viewer count as ``place``. A hash breaks ties and reduces skew from the long tail."""
    pages = checkpoint_df(
        topic_views.groupBy("list", "path").agg(count("*").alias("viewers"))
    )
    bucketed = pages.withColumn(
        "tier",
        pmod(xxhash64("path"), lit(_TIE_BREAK_BUCKETS))
        - col("viewers") * _TIE_BREAK_BUCKETS,
    )
    ranked = Ordering(["list"], ["tier", "path"], col("tier")).with_running_sums(
        bucketed, place=lit(1)
    )
    totals = pages.groupBy("list").agg(F.sum("viewers").alias("list_views"))
    return lookup_join(ranked, totals, ["list"], "inner")


def _compute_hit_rate(
    recommendations: DataFrame, train_views: DataFrame, test_views: DataFrame
) -> dict[str, Any]:
    """Compute the hit rate among training users who viewed a page eligible for recommendation in the holdout."""
    join_keys = ["user_id", "path"]
    known_pages = train_views.select("path").distinct()
    known_user_views = test_views.join(
        train_views.select("user_id").distinct(), "user_id", "left_semi"
    )
    eligible = lookup_join(
        known_user_views.join(train_views, join_keys, "left_anti"),
        known_pages,
        ["path"],
        "left_semi",
    )
    users = (
        eligible.join(recommendations, join_keys, "left")
        .groupBy("user_id")
        .agg(count("page_rank").alias("found"))
    )
    user_count, hits = users.agg(count("*"), count_if(col("found") > 0)).first()
    return {
        "tested_users": user_count,
        "hits": hits,
        "hit_rate": hits / user_count if user_count else None,
    }
