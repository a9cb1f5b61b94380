"""Cluster communes by the sector distribution of their establishments."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmline.functions.codes import division_of
from firmline.model.codes import ACTIVE
from firmline.model.register import ACTIVITY, COMMUNE, STATE
from firmline.plans.periods import filter_public_stock
from firmline.session import run_concurrently
from firmline.sources.scratch import materialise

# Below this many active establishments, a commune's sector distribution is mostly noise.
MIN_ACTIVE = 5
# K-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def build_sector_profiles(stock: DataFrame) -> DataFrame:
    """Return each commune's active establishment count (`nb_active`) and shares by sorted division (`profile`)."""
    active_df = (
        filter_public_stock(stock)
        .filter(F.col(STATE) == ACTIVE)
        .dropna(subset=[COMMUNE, ACTIVITY])
    )
    counts = active_df.groupBy(
        F.col(COMMUNE).alias("code_commune"), division_of(ACTIVITY).alias("division")
    ).count()
    # Divisions are two-character codes, so the collected arrays stay small regardless of commune size.
    divisions = counts.agg(F.sort_array(F.collect_set("division"))).scalar()
    count_map = F.map_from_entries(F.collect_list(F.struct("division", "count")))
    communes = counts.groupBy("code_commune").agg(
        F.sum("count").alias("nb_active"), count_map.alias("mix")
    )
    shares = F.transform(
        "divisions",
        lambda code: F.coalesce(F.col("mix")[code], F.lit(0)) / F.col("nb_active"),
    )
    eligible_df = communes.filter(F.col("nb_active") >= MIN_ACTIVE).withColumn(
        "divisions", divisions
    )
    return eligible_df.select("code_commune", "nb_active", shares.alias("profile"))


def cluster_communes(stock: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Assign each commune a `cluster_id` using k-means on its sector profile. Communes are not weighted by size."""
    profiles = materialise(build_sector_profiles(stock), "profiles")
    if profiles.isEmpty():
        return profiles.select(
            "code_commune", "nb_active", F.lit(0).alias("cluster_id")
        )
    features = profiles.withColumn("features", array_to_vector(F.col("profile")))
    # Unlike the block solver, the row solver handles having fewer distinct points than clusters.
    k_means = partial(
        KMeans,
        k=num_clusters,
        solver="row",
        maxIter=100,
        tol=1e-9,
        predictionCol="cluster_id",
    )
    models = run_concurrently(
        stock.sparkSession,
        *(partial(k_means(seed=seed).fit, features) for seed in _SEEDS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).select(
        "code_commune", "nb_active", "cluster_id"
    )
