"""Segment customers by rental history and recommend films that similar customers rent."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.arrays import literal_array
from starmart.functions.dates import timestamp_ntz_literal
from starmart.operators.clustering import (
    fill_empty_clusters,
    k_means,
    with_center_distance,
)
from starmart.operators.embedding import spectral_embedding
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import first_free_slots
from starmart.operators.timelines import Timelines, count_before
from starmart.plans.lookups import get_customer_film_rentals, with_categories
from starmart.runtime import materialize
from starmart.sources.operational import Source, parquet_source

NUM_CLUSTERS = 12
# Pseudo-count of rentals used to smooth each cluster's film scores toward overall popularity.
PRIOR_RENTALS = 200


def build_category_profiles(source: Source) -> DataFrame:
    """Build each customer's feature vector ``point``: their share of rentals per category, by ascending category id.

    Categories are a short, fixed list, which bounds both the ids collected to the driver and each customer's count map.
    """
    category_ids = sorted(
        row.category_id for row in source["category"].select("category_id").collect()
    )
    rentals_df = with_categories(
        source["rental"].filter(F.col("customer_id").isNotNull()), source
    )
    customer_counts_df = (
        rentals_df.groupBy("customer_id", "category_id")
        .count()
        .groupBy("customer_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("category_id", "count"))).alias(
                "counts"
            ),
            F.sum("count").alias("total"),
        )
    )
    shares = F.transform(
        literal_array(category_ids, "bigint"),
        lambda category_id: F.coalesce(
            F.try_element_at("counts", category_id), F.lit(0)
        )
        / F.col("total"),
    )
    return customer_counts_df.select("customer_id", shares.alias("point"))


def customer_taste_segments(
    spark: SparkSession, source_dir: str, segments: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster customers with rentals by category mix, returning each one's segment and distance to its centroid."""
    clustered_df = k_means(
        build_category_profiles(parquet_source(spark, source_dir)),
        "customer_id",
        segments,
        seed,
    )
    clustered_df = with_center_distance(
        fill_empty_clusters(clustered_df, "customer_id", segments)
    )
    return clustered_df.select(
        "customer_id", (F.col("cluster") + 1).alias("segment"), "distance"
    )


def _rank_films_by_cluster(interactions_df: DataFrame) -> DataFrame:
    """Rank all films in each cluster by ``score``, the smoothed rental probability. ``slot`` is the 0-based rank."""
    film_counts_df = interactions_df.groupBy("cluster", "film_id").agg(
        F.count("*").alias("picks")
    )
    film_counts_df = materialize(film_counts_df, "picks")
    cluster_totals = dict(
        film_counts_df.groupBy("cluster").agg(F.sum("picks")).collect()
    )
    cluster_rows = [
        {"cluster": cluster, "group_picks": total}
        for cluster, total in cluster_totals.items()
    ]

    prior = F.col("overall") / max(sum(cluster_totals.values()), 1) * PRIOR_RENTALS
    scores_df = (
        film_counts_df.groupBy("film_id")
        .agg(F.sum("picks").alias("overall"))
        .select(
            "*",
            F.inline(
                literal_array(cluster_rows, "struct<cluster int, group_picks bigint>")
            ),
        )
        .join(film_counts_df, ["cluster", "film_id"], "left")
        .withColumn(
            "score",
            (F.coalesce("picks", F.lit(0)) + prior)
            / (F.col("group_picks") + PRIOR_RENTALS),
        )
        .select("cluster", "film_id", "score", (-F.col("score")).alias("descending"))
    )
    scores_df = materialize(scores_df, "scores")
    rankings_df = Timelines(scores_df, "cluster", ["descending", "film_id"]).scan(
        scores_df, slot=count_before()
    )
    return materialize(
        rankings_df.select("cluster", "slot", "film_id", "score"), "charts"
    )


def _join_cluster_rankings(
    df: DataFrame, rankings_df: DataFrame, key_column: str
) -> DataFrame:
    """Join customer rows to their cluster's film rankings. The join key is heavily skewed toward top-ranked films."""
    join_key = F.struct("cluster", key_column)
    lookup_df = rankings_df.withColumn("entry", join_key).drop("cluster", key_column)
    return lookup_join(
        df.withColumn("entry", join_key), lookup_df, "entry", "customer_id"
    ).drop("entry")


def recommend(history_df: DataFrame, top_n: int = 10, seed: int = 0) -> DataFrame:
    """Return the ``top_n`` highest-scoring films that each customer in ``history_df`` has not rented yet.

    Customers are clustered by the films they rent, and all films are ranked within each cluster. Each customer gets
    the top ranks in their cluster, skipping films already rented. This avoids scoring every customer-film pair, and
    a customer who has rented nearly everything still gets the remaining films.
    """
    interactions_df = materialize(
        history_df.select("customer_id", "film_id").distinct(), "seen"
    )
    embeddings_df = spectral_embedding(
        interactions_df, "customer_id", "film_id", seed=seed
    )
    assignments_df = k_means(embeddings_df, "customer_id", NUM_CLUSTERS, seed).drop(
        "point"
    )
    clustered_df = materialize(
        lookup_join(interactions_df, assignments_df, "customer_id", "film_id"),
        "peer-picks",
    )
    rankings_df = _rank_films_by_cluster(clustered_df)

    unseen_ranks_df = first_free_slots(
        _join_cluster_rankings(clustered_df, rankings_df, "film_id"),
        ["customer_id", "cluster"],
        top_n,
    )
    unseen_ranks_df = materialize(unseen_ranks_df, "free-slots")
    candidates_df = materialize(
        rankings_df.join(
            unseen_ranks_df.select("cluster", "slot").distinct(), ["cluster", "slot"]
        ),
        "offered",
    )
    return _join_cluster_rankings(unseen_ranks_df, candidates_df, "slot").select(
        "customer_id", "position", "film_id", "score"
    )


def film_recommendations(
    spark: SparkSession, source_dir: str, as_of: date = date(2024, 4, 1)
) -> DataFrame:
    """Recommend ten unseen films per customer, training only on rentals before ``as_of``."""
    rentals_df = get_customer_film_rentals(parquet_source(spark, source_dir))
    return recommend(
        rentals_df.filter(F.col("rental_date") < timestamp_ntz_literal(as_of))
    )
