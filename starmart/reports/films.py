"""Film reports: top-N rankings, market basket analysis and PageRank over rental sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.operators.baskets import count_co_occurrences
from starmart.operators.graphs import page_rank
from starmart.operators.joins import HotKeys, lookup_join
from starmart.operators.ranking import top_per_group
from starmart.operators.timelines import Timelines, max_before
from starmart.plans.lookups import (
    get_category_links,
    get_customer_film_rentals,
    filter_dated_rentals,
    truncate_rental_dates,
    with_categories,
    with_inventory_attribute,
)
from starmart.runtime import materialize
from starmart.sources.operational import parquet_source

BASKET_KEY = ("customer_id", "rental_date")


def top_films_per_category(
    spark: SparkSession, source_dir: str, size: int = 10
) -> DataFrame:
    """Return the ``size`` most rented films per category and month, breaking ties by lowest film id."""
    source = parquet_source(spark, source_dir)
    monthly_counts = (
        with_inventory_attribute(
            filter_dated_rentals(truncate_rental_dates(source)), source, "film_id"
        )
        .groupBy("film_id", month_start(F.col("rental_date")).alias("rental_month"))
        .agg(F.count("*").alias("rental_count"))
        .join(
            source["film"]
            .select("film_id", "title")
            .join(get_category_links(source), "film_id"),
            "film_id",
        )
    )
    top_films = top_per_group(
        monthly_counts, ["category_id", "rental_month"], "rental_count", "film_id", size
    )
    return top_films.select(
        "category_id", "rental_month", "position", "film_id", "title", "rental_count"
    )


def co_rented_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count film pairs rented in the same basket (same customer and timestamp) and compute their ``lift``."""
    rentals = get_customer_film_rentals(parquet_source(spark, source_dir))
    basket_items = materialize(
        rentals.select(*BASKET_KEY, "film_id").distinct(), "baskets"
    )
    total_baskets = (
        basket_items.select(*BASKET_KEY).distinct().agg(F.count("*")).scalar()
    )
    film_counts = materialize(basket_items.groupBy("film_id").count(), "film-baskets")
    lift = (
        F.col("basket_count").cast("double")
        * total_baskets
        / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    )
    pairs = materialize(
        count_co_occurrences(basket_items, BASKET_KEY, "film_id").toDF(
            "film_a", "film_b", "basket_count"
        ),
        "pairs",
    )
    hot_keys = HotKeys(pairs, "film_a", "film_b")
    pairs = lookup_join(
        pairs,
        film_counts.toDF("film_a", "baskets_a"),
        "film_a",
        "film_b",
        like=hot_keys,
    )
    pairs = lookup_join(
        pairs,
        film_counts.toDF("film_b", "baskets_b"),
        "film_b",
        "film_a",
        like=hot_keys,
    )
    return pairs.select("film_a", "film_b", "basket_count", lift.alias("lift"))


def co_rented_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count category pairs rented in the same basket (same customer and timestamp) and compute their ``lift``.

    Categories have a low, fixed cardinality, so unlike film pairs, neither the work per basket nor the output
    grows with basket size.
    """
    source = parquet_source(spark, source_dir)
    baskets = with_categories(
        source["rental"].dropna(subset=BASKET_KEY), source
    ).groupBy(*BASKET_KEY)
    itemsets = (
        baskets.agg(F.sort_array(F.collect_set("category_id")).alias("mix"))
        .groupBy("mix")
        .count()
    )
    itemsets = materialize(itemsets, "category-mixes")
    exploded = itemsets.select("*", F.posexplode("mix").alias("place", "category_a"))
    category_counts = exploded.groupBy("category_a").agg(
        F.sum("count").cast("double").alias("baskets_a")
    )
    total_baskets = itemsets.agg(F.sum("count").cast("double")).scalar()
    lift = (
        F.col("basket_count")
        * total_baskets
        / (F.col("baskets_a") * F.col("baskets_b"))
    )
    return (
        exploded.withColumn(
            "category_b", F.explode(F.slice("mix", F.col("place") + 2, F.size("mix")))
        )
        .groupBy("category_a", "category_b")
        .agg(F.sum("count").alias("basket_count"))
        .join(category_counts, "category_a")
        .join(category_counts.toDF("category_b", "baskets_b"), "category_b")
        .select("category_a", "category_b", "basket_count", lift.alias("lift"))
    )


def film_sequence_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each film's PageRank in the graph of transitions between a customer's consecutive rentals."""
    source = parquet_source(spark, source_dir)
    order_by = ["rental_date", "rental_id"]
    rentals = Timelines(source["rental"], "customer_id", order_by).scan(
        get_customer_film_rentals(source),
        previous=max_before(F.struct(*order_by, "film_id")),
    )
    edges = rentals.groupBy(
        F.col("previous.film_id").alias("source"), F.col("film_id").alias("target")
    )
    edges = materialize(edges.agg(F.count("*").alias("weight")), "steps")
    nodes = edges.select(F.col("target").alias("node")).distinct()
    return page_rank(nodes, edges.filter(F.col("source") != F.col("target"))).toDF(
        "film_id", "score"
    )
