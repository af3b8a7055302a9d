"""Tests that the ML models return valid output on any dataset, beat holdout baselines and have no data leakage."""

import os
from collections import Counter, defaultdict
from datetime import datetime
from math import isfinite

import numpy as np
import pytest

from starmart.learning.forecast import daily_demand_forecast
from starmart.learning.lateness import late_return_prediction
from starmart.learning.tastes import (
    _join_cluster_rankings,
    customer_taste_segments,
    film_recommendations,
)
from starmart.reports.sql import CATEGORY_RENTALS, CUSTOMER_FILM_RENTALS
from starmart.runtime import run_concurrently
from tests.expected import assert_matches_sql, fetch, rows_of
from tests.made_up import generate_edge_case_tables, write_tables
from tests.test_operators import get_max_partition_fraction

APRIL = datetime(2024, 4, 1)

LABELED_RENTALS_SQL = """
SELECT *, return_date::DATE - rental_date::DATE > rental_duration AS is_late
FROM src_rental JOIN src_inventory USING (inventory_id) JOIN src_film USING (film_id) WHERE rental_duration IS NOT NULL
"""


def test_recommendations_are_unseen_and_beat_popularity_baseline(
    spark, on_all_tables, supplied
):
    def check(data_dir):
        seen = defaultdict(set)
        holdout = set()
        popularity = Counter()
        for _, rental_date, customer, film in fetch(data_dir, CUSTOMER_FILM_RENTALS):
            if rental_date < APRIL:
                seen[customer].add(film)
                popularity[film] += 1
            else:
                holdout.add((customer, film))
        recommendations = defaultdict(list)
        for customer, *entry in rows_of(film_recommendations(spark, data_dir)):
            recommendations[customer].append(entry)
        assert recommendations.keys() <= seen.keys()

        ranked_films = sorted(popularity, key=lambda film: (-popularity[film], film))
        hits = 0
        baseline_hits = 0
        for customer, seen_films in seen.items():
            candidates = [film for film in ranked_films if film not in seen_films]
            ranks, films, scores = (
                [entry[i] for entry in recommendations[customer]] for i in range(3)
            )
            assert ranks == list(range(1, min(len(candidates), 10) + 1))
            assert len(set(films)) == len(films) and set(films) <= set(candidates)
            assert all(map(isfinite, scores)) and scores == sorted(scores, reverse=True)
            hits += sum((customer, film) in holdout for film in films)
            baseline_hits += sum(
                (customer, film) in holdout for film in candidates[:10]
            )
        assert data_dir != supplied or hits >= 1.4 * baseline_hits > 0

    on_all_tables(check)


def test_late_return_prediction_beats_base_rate(spark, on_all_tables, supplied):
    def check(data_dir):
        predictions_df = late_return_prediction(spark, data_dir)
        labels_sql = f"SELECT rental_id, is_late FROM ({LABELED_RENTALS_SQL}) WHERE rental_date >= '{APRIL}'"
        assert_matches_sql(
            predictions_df.drop("late_probability"), labels_sql, data_dir
        )
        rows = rows_of(predictions_df)
        assert all(0 < probability < 1 for _, probability, _ in rows)
        if data_dir == supplied:
            base_rate_sql = f"SELECT avg(is_late::INT) FROM ({LABELED_RENTALS_SQL}) WHERE greatest(rental_date, return_date) < '{APRIL}'"
            ((base_rate,),) = fetch(data_dir, base_rate_sql)
            probabilities, labels = np.array(
                [row[1:] for row in rows if row[2] is not None], dtype=float
            ).T
            assert np.mean((probabilities - labels) ** 2) <= 0.93 * np.mean(
                (base_rate - labels) ** 2
            )

    on_all_tables(check)


def test_forecast_beats_daily_mean_baseline(spark, on_all_tables, supplied):
    expected_sql = f"""
        WITH rentals AS ({CATEGORY_RENTALS})
        SELECT category_id, forecast_date,
               (SELECT count(*) FROM rentals r
                WHERE r.category_id = c.category_id AND rental_date::DATE = forecast_date) AS actual, baseline
        FROM (SELECT category_id, DATE '2024-05-01' + unnest(range(31))::INT AS forecast_date,
                     count(*) / (SELECT DATE '2024-05-01' - min(rental_date)::DATE FROM src_rental) AS baseline
              FROM rentals WHERE rental_date < '2024-05-01' GROUP BY 1) c"""

    def check(data_dir):
        result_df = daily_demand_forecast(spark, data_dir)
        assert_matches_sql(result_df.drop("forecast"), expected_sql, data_dir)
        forecast, actual, baseline = (
            np.array([row[2:] for row in rows_of(result_df)], dtype=float)
            .reshape(-1, 3)
            .T
        )
        assert np.isfinite(forecast).all() and (forecast >= 0).all()
        assert (
            data_dir != supplied
            or np.abs(forecast - actual).mean()
            <= 0.9 * np.abs(baseline - actual).mean()
        )

    on_all_tables(check)


def test_segments_converge_with_low_inertia(spark, on_all_tables, supplied):
    counts_sql = f"""
        SELECT customer_id, category_id, count(*) FROM ({CATEGORY_RENTALS}) WHERE customer_id NOTNULL GROUP BY ALL"""

    def check(data_dir):
        counts = {
            (customer, category): n
            for customer, category, n in fetch(data_dir, counts_sql)
        }
        customers, categories = (sorted({pair[i] for pair in counts}) for i in range(2))
        rows = rows_of(customer_taste_segments(spark, data_dir))
        assert [row[0] for row in rows] == customers
        if not rows:
            return
        profiles = np.array(
            [
                [counts.get((row[0], category), 0) for category in categories]
                for row in rows
            ]
        )
        profiles = profiles / profiles.sum(axis=1, keepdims=True)
        segments = np.array([row[1] for row in rows]) - 1
        assert set(segments) == set(range(6))

        centroids = np.array(
            [profiles[segments == segment].mean(axis=0) for segment in range(6)]
        )
        distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
        assigned_distances = distances[np.arange(len(rows)), segments]
        np.testing.assert_allclose(
            [row[2] for row in rows], assigned_distances, atol=1e-9
        )
        assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95
        assert (
            data_dir != supplied
            or (assigned_distances**2).sum()
            <= 0.75 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
        )

    on_all_tables(check)


@pytest.mark.parametrize(
    "query",
    [customer_taste_segments, film_recommendations],
    ids=lambda query: query.__name__,
)
def test_clusters_do_not_depend_on_partition_count(spark, configure, query):
    results = []
    for num_partitions in ("4", "8"):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        results.append(rows_of(query(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1")))
    assert results[0] == results[1]


def test_cluster_ranking_join_distributes_skewed_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(60_000).selectExpr(
        "id customer_id", "0 cluster", "if(id % 3 = 0, 0, id % 1000) slot"
    )
    joined_df = _join_cluster_rankings(
        skewed_df,
        spark.range(1000).selectExpr("0 cluster", "id slot", "-id film_id"),
        "slot",
    )
    assert joined_df.count() == 60_000 and get_max_partition_fraction(joined_df) < 0.25


@pytest.fixture(scope="module")
def other_future(tmp_path_factory) -> str:
    """Write the edge-case tables with different holdout data.

    Rentals are in reverse order, return dates from April onward are null, and extra rentals are added in late May.
    """
    tables = generate_edge_case_tables()
    rentals = [
        (*row[:4], None, *row[5:]) if row[4] and row[4] >= APRIL else row
        for row in reversed(tables["rental"])
    ]
    extra_rentals = [
        (10**6 + n, datetime(2024, 5, 30), *row[2:])
        for n, row in enumerate(rentals[:200])
    ]
    return write_tables(
        tmp_path_factory.mktemp("other_future"),
        tables | {"rental": rentals + extra_rentals},
    )


@pytest.mark.parametrize(
    ("query", "learned"),
    [
        (film_recommendations, lambda df: df),
        (
            late_return_prediction,
            lambda df: df.filter("rental_id < 1000000").drop("is_late"),
        ),
        (daily_demand_forecast, lambda df: df.drop("actual", "baseline")),
    ],
    ids=["recommendations", "lateness", "forecast"],
)
def test_holdout_rentals_do_not_leak_into_training(
    spark, awkward, other_future, query, learned
):
    original, modified = run_concurrently(
        spark,
        lambda data_dir: rows_of(learned(query(spark, data_dir))),
        [awkward, other_future],
    )
    assert original and original == [
        (*key, pytest.approx(value, rel=1e-9)) for *key, value in modified
    ]
