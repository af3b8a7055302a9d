"""Tests that approximate and nondeterministic queries stay within their statistical or numerical error bounds."""

from collections import Counter
from math import sqrt

import numpy as np
import pytest

from starmart.plans import sql as plans_sql
from starmart.reports.estimates import (
    approx_active_customers,
    approx_heavy_hitters,
    approx_loan_percentiles,
)
from starmart.reports.films import film_sequence_rank
from starmart.reports.sql import CATEGORY_RENTALS, CUSTOMER_FILM_RENTALS, STORE_RENTALS
from tests.expected import exact_page_rank, fetch, rows_of


def assert_counts_within_tolerance(observed: Counter, expected: dict) -> None:
    assert observed.keys() <= expected.keys()
    assert all(
        abs(observed[value] - mean) <= 6 * sqrt(mean) + 6
        for value, mean in expected.items()
    )


def fetch_item_counts(data_dir: str, sql: str) -> dict[int, int]:
    return {item: count for item, count, _ in fetch(data_dir, sql)}


def fetch_inventory_film_map(data_dir: str) -> dict[int, int]:
    return dict(
        fetch(
            data_dir,
            "SELECT inventory_id, film_id FROM src_inventory WHERE film_id IS NOT NULL",
        )
    )


def test_distinct_customers_are_estimated_within_five_percent(spark, on_all_tables):
    exact_sql = f"""
        SELECT date_trunc('month', rented)::DATE AS rental_month, store_id, count(*), count(DISTINCT customer_id)
        FROM ({STORE_RENTALS}) WHERE customer_id IS NOT NULL
        GROUP BY CUBE (rental_month, store_id) HAVING count(*) > 0 ORDER BY ALL NULLS FIRST"""

    def check(data_dir):
        expected = [
            (*group, pytest.approx(exact, rel=0.05, abs=2))
            for *group, exact in fetch(data_dir, exact_sql)
        ]
        assert rows_of(approx_active_customers(spark, data_dir)) == expected

    on_all_tables(check)


def test_loan_percentile_rank_error_is_within_half_a_percent(spark, on_all_tables):
    durations_sql = f"""
        SELECT category_id, list((epoch_us(return_date) - epoch_us(rental_date)) / 1e6)
        FROM ({CATEGORY_RENTALS}) WHERE return_date >= rental_date GROUP BY 1"""

    def check(data_dir):
        durations = {
            category: np.array(seconds)
            for category, seconds in fetch(data_dir, durations_sql)
        }
        rows = rows_of(approx_loan_percentiles(spark, data_dir))
        assert [row[:2] for row in rows] == sorted(
            (category, len(seconds)) for category, seconds in durations.items()
        )
        for category, count, *estimates in rows:
            for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
                assert (durations[category] <= estimate).sum() >= (
                    quantile - 0.005
                ) * count - 1
                assert (durations[category] < estimate).sum() <= (
                    quantile + 0.005
                ) * count + 1

    on_all_tables(check)


def test_heavy_hitters_include_all_frequent_and_no_infrequent_items(
    spark, on_all_tables
):
    def check(data_dir):
        rows = rows_of(approx_heavy_hitters(spark, data_dir))
        for kind, sql in [
            ("customer", plans_sql.CUSTOMER_POPULARITY),
            ("film", plans_sql.FILM_POPULARITY),
        ]:
            counts = fetch_item_counts(data_dir, sql)
            total, reported = sum(counts.values()), {
                item: estimate for k, item, estimate in rows if k == kind
            }
            assert reported.keys() >= {
                item for item, count in counts.items() if count >= 0.005 * total
            }
            assert all(counts[item] >= 0.004 * total for item in reported)
            assert all(
                abs(estimate - counts[item]) <= 0.001 * total
                for item, estimate in reported.items()
            )

    on_all_tables(check)


def test_film_page_rank_matches_exact_solution(spark, on_all_tables):
    transitions_sql = f"""
        SELECT lag(film_id) OVER (PARTITION BY customer_id ORDER BY rental_date, rental_id), film_id
        FROM ({CUSTOMER_FILM_RENTALS})"""

    def check(data_dir):
        transitions = fetch(data_dir, transitions_sql)
        films = sorted({dst for _, dst in transitions})
        edge_weights = Counter(
            (src, dst) for src, dst in transitions if src not in (None, dst)
        )
        ranks = rows_of(film_sequence_rank(spark, data_dir))
        assert [film for film, _ in ranks] == films
        np.testing.assert_allclose(
            [score for _, score in ranks],
            exact_page_rank(films, edge_weights),
            rtol=1e-8,
        )

    on_all_tables(check)
