"""Tests for load idempotency, recovery after an interruption, and loads between databases."""

from datetime import date

import pytest

from starmart.model import DIM_DATE
from starmart.plans import sql as plans_sql
from starmart.plans.date_dimension import refresh_holidays
from starmart.plans.dimensions import build_lake_films
from starmart.plans.publishing import publish_star
from starmart.plans.rental_changes import (
    ACCEPTED_RENTALS,
    REJECTED_RENTALS,
    append_completed,
    merge_late_changes,
    refresh_daily_counts,
    split_rejects,
)
from starmart.plans.rental_feed import RAW_TEXT_COLUMNS
from starmart.reports import full_run, standard
from starmart.reports import sql as reports_sql
from starmart.reports.star import Star
from starmart.sources.catalog import create_scratch_catalog
from starmart.sources.operational import Source
from tests.expected import assert_matches_sql, fetch, rows_of


def stop(*_):
    raise InterruptedError


def make_source_failing_before_facts(source: Source) -> Source:
    """Return a source that fails on reading the inventory table, which only the fact load needs."""
    return Source(
        source.spark, lambda name: stop() if name == "inventory" else source[name]
    )


def test_resumed_run_skips_completed_stages(
    spark, source, awkward, tmp_path, monkeypatch
):
    catalog = create_scratch_catalog(spark)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(full_run, "publish_star", stop)
        full_run.run_source_to_reports(source, str(tmp_path), catalog, "nightly")
    monkeypatch.setattr(full_run, "refresh_from_landing", stop)
    reports = full_run.run_source_to_reports(
        Source(spark, stop), str(tmp_path), catalog, "nightly"
    )
    assert_matches_sql(reports, reports_sql.SOURCE_TO_REPORTS_RUN, awkward)


def test_holiday_refresh_updates_only_flags_within_date_range(store, frame):
    out_of_range_row = (
        20230704,
        date(2023, 7, 4),
        4,
        7,
        2023,
        "Tuesday",
        False,
        False,
        3,
    )
    in_range_row = (
        20240704,
        date(2024, 7, 4),
        4,
        7,
        2024,
        "hand-edited",
        False,
        False,
        3,
    )
    with store.transaction() as transaction:
        transaction.replace(
            DIM_DATE, frame(DIM_DATE.ddl, [out_of_range_row, in_range_row])
        )
    refresh_holidays(store, date(2024, 5, 26))
    rows_by_date_key = {row[0]: row for row in rows_of(store.read(DIM_DATE))}
    assert len(rows_by_date_key) == 1 + 396
    assert rows_by_date_key[20230704] == out_of_range_row
    assert rows_by_date_key[20240704] == (*in_range_row[:6], True, *in_range_row[7:])
    assert rows_by_date_key[20240705] == (
        20240705,
        date(2024, 7, 5),
        5,
        7,
        2024,
        "Friday",
        False,
        False,
        3,
    )


@pytest.mark.parametrize(
    "apply",
    [
        lambda store, batch: append_completed(store, batch, date(2024, 3, 1)),
        merge_late_changes,
        refresh_daily_counts,
    ],
    ids=["append", "merge", "counts"],
)
def test_replayed_batch_writes_nothing(source, warehouse, apply):
    for _ in range(2):
        apply(warehouse, source["landing_rental"])
    assert warehouse.version() == 1


def test_every_candidate_is_accepted_or_quarantined_with_raw_text(
    source, warehouse, awkward
):
    landing_df = source["landing_rental"]
    split_rejects(warehouse, landing_df, source)
    accepted_df = warehouse.read(ACCEPTED_RENTALS)
    rejected_df = warehouse.read(REJECTED_RENTALS)
    query = f"""SELECT change_id FROM ({plans_sql.LATEST_LANDED})
                     UNION SELECT change_id FROM ({plans_sql.CLEANSED_LANDING}) WHERE rental_id = 0 ORDER BY 1"""
    assert rows_of(
        accepted_df.select("change_id").union(rejected_df.select("change_id"))
    ) == fetch(awkward, query)
    assert (
        rejected_df.select("change_id", *RAW_TEXT_COLUMNS)
        .subtract(landing_df.drop("extract_date"))
        .isEmpty()
    )


def test_raw_codes_replace_film_language_and_category_names(source):
    films = build_lake_films(source, raw_codes=True)
    assert rows_of(films.select("language", "category")) == rows_of(
        films.select("language_id", "original_language_id")
    )


def test_reports_can_join_on_surrogate_or_natural_keys(frame):
    facts = frame("customer_key bigint, film_key bigint", [(1, 1)])
    customer_rows = [(1, 2, "by", "key"), (2, 1, "by", "id")]
    customers = frame(
        "customer_key bigint, customer_id bigint, first_name string, last_name string",
        customer_rows,
    )
    films = frame(
        "film_key bigint, film_id bigint, category string",
        [(1, 2, "by key"), (2, 1, "by id")],
    )
    star = Star(facts, customers, films, frame(DIM_DATE.ddl, []))
    for join_on in ("key", "id"):
        assert rows_of(standard.count_per_category(star, join_on)) == [
            (f"by {join_on}", 1)
        ]
        assert (
            standard.busiest_customers(star, join_on=join_on).first().full_name
            == f"by {join_on}"
        )
