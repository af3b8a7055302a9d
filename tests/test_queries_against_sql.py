"""Check every query that has a SQL equivalent against DuckDB on the supplied, edge-case and empty tables."""

import pytest

from starmart.plans import (
    date_dimension,
    dimensions,
    erasure,
    facts,
    publishing,
    rental_changes,
)
from starmart.plans import sql as plans_sql
from starmart.quality import integrity, landing, loads
from starmart.quality import sql as quality_sql
from starmart.reports import customers, demand, films, full_run, loans, standard
from starmart.reports import sql as reports_sql
from tests.expected import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    date_dimension.dim_date_observed: plans_sql.DIM_DATE_OBSERVED,
    date_dimension.holiday_calendar: plans_sql.HOLIDAY_CALENDAR,
    dimensions.dim_category_load: plans_sql.DIM_CATEGORY_LOAD,
    dimensions.dim_customer_direct: plans_sql.DIM_CUSTOMER_DIRECT,
    dimensions.dim_customer_lake: plans_sql.DIM_CUSTOMER_LAKE,
    dimensions.dim_film_direct: plans_sql.DIM_FILM_DIRECT,
    dimensions.dim_film_lake: plans_sql.DIM_FILM_LAKE,
    erasure.customer_erasure: plans_sql.CUSTOMER_ERASURE,
    facts.rentals_enriched: plans_sql.RENTALS_ENRICHED,
    publishing.external_tables_register: plans_sql.EXTERNAL_TABLES_REGISTER,
    publishing.lake_month_compaction: plans_sql.LAKE_MONTH_COMPACTION,
    publishing.lake_publish_by_day: plans_sql.LAKE_PUBLISH_BY_DAY,
    publishing.lake_warehouse_load: plans_sql.LAKE_WAREHOUSE_LOAD,
    publishing.star_tables_create: plans_sql.STAR_TABLES_CREATE,
    rental_changes.daily_counts_refresh: plans_sql.DAILY_COUNTS_REFRESH,
    rental_changes.fact_incremental_append: plans_sql.FACT_INCREMENTAL_APPEND,
    rental_changes.fact_late_changes_merge: plans_sql.FACT_LATE_CHANGES_MERGE,
    rental_changes.fact_rejects: plans_sql.FACT_REJECTS,
    rental_changes.landing_rental_cleanse: plans_sql.LANDING_RENTAL_CLEANSE,
    integrity.constraint_report: quality_sql.CONSTRAINT_REPORT,
    integrity.orphan_references: quality_sql.ORPHAN_REFERENCES,
    integrity.warehouse_audit: quality_sql.WAREHOUSE_AUDIT,
    landing.landing_damage_report: quality_sql.LANDING_DAMAGE_REPORT,
    landing.landing_source_diff: quality_sql.LANDING_SOURCE_DIFF,
    loads.load_profile_reconciliation: quality_sql.LOAD_PROFILE_RECONCILIATION,
    loads.staging_preview: quality_sql.STAGING_PREVIEW,
    customers.cohort_retention: reports_sql.COHORT_RETENTION,
    customers.customer_activity_profile: reports_sql.CUSTOMER_ACTIVITY_PROFILE,
    customers.customer_identity_clusters: reports_sql.CUSTOMER_IDENTITY_CLUSTERS,
    customers.customer_visits: reports_sql.CUSTOMER_VISITS,
    demand.category_allocation: reports_sql.CATEGORY_ALLOCATION,
    demand.daily_rental_trend: reports_sql.DAILY_RENTAL_TREND,
    demand.holiday_weekend_demand: reports_sql.HOLIDAY_WEEKEND_DEMAND,
    films.co_rented_categories: reports_sql.CO_RENTED_CATEGORIES,
    films.co_rented_films: reports_sql.CO_RENTED_FILMS,
    films.top_films_per_category: reports_sql.TOP_FILMS_PER_CATEGORY,
    full_run.source_to_reports_run: reports_sql.SOURCE_TO_REPORTS_RUN,
    loans.film_utilization: reports_sql.FILM_UTILIZATION,
    loans.loans_out_per_day: reports_sql.LOANS_OUT_PER_DAY,
    loans.overdue_rentals: reports_sql.OVERDUE_RENTALS,
    loans.overlapping_loans: reports_sql.OVERLAPPING_LOANS,
    standard.rental_cube: reports_sql.RENTAL_CUBE,
    standard.rentals_by_category: reports_sql.RENTALS_BY_CATEGORY,
    standard.rentals_by_customer: reports_sql.RENTALS_BY_CUSTOMER,
    standard.rentals_by_date: reports_sql.RENTALS_BY_DATE,
    standard.rentals_by_weekday: reports_sql.RENTALS_BY_WEEKDAY,
    standard.top_customers: reports_sql.TOP_CUSTOMERS,
}


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, query, on_all_tables):
    on_all_tables(
        lambda folder: assert_matches_sql(
            query(spark, folder), REFERENCE_SQL_BY_QUERY[query], folder
        )
    )
