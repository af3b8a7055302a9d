import os
import shlex

import pytest

from starmart.cli import main
from starmart.model import DIM_CUSTOMER, DIM_DATE
from starmart.plans import sql as plans_sql
from starmart.reports import sql as reports_sql
from starmart.reports.full_run import build_standard_reports
from starmart.reports.star import Star
from starmart.sources.catalog import create_scratch_catalog
from starmart.sources.warehouse import Warehouse
from tests.expected import assert_matches_sql, fetch, rows_of
from tests.made_up import generate_edge_case_tables, write_tables


def run_cli(command: str) -> None:
    main(shlex.split(command))


def test_load_refresh_and_report(spark, awkward, tmp_path):
    run_cli(f"direct-load --source {awkward} --store {tmp_path}/star")
    run_cli(f"holidays --store {tmp_path}/star --as-of 2030-01-15")
    run_cli(f"report --store {tmp_path}/star --output {tmp_path}/reports")
    assert (
        Warehouse(spark, f"{tmp_path}/star")
        .read(DIM_DATE)
        .filter("year = 2030")
        .count()
        == 365
    )
    category_df = spark.read.parquet(f"{tmp_path}/reports").filter(
        "report = 'category'"
    )
    assert_matches_sql(
        category_df.selectExpr("item category", "rental_count"),
        reports_sql.RENTALS_BY_CATEGORY,
        awkward,
    )


def test_report_selected_by_name_is_output_in_full(spark, supplied, tmp_path, capsys):
    run_cli(f"direct-load --source {supplied} --store {tmp_path}/star")
    sql_by_report = {
        "customer": reports_sql.RENTALS_BY_CUSTOMER,
        "date": reports_sql.RENTALS_BY_DATE,
        "weekday": reports_sql.RENTALS_BY_WEEKDAY,
        "category": reports_sql.RENTALS_BY_CATEGORY,
        "top_customers": reports_sql.TOP_CUSTOMERS,
    }
    for name, sql in sql_by_report.items():
        run_cli(
            f"report --store {tmp_path}/star --name {name} --output {tmp_path}/{name}"
        )
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{name}").drop("customer_id"), sql, supplied
        )
    run_cli(f"report --store {tmp_path}/star --name customer")
    assert (
        len(capsys.readouterr().out.splitlines())
        == 1 + len(fetch(supplied, sql_by_report["customer"]))
        > 100
    )


def test_published_facts_can_be_compacted_and_republished(spark, awkward, warehouse):
    catalog = create_scratch_catalog(spark)
    warehouse_arg = f"--warehouse {warehouse.root}"
    run_cli(f"direct-load --source {awkward} --store {warehouse.root}")
    run_cli(f"publish {warehouse_arg}")
    for commands in (
        ["compact --as-of 2024-03-15"],
        ["register", "compact --as-of 2024-07-01"],
    ):
        for command in commands:
            run_cli(f"{command} {warehouse_arg} --catalog {catalog.database}")
            assert rows_of(Star.stored(catalog).facts) == rows_of(
                Star.stored(warehouse).facts
            )
        run_cli(f"apply-rental-feed --source {awkward} {warehouse_arg}")
        run_cli(f"publish {warehouse_arg}")


def test_lake_reload_is_visible_in_existing_catalog_tables(spark, awkward, tmp_path):
    tables = generate_edge_case_tables()
    subset_dir = write_tables(tmp_path, tables | {"rental": tables["rental"][:12]})
    lake_dir = os.path.relpath(tmp_path / "lake")
    catalog = create_scratch_catalog(spark)
    counts = []
    for source_dir in (awkward, subset_dir):
        run_cli(f"export --source {source_dir} --landing {lake_dir}/landing")
        run_cli(f"lake-load --landing {lake_dir}/landing --warehouse {lake_dir}/star")
        run_cli(f"register --warehouse {lake_dir}/star --catalog {catalog.database}")
        assert_matches_sql(
            build_standard_reports(Star.stored(catalog)),
            reports_sql.SOURCE_TO_REPORTS_RUN,
            source_dir,
        )
        counts.append(catalog.table("fact_rentals").count())
    assert counts[0] > counts[1] > 0
    assert set(catalog.crawl(f"{lake_dir}/star/published").values()) == {"unchanged"}


def test_customer_stream_bootstraps_from_initial_extract(
    source, awkward, warehouse, tmp_path
):
    source["customer_feed"].write.parquet(f"{tmp_path}/inbox")
    run_cli(
        f"stream --job customer-upsert --source {awkward} --inbox {tmp_path}/inbox --warehouse {warehouse.root}"
    )
    customer_df = warehouse.read(DIM_CUSTOMER).select(
        "customer_id", "customer_key", "first_name", "last_name", "email"
    )
    assert_matches_sql(customer_df, plans_sql.DATABASE_DIMENSION_UPSERT, awkward)


@pytest.mark.usefixtures("spark")
def test_query_is_resolved_by_name(awkward, capsys):
    run_cli(f"query --function reports.standard.rentals_by_weekday --source {awkward}")
    assert "Sunday" in capsys.readouterr().out


def test_missing_required_option_is_reported(capsys):
    with pytest.raises(SystemExit):
        run_cli("direct-load --source somewhere")
    assert "--store" in capsys.readouterr().err
