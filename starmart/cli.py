"""Run warehouse jobs from a shell or a scheduler.

A SOURCE or STORE is a folder, or db:ROLE for the database configured under spark.starmart.jdbc.ROLE.*.
"""

from __future__ import annotations

import argparse
import csv
import inspect
import logging
import pkgutil
import sys
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starmart.model import CORE_STAR
from starmart.operators.frames import create_local_frame
from starmart.plans.customer_changes import apply_edits, seed_customers
from starmart.plans.date_dimension import refresh_holidays
from starmart.plans.direct_load import load_direct
from starmart.plans.erasure import erase_customers
from starmart.plans.export import OPERATIONAL_TABLES, export_report, export_tables
from starmart.plans.incremental import extract_changed_rentals
from starmart.plans.publishing import (
    compact_facts,
    create_star_tables,
    load_lake,
    publish_star,
    register_star,
    list_superseded_files,
)
from starmart.plans.relational import mirror_star
from starmart.plans.rental_changes import merge_into_star
from starmart.plans.synthetic_rentals import (
    DAILY_RENTALS,
    append_drawn_rentals,
    insert_drawn_rentals,
)
from starmart.quality.integrity import audit_star
from starmart.reports.full_run import run_source_to_reports, build_standard_reports
from starmart.reports.standard import REPORTS
from starmart.reports.star import Star
from starmart.runtime import session_builder
from starmart.sources.catalog import Catalog
from starmart.sources.database import Database, get_configured_database
from starmart.sources.landing import LandingArea
from starmart.sources.operational import Source, database_source, parquet_source
from starmart.sources.transactions import Store
from starmart.sources.warehouse import Warehouse
from starmart.streaming import counts, loads

DATABASE_PREFIX = "db:"

STREAM_JOBS = {
    "landing-ingest": lambda _: loads.landing_ingest(),
    "fact-load": loads.fact_load,
    "customer-upsert": loads.customer_upsert,
    "daily-category-counts": counts.daily_category_counts,
    "top-customers": counts.top_customers_per_country,
    "open-rentals": lambda _: counts.open_rentals(),
}

# Each command parameter maps to a CLI option of the same name, required unless it has a default.
OPTIONS = {
    "source": {"metavar": "SOURCE", "help": "the operational tables"},
    "store": {"metavar": "STORE", "help": "where the job's tables are kept"},
    "landing": {"metavar": "FOLDER", "help": "the root of the landing CSV files"},
    "warehouse": {"metavar": "FOLDER", "help": "the root of a Parquet warehouse"},
    "root": {"metavar": "FOLDER", "help": "the folder to work under"},
    "inbox": {"metavar": "FOLDER", "help": "where Parquet files arrive"},
    "database": {"metavar": "db:ROLE", "help": "a relational database"},
    "catalog": {"metavar": "NAME", "help": "a database in the Spark catalog"},
    "tables": {"nargs": "+", "help": "the tables to export; by default all"},
    "raw_codes": {
        "action": "store_true",
        "help": "store language ids in place of language and category names",
    },
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "an ISO day or time; by default now",
    },
    "count": {"type": int, "help": "how many rentals to draw"},
    "seed": {"type": int, "help": "the same seed draws the same rentals"},
    "run_id": {"help": "repeat it to resume a stopped run"},
    "job": {"choices": list(STREAM_JOBS)},
    "name": {
        "choices": list(REPORTS),
        "help": "one report; by default all five, stacked",
    },
    "customers": {"nargs": "+", "type": int, "metavar": "ID", "help": "customer ids"},
    "interval": {
        "help": "keep running, with a batch every interval such as '1 minute'"
    },
    "function": {
        "help": "a query of the package, such as reports.loans.overdue_rentals"
    },
}


def _database(spark: SparkSession, location: str) -> Database:
    return get_configured_database(spark, location.removeprefix(DATABASE_PREFIX))


def _open_source(spark: SparkSession, location: str, declared: bool = True) -> Source:
    if location.startswith(DATABASE_PREFIX):
        return database_source(_database(spark, location), declared)
    return parquet_source(spark, location, declared)


def _open_store(spark: SparkSession, location: str) -> Store:
    return (
        _database(spark, location)
        if location.startswith(DATABASE_PREFIX)
        else Warehouse(spark, location)
    )


def export(
    spark: SparkSession,
    source: str,
    landing: str,
    tables: Sequence[str] = OPERATIONAL_TABLES,
) -> DataFrame:
    """Export the operational tables to CSV files in the landing area."""
    results = export_tables(
        _open_source(spark, source, declared=False), tables, LandingArea(spark, landing)
    )
    return export_report(spark, results)


def extract_changes(spark: SparkSession, database: str, root: str) -> None:
    """Extract the rentals inserted or updated in a database since the last run."""
    extract_changed_rentals(_database(spark, database), Warehouse(spark, root))


def direct_load(spark: SparkSession, source: str, store: str) -> None:
    """Upsert into the star schema directly from the operational tables."""
    load_direct(_open_source(spark, source), _open_store(spark, store))


def lake_load(
    spark: SparkSession, landing: str, warehouse: str, raw_codes: bool = False
) -> None:
    """Rebuild the star schema from the landing files and publish it partitioned by day."""
    load_lake(LandingArea(spark, landing), Warehouse(spark, warehouse), raw_codes)


def publish(spark: SparkSession, warehouse: str) -> None:
    """Publish the current star schema partitioned by day, e.g. after applying change feeds."""
    publish_star(Warehouse(spark, warehouse))


def compact(
    spark: SparkSession, warehouse: str, catalog: str, as_of: datetime | None = None
) -> None:
    """Compact the published facts for past months and point the catalog at the compacted files."""
    compact_facts(
        Warehouse(spark, warehouse),
        Catalog(spark, catalog),
        as_of.date() if as_of else date.today(),
    )


def erase(
    spark: SparkSession,
    warehouse: str,
    customers: Sequence[int],
    catalog: str | None = None,
) -> DataFrame:
    """Erase customers' personal data, and list the superseded files that must still be expired."""
    ids_df = create_local_frame(
        spark,
        [{"customer_id": customer} for customer in customers],
        "customer_id bigint",
    )
    superseded_files_df = erase_customers(Warehouse(spark, warehouse), ids_df)
    if catalog:
        register(spark, warehouse, catalog)
    return superseded_files_df


def mirror(spark: SparkSession, warehouse: str, database: str) -> None:
    """Overwrite a database's star schema tables with those from a Parquet warehouse."""
    mirror_star(Warehouse(spark, warehouse), _open_store(spark, database))


def create_tables(spark: SparkSession, catalog: str, root: str) -> None:
    """Create empty star schema tables in the catalog."""
    create_star_tables(Catalog(spark, catalog), root)


def register(spark: SparkSession, warehouse: str, catalog: str) -> None:
    """Register the published datasets as external tables."""
    register_star(Warehouse(spark, warehouse), Catalog(spark, catalog))


def crawl(spark: SparkSession, root: str, catalog: str) -> DataFrame:
    """Discover the datasets under a folder and sync their catalog tables."""
    actions = [
        {"table_name": name, "action": action}
        for name, action in Catalog(spark, catalog).crawl(root).items()
    ]
    return create_local_frame(spark, actions, "table_name string, action string")


def holidays(spark: SparkSession, store: str, as_of: datetime | None = None) -> None:
    """Refresh the date dimension's holiday flags for the year ahead."""
    refresh_holidays(_open_store(spark, store), as_of.date() if as_of else date.today())


def append_rentals(
    spark: SparkSession,
    source: str,
    store: str,
    count: int = DAILY_RENTALS,
    seed: int = 0,
    as_of: datetime | None = None,
) -> DataFrame | None:
    """Append synthetic rentals, sampled by observed popularity, to the store's rental table."""
    if source == store and store.startswith(DATABASE_PREFIX):
        return insert_drawn_rentals(
            _database(spark, store), count, seed, as_of or datetime.now()
        )
    inventory_df = _open_source(spark, source)["inventory"]
    return append_drawn_rentals(
        _open_store(spark, store), inventory_df, count, seed, as_of or datetime.now()
    )


def apply_customer_feed(spark: SparkSession, source: str, store: str) -> None:
    """Upsert the customer feed into the customer dimension."""
    tables = _open_source(spark, source)
    with _open_store(spark, store).transaction() as transaction:
        apply_edits(transaction, tables["customer_feed"], tables)


def apply_rental_feed(spark: SparkSession, source: str, warehouse: str) -> None:
    """Merge the landed rental feed into the fact table."""
    tables = _open_source(spark, source)
    with Warehouse(spark, warehouse).transaction() as transaction:
        merge_into_star(transaction, tables["landing_rental"], tables["inventory"])


def audit(spark: SparkSession, store: str) -> DataFrame:
    """Count constraint violations in the stored star schema."""
    return audit_star(_open_store(spark, store), CORE_STAR)


def unused_files(spark: SparkSession, warehouse: str) -> DataFrame:
    """List files that are no longer referenced in a Parquet warehouse and its published datasets."""
    return list_superseded_files(Warehouse(spark, warehouse))


def report(spark: SparkSession, store: str, name: str | None = None) -> DataFrame:
    """Run one or all of the five standard reports against a stored star schema."""
    star = Star.stored(_open_store(spark, store).snapshot())
    return (
        REPORTS[name](star) if name else build_standard_reports(star, with_names=True)
    )


def run_all(
    spark: SparkSession, source: str, root: str, catalog: str, run_id: str
) -> DataFrame:
    """Export, rebuild, publish, register and report in one resumable run."""
    return run_source_to_reports(
        _open_source(spark, source), root, Catalog(spark, catalog), run_id
    )


def stream(
    spark: SparkSession,
    job: str,
    source: str,
    inbox: str,
    warehouse: str,
    interval: str | None = None,
) -> None:
    """Stream incoming files into the warehouse, resuming from the job's last checkpoint."""
    tables = _open_source(spark, source)
    target = Warehouse(spark, warehouse)
    if job == "customer-upsert":
        seed_customers(target, tables)
    STREAM_JOBS[job](tables).start(inbox, target, interval).awaitTermination()


def query(spark: SparkSession, function: str, source: str) -> DataFrame:
    """Run one query over a folder of operational tables."""
    return pkgutil.resolve_name(f"starmart.{function}")(spark, source)


COMMANDS = (
    export,
    extract_changes,
    direct_load,
    lake_load,
    publish,
    compact,
    erase,
    mirror,
    create_tables,
    register,
    crawl,
    holidays,
    append_rentals,
    apply_customer_feed,
    apply_rental_feed,
    audit,
    unused_files,
    report,
    run_all,
    stream,
    query,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write any result there as Parquet, not to the screen",
        )
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            required = parameter.default is parameter.empty
            flag = "--" + name.replace("_", "-")
            subparser.add_argument(
                flag, required=required, default=argparse.SUPPRESS, **OPTIONS[name]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)

    result_df = command(session_builder().getOrCreate(), **options)
    if result_df is not None and output:
        result_df.write.parquet(output)
    elif result_df is not None:
        writer = csv.writer(sys.stdout, lineterminator="\n")
        writer.writerow(result_df.columns)
        writer.writerows(result_df.toLocalIterator())
