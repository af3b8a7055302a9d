"""Resumable end-to-end pipeline from the operational tables to the standard reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.files import Folder
from starmart.model import SOURCE_TABLES
from starmart.operators.frames import union_all
from starmart.plans.export import export_tables
from starmart.plans.lake_load import refresh_from_landing
from starmart.plans.publishing import publish_star, register_star
from starmart.reports import standard
from starmart.reports.star import Star
from starmart.runtime import create_scratch_folder
from starmart.sources.catalog import Catalog, create_scratch_catalog
from starmart.sources.landing import FAILED, LandingArea
from starmart.sources.operational import Source, parquet_source
from starmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def build_standard_reports(star: Star, with_names: bool = False) -> DataFrame:
    """Union the five reports into ``report``, ``item`` and ``rental_count`` columns, using natural customer ids.

    ``with_names`` adds a ``full_name`` column, which is populated only for the top customers report.
    """
    reports = {
        name: build_report(star) for name, build_report in standard.REPORTS.items()
    }
    combined = union_all(
        df.withColumns({"report": F.lit(name), "item": df[0].cast("string")})
        for name, df in reports.items()
    )
    return combined.select(
        "report", "item", *["full_name"] * with_names, "rental_count"
    )


def build_lake(source: Source, lake_root: str, run_id: str) -> Warehouse:
    """Run the export, refresh and publish stages, skipping any already completed for this ``run_id``."""
    root = Folder(source.spark, lake_root)
    landing = LandingArea(source.spark, f"{root}/landing")
    warehouse = Warehouse(source.spark, f"{root}/warehouse")

    def run_export() -> None:
        results = export_tables(source, SOURCE_TABLES, landing, count=False)
        failed_tables = [
            result.table_name for result in results if result.status == FAILED
        ]
        if failed_tables:
            raise RuntimeError(
                f"the star cannot be built without {', '.join(failed_tables)}"
            )

    stages = {
        "export": run_export,
        "refresh": lambda: refresh_from_landing(landing.source(), warehouse),
        "publish": lambda: publish_star(warehouse),
    }
    checkpoint_dir = root / "_runs" / run_id
    for name, run_stage in stages.items():
        if checkpoint_dir.holds(f"{name}.json"):
            log.info("run %s has already finished its %s stage", run_id, name)
        else:
            run_stage()
            checkpoint_dir.publish_json(
                f"{name}.json", {"warehouse_version": warehouse.version()}
            )
    return warehouse


def run_source_to_reports(
    source: Source, lake_root: str, catalog: Catalog, run_id: str
) -> DataFrame:
    """Build the lake, register its tables and run the standard reports against the catalog.

    To resume an interrupted run, call again with the same ``run_id``. Registration always runs because a catalog
    may not persist across sessions.
    """
    register_star(build_lake(source, lake_root, run_id), catalog)
    return build_standard_reports(Star.stored(catalog))


def source_to_reports_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the pipeline through the publish stage, then resume it to produce the five reports."""
    source = parquet_source(spark, source_dir)
    lake_root = create_scratch_folder(spark, "lake")
    build_lake(source, lake_root, "first")
    return run_source_to_reports(
        source, lake_root, create_scratch_catalog(spark), "first"
    )
