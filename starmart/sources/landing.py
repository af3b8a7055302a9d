"""Read, write and cleanse each table's raw CSV files in the landing area."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.files import Folder
from starmart.functions.cleansing import (
    digits_or_zero,
    nan_to_null,
    parse_day,
    text_or_empty,
)
from starmart.model import SOURCE_TABLES, Table
from starmart.operators.changes import latest_per_key, deduplicate_by_key
from starmart.operators.frames import create_empty_frame, union_all
from starmart.runtime import get_bytes_setting, create_scratch_folder
from starmart.sources.lake import is_visible
from starmart.sources.large_csv import read_in_splits
from starmart.sources.operational import Source

log = logging.getLogger(__name__)

WRITTEN = "written"
SKIPPED = "skipped"
FAILED = "failed"
STATUS_FILE = "_status.json"
EXPORTS_FOLDER = "_exports"
MAX_HEADER_BYTES = 2**16
MAX_UNSPLIT_BYTES = 2**27
# If these tables are missing, films only lack their language and category names.
OPTIONAL_TABLES = ("language", "film_category")

# Escape quotes by doubling and keep whitespace. An explicit lineSep preserves carriage returns inside values.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so each must be small enough for a single task.
RECORDS_PER_FILE = 1_000_000
FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def _cast_to_string(name: str, dtype: str) -> Column:
    value = F.col(f"`{name}`")
    if dtype == "binary":
        value = F.base64(value)
    elif dtype in ("float", "double"):
        value = nan_to_null(value)
    return value.cast("string").alias(name)


class LandingArea:
    """CSV files under a common root, with metadata on each table's column types and export status.

    Each export is written to a new folder in ``<table>/``, and the latest record in ``<table>/_exports`` points to the
    current one. External files are read from ``<table>.csv`` or directly from ``<table>/``. If ``compressed`` is set,
    exports are gzipped. This does not reduce parallelism, since each exported file is read by a single task anyway.
    """

    def __init__(
        self, spark: SparkSession, root: str, compressed: bool = False
    ) -> None:
        self.spark = spark
        self._compression = FAST_GZIP if compressed else {}
        self._root = Folder(spark, root)

    def write(self, name: str, df: DataFrame) -> None:
        """Replace a table's export once the new one is complete. Binary values become base64 and NaN becomes null."""
        string_df = df.select([_cast_to_string(c, dtype) for c, dtype in df.dtypes])
        folder = f"{name}/{uuid4().hex}"
        writer = string_df.write.options(
            quoteAll=True, maxRecordsPerFile=RECORDS_PER_FILE, **CSV_OPTIONS
        )
        writer.options(**self._compression).csv(f"{self._root}/{folder}")
        self._exports(name).add_record({"folder": folder, "types": dict(df.dtypes)})

    def exported_types(self, name: str) -> dict[str, str]:
        """Return the column types of a table's last successful export, or an empty dict if there is none."""
        export = self._exports(name).latest_record()
        return export["types"] if export else {}

    def read_text(self, name: str) -> DataFrame:
        """Read a table's CSV files as string columns named by the header. Empty fields are null."""
        if export := self._exports(name).latest_record():
            schema = ", ".join(f"`{column}` string" for column in export["types"])
            return self._read_csv([export["folder"]], CSV_OPTIONS["lineSep"], schema)
        sizes = {
            f"{name}/{file}": size
            for file, size in (self._root / name).files().items()
            if is_visible(file)
        }
        sizes = sizes or {f"{name}.csv": self._root.files().get(f"{name}.csv", 0)}
        max_task_bytes = min(
            get_bytes_setting(self.spark, "spark.sql.files.maxPartitionBytes"),
            MAX_UNSPLIT_BYTES,
        )
        split_dfs, paths_by_sep = [], defaultdict(list)
        for file, size in sizes.items():
            header = self._root.first_bytes(file, MAX_HEADER_BYTES).partition(b"\n")[0]
            line_sep = "\r\n" if header.endswith(b"\r") else "\n"
            if (
                size > max_task_bytes
                and (df := self._read_large(file, line_sep)) is not None
            ):
                split_dfs.append(df)
            else:
                paths_by_sep[line_sep].append(file)
        # Each of these files is parsed by a single task, so rebalance to parallelize downstream stages.
        unsplit_dfs = [
            self._read_csv(paths, line_sep).hint("rebalance")
            for line_sep, paths in paths_by_sep.items()
        ]
        return union_all(split_dfs + unsplit_dfs)

    def statuses(self) -> dict[str, str]:
        return (
            self._root.read_json(STATUS_FILE) if self._root.holds(STATUS_FILE) else {}
        )

    def record(self, statuses: Mapping[str, str]) -> None:
        self._root.write_json(STATUS_FILE, {**self.statuses(), **statuses})

    def source(self) -> Source:
        """Return a source of the landed tables, cleansed and deduplicated by id.

        A table that was empty at its latest export is read as empty, even if files from older exports remain.
        Missing ``OPTIONAL_TABLES`` are also read as empty.
        """
        statuses = self.statuses()

        def open_table(name: str) -> DataFrame:
            table = SOURCE_TABLES[name]
            if statuses.get(name) == FAILED:
                raise RuntimeError(f"the latest export of {name} failed")
            is_omitted = name in OPTIONAL_TABLES and not (
                self._root.holds(name) or self._root.holds(f"{name}.csv")
            )
            if is_omitted or statuses.get(name) == SKIPPED:
                raw_df = create_empty_frame(
                    self.spark,
                    ", ".join(f"{column} string" for column in table.columns),
                )
            else:
                raw_df = self.read_text(name)
            return deduplicate_cleansed(
                cleanse(raw_df, table, fractional_seconds=self._had_typed_times(name)),
                table,
            )

        return Source(self.spark, open_table)

    def _had_typed_times(self, name: str) -> bool:
        """Return whether the table was exported with timestamp columns.

        Fractional seconds are valid in these exports, but treated as malformed in external files.
        """
        return any(
            dtype.startswith("timestamp")
            for dtype in self.exported_types(name).values()
        )

    def _exports(self, name: str) -> Folder:
        return self._root / f"{name}/{EXPORTS_FOLDER}"

    def _read_large(self, file: str, line_sep: str) -> DataFrame | None:
        columns = self._read_csv([file], line_sep).columns
        df = read_in_splits(
            self.spark, f"{self._root}/{file}", columns, line_sep, CSV_OPTIONS
        )
        if df is None:
            log.warning(
                "%s has stray quotes or no records, so it is read by one task", file
            )
        return df

    def _read_csv(
        self, paths: list[str], line_sep: str, schema: str | None = None
    ) -> DataFrame:
        reader = self.spark.read.options(
            multiLine=True, enforceSchema=False, **CSV_OPTIONS | {"lineSep": line_sep}
        )
        return reader.csv([f"{self._root}/{path}" for path in paths], schema)


def create_scratch_landing(spark: SparkSession) -> LandingArea:
    """Create an empty, compressed landing area in shared scratch storage for a load's intermediate files."""
    return LandingArea(spark, create_scratch_folder(spark, "landing"), compressed=True)


def cleanse(
    raw_df: DataFrame, table: Table, fractional_seconds: bool = False
) -> DataFrame:
    """Parse raw string columns according to the schema of ``table``.

    Invalid numbers become 0, timestamps are truncated to the day (null if invalid), and missing strings become ''.
    """

    def cleanse_column(value: Column, dtype: str) -> Column:
        if dtype in ("int", "bigint"):
            return digits_or_zero(value, dtype)
        return (
            text_or_empty(value)
            if dtype == "string"
            else parse_day(value, fractional_seconds)
        )

    return raw_df.withColumns(
        {
            name: cleanse_column(F.col(name), dtype)
            for name, dtype in table.types.items()
        }
    )


def deduplicate_cleansed(df: DataFrame, table: Table) -> DataFrame:
    """Drop rows with id 0 (invalid) and deduplicate by key. For change feeds, keep the highest ``change_id``."""
    for name in table.key:
        df = df.filter(F.col(name) != 0)
    if "change_id" not in df.columns:
        return deduplicate_by_key(df.select(table.columns), table.key)
    return latest_per_key(
        df.withColumn("change_id", F.col("change_id").cast("bigint")), table.key
    )
