"""Tests for landing CSV files, day-partitioned datasets and their catalog tables."""

import csv
import os
from collections import Counter
from datetime import date
from pathlib import Path
from random import Random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart.model import FILM
from starmart.runtime import SCRATCH_SETTING, materialized, create_scratch_folder
from starmart.sources import lake
from starmart.sources.catalog import create_scratch_catalog
from starmart.sources.lake import (
    compact_by_month,
    read_dataset,
    read_with_schema,
    list_superseded_folders,
    overwrite_day_partitions,
)
from starmart.sources.landing import LandingArea, create_scratch_landing
from tests.expected import rows_of

DDL = "id bigint, day date"
FIRST = date(2024, 1, 1)
SECOND = date(2024, 1, 2)
NEXT_MONTH = date(2024, 2, 1)
ANY_TEXT = st.text(
    st.sampled_from('",\\\r\n \t\0#﻿') | st.characters(codec="utf-8"), min_size=1
)


@pytest.fixture
def landing(spark, tmp_path) -> LandingArea:
    return LandingArea(spark, str(tmp_path))


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(ANY_TEXT, min_size=30, max_size=80))
@example(
    texts=[
        "NA",
        "null",
        '"',
        '""',
        '\0"',
        "\\",
        '\\"',
        "\r",
        "\r\n",
        " x ",
        "x" * 100_000,
    ]
)
def test_landing_round_trips_arbitrary_text(spark, frame, texts):
    landing = LandingArea(spark, create_scratch_folder(spark, "landing"))
    rows = sorted((text, text) for text in texts)
    landing.write("texts", frame("a string, b string", rows))
    assert rows_of(landing.read_text("texts")) == rows


def test_landing_writes_binary_as_base64_and_nan_as_null(landing, frame):
    landing.write(
        "staff", frame("picture binary, score double", [(b"\x00\xff", float("nan"))])
    )
    assert rows_of(landing.read_text("staff")) == [("AP8=", None)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_single_external_csv_loads_with_lf_or_crlf(landing, tmp_path, line_end):
    # Synthetic CSV from an external writer, with text in the last column.
    names = [
        "NA",
        "",
        "a\r\nb\nc\r",
        "\r\n",
        'say "x"',
        '"\r\n"',
        " back\\",
        "x\n",
        "é 🎬",
    ]
    with open(tmp_path / "country.csv", "w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, quoting=csv.QUOTE_NONNUMERIC, lineterminator=line_end)
        writer.writerows([("country_id", "country"), *enumerate(names, start=1)])
        file.write(f"99,{line_end}")
    assert rows_of(landing.source()["country"]) == [
        *enumerate(names, start=1),
        (99, ""),
    ]
    assert landing.source()["language"].isEmpty()


def test_single_external_csv_is_read_into_multiple_partitions(
    landing, tmp_path, configure
):
    # Synthetic CSV from an external writer, with an embedded newline in every name.
    rows = [(str(number), f"land\n{number}") for number in range(1000, 5000)]
    with open(tmp_path / "country.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([("country_id", "country"), *rows])
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    assert landing.read_text("country").rdd.getNumPartitions() > 1
    assert rows_of(landing.read_text("country")) == rows


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_large_external_csv_is_parsed_in_splits(landing, tmp_path, configure, line_end):
    # Synthetic CSV from an external writer, with a value that spans several input splits.
    rng = Random(1)
    fragments = [
        '"',
        ",",
        "\\",
        "\r",
        "\n",
        "\r\n",
        " ",
        "NA",
        "é🎬",
        "#",
        "\0",
        "\uffff",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 8))) for _ in range(400)
    ] + ["a\r\n\r\n" * 900]
    with open(tmp_path / "country.csv", "w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, quoting=csv.QUOTE_NONNUMERIC, lineterminator=line_end)
        writer.writerows(
            [
                ("note", "country_id", "country"),
                *[(text, n, text) for n, text in enumerate(texts)],
            ]
        )
        file.write(f'{line_end}"",998{line_end},999,bare')
    expected = [
        (None, "998", None),
        (None, "999", "bare"),
        *[(text, str(n), text) for n, text in enumerate(texts)],
    ]
    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    df = landing.read_text("country")
    assert df.columns == ["note", "country_id", "country"] and len(df.inputFiles()) > 5
    assert Counter(map(tuple, df.collect())) == Counter(expected)


def test_unescaped_quotes_in_large_external_csv_do_not_merge_records(
    landing, tmp_path, configure
):
    # Synthetic CSV from a writer that does not quote fields.
    rows = [(str(number), f'{number}"') for number in range(100, 300)]
    (tmp_path / "country.csv").write_text(
        "\n".join(map(",".join, [("country_id", "country"), *rows]))
    )
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    assert rows_of(landing.read_text("country")) == rows


def test_landing_columns_are_resolved_by_header(landing, tmp_path):
    # Synthetic CSV from an external writer, with reordered columns, a duplicate ID and an unparseable ID.
    (tmp_path / "inventory").mkdir()
    (tmp_path / "inventory" / "part.csv").write_text(
        "store_id,inventory_id,film_id\n1,7,9\n,007,4\n1,x,5\n"
    )
    assert rows_of(landing.source()["inventory"]) == [(7, 4, 0)]


def test_partition_overwrite_preserves_other_partitions(spark, frame, tmp_path):
    overwrite_day_partitions(
        frame(DDL, [(1, FIRST), (2, SECOND), (3, None)]), "day", str(tmp_path)
    )
    untouched_files = list_parquet_files(tmp_path) - list_parquet_files(
        tmp_path / f"date_partition={SECOND}"
    )
    overwrite_day_partitions(
        frame(DDL, [(4, SECOND), (5, None)]), "day", str(tmp_path), drop_undated=True
    )
    assert len(untouched_files) == 2 and untouched_files < list_parquet_files(tmp_path)
    assert rows_of(read_dataset(spark, str(tmp_path), DDL)) == [
        (1, FIRST, FIRST),
        (3, None, None),
        (4, SECOND, SECOND),
    ]


def test_row_that_changes_partition_is_not_duplicated(spark, frame, tmp_path):
    for day in (FIRST, SECOND):
        overwrite_day_partitions(
            frame(DDL, [(1, day)]), "day", str(tmp_path), whole=True
        )
    assert rows_of(read_dataset(spark, str(tmp_path), DDL)) == [(1, SECOND, SECOND)]
    assert rows_of(
        spark.read.parquet(*list_superseded_folders(spark, str(tmp_path)))
    ) == [(1, FIRST, FIRST)]


def test_failed_full_overwrite_preserves_existing_partitions(
    spark, frame, tmp_path, monkeypatch
):
    rows = [(1, FIRST), (2, SECOND), (3, NEXT_MONTH)]
    overwrite_day_partitions(frame(DDL, rows), "day", str(tmp_path), whole=True)
    original_spread = lake._spread
    failing_id = F.when(
        F.col("id") == 2, F.raise_error("made up for the test")
    ).otherwise(F.col("id"))
    with monkeypatch.context() as patch, pytest.raises(
        (PySparkException, Py4JJavaError), match="made up"
    ):
        patch.setattr(
            lake,
            "_spread",
            lambda *args: original_spread(*args).withColumn("id", failing_id),
        )
        overwrite_day_partitions(frame(DDL, rows[:2]), "day", str(tmp_path), whole=True)
    assert rows_of(read_dataset(spark, str(tmp_path), DDL).select("id", "day")) == rows
    overwrite_day_partitions(frame(DDL, rows[:2]), "day", str(tmp_path), whole=True)
    assert (
        rows_of(read_dataset(spark, str(tmp_path), DDL).select("id", "day")) == rows[:2]
    )


def test_only_skewed_partition_is_split_into_multiple_files(spark, tmp_path):
    df = spark.range(60_000).withColumn(
        "day", F.when(F.col("id") % 100 == 0, SECOND).otherwise(FIRST)
    )
    overwrite_day_partitions(df, "day", str(tmp_path))
    assert len(list_parquet_files(tmp_path / f"date_partition={FIRST}")) > 2
    assert len(list_parquet_files(tmp_path / f"date_partition={SECOND}")) == 1
    assert read_dataset(spark, str(tmp_path), DDL).count() == 60_000


def test_compaction_redirects_reads_to_compacted_files(spark, frame, tmp_path):
    rows = [(1, FIRST), (2, SECOND), (3, NEXT_MONTH), (4, None)]
    daily_dir = str(tmp_path / "daily")
    overwrite_day_partitions(frame(DDL, rows), "day", daily_dir)
    compact_by_month(spark, daily_dir, DDL, str(tmp_path / "monthly"))
    compacted_df = read_dataset(spark, daily_dir, DDL)
    assert (
        rows_of(compacted_df.select("id", "day")) == rows
        and len(compacted_df.inputFiles()) == 3
    )


def test_compacted_dataset_stays_writable_and_in_sync_with_catalog(
    spark, frame, tmp_path
):
    daily_dir = str(tmp_path / "daily")
    monthly_dir = str(tmp_path / "monthly")
    catalog = create_scratch_catalog(spark)
    catalog.create_database(str(tmp_path / "catalog"))

    def register_and_get_compaction_flags() -> list[tuple]:
        catalog.register_days("rows", daily_dir, DDL)
        assert rows_of(catalog.table("rows")) == rows_of(
            read_dataset(spark, daily_dir, DDL)
        )
        return rows_of(
            catalog.table("rows").select(
                "id", F.input_file_name().contains("/monthly/")
            )
        )

    overwrite_day_partitions(
        frame(DDL, [(1, FIRST), (2, SECOND), (3, NEXT_MONTH), (4, None)]),
        "day",
        daily_dir,
    )
    assert register_and_get_compaction_flags() == [
        (1, False),
        (2, False),
        (3, False),
        (4, False),
    ]
    compact_by_month(spark, daily_dir, DDL, monthly_dir, before=NEXT_MONTH)
    overwrite_day_partitions(frame(DDL, [(5, NEXT_MONTH)]), "day", daily_dir)
    assert register_and_get_compaction_flags() == [
        (1, True),
        (2, True),
        (4, False),
        (5, False),
    ]
    overwrite_day_partitions(frame(DDL, [(6, SECOND)]), "day", daily_dir)
    assert register_and_get_compaction_flags() == [
        (1, False),
        (4, False),
        (5, False),
        (6, False),
    ]
    compact_by_month(spark, daily_dir, DDL, monthly_dir)
    assert register_and_get_compaction_flags() == [
        (1, True),
        (4, True),
        (5, True),
        (6, True),
    ]


def test_skewed_month_is_compacted_into_balanced_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lake, "MONTHLY_FILE_BYTES", (1, 2**30))
    day = F.date_add(F.lit(FIRST), F.expr("int(if(id % 3 = 0, id % 5, id % 9 * 40))"))
    overwrite_day_partitions(
        spark.range(90_000).withColumn("day", day), "day", f"{tmp_path}/daily"
    )
    compact_by_month(spark, f"{tmp_path}/daily", DDL, f"{tmp_path}/monthly")
    january_df = spark.read.parquet(f"{tmp_path}/monthly/month_partition=2024-01")
    rows_per_file = [
        count for _, count in rows_of(january_df.groupBy("_metadata.file_name").count())
    ]
    assert len(rows_per_file) > 1 and max(rows_per_file) < 0.25 * 90_000


def test_compaction_aborts_on_row_loss(spark, frame, tmp_path, monkeypatch):
    daily_dir = str(tmp_path / "daily")
    overwrite_day_partitions(frame(DDL, [(1, FIRST), (2, SECOND)]), "day", daily_dir)
    monkeypatch.setattr(lake, "_spread", lambda df, *_: df.filter("id = 1"))
    with pytest.raises(RuntimeError, match="not switched"):
        compact_by_month(spark, daily_dir, DDL, str(tmp_path / "monthly"))
    assert read_dataset(spark, daily_dir, DDL).count() == 2


def test_non_hive_date_partitions_are_read_with_declared_schema(spark, frame, tmp_path):
    frame("date_key string, extra int", [("20240101", 1)]).write.parquet(
        str(tmp_path / "2024-01-01")
    )
    frame("date_key string, name string", [("20240102", "b")]).write.parquet(
        str(tmp_path / "2024-01-02")
    )
    df = read_with_schema(
        spark, str(tmp_path), "date_key int, name string, absent bigint"
    )
    assert rows_of(df) == [(20240101, None, None), (20240102, "b", None)]


def test_partitions_with_conflicting_types_are_readable_but_fail_crawl(
    spark, frame, tmp_path
):
    root = tmp_path / "a lake"
    for day in range(1, 6):
        ddl, date_key = (
            ("date_key string, extra int", str(day))
            if day < 3
            else ("date_key int, extra date", day)
        )
        frame(ddl, [(date_key, None)]).write.parquet(f"{root}/mixed/2024-01-0{day}")
    assert rows_of(read_with_schema(spark, f"{root}/mixed", "date_key bigint")) == [
        (day,) for day in range(1, 6)
    ]
    frame(DDL, [(1, FIRST)]).write.parquet(f"{root}/sound")
    assert create_scratch_catalog(spark).crawl(str(root)) == {
        "mixed": "failed",
        "sound": "created",
    }


def test_crawl_detects_layouts_and_schema_changes(spark, frame, tmp_path):
    root = tmp_path / "it's a lake"
    catalog = create_scratch_catalog(spark)
    df = frame(DDL, [(1, FIRST)])
    overwrite_day_partitions(df, "day", f"{root}/by_day")
    for subdir in ("Bare-Days/2024-01-01", "retyped", "gone", "_hidden"):
        df.write.parquet(f"{root}/{subdir}")
    (root / "no_files").mkdir()
    assert catalog.crawl(str(root)) == dict.fromkeys(
        ["bare_days", "by_day", "gone", "retyped"], "created"
    )

    overwrite_day_partitions(
        frame(f"{DDL}, note string", [(2, SECOND, "new")]), "day", f"{root}/by_day"
    )
    frame("id string", [("one",)]).write.mode("overwrite").parquet(f"{root}/retyped")
    (root / "gone").rename(tmp_path / "archived")
    actions = catalog.crawl(str(root))
    assert actions == {
        "bare_days": "unchanged",
        "by_day": "updated",
        "retyped": "updated",
        "gone": "missing",
    }
    assert rows_of(catalog.table("by_day").select("id", "note")) == [
        (1, None),
        (2, "new"),
    ]
    assert rows_of(catalog.table("bare_days")) == [(1, FIRST)]
    assert rows_of(catalog.table("retyped")) == [("one",)]
    assert catalog.column_names("gone") == ["id", "day"]

    spark.sql(f"DROP TABLE {catalog.full_name('by_day')}")
    spark.sql(f"DROP DATABASE {catalog.database} CASCADE")
    assert len(list_parquet_files(root / "by_day")) == 2


def test_relative_root_is_registered_as_absolute_path(spark, frame, tmp_path):
    root = os.path.relpath(tmp_path)
    catalog = create_scratch_catalog(spark)
    overwrite_day_partitions(frame(DDL, [(1, FIRST)]), "day", f"{root}/by_day")
    catalog.crawl(root)
    assert catalog.table("by_day").count() == 1


def test_materialized_writes_to_scratch_dir_and_cleans_up_on_exit(spark):
    with materialized(spark.range(3)) as df:
        data_file = Path(df.inputFiles()[0].removeprefix("file://"))
        scratch_dir = (
            spark.conf.get(SCRATCH_SETTING, None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert data_file.exists() and data_file.is_relative_to(
            scratch_dir.removeprefix("file:")
        )
    assert not data_file.exists()


@pytest.mark.parametrize("codec", [None, "snappy"])
def test_tables_and_partitions_use_zstd_unless_codec_is_set(
    source, warehouse, tmp_path, configure, codec
):
    configure({"spark.sql.parquet.compression.codec": codec} if codec else {})
    with warehouse.transaction() as transaction:
        transaction.replace(FILM, source["film"])
    overwrite_day_partitions(
        warehouse.read(FILM), "last_update", str(tmp_path / "days")
    )
    assert {path.suffixes[-2] for path in list_parquet_files(tmp_path)} == {
        f".{codec or 'zstd'}"
    }


def test_scratch_landing_is_gzipped_and_matches_uncompressed_landing(
    spark, source, landing
):
    compressed_landing = create_scratch_landing(spark)
    for area in (landing, compressed_landing):
        area.write("film", source["film"])
    assert {
        Path(path).suffix for path in compressed_landing.read_text("film").inputFiles()
    } == {".gz"}
    assert rows_of(compressed_landing.read_text("film")) == rows_of(
        landing.read_text("film")
    )
