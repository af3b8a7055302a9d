"""Tests for the retention and cleanup of intermediate results in shared scratch space."""

from starmart.files import Folder
from starmart.runtime import (
    materialize,
    materialize_result,
    create_scratch_folder,
    scratch_for_block,
)
from tests.expected import rows_of


def exists(spark, path):
    folder, name = path.rsplit("/", 1)
    return Folder(spark, folder).holds(name)


def test_scratch_folder_persists_after_context_exit(spark):
    with scratch_for_block(spark):
        folder = create_scratch_folder(spark, "lasting")
    assert exists(spark, folder)


def test_chained_materialization_deletes_upstream_files(spark):
    files = {}

    def run_first_step():
        df = materialize(spark.range(3), "working")
        files["working"] = df.inputFiles()[0]
        return df

    def run_second_step():
        df = materialize_result(spark, run_first_step, "first")
        files["first"] = df.inputFiles()[0]
        assert exists(spark, files["first"]) and not exists(spark, files["working"])
        return df

    assert rows_of(materialize_result(spark, run_second_step, "second")) == [
        (0,),
        (1,),
        (2,),
    ]
    assert not exists(spark, files["first"])
