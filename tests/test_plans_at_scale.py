"""Check that query plans contain only scalable operators, with broadcast joins disabled to simulate large tables."""

import re

import pytest
from starmart.model import Table
from starmart.operators.changes import (
    MergePolicy,
    changed_rows,
    latest_per_key,
    overlaid,
)
from starmart.plans import facts, rental_changes
from starmart.quality import landing
from starmart.reports import customers, films, loans, standard
from starmart.sources import transactions
from tests.expected import rows_of

CARTESIAN_OR_PYTHON_UDF_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
)
SINGLE_PARTITION_WINDOW_PATTERN = re.compile(
    r"Window .*\n.*Sort .*\n.*Exchange SinglePartition"
)


@pytest.fixture
def plan_of(spark, awkward, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(query) -> str:
        query(spark, awkward).explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def executed_plans(spark, configure):
    """Return a function that lists the physical plans executed since the test began, including those of writes."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.ui.explainMode": "simple",
        }
    )
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    spark.range(1).count()
    start = get_last_id() + 1
    return lambda: [
        status_store.execution(n).get().physicalPlanDescription()
        for n in range(start, get_last_id() + 1)
    ]


def test_cleansing_has_no_shuffle_and_damage_report_shuffles_once(plan_of):
    assert plan_of(rental_changes.landing_rental_cleanse).count("Exchange") == 0
    assert plan_of(landing.landing_damage_report).count("Exchange") == 1


def test_report_prunes_columns_and_does_not_force_broadcast(plan_of):
    plan = plan_of(standard.top_customers)
    (rental_scan,) = re.findall("src_rental.parquet.*", plan)
    assert rental_scan.endswith(
        "ReadSchema: struct<inventory_id:bigint,customer_id:bigint>"
    )
    assert "TakeOrderedAndProject" in plan and "Broadcast" not in plan


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(films.top_films_per_category)
    )


def test_rows_are_replaced_and_ordered_in_one_shuffle(plan_of, frame):
    target_df = frame(
        "id bigint, name string", [(None, "a"), (1, "b"), (1, "c"), (2, "d"), (3, "e")]
    )
    df = overlaid(
        target_df,
        ["id"],
        frame("id bigint, name string", [(2, "f")]),
        frame("id bigint", [(3,), (None,)]),
    )
    assert plan_of(lambda *_: df).count("Exchange") == 1
    assert rows_of(df) == [(None, "a"), (1, "b"), (1, "c"), (2, "f")]


def test_older_versions_are_dropped_before_shuffle(plan_of, frame):
    df = frame(
        "id int, change_id int, name string",
        [(1, 1, "a"), (1, 2, None), (1, None, "b"), (None, None, "c")],
    )
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(lambda *_: latest_per_key(df, ["id"]))
    )
    assert rows_of(latest_per_key(df, ["id"])) == [(None, None, None), (1, 2, None)]


def test_upsert_compares_all_columns_only_for_changed_rows(
    warehouse, frame, monkeypatch
):
    table = Table(
        "loans",
        "loan_key bigint, id bigint, days int, remark string",
        ("id",),
        surrogate="loan_key",
    )
    full_row_counts = []
    policy = MergePolicy(update=["days"])

    def spy_changed_rows(target_df, updates_df, *args):
        if "remark" in target_df.columns:
            full_row_counts.append((target_df.count(), updates_df.count()))
        return changed_rows(target_df, updates_df, *args)

    monkeypatch.setattr(transactions, "changed_rows", spy_changed_rows)
    with warehouse.transaction() as transaction:
        transaction.replace(
            table,
            frame("id bigint, days int, remark string", [(1, 5, "a"), (2, 6, "b")]),
        )
        transaction.upsert(
            table, frame("id bigint, days int", [(1, 5), (2, None), (3, 7)]), policy
        )
        assert full_row_counts == [(1, 2)]
    assert rows_of(warehouse.read(table)) == [
        (1, 1, 5, "a"),
        (2, 2, None, "b"),
        (3, 3, 7, None),
    ]


@pytest.mark.parametrize("masks_per_copy", [4, 1000], ids=["in groups", "at once"])
def test_merge_does_not_shuffle_unchanged_rows(
    warehouse, frame, configure, monkeypatch, masks_per_copy
):
    table = Table(
        "loans",
        "loan_key bigint, id bigint, days int, remark string",
        ("id",),
        surrogate="loan_key",
    )
    rows = [(n + 1, n, n % 7, f"old {n}") for n in range(9000)] + [
        (9001, None, 1, "no id"),
        (9002, 64, 1, "twice"),
    ]
    updated_ids = {0, 63, 1023, 1024, 8999, *range(5, 9000, 11)}
    deleted_ids = {64, 1022, 2048, *range(7, 9000, 13)}
    shuffled_counts = []

    def spy_overlaid(target_df, *args):
        shuffled_counts.append(
            (target_df.count(), target_df.dropna(subset="remark").count())
        )
        return overlaid(target_df, *args)

    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", "parquet.block.size": "8192"}
    )
    monkeypatch.setattr("starmart.sources.warehouse.overlaid", spy_overlaid)
    monkeypatch.setattr(
        "starmart.sources.warehouse.MASKS_PER_COPY", masks_per_copy, raising=False
    )
    with warehouse.transaction() as transaction:
        transaction.replace(
            table, frame(table.ddl, rows).repartitionByRange(3, "loan_key")
        )
        updates_df = frame(
            "id bigint, remark string", [(n, "new") for n in (*updated_ids, 9500)]
        )
        transaction.merge(
            table,
            updates_df,
            frame("id bigint", [(n,) for n in (*deleted_ids, 64, None)]),
        )
        assert shuffled_counts == [(len(updated_ids) + 1, 0)]
        # This narrow key range triggers row group pruning, which must not shift row positions in the remaining groups.
        transaction.merge(table, updates_df.limit(0), frame("id bigint", [(5900,)]))
    expected = [
        (key, n, days, "new" if n in updated_ids else remark)
        for key, n, days, remark in rows
        if n != 5900 and (n in updated_ids or n not in deleted_ids)
    ]
    assert sorted(map(tuple, warehouse.read(table).collect())) == [
        *expected,
        (9003, 9500, None, "new"),
    ]
