"""Test each operator against a brute-force reference implementation on skewed data."""

from collections import Counter
from itertools import accumulate, combinations, count, islice, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.operators.baskets import count_co_occurrences
from starmart.operators.changes import net_counts, deduplicate_by_key
from starmart.operators.clustering import fill_empty_clusters
from starmart.operators.constraints import Constraints, count_violations
from starmart.operators.graphs import connected_components, page_rank
from starmart.operators.joins import HotKeys, fits_broadcast, lookup_join
from starmart.operators.keys import assign_surrogate_keys, with_running_offset
from starmart.operators.ranking import SLOTS_PER_PAGE, first_free_slots, frequent_items
from tests.expected import exact_page_rank, rows_of

ANY_IDS = st.sets(
    st.integers(-(2**63), 2**63 - 1) | st.integers(2**62, 2**62 + 50), max_size=200
)


def get_max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(ids=ANY_IDS)
@example(ids=set(range(-(2**63), -(2**63) + 300, 3)))
@example(ids={-(2**63), *range(3000), 2**63 - 1})
def test_surrogate_keys_are_consecutive_in_id_order(frame, ids):
    df = frame("id bigint", [(value,) for value in ids]).repartition(3)
    assert rows_of(assign_surrogate_keys(df, "id", "key", after=10)) == list(
        zip(sorted(ids), count(11))
    )


def test_running_offsets_sum_preceding_weights(frame):
    weights = [10**12, *range(1, 300)]
    df = frame("id int, weight bigint", list(enumerate(weights)))
    offsets, total = with_running_offset(df, "id", F.col("weight"), "at")
    assert [*[row[2] for row in rows_of(offsets)], total] == list(
        accumulate(weights, initial=0)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_salts_hot_keys_and_matches_plain_join(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    join_key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 3 == 1, F.col("id") % 1100
    )
    skewed_df = spark.range(60_000).withColumn("key", join_key)
    lookup_df = spark.range(1500).select(
        (F.col("id") % 1000).cast("int").alias("key"), F.col("id").alias("value")
    )
    assert len(HotKeys(skewed_df, "key", "id").salts("key")) == 2

    salted_df = lookup_join(skewed_df, lookup_df, "key", "id", how)
    plain_df = skewed_df.join(lookup_df, "key", how)
    assert salted_df.columns == plain_df.columns
    assert rows_of(salted_df) == rows_of(plain_df)
    assert (
        get_max_partition_fraction(salted_df)
        < 0.25
        < get_max_partition_fraction(plain_df)
    )


@pytest.mark.parametrize(
    ("threshold", "fits"),
    [("10MB", True), ("64k", True), ("100", False), ("-1", False)],
)
def test_only_tables_of_known_small_size_are_broadcast(
    spark, source, configure, threshold, fits
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    assert fits_broadcast(source["city"]) == fits
    assert not fits_broadcast(spark.range(10**10))


def test_large_table_derived_from_small_files_is_not_broadcast(
    spark, source, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    large_df = (
        spark.range(10**6)
        .withColumn("category_id", F.lit(1))
        .join(source["category"], "category_id")
    )
    lookup_join(
        spark.range(10**6).withColumn("n", F.col("id")), large_df, "id", "n"
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_connected_components_on_long_chains_and_star_graphs(frame):
    shuffled_nodes = Random(0).sample(range(1000, 1150), 150)
    edges = [
        *pairwise(range(-20, 130)),
        *pairwise(shuffled_nodes),
        (9, 9),
        (7000, 7000),
    ]
    edges += [(5000, n) for n in range(2000, 2200)]
    expected = [(n, -20) for n in range(-19, 130)] + [
        (n, 1000) for n in range(1001, 1150)
    ]
    expected += [(n, 2000) for n in [*range(2001, 2200), 5000]]
    assert rows_of(connected_components(frame("a int, b int", edges))) == expected


def test_page_rank_with_dangling_and_isolated_nodes(frame):
    rng = Random(0)
    edges = {
        (rng.randrange(25), rng.choice([0, rng.randrange(35)])): rng.randint(1, 9)
        for _ in range(300)
    }
    nodes = frame("node int", [(n,) for n in range(40)])
    scores = page_rank(
        nodes,
        frame(
            "source int, target int, weight int",
            [(*edge, w) for edge, w in edges.items()],
        ),
    )
    np.testing.assert_allclose(
        [score for _, score in rows_of(scores)],
        exact_page_rank(range(40), edges),
        rtol=1e-8,
    )


def test_co_occurrence_counts_for_baskets_larger_than_tile_size(frame):
    baskets = [range(40), range(30, 45), [1, 2], [2]]
    items_df = frame(
        "basket int, item int",
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )
    expected = Counter(pair for items in baskets for pair in combinations(items, 2))
    counts_df = count_co_occurrences(items_df, ["basket"], "item", tile_size=4)
    assert rows_of(counts_df) == sorted(
        (*pair, basket_count) for pair, basket_count in expected.items()
    )


def test_free_slots_are_found_beyond_full_pages(frame):
    occupied = {
        1: set(range(2 * SLOTS_PER_PAGE + 5)) - {3},
        2: {1, 3 * SLOTS_PER_PAGE},
        3: set(range(0, 9000, 2)),
    }
    df = frame(
        "owner int, slot bigint",
        [(owner, slot) for owner, slots in occupied.items() for slot in slots],
    )
    expected = [
        (owner, slot, position)
        for owner, slots in occupied.items()
        for position, slot in enumerate(
            islice((n for n in count() if n not in slots), 3), start=1
        )
    ]
    assert rows_of(first_free_slots(df, ["owner"], 3)) == expected


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    item = (
        F.when(F.col("id") % 10 == 0, -1)
        .when(F.col("id") % 50 == 1, -2)
        .when(F.col("id") % 200 == 2, -3)
    )
    df = spark.range(100_000).select(item.otherwise(F.col("id")).alias("item"))
    item_counts = dict(rows_of(frequent_items(df, "item", share=0.01, error=0.002)))
    assert item_counts == {
        -1: pytest.approx(10_000, abs=200),
        -2: pytest.approx(2000, abs=200),
    }


def test_empty_clusters_are_filled_up_to_distinct_point_count(frame):
    points = frame("id int, x double", list(enumerate([0.0, 0.0, 1.0, 5.0])))
    points = points.select("id", F.array("x").alias("point"), F.lit(0).alias("cluster"))
    clusters = [
        cluster for _, _, cluster in rows_of(fill_empty_clusters(points, "id", 5))
    ]
    assert clusters[0] == clusters[1] and len(set(clusters)) == 3


def test_violations_are_counted_per_constraint(frame):
    tables = {
        "parent": frame(
            "id int, name string", [(1, "x" * 51), (1, "🎬" * 50), (None, None)]
        ),
        "child": frame("id int", [(1,), (2,), (2,), (None,)]),
    }
    constraints = {
        "parent": Constraints(["id"], {"name": 50}),
        "child": Constraints(foreign_keys={"id": "parent"}),
    }
    assert rows_of(count_violations(tables, constraints)) == [
        ("child", "id", "foreign_key", 2),
        ("parent", "id", "not_null", 1),
        ("parent", "id", "unique", 1),
        ("parent", "name", "max_length", 1),
    ]


def test_net_counts_drops_zero_totals(frame):
    base = frame("day int, n bigint", [(1, 2), (None, 3)])
    removed = frame("day int, n bigint", [(1, 2), (None, 1)])
    assert rows_of(net_counts(["day"], [base], [removed])) == [(None, 2)]


def test_deduplicate_keeps_lowest_row_per_key(frame):
    inventory_df = frame(
        "copy int, film int, store int", [(1, 9, 1), (1, 4, 2), (2, None, 1)]
    )
    assert rows_of(deduplicate_by_key(inventory_df, ["copy"])) == [
        (1, 4, 2),
        (2, None, 1),
    ]
