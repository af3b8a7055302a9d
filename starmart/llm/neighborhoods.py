"""Co-locate potentially similar sets in the same task without materializing candidate pairs.

Similar sets must share a minimum number of prefix tokens, called *witnesses*. Each shared token maps to a *pivot*
(the ``hub`` column), usually one of the sets that contain it, and every set with that token votes for the pivot.
Near duplicates share hundreds of tokens but only a few pivots, so a set is shuffled a few times instead of once per
token. The sets that vote for a pivot form its *neighborhood*. A large neighborhood is split into *tiles* of bounded
size, which are compared pairwise across the cluster. The ``meeting`` column identifies the tile pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    GOLDEN_GAMMA,
    reduce_rows,
    split_by_weight,
    find_run_offsets,
)
from starmart.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    repartition_by_group_id,
    choose_group_count,
    map_groups,
    checkpoint_to_scratch,
)
from starmart.operators.graphs import connected_components
from starmart.operators.joins import HotKeys, lookup_join
from starmart.runtime import get_shuffle_task_count

# Takes the rows of several tile pairs and the offsets that delimit them.
TilePairFunc = Callable[[pa.RecordBatch, np.ndarray], Columns]

VOTE_SCHEMA = "key long, size long, hub long, weight long"
# For every this many tokens in a set, the standard prefix length and the required prefix overlap each grow by one.
TOKENS_PER_WITNESS = 24
TILE_TOKENS = 2**18
TILE_SETS = 1024
# When there are fewer tiles than tasks, tiles shrink to as little as this fraction of their full size.
MIN_TILE_FRACTION = 1 / 8
TILES_PER_BATCH = 4
# Sentinel tile id for sets that are probing a tile other than their own.
PROBE_TILE = -1


@dataclass(frozen=True)
class JaccardThreshold:
    """Integer filter bounds derived from ``100 * intersection >= percent * union``."""

    percent: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity must be above 0 and at most 100 percent")

    def needed_overlap(
        self, size: np.ndarray | int, other_size: np.ndarray | int
    ) -> np.ndarray | int:
        return -(-(size + other_size) * self.percent // (100 + self.percent))

    def prefix_lengths(self, sizes: np.ndarray, paired: bool = False) -> np.ndarray:
        """Return the prefix length needed to cover each set's witnesses.

        With ``paired``, a witness must also have the same predecessor, or come first, in both sets. An unshared
        token invalidates at most one such pair, so it can use up two prefix positions instead of one.
        """
        max_mismatches = sizes * (100 - self.percent) * (1 + paired) // 100
        return np.minimum(sizes, max_mismatches + 1 + sizes // TOKENS_PER_WITNESS)

    @property
    def allows_pairs(self) -> bool:
        """Whether the threshold is high enough to guarantee that similar sets share paired witnesses."""
        return self.percent >= 55

    def witnesses(self, size: Column) -> Column:
        """Return the minimum number of prefix tokens that a set shares with any similar set."""
        return F.floor(size * self.percent / (100 * TOKENS_PER_WITNESS)) + 1

    def largest_partners(self, sizes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the largest candidate size the length and positional filters allow for a witness at each position."""
        max_overlap = sizes - positions + sizes // TOKENS_PER_WITNESS
        return np.minimum(
            sizes * 100 // self.percent,
            max_overlap * (100 + self.percent) // self.percent - sizes,
        )


def tally_votes(keys: np.ndarray, sizes: np.ndarray, pivots: np.ndarray) -> Columns:
    """Aggregate per-token votes into ``VOTE_SCHEMA`` rows."""
    order = np.argsort(keys * GOLDEN_GAMMA + pivots)
    offsets = find_run_offsets(keys[order], pivots[order], sizes[order])
    first_rows = order[offsets[:-1]]
    return {
        "key": keys[first_rows],
        "size": sizes[first_rows],
        "hub": pivots[first_rows],
        "weight": np.diff(offsets),
    }


def assign_neighborhoods(
    votes: DataFrame, jaccard: JaccardThreshold, tile_sets: int = TILE_SETS
) -> DataFrame:
    """Return each candidate set's ``key``, its pivots in ascending order (``hubs``) and its ``load`` on a tile.

    Two similar sets are guaranteed to share the lowest pivot among their witnesses. A set is therefore assigned to a
    pivot only if it has enough votes at or above that pivot, which prunes most sets entirely.
    """
    votes = votes.groupBy("key", "size", "hub").agg(F.sum("weight").alias("weight"))
    cumulative_votes = F.sum("weight").over(
        Window.partitionBy("key", "size").orderBy(F.desc("hub"))
    )
    assignments = votes.withColumn("backing", cumulative_votes).filter(
        F.col("backing") >= jaccard.witnesses(F.col("size"))
    )
    tile_fraction = F.greatest(F.col("size") / TILE_TOKENS, F.lit(1 / tile_sets))
    assignments = checkpoint_to_scratch(
        assignments.select("key", "hub", tile_fraction.alias("share")), "seats"
    )

    tiles_per_task = (
        assignments.agg(F.sum("share")).first()[0] or 0
    ) / get_shuffle_task_count(votes.sparkSession)
    assignments = assignments.withColumn(
        "load",
        F.least(
            F.col("share") / min(max(tiles_per_task, MIN_TILE_FRACTION), 1), F.lit(1.0)
        ),
    )
    pivot_stats = assignments.groupBy("hub").agg(
        F.count("*").alias("sets"), F.ceil(F.sum("load")).alias("tiles")
    )
    members = lookup_join(
        assignments,
        checkpoint_to_scratch(pivot_stats.filter(F.col("sets") > 1), "hubs"),
        "hub",
        "key",
    ).groupBy("key")
    sorted_pivots = F.sort_array(F.collect_set(F.struct("hub", "tiles")))
    return checkpoint_to_scratch(
        members.agg(sorted_pivots.alias("hubs"), F.max("load").alias("load")), "members"
    )


def compare_all_pairs(members: DataFrame, func: TilePairFunc, schema: str) -> DataFrame:
    """Apply ``func`` to every tile pair in each neighborhood, including self-pairs, so it sees all pairs of sets.

    ``members`` is the output of :func:`assign_neighborhoods`, plus ``text`` and any other columns ``func`` needs.
    Each row passed to ``func`` also has its ``tile``, the ``other`` tile in the pair, and the lower pivots that its
    set is assigned to (``earlier_hubs``).
    """
    return _compare_tile_pairs(
        _assign_tile_pair_ids(
            _assign_tiles(members).withColumn("other", F.explode(_index_range("tiles")))
        ),
        func,
        schema,
    )


def find_any_match(members: DataFrame, func: TilePairFunc, schema: str) -> DataFrame:
    """Like :func:`compare_all_pairs`, for a ``func`` that returns the identifying columns of sets that have a match.

    Each tile is first compared with itself. Only the sets that remain unmatched then probe the other tiles. In a
    large near-duplicate cluster, that is about one set per tile.
    """
    assignments = _assign_tiles(members)
    matched = checkpoint_to_scratch(
        _compare_tile_pairs(
            assignments.withColumn("meeting", F.col("tile")), func, schema
        ).distinct(),
        "matched",
    )
    build_side = assignments.filter(F.col("tiles") > 1)
    unmatched = checkpoint_to_scratch(
        build_side.join(matched, matched.columns, "left_anti"), "seekers"
    )
    return (
        matched
        if unmatched.isEmpty()
        else matched.union(
            _compare_tile_pairs(_build_probe_pairs(build_side, unmatched), func, schema)
        ).distinct()
    )


def find_connected_components(
    members: DataFrame, func: TilePairFunc, schema: str
) -> DataFrame:
    """Compute connected components, given a ``func`` that maps each ``node`` to a lower connected node (``reached``).

    Each tile is first compared with itself and with the first tile. Links within a component are redundant, so only
    the sets still outside their neighborhood's largest component probe the other tiles. In a large near-duplicate
    cluster, few such sets remain.
    """
    assignments = _assign_tiles(members)
    tile = F.col("tile")
    other_tiles = F.when(tile == 0, _index_range("tiles")).otherwise(
        F.array(F.lit(0), tile)
    )
    links = _compare_tile_pairs(
        _assign_tile_pair_ids(assignments.withColumn("other", F.explode(other_tiles))),
        func,
        schema,
    )
    roots = connected_components(links.select("node", "reached"))

    build_side = assignments.filter(F.col("tiles") > 2)
    labeled_nodes = (
        build_side.select("hub", "node")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    largest_components = (
        labeled_nodes.groupBy("hub", "root")
        .count()
        .groupBy("hub")
        .agg(F.max(F.struct("count", "root")).alias("main"))
    )
    probe_nodes = lookup_join(
        labeled_nodes, largest_components, "hub", "node", like=build_side
    ).filter(F.col("root") != F.col("main.root"))
    probe_nodes = checkpoint_to_scratch(probe_nodes.select("hub", "node"), "outsiders")
    if probe_nodes.isEmpty():
        return roots
    links = _compare_tile_pairs(
        _build_probe_pairs(
            build_side,
            checkpoint_to_scratch(
                build_side.join(probe_nodes, probe_nodes.columns), "seekers"
            ),
        ),
        func,
        schema,
    )
    return connected_components(roots.union(links.select("node", "reached")))


def _assign_tile_pair_ids(assignments: DataFrame) -> DataFrame:
    low = F.least("tile", "other")
    high = F.greatest("tile", "other")
    return assignments.withColumn("meeting", F.shiftright(high * (high + 1), 1) + low)


def _build_probe_pairs(build_side: DataFrame, probe_side: DataFrame) -> DataFrame:
    """Pair the sets in ``probe_side``, in tile-sized groups, with every ``build_side`` tile except their own."""
    probe_group_counts = checkpoint_to_scratch(
        probe_side.groupBy("hub").agg(F.ceil(F.sum("load")).alias("parties")), "parties"
    )
    hot_keys = HotKeys(build_side, "hub")
    build_side, probe_side = (
        lookup_join(df, probe_group_counts, "hub", "key", like=hot_keys)
        for df in (build_side, probe_side)
    )
    build_side = build_side.withColumns(
        {"other": F.lit(PROBE_TILE), "party": F.explode(_index_range("parties"))}
    )
    probes = probe_side.withColumns(
        {
            "other": F.explode(_index_range("tiles")),
            "party": F.pmod(F.xxhash64("key"), "parties"),
        }
    )
    probes = probes.filter(F.col("other") != F.col("tile")).withColumn(
        "tile", F.lit(PROBE_TILE)
    )
    tile_pair_id = F.col("party") * F.col("tiles") + F.greatest("tile", "other")
    return build_side.unionByName(probes).withColumn("meeting", tile_pair_id)


def _assign_tiles(members: DataFrame) -> DataFrame:
    assignments = checkpoint_to_scratch(members, "member-texts").select(
        "*", F.posexplode("hubs").alias("place", "seat")
    )
    return assignments.select(
        *[name for name in members.columns if name != "hubs"],
        "seat.*",
        F.slice(F.col("hubs.hub"), 1, F.col("place")).alias("earlier_hubs"),
        F.pmod("key", "seat.tiles").alias("tile"),
    )


def _index_range(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _compare_tile_pairs(
    assignments: DataFrame, func: TilePairFunc, schema: str
) -> DataFrame:
    """Apply ``func`` in batches. Small tile pairs share a batch, and a neighborhood's pairs are spread round-robin."""
    batch_count = choose_group_count(
        assignments.sparkSession,
        assignments.agg(F.sum("load")).first()[0] or 0,
        TILES_PER_BATCH,
    )
    assignments = assignments.withColumn(
        "batch", F.pmod(F.hash("hub") + F.col("meeting"), F.lit(batch_count))
    )
    return map_groups(
        repartition_by_group_id(assignments, "batch"),
        "batch",
        lambda batch: _process_tile_pair_batch(batch, func),
        schema,
    )


def _process_tile_pair_batch(batch: pa.Table, func: TilePairFunc) -> Iterator[Columns]:
    (rows,) = (
        batch.sort_by([("hub", "ascending"), ("meeting", "ascending")])
        .combine_chunks()
        .to_batches()
    )
    offsets = find_run_offsets(rows["hub"].to_numpy(), rows["meeting"].to_numpy())
    byte_sizes = reduce_rows(np.add, pc.binary_length(rows["text"]).to_numpy(), offsets)
    for start, stop in split_by_weight(byte_sizes, CHUNK_BYTES):
        yield func(
            rows[offsets[start] : offsets[stop]],
            offsets[start : stop + 1] - offsets[start],
        )
