"""Cluster near-duplicate documents with an exact Jaccard similarity join on their word shingles.

Documents with identical shingle sets are collapsed into one node before the join. A prefix filter assigns the nodes
to neighborhoods, and signature trees find the links within each. A task emits one row per node, with its link count
and the lowest reachable id, so a thousand near duplicates produce a thousand rows rather than half a million pairs.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import mix64
from starmart.llm.documents import deduplicate_by_id
from starmart.llm.neighborhoods import (
    TILE_SETS,
    JaccardThreshold,
    compare_all_pairs,
    find_connected_components,
    assign_neighborhoods,
)
from starmart.llm.rarity import TokenFrequencies, has_min_count
from starmart.llm.signature_tree import SignatureJoin, build_shared_bitmaps
from starmart.llm.tasks import Columns, map_chunks, checkpoint_to_scratch
from starmart.llm.words import TokenSets, hash_shingles
from starmart.operators.graphs import connected_components
from starmart.operators.joins import lookup_join

# Postings of a shingle this frequent are salted to avoid skew; its pivot comes from the frequency counts instead.
HOT_SHINGLE_THRESHOLD = 256
LINK_SCHEMA = "node long, reached long, links long"


def cluster_similar_documents(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    count_links: bool = True,
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its connected
    component) and ``n_links`` (the number of other documents it links to). A text shorter than ``width`` words is one
    shingle. A null or blank text has no shingles or links. Ids are handled as in :func:`deduplicate_by_id`; other
    columns are ignored. Shingles are compared by 56-bit hashes. ``tile_sets`` only affects how finely large clusters
    are partitioned across tasks.

    Counting links requires comparing all pairs of distinct texts in a cluster. With ``count_links=False``,
    ``n_links`` is omitted and the same clusters are found in roughly linear time, even if one of them is very large.
    """
    jaccard = JaccardThreshold(percent)
    docs = deduplicate_by_id(docs, "text")
    sets = map_chunks(
        docs,
        partial(_compute_document_keys, width),
        "doc_id long, key long, check long, n_shingles long",
    )
    sets = checkpoint_to_scratch(
        sets.select("doc_id", "n_shingles", F.struct("key", "check").alias("identity")),
        "shingle-sets",
    )
    distinct_sets = sets.filter(F.col("n_shingles") > 0).groupBy("identity")
    distinct_sets = checkpoint_to_scratch(
        distinct_sets.agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")),
        "classes",
    )

    members = assign_neighborhoods(
        _compute_pivot_votes(docs, width, jaccard), jaccard, tile_sets
    )
    members = members.join(
        distinct_sets.select("identity.key", "node", "copies"), "key"
    )
    members = members.join(docs.withColumnRenamed("doc_id", "node"), "node")
    link_sets = partial(_link_similar_sets, width, jaccard)
    output_columns = [F.coalesce("root", "node", "doc_id").alias("component_id")]
    if count_links:
        links = (
            compare_all_pairs(members, link_sets, LINK_SCHEMA)
            .groupBy("node", "reached")
            .agg(F.sum("links").alias("links"))
        )
        links = checkpoint_to_scratch(links, "links")
        roots = connected_components(links.select("node", "reached"))
        distinct_sets = distinct_sets.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        output_columns.append(
            (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
                "n_links"
            )
        )
    else:
        roots = find_connected_components(members, link_sets, LINK_SCHEMA)
    joined = lookup_join(
        sets, distinct_sets.join(roots, "node", "left"), "identity", "doc_id", "left"
    )
    return joined.select("doc_id", "n_shingles", *output_columns)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return the document columns of the lowest-id document in each :func:`cluster_similar_documents` cluster."""
    docs = deduplicate_by_id(docs, "text", "lang", "source", "n_chars")
    clusters = cluster_similar_documents(docs, width, percent, count_links=False)
    return docs.join(
        clusters.filter(F.col("doc_id") != F.col("component_id")), "doc_id", "left_anti"
    )


def _compute_document_keys(width: int, chunk: pa.RecordBatch) -> Columns:
    sets = TokenSets.of(*hash_shingles(chunk["text"], width))
    return {
        "doc_id": chunk["doc_id"],
        "key": sets.keys,
        "check": sets.checks,
        "n_shingles": sets.sizes,
    }


def _shingles_with_set_keys(
    width: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    sets = TokenSets.of(*hash_shingles(texts, width))
    return sets.tokens, np.repeat(sets.keys, sets.sizes)


def _compute_pivot_votes(
    docs: DataFrame, width: int, jaccard: JaccardThreshold
) -> DataFrame:
    """Emit a pivot vote for each prefix shingle that is hot or is in the prefix of another set of compatible size.

    In a large corpus, half of all shingles recur by chance, so each shingle is paired with its predecessor in the
    prefix. The prefix is ordered by hash, so the two are independent and rarely recur together.
    """
    frequencies_bc = docs.sparkSession.sparkContext.broadcast(
        TokenFrequencies.count(docs, partial(_shingles_with_set_keys, width))
    )
    build_postings = partial(_build_prefix_postings, width, jaccard, frequencies_bc)
    postings = map_chunks(
        docs, build_postings, "token long, key long, size long, known_hub long"
    )

    size_window = Window.partitionBy("token").orderBy("size", "key")

    def get_neighbor(name: str, offset: int) -> Column:
        return F.lag(name, -offset).over(size_window)

    key, size = F.col("key"), F.col("size")
    has_smaller_candidate = (get_neighbor("key", -1) != key) & (
        get_neighbor("size", -1) * 100 >= size * jaccard.percent
    )
    has_larger_candidate = (get_neighbor("key", 1) != key) & (
        size * 100 >= get_neighbor("size", 1) * jaccard.percent
    )
    min_key = F.min("key").over(
        size_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_candidate = (
        F.col("known_hub").isNotNull() | has_smaller_candidate | has_larger_candidate
    )
    votes = postings.select(
        "key",
        "size",
        F.coalesce("known_hub", min_key).alias("hub"),
        is_candidate.alias("counts"),
    )
    return votes.filter("counts").select("key", "size", "hub", F.lit(1).alias("weight"))


def _build_prefix_postings(
    width: int,
    jaccard: JaccardThreshold,
    rarity: Broadcast[TokenFrequencies],
    chunk: pa.RecordBatch,
) -> Columns:
    """Build the chunk's prefix postings, salting hot shingles with the document id to spread them across tasks."""
    sets = rarity.value.ordered_sets(*hash_shingles(chunk["text"], width))
    rows, positions, tokens = sets.prefixes(
        jaccard.prefix_lengths(sets.sizes, jaccard.allows_pairs)
    )
    rarer_tokens = np.where(
        (positions > 0) & jaccard.allows_pairs, np.roll(tokens, 1), tokens
    )
    is_hot = has_min_count(rarer_tokens, HOT_SHINGLE_THRESHOLD)
    pivots = np.zeros(len(tokens), np.uint64)
    pivots[is_hot] = rarity.value.holders_of(rarer_tokens[is_hot])
    salts = mix64(chunk["doc_id"].to_numpy().view(np.uint64))[rows] * is_hot
    return {
        "token": mix64(rarer_tokens) + tokens + salts,
        "key": sets.keys[rows],
        "size": sets.sizes[rows],
        "known_hub": pa.array(pivots.view(np.int64), mask=~is_hot),
    }


def _link_similar_sets(
    width: int, jaccard: JaccardThreshold, rows: pa.RecordBatch, meetings: np.ndarray
) -> Columns:
    sets = TokenSets.of(*hash_shingles(rows["text"], width))
    nodes, copy_counts, tiles = (
        rows[name].to_numpy() for name in ("node", "copies", "tile")
    )
    pivots = rows["earlier_hubs"].values.to_numpy()
    pivot_offsets = rows["earlier_hubs"].offsets.to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    component_ids = nodes.copy()
    for start, stop in pairwise(meetings):
        row_slice, offset_slice = slice(start, stop), slice(start, stop + 1)
        join_sides = [
            np.flatnonzero(tiles[row_slice] == rows[name][start].as_py())
            for name in ("tile", "other")
        ]
        if not all(map(len, join_sides)):
            continue
        join = SignatureJoin(
            build_shared_bitmaps(sets.tokens, sets.bounds[offset_slice]),
            sets.sizes[row_slice],
            jaccard,
        )
        left_tree = join.tree(join_sides[0])
        left, right = join.links(
            left_tree,
            (
                left_tree
                if join_sides[0][0] == join_sides[1][0]
                else join.tree(join_sides[1])
            ),
        )
        component_ids[row_slice] = _label_components(nodes[row_slice], left, right)

        # Avoid double counting: a pair that shares several pivots is counted only under the first.
        for pivot_bitmap in build_shared_bitmaps(pivots, pivot_offsets[offset_slice]).T:
            is_new = (pivot_bitmap[left] & pivot_bitmap[right]) == 0
            left, right = left[is_new], right[is_new]
        np.add.at(link_counts, start + left, copy_counts[start + right])
        np.add.at(link_counts, start + right, copy_counts[start + left])
    linked_rows = np.flatnonzero((link_counts > 0) | (component_ids != nodes))
    return {
        "node": nodes[linked_rows],
        "reached": component_ids[linked_rows],
        "links": link_counts[linked_rows],
    }


def _label_components(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest id in its connected component, given edges as indices into ``nodes``."""
    labels = nodes.copy()
    while np.any(labels[left] != labels[right]):
        np.minimum.at(labels, left, labels[right])
        np.minimum.at(labels, right, labels[left])
    return labels
