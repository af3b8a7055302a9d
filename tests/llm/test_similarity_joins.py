"""Check the document and line similarity joins against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import near_duplicates, sql
from starmart.llm.line_dedup import remove_duplicate_lines, find_duplicate_lines
from starmart.llm.near_duplicates import drop_near_duplicates, cluster_similar_documents
from starmart.llm.neighborhoods import (
    TOKENS_PER_WITNESS,
    JaccardThreshold,
    assign_neighborhoods,
)
from starmart.llm.queries import deduplicated_lines, near_duplicate_groups
from starmart.llm.signature_tree import LEAF_SETS, SignatureJoin, build_shared_bitmaps
from starmart.runtime import run_concurrently
from tests.expected import assert_matches_sql, rows_of
from tests.llm.corpus import (
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    perturb_words,
    make_invalid_id_documents,
    words_of,
    write_corpus,
)


def is_similar(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def make_near_duplicates(rng, lengths, max_edits):
    """Generate clusters near the threshold, a chain of edits, one large cluster and texts with a shared prefix."""
    originals = [generate_text(rng, rng.choice(lengths)) for _ in range(60)]
    texts = [
        perturb_words(rng, text, rng.randint(0, max_edits))
        for text in originals
        for _ in range(4)
    ]
    chain_text = generate_text(rng, 80)
    cluster_text = generate_text(rng, 60)
    prefix = generate_text(rng, 40)
    for _ in range(25):
        texts.append(chain_text := perturb_words(rng, chain_text, max_edits // 3))
    texts += [
        perturb_words(rng, cluster_text, rng.randint(0, max_edits // 2))
        for _ in range(320)
    ]
    texts += [f"{prefix} {generate_text(rng, rng.randint(0, 12))}" for _ in range(80)]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("percent", "tile_sets"), [(80, 1024), (80, 40), (55, 150), (40, 150)]
)
def test_document_clusters_and_link_counts_match_brute_force(
    documents, configure, percent, tile_sets
):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "-1" if tile_sets == 40 else "10m"}
    )
    rows = make_document_rows(
        make_near_duplicates(Random(tile_sets), [1, 4, 5, 9, 30, 120, 600], 5)
    )
    shingles = {}
    for doc_id, text, *_ in rows:
        words = words_of(text)
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    link_counts = dict.fromkeys(shingles, 0)
    for left, right in combinations(shingles, 2):
        if is_similar(shingles[left], shingles[right], percent):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            if clusters[left] is not clusters[right]:
                merged = clusters[left] | clusters[right]
                clusters.update(dict.fromkeys(merged, merged))
    expected = [
        (doc_id, len(shingles[doc_id]), min(clusters[doc_id]), link_counts[doc_id])
        for doc_id in shingles
    ]
    assert (
        rows_of(
            cluster_similar_documents(
                documents(rows), percent=percent, tile_sets=tile_sets
            )
        )
        == expected
    )
    without_counts = cluster_similar_documents(
        documents(rows), percent=percent, count_links=False, tile_sets=tile_sets
    )
    assert rows_of(without_counts) == [row[:3] for row in expected]


@pytest.mark.parametrize(
    ("percent", "tile_sets", "crowded_word"),
    [(80, 1024, 2**19), (80, 30, 10), (55, 200, 150)],
)
def test_duplicate_lines_match_brute_force(
    documents, configure, percent, tile_sets, crowded_word
):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "-1" if tile_sets == 30 else "10m"}
    )
    lines = make_near_duplicates(Random(tile_sets), [1, 2, 4, 5, 9, 30, 60, 400], 18)
    rows = make_document_rows(
        ["\n".join(lines[i : i + 7]) for i in range(0, len(lines), 7)]
    )
    word_sets = [set(words_of(line)) for line in lines]
    duplicates = [
        i
        for i, words in enumerate(word_sets)
        if any(is_similar(words, earlier, percent) for earlier in word_sets[:i])
    ]
    actual = find_duplicate_lines(documents(rows), percent, tile_sets, crowded_word)
    assert rows_of(actual) == [(rows[i // 7][0], i % 7) for i in duplicates]


@settings(max_examples=2000, deadline=None, database=None, derandomize=True)
@given(st.integers(1, 100), st.integers(1, 300), st.floats(0, 1), st.booleans())
def test_prefixes_meet_minimum_overlap_under_worst_case_ordering(
    percent, num_shared, split_ratio, interleaved
):
    jaccard = JaccardThreshold(percent)
    num_unshared = num_shared * (100 - percent) // percent
    unshared = [2 * i - 1 if interleaved else -i - 1 for i in range(num_unshared)]
    split = round(split_ratio * num_unshared)
    token_sets = [
        sorted([*range(0, 2 * num_shared, 2), *extra])
        for extra in (unshared[:split], unshared[split:])
    ]
    for paired in {False, jaccard.allows_pairs}:
        prefixes = [
            tokens[: jaccard.prefix_lengths(len(tokens), paired)]
            for tokens in token_sets
        ]
        left, right = (
            set(zip([None, *prefix], prefix) if paired else prefix)
            for prefix in prefixes
        )
        assert len(left & right) > max(map(len, token_sets)) * percent // (
            100 * TOKENS_PER_WITNESS
        )


def test_random_shingle_overlap_creates_no_neighborhoods(documents):
    rng = Random(13)
    docs = documents(
        make_document_rows(
            [" ".join(rng.choices("abcdefghij", k=300)) for _ in range(600)]
        )
    )
    votes = near_duplicates._compute_pivot_votes(
        docs.select("doc_id", "text"), 5, JaccardThreshold(80)
    )
    assert assign_neighborhoods(votes, JaccardThreshold(80)).isEmpty()


def test_signature_tree_prunes_leaves_that_cannot_match():
    cluster_ids = np.repeat(np.arange(8), LEAF_SETS)
    tokens = (
        np.random.default_rng(0).permutation(cluster_ids)[:, None] * 100 + np.arange(20)
    ).ravel()
    bitmaps = build_shared_bitmaps(tokens, np.arange(len(cluster_ids) + 1) * 20)
    join = SignatureJoin(bitmaps, np.full(len(cluster_ids), 20), JaccardThreshold(80))
    tree = join.tree(np.arange(len(cluster_ids)))
    assert len(list(join.leaf_pairs(tree, tree))) == 8
    assert len(join.links(tree, tree)[0]) == 8 * LEAF_SETS * (LEAF_SETS - 1) // 2


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS),
        (deduplicated_lines, sql.DEDUPLICATED_LINES),
    ],
    ids=["documents", "lines"],
)
def test_query_matches_sql_on_supplied_edge_case_and_empty_tables(
    spark, supplied, tmp_path_factory, query, statement
):
    paths = [
        write_corpus(tmp_path_factory.mktemp("corpus"), rows)
        for rows in (make_edge_case_documents(), [])
    ]
    run_concurrently(
        spark,
        lambda path: assert_matches_sql(query(spark, path), statement, path),
        [supplied, *paths],
    )


def test_similarity_threshold_is_inclusive(documents):
    docs = documents(
        make_document_rows(
            ["a b c d e f g h i", "A B C D E F G H", "p q r s t\nS R Q P\np q r\n\n"]
        )
    )
    assert rows_of(drop_near_duplicates(docs).select("doc_id")) == [(-7,), (-1,)]
    assert rows_of(remove_duplicate_lines(docs))[1:] == [
        (-4, "", 1, 1),
        (-1, "p q r s t\np q r\n\n", 5, 1),
    ]


def test_rows_are_deduplicated_by_doc_id(documents):
    docs = documents(make_invalid_id_documents())
    assert rows_of(cluster_similar_documents(docs)) == [
        (1, 1, 1, 0),
        (2, 1, 2, 0),
        (3, 0, 3, 0),
    ]
    assert rows_of(remove_duplicate_lines(docs)) == [
        (1, "one two", 1, 0),
        (2, "zebra", 1, 0),
        (3, None, 0, 0),
    ]


def test_deduplicates_document_with_many_lines(documents):
    lines = [
        f"entry number {n // 2} of the same long and dull list of things"
        for n in range(60_000)
    ]
    assert rows_of(
        remove_duplicate_lines(documents(make_document_rows(["\n".join(lines)])))
    ) == [(-7, lines[0], 60_000, 59_999)]
