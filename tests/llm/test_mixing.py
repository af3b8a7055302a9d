"""Check source mixing against a reference implementation of the word budget allocation."""

from collections import Counter
from fractions import Fraction
from math import floor
from random import Random

import pytest
from pyspark.sql import functions as F

from starmart.llm.mixing import (
    mix_documents,
    named_weights,
    plan_mix,
    round_robin_weights,
)
from tests.expected import rows_of
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    make_invalid_id_documents,
    words_of,
)

WEIGHTS = round_robin_weights(1, 2, 3)


@pytest.fixture(scope="module")
def rows():
    """Return a skewed corpus: one source holds most of the words, so others hit their epoch cap in succession."""
    rng = Random(4)
    doc_counts = {
        "hot": 600,
        "": 3,
        "B": 150,
        "a": 40,
        "é": 90,
        "￮": 1,
        "🎬": 200,
        None: 60,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, generate_text(rng, rng.randint(0, 30)), None, source, None)
        for doc_id, source in enumerate(sources)
    ]
    return rows + [(-1, None, None, "wordless", None)]


def expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: i % 3 + 1 for i, name in enumerate(names)}
    targets = {}
    while weights:
        rate = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped = [
            name for name, weight in weights.items() if weight * rate > 3 * sizes[name]
        ]
        targets |= {
            name: min(weights.pop(name) * rate, 3 * sizes[name])
            for name in capped or list(weights)
        }
    return targets


def expected_plan(docs, seed=0):
    ordered = (
        docs.orderBy(F.xxhash64(F.lit(seed), "doc_id"))
        .select("doc_id", "text", "source")
        .collect()
    )
    sizes, allocated = Counter(), Counter()
    for _, text, source in ordered:
        sizes[source] += len(words_of(text))
    targets = expected_targets(sizes)
    remaining = {
        source: floor(target + Fraction(1, 2)) for source, target in targets.items()
    }
    for doc_id, text, source in ordered * 3:
        num_words = min(len(words_of(text)), remaining[source])
        allocated[doc_id], remaining[source] = (
            allocated[doc_id] + num_words,
            remaining[source] - num_words,
        )
    return sorted(
        (
            doc_id,
            len(words_of(text)),
            sizes[source],
            pytest.approx(float(targets[source])),
            allocated[doc_id],
        )
        for doc_id, text, source in ordered
    )


@pytest.mark.parametrize(("partitions", "seed"), [("8", 0), ("3", 0), ("8", 1)])
def test_each_source_gets_its_exact_word_budget(
    documents, rows, configure, partitions, seed
):
    configure(
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert rows_of(plan_mix(documents(rows), WEIGHTS, seed=seed)) == expected_plan(
        documents(rows), seed
    )


def test_mix_matches_plan_and_truncates_at_most_one_document_per_source(documents):
    docs = documents(make_edge_case_documents())
    texts = {row[0]: row[1] for row in make_edge_case_documents()}
    mixed = mix_documents(docs, WEIGHTS).collect()
    word_counts = Counter()
    for row in mixed:
        word_counts[row.doc_id] += len(words_of(row.text))
    assert word_counts == {row[0]: row[-1] for row in expected_plan(docs) if row[-1]}
    truncated = [row for row in mixed if row.text != texts[row.doc_id]]
    assert all(
        texts[row.doc_id].startswith(row.text) and row.n_chars == len(row.text)
        for row in truncated
    )
    assert truncated and len(truncated) == len({row.source for row in truncated})


def test_named_weights_split_budget_up_to_max_epochs(documents, rows):
    weights = named_weights({"hot": 3, "B": 1})
    sources = {row[0]: row[3] for row in rows}
    allocated = Counter()
    for row in plan_mix(documents(rows), weights, total_words=4000).collect():
        allocated[sources[row.doc_id]] += row.taken
    assert +allocated == {"hot": 3000, "B": 1000}
    capped_plan = plan_mix(
        documents(rows), weights, total_words=10**9, max_epochs=2
    ).collect()
    assert all(
        row.taken == 2 * row.size * (sources[row.doc_id] in ("hot", "B"))
        for row in capped_plan
    )


def test_duplicate_ids_count_once_and_empty_input_returns_no_rows(documents):
    plan = plan_mix(documents(make_invalid_id_documents()), WEIGHTS)
    assert rows_of(plan) == [(1, 2, 3, 3.0, 2), (2, 1, 3, 3.0, 1), (3, 0, 3, 3.0, 0)]
    assert rows_of(plan_mix(documents([]), WEIGHTS)) == []
