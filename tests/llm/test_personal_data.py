"""The detector on text that it has not seen. All addresses, numbers and keys here are made up for the tests."""

import hashlib
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.boosting import BoostedTrees
from starmart.llm.personal_data import PiiDetector, find_personal_data
from starmart.llm.personal_examples import generate_examples
from starmart.llm.personal_spans import find_certain_spans
from starmart.llm.queries import personal_data_spans
from tests.expected import rows_of
from tests.llm.corpus import (
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    make_invalid_id_documents,
    write_corpus,
)

CARD = "4111 1111 1111 1111"
TEXT_FRAGMENTS = st.sampled_from(
    [
        *"a@._-+ (\n)05é٣",
        "256",
        "0001",
        "1.2.",
        "x@y.z",
        "555 0100",
        "+1 ",
        "0" * 7,
        CARD,
    ]
)


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(extract_digits(value)[::-2])
        + sum(doubled[digit] for digit in extract_digits(value)[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def surroundings(documents):
    rng = Random(6)
    return documents(make_document_rows([generate_text(rng, 50) for _ in range(200)]))


@pytest.fixture(scope="module")
def detector(surroundings):
    return PiiDetector.train(generate_examples(surroundings))


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXT_FRAGMENTS, max_size=25).map("".join))
def test_rule_based_spans_match_reference_regexes(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert sorted(find_certain_spans(text)) == sorted(expected)


def test_boosted_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    features = rng.random((30_000, 3))
    true_probs = np.where((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6), 0.9, 0.2)
    labels = rng.random(len(features)) < true_probs
    trees = BoostedTrees.fit(features[:10_000], labels[:10_000], trees=30, depth=3)
    trees = trees.calibrated(features[10_000:20_000], labels[10_000:20_000])
    probs = trees.probabilities(features[20_000:])
    labels = labels[20_000:]
    assert np.abs(probs - true_probs[20_000:]).mean() < 0.06
    for mask in (probs < 0.5, probs >= 0.5):
        assert probs[mask].mean() == pytest.approx(labels[mask].mean(), abs=0.02)


def test_held_out_precision_and_recall(detector, surroundings):
    texts, ground_truth = zip(*generate_examples(surroundings, 2000, seed=1))
    detected = detector.detect(texts)
    is_correct = [
        span[:3] in gold
        for spans, gold in zip(detected, ground_truth)
        for span in spans
        if not span[3]
    ]
    is_recalled = [
        target in [span[:3] for span in spans]
        for spans, gold in zip(detected, ground_truth)
        for target in gold
    ]
    assert np.mean(is_correct) > 0.97 and np.mean(is_recalled) > 0.93


def test_context_disambiguates_values_with_the_same_format(detector, documents):
    key = "9f2c41d7a0b3e6581c7d2e9f4a6b8c0d1e3f5a79"
    cases = [
        (f'he set token = "{key}" there', 'he set token = "<SECRET>" there'),
        (f"fixed in commit {key} today", None),
        ("please call 202-555-0143 now", "please call <PHONE> now"),
        ("your order 202-555-0143 has left", None),
        ("write to kim [at] mail [dot] example soon", "write to <EMAIL> soon"),
        ("born 1984-07-21, ISBN 978-3-161-48410-0", None),
        (f"🎬 a@b.example, 192.0.2.7 and {CARD}.", "🎬 <EMAIL>, <IP> and <CARD>."),
        ("x@192.0.2.7 overlaps", "<EMAIL> overlaps"),
    ]
    actual = find_personal_data(
        documents(make_document_rows([text for text, _ in cases])), detector
    )
    assert [row[1] for row in rows_of(actual.select("doc_id", "redacted"))] == [
        redacted or text for text, redacted in cases
    ]


def test_edge_case_duplicate_and_adversarial_rows_are_unchanged(detector, documents):
    adversarial_texts = [
        "1" * 200_000,
        "a" * 200_000 + "@",
        "1 " * 7 + "\n",
        "(" * 100_000,
        "+" * 100_000 + "1",
    ]
    rows = (
        make_edge_case_documents()
        + make_invalid_id_documents()
        + make_document_rows(adversarial_texts)
    )
    actual = find_personal_data(documents(rows), detector).collect()
    assert Counter((row.doc_id, row.redacted) for row in actual) == Counter(
        row[:2] for row in rows
    )


def test_summary_counts_and_hashes_only_rule_based_spans(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path,
        make_document_rows(
            ["é a@b.example, call (202) 555-0143 or +44 20 7946 0000", None]
        ),
    )
    digests = [
        hashlib.sha256(spans).hexdigest() for spans in (b"email:2:13,phone:38:54", b"")
    ]
    assert rows_of(personal_data_spans(spark, corpus_dir)) == [
        (-7, 1, 0, 0, 1, digests[0], "email:2:13,phone:20:34,phone:38:54"),
        (-4, 0, 0, 0, 0, digests[1], ""),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert rows_of(personal_data_spans(spark, write_corpus(tmp_path, []))) == []
