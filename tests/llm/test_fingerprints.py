"""Check vectorized fingerprints against a reference implementation that processes one window at a time."""

import base64
from collections import Counter
from math import log2
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.fingerprints import (
    NUM_CLASSES,
    FIRST_REPETITIVE_CLASS,
    compare_texts,
    compute_entropy_ranks,
    fingerprint_documents,
    compute_fingerprints,
    likeness,
)
from starmart.llm.words import hash_spans
from tests.expected import rows_of
from tests.llm.corpus import (
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    perturb_words,
    make_invalid_id_documents,
)


def byte_windows(text):
    data = (text or "").encode()
    return [data[start : start + 32] for start in range(len(data) - 31)]


def entropy_class(window):
    return (
        sum(round(count * log2(count) * 256) for count in Counter(window).values())
        // 32
    )


def reference_fingerprint(text, ranks):
    windows = byte_windows(text)
    ranked = [(ranks[entropy_class(window)], i) for i, window in enumerate(windows)]
    popularity = Counter(
        min(ranked[max(i, 0) : i + 32])[1] for i in range(-31, len(ranked)) if ranked
    )
    features = [windows[i] for i in sorted(popularity) if popularity[i] >= 8] or [
        (text or "").encode()
    ] * bool(text)
    features = list(dict.fromkeys(features))
    bits = np.zeros((-(-len(features) // 128), 2048), bool)
    for i, feature in enumerate(features):
        feature_hash = int(
            hash_spans(
                np.frombuffer(feature, np.uint8),
                np.array([0]),
                np.array([len(feature)]),
            )[0]
        )
        bits[
            i // 128,
            [feature_hash >> 11 * hash_index & 2047 for hash_index in range(5)],
        ] = True
    return base64.b64encode(np.packbits(bits).tobytes()).decode()


@pytest.fixture(scope="module")
def texts():
    rng = Random(10)
    edge_cases = [None, "", "a", "x" * 31, "x" * 32, "é" * 17, "\0" * 90, "ab" * 200]
    return (
        edge_cases
        + [
            generate_text(rng, num_words, "bb")
            for num_words in (6, 7, 12, 30, 200, 1500)
        ]
        + edge_cases
    )


@pytest.fixture(scope="module")
def ranks(documents, texts):
    return compute_entropy_ranks(documents(make_document_rows(texts)))


def test_entropy_classes_are_ranked_by_corpus_frequency(texts, ranks):
    counts = Counter(
        entropy_class(window) for text in texts for window in byte_windows(text)
    )
    by_rank = np.argsort(ranks).tolist()
    assert by_rank[:FIRST_REPETITIVE_CLASS] == sorted(
        range(FIRST_REPETITIVE_CLASS), key=counts.__getitem__
    )
    assert sorted(by_rank) == list(range(NUM_CLASSES))


def test_batched_fingerprints_match_per_text_reference(texts, ranks):
    assert compute_fingerprints(pa.array(texts), ranks) == [
        reference_fingerprint(text, ranks) for text in texts
    ]


def test_similarity_decreases_with_edits_and_tolerates_shifts(ranks):
    rng = Random(11)
    text = generate_text(rng, 3000)
    variants = [
        text,
        *(perturb_words(rng, text, num_edits) for num_edits in (5, 300, 900)),
        generate_text(rng, 3000),
    ]
    original, *others, excerpt = compute_fingerprints(
        pa.array([text, *variants, text[5003:7000]]), ranks
    )
    scores = [likeness(original, other) for other in others]
    assert (
        scores
        == sorted(scores, reverse=True)
        == [likeness(other, original) for other in others]
    )
    assert (
        scores[0] == 1
        and scores[1] > 0.8
        and scores[-1] < 0.01
        and likeness(original, excerpt) > 0.4
    )
    assert (likeness("", ""), likeness("", original)) == (1, 0)


def test_returns_one_row_per_edge_case_or_duplicate_row(documents, ranks):
    rows = make_edge_case_documents() + make_invalid_id_documents()
    expected = [
        (doc_id, *compute_fingerprints(pa.array([text], pa.string()), ranks))
        for doc_id, text, *_ in rows
    ]
    assert Counter(rows_of(fingerprint_documents(documents(rows), ranks))) == Counter(
        expected
    )


def test_compares_text_columns_within_each_row(frame, ranks):
    df = frame(
        "doc_id bigint, text string, other string",
        [(1, "same", "same"), (2, "one", None), (3, None, "")],
    )
    similarities = compare_texts(df, ranks, ["other"])
    assert rows_of(similarities.select("doc_id", "near_other")) == [
        (1, 1.0),
        (2, 0.0),
        (3, 1.0),
    ]


def test_empty_input_returns_no_rows(documents):
    assert (
        rows_of(
            fingerprint_documents(documents([]), compute_entropy_ranks(documents([])))
        )
        == []
    )
