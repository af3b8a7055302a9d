"""Check that the q-gram filter gives the same matches as brute-force alignment of all passage-document pairs."""

import re
from random import Random

import numpy as np
import pytest

from starmart.llm.decontamination import (
    MatchConfig,
    _NormalizedTexts,
    _QGramIndex,
    drop_contaminated,
    find_contamination,
)
from starmart.llm.documents import read_benchmark, read_documents
from starmart.llm.queries import benchmark_leaks
from tests.expected import rows_of
from tests.llm.corpus import (
    BENCHMARK_DDL,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
)

# A synthetic benchmark question.
QUESTION = "Which of the seven moons of Zorblat rises first, and why do its sailors never whistle at noon"


def add_typos(rng, text, num_edits):
    chars = list(text)
    for _ in range(num_edits):
        pos = rng.randrange(len(chars))
        chars[pos : pos + 1] = rng.choice([[], ["q"], ["q", chars[pos]]])
    return re.sub(" +", " ", "".join(chars)).strip()


def min_edit_distances(passages, text):
    codes = np.array(list(map(ord, text)))
    offsets = np.arange(len(text) + 1)
    costs = np.zeros((len(passages), len(text) + 1), int)
    for chars in zip(*passages):
        mismatches = codes != np.array(list(map(ord, chars)))[:, None]
        costs = np.hstack(
            [costs[:, :1] + 1, np.minimum(costs[:, :-1] + mismatches, costs[:, 1:] + 1)]
        )
        costs = np.minimum.accumulate(costs - offsets, axis=1) + offsets
    return costs.min(axis=1).tolist()


def brute_force_alignments(rows, items, config):
    expected = []
    for doc_id, text, *_ in rows:
        for item_id, item in items:
            length = min(len(item), config.passage)
            starts = range(len(item) - length + 1) if length >= config.min_chars else []
            distances = min_edit_distances(
                [item[start : start + length] for start in starts], text.lstrip()
            )
            if within_budget := [
                distance for distance in distances if distance <= config.budget(length)
            ]:
                expected.append(
                    (
                        doc_id,
                        item_id,
                        min(within_budget),
                        len(within_budget) / len(distances),
                    )
                )
    return expected


@pytest.mark.parametrize(
    "search",
    [MatchConfig(), MatchConfig(40, 15, q=4, min_chars=20)],
    ids=["default", "loose"],
)
def test_qgram_filter_matches_brute_force(documents, frame, search):
    rng = Random(3)
    items = list(
        enumerate(
            generate_text(rng, num_words) for num_words in (3, 7, 9, 12, 16, 25, 40)
        )
    )
    leaks = [
        add_typos(rng, text, rng.randint(0, len(text) // 5))
        for _, text in items
        for _ in range(12)
    ]
    rows = make_document_rows(
        [
            f"{generate_text(rng, i % 3 * 9)} {leak} {generate_text(rng, i % 2 * 9)}"
            for i, leak in enumerate(leaks)
        ]
    )
    expected = brute_force_alignments(rows, items, search)
    assert 20 < len(expected) < len(rows)
    matches = find_contamination(
        documents(rows), frame(BENCHMARK_DDL, items), search, block_chars=200
    )
    assert rows_of(matches.drop("start", "end")) == expected


@pytest.mark.parametrize(("length", "edits"), [(80, 0), (80, 4), (80, 8), (90, 8)])
def test_detects_edited_excerpt_at_any_item_offset(documents, frame, length, edits):
    # The item and its corrupted excerpts are synthetic.
    rng, texts = Random(4), []
    item = generate_text(rng, 60).replace(" ", "")[:140]
    for start in range(len(item) - length + 1):
        edit_positions = rng.sample(range(start, start + length), edits)
        excerpt = "".join(
            "q" if pos in edit_positions else item[pos]
            for pos in range(start, start + length)
        )
        texts.append(
            f"{generate_text(rng, 4, 'bb')} {excerpt} {generate_text(rng, 4, 'bb')}"
        )
    rows = make_document_rows(texts)
    items = [(1, item)]
    expected = brute_force_alignments(rows, items, MatchConfig())
    assert len(expected) == len(rows) > 40
    assert (
        rows_of(
            find_contamination(documents(rows), frame(BENCHMARK_DDL, items)).drop(
                "start", "end"
            )
        )
        == expected
    )
    assert drop_contaminated(documents(rows), frame(BENCHMARK_DDL, items)).isEmpty()


@pytest.mark.parametrize(
    "search",
    [MatchConfig(), MatchConfig(40, 15, q=4, min_chars=20), MatchConfig(160, q=6)],
    ids=str,
)
def test_prunes_near_misses_without_losing_matches(search, monkeypatch):
    # The items and their corrupted copies are synthetic.
    rng = Random(5)
    items = [generate_text(rng, num_words) for num_words in (7, 9, 12, 25, 40, 70)]
    texts = [
        add_typos(rng, item, rng.randint(0, len(item) // 3))
        for item in items
        for _ in range(30)
    ]
    index = _QGramIndex(items, search)
    codes = _NormalizedTexts(texts, 6 * search.step).codes

    def align_candidates():
        regions = list(index.regions(codes))
        matches = np.vstack([index.align(codes, *region) for region in regions])
        return sum(len(passages) for passages, _ in regions), matches.tolist()

    num_aligned, matches = align_candidates()
    assert 0 < len(matches) <= num_aligned < 1.05 * len(matches)
    monkeypatch.setattr(_QGramIndex, "_may_match", lambda *_: True)
    num_candidates, expected = align_candidates()
    assert matches == expected and num_candidates > 1.3 * num_aligned


def test_ignores_case_and_punctuation_and_reports_original_offsets(documents, frame):
    noisy = QUESTION.upper().replace(" ", "!!\n ")
    halves = [QUESTION[:46], QUESTION[46:]]
    docs = (
        documents(make_document_rows([f"🎬 é ... {noisy} ... more", QUESTION, *halves]))
        .orderBy("doc_id")
        .coalesce(1)
    )
    matches = find_contamination(docs, frame(BENCHMARK_DDL, [(4, QUESTION)]))
    assert rows_of(matches) == [
        (-7, 4, 8, 8 + len(noisy), 0, 1.0),
        (-4, 4, 0, len(QUESTION), 0, 1.0),
    ]


def test_handles_edge_case_documents_and_benchmark_items(documents, frame):
    texts = [
        (9001, generate_text(Random(1), 200_000) + " " + QUESTION),
        (9002, QUESTION),
        (9002, QUESTION),
        (None, QUESTION),
    ]
    docs = documents(
        make_edge_case_documents() + [(*row, None, None, None) for row in texts]
    )
    items = frame(
        BENCHMARK_DDL,
        [
            (None, QUESTION),
            (None, QUESTION),
            (1, None),
            (2, ""),
            (3, "a b"),
            (4, "a " * 300),
        ],
    )
    repetitive_id = next(
        row[0] for row in make_edge_case_documents() if row[1] == "a " * 5000
    )
    expected_pairs = [
        (None, None),
        (repetitive_id, 4),
        (9001, None),
        (9002, None),
        (9002, None),
    ]
    assert (
        rows_of(find_contamination(docs, items).select("doc_id", "item_id"))
        == expected_pairs
    )
    clean_docs = drop_contaminated(docs, items)
    assert (
        clean_docs.columns == docs.columns
        and clean_docs.count() == len(make_edge_case_documents()) - 1
    )


@pytest.mark.parametrize(
    "items", [[], [(1, "")], [(1, "too short")]], ids=["none", "empty", "short"]
)
def test_benchmark_without_passages_matches_nothing(documents, frame, items):
    assert (
        rows_of(
            find_contamination(
                documents(make_document_rows([QUESTION, "too short"])),
                frame(BENCHMARK_DDL, items),
            )
        )
        == []
    )


def test_empty_input_returns_no_rows(documents, frame):
    assert (
        rows_of(
            find_contamination(documents([]), frame(BENCHMARK_DDL, [(1, QUESTION)]))
        )
        == []
    )


def test_flags_exactly_the_leaks_in_supplied_corpus(spark, supplied):
    docs = read_documents(spark, supplied).collect()
    items = read_benchmark(spark, supplied).collect()
    expected = [
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text.upper() in doc.text.upper()
    ]
    assert expected and rows_of(
        benchmark_leaks(spark, supplied).select("doc_id", "item_id")
    ) == sorted(expected)
