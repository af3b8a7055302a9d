"""Check the byte network's gradients and its accuracy on held-out documents."""

import zlib
from random import Random

import numpy as np
import pytest

from starmart.llm.byte_network import ByteNetwork
from starmart.llm.documents import read_documents
from starmart.llm.language_id import (
    LanguageModel,
    identify_languages,
    keep_known_languages,
)
from starmart.llm.queries import predicted_languages
from tests.expected import rows_of
from tests.llm.corpus import (
    SYLLABLES,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    make_invalid_id_documents,
    write_corpus,
)


@pytest.fixture(scope="module")
def labelled():
    rng = Random(7)
    langs = ["aa"] * 300 + ["bb", "cc"] * 20
    return [
        (doc_id, generate_text(rng, 60, lang), lang, lang, 0)
        for doc_id, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def model(documents, labelled):
    return LanguageModel.train(
        documents(labelled + make_edge_case_documents()), sample_rows=60, steps=300
    )


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    initial = ByteNetwork.untrained(3, 4, rng)
    network = ByteNetwork(
        tuple(tables.astype(float) for tables in initial.filters),
        initial.output.astype(float),
    )
    windows = rng.integers(0, 9, (6, 12))
    classes = rng.integers(0, 3, 6)
    for weights, gradient in zip(
        [*network.filters, network.output], network.gradients(windows, classes)
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        losses = []
        for delta in (1e-4, -2e-4, 1e-4):
            weights[index] += delta
            losses.append(
                -np.log(network.probabilities(windows)[np.arange(6), classes]).mean()
            )
        assert (losses[0] - losses[1]) / 2e-4 == pytest.approx(
            gradient[index], rel=0.01
        )


def test_rare_languages_are_learned_from_a_small_sample(documents, model):
    rng, langs = Random(8), [*SYLLABLES] * 30
    texts = [generate_text(rng, 6, lang).upper() for lang in langs]
    assert [
        row[1]
        for row in rows_of(
            identify_languages(documents(make_document_rows(texts)), model)
        )
    ] == langs


def test_multilingual_document_gets_dominant_language_and_is_kept(documents, model):
    rng = Random(9)
    word_counts = {"aa": 900, "bb": 600, "cc": 1100}
    docs = documents(
        make_document_rows(
            [
                " ".join(
                    generate_text(rng, count, lang)
                    for lang, count in word_counts.items()
                )
            ]
        )
    )
    (row,) = identify_languages(docs, model).collect()
    assert row.lang_pred == "cc" and row.score < 0.5 < 0.9 < row.confidence
    assert keep_known_languages(docs, model).count() == 1


def test_drops_unknown_scripts_but_tolerates_quotations_and_symbols(documents, model):
    known = generate_text(Random(10), 40, "cc")
    unknown = [
        "совсем другое письмо " * 9,
        "这是另一种文字" * 9,
        "μια άλλη γραφή " * 9,
        "كتابة أخرى " * 9,
    ]
    docs = documents(
        make_document_rows([known, known + " 🎬…" * 3, f"{known} «письмо»", *unknown])
    )
    known_ratios = [
        row[1]
        for row in rows_of(identify_languages(docs, model).select("doc_id", "familiar"))
    ]
    assert known_ratios == [
        1,
        1,
        pytest.approx(1 - 6 / (sum(map(str.isalpha, known)) + 6)),
        0,
        0,
        0,
        0,
    ]
    assert [row[0] for row in rows_of(keep_known_languages(docs, model))] == [
        -7,
        -4,
        -1,
    ]


def test_recognizes_labelled_script_missing_from_training_sample(documents):
    rng = Random(11)
    rare_texts = ["СОВСЕМ ДРУГОЕ ПИСЬМО", "这是另一种文字"]
    texts = [generate_text(rng, 20) for _ in range(300)] + [
        rare_texts[0],
        f"{generate_text(rng, 20_000)} {rare_texts[1]}",
    ]
    unlabelled = [
        (5000, rare_texts[1], None, "s0", 0),
        (5001, "μια άλλη γραφή", None, "s0", 0),
    ]
    rows = make_document_rows(texts) + unlabelled
    model = LanguageModel.train(documents(rows), sample_rows=5)
    assert rows_of(keep_known_languages(documents(rows), model).select("doc_id")) == [
        row[:1] for row in rows[:-1]
    ]


def test_only_texts_without_letters_are_undetermined(documents, model):
    rows = make_edge_case_documents() + make_invalid_id_documents()
    predictions = identify_languages(
        documents(rows), model, keep=["doc_id", "text"]
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert (
            (row.lang_pred in SYLLABLES)
            == any(map(str.isalpha, row.text or ""))
            == (row.score > 0)
        )
        assert 0 <= row.score <= row.confidence + 1e-12 <= 1 + 1e-12
    assert rows_of(
        identify_languages(documents(make_document_rows([None])), model)
    ) == [(-7, "und", 0.0, 0.0, 0.0)]


@pytest.mark.parametrize(("lang", "expected"), [(None, "und"), ("aa", "aa")])
def test_trains_with_zero_or_one_label(documents, lang, expected):
    docs = documents(make_document_rows(["some text"], lang))
    assert (
        identify_languages(docs, LanguageModel.train(docs)).first().lang_pred
        == expected
    )


def test_held_out_labels_do_not_leak_into_training(spark, labelled, tmp_path_factory):
    def relabel_held_out(row):
        return (
            (*row[:2], "zz", "other", 0)
            if zlib.crc32(str(row[0]).encode()) % 4 == 2
            else row
        )

    datasets = [labelled, list(map(relabel_held_out, reversed(labelled))), []]
    baseline, relabelled, empty = (
        predicted_languages(spark, write_corpus(tmp_path_factory.mktemp("c"), rows))
        for rows in datasets
    )
    assert rows_of(baseline) == [
        (*row[:3], *map(pytest.approx, row[3:])) for row in rows_of(relabelled)
    ]
    assert rows_of(empty) == []


def test_held_out_accuracy_on_the_supplied_corpus(spark, supplied):
    predictions = (
        predicted_languages(spark, supplied)
        .filter("held_out")
        .join(read_documents(spark, supplied), "doc_id")
    )
    assert np.mean([row.lang == row.lang_pred for row in predictions.collect()]) > 0.98
