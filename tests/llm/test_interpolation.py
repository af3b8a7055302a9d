"""Check the distributed language model against a reference implementation built on Python counters."""

import zlib
from collections import Counter, defaultdict
from math import log10
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import interpolation
from starmart.llm.interpolation import BUCKET_BITS, CountedCorpus, score_documents
from starmart.llm.queries import language_model_scores
from starmart.llm.tasks import map_groups
from tests.expected import rows_of
from tests.llm.corpus import (
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    perturb_words,
    make_invalid_id_documents,
    words_of,
)

START, END = object(), object()


def trigrams(text):
    tokens = [START, START, *words_of(text), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def count(texts):
    """Count all n-grams and their contexts. A context is keyed as its n-gram with the last token set to None."""
    grams = [
        gram[skip:] for text in texts for gram in trigrams(text) for skip in range(3)
    ]
    return Counter(grams) + Counter((*gram[:-1], None) for gram in grams)


def reference_estimates(gram, counts, uniform_prob, deleted_counts=Counter()):
    """Return a token's bucket and its uniform, unigram, bigram and trigram probability estimates."""
    gram_counts = [
        counts[gram[skip:]] - deleted_counts[gram[skip:]] for skip in (2, 1, 0)
    ]
    context_counts = [
        counts[*gram[skip:-1], None] - deleted_counts[*gram[skip:-1], None]
        for skip in (2, 1, 0)
    ]
    bucket = context_counts[1].bit_length() + (
        context_counts[2].bit_length() << BUCKET_BITS
    )
    return bucket, [
        uniform_prob,
        *(freq / max(total, 1) for freq, total in zip(gram_counts, context_counts)),
    ]


def build_vocabulary(texts):
    return {gram[2] for text in texts for gram in trigrams(text)}


def test_counts_and_scores_are_exact_across_blocks(documents):
    rng = Random(1)
    rows = make_edge_case_documents() + [
        (2000 + i, generate_text(rng, 60), None, None, 0) for i in range(60)
    ]
    corpus = CountedCorpus.of(
        documents(rows), F.pmod("doc_id", F.lit(4)) != 0, block_bytes=2000
    )
    weights = corpus.learn_weights()
    assert corpus.blocks.count() > 5

    train_texts = [row[1] for row in rows if row[0] % 4]
    counts = count(train_texts)
    vocab_size = len(build_vocabulary(train_texts))
    total, expected = counts[(None,)], []
    for doc_id, text, *_ in sorted(rows):
        freqs, score = [counts[gram[2:]] for gram in trigrams(text)], 0.0
        for gram in trigrams(text):
            bucket, probs = reference_estimates(gram, counts, 1 / (vocab_size + 1))
            mixture_weights = weights.get(bucket) or [
                1,
                1,
                bucket % 2**BUCKET_BITS > 0,
                bucket >> BUCKET_BITS > 0,
            ]
            score += log10(
                sum(weight * prob for weight, prob in zip(mixture_weights, probs))
                / sum(mixture_weights)
            )
        scores = (
            sum(log10((freq + 1) / (total + vocab_size + 1)) for freq in freqs),
            score,
        )
        expected.append(
            (
                doc_id,
                doc_id % 4 == 0,
                len(freqs),
                sum(map(bool, freqs)),
                total,
                *map(pytest.approx, scores),
            )
        )
    assert rows_of(corpus.scores(weights)) == expected


def test_hot_key_is_counted_exactly_with_bounded_fan_in(documents, monkeypatch):
    group_sizes = []

    def spy_map_groups(df, key, *args):
        if "grams" in df.columns:
            group_sizes.extend(size for _, size in df.groupBy(key).count().collect())
        return map_groups(df, key, *args)

    rng = Random(3)
    is_train = F.pmod("doc_id", F.lit(4)) != 0
    docs = documents(
        make_document_rows([f"the {generate_text(rng, 20)}" for _ in range(12)])
    )
    expected = rows_of(CountedCorpus.of(docs, is_train, 2).scores({}))
    monkeypatch.setattr(interpolation, "map_groups", spy_map_groups)
    assert (
        rows_of(
            CountedCorpus.of(docs, is_train, 2, block_bytes=1, pool_blocks=3).scores({})
        )
        == expected
    )
    assert max(group_sizes) == 3


def test_weights_maximize_leave_one_out_likelihood_and_probabilities_sum_to_one(
    documents,
):
    rng = Random(2)
    base_texts = [generate_text(rng, 40) for _ in range(30)]
    texts = [perturb_words(rng, rng.choice(base_texts), 25) for _ in range(90)]
    weights = CountedCorpus.of(
        documents(make_document_rows(texts)), F.lit(True)
    ).learn_weights()
    counts = count(texts)
    vocabulary = build_vocabulary(texts)
    probs_by_bucket = defaultdict(list)
    uniform_prob = 1 / (len(vocabulary) + 1)
    for text in texts:
        doc_counts = count([text])
        for gram in trigrams(text):
            bucket, probs = reference_estimates(gram, counts, uniform_prob, doc_counts)
            probs_by_bucket[bucket].append(probs)
    assert probs_by_bucket.keys() == weights.keys()

    loglik = em_loglik = 0
    for bucket, probs in probs_by_bucket.items():
        probs, em_weights = np.array(probs), np.full(4, 0.25)
        for _ in range(500):
            em_weights = (probs * em_weights / (probs @ em_weights)[:, None]).mean(
                axis=0
            )
        loglik = loglik + np.log(probs @ weights[bucket]).sum()
        em_loglik = em_loglik + np.log(probs @ em_weights).sum()
    assert loglik == pytest.approx(em_loglik, rel=0.01)

    for context in {gram[:2] for gram in trigrams(texts[0])}:
        estimates = [
            reference_estimates((*context, word), counts, uniform_prob)
            for word in [*vocabulary, "unseen"]
        ]
        if estimates[0][0] in weights:
            assert sum(
                np.dot(weights[bucket], probs) for bucket, probs in estimates
            ) == pytest.approx(1)


def test_held_out_scores_beat_unigram_baseline_without_extra_shuffles(
    spark, supplied, capsys
):
    scores = language_model_scores(spark, supplied)
    scores.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    rows = scores.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9


def test_duplicate_and_null_id_rows_are_scored_individually(documents):
    scored = score_documents(
        documents(make_invalid_id_documents()), F.col("doc_id") == 1, order=2
    )
    assert rows_of(
        scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens")
    ) == [
        (None, True, 3, 1, 6),
        *[(1, False, 3, 3, 6)] * 2,
        *[(2, True, 2, 1, 6)] * 2,
        *[(3, True, 1, 1, 6)] * 2,
    ]


def test_empty_training_set_scores_zero_and_empty_input_returns_no_rows(documents):
    assert rows_of(
        score_documents(documents(make_document_rows(["a b"])), F.lit(False), 1)
    ) == [(-7, True, 3, 0, 0, 0.0, 0.0)]
    assert rows_of(score_documents(documents([]), F.lit(True))) == []
