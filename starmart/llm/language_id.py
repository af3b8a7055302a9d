"""Identify the language of whole texts with a byte-level network trained on labelled documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    reduce_rows,
    element_row_indices,
    concat_ranges,
)
from starmart.llm.byte_network import PADDING, WIDTHS, ByteNetwork
from starmart.llm.documents import (
    COLUMN_TYPES,
    replace_invalid_utf8,
    sample_excerpt,
    select_document_columns,
    hash_to_unit_interval,
)
from starmart.llm.tasks import Columns, map_chunks
from starmart.operators.frames import create_local_frame

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
WINDOW_BYTES = 96
# Windows overlap so that the widest filter covers every position in a text.
WINDOW_STRIDE = WINDOW_BYTES - max(WIDTHS) + 1
MIN_TRAINING_WINDOW = 8
EXCERPT_CHARS = 1000
BATCH_WINDOWS = 64
MAX_LANGUAGES = 1000
# Most Unicode scripts occupy their own pages of 128 code points.
PAGE_BITS = 7
PREDICTION_SCHEMA = "lang_pred string, score double, confidence double, familiar double"


@dataclass(frozen=True)
class LanguageModel:
    """A network, its class labels (``languages``), and the Unicode ``pages`` of the letters in labelled texts."""

    languages: tuple[str, ...]
    network: ByteNetwork
    pages: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        sample_rows: int = 6000,
        steps: int = 800,
        filters_per_width: int = 16,
        seed: int = 0,
    ) -> LanguageModel:
        """Train on excerpts from at most ``sample_rows`` documents, balanced across ``lang`` where possible.

        Rows with a null language or no letters are skipped. If none remain, the model only predicts ``und``.
        Increase ``steps`` and ``filters_per_width`` for more than a dozen languages. Sampling only applies to the
        network: Unicode pages are collected from the full text of every labelled row.
        """
        sample = _sample_by_language(docs, sample_rows, seed)
        rng = np.random.default_rng(seed)
        languages, class_ids = np.unique(
            np.array(sample["lang"].to_pylist(), object), return_inverse=True
        )
        network = ByteNetwork.untrained(max(len(languages), 1), filters_per_width, rng)
        if len(languages) > 1:
            network.train(_training_batches(sample["text"], class_ids, rng), steps)
        return cls(
            tuple(languages) or (UNDETERMINED,), network, _collect_labelled_pages(docs)
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return one row per input row: the document columns in ``keep``, followed by those of ``PREDICTION_SCHEMA``.

    Predictions use only the text, read in full with a sliding window. ``score`` is the predicted language's mean
    probability, and ties go to the language that sorts first. ``confidence`` is the mean of each window's highest
    probability, so it stays high for mixed-language text. Softmax is overconfident on unseen scripts, so ``familiar``
    reports the fraction of letters that are ASCII or on one of the model's Unicode pages.

    Texts that are null or have no letters get ``und`` and zero scores. Duplicate rows and null ids are preserved, and
    other columns are ignored. Invalid UTF-8 is replaced with U+FFFD.
    """
    passthrough_ddl = "".join(f"{name} {COLUMN_TYPES[name]}, " for name in keep)
    input_df = replace_invalid_utf8(
        select_document_columns(docs, *dict.fromkeys([*keep, "text"]))
    )
    return map_chunks(
        input_df, partial(_predict_chunk, model), passthrough_ddl + PREDICTION_SCHEMA
    )


def keep_known_languages(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.5
) -> DataFrame:
    """Return the document columns of rows that confidently match the model's languages and scripts."""
    predictions = identify_languages(docs, model, list(COLUMN_TYPES))
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("confidence") * F.col("familiar") >= min_confidence
    )
    return predictions.filter(is_known).select(*COLUMN_TYPES)


def _sample_by_language(docs: DataFrame, sample_rows: int, seed: int) -> pa.Table:
    """Draw a stratified random sample of excerpts, with roughly equal counts per language where possible."""
    labelled = select_document_columns(docs, "doc_id", "text", "lang").dropna(
        subset="lang"
    )
    counts = [
        row.asDict() for row in labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    ]
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    df = labelled.join(
        F.broadcast(
            create_local_frame(docs.sparkSession, counts, "lang string, count long")
        ),
        "lang",
    )
    df = df.withColumn(
        "place", hash_to_unit_interval(F.lit(seed), "doc_id") * F.col("count")
    )
    df = df.filter(F.col("place") < sample_rows).select(
        "place", "lang", sample_excerpt(EXCERPT_CHARS).alias("text")
    )
    return (
        df.filter(F.col("text").rlike(LETTER_PATTERN))
        .orderBy("place", "lang", "text")
        .limit(sample_rows)
        .toArrow()
    )


def _collect_labelled_pages(docs: DataFrame) -> np.ndarray:
    """Collect the pages of non-ASCII letters in labelled texts. Unicode has 8,704 pages, so the result is small."""
    texts = replace_invalid_utf8(
        select_document_columns(docs, "text", "lang")
        .dropna(subset=["text", "lang"])
        .select("text")
    )
    return np.sort(
        map_chunks(texts, _extract_unicode_pages, "page long")
        .distinct()
        .toArrow()["page"]
        .to_numpy()
    )


def _extract_unicode_pages(chunk: pa.RecordBatch) -> Columns:
    data, _ = flatten_bytes(chunk["text"])
    non_ascii_chars = pa.array(["".join(set(data[data >= 0x80].tobytes().decode()))])
    return {
        "page": np.unique(
            _find_non_ascii_letters(flatten_bytes(pc.utf8_lower(non_ascii_chars))[0])[1]
        )
    }


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    padded = np.append(data, np.zeros(WINDOW_BYTES, np.uint8))
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW_BYTES)[starts]
    return np.where(
        np.arange(WINDOW_BYTES) < lengths[:, None], windows, np.int16(PADDING)
    )


def _training_batches(
    texts: pa.ChunkedArray, class_ids: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows and their labels. About half are truncated to mimic short texts and text ends."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    while True:
        row_indices = rng.integers(len(class_ids), size=BATCH_WINDOWS)
        lengths = rng.integers(
            MIN_TRAINING_WINDOW, 2 * WINDOW_BYTES, BATCH_WINDOWS
        ).clip(max=WINDOW_BYTES)
        lengths = np.minimum(lengths, offsets[row_indices + 1] - offsets[row_indices])
        starts = rng.integers(
            offsets[row_indices], offsets[row_indices + 1] - lengths, endpoint=True
        )
        yield _extract_windows(data, starts, lengths), class_ids[row_indices]


def _find_non_ascii_letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and Unicode page of each non-ASCII letter in a UTF-8 buffer."""
    code_points = np.frombuffer(
        data[data >= 0x80].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    return np.flatnonzero(data >= 0xC0)[is_letter], code_points[is_letter] >> PAGE_BITS


def _known_script_ratios(
    model: LanguageModel, data: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    starts, pages = _find_non_ascii_letters(data)
    n_ascii = reduce_rows(
        np.add, ((data >= ord("a")) & (data <= ord("z"))).astype(np.int32), text_offsets
    )
    n_non_ascii, n_known = (
        np.diff(np.searchsorted(positions, text_offsets))
        for positions in (starts, starts[np.isin(pages, model.pages)])
    )
    return (n_ascii + n_known) / np.maximum(n_ascii + n_non_ascii, 1)


def _predict_chunk(model: LanguageModel, chunk: pa.RecordBatch) -> Columns:
    data, text_offsets = flatten_bytes(pc.utf8_lower(chunk["text"]))
    has_letter = np.asarray(
        pc.match_substring_regex(chunk["text"], LETTER_PATTERN).fill_null(False)
    )
    window_counts = (
        np.maximum(np.diff(text_offsets) - WINDOW_BYTES + WINDOW_STRIDE - 1, 0)
        // WINDOW_STRIDE
        + 1
    ) * has_letter
    window_offsets = lengths_to_offsets(window_counts)
    row_indices = element_row_indices(window_offsets)
    starts = text_offsets[row_indices] + concat_ranges(0, window_counts) * WINDOW_STRIDE
    lengths = np.minimum(text_offsets[row_indices + 1] - starts, WINDOW_BYTES)

    window_weights = lengths / reduce_rows(np.add, lengths, window_offsets)[row_indices]
    weighted_probs = (
        model.network.probabilities(_extract_windows(data, starts, lengths))
        * window_weights[:, None]
    )
    mean_probs = reduce_rows(np.add, weighted_probs, window_offsets)
    predicted_classes = np.where(
        has_letter, mean_probs.argmax(axis=1), len(model.languages)
    )
    return {
        **dict(zip(chunk.schema.names, chunk.columns)),
        "lang_pred": pa.array([*model.languages, UNDETERMINED]).take(predicted_classes),
        "score": mean_probs.max(axis=1).clip(max=1),
        "confidence": reduce_rows(
            np.add, weighted_probs.max(axis=1), window_offsets
        ).clip(max=1),
        "familiar": _known_script_ratios(model, data, text_offsets),
    }
