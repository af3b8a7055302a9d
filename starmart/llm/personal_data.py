"""Detect and redact PII: high-recall patterns generate candidate spans, and boosted trees classify them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.boosting import BoostedTrees
from starmart.llm.documents import replace_invalid_utf8, select_document_columns
from starmart.llm.personal_examples import Example
from starmart.llm.personal_spans import (
    KINDS,
    find_certain_spans,
    find_candidate_spans,
    extract_span_features,
)
from starmart.llm.tasks import Columns, map_chunks

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, certain: boolean, probability: double>>"
# Ordered by distance from 0.5, so that ties resolve to a threshold with a margin on both sides.
THRESHOLDS = sorted(
    np.linspace(0.05, 0.95, 19), key=lambda threshold: abs(threshold - 0.5)
)


@dataclass(frozen=True)
class PiiDetector:
    """A boosted-tree classifier for candidate spans, with a redaction threshold for each kind of PII."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    @classmethod
    def train(
        cls, examples: Sequence[Example], false_negative_cost: float = 2.0
    ) -> PiiDetector:
        """Train a detector on texts with labeled spans.

        Every fourth example is held out to calibrate the probabilities and select the lowest-cost thresholds.
        ``false_negative_cost`` is the cost of a missed span relative to a false positive.
        """
        features, labels, _ = _build_training_data(
            [example for index, example in enumerate(examples) if index % 4]
        )
        holdout_features, holdout_labels, kinds = _build_training_data(examples[::4])
        trees = BoostedTrees.fit(features, labels).calibrated(
            holdout_features, holdout_labels
        )
        probabilities = trees.probabilities(holdout_features)

        def compute_cost(kind: str, threshold: float) -> float:
            misclassified = (kinds == kind) & (
                (probabilities >= threshold) != holdout_labels
            )
            return np.where(holdout_labels, false_negative_cost, 1)[misclassified].sum()

        return cls(
            trees,
            {kind: min(THRESHOLDS, key=partial(compute_cost, kind)) for kind in KINDS},
        )

    def detect(
        self, texts: Sequence[str]
    ) -> list[list[tuple[str, int, int, bool, float]]]:
        """Return each text's PII spans. Overlaps are resolved in favor of certain spans, then by probability."""
        detections = [
            [(*span, True, 1.0) for span in find_certain_spans(text)] for text in texts
        ]
        candidates = [
            (row, span)
            for row, text in enumerate(texts)
            for span in find_candidate_spans(text)
        ]
        if candidates:
            probabilities = self.trees.probabilities(
                np.array(
                    [
                        extract_span_features(texts[row], span)
                        for row, span in candidates
                    ]
                )
            )
            covered_positions = [
                {
                    position
                    for _, start, end, *_ in spans
                    for position in range(start, end)
                }
                for spans in detections
            ]
            for index in np.argsort(-probabilities, kind="stable"):
                row, span = candidates[index]
                if probabilities[index] >= self.thresholds[
                    span.kind
                ] and covered_positions[row].isdisjoint(range(span.start, span.end)):
                    covered_positions[row].update(range(span.start, span.end))
                    detections[row].append((*span, False, float(probabilities[index])))
        return [
            sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))
            for spans in detections
        ]


def find_personal_data(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return ``doc_id``, the detected ``spans`` sorted by start and kind, and the ``redacted`` text for each row.

    Span offsets are 0-based code point positions with an exclusive end. Spans that are ``certain`` from their pattern
    alone are always included and may overlap. In ``redacted``, a placeholder such as ``<EMAIL>`` replaces each span
    or run of overlapping spans. A null text has no spans and stays null. Duplicate rows and null ids are preserved,
    and other columns are ignored. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    texts = replace_invalid_utf8(select_document_columns(docs, "doc_id", "text"))
    detect_chunk = partial(_detect_chunk, detector)
    return map_chunks(
        texts, detect_chunk, f"doc_id long, spans {SPANS_TYPE}, redacted string"
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def _build_training_data(
    examples: Sequence[Example],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features, label and kind of each candidate. Only exact matches of a labeled span are positive."""
    candidates = [
        (extract_span_features(text, span), span in true_spans, span.kind)
        for text, true_spans in examples
        for span in find_candidate_spans(text)
    ]
    if not candidates:
        raise ValueError("too few examples hold anything that looks like personal data")
    features, labels, kinds = map(np.array, zip(*candidates))
    return features, labels, kinds


def _detect_chunk(detector: PiiDetector, chunk: pa.RecordBatch) -> Columns:
    texts = chunk["text"].to_pylist()
    detections = detector.detect([text or "" for text in texts])
    redacted = [
        _redact(text, spans) if spans else text
        for text, spans in zip(texts, detections)
    ]
    return {"doc_id": chunk["doc_id"], "spans": detections, "redacted": redacted}


def _redact(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
