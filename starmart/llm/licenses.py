"""Detect license names and notices with an exact containment join, using only built-in Spark functions.

A template matches a block of text that contains enough of its distinct words. The join uses prefix filtering: words
are ordered by document frequency, and a matching block must contain one of the template's rarest words. Only the
blocks around those words become candidates, which are pruned by length and positional filters and then verified.

The texts are read once and never shuffled. That pass materializes a compact masked token array (``outline``) for each
text, and the join runs on those arrays.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.arrays import literal_array
from starmart.llm.documents import select_document_columns
from starmart.llm.license_texts import PHRASES, TEMPLATES
from starmart.operators.frames import create_local_frame
from starmart.runtime import materialize

Templates = Sequence[tuple[str, str]]
TemplateSpec = dict[str, Any]

# Words are delimited by non-alphanumeric ASCII characters. Translating those to spaces avoids a regex in Spark.
SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
NORMALIZATION_CHARS = (
    string.ascii_uppercase + SEPARATORS,
    string.ascii_lowercase + " " * len(SEPARATORS),
)
# Long texts are split into overlapping segments so that exploded per-word rows do not each carry the full text.
SEGMENT_WORDS = 512
TEMPLATE_SPEC_SCHEMA = (
    "template int, label string, tokens array<string>, needed int, width int"
)
PHRASE_MATCH_TYPE = "struct<start: int, label: string>"


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Templates = TEMPLATES,
    percent: int = 80,
) -> DataFrame:
    """Return one row per input row, with the licenses detected in its text.

    ``n_base`` counts the matches of ``phrases``, ``first_word`` and ``last_word`` are their earliest and latest start
    positions, and ``base_labels`` lists their labels. ``labels`` adds those from :func:`find_matching_blocks`; both
    lists are deduplicated, sorted and comma-separated. ``score`` is the highest containment: 1 for a phrase match and
    0 for no match. Null text is treated as empty, and a phrase or template without words never matches. Duplicate rows
    and null ids are preserved, and other columns are ignored.
    """
    specs = _build_template_specs(templates, percent)
    phrase_matches = [
        _find_phrase_matches(phrase, label)
        for phrase, label in phrases.items()
        if _tokenize(phrase)
    ]
    base_cols = F.size("words").cast("long").alias("n_words"), F.concat(
        literal_array([], PHRASE_MATCH_TYPE), *phrase_matches
    ).alias("places")
    masked_docs = materialize(
        _mask_non_template_words(docs, specs, *base_cols), "outlines"
    )
    matches = _match_templates(masked_docs, specs).groupBy("row")
    matches = matches.agg(
        F.collect_set("label").alias("matched"),
        F.max("containment").alias("containment"),
    )
    return masked_docs.join(matches, "row", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").cast("long").alias("first_word"),
        F.array_max("places.start").cast("long").alias("last_word"),
        _format_labels(F.col("places.label")).alias("base_labels"),
        _format_labels(
            F.concat("places.label", F.coalesce("matched", F.array()))
        ).alias("labels"),
        F.greatest("containment", (F.size("places") > 0).cast("double")).alias("score"),
    )


def find_matching_blocks(
    docs: DataFrame, templates: Templates = TEMPLATES, percent: int = 80
) -> DataFrame:
    """Find every block that contains at least ``percent`` percent of a template's distinct words, in any order.

    For a template of n words, a block is any window of n + n // 4 words that starts with a template word, so line
    wrapping has no effect. Returns ``doc_id``, ``template`` (its index in ``templates``), ``label``, the block's
    zero-based ``first_word``, and ``containment`` from 0 to 1.
    """
    specs = _build_template_specs(templates, percent)
    return _match_templates(
        materialize(_mask_non_template_words(docs, specs), "outlines"), specs
    ).drop("row")


def _tokenize(text: str) -> list[str]:
    return [
        word
        for word in text.translate(str.maketrans(*NORMALIZATION_CHARS)).split(" ")
        if word
    ]


def _build_template_specs(templates: Templates, percent: int) -> list[TemplateSpec]:
    """Compute each template's distinct words, minimum overlap and block width."""
    if not 0 < percent <= 100:
        raise ValueError("the containment must be above 0 and at most 100 percent")
    specs = []
    for template_id, (label, text) in enumerate(templates):
        if words := _tokenize(text):
            tokens = sorted(set(words))
            min_overlap = -(-len(tokens) * percent // 100)
            width = len(words) + len(words) // 4
            specs.append(
                {
                    "template": template_id,
                    "label": label,
                    "tokens": tokens,
                    "needed": min_overlap,
                    "width": width,
                }
            )
    return specs


def _build_vocabulary(specs: list[TemplateSpec]) -> list[str]:
    return sorted({word for spec in specs for word in spec["tokens"]})


def _mask_non_template_words(
    docs: DataFrame, specs: list[TemplateSpec], *extra_cols: Column
) -> DataFrame:
    """Return each text's distinct template words (``held``) and its word array with all others nulled (``outline``).

    ``outline`` is null if the full text is below every template's minimum overlap. ``row`` is a surrogate key, so
    duplicate rows do not create a hot key; it is only stable once the result has been materialized.
    """
    vocabulary = _build_vocabulary(specs)
    words = F.array_remove(
        F.split(F.translate(F.coalesce("text", F.lit("")), *NORMALIZATION_CHARS), " "),
        "",
    )
    tokenized = select_document_columns(docs, "doc_id", "text").select(
        "doc_id", words.alias("words")
    )
    tokenized = tokenized.withColumn(
        "held", F.array_intersect("words", literal_array(vocabulary, "string"))
    )

    def meets_min_overlap(spec: Column) -> Column:
        return (
            F.size(
                F.filter(spec["tokens"], lambda word: F.array_contains("held", word))
            )
            >= spec["needed"]
        )

    is_candidate = F.exists(
        literal_array(specs, f"struct<{TEMPLATE_SPEC_SCHEMA}>"), meets_min_overlap
    )
    masked_words = F.when(
        is_candidate,
        F.transform("words", lambda word: F.when(word.isin(vocabulary), word)),
    )
    row_id = F.monotonically_increasing_id()
    return tokenized.select(
        row_id.alias("row"),
        "doc_id",
        "held",
        masked_words.alias("outline"),
        *extra_cols,
    )


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def _find_phrase_matches(phrase: str, label: str) -> Column:
    phrase_words = _tokenize(phrase)

    def match_at(_: Column, pos: Column) -> Column:
        is_match = reduce(
            and_,
            [F.get("words", pos + i) == word for i, word in enumerate(phrase_words)],
        )
        return F.when(
            is_match, F.struct(pos.alias("start"), F.lit(label).alias("label"))
        )

    words_to_scan = F.when(
        F.array_contains("words", phrase_words[0]), F.col("words")
    ).otherwise(F.array())
    return F.array_compact(F.transform(words_to_scan, match_at))


def _match_templates(masked_docs: DataFrame, specs: list[TemplateSpec]) -> DataFrame:
    words_by_frequency = _sort_words_by_frequency(masked_docs, _build_vocabulary(specs))
    index = _build_prefix_index(specs, words_by_frequency)
    max_width = max((spec["width"] for spec in specs), default=0)
    hits = _find_word_occurrences(
        masked_docs.dropna(subset="outline"),
        {entry["word"] for entry in index},
        max_width,
    )
    hits = hits.join(
        F.broadcast(
            create_local_frame(
                masked_docs.sparkSession, index, f"word string, {TEMPLATE_SPEC_SCHEMA}"
            )
        ),
        "word",
    )

    # Candidate blocks start in the hit's segment and contain no earlier occurrence of its word.
    start = F.col("start")
    width = F.col("width")
    min_overlap = F.col("needed")
    blocks = hits.withColumn(
        "start",
        F.explode(F.sequence(F.greatest(F.col("at") - width + 1, F.lit(0)), "at")),
    )
    block_words = F.slice("segment", start + 1, width)
    is_first = start + F.array_position(block_words, F.col("word")) - 1 == F.col("at")
    blocks = blocks.filter(
        (start < SEGMENT_WORDS)
        & F.array_contains("tokens", F.get("segment", start))
        & is_first
    )
    sorted_words = F.array_intersect(
        literal_array(words_by_frequency, "string"), block_words
    )
    # Explode a single-element array so that the filters below do not re-evaluate the expression.
    blocks = blocks.withColumn("block", F.explode(F.array(sorted_words))).drop(
        "segment"
    )

    length_filter = F.size("block") >= min_overlap
    positional_filter = (
        F.size("block") - F.array_position("block", F.col("word")) + 1 >= min_overlap
    )
    shared_words = F.array_intersect("tokens", "block")
    # Deduplicate: emit each block only for the rarest word it shares with the template.
    is_verified = (F.size(shared_words) >= min_overlap) & (
        F.get(shared_words, 0) == F.col("word")
    )
    containment = (F.size(shared_words) / F.size("tokens")).alias("containment")
    first_word = (F.col("offset") + start).cast("long").alias("first_word")
    matches = blocks.filter(length_filter & positional_filter & is_verified)
    return matches.select("row", "doc_id", "template", "label", first_word, containment)


def _sort_words_by_frequency(
    masked_docs: DataFrame, vocabulary: list[str]
) -> list[str]:
    """Sort the template words by ascending document frequency."""
    doc_frequencies = dict(
        masked_docs.select(F.explode("held").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: (doc_frequencies.get(word, 0), word))


def _build_prefix_index(
    specs: list[TemplateSpec], words_by_frequency: list[str]
) -> list[TemplateSpec]:
    """Index each template by its ``len(tokens) - needed + 1`` rarest words, since any match must contain one."""
    rank = {word: i for i, word in enumerate(words_by_frequency)}
    index = []
    for spec in specs:
        tokens = sorted(spec["tokens"], key=rank.get)
        index += [
            {**spec, "tokens": tokens, "word": word}
            for word in tokens[: len(tokens) - spec["needed"] + 1]
        ]
    return index


def _find_word_occurrences(
    masked_docs: DataFrame, target_words: set[str], overlap: int
) -> DataFrame:
    """Return each target ``word`` occurrence, its ``segment``, its index there (``at``) and the segment ``offset``."""
    segments = F.transform(
        F.sequence(F.lit(0), F.size("outline"), F.lit(SEGMENT_WORDS)),
        lambda offset: F.struct(
            offset.alias("offset"),
            F.slice("outline", offset + 1, SEGMENT_WORDS + overlap).alias("segment"),
        ),
    )
    occurrences = F.transform(
        "segment",
        lambda word, pos: F.when(
            word.isin(sorted(target_words)),
            F.struct(word.alias("word"), pos.alias("at")),
        ),
    )
    return masked_docs.select("row", "doc_id", F.inline(segments)).select(
        "*", F.inline(F.array_compact(occurrences))
    )
