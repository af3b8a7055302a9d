"""Mix sources according to target weights, with exact word counts.

Each document gets a pseudorandom sort key from a hash of its id. The documents are range-partitioned and sorted by
source and key, and a distributed prefix sum gives each its word offset. A source's budget is then a number of full
epochs plus a cutoff in that order. A large source spans as many partitions as it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.arrays import literal_array
from starmart.llm.documents import deduplicate_by_id
from starmart.llm.tasks import checkpoint_to_scratch
from starmart.llm.words import WORD_PATTERN
from starmart.operators.joins import lookup_join
from starmart.operators.keys import with_running_offset

# Maps a source's name and 0-based rank (in code point order, nulls last) to its weight.
Weights = Callable[[Column, Column], Column]

WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Look up weights by source name. Unlisted and null sources get ``default``."""

    def get_weight(source: Column, _: Column) -> Column:
        names = literal_array(list(weights), "string")
        values = literal_array(list(weights.values()), "double")
        return F.coalesce(
            F.try_element_at(F.map_from_arrays(names, values), source), F.lit(default)
        )

    return get_weight


def round_robin_weights(*weights: float) -> Weights:
    """Assign ``weights`` to the sources round-robin, in rank order."""
    return lambda _, rank: F.get(
        literal_array(weights, "double"), (rank % len(weights)).cast("int")
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_words: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document for a mix of ``total_words`` (default: the corpus size).

    The total is allocated to sources by weight. Each source is capped at ``max_epochs`` times its size, and the excess
    is redistributed to the others by weight, up to their own caps. Returns ``doc_id``, ``size`` in words,
    ``source_size``, the source's ``target`` and the words ``taken``, including repeats, which sum to the rounded
    target.

    A null or blank text has size 0, null is treated as a separate source, and a source without a positive weight
    contributes nothing. Ids are handled as in :func:`deduplicate_by_id` and break ties; other columns are ignored.
    The result is deterministic for the same rows and ``seed``.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    # A non-null join key that preserves the sort order of the sources.
    source_key = F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1"))
    doc_sizes = deduplicate_by_id(docs, "text", "source").select(
        "doc_id",
        "source",
        source_key.alias("group"),
        F.xxhash64(F.lit(seed), "doc_id").alias("key"),
        word_count.alias("size"),
    )
    doc_sizes = checkpoint_to_scratch(doc_sizes, "sizes")

    sources = checkpoint_to_scratch(
        doc_sizes.groupBy("group", "source").agg(F.sum("size").alias("source_size")),
        "sources",
    )
    sources, _ = with_running_offset(sources, ["group"], F.lit(1), "rank")
    sources, corpus_words = with_running_offset(
        sources, ["group"], F.col("source_size"), "before_source"
    )
    weight = F.greatest(
        weights(F.col("source"), F.col("rank")).cast("double"), F.lit(0.0)
    )
    word_cap = F.when(weight > 0, F.col("source_size") * max_epochs).otherwise(0)
    sources = checkpoint_to_scratch(
        sources.withColumns({"weight": weight, "ceiling": word_cap}).drop("source"),
        "sources",
    )
    sources = sources.withColumn(
        "target",
        _allocate_word_budget(
            sources, corpus_words if total_words is None else total_words
        ),
    )

    doc_offsets, _ = with_running_offset(
        doc_sizes, ["group", "key", "doc_id"], F.col("size"), "before"
    )
    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    remaining_budget = budget % epoch_size - (F.col("before") - F.col("before_source"))
    sampled_words = F.call_function("div", budget, epoch_size) * F.col(
        "size"
    ) + F.greatest(F.least(remaining_budget, "size"), F.lit(0))
    joined = lookup_join(doc_offsets, sources, "group", "doc_id", like=doc_sizes)
    return joined.select(
        "doc_id", "size", "source_size", "target", sampled_words.alias("taken")
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    total_words: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mix planned by :func:`plan_mix`, returning the document columns with one row per sampled copy.

    Copies keep their ``doc_id``. At most one copy per source is truncated, after the last word within the budget.
    """
    docs = deduplicate_by_id(docs, "text", "lang", "source", "n_chars")
    plan = plan_mix(docs, weights, total_words, max_epochs, seed).filter(
        F.col("taken") > 0
    )
    copies = docs.join(plan, "doc_id").withColumn(
        "left", F.explode(F.sequence("taken", F.lit(1), -F.col("size")))
    )
    is_truncated = F.col("left") < F.col("size")
    truncated_text = F.array_join(
        F.slice(F.split("text", WORD_END_PATTERN), 1, F.col("left").cast("int")), ""
    )
    copies = copies.withColumn(
        "text", F.when(is_truncated, truncated_text).otherwise(F.col("text"))
    )
    copies = copies.withColumn(
        "n_chars", F.when(is_truncated, F.length("text")).otherwise(F.col("n_chars"))
    )
    return copies.select(docs.columns)


def _allocate_word_budget(sources: DataFrame, total_words: int) -> Column:
    """Allocate words by water-filling: raise the words per unit of weight until uncapped sources absorb the excess."""
    words_per_weight, previous_count = 0.0, None
    while True:
        is_uncapped = F.col("weight") * words_per_weight < F.col("ceiling")
        uncapped_count, uncapped_weight, capped_words = sources.agg(
            F.count_if(is_uncapped),
            F.sum(F.when(is_uncapped, F.col("weight"))),
            F.sum(F.when(is_uncapped, 0).otherwise(F.col("ceiling"))),
        ).first()
        if uncapped_count in (0, previous_count):
            return F.least(
                F.col("weight") * words_per_weight, F.col("ceiling").cast("double")
            )
        words_per_weight = max(
            words_per_weight, (total_words - capped_words) / uncapped_weight
        )
        previous_count = uncapped_count
