"""Mix sources to target weights using Efraimidis and Spirakis's weighted sampling (2006)."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.operators.running import with_sum_before
from feedtide.operators.skew import broadcast_if_small
from feedtide.sinks.scratch import ScratchTables, materialize

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_WITHOUT_LETTERS = r"\s[^\p{L}\s]++(?=\s)"
# Lower bound on quality, so every document has a nonzero sampling probability.
MIN_QUALITY = 0.01


def mix_sources(
    documents: DataFrame,
    assign_weights: Callable[[DataFrame], DataFrame],
    share: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each ``doc_id, source, text`` row to include in a training mix.

    A document's ``size`` is its word count. ``assign_weights`` adds a ``weight`` column to a DataFrame with
    one row per ``source``. The word budget, ``share`` of all words, is allocated to sources by weight. Each
    ``target`` is capped at ``max_epochs`` times its ``source_size``, and the excess goes to the other sources.

    Each source is first included for as many full epochs as its target allows. For the remainder, its
    documents are sorted by exponential keys divided by ``quality`` (by default, the fraction of words that
    contain a letter) and selected while that brings the source closer to its target, so the error is at most
    half a document. Sampling is deterministic: the draws depend only on the id and ``seed``, with ties broken by id.

    Returns, per input row, ``doc_id, source, size, source_size, target, copies`` and ``taken``, the word
    count across all copies. Null sources are grouped as one source. Null or blank text has size 0 and is
    never selected, nor is a source with a null or non-positive weight. Null, NaN or very low quality is
    treated as ``MIN_QUALITY``. Duplicate rows count as separate documents, and other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    word_count = F.regexp_count(text, F.lit(_WORD)).cast("long")
    if quality is None:
        non_alpha_count = F.regexp_count(
            F.concat(F.lit(" "), text, F.lit(" ")), F.lit(_WORD_WITHOUT_LETTERS)
        )
        quality = 1 - F.try_divide(non_alpha_count, word_count)
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2.0**52
    sampling_key = -F.log(uniform) / F.greatest(
        F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(MIN_QUALITY)
    )

    with ScratchTables(documents.sparkSession) as scratch:
        keyed = scratch.store(
            documents.select(
                "doc_id", "source", word_count.alias("size"), sampling_key.alias("key")
            )
        )
        sources = assign_weights(
            keyed.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        targets = _with_epochs(
            materialize(sources), share, max_epochs
        ).withColumnRenamed("source", "_source")
        ordered = with_sum_before(
            keyed, "before", F.col("size"), ["key", "doc_id", "size"], "source"
        )
    with_targets = ordered.join(
        broadcast_if_small(targets), F.col("source").eqNullSafe(F.col("_source"))
    )

    full_epochs = F.floor("epochs")
    is_sampled = F.col("before") + F.col("size") / 2 <= (
        F.col("epochs") - full_epochs
    ) * F.col("source_size")
    copies = F.when(F.col("size") > 0, full_epochs + is_sampled.cast("long")).otherwise(
        0
    )
    return with_targets.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        (F.col("epochs") * F.col("source_size")).alias("target"),
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def cyclic_weights(
    sources: DataFrame, cycle: Sequence[float] = (1.0, 2.0, 3.0)
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    ranked = with_sum_before(sources, "rank", F.lit(1), [F.asc_nulls_last("source")])
    return ranked.withColumn(
        "weight", F.get(F.lit(list(cycle)), (F.col("rank") % len(cycle)).cast("int"))
    )


def _with_epochs(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Compute each source's ``epochs``: its target as a multiple of its size.

    The words per unit of weight only increase as sources reach their cap, so the loop ends as soon as
    an iteration caps no additional source.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    max_words = F.col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= max_words)
        remaining_budget = share * F.sum("source_size") - F.zeroifnull(
            F.sum(F.when(is_capped, max_words))
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    epochs = F.when(is_capped, float(max_epochs)).otherwise(
        F.try_divide(weight * words_per_weight, "source_size")
    )
    return sources.select("source", "source_size", F.zeroifnull(epochs).alias("epochs"))
