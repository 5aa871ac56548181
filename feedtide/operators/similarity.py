"""Set similarity joins that avoid an all-pairs comparison.

Sets are represented as distinct ``set_id, element`` rows and are never collected into a single row
or task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtide.operators.skew import skew_join
from feedtide.session import checkpoint

# Target rows per block when salting joins on frequent elements or large sets.
_BLOCK_ROWS = 500


def find_similar_sets(
    df: DataFrame, min_jaccard: Fraction, min_shared: int = 1
) -> DataFrame:
    """Return all pairs ``id_a < id_b`` that meet both thresholds, with ``shared`` and ``jaccard``.

    The result is exact. Uses prefix filtering (Bayardo et al., "Scaling Up All Pairs Similarity
    Search", 2007): if two sets share *n* elements, each has at least *n* elements that are at least
    as frequent as the rarest shared one. Only elements with a ``reach`` of at least *n* therefore
    generate candidate pairs. This excludes a set's most frequent elements, which would generate
    nearly all pairs; they are still counted when the candidates are verified.
    """
    elements = checkpoint(_with_prefix_stats(df))
    pairs = _count_shared(
        _generate_candidate_pairs(elements, min_jaccard, min_shared), elements
    )
    shared = F.col("shared")
    return pairs.filter(shared >= F.col("needed")).select(
        F.least("smaller", "larger").alias("id_a"),
        F.greatest("smaller", "larger").alias("id_b"),
        shared,
        (shared / (F.col("smaller_size") + F.col("larger_size") - shared)).alias(
            "jaccard"
        ),
    )


def group_identical_sets(df: DataFrame) -> DataFrame:
    """Return each ``set_id`` with its ``size`` and ``leader``, the minimum ID among identical sets.

    Sets are compared by size and an order-independent 128-bit digest.
    """
    digest_cols = ["size", "digest_0", "digest_1"]
    set_digests = df.groupBy("set_id").agg(
        F.count("*").alias("size"),
        *(
            F.bit_xor(F.xxhash64(F.lit(seed), "element")).alias(f"digest_{seed}")
            for seed in (0, 1)
        ),
    )
    leaders = set_digests.groupBy(*digest_cols).agg(F.min("set_id").alias("leader"))
    return skew_join(set_digests, leaders, digest_cols).select(
        "set_id", "size", "leader"
    )


def sketch_sets(df: DataFrame, num_bins: int) -> DataFrame:
    """Sketch each set in at most ``num_bins`` rows, with the minimum hash per ``bin`` as ``element``.

    Uses one-permutation hashing (Li, Owen and Zhang, 2012). ``df`` may contain duplicates.
    """
    element_hash = F.xxhash64("element")
    return df.groupBy("set_id", F.pmod(element_hash, num_bins).alias("bin")).agg(
        F.min(element_hash).alias("element")
    )


def find_similar_sketches(sketches: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return pairs ``id_a < id_b`` whose estimated Jaccard ``similarity`` meets ``min_similarity``.

    The estimate is the fraction of matching bins among those that are non-empty in either sketch.
    An estimate of *s* implies that the sketches, as sets, have a Jaccard similarity of at least
    *s* / (2 - *s*), so :func:`find_similar_sets` finds every such pair regardless of set size.
    """
    pairs = find_similar_sets(
        sketches.drop("bin"), min_similarity / (2 - min_similarity)
    )
    nonempty_bins = sketches.groupBy("set_id").agg(F.collect_list("bin"))
    for side in "ab":
        pairs = skew_join(
            pairs, nonempty_bins.toDF(f"id_{side}", f"bins_{side}"), [f"id_{side}"]
        )
    similarity = F.col("shared") / F.size(F.array_union("bins_a", "bins_b"))
    estimates = pairs.select("id_a", "id_b", similarity.alias("similarity"))
    return estimates.filter(F.col("similarity") >= float(min_similarity))


def _with_prefix_stats(df: DataFrame) -> DataFrame:
    """Add ``frequency``, set ``size`` and ``reach``, keeping only elements found in multiple sets.

    ``reach`` is the number of elements in the set that are at least as frequent as this one.

    The windows process one row per distinct frequency in a set. Distinct frequencies sum to at most
    the row count, so even a trillion rows yield a window partition of under two million rows.
    """
    frequencies = df.groupBy("element").agg(F.count("*").alias("frequency"))
    with_frequency = skew_join(df, frequencies, ["element"])
    set_window = Window.partitionBy("set_id")
    prefix_stats = (
        with_frequency.groupBy("set_id", "frequency")
        .count()
        .select(
            "set_id",
            "frequency",
            F.sum("count").over(set_window.orderBy(F.desc("frequency"))).alias("reach"),
            F.sum("count").over(set_window).alias("size"),
        )
    )
    return with_frequency.join(prefix_stats, ["set_id", "frequency"]).filter(
        F.col("frequency") > 1
    )


def _generate_candidate_pairs(
    elements: DataFrame, min_jaccard: Fraction, min_shared: int
) -> DataFrame:
    """Return candidate ``smaller, larger`` pairs with their sizes and required overlap (``needed``)."""

    def required_overlap(size_a_col: str, size_b_col: str) -> Column:
        jaccard_overlap = _ceil_product(
            F.col(size_a_col) + F.col(size_b_col), min_jaccard / (1 + min_jaccard)
        )
        return F.greatest(jaccard_overlap, F.lit(min_shared))

    def select_prefix(side: str, min_reach: Column, block: Column) -> DataFrame:
        return elements.filter(F.col("reach") >= min_reach).select(
            "element",
            block.alias("block"),
            F.col("set_id").alias(side),
            F.col("size").alias(f"{side}_size"),
            F.col("reach").alias(f"{side}_reach"),
        )

    # The smaller set is only paired with sets of at least its size, so a shorter prefix is enough.
    smaller = select_prefix(
        "smaller",
        required_overlap("size", "size"),
        _assign_block("set_id", "frequency"),
    )
    larger_min_reach = F.greatest(
        _ceil_product(F.col("size"), min_jaccard), F.lit(min_shared)
    )
    larger = select_prefix("larger", larger_min_reach, _explode_blocks("frequency"))
    return (
        smaller.join(larger, ["element", "block"])
        .filter(F.struct("smaller_size", "smaller") < F.struct("larger_size", "larger"))
        .withColumn("needed", required_overlap("smaller_size", "larger_size"))
        .filter(F.least("smaller_reach", "larger_reach") >= F.col("needed"))
        .select("smaller", "larger", "smaller_size", "larger_size", "needed")
        .distinct()
    )


def _count_shared(pairs: DataFrame, elements: DataFrame) -> DataFrame:
    """Add the intersection size, ``shared``, by looking up the smaller set's elements in the larger."""
    block = _assign_block("element", "size").alias("block")
    return (
        pairs.withColumn("block", _explode_blocks("smaller_size"))
        .join(
            elements.select(F.col("set_id").alias("smaller"), block, "element"),
            ["smaller", "block"],
        )
        .join(
            elements.select(F.col("set_id").alias("larger"), "element"),
            ["element", "larger"],
        )
        .groupBy(*pairs.columns)
        .agg(F.count("*").alias("shared"))
    )


def _assign_block(member_col: str, group_size_col: str) -> Column:
    return F.pmod(F.xxhash64(member_col), F.ceil(F.col(group_size_col) / _BLOCK_ROWS))


def _explode_blocks(group_size_col: str) -> Column:
    return F.explode(
        F.sequence(F.lit(0), F.ceil(F.col(group_size_col) / _BLOCK_ROWS) - 1)
    )


def _ceil_product(count: Column, ratio: Fraction) -> Column:
    """Compute ``ceil(count * ratio)`` without rounding errors at exact multiples."""
    return F.ceil(count * ratio.numerator / ratio.denominator)
