"""Detect licenses with an exact set-similarity join between text blocks and notice templates.

The join follows Xiao et al., "Efficient similarity joins for near duplicate detection" (2008), adapted
for containment. Tokens are ordered by ascending corpus frequency. A block that contains enough of a
template's tokens must contain one from its prefix, so only prefix tokens are join keys. Length and
positional filters prune further candidate pairs before the overlap is computed. Only built-in Spark
functions are used.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.llm.columns import ascii_lower
from feedtide.llm.license_notices import NOTICES
from feedtide.operators.skew import broadcast_if_small
from feedtide.sinks.scratch import materialize

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Split blocks after a line that ends a sentence, or at a blank line. Wrapped lines stay in one block.
_BLOCK_BREAK = r"\n(?:(?<=[.!?]\r?\n)|(?=[ \t\r]*\n))"
_MATCHES_TYPE = "array<struct<block: int, label: string, template: string, containment: double, is_best: boolean>>"


def scan_licenses(
    documents: DataFrame,
    phrases: Mapping[str, str],
    templates: Mapping[str, Sequence[str]] = NOTICES,
    threshold: float = 0.9,
) -> DataFrame:
    """Find license statements in ``doc_id, text`` rows by exact phrase matching and by similarity.

    ``phrases`` maps each phrase to a label. Exact matches are reported in ``places`` as a zero-based
    ``word`` index and a ``label``. ``templates`` maps each label to its templates. ``matches`` lists
    all blocks that contain at least ``threshold`` of a template's distinct words, in any order. A
    match has ``is_best`` set unless a better match in its block covers the same words, as "CC BY-NC 4.0"
    covers those of "CC BY 4.0".

    Returns, per input row, ``doc_id, n_words, places, matches``, the sorted ``labels`` of all phrase
    matches and best template matches, and a ``score``: 1 for a phrase match, otherwise the highest
    containment, or 0 if nothing matches. Null or empty text has no words and no matches. Every row gets
    its own result, including duplicates and rows with a null id. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    token_sets = {
        (label, text): set(_tokenize(text))
        for label, texts in templates.items()
        for text in texts
    }
    vocabulary = sorted(set().union(*token_sets.values()))
    scanned = materialize(_scan_documents(documents, phrases, vocabulary))

    blocks = scanned.select("row", F.posexplode("blocks").alias("block", "tokens"))
    frequencies = dict(
        blocks.select(F.explode("tokens")).groupBy("col").count().collect()
    )
    token_order = sorted(vocabulary, key=lambda token: frequencies.get(token, 0))
    matches = _match_templates(blocks, token_sets, token_order, threshold)

    results = scanned.join(_collect_matches_by_row(matches), "row", "left").withColumn(
        "matches", F.coalesce("matches", F.array().cast(_MATCHES_TYPE))
    )
    best_matches = F.filter("matches", lambda match: match.is_best)
    score = F.when(F.size("places") > 0, 1.0).otherwise(
        F.array_max(F.col("matches.containment"))
    )
    return results.select(
        "doc_id",
        "n_words",
        "places",
        "matches",
        F.sort_array(F.array_union(F.col("places.label"), best_matches.label)).alias(
            "labels"
        ),
        F.zeroifnull(score).alias("score"),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD, text.encode().lower().decode())


def _scan_documents(
    documents: DataFrame, phrases: Mapping[str, str], vocabulary: Sequence[str]
) -> DataFrame:
    """Tokenize and match phrases in one pass. Blocks keep only template tokens, as no others affect the overlap."""
    blocks = F.split(ascii_lower(F.coalesce("text", F.lit(""))), _BLOCK_BREAK)
    tokenized = documents.select(
        "doc_id",
        F.transform(
            blocks, lambda text: F.regexp_extract_all(text, F.lit(_WORD), 0)
        ).alias("blocks"),
    ).withColumn("words", F.flatten("blocks"))
    phrase_matches = [
        _places(F.col("words"), _tokenize(text), label)
        for text, label in phrases.items()
        if _tokenize(text)
    ]
    block_tokens = F.transform(
        "blocks",
        lambda words: F.array_distinct(F.filter(words, lambda w: w.isin(vocabulary))),
    )
    return tokenized.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.sort_array(F.concat(_empty_phrase_matches(), *phrase_matches)).alias(
            "places"
        ),
        block_tokens.alias("blocks"),
    )


def _empty_phrase_matches() -> Column:
    return F.array().cast("array<struct<word: long, label: string>>")


def _places(words: Column, phrase: Sequence[str], label: str) -> Column:
    has_all_words = reduce(
        and_, (F.array_contains(words, word) for word in reversed(phrase))
    )
    starts = F.filter(
        F.sequence(F.lit(0), F.size(words) - 1),
        lambda pos: reduce(
            and_,
            (F.get(words, pos + offset) == word for offset, word in enumerate(phrase)),
        ),
    )
    matches = F.transform(
        starts,
        lambda pos: F.struct(
            pos.cast("long").alias("word"), F.lit(label).alias("label")
        ),
    )
    return F.when(has_all_words, matches).otherwise(_empty_phrase_matches())


def _match_templates(
    blocks: DataFrame,
    token_sets: Mapping[tuple[str, str], set[str]],
    token_order: Sequence[str],
    threshold: float,
) -> DataFrame:
    """Return one row per block-template pair that meets the containment threshold, with its ``shared`` tokens."""
    token_ranks = {token: rank for rank, token in enumerate(token_order)}
    prefix_rows = []
    for (label, text), tokens in token_sets.items():
        sorted_tokens = sorted(tokens, key=token_ranks.get)
        min_overlap = math.ceil(Fraction(str(threshold)) * len(sorted_tokens))
        for pos, token in enumerate(
            sorted_tokens[: len(sorted_tokens) - min_overlap + 1]
        ):
            prefix_rows.append(
                (
                    token,
                    token_ranks[token],
                    pos,
                    label,
                    text,
                    sorted_tokens,
                    min_overlap,
                )
            )
    schema = "token string, rank int, place int, label string, template string, ordered array<string>, needed int"
    column_names = [field.split()[0] for field in schema.split(",")]
    table = pa.table(
        {name: [row[i] for row in prefix_rows] for i, name in enumerate(column_names)}
    )
    prefixes = broadcast_if_small(
        blocks.sparkSession.createDataFrame(table, schema), len(prefix_rows)
    )

    all_tokens = F.lit(list(token_order)).cast("array<string>")
    suffix_tokens = F.filter(
        "tokens", lambda token: F.array_position(all_tokens, token) > F.col("rank")
    )
    passes_length_filter = F.size("tokens") >= F.col("needed")
    is_first_common_token = ~F.arrays_overlap(
        "tokens", F.slice("ordered", 1, F.col("place"))
    )
    passes_positional_filter = F.size(suffix_tokens) >= F.col("needed")
    return (
        blocks.withColumn("token", F.explode("tokens"))
        .join(prefixes, "token")
        .filter(passes_length_filter & is_first_common_token & passes_positional_filter)
        .withColumn("shared", F.array_intersect("ordered", "tokens"))
        .filter(F.size("shared") >= F.col("needed"))
        .withColumn("containment", F.size("shared") / F.size("ordered"))
    )


def _collect_matches_by_row(matches: DataFrame) -> DataFrame:
    """Collect each document's matches, flagging those not dominated by another match in the same block."""

    def ranking_key(match: Column) -> Column:
        return F.struct(
            F.size(match.shared).alias("size"), match.containment.alias("containment")
        )

    def flag_best(match: Column) -> Column:
        is_dominated = F.exists(
            "rivals",
            lambda other: (F.size(F.array_except(match.shared, other.shared)) == 0)
            & (ranking_key(other) > ranking_key(match)),
        )
        fields = (
            match[name].alias(name) for name in ("label", "template", "containment")
        )
        return F.struct("block", *fields, (~is_dominated).alias("is_best"))

    candidates = F.collect_list(
        F.struct("label", "template", "containment", "shared")
    ).alias("rivals")
    by_block = (
        matches.groupBy("row", "block")
        .agg(candidates)
        .withColumn("judged", F.transform("rivals", flag_best))
    )
    return by_block.groupBy("row").agg(
        F.sort_array(F.flatten(F.collect_list("judged"))).alias("matches")
    )
