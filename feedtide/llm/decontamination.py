"""Detect benchmark passages in documents, to keep evaluation data out of the training set.

Texts are normalized to words separated and surrounded by single spaces. Matching a word n-gram then
reduces to matching its bytes, and a Wu-Manber search finds all n-grams in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.llm.arrays import (
    WORD_TRANSLATION_TABLE,
    slice_by_size,
    expand_ranges,
    group_values_by_row,
    sizes_to_offsets,
    chunk_texts,
)
from feedtide.llm.columns import content_hash, merge_spans, utf8_bytes
from feedtide.llm.rows import unwrap_rows, wrap_rows
from feedtide.llm.wu_manber import WuManberMatcher
from feedtide.operators.frames import union_all
from feedtide.operators.running import with_sum_before
from feedtide.operators.skew import skew_join
from feedtide.sinks.scratch import materialize

_CHUNK_BYTES = 4 << 20
# Maximum number of matched words or items to expand at once before deduplicating.
_MAX_LISTED = 1 << 20
_HITS_SCHEMA = "n_words long, words array<int>, item_ids array<string>"


def with_benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_shard_bytes: int = 16 << 20,
    text: str = "text",
) -> DataFrame:
    """Annotate each document with the overlap between its ``text`` and a benchmark's ``item_id, text`` rows.

    A word is a sequence of ASCII letters, digits and non-ASCII characters; matching ignores ASCII case.
    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Adds or replaces the columns ``n_words``; ``n_hit``, the number of words covered by a matching
    window; ``hit_spans``, those words as zero-based, end-exclusive index ranges; and ``item_ids``,
    the ids of the matching items as sorted distinct strings.

    Every row gets its own result, including duplicates. Null or empty text has no words, so such a
    document has no hits and such an item matches nothing. Items with a null id match but are not listed.

    Each task receives lookup tables for at most ``max_shard_bytes`` of items, plus one item; for prose, the
    tables are about ten times that size. A benchmark that fits in one shard needs no shuffle; each
    additional shard costs one more pass over the documents.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    text_bytes = utf8_bytes(text)
    shard_searches = (
        _search_benchmark_windows(_WindowIndex(shard, window_words), text_bytes)
        for shard in _iter_benchmark_shards(benchmark, max_shard_bytes)
    )
    results = wrap_rows(
        documents, found=next(shard_searches), content=content_hash(text_bytes)
    )
    hit_words = F.col("found.words")
    item_ids = F.col("found.item_ids")

    extra_shard_hits = [
        _materialize_hits(documents, text_bytes, search) for search in shard_searches
    ]
    if extra_shard_hits:
        aggregations = (
            F.flatten(F.collect_set(name)).alias(name) for name in ("words", "item_ids")
        )
        hits = union_all(extra_shard_hits).groupBy("content").agg(*aggregations)
        results = skew_join(results, hits, ["content"], "left")
        hit_words = F.array_union(hit_words, F.coalesce("words", F.array()))
        item_ids = F.concat(item_ids, F.coalesce("item_ids", F.array()))

    return unwrap_rows(
        results.withColumn("hit", F.sort_array(hit_words)),
        n_words=F.col("found.n_words"),
        n_hit=F.size("hit").cast("long"),
        hit_spans=merge_spans(
            F.col("hit"), F.transform("hit", lambda word_index: word_index + 1)
        ),
        item_ids=F.sort_array(F.array_distinct(item_ids)),
    )


def _iter_benchmark_shards(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Yield the item ids and texts as one or more Arrow tables of bounded size."""
    items = benchmark.select(
        F.col("item_id").cast("string"), utf8_bytes("text").alias("text")
    )
    item_size = F.length("text") + F.zeroifnull(F.length("item_id")) + 1
    total_size = items.agg(F.zeroifnull(F.sum(item_size))).first()[0]
    if total_size <= max_bytes:
        yield items.toArrow()
        return
    with_offsets = materialize(
        with_sum_before(items, "offset", item_size, ["item_id", "text"])
    )
    for start in range(0, total_size, max_bytes):
        yield with_offsets.filter(
            F.col("offset").between(start, start + max_bytes - 1)
        ).drop("offset").toArrow()


def _search_benchmark_windows(index: _WindowIndex, text: Column) -> Column:
    @F.arrow_udf(_HITS_SCHEMA)
    def search_windows(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [index.find(chunk) for chunk in chunk_texts(texts, _CHUNK_BYTES)]
        )

    return search_windows(text)


def _materialize_hits(documents: DataFrame, text: Column, search: Column) -> DataFrame:
    results = documents.select(
        content_hash(text).alias("content"), F.inline(F.array(search))
    )
    return materialize(results.filter(F.size("words") > 0))


def _distinct_members(
    rows: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    values: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into sorted distinct ``(row, index)`` pairs, or ``(row, values[index])`` if given ``values``."""
    pairs = [np.empty(0, np.int64)]
    for batch in slice_by_size(counts, _MAX_LISTED):
        range_ids, indices = expand_ranges(starts[batch], counts[batch])
        pairs.append(
            np.unique(
                rows[batch][range_ids] << 32
                | (indices if values is None else values[indices])
            )
        )
    return _unpack_distinct_pairs(np.concatenate(pairs))


def _unpack_distinct_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the packed ``pairs``, then split them into their high and low 32 bits."""
    pairs = np.unique(pairs)
    return pairs >> 32, pairs.astype(np.int32)


class _NormalizedTexts:
    """Concatenated texts, each normalized to words separated and surrounded by single spaces.

    Text boundaries have two spaces, which no window contains, so a match cannot span two texts.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        normalized = [
            b" ".join([b"", *text.translate(WORD_TRANSLATION_TABLE).split(), b""])
            for text in texts.to_pylist()
        ]
        self.joined = b"".join(normalized)
        self.spaces = np.flatnonzero(np.frombuffer(self.joined, np.uint8) == ord(" "))
        self.bounds = sizes_to_offsets([len(text) for text in normalized])
        self.first_spaces = np.searchsorted(self.spaces, self.bounds)
        self.counts = np.diff(self.first_spaces) - 1

    def run_numbers(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Dictionary-encode the n-grams of ``sizes`` words after the space indices ``starts`` as zero-based ids."""
        words = pc.split_pattern(
            pa.array([self.joined], pa.large_binary()), " "
        ).flatten()[1:]
        word_ids = words.dictionary_encode().indices.to_numpy()
        ngram_ids = sizes
        for offset in range(sizes.max(initial=0)):
            prefix_keys = (
                ngram_ids << 32 | word_ids[starts + np.minimum(offset, sizes - 1)]
            )
            ngram_ids = np.unique(prefix_keys, return_inverse=True)[1]
        return ngram_ids


class _WindowIndex:
    """Search index over the distinct word windows of ``item_id, text`` rows."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = _NormalizedTexts(items["text"])
        window_counts = np.maximum(words.counts - window_words + 1, words.counts > 0)
        item_rows, starts = expand_ranges(words.first_spaces[:-1], window_counts)
        sizes = np.minimum(words.counts, window_words)[item_rows]
        window_ids = words.run_numbers(starts, sizes)

        unique_indices = np.unique(window_ids, return_index=True)[1]
        starts = starts[unique_indices]
        self.word_counts = sizes[unique_indices].astype(np.int32)
        self.search = WuManberMatcher(
            words.joined,
            words.spaces[starts],
            words.spaces[starts + self.word_counts] + 1,
        )

        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        id_codes = encoded_ids.indices.fill_null(-1).to_numpy()[item_rows]
        window_ids, self.id_numbers = _unpack_distinct_pairs(
            (window_ids << 32 | id_codes)[id_codes >= 0]
        )
        self.id_offsets = sizes_to_offsets(
            np.bincount(window_ids, minlength=len(unique_indices))
        ).astype(np.int32)
        self.item_ids = encoded_ids.dictionary.cast(pa.string())

    def find(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count, matched word indices and matching item ids for each text."""
        words = _NormalizedTexts(texts)
        positions, window_ids = self.search.find(words.joined)
        rows = np.searchsorted(words.bounds, positions, "right") - 1
        first_words = (
            np.searchsorted(words.spaces, positions) - words.first_spaces[rows]
        )
        hit_words = group_values_by_row(
            *_distinct_members(rows, first_words, self.word_counts[window_ids]),
            len(texts),
        )

        rows, window_ids = _unpack_distinct_pairs(rows << 32 | window_ids)
        starts = self.id_offsets[window_ids]
        rows, id_codes = _distinct_members(
            rows, starts, self.id_offsets[window_ids + 1] - starts, self.id_numbers
        )
        item_ids = group_values_by_row(rows, self.item_ids.take(id_codes), len(texts))
        return pa.StructArray.from_arrays(
            [pa.array(words.counts), hit_words, item_ids],
            ["n_words", "words", "item_ids"],
        )
