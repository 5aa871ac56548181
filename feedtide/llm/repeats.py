"""Suffix-array deduplication: remove every long byte string that occurs more than once in a corpus.

A single task cannot index the whole corpus, so the index is sharded in a way that preserves all matches:

1. Split texts into segments so that identical windows fall in segments with the same anchor.
2. Drop segments whose anchor occurs only once, as they contain no repeats. Extract the bytes of the rest
   and deduplicate them with a count, which reduces any group of copies to a single row.
3. Load each anchor's segments into one Burrows-Wheeler index and find identical windows by interval
   expansion. Anchors from the same block of text share a *shard*, so their overlapping segments can
   be merged and each byte is indexed roughly once.
4. Skip indexing for skewed anchors with too many distinct segments, such as at the boundary of a very
   common passage. Process their segments recursively with longer anchors to split the group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.llm.arrays import (
    slice_by_size,
    expand_ranges,
    flatten_bytes,
    is_run_start,
    rebatch_by_key,
)
from feedtide.llm.bwt import window_classes
from feedtide.llm.columns import SPANS_TYPE, content_hash, merge_spans, utf8_bytes
from feedtide.llm.rows import unwrap_rows, wrap_rows
from feedtide.llm.segments import SEGMENT_SCHEMA, cut_segments
from feedtide.operators.skew import broadcast_if_small, skew_join
from feedtide.sinks.scratch import ScratchTables, materialize

# Target size of an index shared by small anchor groups, measured before overlapping segments are merged.
_INDEX_BYTES = 1 << 19
# Anchors in the same _STRETCH_BYTES block tend to share a shard, unless their count exceeds _MAX_SHARING_COUNT.
_STRETCH_BYTES, _MAX_SHARING_COUNT = 1 << 13, 32
# Target size of each output batch of segment bytes.
_BATCH_BYTES = 1 << 22
# Factor by which the slack (window length minus anchor length) shrinks at each recursion level.
_NARROWING = 8


def with_repeated_spans(
    documents: DataFrame,
    min_bytes: int = 400,
    max_group_bytes: int = 3 << 19,
    text: str = "text",
    passage_bytes: int | None = None,
) -> DataFrame:
    """Add ``repeated_spans``, the byte ranges of the ``text`` column covered by repeated substrings.

    Substrings are ``min_bytes`` long in UTF-8. They may repeat within a document and may overlap, but
    never cross document boundaries. Every occurrence counts, including the first. Spans are maximal,
    end-exclusive ranges of byte offsets. An existing column with the same name is replaced.

    If ``passage_bytes`` is set (at most ``min_bytes``), also add ``passage_spans`` for substrings of
    that length. This is cheaper than a second call because the longer repeats are already known.

    Only ``text`` is read, and all rows are preserved. Null, empty and short texts get no spans, and
    duplicate rows count as repeats of each other. ``max_group_bytes`` limits the bytes indexed per
    anchor and does not affect the result; the index needs about 100 times that much memory.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    if passage_bytes is not None and not 1 <= passage_bytes <= min_bytes:
        raise ValueError("passage_bytes must be between 1 and min_bytes")
    text_bytes = utf8_bytes(text)
    texts = documents.select(
        content_hash(text_bytes).alias("key"), text_bytes.alias("data")
    )
    with ScratchTables(documents.sparkSession) as scratch:
        spans = _find_repeated_spans(
            texts, min_bytes, min_bytes * 3 // 4, max_group_bytes, scratch
        )
        spans_by_key = _merge_spans_by_key(spans, "repeated_spans")
        if passage_bytes is not None:
            spans_by_key = scratch.store(spans_by_key)
            known = spans_by_key.select("key", F.inline("repeated_spans"))
            spans = _find_repeated_spans(
                texts,
                passage_bytes,
                passage_bytes * 3 // 4,
                max_group_bytes,
                scratch,
                known,
            )
            spans_by_key = spans_by_key.join(
                _merge_spans_by_key(spans.union(known), "passage_spans"), "key", "right"
            )
        spans_by_key = materialize(spans_by_key)
    joined = skew_join(
        wrap_rows(documents, key=content_hash(text_bytes)),
        spans_by_key,
        ["key"],
        "left",
    )
    return unwrap_rows(
        joined,
        **{
            col: F.coalesce(col, F.array().cast(SPANS_TYPE))
            for col in spans_by_key.columns[1:]
        },
    )


def remove_spans_from_bytes(data: Column, spans: Column) -> Column:
    """Remove ``spans``, sorted in ascending order, from ``data``. This may split a multi-byte character."""
    return _remove_spans(data, spans, "binary", b"".join)


def remove_spans_from_text(text: Column, spans: Column) -> Column:
    """Remove byte ``spans`` from ``text``, dropping any character split by a span boundary."""
    return _remove_spans(
        text,
        spans,
        "string",
        lambda parts: "".join(p.decode(errors="ignore") for p in parts),
    )


def _remove_spans(
    column: Column, spans: Column, return_type: str, join_parts
) -> Column:
    def remove_from_value(data: bytes, row_spans: list[dict]) -> bytes | str:
        starts = [0, *(span["end"] for span in row_spans)]
        ends = [*(span["start"] for span in row_spans), len(data)]
        return join_parts([data[start:end] for start, end in zip(starts, ends)])

    @F.arrow_udf(return_type)
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        cleaned = (
            remove_from_value(t.as_py(), s.as_py()) if t.is_valid else None
            for t, s in zip(texts, span_lists)
        )
        return pa.array(cleaned, pa.type_for_alias(return_type))

    # Only serialize texts to the Python worker if they have spans to remove.
    return F.coalesce(
        remove_spans_udf(F.when(F.size(spans) > 0, column.cast("binary")), spans),
        column,
    )


def _merge_spans_by_key(spans: DataFrame, output_col: str) -> DataFrame:
    """Merge ``key, start, end`` rows into an ``output_col`` array of maximal spans per key."""
    grouped = spans.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    bounds = grouped.withColumns(
        {bound: F.sort_array(F.col("spans")[bound]) for bound in ("start", "end")}
    )
    return bounds.select(
        "key", merge_spans(F.col("start"), F.col("end")).alias(output_col)
    )


def _find_repeated_spans(
    texts: DataFrame,
    window: int,
    slack: int,
    max_bytes: int,
    scratch: ScratchTables,
    known: DataFrame | None = None,
) -> DataFrame:
    """Return ``key, start, end`` for each run of repeated windows in the ``key, data`` rows.

    Anchors are ``slack`` bytes shorter than a window. With zero slack, an anchor identifies a single
    window and has few distinct segments. Windows inside the ``known`` spans may be omitted from the
    output, but still count as occurrences.
    """
    segments = scratch.store(
        _find_candidate_segments(texts, window, window - slack, scratch, known)
    )
    deduped = segments.groupBy(
        "anchor", "shard", F.col("piece").alias("key"), "data"
    ).count()
    deduped = scratch.store(
        deduped.withColumnRenamed("count", "copies").withColumn(
            "size", F.length("data")
        )
    )
    anchor_sizes = deduped.groupBy("anchor").agg(F.sum("size").alias("size"))
    skewed_anchors = anchor_sizes.filter(F.col("size") > max_bytes).select("anchor")
    num_skewed_anchors = skewed_anchors.count() if slack else 0

    if num_skewed_anchors:
        skewed_anchors = broadcast_if_small(
            scratch.store(skewed_anchors), num_skewed_anchors
        )
        skewed = deduped.join(skewed_anchors, "anchor", "left_semi")
        spans = (
            _find_spans_with_index(
                deduped.join(skewed_anchors, "anchor", "left_anti"), window
            )
            .union(skewed.filter("copies > 1").select("key", F.lit(0), "size"))
            .union(
                _find_repeated_spans(
                    skewed.select("key", "data"),
                    window,
                    slack // _NARROWING,
                    max_bytes,
                    scratch,
                )
            )
        )
    else:
        spans = _find_spans_with_index(deduped, window)
    joined = segments.select("key", "piece", "offset").join(
        spans.withColumnRenamed("key", "piece"), "piece"
    )
    return joined.select(
        "key",
        *((F.col(bound) + F.col("offset")).alias(bound) for bound in ("start", "end")),
    )


def _find_candidate_segments(
    texts: DataFrame,
    window: int,
    anchor_bytes: int,
    scratch: ScratchTables,
    known: DataFrame | None,
) -> DataFrame:
    """Return the bytes of segments whose anchor occurs more than once, with their content hash as ``piece``.

    Anchors whose segments are all inside ``known`` spans cannot extend those spans and are skipped.
    """
    segment_fn = partial(cut_segments, window=window, anchor_bytes=anchor_bytes)
    with ScratchTables(texts.sparkSession) as segment_scratch:
        segments = segment_scratch.store(texts.mapInArrow(segment_fn, SEGMENT_SCHEMA))
        min_block_hash = F.min(
            F.xxhash64("key", F.floor(F.col("start") / _STRETCH_BYTES))
        )
        anchors = segments.groupBy("anchor").agg(
            ((F.count("*") > 1) | F.bool_or("recurs")).alias("shared"),
            F.when(F.count("*") <= _MAX_SHARING_COUNT, min_block_hash)
            .otherwise(F.col("anchor"))
            .alias("shard"),
        )
        if known is not None:
            anchors = anchors.join(
                _filter_uncovered_segments(segments, known).select("anchor").distinct(),
                "anchor",
                "left_semi",
            )
        candidates = skew_join(segments, anchors.filter("shared"), ["anchor"])
        segment = F.struct("start", "end", "anchor", "shard")
        candidates_by_key = scratch.store(
            candidates.groupBy("key").agg(F.collect_set(segment).alias("segments"))
        )
    schema = "key binary, offset int, anchor long, shard long, data binary"
    extracted = texts.join(candidates_by_key, "key").mapInArrow(
        _extract_segment_bytes, schema
    )
    return extracted.withColumn("piece", content_hash(F.col("data")))


def _filter_uncovered_segments(segments: DataFrame, spans: DataFrame) -> DataFrame:
    """Return segments not fully contained in any span, using a range join binned by segment start."""
    start_bin, end_bin = (
        F.floor(F.col(bound) / _STRETCH_BYTES) for bound in ("start", "end")
    )
    binned = spans.select(
        F.struct("key", "start", "end").alias("span"),
        F.explode(F.sequence(start_bin, end_bin)).alias("at"),
    )
    span = F.col("span")
    same_bin = (F.col("key") == span.key) & (start_bin == F.col("at"))
    return segments.join(
        binned,
        same_bin & (span.start <= F.col("start")) & (F.col("end") <= span.end),
        "left_anti",
    )


def _extract_segment_bytes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, row_offsets = flatten_bytes(batch["data"])
        rows = pc.list_parent_indices(batch["segments"]).to_numpy()
        starts, ends, anchors, shards = (
            field.to_numpy() for field in batch["segments"].flatten().flatten()
        )
        for chunk in slice_by_size(ends - starts, _BATCH_BYTES):
            base_offsets = row_offsets[rows[chunk]]
            byte_ranges = zip(
                (base_offsets + starts[chunk]).tolist(),
                (base_offsets + ends[chunk]).tolist(),
            )
            segment_bytes = pa.array(
                [data[start:end].tobytes() for start, end in byte_ranges], pa.binary()
            )
            columns = [
                batch["key"].take(rows[chunk]),
                starts[chunk],
                anchors[chunk],
                shards[chunk],
                segment_bytes,
            ]
            yield pa.record_batch(
                columns, names=["key", "offset", "anchor", "shard", "data"]
            )


def _find_spans_with_index(segments: DataFrame, window: int) -> DataFrame:
    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "anchor"):
            group_bounds = np.append(
                np.flatnonzero(is_run_start(batch["anchor"].to_numpy())), len(batch)
            )
            for groups in slice_by_size(
                np.diff(flatten_bytes(batch["data"])[1][group_bounds]), _INDEX_BYTES
            ):
                yield _find_repeated_runs(
                    batch[group_bounds[groups.start] : group_bounds[groups.stop]],
                    window,
                )

    sharded = (
        segments.drop("size")
        .repartition("shard")
        .sortWithinPartitions("shard", "anchor")
    )
    return sharded.mapInArrow(index_partition, "key binary, start int, end int")


def _find_repeated_runs(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Index a batch of segments and return the spans of windows that occur more than once in it."""
    text, offsets = _concat_segments(segments["data"].to_pylist(), window - 1)
    window_counts = pc.binary_length(segments["data"]).to_numpy() - window + 1
    rows, starts = expand_ranges(np.zeros_like(offsets), window_counts)
    class_ids = window_classes(text, window)[offsets[rows] + starts]
    is_repeated = (
        np.bincount(class_ids, weights=segments["copies"].to_numpy()[rows])[class_ids]
        > 1
    )
    rows = rows[is_repeated]
    starts = starts[is_repeated].astype(np.int32)

    is_start = is_run_start(starts - np.arange(len(starts))) | is_run_start(rows)
    spans = [
        segments["key"].take(rows[is_start]),
        starts[is_start],
        starts[np.roll(is_start, -1)] + window,
    ]
    return pa.record_batch(spans, names=["key", "start", "end"])


def _concat_segments(
    segments: list[bytes], overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate segments, merging suffix-prefix overlaps, and return the text and each segment's offset."""
    index_by_prefix = {
        segment[:overlap]: index for index, segment in enumerate(segments)
    }
    successors = [
        index_by_prefix.pop(segment[len(segment) - overlap :], None)
        for segment in segments
    ]
    text = bytearray()
    offsets = np.full(len(segments), -1)
    successor_set = set(successors)
    for index in sorted(range(len(segments)), key=successor_set.__contains__):
        skip_bytes = 0
        while index is not None and offsets[index] < 0:
            offsets[index] = len(text) - skip_bytes
            text += segments[index][skip_bytes:]
            index, skip_bytes = successors[index], overlap
    return np.frombuffer(text, np.uint8), offsets
