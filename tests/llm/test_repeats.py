"""Tests for repeated-span detection against a brute-force count of every sliding window."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedtide.llm.bwt import build_lcp_array, build_suffix_array
from feedtide.llm.columns import merge_spans
from feedtide.llm.queries import repeated_substrings
from feedtide.llm.repeats import remove_spans_from_text, with_repeated_spans
from feedtide.llm.segments import cut_segments
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    prose,
    read_table_rows,
)
from tests.tables import make_df


def brute_force_spans(
    texts: list[str | None], size: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [hash(data[offset : offset + size]) for offset in range(len(data) - size + 1)]
        for data in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    spans_by_doc = []
    for doc_windows in windows:
        spans = []
        for offset in (
            offset for offset, window in enumerate(doc_windows) if counts[window] > 1
        ):
            start = spans.pop()[0] if spans and spans[-1][1] >= offset else offset
            spans.append((start, offset + size))
        spans_by_doc.append(spans)
    return spans_by_doc


@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=30),
    st.integers(1, 4),
    st.integers(1, 70),
)
@settings(deadline=None, max_examples=300)
def test_lcp_array_is_exact_up_to_limit(pattern, repeats, limit):
    text = np.array(pattern * repeats + pattern[: repeats - 1], np.uint8)
    suffix_array = build_suffix_array(text, limit)
    rotations = [
        np.resize(np.roll(text, -offset), limit).tobytes() for offset in suffix_array
    ]
    assert rotations == sorted(rotations)
    prefix_lengths = [len(commonprefix(pair)) for pair in zip(rotations, rotations[1:])]
    assert build_lcp_array(text[suffix_array - 1], limit).tolist() == [
        0,
        *prefix_lengths,
    ]


@pytest.mark.parametrize("anchor_bytes", [1, 10, 40])
def test_segments_cover_each_window_once_with_content_defined_anchor(anchor_bytes):
    texts = [
        b"",
        b"a" * 39,
        b"a" * 40,
        b"ab" * 200,
        prose(1, 15_000).encode(),
        b"",
        prose(1, 300).encode(),
    ]
    batch = pa.record_batch(
        [[bytes([n]) for n in range(len(texts))], texts], names=["key", "data"]
    )
    anchors, covered = {}, []
    for row in next(cut_segments(iter([batch]), 40, anchor_bytes)).to_pylist():
        assert row["end"] - row["start"] < 80
        for offset in range(row["start"], row["end"] - 39):
            covered.append((row["key"][0], offset))
            assert (
                anchors.setdefault(
                    texts[row["key"][0]][offset : offset + 40], row["anchor"]
                )
                == row["anchor"]
            )
    assert covered == [
        (n, offset) for n, text in enumerate(texts) for offset in range(len(text) - 39)
    ]


@pytest.mark.parametrize(
    ("size", "max_group_bytes"), [(60, 1 << 20), (60, 200), (1, 1 << 20)]
)
def test_spans_match_brute_force(spark, size, max_group_bytes):
    passage = prose(1, 30)
    full_window = (
        "0123456789" + "abcdefghijklmnopqrstuvwxy" + "ABCDEFGHIJKLMNOPQRSTUVWXY"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{prose(seed, 12)} {passage} {prose(-seed - 500, 12)}"
            for seed in range(10, 50)
        ),
        *[prose(2, 40)] * 3,
        f"<{full_window}>",
        f"[{full_window}]",
        f"({full_window[:-1]})",
        full_window[:30],
        full_window[30:],
        "x" * 60,
        "y" * 61,
        "né" * 500,
        f"{prose(3, 20)} {prose(4, 30_000)} {prose(3, 20)}",
    ]
    rows_by_id = index_by_id(
        with_repeated_spans(make_documents(spark, texts), size, max_group_bytes)
    )
    assert [
        rows_by_id[n].repeated_spans for n in range(len(texts))
    ] == brute_force_spans(texts, size)


@pytest.mark.parametrize("max_group_bytes", [1 << 20, 100])
def test_shorter_passage_spans_match_brute_force(spark, max_group_bytes):
    rng, source = random.Random(2), prose(5, 4_000)
    quotes = [
        source[offset : offset + rng.randrange(20, 90)]
        for offset in rng.sample(range(len(source)), 60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        source,
        source[5_000:20_000],
        source[4_985:5_025],
        *quotes,
        "x" * 30,
        "y" * 31,
        "z" * 61,
    ]
    rows_by_id = index_by_id(
        with_repeated_spans(
            make_documents(spark, texts), 60, max_group_bytes, passage_bytes=30
        )
    )
    assert [
        rows_by_id[n].repeated_spans for n in range(len(texts))
    ] == brute_force_spans(texts, 60)
    assert [
        rows_by_id[n].passage_spans for n in range(len(texts))
    ] == brute_force_spans(texts, 30)


@pytest.mark.parametrize("passage_bytes", [0, 61])
def test_rejects_out_of_range_passage_bytes(spark, passage_bytes):
    with pytest.raises(ValueError, match="passage_bytes"):
        with_repeated_spans(make_documents(spark, []), 60, passage_bytes=passage_bytes)


def test_merging_nested_span_does_not_truncate_outer_span(spark):
    starts, ends = zip((0, 700), (50, 460), (800, 900), (900, 950))
    merged_df = spark.range(1).select(
        merge_spans(F.lit(sorted(starts)), F.lit(sorted(ends)))
    )
    assert merged_df.first()[0] == [(0, 700), (800, 950)]


def test_handles_skewed_anchors_from_small_alphabet(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab", [5, 1], k=rng.randrange(120))) for _ in range(300)
    ]
    rows_by_id = index_by_id(
        with_repeated_spans(make_documents(spark, texts), 24, max_group_bytes=100)
    )
    assert [
        rows_by_id[n].repeated_spans for n in range(len(texts))
    ] == brute_force_spans(texts, 24)


def test_handles_duplicates_null_ids_column_name_collisions_and_split_utf8_characters(
    spark,
):
    rows = [
        (1, "same text", 0),
        (1, "same text", 0),
        (1, "éabcdefgé", 0),
        (None, "©abcdefgè", 0),
        (2, None, 0),
    ]
    spans_df = with_repeated_spans(
        make_df(spark, rows, "doc_id long, text string, repeated_spans int"), 8
    )
    result_df = spans_df.select(
        "text",
        "repeated_spans",
        remove_spans_from_text(F.col("text"), F.col("repeated_spans")),
    )
    assert Counter(
        (text, tuple(spans), remaining)
        for text, spans, remaining in result_df.collect()
    ) == {
        ("same text", ((0, 9),), ""): 2,
        ("éabcdefgé", ((1, 10),), ""): 1,
        ("©abcdefgè", ((1, 10),), ""): 1,
        (None, (), None): 1,
    }


def test_handles_empty_input(spark):
    assert with_repeated_spans(make_documents(spark, [])).collect() == []


def test_report_counts_repeated_passage_below_removal_threshold(spark, tmp_path):
    passage = " ".join(f"w{n:03}" for n in range(51))
    texts = [
        f"{prose(1, 80)}<{passage}>{prose(2, 80)}",
        f"{prose(3, 80)}[{passage}]",
        prose(4, 200),
        None,
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows_by_id = index_by_id(repeated_substrings(spark, str(tmp_path)))
    assert [rows_by_id[n].n_repeated for n in range(len(texts))] == [
        len(passage),
        len(passage),
        0,
        0,
    ]
    assert [rows_by_id[n].n_removed for n in range(len(texts))] == [0, 0, 0, 0]


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents")
    rows_by_id = index_by_id(repeated_substrings(spark, sample_dir))
    texts = [row["text"] for row in rows]
    for row, spans, passages in zip(
        rows, brute_force_spans(texts, 400), brute_force_spans(texts, 200)
    ):
        data = row["text"].encode()
        remaining = bytearray(data)
        for start, end in reversed(spans):
            del remaining[start:end]
        expected = (
            len(data),
            len(data) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        assert rows_by_id[row["doc_id"]][1:] == (
            *expected,
            sum(end - start for start, end in passages),
        )
