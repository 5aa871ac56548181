"""Tests that benchmark contamination detection matches a brute-force, word-level reference search."""

from __future__ import annotations

import hashlib
import pickle
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedtide.llm.arrays import sliding_uint64, sizes_to_offsets
from feedtide.llm.decontamination import _WindowIndex, with_benchmark_hits
from feedtide.llm.queries import benchmark_contamination
from feedtide.llm.wu_manber import WuManberMatcher
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    get_physical_plan,
    prose,
    read_table_rows,
    tokenize,
)
from tests.tables import make_df

ITEM_SCHEMA = "item_id long, text string"
REPETITIVE_TEXTS = st.lists(
    st.sampled_from(["a", "A", "a", "bb", "é", "long" * 4, "?"]), max_size=30
).map(" ".join)


def make_pattern_search(patterns: list[str]) -> WuManberMatcher:
    offsets = sizes_to_offsets([len(pattern.encode()) for pattern in patterns])
    return WuManberMatcher("".join(patterns).encode(), offsets[:-1], offsets[1:])


def make_windows(items: list[tuple]) -> _WindowIndex:
    ids = pa.array([item_id for item_id, _ in items], pa.int64()).cast(pa.string())
    texts = pa.array([text.encode() for _, text in items], pa.binary())
    return _WindowIndex(pa.table({"item_id": ids, "text": texts}), 10)


def make_searcher(items: list[tuple]):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        item_tokens = tokenize(text)
        for start in range(max(len(item_tokens) - 9, 1) if item_tokens else 0):
            ngram_index[tuple(item_tokens[start : start + 10])].add(item_id)
    ngram_sizes = {len(ngram) for ngram in ngram_index}

    def search(text: str | None) -> tuple[int, set[int], list[str]]:
        tokens = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(tokens) - size + 1):
                if matched_ids := ngram_index.get(tuple(tokens[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    item_ids.update(matched_ids - {None})
        return len(tokens), hit_positions, sorted(map(str, item_ids))

    return search


@given(
    st.lists(st.text("ab", min_size=1, max_size=40), max_size=8),
    st.lists(st.integers(0, 9), max_size=80),
)
@settings(deadline=None)
def test_pattern_search_finds_every_occurrence(patterns, part_indices):
    parts = [*patterns, "a", "b"]
    text = "".join(parts[i % len(parts)] for i in part_indices)
    matches = make_pattern_search(patterns).find(text.encode())
    expected = [
        (pos, n)
        for pos in range(len(text))
        for n, p in enumerate(patterns)
        if text.startswith(p, pos)
    ]
    assert sorted(zip(*matches)) == expected


def test_shift_table_skips_most_non_matching_text():
    (table,) = make_pattern_search([prose(seed, 12) for seed in range(100)]).tables
    text = prose(1000, 20_000).encode()
    assert len(table.stops(sliding_uint64(text))) < len(text) / 200


def test_patterns_with_common_suffix_spread_across_buckets():
    (table,) = make_pattern_search(
        [f"{number:024d} of the end" for number in range(10_000)]
    ).tables
    assert max(table.bucket_offsets[1:] - table.bucket_offsets[:-1]) < 10


@given(
    st.lists(st.tuples(st.none() | st.integers(0, 3), REPETITIVE_TEXTS), max_size=6),
    st.lists(REPETITIVE_TEXTS, min_size=1, max_size=4),
)
@settings(deadline=None)
def test_handles_duplicate_windows_within_and_across_items(items, texts):
    texts, search = texts + [text for _, text in items], make_searcher(items)
    results = (
        make_windows(items)
        .find(pa.array([text.encode() for text in texts], pa.binary()))
        .to_pylist()
    )
    assert [
        (row["n_words"], set(row["words"]), sorted(row["item_ids"])) for row in results
    ] == list(map(search, texts))


def test_index_size_per_window_is_smaller_than_window_text():
    index = make_windows([(seed, prose(seed, 1009)) for seed in range(100)])
    shift_bytes = sum(table.shifts.nbytes for table in index.search.tables)
    assert len(pickle.dumps(index)) - shift_bytes < 50 * 100_000


@pytest.mark.parametrize("max_shard_bytes", [1 << 20, 300])
def test_hits_match_reference_search(spark, max_shard_bytes):
    long_item = prose(1, 30)
    ten_gram = " ".join(tokenize(long_item)[5:15])
    items = [
        (2, long_item),
        (10, long_item),
        (10, long_item),
        (3, "One"),
        (4, "la la la"),
        (5, None),
    ]
    items += [(6, "?!"), (None, "no name"), (7, "İ k")]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{prose(2, 40)} {long_item}",
        ten_gram.replace(" ", " -\n").encode().upper().decode(),
        ten_gram.rsplit(" ", 1)[0],
        ten_gram.rsplit(" ", 1)[1],
        f"x{ten_gram}",
        "la la la la la, someone; la la",
        "it has no name",
        f"{prose(3, 150_000)} {ten_gram}",
    ]
    results = with_benchmark_hits(
        make_documents(spark, texts),
        make_df(spark, items, ITEM_SCHEMA),
        10,
        max_shard_bytes,
    )
    results = index_by_id(results)
    search = make_searcher(items)
    for doc_id, text in enumerate(texts):
        row = results[doc_id]
        hit_positions = {pos for span in row.hit_spans for pos in range(*span)}
        assert (row.n_words, hit_positions, row.item_ids) == search(text)
        assert row.n_hit == len(hit_positions)
    assert results[len(EDGE_CASE_TEXTS)].hit_spans == [(40, 70)]
    assert results[len(EDGE_CASE_TEXTS)].item_ids == ["10", "2"]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, "c", "y")]
    docs = make_df(spark, rows, "doc_id long, text string, n_hit string")
    results = with_benchmark_hits(
        docs, make_df(spark, [(1, "b", 9)], f"{ITEM_SCHEMA}, doc_id int")
    )
    assert [(row.doc_id, row.n_hit) for row in results.collect()] == [
        (1, 1),
        (1, 1),
        (None, 0),
    ]


def test_handles_empty_tables(spark):
    assert (
        with_benchmark_hits(
            make_documents(spark, []), make_df(spark, [(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert (
        with_benchmark_hits(
            make_documents(spark, ["a b"]), make_df(spark, [], ITEM_SCHEMA)
        )
        .first()
        .n_hit
        == 0
    )


def test_sample_report_matches_reference_without_shuffle(spark, sample_dir):
    search = make_searcher(
        [tuple(item.values()) for item in read_table_rows(sample_dir, "benchmark")]
    )
    report = benchmark_contamination(spark, sample_dir)
    results = index_by_id(report)
    for document in read_table_rows(sample_dir, "documents"):
        n_words, hit_positions, item_ids = search(document["text"])
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert results[document["doc_id"]][1:] == (
            n_words,
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions),
        )
    assert any(row.contaminated for row in results.values())
    assert "Exchange" not in get_physical_plan(report)
