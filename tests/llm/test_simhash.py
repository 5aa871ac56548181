"""Tests for SimHash fingerprints and their connected components against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from feedtide.llm.queries import simhash_components
from feedtide.llm.simhash import cluster_fingerprints, cluster_near_duplicates
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    prose,
    read_table_rows,
    tokenize,
)
from tests.tables import make_df


def fingerprint(text: str | None) -> int:
    tokens = tokenize(text, r"[^\x20\x09-\x0D]+")
    shingles = [
        " ".join(tokens[offset : offset + 3])
        for offset in range(max(len(tokens) - 2, 1) if tokens else 0)
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def brute_force_components(
    simhashes: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    components = {doc_id: {doc_id} for doc_id in simhashes}
    for a, b in combinations(simhashes, 2):
        if (
            (simhashes[a] ^ simhashes[b]) % 2**64
        ).bit_count() <= max_distance and components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(component) for doc_id, component in components.items()}


@pytest.mark.parametrize(
    ("distance", "max_tile_rows"), [(3, 4096), (3, 5), (1, 4096), (4, 4096)]
)
def test_clusters_match_brute_force(spark, distance, max_tile_rows):
    rng = random.Random(1)

    def flip_random_bits(value: int, flip_count: int, bits: range = range(64)) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(bits, flip_count))

    values = [rng.getrandbits(64) for _ in range(400)]
    values += [flip_random_bits(value, rng.randint(0, 5)) for value in values]
    values += [
        flip_random_bits(values[0], rng.randint(2, 4), range(32)) for _ in range(200)
    ]
    for _ in range(40):
        values.append(flip_random_bits(values[-1], 3))
    simhashes = {
        doc_id: value - 2**63
        for doc_id, value in enumerate(rng.sample(values, len(values)))
    }
    df = make_df(spark, list(simhashes.items()), "doc_id long, fingerprint long")
    result_df = cluster_fingerprints(df, distance, max_tile_rows)
    assert dict(
        collect_sorted_rows(result_df, "doc_id", "component_id")
    ) == brute_force_components(simhashes, distance)


def test_handles_edge_case_and_very_long_texts(spark):
    long_text = prose(1, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "two  words",
        "a b c d",
        "a a a a a b",
        long_text,
        f"{long_text} more",
    ]
    simhashes = dict(enumerate(map(fingerprint, texts)))
    rows_by_id = index_by_id(cluster_near_duplicates(make_documents(spark, texts)))
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in rows_by_id.items()
    } == simhashes
    assert {
        doc_id: row.component_id for doc_id, row in rows_by_id.items()
    } == brute_force_components(simhashes)
    assert (
        rows_by_id[2].component_id == 0
        and rows_by_id[len(texts) - 1].component_id == len(texts) - 2
    )


def test_handles_duplicates_null_ids_and_column_name_collisions(spark):
    rows = [
        (5, "a b c", "x"),
        (5, "a b c", "x"),
        (None, "A B C", "y"),
        (None, "other", "z"),
    ]
    result_df = cluster_near_duplicates(
        make_df(spark, rows, "doc_id long, text string, fingerprint string")
    )
    assert collect_sorted_rows(result_df, "doc_id", "component_id") == [
        (None, None),
        (None, 5),
        (5, 5),
        (5, 5),
    ]


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).collect() == []


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    simhashes = {
        row["doc_id"]: fingerprint(row["text"])
        for row in read_table_rows(sample_dir, "documents")
    }
    expected = [
        (n, f"{simhashes[n]:016x}", min_id)
        for n, min_id in brute_force_components(simhashes).items()
    ]
    assert collect_sorted_rows(simhash_components(spark, sample_dir)) == sorted(
        expected
    )
