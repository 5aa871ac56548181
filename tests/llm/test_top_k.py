"""Tests for exact top-k inner product search against brute-force scoring of every pair."""

from __future__ import annotations

import math
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from feedtide.definitions import render_sql_definition
from feedtide.llm import top_k
from feedtide.llm.queries import nearest_embeddings
from feedtide.llm.top_k import quantize, top_inner_products
from tests.comparison import collect_sorted_rows
from tests.tables import make_df

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in candidates
            if n != query_id
        ]
        results += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    ("scale", "blocks"), [(30, (100, 5000)), (2, (10, 400)), (10**8, (100, 5000))]
)
def test_search_matches_brute_force(spark, scale, blocks):
    rng = random.Random(scale)
    vectors = [
        (n, [rng.randint(-scale, scale) for _ in range(37)]) for n in range(1500)
    ]
    vectors += [(n, vectors[0][1]) for n in range(1500, 2200)] + [
        (-1, [0] * 37),
        (-2, []),
        (-3, [scale]),
    ]
    queries = vectors[::60] + vectors[-3:]
    result_df = top_inner_products(
        make_df(spark, queries, VECTOR_SCHEMA),
        make_df(spark, vectors, VECTOR_SCHEMA),
        7,
        *blocks,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(queries, vectors, 7)


def test_handles_invalid_vectors_duplicates_and_column_name_collisions(spark):
    valid_rows = [
        (0, [1.0, -0.01]),
        (0, [1.0, -0.01]),
        (1, [0.5, 0.5]),
        (1, [0.5, 0.5]),
        (2, [-1.0, 0.0]),
    ]
    edge_cases = [
        (3, None),
        (4, [1.0, None]),
        (5, [math.nan, 1.0]),
        (6, [-math.inf, 1.0]),
        (7, [3e38]),
        (None, [1.0]),
    ]
    df = make_df(spark, valid_rows + edge_cases, "vec_id long, embedding array<float>")
    df = df.select(
        "vec_id",
        quantize(F.col("embedding"), 64).alias("vector"),
        F.lit("x").alias("score"),
    )
    result_df = top_inner_products(df.filter("vec_id not in (1, 2)"), df, 20)
    assert collect_sorted_rows(result_df) == [
        *[(0, 1, 7, None), (0, 2, 1, 2016), (0, 3, 1, 2016), (0, 4, 2, -4096)],
        *[(7, rank, vec_id, None) for rank, vec_id in enumerate([0, 0, 1, 1, 2], 1)],
    ]


@pytest.mark.parametrize(
    ("kind", "sizes"),
    [
        ("long", [3_100_000_001, 2**62 + 1, 2**63 - 1]),
        ("double", [3.1e9, 2.0**63, 2e40]),
    ],
)
def test_ranks_large_magnitude_vectors_exactly(spark, kind, sizes):
    rng, value_type = random.Random(1), type(sizes[0])
    vectors = [[rng.randint(-64, 64) for _ in range(11)] for _ in range(60)] + [
        [],
        [1],
        [-1],
    ]
    vectors += [
        [sign * int(magnitude), last]
        for magnitude in sizes
        for sign in (1, -1)
        for last in (0, 1, 2)
    ]
    vectors = list(enumerate(vectors))
    df = make_df(
        spark,
        [(n, list(map(value_type, v))) for n, v in vectors],
        f"vec_id long, vector array<{kind}>",
    )
    for k in (5, 100):
        pairs = brute_force_top_k(vectors, vectors, k)
        expected = [
            (*pair, score if -(2**63) <= score < 2**63 else None)
            for *pair, score in pairs
        ]
        assert (
            sorted(map(tuple, top_inner_products(df, df, k, 30, 20).collect()))
            == expected
        )


def test_distributes_skewed_id_across_blocks(spark, monkeypatch):
    original_search_tile = top_k._search_tile

    def search_tile_with_row_limit(tile, k):
        if len(tile) > 200:
            raise MemoryError(f"a tile of {len(tile)} rows")
        return original_search_tile(tile, k)

    monkeypatch.setattr(top_k, "_search_tile", search_tile_with_row_limit)
    vectors = [(n, [n % 7, n % 5]) for n in range(500)] + [(34, [6, 4])] * 500
    queries = vectors[33:36]
    result_df = top_inner_products(
        make_df(spark, queries, VECTOR_SCHEMA),
        make_df(spark, vectors, VECTOR_SCHEMA),
        3,
        10,
        100,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(queries, vectors, 3)


def test_empty_inputs_and_self_matches_return_no_rows(spark):
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    one_row_df = make_df(spark, [(1, [1])], VECTOR_SCHEMA)
    for queries, candidates in [
        (empty_df, empty_df),
        (one_row_df, empty_df),
        (empty_df, one_row_df),
        (one_row_df, one_row_df),
    ]:
        assert top_inner_products(queries, candidates, 3).collect() == []


def test_report_matches_sql_definition_on_sample_data(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(
            render_sql_definition("nearest_embeddings")
        ).fetchall()
    assert collect_sorted_rows(nearest_embeddings(spark, sample_dir)) == sorted(
        expected
    )
