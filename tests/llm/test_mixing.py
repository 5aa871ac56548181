"""Tests for source mixing: each source reaches its target through full epochs, then weighted sampling."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedtide.llm.mixing import cyclic_weights, mix_sources
from feedtide.llm.queries import source_mix
from feedtide.session import temporary_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, read_table_rows, tokenize
from tests.tables import make_df

DOCUMENT_SCHEMA = "doc_id long, source string, text string"
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def assert_near_targets(mix: list) -> None:
    rows_by_source = defaultdict(list)
    for row in mix:
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
        for row in (row for row in rows if row.size):
            assert (
                0 <= row.copies - math.floor(row.target / row.source_size) <= 1
                and row.copies <= 3
            )


def test_caps_targets_and_redistributes_excess(spark):
    sizes = {"Z": 800, "a": 10, "é": 160, None: 30}
    sources = [source for source, size in sizes.items() for _ in range(size // 5)]
    df = make_df(
        spark,
        [(n, source, "a b c d e") for n, source in enumerate(sources)],
        DOCUMENT_SCHEMA,
    )
    mix = mix_sources(df, cyclic_weights).collect()
    assert {row.source: row.target for row in mix} == pytest.approx(
        {"Z": 400, "a": 30, "é": 480, None: 90}
    )
    assert_near_targets(mix)
    with temporary_settings(spark, NO_COALESCE_SETTINGS):
        assert set(mix_sources(df.repartition(5), cyclic_weights).collect()) == set(mix)


def test_samples_documents_in_proportion_to_quality(spark):
    df = make_df(spark, [(n, "s", "word") for n in range(20_000)], DOCUMENT_SCHEMA)
    quality = F.when(F.col("doc_id") % 2 == 0, 0.9).otherwise(0.3)
    sampled_rows = (
        mix_sources(df, cyclic_weights, share=0.05, quality=quality)
        .filter("copies = 1")
        .collect()
    )
    assert len(sampled_rows) == 1000
    assert sum(row.doc_id % 2 == 0 for row in sampled_rows) == pytest.approx(
        745, abs=45
    )


def test_handles_edge_case_texts_duplicates_null_ids_and_column_name_collisions(spark):
    rows = [(n, "a", text) for n, text in enumerate([*EDGE_CASE_TEXTS, "w " * 300_000])]
    rows += [(20, "b", "x y")] * 4 + [(None, None, "x"), (21, "blank", None)]
    mix = mix_sources(
        make_df(spark, rows, DOCUMENT_SCHEMA).withColumn("size", F.lit("x")),
        cyclic_weights,
    ).collect()
    assert sorted(row.size for row in mix) == sorted(
        len(tokenize(r[2], r"[^\x20\x09-\x0D]+")) for r in rows
    )
    assert all(row.copies == 0 for row in mix if row.size == 0)
    assert_near_targets(mix)


def test_handles_empty_input(spark):
    assert (
        mix_sources(make_df(spark, [], DOCUMENT_SCHEMA), cyclic_weights).collect() == []
    )


def test_report_meets_targets_on_sample_data(spark, sample_dir):
    mix = source_mix(spark, sample_dir).collect()
    sizes = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_table_rows(sample_dir, "documents")
    }
    assert {row.doc_id: row.size for row in mix} == sizes
    assert sum({row.source: row.target for row in mix}.values()) == pytest.approx(
        sum(sizes.values())
    )
    assert_near_targets(mix)
