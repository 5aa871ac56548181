"""Tests that column-adding operators preserve input columns, even if their names collide with internal ones."""

from __future__ import annotations

import pytest

from feedtide.llm.decontamination import with_benchmark_hits
from feedtide.llm.repeats import with_repeated_spans
from tests.llm.corpus import make_documents, prose, with_internal_columns


def search_in_shards(rows):
    return with_benchmark_hits(
        rows, rows.withColumnRenamed("doc_id", "item_id"), max_shard_bytes=1000
    )


@pytest.mark.parametrize("operator", [with_repeated_spans, search_in_shards])
def test_preserves_input_columns_with_internal_names(spark, operator):
    df = with_internal_columns(
        make_documents(spark, [prose(1, 100), prose(1, 100), None])
    )
    result_df = operator(df).sort("doc_id")
    assert result_df.columns[: len(df.columns)] == df.columns
    assert [row[: len(df.columns)] for row in result_df.collect()] == [
        tuple(row) for row in df.collect()
    ]
    assert [bool(row[-1]) for row in result_df.collect()] == [True, True, False]
