"""End-to-end pipeline tests: each stage handles its injected cases and leaves clean documents unchanged."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from feedtide.sinks.tables import Workspace
from tests.llm.corpus import prose, with_internal_columns
from tests.llm.test_toxicity import abusive
from tests.tables import make_df

DOCUMENT_SCHEMA = (
    "doc_id long, text string, source string, n_hit string, repeated_spans string"
)
CLEAN, TOXIC = range(200), range(200, 250)
PASSAGE = " ".join(f"w{n:02d}" for n in range(51))
ITEM = prose(900, 14)
INJECTED_DOCUMENTS = [
    (300, prose(0, 80)),
    (301, prose(901, 3000)),
    (302, prose(901, 3000) + " edited"),
    (303, f"{prose(902, 40)}<{PASSAGE}"),
    (304, f"{PASSAGE}>{prose(903, 40)}"),
    (305, f"{prose(904, 40)} {ITEM}"),
    (306, None),
    (307, ""),
    (308, prose(905, 50)),
    (308, prose(905, 50)),
    (309, PASSAGE),
    (None, prose(906, 60_000)),
]


def write_corpus(spark, folder, texts: list[tuple]) -> str:
    rows = [
        (n, text, f"s{n % 4}" if n else None, "mine", "mine too") for n, text in texts
    ]
    documents_df = make_df(spark, rows, DOCUMENT_SCHEMA).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    tables = {
        "documents": with_internal_columns(documents_df),
        "labels": make_df(
            spark,
            [(n, int(n in TOXIC)) for n, _ in texts[::2]],
            "doc_id long, toxic int",
        ),
        "benchmark": make_df(spark, [(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> list:
    """Run the pipeline and return the input DataFrame followed by each stage's output."""
    texts = (
        [(n, prose(n, 80)) for n in CLEAN]
        + [(n, abusive(n, 80)) for n in TOXIC]
        + INJECTED_DOCUMENTS
    )
    folder = write_corpus(spark, tmp_path_factory.mktemp("corpus"), texts)
    run(spark, folder, f"{folder}/out")
    stage_dfs = [
        Workspace(spark, f"{folder}/out").table(name).read() for name, _ in STAGES
    ]
    return [spark.read.parquet(f"{folder}/documents.parquet"), *stage_dfs]


def test_each_filter_drops_only_expected_documents(outputs):
    ids = [{row.doc_id for row in df.collect()} for df in outputs[:5]]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        set(TOXIC),
        {300, 302, 307},
        {309},
        {305},
    ]
    assert outputs[2].filter("doc_id = 308").count() == 1


def test_removes_only_repeated_passages_and_preserves_columns(outputs):
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[1:5])
    changed_rows = outputs[4].exceptAll(outputs[0]).sort("doc_id").collect()
    assert [row.text for row in changed_rows] == [
        f"{prose(902, 40)}<",
        f">{prose(903, 40)}",
    ]
    assert all(
        row.n_chars == len(row.text) and row.n_hit == "mine" for row in changed_rows
    )


def test_mix_upsamples_and_downsamples_to_meet_targets(outputs):
    mix_df = outputs[5].filter("source is not null")
    totals_df = mix_df.groupBy("source", "target").agg(
        F.sum("size").alias("taken"), F.max("size").alias("largest")
    )
    assert [
        abs(row.taken - row.target) <= row.largest for row in totals_df.collect()
    ] == [True] * 4
    assert mix_df.agg(F.max("epoch")).first()[0] == 3
    assert mix_df.join(outputs[4], ["doc_id", "text"], "left_anti").isEmpty()


def test_handles_empty_corpus(spark, tmp_path):
    assert run(spark, write_corpus(spark, tmp_path, [])).collect() == []
