"""Five-stage pipeline that turns raw documents into a training mix. Each stage reads the previous one's full output.

Every stage takes a SparkSession, the documents and the corpus table directory. All but the last preserve
the input columns. Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.llm.decontamination import with_benchmark_hits
from feedtide.llm.mixing import cyclic_weights, mix_sources
from feedtide.llm.queries import TOXICITY_THRESHOLD, is_held_out, train_toxicity_model
from feedtide.llm.repeats import remove_spans_from_text, with_repeated_spans
from feedtide.llm.rows import unwrap_rows, wrap_rows
from feedtide.llm.simhash import cluster_near_duplicates
from feedtide.llm.tables import read_table
from feedtide.operators.skew import broadcast_if_small
from feedtide.session import build_session
from feedtide.sinks.scratch import materialize
from feedtide.sinks.tables import Workspace

# Low enough to catch passages of over 50 words even if the words are short (four bytes each, including the space).
MIN_REPEAT_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on confirmed toxic examples."""
    model = train_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return docs.filter(model.score() < TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping the document with the lowest id (nulls first)."""
    clusters = cluster_near_duplicates(
        docs.select(_document_sort_key().alias("doc_id"), "text")
    )
    representatives = clusters.filter(F.col("doc_id") == F.col("component_id"))
    key_counts = materialize(
        representatives.groupBy(F.col("doc_id").alias("identity")).count()
    )

    def filter_docs_by_keys(keys_df: DataFrame) -> DataFrame:
        return unwrap_rows(
            wrap_rows(docs, identity=_document_sort_key()).join(
                broadcast_if_small(keys_df), "identity", "left_semi"
            )
        )

    deduplicated = filter_docs_by_keys(key_counts.filter("count > 1")).dropDuplicates(
        ["doc_id", "text"]
    )
    return filter_docs_by_keys(key_counts.filter("count = 1")).union(deduplicated)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that occur more than once, and drop documents whose entire text is removed."""
    spans = F.col("repeated_spans")
    text = F.col("row.text")
    spans_df = with_repeated_spans(wrap_rows(docs), MIN_REPEAT_BYTES, text="row.text")
    is_all_repeated = F.exists(
        spans, lambda span: span.end - span.start == F.octet_length(text)
    )
    cleaned_df = spans_df.filter(~is_all_repeated).withColumn(
        "rest", remove_spans_from_text(text, spans)
    )
    updated_columns = {"text": F.col("rest")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = F.when(
            F.size(spans) > 0, F.length("rest")
        ).otherwise(F.col("row.n_chars"))
    return unwrap_rows(cleaned_df, **updated_columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    hits_df = with_benchmark_hits(
        wrap_rows(docs), read_table(spark, sf_dir, "benchmark"), text="row.text"
    )
    return unwrap_rows(hits_df.filter(F.col("n_hit") == 0))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row per sampled copy of a document, numbered from 1 in ``epoch``.

    Also adds the document's ``size`` in words and its source's ``source_size`` and ``target``. These four
    columns overwrite any existing columns of the same name.
    """
    mix = mix_sources(
        docs.select(_document_sort_key("source").alias("doc_id"), "source", "text"),
        cyclic_weights,
    )
    metric_columns = ["size", "source_size", "target"]
    sampled_df = mix.filter("copies > 0").groupBy(F.col("doc_id").alias("identity"))
    sampled_df = materialize(
        sampled_df.agg(F.max(F.struct("copies", *metric_columns)).alias("mix"))
    )
    joined_df = wrap_rows(docs, identity=_document_sort_key("source")).join(
        broadcast_if_small(sampled_df), "identity"
    )
    copies = joined_df.select(
        "row", "mix.*", F.explode(F.sequence(F.lit(1), "mix.copies")).alias("epoch")
    )
    return unwrap_rows(
        copies, **{name: F.col(name) for name in (*metric_columns, "epoch")}
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    workspace = Workspace(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), workspace.table(name))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents, labels and benchmark"
    )
    parser.add_argument("--out", required=True, help="folder for one table per stage")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data, args.out)


def _document_sort_key(*columns: str) -> Column:
    """Build a composite key that sorts by ``doc_id`` and distinguishes texts with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").alias("id"), F.xxhash64("text", *columns).alias("check")
    )


if __name__ == "__main__":
    main()
