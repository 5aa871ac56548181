"""Report queries that run each corpus operator on a full table with its standard settings.

Every query takes a SparkSession and the directory of corpus tables. See each operator's docstring for
how it handles nulls, duplicate rows and other edge cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.llm.columns import total_span_length, utf8_bytes
from feedtide.llm.decontamination import with_benchmark_hits
from feedtide.llm.html_text import main_text, train_extractor
from feedtide.llm.licenses import scan_licenses
from feedtide.llm.mixing import cyclic_weights, mix_sources
from feedtide.llm.repeats import remove_spans_from_bytes, with_repeated_spans
from feedtide.llm.simhash import cluster_near_duplicates
from feedtide.llm.tables import read_table
from feedtide.llm.top_k import quantize, top_inner_products
from feedtide.llm.toxicity import ToxicityModel, estimate_class_prior, train_toxicity
from feedtide.llm.urls import ALLOW, BLOCK, Rule, classify_urls
from feedtide.llm.warc import read_warc, with_referred_pages, write_warc
from feedtide.operators.skew import broadcast_if_small
from feedtide.sinks.tables import Workspace

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
TOXICITY_THRESHOLD = 0.5


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items match."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_benchmark_hits(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses per document: ``base_labels`` uses exact phrases, ``labels`` also uses templates."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), LICENSE_PHRASES
    ).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on pages whose main content is marked up."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", "url", main_text(train_extractor(pages)).alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back and return the record metadata."""
    warc_dir = Workspace(spark, out_dir).folder
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    records = with_referred_pages(read_warc(spark, warc_dir, payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of every 20th embedding, with vectors quantized to 1/64."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 400 bytes and report each document's removed size and remaining-text digest.

    A duplicated passage of over 50 words can fall below this threshold and be retained. To keep such
    passages visible, ``n_repeated`` counts the bytes in repeats of at least 200 bytes, removed or not.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text_bytes = utf8_bytes("text")
    spans = F.col("repeated_spans")
    return with_repeated_spans(documents, min_bytes=400, passage_bytes=200).select(
        "doc_id",
        F.length(text_bytes).cast("long").alias("n_bytes"),
        total_span_length(spans).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(remove_spans_from_bytes(text_bytes, spans), 256).alias("kept_sha256"),
        total_span_length(F.col("passage_spans")).alias("n_repeated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% ``held_out`` split."""
    documents = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to its similarity to unwanted hosts."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words taken from each document when source weights cycle through 1, 2 and 3."""
    mix = mix_sources(read_table(spark, data_dir, "documents"), cyclic_weights)
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split for classifier evaluation (false for nulls)."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a model with documents labelled ``toxic`` as positives and all documents as unlabelled examples.

    Negative labels are used only to estimate the class prior.
    """
    prior = estimate_class_prior(documents, labels)
    toxic_ids = broadcast_if_small(labels.filter(F.col("toxic") == 1).select("doc_id"))
    return train_toxicity(
        documents.join(toxic_ids, "doc_id", "left_semi"), documents, prior
    )
