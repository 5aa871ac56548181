"""A toxicity classifier trained on confirmed toxic texts and unlabelled ones, without negative examples.

The features are the densities of words and word prefixes in a text. Prefixes approximate stems, so
that a few examples cover the many forms of an insult in any language. Spark selects the features
that are far denser among the toxic texts. A linear model is fitted on them by non-negative
positive-unlabelled learning, and then scores whole texts, and overlapping windows of them, on the
executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.llm.arrays import (
    WORD_TRANSLATION_TABLE,
    sliding_uint64,
    sizes_to_offsets,
    chunk_texts,
    hash_to_buckets,
)
from feedtide.llm.columns import utf8_bytes
from feedtide.llm.pu_learning import SparseMatrix, fit_linear, sigmoid
from feedtide.llm.sampling import hash_sample, build_sample_pool
from feedtide.operators.skew import broadcast_if_small
from feedtide.sinks.scratch import ScratchTables

_FEATURE_BITS = 23
_STEM_BYTES = (4, 5, 6)
_CHUNK_BYTES = 1 << 19
# Densities are per hundred words, smoothed by adding a hundred words to each text's length so
# that a single word does not dominate a very short text.
_UNIT_WORDS = 100
# Densities are capped so that one heavily repeated word cannot determine a text's score.
_MAX_DENSITY = 2.0
# Windows keep clean text from diluting a toxic passage. In much shorter ones, a single harmless word
# that shares a prefix with an insult would cause a false positive.
_WINDOW_WORDS, _WINDOW_STEP = 200, 50
# Minimum number of toxic texts containing a feature, and minimum toxic share of its use (purity).
_MIN_SUPPORT, _MIN_PURITY = 2, 0.5
# Smoothing term: purity is estimated as if the feature also had this much density in clean texts.
_DOUBT = 4.0
# The initial model classifies a text as toxic if one word in a hundred is purely toxic.
_START_MARGIN = 5.0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: the hashed features that indicate toxicity, their weights, and the bias in log odds."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text_col: str = "text") -> Column:
        """Score each text's toxicity from 0 to 1, taking the maximum over the whole text and its windows.

        A null or empty text gets the minimum score.
        """

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            dense_weights = np.zeros(1 << _FEATURE_BITS, np.float32)
            dense_weights[self.features] = self.weights
            for texts in batches:
                margins = [
                    _TokenizedTexts(chunk).evidence(dense_weights)
                    for chunk in chunk_texts(texts, _CHUNK_BYTES)
                ]
                yield pa.array(
                    sigmoid(np.concatenate([np.empty(0), *margins]) + self.bias)
                )

        return toxicity(utf8_bytes(text_col))


def train_toxicity(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_toxic: int = 5_000,
    max_unlabelled: int = 20_000,
    max_features: int = 1_000,
) -> ToxicityModel:
    """Train a model on the ``text`` column of both inputs; ``prior`` is the toxic fraction of ``unlabelled``.

    Training uses a deterministic sample of at most ``max_toxic`` and ``max_unlabelled`` whole texts, and
    collects at most ``max_features`` values per text. Duplicates and most near-duplicates count once, so
    that a heavily repeated text cannot dominate. Null texts are treated as empty, and other columns are
    ignored. With too few examples to support any feature, the model classifies every text as clean.
    """
    with ScratchTables(toxic.sparkSession) as scratch:
        toxic_densities, toxic_count = _sample_densities(toxic, max_toxic, scratch)
        unlabelled_densities, unlabelled_count = _sample_densities(
            unlabelled, max_unlabelled, scratch
        )
        toxic_stats = toxic_densities.groupBy("feature").agg(
            F.count("*").alias("texts"), F.sum("density").alias("toxic")
        )
        unlabelled_stats = unlabelled_densities.groupBy("feature").agg(
            F.sum("density").alias("all")
        )
        expected_toxic = F.col("toxic") * (
            prior * unlabelled_count / max(toxic_count, 1)
        )
        purity = F.round(
            expected_toxic / (F.greatest("all", expected_toxic) + _DOUBT), 6
        )
        selected = (
            toxic_stats.filter(F.col("texts") >= _MIN_SUPPORT)
            .join(unlabelled_stats, "feature", "left")
            .select(
                "feature",
                purity.alias("purity"),
                F.round(purity * F.col("toxic"), 6).alias("worth"),
            )
            .filter(F.col("purity") >= _MIN_PURITY)
        )
        selected = scratch.store(
            selected.orderBy(F.desc("worth"), "feature").limit(max_features)
        )
        features, purities, _ = (
            column.to_numpy()
            for column in selected.toArrow().sort_by("feature").columns
        )
        coefficients = _START_MARGIN * np.append(purities**2, -1.0)
        if len(features):
            selected = broadcast_if_small(selected, len(features))
            matrices = (
                _collect_sparse_matrix(
                    densities.join(selected, "feature", "left_semi"), count, features
                )
                for densities, count in (
                    (toxic_densities, toxic_count),
                    (unlabelled_densities, unlabelled_count),
                )
            )
            coefficients = fit_linear(*matrices, prior, coefficients)
    return ToxicityModel(features, coefficients[:-1], float(coefficients[-1]))


def estimate_class_prior(documents: DataFrame, labels: DataFrame) -> float:
    """Estimate the class prior from the ``doc_id, text`` rows with a ``doc_id, toxic`` label; 0 if there are none.

    As in the training samples, each cluster of duplicates and near-duplicates counts once, contributing
    the toxic fraction of its labels. Null labels and labels without a matching document are ignored.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic") == 1).cast("int").alias("toxic")
    ).dropna()
    clusters = documents.select(
        "doc_id", _near_duplicate_key(utf8_bytes("text")).alias("family")
    )
    labelled = clusters.join(
        broadcast_if_small(valid_labels.distinct(), valid_labels.count()), "doc_id"
    )
    # Decimal sums are order-independent, so the model does not depend on the partitioning.
    toxic_rates = labelled.groupBy("family").agg(
        F.avg("toxic").cast("decimal(20, 12)").alias("vote")
    )
    return float(toxic_rates.agg(F.avg("vote")).first()[0] or 0)


def _near_duplicate_key(data: Column) -> Column:
    """Return the MinHash of the longer sentences, a key shared by duplicates and almost all near-duplicates."""
    sentences = F.regexp_extract_all(data.cast("string"), F.lit(r"[^.!?\n]+"), 0)
    hashes = F.transform(
        sentences,
        lambda sentence: F.when(F.octet_length(sentence) >= 40, F.xxhash64(sentence)),
    )
    return F.coalesce(F.array_min(hashes), F.xxhash64(data))


def _sample_densities(
    texts: DataFrame, limit: int, scratch: ScratchTables
) -> tuple[DataFrame, int]:
    """Return ``example, feature, density`` rows for a deduplicated hash sample of texts, and the sample size."""
    raw_sample = hash_sample(
        build_sample_pool(
            texts.select(utf8_bytes("text").alias("data")), limit, scratch
        ),
        limit,
    )
    sample = scratch.store(
        raw_sample.withColumn("example", F.xxhash64("data"))
        .groupBy(_near_duplicate_key(F.col("data")).alias("family"))
        .agg(F.min(F.struct("example", "data")).alias("first"))
        .select("first.*")
    )
    return (
        scratch.store(
            sample.mapInArrow(
                _compute_densities, "example long, feature long, density double"
            )
        ),
        sample.count(),
    )


def _compute_densities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for chunk in chunk_texts(batch["data"], _CHUNK_BYTES):
            rows, features, densities = _TokenizedTexts(chunk).densities()
            columns = [batch["example"].take(row_offset + rows), features, densities]
            yield pa.record_batch(columns, names=["example", "feature", "density"])
            row_offset += len(chunk)


def _collect_sparse_matrix(
    densities: DataFrame, row_count: int, features: np.ndarray
) -> SparseMatrix:
    entries = densities.toArrow().sort_by(
        [("example", "ascending"), ("feature", "ascending")]
    )
    rows = np.unique(entries["example"].to_numpy(), return_inverse=True)[1]
    return SparseMatrix(
        row_count,
        rows,
        np.searchsorted(features, entries["feature"]),
        entries["density"].to_numpy(),
    )


def _span_densities(
    spans: np.ndarray, features: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct (span, feature) pair with its density, given the spans' ``lengths`` in words."""
    pair_keys, counts = np.unique(spans << _FEATURE_BITS | features, return_counts=True)
    spans, features = np.divmod(pair_keys, 1 << _FEATURE_BITS)
    return (
        spans,
        features,
        np.minimum(
            counts * (_UNIT_WORDS / (lengths + _UNIT_WORDS))[spans], _MAX_DENSITY
        ),
    )


class _TokenizedTexts:
    """The case-folded words of a batch of texts, with the row index of each word."""

    def __init__(self, texts: pa.Array) -> None:
        texts = [
            text.decode(errors="replace").casefold().encode()
            for text in texts.to_pylist()
        ]
        joined = b" ".join([b"", *texts, b""]).translate(WORD_TRANSLATION_TABLE)
        boundaries = (
            np.flatnonzero(np.diff(np.frombuffer(joined, np.uint8) == ord(" "))) + 1
        )
        self.blocks = sliding_uint64(joined)
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.counts = np.diff(
            np.searchsorted(
                self.starts, sizes_to_offsets([len(text) + 1 for text in texts])
            )
        )
        self.rows = np.arange(len(texts)).repeat(self.counts)

    def densities(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each distinct (row, feature) pair with its density."""
        return _span_densities(self.rows, np.stack(list(self._features())), self.counts)

    def evidence(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's maximum weighted sum of densities over the whole text and its windows."""
        matches = [
            (indices := np.flatnonzero(weights[features]), features[indices])
            for features in self._features()
        ]
        word_indices, features = map(np.concatenate, zip(*matches))
        rows = self.rows[word_indices]

        def score_spans(spans: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            spans, span_features, densities = _span_densities(spans, features, lengths)
            return np.bincount(spans, weights[span_features] * densities, len(lengths))

        # Windows extend past both ends of a text, so every word falls in the same number of windows.
        overlap = _WINDOW_WORDS // _WINDOW_STEP
        offsets = sizes_to_offsets(self.counts // _WINDOW_STEP + overlap)
        steps = (word_indices - sizes_to_offsets(self.counts)[rows]) // _WINDOW_STEP
        window_scores = score_spans(
            offsets[rows] + steps + np.arange(overlap)[:, None],
            np.full(offsets[-1], _WINDOW_WORDS),
        )
        return np.maximum(
            score_spans(rows, self.counts),
            np.maximum.reduceat(window_scores, offsets[:-1]),
        )

    def _features(self) -> Iterator[np.ndarray]:
        """Yield arrays with one hashed feature per word: the word (by length and both ends), then each stem.

        A word too short for a stem maps to feature 0, which all texts share.
        """
        lengths = (self.ends - self.starts).astype(np.uint64)
        unused_bits = 64 - 8 * np.minimum(lengths, 8)
        prefixes = self.blocks[self.starts]
        suffixes = (
            self.blocks[np.maximum(self.ends - 8, self.starts)]
            << unused_bits
            >> unused_bits
        )
        prefix_hashes = hash_to_buckets(
            prefixes << unused_bits >> unused_bits, 56
        ).view(np.uint64)
        yield hash_to_buckets(prefix_hashes + suffixes + lengths, _FEATURE_BITS)
        for size in _STEM_BYTES:
            yield hash_to_buckets(
                (prefixes & np.uint64((1 << 8 * size) - 1)) * (lengths > size),
                _FEATURE_BITS,
            )
