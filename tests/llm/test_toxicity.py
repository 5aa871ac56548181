"""Tests for the toxicity classifier: positive-unlabelled (PU) learning and accuracy on held-out labels."""

from __future__ import annotations

import random

import numpy as np
import pytest

from feedtide.llm.pu_learning import SparseMatrix, fit_linear, risk_gradients, sigmoid
from feedtide.llm.queries import train_toxicity_model, toxicity_scores
from feedtide.llm.toxicity import train_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose, read_table_rows
from tests.tables import make_df

# Nonsense words used as placeholders for real insults.
INSULTS = ["grobnik", "grobnikker", "grobnishly", "fwarp"]


def abusive(seed: int, word_count: int) -> str:
    rng = random.Random(seed)
    words = prose(seed, word_count).split() + rng.choices(
        INSULTS, k=2 + word_count // 50
    )
    return " ".join(rng.sample(words, len(words)))


def test_corrected_risk_gradients_match_finite_differences():
    def negative_risk(positive, unlabelled):
        return sigmoid(unlabelled).mean() - 0.3 * sigmoid(positive).mean()

    def total_risk(positive, unlabelled):
        return 0.3 * sigmoid(-positive).mean() + negative_risk(positive, unlabelled)

    delta = np.array([1e-6, 0.0])
    for unlabelled, objective in [
        ([0.5, -1.0], total_risk),
        ([-3.0, -4.0], lambda *m: -negative_risk(*m)),
    ]:
        margins = np.array([2.0, 1.0]), np.array(unlabelled)
        perturbed = objective(margins[0] + delta, margins[1]), objective(
            margins[0], margins[1] + delta
        )
        expected = [(value - objective(*margins)) / 1e-6 for value in perturbed]
        assert [
            gradient[0] for gradient in risk_gradients(*margins, 0.3)
        ] == pytest.approx(expected, rel=1e-4)


def test_fit_linear_recovers_positives_from_unlabelled_data():
    rng = np.random.default_rng(1)

    def make_features(labels: np.ndarray) -> SparseMatrix:
        dense = rng.normal(size=(len(labels), 5)) + np.outer(
            labels - 0.5, [4, 3, 0, 0, 0]
        )
        return SparseMatrix(
            len(labels), *np.indices(dense.shape).reshape(2, -1), dense.ravel()
        )

    true_labels = rng.random(3000) < 0.3
    unlabelled = make_features(true_labels)
    model = fit_linear(make_features(np.ones(200)), unlabelled, 0.3, np.zeros(6))
    assert np.mean((unlabelled.times(model) + model[-1] > 0) == true_labels) > 0.97


def test_scores_full_texts_and_tolerates_duplicate_training_rows(spark):
    duplicates = [abusive(0, 100)] * 500
    toxic_df = make_documents(
        spark, [abusive(seed, 100) for seed in range(40)] + duplicates + [None]
    )
    unlabelled = [
        (prose if seed % 5 else abusive)(seed, 100) for seed in range(100, 600)
    ]
    model = train_toxicity(
        toxic_df,
        make_documents(spark, unlabelled + duplicates + EDGE_CASE_TEXTS),
        prior=0.2,
    )
    clean = [*EDGE_CASE_TEXTS, prose(1000, 50), prose(1001, 200_000)]
    toxic = [
        abusive(1002, 30),
        abusive(1003, 5000).upper(),
        prose(1004, 100_000) + " fwarp" * 3000,
    ]
    scores = [
        score
        for (score,) in make_documents(spark, clean + toxic)
        .select(model.score())
        .collect()
    ]
    assert [score >= 0.5 for score in scores] == [False] * len(clean) + [True] * len(
        toxic
    )
    assert 0 <= scores[0] == scores[1] == min(scores) and max(scores) <= 1


def test_detects_toxic_passage_at_any_offset_in_long_text(spark):
    toxic_df = make_documents(spark, [abusive(seed, 100) for seed in range(40)])
    unlabelled_df = make_documents(
        spark, [(prose if seed % 5 else abusive)(seed, 100) for seed in range(100, 600)]
    )
    model = train_toxicity(toxic_df, unlabelled_df, prior=0.2)
    filler = prose(1000, 20_000).split()
    passage = abusive(1001, 100)
    # Interleave toxic and clean texts to catch scoring windows that cross document boundaries.
    texts = [
        " ".join([*filler[:i], inserted, *filler[i:]])
        for i in (0, 149, 9_950, 20_000)
        for inserted in (passage, "")
    ]
    scores = [
        score
        for (score,) in make_documents(spark, texts)
        .coalesce(1)
        .select(model.score())
        .collect()
    ]
    assert [score >= 0.5 for score in scores] == [True, False] * 4


@pytest.mark.parametrize("flooded", [[0], [1], [0, 1]], ids=["toxic", "clean", "both"])
def test_labelled_duplicates_do_not_affect_held_out_scores(spark, flooded):
    originals = [
        ((prose if seed % 10 else abusive)(seed, 100), int(seed % 10 == 0))
        for seed in range(300)
    ]
    held_out_df = make_documents(
        spark,
        [make(seed, 100) for seed in range(1000, 1020) for make in (prose, abusive)],
    )

    def train_and_score(rows: list[tuple[str, int]]) -> list[float]:
        train_df = make_df(
            spark,
            [(n, *row) for n, row in enumerate(rows)],
            "doc_id long, text string, toxic int",
        )
        model = train_toxicity_model(train_df.drop("toxic"), train_df.drop("text"))
        return [score for (score,) in held_out_df.select(model.score()).collect()]

    # Every other copy is a near-duplicate with a distinct number of trailing exclamation marks.
    duplicates = [
        (originals[index][0] + "!" * (n % 2 * n), originals[index][1])
        for index in flooded
        for n in range(len(originals) // (3 - len(flooded)))
    ]
    scores = train_and_score(originals + duplicates)
    assert scores == pytest.approx(train_and_score(originals), abs=1e-6)
    assert [score >= 0.5 for score in scores] == [False, True] * 20


@pytest.mark.parametrize("labels", [[], [(0, None), (None, 1), (1, 0), (1, 0)]])
def test_predicts_clean_without_toxic_examples(spark, labels):
    df = make_df(
        spark,
        [(0, "a", 1), (1, None, 1), (1, None, 1)],
        "doc_id long, text string, toxic int",
    )
    model = train_toxicity_model(df, make_df(spark, labels, "doc_id long, toxic int"))
    assert [score < 0.5 for (score,) in df.select(model.score()).collect()] == [
        True
    ] * 3


def test_handles_empty_input(spark):
    empty_df = make_documents(spark, [])
    assert (
        empty_df.select(train_toxicity(empty_df, empty_df, 0.1).score()).collect() == []
    )


def test_held_out_precision_and_recall_on_sample_data(spark, large_sample_dir):
    labels = {
        row["doc_id"]: (row["toxic"], row["quality"])
        for row in read_table_rows(large_sample_dir, "labels")
    }
    scored_rows = toxicity_scores(spark, large_sample_dir).filter("held_out").collect()
    labelled_rows = [
        (row.predicted, *labels[row.doc_id])
        for row in scored_rows
        if row.doc_id in labels
    ]
    predicted, actual, is_prose = np.array(labelled_rows, bool).T
    assert actual[predicted].mean() > 0.95
    assert predicted[actual & is_prose].mean() > 0.98
    # Recall is capped: 6% of toxic labels are on junk texts with no insults, which no text model can detect.
    assert predicted[actual].mean() > 0.93
