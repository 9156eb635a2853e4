"""Test the label model's accuracy estimates and the classifier's agreement with held-out labels."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from costlens.llm.quality import (
    FEATURE_BITS,
    QualityClassifier,
    _fit_weights,
    _feature_frequencies,
)
from costlens.llm.queries import score_quality
from costlens.llm.texts import collect_training_texts
from costlens.llm.weak_labels import GOOD, JUNK, LabelModel
from tests.comparing import assert_rows, to_sorted_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents,
    generate_prose,
)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.9, 0.85, 0.7, 0.6, 0.55])
    is_good = rng.random(40_000) < 0.7
    predicted_good = (rng.random((len(is_good), 6)) < accuracies) == is_good[:, None]
    votes = np.where(predicted_good, GOOD, JUNK) * (
        rng.random(predicted_good.shape) < 0.9
    )
    encoded_votes = votes @ 3 ** np.arange(6)

    model = LabelModel.fit(*np.unique(encoded_votes, return_counts=True), 6)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.7, abs=0.015)
    majority = (votes == GOOD).sum(axis=1) >= (votes == JUNK).sum(axis=1)
    assert (
        np.mean((model.posterior(encoded_votes) >= 0.5) == is_good)
        > np.mean(majority == is_good) + 0.02
    )


def test_label_model_matches_per_document_expectation_maximisation():
    rng = random.Random(1)
    distributions = [rng.choice([(2, 6, 1), (2, 1, 6), (2, 1, 6)]) for _ in range(150)]
    votes = [rng.choices(range(3), distribution, k=4) for distribution in distributions]
    posteriors = [(np.sign(row.count(GOOD) - row.count(JUNK)) + 1) / 2 for row in votes]

    def compute_likelihoods(weights):
        def estimate_vote_prob(labeller, vote):
            weighted_count = sum(
                weight for weight, row in zip(weights, votes) if row[labeller] == vote
            )
            return (weighted_count + 1) / (sum(weights) + 3)

        probs = [
            [estimate_vote_prob(labeller, vote) for vote in range(3)]
            for labeller in range(4)
        ]
        prior = sum(weights) + 1
        return [prior * math.prod(map(list.__getitem__, probs, row)) for row in votes]

    for _ in range(300):
        scored_votes = zip(
            votes,
            compute_likelihoods(posteriors),
            compute_likelihoods([1 - p for p in posteriors]),
        )
        posteriors = [
            p_good / (p_good + p_junk) if JUNK in row else 1.0
            for row, p_good, p_junk in scored_votes
        ]
    encoded_votes = np.array(votes) @ 3 ** np.arange(4)
    model = LabelModel.fit(*np.unique(encoded_votes, return_counts=True), 4)
    assert model.posterior(encoded_votes) == pytest.approx(posteriors, abs=1e-4)


def test_fitted_weights_match_newtons_method():
    rng = random.Random(2)
    texts = pa.array(
        [
            generate_prose(rng, 2).upper() if n % 3 else generate_prose(rng, 2)
            for n in range(20)
        ]
    )
    targets = np.array([0.1 if n % 3 else 0.9 for n in range(20)])
    ridge = 0.01
    rows, columns, values = _feature_frequencies(texts)
    feature_ids, columns = np.unique(columns, return_inverse=True)
    features = np.zeros((len(texts), len(feature_ids)))
    weights = np.zeros(len(feature_ids))
    features[rows, columns] = values
    for _ in range(15):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (probs - targets) / len(texts) + ridge * weights
        hessian = features.T * (probs * (1 - probs)) @ features / len(texts)
        weights -= np.linalg.solve(hessian + ridge * np.eye(len(feature_ids)), gradient)
    assert _fit_weights(texts, targets, ridge, 300)[feature_ids] == pytest.approx(
        weights, abs=1e-3
    )


def test_score_threshold_is_inclusive(spark):
    uniform_model = LabelModel(0.5, np.ones((1, 3)) / 3, np.ones((1, 3)) / 3)
    classifier = QualityClassifier(
        uniform_model, np.zeros(1 << FEATURE_BITS, np.float32)
    )
    assert_rows(
        classifier.score(make_documents(spark, [(1, "two words")])), [(1, 0.5, True)]
    )


def test_drops_junk_and_blank_documents_and_keeps_prose(spark):
    rng = random.Random(8)
    good = [(n, generate_prose(rng, rng.choice([1, 3, 20]))) for n in range(90)] + [
        (90, generate_prose(rng, 9000))
    ]
    good += [good[0], (None, good[1][1]), (91, "Bade the the kale.")]
    # Synthetic low-quality documents: all caps, excess symbols and repeated words.
    corruptions = [
        lambda w: w.upper() + "!!",
        lambda w: w + "###",
        lambda w: f"{w} " * 6,
    ]
    junk = [
        (100 + n, " ".join(map(corruptions[n % 3], generate_prose(rng, 9).split())))
        for n in range(24)
    ]
    docs_df = make_documents(spark, good + junk + EDGE_CASE_ROWS[:3])
    classifier = QualityClassifier.fit(docs_df)
    assert_rows(
        classifier.drop_rejected(docs_df),
        [(*row, *CONFLICTING_COLUMNS) for row in good],
    )
    scores = to_sorted_tuples(
        classifier.score(make_documents(spark, EDGE_CASE_ROWS)), "score"
    )
    assert (
        len(scores) == len(EDGE_CASE_ROWS)
        and scores[:3] == [(0.0,)] * 3
        and scores[-1] <= (1.0,)
    )


def test_learns_junk_class_when_all_junk_documents_are_long(spark):
    rng = random.Random(10)
    good = [(n, generate_prose(rng, 20)) for n in range(60)]
    # Synthetic low-quality documents.
    junk = [
        (100 + n, generate_prose(rng, 500).upper().replace(" ", "!! "))
        for n in range(15)
    ]
    assert min(len(text) for _, text in junk) > 20_000
    docs_df = make_documents(spark, good + junk)
    assert_rows(
        QualityClassifier.fit(docs_df).drop_rejected(docs_df), good, "doc_id", "text"
    )


def test_training_sample_caps_total_length_per_class(spark):
    docs_df = make_documents(
        spark, [(n, "x" * (30 if n < 10 else 10)) for n in range(20)]
    )
    ids_df = docs_df.select("doc_id")
    classes = {
        "long": (ids_df.filter("doc_id < 10"), 10),
        "short": (ids_df.filter("doc_id >= 10"), 10),
    }
    texts = collect_training_texts(docs_df, classes, mean_chars=10)["text"].to_pylist()
    assert list(map(len, texts)) == [30] * 3 + [10] * 10


def test_clean_and_empty_corpora_are_unchanged(spark):
    rng = random.Random(9)
    for rows in ([(n, generate_prose(rng, n % 12 + 1)) for n in range(150)], []):
        docs_df = make_documents(spark, rows)
        result = QualityClassifier.fit(docs_df).drop_rejected(docs_df)
        assert_rows(result, rows, "doc_id", "text")


def test_sample_predictions_match_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scored_df = score_quality(spark, sample_dir).join(labels_df, "doc_id")
    keep_rates = dict(
        to_sorted_tuples(
            scored_df.groupBy("quality").agg(F.avg(F.col("keep").cast("int")))
        )
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05
