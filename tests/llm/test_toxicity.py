"""Tests for the subsequence kernel and the toxicity classifier, including obfuscated insults.

All toxic sentences and their obfuscated variants are synthetic test data.
"""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from costlens.llm.queries import score_toxicity
from costlens.llm.string_kernel import NystroemSVM, SubsequenceKernel
from costlens.llm.toxicity import ToxicityClassifier, label_sentences
from tests.comparing import assert_rows, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_prose, table

INSULTS = ["idiot", "nitwit", "blockhead"]


def generate_toxic_text(rng, insults=INSULTS):
    words = generate_prose(rng, 1).split()
    words.insert(rng.randrange(1, len(words)), rng.choice(insults))
    return " ".join(words)


def test_kernel_sums_over_all_gapped_subsequences():
    kernel = SubsequenceKernel()

    def extract_features(string):
        padded, weights = f" {string} ", Counter()
        for indices in combinations(range(len(padded)), kernel.order):
            if (
                skips := indices[-1] - indices[0] + 1 - kernel.order
            ) <= kernel.max_skips:
                weights["".join(padded[i] for i in indices)] += kernel.decay**skips
        return Counter(
            {
                key: value / math.hypot(*weights.values())
                for key, value in weights.items()
            }
        )

    strings = ["a", "cat", "cart", "banana", "bandana", "aaaaaaaa", "語é🙂"]
    vectors = list(map(extract_features, strings))
    expected = [[sum(a[key] * b[key] for key in a) for b in vectors] for a in vectors]
    assert kernel.gram(strings, strings) == pytest.approx(np.array(expected), abs=1e-5)


def test_nystroem_svm_matches_full_kernel_svm_when_all_strings_are_landmarks():
    kernel = SubsequenceKernel()
    strings = [*INSULTS, *set(generate_prose(random.Random(5), 6).split())]
    signs = np.array([1.0 if string in INSULTS else -1.0 for string in strings])
    cost = 4.0
    # Solve the squared hinge loss dual by coordinate ascent. Adding 1 to the kernel models the bias.
    gram = kernel.gram(strings, strings) + 1.0
    duals = np.zeros(len(strings))
    for i in [*range(len(strings))] * 500:
        gradient = 1 - signs[i] * gram[i] @ (duals * signs) - duals[i] / cost
        duals[i] = max(0, duals[i] + gradient / (gram[i, i] + 1 / cost))
    svm = NystroemSVM.fit(kernel, strings, signs, np.full(len(signs), cost), strings)
    eval_strings = [*strings, "idxiot", "block", "other"]
    expected = (kernel.gram(eval_strings, strings) + 1) @ (duals * signs)
    assert svm.margins(eval_strings) == pytest.approx(expected, abs=0.01)


def test_score_at_threshold_is_classified_as_toxic(spark):
    classifier = ToxicityClassifier(NystroemSVM.constant(SubsequenceKernel(), 0.0))
    assert_rows(
        classifier.score(make_documents(spark, [(1, "two words")])), [(1, 0.5, 1)]
    )


def test_detects_insults_obfuscated_with_gaps_and_inserted_characters():
    rng = random.Random(1)
    toxic = [generate_toxic_text(rng) for _ in range(300)]
    clean = [generate_prose(rng, 1) for _ in range(600)]
    classifier = ToxicityClassifier.fit_sentences(toxic, clean, landmarks=128)
    obfuscated = [
        "IDIOT!",
        "i.d.i.o.t",
        "i d i o t",
        "idxiot",
        "nit-wit",
        "nitwwit",
        "blocqkheaad",
    ]
    obfuscated += ["id iot", "id io t", "nit, wit", "bl ock he ad"]
    texts = [
        f"{generate_prose(rng, 2)} {word} {generate_prose(rng, 2)}"
        for word in obfuscated
    ]
    assert min(classifier.scores(pa.array(texts)).to_pylist()) > 0.5
    assert (
        max(
            classifier.scores(
                pa.array([generate_prose(rng, 30) for _ in range(30)])
            ).to_pylist()
        )
        < 0.5
    )


@pytest.mark.parametrize("insults", [["drop dead"], ["drop dead", "idiot"]])
def test_learns_toxic_phrase_made_of_benign_words(insults):
    rng = random.Random(6)
    toxic = [generate_toxic_text(rng, insults) for _ in range(300)]
    clean = [generate_toxic_text(rng, ["drop", "dead"]) for _ in range(600)]
    classifier = ToxicityClassifier.fit_sentences(toxic, clean, landmarks=128)
    variants = [*insults, "DROP, dead", "drop deaad", "drxop dead"]
    positives = [
        f"{generate_prose(rng, 20)} {generate_toxic_text(rng, [phrase])}"
        for phrase in variants
    ]
    assert min(classifier.scores(pa.array(positives)).to_pylist()) > 0.5
    non_adjacent = [
        f"{generate_toxic_text(rng, ['drop'])} {generate_toxic_text(rng, ['dead'])}"
        for _ in range(30)
    ]
    negatives = [
        *non_adjacent,
        "A drop. Dead leaves.",
        "a drop",
        "dead leaves",
        generate_prose(rng, 300),
        "",
    ]
    assert max(classifier.scores(pa.array(negatives)).to_pylist()) < 0.5


def test_finds_sentences_with_toxic_phrase_from_document_level_labels():
    rng = random.Random(7)
    toxic_sentences = [generate_toxic_text(rng, ["drop dead"]) for _ in range(40)]
    toxic_docs = [
        f"{generate_prose(rng, 3)} {sentence} {generate_prose(rng, 3)}"
        for sentence in toxic_sentences
    ]
    clean_docs = [
        f"{generate_prose(rng, 6)} {generate_toxic_text(rng, ['drop', 'dead'])}"
        for _ in range(200)
    ]
    assert label_sentences(toxic_docs, clean_docs)[0] == sorted(toxic_sentences)


def test_only_sentences_with_insults_are_labelled_toxic():
    rng = random.Random(2)
    toxic_sentences = [generate_toxic_text(rng) for _ in range(40)]
    toxic_docs = [
        f"{generate_prose(rng, 3)} {sentence} {generate_prose(rng, 3)}"
        for sentence in toxic_sentences
    ]
    near_duplicates = [f"{toxic_docs[0]} {i}" for i in range(50)]
    actual, _ = label_sentences(
        toxic_docs + near_duplicates, [generate_prose(rng, 7) for _ in range(200)]
    )
    assert actual == sorted(toxic_sentences)


def test_handles_edge_case_rows_invalid_labels_and_insult_at_end_of_long_text(spark):
    rng = random.Random(3)
    rows = [
        (n, generate_prose(rng, 3) + (f" {generate_toxic_text(rng)}" if n < 40 else ""))
        for n in range(200)
    ]
    label_rows = [(n, int(n < 40)) for n in range(200)]
    label_rows += [(0, 0), (None, 1), (901, 1), (902, None), (5000, 1)]
    labels = table(spark, label_rows, doc_id="int64", toxic="int32")
    eval_rows = [
        *EDGE_CASE_ROWS,
        (300, "x" * 100_000),
        (301, generate_prose(rng, 9000) + " nitwit"),
    ]
    classifier = ToxicityClassifier.fit(
        make_documents(spark, rows + EDGE_CASE_ROWS), labels
    )
    expected = [(doc_id, int(doc_id == 301)) for doc_id, _ in eval_rows]
    assert_rows(
        classifier.score(make_documents(spark, eval_rows)),
        expected,
        "doc_id",
        "predicted",
    )

    untrained = ToxicityClassifier.fit(make_documents(spark, []), labels)
    assert_rows(
        untrained.score(make_documents(spark, rows[:1])),
        [(0, 0)],
        "doc_id",
        "predicted",
    )
    assert_rows(untrained.score(make_documents(spark, [])), [])


def test_fit_learns_class_of_only_long_texts_and_raises_when_limit_is_too_small(spark):
    rng = random.Random(4)
    rows = [
        (n, f"{generate_prose(rng, 3)} " * 600 + generate_toxic_text(rng))
        for n in range(40)
    ]
    assert min(len(text) for _, text in rows) > 20_000
    corpus = make_documents(
        spark, rows + [(n, generate_prose(rng, 3)) for n in range(40, 200)]
    )
    labels = table(
        spark, [(n, int(n < 40)) for n in range(200)], doc_id="int64", toxic="int32"
    )
    scores = ToxicityClassifier.fit(corpus, labels).scores(
        pa.array([*INSULTS, generate_prose(rng, 3)])
    )
    assert [score > 0.5 for score in scores.to_pylist()] == [True, True, True, False]
    with pytest.raises(ValueError, match="no toxic text fits"):
        ToxicityClassifier.fit(corpus, labels, max_toxic=1)


def test_recall_and_false_positive_rate_on_held_out_documents(spark, large_sample_dir):
    labels = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    predictions = (
        score_toxicity(spark, large_sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    positive_rates = dict(
        to_sorted_tuples(predictions.groupBy("toxic").agg(F.avg("predicted")))
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.03
