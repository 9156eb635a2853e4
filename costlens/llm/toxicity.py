"""Toxicity scoring with a subsequence-kernel SVM trained on labelled sentences.

A sentence is a bag of short spans, mostly words, and takes the score of its most toxic span. A
document is scored from its top two, so an insult is not diluted in a long text, while a borderline
word needs supporting evidence. The kernel compares spans by their gapped subsequences, which makes
it robust to inserted and repeated letters.

Two kinds of word n-gram are also scored, each by its own SVM. Adjacent short words are concatenated
to detect insults obfuscated by splitting, and bigrams are learnt as phrases where no single word
explains the labels.
"""

from __future__ import annotations

import math
import re
import statistics
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.arrays import segment_ids, run_offsets, sigmoid
from costlens.llm.string_kernel import NystroemSVM, SubsequenceKernel
from costlens.llm.texts import TokenizedTexts, map_text, collect_training_texts
from costlens.llm.word_windows import WordNgrams

SPAN_CHARS = 24

_SPACED_LETTERS = re.compile(r" (?:\w ){2,}\w(?!\w)")
_NOISE = re.compile(r"[\W_]+")
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n")

_SPLIT_WORDS = WordNgrams(max_words=5, max_word_chars=3, separator="")
_PHRASES = WordNgrams(max_words=2, max_word_chars=SPAN_CHARS, separator=" ")

_STEM_CHARS = (4, 6)
_MIN_ODDS_RATIO = 12.0
_STRONG_EVIDENCE_THRESHOLD = 16.0
_CLEAN_MARGIN = -1.0
_LOG_ODDS_PER_MARGIN = 1.5


def _collapse_spaced_letters(text: str) -> str:
    """Lowercase ``text`` and join runs of space-separated letters."""
    return _SPACED_LETTERS.sub(
        lambda match: " " + match[0].replace(" ", ""), " " + text.lower()
    )


def _split_into_spans(word: str) -> list[str]:
    """Strip punctuation from ``word`` and split it into overlapping spans if it is too long."""
    word = word if word.isalnum() else _NOISE.sub("", word)
    if len(word) <= SPAN_CHARS:
        return [word] if word else []
    stride = SPAN_CHARS // 2
    return [word[i : i + SPAN_CHARS] for i in range(0, len(word) - stride, stride)]


def _bag_of_spans(text: str) -> set[str]:
    return set(
        chain.from_iterable(
            map(_split_into_spans, set(_collapse_spaced_letters(text).split()))
        )
    )


def _stems(span: str) -> set[str]:
    padded = f" {span} "
    ngrams = (
        padded[i : i + size]
        for size in _STEM_CHARS
        for i in range(len(padded) - size + 1)
    )
    return {padded, *ngrams}


def _log_likelihood_ratio(n_toxic: int, n_clean: int, prior: float) -> float:
    """Return the log-likelihood ratio against ``prior``, or 0 if the odds ratio is too low."""
    toxic_rate = n_toxic / (n_toxic + n_clean)
    if n_toxic * (1 - prior) < _MIN_ODDS_RATIO * n_clean * prior:
        return 0.0
    return n_toxic * math.log(toxic_rate / prior) + n_clean * math.log(
        (1 - toxic_rate) / (1 - prior) or 1
    )


def _phrase_bags(
    texts: list[str], vocabulary: list[str] | None = None
) -> list[set[str]]:
    return _PHRASES.bags(list(map(_collapse_spaced_letters, texts)), vocabulary)


def _strong_evidence_phrases(
    toxic_texts: list[str], clean_texts: list[str], prior: float
) -> list[set[str]]:
    """Return the phrases in each toxic text that meet the strong evidence threshold."""
    bags = _phrase_bags(toxic_texts)
    toxic_counts = Counter(chain.from_iterable(bags))
    candidates = [
        phrase
        for phrase, count in toxic_counts.items()
        if _log_likelihood_ratio(count, 0, prior) >= _STRONG_EVIDENCE_THRESHOLD
    ]
    clean_counts = Counter(chain.from_iterable(_phrase_bags(clean_texts, candidates)))
    strong_phrases = {
        p
        for p in candidates
        if _log_likelihood_ratio(toxic_counts[p], clean_counts[p], prior)
        >= _STRONG_EVIDENCE_THRESHOLD
    }
    return [bag & strong_phrases for bag in bags]


def _generate_hard_negatives(
    phrases: list[str],
    clean_words: list[str],
    kernel: SubsequenceKernel,
    n_neighbours: int,
) -> Iterator[str]:
    """Yield ``phrases`` with either word replaced by each of its most similar ``clean_words``."""
    tokens = sorted(set(" ".join(phrases).split()))
    nearest_idx = np.argsort(-kernel.gram(clean_words, tokens), axis=0, kind="stable")[
        :n_neighbours
    ]
    neighbours = {
        token: [clean_words[i] for i in column]
        for token, column in zip(tokens, nearest_idx.T)
    }
    for first, second in map(str.split, phrases):
        yield from (f"{word} {second}" for word in neighbours[first])
        yield from (f"{first} {word}" for word in neighbours[second])


def _extract_rationales(
    toxic_texts: list[str], clean_texts: list[str], clean: Counter[str]
) -> tuple[list[set[str]], list[set[str]]]:
    """Return the spans and phrases that best explain each toxic text, given ``clean`` span counts.

    A span's evidence is the highest log-likelihood ratio of its stems in favour of the toxic class.
    A text's rationales are its spans with strong evidence, falling back to its phrases with strong
    evidence, and then to its spans with the most evidence.
    A text with less than half the median evidence gets none, as it is probably mislabelled.
    """
    toxic_bags = list(map(_bag_of_spans, toxic_texts))
    toxic = Counter(chain.from_iterable(toxic_bags))
    prior = (toxic.total() + 1) / (toxic.total() + clean.total() + 2)
    toxic_stems = defaultdict(int)
    clean_stems = defaultdict(int)
    for spans, stem_counts in ((toxic, toxic_stems), (clean, clean_stems)):
        for span, count in spans.items():
            for stem in _stems(span):
                stem_counts[stem] += count

    evidence = {
        span: max(
            _log_likelihood_ratio(toxic_stems[stem], clean_stems[stem], prior)
            for stem in _stems(span)
        )
        for span in toxic
        if _log_likelihood_ratio(toxic[span], clean[span], prior)
    }
    candidates = [bag & evidence.keys() for bag in toxic_bags]
    thresholds = [
        min(_STRONG_EVIDENCE_THRESHOLD, max(map(evidence.get, spans), default=0))
        for spans in candidates
    ]
    unexplained = [
        text if threshold < _STRONG_EVIDENCE_THRESHOLD else ""
        for text, threshold in zip(toxic_texts, thresholds)
    ]
    phrase_rationales = _strong_evidence_phrases(unexplained, clean_texts, prior)
    thresholds = [
        _STRONG_EVIDENCE_THRESHOLD if phrases else threshold
        for phrases, threshold in zip(phrase_rationales, thresholds)
    ]
    min_evidence = statistics.median(thresholds or [0]) / 2
    span_rationales = [
        {span for span in spans if evidence[span] >= threshold >= min_evidence}
        for spans, threshold in zip(candidates, thresholds)
    ]
    return span_rationales, phrase_rationales


def _drop_near_duplicates(texts: Iterable[str], max_overlap: float) -> Iterator[str]:
    """Drop near-duplicates of earlier texts, which would inflate the evidence for all their words."""
    seen = set()
    for text in texts:
        words = text.split()
        trigrams = set(map(hash, zip(words, words[1:], words[2:])))
        if len(trigrams & seen) <= len(trigrams) * max_overlap:
            seen |= trigrams
            yield text


def label_sentences(
    toxic_texts: list[str], clean_texts: list[str], max_overlap: float = 0.5
) -> tuple[list[str], list[str]]:
    """Derive distinct toxic and clean sentences from document-level labels.

    All sentences of a clean text are clean. In a toxic text, sentences containing a rationale are
    toxic and the rest stay unlabelled. A toxic text that shares more than ``max_overlap`` of its
    word trigrams with earlier ones is skipped; a value of 1 keeps every text.
    """
    toxic_texts = list(_drop_near_duplicates(toxic_texts, max_overlap))
    clean_counts = Counter(chain.from_iterable(map(_bag_of_spans, clean_texts)))
    toxic_sentences = {
        sentence
        for text, spans, phrases in zip(
            toxic_texts, *_extract_rationales(toxic_texts, clean_texts, clean_counts)
        )
        for sentence in _SENTENCE_END.split(text)
        if spans & _bag_of_spans(sentence)
        or (phrases and phrases & _phrase_bags([sentence])[0])
    }
    return sorted(toxic_sentences), sorted(
        set(chain.from_iterable(map(_SENTENCE_END.split, clean_texts)))
    )


@dataclass(frozen=True)
class ToxicityClassifier:
    """Scores texts by the SVM margins of their spans and word n-grams.

    Attributes:
        machine: The SVM that scores single words.
        window_machines: The SVM for each kind of word n-gram that had positive training examples.
    """

    machine: NystroemSVM
    window_machines: Mapping[WordNgrams, NystroemSVM] = field(default_factory=dict)

    @classmethod
    def fit_sentences(
        cls,
        toxic: list[str],
        clean: list[str],
        kernel: SubsequenceKernel = SubsequenceKernel(),
        landmarks: int = 512,
        cost: float = 4.0,
        mining_rounds: int = 3,
        mined_per_round: int = 1000,
        max_window_sentences: int = 50_000,
        lookalikes_per_word: int = 16,
    ) -> ToxicityClassifier:
        """Train on labelled sentences. If either class is empty, every text is predicted clean.

        Positives are the rationales of the ``toxic`` sentences, with target margins that grow with
        their odds of being toxic; negatives are the spans of the ``clean`` ones. Each of the
        ``mining_rounds`` adds the ``mined_per_round`` hardest negatives for the previous SVM. The
        ``landmarks`` are the most frequent rationales and the hardest negatives.

        The n-gram SVMs are trained the same way, against n-grams from at most
        ``max_window_sentences`` evenly sampled clean sentences. So that known words are not
        mistaken for obfuscations, further negatives are generated by replacing either word of a
        landmark phrase with each of the ``lookalikes_per_word`` most similar words in that sample.
        """

        def fit_svm(
            toxic_counts: Counter[str], clean_counts: Counter[str]
        ) -> NystroemSVM:
            positives = _sort_by_frequency(toxic_counts)
            negatives = sorted(clean_counts)
            if not positives or not negatives:
                return NystroemSVM.constant(kernel, _CLEAN_MARGIN)
            odds = [
                toxic_counts[span] / (clean_counts[span] + 1) + 2 for span in positives
            ]
            positive_targets = np.log(odds) / _LOG_ODDS_PER_MARGIN
            svm = None
            is_mined = np.zeros(len(negatives), bool)
            for _ in range(mining_rounds):
                hardness = (
                    svm.margins(negatives)
                    if svm
                    else [clean_counts[s] for s in negatives]
                )
                hardest_first = np.argsort(hardness, kind="stable")[::-1]
                is_mined[hardest_first[:mined_per_round]] = True
                hard_negatives = [
                    negatives[i] for i in hardest_first[is_mined[hardest_first]]
                ]
                targets = np.append(
                    positive_targets, [_CLEAN_MARGIN] * len(hard_negatives)
                )
                costs = cost * np.sqrt(
                    [
                        *map(toxic_counts.get, positives),
                        *map(clean_counts.get, hard_negatives),
                    ]
                )
                landmark_spans = (positives[: landmarks // 2] + hard_negatives)[
                    :landmarks
                ]
                svm = NystroemSVM.fit(
                    kernel, positives + hard_negatives, targets, costs, landmark_spans
                )
            return svm

        clean_spans = Counter(chain.from_iterable(map(_bag_of_spans, clean)))
        rationales = _extract_rationales(toxic, clean, clean_spans)
        toxic_spans, toxic_phrases = (
            Counter(chain.from_iterable(bags)) for bags in rationales
        )
        clean_sample = list(
            map(
                _collapse_spaced_letters,
                clean[:: len(clean) // max_window_sentences + 1],
            )
        )
        clean_ngrams = Counter(chain.from_iterable(_SPLIT_WORDS.bags(clean_sample)))
        ngram_svms = (
            {_SPLIT_WORDS: fit_svm(toxic_spans, clean_spans + clean_ngrams)}
            if toxic_spans
            else {}
        )
        if toxic_phrases:
            clean_phrases = Counter(chain.from_iterable(_PHRASES.bags(clean_sample)))
            clean_words = sorted(
                set(chain.from_iterable(map(_bag_of_spans, clean_sample)))
            )
            top_phrases = _sort_by_frequency(toxic_phrases)[: landmarks // 2 + 1]
            synthetic_negatives = _generate_hard_negatives(
                top_phrases, clean_words, kernel, lookalikes_per_word
            )
            clean_phrases.update(set(synthetic_negatives) - toxic_phrases.keys())
            ngram_svms[_PHRASES] = fit_svm(toxic_phrases, clean_phrases)
        return cls(fit_svm(toxic_spans, clean_spans), ngram_svms)

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_toxic: int = 600,
        max_clean: int = 2400,
        mean_example_chars: int = 20_000,
        max_overlap: float = 0.5,
        **fit_kwargs: Any,
    ) -> ToxicityClassifier:
        """Train on sentences from a sample of documents, using the ``toxic`` column of ``labels``.

        The sample has at most ``max_toxic`` toxic and ``max_clean`` clean documents of any length.
        Each class has a total budget of its limit times ``mean_example_chars`` characters.
        Null labels and labels without a document are ignored. An id with both labels is toxic.

        Args:
            max_overlap: Near-duplicate threshold for toxic texts; see :func:`label_sentences`.
            fit_kwargs: Kernel, landmark and negative mining settings for :meth:`fit_sentences`.

        Raises:
            ValueError: if a class has labelled documents but none of those sampled fits its budget.
        """
        doc_id = F.col("doc_id").cast("long")
        is_toxic = F.col("toxic").cast("boolean")
        labelled_df = labels.groupBy(doc_id.alias("doc_id")).agg(
            F.max(is_toxic).alias("toxic")
        )
        labelled_df = labelled_df.join(documents.select(doc_id), "doc_id", "semi")
        classes = {
            "toxic": (labelled_df.filter(is_toxic), max_toxic),
            "clean": (labelled_df.filter(~is_toxic), max_clean),
        }
        texts_by_label = {True: [], False: []}
        for example in collect_training_texts(
            documents, classes, mean_example_chars
        ).to_pylist():
            texts_by_label[example["toxic"]].append(example["text"])
        sentences = label_sentences(
            texts_by_label[True], texts_by_label[False], max_overlap
        )
        return cls.fit_sentences(*sentences, **fit_kwargs)

    def scores(self, texts: pa.Array) -> pa.Array:
        """Score each text from 0 to 1, giving its second most toxic word half weight."""
        words = TokenizedTexts.of(
            pa.array(map(_collapse_spaced_letters, texts.to_pylist()), pa.string())
        )
        spans = list(
            map(_split_into_spans, words.vocabulary.to_numpy(zero_copy_only=False))
        )
        margins = self.machine.margins(list(chain.from_iterable(spans)))
        margins = _max_margins(margins, np.fromiter(map(len, spans), np.int64))[
            words.codes
        ]
        top_margins = _max_margins(margins, words.counts)
        text_idx = segment_ids(words.counts)
        top_idx = np.flatnonzero(margins == top_margins[text_idx])
        margins[top_idx[run_offsets(text_idx[top_idx])[:-1]]] = _CLEAN_MARGIN
        second_margins = _max_margins(margins, words.counts)
        # An n-gram overlaps its words, so to avoid double counting it only updates the top margin.
        for extractor, svm in self.window_machines.items():
            for text_idx, ngrams in extractor.of(words):
                ngrams = ngrams.dictionary_encode()
                margins = svm.margins(ngrams.dictionary.to_numpy(zero_copy_only=False))
                np.maximum.at(top_margins, text_idx, margins[ngrams.indices.to_numpy()])
        return pa.array(
            sigmoid(_LOG_ODDS_PER_MARGIN * (top_margins + second_margins / 2))
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, full-text ``score`` and ``predicted`` (1 if score >= 0.5).

        Null or blank texts score as clean. Rows are scored independently, regardless of id, and
        other columns are ignored. An empty input returns no rows.
        """
        scored_df = documents.select(
            "doc_id", map_text(self.scores, "double").alias("score")
        )
        return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _sort_by_frequency(counts: Counter[str]) -> list[str]:
    return sorted(counts, key=lambda span: (-counts[span], span))


def _max_margins(margins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    maxima = np.full(len(counts), _CLEAN_MARGIN)
    np.maximum.at(maxima, segment_ids(counts), margins)
    return maxima
