"""Check batched word n-gram extraction against a per-text reference implementation."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from costlens.llm.word_windows import WordNgrams

TEXTS = st.lists(st.text("aé語  \n.,", max_size=40), max_size=5)


def reference_word_windows(text, max_words, max_word_chars):
    ngrams = set()
    for sentence in re.split(r"(?<=[.!?])\s", text):
        words = [re.sub(r"\W", "", word) for word in sentence.split()]
        for size in range(2, max_words + 1):
            spans = (words[i : i + size] for i in range(len(words) - size + 1))
            ngrams |= {
                "+".join(span)
                for span in spans
                if all(0 < len(w) <= max_word_chars for w in span)
            }
    return ngrams


@settings(deadline=None, derandomize=True)
@given(TEXTS, st.integers(2, 4), st.integers(1, 4))
def test_ngrams_do_not_cross_sentence_or_text_boundaries(
    texts, max_words, max_word_chars
):
    extractor = WordNgrams(max_words, max_word_chars, "+")
    expected = [
        reference_word_windows(text, max_words, max_word_chars) for text in texts
    ]
    assert extractor.bags(texts) == expected
    assert extractor.bags(texts, ["a+a", "é+a"]) == [
        bag & {"a+a", "é+a"} for bag in expected
    ]
