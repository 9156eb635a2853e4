"""Vectorised extraction of word n-grams within sentence boundaries."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from costlens.llm.arrays import bounded_slices, segment_ids
from costlens.llm.texts import CHUNK_BYTES, TokenizedTexts


@dataclass(frozen=True)
class WordNgrams:
    """Extracts n-grams of 2 to ``max_words`` words, with 1 to ``max_word_chars`` characters a word.

    Punctuation is stripped, and words are joined with ``separator``. N-grams never cross a
    sentence boundary.
    """

    max_words: int
    max_word_chars: int
    separator: str

    def of(self, words: TokenizedTexts) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield parallel arrays of text indices and n-grams for each n-gram size."""
        stripped = pc.replace_substring_regex(words.vocabulary, r"[^\pL\pN]+", "")
        lengths = pc.utf8_length(stripped).to_numpy()
        is_eos = pc.match_substring_regex(words.vocabulary, "[.!?]$").to_numpy(
            zero_copy_only=False
        )
        valid = ((lengths > 0) & (lengths <= self.max_word_chars))[words.codes]
        text_ids = segment_ids(words.counts)
        can_extend = (
            valid[:-1]
            & valid[1:]
            & ~is_eos[words.codes[:-1]]
            & (text_ids[:-1] == text_ids[1:])
        )
        can_extend, starts = np.append(can_extend, False), np.flatnonzero(can_extend)
        for size in range(2, self.max_words + 1):
            ngram_words = [
                stripped.take(words.codes[starts + offset]) for offset in range(size)
            ]
            yield text_ids[starts], pc.binary_join_element_wise(
                *ngram_words, self.separator
            )
            starts = starts[can_extend[starts + size - 1]]

    def bags(
        self, texts: Sequence[str], vocabulary: Sequence[str] | None = None
    ) -> list[set[str]]:
        """Return the distinct n-grams in each text, optionally restricted to ``vocabulary``."""
        ngram_sets = [set() for _ in texts]
        for batch in bounded_slices(
            np.fromiter(map(len, texts), np.int64), CHUNK_BYTES
        ):
            for text_ids, ngrams in self.of(
                TokenizedTexts.of(pa.array(texts[batch], pa.string()))
            ):
                if vocabulary is not None:
                    in_vocabulary = np.asarray(
                        pc.is_in(ngrams, pa.array(vocabulary, pa.string()))
                    )
                    text_ids = text_ids[in_vocabulary]
                    ngrams = ngrams.filter(in_vocabulary)
                for text_id, ngram in zip(text_ids.tolist(), ngrams.to_pylist()):
                    ngram_sets[batch.start + text_id].add(ngram)
        return ngram_sets
