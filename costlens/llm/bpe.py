"""Byte-level BPE encoding and decoding using an index of pair occurrences.

Each partition is encoded in chunks of a few megabytes. A chunk's distinct words are concatenated
into one linked list of symbols, and an index maps each mergeable pair to its positions. Merges are
applied in ascending rank order, each at all its positions at once, and only adjacent pairs are
reindexed. No shuffle is required.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    run_offsets,
    sorted_distinct,
)
from costlens.llm.texts import (
    binary_array,
    select_id_and_text,
    iter_chunks,
    to_byte_buffer,
)
from costlens.llm.word_splitting import build_word_splitter

INDEX_BYTES = 6 << 20
_NO_SYMBOL = -1


def _bytes_to_unicode() -> list[str]:
    """Return the tokenizer-file character for each byte; visible characters map to themselves."""
    unused = count(256)
    return [
        c if c.isprintable() and c != " " else chr(next(unused))
        for c in map(chr, range(256))
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer.

    Attributes:
        byte_ids: Token id of each single byte.
        merges: The (left, right, merged) token ids of each merge, indexed by rank.
        pair_keys: Each merge's token pair packed into one integer, sorted ascending.
        pair_ranks: Merge rank of each pair key.
        spellings: Bytes of each token, plus a trailing empty entry for unknown ids.
        added: Ids of added tokens, which are never split, such as an end-of-text token.
    """

    byte_ids: np.ndarray
    merges: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    spellings: pa.Array
    added: dict[str, int]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Load a local JSON file in the format of the ``tokenizers`` library.

        Raises:
            ValueError: if the file does not describe a plain byte-level BPE tokenizer.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        ids = config["model"]["vocab"]
        characters = _bytes_to_unicode()
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64
        ).reshape(-1, 3)
        keys = merges[:, 0] << 32 | merges[:, 1]
        ranks = np.argsort(keys)

        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        to_byte = {ord(character): byte for byte, character in enumerate(characters)}
        bytes_by_id = {
            i: token.translate(to_byte).encode("latin-1") for token, i in ids.items()
        }
        bytes_by_id |= {i: content.encode() for content, i in added_tokens.items()}
        token_bytes = pa.array(
            [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 2)]
        )
        byte_ids = np.array([ids[character] for character in characters])
        return cls(byte_ids, merges, keys[ranks], ranks, token_bytes, added_tokens)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or -1 if the pair is not mergeable."""
        keys = left << 32 | right
        if not len(self.pair_keys):
            return np.full(len(keys), -1)
        indices = np.searchsorted(self.pair_keys[:-1], keys)
        return np.where(self.pair_keys[indices] == keys, self.pair_ranks[indices], -1)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        words, word_ids, text_offsets = self._split(texts)
        data, offsets = to_byte_buffer(pa.array(words, pa.string()))
        symbols = self.byte_ids[data]
        for i, word in enumerate(self.added):
            symbols[offsets[i] : offsets[i + 1]] = _NO_SYMBOL
            symbols[offsets[i]] = self.added[word]
        symbols = _PairIndex(self, symbols, offsets).merge_all()

        is_token = symbols != _NO_SYMBOL
        word_tokens = _to_list_array(
            symbols[is_token].astype(np.int32), lengths_to_offsets(is_token)[offsets]
        )
        tokens = word_tokens.take(word_ids)
        return _to_list_array(tokens.values, tokens.offsets.to_numpy()[text_offsets])

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each id list to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        ids = token_ids.flatten().to_numpy()
        unknown_id = len(self.spellings) - 1
        token_bytes = self.spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        data, offsets = to_byte_buffer(token_bytes)
        texts = binary_array(
            data, offsets[lengths_to_offsets(token_ids.value_lengths().to_numpy())]
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _split(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Pre-tokenize into distinct words (added tokens first), word ids and per-text offsets."""
        find_words = build_word_splitter()
        added_patterns = sorted(map(regex.escape, self.added), key=len, reverse=True)
        split_on_added_tokens = regex.compile(
            f"({'|'.join(added_patterns) or '(?!)'})"
        ).split
        word_to_id = defaultdict(
            count(len(self.added)).__next__, zip(self.added, count())
        )
        word_ids, offsets = [], [0]
        for text in texts:
            for part in split_on_added_tokens(text):
                words = [part] if part in self.added else find_words(part)
                word_ids += map(word_to_id.__getitem__, words)
            offsets.append(len(word_ids))
        return list(word_to_id), np.array(word_ids, np.int32), np.array(offsets)


def _to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


class _PairIndex:
    """A doubly linked list of word symbols, with mergeable pair positions indexed by rank.

    Both ends of each word link to a shared sentinel node with no symbol. Stale index entries are
    left in place and filtered out lazily when their rank is processed.
    """

    def __init__(
        self, vocabulary: Vocabulary, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        sentinel = len(symbols)
        self.vocabulary = vocabulary
        self.symbols = np.append(symbols, _NO_SYMBOL)
        self.before = np.arange(-1, sentinel)
        self.after = np.arange(1, sentinel + 2)
        self.before[offsets] = self.after[offsets - 1] = sentinel
        self.occurrences: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        self._index(np.arange(sentinel))

    def merge_all(self) -> np.ndarray:
        """Apply all merges, storing each token at the position of its first byte."""
        symbols = self.symbols
        prev_pos = self.before
        next_pos = self.after
        while self.active_ranks:
            rank = heapq.heappop(self.active_ranks)
            left, right, merged = self.vocabulary.merges[rank].tolist()
            pos = np.concatenate(self.occurrences.pop(rank))
            pos = pos[(symbols[pos] == left) & (symbols[next_pos[pos]] == right)]
            if not len(pos):
                continue
            if left == right:
                pos = self._without_overlaps(sorted_distinct(pos))
            right_pos = next_pos[pos]
            symbols[pos], symbols[right_pos] = merged, _NO_SYMBOL
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            self._index(sorted_distinct(np.concatenate([prev_pos[pos], pos])))
        return symbols[:-1]

    def _without_overlaps(self, pos: np.ndarray) -> np.ndarray:
        """Keep every other pair in a run of identical symbols, starting with the leftmost."""
        idx = np.arange(len(pos))
        overlaps = np.append(False, self.after[pos[:-1]] == pos[1:])
        return pos[(idx - np.maximum.accumulate(np.where(overlaps, 0, idx))) % 2 == 0]

    def _index(self, pos: np.ndarray) -> None:
        ranks = self.vocabulary.ranks(self.symbols[pos], self.symbols[self.after[pos]])
        entries = np.sort((ranks << 32 | pos)[ranks >= 0])
        ranks, pos = entries >> 32, entries & 0xFFFFFFFF
        offsets = run_offsets(ranks).tolist()
        for rank, start, stop in zip(
            ranks[offsets[:-1]].tolist(), offsets, offsets[1:]
        ):
            if rank not in self.occurrences:
                heapq.heappush(self.active_ranks, rank)
            self.occurrences.setdefault(rank, []).append(pos[start:stop])


def _pack_token_ids(token_ids: pa.ListArray) -> pa.Array:
    data = token_ids.values.to_numpy().astype("<u4").view(np.uint8)
    return binary_array(data, token_ids.offsets.to_numpy().astype(np.int64) * 4).cast(
        pa.binary()
    )


def encode(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens`` and ``token_ids``.

    Texts may have any length and are not truncated, and no special tokens are inserted. Null or
    empty text produces no tokens. Rows are encoded independently regardless of id, and other
    columns are ignored. Empty input produces no rows.

    Args:
        packed: Return the ids as one binary value of little-endian 32-bit integers, the format
            used by training shards, instead of as an array.
        round_trip: Also decode the ids in the same pass, into a ``decoded`` column.
    """
    schema = (
        f"doc_id long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, INDEX_BYTES):
            token_ids = vocabulary.encode(batch["text"].to_pylist())
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": token_ids.value_lengths().cast(pa.int64()),
                "token_ids": _pack_token_ids(token_ids) if packed else token_ids,
            }
            if round_trip:
                columns["decoded"] = vocabulary.decode(token_ids)
            yield pa.record_batch(columns)

    schema += ", decoded string" if round_trip else ""
    return select_id_and_text(documents_df).mapInArrow(encode_partition, schema)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` array, returning ``doc_id`` and ``text``.

    A null array decodes to an empty string. Null and unknown ids are skipped.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in bounded_slices(
                batch["token_ids"].value_lengths().to_numpy(), 1 << 20
            ):
                text = vocabulary.decode(batch["token_ids"][rows])
                yield pa.record_batch({"doc_id": batch["doc_id"][rows], "text": text})

    token_ids = F.coalesce(F.array_compact("token_ids"), F.array()).alias("token_ids")
    tokens_df = encoded_df.select(F.col("doc_id").cast("long"), token_ids)
    return tokens_df.mapInArrow(decode_partition, "doc_id long, text string")
