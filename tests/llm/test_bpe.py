"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import hashlib
import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from costlens.llm import bpe
from costlens.llm.queries import TOKENIZER_FILE, read_vocabulary, compute_token_digests
from costlens.llm.word_splitting import build_word_splitter
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_prose

TEXT_FRAGMENTS = [
    *"a1 \n\t'-=é語🙂\x00\x1c\x85\xa0\u0301²",
    "'s",
    "'ll",
    "aa",
    "the",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}")


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=150, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_edge_case_texts_match_reference_ids_and_round_trip(vocabulary, library, texts):
    encoded = vocabulary.encode(texts)
    assert encoded.to_pylist() == [
        encode_with_reference(library, text) for text in texts
    ]
    assert vocabulary.decode(encoded).to_pylist() == texts


def test_repeated_symbols_merge_left_to_right(vocabulary, library):
    texts = [symbol * count for symbol in "a0-=. " for count in (*range(1, 70), 20_001)]
    assert vocabulary.encode(texts).to_pylist() == [
        encode_with_reference(library, text) for text in texts
    ]


def test_pre_tokenization_matches_reference_for_all_assigned_characters(
    vocabulary, library
):
    assigned_chars = regex.findall(
        r"[^\p{Cn}\p{Cs}\p{Co}]", "".join(map(chr, range(0x110000)))
    )
    split = build_word_splitter()
    for offset in range(0, len(assigned_chars), 500):
        text = "".join(
            f"a{character}1{character}'s"
            for character in assigned_chars[offset : offset + 500]
        )
        spans = (span for _, span in library.pre_tokenizer.pre_tokenize_str(text))
        assert split(text) == [text[start:end] for start, end in spans]
    text = "it\U000323b0's"
    assert vocabulary.encode([text]).to_pylist() == [
        encode_with_reference(library, text)
    ]


def test_edge_case_rows_and_long_text_round_trip(spark, vocabulary, library):
    rows = [*EDGE_CASE_ROWS, (1, generate_prose(random.Random(1), 5000))]
    encoded_df = bpe.encode(make_documents(spark, rows), vocabulary)
    expected = [(doc_id, encode_with_reference(library, text)) for doc_id, text in rows]
    assert_rows(encoded_df, [(doc_id, len(ids), ids) for doc_id, ids in expected])
    assert_rows(
        bpe.decode(encoded_df, vocabulary),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert_rows(bpe.encode(make_documents(spark, []), vocabulary), [])


def test_decode_handles_unknown_ids_and_truncated_utf8(spark, vocabulary, library):
    truncated_ids = encode_with_reference(library, "語")[:1]
    rows = [
        (1, None),
        (2, [None, -1, 10**6, *encode_with_reference(library, "ok")]),
        (3, truncated_ids),
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    assert_rows(
        bpe.decode(encoded_df, vocabulary),
        [(1, ""), (2, "ok"), (3, library.decode(truncated_ids))],
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.read(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_sample_digests_match_reference(spark, sample_dir, library):
    expected = []
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = encode_with_reference(library, row["text"])
        payloads = np.array(ids, "<u4").tobytes(), library.decode(ids, False).encode()
        digests = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows(compute_token_digests(spark, sample_dir), expected)
