"""Tests that word-cached and tree-merged encoding exactly match the tokenizers library's encoding of the full text."""

import hashlib
import operator
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from buyodds.llm import bpe, jobs, tokenizer
from buyodds.llm.tokenizer import Encoder, TokenizerFile, tokenizer_path
from buyodds.runtime import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_sentences
from tests.support import run_sql, to_sorted_tuples

# Fragments whose encoding depends on the surrounding text.
FRAGMENTS = [
    *"aeslt'  \n\n\t.,!01é漢🙂\u00a0\u0085\u2003\u0301İΣ",
    "'re",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
    "|>",
]
repeated_fragments = st.builds(
    operator.mul, st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 1, 2, 3, 70])
)
edge_case_texts = st.lists(repeated_fragments, max_size=60).map("".join)
hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@cache
def library(name: str = jobs.BYTE_LEVEL_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def encoder(name: str = jobs.BYTE_LEVEL_TOKENIZER) -> Encoder:
    return Encoder(TokenizerFile.read(tokenizer_path(name)))


@cache
def spellings() -> bpe.TokenByteTable:
    return bpe.TokenByteTable(
        TokenizerFile.read(tokenizer_path(jobs.BYTE_LEVEL_TOKENIZER))
    )


def reference_token_ids(
    text: str | None, name: str = jobs.BYTE_LEVEL_TOKENIZER
) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def encode_with_tree_merge(text: str, leaf_chars: int) -> list[int]:
    chunk_encodings = [
        encoder().encode_text(chunk)
        for chunk in bpe.split_into_chunks(text, leaf_chars)
    ]
    return bpe.merge_chunk_encodings(chunk_encodings, encoder(), spellings()).tolist()


@pytest.mark.parametrize("name", [jobs.BYTE_LEVEL_TOKENIZER, jobs.WORD_LEVEL_TOKENIZER])
@hypothesis_settings
@given(texts=st.lists(edge_case_texts, max_size=4))
def test_cached_encoding_matches_reference(name, texts):
    assert encoder(name).encode(pa.array(texts, pa.string())).to_pylist() == [
        reference_token_ids(text, name) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_BYTES", 2000)
    for text in (random_sentences(100, seed, vocabulary=300) for seed in range(10)):
        assert encoder().encode(pa.array([text])).to_pylist() == [
            reference_token_ids(text)
        ]


@hypothesis_settings
@given(edge_case_texts, st.integers(5, 300))
def test_tree_merge_matches_reference(text, leaf_chars):
    assert encode_with_tree_merge(text, leaf_chars) == reference_token_ids(text)


@pytest.mark.parametrize(
    "unit", ["a", "=", "\n", " ", "01", "🙂", "'s", "<|endoftext|>"]
)
def test_merge_window_expands_over_long_repeated_runs(unit):
    text = f"x {unit * 3001} y"
    assert encode_with_tree_merge(text, 700) == reference_token_ids(text)


def test_round_trip_preserves_edge_case_rows(spark):
    path = tokenizer_path(jobs.BYTE_LEVEL_TOKENIZER)
    long_text = random_sentences(30_000, 1)
    rows = [
        (None, "a" * 999),
        (None, "b" * 999),
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (20, long_text),
        (20, "z"),
    ]
    encoded_df = bpe.encode(make_documents_df(spark, rows), path, leaf_chars=500)
    actual = to_sorted_tuples(
        encoded_df.select("doc_id", bpe.decode(spark, "token_ids", path), "token_ids")
    )
    assert actual == [
        (doc_id, text or "", reference_token_ids(text)) for doc_id, text in rows
    ]
    assert bpe.encode(make_documents_df(spark, []), path).isEmpty()


def test_decode_matches_reference_for_arbitrary_ids(spark):
    rng = np.random.default_rng(0)
    id_lists = [
        [50256, 99_999],
        *(
            rng.integers(vocab_size, size=9).tolist()
            for vocab_size in [300, 50257] * 40
        ),
    ]
    ids_df = create_small_dataframe(
        spark, enumerate([None, [], [None, -1], *id_lists]), "n int, ids array<int>"
    )
    decoded_df = ids_df.select(
        "n", bpe.decode(spark, "ids", tokenizer_path(jobs.BYTE_LEVEL_TOKENIZER))
    )
    expected = [
        "",
        "",
        "",
        *library().decode_batch(id_lists, skip_special_tokens=False),
    ]
    assert [text for _, text in to_sorted_tuples(decoded_df)] == expected


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            make_documents_df(spark, []), tokenizer_path(jobs.WORD_LEVEL_TOKENIZER)
        )


def test_job_matches_reference(spark, tiny_data):
    expected = [
        (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (np.array(ids, "<u4"), text.encode())
            ),
        )
        for doc_id, text in to_sorted_tuples(
            run_sql(tiny_data, "SELECT doc_id, text FROM documents")
        )
        for ids in [reference_token_ids(text)]
    ]
    assert to_sorted_tuples(jobs.bpe_round_trip(spark, tiny_data)) == expected
