"""Test cross-tokenizer alignment against both libraries' full-text encodings and a brute-force reference."""

import hashlib
import re
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from buyodds.llm import jobs
from buyodds.llm.alignment import (
    OUTPUT_TYPES,
    Aligner,
    count_token_pairs,
    with_link_support,
)
from buyodds.llm.merge_path import find_diagonal_intersections, find_overlaps
from buyodds.llm.tokenizer import tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_sentences
from tests.support import get_physical_plan, to_sorted_tuples

TOKENIZER_PATHS = tokenizer_path(jobs.BYTE_LEVEL_TOKENIZER), tokenizer_path(
    jobs.PIECE_TOKENIZER
)
# Synthetic texts with special token literals and the U+2581 marker, which SentencePiece treats as a space.
TRICKY_TEXTS = (
    " ",
    "end ",
    "  two  spaces   ",
    "a<|endoftext|>b <s> </s> <unk> <0x41>",
    "low▁bar",
    "it's 12345\n\n",
)


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    byte_tokenizer = Tokenizer.from_file(TOKENIZER_PATHS[0])
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(model_file=TOKENIZER_PATHS[1])


@pytest.fixture(scope="module")
def aligner():
    return Aligner.read(*TOKENIZER_PATHS)


@pytest.fixture(scope="module")
def encoders(aligner):
    return aligner.a.encoder(), aligner.b.encoder()


def reference_alignment(text: str | None) -> dict:
    """Compute all expected aligner outputs from the pair of tokens covering each byte."""
    byte_tokenizer, sp_tokenizer = libraries()
    a_encoding, b_ids = byte_tokenizer.encode(
        f" {text}", add_special_tokens=False
    ), sp_tokenizer.encode(text or "")
    b_bytes = [
        (
            bytes([int(piece[3:5], 16)])
            if re.fullmatch("<0x[0-9A-F]{2}>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in map(sp_tokenizer.id_to_piece, b_ids)
    ]
    a_ids, a_sizes, b_sizes = (
        a_encoding.ids,
        list(map(len, a_encoding.tokens)),
        list(map(len, b_bytes)),
    )
    if not text or b"".join(b_bytes) != f" {text}".encode():
        a_ids = b_ids = a_sizes = b_sizes = []
    byte_to_token = (
        [index for index, size in enumerate(sizes) for _ in range(size)]
        for sizes in (a_sizes, b_sizes)
    )
    links = sorted(set(zip(*byte_to_token, strict=True)))
    a_ends, b_ends = (
        {end: index for index, end in enumerate(accumulate(sizes), 1)}
        for sizes in (a_sizes, b_sizes)
    )
    groups = [(a_ends[end], b_ends[end], end) for end in a_ends if end in b_ends]
    group_tokens = (
        (a_ids[start[0] : stop[0]], b_ids[start[1] : stop[1]])
        for start, stop in pairwise([(0, 0), *groups])
    )
    pair_counts = Counter(a_ids[i] * 2**32 + b_ids[j] for i, j in links)
    return {
        **dict(
            zip(
                ("n_a", "n_b", "n_groups", "n_links"),
                map(len, (a_ids, b_ids, groups, links)),
                strict=True,
            )
        ),
        "a_ids": a_ids,
        "b_ids": b_ids,
        "links": links,
        "groups": groups,
        "group_text": ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in group_tokens
        ),
        "pairs": sorted(pair_counts),
        "pair_links": [pair_counts[pair] for pair in sorted(pair_counts)],
    }


def reference_support(alignments: list[dict]) -> list[tuple[int, int]]:
    pairs_per_doc = [
        Counter(dict(zip(alignment["pairs"], alignment["pair_links"], strict=True)))
        for alignment in alignments
    ]
    counts = Counter(pair for pairs in pairs_per_doc for pair in pairs.elements())
    max_counts = Counter()
    for pair, count in counts.items():
        max_counts[pair % 2**32] = max(max_counts[pair % 2**32], count)
    return [
        (
            sum(counts[pair] == max_counts[pair % 2**32] for pair in pairs.elements()),
            sum(map(counts.get, pairs.elements())),
        )
        for pairs in pairs_per_doc
    ]


@given(st.sets(st.integers(1, 39)), st.sets(st.integers(1, 39)), st.integers(1, 12))
def test_finds_all_overlaps_and_groups_for_any_chunk_size(
    a_boundaries, b_boundaries, chunk_size
):
    a_ends, b_ends = (
        np.array(sorted({*boundaries, 40}))
        for boundaries in (a_boundaries, b_boundaries)
    )
    merged = sorted([(end, "a") for end in a_ends] + [(end, "b") for end in b_ends])
    a_prefix_counts = [0, *accumulate(side == "a" for _, side in merged)]
    assert (
        find_diagonal_intersections(a_ends, b_ends, np.arange(len(merged) + 1)).tolist()
        == a_prefix_counts
    )
    expected = [
        (i, j, sum(boundary <= a_start for boundary in a_boundaries & b_boundaries))
        for i, (a_start, a_end) in enumerate(pairwise([0, *a_ends]))
        for j, (b_start, b_end) in enumerate(pairwise([0, *b_ends]))
        if a_start < b_end and b_start < a_end
    ]
    actual = find_overlaps(a_ends, b_ends, chunk_size)
    assert list(zip(actual.a, actual.b, actual.group, strict=True)) == expected


FRAGMENTS = st.sampled_from(
    [
        " ",
        "   ",
        "\n",
        "\t",
        "the",
        "É",
        "日本",
        "🙂",
        "'s",
        "12",
        ".",
        "<s>",
        " ",
        "\x00",
    ]
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(FRAGMENTS, min_size=1, max_size=12).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoders, texts):
    byte_tokenizer, sp_tokenizer = libraries()
    expected = [
        byte_tokenizer.encode(f" {text}", add_special_tokens=False).ids
        for text in texts
    ]
    assert encoders[0](pa.array(texts)).to_pylist() == expected
    assert encoders[1](pa.array(texts)).to_pylist() == [
        sp_tokenizer.encode(text) for text in texts
    ]


def test_outputs_match_reference_on_edge_case_and_long_texts(spark, aligner):
    texts = [*EDGE_CASE_TEXTS, *TRICKY_TEXTS, random_sentences(40_000, 1), "ab" * 3000]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    aligned_df = aligner.align(docs_df, list(OUTPUT_TYPES))
    assert get_physical_plan(aligned_df).count("Exchange") == get_physical_plan(
        docs_df
    ).count("Exchange")
    actual = [row.asDict() for row in sorted(aligned_df.collect())]
    assert actual == [
        {"doc_id": doc_id} | reference_alignment(text)
        for doc_id, text in enumerate(texts)
    ]
    assert [texts[row["doc_id"]] for row in actual if not row["n_links"]] == [
        None,
        "",
        "low▁bar",
    ]


@pytest.mark.parametrize("broadcast_pairs", [0, 20, 10_000])
def test_link_support_is_independent_of_broadcast_limit(
    spark, aligner, broadcast_pairs
):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *(random_sentences(60, seed, 200) for seed in range(6))]
        ),
        *[(None, random_sentences(9, 1))] * 3,
    ]
    aligned_df = aligner.align(
        make_documents_df(spark, rows), ["pairs", "pair_links"]
    ).selectExpr("*", "'kept' AS row")
    support = reference_support([reference_alignment(text) for _, text in rows])
    expected = [
        (doc_id, "kept", *doc_support)
        for (doc_id, _), doc_support in zip(rows, support, strict=True)
    ]
    assert Counter(
        to_sorted_tuples(with_link_support(aligned_df, broadcast_pairs))
    ) == Counter(expected)


def test_tied_pairs_for_b_id_are_all_marked_best(spark, aligner):
    counts = count_token_pairs(
        aligner.align(make_documents_df(spark, [(1, "über")]), ["pairs", "pair_links"])
    ).collect()
    assert len(counts) > len({row.b_id for row in counts}) and {
        row[-2:] for row in counts
    } == {(1, True)}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_tokens(spark, aligner, rows):
    aligned_df = aligner.align(make_documents_df(spark, rows), list(OUTPUT_TYPES))
    assert to_sorted_tuples(with_link_support(aligned_df)) == [
        (doc_id, 0, 0, 0, 0, [], [], [], [], "", 0, 0) for doc_id, _ in rows
    ]


def test_rejects_unknown_outputs_and_lossy_tokenizers(spark, aligner):
    with pytest.raises(ValueError, match="Unknown output"):
        aligner.align(make_documents_df(spark, []), ["ids"])
    with pytest.raises(ValueError, match="byte-level"):
        Aligner.read(tokenizer_path(jobs.WORD_LEVEL_TOKENIZER), TOKENIZER_PATHS[1])


def test_alignment_job_matches_reference(spark, tiny_data):
    docs = pq.read_table(f"{tiny_data}/documents.parquet").sort_by("doc_id")
    alignments = [reference_alignment(text) for text in docs["text"].to_pylist()]
    expected = []
    for doc_id, alignment, support in zip(
        docs["doc_id"].to_pylist(),
        alignments,
        reference_support(alignments),
        strict=True,
    ):
        digest = (
            alignment["group_text"]
            and hashlib.sha256(alignment["group_text"].encode()).hexdigest()
        )
        expected.append(
            (
                doc_id,
                alignment["n_a"],
                alignment["n_b"],
                alignment["n_groups"],
                alignment["n_links"],
                *support,
                digest,
            )
        )
    assert to_sorted_tuples(jobs.tokenizer_alignment(spark, tiny_data)) == expected
