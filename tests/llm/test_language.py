"""Tests for language identification: output codes and n-gram features against naive references, sampling, and held-out accuracy."""

import math
import os
import random
import unicodedata
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buyodds.llm import jobs, letter_grams
from buyodds.llm.language import LanguageModel, SamplingConfig, sample_texts
from buyodds.llm.letter_grams import (
    BUCKET_BITS,
    NUM_BUCKETS,
    HASH_MULTIPLIER,
    MAX_NGRAM_LENGTH,
    LetterGrams,
)
from buyodds.llm.output_codes import Decoder, build_code_matrix, least_distance
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    run_as_stream,
)
from tests.support import to_pandas, get_physical_plan, to_sorted_tuples

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"


def generate_synthetic_text(language: int, n_words: int, seed: int) -> str:
    """Generate text in a synthetic language. All languages share an alphabet and differ only in their syllables."""
    language_rng = random.Random(language)
    text_rng = random.Random(f"{language}/{seed}")
    syllables = [
        language_rng.choice("bdfgklmnprst")
        + language_rng.choice("aeiou")
        + language_rng.choice(["", "n", "r", "s"])
        for _ in range(25)
    ]
    return " ".join(
        "".join(text_rng.choices(syllables, k=text_rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def labelled_rows():
    return [
        (doc_id, generate_synthetic_text(doc_id % 3, 60, doc_id), "abc"[doc_id % 3])
        for doc_id in range(60)
    ]


@pytest.fixture(scope="module")
def model(spark, labelled_rows):
    return LanguageModel.fit(
        make_documents_df(spark, labelled_rows, LABELLED_DOCS_SCHEMA)
    )


def plain_vector(text: str) -> dict[int, float]:
    if not any(map(str.isalpha, text)):
        return {}
    words = "".join(
        char if unicodedata.category(char)[0] in "LM" else " " for char in text.lower()
    ).split(" ")
    normalised = f" {' '.join(filter(None, words))} "
    counts = Counter()
    for start in range(len(normalised)):
        ngram_hash = 0
        for char in normalised[start : start + MAX_NGRAM_LENGTH]:
            ngram_hash = (
                ((ngram_hash ^ ngram_hash >> 15) + ord(char)) * HASH_MULTIPLIER % 2**32
            )
            counts[ngram_hash >> (32 - BUCKET_BITS)] += 1
    return {
        bucket: math.sqrt(count / counts.total()) for bucket, count in counts.items()
    }


@settings(deadline=None)
@given(
    st.lists(st.text("aB é́日1.\n", max_size=30), min_size=1, max_size=4),
    st.sampled_from([1, 5, 1000]),
)
def test_ngram_features_match_reference_for_any_window_size(texts, window_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(letter_grams, "_LETTERS_AT_ONCE", window_size)
        patch.setattr(letter_grams, "_PRODUCTS_AT_ONCE", window_size)
        ngrams = LetterGrams.of(pa.array(texts))
        margins = ngrams.margins(np.arange(NUM_BUCKETS, dtype=np.float32)[:, None])
    for i, expected in enumerate(map(plain_vector, texts)):
        row_slice = slice(*ngrams.bounds[i : i + 2])
        assert dict(
            zip(
                ngrams.buckets[row_slice].tolist(),
                ngrams.values[row_slice],
                strict=True,
            )
        ) == pytest.approx(expected)
        assert margins[i, 0] == pytest.approx(
            sum(bucket * value for bucket, value in expected.items())
        )


@pytest.mark.parametrize(
    ("n_classes", "n_bits", "distance"),
    [(2, 1, 1), (4, 7, 4), (6, 31, 16), (100, 67, 18)],
)
def test_code_matrix_has_expected_shape_hamming_distance_and_no_constant_bits(
    n_classes, n_bits, distance
):
    codes = build_code_matrix(n_classes)
    assert codes.shape == (n_classes, n_bits) and (np.ptp(codes, axis=0) == 2).all()
    assert (
        least_distance(codes)
        == min((a != b).sum() for a, b in combinations(codes, 2))
        >= distance
    )


def test_decoder_corrects_bit_errors_below_half_min_distance():
    codes = build_code_matrix(20)
    rng = np.random.default_rng(0)
    decoder = Decoder.fit(codes, codes[:0], np.empty(0, int))
    n_errors = (least_distance(codes) - 1) // 2
    flips = rng.permuted(
        np.where(np.arange(codes.shape[1]) < n_errors, -1, 1) * np.ones((20, 1)), axis=1
    )
    assert n_errors >= 5 and decoder.probabilities(3 * codes * flips).argmax(
        axis=1
    ).tolist() == list(range(20))


def test_decoder_downweights_unreliable_bits_per_class():
    codes = build_code_matrix(3)
    labels = np.repeat([0, 1, 2], 50)
    noisy_margins = codes[1] * [-2, 1, 1]
    decoder = Decoder.fit(
        codes, np.where(labels[:, None] == 1, noisy_margins, 2 * codes[labels]), labels
    )
    losses = np.log(1 + np.exp(-codes * noisy_margins))
    np.testing.assert_allclose(decoder.weights[1], np.array([1, 51, 51]) / 103)
    np.testing.assert_allclose(
        decoder.distances(noisy_margins[None])[0],
        (decoder.weights * losses).sum(axis=1),
    )
    assert (
        np.sum(losses, axis=1).argmin() == 0
        and decoder.distances(noisy_margins[None]).argmin() == 1
    )


def test_classifies_short_texts_across_twenty_imbalanced_languages():
    examples = [
        (f"{lang:02}", generate_synthetic_text(lang, 80, seed))
        for lang in range(20)
        for seed in range(12 if lang else 300)
    ]
    model = LanguageModel.train(examples)
    predictions = model.predict(
        pa.array(
            [
                generate_synthetic_text(lang, 6, -seed)
                for lang in range(20)
                for seed in range(1, 11)
            ]
        )
    )
    assert model.weights.shape[1] == 44
    assert (
        np.mean(
            np.array(predictions.field("lang_pred").to_pylist(), int)
            == np.repeat(range(20), 10)
        )
        >= 0.98
    )


def test_flags_bilingual_text_as_ambiguous_and_reports_both_languages(spark, model):
    rows = [
        (0, generate_synthetic_text(0, 200, -1)),
        (
            1,
            f"{generate_synthetic_text(0, 300, -1)} {generate_synthetic_text(2, 300, -1)}",
        ),
    ]
    monolingual, bilingual = sorted(
        model.identify(make_documents_df(spark, rows), min_lead=0.9).collect()
    )
    assert (monolingual.lang_pred, monolingual.ambiguous) == (
        "a",
        False,
    ) and monolingual.score > 0.99
    assert bilingual.ambiguous and {bilingual.lang_pred, bilingual.runner_up} == {
        "a",
        "c",
    }


def test_returns_prediction_for_every_edge_case_row(spark, model):
    # The long text's dominant language appears only after a long prefix in another language.
    texts = [
        *EDGE_CASE_TEXTS,
        "12 ́ ٣",
        generate_synthetic_text(0, 20_000, 0)
        + " "
        + generate_synthetic_text(1, 200_000, 0),
        *[generate_synthetic_text(2, 9, -1)] * 2,
    ]
    docs_df = make_documents_df(spark, [*enumerate(texts), (None, "x")])
    result_df = model.identify(docs_df)
    predictions = {row.doc_id: row for row in result_df.drop("text").collect()}
    assert len(predictions) == len(texts) + 1 and set(CONFLICTING_COLUMN_NAMES) < set(
        result_df.columns
    )
    for doc_id, text in enumerate(texts):
        if any(map(str.isalpha, text or "")):
            assert (
                predictions[doc_id].lang_pred in ("a", "b", "c")
                and 1 / 3 <= predictions[doc_id].score <= 1
            )
        else:
            assert predictions[doc_id][-4:] == ("und", 0, None, True)
    assert (
        predictions[len(texts) - 3].lang_pred == "b"
        and predictions[len(texts) - 2][1:] == predictions[len(texts) - 1][1:]
    )
    assert (
        model.identify(docs_df.where("false")).count() == 0
        and get_physical_plan(result_df).count("ArrowEvalPython") == 1
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], ("und", 0)),
        ([(1, "word", None), (2, "123", "a"), (3, None, "b")], ("und", 0)),
        ([(1, "x", "a")], ("a", 1)),
    ],
)
def test_fit_handles_zero_or_one_language(spark, rows, expected):
    model = LanguageModel.fit(make_documents_df(spark, rows, LABELLED_DOCS_SCHEMA))
    assert to_sorted_tuples(
        model.identify(make_documents_df(spark, [(1, "some words")])).select(
            "lang_pred", "score"
        )
    ) == [expected]


def test_fit_is_invariant_to_duplicates_ids_and_row_order(spark, labelled_rows, model):
    rows = [(None, *row[1:]) for row in labelled_rows[::-1] + labelled_rows[:1] * 30]
    assert np.array_equal(
        LanguageModel.fit(make_documents_df(spark, rows, LABELLED_DOCS_SCHEMA)).weights,
        model.weights,
    )


def test_sample_respects_limits_and_includes_every_language(spark):
    rows = [
        (doc_id, generate_synthetic_text(0, 10, doc_id), "large")
        for doc_id in range(500)
    ]
    rows += [(0, "copied", "copies")] * 500 + [
        (1, "rare", "rare"),
        (2, "x" * 999, "rare"),
    ]
    docs_df = make_documents_df(spark, rows, LABELLED_DOCS_SCHEMA)
    sample_pdf = to_pandas(
        sample_texts(docs_df, SamplingConfig(max_rows=60, max_text_bytes=500))
    )
    assert sample_pdf.language.value_counts().to_dict() == {
        "large": 20,
        "copies": 1,
        "rare": 1,
    }
    text_lengths = (
        to_pandas(sample_texts(docs_df, SamplingConfig(max_bytes=900)))
        .query("language == 'large'")
        .text.str.len()
    )
    assert 300 <= text_lengths.sum() < 300 + text_lengths.max()
    with pytest.raises(ValueError, match="max_languages"):
        sample_texts(docs_df, SamplingConfig(max_languages=2))


def test_job_is_accurate_on_held_out_documents_without_label_leakage(spark, tmp_path):
    docs_pdf = pd.read_parquet(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    )
    held_out = docs_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    docs_pdf.assign(lang=docs_pdf.lang.mask(held_out, "leaked")).to_parquet(
        tmp_path / "documents.parquet"
    )
    result_pdf = (
        to_pandas(jobs.document_languages(spark, str(tmp_path)))
        .set_index("doc_id")
        .loc[docs_pdf.doc_id]
        .reset_index()
    )
    assert result_pdf.held_out.equals(held_out) and set(result_pdf.lang_pred) <= set(
        docs_pdf.lang
    ) | {"und"}
    assert (result_pdf.lang_pred == docs_pdf.lang)[held_out].mean() >= 0.99


def test_save_overwrites_model_and_streaming_predictions_match_batch(
    spark, model, folder, tmp_path
):
    LanguageModel.train([]).save(folder)
    assert LanguageModel.load(folder).predict(pa.array(["some words"])).field(
        "lang_pred"
    ).to_pylist() == ["und"]
    model.save(folder)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_synthetic_text(i % 3, 2, -i) for i in range(9)),
    ]
    docs_df = make_documents_df(spark, enumerate(texts)).select("doc_id", "text")
    assert to_sorted_tuples(
        run_as_stream(docs_df, LanguageModel.load(folder).identify, tmp_path)
    ) == to_sorted_tuples(model.identify(docs_df))
