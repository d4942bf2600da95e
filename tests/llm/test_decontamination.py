"""Tests for pigeonhole approximate matching, using dynamic-programming edit distance as the reference."""

import random
import re
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buyodds.llm import jobs
from buyodds.llm.decontamination import Benchmark, SegmentIndex, find_best_match
from buyodds.llm.frames import BroadcastObject
from buyodds.runtime import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_sentences,
    random_words,
)
from tests.support import get_physical_plan, run_sql, to_sorted_tuples

ITEMS_SCHEMA = "item_id long, text string"


def reference_best_match(pattern, text) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = ["other"] * rng.randrange(2)
    return words


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=100))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_match(pattern, text) == reference_best_match(pattern, text)


@pytest.mark.parametrize(
    ("error_percent", "block_chars"), [(20, 10**6), (0, 10**6), (40, 300)]
)
def test_finds_exactly_the_items_within_max_edit_distance(
    spark, error_percent, block_chars
):
    rng = random.Random(error_percent)
    items = [
        random_words(size, size, vocabulary=12) for size in (3, 5, 9, 10, 17, 30, 70)
    ]
    texts = [
        " ".join(
            random_words(n % 20, n, 12)
            + apply_random_edits(rng.choice(items), rng.randrange(14), rng)
            + random_words(n % 7, -n, 12)
        )
        for n in range(150)
    ]
    pairs = product(enumerate(texts), enumerate(items))
    distances = (
        (doc_id, item_id, reference_best_match(item, text.split())[0])
        for (doc_id, text), (item_id, item) in pairs
    )
    expected = [
        (doc_id, item_id, distance)
        for doc_id, item_id, distance in distances
        if distance <= len(items[item_id]) * error_percent // 100
    ]
    benchmark = Benchmark(
        create_small_dataframe(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA),
        error_percent,
        block_chars,
    )
    docs_df = make_documents_df(spark, enumerate(texts))
    leaks = to_sorted_tuples(benchmark.find_leaks(docs_df))
    assert [leak[:3] for leak in leaks] == expected and 10 < len(
        {leak[0] for leak in leaks}
    ) < 150
    for doc_id, item_id, distance, size, start, end in leaks:
        assert (
            size == len(items[item_id])
            and reference_best_match(
                items[item_id], reference_tokenize(texts[doc_id][start:end])
            )[0]
            == distance
        )
    clean_ids = [
        row[0] for row in to_sorted_tuples(benchmark.drop_contaminated(docs_df))
    ]
    assert clean_ids == sorted(set(range(150)) - {leak[0] for leak in leaks})


def test_releases_all_but_last_broadcast_without_invalidating_results(
    spark, monkeypatch
):
    texts = [random_sentences(12, seed) for seed in range(4)]
    original_release = BroadcastObject.release
    released = []
    monkeypatch.setattr(
        BroadcastObject,
        "release",
        lambda broadcast: released.append(broadcast) or original_release(broadcast),
    )
    docs_df = make_documents_df(spark, enumerate(texts))
    benchmark = Benchmark(
        create_small_dataframe(spark, enumerate(texts[:3]), ITEMS_SCHEMA), block_chars=1
    )
    leaks_df = benchmark.find_leaks(docs_df)
    clean_df = benchmark.drop_contaminated(docs_df)
    assert len(set(released)) == 2 + 2 and to_sorted_tuples(
        clean_df.select("doc_id")
    ) == [(3,)]
    assert to_sorted_tuples(leaks_df.select("doc_id", "item_id")) == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]


def test_common_prefix_alone_yields_few_candidates_and_no_matches(monkeypatch):
    prefix = random_words(12, -1, 10**9)
    hit_counts = []
    original_filter = SegmentIndex._promising
    items = [(n, " ".join(prefix + random_words(18, n + 2))) for n in range(10_000)]
    monkeypatch.setattr(
        SegmentIndex,
        "_promising",
        lambda *args: hit_counts.append(len(args[1])) or original_filter(*args),
    )
    texts = [" ".join(prefix + random_words(30, n, 10**8)) for n in range(25)]
    results = SegmentIndex(items, 20).search(pa.array([*texts, items[77][1]]))
    assert [[leak[:2] for leak in leaks] for leaks in results] == [[]] * 25 + [
        [(77, 0)]
    ] and sum(hit_counts) < 50


@pytest.mark.parametrize("own_words", [2, 6, 10, 20])
def test_search_matches_reference_for_highly_overlapping_items(own_words):
    rng = random.Random(own_words)
    items = [
        random_words(9, 1) + random_words(own_words, n + 3, 300) + random_words(6, 2)
        for n in range(25)
    ]
    texts = [
        random_words(3, n)
        + apply_random_edits(rng.choice(items), rng.randrange(12), rng)
        for n in range(40)
    ]
    results = SegmentIndex(list(enumerate(map(" ".join, items))), 20).search(
        pa.array(list(map(" ".join, texts)))
    )
    for text, leaks in zip(texts, results, strict=True):
        distances = enumerate(reference_best_match(item, text)[0] for item in items)
        assert [leak[:2] for leak in leaks] == [
            (item_id, distance)
            for item_id, distance in distances
            if distance <= len(items[item_id]) // 5
        ]


def test_handles_edge_case_documents_and_items(spark):
    item = random_sentences(20, 1)
    reformatted = item.upper().replace(" ", "!!\n")
    halves = (item[: len(item) // 2], item[len(item) // 2 :])
    long_text = f"{random_sentences(200_000, 2)} {item}"
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *halves]),
        (20, reformatted),
        (20, reformatted),
        (None, item),
        (21, long_text),
    ]
    items = [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "?!")]
    benchmark = Benchmark(make_documents_df(spark, items, ITEMS_SCHEMA))
    docs_df = make_documents_df(spark, rows)
    leaks = to_sorted_tuples(benchmark.find_leaks(docs_df))
    assert [leak[:3] for leak in leaks if leak[1]] == [
        (None, 1, 0),
        (20, 1, 0),
        (20, 1, 0),
        (21, 1, 0),
    ]
    assert len(leaks) == 8 and long_text[slice(*leaks[-1][-2:])] == item[:-1]
    assert to_sorted_tuples(benchmark.drop_contaminated(docs_df)) == to_sorted_tuples(
        docs_df.filter("doc_id < 20")
    )


def test_handles_empty_inputs(spark):
    docs_df = make_documents_df(spark, [(1, "one two")])
    items_df = create_small_dataframe(spark, [(1, "one two")], ITEMS_SCHEMA)
    assert (
        Benchmark(items_df).find_leaks(docs_df.limit(0)).isEmpty()
        and Benchmark(items_df.limit(0)).find_leaks(docs_df).isEmpty()
    )
    for empty_items_df in items_df.limit(0), create_small_dataframe(
        spark, [(1, None)], ITEMS_SCHEMA
    ):
        assert Benchmark(empty_items_df).drop_contaminated(docs_df).count() == 1


def test_job_finds_all_verbatim_items_in_one_scan_without_shuffle(spark, small_data):
    leaks_df = jobs.benchmark_leaks(spark, small_data)
    query = "SELECT doc_id, item_id FROM documents d, benchmark b WHERE contains(d.text, b.text)"
    exact_matches = run_sql(small_data, query)
    assert (
        set(to_sorted_tuples(exact_matches))
        <= set(to_sorted_tuples(leaks_df.select("doc_id", "item_id")))
        and exact_matches.num_rows
    )
    assert (
        "Exchange" not in get_physical_plan(leaks_df)
        and get_physical_plan(leaks_df).count("ArrowEvalPython") == 1
    )
