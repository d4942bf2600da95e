"""Tests the grouped prefix-filter join and connected components against brute-force pairwise shingle comparison."""

import random
import re
from itertools import combinations

import pytest

from buyodds.llm import jobs, jobs_sql
from buyodds.llm.components import connected_components
from buyodds.llm.jaccard import JaccardJoin
from buyodds.runtime import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_sentences,
    random_words,
)
from tests.support import assert_tables_equal, run_sql, to_sorted_tuples


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(
    texts: dict[int, str | None], width: int = 5, percent: int = 75
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, bool(tokens)))
        }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in combinations(shingles, 2)
    )
    pairs = (
        (a, b)
        for a, b, intersection, union in overlaps
        if 100 * intersection >= percent * union > 0
    )
    return sorted(
        (doc_id, len(shingles[doc_id]), component_id)
        for doc_id, component_id in reference_connected_components(
            shingles, pairs
        ).items()
    )


def near_duplicate_texts(rng: random.Random) -> list[str]:
    """Generate near-duplicates by randomly editing earlier texts, so that many pairs are close to the similarity threshold."""
    texts = [
        random_words(rng.randrange(20, 90), seed, vocabulary=40) for seed in range(12)
    ]
    for _ in range(260):
        text = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text[pos : pos + rng.randrange(4)] = random_words(
                rng.randrange(4), rng.randrange(20), vocabulary=40
            )
        texts.append(text)
    return [" ".join(text) for text in texts]


def test_connected_components_of_chains_and_large_star(spark):
    nodes = random.Random(0).sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:30], nodes[1:31], strict=True),
        *((nodes[99], leaf) for leaf in nodes[100:300]),
    ]
    edges += [*zip(nodes[300:350], nodes[350:], strict=True), *edges[:5]]
    edges_df = create_small_dataframe(
        spark, [*edges, (9999, 9999), (None, 1)], "a long, b long"
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert to_sorted_tuples(
        connected_components(edges_df, links_per_task=50)
    ) == sorted(expected.items())


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (2, 88)])
def test_clusters_match_brute_force(spark, width, percent):
    rng = random.Random(width)
    texts = dict(
        zip(rng.sample(range(-300, 10**6), 272), near_duplicate_texts(rng), strict=True)
    )
    components_df = JaccardJoin(width, percent, block_bytes=5000).components(
        make_documents_df(spark, texts.items())
    )
    assert to_sorted_tuples(components_df.drop("n_rows")) == brute_force_clusters(
        texts, width, percent
    )


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    base = random_words(200, 1)
    original_verify = JaccardJoin._verified
    pair_counts = []
    near_duplicates = [
        " ".join([*base[: n % 200], f"edit{n}", *base[n % 200 + 1 :]])
        for n in range(1500)
    ]
    # These texts overlap heavily with each other but stay below the similarity threshold.
    non_duplicates = [
        " ".join(random_words(100, 2) + random_words(20, n, vocabulary=10**9))
        for n in range(1500)
    ]

    def count_and_verify(join, pairs_df, shingles_df):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(join, pairs_df, shingles_df)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    components_df = JaccardJoin().components(
        make_documents_df(spark, enumerate(near_duplicates + non_duplicates))
    )
    assert [row[2] for row in to_sorted_tuples(components_df)] == [0] * 1500 + list(
        range(1500, 3000)
    )
    assert sum(pair_counts) < 10 * 3000


def test_verifies_few_candidate_pairs_for_templated_texts(spark, monkeypatch):
    rng = random.Random(0)
    original_verify = JaccardJoin._verified
    pair_counts = []
    paragraphs = [random_sentences(45, n) for n in range(30)]
    texts = dict(enumerate(" ".join(rng.sample(paragraphs, 8)) for _ in range(500)))
    texts[500] = f"{texts[0]} {paragraphs[0]}"
    monkeypatch.setattr(
        JaccardJoin,
        "_verified",
        lambda *args: pair_counts.append(args[1].count()) or original_verify(*args),
    )
    assert to_sorted_tuples(
        JaccardJoin().components(make_documents_df(spark, texts.items())).drop("n_rows")
    ) == brute_force_clusters(texts)
    assert pair_counts[-1] < 0.001 * 500**2 / 2


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = random_sentences(120_000, 1)
    base = random_words(44, 2)
    other = random_words(44, 3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE two",
        "one\tTWO",
        "one two three",
        "É",
        "é",
        long_text,
        f"{long_text} more",
    ]
    texts = dict(
        enumerate(
            [
                *texts,
                *map(" ".join, (base, base[:34], other, other[:33])),
                "la " * 50,
                "la " * 5,
            ]
        )
    )
    docs_df = make_documents_df(
        spark, [*texts.items(), (3, "x"), (3, "a"), (None, "x"), (None, "x")]
    )
    expected = brute_force_clusters(texts)
    assert to_sorted_tuples(JaccardJoin().components(docs_df)) == [
        (*row, 3 if row[0] == 3 else 1) for row in expected
    ]
    deduped_df = JaccardJoin().keep_one_per_group(docs_df)
    representatives = [
        (doc_id, texts[doc_id])
        for doc_id, _, component_id in expected
        if doc_id == component_id
    ]
    assert deduped_df.columns == docs_df.columns and [
        row[:2] for row in to_sorted_tuples(deduped_df)
    ] == [(None, "x"), (None, "x"), *representatives]


def test_handles_empty_input(spark):
    assert JaccardJoin().keep_one_per_group(make_documents_df(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, small_data):
    expected = run_sql(small_data, jobs_sql.NEAR_DUPLICATE_GROUPS)
    assert_tables_equal(jobs.near_duplicate_groups(spark, small_data), expected)
