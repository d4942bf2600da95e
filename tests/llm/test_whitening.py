"""Test whitening and its eigensolver against a full eigendecomposition and exact integer arithmetic."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from buyodds.llm import jobs, whitening
from buyodds.llm.subspace import SolverConfig, compute_top_eigenpairs
from buyodds.llm.whitening import Whitening, quantise_vectors
from tests.llm.corpus import make_documents_df, run_as_stream
from tests.support import to_pandas, get_physical_plan, to_sorted_tuples

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
SPECTRA = {
    "falling": 1 / np.arange(1, 201),
    "nearly flat": np.linspace(1.1, 1, 200),
    "one dominant direction": np.append(1e9, np.linspace(2, 1, 199)),
    "steep": 0.01 ** np.arange(100.0),
    "repeated beyond the block": np.repeat([1.0, 0.0], [150, 50]),
    "a tight cluster wider than the block": np.append(
        np.linspace(1 + 1e-6, 1, 60), np.linspace(0.5, 0, 140)
    ),
    "all equal": np.full(100, 3.0),
    "rank two": np.append([5.0, 2.0], np.zeros(98)),
    "rank ten": np.append(np.arange(10.0, 0, -1), np.zeros(90)),
    "three dimensions": np.array([3.0, 2.0, 1.0]),
    "zero": np.zeros(30),
}


def make_matrix_with_spectrum(spectrum: np.ndarray) -> np.ndarray:
    rotation = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(spectrum), len(spectrum)))
    ).Q
    return (rotation * spectrum) @ rotation.T


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("name", SPECTRA)
def test_top_eigenpairs_are_accurate_to_double_precision(name, seed):
    root = make_matrix_with_spectrum(np.sqrt(SPECTRA[name]))
    expected = SPECTRA[name][:4][SPECTRA[name][:4] > 0]
    pairs = compute_top_eigenpairs(
        lambda block: root.T @ (root @ block), len(root), 4, SolverConfig(seed=seed)
    )
    np.testing.assert_allclose(pairs.values, expected, rtol=1e-10)
    np.testing.assert_allclose(
        pairs.vectors.T @ pairs.vectors, np.eye(len(expected)), atol=1e-14
    )
    residuals = root.T @ (root @ pairs.vectors) - pairs.vectors * pairs.values
    assert np.abs(residuals).max(initial=0) <= 1e-12 * SPECTRA[name][0]


def test_filtered_iteration_uses_narrow_block_and_fewer_passes_than_unfiltered():
    matrix = make_matrix_with_spectrum(SPECTRA["nearly flat"])
    widths = []
    pairs = compute_top_eigenpairs(
        lambda block: widths.append(block.shape[1]) or matrix @ block,
        200,
        4,
        SolverConfig(),
    )
    unfiltered_passes = math.log(1e-12) / math.log(
        SPECTRA["nearly flat"][24] / SPECTRA["nearly flat"][3]
    )
    assert len(widths) == pairs.passes < unfiltered_passes / 30 and max(widths) <= 48


def test_eigensolver_raises_if_not_converged_within_max_rounds():
    matrix = make_matrix_with_spectrum(SPECTRA["nearly flat"])
    with pytest.raises(ArithmeticError, match="certified"):
        compute_top_eigenpairs(matrix.dot, 200, 4, SolverConfig(max_rounds=2))


def assert_whitened(actual: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Check against a full eigendecomposition of the distinct rows' covariance and return explained variance ratios."""
    distinct = np.unique(rows - rows[0], axis=0)
    eigenvalues, eigenvectors = (
        part[..., ::-1][..., :4]
        for part in np.linalg.eigh(np.cov(distinct.T, bias=True))
    )
    expected = (
        (rows - rows[0] - distinct.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    )
    np.testing.assert_allclose(
        actual, expected * np.sign((actual * expected).sum(axis=0)), atol=1e-9
    )
    return eigenvalues / distinct.var(axis=0).sum()


def test_whitened_embeddings_matches_numpy_reference(spark, tiny_data):
    embeddings = pd.read_parquet(f"{tiny_data}/embeddings.parquet").sort_values(
        "vec_id"
    )
    rows = np.floor(256 * np.stack(embeddings.embedding).astype(float)).astype(int)
    result_df = jobs.whitened_embeddings(spark, tiny_data)
    distinct = np.unique(rows, axis=0)
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
    actual = to_pandas(result_df).pivot(index="vec_id", columns="component")
    assert actual.index.tolist() == embeddings.vec_id.tolist() and list(
        actual.whitened
    ) == [1, 2, 3, 4]
    np.testing.assert_allclose(
        actual.explained.drop_duplicates(),
        [assert_whitened(actual.whitened.to_numpy(), rows)],
    )
    deviations = ((len(distinct) * rows - distinct.sum(axis=0)) ** 2).sum(
        axis=1, keepdims=True
    )
    assert (actual.deviation.to_numpy() == deviations).all() and actual.n.eq(
        len(distinct)
    ).all(axis=None)
    assert actual.identity_error.max(axis=None) < 1e-12


def test_fit_is_robust_to_duplicates_large_mean_and_cache_eviction(spark, monkeypatch):
    rows = 10**15 + np.random.default_rng(0).integers(
        0, [50, 40, 30, 20, 10, 5], (60, 6)
    )
    rows = np.vstack([rows, *[rows[:1]] * 30])
    reduce_partitions = whitening.reduce_partitions
    monkeypatch.setattr(
        whitening,
        "reduce_partitions",
        lambda *args: spark.catalog.clearCache() or reduce_partitions(*args),
    )
    vectors_df = quantise_vectors(
        make_documents_df(
            spark, list(enumerate(rows.astype(float).tolist())), EMBEDDINGS_SCHEMA
        ),
        scale=1,
    )
    model = Whitening.fit(vectors_df, 4)
    actual = to_pandas(
        model.transform(vectors_df).withColumn("deviation", model.centre.deviation())
    ).sort_values("id")
    assert_whitened(np.stack(actual.whitened), rows)
    assert (
        actual.deviation.tolist()
        == ((60 * rows - rows[:60].sum(axis=0)) ** 2).sum(axis=1).tolist()
    )


@pytest.mark.parametrize(
    ("low", "high", "entry_bytes"),
    [
        (-128, 127, 1),
        (-129, 0, 2),
        (0, 128, 2),
        (0, 2**15, 4),
        (-(2**31) - 1, 0, 8),
        (-(2**63), 2**63 - 1, 8),
    ],
)
def test_packing_uses_smallest_lossless_dtype_and_sums_exactly(
    monkeypatch, low, high, entry_bytes
):
    monkeypatch.setattr(whitening, "_ENTRIES_AT_ONCE", 6)
    rows = [[low, high, value] for value in range(-2, 3)]
    packed = list(
        whitening._pack_matrices(3, iter([pa.record_batch({"vector": rows})]))
    )
    assert [len(batch["entries"][0].as_py()) for batch in packed] == [
        n * entry_bytes for n in (6, 6, 3)
    ]
    assert np.vstack(list(whitening._unpack_matrices(packed))).tolist() == rows
    assert sum(whitening._exact_column_sums(packed)).tolist() == [
        5,
        5 * low,
        5 * high,
        0,
    ]


def test_deviation_from_negative_mean_is_exact_until_int64_overflow(spark):
    n, mean = 10**9, -(2**62)
    centroid = whitening.Centroid(n, (n * mean - 7,))
    rows = [(step, [mean + step]) for step in (-4, -3, 0, 3, 4)]
    result_df = make_documents_df(
        spark, rows, "step long, vector array<bigint>"
    ).select("step", centroid.deviation())
    assert to_sorted_tuples(result_df) == [
        (step, (n * step + 7) ** 2 if abs(step) < 4 else None) for step, _ in rows
    ]


def test_drops_invalid_vectors_pads_short_vectors_and_omits_zero_variance_components(
    spark,
):
    invalid_rows = [
        (9, None),
        (9, [1.0, None]),
        (9, [math.nan, 0.0]),
        (9, [math.inf, 0.0, 0.0]),
    ]
    rows = [
        (1, [-0.0, 0.4]),
        (2, []),
        (None, [1.9]),
        (3, [1.5, 0.0]),
        (3, [1.5, 0.0]),
        *invalid_rows,
    ]
    vectors_df = quantise_vectors(
        make_documents_df(spark, rows, EMBEDDINGS_SCHEMA), scale=2
    )
    model = Whitening.fit(vectors_df, 4)
    low = ([0, 0], [pytest.approx(-1)])
    high = ([3, 0], [pytest.approx(1)])
    assert to_sorted_tuples(model.transform(vectors_df)) == [
        (None, *high),
        (1, *low),
        (2, *low),
        (3, *high),
        (3, *high),
    ]
    assert model.centre.n == 2 and model.explained.tolist() == pytest.approx([1])


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, [])], [(1, [0.5, 2.0]), (2, [0.5, 2.0])]]
)
def test_fewer_than_two_distinct_vectors_yields_no_components(spark, tmp_path, rows):
    make_documents_df(spark, rows, EMBEDDINGS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert to_sorted_tuples(jobs.whitened_embeddings(spark, str(tmp_path))) == []


def test_values_outside_int64_range_are_clamped_with_null_deviation(spark):
    vectors_df = quantise_vectors(
        make_documents_df(spark, [(1, [1e30]), (2, [-1e30])], EMBEDDINGS_SCHEMA),
        scale=256,
    )
    model = Whitening.fit(vectors_df, 4)
    result_df = model.transform(vectors_df).select(
        "id", model.centre.deviation(), "whitened"
    )
    assert to_sorted_tuples(result_df) == [
        (1, None, [pytest.approx(1)]),
        (2, None, [pytest.approx(-1)]),
    ]


def test_reloaded_model_preserves_exact_centroid_and_whitens_stream_of_shorter_vectors(
    spark, folder, tmp_path
):
    Whitening.fit(
        quantise_vectors(make_documents_df(spark, [], EMBEDDINGS_SCHEMA), 1), 2
    ).save(folder)
    assert Whitening.load(folder).components.shape == (0, 0)
    offset = 2.0**62
    corners = [[offset, x, y] for x in (-3, 5) for y in (1, 3)]
    Whitening.fit(
        quantise_vectors(
            make_documents_df(spark, enumerate(corners), EMBEDDINGS_SCHEMA), 1
        ),
        2,
    ).save(folder)
    model = Whitening.load(folder)
    assert model.centre.sums == (2**64, 4, 8) and model.explained == pytest.approx(
        [16 / 17, 1 / 17]
    )
    new_df = make_documents_df(
        spark, [(1, [offset, 9]), (2, None)], EMBEDDINGS_SCHEMA
    ).select("vec_id", "embedding")
    [row] = run_as_stream(
        new_df,
        lambda df: model.transform(quantise_vectors(df, 1, dimensions=3)),
        tmp_path,
    ).collect()
    assert row.whitened == pytest.approx([2, -2])
