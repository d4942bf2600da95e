"""Cone index for maximum inner product search, grouping integer vectors by direction and norm.

A cone's half-angle and norm range give an upper bound on the inner product of a query with any of its vectors (Ram and
Gray, 2012). The axes are fitted on a bounded sample, but angles and norms are computed over all rows, so an
unrepresentative sample can loosen the bounds but never invalidate them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyodds.llm.frames import BroadcastObject, materialise_parquet
from buyodds.llm.ragged import lengths_to_offsets, to_padded_matrix, to_lists

MAX_AXES = 1024
MIN_SCORE = -(2**63)
_SAMPLE_ROWS_PER_AXIS = 16
_KMEANS_ITERATIONS = 3
# Norms are bucketed on a log scale, each bucket spanning a factor of four. The first and last buckets are open-ended.
_LENGTH_CLASSES, _MEDIAN_CLASS = 8, 2
# Safety margin, well above the floating-point rounding error of a cosine.
_BOUND_TOLERANCE = 1e-4
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class ConeIndex:
    """Index of up to ``8 * MAX_AXES`` cones, each with a key, row count, half-angle, and minimum and maximum norm."""

    axes: np.ndarray
    keys: np.ndarray
    sizes: np.ndarray
    angles: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray

    def most_promising(self, queries: pa.ListArray, min_size: int) -> pa.Array:
        """Return the key of the cone whose axis scores highest for each query.

        Only cones with at least ``min_size`` rows are considered. If there are none, the first cone is used.
        """
        best_indices = [
            np.where(self.sizes >= min_size, cosines * self.shortest, -np.inf).argmax(
                axis=1
            )
            for _, cosines in self._by_cone(queries)
        ]
        return pa.array(self.keys[np.concatenate(best_indices)], pa.int32())

    def within_reach(
        self, queries: pa.ListArray, min_scores: np.ndarray
    ) -> pa.ListArray:
        """For each query, return the keys of all cones whose upper bound is at least the query's minimum score."""
        keys, counts, offset = [], [], 0
        for norms, cosines in self._by_cone(queries):
            max_cosines = (
                np.cos(np.maximum(np.arccos(cosines) - self.angles, 0))
                + _BOUND_TOLERANCE
            )
            upper_bounds = (
                norms[:, None]
                * max_cosines
                * np.where(max_cosines > 0, self.longest, self.shortest)
            )
            is_candidate = (
                np.maximum(upper_bounds, MIN_SCORE)
                >= min_scores[offset : offset + len(norms), None]
            )
            keys.append(self.keys[is_candidate.nonzero()[1]])
            counts.append(is_candidate.sum(axis=1))
            offset += len(norms)
        return to_lists(
            np.concatenate(keys), lengths_to_offsets(np.concatenate(counts))
        )

    def _by_cone(
        self, queries: pa.ListArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            (norms, cosines[:, self.keys // _LENGTH_CLASSES])
            for norms, cosines in _iter_norms_and_cosines(queries, self.axes)
        )


def build_cone_index(vectors_df: DataFrame, n_axes: int) -> tuple[DataFrame, ConeIndex]:
    """Assign a ``cone`` key to each ``(id, vector)`` row and return the materialised rows and the index.

    The input must not be empty. Up to ``MAX_AXES`` axes are fitted on a random sample of 16 rows per axis.
    """
    n_axes = min(n_axes, MAX_AXES)
    sample_df = vectors_df.orderBy(F.xxhash64("id"), "id").limit(
        n_axes * _SAMPLE_ROWS_PER_AXIS
    )
    sample = to_padded_matrix(sample_df.toArrow()["vector"]).astype(float)
    sample_norms = np.maximum(np.linalg.norm(sample, axis=1), 1)
    axes = _fit_spherical_kmeans(sample / sample_norms[:, None], n_axes)
    median_norm = np.median(sample_norms)
    broadcast_axes = BroadcastObject(vectors_df.sparkSession, axes)

    @F.arrow_udf("cone int, angle double, length double")
    def assign_cone(vectors: pa.Array) -> pa.Array:
        batches = [
            (norms, cosines.argmax(1), cosines.max(1))
            for norms, cosines in _iter_norms_and_cosines(vectors, broadcast_axes.value)
        ]
        norms, nearest_axes, cosines = map(np.concatenate, zip(*batches, strict=True))
        norm_buckets = (
            np.round(np.log2(np.maximum(norms, 1) / median_norm) / 2) + _MEDIAN_CLASS
        )
        keys = nearest_axes * _LENGTH_CLASSES + np.clip(
            norm_buckets, 0, _LENGTH_CLASSES - 1
        )
        fields = {
            "cone": keys.astype(np.int32),
            "angle": np.arccos(cosines),
            "length": norms,
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    assigned_df = materialise_parquet(
        vectors_df.select("id", "vector", assign_cone("vector").alias("place")).select(
            "id", "vector", "place.*"
        )
    )
    cone_stats_df = assigned_df.groupBy("cone").agg(
        F.count("*"), F.max("angle"), F.min("length"), F.max("length")
    )
    return assigned_df.select("id", "vector", "cone"), ConeIndex(
        axes, *map(np.asarray, cone_stats_df.toArrow().sort_by("cone").columns)
    )


def _iter_norms_and_cosines(
    vectors: pa.ListArray, axes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the vector norms and ``cosines[vector, axis]`` in bounded batches. Cosines are 0 for a zero vector."""
    for start in range(0, max(len(vectors), 1), _ROWS_PER_BATCH):
        batch = to_padded_matrix(vectors[start : start + _ROWS_PER_BATCH]).astype(float)
        norms = np.linalg.norm(batch, axis=1)
        n_dims = min(batch.shape[1], axes.shape[1])
        yield norms, np.clip(
            batch[:, :n_dims] @ axes[:, :n_dims].T / np.maximum(norms, 1)[:, None],
            -1,
            1,
        )


def _fit_spherical_kmeans(directions: np.ndarray, n_axes: int) -> np.ndarray:
    """Fit up to ``n_axes`` axes using spherical k-means with farthest-first initialisation."""
    directions = directions[directions.any(axis=1)]
    if not len(directions):
        return np.ones((1, 1))
    seed_indices = [0]
    max_similarity = directions @ directions[0]
    while len(seed_indices) < n_axes and max_similarity.min() < 1 - _BOUND_TOLERANCE:
        seed_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, directions @ directions[seed_indices[-1]]
        )
    axes = directions[seed_indices]
    for _ in range(_KMEANS_ITERATIONS):
        cluster_sums = np.zeros_like(axes)
        np.add.at(cluster_sums, (directions @ axes.T).argmax(axis=1), directions)
        norms = np.linalg.norm(cluster_sums, axis=1, keepdims=True)
        np.divide(cluster_sums, norms, out=axes, where=norms > _BOUND_TOLERANCE)
    return axes
