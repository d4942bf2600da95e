"""Exact top-k search by inner product with Fagin's threshold algorithm.

Candidates are clustered into cones by direction and norm, and each cone is split into blocks of bounded size. A query
first searches one block of its most promising cone; the k-th score there is a lower bound (``floor``) on the final
k-th score. That bound prunes the remaining cones by their upper bounds, stops the sorted-list scans early and filters
the results. Only the cone summaries are broadcast, so queries and candidates can both be arbitrarily large.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyodds.functions.literals import double
from buyodds.functions.missing import is_finite
from buyodds.llm.cones import MIN_SCORE, ConeIndex, build_cone_index
from buyodds.llm.frames import (
    BroadcastObject,
    column,
    materialise_parquet,
    compute_task_count,
)
from buyodds.llm.ragged import to_padded_matrix
from buyodds.runtime import checkpoint, create_small_dataframe

BLOCK_SIZE = 16_384
# Queries scan the sorted lists in batches, so scoring the rows they encounter is a single matrix multiplication.
_QUERIES_PER_BATCH = 128


def quantise(
    df: DataFrame, scale: float, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Quantise vectors to integers with ``floor(scale * x)`` and return checkpointed ``(id, vector)`` rows.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Components that overflow 64
    bits are clamped. Duplicate ids keep the greatest vector. Other columns are ignored.
    """
    return checkpoint(
        df.select(
            column(df, id_col).cast("long"),
            column(df, vector_col).cast("array<double>"),
        )
        .toDF("id", "given")
        .filter(f"id IS NOT NULL AND forall(given, x -> {is_finite('x')})")
        .groupBy("id")
        .agg(
            F.expr(f"max(transform(given, x -> floor(x * {double(scale)}))) AS vector")
        )
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = BLOCK_SIZE,
    block_queries: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, as ``(query_id, rank, id, score)``.

    Both inputs must come from ``quantise``. Ties go to the smaller id, and the candidate with the query's own id is
    excluded. If there are fewer than ``k`` candidates, all are returned; if either input is empty, so is the result.
    Shorter vectors are zero-padded, and scores that overflow 64 bits are clamped.

    Cones are hash-partitioned by id, so heavily duplicated vectors are spread across blocks. If directions are
    uniformly distributed, no cone can be pruned and every query searches every block once.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if candidates.isEmpty():
        return create_small_dataframe(
            queries.sparkSession, [], "query_id long, rank int, id long, score long"
        )
    index = BlockIndex.build(candidates, block_rows, block_queries)
    initial_matches, remaining_requests = index.first_pass(queries, k)
    matches = initial_matches.union(index.answers(remaining_requests, k))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return matches.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class BlockIndex:
    """Materialised candidates ``(id, vector, cone)``, their cone index, and the number of blocks per cone.

    A *request* ``(id, vector, floor, cone, block)`` is a search of one block for a query's top rows with a score of
    at least ``floor``.
    """

    rows: DataFrame
    cones: ConeIndex
    n_blocks: dict[int, int]
    block_queries: int

    @classmethod
    def build(
        cls, candidates: DataFrame, block_rows: int, block_queries: int = BLOCK_SIZE
    ) -> "BlockIndex":
        """Build an index with about one cone axis per block. ``candidates`` must not be empty."""
        rows, cones = build_cone_index(
            candidates,
            compute_task_count(candidates.sparkSession, candidates.count(), block_rows),
        )
        n_blocks = {
            int(key): math.ceil(size / block_rows)
            for key, size in zip(cones.keys, cones.sizes, strict=True)
        }
        return cls(rows, cones, n_blocks, block_queries)

    def first_pass(self, queries: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
        """Search one block per query. Return the matches and the requests for other blocks that could improve them."""
        spark = queries.sparkSession
        broadcast_cones = BroadcastObject(spark, self.cones)
        block_counts = F.broadcast(
            create_small_dataframe(
                spark, self.n_blocks.items(), "cone int, n_blocks int"
            )
        )
        block_sql = "int(pmod(xxhash64(id), n_blocks))"

        @F.arrow_udf("int")
        def select_initial_cone(vectors: pa.Array) -> pa.Array:
            return broadcast_cones.value.most_promising(vectors, k + 1)

        @F.arrow_udf("array<int>")
        def find_candidate_cones(vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
            return broadcast_cones.value.within_reach(vectors, np.asarray(min_scores))

        assigned = materialise_parquet(
            queries.select("id", "vector", select_initial_cone("vector").alias("home"))
        )
        initial = assigned.selectExpr(
            "id", "vector", f"{MIN_SCORE}L AS floor", "home AS cone"
        ).join(block_counts, "cone")
        matches = materialise_parquet(
            self.answers(
                initial.selectExpr("* EXCEPT (n_blocks)", f"{block_sql} AS block"), k
            )
        )
        kth_scores = matches.groupBy(F.col("query_id").alias("id")).agg(
            F.expr(f"get(sort_array(collect_list(score), false), {k - 1}) AS kth")
        )
        with_min_score = assigned.join(kth_scores, "id", "left").withColumn(
            "floor", F.nvl("kth", F.lit(MIN_SCORE))
        )
        routed = materialise_parquet(
            with_min_score.withColumn("cones", find_candidate_cones("vector", "floor"))
        )
        remaining_requests = (
            routed.select(
                "id", "vector", "floor", "home", F.explode("cones").alias("cone")
            )
            .join(block_counts, "cone")
            .selectExpr("*", "explode(sequence(0, n_blocks - 1)) AS block")
            .filter(f"cone != home OR block != {block_sql}")
        )
        return matches, remaining_requests.drop("home", "n_blocks")

    def answers(self, requests: DataFrame, k: int) -> DataFrame:
        """Run the requests and return ``(query_id, id, score)``, with at most ``k + 1`` rows per request.

        Each block is replicated about once per ``block_queries`` requests. Cones without requests are not shuffled.
        """
        plan = [
            (
                cone,
                self.n_blocks[cone],
                math.ceil(n_requests / (self.n_blocks[cone] * self.block_queries)),
            )
            for cone, n_requests in requests.groupBy("cone").count().collect()
        ]
        plan_df = F.broadcast(
            create_small_dataframe(
                requests.sparkSession, plan, "cone int, n_blocks int, n_copies int"
            )
        )
        # Re-alias the columns that both sides inherit from one DataFrame, or the cogroup finds them ambiguous.
        shared_cols = ("id AS id", "vector AS vector", "cone AS cone")
        group_keys = ("cone", "block", "copy")
        salted_requests = requests.join(plan_df, "cone").selectExpr(
            *shared_cols,
            "floor",
            "block",
            "int(pmod(xxhash64('copy', id), n_copies)) AS copy",
        )
        replicated_candidates = self.rows.join(plan_df, "cone").selectExpr(
            *shared_cols,
            "int(pmod(xxhash64(id), n_blocks)) AS block",
            "explode(sequence(0, n_copies - 1)) AS copy",
        )

        def search_group(
            group_requests: pa.Table, group_candidates: pa.Table
        ) -> pa.Table:
            return _search_block(group_requests, group_candidates.sort_by("id"), k)

        cogrouped = salted_requests.groupBy(*group_keys).cogroup(
            replicated_candidates.groupBy(*group_keys)
        )
        return cogrouped.applyInArrow(
            search_group, "query_id long, id long, score long"
        )


class SortedListIndex:
    """Integer vectors with one list of row indices per dimension, sorted in ascending order of that component."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.rows = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.rows, axis=0)

    def search(
        self, queries: np.ndarray, k: int, min_scores: np.ndarray | int = MIN_SCORE
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top ``k`` row indices, their scores and the scan depth. Ties go to earlier rows.

        Each list is scanned from the top for a positive weight and from the bottom for a negative one, doubling the
        depth at each step. Every row encountered is scored in full. The values at the current depth give an upper
        bound on the score of any unseen row, so a query stops once its k-th score exceeds that bound. It also stops
        once its entry in ``min_scores`` does; results that score below that minimum are then not meaningful.
        """
        n_rows = len(self.vectors)
        dtype = _select_exact_dtype(queries, self.vectors)
        k, queries = min(k, n_rows), queries.astype(dtype)
        min_scores = np.broadcast_to(min_scores, len(queries)).astype(dtype)
        # Sort keys pack the score with the reversed row index as a tie-breaker: they are unique, and larger is better.
        sentinel_keys = (
            -(
                np.abs(queries) @ np.abs(self.values[[0, -1]].astype(dtype)).max(axis=0)
                + 1
            )
            * n_rows
        )
        top_keys = np.repeat(sentinel_keys[:, None], k, axis=1)
        depths = np.zeros(len(queries), int)
        unseen = np.ones(n_rows, bool)
        active, depth = np.arange(len(queries)), 0
        while len(active):
            next_depth = min(max(2 * depth, 1), n_rows)
            pos_weights = np.maximum(queries[active], 0)
            neg_weights = np.minimum(queries[active], 0)
            scanned = np.full(n_rows, next_depth == n_rows)
            scanned[
                self.rows[
                    n_rows - next_depth : n_rows - depth, (pos_weights > 0).any(axis=0)
                ]
            ] = True
            scanned[self.rows[depth:next_depth, (neg_weights < 0).any(axis=0)]] = True
            new_rows = np.flatnonzero(scanned & unseen)
            unseen[new_rows] = False
            keys = queries[active] @ self.vectors[new_rows].T * n_rows + (
                n_rows - 1 - new_rows
            )
            top_keys[active] = np.partition(
                np.hstack([top_keys[active], keys]), -k, axis=1
            )[:, -k:]
            depths[active] = depth = next_depth
            bound = (
                pos_weights @ self.values[n_rows - depth]
                + neg_weights @ self.values[depth - 1]
            )
            can_improve = (bound >= top_keys[active].min(axis=1) // n_rows) & (
                np.maximum(bound, MIN_SCORE) >= min_scores[active]
            )
            active = active[can_improve & unseen.any()]
        top_keys = np.sort(top_keys, axis=1)[:, ::-1]
        scores = np.clip(top_keys // n_rows, MIN_SCORE, 2**63 - 1)
        return (
            (n_rows - 1 - top_keys % n_rows).astype(np.int64),
            scores.astype(np.int64),
            depths,
        )


def _search_block(requests: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    matches = [np.empty((3, 0), np.int64)]
    if requests.num_rows and candidates.num_rows:
        query_ids = np.asarray(requests["id"])
        min_scores = np.asarray(requests["floor"])
        ids = np.asarray(candidates["id"])
        matrix = to_padded_matrix(
            pa.chunked_array(requests["vector"].chunks + candidates["vector"].chunks)
        )
        queries = matrix[: len(query_ids)]
        index = SortedListIndex(matrix[len(query_ids) :])
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = slice(start, start + _QUERIES_PER_BATCH)
            rows, scores, _ = index.search(queries[batch], k + 1, min_scores[batch])
            batch_query_ids = np.broadcast_to(query_ids[batch, None], rows.shape)
            is_valid = (ids[rows] != batch_query_ids) & (
                scores >= min_scores[batch, None]
            )
            matches.append(np.stack([batch_query_ids, ids[rows], scores])[:, is_valid])
    return pa.table(list(np.hstack(matches)), names=["query_id", "id", "score"])


def _select_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return float64 if it holds every score times the vector count exactly, else ``object`` for unbounded integers."""
    magnitudes = (
        max(int(matrix.max()), -int(matrix.min())) + 1 for matrix in (queries, vectors)
    )
    return np.float64 if math.prod(magnitudes) * vectors.size < 1 << 53 else object
