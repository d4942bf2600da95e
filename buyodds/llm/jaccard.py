"""Exact near-duplicate clustering using a grouped prefix-filter join on the Jaccard similarity of word shingles.

With shingles sorted by ascending frequency, two similar sets must share a shingle in their short prefixes. Documents
with the same prefix and size behave identically under every filter, so they are collapsed into one group. Group pairs
are pruned by prefix, size and positional filters before being expanded into member pairs and verified (Bouros et al.,
"GroupJoin", VLDB 2012).

Only connected components are needed, so pairs that are already connected are never generated. Each group is first
compared with one pivot per prefix shingle, which connects a large cluster of near-duplicates in linear time. The join
then covers all remaining cross-component pairs, so no edge is missed. Templated text produces many such pairs, so a
small sketch of each set prunes most of them before the full sets are fetched.
"""

import math
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyodds.llm.components import connected_components
from buyodds.llm.frames import (
    column,
    prepare_join_side,
    materialise_parquet,
    clean_text_column,
)
from buyodds.llm.shingles import build_shingle_sets

# Aggregates per cell, where a cell is the set of postings with ``leads`` true for one (shingle, component) key.
_CELL_AGGREGATES = (
    "count(*) AS n",
    "min(size) AS least_size",
    "max(rest) AS most_rest",
)


@dataclass(frozen=True)
class JaccardJoin:
    """Similarity self-join that links documents whose Jaccard similarity is at least ``min_percent`` percent.

    Each document is represented by its distinct shingles of ``shingle_words`` words, compared by 64-bit hash. Text is
    split on ASCII whitespace, and A-Z are lower-cased. A text shorter than ``shingle_words`` forms a single shingle.
    Texts without words, including null and empty ones, have an empty set and never match. Tasks process
    ``block_bytes`` of text at a time.
    """

    shingle_words: int = 5
    min_percent: int = 75
    block_bytes: int = 8 << 20

    def __post_init__(self):
        if self.shingle_words < 1 or not 1 <= self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1, and min_percent between 1 and 100"
            )

    def components(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return one row ``(id_col, n_shingles, component_id, n_rows)`` per integer id.

        ``component_id`` is the smallest id in the connected component. The ``n_rows`` rows sharing an id are treated
        as one document, using their lexicographically greatest text. Rows with a null id are excluded, and empty
        input gives an empty result. Other columns are ignored.
        """
        texts_df = docs.select(
            column(docs, id_col).cast("long").alias("id"),
            clean_text_column(docs, text_col).alias("text"),
        )
        sets_df = build_shingle_sets(
            texts_df.filter("id IS NOT NULL"),
            self.shingle_words,
            self.min_percent,
            self.block_bytes,
        )
        prefix_expr = f"slice(shared, 1, greatest(size(shared) - ({self.min_percent} * size + 99) DIV 100 + 1, 0))"
        sets_df = materialise_parquet(
            sets_df.selectExpr("*", f"{prefix_expr} AS prefix").selectExpr(
                "*",
                "size(shared) AS n_shared",
                # A hash collision between groups is harmless: it only adds candidate pairs.
                "xxhash64(size, prefix) AS grp",
                "if(size(shared) = size, unhex(sha2(to_json(shared), 256)), binary(string(id))) AS content",
            )
        )
        components_df = self._connect(sets_df.filter("size(shared) > 0"))
        return (
            sets_df.select("id", "size", "n_rows")
            .join(components_df, "id", "left")
            .select(
                F.col("id").alias(id_col),
                F.col("size").alias("n_shingles"),
                F.coalesce("component", "id").alias("component_id"),
                "n_rows",
            )
        )

    def keep_one_per_group(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Deduplicate to one row per component, the one with the smallest id. All columns and null-id rows are kept."""
        components_df = self.components(docs, id_col, text_col).toDF(
            "id", "size", "component", "n_rows"
        )
        duplicates_df = prepare_join_side(
            components_df.filter("id != component OR n_rows > 1").select(
                "id", "component"
            )
        )
        join_condition = column(docs, id_col) == duplicates_df["id"]
        unique_df = docs.join(duplicates_df, join_condition, "left_anti")
        repeated_ids_df = duplicates_df.filter("id = component")
        if repeated_ids_df.isEmpty():
            return unique_df
        grouped_by_id = docs.join(repeated_ids_df, join_condition, "left_semi").groupBy(
            column(docs, id_col).alias("id")
        )
        row_struct = F.struct(*(column(docs, name) for name in docs.columns))
        return unique_df.union(
            grouped_by_id.agg(
                F.max_by(row_struct, clean_text_column(docs, text_col)).alias("row")
            ).select("row.*")
        )

    def _connect(self, sets_df: DataFrame) -> DataFrame:
        """Return ``(id, component)`` for the linked documents in ``sets_df``."""
        members_df = materialise_parquet(
            sets_df.groupBy("content", "grp").agg(F.min("id").alias("id"))
        )
        prefixes_df = materialise_parquet(
            sets_df.select("grp", "size", "n_shared", "prefix").distinct()
        )
        groups_df = materialise_parquet(
            members_df.groupBy("grp").agg(F.min("id").alias("leader"))
        )

        edges_df = sets_df.selectExpr("content", "id AS a").join(
            members_df.selectExpr("content", "id AS b"), "content"
        )
        pairs_df = members_df.join(groups_df, "grp").selectExpr(
            "id AS a", "leader AS b"
        )
        postings_df = self._postings(
            groups_df.selectExpr("*", "leader AS component"), prefixes_df
        )
        pairs_df = pairs_df.union(self._pivot_pairs(postings_df, attempt=0))
        prev_unconnected = math.inf
        for attempt in count(1):
            components_df = connected_components(
                edges_df.select("a", "b").union(self._verified(pairs_df, sets_df))
            )
            edges_df = components_df.toDF("a", "b")
            assignments_df = materialise_parquet(
                members_df.join(components_df, "id", "left").selectExpr(
                    "id", "grp", "nvl(component, id) AS component"
                )
            )
            groups_df = materialise_parquet(
                assignments_df.groupBy("grp", "component").agg(
                    F.min("id").alias("leader")
                )
            )
            postings_df = materialise_parquet(self._postings(groups_df, prefixes_df))
            cells_df = materialise_parquet(
                postings_df.filter("leads")
                .groupBy("shingle", "component")
                .agg(*map(F.expr, _CELL_AGGREGATES))
            )
            n_unconnected, n_postings = _count_unconnected_pairs(cells_df)
            # Resample pivots only while that is cheaper than the join and each round halves the unconnected pairs.
            if n_unconnected <= 2 * n_postings or n_unconnected > prev_unconnected / 2:
                break
            pairs_df = self._pivot_pairs(postings_df, attempt)
            prev_unconnected = n_unconnected
        pairs_df = self._plausible(
            _expand_group_pairs(
                self._group_pairs(cells_df, postings_df), assignments_df
            ),
            sets_df,
        )
        new_edges_df = materialise_parquet(self._verified(pairs_df, sets_df))
        return (
            components_df
            if new_edges_df.isEmpty()
            else connected_components(edges_df.union(new_edges_df))
        )

    def _postings(self, groups_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
        """Return one posting per group and prefix shingle. ``rest`` is the number of shingles from that position on.

        ``leads`` marks the shorter prefix in which the smaller set of a pair must contain the first common shingle.
        """
        return (
            groups_df.join(prefixes_df, "grp")
            .selectExpr("* EXCEPT (prefix)", "posexplode(prefix) AS (place, shingle)")
            .selectExpr(
                "shingle",
                "grp",
                "component",
                "leader",
                "size",
                "bigint(n_shared - place) AS rest",
            )
            .selectExpr("*", f"{self._reaches('rest', '2 * size')} AS leads")
        )

    def _reaches(self, overlap: str, total_size: str) -> str:
        return f"{100 + self.min_percent}L * ({overlap}) >= {self.min_percent} * ({total_size})"

    def _pivot_pairs(self, postings_df: DataFrame, attempt: int) -> DataFrame:
        """Pair group leaders with one pivot per shingle.

        Attempt 0 picks the set in which the shingle appears earliest; later attempts pick a pseudorandom pivot.
        """
        sort_key = (
            f"xxhash64(component, {attempt})"
            if attempt
            else "shiftleft(size - rest, 32) + hash(leader)"
        )
        pivot_aggs = (
            F.expr(f"min_by({name}, {sort_key}) AS pivot_{name}")
            for name in ("leader", "component", "size", "rest")
        )
        return (
            postings_df.join(
                materialise_parquet(
                    postings_df.filter("leads").groupBy("shingle").agg(*pivot_aggs)
                ),
                "shingle",
            )
            .filter(
                f"component != pivot_component AND {self._reaches('least(rest, pivot_rest)', 'size + pivot_size')}"
            )
            .selectExpr("leader AS a", "pivot_leader AS b")
        )

    def _group_pairs(self, cells_df: DataFrame, postings_df: DataFrame) -> DataFrame:
        """Return all cross-component group pairs that share a prefix shingle and pass the size and positional filters.

        The filters are first applied to each cell's aggregate bounds, so a set that narrowly misses a large cluster
        is never joined with its members.
        """

        def build_filter(size_col: str, rest_col: str) -> str:
            return f"{size_col} <= b_size AND {self._reaches(f'least({rest_col}, b_rest)', f'{size_col} + b_size')}"

        columns = ("component", "grp", "size", "rest")
        smaller_sets_df = postings_df.filter("leads").selectExpr(
            "shingle", *(f"{name} AS a_{name}" for name in columns)
        )
        return (
            postings_df.selectExpr(
                "shingle", *(f"{name} AS b_{name}" for name in columns)
            )
            .join(cells_df.withColumnRenamed("component", "a_component"), "shingle")
            .filter(
                f"a_component != b_component AND {build_filter('least_size', 'most_rest')}"
            )
            .join(smaller_sets_df, ["shingle", "a_component"])
            .filter(build_filter("a_size", "a_rest"))
            .select("a_grp", "a_component", "b_grp", "b_component")
            .distinct()
        )

    def _plausible(self, pairs_df: DataFrame, sets_df: DataFrame) -> DataFrame:
        """Prune candidate pairs by sketch: each differing bit implies a shingle that is in only one of the sets."""
        for side in "ab":
            columns = {
                "": "id",
                "_size": "size",
                "_shared": "n_shared",
                "_sketch": "sketch",
            }
            pairs_df = pairs_df.join(
                sets_df.selectExpr(
                    *(f"{name} AS {side}{suffix}" for suffix, name in columns.items())
                ),
                side,
            )
        # Matching sets differ in size by at most a small factor, and so do their sketch lengths.
        min_sketch_length = "least(size(a_sketch), size(b_sketch))"
        folded_xor = f"aggregate(sequence(word, size(joined) - 1, {min_sketch_length}), 0L, (bits, place) -> bits ^ joined[place])"
        hamming_distance = f"aggregate(sequence(0, {min_sketch_length} - 1), 0, (total, word) -> total + bit_count({folded_xor}))"
        is_candidate = self._reaches(
            f"(a_shared + b_shared - {hamming_distance}) DIV 2", "a_size + b_size"
        )
        filter_template = (
            "transform(array(concat(a_sketch, b_sketch)), joined -> {})[0]"
        )
        return pairs_df.filter(filter_template.format(is_candidate)).select("a", "b")

    def _verified(self, pairs_df: DataFrame, sets_df: DataFrame) -> DataFrame:
        """Return the pairs ``(a, b)`` whose exact Jaccard similarity meets the threshold."""
        pairs_df = (
            pairs_df.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        for side in "ab":
            pairs_df = pairs_df.join(
                sets_df.selectExpr(
                    f"id AS {side}", f"size AS {side}_size", f"shared AS {side}_shared"
                ),
                side,
            )
        is_match = self._reaches(
            "size(array_intersect(a_shared, b_shared))", "a_size + b_size"
        )
        return pairs_df.filter(is_match).select("a", "b")


def _count_unconnected_pairs(cells_df: DataFrame) -> tuple[float, int]:
    """Return the number of cross-component pairs of ``leads`` postings sharing a shingle, and the posting count."""
    pair_count = F.expr("pow(sum(n), 2) - sum(pow(n, 2)) AS pairs")
    shingle_counts_df = cells_df.groupBy("shingle").agg(
        pair_count, F.sum("n").alias("n")
    )
    return tuple(
        shingle_counts_df.selectExpr("nvl(sum(pairs), 0)", "nvl(sum(n), 0)").first()
    )


def _expand_group_pairs(
    group_pairs_df: DataFrame, assignments_df: DataFrame
) -> DataFrame:
    """Expand pairs of groups into pairs ``(a, b)`` of their members."""
    for side in "ab":
        members_df = assignments_df.selectExpr(
            f"id AS {side}", f"grp AS {side}_grp", f"component AS {side}_component"
        )
        group_pairs_df = group_pairs_df.join(
            members_df, [f"{side}_grp", f"{side}_component"]
        )
    return group_pairs_df.select("a", "b")
