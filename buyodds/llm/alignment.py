"""Align the output of two tokenizers on the same texts, for cross-tokenizer distillation or model transfer.

A *link* is a pair of tokens from A and B whose byte ranges overlap. Token boundaries shared by both tokenizers split
a text into *groups*, the smallest spans that both can represent. Alignment runs per partition, without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyodds.functions.literals import quoted
from buyodds.llm.frames import (
    BroadcastObject,
    column,
    materialise_parquet,
    clean_text_column,
)
from buyodds.llm.merge_path import TokenOverlaps, find_overlaps
from buyodds.llm.ragged import lengths_to_offsets, flatten_lists, to_lists
from buyodds.llm.texts import text_batch_slices
from buyodds.llm.tokenizer import ENCODER_BATCH_BYTES
from buyodds.llm.vocabularies import Vocabulary, read_vocabulary, with_leading_space

MAX_BROADCAST_PAIRS = 1 << 19
# Output columns supported by ``Aligner.align``. Positions are zero-based, and offsets include the leading space.
OUTPUT_TYPES = {
    "n_a": "bigint",
    "n_b": "bigint",
    "n_groups": "bigint",
    "n_links": "bigint",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "links": "array<struct<a_place int, b_place int>>",
    "groups": "array<struct<a_end int, b_end int, byte_end int>>",
    "group_text": "string",
    "pairs": "array<bigint>",
    "pair_links": "array<int>",
}
# Separators in ``group_text``: between ids of one tokenizer, between A and B, between groups, and at the end.
_SEPARATORS = (",", "|", ";", "")


@dataclass(frozen=True)
class Aligner:
    """Aligns the tokens produced by two tokenizers, A and B."""

    a: Vocabulary
    b: Vocabulary

    @classmethod
    def read(cls, a_path: str, b_path: str) -> "Aligner":
        """Load both tokenizers, each from a byte-level BPE ``.json`` file or a SentencePiece model."""
        return cls(read_vocabulary(a_path), read_vocabulary(b_path))

    def align(
        self,
        docs_df: DataFrame,
        outputs: Sequence[str] = ("a_ids", "b_ids", "links", "groups"),
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Align each full text and return one row per input row, with ``doc_id`` and the requested ``outputs``.

        See ``OUTPUT_TYPES`` for the available outputs. ``group_text`` formats the groups' token ids as
        ``a1,a2|b1;a3|b2,b3``. ``pairs`` lists the distinct linked id pairs, packed as ``a_id * 2 ** 32 + b_id``, and
        ``pair_links`` holds the link count for each pair.

        A text yields no tokens if it is null or empty, or if either tokenizer fails to round-trip it byte for byte.
        Null ids and duplicate rows are preserved, other columns are ignored, and empty input returns an empty
        DataFrame. Task memory scales with the longest text in the partition.
        """
        if unknown := set(outputs) - OUTPUT_TYPES.keys():
            raise ValueError(
                f"Unknown output {', '.join(sorted(unknown))}; choose from {', '.join(OUTPUT_TYPES)}"
            )
        broadcast_aligner = BroadcastObject(docs_df.sparkSession, self)

        def align_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            aligner = broadcast_aligner.value
            encoders = aligner.a.encoder(), aligner.b.encoder()
            for rows in (
                batch[row_slice]
                for batch in batches
                for row_slice in text_batch_slices(batch["text"], ENCODER_BATCH_BYTES)
            ):
                a_ids, b_ids = (encode(rows["text"]) for encode in encoders)
                for row_slice in text_batch_slices(rows["text"]):
                    aligned = _AlignedTexts.of(
                        aligner,
                        rows["text"][row_slice],
                        a_ids[row_slice],
                        b_ids[row_slice],
                    )
                    yield pa.record_batch(
                        {"doc_id": rows["doc_id"][row_slice]}
                        | {name: getattr(aligned, name) for name in outputs}
                    )

        texts_df = docs_df.select(
            column(docs_df, id_col).alias("doc_id"),
            clean_text_column(docs_df, text_col).alias("text"),
        )
        schema_fields = [
            f"doc_id {texts_df.dtypes[0][1]}",
            *(f"{name} {OUTPUT_TYPES[name]}" for name in outputs),
        ]
        return texts_df.mapInArrow(align_batches, ", ".join(schema_fields))

    @cached_property
    def spelled_ids(self) -> pa.StringArray:
        """Lookup table of decimal strings for every combination of token id and trailing separator."""
        ids = range(max(len(self.a.token_bytes), len(self.b.token_bytes)))
        return pa.array(
            [f"{token_id}{separator}" for token_id in ids for separator in _SEPARATORS]
        )


def count_token_pairs(aligned_df: DataFrame) -> DataFrame:
    """Count the links for each token pair, returning ``(pair, a_id, b_id, count, is_best)``.

    ``is_best`` flags the pairs with the highest count for their B id, including ties. Counts are pre-aggregated per
    text and per task before the shuffle. Each window partition has at most one row per A id.
    """
    counts_df = (
        _explode_pairs(aligned_df).groupBy("pair").agg(F.expr("sum(links) AS count"))
    )
    return counts_df.selectExpr(
        "pair",
        "int(shiftright(pair, 32)) AS a_id",
        "int(pair & 4294967295) AS b_id",
        "count",
    ).selectExpr("*", "count = max(count) OVER (PARTITION BY b_id) AS is_best")


def with_link_support(
    aligned_df: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace ``pairs`` and ``pair_links`` with measures of how frequent each text's links are across all rows.

    ``count_sum`` sums the ``count_token_pairs`` counts over a text's links, and ``n_best`` counts the links flagged
    ``is_best``; both are 0 for a text without links. Duplicate rows are each counted. The alignment is materialised so
    that texts are tokenized only once.

    To avoid skew, up to ``max_broadcast_pairs`` of the most frequent pairs use a broadcast join, which covers all hot
    keys and most links. The remaining links are matched to the rare pairs with a shuffle join.
    """
    passthrough_cols = [
        name
        for name in aligned_df.columns
        if name not in ("pairs", "pair_links", "n_best", "count_sum")
    ]
    passthrough_struct = F.struct(*map(quoted, passthrough_cols)).alias("others")
    indexed_df = materialise_parquet(
        aligned_df.select(
            F.monotonically_increasing_id().alias("row"),
            passthrough_struct,
            "pairs",
            "pair_links",
        )
    )
    counts_df = materialise_parquet(
        count_token_pairs(indexed_df).select("pair", "count", "is_best")
    )
    is_frequent = F.col("count") >= _broadcast_count_threshold(
        counts_df, max_broadcast_pairs
    )
    support_aggs = F.expr("sum(if(is_best, links, 0)) AS n_best"), F.expr(
        "sum(links * count) AS count_sum"
    )
    partial_df = materialise_parquet(
        _explode_pairs(indexed_df, "row")
        .join(F.broadcast(counts_df.filter(is_frequent)), "pair", "left")
        .groupBy("row", F.expr("if(count IS NULL, pair, NULL)").alias("pair"))
        .agg(F.expr("sum(links) AS links"), *support_aggs)
    )
    rare_df = (
        partial_df.select("row", "pair", "links")
        .join(counts_df.filter(~is_frequent), "pair")
        .groupBy("row")
        .agg(*support_aggs)
    )
    support_by_row = rare_df.unionByName(
        partial_df.filter("pair IS NULL").select(rare_df.columns)
    ).groupBy("row")
    return (
        indexed_df.select("row", "others")
        .join(
            support_by_row.agg(
                F.expr("sum(n_best) AS n_best"), F.expr("sum(count_sum) AS count_sum")
            ),
            "row",
            "left",
        )
        .selectExpr(
            "others.*", "nvl(n_best, 0) AS n_best", "nvl(count_sum, 0) AS count_sum"
        )
    )


def _explode_pairs(aligned_df: DataFrame, *keep_cols: str) -> DataFrame:
    return aligned_df.selectExpr(
        *keep_cols, "inline(arrays_zip(pairs, pair_links)) AS (pair, links)"
    )


def _broadcast_count_threshold(counts_df: DataFrame, limit: int) -> int:
    """Return the smallest power of two such that at most ``limit`` pairs have a count at or above it."""
    histogram = counts_df.groupBy(F.expr("length(bin(count))")).count().collect()
    for bit_length, n_pairs in sorted(histogram, reverse=True):
        if (limit := limit - n_pairs) < 0:
            return 2**bit_length
    return 1


@dataclass(frozen=True)
class _TokenBatch:
    """One tokenizer's output for a batch: flat token ids, per-text offsets into them, and token end byte offsets."""

    ids: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class _AlignedTexts:
    """A batch of texts aligned as one concatenated sequence.

    Every text boundary is a token boundary for both tokenizers, so no link or group spans two texts.
    """

    a: _TokenBatch
    b: _TokenBatch
    found: TokenOverlaps
    spelled_ids: pa.StringArray

    @classmethod
    def of(
        cls, aligner: Aligner, texts: pa.Array, a_ids: pa.ListArray, b_ids: pa.ListArray
    ) -> "_AlignedTexts":
        expected_bytes = with_leading_space(texts).cast(pa.binary())
        encodings = []
        is_valid = np.asarray(pc.binary_length(texts)) > 0
        for vocabulary, id_lists in ((aligner.a, a_ids), (aligner.b, b_ids)):
            ids, bounds = flatten_lists(id_lists)
            token_bytes = vocabulary.token_bytes.take(ids)
            is_valid &= np.asarray(
                pc.equal(_concat_by_offsets(token_bytes, bounds), expected_bytes)
            )
            encodings.append(
                (ids, np.diff(bounds), np.asarray(pc.binary_length(token_bytes)))
            )
        token_batches = []
        for ids, token_counts, byte_lengths in encodings:
            valid_mask = is_valid.repeat(token_counts)
            token_batches.append(
                _TokenBatch(
                    ids[valid_mask],
                    lengths_to_offsets(token_counts * is_valid),
                    byte_lengths[valid_mask].cumsum(dtype=np.int32),
                )
            )
        return cls(
            *token_batches,
            find_overlaps(*(batch.ends for batch in token_batches)),
            aligner.spelled_ids,
        )

    @property
    def n_a(self) -> np.ndarray:
        return np.diff(self.a.bounds)

    @property
    def n_b(self) -> np.ndarray:
        return np.diff(self.b.bounds)

    @property
    def n_groups(self) -> np.ndarray:
        return np.diff(np.searchsorted(self._last_links, self._link_bounds))

    @property
    def n_links(self) -> np.ndarray:
        return np.diff(self._link_bounds)

    @property
    def a_ids(self) -> pa.Array:
        return to_lists(self.a.ids, self.a.bounds)

    @property
    def b_ids(self) -> pa.Array:
        return to_lists(self.b.ids, self.b.bounds)

    @property
    def links(self) -> pa.Array:
        return _build_struct_lists(
            self.n_links,
            a_place=(self.found.a, self.a.bounds),
            b_place=(self.found.b, self.b.bounds),
        )

    @property
    def groups(self) -> pa.Array:
        a_last = self.found.a[self._last_links]
        b_last = self.found.b[self._last_links]
        byte_end = self.a.ends[a_last], np.append(0, self.a.ends)[self.a.bounds]
        a_end = (a_last + 1, self.a.bounds)
        b_end = (b_last + 1, self.b.bounds)
        return _build_struct_lists(
            self.n_groups, a_end=a_end, b_end=b_end, byte_end=byte_end
        )

    @property
    def group_text(self) -> pa.Array:
        a_last = self.found.a[self._last_links]
        b_last = self.found.b[self._last_links]
        a_indices = len(_SEPARATORS) * self.a.ids
        b_indices = len(_SEPARATORS) * self.b.ids
        a_indices[a_last] += _SEPARATORS.index("|")
        b_indices[b_last] += _SEPARATORS.index(";")
        b_indices[self.b.bounds[1:][self.n_b > 0] - 1] += _SEPARATORS.index(
            ""
        ) - _SEPARATORS.index(";")
        run_lengths = np.column_stack(
            [np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)]
        ).ravel()
        is_a = np.tile([True, False], len(a_last)).repeat(run_lengths)
        lookup_indices = np.empty(len(is_a), np.int32)
        lookup_indices[np.flatnonzero(is_a)], lookup_indices[np.flatnonzero(~is_a)] = (
            a_indices,
            b_indices,
        )
        return _concat_by_offsets(
            self.spelled_ids.take(lookup_indices), self.a.bounds + self.b.bounds
        )

    @property
    def pairs(self) -> pa.Array:
        keys, run_starts, bounds = self._sorted_pairs
        return to_lists(keys[run_starts], bounds)

    @property
    def pair_links(self) -> pa.Array:
        keys, run_starts, bounds = self._sorted_pairs
        return to_lists(np.diff(run_starts, append=len(keys)).astype(np.int32), bounds)

    @cached_property
    def _link_bounds(self) -> np.ndarray:
        return np.searchsorted(self.found.a, self.a.bounds)

    @cached_property
    def _last_links(self) -> np.ndarray:
        return self.found.last_of_groups

    @cached_property
    def _sorted_pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pair keys sorted within each text, the start of each run of equal keys, and per-text offsets into runs."""
        keys = self.a.ids.take(self.found.a).astype(np.int64) << 32 | self.b.ids.take(
            self.found.b
        )
        for start, stop in pairwise(self._link_bounds.tolist()):
            keys[start:stop].sort()
        is_run_start = np.diff(keys, prepend=-1, append=-1) != 0
        is_run_start[self._link_bounds] = True
        run_starts = np.flatnonzero(is_run_start[:-1])
        return keys, run_starts, np.searchsorted(run_starts, self._link_bounds)


def _concat_by_offsets(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the string or binary values between consecutive ``bounds`` without copying the data buffer."""
    _, offsets, data = values.buffers()
    merged_offsets = np.frombuffer(offsets, np.int32)[values.offset + bounds]
    return pa.Array.from_buffers(
        values.type, len(bounds) - 1, [None, pa.py_buffer(merged_offsets), data]
    )


def _build_struct_lists(
    sizes: np.ndarray, **fields: tuple[np.ndarray, np.ndarray]
) -> pa.Array:
    """Build one list of structs per text from ``(positions, bounds)`` fields, making positions relative to the text."""
    columns = [
        (positions - bounds[:-1].repeat(sizes)).astype(np.int32)
        for positions, bounds in fields.values()
    ]
    return to_lists(
        pa.StructArray.from_arrays(columns, list(fields)), lengths_to_offsets(sizes)
    )
