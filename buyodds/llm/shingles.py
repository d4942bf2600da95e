"""Build each document's set of word shingles, sorted by ascending document frequency across the corpus.

Documents are hash-partitioned into blocks of bounded size. Each block pre-aggregates its shingle counts and shuffles
them to the shingle's bucket, which returns totals only for repeated shingles. This limits skew, since a very common
shingle adds one entry per block to its bucket, and the many shingles that occur only once are not shuffled back.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyodds.llm.frames import compute_task_count
from buyodds.llm.ragged import (
    lengths_to_offsets,
    flatten_lists,
    owners,
    concat_ranges,
    to_lists,
)
from buyodds.llm.texts import Words, iter_ngram_hashes, text_batch_slices

_COUNTS_SCHEMA = "block long, bucket long, fingerprints array<int>, counts array<int>"
_BLOCKS_PER_BUCKET = 2


def build_shingle_sets(
    df: DataFrame, width: int, min_percent: int, block_bytes: int
) -> DataFrame:
    """Return the row count ``n_rows``, shingle set ``size`` and ``shared`` shingles for each id in ``(id, text)``.

    ``shared`` excludes shingles unique to the document, which cannot be in any intersection and would sort first by
    frequency. It is empty if it would cover less than ``min_percent`` of the set. The ``sketch`` column is a
    parity bitmap with two to four bits per shingle in the set, where each shared shingle flips one bit.
    """
    [(text_bytes,)] = df.select(F.sum(F.octet_length("text") + 16)).collect()
    n_blocks = compute_task_count(df.sparkSession, text_bytes, block_bytes)
    n_buckets = compute_task_count(df.sparkSession, n_blocks, _BLOCKS_PER_BUCKET)

    def group_by_block():
        return df.selectExpr(
            f"pmod(xxhash64(id), {n_blocks}) AS block", "id AS id", "text AS text"
        ).groupBy("block")

    def count_shingles(docs: pa.Table) -> pa.Table:
        return _count_block_shingles(docs, width, n_buckets)

    def sort_shingles(docs: pa.Table, totals: pa.Table) -> pa.Table:
        return _sort_block_shingles(docs, totals, width, n_buckets, min_percent)

    totals = (
        group_by_block()
        .applyInArrow(count_shingles, _COUNTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_sum_bucket_counts, _COUNTS_SCHEMA)
    )
    schema = "id long, n_rows long, size long, shared array<long>, sketch array<long>"
    return (
        group_by_block()
        .cogroup(totals.groupBy("block"))
        .applyInArrow(sort_shingles, schema)
    )


def hash_shingles(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles in ascending order, and the count per text."""
    words = Words.between_blanks(pc.ascii_lower(texts))
    lengths = np.diff(words.bounds)
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    bounds = lengths_to_offsets(counts)
    shingles = np.zeros(bounds[-1], np.uint64)
    for n, ngrams in enumerate(iter_ngram_hashes(words.hashes(), width), start=1):
        doc_idx = np.flatnonzero(np.minimum(lengths, width) == n)
        shingles[concat_ranges(bounds[doc_idx], counts[doc_idx])] = ngrams[
            concat_ranges(words.bounds[doc_idx], counts[doc_idx])
        ]
    for start, stop in pairwise(bounds.tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[bounds[:-1][counts > 0]] = True
    return shingles[is_first], np.diff(lengths_to_offsets(is_first)[bounds])


def _block_shingle_sets(docs: pa.Table, width: int) -> tuple[np.ndarray, ...]:
    """Deduplicate a block by id, keeping the max text, and return the ids, row counts, shingles and offsets."""
    docs = docs.sort_by([("id", "ascending"), ("text", "descending")])
    ids, first_idx, n_rows = np.unique(
        docs["id"], return_index=True, return_counts=True
    )
    texts = docs["text"].take(first_idx)
    shingles, sizes = zip(
        *(
            hash_shingles(texts[batch_slice], width)
            for batch_slice in text_batch_slices(texts)
        ),
        strict=True,
    )
    return (
        ids,
        n_rows,
        np.concatenate(shingles),
        lengths_to_offsets(np.concatenate(sizes)),
    )


def _shingle_count_keys(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack the bucket id above a 31-bit fingerprint. Colliding shingles share a count, which only affects ordering."""
    return (((shingles >> 32) % n_buckets) << 31 | shingles & 0x7FFFFFFF).view(np.int64)


def _count_block_shingles(docs: pa.Table, width: int, n_buckets: int) -> pa.Table:
    keys, counts = np.unique(
        _shingle_count_keys(_block_shingle_sets(docs, width)[2], n_buckets),
        return_counts=True,
    )
    bucket_ids, lengths = np.unique(keys >> 31, return_counts=True)
    block_ids = np.full(len(bucket_ids), docs["block"][0].as_py())
    return _build_counts_table(
        block_ids, bucket_ids, keys & 0x7FFFFFFF, counts, lengths_to_offsets(lengths)
    )


def _sum_bucket_counts(asked: pa.Table) -> pa.Table:
    fingerprints, bounds = flatten_lists(asked["fingerprints"])
    group_ids, _ = pd.factorize(fingerprints)
    totals = np.bincount(group_ids, flatten_lists(asked["counts"])[0]).clip(
        max=0x7FFFFFFF
    )[group_ids]
    is_repeated = totals > 1
    return _build_counts_table(
        asked["block"],
        asked["bucket"],
        fingerprints[is_repeated],
        totals[is_repeated],
        lengths_to_offsets(is_repeated)[bounds],
    )


def _build_counts_table(
    block_ids,
    bucket_ids,
    fingerprints: np.ndarray,
    counts: np.ndarray,
    bounds: np.ndarray,
) -> pa.Table:
    to_list_column = partial(to_lists, bounds=bounds)
    columns = [
        block_ids,
        bucket_ids,
        to_list_column(fingerprints.astype(np.int32)),
        to_list_column(counts.astype(np.int32)),
    ]
    return pa.table(columns, names=["block", "bucket", "fingerprints", "counts"])


def _sort_block_shingles(
    docs: pa.Table, totals: pa.Table, width: int, n_buckets: int, min_percent: int
) -> pa.Table:
    ids, n_rows, shingles, bounds = _block_shingle_sets(docs, width)
    fingerprints, total_bounds = flatten_lists(totals["fingerprints"])
    repeated_keys = (
        np.asarray(totals["bucket"])[owners(total_bounds)] << 31 | fingerprints
    )
    key_idx = pd.Index(repeated_keys).get_indexer(
        _shingle_count_keys(shingles, n_buckets)
    )

    sizes = np.diff(bounds)
    n_shared = np.diff(lengths_to_offsets(key_idx >= 0)[bounds])
    n_shared[100 * n_shared < min_percent * sizes] = 0
    shared_idx = np.flatnonzero((key_idx >= 0) & np.repeat(n_shared > 0, sizes))
    frequencies = flatten_lists(totals["counts"])[0][key_idx[shared_idx]]
    shared_bounds = lengths_to_offsets(n_shared)
    # The sort is stable, so frequency ties stay in hash order.
    sorted_shingles = shingles[
        shared_idx[np.lexsort((frequencies, owners(shared_bounds)))]
    ].view(np.int64)
    set_columns = {
        "shared": to_lists(sorted_shingles, shared_bounds),
        "sketch": _build_parity_sketches(sorted_shingles, n_shared, sizes),
    }
    return pa.table({"id": ids, "n_rows": n_rows, "size": sizes} | set_columns)


def _build_parity_sketches(
    shingles: np.ndarray, n_shared: np.ndarray, sizes: np.ndarray
) -> pa.ListArray:
    """Build parity bitmaps with a power-of-two number of 64-bit words, so each can be XOR-folded to half its size."""
    n_words = np.where(n_shared > 0, 2 ** np.frexp(sizes // 32)[1].astype(np.int64), 0)
    bounds = lengths_to_offsets(n_words)
    sketches = np.zeros(bounds[-1], np.int64)
    word_idx = bounds[:-1].repeat(n_shared) + (
        shingles >> 6 & (n_words - 1).repeat(n_shared)
    )
    np.bitwise_xor.at(sketches, word_idx, 1 << (shingles & 63))
    return to_lists(sketches, bounds)
