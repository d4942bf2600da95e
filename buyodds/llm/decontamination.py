"""Detect benchmark contamination in documents using approximate matching with a pigeonhole filter.

An item that allows k word edits is split into k + 1 segments, so any match contains at least one segment unchanged.
Segments are looked up by exact hash, and only the window around each hit is verified with Myers' bit-parallel edit
distance. The corpus is scanned without a shuffle; the items are broadcast in blocks of bounded size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyodds.llm.frames import BroadcastObject, column, clean_text_column
from buyodds.llm.ragged import lengths_to_offsets, owners, concat_ranges, batch_slices
from buyodds.llm.texts import Words, iter_ngram_hashes, text_batch_slices
from buyodds.runtime import checkpoint

# Maximum number of leading words of a segment used as its lookup key.
_LOOKUP_WORDS = 8
# N-grams that occur more often than this across items (e.g. a common question stem) are not selective enough.
_FREQUENT_HASH_THRESHOLD = 8
_HITS_PER_BATCH = 1 << 13
_SKETCH_BITS = 256
_LEAK_FIELDS = ("item_id", "distance", "item_words", "span_start", "span_end")


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items ``(item_id, text)`` to search for, where ``item_id`` is an integer.

    An item matches a text if the word-level edit distance (insertions, deletions and substitutions) to some span of
    the text is at most ``error_percent`` of the item's word count, rounded down. Case, punctuation and whitespace
    are ignored. Items without words, including null and empty ones, never match, and duplicate rows are
    deduplicated. Every ``block_chars`` characters of items require one additional scan of the corpus.
    """

    items: DataFrame
    error_percent: int = 20
    block_chars: int = 32 << 20

    def __post_init__(self):
        if not 0 <= self.error_percent < 100:
            raise ValueError("error_percent must be between 0 and 99")

    def find_leaks(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return one row ``(id_col, item_id, distance, item_words, span_start, span_end)`` per text and matched item.

        Each row describes the best match, with ties going to the earliest. Spans are zero-based, end-exclusive
        character offsets. Null and empty texts never match, and long texts are not truncated. Rows with null or
        duplicate ids are searched as usual. If either input is empty, so is the result. Other columns are ignored.
        """
        texts_df = docs.select(
            column(docs, id_col).alias("id"),
            clean_text_column(docs, text_col).alias("text"),
        )
        leaks_df = texts_df.select(
            "id", *(F.lit(None).cast("long").alias(name) for name in _LEAK_FIELDS)
        ).limit(0)
        for block_idx, matches in enumerate(self._searches(texts_df["text"])):
            leaks_df = (checkpoint(leaks_df) if block_idx else leaks_df).union(
                texts_df.select("id", F.inline(matches))
            )
        return leaks_df.toDF(id_col, *_LEAK_FIELDS)

    def drop_contaminated(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Return the rows whose text matches no item, preserving all columns. Null and empty texts are kept."""
        for block_idx, matches in enumerate(
            self._searches(clean_text_column(docs, text_col))
        ):
            docs = (checkpoint(docs) if block_idx else docs).where(F.size(matches) == 0)
        return docs

    def _searches(self, text: Column) -> Iterator[Column]:
        """Yield one array column per block of items, listing the items that match ``text``.

        After receiving a column, the caller must materialise the result built from the previous one. The previous
        block's broadcast is then released, so no executor holds more than two blocks regardless of benchmark size.
        """
        previous_index = None
        for items in self._blocks():
            index = BroadcastObject(
                self.items.sparkSession, SegmentIndex(items, self.error_percent)
            )
            yield _find_leaks(text, index)
            if previous_index:
                previous_index.release()
            previous_index = index

    def _blocks(self) -> Iterator[Sequence[tuple[int, str]]]:
        items_df = self.items.select(
            column(self.items, "item_id").cast("long"),
            clean_text_column(self.items, "text"),
        ).distinct()
        block, block_size = [], 0
        for item in items_df.toLocalIterator():
            block.append(item)
            block_size += len(item[1]) + 16
            if block_size >= self.block_chars:
                yield block
                block, block_size = [], 0
        if block:
            yield block


def _find_leaks(text: Column, index: BroadcastObject) -> Column:
    @F.arrow_udf(
        f"array<struct<{', '.join(f'{name}: long' for name in _LEAK_FIELDS)}>>"
    )
    def find_leaks_udf(texts: pa.Array) -> pa.Array:
        leaks = [
            matches
            for batch in text_batch_slices(texts)
            for matches in index.value.search(texts[batch])
        ]
        return pa.array(
            leaks, pa.list_(pa.struct([(name, pa.int64()) for name in _LEAK_FIELDS]))
        )

    return find_leaks_udf(text)


class SegmentIndex:
    """Inverted index from segment hash to item for one block of items, stored with the items' word hashes."""

    def __init__(self, items: Sequence[tuple[int, str]], error_percent: int):
        self._item_ids = [item_id for item_id, _ in items]
        texts = pa.array([text for _, text in items], pa.string())
        batches = [
            (words.hashes(), np.diff(words.bounds))
            for words in _iter_word_batches(texts)
        ]
        self._words, self._sizes = map(np.concatenate, zip(*batches, strict=True))
        self._firsts = lengths_to_offsets(self._sizes)
        self._budgets = self._sizes * error_percent // 100

        self._sketches = np.zeros((len(items), _SKETCH_BITS // 8), np.uint8)
        byte_idx, bit_mask = _sketch_bit_positions(self._words)
        np.bitwise_or.at(self._sketches, (owners(self._firsts), byte_idx), bit_mask)

        item_idx, offsets, lengths, hashes = self._pieces()
        self._lengths = set(lengths.tolist())
        order = np.argsort(hashes)
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        self._hashes = pd.Index(unique_hashes)
        self._hash_bounds = lengths_to_offsets(counts)
        self._piece_items = item_idx[order]
        self._piece_offsets = offsets[order]

    def _pieces(self) -> tuple[np.ndarray, ...]:
        """Return the item index, offset, length and hash of every segment.

        Items are split evenly unless that produces a high-frequency segment. Any k + 1 non-overlapping segments are
        valid, so such items use the longest rare n-grams that fit instead.
        """
        counts = np.where(self._sizes > 0, self._budgets + 1, 0)
        item_idx, segment_idx = owners(
            segment_bounds := lengths_to_offsets(counts)
        ), concat_ranges(0, counts)
        offsets = segment_idx * self._sizes[item_idx] // counts[item_idx]
        lengths = np.minimum(
            (segment_idx + 1) * self._sizes[item_idx] // counts[item_idx] - offsets,
            _LOOKUP_WORDS,
        )
        hashes = np.zeros(len(item_idx), np.uint64)
        for n, ngrams in enumerate(
            iter_ngram_hashes(self._words, _LOOKUP_WORDS), start=1
        ):
            hashes[lengths == n] = ngrams[
                (self._firsts[item_idx] + offsets)[lengths == n]
            ]
        is_frequent = _count_occurrences(hashes) > _FREQUENT_HASH_THRESHOLD
        items_to_resplit = np.unique(item_idx[is_frequent])
        max_length = lengths[is_frequent].max(initial=1)
        for n, ngrams in enumerate(
            islice(iter_ngram_hashes(self._words, max_length), 1, None), start=2
        ):
            rare_starts = np.append(
                np.flatnonzero(_count_occurrences(ngrams) <= _FREQUENT_HASH_THRESHOLD),
                len(self._words),
            )
            starts = np.zeros(len(item_idx), np.int64)
            cursors = self._firsts[:-1].copy()
            for i in range(counts[items_to_resplit].max()):
                pending = items_to_resplit[counts[items_to_resplit] > i]
                cursors[pending] = (
                    rare_starts.take(
                        np.searchsorted(rare_starts, cursors[pending]), mode="clip"
                    )
                    + n
                )
                starts[segment_bounds[pending] + i] = cursors[pending] - n
            resplit_items = items_to_resplit[
                cursors[items_to_resplit] <= self._firsts[items_to_resplit + 1]
            ]
            updated_idx = concat_ranges(
                segment_bounds[resplit_items], counts[resplit_items]
            )
            offsets[updated_idx], lengths[updated_idx] = (
                starts[updated_idx] - self._firsts[item_idx[updated_idx]],
                n,
            )
            hashes[updated_idx] = ngrams[starts[updated_idx]]
        return item_idx, offsets, lengths, hashes

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return, for each text, the best match of every item found in it."""
        words = Words.normalised(texts)
        hashes = words.hashes()
        best_matches = [{} for _ in range(len(texts))]
        for doc_idx, item_idx, start, stop in self._windows(hashes, words.bounds):
            pattern = self._words[
                self._firsts[item_idx] : self._firsts[item_idx + 1]
            ].tolist()
            window = hashes[start:stop].tolist()
            max_edits = self._budgets[item_idx]
            if sum(map(set(pattern).__contains__, window)) < len(pattern) - max_edits:
                continue
            distance, end = find_best_match(pattern, window)
            if distance <= max_edits and (
                item_idx not in best_matches[doc_idx]
                or distance < best_matches[doc_idx][item_idx][1]
            ):
                first = (
                    start + end - find_best_match(pattern[::-1], window[:end][::-1])[1]
                )
                last = start + end - 1
                span = int(words.starts[first]), int(
                    words.starts[last] + words.lengths[last]
                )
                doc_start = int(words.characters.bounds[doc_idx])
                best_matches[doc_idx][item_idx] = (
                    self._item_ids[item_idx],
                    distance,
                    len(pattern),
                    span[0] - doc_start,
                    span[1] - doc_start,
                )
        return [list(matches.values()) for matches in best_matches]

    def _windows(self, hashes: np.ndarray, bounds: np.ndarray) -> list[list[int]]:
        """Return candidate windows ``(doc_idx, item_idx, start, stop)`` around segment hits, merging overlaps."""
        windows = [np.empty((0, 4), np.int64)]
        for n, ngrams in enumerate(
            iter_ngram_hashes(hashes, max(self._lengths, default=1)), start=1
        ):
            if n in self._lengths:
                hash_idx = self._hashes.get_indexer(ngrams)
                positions = np.flatnonzero(hash_idx >= 0)
                starts = self._hash_bounds[hash_idx[positions]]
                stops = self._hash_bounds[hash_idx[positions] + 1]
                for batch in batch_slices(counts := stops - starts, _HITS_PER_BATCH):
                    hits = np.repeat(positions[batch], counts[batch]), concat_ranges(
                        starts[batch], counts[batch]
                    )
                    windows.append(self._promising(*hits, hashes, bounds))
        merged = []
        for window in np.unique(np.vstack(windows), axis=0).tolist():
            if merged and merged[-1][:2] == window[:2] and window[2] <= merged[-1][3]:
                merged[-1][3] = max(merged[-1][3], window[3])
            else:
                merged.append(window)
        return merged

    def _promising(
        self,
        positions: np.ndarray,
        segment_idx: np.ndarray,
        hashes: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        """Return the hit windows in which enough words pass the item's sketch (a Bloom filter) to allow a match."""
        doc_idx = np.searchsorted(bounds, positions, side="right") - 1
        item_idx = self._piece_items[segment_idx]
        aligned_start = positions - self._piece_offsets[segment_idx]
        start = np.maximum(aligned_start - self._budgets[item_idx], bounds[doc_idx])
        stop = np.minimum(
            aligned_start + self._sizes[item_idx] + self._budgets[item_idx],
            bounds[doc_idx + 1],
        )
        windows = np.unique(np.column_stack([doc_idx, item_idx, start, stop]), axis=0)
        is_candidate = np.zeros(len(windows), bool)
        for batch in batch_slices(windows[:, 3] - windows[:, 2], 64 * _HITS_PER_BATCH):
            _, item_idx, start, stop = windows[batch].T
            byte_idx, bit_mask = _sketch_bit_positions(
                hashes[concat_ranges(start, stop - start)]
            )
            in_sketch = (
                self._sketches[item_idx.repeat(stop - start), byte_idx] & bit_mask > 0
            )
            is_candidate[batch] = np.diff(
                lengths_to_offsets(in_sketch)[lengths_to_offsets(stop - start)]
            ) >= self._needed(item_idx)
        return windows[is_candidate]

    def _needed(self, item_idx: np.ndarray) -> np.ndarray:
        return self._sizes[item_idx] - self._budgets[item_idx]


def _sketch_bit_positions(word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sketch byte index and bit mask for each word hash."""
    bit_idx = (word_hashes % np.uint64(_SKETCH_BITS)).astype(np.uint8)
    return bit_idx // 8, np.uint8(1) << bit_idx % 8


def _count_occurrences(hashes: np.ndarray) -> np.ndarray:
    codes, _ = pd.factorize(hashes)
    return np.bincount(codes)[codes]


def _iter_word_batches(texts: pa.Array) -> Iterator[Words]:
    return (Words.normalised(texts[batch]) for batch in text_batch_slices(texts))


def find_best_match(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any span of ``text``, and the first such span's end offset.

    Uses Myers' algorithm (JACM 1999), which encodes each column of the distance matrix as two bit vectors holding
    the positive and negative vertical deltas.
    """
    symbol_masks = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, start=1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best
