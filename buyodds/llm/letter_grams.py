"""Sparse hashed character n-gram features, with margins and gradients for linear classifiers."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from buyodds.llm.ragged import owners
from buyodds.llm.texts import Characters

BUCKET_BITS = 17
NUM_BUCKETS = 1 << BUCKET_BITS
MAX_NGRAM_LENGTH = 4
# Fibonacci hashing: an odd number near 2 ** 32 divided by the golden ratio, which mixes the high bits well.
HASH_MULTIPLIER = 0x9E3779B1
# The text index and the bucket are packed into a single 32-bit key.
MAX_TEXTS = 1 << (32 - BUCKET_BITS)
_SPACE_CODE_POINT = ord(" ")
_LETTERS_AT_ONCE = 1 << 19
_PRODUCTS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class LetterGrams:
    """One L2-normalised sparse vector per text in CSR layout: distinct ``buckets``, ``values`` and offsets (``bounds``).

    Texts are normalised to lowercase words of Unicode letters and marks, delimited by single spaces. Each value is the
    square root of the bucket's relative n-gram frequency, so that a heavily repeated word does not dominate the
    vector. A text with no letters has no buckets.
    """

    buckets: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "LetterGrams":
        """Count all n-grams in up to ``MAX_TEXTS`` non-null texts, without truncating them."""
        if len(texts) > MAX_TEXTS:
            raise ValueError(f"At most {MAX_TEXTS} texts can be counted at once")
        code_points, text_ids = _extract_code_points(texts)
        keys, counts = np.empty(0, np.uint32), np.empty(0)
        for start in range(0, len(code_points), _LETTERS_AT_ONCE):
            window = slice(start, start + _LETTERS_AT_ONCE + MAX_NGRAM_LENGTH - 1)
            new_keys, new_counts = np.unique(
                _ngram_keys(code_points[window], text_ids[window]), return_counts=True
            )
            if start:
                new_keys, inverse = np.unique(
                    np.concatenate([keys, new_keys]), return_inverse=True
                )
                new_counts = np.bincount(inverse, np.concatenate([counts, new_counts]))
            keys, counts = new_keys, new_counts
        key_text_ids = keys >> BUCKET_BITS
        values = np.sqrt(counts / np.bincount(key_text_ids, counts).take(key_text_ids))
        return cls(
            (keys & (NUM_BUCKETS - 1)).astype(np.intp),
            values,
            np.searchsorted(key_text_ids, np.arange(len(texts) + 1)),
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``margins[text, classifier]`` from ``weights[bucket, classifier]`` in double precision."""
        result = np.zeros((len(self.bounds) - 1, weights.shape[1]))
        text_ids = owners(self.bounds)
        chunk_size = _PRODUCTS_AT_ONCE // weights.shape[1]
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(text_ids), chunk_size)
        ):
            text_starts = np.flatnonzero(np.diff(text_ids[chunk], prepend=-1))
            products = (
                weights.take(self.buckets[chunk], axis=0) * self.values[chunk, None]
            )
            result[text_ids[chunk][text_starts]] += np.add.reduceat(
                products, text_starts
            )
        return result

    def gradient(self, margin_gradient: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate ``margin_gradient``, returning the active buckets and the gradient of their weights."""
        active_buckets, inverse = np.unique(self.buckets, return_inverse=True)
        sizes = np.diff(self.bounds)
        return active_buckets, np.column_stack(
            [
                np.bincount(inverse, grad.repeat(sizes) * self.values)
                for grad in margin_gradient.T
            ]
        )


def _extract_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the normalised words and spaces, and the text index of each code point."""
    characters = Characters.of(
        pc.binary_join_element_wise("", pc.utf8_lower(texts).cast(pa.string()), " ")
    )
    unique_codes = np.flatnonzero(np.bincount(characters.codes))
    category_lookup = np.zeros(unique_codes.max(initial=0) + 1, np.uint8)
    category_lookup[unique_codes] = [
        {"L": 2, "M": 1}.get(unicodedata.category(chr(code))[0], 0)
        for code in unique_codes.tolist()
    ]
    categories = category_lookup.take(characters.codes)
    starts = characters.bounds[:-1]
    lengths = np.diff(characters.bounds)
    keep_mask = (categories > 0) | np.roll(categories > 0, 1)
    keep_mask[starts] = True
    keep_mask &= np.repeat(np.maximum.reduceat(categories, starts) == 2, lengths)
    text_ids = np.repeat(np.arange(len(texts), dtype=np.uint32), lengths)
    return (
        np.where(categories > 0, characters.codes, _SPACE_CODE_POINT)[keep_mask],
        text_ids[keep_mask],
    )


def _ngram_keys(code_points: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Return a packed (text index, bucket) key per n-gram that starts in the first ``_LETTERS_AT_ONCE`` positions.

    N-grams that cross a text boundary are excluded.
    """
    keys = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    prefix = text << BUCKET_BITS
    for offset in range(min(MAX_NGRAM_LENGTH, len(code_points))):
        hashes = ((hashes ^ (hashes >> 15))[:-1] + code_points[offset:]) * np.uint32(
            HASH_MULTIPLIER
        )
        size = min(len(hashes), _LETTERS_AT_ONCE)
        keys.append(
            (prefix[:size] | hashes[:size] >> (32 - BUCKET_BITS))[
                text[:size] == text[offset : offset + size]
            ]
        )
    return np.concatenate(keys)
