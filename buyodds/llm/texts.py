"""Vectorised character, word and word n-gram representations of a batch of texts."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from buyodds.llm.ragged import lengths_to_offsets, concat_ranges, batch_slices

# Intermediate arrays are many times larger than the input text, so tasks process batches of about this size.
TEXT_BATCH_BYTES = 1 << 18
# Code point ranges of scripts that are written without spaces: kana and Han ideographs.
_UNSPACED_SCRIPTS = ((0x3040, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x323AF))


def text_batch_slices(
    texts: pa.Array | pa.ChunkedArray, limit: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Split a non-null text column into slices of about ``limit`` bytes, keeping each text whole."""
    return batch_slices(np.asarray(pc.binary_length(texts)), limit)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that spreads unsigned 64-bit values evenly over their range."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, next_word_hashes: np.ndarray
) -> np.ndarray:
    """Return the n-gram hashes after appending one word to each n-gram."""
    return splitmix64(ngram_hashes) + next_word_hashes


def iter_ngram_hashes(word_hashes: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all complete n-grams, by start position, for n = 1 to ``max_n``."""
    ngram_hashes = word_hashes
    yield ngram_hashes
    for length in range(1, max_n):
        ngram_hashes = extend_ngram_hashes(ngram_hashes[:-1], word_hashes[length:])
        yield ngram_hashes


@dataclass(frozen=True)
class Characters:
    """Concatenated code points of a batch of newline-terminated texts, with the offsets of each text."""

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Characters":
        """Decode a non-null text column into code points."""
        strings = texts.to_pylist()
        codes = np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le"), np.uint32)
        return cls(codes, lengths_to_offsets([len(string) + 1 for string in strings]))

    def classify(self, classifier: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply ``classifier`` to every code point through a lookup table, rather than once per occurrence."""
        return classifier(
            np.arange(self.codes.max(initial=0) + 1, dtype=np.uint32)
        ).take(self.codes)


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts: each word's start in ``characters``, its length, and the offsets of each text."""

    characters: Characters
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    _running_hash: np.ndarray

    @classmethod
    def between_blanks(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Tokenise on ASCII whitespace without any normalisation."""
        characters = Characters.of(texts)
        codes = characters.codes
        is_word_char = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
        return cls._find(characters, is_word_char, is_word_char)

    @classmethod
    def normalised(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Tokenise into lowercase alphanumeric words. In scripts without spaces, each character is a word."""
        characters = Characters.of(pc.utf8_lower(texts))
        char_classes = characters.classify(_classify_code_points)
        return cls._find(characters, char_classes > 0, char_classes == 1)

    @classmethod
    def _find(
        cls, characters: Characters, is_word_char: np.ndarray, is_joinable: np.ndarray
    ) -> "Words":
        is_word_start = is_word_char.copy()
        is_word_start[1:] &= ~(is_joinable[1:] & is_joinable[:-1])
        starts = np.flatnonzero(is_word_start)
        word_chars = characters.codes[is_word_char]
        lengths = np.diff(
            np.flatnonzero(is_word_start[is_word_char]), append=len(word_chars)
        )
        # Multilinear hash: each position in a word has its own random odd multiplier.
        multipliers = splitmix64(
            np.arange(1, lengths.max(initial=0) + 1, dtype=np.uint64)
        ) | np.uint64(1)
        running_hash = np.zeros(len(word_chars) + 1, np.uint64)
        np.cumsum(
            multipliers.take(concat_ranges(0, lengths)) * (word_chars + np.uint32(1)),
            out=running_hash[1:],
        )
        return cls(
            characters,
            starts,
            lengths,
            np.searchsorted(starts, characters.bounds),
            running_hash,
        )

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_length`` characters."""
        offsets = lengths_to_offsets(self.lengths)[:-1]
        hashed_lengths = (
            self.lengths
            if prefix_length is None
            else np.minimum(self.lengths, prefix_length)
        )
        return splitmix64(
            self._running_hash[offsets + hashed_lengths] - self._running_hash[offsets]
        )


def _classify_code_points(codes: np.ndarray) -> np.ndarray:
    """Return 0 for separators, 1 for alphanumerics that join into words, and 2 for single-character words."""
    char_classes = np.strings.isalnum(codes.view("U1")).astype(np.uint8)
    for first, last in _UNSPACED_SCRIPTS:
        char_classes[first : last + 1] *= 2
    return char_classes
