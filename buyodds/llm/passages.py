"""Split texts into passages of roughly equal length and extract character, word and repetition features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from buyodds.llm.ragged import lengths_to_offsets, owners, concat_ranges
from buyodds.llm.texts import Words

PASSAGE_WORDS = 48
_NUM_CHARACTER_CLASSES = 8
_WORD_BUCKETS = 64
_MAX_WORD_LENGTH = 12
# Repetition is detected by comparing each word with the preceding words at these lags.
_REPEAT_DISTANCES = (1, 2, 3, 4)
NUM_FEATURES = (
    _NUM_CHARACTER_CLASSES**2
    + _WORD_BUCKETS
    + _MAX_WORD_LENGTH
    + len(_REPEAT_DISTANCES)
)
# Word pseudo-count added to frequency denominators, which shrinks the features of very short passages towards zero.
_SMOOTHING_WORDS = 8
_CHARACTERS_PER_WORD = 6


@dataclass(frozen=True)
class Passages:
    """One row of ``features`` per passage, per-text row offsets (``bounds``), and each passage's character ``spans``."""

    features: np.ndarray
    bounds: np.ndarray
    spans: tuple[np.ndarray, np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array) -> "Passages":
        """Split each text into passages of at most ``PASSAGE_WORDS`` words. An empty text yields one passage."""
        words = Words.between_blanks(texts)
        text_starts = words.characters.bounds
        word_counts = np.diff(words.bounds)
        passage_counts = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
        bounds = lengths_to_offsets(passage_counts)
        text_ids = owners(bounds)
        passage_positions = concat_ranges(0, passage_counts)
        word_bounds = np.append(
            words.bounds[text_ids]
            + passage_positions * word_counts[text_ids] // passage_counts[text_ids],
            len(words.starts),
        )
        starts = text_starts[text_ids]
        starts[passage_positions > 0] = words.starts[
            word_bounds[:-1][passage_positions > 0]
        ]
        character_bounds = np.append(starts, text_starts[-1])

        character_classes = words.characters.classify(_classify_characters)
        class_bigrams = (
            np.roll(character_classes, 1) * _NUM_CHARACTER_CLASSES + character_classes
        )
        hashes = words.hashes()
        word_positions = concat_ranges(0, word_counts)
        repeat_masks = (
            (hashes == np.roll(hashes, distance)) & (word_positions >= distance)
            for distance in _REPEAT_DISTANCES
        )
        feature_blocks = [
            np.sqrt(
                _smoothed_frequencies(
                    class_bigrams,
                    _NUM_CHARACTER_CLASSES**2,
                    character_bounds,
                    _CHARACTERS_PER_WORD,
                )
            ),
            _smoothed_frequencies(
                (hashes % _WORD_BUCKETS).astype(int), _WORD_BUCKETS, word_bounds
            ),
            _smoothed_frequencies(
                np.minimum(words.lengths, _MAX_WORD_LENGTH) - 1,
                _MAX_WORD_LENGTH,
                word_bounds,
            ),
            *(
                _smoothed_frequencies(is_repeat, 2, word_bounds)[:, 1:]
                for is_repeat in repeat_masks
            ),
        ]
        ends = np.minimum(character_bounds[1:], text_starts[text_ids + 1] - 1)
        return cls(
            np.hstack(feature_blocks, dtype=np.float32),
            bounds,
            (starts - text_starts[text_ids], ends - text_starts[text_ids]),
        )


def _smoothed_frequencies(
    values: np.ndarray, n_bins: int, bounds: np.ndarray, values_per_word: int = 1
) -> np.ndarray:
    """Return the smoothed relative frequency of each value in ``0 .. n_bins - 1`` for each passage."""
    counts = np.bincount(
        owners(bounds) * n_bins + values, minlength=(len(bounds) - 1) * n_bins
    )
    return counts.reshape(-1, n_bins) / (
        np.diff(bounds)[:, None] + _SMOOTHING_WORDS * values_per_word
    )


def _classify_characters(codes: np.ndarray) -> np.ndarray:
    """Classify code points as newline, whitespace, uppercase, other letter, digit, full stop, prose punctuation or other."""
    characters = codes.view("U1")
    conditions = [
        characters == "\n",
        np.strings.isspace(characters),
        np.strings.isupper(characters),
        np.strings.isalpha(characters),
        np.strings.isdigit(characters),
        characters == ".",
        np.isin(characters, list(",;:?'\"()-")),
    ]
    return np.select(conditions, range(len(conditions)), len(conditions)).astype(
        np.uint8
    )
