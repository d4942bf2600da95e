"""Load Hugging Face ``tokenizers`` files, broadcast them to executors and encode texts in batches."""

import json
import os
import string
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from buyodds.llm.ragged import lengths_to_offsets, flatten_lists, to_lists
from buyodds.llm.texts import text_batch_slices

ENCODER_BATCH_BYTES = 2 << 20
_REMEMBERED_BYTES = 32 << 20
_WORDS_PER_CHAIN = 64
_CLOSING_PUNCTUATION = b".,;:!?#$%&*)"

# Normaliser and pre-tokenizer steps of the two tokenizer families with known word boundaries.
_BYTE_LEVEL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_WORD_LEVEL_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file, read once and broadcast so that executors need no local copy.

    ``splits_words`` is true if no token spans a word boundary. ``is_byte_level`` is true if, in addition, the
    tokens concatenate to the text's bytes and are determined by BPE merges alone.
    """

    definition: str
    size: int
    splits_words: bool
    is_byte_level: bool

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read a ``tokenizer.json`` on the driver."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        model = config["model"]
        added_tokens = config["added_tokens"]
        steps = _steps(config["normalizer"]) + _steps(config["pre_tokenizer"])
        is_plain_bpe = (
            model["type"] == "BPE"
            and not model.get("dropout")
            and all(map(_is_split_safe, added_tokens))
        )
        has_extra_options = any(
            map(
                model.get,
                ("continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
            )
        )
        ids = (
            model["vocab"].values()
            if isinstance(model["vocab"], dict)
            else range(len(model["vocab"]))
        )
        return cls(
            definition,
            size=max(chain(ids, (token["id"] for token in added_tokens))) + 1,
            splits_words=is_plain_bpe
            and steps in (_BYTE_LEVEL_STEPS, _WORD_LEVEL_STEPS),
            is_byte_level=is_plain_bpe
            and steps == _BYTE_LEVEL_STEPS
            and not has_extra_options,
        )


def _steps(step: dict | None) -> list[dict]:
    if step is None:
        return []
    if step["type"] == "Sequence":
        return [
            leaf
            for child in step.get("normalizers", step.get("pretokenizers"))
            for leaf in _steps(child)
        ]
    return [{name: value for name, value in step.items() if name != "trim_offsets"}]


def _is_split_safe(token: dict) -> bool:
    needs_context = any(
        token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
    )
    return (
        not needs_context
        and not _find_word_boundaries(
            np.frombuffer(token["content"].encode(), np.uint8)
        ).any()
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets at which both known tokenizer families always start a new token.

    Boundaries fall before a space or newline that follows a visible character, and before closing punctuation that
    follows a letter.
    """
    is_letter, is_punct = np.zeros((2, 256), bool)
    is_letter[list(string.ascii_letters.encode())] = True
    is_punct[list(_CLOSING_PUNCTUATION)] = True
    ends_visible_char = (data > 0x20) & (data < 0x7F)
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_space = (data == 0x20) | (data == 0x0A)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (ends_visible_char[:-1] & is_space[1:]) | (
        is_letter.take(data[:-1]) & is_punct.take(data[1:])
    )
    return is_boundary


class Encoder:
    """Encode texts to the same token ids as ``tokenizers``, without special tokens, truncation or padding.

    Most words in a corpus repeat, so where the tokenizer allows it, each distinct word is encoded once and its ids
    are stored in a size-bounded, per-task cache.
    """

    def __init__(self, file: TokenizerFile):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(file.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_words = file.splits_words
        self._forget()

    def encode_text(self, text: str) -> np.ndarray:
        """Return the token ids of a single text."""
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        if not self._splits_words:
            return self._ask_library(texts)
        data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
        text_offsets = lengths_to_offsets(np.asarray(pc.binary_length(texts)))
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        ids, token_offsets = flatten_lists(self._look_up(words))
        return to_lists(ids, token_offsets[np.searchsorted(word_offsets, text_offsets)])

    def _look_up(self, words: pa.StringArray) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        dict_encoded = words.dictionary_encode()
        dict_indices = np.asarray(
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1)
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        is_alpha = np.asarray(
            pc.match_substring_regex(dict_encoded.dictionary, r"\A[ \n]?\pL+\z")
        )
        for mask, encode_fn in (is_alpha, self._ask_in_chains), (
            ~is_alpha,
            self._ask_library,
        ):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._words = pa.concat_arrays(
                [self._words, dict_encoded.dictionary.take(misses)]
            )
            self._ids = pa.concat_arrays(
                [self._ids, encode_fn(dict_encoded.dictionary.take(misses))]
            )
        return self._ids.take(cache_indices).take(dict_encoded.indices)

    def _ask_in_chains(self, words: pa.Array) -> pa.ListArray:
        """Encode alphabetic words in concatenated groups to amortise the per-call overhead.

        The separator is a digit because it does not merge with the letters on either side.
        """
        items = words.to_pylist()
        starts = range(0, len(words), _WORDS_PER_CHAIN)
        joined = pa.array(
            [
                "0".join([*items[start : start + _WORDS_PER_CHAIN], ""])
                for start in starts
            ],
            pa.string(),
        )
        ids = flatten_lists(self._ask_library(joined))[0]
        sep_ids = self.encode_text("0")
        sep_positions = np.flatnonzero(np.isin(ids, sep_ids))
        if len(sep_positions) != len(words):
            return self._ask_library(words)
        return to_lists(
            np.delete(ids, sep_positions),
            np.append(0, sep_positions - np.arange(len(sep_positions))),
        )

    def _ask_library(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for batch in text_batch_slices(texts, 1 << 12):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch].to_pylist(), add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], chunks[0].type)
            )
        return pa.concat_arrays(chunks)

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
