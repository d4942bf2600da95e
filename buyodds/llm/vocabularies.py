"""Tokenizers with a known token-to-bytes mapping: byte-level BPE and SentencePiece.

Both prepend a space to each text and treat special-token strings as plain text. Their files are read once on the
driver and sent to the executors.
"""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from buyodds.llm.ragged import lengths_to_offsets, flatten_lists, to_lists
from buyodds.llm.tokenizer import Encoder, TokenizerFile

_SPACE_MARKER = "▁"
_REMEMBERED_BYTES = 32 << 20

EncodeFn = Callable[[pa.Array], pa.ListArray]


def with_leading_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each text so that it matches the concatenated bytes of its tokens."""
    return pc.binary_join_element_wise("", texts.cast(pa.string()), " ")


@dataclass(frozen=True)
class ByteLevelVocabulary:
    """A byte-level BPE file from the ``tokenizers`` library, with ``token_bytes`` indexed by token id."""

    file: TokenizerFile
    token_bytes: pa.BinaryArray

    @classmethod
    def read(cls, path: str) -> "ByteLevelVocabulary":
        """Read a ``tokenizer.json``."""
        file = TokenizerFile.read(path)
        config = json.loads(file.definition)
        if not file.is_byte_level or not all(
            token["special"] for token in config["added_tokens"]
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        # Visible Latin-1 bytes map to themselves; the other bytes map to code points starting at U+0100.
        remapped_bytes = [
            byte
            for byte in range(256)
            if not chr(byte).isprintable() or byte == ord(" ")
        ]
        byte_decoder = dict(enumerate(remapped_bytes, 256))
        token_bytes = [b""] * file.size
        for token_text, token_id in config["model"]["vocab"].items():
            token_bytes[token_id] = token_text.translate(byte_decoder).encode(
                "latin-1", "replace"
            )
        without_added_tokens = replace(
            file, definition=json.dumps(config | {"added_tokens": []})
        )
        return cls(without_added_tokens, pa.array(token_bytes, pa.binary()))

    def encoder(self) -> EncodeFn:
        """Return a function that encodes non-null texts to token ids. Create one per task."""
        encoder = Encoder(self.file)
        return lambda texts: encoder.encode(with_leading_space(texts))


@dataclass(frozen=True)
class PieceVocabulary:
    """A SentencePiece model, with ``token_bytes`` indexed by token id.

    ``splits_words`` is true if no piece spans a word and the space that follows it.
    """

    model: bytes
    token_bytes: pa.BinaryArray
    splits_words: bool

    @classmethod
    def read(cls, path: str) -> "PieceVocabulary":
        """Read a ``.model`` file."""
        model = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(len(processor))))
        token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if processor.is_byte(token_id)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]
        spans_words = any(
            re.search(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}", piece) for piece in pieces
        )
        return cls(model, pa.array(token_bytes, pa.binary()), not spans_words)

    def encoder(self) -> EncodeFn:
        """Return a function that encodes non-null, non-empty texts to token ids. Create one per task."""
        return _SentencePieceEncoder(self).encode


Vocabulary = ByteLevelVocabulary | PieceVocabulary


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE or SentencePiece vocabulary, depending on the file extension."""
    return (
        ByteLevelVocabulary.read(path)
        if path.endswith(".json")
        else PieceVocabulary.read(path)
    )


class _SentencePieceEncoder:
    """Encode each distinct word once where the model allows it, storing the ids in a size-bounded cache."""

    def __init__(self, vocabulary: PieceVocabulary):
        self._processor = SentencePieceProcessor(model_proto=vocabulary.model)
        self._splits_words = vocabulary.splits_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._splits_words:
            return self._ask_library(texts)
        prefixed = with_leading_space(texts)
        data = np.frombuffer(b"".join(prefixed.cast(pa.binary()).to_pylist()), np.uint8)
        text_offsets = lengths_to_offsets(np.asarray(pc.binary_length(prefixed)))
        is_space = data == ord(" ")
        is_boundary = np.append(is_space & ~np.roll(is_space, 1), False)
        # SentencePiece adds a leading space to each word but not to empty input, so keep a final space with its word.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        ).dictionary_encode()
        ids, token_offsets = flatten_lists(
            self._look_up(words.dictionary).take(words.indices)
        )
        return to_lists(ids, token_offsets[np.searchsorted(word_offsets, text_offsets)])

    def _look_up(self, distinct_words: pa.StringArray) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._words, self._ids = self._words[:0], self._ids[:0]
        dict_indices = np.asarray(
            pc.index_in(self._words, distinct_words).fill_null(-1)
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays(
            [self._ids, self._ask_library(pc.utf8_slice_codeunits(uncached_words, 1))]
        )
        return self._ids.take(cache_indices)

    def _ask_library(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            self._processor.encode(texts.to_pylist(), num_threads=1), self._ids.type
        )
