"""Byte-level BPE encoding and decoding, with divide-and-conquer encoding for long texts.

A long text is recursively split in half, ignoring word boundaries, and the resulting chunks (the leaves of the split
tree) are encoded in parallel. The encodings are then merged bottom-up. Each merge re-encodes a window of tokens around
the chunk boundary, doubling the window until the new tokens match the old ones on both sides.

The result is exact. A token sequence is the encoding of its text if every adjacent pair is, so two encodings can be
spliced at any token they share at the same offset, provided that token is far enough from either text's split point
that the split cannot have changed its word boundaries.
"""

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyodds.llm.frames import BroadcastObject, column, clean_text_column
from buyodds.llm.ragged import (
    lengths_to_offsets,
    flatten_lists,
    batch_slices,
    to_binaries,
    to_lists,
)
from buyodds.llm.texts import text_batch_slices
from buyodds.llm.tokenizer import ENCODER_BATCH_BYTES, Encoder, TokenizerFile

# The pre-tokenizer regex needs at most four characters of context on either side of a word boundary.
_PATTERN_CONTEXT_BYTES = 16
_INITIAL_WINDOW_TOKENS = 32
_TOKENS_PER_BATCH = 1 << 20
_OUTPUT_TYPES = {"token_ids": "array<int>", "id_bytes": "binary", "decoded": "string"}


class TokenByteTable:
    """Lookup table from token id to raw bytes for a byte-level vocabulary."""

    def __init__(self, file: TokenizerFile):
        if not file.is_byte_level:
            raise ValueError(
                "The tokenizer must be a byte-level BPE with the standard split and no normaliser"
            )
        # The vocabulary maps printable bytes to themselves and the rest to consecutive code points from U+0100.
        printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        codepoint_to_byte = dict(
            enumerate(sorted(set(range(0x100)) - set(printable_bytes)), start=0x100)
        )
        config = json.loads(file.definition)
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        token_bytes = [
            added_tokens.get(i)
            or id_to_token.get(i, "").translate(codepoint_to_byte).encode("latin-1")
            for i in range(file.size)
        ]
        self._bytes = pa.array([*token_bytes, b""], pa.binary())
        self.widths = np.asarray(pc.binary_length(self._bytes))
        self.starts_character = np.array(
            [not token or token[0] & 0xC0 != 0x80 for token in token_bytes]
        )
        self.cut_reach = _PATTERN_CONTEXT_BYTES + max(
            map(len, added_tokens.values()), default=0
        )

    def decode(self, token_ids: pa.Array) -> list[str]:
        """Decode each list of ids to text. Unknown and null ids are skipped; invalid UTF-8 becomes U+FFFD."""
        ids = np.asarray(pc.list_flatten(token_ids).fill_null(-1))
        empty_token_id = len(self._bytes) - 1
        tokens = self._bytes.take(
            np.where((ids >= 0) & (ids < empty_token_id), ids, empty_token_id)
        )
        bounds = lengths_to_offsets(
            np.asarray(pc.list_value_length(token_ids).fill_null(0))
        )
        return [
            text.decode(errors="replace")
            for text in pc.binary_join(to_lists(tokens, bounds), b"").to_pylist()
        ]


def split_into_chunks(text: str, leaf_chars: int) -> list[str]:
    """Recursively split a text in half until no chunk is longer than ``leaf_chars``."""
    if len(text) <= leaf_chars:
        return [text]
    return split_into_chunks(text[: len(text) // 2], leaf_chars) + split_into_chunks(
        text[len(text) // 2 :], leaf_chars
    )


def merge_chunk_encodings(
    chunks: list[np.ndarray], encoder: Encoder, byte_table: TokenByteTable
) -> np.ndarray:
    """Merge the encodings of consecutive chunks into the encoding of the full text."""
    if len(chunks) == 1:
        return chunks[0]
    left = merge_chunk_encodings(chunks[: len(chunks) // 2], encoder, byte_table)
    ids = np.concatenate(
        [left, merge_chunk_encodings(chunks[len(chunks) // 2 :], encoder, byte_table)]
    )
    radius = _INITIAL_WINDOW_TOKENS
    while (
        merged_ids := _reencode_boundary(ids, len(left), radius, encoder, byte_table)
    ) is None:
        radius *= 2
    return merged_ids


def _reencode_boundary(
    ids: np.ndarray,
    boundary: int,
    radius: int,
    encoder: Encoder,
    byte_table: TokenByteTable,
) -> np.ndarray | None:
    """Re-encode ``radius`` tokens on each side of the boundary and splice them in.

    Return None if either side has no safe splice point where the old and new tokens match.
    """
    start = max(boundary - radius, 0)
    end = min(boundary + radius, len(ids))
    while not byte_table.starts_character[ids[start]]:
        start -= 1
    while end < len(ids) and not byte_table.starts_character[ids[end]]:
        end += 1
    old_ids = ids[start:end]
    new_ids = encoder.encode_text(
        *byte_table.decode(to_lists(old_ids, [0, len(old_ids)]))
    )

    old_offsets = lengths_to_offsets(byte_table.widths[old_ids])
    new_offsets = lengths_to_offsets(byte_table.widths[new_ids])
    _, old_indices, new_indices = np.intersect1d(
        old_offsets[:-1], new_offsets[:-1], return_indices=True
    )

    def find_splice_point(start_byte: int, end_byte: int) -> tuple[int, int] | None:
        margins = np.minimum(
            old_offsets[old_indices] - start_byte,
            end_byte - old_offsets[old_indices + 1],
        )
        matches = np.flatnonzero(
            (old_ids[old_indices] == new_ids[new_indices])
            & (margins >= byte_table.cut_reach)
        )
        return (
            (old_indices[matches[0]], new_indices[matches[0]]) if len(matches) else None
        )

    left = (0, 0) if start == 0 else find_splice_point(0, old_offsets[boundary - start])
    right = (
        (len(old_ids), len(new_ids))
        if end == len(ids)
        else find_splice_point(old_offsets[boundary - start], old_offsets[-1])
    )
    if left is None or right is None:
        return None
    return np.concatenate(
        [ids[: start + left[0]], new_ids[left[1] : right[1]], ids[start + right[0] :]]
    )


def encode(
    docs_df: DataFrame,
    tokenizer_file: str,
    outputs: Sequence[str] = ("token_ids",),
    id_col: str = "doc_id",
    text_col: str = "text",
    leaf_chars: int = 1 << 15,
) -> DataFrame:
    """Encode each full text, matching the ``tokenizers`` library, and return ``(id_col, *outputs)``.

    ``outputs`` can include ``token_ids``, ``id_bytes`` (the ids as little-endian 32-bit integers) and ``decoded``
    (the same result as ``decode``, without sending the ids to a second worker).

    Texts of at most ``leaf_chars`` characters are encoded as a single chunk, without a shuffle. Only the chunks of
    longer texts are shuffled, and each task merges the chunks of one text at a time.

    A null or empty text yields no token ids. Each input row produces one output row, even if its id is null or
    duplicated, and empty input returns an empty DataFrame. Other columns are ignored.
    """
    if leaf_chars < 1 or not _OUTPUT_TYPES.keys() >= set(outputs):
        raise ValueError(
            f"leaf_chars must be at least 1, and outputs among {', '.join(_OUTPUT_TYPES)}"
        )
    file = TokenizerFile.read(tokenizer_file)
    broadcast_tokenizer = BroadcastObject(
        docs_df.sparkSession, (file, TokenByteTable(file))
    )

    def encode_column(
        df: DataFrame, source_col: str, output_cols: Sequence[str]
    ) -> DataFrame:
        """Replace ``source_col``, either raw ``text`` or the encoded chunks in ``leaves``, with ``output_cols``."""

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = None
            for batch in batches:
                encoder, byte_table = (
                    encoder or Encoder(broadcast_tokenizer.value[0]),
                    broadcast_tokenizer.value[1],
                )
                for row_slice, ids in _iter_token_id_batches(
                    batch[source_col], encoder, byte_table
                ):
                    passthrough = {
                        name: batch[name][row_slice]
                        for name in batch.column_names
                        if name != source_col
                    }
                    yield pa.record_batch(
                        passthrough
                        | {name: _output(name, ids, byte_table) for name in output_cols}
                    )

        schema_df = df.drop(source_col).selectExpr(
            "*",
            *(f"CAST(NULL AS {_OUTPUT_TYPES[name]}) {name}" for name in output_cols),
        )
        return df.mapInArrow(encode_batches, schema_df.schema)

    @F.arrow_udf("array<string>")
    def split_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            (split_into_chunks(text.as_py(), leaf_chars) for text in texts),
            pa.list_(pa.string()),
        )

    texts_df = docs_df.select(
        column(docs_df, id_col).alias("id"),
        clean_text_column(docs_df, text_col).alias("text"),
    )
    is_long = (F.octet_length("text") > leaf_chars) & (F.length("text") > leaf_chars)
    chunks_df = (
        texts_df.filter(is_long)
        .select(
            "id",
            F.sha2("text", 256).alias("digest"),
            split_texts("text").alias("leaves"),
        )
        .select("id", "digest", F.posexplode_outer("leaves").alias("place", "text"))
        .groupBy("id", "digest", "place", "text")
        .agg(F.count("*").alias("repeats"))
    )
    grouped_chunks_df = (
        encode_column(chunks_df, "text", ["token_ids"])
        .groupBy("id", "digest", "repeats")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, token_ids))).token_ids AS leaves"
            )
        )
    )
    long_texts_df = encode_column(grouped_chunks_df, "leaves", outputs).selectExpr(
        "*", "explode(sequence(1, repeats))"
    )
    short_texts_df = encode_column(texts_df.filter(~is_long), "text", outputs)
    return short_texts_df.union(long_texts_df.select("id", *outputs)).toDF(
        id_col, *outputs
    )


def _iter_token_id_batches(
    source: pa.Array, encoder: Encoder, byte_table: TokenByteTable
) -> Iterator[tuple[slice, pa.ListArray]]:
    """Yield ``(row slice, token ids)`` in small batches from a column of texts or of encoded chunk lists."""
    if pa.types.is_nested(source.type):
        for row, chunks in enumerate(source):
            ids, bounds = flatten_lists(chunks.values)
            merged_ids = merge_chunk_encodings(
                np.split(ids, bounds[1:-1]), encoder, byte_table
            )
            yield slice(row, row + 1), to_lists(merged_ids, [0, len(merged_ids)])
    else:
        for row_slice in text_batch_slices(source, ENCODER_BATCH_BYTES):
            yield row_slice, encoder.encode(source[row_slice])


def _output(name: str, token_ids: pa.ListArray, byte_table: TokenByteTable) -> pa.Array:
    if name == "decoded":
        return pa.array(byte_table.decode(token_ids), pa.string())
    if name == "id_bytes":
        ids, bounds = flatten_lists(token_ids)
        return to_binaries(ids.astype("<u4"), bounds)
    return token_ids


def decode(spark: SparkSession, token_ids: Column | str, tokenizer_file: str) -> Column:
    """Decode a column of token ids to text, including special tokens, matching the ``tokenizers`` library.

    A null or empty list decodes to an empty string. Unknown and null ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    broadcast_table = BroadcastObject(
        spark, TokenByteTable(TokenizerFile.read(tokenizer_file))
    )

    @F.arrow_udf("string")
    def decoded(id_lists: pa.Array) -> pa.Array:
        token_counts = np.asarray(pc.list_value_length(id_lists).fill_null(0))
        batches = [
            pa.array(broadcast_table.value.decode(id_lists[row_slice]), pa.string())
            for row_slice in batch_slices(token_counts, _TOKENS_PER_BATCH)
        ]
        return pa.chunked_array(batches, pa.string()).combine_chunks()

    return decoded(token_ids)
