"""Store a corpus as one ordered stream of bit-packed token ids, split into files for parallel reads and writes."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyodds.llm.bit_packing import TokenReader, TokenWriter, required_bit_width
from buyodds.llm.files import create_file, open_file
from buyodds.llm.frames import (
    BroadcastObject,
    column,
    materialise_parquet,
    compute_task_count,
    clean_text_column,
)
from buyodds.llm.ragged import flatten_lists, batch_slices, to_binaries, to_lists
from buyodds.llm.texts import text_batch_slices
from buyodds.llm.tokenizer import ENCODER_BATCH_BYTES, Encoder, TokenizerFile
from buyodds.sources.storage import literal_glob, qualify_path

_MANIFEST_SCHEMA = "file_no long, file string, bits long, n_docs long, n_tokens long"
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    text_bytes_per_file: int = 64 << 20,
    block_tokens: int = 1 << 16,
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and write the token ids in ascending order of the integer ``id_col``.

    Token ids use the minimum bit width for the vocabulary; see ``bit_packing`` for the file format. Texts are
    range-partitioned by id in a single shuffle, with one file per partition. ``<output_dir>/manifest`` lists the
    files and is committed last and returned. Fails if the directory already contains a manifest.

    Null or empty text is written as just ``end_id``. Null ids sort first, rows with duplicate ids are all written,
    ordered by text, and empty input produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    output_dir = qualify_path(spark, output_dir)
    tokenizer = TokenizerFile.read(tokenizer_file)
    bit_width = required_bit_width(max(tokenizer.size, end_id + 1))
    broadcast_tokenizer = BroadcastObject(spark, tokenizer)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = Encoder(broadcast_tokenizer.value)
        partition_id = TaskContext.get().partitionId()
        file_name = f"part-{partition_id:06d}.tokens"
        with create_file(f"{output_dir}/{file_name}") as stream:
            writer = TokenWriter(stream, bit_width, block_tokens)
            for batch in chain([first_batch], batches):
                for batch_slice in text_batch_slices(
                    batch["text"], ENCODER_BATCH_BYTES
                ):
                    token_ids, bounds = flatten_lists(
                        encoder.encode(batch["text"][batch_slice])
                    )
                    writer.append(
                        batch["id"][batch_slice],
                        np.insert(token_ids, bounds[1:], end_id),
                        np.diff(bounds) + 1,
                    )
            n_docs, n_tokens = writer.finish()
        entry = {
            "file_no": partition_id,
            "file": file_name,
            "bits": bit_width,
            "n_docs": n_docs,
            "n_tokens": n_tokens,
        }
        yield pa.RecordBatch.from_pylist([entry])

    text_df = docs.select(
        column(docs, id_col).cast("long").alias("id"),
        clean_text_column(docs, text_col).alias("text"),
    )
    [(total_bytes,)] = text_df.select(F.sum(F.octet_length("text") + 16)).collect()
    partitioned_df = text_df.repartitionByRange(
        compute_task_count(spark, total_bytes, text_bytes_per_file),
        "id",
        F.substring("text", 1, 32),
    )
    return materialise_parquet(
        partitioned_df.sortWithinPartitions("id", "text").mapInArrow(
            write_partition, _MANIFEST_SCHEMA
        ),
        f"{output_dir}/manifest",
    )


def read_token_files(
    spark: SparkSession, input_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Read the output of ``write_token_files`` as ``(doc_id, start, token_ids)``, with one task per file.

    ``start`` is the document's token offset in the full stream. With ``as_bytes``, ``token_ids`` is a binary column
    of little-endian 32-bit integers instead of an array.
    """
    input_dir = qualify_path(spark, input_dir)
    to_column, ids_type = (
        (to_binaries, "binary") if as_bytes else (to_lists, "array<int>")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{input_dir}/{entry['file']}") as file:
                reader = TokenReader(file)
                for batch_slice in batch_slices(
                    np.diff(reader.doc_bounds), _TOKENS_PER_BATCH
                ):
                    bounds = reader.doc_bounds[batch_slice.start : batch_slice.stop + 1]
                    token_ids = to_column(
                        reader.read(bounds[0], bounds[-1]).astype("<i4"),
                        bounds - bounds[0],
                    )
                    starts = bounds[:-1] + entry["start"]
                    yield pa.record_batch(
                        {
                            "doc_id": reader.doc_ids[batch_slice],
                            "start": starts,
                            "token_ids": token_ids,
                        }
                    )

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        literal_glob(f"{input_dir}/manifest")
    )
    files_df = manifest.selectExpr(
        "file", "sum(n_tokens) OVER (ORDER BY file_no) - n_tokens AS start"
    )
    partitioned_df = files_df.repartition(max(manifest.count(), 1))
    return partitioned_df.mapInArrow(
        read_partition, f"doc_id long, start long, token_ids {ids_type}"
    )
