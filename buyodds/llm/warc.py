"""Web archives: write pages as WARC records, make whole-file gzip archives seekable, and read them by index.

An archive stored as a single gzip stream is not splittable: one task must read it from the start.
``normalise_archives`` decompresses it once and rewrites each record as a separate gzip member. The sidecar index then
allows parallel reads, and filtering the index avoids decompressing records that are not needed.
"""

import gzip
import hashlib
import io
import json
import posixpath
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyodds.llm import warc_records
from buyodds.llm.files import create_file, open_file
from buyodds.llm.frames import (
    column,
    prepare_join_side,
    materialise_parquet,
    compute_task_count,
    clean_text_column,
)
from buyodds.sources.storage import exists, literal_glob, qualify_path

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, target_uri string"
_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_RECORDS_SCHEMA = pa.schema(
    {"fields": _FIELDS_TYPE, "http_fields": _FIELDS_TYPE, "payload": pa.binary()}
)
_MAX_BUFFER_BYTES = 8 << 20


def build_warc_records(
    pages: DataFrame, captured_at: datetime | None = None, min_revisit_bytes: int = 1000
) -> DataFrame:
    """Build one WARC ``record`` per ``(page_id, url, html)`` row, with the UTF-8 encoded HTML as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id``
    becomes a response record, and the others become revisit records that refer to it and store no payload. Page ids
    are stored in the extension fields ``WARC-Page-ID`` and ``WARC-Refers-To-Page-ID``.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Null ids sort lowest.
    Duplicate rows produce duplicate records, and empty input produces none. Pages are never truncated. Other columns
    are ignored.
    """
    uri = F.coalesce(
        F.nullif(clean_text_column(pages, "url"), F.lit("")), F.lit("about:blank")
    )
    for whitespace in " \t\r\n":
        uri = F.replace(uri, F.lit(whitespace), F.lit(f"%{ord(whitespace):02X}"))
    page_id = column(pages, "page_id").cast("long")
    payload = clean_text_column(pages, "html").cast("binary")
    captures = pages.select(
        page_id.alias("page_id"), uri.alias("uri"), payload.alias("payload")
    )
    captures = captures.withColumn("digest", F.sha1("payload"))
    originals = (
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    return (
        captures.join(prepare_join_side(originals), "digest", "left")
        .withColumn("original", F.expr("nullif(original, page_id)"))
        .selectExpr(
            "* EXCEPT (payload)",
            r"""concat(
                binary('HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n'),
                binary('Content-Length: ' || length(payload) || '\r\n\r\n'),
                if(original IS NULL, payload, X'')) AS block""",
        )
        .selectExpr(rf"""concat(
                binary(concat_ws('\r\n',
                    'WARC/1.1',
                    'WARC-Type: ' || if(original IS NULL, 'response', 'revisit'),
                    'WARC-Record-ID: ' || {_record_id("coalesce(string(page_id), uri)")},
                    'WARC-Date: {warc_date}',
                    'WARC-Target-URI: ' || uri,
                    'WARC-Page-ID: ' || page_id,
                    'WARC-Payload-Digest: sha1:' || digest,
                    if(original IS NULL, NULL, 'WARC-Profile: {_REVISIT_PROFILE}'),
                    'WARC-Refers-To: ' || {_record_id("original")},
                    'WARC-Refers-To-Page-ID: ' || original,
                    'Content-Type: application/http; msgtype=response',
                    'Content-Length: ' || length(block),
                    '\r\n')),
                block,
                binary('\r\n\r\n')) AS record""")
    )


def _record_id(page_key_sql: str) -> str:
    """Return SQL for a name-based UUID of a page and its payload.

    The UUID is deterministic, so a revisit record can reference its response record without a join.
    """
    uuid_regex_args = (
        "'(.{8})(.{4}).(.{3}).(.{3})(.{12})', '<urn:uuid:$1-$2-3$3-8$4-$5>'"
    )
    return f"regexp_replace(md5({page_key_sql} || ':' || digest), {uuid_regex_args})"


def write_archives(records: DataFrame, folder: str, level: int = 1) -> DataFrame:
    """Write each partition of ``records`` as a single-stream ``.warc.gz`` and return a ``(path, n_records)`` manifest.

    The manifest is committed last, as ``<folder>/manifest``. The write fails if the folder already has one.
    """
    folder = qualify_path(records.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        path = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        batch_sizes = []

        def iter_record_bytes() -> Iterator[bytes]:
            for batch in chain([first_batch], batches):
                batch_sizes.append(batch.num_rows)
                yield from (record.as_py() for record in batch["record"])

        with create_file(path) as archive:
            archive.writelines(
                warc_records.compress_gzip_member(iter_record_bytes(), level)
            )
        yield pa.record_batch({"path": [path], "n_records": [sum(batch_sizes)]})

    return materialise_parquet(
        records.select("record").mapInArrow(
            write_partition, "path string, n_records long"
        ),
        f"{folder}/manifest",
    )


def validate_archive_report(manifest: DataFrame, report: DataFrame) -> None:
    """Raise if the ``normalise_archives`` report contains an error or its record counts differ from ``manifest``."""
    joined = manifest.selectExpr("path AS source", "n_records AS n_written").join(
        report, "source", "left"
    )
    if failed := joined.filter(
        "error IS NOT NULL OR NOT n_records <=> n_written"
    ).first():
        counts = f"{failed.n_records} of {failed.n_written} records"
        raise warc_records.CorruptRecordError(
            f"{failed.source} gave {counts}: {failed.error or 'it ends early'}"
        )


def normalise_archives(archives: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite the archives listed in the ``path`` column with one gzip member per record, and index them.

    An input may be a single gzip stream, multiple members split at arbitrary offsets, or uncompressed. One task
    streams each input, record by record, to ``<folder>/archives/<name>.warc.gz`` and writes a ``<name>.warc.gz.idx``
    sidecar with one JSON line per record. The report ``(source, archive, n_records, error)`` is committed last, as
    ``<folder>/manifest``, and returned.

    For a corrupt input, the complete records before the corruption are kept and the cause is reported in ``error``.
    Null paths are dropped, paths are deduplicated, and empty input gives an empty report. A missing or unreadable
    file fails the job. Other columns are ignored.
    """
    folder = qualify_path(archives.sparkSession, folder)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for source in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            stem = re.sub(
                r"\A[._]+|(\.warc)?(\.gz)?\Z|[^\w.-]", "", posixpath.basename(source)
            )
            name = f"{stem}-{hashlib.sha1(source.encode()).hexdigest()[:16]}.warc.gz"
            n_records, error = _rewrite_archive(
                source, f"{folder}/archives/{name}", level
            )
            report = {"source": [source], "archive": [name], "n_records": [n_records]}
            yield pa.record_batch(report | {"error": pa.array([error], pa.string())})

    sources = archives.select("path").dropna().distinct()
    partitioned = sources.repartition(max(sources.count(), 1))
    report = partitioned.mapInArrow(
        normalise_partition,
        "source string, archive string, n_records long, error string",
    )
    return materialise_parquet(report, f"{folder}/manifest")


def _rewrite_archive(source: str, target: str, level: int) -> tuple[int, str | None]:
    n_records = 0
    with open_file(source) as file, create_file(f"{target}.idx") as index, create_file(
        target
    ) as archive:
        stream = io.BufferedReader(file, 1 << 20)
        if stream.peek(2).startswith(b"\x1f\x8b"):
            stream = gzip.GzipFile(fileobj=stream)
        try:
            while (header := warc_records.read_header(stream)) is not None:
                offset = archive.tell()
                # Buffer the compressed record so that a truncated one is never written to the archive.
                archive.writelines(
                    list(
                        warc_records.compress_gzip_member(
                            warc_records.iter_record_chunks(header, stream), level
                        )
                    )
                )
                fields = warc_records.parse_header_fields(header)
                entry = {
                    "archive": posixpath.basename(target),
                    "offset": offset,
                    "length": archive.tell() - offset,
                    "record_type": fields.get("warc-type"),
                    "record_id": fields.get("warc-record-id"),
                    "target_uri": fields.get("warc-target-uri"),
                }
                index.write(f"{json.dumps(entry)}\n".encode())
                n_records += 1
        except (
            warc_records.CorruptRecordError,
            gzip.BadGzipFile,
            zlib.error,
            EOFError,
        ) as error:
            return n_records, str(error)
    return n_records, None


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read normalised archives' sidecar indexes as ``(archive, offset, length, record_type, record_id, target_uri)``."""
    folder = qualify_path(spark, folder)
    if not exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no completely normalised archives")
    reader = spark.read.schema(_INDEX_SCHEMA).options(
        pathGlobFilter="*.idx", recursiveFileLookup=True, mode="FAILFAST"
    )
    return reader.json(literal_glob(folder)).withColumn(
        "archive", F.concat(F.lit(f"{folder}/archives/"), "archive")
    )


def read_records(index: DataFrame, split_bytes: int = 8 << 20) -> DataFrame:
    """Read the records referenced by ``index`` as ``(fields, http_fields, payload)``, with lower-cased field names.

    Archives are partitioned across tasks in splits of ``split_bytes``, and each split is read in offset order.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        records, buffered_bytes = [], 0
        for path, archive_entries in groupby(entries, lambda entry: entry["archive"]):
            with open_file(path) as archive:
                for entry in archive_entries:
                    record = warc_records.parse_member(
                        archive.read_at(entry["length"], entry["offset"])
                    )
                    records.append(
                        dict(zip(_RECORDS_SCHEMA.names, record, strict=True))
                    )
                    buffered_bytes += entry["length"] + len(records[-1]["payload"])
                    if buffered_bytes >= _MAX_BUFFER_BYTES:
                        yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)

    entries = index.select("archive", "offset", "length")
    [(total_bytes,)] = entries.select(F.sum("length")).collect()
    n_partitions = compute_task_count(index.sparkSession, total_bytes, 8 * split_bytes)
    partitioned = entries.repartition(
        n_partitions, "archive", F.expr(f"offset DIV {split_bytes}")
    )
    schema = (
        "fields map<string, string>, http_fields map<string, string>, payload binary"
    )
    return partitioned.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, schema
    )
