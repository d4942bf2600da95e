"""Test WARC archive round trips with Spark and the standard library, using synthetic records."""

import gzip
import json
from datetime import UTC, datetime
from pathlib import Path

import pandas as pd
import pytest

from buyodds.llm import jobs, jobs_sql, warc
from buyodds.llm.warc_records import CorruptRecordError
from tests.llm.corpus import make_documents_df, random_sentences
from tests.support import assert_tables_equal, run_sql

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_id: int, block: bytes) -> bytes:
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:test:{record_id}>"
    )
    header += f"\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


RECORDS = [
    make_warc_record(0, b""),
    make_warc_record(1, make_warc_record(9, b"nested")),
    make_warc_record(2, bytes(range(256)) * 9000),
    make_warc_record(3, b"\r\n\r\n"),
]
WARC_BYTES = b"".join(RECORDS)
# File name -> (content, number of complete records). The last four inputs are intentionally corrupt.
INPUTS = {
    "whole.warc.gz": (gzip.compress(WARC_BYTES), 4),
    "cut anywhere.warc.gz": (
        gzip.compress(WARC_BYTES[:30]) + gzip.compress(WARC_BYTES[30:]),
        4,
    ),
    "_plain.warc": (WARC_BYTES, 4),
    "empty.warc.gz": (b"", 0),
    "bad-short.warc": (WARC_BYTES[:5000], 2),
    "bad-truncated.warc.gz": (gzip.compress(WARC_BYTES)[:-4000], 2),
    "bad-junk.warc.gz": (gzip.compress(RECORDS[0] + b"junk"), 1),
    "bad-length.warc": (b"WARC/1.0\r\nContent-Length: many\r\n\r\n", 0),
}


def test_normalise_writes_each_complete_record_as_indexed_gzip_member(spark, tmp_path):
    for name, (content, _) in INPUTS.items():
        (tmp_path / name).write_bytes(content)
    paths_df = make_documents_df(
        spark,
        [(None,), *[(str(tmp_path / name),) for name in INPUTS] * 2],
        "path string",
    )
    report = warc.normalise_archives(paths_df, str(tmp_path / "out")).collect()
    assert len(report) == len(INPUTS)
    for row in report:
        name, archive = (
            Path(row.source).name,
            tmp_path / "out" / "archives" / row.archive,
        )
        content, expected = archive.read_bytes(), RECORDS[: INPUTS[name][1]]
        index = [
            json.loads(line) for line in Path(f"{archive}.idx").read_text().splitlines()
        ]
        assert (row.n_records, row.error is not None) == (
            len(expected),
            name.startswith("bad"),
        )
        assert [
            gzip.decompress(content[entry["offset"] :][: entry["length"]])
            for entry in index
        ] == expected
        assert gzip.decompress(content) == b"".join(expected)
    index_df = warc.read_index(spark, str(tmp_path / "out")).where(
        "record_id = '<urn:test:1>'"
    )
    assert [row.payload for row in warc.read_records(index_df).collect()] == [
        make_warc_record(9, b"nested")
    ] * 5


def test_edge_case_pages_round_trip(spark, tmp_path):
    duplicate_page = "é" * 500
    long_page = random_sentences(400_000, 1)
    rows = [
        (1, None, None),
        (2, "http://a.example/x y\r\nWARC-Type: forged", ""),
        (3, "", long_page),
        (4, "u", duplicate_page),
    ]
    rows += [
        (None, "v", duplicate_page),
        (9, "w", duplicate_page),
        (9, "w", duplicate_page),
    ]
    records_df = warc.build_warc_records(
        make_documents_df(spark, rows, PAGES_SCHEMA), datetime(2024, 3, 1, tzinfo=UTC)
    )
    warc.normalise_archives(
        warc.write_archives(records_df, str(tmp_path / "streams")),
        str(tmp_path / "seekable"),
    )
    actual = warc.read_records(
        warc.read_index(spark, str(tmp_path / "seekable")), split_bytes=300
    ).collect()
    pages = {row.fields.get("warc-page-id"): row for row in actual}
    assert len(actual) == 7 and {row.fields["warc-date"] for row in actual} == {
        "2024-03-01T00:00:00Z"
    }
    assert [pages[n].payload.decode() for n in "12349"] == [
        "",
        "",
        long_page,
        "",
        duplicate_page,
    ]
    assert [pages[n].fields["warc-type"] for n in "1239"] == ["response"] * 4
    assert pages["1"].fields["warc-target-uri"] == "about:blank"
    for revisit in pages["4"], pages[None]:
        assert (revisit.fields["warc-type"], revisit.http_fields["content-length"]) == (
            "revisit",
            "1000",
        )
        assert revisit.fields["warc-refers-to"] == pages["9"].fields["warc-record-id"]


def test_read_index_raises_without_completed_archives(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no completely normalised"):
        warc.read_index(spark, str(tmp_path))


@pytest.mark.parametrize("count", [0, 300])
def test_archived_pages_matches_sql_for_duplicates_near_size_threshold(
    spark, tmp_path, count
):
    html = [
        ["x" * 1000, "x" * 999, "x" * 1000, None, "", f"page {n}"][n % 6]
        for n in range(count)
    ]
    pages = pd.DataFrame(
        {"page_id": range(count), "url": "http://a.example/", "html": html}
    )
    pages.astype({"page_id": "int64", "url": "string", "html": "string"}).to_parquet(
        tmp_path / "pages.parquet"
    )
    assert_tables_equal(
        jobs.archived_pages(spark, str(tmp_path)),
        run_sql(str(tmp_path), jobs_sql.ARCHIVED_PAGES),
    )


@pytest.mark.parametrize("fault", ["cut stream", "emptied stream", "oversized header"])
def test_incomplete_archive_fails_job_and_preserves_previous_output(
    spark, tmp_path, folder, monkeypatch, fault
):
    pages = pd.DataFrame(
        {
            "page_id": range(20),
            "url": "u",
            "html": [random_sentences(500, n) for n in range(20)],
        }
    )
    pages.to_parquet(tmp_path / "pages.parquet")
    jobs.archived_pages(spark, str(tmp_path), folder.root)
    previous_path = folder.path("archives")
    write_archives = warc.write_archives

    def write_and_truncate(*args):
        streams_df = write_archives(*args)
        stream = Path(streams_df.first().path.removeprefix("file:"))
        stream.write_bytes(
            stream.read_bytes()[
                : stream.stat().st_size // 2 if fault == "cut stream" else 0
            ]
        )
        return streams_df

    if fault == "oversized header":
        pages.assign(url=["u" * (17 << 20), *"u" * 19]).to_parquet(
            tmp_path / "pages.parquet"
        )
    else:
        monkeypatch.setattr(warc, "write_archives", write_and_truncate)
    with pytest.raises(CorruptRecordError, match="of 20 records"):
        jobs.archived_pages(spark, str(tmp_path), folder.root)
    assert folder.path("archives") == previous_path


def test_archived_pages_matches_sql(spark, small_data):
    assert_tables_equal(
        jobs.archived_pages(spark, small_data),
        run_sql(small_data, jobs_sql.ARCHIVED_PAGES),
    )
