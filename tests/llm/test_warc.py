"""Tests for reading and writing WARC archives. The pages and corrupt archives are synthetic."""

import gzip
import hashlib
import io
import tracemalloc

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from haulbook.llm import plans
from haulbook.llm.warc import read_chunks, summarize_records, write_archives
from haulbook.llm.warc_format import DamagedArchiveError, stream_chunks
from tests.llm.corpus import collect_sorted_by_id, generate_text, table, write_corpus

LONG_TEXT = (
    generate_text("page", 40_000) + "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
)
PAGES = [
    (7, "https://a.test/é x\r\nWARC-Type: revisit", "é" * 50),
    (3, None, "é" * 50),
    (4, "", "x" * 99),
    (5, "", "x" * 99),
    (6, "", None),
    (8, "", ""),
    (9, "", LONG_TEXT),
    (9, "", LONG_TEXT),
    (10, "", LONG_TEXT),
    (None, "", LONG_TEXT),
]


def sha256_hex(data):
    return hashlib.sha256(data).hexdigest()


def test_duplicate_payloads_of_at_least_100_bytes_become_revisits_of_lowest_id(
    spark, tmp_path
):
    rows = collect_sorted_by_id(
        plans.warc_round_trip(spark, write_corpus(tmp_path, pages=PAGES)), "page_id"
    )
    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    assert [row["page_id"] for row in rows] == [3, 4, 5, 6, 7, 8, 9, 9, 10, None]
    for row in rows:
        payload = payloads[row["page_id"]]
        original_id = {7: 3, 10: 9}.get(row["page_id"])
        assert (row["payload_bytes"], row["payload_digest"], row["intact"]) == (
            len(payload),
            sha256_hex(payload),
            True,
        )
        assert (row["record_type"], row["refers_to"]) == (
            "revisit" if original_id else "response",
            original_id,
        )


def test_chunks_reassemble_payload_and_include_running_digest(spark, tmp_path):
    pages = table(spark, "pages", [(1, "https://a.test/", LONG_TEXT)]).withColumns(
        {"digest": lit(1), "size": lit(2)}
    )
    archives = write_archives(pages, f"{tmp_path}/a folder")
    chunks = collect_sorted_by_id(
        read_chunks(archives.union(archives), 50_000), "chunk_number"
    )
    payload = LONG_TEXT.encode()
    assert b"".join(chunk["data"] for chunk in chunks) == payload
    assert [chunk["is_last"] for chunk in chunks] == [False] * (
        len(payload) // 50_000
    ) + [True]
    assert all(
        chunk["digest_so_far"] == sha256_hex(payload[: chunk["bytes_so_far"]])
        for chunk in chunks
    )

    (file,) = (tmp_path / "a folder").iterdir()
    header, _, block = gzip.decompress(file.read_bytes()).partition(b"\r\n\r\n")
    assert header.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    ) and header.endswith(b"Length: %d" % (len(block) - 4))
    with pytest.raises(FileExistsError):
        write_archives(pages, f"{tmp_path}/a folder")


def test_task_retry_does_not_write_duplicate_records(spark, settings, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("died for the test")

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    pages = table(spark, "pages", PAGES)
    write_archives(pages.mapInArrow(fail_on_first_attempt, pages.schema), str(tmp_path))
    archives = spark.createDataFrame(
        [(str(path),) for path in tmp_path.glob("*.warc.gz")], "archive string"
    )
    assert summarize_records(read_chunks(archives)).count() == len(PAGES)


def test_reader_memory_depends_on_chunk_size_not_record_size(tmp_path):
    with gzip.open(tmp_path / "large.warc.gz", "wb", 1) as file:
        file.writelines(
            [
                b"WARC/1.0\r\ncontent-length: %d\r\nX: folded\r\n line\r\n\r\n" % 2**26,
                *[b"x" * 2**20] * 64,
            ]
        )
    tracemalloc.start()
    with gzip.open(tmp_path / "large.warc.gz") as file:
        (last_chunk,) = (
            chunk for chunk in stream_chunks(file, 2**16) if chunk["is_last"]
        )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (last_chunk["bytes_so_far"], last_chunk["headers"]["x"]) == (
        2**26,
        "folded line",
    ) and peak_bytes < 2**21


@pytest.mark.parametrize(
    "data",
    [b"<html>", b"WARC/1.1\r\nWARC-Ty", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort"],
)
def test_rejects_corrupt_archive(data):
    with pytest.raises(DamagedArchiveError):
        list(stream_chunks(io.BytesIO(data), 4))
