"""Write web pages to WARC archives and read archives into a table of payload chunks.

Tasks stream the files through pyarrow's file systems, so the folder must be accessible to pyarrow from every
executor: a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import io
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from typing import Any
from urllib.parse import quote
from uuid import UUID, uuid4, uuid5

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulbook.llm.warc_format import stream_chunks, write_record
from haulbook.operators.skew import join_lookup
from haulbook.sources.files import Folder
from haulbook.sources.scratch import materialize

CHUNK_BYTES = 2**16

_CHUNK_SCHEMA = """archive string, record_id string, chunk_number long, data binary, bytes_so_far long,
    digest_so_far string, is_last boolean, headers map<string, string>"""
_BATCH_BYTES, _BATCH_ROWS = 2**22, 2048
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    compression_level: int = 1,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``; return archive paths and record counts.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is written as
    a response record, and the others as revisit records that reference it and have no payload. Each partition is
    written to a temporary file and renamed to ``.warc.gz`` on completion, so task retries are idempotent. ``folder``
    must be new or empty.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and a page without an ID is always a
    response. Payloads of any length are compressed in chunks. Duplicate rows produce duplicate records, other columns
    are ignored, and empty input produces no archives. The output columns are ``archive`` and ``records``.
    """
    if Folder(pages.sparkSession, folder).find("*"):
        raise FileExistsError(f"{folder} is not empty")
    payload = coalesce(col("html").cast("binary"), lit(b""))
    records = pages.select("page_id", "url", payload.alias("payload"))
    records = records.withColumns(
        {"digest": sha2("payload", 256), "size": length("payload")}
    )
    originals = (
        records.where(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    is_revisit = coalesce(col("page_id") > col("original"), lit(False))
    deduplicated = (
        join_lookup(records, originals.drop("copies"), "digest", "left")
        .withColumn("payload", when(is_revisit, b"").otherwise(col("payload")))
        .withColumn("original", when(is_revisit, col("original")))
    )
    warc_date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = _ArchiveWriter(folder.rstrip("/"), uuid4(), warc_date, compression_level)
    return materialize(
        deduplicated.mapInArrow(writer.write, "archive string, records long"),
        "archives",
    )


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the WARC files listed in the ``archive`` column into one row per ``record_id`` and ``chunk_number``.

    Each row has up to ``chunk_bytes`` of the payload in ``data``, the cumulative length in ``bytes_so_far`` and the
    running SHA-256 in ``digest_so_far``. The row flagged ``is_last`` therefore describes the full payload, and also
    has the record's ``headers``. An empty payload yields one empty chunk. Memory use is independent of record size.

    Files may be uncompressed or gzipped. Null and duplicate paths are ignored, and a corrupt file fails the job.
    """
    if chunk_bytes < 1:
        raise ValueError("A chunk holds at least one byte")
    schema = StructType.fromDDL(_CHUNK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            filesystem, path = _resolve_filesystem(archive)
            rows, buffered_bytes = [], 0
            with io.BufferedReader(
                filesystem.open_input_stream(path), CHUNK_BYTES
            ) as stream:
                for chunk in stream_chunks(stream, chunk_bytes):
                    rows.append(chunk | {"archive": archive})
                    buffered_bytes += len(chunk["data"])
                    if buffered_bytes >= _BATCH_BYTES or len(rows) == _BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    paths = archives.select("archive").dropna().distinct()
    return paths.repartitionByRange(max(paths.count(), 1), "archive").mapInArrow(
        read_partition, schema
    )


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record in a chunk table, with its computed ``payload_bytes`` and ``payload_digest``.

    A revisit takes both values, plus ``original_headers``, from the response it references; they are null if that
    response is not in the table. ``intact`` indicates whether the digest matches the record's declared SHA-256.
    """
    records = materialize(
        chunks.where("is_last").select(
            "archive",
            "record_id",
            col("headers")["warc-type"].alias("record_type"),
            "headers",
            struct("bytes_so_far", "digest_so_far").alias("payload"),
        ),
        "warc-records",
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = (
        records.where(is_revisit)
        .drop("payload")
        .withColumn("original_id", col("headers")["warc-refers-to"])
    )
    originals = (
        records.where(~is_revisit)
        .select(
            col("record_id").alias("original_id"),
            col("headers").alias("original_headers"),
            "payload",
        )
        .join(revisits.select("original_id").distinct(), "original_id", "left_semi")
        .dropDuplicates(["original_id"])
    )
    resolved = join_lookup(revisits, originals, "original_id", "left").drop(
        "original_id"
    )
    declared = nullif(
        regexp_extract(col("headers")["warc-payload-digest"], "^sha256:(.{64})$", 1),
        lit(""),
    )
    return (
        records.where(~is_revisit)
        .unionByName(resolved, allowMissingColumns=True)
        .withColumns(
            {
                "payload_bytes": col("payload.bytes_so_far"),
                "payload_digest": col("payload.digest_so_far"),
            }
        )
        .withColumn("intact", lower(declared) == col("payload_digest"))
        .drop("payload")
    )


@dataclass(frozen=True)
class _ArchiveWriter:
    """Writes one partition to a WARC archive.

    Record IDs are derived deterministically from the crawl ID, so a revisit can reference another task's record.
    """

    folder: str
    crawl: UUID
    date: str
    level: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        filesystem, folder = _resolve_filesystem(self.folder)
        filesystem.create_dir(folder)
        name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        temp_path = f"{folder}/.{uuid4().hex}"
        count = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            for batch in chain([first_batch], batches):
                for row, payload in zip(
                    batch.drop_columns("payload").to_pylist(), batch["payload"]
                ):
                    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}"
                    view = memoryview(payload.as_buffer())
                    write_record(
                        stream,
                        self._headers(row),
                        f"{http}\r\n\r\n".encode(),
                        view,
                        CHUNK_BYTES,
                        self.level,
                    )
                count += batch.num_rows
        filesystem.move(temp_path, f"{folder}/{name}")
        yield pa.record_batch(
            {"archive": [f"{self.folder}/{name}"], "records": [count]}
        )

    def _headers(self, row: dict[str, Any]) -> dict[str, Any]:
        headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": self._record_id(row["page_id"], row["digest"]),
            "WARC-Date": self.date,
            "WARC-Target-URI": quote(
                row["url"] or "about:blank", safe=string.punctuation
            ),
            "WARC-Payload-Digest": f"sha256:{row['digest']}",
            "Page-ID": row["page_id"],
            "Content-Type": "application/http; msgtype=response",
        }
        if row["original"] is None:
            return headers
        original_id = self._record_id(row["original"], row["digest"])
        return headers | {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
        }

    def _record_id(self, page_id: int | None, digest: str) -> str:
        return f"<{uuid5(self.crawl, f'{page_id} {digest}').urn}>"


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to a pyarrow file system and a path within it."""
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", location)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))
