"""Write web pages as WARC archives, and read archives back with their segmented records reassembled."""

from __future__ import annotations

import hashlib
import itertools
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    sha1,
    sort_array,
    struct,
    unhex,
    when,
)

from rezone.llm import warc_format
from rezone.llm.scratch import hadoop_path
from rezone.operators.groups import aggregate_for_join
from rezone.runtime import materialize

# Maps each record column to its WARC header. Page-Id is this library's extension.
_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "page_id": "page-id",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
    "refers_to_id": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
    "segment_no": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_METADATA_COLUMNS = (
    "archive",
    "record_type",
    "record_id",
    "url",
    "page_id",
    "refers_to_id",
)
_LOGICAL_RECORD_COLUMNS = (*_METADATA_COLUMNS, "content_type", "stated_digest")

_MAX_SEGMENT_BYTES = 2**23
_RECORDS_PER_BATCH = 512


@dataclass(frozen=True)
class _RecordBuilder:
    """Builds the WARC records for one set of archives inside a Spark task."""

    path: str
    date: str
    segment_bytes: int
    chunk_bytes: int

    def _record_id(self, *key_parts: object) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((self.path, self.date, *key_parts))).urn}>"

    def _headers(
        self, record_type: str, record_id: str, page: dict
    ) -> dict[str, object]:
        url = re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: f"%{ord(match[0]):02X}",
            page["url"] or "about:blank",
        )
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": self.date,
            "WARC-Target-URI": url,
        }

    def _about_payload(self, page: dict) -> dict[str, object]:
        return {
            "Page-Id": page["page_id"],
            "WARC-Payload-Digest": warc_format.labelled_digest(page["sha1"]),
        }

    def response(self, page: dict) -> Iterator[bytes]:
        """Yield a response record, followed by continuation records if its block exceeds ``segment_bytes``."""
        block = warc_format.build_http_response(page["payload"], self.chunk_bytes)
        origin_id = self._record_id(page["sha1"])
        first, *rest = (
            block[start : start + self.segment_bytes]
            for start in range(0, len(block), self.segment_bytes)
        )
        headers = self._headers("response", origin_id, page) | self._about_payload(page)
        headers |= {
            "Content-Type": "application/http;msgtype=response",
            "WARC-Segment-Number": 1 if rest else None,
        }
        yield warc_format.serialise_record(headers, first)
        for segment_no, segment in enumerate(rest, 2):
            headers = self._headers(
                "continuation", self._record_id(page["sha1"], segment_no), page
            )
            headers |= {
                "WARC-Segment-Origin-ID": origin_id,
                "WARC-Segment-Number": segment_no,
            }
            headers["WARC-Segment-Total-Length"] = (
                len(block) if segment_no == len(rest) + 1 else None
            )
            yield warc_format.serialise_record(headers, segment)

    def revisit(self, page: dict) -> Iterator[bytes]:
        """Yield a revisit record that references the response with the same payload."""
        headers = self._headers(
            "revisit", f"<{uuid.uuid4().urn}>", page
        ) | self._about_payload(page)
        headers |= {
            "WARC-Profile": warc_format.REVISIT_PROFILE,
            "WARC-Refers-To": self._record_id(page["sha1"]),
        }
        yield warc_format.serialise_record(headers, b"")

    def lines(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode each record as a gzip member without its last byte.

        That byte is the high byte of the uncompressed size and always zero, so the NUL line separator restores it.
        """
        pages = (page for batch in batches for page in batch.to_pylist())
        page_records = (
            self.revisit(page) if page["payload"] is None else self.response(page)
            for page in pages
        )
        for records in itertools.batched(
            itertools.chain.from_iterable(page_records), _RECORDS_PER_BATCH
        ):
            if max(map(len, records)) >= 2 * _MAX_SEGMENT_BYTES:
                raise ValueError("A URL is too long for a WARC header.")
            yield pa.record_batch(
                {
                    "line": [
                        zlib.compress(record, 1, wbits=31)[:-1] for record in records
                    ]
                }
            )


def _responses_and_revisits(pages: DataFrame) -> DataFrame:
    """Return one row per page, keeping each payload only on its first page. Duplicates are dropped map-side."""
    payload = coalesce("html", lit("")).cast("binary")
    hashed = pages.select(
        "page_id", "url", payload.alias("payload"), unhex(sha1(payload)).alias("sha1")
    )
    sort_key = (isnull("page_id").alias("unnumbered"), "page_id", "url")
    responses = (
        hashed.groupBy("sha1")
        .agg(F.min(struct(*sort_key, "payload")).alias("first"))
        .select("sha1", "first.*")
    )

    index = materialize(
        hashed.drop("payload").withColumn("row_no", monotonically_increasing_id())
    )
    first_pages = aggregate_for_join(
        index, ["sha1"], F.min(struct(*sort_key, "row_no")).alias("first")
    )
    revisits = (
        index.join(first_pages, "sha1")
        .where("row_no != first.row_no")
        .select("sha1", "page_id", "url")
    )
    return responses.drop("unnumbered").unionByName(revisits, allowMissingColumns=True)


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    segment_bytes: int = 2**14,
    chunk_bytes: int = 2**12,
    archive_bytes: int = 2**27,
) -> None:
    """Write a record per row of ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in the new directory ``path``.

    Pages are deduplicated by payload: the one with the smallest id becomes a response and the others revisits.
    Ties are broken by URL, null ids sort last, and duplicate rows produce only one response. Null html is treated
    as empty. A missing URL is written as ``about:blank``; spaces and control characters in URLs are percent-encoded.

    Responses are encoded in HTTP chunks of ``chunk_bytes`` and split into segments of ``segment_bytes``, so the
    blocks in a file never total more than ``archive_bytes``. Each record is compressed separately.
    """
    if not 0 < segment_bytes <= min(archive_bytes, _MAX_SEGMENT_BYTES):
        raise ValueError(
            f"A segment must fit into an archive, and have 1 to {_MAX_SEGMENT_BYTES} bytes."
        )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    builder = _RecordBuilder(path, date, segment_bytes, chunk_bytes)
    lines = (
        _responses_and_revisits(pages)
        .mapInArrow(builder.lines, "line binary")
        .selectExpr("string(line)")
    )
    # Spark's text writer leaves the bytes unchanged, and commits the files of a retried task only once.
    lines.write.option("maxRecordsPerFile", archive_bytes // segment_bytes).text(
        path, "none", lineSep="\0"
    )

    fs, output_dir = hadoop_path(pages.sparkSession, path)
    for part_path in (status.getPath() for status in fs.listStatus(output_dir)):
        if part_path.getName().endswith(".txt"):
            _, archive_path = hadoop_path(
                pages.sparkSession,
                part_path.toString().removesuffix(".txt") + ".warc.gz",
            )
            if not fs.rename(part_path, archive_path):
                raise OSError(f"Could not name the archive {archive_path.toString()}.")


def _parse_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def parse_records(archive: str, content: bytes) -> Iterator[tuple]:
        try:
            for headers, block in warc_format.iter_archive_records(content):
                yield archive, *map(headers.get, _HEADERS.values()), None, block
        except warc_format.MalformedRecordError as error:
            yield archive, *[None] * len(_HEADERS), str(error), None

    for batch in batches:
        for archive, content in zip(batch["path"], batch["content"]):
            for records in itertools.batched(
                parse_records(archive.as_py(), content.as_py()), _RECORDS_PER_BATCH
            ):
                *string_columns, blocks = zip(*records)
                columns = [
                    *(pa.array(column, pa.string()) for column in string_columns),
                    pa.array(blocks, pa.binary()),
                ]
                yield pa.record_batch(
                    columns, ["archive", *_HEADERS, "problem", "block"]
                )


def scan_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the physical records of all ``.warc`` and ``.warc.gz`` files under ``path``.

    Each file must fit in a task's memory. Parsing of an archive stops at its first malformed record, and a final
    row reports the error in ``problem``.
    """
    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    schema = (
        ", ".join(f"{name} string" for name in ("archive", *_HEADERS, "problem"))
        + ", block binary"
    )
    records = files.select("path", "content").mapInArrow(_parse_archives, schema)
    return records.withColumns(
        {
            c: col(c).try_cast("bigint")
            for c in ("page_id", "segment_no", "total_length")
        }
    )


def reassemble_segments(records: DataFrame) -> DataFrame:
    """Concatenate each first segment with its continuation records, which may be in other archives.

    Only segments are shuffled, and they are deduplicated. If the segment numbers have a gap, or the lengths
    do not sum to the total declared by the last segment, the record gets a ``problem`` and a null block.
    """
    unsegmented = records.where("segment_no IS NULL").select(
        *_LOGICAL_RECORD_COLUMNS, "problem", "block"
    )
    segments = records.where("segment_no IS NOT NULL").withColumn(
        "origin_id", coalesce("origin_id", "record_id")
    )
    grouped_segments = (
        segments.dropDuplicates(["origin_id", "segment_no"])
        .groupBy("origin_id")
        .agg(
            min_by(struct(*_LOGICAL_RECORD_COLUMNS), "segment_no").alias("first"),
            sort_array(collect_list(struct("segment_no", "block")))["block"].alias(
                "blocks"
            ),
            when(
                expr("min(segment_no) != 1 OR max(segment_no) != count(*)"),
                "missing segment",
            )
            .when(expr("max_by(total_length, segment_no) IS NULL"), "missing segment")
            .when(
                expr("max_by(total_length, segment_no) != sum(octet_length(block))"),
                "wrong total length",
            )
            .alias("problem"),
        )
    )
    block = expr(
        "CASE WHEN problem IS NULL THEN binary(array_join(CAST(blocks AS array<string>), '')) END"
    )
    return unsegmented.unionByName(
        grouped_segments.select("first.*", "problem", block.alias("block"))
    )


def _extract_payload(record: dict) -> tuple[bytes | None, str | None, str | None]:
    """Return the payload, payload digest and error message, if any, of a logical record."""
    payload = record["block"]
    stated_digest = record["stated_digest"]
    if payload is None or record["record_type"] == "revisit":
        return None, stated_digest, record["problem"]
    if (record["content_type"] or "").lower().startswith("application/http"):
        try:
            payload = warc_format.parse_http_payload(payload)
        except warc_format.MalformedRecordError as error:
            return None, stated_digest, str(error)
    digest = warc_format.labelled_digest(hashlib.sha1(payload).digest())
    is_base32_sha1 = re.fullmatch("sha1:[A-Z2-7]{32}", stated_digest or "")
    return (
        payload,
        digest,
        "wrong payload digest" if is_base32_sha1 and stated_digest != digest else None,
    )


def _decode_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _RECORDS_PER_BATCH):
            sub_batch = batch.slice(start, _RECORDS_PER_BATCH)
            inputs = sub_batch.select(
                ["record_type", "content_type", "stated_digest", "problem", "block"]
            )
            decoded = map(
                pa.array,
                zip(*map(_extract_payload, inputs.to_pylist())),
                (pa.binary(), pa.string(), pa.string()),
            )
            names = [*_METADATA_COLUMNS, "payload", "payload_digest", "problem"]
            yield pa.record_batch(
                [*sub_batch.select(_METADATA_COLUMNS).columns, *decoded], names
            )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives under ``path`` as one row per logical record, with HTTP framing stripped from ``payload``.

    The other columns are ``archive``, ``record_type``, ``record_id``, ``url``, ``page_id``, ``payload_digest``
    and, for a revisit, which has no payload of its own, ``refers_to_id``. Corrupt records do not fail the job;
    they are returned with an error message in ``problem``.
    """
    records = reassemble_segments(scan_records(spark, path))
    schema = records.select(*_METADATA_COLUMNS).schema.toNullable()
    output_schema = (
        schema.add("payload", "binary")
        .add("payload_digest", "string")
        .add("problem", "string")
    )
    return records.mapInArrow(_decode_payloads, output_schema)


def fail_on_invalid_record(value: Column) -> Column:
    """Return ``value`` for valid records, and fail the job on any record with a ``problem``."""
    return when(isnull("problem"), value).otherwise(
        raise_error(concat_ws(": ", "archive", "problem"))
    )
