"""Read and write WARC archives, including segmented records.

A record with an oversized block is split into a first segment and ``continuation`` records, which
may appear in any file and in any order. The reader groups segments by origin id, sorts them by
segment number and validates the total length before decoding the chunked HTTP message. Only
segments are shuffled; unsegmented records are decoded in the task that reads them. Files are read
by byte range, so a large file is split across tasks.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import string
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import UTC, datetime
from itertools import count
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddsmith.functions.columns import column
from oddsmith.llm import warc_format
from oddsmith.llm.batches import SLICE_BYTES, limit_arrow_batch_size, slice_batches
from oddsmith.llm.frames import LookupTable, deduplicate_by_row_key
from oddsmith.llm.warc_format import Fields, FormatError, parse_long
from oddsmith.llm.warc_ranges import (
    RangeReader,
    can_open,
    resolve_filesystem,
    open_archive,
)
from oddsmith.storage import (
    MaterializeFn,
    materialize,
    resolve_hadoop_path,
    scratch_tables,
)

RECORDS_SCHEMA = (
    "record_id string, record_type string, page_id bigint, target_uri string, captured_at string, "
    "refers_to_record string, n_segments int, payload binary, problem string"
)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"

# WARC extension header that preserves the page id across a write/read round trip.
PAGE_ID_FIELD = "Page-ID"

_RANGE_SCAN_SCHEMA = (
    f"{RECORDS_SCHEMA}, "
    "segment struct<origin string, number bigint, fields map<string, string>, block binary>, "
    "range struct<path string, start bigint, stop bigint>, began bigint, ended bigint"
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    segment_bytes: int = 16 * 2**10,
    chunk_bytes: int = 4 * 2**10,
    records_per_file: int = 10_000,
    captured_at: datetime | None = None,
) -> None:
    """Write pages (``page_id``, ``url``, ``html``) as WARC records to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a ``response`` and the others as ``revisit`` records that refer to it. Files
    are named ``*.warc.gz``, with one gzip member per record. ``captured_at`` defaults to now.

    Null html becomes an empty payload, a null or empty URL becomes ``about:blank``, and characters
    not allowed in a header are percent-encoded. Rows are deduplicated on id and html. Null ids sort
    lowest. Other columns are ignored, and an empty input produces empty archives.
    """
    if segment_bytes < 1 or chunk_bytes < 1:
        raise ValueError("Segments and chunks hold at least one byte.")
    limit_arrow_batch_size(pages.sparkSession)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = deduplicate_by_row_key(
        pages.select("page_id", "url", "html"), "page_id", html
    ).select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        html.cast("binary").alias("payload"),
    )

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "payload"):
            records = (
                record
                for page in batch.to_pylist()
                for record in _serialize_page_records(
                    page, warc_date, segment_bytes, chunk_bytes
                )
            )
            yield pa.record_batch(
                {"member": pa.array(map(_gzip_without_last_byte, records), pa.binary())}
            )

    # The archive's payload digests use SHA-1, which is too collision-prone for deduplication.
    content_hash = F.when(
        F.length("payload") >= min_revisit_bytes, F.sha2("payload", 256)
    )
    with scratch_tables(pages.sparkSession, "revisits") as keep:
        groups = pages.groupBy(content_hash.alias("key")).agg(
            F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")
        )
        originals = LookupTable(
            groups.where(F.col("key").isNotNull() & (F.col("n") > 1)), keep
        )
        with_originals = originals.extend(
            pages,
            content_hash,
            lambda entry: {"original": entry["original"]},
            few_match=True,
        )
        members = with_originals.mapInArrow(
            serialize_partition, "member binary"
        ).selectExpr("string(member)")
        writer = members.write.option("maxRecordsPerFile", records_per_file)
        writer.text(path, compression="none", lineSep="\0")
    _rename_part_files(pages.sparkSession, path)


def read_archives(
    spark: SparkSession,
    path: str,
    summaries: Mapping[str, Column] | None = None,
    range_bytes: int = 64 * 2**20,
    keep: MaterializeFn = materialize,
) -> DataFrame:
    """Read plain or gzip archives into one row per record, reassembling segmented records.

    ``payload`` is the decoded HTTP body, or the raw block for a non-HTTP record. It is null for a
    revisit; see ``resolve_revisits``. Files are read once, and the records are materialized with
    ``keep``. If only columns derived from ``payload`` are needed, pass them as ``summaries``: they
    replace it before anything is materialized.

    Corrupt data is never dropped silently. A record with missing or conflicting segments, a wrong
    total length, invalid framing or a digest mismatch has a null payload and an error in
    ``problem``. Each unreadable byte range also produces one such row, and reading resumes at the
    next valid record. Duplicate segments are counted once.

    A task streams ``range_bytes`` of a file and buffers one record at a time. On file systems that
    Arrow cannot open, Spark loads each file whole instead, which limits files to 2 GB.
    """
    limit_arrow_batch_size(spark)

    def apply_summaries(df: DataFrame) -> DataFrame:
        return (
            df if summaries is None else df.withColumns(dict(summaries)).drop("payload")
        )

    scanned = _read_ranges(
        _ranges(spark, path, range_bytes), lambda df: keep(apply_summaries(df))
    )
    segments = scanned.where(F.col("segment").isNotNull()).select("segment.*")
    groups = segments.groupBy("origin").agg(
        F.collect_list(F.struct("number", "fields", "block")).alias("segments")
    )
    reassembled = apply_summaries(
        _flat_map_rows(groups, _reassemble_segments, RECORDS_SCHEMA)
    )
    return (
        scanned.where(F.col("segment").isNull())
        .select(reassembled.columns)
        .union(reassembled)
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its original, and add that page id as ``refers_to``.

    The values are null if the original is not in ``records``, which is scanned several times.
    """
    referenced_ids = (
        records.select(F.col("refers_to_record").alias("key")).dropna().distinct()
    )
    with scratch_tables(records.sparkSession, "revisits") as keep:
        referenced = LookupTable(referenced_ids, keep).matching(
            records, F.col("record_id")
        )
        fields = F.struct(*map(column, columns)).alias("fields")
        entries = referenced.select(F.col("record_id").alias("key"), "page_id", fields)
        originals = LookupTable(entries.dropDuplicates(["key"]))
    is_revisit = F.col("record_type") == "revisit"
    return originals.extend(
        records,
        F.when(is_revisit, F.col("refers_to_record")),
        lambda entry: {
            "refers_to": entry["page_id"],
            **{
                n: F.when(is_revisit, entry["fields"][n]).otherwise(column(n))
                for n in columns
            },
        },
        few_match=True,
    )


def _serialize_page_records(
    page: dict, warc_date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    payload = page["payload"]
    original = page["original"]
    content_hash = hashlib.sha256(payload).hexdigest()
    record_id = _make_record_id(page["page_id"], content_hash)
    common_fields = {
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_uri(page["url"]),
    }
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        **common_fields,
        PAGE_ID_FIELD: page["page_id"],
        "WARC-Payload-Digest": warc_format.compute_payload_digest(payload),
        "Content-Type": "application/http;msgtype=response",
    }
    if original and original["page_id"] != page["page_id"]:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original["page_id"], content_hash),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
        }
        yield warc_format.format_record(fields, warc_format.HTTP_RESPONSE_HEADER)
        return

    block = warc_format.HTTP_RESPONSE_HEADER + warc_format.encode_chunked(
        payload, chunk_bytes
    )
    is_segmented = len(block) > segment_bytes
    fields["WARC-Segment-Number"] = 1 if is_segmented else None
    yield warc_format.format_record(fields, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), start=2
    ):
        is_last = start + segment_bytes >= len(block)
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _make_record_id(record_id, segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": len(block) if is_last else None,
        }
        yield warc_format.format_record(
            continuation, block[start : start + segment_bytes]
        )


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which the text writer adds as its separator.

    A gzip member ends with the high byte of its uncompressed size. If nonzero, append an empty one.
    """
    member = gzip.compress(record, 6, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _make_record_id(*parts: object) -> str:
    """Derive a deterministic id from ``parts``, so it is stable across tasks and retries."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _rename_part_files(spark: SparkSession, output_dir: str) -> None:
    """Change the extension of the committed part files from ``.txt`` to ``.warc.gz``.

    Object stores rename by copying, so renames run on the executors if Arrow can open the files.
    """
    files = spark.read.format("binaryFile").load(output_dir).select("path")
    renames = files.withColumn(
        "target", F.regexp_replace("path", r"\.txt$", ".warc.gz")
    )
    (sample_path,) = files.agg(F.min("path")).first()
    if sample_path and can_open(sample_path):
        partitioned = renames.repartition(spark.sparkContext.defaultParallelism)
        _flat_map_rows(partitioned, _rename_file, "path string").write.format(
            "noop"
        ).mode("append").save()
        return
    for path, target in renames.toLocalIterator():
        file_system, source = resolve_hadoop_path(spark, path)
        if not file_system.rename(source, resolve_hadoop_path(spark, target)[1]):
            raise OSError(f"Could not rename {path}.")


def _rename_file(path: str, target: str) -> Iterator[dict]:
    """Rename a file idempotently, since another task attempt may already have renamed it."""
    (file_system, source), (_, destination) = resolve_filesystem(
        path
    ), resolve_filesystem(target)
    try:
        file_system.move(source, destination)
    except OSError:
        if file_system.get_file_info(source).is_file or not can_open(target):
            raise
    yield {"path": target}


def _flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values and emit its results in size-bounded Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for values in (row for batch in batches for row in zip(*batch.columns)):
            for result in func(*(value.as_py() for value in values)):
                buffer.append(result)
                n_bytes += _size(result)
                if n_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _size(value: object) -> int:
    if isinstance(value, dict):
        return sum(map(_size, value.values()))
    return len(value) if isinstance(value, (bytes, str)) else 0


def _ranges(spark: SparkSession, path: str, range_bytes: int) -> DataFrame:
    """Return one row of ``_scan_range`` arguments per byte range, partitioned across tasks."""
    files = spark.read.format("binaryFile").load(path)
    null_offset = F.lit(None).cast("bigint")
    sample_path, total_bytes = files.agg(F.min("path"), F.sum("length")).first()
    if not (sample_path and can_open(sample_path)):
        full_range = F.struct(
            "path", F.lit(0).cast("bigint").alias("start"), files.length.alias("stop")
        )
        return files.select(
            full_range.alias("range"), null_offset.alias("known_start"), "content"
        )
    starts = F.sequence(
        F.lit(0), F.greatest(files.length - 1, F.lit(0)), F.lit(range_bytes)
    )
    stop = F.least(F.col("start") + range_bytes, "length").alias("stop")
    ranges = files.withColumn("start", F.explode(starts)).select(
        F.struct("path", "start", stop).alias("range"), null_offset.alias("known_start")
    )
    return ranges.repartition(
        max(spark.sparkContext.defaultParallelism, total_bytes // range_bytes)
    )


def _read_ranges(ranges: DataFrame, keep: MaterializeFn) -> DataFrame:
    """Scan ranges in parallel, returning the same records and segments as a sequential read.

    Each task must guess the offset of the first unit in its range, and an archive embedded in a
    payload can cause a false match. The offset is therefore validated against the end offsets of
    the preceding ranges, and the rare misaligned range is rescanned from the correct offset.
    """
    window = Window.partitionBy("range.path").orderBy("range.start")
    previous_end = F.max("last.ended").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    known_start = F.least(F.coalesce(previous_end, F.lit(0)), "range.stop")
    rows = None
    for attempt in count():
        scanned = keep(_flat_map_rows(ranges, _scan_range, _RANGE_SCAN_SCHEMA))
        scanned = scanned.withColumn("attempt", F.lit(attempt))
        rows = scanned if rows is None else rows.union(scanned)
        offsets_by_range = rows.dropna(subset="ended").groupBy("range")
        latest = offsets_by_range.agg(
            F.max(F.struct("attempt", "began", "ended")).alias("last")
        )
        with_known_start = latest.withColumn("known_start", known_start)
        ranges = with_known_start.where(
            F.col("last.began") != F.col("known_start")
        ).drop("last")
        if not (n_misaligned := ranges.count()):
            break
        ranges = ranges.repartition(
            min(n_misaligned, rows.sparkSession.sparkContext.defaultParallelism)
        )
    if attempt:
        rows = rows.join(
            latest.select("range", "last.attempt"), ["range", "attempt"], "semi"
        )
    return rows.where(F.col("ended").isNull())


def _scan_range(
    own: dict, known_start: int | None, content: bytes | None = None
) -> Iterator[dict]:
    """Yield a row per record, segment or error in the range ``own``, then the scanned offsets."""
    path = own["path"]
    start = own["start"]
    stop = own["stop"]
    with open_archive(path) if content is None else io.BytesIO(content) as file:
        reader = RangeReader(file, path)
        scan_start = (
            (start and reader.find_unit(start, stop))
            if known_start is None
            else known_start
        )
        for result in reader.read(scan_start, stop):
            if isinstance(result, FormatError):
                yield {"range": own, "problem": f"{result} of {path}"}
            elif "warc-segment-number" in result[0]:
                yield {"range": own, "segment": _parse_segment(*result, path)}
            else:
                yield {"range": own, **_decode_record(*result)}
        yield {"range": own, "began": scan_start, "ended": reader.position}


def _parse_segment(fields: Fields, block: bytes, path: str) -> dict:
    origin = fields.get("warc-segment-origin-id") or fields.get("warc-record-id", path)
    number = parse_long(fields["warc-segment-number"])
    return {"origin": origin, "number": number, "fields": fields, "block": block}


def _reassemble_segments(origin: str, segments: list[dict]) -> Iterator[dict]:
    by_number = {segment["number"]: segment for segment in segments}
    ordered = [by_number.get(number) for number in range(1, len(by_number) + 1)]
    fields = (
        dict(by_number[1]["fields"]) if 1 in by_number else {"warc-record-id": origin}
    )
    total_length = ordered[-1] and dict(ordered[-1]["fields"]).get(
        "warc-segment-total-length"
    )
    if None in ordered or total_length is None:
        record = _extract_metadata(fields) | {"problem": "missing segments"}
    elif any(
        segment["block"] != by_number[segment["number"]]["block"]
        for segment in segments
    ):
        record = _extract_metadata(fields) | {"problem": "conflicting segments"}
    elif parse_long(total_length) != sum(len(segment["block"]) for segment in ordered):
        record = _extract_metadata(fields) | {"problem": "wrong total length"}
    else:
        record = _decode_record(
            fields, b"".join(segment["block"] for segment in ordered)
        )
    yield record | {"n_segments": len(by_number)}


def _extract_metadata(fields: Fields) -> dict:
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": parse_long(fields.get(PAGE_ID_FIELD.lower())),
        "target_uri": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "refers_to_record": fields.get("warc-refers-to"),
        "n_segments": 1,
    }


def _decode_record(fields: Fields, block: bytes) -> dict:
    record = _extract_metadata(fields)
    if record["record_type"] == "revisit":
        return record
    try:
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = warc_format.extract_http_payload(block) if is_http else block
    except FormatError as error:
        return record | {"problem": str(error)}
    # Only the conventional digest format is verified: SHA-1 as 32 Base32 characters.
    expected = fields.get("warc-payload-digest", "")
    actual = warc_format.compute_payload_digest(payload)
    if (
        expected.startswith("sha1:")
        and len(expected) == len(actual)
        and expected != actual
    ):
        return record | {"problem": "wrong payload digest"}
    return record | {"payload": payload}
