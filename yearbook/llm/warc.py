"""Write pages to WARC archives, make the archives splittable, and read them in parallel.

An archive compressed as a single gzip stream is not splittable, so one task must read it sequentially.
`normalise_archives` decompresses it once, rewrites each record as a separate gzip member and stores the member offsets
in a sidecar index. Multiple tasks can then read the file in parallel, with one seek per record.
"""

import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from yearbook.llm.files import create_file, resolve_empty_output_dir, open_file
from yearbook.llm.rows import limit_arrow_batch_size, text_or_empty
from yearbook.llm.warc_records import (
    RECORD_END,
    RESPONSE,
    REVISIT,
    build_page_record,
    extract_payload,
    read_block,
    read_header,
)
from yearbook.llm.words import CHUNK_BYTES, iter_chunk_slices
from yearbook.operators.sizing import shuffle_partitions
from yearbook.operators.skew import skew_join
from yearbook.sources import storage
from yearbook.sources.scratch import materialize, write_table

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".index.jsonl"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_RANGE_BYTES = 4 * 2**20
_INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_type string, record_id string, url string"
_REPORT_SCHEMA = pa.schema(
    {"archive": pa.string(), "n_records": pa.int64(), "error": pa.string()}
)
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}
_RECORDS_SCHEMA = pa.schema(
    {"archive": pa.string(), "offset": pa.int64(), "length": pa.int64()}
    | dict.fromkeys(_HEADER_COLUMNS, pa.string())
    | {
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's `payload`, with `refers_to` set to the highest id among its duplicates, if above its own."""
    payload = text_or_empty("html").cast("binary")
    page_id = F.col("page_id")
    digest = F.when(
        F.length(payload) >= min_revisit_bytes, F.unhex(F.sha2(payload, 256))
    )
    url = F.make_valid_utf8(F.col("url").cast("string"))
    pages = pages.select(
        page_id.cast("bigint"),
        url.alias("url"),
        payload.alias("payload"),
        digest.alias("digest"),
    )
    id_ranges = pages.groupBy("digest").agg(
        F.min(page_id).alias("first"), F.max(page_id).alias("last")
    )
    duplicate_digests = materialize(id_ranges.where("first < last").drop("first"))
    refers_to = F.when(page_id < F.col("last"), F.col("last")).alias("refers_to")
    return skew_join(pages, duplicate_digests, ["digest"], "left").select(
        page_id, "url", "payload", refers_to
    )


def _write_partition(
    folder: str, date: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for chunk in iter_chunk_slices(batch["payload"])
        for page in batch[chunk].to_pylist()
    )
    if first_page := next(pages, None):
        archive_name = f"part-{TaskContext.get().partitionId():06d}{ARCHIVE_SUFFIX}"
        record_count = 0
        compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WBITS)
        with create_file(f"{folder}/{archive_name}") as file:
            for page in chain([first_page], pages):
                file.write(compressor.compress(build_page_record(**page, date=date)))
                record_count += 1
            file.write(compressor.flush())
        yield pa.RecordBatch.from_pylist(
            [{"archive": archive_name, "n_records": record_count}], _REPORT_SCHEMA
        )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per row, in one gzip stream per task, and return each `archive` with its `n_records`.

    Payloads of at least `min_revisit_bytes` are deduplicated: pages with the highest id are written as responses and
    the rest as revisits. A page without an id is always a response. Null html becomes an empty payload and a null URL
    becomes `about:blank`. Spaces and control characters in URLs are percent-encoded. `date` is the capture timestamp.
    """
    folder = resolve_empty_output_dir(pages.sparkSession, folder)
    records = _with_revisit_references(limit_arrow_batch_size(pages), min_revisit_bytes)
    report = records.mapInArrow(
        partial(_write_partition, folder, date), from_arrow_schema(_REPORT_SCHEMA)
    )
    return write_table(report.drop("error"), f"{folder}/report")


def _recompress_records(
    stream: BinaryIO, output: BinaryIO, level: int
) -> Iterator[dict]:
    """Write each complete record in `stream` as a separate gzip member and yield its index entry."""
    offset = 0
    while parsed_header := read_header(stream):
        header, fields = parsed_header
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        chunks = chain([header], read_block(stream, fields), [RECORD_END])
        length = output.write(
            b"".join(map(compressor.compress, chunks)) + compressor.flush()
        )
        yield {"offset": offset, "length": length} | {
            name: fields.get(key) for name, key in _HEADER_COLUMNS.items()
        }
        offset += length


def _normalise_partition(
    source: str, target: str, level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for name in chain.from_iterable(batch["archive"].to_pylist() for batch in batches):
        report = {"archive": name, "n_records": 0}
        # The index is committed last, so its presence means the archive was fully written.
        with (
            open_file(f"{source}/{name}") as source_file,
            create_file(f"{target}/{name}{INDEX_SUFFIX}") as index_file,
            create_file(f"{target}/{name}") as target_file,
        ):
            try:
                for entry in _recompress_records(
                    gzip.GzipFile(mode="rb", fileobj=source_file), target_file, level
                ):
                    index_file.write(
                        f"{json.dumps({'archive': name} | entry)}\n".encode()
                    )
                    report["n_records"] += 1
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                report["error"] = str(error)
        yield pa.RecordBatch.from_pylist([report], _REPORT_SCHEMA)


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 6
) -> DataFrame:
    """Rewrite each `.warc.gz` under `source` with one gzip member per record and a sidecar index.

    Record bytes are preserved regardless of the source's member boundaries. Each task streams one file at a time and
    buffers one compressed record. For a corrupt file, the records before the corruption are kept. Returns each
    `archive` with its `n_records` and `error`, if any, and writes this report to `target/report`.
    """
    storage.require_input_exists(spark, source)
    storage.require_disjoint_paths(spark, source, target)
    source = storage.qualify_path(spark, source)
    target = resolve_empty_output_dir(spark, target)
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=f"*{ARCHIVE_SUFFIX}"
    )
    archives = reader.load(storage.literal(source)).select(
        F.substr("path", F.lit(len(source) + 2)).alias("archive")
    )
    partitioned = archives.repartition(shuffle_partitions(archives), "archive")
    report = partitioned.mapInArrow(
        partial(_normalise_partition, source, target, level),
        from_arrow_schema(_REPORT_SCHEMA),
    )
    return write_table(report, f"{target}/report")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's `archive`, `offset`, `length`, type, id and URL from the sidecar indexes under `folder`."""
    reader = spark.read.schema(_INDEX_SCHEMA).options(
        recursiveFileLookup=True, pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    return reader.json(storage.literal(folder), mode="FAILFAST")


def _parse_member_record(member: bytes) -> dict:
    stream = io.BytesIO(zlib.decompress(member, _GZIP_WBITS))
    _, fields = read_header(stream)
    record = {name: fields.get(key) for name, key in _HEADER_COLUMNS.items()}
    if record["record_type"] == REVISIT:
        return record
    payload = extract_payload(b"".join(read_block(stream, fields)), fields)
    digest = hashlib.sha1(payload).hexdigest()
    return record | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _fetch_records(
    folder: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records, buffered_bytes = [], 0
        for archive, entries in groupby(batch.to_pylist(), itemgetter("archive")):
            with open_file(f"{folder}/{archive}") as file:
                for entry in entries:
                    records.append(
                        entry
                        | _parse_member_record(
                            file.read_at(entry["length"], entry["offset"])
                        )
                    )
                    if (
                        buffered_bytes := buffered_bytes
                        + records[-1].get("payload_bytes", 0)
                    ) > CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Read the records referenced by rows of `read_index`, partitioned by archive and offset range.

    `payload_bytes` and `payload_digest` (hex SHA-1) are computed from the actual payload. Both are null for revisits.
    """
    schema = (
        _RECORDS_SCHEMA
        if with_payload
        else _RECORDS_SCHEMA.remove(_RECORDS_SCHEMA.get_field_index("payload"))
    )
    partitioned = index.repartition(
        shuffle_partitions(index), "archive", F.floor(F.col("offset") / _RANGE_BYTES)
    )
    entries = partitioned.select("archive", "offset", "length").sortWithinPartitions(
        "archive", "offset"
    )
    fetch = partial(
        _fetch_records, storage.qualify_path(index.sparkSession, folder), schema
    )
    return entries.mapInArrow(fetch, from_arrow_schema(schema))


def _extract_page_id(record_id_col: str) -> Column:
    return F.regexp_extract(record_id_col, r"\A<urn:page:(.*)>\z", 1).try_cast("bigint")


def read_pages(
    spark: SparkSession, folder: str, with_payload: bool = True
) -> DataFrame:
    """Read one row per response or revisit in a normalised folder, resolving revisits to the original payload.

    `page_id` and `refers_to` are null for records without a numeric page id from `write_archives`.
    """
    index = read_index(spark, folder).where(
        F.col("record_type").isin(RESPONSE, REVISIT)
    )
    records = materialize(read_records(index, folder, with_payload))
    payload_cols = [name for name in records.columns if name.startswith("payload")]
    responses, revisits = (
        records.where(F.col("record_type") == record_type)
        for record_type in (RESPONSE, REVISIT)
    )
    join_keys = ["refers_to", "stated_digest"]
    originals = responses.withColumn("refers_to", F.col("record_id")).select(
        *join_keys, *payload_cols
    )
    revisit_keys = materialize(revisits.select(*join_keys).distinct())
    revisit_payloads = materialize(
        skew_join(originals, revisit_keys, join_keys).dropDuplicates(join_keys)
    )
    pages = responses.unionByName(
        skew_join(revisits.drop(*payload_cols), revisit_payloads, join_keys, "left")
    )
    page_id = _extract_page_id("record_id").alias("page_id")
    refers_to = _extract_page_id("refers_to").alias("refers_to")
    return pages.select(
        page_id,
        *payload_cols,
        "record_type",
        refers_to,
        "url",
        "archive",
        "offset",
        "length",
    )
