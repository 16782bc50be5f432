"""Read and write WARC files (ISO 28500) as DataFrames of records.

Each record has `headers`, an ordered array of `(name, value)`, and a binary `block`.
Tasks stream whole files, so memory usage depends on the largest record rather than on file size.
"""

import gzip
import io
import zlib
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    concat_ws,
    conv,
    expr,
    lit,
    lpad,
    regexp_extract_all,
    regexp_replace,
    sha1,
    struct,
    transform,
    translate,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bistrolake.llm.batches import SLICE_BYTES, as_list, text_slices
from bistrolake.llm.blobs import create_blob, open_blob
from bistrolake.llm.frames import materialize
from bistrolake.sources import files

HEADERS_SCHEMA = "array<struct<name: string, value: string>>"

_RECORDS_SCHEMA = (
    f"path string, record_no long, headers {HEADERS_SCHEMA}, block binary, error string"
)
_GZIP_MAGIC = b"\x1f\x8b"
_MAX_LINE_BYTES = 2**20
# Base32 alphabets used by Spark's `conv` and by RFC 4648.
_SPARK_BASE32_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def header(name: str, headers_col: str = "headers") -> Column:
    """Return the first value of a header, matched case-insensitively, or null if it is absent."""
    return expr(
        f"get(filter({headers_col}, h -> lower(h.name) = '{name.lower()}'), 0).value"
    )


def digest(data: Column) -> Column:
    """Compute the SHA-1 digest of `data` in WARC header format (`sha1:<Base32>`)."""
    hex_groups = regexp_extract_all(sha1(data), lit(".{10}"), lit(0))
    base32_groups = transform(
        hex_groups, lambda group: lpad(conv(group, 16, 32), 8, "0")
    )
    digits = array_join(base32_groups, "")
    return concat(
        lit("sha1:"), translate(digits, _SPARK_BASE32_ALPHABET, _RFC_BASE32_ALPHABET)
    )


def record_id(*key_parts: Column) -> Column:
    """Build a deterministic record id from string columns, so ids are stable across reruns."""
    uuid_pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*$"
    return regexp_replace(
        sha1(concat_ws("\n", *key_parts)), uuid_pattern, "<urn:uuid:$1-$2-5$3-8$4-$5>"
    )


def make_headers(values: Mapping[str, Column], block: Column) -> Column:
    """Build record headers from the non-null `values` plus the block's digest and length."""
    header_values = {
        **values,
        "WARC-Block-Digest": digest(block),
        "Content-Length": F.length(block),
    }
    pairs = [
        struct(lit(name).alias("name"), value.cast("string").alias("value"))
        for name, value in header_values.items()
    ]
    return F.filter(array(*pairs), lambda pair: pair["value"].isNotNull())


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the plain or gzipped WARC files in a directory or glob pattern.

    Each row includes the file `path` and its `record_no` within that file. Corrupt data produces
    a row with an `error` and no headers or block. Reading resumes at the next record unless the
    gzip stream itself is corrupt.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path in chain.from_iterable(
            as_list(batch["path"]) for batch in batches
        ):
            rows, n_bytes = [], 0
            for record_no, record in enumerate(_read_file(file_path)):
                rows.append({"path": file_path, "record_no": record_no, **record})
                n_bytes += len(record.get("block", b"")) + 512
                if n_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path")
        .mapInArrow(read_partition, _RECORDS_SCHEMA)
    )


def write_warc(
    records: DataFrame,
    output_dir: str,
    suffix: str = "warc",
    compression_level: int = 6,
) -> DataFrame:
    """Write one file per partition to a new shared `output_dir` and return `(path, n_records)`.

    Each record is compressed as a separate gzip member at `compression_level`. Line breaks in
    headers are replaced with spaces, and rows with null headers or block are skipped. A `_SUCCESS`
    marker is written on completion.
    """
    spark = records.sparkSession
    output_dir = files.qualify_path(spark, output_dir)
    if files.exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} already exists.")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = text_slices(batch["record"] for batch in batches)
        first_chunk, n_records = next(chunks, None), 0
        if first_chunk is None:
            return
        path = f"{output_dir}/part-{TaskContext.get().partitionId():06}.{suffix}.gz"
        with create_blob(path) as file:
            for chunk in chain([first_chunk], chunks):
                file.writelines(
                    gzip.compress(record, compression_level, mtime=0)
                    for record in as_list(chunk)
                )
                n_records += len(chunk)
        yield pa.record_batch({"path": [path], "n_records": [n_records]})

    header_lines_sql = r"transform(headers, h -> regexp_replace(h.name || ': ' || h.value, '[\r\n]', ' '))"
    header_sql = (
        rf"'WARC/1.1\r\n' || array_join({header_lines_sql}, '\r\n') || '\r\n\r\n'"
    )
    serialized = records.select("headers", "block").selectExpr(
        rf"explode(array_compact(array(binary({header_sql}) || block || binary('\r\n\r\n')))) AS record"
    )
    manifest = materialize(
        serialized.mapInArrow(write_partition, "path string, n_records long")
    )
    files.write_text(spark, f"{output_dir}/_SUCCESS")
    return manifest


def parse_headers(lines: list[str]) -> list[tuple[str, str]]:
    """Parse WARC or HTTP header lines into `(name, value)` pairs, joining folded lines."""
    headers: list[tuple[str, str]] = []
    for line in lines:
        if line.startswith((" ", "\t")) and headers:
            name, value = headers.pop()
            headers.append((name, f"{value} {line.strip()}"))
        elif ":" in line:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return headers


def _read_file(path: str) -> Iterator[dict]:
    with open_blob(path) as file:
        stream = io.BufferedReader(file, 2**20)
        if stream.peek(2).startswith(_GZIP_MAGIC):
            stream = gzip.GzipFile(fileobj=stream, mode="rb")
        try:
            yield from _read_records(stream)
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield {"error": "broken compression"}


def _read_records(stream: BinaryIO) -> Iterator[dict]:
    is_resyncing = False
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.startswith(b"WARC/"):
            record = _read_record(stream)
            is_resyncing = "error" in record
            yield record
        elif line.strip() and not is_resyncing:
            is_resyncing = True
            yield {"error": "bytes outside a record"}


def _read_record(stream: BinaryIO) -> dict:
    lines = []
    while line := stream.readline(_MAX_LINE_BYTES).rstrip(b"\r\n"):
        lines.append(line.decode(errors="replace"))
    headers = parse_headers(lines)
    length = next(
        (value for name, value in headers if name.lower() == "content-length"), ""
    )
    if not length.isdecimal() or len(length) > 18:
        return {"error": "no content length"}
    # Read in chunks, since a corrupt Content-Length may far exceed the file size.
    chunks, remaining_bytes = [], int(length)
    while remaining_bytes and (chunk := stream.read(min(remaining_bytes, SLICE_BYTES))):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    if remaining_bytes:
        return {"error": "record cut off"}
    return {"headers": headers, "block": b"".join(chunks)}
