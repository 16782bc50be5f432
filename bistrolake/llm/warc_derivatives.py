"""Derive metadata (WAT) and plain-text (WET) records from WARC response records."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    length,
    lit,
    lower,
    sha1,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from bistrolake.llm import warc_files
from bistrolake.llm.batches import as_list, text_slices
from bistrolake.llm.frames import materialize
from bistrolake.llm.warc_files import digest, header, make_headers, record_id
from bistrolake.llm.web_response import RESPONSE_SCHEMA, describe_response

# Conventional file suffix for each derived record type.
_FILE_KINDS = {"metadata": "wat", "conversion": "wet"}
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def derive_records(records: DataFrame) -> DataFrame:
    """Derive a `metadata` record per response, plus a `conversion` record if it contains a page.

    The metadata record is JSON with the source's WARC and HTTP headers, digests, title and links.
    The conversion record holds the page text and references the metadata record through
    `WARC-Concurrent-To`. Both include the source's id, target URI and date. The output columns
    are `warc_type`, `record_id`, `refers_to`, `target_uri`, `source_payload_digest`,
    `source_intact`, `headers` and `block`. Declared digests are preserved and missing ones are
    computed. `source_intact` is false only if a declared Base32 SHA-1 does not match the data.

    Other record types and rows with null headers or block are skipped. A missing id is generated
    from the response content, and a missing date defaults to the Unix epoch. Output ids are
    derived from the source id, so duplicate responses produce duplicate records. No shuffle is
    required.
    """
    response_type = to_arrow_type(StructType.fromDDL(RESPONSE_SCHEMA))

    @arrow_udf(RESPONSE_SCHEMA)
    def parse_responses(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in text_slices(blocks):
            yield pa.array(map(describe_response, as_list(batch)), response_type)

    block = col("block")
    payload = expr("substring(block, coalesce(http.payload_start, 0) + 1)")
    fallback_id = record_id(to_json("headers"), sha1(block))
    responses = (
        records.select("headers", "block")
        .where(block.isNotNull() & (lower(header("WARC-Type")) == "response"))
        .withColumn("http", parse_responses(block))
        .select(
            "headers",
            "http",
            coalesce(header("WARC-Record-ID"), fallback_id).alias("refers_to"),
            header("WARC-Target-URI").alias("target_uri"),
            coalesce(header("WARC-Date"), lit(_UNKNOWN_DATE)).alias("date"),
            length(payload).alias("payload_length"),
            _digests("WARC-Block-Digest", block).alias("of_block"),
            _digests("WARC-Payload-Digest", payload).alias("of_payload"),
        )
    )
    content_by_type = create_map(
        lit("metadata"), _build_metadata_json(), lit("conversion"), col("http.text")
    )
    derived = responses.select(
        "refers_to",
        "target_uri",
        "date",
        _stated_or_actual_digest("of_payload").alias("source_payload_digest"),
        (_is_digest_valid("of_block") & _is_digest_valid("of_payload")).alias(
            "source_intact"
        ),
        explode(content_by_type).alias("warc_type", "content"),
    ).where("content IS NOT NULL")

    is_text = col("warc_type") == "conversion"
    source_id = col("refers_to")
    headers = {
        "WARC-Type": col("warc_type"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("target_uri"),
        "WARC-Refers-To": source_id,
        "WARC-Concurrent-To": when(is_text, record_id(lit("metadata"), source_id)),
        "WARC-Source-Payload-Digest": col("source_payload_digest"),
        "Content-Type": when(is_text, "text/plain; charset=utf-8").otherwise(
            "application/json"
        ),
    }
    derived_id = record_id(col("warc_type"), source_id)
    derived = derived.withColumns(
        {"record_id": derived_id, "block": col("content").cast("binary")}
    )
    return derived.select(
        "warc_type",
        "record_id",
        "refers_to",
        "target_uri",
        "source_payload_digest",
        "source_intact",
        make_headers(headers, block).alias("headers"),
        "block",
    )


def publish_derivatives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read the archives at `source` and write derived files to `target/wat` and `target/wet`.

    Returns the `path` and `n_records` of each file.
    """
    derived = materialize(derive_records(warc_files.read_warc(spark, source)))
    wat_manifest, wet_manifest = (
        warc_files.write_warc(
            derived.where(col("warc_type") == warc_type), f"{target}/{suffix}", suffix
        )
        for warc_type, suffix in _FILE_KINDS.items()
    )
    return wat_manifest.unionByName(wet_manifest)


def _digests(header_name: str, data: Column) -> Column:
    return struct(header(header_name).alias("stated"), digest(data).alias("actual"))


def _stated_or_actual_digest(digests_col: str) -> Column:
    return coalesce(f"{digests_col}.stated", f"{digests_col}.actual")


def _is_digest_valid(digests_col: str) -> Column:
    expected = lower(_stated_or_actual_digest(digests_col))
    return ~expected.rlike("^sha1:[a-z2-7]{32}$") | (
        expected == lower(f"{digests_col}.actual")
    )


def _build_metadata_json() -> Column:
    return to_json(
        struct(
            col("headers").alias("warc_headers"),
            _stated_or_actual_digest("of_block").alias("block_digest"),
            _stated_or_actual_digest("of_payload").alias("payload_digest"),
            "payload_length",
            col("http.status").alias("http_status"),
            col("http.headers").alias("http_headers"),
            "http.title",
            "http.links",
        )
    )
