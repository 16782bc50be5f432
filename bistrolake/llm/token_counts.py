"""Count tokens per document in flat, unindexed token files.

Files are split into blocks, and tasks find the separator ids in each block with one vectorized
comparison. A document can span many blocks, so a prefix scan over per-block summary rows gives each
block the number of preceding documents and the offset at which the last of them ended.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from bistrolake.llm.blobs import open_blob
from bistrolake.llm.frames import materialize
from bistrolake.primitives.ordered import (
    range_partition_sorted,
    with_previous_value,
    with_exclusive_prefix_sum,
)
from bistrolake.primitives.parallel import spread

_BLOCK_KEY = ["path", "first"]


def count_document_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    id_type: str = "<u2",
    across_files: bool = False,
    block_tokens: int = 2**22,
) -> DataFrame:
    """Return one row per document for a directory or glob of token files, read in name order.

    `doc_no` is zero-based, `start` is the document's token offset across all files, and `path` is
    the file in which it ends. `n_tokens` excludes the separator, so two consecutive separators
    produce an empty document. `id_type` is a NumPy dtype string.

    Tokens after a file's last separator form a document with `terminated` set to false. With
    `across_files`, that document continues into the next file instead. Empty files and truncated
    trailing ids are ignored.
    """
    files = spark.read.format("binaryFile").load(path)
    file_sizes = files.selectExpr(
        "path", f"length DIV {np.dtype(id_type).itemsize} AS n_ids"
    )
    file_sizes = materialize(file_sizes.filter("n_ids > 0"))
    is_last = expr(f"first + {block_tokens} >= n_ids")
    if across_files:
        is_last &= col("path") == lit(file_sizes.agg(F.max("path")).first()[0])
    block_starts = expr(f"explode(sequence(0L, n_ids - 1, {block_tokens}))")
    blocks = file_sizes.withColumn("first", block_starts).select(
        *_BLOCK_KEY,
        expr(f"least(n_ids - first, {block_tokens}) AS n_ids"),
        is_last.alias("is_last"),
    )
    boundaries = materialize(
        _find_document_boundaries(
            spread(blocks, *_BLOCK_KEY), separator, np.dtype(id_type)
        )
    )

    local_spans = boundaries.join(
        _compute_block_offsets(boundaries), _BLOCK_KEY
    ).selectExpr(
        "path",
        "docs_before",
        "ids_before",
        "open_since",
        "is_cut_off",
        "n_docs",
        "posexplode(arrays_zip(ends, starts)) AS (number, span)",
    )
    global_spans = local_spans.selectExpr(
        "docs_before + number AS doc_no",
        "path",
        "IF(number = 0, coalesce(open_since, 0), ids_before + span.starts) AS start",
        "ids_before + span.ends AS end",
        "NOT (is_cut_off AND number = n_docs - 1) AS terminated",
    )
    n_tokens = "end - start - int(terminated) AS n_tokens"
    return global_spans.selectExpr("doc_no", "path", "start", n_tokens, "terminated")


def _find_document_boundaries(
    blocks: DataFrame, separator: int, id_type: np.dtype
) -> DataFrame:
    """Add block-relative document start and end offsets.

    The first start in each block is a placeholder, as that document may begin in an earlier block.
    """

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_per_id = id_type.itemsize
        for block in (row for batch in batches for row in batch.to_pylist()):
            with open_blob(block["path"]) as file:
                data = file.read_at(
                    block["n_ids"] * bytes_per_id, block["first"] * bytes_per_id
                )
            is_end = np.frombuffer(data, id_type, block["n_ids"]) == separator
            is_unterminated = block.pop("is_last") and not is_end[-1]
            is_end[-1] |= is_unterminated
            ends = np.flatnonzero(is_end) + 1
            starts = np.roll(ends, 1)
            boundaries = dict(
                n_docs=len(ends), is_cut_off=is_unterminated, ends=ends, starts=starts
            )
            yield pa.RecordBatch.from_pylist([block | boundaries])

    return blocks.mapInArrow(
        scan_blocks,
        "path string, first long, n_ids long, n_docs long, is_cut_off boolean, "
        "ends array<long>, starts array<long>",
    )


def _compute_block_offsets(boundaries: DataFrame) -> DataFrame:
    """Return each block's preceding token and document counts and its first document's start."""
    last_end = "try_element_at(ends, -1) AS last_end"
    summaries = boundaries.selectExpr(*_BLOCK_KEY, "n_ids", "n_docs", last_end)
    blocks = range_partition_sorted(summaries, _BLOCK_KEY)
    blocks = with_exclusive_prefix_sum(blocks, "ids_before", col("n_ids"))
    blocks = with_exclusive_prefix_sum(blocks, "docs_before", col("n_docs"))
    blocks = with_previous_value(
        blocks, "open_since", expr("ids_before + last_end"), by=[]
    )
    return blocks.select(*_BLOCK_KEY, "ids_before", "docs_before", "open_since")
