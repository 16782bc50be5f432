"""Binary storage for a tokenized corpus, with random access to any token.

Each task writes one file in the `addressable_codes` format. A Parquet manifest, committed last,
lists the segments of successful tasks, so orphan files from failed or retried tasks are ignored.
"""

import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, explode, expr, xxhash64

from bistrolake.llm.addressable_codes import Segment, encode_segment
from bistrolake.llm.batches import split_bytes, sizes_to_offsets, text_spans
from bistrolake.llm.blobs import create_blob, open_blob
from bistrolake.llm.frames import broadcast_model, pack_rows, materialize, unpack_rows
from bistrolake.llm.text_encoder import TextEncoder
from bistrolake.primitives.joins import skew_join
from bistrolake.primitives.ordered import (
    range_partition_sorted,
    with_exclusive_prefix_sum,
)
from bistrolake.primitives.parallel import spread
from bistrolake.sources import files

# Flush a segment once it reaches this many tokens, to bound per-task memory.
SEGMENT_TOKENS = 2**21


class TokenStore:
    """A corpus stored as a single stream of token ids in a shared `folder`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)

    def write(
        self,
        docs: DataFrame,
        encoder: TextEncoder,
        end_id: int,
        segment_tokens: int = SEGMENT_TOKENS,
    ) -> None:
        """Write each document's token ids followed by `end_id`, ordered by `doc_id`.

        Null text is treated as empty, and null `doc_id` values sort last. Rows with a duplicate
        `doc_id` are all written, ordered by text hash. A committed store is never overwritten.
        """
        folder = self.folder
        broadcast_encoder = broadcast_model(self.spark, encoder)
        if files.exists(self.spark, f"{folder}/manifest/_SUCCESS"):
            raise FileExistsError(f"{folder} already holds a token store.")

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segments = _encode_segments(
                batches, broadcast_encoder.value, end_id, segment_tokens
            )
            first_segment = next(segments, None)
            if first_segment is None:
                return
            partition_id = TaskContext.get().partitionId()
            entries = []
            name = f"part-{partition_id:06}-{uuid.uuid4().hex}.dac"
            with create_blob(f"{folder}/{name}") as file:
                for n_tokens, data in chain([first_segment], segments):
                    entries.append(
                        dict(
                            part=partition_id,
                            file=name,
                            offset=file.tell(),
                            n_tokens=n_tokens,
                        )
                    )
                    file.write(data)
            yield pa.RecordBatch.from_pylist(entries)

        sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
        segments = (
            docs.selectExpr("bigint(doc_id) AS doc_id", "text")
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                write_partition, "part long, file string, offset long, n_tokens long"
            )
        )
        sorted_segments = range_partition_sorted(
            materialize(segments), ["part", "offset"]
        )
        with_starts = with_exclusive_prefix_sum(
            sorted_segments, "start", col("n_tokens")
        )
        manifest = with_starts.select("file", "offset", "start", "n_tokens")
        manifest.write.mode("overwrite").parquet(f"{folder}/manifest")

    def manifest(self) -> DataFrame:
        """Return each segment's `file`, byte `offset`, `start` in the stream and `n_tokens`."""
        reader = self.spark.read.schema(
            "file string, offset long, start long, n_tokens long"
        )
        return reader.parquet(files.escape_glob(f"{self.folder}/manifest"))

    def documents(self, as_bytes: bool = False) -> DataFrame:
        """Read each document's `doc_id`, `start` in the stream and `ids`, including the end id.

        With `as_bytes`, `ids` holds packed little-endian uint32 values instead of an array.
        """
        folder = self.folder

        def read_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
                with open_blob(f"{folder}/{entry['file']}") as file:
                    segment = Segment(file, entry["offset"])
                    (doc_ids, ends), tokens = segment.documents(), segment.tokens()
                doc_offsets = np.concatenate([[0], ends])
                if as_bytes:
                    ids = split_bytes(tokens.view("u1"), 4 * doc_offsets)
                else:
                    ids = pa.ListArray.from_arrays(doc_offsets, tokens.astype(np.int64))
                columns = [doc_ids, entry["start"] + doc_offsets[:-1], ids]
                yield pa.record_batch(columns, ["doc_id", "start", "ids"])

        schema = (
            f"doc_id long, start long, ids {'binary' if as_bytes else 'array<long>'}"
        )
        return spread(self.manifest(), "start").mapInArrow(read_segments, schema)

    def with_tokens(self, requests: DataFrame) -> DataFrame:
        """Add the `token_id` at each row's `position` in the stream; null if there is none."""
        folder = self.folder

        def lookup_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                run_starts = np.flatnonzero(
                    np.diff(batch["start"].to_numpy(), prepend=-1)
                ).tolist()
                for start, end in pairwise([*run_starts, len(batch)]):
                    (entry,), positions = (
                        batch.slice(start, 1).to_pylist(),
                        batch["position"],
                    )
                    with open_blob(f"{folder}/{entry['file']}") as file:
                        local_positions = (
                            positions[start:end].to_numpy() - entry["start"]
                        )
                        tokens = Segment(file, entry["offset"]).tokens_at(
                            local_positions
                        )
                    columns = [positions[start:end], tokens.astype(np.int64)]
                    yield pa.record_batch(columns, ["position", "token_id"])

        packed = pack_rows(requests, position=col("position").cast("long"))
        bins_sql = f"sequence(start DIV {SEGMENT_TOKENS}, (start + n_tokens) DIV {SEGMENT_TOKENS})"
        tokens = (
            packed.selectExpr("position", f"position DIV {SEGMENT_TOKENS} AS stretch")
            .distinct()
            .join(
                self.manifest().withColumn("stretch", explode(expr(bins_sql))),
                "stretch",
            )
            .filter("position >= start AND position < start + n_tokens")
            .transform(spread, "start")
            .sortWithinPartitions("position")
            .mapInArrow(lookup_tokens, "position long, token_id long")
        )
        return unpack_rows(skew_join(packed, tokens, ["position"], "left"), "token_id")


def _encode_segments(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    segment_tokens: int,
) -> Iterator[tuple[int, bytes]]:
    """Encode `(doc_id, text)` rows into segments, yielding `(n_tokens, data)` for each."""
    buffer: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

    def flush() -> tuple[int, bytes]:
        doc_ids, sizes, tokens = zip(*buffer, strict=True)
        buffer.clear()
        ends = sizes_to_offsets(np.concatenate(sizes))[1:]
        data = encode_segment(pa.concat_arrays(doc_ids), ends, np.concatenate(tokens))
        return int(ends[-1]), data

    for batch in batches:
        for span in text_spans(batch["text"]):
            ids = encoder.encode(batch["text"][span])
            sizes = pc.list_value_length(ids).to_numpy()
            tokens = np.insert(
                ids.flatten().to_numpy().view(np.uint32), np.cumsum(sizes), end_id
            )
            buffer.append((batch["doc_id"][span], sizes + 1, tokens))
            if sum(len(tokens) for _, _, tokens in buffer) >= segment_tokens:
                yield flush()
    if buffer:
        yield flush()
