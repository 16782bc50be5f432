"""SentencePiece encoding and decoding, for unigram and BPE models, without a shuffle.

A task cuts its texts into marked words and sends only the distinct ones that its worker has not met
through the `PieceLattice`. The sentencepiece package just reads the model and normalises texts.
"""

import re
import struct
from collections.abc import Iterator
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from bistrolake.llm import batches
from bistrolake.llm.frames import (
    broadcast_model,
    pack_rows,
    limit_arrow_batch_size,
    unpack_rows,
)
from bistrolake.llm.piece_lattice import PieceLattice

# Stands for a space, and so marks the start of a word.
_WORD_MARKER = "▁"
# The lattice has caches of its own, so a worker remembers only some 400,000 words beside them.
_MEMO_BYTES = 16 * 2**20


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Add the `ids` of each text, their number `n_tokens`, and whether they make a `round_trip`.

    The last tells whether decoding gives back the text exactly. It does not where the model
    normalises characters or lacks them, or where the text holds the word mark U+2581 itself. A null
    text counts as empty and has no ids. Rows are independent, so repeated rows get equal results.
    """
    limit_arrow_batch_size(docs.sparkSession)
    model = broadcast_model(docs.sparkSession, PieceModel(_read_model(model_file)))

    @arrow_udf("ids array<int>, n_tokens long, round_trip boolean")
    def tokenize(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches.text_slices(column.fill_null("") for column in columns):
            ids = model.value.encode(texts)
            n_tokens = pc.list_value_length(ids).cast(pa.int64())
            fields = [ids, n_tokens, pc.equal(model.value.decode(ids), texts)]
            yield pa.StructArray.from_arrays(fields, ["ids", "n_tokens", "round_trip"])

    encoded = pack_rows(docs, tokens=tokenize("text")).select("row", "tokens.*")
    return unpack_rows(encoded, "ids", "n_tokens", "round_trip")


def decode(rows: DataFrame, model_file: str) -> DataFrame:
    """Add the `text` that each array of `ids` stands for; null for a null array.

    Control ids give nothing. An id that is null or not in the model reads as the unknown piece,
    and bytes that form no character as U+FFFD.
    """
    model = broadcast_model(rows.sparkSession, PieceModel(_read_model(model_file)))

    @arrow_udf("string")
    def detokenize(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in columns:
            n_bytes = 4 * pc.list_value_length(ids).fill_null(0).to_numpy().astype(
                np.int64
            )
            for span in batches.spans(n_bytes, batches.SLICE_BYTES):
                yield model.value.decode(ids[span])

    return rows.withColumn("text", when(col("ids").isNotNull(), detokenize("ids")))


def _read_model(model_file: str) -> sentencepiece_model_pb2.ModelProto:
    return sentencepiece_model_pb2.ModelProto.FromString(Path(model_file).read_bytes())


class PieceModel:
    """A model in the form in which tasks apply it to Arrow arrays."""

    def __init__(self, model: "sentencepiece_model_pb2.ModelProto") -> None:
        training = model.trainer_spec
        kinds = model.SentencePiece
        if (
            training.model_type not in (training.UNIGRAM, training.BPE)
            or training.treat_whitespace_as_suffix
            or any(
                entry.type in (kinds.USER_DEFINED, kinds.UNUSED)
                for entry in model.pieces
            )
        ):
            raise ValueError(
                "Need a unigram or BPE model with leading word marks and no user-defined or "
                "unused pieces."
            )
        scores, surfaces = {}, []
        self._ids: dict[str, bytes] = {}
        self._byte_ids: dict[int, bytes] = {}
        for number, entry in enumerate(model.pieces):
            packed_id = struct.pack("=i", number)
            surface = b""
            if entry.type == kinds.NORMAL:
                scores[entry.piece], self._ids[entry.piece] = entry.score, packed_id
                surface = entry.piece.replace(_WORD_MARKER, " ").encode()
            elif entry.type == kinds.BYTE:
                surface = bytes.fromhex(
                    entry.piece.removeprefix("<0x").removesuffix(">")
                )
                self._byte_ids[surface[0]] = packed_id
            elif entry.type == kinds.UNKNOWN:
                self._unknown = number
                surface = training.unk_surface.encode()
            surfaces.append(surface)

        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._lattice = PieceLattice(scores, is_bpe=training.model_type == training.BPE)
        self._spans_words = any(
            re.search(f"[^{_WORD_MARKER}]{_WORD_MARKER}", piece) for piece in scores
        )
        self._normalizer = SentencePieceProcessor(model_proto=model.SerializeToString())
        self._added_prefix = " " if model.normalizer_spec.add_dummy_prefix else ""
        self._memo = batches.WordTokenCache(_MEMO_BYTES)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each of some non-null texts."""
        normalized = map(self._normalizer.normalize, batches.as_list(texts))
        marked = pa.array(normalized, pa.large_string())
        data, text_bounds = batches.flatten_bytes(marked)
        is_bound = np.zeros(len(data) + 1, bool)
        is_bound[text_bounds] = True
        if not self._spans_words:
            is_bound[_word_starts(data)] = True
        bounds = np.flatnonzero(is_bound)
        words = batches.split_bytes(data, bounds).cast(pa.string())
        per_text = batches.Words.of(words, np.searchsorted(bounds, text_bounds))
        return self._memo.ids(per_text, self._encode_words)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids."""
        flat = ids.flatten().fill_null(-1).to_numpy()
        known = np.where(
            (flat >= 0) & (flat < len(self._surfaces)), flat, self._unknown
        )
        data, bounds = batches.flatten_bytes(self._surfaces.take(known))
        text_bounds = bounds[
            batches.sizes_to_offsets(pc.list_value_length(ids).fill_null(0))
        ]
        texts = batches.as_list(batches.split_bytes(data, text_bounds))
        decoded = [
            text.decode(errors="replace").removeprefix(self._added_prefix)
            for text in texts
        ]
        return pa.array(decoded, pa.string())

    def _encode_words(self, new: pa.Array) -> pa.Array:
        words = batches.as_list(new)
        encoded = {
            word: self._pack(pieces) for word, pieces in self._lattice.segment(words)
        }
        return pa.array(map(encoded.get, words), pa.binary())

    def _pack(self, pieces: list[str]) -> bytes:
        ids = list(map(self._ids.get, pieces))
        if None not in ids:
            return b"".join(ids)
        ids = []
        for is_known, run in groupby(pieces, self._ids.__contains__):
            if is_known:
                ids.extend(self._ids[piece] for piece in run)
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in "".join(run).encode())
            else:
                ids.append(struct.pack("=i", self._unknown))
        return b"".join(ids)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """The offsets in UTF-8 text at which a run of word marks begins."""
    first, second, third = _WORD_MARKER.encode()
    marks = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    return marks[np.diff(marks, prepend=marks[:1]) != 3]
