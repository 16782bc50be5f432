"""Tests for lossless round trips and random access in the token store."""

import io
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bistrolake.llm import batches, jobs
from bistrolake.llm.addressable_codes import Segment, encode_segment
from bistrolake.llm.text_encoder import TextEncoder
from bistrolake.llm.token_store import TokenStore
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    records,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_rows, rows


def reference_token_ids(
    texts: list[str | None], name: str = jobs.WORD_VOCABULARY
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(jobs.vocabulary_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_token_export_matches_reference_tokenizer(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(rows(jobs.read_documents(spark, sample_dir)["doc_id", "text"]))
    )
    ids = [
        np.array([*doc_tokens, 2], "<u4") for doc_tokens in reference_token_ids(texts)
    ]
    offsets = accumulate(map(len, ids), initial=0)
    expected = zip(doc_ids, offsets, map(len, ids), map(zlib.crc32, ids))
    assert_rows(jobs.token_export(spark, sample_dir), expected)


def test_round_trip_and_random_access_with_edge_case_rows(shuffling_spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(random_words(random.Random(0), 400) * 1100),
        "after the long one",
    ]
    input_rows = [*enumerate(texts, -3), (70, "twice"), (70, "twice"), (None, "last")]
    store = TokenStore(shuffling_spark, str(tmp_path / "with space"))
    encoder = TextEncoder(jobs.vocabulary_file(jobs.WORD_VOCABULARY))
    docs = with_conflicting_columns(
        documents(shuffling_spark, reversed(input_rows)), "start"
    )
    store.write(docs, encoder, end_id=2**32 - 1, segment_tokens=10)
    # Simulate an orphan file left by a failed task.
    (tmp_path / "with space" / "part-000000-orphan.dac").write_bytes(b"DAC1")

    ids = [
        [*doc_tokens, 2**32 - 1]
        for doc_tokens in reference_token_ids([text for _, text in input_rows])
    ]
    offsets = accumulate(map(len, ids), initial=0)
    assert_rows(
        store.documents(), zip((doc_id for doc_id, _ in input_rows), offsets, ids)
    )

    token_by_position = dict(
        enumerate(token_id for doc_tokens in ids for token_id in doc_tokens)
    )
    positions = [
        None,
        5,
        *range(-2, 200),
        *range(len(token_by_position) + 1, 0, -9973),
        len(token_by_position) - 1,
    ]
    requests = shuffling_spark.createDataFrame(
        [(position,) for position in positions], "position long"
    )
    actual = records(store.with_tokens(with_conflicting_columns(requests)))
    assert len(actual) == len(positions)
    assert all(
        row["token_id"] == token_by_position.get(row["position"]) for row in actual
    )
    with pytest.raises(FileExistsError):
        store.write(docs, encoder, end_id=2)


def test_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert records(jobs.token_export(spark, str(tmp_path))) == []


@pytest.mark.parametrize("name", [jobs.WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_encoder_matches_reference_when_cache_is_full(name, monkeypatch):
    monkeypatch.setattr(batches, "_MEMO_BYTES", 200)
    encoder = TextEncoder(jobs.vocabulary_file(name))
    for texts in (EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[::-1], [None]):
        assert encoder.encode(
            pa.array(texts, pa.string())
        ).to_pylist() == reference_token_ids(texts, name)


def test_encoder_matches_reference_on_random_strings():
    rng = random.Random(0)
    characters = [*map(chr, range(0x400)), "<|endoftext|>", *"' sdt" * 40]
    texts = [
        "".join(rng.choices(characters, k=rng.randint(1, 6))) for _ in range(60_000)
    ]
    encoder = TextEncoder(jobs.vocabulary_file(jobs.WORD_VOCABULARY))
    assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(texts)


@pytest.mark.parametrize("n_distinct", [1, 256, 257, 512, 70_000])
def test_segment_supports_random_access_at_every_code_length(n_distinct):
    rng = np.random.default_rng(n_distinct)
    ids = rng.choice(2**32, n_distinct, replace=False).astype(np.uint32)
    tokens = rng.permutation(np.concatenate([ids, rng.choice(ids[:300], 1024)]))
    data = encode_segment(pa.array([7]), np.array([len(tokens)]), tokens)
    segment = Segment(pa.BufferReader(b"pad" + data), 3)
    assert segment.end == 3 + len(data)
    assert np.array_equal(segment.tokens(), tokens)
    positions = rng.permutation(len(tokens))
    assert np.array_equal(segment.tokens_at(positions), tokens[positions])


def test_single_token_lookup_reads_few_pages():
    class CountingBytesIO(io.BytesIO):
        n_read = 0

        def read(self, size: int = -1) -> bytes:
            self.n_read += size
            return super().read(size)

    tokens = (np.random.default_rng(0).zipf(1.2, 2_000_000) % 50_000).astype(np.uint32)
    file = CountingBytesIO(
        encode_segment(pa.array([0]), np.array([len(tokens)]), tokens)
    )
    rare_position = tokens.argmax(keepdims=True)
    assert (
        Segment(pa.PythonFile(file, "r"), 0).tokens_at(rare_position)
        == tokens[rare_position]
    )
    assert file.n_read < 25_000
    assert len(file.getvalue()) < 2 * len(tokens)
