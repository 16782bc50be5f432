"""Tests for encoding and decoding, using the sentencepiece package as the reference."""

import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from bistrolake.llm import jobs
from bistrolake.llm.piece_lattice import PieceLattice
from bistrolake.llm.sentence_pieces import decode, encode
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    records,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_rows, final_plan, rows, session_with


@pytest.fixture(scope="module")
def model_file() -> str:
    return jobs.vocabulary_file(jobs.PIECE_MODEL)


def test_job_matches_reference_ids_without_shuffle(spark, sample_dir, model_file):
    reference = SentencePieceProcessor(model_file=model_file)
    texts = dict(rows(jobs.read_documents(spark, sample_dir).select("doc_id", "text")))
    result = jobs.piece_encoding(spark, sample_dir)
    expected = {doc_id: reference.encode(text) for doc_id, text in texts.items()}
    assert_rows(
        result, [(doc_id, ids, len(ids), True) for doc_id, ids in expected.items()]
    )
    assert "Exchange" not in final_plan(result)


def test_edge_case_encoding_and_decoding_match_reference(spark, model_file):
    reference = SentencePieceProcessor(model_file=model_file)
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "a▁b",
        " ".join(random_words(rng, 500) * 900),
        "".join(random_words(rng, 10_000)),
    ]
    encoded = encode(
        with_conflicting_columns(documents(spark, [(None, t) for t in texts]), "ids"),
        model_file,
    )
    result = records(decode(encoded.withColumnRenamed("text", "given"), model_file))
    assert len(result) == len(texts)
    for row in result:
        assert row["ids"] == reference.encode(row["given"] or "")
        assert row["text"] == reference.decode(row["ids"])
        assert row["round_trip"] == (row["given"] != "a▁b")


def test_decodes_edge_case_ids(spark, model_file):
    data = [
        (0, None),
        (1, []),
        (2, [1, 264, 2]),
        (3, [264, None, -5, 99_999]),
        (4, [258]),
    ]
    result = decode(spark.createDataFrame(data, "n int, ids array<int>"), model_file)
    assert_rows(
        result.select("n", "text"),
        [(0, None), (1, ""), (2, "a"), (3, "a" + " ⁇ " * 3), (4, "�")],
    )


def test_unigram_model_without_byte_fallback(spark, model_file, tmp_path):
    model = sentencepiece_model_pb2.ModelProto()
    rng = random.Random(1)
    model.ParseFromString(Path(model_file).read_bytes())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    model.trainer_spec.byte_fallback = False
    del model.pieces[3:259]
    # Synthetic scores are multiples of 1/64, so their sums are exact in float32.
    for piece in model.pieces[3:]:
        piece.score = -rng.randint(64, 1024) / 64
    unigram_path = tmp_path / "unigram.model"
    unigram_path.write_bytes(model.SerializeToString())

    reference = SentencePieceProcessor(model_file=str(unigram_path))
    texts = [*EDGE_CASE_TEXTS, *(" ".join(random_words(rng, 200)) for _ in range(10))]
    result = encode(documents(spark, enumerate(texts)), str(unigram_path)).select(
        "doc_id", "ids"
    )
    assert_rows(
        result, [(n, reference.encode(text or "")) for n, text in enumerate(texts)]
    )


def test_empty_table(spark, model_file):
    assert records(decode(encode(documents(spark, []), model_file), model_file)) == []


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-4, 0)),
    st.lists(st.text("abc", max_size=12), max_size=8),
)
def test_lattice_matches_naive_bpe_for_any_vocabulary(scores, texts):
    def apply_merges(symbols: list[str]) -> list[str]:
        pairs = [a + b for a, b in zip(symbols, symbols[1:])]
        candidates = [
            (-scores[pair], pos) for pos, pair in enumerate(pairs) if pair in scores
        ]
        if not candidates:
            return symbols
        _, pos = min(candidates)
        return apply_merges([*symbols[:pos], pairs[pos], *symbols[pos + 2 :]])

    result = dict(PieceLattice(scores, is_bpe=True).segment(texts))
    assert result == {text: apply_merges(list(text)) for text in texts}


def test_arrow_batches_are_small_unless_overridden_by_session(spark, model_file):
    def get_batch_sizes(batches):
        for batch in batches:
            yield batch.from_pydict({"n_bytes": [batch.nbytes]})

    def get_max_batch_bytes(conf):
        docs = session_with(spark, conf).range(4000, numPartitions=1)
        encoded = encode(
            docs.selectExpr("concat(id, repeat(' word', 400)) AS text"), model_file
        )
        return max(
            rows(
                encoded.select("text", "n_tokens").mapInArrow(
                    get_batch_sizes, "n_bytes long"
                )
            )
        )[0]

    assert get_max_batch_bytes({}) < 2 * 2**20
    assert (
        get_max_batch_bytes({"spark.sql.execution.arrow.maxBytesPerBatch": "6m"})
        > 5 * 2**20
    )
