"""Tests for language identification: held-out accuracy and n-gram backoff on a hand-built model."""

import math
import random
import zlib

import pytest

from bistrolake.llm import jobs
from bistrolake.llm.language_id import LanguageModel, identify, train
from tests.llm.corpus import documents, records, with_conflicting_columns, random_words
from tests.support import assert_rows, rows


def test_held_out_accuracy(spark, sample_dir):
    labels = dict(rows(jobs.read_documents(spark, sample_dir).select("doc_id", "lang")))
    result = records(jobs.language_predictions(spark, sample_dir))
    assert sorted(row["doc_id"] for row in result) == sorted(labels)
    for row in result:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in result if row["held_out"]
    ]
    assert sum(is_correct) / len(is_correct) >= 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_mask = [zlib.crc32(str(n).encode()) % 5 == 0 for n in range(30)]
    data = [
        (n, "zzz", "hidden") if held_out else (n, "aaa", "seen")
        for n, held_out in enumerate(held_out_mask)
    ]
    documents(spark, data).write.parquet(f"{tmp_path}/documents.parquet")
    result = records(jobs.language_predictions(spark, str(tmp_path)))
    assert {row["lang_pred"] for row in result} == {"seen"}


def test_training_counts_words_and_padded_ngrams(spark):
    data = [(1, "Ab, ab-b 12", "x"), (2, None, "x"), (3, "unlabelled", None)]
    model = train(documents(spark, data), longest_gram=2)
    freqs = {
        0: {"ab": 2 / 3, "b": 1 / 3},
        1: {" ": 6 / 11, "a": 2 / 11, "b": 3 / 11},
        2: {" a": 2 / 8, "ab": 2 / 8, "b ": 3 / 8, " b": 1 / 8},
    }
    assert_rows(model.languages, [("x", 1)])
    assert_rows(
        model.features,
        [
            ("x", n, feature, math.log10(freq))
            for n in freqs
            for feature, freq in freqs[n].items()
        ],
    )


def test_backs_off_from_words_to_shorter_ngrams(spark):
    schema = "lang string, gram_size int, feature string, log_share double"
    features = [
        ("x", 0, "abc", -6.0),
        ("y", 3, "abc", -5.0),
        ("x", 2, "bc", -4.0),
        ("y", 1, "c", -3.0),
    ]
    model = LanguageModel(
        spark.createDataFrame([("y", 1), ("x", 1)], "lang string, n_docs long"),
        spark.createDataFrame(features, schema),
    )
    expected = [
        ("ABC!", "x", 10 / 11),
        ("abcd", "y", 100 / 101),
        ("bcbc", "x", 1000 / 1001),
        ("cd", "y", 10_000 / 10_001),
        ("abc abc cd", "y", 10 ** (2 / 3) / (1 + 10 ** (2 / 3))),
        ("жук", "x", 0.5),
    ]
    docs = documents(spark, [(0, text) for text, _, _ in expected])
    assert_rows(identify(docs, model).select("text", "lang_pred", "score"), expected)


def test_edge_case_rows_with_size_limited_model(spark):
    rng = random.Random(0)
    alphabets = {"x": "abcdef", "y": "uvwxyz"}

    def generate_text(lang: str, n_words: int) -> str:
        return " ".join(random_words(rng, n_words, alphabets[lang]))

    labelled = [(n, generate_text(lang, 30), lang) for n, lang in enumerate("xy" * 100)]
    model = train(
        documents(spark, labelled), docs_per_language=20, features_per_kind=50
    )
    assert (
        max(n for *_, n in rows(model.features.groupBy("lang", "gram_size").count()))
        == 50
    )

    mixed_language_text = f"{generate_text('x', 100_000)} {generate_text('y', 400_000)}"
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 ?! ́", "und"),
        ("a" * 300_000, "x"),
        (mixed_language_text, "y"),
        ("fade", "x"),
        ("fade", "x"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, *case) for case in cases]), "score"
    )
    result = records(identify(docs, model))
    assert len(result) == len(cases)
    for row in result:
        assert row["lang_pred"] == row["lang"]
        assert (row["score"] == 0) == (row["lang"] == "und")


@pytest.mark.parametrize(
    ("labelled", "expected"), [([], "und"), ([(1, "42", "x")], "x")]
)
def test_training_data_without_features(spark, labelled, expected):
    model = train(documents(spark, labelled))
    assert identify(documents(spark, []), model).count() == 0
    result = identify(documents(spark, [(1, "word"), (2, None)]), model)
    assert_rows(result.select("doc_id", "lang_pred"), [(1, expected), (2, "und")])
