"""End-to-end tests for the five-stage corpus pipeline."""

import random

import corpus_pipeline
from bistrolake.llm.frames import materialize
from tests.llm.corpus import documents, records, with_conflicting_columns, random_words


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(0)
    alphabets = {"en": "abcdefgh", "de": "stuvwxyz"}
    langs = ["en", "de"] * 20
    clean_texts = {
        n: " ".join(random_words(rng, 120, alphabets[lang]))
        for n, lang in enumerate(langs)
    }
    footer = "a faded badge had a chafed edge"
    input_rows = [
        (n, f"{text}\n{footer}", "de" if n % 2 else "en", "src0")
        for n, text in clean_texts.items()
    ]
    input_rows += [
        (50, None, "en", "src0"),
        (51, "12 + 34", "en", "src0"),
        (52, clean_texts[0] + "!", "en", "src0"),
        (53, clean_texts[2] + " added face", "en", "src0"),
        *[(54, " ".join(random_words(rng, 30, alphabets["de"])), None, None)] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, input_rows), "score", "n_removed", "epoch"
    )
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"))
        outputs[name] = sorted(records(docs), key=lambda row: row["doc_id"])
        assert all(
            row[column] == column
            for row in outputs[name]
            for column in ("score", "n_removed", "epoch")
        )
    ids = {
        name: [row["doc_id"] for row in stage_rows]
        for name, stage_rows in outputs.items()
    }

    assert ids["language_id"] == [*clean_texts, 52, 53, 54, 54]
    assert outputs["language_id"][-1]["lang"] == "de"
    assert ids["line_dedup"] == [*clean_texts, 53, 54, 54]
    assert [row["text"] for row in outputs["line_dedup"][:2]] == [
        f"{clean_texts[0]}\n{footer}",
        clean_texts[1],
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in outputs["line_dedup"])
    assert ids["near_dedup"] == [*clean_texts, 54]
    assert ids["source_mixing"].count(54) == 2
    assert 30 <= len(set(ids["source_mixing"]) & clean_texts.keys()) <= 34
    assert ids["sentencepiece"] == ids["source_mixing"]
    assert all(row["round_trip"] and row["ids"] for row in outputs["sentencepiece"])


def test_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert records(corpus_pipeline.run(spark, str(tmp_path))) == []
