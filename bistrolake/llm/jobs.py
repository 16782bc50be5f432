"""The corpus operators as jobs over a folder with `documents.parquet` and `embeddings.parquet`."""

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from bistrolake.llm import (
    exact_dedup,
    language_id,
    line_dedup,
    mixing,
    near_dedup,
    sentence_pieces,
)
from bistrolake.llm.shingles import Similarity
from bistrolake.llm.text_encoder import TextEncoder
from bistrolake.llm.token_store import TokenStore
from bistrolake.llm.vector_search import GraphIndex
from bistrolake.sources.scratch import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"

# Downsamples the dominant crawl and English, and upsamples small leaf groups for up to two epochs.
DEFAULT_RECIPE = mixing.Recipe(
    domains={
        "web": ["src0", "src1", "src2", "src3"],
        "books": ["src4", "src5"],
        "news": ["src6", "src7", "src8", "src9"],
    },
    domain_weights={"web": 0.3, "books": 0.2, "news": 0.2, mixing.UNKNOWN: 0.3},
    language_weights={"en": 2.5},
    source_weights={"src0": 3},
    budget_share=0.8,
    max_epochs=2,
)


def vocabulary_file(name: str) -> str:
    """Resolve a file name against the `TOKENIZER_DIR` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Pass a tokenizer file, or set TOKENIZER_DIR to the folder of {name}."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def defining_sql(job: str) -> str:
    """Load the reference DuckDB query that computes a job's output by brute force."""
    return (
        resources.files(__package__)
        .joinpath(f"sql/{job}.sql")
        .read_text(encoding="utf-8")
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def source_mixture(
    spark: SparkSession, data_dir: str, recipe: mixing.Recipe = DEFAULT_RECIPE
) -> DataFrame:
    """Sample a training mixture, with one row per document for each epoch that includes it."""
    return mixing.mix(read_documents(spark, data_dir), recipe)


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def piece_encoding(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document with SentencePiece and report whether the ids decode to its text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return sentence_pieces.encode(
        docs, model_file or vocabulary_file(PIECE_MODEL)
    ).drop("text")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return GraphIndex.build(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% `held_out` split from training."""
    held_out = expr("coalesce(crc32(string(doc_id)) % 5 = 0, true) AS held_out")
    docs = read_documents(spark, data_dir).select("doc_id", held_out, "text", "lang")
    model = language_id.train(docs.filter("NOT held_out"))
    return language_id.identify(docs.drop("lang"), model).drop("text")


def token_export(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the corpus to a token store and read back each document's token range and checksum."""
    store = TokenStore(spark, target or new_scratch_path(spark, "tokens"))
    encoder = TextEncoder(tokenizer_file or vocabulary_file(WORD_VOCABULARY))
    store.write(read_documents(spark, data_dir), encoder, end_id)
    return store.documents(as_bytes=True).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates by linking documents that share 85% of their three-word shingles."""
    similarity = Similarity(shingle_words=3, percent=85)
    return near_dedup.near_duplicate_groups(read_documents(spark, data_dir), similarity)


def exact_duplicates(
    spark: SparkSession, data_dir: str, target: str | None = None, long_text: int = 2000
) -> DataFrame:
    """Add the corpus to a digest index and report which copy of each document is kept.

    The index is written in two commits, so a failure loses at most one. Texts of `long_text` code
    points or more are added first, so the longest copy is kept, just as in a single batch.
    """
    index = exact_dedup.DigestIndex.open(
        spark, target or new_scratch_path(spark, "digests")
    )
    fingerprints = exact_dedup.compute_fingerprints(read_documents(spark, data_dir))
    is_long = col("n_code_points") >= long_text
    index.add(fingerprints.filter(is_long))
    index.add(fingerprints.filter(~is_long))
    return index.resolve(fingerprints)
