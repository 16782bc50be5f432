"""Pipeline stages that turn raw documents into a tokenized training mixture.

Each stage takes the session, the previous stage's output and the input directory (unused by the
stages in this module). Every stage except the last preserves its input columns.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from bistrolake.llm import (
    jobs,
    language_id,
    line_dedup,
    mixing,
    near_dedup,
    sentence_pieces,
)
from bistrolake.llm.frames import pack_rows, materialize, unpack_rows

# The predicted language must be more probable than all other languages combined.
MIN_LANGUAGE_SCORE = 0.5

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a language classifier on the labeled rows and overwrite `lang` with its prediction.

    Drops documents whose text is null, contains no letters, or scores at most
    `MIN_LANGUAGE_SCORE`. If no row is labeled, documents with letters are kept as undetermined.
    """
    model = language_id.train(docs)
    predictions = language_id.identify(_pack_other_columns(docs, "text"), model)
    is_undetermined = col("lang_pred") == language_id.UNDETERMINED
    filtered = predictions.filter("n_words > 0").filter(
        (col("score") > MIN_LANGUAGE_SCORE) | is_undetermined
    )
    return unpack_rows(filtered.withColumnRenamed("lang_pred", "lang"), "text", "lang")


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line and recompute `n_chars`.

    Drops documents that become blank. Documents that were already null or blank are unchanged.
    """
    deduped = line_dedup.remove_repeated_lines(
        _pack_other_columns(docs, "doc_id", "text")
    )
    filtered = deduped.filter((col("n_removed") == 0) | col("text").rlike(r"\S"))
    updated_cols = [name for name in ("text", "n_chars") if name in docs.columns]
    return unpack_rows(
        filtered.withColumn("n_chars", length("text").cast("long")), *updated_cols
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove near duplicates, keeping a single row with the smallest id from each cluster.

    Near duplicates have at least 80% Jaccard similarity over five-word shingles. Documents that
    are null or have no words are not clustered and are always kept.
    """
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents according to the default mixture recipe.

    A document sampled in two epochs appears twice, and documents without words are dropped. A null
    language or source forms its own group and stays null.
    """
    packed = _pack_other_columns(docs, "doc_id", "text", "lang", "source")
    return unpack_rows(mixing.mix(packed, jobs.DEFAULT_RECIPE), "text")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace `text` with `ids`, `n_tokens` and `round_trip`, treating null text as empty."""
    return sentence_pieces.encode(docs, jobs.vocabulary_file(jobs.PIECE_MODEL)).drop(
        "text"
    )


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[Stage]
) -> DataFrame:
    """Run `stages` on the documents in `data_dir`, materializing intermediate output as Parquet."""
    docs = jobs.read_documents(spark, data_dir)
    for stage in stages[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    return stages[-1](spark, docs, data_dir)


def _pack_other_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` and pack the rest into a `row` struct to avoid output name collisions.

    The struct's `text` field is blanked so that the text is not carried twice.
    """
    packed = pack_rows(docs, **{name: col(name) for name in columns})
    return packed.withColumn("row", col("row").withField("text", lit("")))
