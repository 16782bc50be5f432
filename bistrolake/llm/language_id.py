"""Language identification by word-first backoff (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. Other words
back off to character n-grams, using the largest size with at least one known n-gram. A text's
score is the mean over all its words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    desc,
    expr,
    length,
    lit,
    pmod,
    xxhash64,
)

from bistrolake.llm.batches import Words, as_list, text_slices
from bistrolake.llm.frames import (
    broadcast_model,
    pack_rows,
    limit_arrow_batch_size,
    materialize,
    unpack_rows,
)
from bistrolake.primitives.parallel import spread
from bistrolake.primitives.ranking import top_k_per_group

UNDETERMINED = "und"

# These two limits keep the model small enough to broadcast safely.
MAX_LANGUAGES = 1000
MAX_FEATURES = 2_000_000

# Log10 probability of a feature not seen in a language: one in ten million.
_LOG_UNSEEN = -7.0
# Longer words are represented only by their n-grams.
_MAX_KNOWN_WORD_LENGTH = 40
# Features are ranked within small hash buckets, so no task sorts a language's whole vocabulary.
_FEATURES_PER_BUCKET = 100
_COUNTS_SCHEMA = "lang string, gram_size int, feature string, n long"


@dataclass(frozen=True)
class LanguageModel:
    """Holds `languages` `(lang, n_docs)` and `features` `(lang, gram_size, feature, log_share)`.

    Whole words have `gram_size` 0. Both are ordinary DataFrames that can be saved and reloaded.
    """

    languages: DataFrame
    features: DataFrame


def train(
    docs: DataFrame,
    docs_per_language: int = 5000,
    features_per_kind: int = 20_000,
    longest_gram: int = 4,
) -> LanguageModel:
    """Train a model on `text` and `lang`. Rows where either is null are ignored.

    A language with more than `docs_per_language` rows is downsampled to about that many by text
    hash; duplicate texts count once. Each language keeps up to `features_per_kind` of its most
    frequent words, and as many n-grams of each size, subject to the overall `MAX_FEATURES` limit.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labelled = docs.select("lang", "text").dropna()
    doc_counts = labelled.groupBy("lang").agg(expr("count(*) AS n_docs"))
    doc_counts = doc_counts.limit(MAX_LANGUAGES + 1).toArrow()
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"Column lang has over {MAX_LANGUAGES} values, so it holds no languages."
        )
    languages = docs.sparkSession.createDataFrame(
        doc_counts, "lang string, n_docs long"
    )
    is_sampled = f"pmod(xxhash64(text), n_docs) < {docs_per_language}"
    sample = labelled.join(broadcast(languages), "lang").filter(is_sampled).distinct()

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _group_by_language(batches):
            for size in range(1, longest_gram + 1):
                word_idx, ngrams = _extract_ngrams(words["feature"], size)
                encoded = ngrams.dictionary_encode()
                counts = np.bincount(
                    encoded.indices.to_numpy(), words["n"].to_numpy()[word_idx]
                )
                distinct = [
                    ngram.decode("utf-32-le") for ngram in as_list(encoded.dictionary)
                ]
                yield _build_count_batch(
                    lang, size, pa.array(distinct, pa.string()), counts
                )

    words = materialize(_sum_counts(sample.mapInArrow(_count_words, _COUNTS_SCHEMA)))
    counts = words.unionByName(
        materialize(_sum_counts(spread(words).mapInArrow(count_ngrams, _COUNTS_SCHEMA)))
    )
    limit = min(
        features_per_kind,
        MAX_FEATURES // (max(len(doc_counts), 1) * (longest_gram + 1)),
    )
    return LanguageModel(languages, _select_top_features(counts, limit))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred`, its `score` from 0 to 1, and the `n_words` scored.

    The score is the per-word likelihood normalized across languages, so it is low for mixed or
    unknown languages at any text length. Ties go to the language with more documents, then by name.
    Null texts, texts without letters, and all texts under an empty model get `UNDETERMINED` and 0.
    """
    limit_arrow_batch_size(docs.sparkSession)
    languages = model.languages.orderBy(desc("n_docs"), "lang").toArrow()
    scorer = broadcast_model(
        docs.sparkSession, _Scorer(languages, model.features.toArrow())
    )

    @arrow_udf("lang_pred string, score double, n_words long")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(scorer.value.guess, text_slices(batches))

    # Mark the UDF nondeterministic so that filter pushdown does not evaluate it a second time.
    predicted = pack_rows(docs, guess=predict.asNondeterministic()("text")).select(
        "row", "guess.*"
    )
    return unpack_rows(predicted, "lang_pred", "score", "n_words")


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "gram_size", "feature").agg(expr("sum(n) AS n"))


def _select_top_features(counts: DataFrame, limit: int) -> DataFrame:
    """Keep up to `limit` top features per language and size, split evenly across hash buckets."""
    keys = ["lang", "gram_size"]
    n_buckets = math.ceil(limit / _FEATURES_PER_BUCKET)
    bucketed = counts.filter(length("feature") <= _MAX_KNOWN_WORD_LENGTH).withColumn(
        "lot", pmod(xxhash64("feature"), lit(n_buckets))
    )
    top = top_k_per_group(
        bucketed, [*keys, "lot"], [desc("n"), "feature"], limit // n_buckets
    )
    totals = counts.groupBy(*keys).agg(expr("sum(n) AS total"))
    with_totals = top.join(broadcast(totals), keys)
    return with_totals.selectExpr(*keys, "feature", "log10(n / total) AS log_share")


def _tokenize(texts: pa.Array) -> tuple[Words, Words]:
    """Return each text's whitespace tokens and the lowercase words in each distinct token."""
    tokens = Words.between_spaces(texts)
    parts = pc.split_pattern_regex(pc.utf8_lower(tokens.distinct), r"[^\p{L}\p{M}]+")
    return tokens, Words.of_lists(
        parts, lambda part: pc.match_substring_regex(part, r"\p{L}")
    )


def _extract_ngrams(words: pa.Array, size: int) -> tuple[np.ndarray, pa.Array]:
    """Pad words with spaces and return parallel arrays of word indices and UTF-32 n-grams."""
    padded = "".join([f" {word} " for word in as_list(words)])
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    word_idx = np.repeat(np.arange(len(words)), pc.utf8_length(words).to_numpy() + 2)
    end_word_idx = word_idx[size - 1 :]
    starts = np.flatnonzero(word_idx[: len(end_word_idx)] == end_word_idx)
    data = pa.py_buffer(code_points[starts[:, None] + np.arange(size)].ravel())
    return word_idx[starts], pa.Array.from_buffers(
        pa.binary(4 * size), len(starts), [None, data]
    )


def _group_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for lang in as_list(batch["lang"].unique()):
            yield lang, batch.filter(pc.equal(batch["lang"], lang))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, docs in _group_by_language(batches):
        for tokens, words in map(_tokenize, text_slices([docs["text"]])):
            counts = np.bincount(words.codes, np.bincount(tokens.codes)[words.owners()])
            yield _build_count_batch(lang, 0, words.distinct.cast(pa.string()), counts)


def _build_count_batch(
    lang: str, size: int, features: pa.Array, counts: np.ndarray
) -> pa.RecordBatch:
    n_rows = len(features)
    sizes = np.full(n_rows, size, np.int32)
    columns = [pa.repeat(lang, n_rows), sizes, features, counts.astype(int)]
    return pa.record_batch(columns, ["lang", "gram_size", "feature", "n"])


class _FeatureTable:
    """Features of one `gram_size`, with per-language log-probability gains over `_LOG_UNSEEN`."""

    def __init__(self, rows: pa.Table, languages: list[str], gram_size: int) -> None:
        encoded = rows["feature"].combine_chunks().dictionary_encode()
        self._features = encoded.dictionary
        if gram_size:
            ngrams = [
                ngram.encode("utf-32-le") for ngram in as_list(encoded.dictionary)
            ]
            self._features = pa.array(ngrams, pa.binary(4 * gram_size))
        gains = np.maximum(rows["log_share"].to_numpy() - _LOG_UNSEEN, 0)
        lang_masks = (np.asarray(pc.equal(rows["lang"], lang)) for lang in languages)
        self._gains = [
            (encoded.indices.to_numpy()[mask], gains[mask]) for mask in lang_masks
        ]

    def score(
        self, word_idx: np.ndarray, features: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices of words with known features, and their mean gain in each language."""
        feature_idx = (
            pc.index_in(features, value_set=self._features).fill_null(-1).to_numpy()
        )
        word_idx = word_idx[feature_idx >= 0]
        feature_idx = feature_idx[feature_idx >= 0]
        n_matches = np.bincount(word_idx)
        scored, means = np.flatnonzero(n_matches), []
        for lang_feature_idx, gains in self._gains:
            dense_gains = np.bincount(lang_feature_idx, gains, len(self._features))
            means.append(
                np.bincount(word_idx, dense_gains[feature_idx])[scored]
                / n_matches[scored]
            )
        return scored, np.array(means).reshape(len(self._gains), len(scored))


class _Scorer:
    """In-memory form of a `LanguageModel`, used for inference on executors."""

    def __init__(self, languages: pa.Table, features: pa.Table) -> None:
        n_docs = languages["n_docs"].to_numpy()
        self._names = languages["lang"].to_pylist()
        self._log_priors = np.log10(n_docs / n_docs.sum())[:, None]
        gram_sizes = features["gram_size"]
        backoff_sizes = sorted(set(gram_sizes.to_numpy().tolist()) - {0}, reverse=True)
        self._lexicons = {
            size: _FeatureTable(
                features.filter(pc.equal(gram_sizes, size)), self._names, size
            )
            for size in [0, *backoff_sizes]
        }

    def guess(self, texts: pa.Array) -> pa.StructArray:
        tokens, words = _tokenize(texts)
        per_word = np.vstack(
            [np.ones(len(words.distinct)), self._word_gains(words.distinct)]
        )
        totals = tokens.totals(words.totals(per_word))
        n_words = totals[0].astype(int)
        best = np.full(len(texts), len(self._names))
        score = np.zeros(len(texts))
        if self._names:
            has_words = n_words > 0
            likelihood = 10 ** (
                (totals[1:, has_words] + self._log_priors) / n_words[has_words]
            )
            best[has_words] = likelihood.argmax(axis=0)
            score[has_words] = likelihood.max(axis=0) / likelihood.sum(axis=0)
        columns = [pa.array([*self._names, UNDETERMINED]).take(best), score, n_words]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "n_words"])

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        gains = np.zeros((len(self._names), len(words)))
        unscored = np.arange(len(words))
        for size, table in self._lexicons.items():
            features = (
                _extract_ngrams(words.take(unscored), size)
                if size
                else (unscored, words)
            )
            scored, means = table.score(*features)
            gains[:, unscored[scored]] = means
            unscored = np.delete(unscored, scored)
        return gains
