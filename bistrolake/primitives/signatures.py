"""Blocking keys for similarity joins: similar texts always share a key, and others rarely do."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    transform,
    xxhash64,
)

from bistrolake.functions.arrays import evaluate_once
from bistrolake.functions.text import character_ngrams
from bistrolake.primitives.joins import skew_join
from bistrolake.primitives.parallel import spread

_MAX_WIDTH = 3


def gram_hashes(text: Column, gram_length: int) -> Column:
    """Return a 64-bit hash of each distinct character n-gram in `text`."""
    return transform(character_ngrams(text, gram_length), lambda gram: xxhash64(gram))


def fingerprint(grams: str) -> Column:
    """Compute a 64-bit fingerprint of a `gram_hashes` array by toggling one bit per hash.

    The Hamming distance between two fingerprints is at most the number of differing n-grams.
    """
    return expr(
        f"aggregate({grams}, 0L, (bits, gram) -> bits ^ shiftleft(1L, int(gram & 63)))"
    )


def wide_fingerprint(grams: str, n_words: Column) -> Column:
    """Compute a multi-word `fingerprint` array for sets that would saturate a single word."""

    def build_word(word_index: Column) -> Column:
        def toggle_bit(acc: Column, gram: Column) -> Column:
            bit = call_function(
                "shiftleft", lit(1).cast("long"), pmod(gram, 64).cast("int")
            )
            return acc.bitwiseXOR(bit)

        word_grams = F.filter(
            grams, lambda gram: pmod(shiftright(gram, 6), n_words) == word_index
        )
        return aggregate(word_grams, lit(0).cast("long"), toggle_bit)

    return transform(sequence(lit(0), n_words - 1), build_word)


def edit_signatures(text: Column, max_edits: int) -> Column:
    """Return an array of blocking keys such that texts within `max_edits` share at least one.

    Characters are bucketed into classes by code point. An edit affects at most two classes, and
    the texts are equal once all affected classes are removed. Each key hashes the text filtered to
    one pair of classes.
    """
    n_classes = 2 * max_edits + 2
    masks = [2**i + 2**j for i, j in combinations(range(n_classes), 2)]

    def build_keys(code_points: Column) -> Column:
        def build_key(mask: Column) -> Column:
            return xxhash64(
                mask, F.filter(code_points, lambda c: getbit(mask, c % n_classes) == 1)
            )

        return transform(array(*map(lit, masks)), build_key)

    characters = regexp_extract_all(text, lit("(?s)."), 0)
    return evaluate_once(
        transform(characters, lambda character: F.ascii(character)), build_keys
    )


def with_rarest_grams(
    texts: DataFrame, key: str, text_column: str, gram_length: int
) -> DataFrame:
    """Return each text's `key` and its `gram_hashes` as `grams`, sorted by ascending frequency.

    Texts without n-grams are dropped. The key must be unique: it replaces the text, which would
    otherwise be repeated for every n-gram.
    """
    gram = explode(gram_hashes(col(text_column), gram_length)).alias("gram")
    occurrences = spread(texts, key).select(key, gram)
    frequencies = occurrences.groupBy("gram").count()
    return (
        skew_join(occurrences, frequencies, ["gram"], "left")
        .groupBy(key)
        .agg(expr("sort_array(collect_list(struct(count, gram))).gram AS grams"))
    )


def explode_prefix_signatures(
    texts: DataFrame, max_missing: Column, width: Column
) -> DataFrame:
    """Explode `with_rarest_grams` output to one row per `signature` of `width` (up to 3) n-grams.

    If a match lacks at most `max_missing` of a text's n-grams, their first `width` shared n-grams
    are among the text's first `max_missing + width`, so every combination of those is a signature
    (Wang, Li and Feng, "Can we beat the prefix filtering?", SIGMOD 2012).
    """
    exploded = texts.withColumns(
        {"_slack": max_missing, "_width": width, "_at0": lit(-1)}
    )
    for step in range(1, _MAX_WIDTH + 1):
        next_positions = f"sequence(_at{step - 1} + 1, int(_slack) + {step - 1})"
        positions = f"IF(_width >= {step}, {next_positions}, array(NULL))"
        exploded = exploded.selectExpr("*", f"explode({positions}) AS _at{step}")
    # Out-of-range positions do not affect the hash, so short texts match on fewer n-grams.
    selected_grams = ", ".join(
        f"get(grams, _at{step})" for step in range(1, _MAX_WIDTH + 1)
    )
    output_columns = [column for column in texts.columns if column != "grams"]
    return exploded.selectExpr(
        *output_columns, f"xxhash64({selected_grams}) AS signature"
    )
