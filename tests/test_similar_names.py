"""Tests comparing name similarity with brute force at each length that affects signatures."""

import random
from itertools import combinations

import pytest

from bistrolake.operators.similar_names import find_similar_names
from tests.support import assert_rows, plan_metric


def trigrams(name):
    return {name[start : start + 3] for start in range(len(name) - 2)}


@pytest.mark.parametrize("threshold", [0.8, 0.6])
def test_similar_pairs_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(5)
    letters = "abcdefghijklmnopé𠮷"
    names = {"ab", "aaa", "aaaa", "abab", "ababa"}
    for length in (4, 6, 7, 11, 20, 38, 42, 46, 140, 152, 170):
        base_name = "".join(rng.choices(letters, k=length))
        names.add(base_name)
        for _ in range(12):
            start = rng.randint(0, length // 8)
            suffix = rng.choices(letters, k=rng.randint(0, 1 + length // 4))
            names.add(base_name[start:] + "".join(suffix))

    scored_pairs = (
        (a, b, len(trigrams(a) & trigrams(b)) / len(trigrams(a) | trigrams(b)))
        for a, b in combinations(sorted(names), 2)
    )
    expected = [pair for pair in scored_pairs if pair[2] >= threshold]
    assert any(pair[2] == threshold for pair in expected)
    listings = spark.createDataFrame(
        [(name,) for name in [*names, "A-A-A", None]], "name string"
    )
    assert_rows(find_similar_names(listings, threshold), expected)


def test_long_dissimilar_names_avoid_quadratic_shuffle(shuffling_spark):
    rng = random.Random(7)

    def measure_shuffle_bytes(n_names):
        names = [("".join(rng.choices("abcdefghijkl", k=900)),) for _ in range(n_names)]
        names.append((names[0][0] + "z",))
        result = find_similar_names(
            shuffling_spark.createDataFrame(names, "name string")
        )
        assert [(pair.name_a, pair.name_b) for pair in result.collect()] == [
            names[0] + names[-1]
        ]
        return sum(plan_metric(result, "Exchange", "dataSize"))

    assert measure_shuffle_bytes(120) < 4 * measure_shuffle_bytes(40)
