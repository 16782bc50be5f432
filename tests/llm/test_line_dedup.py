"""Tests for line deduplication against a brute-force pairwise comparison."""

import random

import pytest

from bistrolake.llm.line_dedup import remove_repeated_lines, find_repeated_lines
from tests.llm.corpus import documents, records, with_conflicting_columns, random_words
from tests.support import assert_rows


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def brute_force(texts: list[str], max_edits: int, min_chars: int) -> list[str]:
    def is_duplicate(a: str, b: str) -> bool:
        comparable = (
            min(len(a), len(b)) >= min_chars and abs(len(a) - len(b)) <= max_edits
        )
        return a == b or (comparable and edit_distance(a, b) <= max_edits)

    seen_lines, deduped_texts = set(), []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            stripped = line.strip(" \t\r")
            if not stripped or not any(
                is_duplicate(stripped, other) for other in seen_lines
            ):
                retained_lines.append(line)
            seen_lines.add(stripped)
        deduped_texts.append("\n".join(retained_lines))
    return deduped_texts


@pytest.mark.parametrize(("max_edits", "min_chars"), [(0, 20), (1, 2), (2, 8)])
def test_matches_brute_force(shuffling_spark, max_edits, min_chars):
    rng = random.Random(max_edits)
    alphabet = "ab é🙂"
    base_lines = [
        "".join(rng.choices(alphabet, k=n)) for n in (1, 3, 7, 8, 9, 16, 27, 28, 40)
    ]

    def mutate(line: str) -> str:
        for _ in range(rng.randint(0, 4)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", *alphabet])
                + line[pos + rng.randint(0, 1) :]
            )
        return line

    texts = [
        "\n".join(mutate(rng.choice(base_lines)) for _ in range(5)) for _ in range(60)
    ]
    docs = documents(shuffling_spark, reversed(list(enumerate(texts))))
    result = remove_repeated_lines(docs, max_edits, min_chars).select("doc_id", "text")
    assert_rows(result, enumerate(brute_force(texts, max_edits, min_chars)))


def test_edge_case_rows(spark):
    footer = "all rights are reserved here"
    long_line = " ".join(random_words(random.Random(0), 40_000))
    numbers = [str(n) for n in range(20_000)]
    data = [
        (None, f"{footer}\nonly mine"),
        (1, f"{footer}\r\n\nshort\n\n  short "),
        (2, f"shorT\n{footer}!\n{footer}?!?"),
        (3, None),
        (4, ""),
        (5, "twice"),
        (5, "twice"),
        (6, long_line),
        (7, long_line[:123_456] + long_line[123_457:]),
        (8, "\n".join(numbers * 2)),
    ]
    result = records(
        remove_repeated_lines(
            with_conflicting_columns(documents(spark, data), "n_lines")
        )
    )
    columns = "doc_id", "text", "n_lines", "n_removed", "n_near"
    assert sorted(
        (tuple(row[column] for column in columns) for row in result), key=str
    ) == [
        (1, f"{footer}\r\n\nshort\n", 5, 1, 0),
        (2, f"shorT\n{footer}?!?", 3, 1, 1),
        (3, None, 0, 0, 0),
        (4, "", 1, 0, 0),
        (5, "twice", 1, 0, 0),
        (5, "twice", 1, 0, 0),
        (6, long_line, 1, 0, 0),
        (7, "", 1, 1, 1),
        (8, "\n".join(numbers), 40_000, 20_000, 0),
        (None, "only mine", 2, 1, 0),
    ]


def test_large_near_duplicate_cluster_maps_to_earliest_line(spark):
    data = [(n, f"you are visitor {chr(0x4E00 + n)} of this page") for n in range(3000)]
    duplicates = find_repeated_lines(documents(spark, data))
    result = duplicates.select("place.doc_order", "earlier.doc_order", "n_edits")
    assert_rows(
        result.toDF("doc", "earlier", "n_edits"), [(n, 0, 1) for n in range(1, 3000)]
    )


def test_empty_table_and_invalid_parameters(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="min_fuzzy_chars"):
        find_repeated_lines(documents(spark, []), max_edits=3, min_fuzzy_chars=5)
