"""Tests for source mixing against hand-computed quotas and a naive epoch-by-epoch sampler."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, expr

from bistrolake.llm import jobs
from bistrolake.llm.mixing import Recipe, mix, plan_quotas
from tests.llm.corpus import documents, records, with_conflicting_columns
from tests.support import assert_rows, rows


def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark):
    sizes = {
        ("en", "tiny"): 10,
        ("en", "big"): 1000,
        ("de", "big"): 1000,
        ("fr", "big"): 25,
        ("en", "novels"): 1000,
        ("en", "poems"): 1000,
        ("en", "banned"): 1000,
    }
    docs = documents(
        spark, [(n, "w " * sizes[leaf], *leaf) for n, leaf in enumerate(sizes)]
    )
    recipe = Recipe(
        domains={"web": ["tiny", "big"], "books": ["novels", "poems", "banned"]},
        domain_weights={"web": 0.75, "books": 0.25},
        language_weights={"en": 2},
        source_weights={"banned": 0, "novels": 9, ("books", "en", "novels"): 2},
        budget_tokens=1200,
        max_epochs=2,
    )
    # French fills only 50 of its 225-token quota, so English and German split the remaining 850.
    # The shortfall of "tiny" is reallocated only to its sibling "big".
    assert_rows(
        plan_quotas(docs, recipe).select("lang", "source", "quota"),
        [
            ("fr", "big", 50),
            ("de", "big", 284),
            ("en", "tiny", 20),
            ("en", "big", 546),
            ("en", "novels", 200),
            ("en", "poems", 100),
            ("en", "banned", 0),
        ],
    )


def test_each_leaf_fills_quota_in_seeded_epoch_order(shuffling_spark):
    rng = random.Random(1)
    sources = rng.choices("abc", [30, 3, 1], k=900)
    docs = documents(
        shuffling_spark,
        [(n, "x" * rng.randint(1, 40), "en", s) for n, s in enumerate(sources)],
    )
    recipe = Recipe(budget_tokens=9000, max_epochs=3, seed=7)
    n_tokens = col("n_chars")

    expected = []
    for source, quota in rows(
        plan_quotas(docs, recipe, n_tokens).select("source", "quota")
    ):
        source_docs = docs.filter(col("source") == source)
        doc_epochs = source_docs.selectExpr("*", "explode(array(0, 1, 2)) AS e")
        for row in doc_epochs.orderBy("e", expr("xxhash64(7L, e, doc_id)")).collect():
            if quota > 0:
                expected.append((row.doc_id, row.e, min(quota, row.n_chars)))
            quota -= row.n_chars
    assert sum(n_taken for _, _, n_taken in expected) == 9000
    assert_rows(
        mix(docs, recipe, n_tokens).select("doc_id", "epoch", "n_taken"), expected
    )
    reseeded = mix(docs, replace(recipe, seed=8), n_tokens).select(
        "doc_id", "epoch", "n_taken"
    )
    assert set(rows(reseeded)) != set(expected)


def test_job_respects_domain_weights(spark, sample_dir):
    texts = rows(jobs.read_documents(spark, sample_dir).select("text"))
    budget = round(0.8 * sum(len(text.encode().split()) for (text,) in texts))
    domain_tokens = Counter()
    for domain, n_taken in rows(
        jobs.source_mixture(spark, sample_dir).select("domain", "n_taken")
    ):
        domain_tokens[domain] += n_taken
    assert domain_tokens.total() == budget
    for domain, weight in jobs.DEFAULT_RECIPE.domain_weights.items():
        assert domain_tokens[domain] == pytest.approx(weight * budget, abs=1)


def test_edge_case_rows_when_budget_exceeds_available_tokens(spark):
    data = [
        (1, None, "en", "a"),
        (2, " ", "en", "a"),
        (3, "one two", None, None),
        (None, "one", "en", "a"),
        (4, "w " * 200_000, "en", "b"),
        *[(5, "again", "en", "b")] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, data), "epoch")
    result = records(mix(docs, Recipe(budget_share=9, max_epochs=2)))
    counts = Counter(
        (row["doc_id"], row["lang"], row["epoch"], row["n_taken"]) for row in result
    )
    assert counts == {
        (doc_id, lang, epoch, n_taken): n_rows
        for doc_id, lang, n_taken, n_rows in [
            (3, None, 2, 1),
            (None, "en", 1, 1),
            (4, "en", 200_000, 1),
            (5, "en", 1, 2),
        ]
        for epoch in (0, 1)
    }


def test_empty_table_zero_budget_and_negative_weight(spark):
    assert mix(documents(spark, []), Recipe()).count() == 0
    assert mix(documents(spark, [(1, "word")]), Recipe(budget_tokens=0)).count() == 0
    with pytest.raises(ValueError, match="negative"):
        Recipe(source_weights={"a": -1})
