"""Test token budgets against hand-computed values, and sampling against a per-leaf sort."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.llm.mixing import MixtureConfig, allocate_token_budget, mix
from tests.compare import collect_rows
from tests.llm.builders import table

SCHEMA = "doc_id bigint, domain string, lang string, source string, text string, epoch string"
TWO_LEVEL_RECIPE = MixtureConfig(
    ("domain", "source"), {"domain": {"web": 3, "books": 1}}, max_epochs=1
)


@pytest.mark.parametrize(
    ("supply", "expected"),
    [
        ((1000, 1000, 1000), (150, 150, 100)),
        ((20, 1000, 1000), (20, 280, 100)),
        ((20, 30, 1000), (20, 30, 350)),
        ((20, 30, 40), (20, 30, 40)),
    ],
    ids=["plenty", "a sibling makes up", "another domain makes up", "nobody can"],
)
def test_shortfall_is_reallocated_to_siblings_first(supply, expected):
    leaves = [("web", "a"), ("web", "b"), ("books", "c")]
    assert allocate_token_budget(
        dict(zip(leaves, supply)), 400, TWO_LEVEL_RECIPE
    ) == dict(zip(leaves, expected))


def test_allocation_respects_overrides_zero_weights_and_max_epochs():
    config = MixtureConfig(
        ("domain", "source"), overrides={("web", "a"): 0, (None,): 9}, max_epochs=2.5
    )
    supply = {("web", "a"): 1000, ("web", "b"): 1000, (None, "a"): 10}
    assert allocate_token_budget(supply, 100, config) == {
        ("web", "a"): 0,
        ("web", "b"): 75,
        (None, "a"): 25,
    }
    with pytest.raises(ValueError, match="negative"):
        allocate_token_budget(
            supply, 100, MixtureConfig(("domain", "source"), {"source": {"b": -1}})
        )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.tuples(*[st.sampled_from("abc")] * 3), st.integers(0, 10**15)),
    st.integers(0, 10**17),
)
def test_allocates_full_budget_up_to_capacity(supply, budget):
    allocations = allocate_token_budget(
        supply, budget, MixtureConfig(weights={"lang": {"a": 0.1, "b": 7}})
    )
    assert sum(allocations.values()) == min(budget, 4 * sum(supply.values()))
    assert all(0 <= allocations[leaf] <= 4 * supply[leaf] for leaf in supply)


@pytest.mark.parametrize("seed", [0, 1])
def test_samples_each_leaf_in_epoch_and_hash_order_up_to_budget(spark, seed):
    rng = random.Random(3)
    config = MixtureConfig(max_epochs=3, seed=seed)
    paths = [("web", "en", "hot")] * 20 + [("web", None, "b"), ("books", "de", None)]
    rows = [(doc_id, rng.choice(paths), rng.randrange(30)) for doc_id in range(900)]
    documents = table(
        spark,
        SCHEMA,
        [(doc_id, *path, "x\n" * n_tokens, "clash") for doc_id, path, n_tokens in rows],
    )
    doc_epochs = documents.selectExpr("doc_id", "explode(sequence(0, 2)) AS e")
    hashed = doc_epochs.selectExpr("*", f"xxhash64({seed}, e, doc_id)")
    draws = {(doc_id, epoch): draw for doc_id, epoch, draw in hashed.collect()}

    leaves = defaultdict(dict)
    for doc_id, path, n_tokens in rows:
        if n_tokens:
            leaves[path][doc_id] = n_tokens
    supply = {path: sum(token_counts.values()) for path, token_counts in leaves.items()}
    expected = Counter()
    for path, budget in allocate_token_budget(supply, 3000, config).items():
        remaining = budget
        for epoch, draw, doc_id in sorted(
            (e, draws[doc_id, e], doc_id) for doc_id in leaves[path] for e in range(3)
        ):
            if remaining > 0:
                n_tokens = leaves[path][doc_id]
                expected[
                    doc_id,
                    *path,
                    epoch,
                    draw,
                    n_tokens,
                    min(n_tokens, remaining),
                    budget,
                ] += 1
                remaining -= n_tokens

    sampled = mix(documents, config, 3000)
    assert collect_rows(sampled) == expected
    assert tuple(sampled.agg(F.sum("tokens_taken"), F.max("epoch")).first()) == (
        3000,
        2,
    )


def test_edge_case_rows(spark):
    texts = {1: None, 2: "", 3: " \n", 4: "word " * 300_000, None: "a b"}
    rows = [
        (doc_id, None, None, None, text, None)
        for doc_id, text in [*texts.items(), (5, "x"), (5, "x")]
    ]
    sampled = mix(table(spark, SCHEMA, rows), MixtureConfig()).select(
        "doc_id", "lang", "epoch", "n_tokens"
    )
    assert collect_rows(sampled) == {
        (4, None, 0, 300_000): 1,
        (None, None, 0, 2): 1,
        (5, None, 0, 1): 2,
    }


def test_empty_input_and_zero_budget(spark):
    assert mix(table(spark, SCHEMA, []), MixtureConfig()).collect() == []
    documents = table(spark, SCHEMA, [(1, "a", "b", "c", None, None)])
    assert (
        mix(documents, MixtureConfig(), token_budget=0, tokens=lit(5)).collect() == []
    )
