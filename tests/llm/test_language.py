"""Test code lengths against a dict-based PPM reference, and language ID accuracy on unseen texts."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.language import identify_language, train_language_model
from tests.compare import collect_rows
from tests.llm.builders import (
    SYLLABLES,
    collect_by_doc_id,
    make_corpus,
    generate_text,
    table,
)

SCHEMA = "lang string, text string"
NGRAM_ORDER = 3


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    rng = random.Random(0)
    return [
        (language, generate_text(rng, 30, language))
        for language in SYLLABLES
        for _ in range(20)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    invalid_rows = [(None, "no language"), ("mute", None), ("mute", "")]
    return train_language_model(
        table(spark, SCHEMA, examples + invalid_rows), NGRAM_ORDER
    )


def contexts(text: str) -> list[tuple[list[tuple], int]]:
    """Return a (contexts, byte) pair for each byte, with the longest context first."""
    padded = [None] * NGRAM_ORDER + list(text.encode())
    return [
        (
            [tuple(padded[pos - order : pos]) for order in range(NGRAM_ORDER, -1, -1)],
            padded[pos],
        )
        for pos in range(NGRAM_ORDER, len(padded))
    ]


def reference_bits(training_texts: list[str], text: str) -> float:
    context_counts = defaultdict(Counter)
    for backoff_chain, byte in (
        pair for sample in training_texts for pair in contexts(sample)
    ):
        for context in backoff_chain:
            context_counts[context][byte] += 1
    bits = 0.0
    for backoff_chain, byte in contexts(text):
        excluded = set()
        for counts in filter(None, map(context_counts.get, backoff_chain)):
            total = len(counts) + sum(
                count for symbol, count in counts.items() if symbol not in excluded
            )
            bits += math.log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference(model, examples):
    texts = ["k", "", "ka", "stovik laña \0 ков zzz", examples[0][1], "😀"]
    assert list(model.trees) == sorted(SYLLABLES)
    training_corpora = [
        [text for label, text in examples if label == language]
        for language in model.trees
    ]
    expected = [
        [reference_bits(corpus, text) for corpus in training_corpora] for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("max_entries", [10**6, 300])
def test_next_byte_probabilities_sum_to_one_with_and_without_pruning(
    spark, examples, max_entries
):
    model = train_language_model(
        table(spark, SCHEMA, examples), NGRAM_ORDER, max_entries
    )
    assert 0 < sum(len(tree.keys) for tree in model.trees.values()) <= max_entries
    for prefix in (b"", b"stra", b"zq"):
        bits = model.code_lengths(
            pa.array([prefix] + [prefix + bytes([n]) for n in range(256)])
        )
        assert np.exp2(bits[0] - bits[1:]).sum(axis=0) == pytest.approx([1, 1, 1])


def test_code_length_covers_text_spanning_multiple_ngram_chunks(model):
    bits_two, bits_three, bits_million = model.code_lengths(
        pa.array(["vikka " * n for n in (2, 3, 1_000_000)])
    )
    assert bits_million == pytest.approx(
        bits_two + (bits_three - bits_two) * (1_000_000 - 2), rel=1e-10
    )


def test_identifies_unseen_texts_and_handles_edge_cases(spark, model):
    rng = random.Random(1)
    languages = list(SYLLABLES) * 20
    texts = [generate_text(rng, 4, language) for language in languages] + [
        None,
        "",
        "12 😀!",
        "12 😀!",
    ]
    predictions = identify_language(
        make_corpus(spark, texts).selectExpr("*", "'x' AS score"), model
    )
    assert collect_by_doc_id(predictions, "lang_pred") == languages + ["und"] * 4
    assert collect_by_doc_id(predictions, "score") == pytest.approx(
        [1] * 60 + [0] * 4, abs=1e-3
    )


def test_ties_are_broken_alphabetically(spark):
    tied_model = train_language_model(
        table(spark, SCHEMA, [("b", "text"), ("a", "text")])
    )
    predictions = identify_language(make_corpus(spark, ["next"]), tied_model)
    assert collect_rows(predictions.select("lang_pred", "score")) == {("a", 0.5): 1}


def test_empty_training_set_and_empty_input(spark, model):
    empty_model = train_language_model(table(spark, SCHEMA, []))
    assert collect_rows(identify_language(make_corpus(spark, ["a"]), empty_model)) == {
        (0, "a", "und", 0, None): 1
    }
    assert identify_language(make_corpus(spark, []), model).collect() == []
