"""Test maximal segments against brute force, and toxic passage detection on unseen documents."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.lexicon import count_terms, find_token_spans
from tallyhouse.llm.segments import fit_extreme_values, find_maximal_segments
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.builders import (
    collect_by_doc_id,
    make_corpus,
    generate_text,
    table,
    generate_words,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Made-up words used as placeholders for insults.
INSULTS = ["Zorp", "blarg!", "grumpen", "grumpish", "grumpo"]


def reference_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = itertools.combinations(range(start, end + 1), 2)
    total, _, low, high = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=[0] * 4
    )
    if total <= 0:
        return []
    before = reference_segments(scores, start, low)
    after = reference_segments(scores, high, end)
    return [*before, (low, high, total), *after]


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_reference(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_segments(
        scores, 0, len(scores)
    )


def test_decreasing_cumulative_scores_do_not_take_quadratic_time():
    assert len(find_maximal_segments(np.tile([1.0, -2.0], 200_000))) == 200_000


def test_p_values_are_calibrated_across_text_lengths():
    rng = np.random.default_rng(0)

    def sample_segment_scores(length: int) -> list[float]:
        scores = np.where(rng.random(length) < 0.01, rng.exponential(2, length), -1)
        return [score for _, _, score in find_maximal_segments(scores)]

    distribution = fit_extreme_values(
        [s for _ in range(2000) for s in sample_segment_scores(500)], 2000 * 500
    )
    p_values = np.array(
        [
            distribution.p_value(max(sample_segment_scores(3000)), 3000)
            for _ in range(1000)
        ]
    )
    assert (p_values < 0.1).mean() == pytest.approx(0.1, abs=0.04)


def test_token_spans_and_term_counts():
    texts = ["Grump, grumpo_GRUMPY grumps “İé”!", "", "grumpo grumpo 😀"]
    spans = find_token_spans(texts[0])
    assert [
        texts[0][start:end] for start, end in spans
    ] == "Grump grumpo GRUMPY grumps İé".split()
    word_counts, stem_counts = (
        dict(zip(terms.to_pylist(), counts.tolist()))
        for terms, counts in count_terms(pa.array(texts), np.array([0, 0, 1]), 2, [5])
    )
    assert word_counts == dict.fromkeys(["grump", "grumpy", "grumps", "ié"], [1, 0]) | {
        "grumpo": [1, 1]
    }
    assert stem_counts == {"grump-": [2, 1]}


def make_labeled_texts(seed: int) -> tuple[list[str], list[int]]:
    rng = random.Random(seed)
    texts = []
    labels = [1, 0, 0, 0, 0] * 60
    for label in labels:
        words = generate_words(rng, rng.randint(20, 200))
        for insult in rng.choices(INSULTS, k=3 * label):
            words.insert(rng.randrange(len(words)), insult)
        texts.append(" ".join(words))
    return texts, labels


@pytest.fixture(scope="module")
def model(spark):
    """Train a model where half of the labelled examples are near duplicates of one toxic text."""
    texts, labels = make_labeled_texts(seed=0)
    texts += [f"{texts[0]} copy{n}" for n in range(300)] + [None, ""]
    labels += [1] * 300 + [0, None]
    return train_toxicity_model(
        make_corpus(spark, texts), table(spark, LABELS_SCHEMA, [*enumerate(labels)])
    )


def test_classifies_unseen_documents(spark, model):
    texts, labels = make_labeled_texts(seed=1)
    assert (
        collect_by_doc_id(score_toxicity(make_corpus(spark, texts), model), "predicted")
        == labels
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(2)
    passages = ["ZORP ka blarg! Zorp", "grumpiest vik zorp-blarg"]
    text = f"İ😀 {generate_text(rng, 50_000)} {passages[0]}, {generate_text(rng, 200_000)} {passages[1]}."
    (row,) = score_toxicity(make_corpus(spark, [text]), model).collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == passages
    assert row.predicted == 1 and all(
        passage.p_value < 0.05 for passage in row.passages
    )


def test_edge_case_rows(spark, model):
    texts = [None, "", "!?", "zorp " * 100_000, "zorp " * 100_000]
    scored = score_toxicity(
        make_corpus(spark, texts).selectExpr("*", "7 AS passages"), model
    )
    assert collect_by_doc_id(scored, "score") == pytest.approx(
        [0, 0, 0, 1, 1], abs=0.05
    )
    assert list(map(len, collect_by_doc_id(scored, "passages"))) == [0, 0, 0, 1, 1]
    assert score_toxicity(make_corpus(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)]])
def test_predicts_non_toxic_unless_trained_on_both_classes(spark, labels):
    documents = make_corpus(spark, ["zorp ka", "zorp vik"])
    empty_model = train_toxicity_model(documents, table(spark, LABELS_SCHEMA, labels))
    assert collect_by_doc_id(score_toxicity(documents, empty_model), "predicted") == [
        0,
        0,
    ]
