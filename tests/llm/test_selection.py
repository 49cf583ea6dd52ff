"""Tests for applying filter decisions to documents, including hot keys with thousands of duplicates."""

import random
from unittest.mock import patch

import numpy as np

from tallyhouse.llm import near_dedup
from tallyhouse.llm.selection import (
    HOT_KEY_ROW_THRESHOLD,
    apply_filter_decisions,
    deduplicate_hot_keys,
)
from tallyhouse.llm.shingles import SimilarityConfig, merge_similar
from tests.compare import collect_rows
from tests.llm.builders import generate_text, table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, count string"


def test_deduplicates_only_hot_keys(spark):
    hot_rows = [(1, "a", None), (1, None, None)]
    other_rows = [(2, "a", "x"), (None, "a", "x")]
    documents = table(
        spark, DOCUMENTS_SCHEMA, hot_rows * HOT_KEY_ROW_THRESHOLD + other_rows * 2
    )
    expected = dict.fromkeys(hot_rows, 1) | dict.fromkeys(other_rows, 2)
    assert collect_rows(deduplicate_hot_keys(documents, documents)) == expected

    unskewed = table(spark, DOCUMENTS_SCHEMA, other_rows * 2)
    assert deduplicate_hot_keys(unskewed, unskewed) is unskewed


def test_hot_key_gets_one_decision_per_row_and_is_kept_once(spark):
    text = generate_text(random.Random(0), 200)
    rows = [
        *[(1, text, None)] * 2 * HOT_KEY_ROW_THRESHOLD,
        (2, text + " more", None),
        (3, "other", None),
    ]
    documents = table(spark, DOCUMENTS_SCHEMA, rows)
    decisions = near_dedup.find_near_duplicates(documents)
    groups = collect_rows(decisions.select("doc_id", "component_id"))
    assert groups == {(1, 1): 2 * HOT_KEY_ROW_THRESHOLD, (2, 1): 1, (3, 3): 1}
    assert collect_rows(apply_filter_decisions(documents, decisions)) == {
        rows[0]: 1,
        rows[-1]: 1,
    }


def test_tile_rows_are_deduplicated_before_comparison():
    rows = [
        ("tile", False, label, np.arange(size))
        for label, size in [(1, 9)] * 500 + [(2, 10)]
    ]
    with patch.object(near_dedup, "merge_similar", wraps=merge_similar) as merge_spy:
        assert near_dedup._find_tile_edges(iter(rows), SimilarityConfig()) == [(2, 1)]
    assert len(merge_spy.call_args.args[0]) == 2
