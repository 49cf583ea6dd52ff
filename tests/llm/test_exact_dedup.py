"""Tests for binary fuse filters and exact deduplication within and across batches."""

import hashlib
import re
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tallyhouse.llm import exact_dedup
from tallyhouse.llm.exact_dedup import (
    deduplicate_batch,
    find_exact_duplicates,
    open_snapshot,
    prefilter_digests,
)
from tallyhouse.llm.fuse_filter import build_filter
from tests.compare import collect_rows
from tests.llm.builders import make_corpus, table

LONG_TEXT = "word " * 500_000
TEXTS = [
    "a b",
    "a\t\r\n b",
    "a\vb",
    " a b",
    "a b ",
    "A b",
    "a b",
    None,
    "",
    " ",
    "\f\n",
]


def reference_dedup(rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        keep_id = min(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (member_id, keep_id, len(ids), member_id == keep_id, digest)
            for member_id in ids
        )
    return expected


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(-(2**63), 2**63 - 1, size)
    fuse_filter = build_filter(np.concatenate([keys, keys[:5]]))
    assert fuse_filter.may_contain(keys).all()
    assert fuse_filter.may_contain(np.arange(100_000)).mean() == pytest.approx(
        1 / 256, rel=0.25
    )
    assert size < 100_000 or 8 * len(fuse_filter.cells) < 9.5 * size


@pytest.mark.parametrize("batches", [1, 3])
def test_edge_cases_match_reference_for_any_batch_count(spark, batches):
    rows = list(
        enumerate(
            [
                *TEXTS,
                LONG_TEXT,
                LONG_TEXT + "x",
                *TEXTS[::-1],
                LONG_TEXT,
                *["hot"] * 40,
            ],
            start=-5,
        )
    )
    rows += [
        rows[0],
        (None, "a b"),
        (None, "alone"),
        (2**62 + 1, "far"),
        (2**62, "far"),
    ]
    schema = "doc_id bigint, text string, digest string, keep_id string"
    documents = table(spark, schema, [(*row, "clash", None) for row in rows])
    assert collect_rows(find_exact_duplicates(documents, batches)) == reference_dedup(
        rows
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    texts = ["one", "two", "six", "ten", "two", "one"]
    with patch.object(F, "xxhash64", lambda column: length(column).cast("bigint")):
        decisions = find_exact_duplicates(make_corpus(spark, texts))
    assert collect_rows(decisions) == reference_dedup(list(enumerate(texts)))


def test_empty_input(spark):
    assert find_exact_duplicates(make_corpus(spark, [])).collect() == []


def test_incremental_dedup_keeps_document_from_earliest_snapshot(
    spark, tmp_path, as_if_large
):
    def add_batch(name: str, prior_snapshots: str, *rows: tuple) -> list[tuple]:
        batch = table(spark, "doc_id bigint, text string", rows)
        decisions = deduplicate_batch(
            batch,
            f"{tmp_path}/{name}",
            [f"{tmp_path}/{prior}" for prior in prior_snapshots],
        )
        return sorted(row[:4] for row in decisions.collect())

    assert add_batch("a", "", (7, "x"), (8, "x")) == [(7, 7, 2, True), (8, 7, 2, False)]
    original_mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    assert add_batch("b", "a", (1, "x"), (2, "y")) == [
        (1, 7, 3, False),
        (2, 2, 1, True),
    ]
    assert add_batch("c", "ab", (0, "x"), (3, "y")) == [
        (0, 7, 4, False),
        (3, 2, 2, False),
    ]
    assert {
        path: path.stat().st_mtime_ns for path in original_mtimes
    } == original_mtimes


def test_sharded_prefilter_passes_known_digests_with_few_false_positives(
    spark, tmp_path
):
    with patch.object(exact_dedup, "DIGESTS_PER_FILTER", 100):
        deduplicate_batch(
            make_corpus(spark, list(map(str, range(500)))), f"{tmp_path}/old"
        )
        snapshot = open_snapshot(spark, f"{tmp_path}/old")
        digests = spark.range(5000).selectExpr("xxhash64(string(id)) AS digest")
        candidates = collect_rows(prefilter_digests(digests, snapshot))
    assert snapshot.filters.count() == 5
    assert collect_rows(snapshot.texts.select("digest")) <= candidates
    assert candidates.total() < 550
