"""Detect toxic passages as the maximal-scoring segments of a text's token log-odds.

Labels are document-level. Terms that are significantly more frequent in toxic documents are scored
by their log-odds under a Dirichlet prior; all others share a slightly negative background score.
Segments are tested against the null distribution for clean text of the same length, and the
surprisal of the significant ones is summed and calibrated to a probability.
"""

import functools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod

from tallyhouse.llm.batches import (
    add_computed_columns,
    iter_chunk_slices,
    text_or_empty,
)
from tallyhouse.llm.lexicon import STEM_MARKER, Lexicon, count_terms, find_token_spans
from tallyhouse.llm.segments import ExtremeValueDistribution, fit_extreme_values
from tallyhouse.llm.shingles import SimilarityConfig, compute_shingle_sets
from tallyhouse.llm.training import sample_labelled_documents
from tallyhouse.operators.joins import salted_join
from tallyhouse.sources.scratch import ScratchSpace, scratch_space

# The pseudo-term under which a document's number of distinct words is counted.
_ALL_WORDS_KEY = ""
_NUM_FOLDS = 5
# Columns for a term's clean and toxic document counts in each fold.
_LABEL_FOLD_COLUMNS = [
    f"{label}_{fold}" for fold in range(_NUM_FOLDS) for label in ("clean", "toxic")
]
# Training documents are duplicates if they share any of this many smallest shingle hashes.
_NUM_DEDUP_HASHES = 4
_PASSAGE_SCHEMA = "struct<start: int, end: int, log_odds: double, p_value: double>"


@dataclass(frozen=True)
class ToxicityConfig:
    """Settings for training on a sample of at most ``max_rows`` whole labelled documents.

    The lexicon holds at most ``max_terms`` terms, each with log-odds of at least ``min_log_odds``
    and a log-likelihood ratio against chance of at least ``min_support``. The prior gives each term
    ``prior_documents`` pseudo-counts, split between the classes in proportion to their word totals.
    Passages with a p-value of at most ``significance`` are reported.
    """

    stem_lengths: tuple[int, ...] = (3, 4, 5, 6, 7, 8)
    prior_documents: float = 1.0
    min_log_odds: float = 2.0
    min_support: float = 8.0
    significance: float = 0.05
    max_terms: int = 100_000
    max_rows: int = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. ``slope`` and ``intercept`` map a text's evidence to log-odds of toxicity."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    significance: float
    slope: float
    intercept: float

    def judge(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, list[list[tuple]]]:
        """Return each text's toxicity probability, predicted label and significant passages."""
        evidence, passages = [], []
        for text, (n_tokens, segments) in zip(texts, self.lexicon.scan(texts)):
            segment_scores = [score for _, _, score in segments]
            evidence.append(
                _compute_evidence(segment_scores, n_tokens, self.law, self.significance)
            )
            candidates = (
                (*segment, self.law.p_value(segment[2], n_tokens))
                for segment in segments
            )
            significant = [
                passage for passage in candidates if passage[3] <= self.significance
            ]
            spans = find_token_spans(text.as_py()) if significant else []
            passages.append(
                [
                    (spans[start][0], spans[end - 1][1], *rest)
                    for start, end, *rest in significant
                ]
            )
        scores = _sigmoid(self.slope * np.array(evidence) + self.intercept)
        return scores, (scores >= 0.5).astype(np.int32), passages


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    config: ToxicityConfig = ToxicityConfig(),
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train a model on 0/1 labels. Unless both classes are present, it flags nothing as toxic.

    Calibration is out-of-fold: each of five folds is scanned with a lexicon fitted on the others.
    """
    labelled = sample_labelled_documents(
        documents, labels, label_column, config.max_rows, id_column, text_column
    )
    with scratch_space(documents.sparkSession, "toxicity") as scratch:
        sample = _deduplicate_sample(labelled, scratch).withColumn(
            "fold", pmod("draw", lit(_NUM_FOLDS))
        )
        terms, counts = _count_terms(sample, config, scratch)
        total_counts = counts.sum(axis=1)
        fold_lexicons = [
            _build_lexicon(terms, total_counts - counts[:, fold], config)
            for fold in range(_NUM_FOLDS)
        ]
        scan = functools.partial(_scan_out_of_fold, lexicons=fold_lexicons)
        schema = "label bigint, n_tokens bigint, sums array<double>"
        scanned = sorted(sample.mapInArrow(scan, schema).collect())

    clean_rows = [row for row in scanned if not row.label]
    clean_scores = [score for row in clean_rows for score in row.sums]
    null_distribution = fit_extreme_values(
        clean_scores, sum(row.n_tokens for row in clean_rows), config.min_log_odds
    )
    evidence = [
        _compute_evidence(
            row.sums, row.n_tokens, null_distribution, config.significance
        )
        for row in scanned
    ]
    slope, intercept = _fit_logistic(
        np.array(evidence), np.array([row.label for row in scanned])
    )
    lexicon = _build_lexicon(terms, total_counts, config)
    return ToxicityModel(
        lexicon, null_distribution, config.significance, slope, intercept
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if ``score >= 0.5``) and the significant ``passages``.

    A passage covers the zero-based character range ``[start, end)``. Texts are not truncated. A text
    with no passages, including any null or empty text, gets the minimum score, which is below 0.5.
    Other columns and duplicate rows are preserved, and no shuffle is needed.
    """
    fields = f"score double, predicted int, passages array<{_PASSAGE_SCHEMA}>"
    return add_computed_columns(
        documents, text_or_empty(text_column), model.judge, fields
    )


def _deduplicate_sample(df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Drop exact and near-duplicates, which would make all their words look predictive."""

    def compute_min_hashes(texts: pa.Array) -> tuple[list[np.ndarray]]:
        return (
            [
                shingles[:_NUM_DEDUP_HASHES]
                for shingles in compute_shingle_sets(
                    texts, SimilarityConfig.shingle_words
                )
            ],
        )

    sample = scratch.table(
        add_computed_columns(
            df, col("text"), compute_min_hashes, "hashes array<bigint>"
        )
    )
    hashes = sample.selectExpr("draw", "label", "explode(hashes) AS hash")
    first_per_hash = (
        hashes.groupBy("label", "hash").agg(expr("min(draw) AS first")).hint("merge")
    )
    duplicates = salted_join(hashes, first_per_hash, ["label", "hash"]).filter(
        "draw > first"
    )
    # Safe to broadcast: there is at most one key per row of the bounded sample.
    duplicate_keys = scratch.table(duplicates.select("draw").distinct())
    return sample.join(broadcast(duplicate_keys), "draw", "left_anti").drop("hashes")


def _count_terms(
    sample: DataFrame, config: ToxicityConfig, scratch: ScratchSpace
) -> tuple[list[str], np.ndarray]:
    """Return ``_ALL_WORDS_KEY``, then the candidate toxic terms, with counts by fold and label."""
    count_partition = functools.partial(
        _count_partition, stem_lengths=config.stem_lengths
    )
    partial_counts = sample.mapInArrow(
        count_partition,
        ", ".join(
            ["term string", *(f"{column} bigint" for column in _LABEL_FOLD_COLUMNS)]
        ),
    )
    sums = (F.sum(column).alias(column) for column in _LABEL_FOLD_COLUMNS)
    clean_count = expr(" + ".join(_LABEL_FOLD_COLUMNS[::2]))
    toxic_count = expr(" + ".join(_LABEL_FOLD_COLUMNS[1::2]))
    is_total = col("term") == _ALL_WORDS_KEY
    counts = scratch.table(
        partial_counts.groupBy("term").agg(*sums).filter(is_total | (toxic_count > 2))
    )

    totals = counts.filter(is_total).first() or (
        _ALL_WORDS_KEY,
        *[0] * len(_LABEL_FOLD_COLUMNS),
    )
    odds = (sum(totals[2::2]) + 1) / (sum(totals[1::2]) + 1)
    # Use half the log-odds threshold, since a term may reach it only when a fold is held out.
    excess = toxic_count - clean_count * odds * math.exp(config.min_log_odds / 2)
    candidates = counts.filter(~is_total & (excess > 0)).orderBy(excess.desc(), "term")
    rows = [totals, *candidates.limit(config.max_terms).collect()]
    return [row[0] for row in rows], np.array([row[1:] for row in rows]).reshape(
        -1, _NUM_FOLDS, 2
    )


def _count_partition(
    batches: Iterator[pa.RecordBatch], stem_lengths: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"])
    ):
        column_indices = 2 * chunk["fold"].to_numpy() + chunk["label"].to_numpy()
        term_counts = list(
            count_terms(
                chunk["text"], column_indices, len(_LABEL_FOLD_COLUMNS), stem_lengths
            )
        )
        _, word_counts = term_counts[0]
        for terms, counts in [
            *term_counts,
            ([_ALL_WORDS_KEY], word_counts.sum(axis=0, keepdims=True)),
        ]:
            yield pa.record_batch(
                [terms, *counts.T], names=["term", *_LABEL_FOLD_COLUMNS]
            )


def _build_lexicon(
    terms: list[str], counts: np.ndarray, config: ToxicityConfig
) -> Lexicon:
    """Build a lexicon from ``counts``, one row of clean and toxic document frequencies per term."""
    totals = counts[0] + 1
    class_proportions = totals / totals.sum()
    rates = (counts + config.prior_documents * class_proportions) / totals
    log_odds = np.log(rates[:, 1] / rates[:, 0])
    expected_counts = (
        np.maximum(counts.sum(axis=1, keepdims=True), 1) * class_proportions
    )
    support = (counts * np.log(np.maximum(counts, 1) / expected_counts)).sum(axis=1)
    is_predictive = (log_odds >= config.min_log_odds) & (support >= config.min_support)
    selected_indices = np.flatnonzero(is_predictive)

    word_indices = [i for i in selected_indices if not terms[i].endswith(STEM_MARKER)]
    background_rates = 1 - counts[word_indices].sum(axis=0) / totals
    # The background score must be negative for segments to stay local.
    background = min(math.log(background_rates[1] / background_rates[0]), -0.01)
    selected_terms = pa.array([terms[i] for i in selected_indices], pa.string())
    return Lexicon(
        selected_terms, log_odds[selected_indices], background, config.stem_lengths
    )


def _scan_out_of_fold(
    batches: Iterator[pa.RecordBatch], lexicons: Sequence[Lexicon]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds):
            held_out = batch.filter(folds == fold)
            lengths, segments = zip(*lexicons[fold].scan(held_out["text"]))
            segment_scores = [
                [score for _, _, score in text_segments] for text_segments in segments
            ]
            yield pa.record_batch(
                [
                    held_out["label"].cast(pa.int64()),
                    lengths,
                    pa.array(segment_scores, pa.list_(pa.float64())),
                ],
                names=["label", "n_tokens", "sums"],
            )


def _compute_evidence(
    segment_scores: list[float],
    n_tokens: int,
    null_distribution: ExtremeValueDistribution,
    significance: float,
) -> float:
    """Return the segments' total surprisal above the significance threshold, on a log scale."""
    threshold = -math.log(-math.log1p(-significance))
    return math.log1p(
        sum(
            max(null_distribution.surprise(score, n_tokens) - threshold, 0)
            for score in segment_scores
        )
    )


def _fit_logistic(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit slope and intercept, regularised by a conservative prior that dominates small samples."""
    prior = np.array([3.0, -4.0])
    features = np.column_stack([evidence, np.ones(len(evidence))])
    weights = prior
    # Newton steps with a fixed bound on the Hessian cannot overshoot, even on separable data.
    inverse_hessian = np.linalg.inv(features.T @ features / 4 + np.eye(2))
    for _ in range(1000):
        errors = _sigmoid(features @ weights) - labels
        weights = weights - inverse_hessian @ (errors @ features + weights - prior)
    return max(float(weights[0]), 0.0), min(float(weights[1]), -0.1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
