"""A document quality classifier based on subword embeddings.

Follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017): the embeddings of
a document's hashed words, word bigrams and character n-grams are averaged and fed to a softmax
layer. The embeddings and the output layer are trained by stochastic gradient descent.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from tallyhouse.llm.batches import (
    TokenisedTexts,
    add_computed_columns,
    extend_hash,
    mix64,
    split_words,
    text_or_empty,
)
from tallyhouse.llm.training import sample_labelled_documents
from tallyhouse.sources.scratch import scratch_space

# Controls how strongly accumulated squared gradients reduce a bucket's learning rate.
_WEAR = 10


@dataclass(frozen=True)
class QualityConfig:
    """Model and training hyperparameters.

    Training runs on the driver, on a sample of at most ``max_rows`` untruncated documents and
    ``max_bytes`` of text. Small samples get extra epochs to reach ``min_updates`` updates.
    """

    buckets: int = 2**18
    dimensions: int = 10
    gram_lengths: tuple[int, ...] = (2, 3, 4)
    epochs: int = 3
    min_updates: int = 5_000
    embedding_rate: float = 100.0
    output_rate: float = 0.3
    max_rows: int = 6_000
    max_bytes: int = 32 * 2**20
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    settings: QualityConfig
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualityConfig = QualityConfig(),
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train on a bounded sample with 0/1 labels. With no labels, the model scores every text 0.5."""
    labelled = sample_labelled_documents(
        documents, labels, label_column, settings.max_rows, id_column, text_column
    )
    with scratch_space(documents.sparkSession, "quality") as scratch:
        sample = scratch.table(
            labelled.filter(octet_length("text") <= settings.max_bytes)
        )
        sizes = (
            sample.selectExpr("draw", "octet_length(text) AS size")
            .toArrow()
            .sort_by("draw")
        )
        over_budget = sizes["draw"].to_numpy()[
            np.cumsum(sizes["size"]) > settings.max_bytes
        ]
        train_df = (
            sample.filter(col("draw") < int(over_budget[0]))
            if len(over_budget)
            else sample
        )
        examples = train_df.toArrow().sort_by("draw")
    return fit_embeddings(
        examples["text"].combine_chunks(), examples["label"].to_numpy(), settings
    )


def score_quality(
    documents: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= 0.5``).

    Texts are not truncated. A null or empty text is scored from the softmax bias alone. Other
    columns and duplicate rows are preserved, and no shuffle is needed.
    """
    # Averaging and the output layer are linear, so tasks need only one scalar per bucket.
    margins = model.embeddings @ (model.output[:, 1] - model.output[:, 0])
    settings = model.settings
    bias = float(model.bias[1] - model.bias[0])

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        word_ids, subwords = _extract_subword_features(words, settings)
        bigram_text_ids, bigrams = _extract_bigram_features(words, settings)

        def sum_per_text(
            subword_values: np.ndarray | None, bigram_values: np.ndarray | None
        ) -> np.ndarray:
            word_sums = np.bincount(word_ids, subword_values)[words.indices]
            text_sums = np.bincount(words.owners, word_sums, len(texts))
            return text_sums + np.bincount(bigram_text_ids, bigram_values, len(texts))

        mean_margins = sum_per_text(margins[subwords], margins[bigrams]) / np.maximum(
            sum_per_text(None, None), 1
        )
        scores = np.exp(-np.logaddexp(0, -(mean_margins + bias)))
        return scores, (scores >= 0.5).astype(np.int32)

    return add_computed_columns(
        documents,
        text_or_empty(text_column),
        score_batch,
        "score double, predicted int",
    )


def fit_embeddings(
    texts: pa.Array, labels: np.ndarray, settings: QualityConfig
) -> QualityModel:
    """Fit the model by per-document SGD with seeded shuffling and linear learning rate decay.

    Averaging makes embedding gradients tiny, so their learning rate is high. As in AdaGrad, each
    bucket's rate shrinks as gradients accumulate, which keeps frequent buckets from overshooting.
    """
    rng = np.random.default_rng(settings.seed)
    dim = settings.dimensions
    embeddings = np.zeros((settings.buckets, dim), np.float32)
    bias = np.zeros(2, np.float32)
    output = rng.normal(0, dim**-0.5, (dim, 2)).astype(np.float32)
    bucket_sq_grads = np.ones(settings.buckets, np.float32)
    output_sq_grads = 1.0
    features = [extract_features(texts[i : i + 1], settings) for i in range(len(texts))]
    epochs = (
        max(settings.epochs, math.ceil(settings.min_updates / len(features)))
        if features
        else 0
    )
    order = [i for _ in range(epochs) for i in rng.permutation(len(features))]
    for step, i in enumerate(order):
        buckets, frequencies = features[i]
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        logits = hidden @ output + bias
        error = np.exp(logits - np.logaddexp.reduce(logits))
        error[labels[i]] -= 1
        gradient = output @ error
        lr_scale = 1 - step / len(order)

        bucket_sq_grads[buckets] += _WEAR * frequencies**2 * (gradient @ gradient)
        learning_rates = (
            lr_scale * settings.embedding_rate / np.sqrt(bucket_sq_grads[buckets])
        )
        embeddings[buckets] = vectors - np.outer(learning_rates * frequencies, gradient)
        output_sq_grads += (1 + hidden @ hidden) * (error @ error)
        error *= lr_scale * settings.output_rate / math.sqrt(output_sq_grads)
        output -= np.outer(hidden, error)
        bias -= error
    return QualityModel(settings, embeddings, output, bias)


def extract_features(
    text: pa.Array, settings: QualityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature buckets of a single text and their relative frequencies."""
    words = split_words(text)
    word_ids, subwords = _extract_subword_features(words, settings)
    _, bigrams = _extract_bigram_features(words, settings)
    buckets, inverse = np.unique(
        np.concatenate([subwords, bigrams]), return_inverse=True
    )
    counts = np.bincount(
        inverse, np.append(np.bincount(words.indices)[word_ids], np.ones(len(bigrams)))
    )
    return buckets, (counts / max(counts.sum(), 1)).astype(np.float32)


def _extract_subword_features(
    words: TokenisedTexts, settings: QualityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and hash buckets for each distinct word and its character n-grams."""
    padded = "".join([f" {word} " for word in words.distinct])
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
    word_ids = np.arange(len(words.distinct))
    char_to_word = word_ids.repeat(np.fromiter(map(len, words.distinct), int) + 2)
    feature_word_ids = [word_ids]
    buckets = [_hash_to_bucket(words.hashes, settings)]
    ngrams = code_points
    for length in range(1, max(settings.gram_lengths) + 1):
        if length in settings.gram_lengths:
            in_same_word = char_to_word[: len(ngrams)] == char_to_word[length - 1 :]
            feature_word_ids.append(char_to_word[: len(ngrams)][in_same_word])
            buckets.append(_hash_to_bucket(ngrams[in_same_word], settings))
        ngrams = extend_hash(ngrams[:-1], code_points[length:])
    return np.concatenate(feature_word_ids), np.concatenate(buckets)


def _extract_bigram_features(
    words: TokenisedTexts, settings: QualityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each word bigram.

    All repeated-word bigrams share one bucket, so repetition is detected even for unseen words.
    """
    hashes = words.hashes[words.indices]
    bigrams = extend_hash(hashes[:-1], hashes[1:]) * (hashes[:-1] != hashes[1:])
    in_same_text = words.owners[:-1] == words.owners[1:]
    return words.owners[1:][in_same_text], _hash_to_bucket(
        bigrams[in_same_text], settings
    )


def _hash_to_bucket(hashes: np.ndarray, settings: QualityConfig) -> np.ndarray:
    return (mix64(hashes) % np.uint64(settings.buckets)).astype(np.int32)
