"""Language identification: pick the language whose PPM model encodes a text in the fewest bits."""

import functools
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, floor, log2

from tallyhouse.llm.batches import add_computed_columns, text_or_empty
from tallyhouse.llm.context_tree import (
    MAX_ORDER,
    ContextTree,
    iter_byte_ngrams,
    leading_bit,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import ScratchSpace, scratch_space

UNDETERMINED_LANGUAGE = "und"


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: Mapping[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text (rows) in each language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, ngrams_per_text in iter_byte_ngrams(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            distinct_ngrams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy()
            starts = (np.cumsum(ngrams_per_text) - ngrams_per_text)[ngrams_per_text > 0]
            for column, tree in enumerate(self.trees.values()):
                bits_per_byte = tree.code_lengths(distinct_ngrams).take(indices)
                bits[ngrams_per_text > 0, column] += np.add.reduceat(
                    bits_per_byte, starts
                )
        return bits

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return each text's predicted language, its probability and the code length in bits."""
        if not self.trees:
            return (
                np.full(len(texts), UNDETERMINED_LANGUAGE),
                np.zeros(len(texts)),
                pa.nulls(len(texts)),
            )
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return (
            np.where(
                has_letter,
                np.array(list(self.trees))[bits.argmin(axis=1)],
                UNDETERMINED_LANGUAGE,
            ),
            has_letter / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            pa.array(min_bits, mask=~has_letter),
        )


def train_language_model(
    documents: DataFrame,
    order: int = 3,
    max_entries: int = 1_000_000,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train a model from per-language byte n-gram counts, with contexts of up to ``order`` bytes.

    Rows with no language or no text are ignored. The model is sent to every task, so its size is
    capped at ``max_entries`` counts, split equally between languages. A language over its quota
    has its rarest n-grams pruned.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    labelled_df = documents.select(
        col(language_column).cast("string").alias("lang"),
        text_or_empty(text_column).alias("text"),
    ).filter("lang IS NOT NULL")
    count_partition = functools.partial(_count_ngrams, order=order)
    partial_counts = labelled_df.mapInArrow(
        count_partition, "lang string, gram bigint, n bigint"
    )
    ngram_counts = partial_counts.groupBy("lang", "gram").agg(expr("sum(n) AS n"))
    suffix_exprs = ", ".join(
        f"gram % {bit}L + {bit}L" for bit in map(leading_bit, range(order + 1))
    )
    suffix_keys = ngram_counts.selectExpr(
        "lang", f"explode(array({suffix_exprs})) AS key", "n"
    )
    with scratch_space(documents.sparkSession, "language") as scratch:
        counts = scratch.table(
            suffix_keys.groupBy("lang", "key").agg(expr("sum(n) AS n"))
        )
        entries = _prune_rare_ngrams(counts, max_entries, scratch).toArrow()
    trees = {}
    for language in sorted(pc.unique(entries["lang"]).to_pylist()):
        lang_entries = entries.filter(pc.equal(entries["lang"], language))
        trees[language] = ContextTree(
            lang_entries["key"].to_numpy(), lang_entries["n"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify_language(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` under a uniform prior, and ``bits``.

    Texts are scored in full, and ties are broken alphabetically by language. The prediction is
    ``und`` with score 0 if the text is null or has no letters, or if the model is empty. Other
    columns and duplicate rows are preserved, and no shuffle is needed.
    """
    schema = "lang_pred string, score double, bits double"
    return add_computed_columns(
        documents, text_or_empty(text_column), model.predict, schema
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for ngrams, _ in iter_byte_ngrams(texts, order):
                distinct_ngrams, counts = pc.value_counts(ngrams).flatten()
                languages = pa.repeat(language, len(distinct_ngrams))
                yield pa.record_batch(
                    {"lang": languages, "gram": distinct_ngrams, "n": counts}
                )


def _prune_rare_ngrams(
    counts: DataFrame, max_entries: int, scratch: ScratchSpace
) -> DataFrame:
    """Drop n-grams below a per-language count threshold.

    An n-gram is never more frequent than its suffixes, so retaining it also retains them.
    """
    # Log-scale count buckets limit each language to a few hundred rows, regardless of corpus size.
    buckets = counts.groupBy("lang", floor(8 * log2("n")).alias("band"))
    histogram = scratch.table(
        buckets.agg(expr("count(*) AS entries"), expr("min(n) AS least"))
    )
    quota = max_entries // max(histogram.select("lang").distinct().count(), 1)
    running_total = F.sum("entries").over(
        Window.partitionBy("lang").orderBy(desc("band"))
    )
    within_quota = histogram.withColumn("so_far", running_total).filter(
        col("so_far") <= quota
    )
    thresholds = scratch.table(
        within_quota.groupBy("lang").agg(expr("min(least) AS floor"))
    )
    return lookup_join(counts, thresholds, "lang").filter("n >= floor").drop("floor")
