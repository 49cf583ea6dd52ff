"""Pipeline that turns raw documents into a tokenised training mixture.

Each stage takes ``(spark, docs, data_dir)``. Its output is written as Parquet and read back as the
next stage's ``docs``, which avoids recomputation and makes recovery from executor loss cheap.

Texts are never truncated. Extra columns of any name pass through, including nulls, and empty input
produces empty output. Duplicate rows are kept until exact dedup, where the smallest id wins. Rows
with a null id are kept until mixing, which selects documents by id.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import bpe
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.near_dedup import find_near_duplicates
from tallyhouse.llm.queries import (
    read_corpus_table,
    sample_default_mixture,
    train_default_toxicity_model,
    read_default_vocabulary,
)
from tallyhouse.llm.selection import apply_filter_decisions, replicate_sampled_documents
from tallyhouse.llm.toxicity import score_toxicity
from tallyhouse.sources.scratch import materialise_as_table, scratch_space


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``data_dir``'s labels. Empty texts are kept."""
    # Pack the input columns into a struct to avoid name collisions with the scoring columns.
    packed = docs.selectExpr("text", "struct(*) AS row")
    scored = score_toxicity(packed, train_default_toxicity_model(spark, data_dir))
    return scored.filter("predicted = 0").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the first. Null is treated as empty."""
    return apply_filter_decisions(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, and all texts with no words."""
    return apply_filter_decisions(docs, find_near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample whole documents to the default source weights, dropping texts with no words."""
    return replicate_sampled_documents(docs, sample_default_mixture(docs))


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids`` and ``n_tokens``. A null text has no tokens."""
    return bpe.encode(docs, read_default_vocabulary()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("bpe", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the tokenised mixture."""
    docs = read_corpus_table(spark, data_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_space(spark, "corpus") as scratch:
        for stage in upstream_stages:
            docs = scratch.table(stage(spark, docs, data_dir))
        return materialise_as_table(final_stage(spark, docs, data_dir))
