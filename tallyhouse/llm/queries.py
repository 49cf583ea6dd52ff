"""Named queries ``query(spark, data_dir)`` that apply each operator to a whole table.

``data_dir`` holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``NAME.parquet``.
Classifiers train on a subset of the labels and mark the remaining documents as ``held_out``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, sha2, size, when

from tallyhouse.llm import bpe
from tallyhouse.llm.archiving import archive_pages, index_archive
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.extraction import extract_main_text
from tallyhouse.llm.language import identify_language, train_language_model
from tallyhouse.llm.mixing import MixtureConfig, mix
from tallyhouse.llm.near_dedup import find_near_duplicates
from tallyhouse.llm.quality import score_quality, train_quality_model
from tallyhouse.llm.top_k import quantise, find_top_inner_products
from tallyhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tallyhouse.sources.files import rebalance_files
from tallyhouse.sources.scratch import new_run_folder
from tallyhouse.sources.tables import DataFolder

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# Curated sources by domain for the default mixture. Any other source is treated as web.
SOURCES_BY_DOMAIN = {
    "news": ("src8", "src9", "src10", "src11"),
    "books": ("src12", "src13", "src14", "src15"),
    "science": ("src16", "src17", "src18", "src19"),
}
DEFAULT_MIXTURE_CONFIG = MixtureConfig(
    weights={
        "domain": {"web": 40, "news": 15, "books": 25, "science": 20},
        "lang": {"en": 50, "de": 17, "fr": 17, "es": 16},
    },
    max_epochs=2,
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table. A single file, often one row group, is repartitioned across cores."""
    df = spark.read.parquet(DataFolder(spark, data_dir).path(name))
    return rebalance_files(df) if len(df.inputFiles()) == 1 else df


def read_default_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Read the 50k byte-level vocabulary from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.read_vocabulary(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def sample_default_mixture(documents: DataFrame) -> DataFrame:
    """Sample with the default mixture weights, using the corpus word count as the budget."""
    domain = lit("web")
    for name, sources in SOURCES_BY_DOMAIN.items():
        domain = when(col("source").isin(*sources), name).otherwise(domain)
    return mix(documents.withColumn("domain", domain), DEFAULT_MIXTURE_CONFIG)


def train_default_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on four fifths of the labels, holding out the rest for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return train_toxicity_model(read_corpus_table(spark, data_dir, "documents"), labels)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, without menus, adverts, comments or markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with the same text after whitespace normalisation."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents and epochs to match the target domain, language and source weights."""
    return sample_default_mixture(read_corpus_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and return the archive index."""
    archive_dir = new_run_folder(spark, "archives")
    archive_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return index_archive(spark, archive_dir)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the lowest id in its connected component of near-duplicates."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on two thirds of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = score_quality(documents, train_quality_model(documents, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through BPE and return digests of its token ids and decoded bytes."""
    vocabulary = read_default_vocabulary()
    encoded = bpe.encode(
        read_corpus_table(spark, data_dir, "documents"), vocabulary, packed=True
    )
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a model trained on two thirds of the documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = identify_language(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passage count, using the default model."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    scored = score_toxicity(documents, train_default_toxicity_model(spark, data_dir))
    passage_count = size("passages").alias("n_passages")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", passage_count
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every twentieth embedding by quantised inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 64).alias("embedding"))
    return find_top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
