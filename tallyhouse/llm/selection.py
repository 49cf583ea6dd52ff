"""Apply corpus-wide filtering and sampling decisions to documents.

Decisions have a row per document, so they are never broadcast. Texts are shuffled once, by id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, struct

from tallyhouse.operators.joins import HOT_KEY_BOUND

# Ids with fewer rows than this do not cause significant task skew.
HOT_KEY_ROW_THRESHOLD = 1000


def apply_filter_decisions(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is marked ``kept``, deduplicated by id and text.

    Rows with a null id cannot be matched to a decision, so they are kept and deduplicated by text.
    """
    kept_ids = decisions.filter("kept").select("doc_id").distinct().hint("merge")
    kept_docs = deduplicate_hot_keys(documents, decisions).join(
        kept_ids, "doc_id", "left_semi"
    )
    null_id_docs = documents.filter(isnull("doc_id"))
    return null_id_docs.dropDuplicates(["text"]).unionByName(
        kept_docs.dropDuplicates(["doc_id", "text"])
    )


def replicate_sampled_documents(documents: DataFrame, samples: DataFrame) -> DataFrame:
    """Return one copy of each document for every ``epoch`` in which its ``doc_id`` was sampled.

    Rows with a null id cannot be matched to a sample, so they are dropped.
    """
    last_epochs = (
        samples.groupBy("doc_id").agg(F.max("epoch").alias("last_epoch")).hint("merge")
    )
    sampled_docs = documents.select("doc_id", struct("*").alias("row")).join(
        last_epochs, "doc_id"
    )
    return sampled_docs.selectExpr("row", "explode(sequence(0, last_epoch))").select(
        "row.*"
    )


def deduplicate_hot_keys(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Deduplicate texts within the most frequent ids to reduce join skew.

    ``ids`` has every row's ``doc_id`` and is cheaper to scan. Only hot-key rows are shuffled, after
    map-side deduplication. If there are no hot keys, the documents are returned unchanged.
    """
    counts = ids.filter("doc_id IS NOT NULL").groupBy("doc_id").count()
    hot_key_counts = counts.filter(col("count") >= HOT_KEY_ROW_THRESHOLD).orderBy(
        desc("count"), "doc_id"
    )
    hot_ids = [row.doc_id for row in hot_key_counts.limit(HOT_KEY_BOUND).collect()]
    if not hot_ids:
        return documents
    is_hot = col("doc_id").isin(hot_ids)
    deduped_hot_docs = documents.filter(is_hot).dropDuplicates(["doc_id", "text"])
    return documents.filter(~is_hot | isnull("doc_id")).union(deduped_hot_docs)
