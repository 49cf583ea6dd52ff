"""Bounded sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from tallyhouse.llm.batches import text_or_empty


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``draw, label, text`` for up to ``max_rows`` documents, sampled by id hash (``draw``).

    Null labels, labels other than 0 or 1, null ids and ids without a document are ignored. An id
    with both labels is labelled 1, and an id with several rows keeps the text that sorts last in
    byte order. Only the sampled ids are broadcast, and only the texts of duplicate ids are shuffled.
    """
    id_hash = xxhash64(col(id_column).cast("bigint")).alias("draw")
    has_id = col(id_column).isNotNull()
    texts = documents.filter(has_id).select(
        id_hash, text_or_empty(text_column).alias("text")
    )
    keyed_labels = labels.filter(has_id).select(
        id_hash, col(label_column).cast("int").alias("label")
    )
    sampled_labels = (
        keyed_labels.filter("label IN (0, 1)")
        .groupBy("draw")
        .agg(expr("max(label) AS label"))
        .join(texts.groupBy("draw").count(), "draw")
        .orderBy("draw")
        .limit(max_rows)
    )
    unique_rows, duplicate_rows = (
        texts.join(broadcast(sampled_labels.filter(condition)), "draw").select(
            "draw", "label", "text"
        )
        for condition in ("count = 1", "count > 1")
    )
    return unique_rows.union(duplicate_rows.groupBy("draw", "label").agg(F.max("text")))
