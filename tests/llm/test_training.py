"""Tests for the training sample size limit."""

from tallyhouse.llm.training import sample_labelled_documents
from tests.compare import collect_rows
from tests.llm.builders import table


def test_duplicate_rows_do_not_increase_sample_size(spark):
    rows = [
        *[(1, "hot")] * 500,
        (2, "one"),
        (2, "other"),
        (2, None),
        (3, None),
        (None, "no id"),
    ]
    documents = table(spark, "doc_id bigint, text string", [*rows, (4, "no label")])
    label_rows = [(1, 0), (1, 1), (2, 0), (3, 1), (4, None), (5, 1), (None, 1)]
    labels = table(spark, "doc_id bigint, mark int", label_rows)

    sample = sample_labelled_documents(documents, labels, "mark", max_rows=10)
    assert collect_rows(sample.drop("draw")) == {
        (1, "hot"): 1,
        (0, "other"): 1,
        (1, ""): 1,
    }
    assert sample_labelled_documents(documents, labels, "mark", max_rows=2).count() == 2
