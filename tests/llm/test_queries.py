"""Test the named corpus queries on sample tables, using reference SQL or held-out accuracy."""

import zlib

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.sql import get_corpus_sql
from tests.compare import assert_same_table, connect_duckdb


@pytest.fixture
def measure(spark, sample_data):
    """Return a helper that runs a query and evaluates SQL over its ``result`` and the sample tables."""

    def run(query, statement: str) -> list[tuple]:
        connection = connect_duckdb(sample_data)
        connection.register("result", query(spark, sample_data).toArrow())
        return connection.sql(statement).fetchall()

    return run


@pytest.mark.parametrize(
    "name",
    [
        "exact_duplicate_groups",
        "archived_pages",
        "near_duplicate_groups",
        "nearest_vectors",
    ],
)
def test_query_matches_reference_sql(spark, sample_data, name):
    expected = connect_duckdb(sample_data).sql(get_corpus_sql(name)).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, sample_data).toArrow(), expected)


@pytest.mark.parametrize(
    ("query", "is_right", "fold", "folds", "accuracy"),
    [
        (queries.quality_scores, "predicted = quality", 1, 3, 0.97),
        (queries.toxicity_scores, "predicted = toxic", 0, 5, 0.95),
        (queries.document_languages, "lang_pred = lang", 1, 3, 0.99),
    ],
)
def test_held_out_accuracy(measure, query, is_right, fold, folds, accuracy):
    rows = measure(
        query,
        f"""SELECT doc_id, held_out, score, {is_right}
            FROM documents LEFT JOIN result USING (doc_id) LEFT JOIN labels USING (doc_id)""",
    )
    for doc_id, held_out, score, _ in rows:
        assert (
            held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
            and 0 <= score <= 1
        )
    outcomes = [
        is_correct
        for _, held_out, _, is_correct in rows
        if held_out and is_correct is not None
    ]
    assert sum(outcomes) >= accuracy * len(outcomes) > 0


def test_mixture_matches_domain_weights(measure):
    word_count_sql = r"SELECT sum(len(regexp_extract_all(text, '\S+'))) FROM documents"
    statement = f"SELECT domain, 100 * sum(tokens_taken) / ({word_count_sql}) FROM result GROUP BY domain"
    shares = dict(measure(queries.source_mixture, statement))
    assert shares == pytest.approx(
        queries.DEFAULT_MIXTURE_CONFIG.weights["domain"], abs=0.01
    )


@pytest.mark.parametrize(
    ("query", "condition", "python_steps"),
    [
        (queries.page_main_text, "n_chars > 0", 1),
        (queries.token_digests, "n_tokens > 0", 2),
    ],
)
def test_udfs_are_evaluated_once_without_shuffle(
    spark, tmp_path, capsys, query, condition, python_steps
):
    columns = ["id AS doc_id", "id AS page_id", "'' AS url", "'' AS html", "'' AS text"]
    for name in ("documents", "pages"):
        spark.range(0, 2, 1, 2).selectExpr(*columns).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    query(spark, str(tmp_path)).filter(condition).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == python_steps
