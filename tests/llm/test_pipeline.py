"""End-to-end tests that track synthetic documents through every pipeline stage."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tallyhouse.llm import bpe
from tallyhouse.llm.queries import read_default_vocabulary
from tallyhouse.model import Table
from tallyhouse.sources.scratch import materialise_as_table
from tests.builders import write_tables
from tests.compare import collect_rows
from tests.llm.builders import generate_text

# The last three column names collide with columns that the stages use internally.
COLUMNS = ["text", "lang", "source", "score", "row", "last_epoch"]
DOCUMENTS = Table("documents", {"doc_id": "bigint", **dict.fromkeys(COLUMNS, "string")})
LABELS = Table("labels", {"doc_id": "bigint", "toxic": "int"})


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str | None]:
    rng = random.Random(0)
    clean = {doc_id: generate_text(rng, 80) for doc_id in range(100)}
    # "zorp" and "blarg" are made-up placeholders for insults.
    toxic = {
        doc_id: f"{generate_text(rng, 40)} zorp {generate_text(rng, 9)} blarg"
        for doc_id in range(100, 130)
    }
    exact_duplicates = {200: clean[0].replace(" ", "\n "), 201: "", 202: None}
    near_duplicates = {300: clean[1].upper(), 301: clean[1] + " more"}
    return (
        clean
        | toxic
        | exact_duplicates
        | near_duplicates
        | {400: generate_text(rng, 50_000), None: "no id"}
    )


@pytest.fixture(scope="module")
def planted(texts, tmp_path_factory) -> str:
    def make_row(doc_id: int | None) -> tuple:
        lang, source = (
            ("en", "src0") if doc_id is None or doc_id % 5 else (None, "src12")
        )
        return doc_id, texts[doc_id], lang, source, "a", None, "c"

    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(125)]
    tables = {DOCUMENTS: [*map(make_row, texts), make_row(7)], LABELS: labels}
    return write_tables(tmp_path_factory.mktemp("planted"), tables)


def test_each_stage_outputs_expected_documents(spark, planted, texts):
    docs, ids_by_stage = spark.read.parquet(f"{planted}/documents.parquet"), {}
    input_rows = collect_rows(docs)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialise_as_table(stage(spark, docs, planted))
        assert (
            docs.columns == DOCUMENTS.columns
            and collect_rows(docs).keys() <= input_rows.keys()
        )
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )

    assert ids_by_stage["toxicity"] == Counter(
        [*range(100), 7, 200, 201, 202, 300, 301, 400, None]
    )
    assert ids_by_stage["exact_dedup"] == Counter(
        [*range(100), 201, 300, 301, 400, None]
    )
    assert ids_by_stage["near_dedup"] == Counter([*range(100), 201, 400, None])
    assert ids_by_stage["mixing"].keys() <= {*range(100), 400}
    assert {ids_by_stage["mixing"][doc_id] for doc_id in range(100) if doc_id % 5} == {
        2
    }

    decoded = bpe.decode(corpus_pipeline.run(spark, planted), read_default_vocabulary())
    expected = {
        (doc_id, texts[doc_id].encode()): count
        for doc_id, count in ids_by_stage["mixing"].items()
    }
    assert collect_rows(decoded.select("doc_id", "decoded")) == expected


def test_empty_input(spark, tmp_path):
    data_dir = write_tables(tmp_path, {DOCUMENTS: [], LABELS: []})
    assert corpus_pipeline.run(spark, data_dir).collect() == []
