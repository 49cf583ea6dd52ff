"""Builders for small synthetic text corpora."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "north": "ka ku ki sto stra vin vik berg ung hal".split(),
    "south": "la lo mi cion ado que ña rro bue ei".split(),
    "east": "да ни ко ств ов ра пе ски ли ны".split(),
}


def generate_words(
    rng: random.Random, num_words: int, language: str = "north"
) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    return " ".join(generate_words(rng, num_words, language))


def table(
    spark: SparkSession, schema: str, rows: Sequence[tuple], num_partitions: int = 3
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    rows = spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)
    return rows.repartition(num_partitions)


def make_corpus(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a DataFrame of documents with sequential ``doc_id`` values starting at 0."""
    return table(spark, "doc_id bigint, text string", list(enumerate(texts)))


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()
