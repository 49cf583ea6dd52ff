"""Read and write the CSV exchange folder between workbook conversion and the warehouse.

The reader returns *validated lines*: the typed staging columns, the raw ``line``, and a rejection
``reason`` that is null for valid lines.

A field may be enclosed in double quotes, inside which a backslash escapes only a quote.
The reader and writer both handle two edge cases: a value's trailing backslashes are placed after
its closing quote, and an embedded CRLF is split by closing and reopening the quotes.
"""

import re
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.parsing import WORKBOOK_SUFFIX, parse_count, parse_date
from tallyhouse.model import DELIVERY_KEY_COLUMNS, RECORD_FIELDS, STAGING_MAX_LENGTHS
from tallyhouse.sources.files import (
    escape_glob_paths,
    relative_path,
    rebalance_files,
    write_files,
)

# Pickle the UDF below by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Header line and record terminator for published files.
HEADER = "ICD-10 code,Site description,Sex,Region,registrationTotals,ReportDate"
RECORD_END = "\r\n"

_ESCAPES = {'"': '\\"', RECORD_END: '\r""\n'}
_QUOTED_FIELD_PATTERN = r'"(?:[^"\\\r]++|\\"?+|\r(?:""\n)?+)*+"\\*+'
_NEXT_FIELD_PATTERN = rf'\G({_QUOTED_FIELD_PATTERN}|(?!")[^,]*+),'


def to_csv_path(workbook_path: Column | str) -> Column:
    """Return the CSV file path for a workbook."""
    stem = regexp_replace(workbook_path, re.escape(WORKBOOK_SUFFIX) + r"\z", "")
    return concat(stem, lit(".csv"))


def publish_csv(records_df: DataFrame, folder: str, file_path: Column) -> None:
    """Write unpivoted records as one CSV file per ``file_path``, ordered by region column and row."""
    lines_df = records_df.withColumn("registration_totals", col("raw_value")).select(
        file_path.alias("file_path"),
        "col_idx",
        "row_idx",
        _format_csv_line().alias("line"),
    )
    # Paths share a prefix, so sorting by hash first is much faster. Each file holds only one sheet.
    sorted_df = lines_df.repartition("file_path").sortWithinPartitions(
        xxhash64("file_path"), "file_path", "col_idx", "row_idx"
    )
    chunks_df = sorted_df.select(
        "file_path", concat("line", lit(RECORD_END)).alias("content")
    )
    write_files(chunks_df, folder, HEADER + RECORD_END)


def truncate_csv_files(files_df: DataFrame, folder: str) -> None:
    """Truncate the files listed in ``file_path``, leaving only the header."""
    write_files(
        files_df.selectExpr("file_path", "'' AS content"), folder, HEADER + RECORD_END
    )


def read_exchange(
    spark: SparkSession,
    folder: str,
    file_names: Sequence[str] | None = None,
    line_end: str = "\n",
) -> DataFrame:
    """Parse and validate the named files, or all under ``folder``, skipping each header line.

    Files of any size are read the same way: split across tasks, or decompressed if compressed.
    Lines are parsed independently, so an unbalanced quote or truncated file affects no other line.
    For ``publish_csv`` output, pass ``RECORD_END`` as ``line_end`` to preserve line breaks in cells.
    """
    paths = escape_glob_paths(folder, [""] if file_names is None else file_names)
    raw_df = spark.read.text(paths, lineSep=line_end, recursiveFileLookup=True)
    split_id = xxhash64("_metadata.file_path", "_metadata.file_block_start")
    # The UDF depends on the previous row, so mark it nondeterministic to block predicate pushdown.
    is_split_start = arrow_udf(_differs_from_previous, "boolean").asNondeterministic()(
        split_id
    )
    lines_df = raw_df.select(
        relative_path(spark, folder).alias("source_file"),
        expr("CAST(_metadata.file_modification_time AS timestamp_ntz) AS arrived_at"),
        col("value").alias("line"),
        (is_split_start & expr("_metadata.file_block_start = 0")).alias("is_header"),
    )
    return _parse_lines(rebalance_files(lines_df.filter("NOT is_header"), "line"))


def _differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    previous = None
    for batch in batches:
        values = batch.to_numpy()
        yield pa.array(np.append(values[0] != previous, values[1:] != values[:-1]))
        previous = values[-1]


def _format_csv_line() -> Column:
    def format_field(name: str) -> Column:
        text = coalesce(col(name).cast("string"), lit(""))
        escaped = text
        for literal, escape_sequence in _ESCAPES.items():
            escaped = replace(escaped, lit(literal), lit(escape_sequence))
        quoted = regexp_replace(escaped, r"(?s)\A(.*[^\\])(\\*)\z", '"$1"$2')
        return when(text.rlike('[",\r\n]'), quoted).otherwise(text)

    return concat_ws(",", *map(format_field, RECORD_FIELDS))


def _unquote_field(field: Column) -> Column:
    text = regexp_replace(field, r'(?s)\A"(.*)"(\\*)\z', "$1$2")
    for literal, escape_sequence in reversed(_ESCAPES.items()):
        text = replace(text, lit(escape_sequence), lit(literal))
    return when(field.startswith('"'), text).otherwise(field)


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    stripped_line = expr(
        r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"
    )
    non_empty_df = lines_df.filter(~col("line").isin("", "\r")).withColumn(
        "line", stripped_line
    )
    # Most lines have no quotes, and splitting those is several times faster than parsing them.
    has_quotes = col("line").contains('"')
    tokens = regexp_extract_all(concat("line", lit(",")), lit(_NEXT_FIELD_PATTERN))
    tokens_df = non_empty_df.withColumn(
        "pieces", when(has_quotes, tokens).otherwise(split("line", ","))
    )
    is_fully_parsed = ~has_quotes | (array_join("pieces", ",") == col("line"))
    fields = struct(
        *(
            _unquote_field(get("pieces", i)).alias(name)
            for i, name in enumerate(RECORD_FIELDS)
        ),
        (is_fully_parsed & (size("pieces") == len(RECORD_FIELDS))).alias(
            "has_all_fields"
        ),
    )
    # ``inline`` blocks pushdown of later filters, which would otherwise parse each line repeatedly.
    return _validate_fields(
        tokens_df.select(*DELIVERY_KEY_COLUMNS, "line", inline(array(fields)))
    )


def _validate_fields(fields_df: DataFrame) -> DataFrame:
    typed_df = fields_df.withColumns(
        {
            "has_empty": expr(
                " OR ".join(f"nvl({name}, '') = ''" for name in RECORD_FIELDS)
            ),
            "registration_totals": parse_count("registration_totals"),
            "report_date": parse_date(col("report_date")),
        }
    )
    too_long_expr = " OR ".join(
        f"length({name}) > {limit}" for name, limit in STAGING_MAX_LENGTHS.items()
    )
    reason_expr = f"""
        CASE WHEN NOT has_all_fields THEN 'field_count'
             WHEN has_empty THEN 'empty_field'
             WHEN {too_long_expr} THEN 'too_long'
             WHEN registration_totals IS NULL THEN 'bad_count'
             WHEN report_date IS NULL THEN 'bad_date'
        END AS reason"""
    return typed_df.selectExpr(
        *DELIVERY_KEY_COLUMNS, *RECORD_FIELDS, "line", reason_expr
    )
