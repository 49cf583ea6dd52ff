"""Test edge cases of the column functions."""

import itertools
from datetime import date

import pyarrow as pa
from pyspark.sql.functions import col, concat_ws

from tallyhouse.functions.labels import (
    is_total_label,
    extract_region_code,
    extract_region_name,
    normalise_sex,
)
from tallyhouse.functions.parsing import (
    feed_from_path,
    parse_count,
    report_date_from_path,
)
from tallyhouse.functions.text import fold_case, strip_white_space
from tallyhouse.sources.files import escape_path, unescape_path
from tests.by_hand import whole_number


def assert_maps(spark, column_fn, expected: dict) -> None:
    input_df = spark.createDataFrame(pa.table({"text": list(expected)})).repartition(2)
    assert dict(input_df.select("text", column_fn(col("text"))).collect()) == expected


def test_parse_count(spark):
    integers = {
        "12": 12,
        " 12 ": 12,
        "12.0": 12,
        "1.0E3": 1000,
        "-7": -7,
        "1200e-2": 12,
    }
    extremes = {
        "0e99999999999999999999": 0,
        "1e99999999999999999999": None,
        "1e-2147483648": None,
    }
    invalid = dict.fromkeys(
        ["12.6", "1,234", "*", "", "12\n", "0x1F", "NaN", "1d", "１２", None]
    )
    assert_maps(spark, lambda _: parse_count("text"), integers | extremes | invalid)


def test_parse_count_matches_exact_arithmetic(spark):
    parts = (
        ["", "+", "-", " "],
        [
            "",
            "0",
            "12",
            "1200",
            "0" * 45 + "7",
            *(str(2**63 + n) for n in (-1, 0, 1)),
            "9" * 45,
        ],
        ["", ".", ".0", ".5", ".250", "." + "0" * 45, "." + "0" * 45 + "1"],
        ["", " ", "e", "e0", "E+1", "e-2", "e17", "e19", "e46", "e-45"],
    )
    texts = map("".join, itertools.product(*parts))
    assert_maps(
        spark,
        lambda _: parse_count("text"),
        {text: whole_number(text) for text in texts},
    )


def test_report_date_from_path(spark):
    valid_paths = {
        "f/r_2024-02-29.xlsx": date(2024, 2, 29),
        "0001-01-01.xlsx": date(1, 1, 1),
    }
    invalid_paths = [
        "r_2023-02-29.xlsx",
        "r_2024-02-29.XLSX",
        "r_2024-02-29 (1).xlsx",
        "r_2024-2-9.xlsx",
        "r_0000-01-01.xlsx",
        "r_2024-02-29.csv",
    ]
    assert_maps(
        spark, report_date_from_path, valid_paths | dict.fromkeys(invalid_paths)
    )


def test_feed_from_path(spark):
    assert_maps(spark, feed_from_path, {"a/b/c": "a", "a": "a", "/a": ""})


def test_normalise_sex(spark):
    expected = {
        "Females": "Female",
        "MALES": "Male",
        "Persons": "persons",
        "Female": "female",
    }
    assert_maps(spark, normalise_sex, expected | {"femaless": "FeMale", None: None})


def test_labels_split_into_name_and_code(spark):
    def split_label(label):
        return concat_ws("|", extract_region_name(label), extract_region_code(label))

    expected = {
        "London E12000007": "London|E12000007",
        "  Ynys Môn  W06000001  ": "Ynys Môn|W06000001",
        "Short  E1200": "Sho|rt  E1200",
        "Tab\tE12000007": "Tab\t|E12000007",
    }
    assert_maps(spark, split_label, expected)


def test_is_total_label(spark):
    expected = {
        "England": True,
        "ENGLAND  ": True,
        " England": False,
        "East of England": False,
    }
    assert_maps(spark, is_total_label, expected)


def test_strip_white_space_and_fold_case(spark):
    stripped = {"\u00a0\t a \n b\u3000\n": "a \n b", "\u200b": "\u200b"}
    assert_maps(spark, strip_white_space, stripped)
    assert_maps(spark, fold_case, {" CÔLON  ": " côlon", "Lung\t": "lung\t"})


def test_escaped_paths_are_safe_and_reversible(spark):
    expected = {
        "feed/r_1 (2).csv": "feed/r_1 (2).csv",
        "../a": "%2E./a",
        "/etc//_x/": "%2Fetc/%2F_x%2F",
        "_a/50%+b:c": "%5Fa/50%25+b%3Ac",
    }
    assert_maps(spark, escape_path, expected)
    assert_maps(
        spark, unescape_path, {escaped: path for path, escaped in expected.items()}
    )


def test_session_defaults_preserve_unicode_case_mapping(spark):
    assert spark.sql("SELECT lower('\u2c2f')").first()[0] == "\u2c5f"
