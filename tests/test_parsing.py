"""Tests for parsing text formats. The malformed records are synthetic."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfwise.functions.text import integer, labels, number, extract_rating_payload
from shelfwise.operators import parsing
from shelfwise.sources.files import read_lines
from tests.support import make_df, collect_sorted_rows, spark_settings


def parse_texts(spark, record_format, texts):
    records = make_df(spark, "place int, text string", enumerate(texts))
    rows = (
        parsing.parse_records(records, "text", record_format).orderBy("place").collect()
    )
    return [
        row.reason or tuple(row[name] for name in record_format.columns) for row in rows
    ]


def evaluate_expression(spark, expression, texts):
    records = make_df(spark, "place int, text string", enumerate(texts))
    return [value for (value,) in records.orderBy("place").select(expression).collect()]


def test_product_parsing_preserves_quotes_commas_and_empty_fields(spark):
    cases = {
        "1^ 茶杯 ^7,8^X1^http://i/a,b.jpg^c|d^t|u\r": (
            1,
            "茶杯",
            "http://i/a,b.jpg",
            "c|d",
            "t|u",
        ),
        '2^"a ""b"" c^7^X2^u^c^t^extra': (2, '"a ""b"" c', "u", "c", "t"),
        "+003^　n ^7^X3^u^c^": (3, "　n ", "u", "c", ""),
        "4^n^7": "too_few_fields",
        "x^n^7^X^u^c^t": "bad_product_id",
        " \t": "empty",
        None: "empty",
    }
    assert parse_texts(spark, parsing.PRODUCT_LINE, cases) == list(cases.values())


def test_rating_is_rejected_with_first_validation_error(spark):
    cases = {
        " 1 , 2 , 4. , -1 ,extra": (1, 2, 4.0, -1),
        "1,2,3": "too_few_fields",
        "1|2|3|4": "too_few_fields",
        "userId,productId,score,timestamp": "bad_user_id",
        "1,9223372036854775808,x,4": "bad_product_id",
        "1,2,NaN,x": "bad_score",
        "1,2,1e999,4": "bad_score",
        "1,2,3,4.0": "bad_time",
        "1,2,3,": "bad_time",
        "1,2," + "9" * 200_000 + "x,4": "bad_score",
    }
    assert parse_texts(spark, parsing.RATING_LINE, cases) == list(cases.values())


def test_spaces_and_c0_control_characters_are_trimmed(spark):
    lines = [
        ",".join(f"{pad}{value}{pad}" for value in (1, 2, 3.5, 4))
        for pad in map(chr, range(0x22))
    ]
    assert parse_texts(spark, parsing.RATING_LINE, lines) == [(1, 2, 3.5, 4)] * 0x21 + [
        "bad_user_id"
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.text("0123456789+-.eE dfx\t\n\x7f ٧", max_size=6), min_size=200, max_size=200
    )
)
def test_numeric_parsing_matches_python(spark, texts):
    def reference_parse(text, convert):
        text = text.strip("".join(map(chr, range(33))))
        try:
            return (
                convert(text)
                if re.fullmatch(r"[0-9eE.+-]+", text) and math.isfinite(convert(text))
                else None
            )
        except ValueError:
            return None

    assert evaluate_expression(spark, integer(F.col("text")), texts) == [
        reference_parse(text, int) for text in texts
    ]
    assert evaluate_expression(spark, number(F.col("text")), texts) == [
        reference_parse(text, float) for text in texts
    ]


def test_payload_is_extracted_between_first_and_second_markers(spark):
    cases = {
        "INFO PRODUCT_RATING_PREFIX: 1|10|5.0|100 ": "1|10|5.0|100",
        "PRODUCT_RATING_PREFIX:aPRODUCT_RATING_PREFIX:b": "a",
        "trace\nPRODUCT_RATING_PREFIX:a\nb\n": "a\nb",
        "INFO PRODUCT_RATING_PREFIX:": "",
        "product_rating_prefix:1|2|3|4": None,
        None: None,
    }
    assert evaluate_expression(spark, extract_rating_payload("text"), cases) == list(
        cases.values()
    )


def test_labels_are_trimmed_and_deduplicated_by_exact_match(spark):
    assert evaluate_expression(spark, labels("text"), ["a| a\t||A|　a", "", None]) == [
        ["a", "A", "　a"],
        [],
        None,
    ]


@pytest.mark.parametrize("split_bytes", ["300", "128m"])
def test_line_numbers_are_consecutive_across_files_and_splits(
    spark, tmp_path, split_bytes
):
    second_file_lines = [f"第{line}行" for line in range(150)]
    (tmp_path / "b.txt").write_bytes("\r\n".join(second_file_lines).encode())
    (tmp_path / "a.txt").write_bytes("first\n\nwith\rreturn".encode("utf-8-sig"))
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert collect_sorted_rows(read_lines(spark, str(tmp_path))) == list(
            enumerate(["first", "", "with", "return", *second_file_lines], 1)
        )


def test_read_lines_fails_when_splits_change_between_passes(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("a line\n" * 200)
    lines = read_lines(spark, str(tmp_path))
    with spark_settings(
        lines.sparkSession, {"spark.sql.files.maxPartitionBytes": "300"}
    ):
        with pytest.raises(PySparkException, match="split differently"):
            lines.select("line_text").collect()
    assert lines.sparkSession.conf.get("spark.sql.files.minPartitionNum") is not None
    assert spark.conf.get("spark.sql.files.minPartitionNum") is None
