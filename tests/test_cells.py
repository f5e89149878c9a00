"""Test raw text parsing and number formatting. The corrupted text is synthetic."""

import math
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_rows
from yearbook.functions.cells import MISSING_TOKENS, WHITE_SPACE
from yearbook.functions.formatting import fixed, markdown_text
from yearbook.functions.measures import growth_class, percent_change
from yearbook.functions.records import split_fields, unquoted
from yearbook.operators.clean import cast_year, coerce_numeric, mask_missing, trim_text


def evaluate_transform(spark, inputs, transform, data_type="string") -> dict:
    """Load `inputs` into a `year` column, apply `transform` and map each input to its output."""
    outputs = dict(
        collect_rows(
            transform(
                create_df(spark, enumerate(inputs), f"place int, year {data_type}")
            )
        )
    )
    return {value: outputs[index] for index, value in enumerate(inputs)}


def through(column_fn):
    return lambda df: df.withColumn("year", column_fn(F.col("year")))


def test_coerce_numeric_parses_numbers_and_nulls_invalid_text(spark):
    cases = {
        " 1.5 ": 1.5,
        "1e3": 1000.0,
        "5.": 5.0,
        "-.5": -0.5,
        "+2E-1\n": 0.2,
        "1e999": math.inf,
    }
    cases |= {"inf": math.inf, "\t-INFINITY": -math.inf}
    cases |= dict.fromkeys(
        [
            "..",
            "1,5",
            "1d",
            "1f",
            "NaN",
            "7%",
            "0x1A",
            "0x1p3",
            ".",
            "1e",
            "1 2",
            "\xa01",
            "\uff11",
        ]
    )
    cases |= dict.fromkeys(
        ["1_0", "1\u06610", "1d0", "1e1e1", "inf1", "1\x00", "\x001", None]
    )
    assert (
        evaluate_transform(spark, cases, lambda df: coerce_numeric(df, ["year"]))
        == cases
    )


def test_nan_in_double_column_becomes_null(spark):
    assert collect_rows(
        coerce_numeric(create_df(spark, [(math.nan,)], "value double"), ["value"])
    ) == [(None,)]


def test_cast_year_truncates_toward_zero(spark):
    cases = {
        "2012.7": 2012,
        "-3.9": -3,
        "2.01e3": 2010,
        "-9223372036854775808": -(2**63),
    }
    cases |= dict.fromkeys(["9223372036854775808", "-1e19", "inf", "-inf", "FY2010"])
    assert evaluate_transform(spark, cases, cast_year) == cases


def test_trim_text_matches_python_strip(spark):
    texts = [f"{char}a{char}b{char}" for char in WHITE_SPACE] + [
        WHITE_SPACE,
        "",
        "é ",
        "\u200ba",
        "\x00a\x1b",
        "~ ",
    ]
    assert evaluate_transform(spark, texts, lambda df: trim_text(df, ["year"])) == {
        text: text.strip() for text in texts
    }


def test_missing_tokens_match_exactly(spark):
    cases = {**dict.fromkeys(MISSING_TOKENS), " NA": " NA", "na": "na", " ": " "}
    assert evaluate_transform(spark, cases, mask_missing) == cases


@pytest.mark.parametrize(
    ("first", "last", "percent"),
    [
        (10.0, 15.0, 50.0),
        (-10.0, -5.0, -50.0),
        (0.0, 5.0, None),
        (-0.0, 5.0, None),
        (math.inf, 1.0, None),
        (1.0, math.inf, math.inf),
    ],
)
def test_percent_change(spark, first, last, percent):
    assert (
        spark.range(1).select(percent_change(F.lit(first), F.lit(last))).first()[0]
        == percent
    )


def test_growth_class_boundaries(spark):
    cases = {None: "undefined", -1.001: "declining", -1.0: "stagnant", 1.0: "stagnant"}
    cases |= {4.999: "moderate", 5.0: "accelerated"}
    assert evaluate_transform(spark, cases, through(growth_class), "double") == cases


def test_fixed_rounds_shortest_repr_to_six_decimals(spark):
    values = [
        0.0078125,
        -0.0078125,
        1.0000005,
        2.5e-6,
        5e-7,
        4.9e-7,
        -1e-9,
        -0.0,
        0.9999995,
    ]
    values += [1234567.891, 1e40, -1.5e300]
    context = Context(prec=400, rounding=ROUND_HALF_UP)
    expected = {
        value: f"{context.plus(context.quantize(Decimal(repr(value)), Decimal('1e-6'))):f}"
        for value in values
    }
    assert evaluate_transform(spark, [*values, None], through(fixed), "double") == {
        **expected,
        None: None,
    }


def test_markdown_text_escapes_special_characters(spark):
    cases = {"a|b\n*c*\\": r"a\|b \*c\*\\"}
    assert evaluate_transform(spark, cases, through(markdown_text)) == cases


def test_strict_csv_record_parsing(spark):
    cases = {
        "": [""],
        "a,,": ["a", "", ""],
        '"a ""q"", b","",c,': ['a "q", b', "", "c", ""],
        '""""': ['"'],
    }
    cases |= dict.fromkeys(['a"b', '"a"b', '"a', ' "a"', '"a"",b'])
    cases['"' + 'x""' * 50_000 + '"' + ',"y"' * 20_000] = ['x"' * 50_000] + [
        "y"
    ] * 20_000
    assert (
        evaluate_transform(
            spark,
            cases,
            through(lambda record: F.transform(split_fields(record), unquoted)),
        )
        == cases
    )
