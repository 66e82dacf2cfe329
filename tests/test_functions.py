"""Test parsing, number formatting, rounding and CSV splitting against values computed by hand or in Python."""

import math
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from callsieve.functions import parsing
from callsieve.functions.csv_text import field_count, split_fields
from callsieve.functions.numbers import double_text, round_half_even
from callsieve.functions.times import utc_date, utc_hour_start
from callsieve.sources.tables import create_local_dataframe
from tests.support import assert_same_rows, collect_rows

# The malformed inputs below are synthetic.
PARSING_CASES = {
    parsing.blank_to_null: {
        " a b ": "a b",
        "\ta\t": "\ta\t",
        "  ": None,
        "": None,
        " ": " ",
    },
    parsing.parse_code: {
        " VoIcE ": "VOICE",
        "gruß": "GRUSS",
        "vidéo\t": "VIDÉO\t",
        " ": None,
    },
    parsing.parse_whole_number: {
        "12": 12,
        " +007\t": 7,
        "12.8": 12,
        "12.": 12,
        "-12.9": -12,
        "-0.4": 0,
        ".6": 0,
        ".": 0,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            [
                "9223372036854775808",
                "1e3",
                "+",
                "+-1",
                "1.2.3",
                "1 2",
                "12s",
                "１８",
                "12\x01",
                "",
            ]
        ),
    },
    parsing.parse_real_number: {
        "0.75": 0.75,
        "\t.5e1 ": 5.0,
        "1.": 1.0,
        "0.05d": 0.05,
        "2F": 2.0,
        "nan": math.nan,
        "-INF": -math.inf,
        "+Infinity": math.inf,
        "1e400": math.inf,
        **dict.fromkeys(["1,5", "$1", "1 USD", ".", "1e", "1\x01", ""]),
    },
    parsing.parse_timestamp: {
        " 2024-03-10T02:30:00 ": datetime(2024, 3, 10, 2, 30),
        "1969-12-31T23:59:59": datetime(1969, 12, 31, 23, 59, 59),
        "1582-10-10T00:00:00": datetime(1582, 10, 10),
        **dict.fromkeys(
            [
                "2024-03-10 02:30:00",
                "2024-03-10T02:30",
                "2024-03-10T02:30:00Z",
                "2024-03-10T02:30:00.5",
                "2024-03-10T02:30:00\n",
                "2024-03-10T24:00:00",
                "2024-03-10T23:59:60",
                "2023-02-29T00:00:00",
                "0000-01-01T00:00:00",
            ]
        ),
    },
    parsing.parse_date: {
        "2024-02-29 ": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2024-2-3",
                "2024-02-30",
                "20240229",
                "2024-02-29T00:00:00",
                "2024-02-29\t",
            ]
        ),
    },
}


def apply_column_function(spark, column_fn, values, data_type="string"):
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return collect_rows(df.repartition(1).select("value", column_fn(col("value"))))


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("parser", PARSING_CASES, ids=lambda parser: parser.__name__)
def test_parsers_return_null_for_invalid_values(spark, settings, parser, ansi):
    expected = PARSING_CASES[parser] | {None: None}
    with settings({"spark.sql.ansi.enabled": ansi}):
        assert_same_rows(
            apply_column_function(spark, parser, expected), expected.items()
        )


def test_utc_date_and_hour_ignore_session_time_zone(spark):
    timestamps = ["2024-03-10T02:30:00", "1969-12-31T23:59:59"]
    days = apply_column_function(
        spark, lambda column: utc_date(parsing.parse_timestamp(column)), timestamps
    )
    hours = apply_column_function(
        spark,
        lambda column: utc_hour_start(parsing.parse_timestamp(column)),
        timestamps,
    )
    assert dict(days) == dict(
        zip(timestamps, [date(2024, 3, 10), date(1969, 12, 31)], strict=True)
    )
    assert dict(hours) == dict(
        zip(
            timestamps,
            [datetime(2024, 3, 10, 2), datetime(1969, 12, 31, 23)],
            strict=True,
        )
    )


def format_shortest_scientific(value: float) -> str:
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(value)
    sign, digits, exponent = Decimal(repr(value)).normalize().as_tuple()
    leading_digit, *fraction_digits = map(str, digits)
    return f"{'-' * sign}{leading_digit}.{''.join(fraction_digits) or 0}E{exponent + len(fraction_digits)}"


def test_doubles_are_formatted_with_shortest_representation(spark):
    rng = random.Random(1)
    values = [
        0.0,
        -0.0,
        2.0,
        0.001,
        0.00071,
        1e7,
        9999999.5,
        2e23,
        1e23,
        -8.41e21,
        2.82879384806159e17,
        2.0**-44,
    ]
    values += [
        float(
            f"{rng.uniform(-10, 10):.{rng.randrange(15)}f}e{rng.randrange(-300, 300)}"
        )
        for _ in range(3_000)
    ]
    values += [rng.lognormvariate(0, 5) for _ in range(3_000)]
    formatted = apply_column_function(spark, double_text, values, "double")
    assert [
        (value, text)
        for value, text in formatted
        if text != format_shortest_scientific(value)
    ] == []
    special_cases = apply_column_function(
        spark, double_text, [math.nan, math.inf, -math.inf, None], "double"
    )
    assert {text for _, text in special_cases} == {"NaN", "Infinity", "-Infinity", None}


@pytest.mark.parametrize("decimals", [2, 6])
def test_half_even_rounding_matches_python(spark, decimals):
    midpoints = [(k + 0.5) / 10**decimals for k in range(-50, 2_000)]
    values = [
        *midpoints,
        3.125,
        2.675,
        1234567.005,
        1e300,
        3e-7,
        math.inf,
        -math.inf,
        math.nan,
    ]
    rounded = apply_column_function(
        spark, lambda column: round_half_even(column, decimals), values, "double"
    )
    assert_same_rows(rounded, [(value, round(value, decimals)) for value in values])


SPLIT_LINE_CASES = {
    "a, b,,": ["a", " b", "", ""],
    '"a,b",c': ["a,b", "c"],
    '"",x,""': ["", "x", ""],
    ',"a"': ["", "a"],
    r'"say \"hi\", go",z': ['say "hi", go', "z"],
    'a"b,c"d': ['a"b', 'c"d'],
    ' "a,b"': [' "a', 'b"'],
    'x,"open, to the end': ["x", "open, to the end"],
    'rest of a quote",y': ['rest of a quote"', "y"],
    '"' + "long, " * 20_000 + '",1': ["long, " * 20_000, "1"],
}


def test_lines_are_split_at_commas_outside_quotes(spark):
    assert (
        dict(apply_column_function(spark, split_fields, SPLIT_LINE_CASES))
        == SPLIT_LINE_CASES
    )
    assert dict(apply_column_function(spark, field_count, SPLIT_LINE_CASES)) == {
        line: len(fields) for line, fields in SPLIT_LINE_CASES.items()
    }
