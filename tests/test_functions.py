"""Edge-case tests for the text and date column expressions."""

import sys
from datetime import date

from pyspark.sql.functions import col

from starmart.functions.dates import fiscal_year_of, parse_date, utc_date
from starmart.functions.text import WHITE_SPACE, clean_key, normalize_text
from starmart.sources.literals import create_literal_table
from tests.support import parse_utc_timestamp


def evaluate(spark, expression, values, data_type="string") -> list:
    df = create_literal_table(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_whitespace_matches_unicode_definition():
    # Python also treats the separators U+001C to U+001F as whitespace, but Unicode does not.
    expected = {
        chr(code)
        for code in range(sys.maxunicode)
        if chr(code).isspace() and not 0x1C <= code <= 0x1F
    }
    assert set(WHITE_SPACE) == expected


def test_clean_key_trims_whitespace_and_preserves_leading_zeros(spark):
    cases = {
        "007": "007",
        "\t7\xa0": "7",
        " 1 2 ": "1 2",
        "": None,
        WHITE_SPACE: None,
        None: None,
        "à": "à",
    }
    assert evaluate(spark, clean_key("x"), cases) == list(cases.values())
    assert evaluate(spark, clean_key("x"), [7, None], "bigint") == ["7", None]


def test_normalizes_case_and_whitespace_but_preserves_accents(spark):
    assert evaluate(spark, normalize_text("x"), [" Parks \t\xa0dept ", "école"]) == [
        "PARKS DEPT",
        "ÉCOLE",
    ]


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark):
    valid = {
        "9/12/2016": date(2016, 9, 12),
        "08/02/2010": date(2010, 8, 2),
        "2/29/2000": date(2000, 2, 29),
    }
    invalid = [
        "2/30/2020",
        "2/29/1900",
        "13/1/2020",
        "9/12/16",
        "2016-09-12",
        "009/1/2016",
        "9/12/2016\n",
        "",
        None,
    ]
    assert evaluate(spark, parse_date("x"), [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_fiscal_year_ends_on_30_june(spark):
    dates = [date(2020, 6, 30), date(2020, 7, 1), date(9999, 12, 31)]
    assert evaluate(spark, fiscal_year_of("x"), dates, "date") == [2020, 2021, 10000]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        parse_utc_timestamp("2020-01-01"),
        parse_utc_timestamp("2019-12-31T23:59:59.999999"),
        parse_utc_timestamp("1969-12-31T23:59:59"),
    ]
    assert evaluate(spark, utc_date(col("x")), timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
