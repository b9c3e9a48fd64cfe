from datetime import date

import pytest
from pyspark.sql.functions import lit

from claimloom.functions import codes, dates, labels, numbers, text
from tests.builders import parse_date


@pytest.fixture
def evaluate(spark):
    """Return a helper that checks a column function against a mapping of inputs to expected outputs."""

    def assert_outputs(column_fn, cases: dict, data_type: str = "string") -> None:
        df = spark.createDataFrame(
            list(enumerate(cases)), f"position INT, value {data_type}"
        )
        actual = dict(df.select("position", column_fn("value")).collect())
        assert {
            value: actual[position] for position, value in enumerate(cases)
        } == cases

    return assert_outputs


def test_normalise_zip5_pads_zeros_and_drops_extensions(evaluate):
    evaluate(
        text.normalise_zip5,
        {
            "1234": "01234",
            "01234-5678": "01234",
            "123456789": "12345",
            "-": None,
            "١٢": None,
            None: None,
        },
    )


def test_parse_integer_accepts_one_to_nine_digits(evaluate):
    evaluate(
        text.parse_integer,
        {
            " 012 ": 12,
            "999999999": 999999999,
            "1234567890": None,
            "-1": None,
            "1\n": None,
            "": None,
        },
    )


def test_parse_double_accepts_only_plain_decimal_notation(evaluate):
    evaluate(
        text.parse_double,
        {" 12": 12.0, "-0.50": -0.5, "1e3": None, ".5": None, "5.": None, "NaN": None},
    )


def test_format_plain_decimal_omits_exponent_and_trailing_zeros(evaluate):
    cases = {
        3.0: "3",
        2.5: "2.5",
        100.0: "100",
        1e10: "10000000000",
        1e-7: "0.0000001",
        0.1: "0.1",
        -0.0: "0",
        None: None,
    }
    evaluate(text.format_plain_decimal, cases, "double")


def test_fold_accents_handles_composed_and_decomposed_characters(evaluate):
    evaluate(
        text.fold_accents,
        {"Núñez": "nunez", "José": "jose", "Việt": "viet", "İ": "i", "Bjørk": "bjørk"},
    )


def test_blank_to_null_replaces_placeholders(evaluate):
    evaluate(
        text.blank_to_null, {"": None, "-": None, " ": " ", "n/a": "n/a", None: None}
    )


def test_code_lists_are_normalised_sorted_and_deduplicated(evaluate):
    cases = {"|h1.2| E76-1 |E761||": "E761|H12", "| . |": None, None: None}
    evaluate(
        lambda value: codes.deduplicate_code_list(codes.normalise_codes(value)), cases
    )


@pytest.mark.parametrize("wanted", [["E761"], ["E761", "A+B", ""]])
def test_contains_any_code_requires_exact_match(evaluate, wanted):
    cases = {
        "E761": True,
        "|X|E761|": True,
        "E7611": False,
        "XE761|": False,
        "AAB": False,
        "||": False,
    }
    evaluate(lambda value: codes.contains_any_code(value, wanted), cases)


def test_week_start_uses_given_weekday(evaluate):
    cases = {
        parse_date("2024-01-04"): parse_date("2023-12-29"),
        parse_date("2024-01-05"): parse_date("2024-01-05"),
    }
    evaluate(lambda value: dates.week_start(value, "Fri"), cases, "date")


def test_percent_rounds_half_away_from_zero_and_ratio_handles_zero_denominator(
    evaluate,
):
    evaluate(
        lambda numerator: numbers.percent(numerator, lit(20000), 2),
        {201: 1.01, -201: -1.01, 29: 0.15, 0: 0.0},
        "bigint",
    )
    evaluate(
        lambda denominator: numbers.ratio(lit(1), denominator),
        {0: None, 4: 0.25},
        "bigint",
    )


def test_decode_with_empty_mapping_returns_null(evaluate):
    evaluate(lambda value: labels.decode(value, {}), {"11": None, None: None})


@pytest.mark.parametrize(
    ("today", "saturday"),
    [
        ("2026-09-16", "2026-09-12"),
        ("2026-09-13", "2026-09-12"),
        ("2026-09-12", "2026-09-05"),
    ],
)
def test_previous_saturday_is_strictly_before_today(today, saturday):
    assert dates.previous_saturday(parse_date(today)) == parse_date(saturday)


def test_to_date_periods_start_at_launch_or_calendar_boundaries():
    period_starts = dates.get_to_date_period_starts(
        date(2026, 12, 31), launch=date(2026, 3, 1)
    )
    assert period_starts == {
        "LTD": date(2026, 3, 1),
        "YTD": date(2026, 1, 1),
        "QTD": date(2026, 10, 1),
        "MTD": date(2026, 12, 1),
    }
