from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import create_df, rows
from tillbook.functions import dates, money, postal, text


def assert_column_results(spark, column_fn, cases, dtype="string"):
    """Assert that a column function maps each key of ``cases`` to its expected value."""
    df = create_df(spark, f"value {dtype}", *((value,) for value in cases))
    assert dict(rows(df.withColumn("result", column_fn(F.col("value"))))) == cases


def test_parse_number_accepts_only_plain_decimal_strings(spark):
    valid = {
        " 9.90 ": "9.9000",
        "1.25e1": "12.5000",
        "-.00005": "-0.0001",
        "2.": "2.0000",
    }
    invalid = [
        "12,50",
        "NaN",
        "Infinity",
        "1d",
        "１",
        "",
        "1e14",
        "1e99999999999",
        None,
    ]
    zeros = dict.fromkeys(["1e-10000", "1e-99999999999", "0e99999"], "0.0000")
    assert_column_results(
        spark, money.parse_number, valid | zeros | dict.fromkeys(invalid)
    )


def round_half_away_from_zero(value, scale):
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    return (
        None
        if unscaled >= 10**18
        else Decimal(unscaled if value > 0 else -unscaled).scaleb(-scale)
    )


amounts = st.decimals(min_value=-(10**13), max_value=10**13, places=4)


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.tuples(amounts, amounts), min_size=50))
@example([("1249.996", 10_000), (-1, 8), (1, 0), (10**13, "0.0001")])
def test_safe_divide_rounds_exact_quotient_once(spark, pairs):
    df = create_df(spark, "a decimal(18,4), b decimal(18,4)", *pairs)
    quotients = [
        money.safe_divide(df.a, df.b, dtype)
        for dtype in (money.CENTS_TYPE, money.AMOUNT_TYPE)
    ]
    for a, b, *actual in df.select("*", *quotients).collect():
        expected = [
            round_half_away_from_zero(Fraction(a) / Fraction(b), n) if b else None
            for n in (2, 4)
        ]
        assert actual == expected


def test_parse_timestamp_accepts_only_complete_valid_timestamps(spark):
    valid = {
        "2024-09-08 00:30:00": "2024-09-08 00:30:00",
        "2024-02-29T23:59:59.5": "2024-02-29 23:59:59.500000",
    }
    invalid = [
        "2023-02-29 10:00:00",
        "2024-03-01",
        "2024-03-01 10:00:00Z",
        "2024-3-1 1:00:00",
    ]
    assert_column_results(spark, dates.parse_timestamp, valid | dict.fromkeys(invalid))


def test_date_keys_round_trip(spark):
    assert_column_results(
        spark, dates.date_id, {"2024-12-30": 20241230, None: None}, "date"
    )
    assert_column_results(
        spark, dates.day_of, {20241230: "2024-12-30", None: None}, "int"
    )


def test_weeks_start_on_monday(spark):
    assert_column_results(
        spark,
        dates.week_start,
        {"2025-05-04": "2025-04-28", "2025-05-05": "2025-05-05"},
        "date",
    )


def test_postal_code_cleaning_steps_run_in_fixed_order(spark):
    cases = {
        "9437.0": "9437",
        "811 01": "81101",
        "\t110-00\u00a0": "11000",
        "9437.0 ": "9437.0",
        "9437.0\n": "9437.0",
        "904\u00a017": "904\u00a017",
        None: "",
    }
    assert_column_results(spark, postal.clean_postal_code, cases)


def test_valid_postal_codes_have_three_to_five_ascii_digits(spark):
    invalid = dict.fromkeys(["12", "123456", "９４３７", "9437\n", ""], False)
    assert_column_results(
        spark, postal.is_valid_postal_code, {"123": True, "01001": True} | invalid
    )


@pytest.mark.parametrize(
    "country, expected", [("SK", "01001"), ("sk", "1001"), (None, "1001")]
)
def test_only_four_digit_slovak_codes_are_zero_padded(spark, country, expected):
    cases = {"1001": expected, "123": "123", "81101": "81101"}
    assert_column_results(
        spark, lambda code: postal.restore_leading_zero(code, F.lit(country)), cases
    )


def test_pack_grams_extracts_last_weight_in_title(spark):
    weights = {
        "Whey ~300g": "300.000",
        "WHEY 1,5 KG": "1500.000",
        "5g scoop: whey (2.27kg)": "2270.000",
        "5g 500  g": "500.000",
        "0.0000005kg": "0.001",
    }
    invalid = [
        "Zinc 25mg",
        "2x250g",
        "500gr",
        "é5g",
        "500g or 0g",
        "9999999999999kg",
        "",
        None,
    ]
    assert_column_results(spark, text.pack_grams, weights | dict.fromkeys(invalid))


def test_tokenization_drops_weights_and_preserves_accents(spark):
    cases = {"Crème-BAR 50g, 12 pcs_bar": ["crème", "bar", "12", "pcs", "bar"]}
    assert_column_results(spark, text.words, cases | {"1kg": [], None: None})


def test_text_functions_handle_long_strings(spark):
    title = "1" * 50_000 + " " * 50_000 + "whey 750g"
    assert_column_results(spark, text.pack_grams, {title: "750.000"})
    assert_column_results(spark, text.strip, {f" {title}\t": title})
