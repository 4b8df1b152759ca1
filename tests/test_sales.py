"""Tests for sales data cleaning, geocoding and reports."""

import pytest

from tests.support import create_df, landed, rows
from tillbook.operators import cleaning, geography, margins
from tillbook.plans import sales
from tillbook.plans.common_sql import moment

LINE_COLUMNS = "pk_sales_order_item fk_sales_order fk_item " + " ".join(
    cleaning.LINE_NUMERIC_COLUMNS
)


def test_clean_lines_uses_currency_rate_from_first_order_row(spark):
    orders = landed(
        spark,
        "sales_order",
        "pk_sales_order currency_rate created_at",
        ("o", "0.04", "2024-03-05 10:00:00"),
        ("o", "9", "2024-04-05 10:00:00"),
        (None, "9", "2024-04-05 10:00:00"),
    )
    lines = landed(
        spark,
        "sales_order_item",
        LINE_COLUMNS,
        ("converted", "o", "p", "250", "6", "3"),
        ("unreadable", "o", "p", "bad", "2", "1"),
        ("orphan", None, "p", "5", "1", "1"),
        ("productless", "o", None, "1", "1", "1"),
        ("productless", "o", "p", "1", "1", "1"),
    )
    output_columns = "pk_sales_order_item revenue_eur margin_eur margin_pct month"
    assert rows(cleaning.clean_lines(lines, orders), output_columns) == [
        ("converted", "30.0000", "12.0000", "40.00", "2024-03"),
        ("orphan", "5.0000", "4.0000", "80.00", None),
        ("unreadable", "0.0000", "-2.0000", None, "2024-03"),
    ]


def test_geocoder_parser_handles_malformed_responses(spark):
    # These responses are synthetic, and most are intentionally malformed.
    valid_json = '{"lat": "48.5", "lon": 17, "display_name": " A\\u00e1 , B"}'
    expected_places = {
        f"[{valid_json}, 7]": ("Aá", ""),
        '[{"lat": 1, "lon": 2, "address": {"city": "", "town": "T", "state": "S"}}]': (
            "T",
            "S",
        ),
    }
    malformed = [
        *(
            None,
            "",
            "[]",
            "<html>",
            valid_json,
            f"[{valid_json}",
            f"[{valid_json}] x",
            f"[[{valid_json}]]",
        ),
        *(
            f"[{valid_json}]{suffix}"
            for suffix in (',"x":1', ',"whole":true}junk', ",7", "]junk")
        ),
        f"[{valid_json}]".replace('"', "'"),
        f"[{valid_json}]".replace("48.5", "NaN"),
        f"[{valid_json}]".replace("17", "1e999"),
        '[{"lat": 1, "lon": 2, "address": {"state": "S"}}]',
    ]
    responses = create_df(
        spark,
        "reply string, body string",
        *((b, b) for b in [*expected_places, *malformed]),
    )
    parsed = geography.parse_geocoder_responses(responses)
    places = {
        reply: (city, region)
        for reply, city, region in rows(parsed, "reply city region")
    }
    assert places == expected_places | dict.fromkeys(malformed, (None, None))


def test_gazetteer_lookup_is_limited_to_offline_countries(spark):
    columns = "country_code postal_code place_name"
    gazetteer = landed(
        spark, "gazetteer", columns, ("HU", "1001", "Buda"), ("SK", "01001", "Žilina")
    )
    responses = landed(spark, "geocoder_replies", "")
    postal_keys = [("HU", "1001.0"), ("SK", "1001.0"), ("SK", "x"), (None, "1001")]
    orders = landed(spark, "sales_order", "country_code postal_code", *postal_keys)

    def geocode_orders(directory):
        enriched = geography.enrich_orders(orders, directory.places())
        return [row[1:] for row in rows(enriched, "row_no city source")]

    assert geocode_orders(geography.PostalDirectory(gazetteer, responses)) == [
        ("Buda", "pgeocode"),
        (None, "not_found"),
        (None, None),
        (None, None),
    ]
    slovak_directory = geography.PostalDirectory(
        gazetteer, responses, offline_countries=["SK"]
    )
    assert geocode_orders(slovak_directory)[1] == ("Žilina", "pgeocode")


def test_product_rankings_differ_in_rounding_and_negative_margins(spark):
    def make_lines(product_id, order_count, revenue, cost):
        return [
            (product_id, str(order_id), revenue, cost, 1)
            for order_id in range(order_count)
        ]

    lines = create_df(
        spark,
        "fk_item string, fk_sales_order string, revenue_eur decimal(18,4),"
        " cost_eur decimal(18,4), sold_qty decimal(18,4)",
        *make_lines("thirds", 100, 300, 200),
        *make_lines("loss", 100, 1, 2),
        *make_lines("too few", 99, 900, 1) * 2,
    )
    output_columns = "fk_item impact_score"
    assert rows(margins.product_impact(lines), output_columns) == [
        ("thirds", "9999.00")
    ]
    assert rows(margins.top_products(lines), output_columns) == [
        ("loss", "-100.00"),
        ("thirds", "10000.00"),
    ]


def test_only_streak_alert_requires_consecutive_months(spark):
    histories = {
        "zigzag": zip(range(1, 7), [50, 40, 45, 35, 42, 30], strict=True),
        "steady": zip(range(1, 5), [50, 45, 40, 35], strict=True),
        "gap": zip([1, 2, 4, 5], [50, 45, 40, 35], strict=True),
        "unknown": zip(range(1, 6), [50, 45, None, 40, 35], strict=True),
    }
    monthly_margins = create_df(
        spark,
        "fk_item string, month string, margin_pct decimal(18,2)",
        *(
            (item, f"2024-0{m}", pct)
            for item, history in histories.items()
            for m, pct in history
        ),
    )
    assert rows(margins.margin_alert_total(monthly_margins)) == [
        ("gap", 3),
        ("steady", 3),
        ("zigzag", 3),
    ]
    assert rows(margins.margin_alert_streak(monthly_margins)) == [
        ("steady", "2024-02", "2024-04", 3, "50.00", "35.00")
    ]


@pytest.fixture(scope="module")
def clean_dir(spark, small_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("clean"))
    sales.items_clean(spark, small_dir, output_dir)
    sales.orders_enriched(spark, small_dir, output_dir)
    return output_dir


@pytest.mark.parametrize(
    "report, position",
    [
        (sales.aov_paid_orders, lambda row: -row.aov),
        (sales.top_products, lambda row: -row.impact_score),
        (sales.margin_alert_total, lambda row: -row.months_declining),
        (sales.monthly_margin, lambda row: (row.fk_item, row.month is None, row.month)),
    ],
)
def test_reports_are_sorted_and_read_only_clean_tables(
    spark, clean_dir, report, position
):
    result = report(spark, "/no/raw/tables", clean_dir).collect()
    assert result and result == sorted(result, key=position)
