"""Test named queries on a small synthetic dataset against manually calculated results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import rows, write_landed
from tillbook.plans import sales
from tillbook.plans.index import NAMED_QUERIES

JAN = "2025-01-10 09:00:00"
FEB = "2025-02-10 09:00:00"
FIRST, SECOND = "2025-03-01", "2025-03-02"
LINE_COLUMNS = "pk_sales_order_item fk_sales_order fk_item product_price_local_currency product_cost_eur"

INPUT_TABLES = {
    "sales_order": [
        "pk_sales_order postal_code country_code currency currency_rate created_at",
        ("a", "1001.0", "HU", "HUF", "0.01004", JAN),
        ("a", "1001.0", "HU", "HUF", "9", JAN),
        ("b", "1001", "HU", "HUF", "0.01004", JAN),
        # The currency rate is 9.9% above the monthly median.
        ("c", "2002", "HU", "HUF", "0.011034", JAN),
        ("d", "4821.0", "SK", "EUR", "1", FEB),
        ("e", "x", "SK", "HUF", "1e-10000", None),
        ("f", None, "SK", "HUF", "0.01", None),
        ("g", "04821", "SK", "HUF", "junk", None),
    ],
    "sales_order_item": [
        f"{LINE_COLUMNS} sold_qty loaded_on",
        ("l1", "a", "whey", "1000", "6", "10", FIRST),
        ("l2", "a", "bar", "0", "2", "1", FIRST),
        ("l1", "a", "whey", "1000", "6", "99", SECOND),
        ("l3", "d", "whey", "12", "7", "20", SECOND),
        ("l4", "c", None, "5", "1", "1", SECOND),
    ],
    "gazetteer": [
        "country_code postal_code place_name state_name latitude longitude",
        ("HU", "1001", "Buda", "Pest", 47.5, 19.0),
        ("HU", "2002", "Eger", "Heves", 47.9, 20.4),
    ],
    "price_list": [
        "product_id category pack_grams price unit_cost",
        ("whey", "protein", 2000, 50, 36),
        ("bar", "snacks", None, 10, 8),
        ("gel", "snacks", None, 10, 9),
    ],
    "competitor_offers": [
        "competitor title product_id price is_promo observed_on",
        ("north", "whey 1kg", "whey", 20, False, FIRST),
        ("north", "whey 0.001g", "whey", 99_999_999, False, SECOND),
        ("south", "whey ~300G", "whey", 7, None, FIRST),
        ("south", "whey 1,5 kg", "whey", 3, True, SECOND),
        ("south", "bar", "bar", 12, False, FIRST),
    ],
    "shop_categories": [
        "name parent_id",
        ("Food", None),
        ("Bars", 1),
        (None, 9),
        ("Lost", 3),
    ],
    "shop_products": [
        "product_id name price category_id updated_at",
        (1, "Bar", 10, 2, "2024-01-01"),
        (1, "Bar", "11.21", 2, "2024-04-01"),
    ],
    "shop_customers": [
        "customer_id full_name email registered_at",
        (1, "A", "a@mail.example", FIRST),
        (2, "B", "a@mail.example", FIRST),
        (3, "C", "c@mail.example", FIRST),
        (3, "Cc", "c@mail.example", FIRST),
    ],
    "shop_addresses": [
        "address_id customer_id postal_code country_code updated_at",
        (1, 1, "1001", "HU", "2024-01-01"),
        (1, 1, "2002", "HU", "2024-04-01"),
    ],
    "shop_orders": [
        "order_id customer_id address_id ordered_at status updated_at loaded_on",
        (1, 1, 1, "2024-03-31 23:00", "delivered", "2024-04-09", FIRST),
        (2, 2, 1, "2024-04-01", "returned", "2024-04-05", SECOND),
        (3, 1, 1, "2024-04-01", "lost", "2024-04-10", SECOND),
    ],
    "shop_order_items": [
        "order_id product_id quantity unit_price unit_cost",
        (1, 1, 2, 10, 6),
        (1, 1, 1, 9, None),
        (2, 1, 1, "11.21", 6),
        (2, 1, 0, 10, 6),
    ],
    "shop_transactions": [
        "order_id amount status transacted_at",
        (1, 20, "completed", JAN),
        (1, 9, "failed", JAN),
        (2, "11.21", "completed", JAN),
        (2, -11, "completed", JAN),
        (None, 5, "completed", JAN),
    ],
}

# For each query, the columns to compare followed by all expected rows.
EXPECTED = {
    "order_revenue": [
        "pk_sales_order paid_lines revenue_eur",
        ("a", 1, "100.4000"),
        ("d", 1, "240.0000"),
        *((order, 0, None) for order in "bcefg"),
    ],
    "top_cities_by_orders": [
        "rank_no city order_count",
        (1, "Buda", 2),
        (2, "Eger", 1),
    ],
    "top_cities_by_aov": [
        "rank_no city aov",
        (1, "Buda", "50.20"),
        (2, "Eger", "0.00"),
    ],
    "product_totals": [
        "fk_item total_revenue_eur order_count avg_unit_price",
        ("bar", "0.0000", 1, "0.00"),
        ("whey", "340.4000", 2, "11.35"),
    ],
    "margin_bridge": [
        "month margin_change_eur price_effect_eur cost_effect_eur volume_effect_eur",
        ("2025-02", "59.6000", "39.2000", "-20.0000", "40.4000"),
    ],
    "input_quality_report": [
        "metric total",
        ("order_rows", 8),
        ("duplicate_orders", 1),
        ("invalid_postal_codes", 2),
        ("postal_keys", 4),
        ("item_rows", 5),
        ("duplicate_items", 1),
        ("null_product_lines", 1),
        ("monthly_margin_rows", 2),
    ],
    "country_and_source_counts": [
        "label total",
        *[("HU", 4), ("SK", 4), ("pgeocode", 2), ("not_found", 2)],
    ],
    "geo_coverage": [
        "country_code total_orders found_pct",
        *[("HU", 3, "100.0"), ("SK", 4, "0.0"), (None, 7, "42.9")],
    ],
    "postal_code_defects": [
        "country_code missing float_suffix lost_zero malformed unresolved",
        ("HU", 0, 1, 0, 0, 0),
        ("SK", 1, 1, 1, 1, 2),
    ],
    "unresolved_postal_codes": [
        "country_code postal_code order_count",
        ("SK", "04821", 2),
    ],
    "conflicting_repeats": [
        "key_value kept_row_no differing_columns",
        *[("a", 1, "currency_rate"), ("l1", 1, "sold_qty")],
    ],
    "currency_rate_audit": [
        "pk_sales_order month currency_rate usual_rate",
        ("e", None, "0E-8", "0.01000000"),
        ("g", None, "1.00000000", "0.01000000"),
    ],
    "zero_price_share": [
        "month zero_price_pct zero_price_cost_eur",
        ("2025-01", "50.00", "2.0000"),
        ("2025-02", "0.00", "0.0000"),
        (None, "33.33", "2.0000"),
    ],
    "load_growth_audit": [
        "loaded_on running_rows new_keys keys_seen_before",
        *[(FIRST, 2, 2, 0), (SECOND, 5, 2, 1)],
    ],
    "join_fanout_audit": [
        "order_key joined_rows extra_rows",
        ("a", 6, 3),
        (None, 8, 3),
    ],
    "incremental_missed_rows": [
        "loaded_on rows_arrived rows_missed stale_orders",
        *[(FIRST, 1, 0, 0), (SECOND, 2, 1, 1)],
    ],
    "order_item_counts": [
        "order_id item_count item_count_or_null",
        *[(1, 2, 2), (2, 2, 2), (3, 0, None)],
    ],
    "price_per_100g": [
        "offer_id price_per_100g comparable_price",
        (1, "2.0000", "40.0000"),
        (2, "9999999900000.0000", None),
        (3, "2.3333", "46.6667"),
        (4, "0.2000", "4.0000"),
        (5, None, "12.0000"),
    ],
    "competitor_average": [
        "product_id quote_count lowest_quote competitor_avg",
        ("bar", 1, "12.0000", "12.0000"),
        ("whey", 2, "40.0000", "43.3334"),
    ],
    "competitor_price_gaps": [
        "category competitor overpriced underpriced price_index",
        ("protein", "north", 1, 0, "125.00"),
        ("protein", "south", 0, 0, "107.14"),
        ("snacks", "south", 0, 1, "83.33"),
    ],
    "price_impact": [
        "product_id recommended_price change_pct margin_after_pct monthly_effect_eur",
        ("whey", "45.50", "-9.00", "20.88", "-67.50"),
        ("bar", "10.67", "6.70", "25.02", "0.00"),
        ("gel", "11.20", "12.00", "19.64", "0.00"),
    ],
    "low_margin_alert": [
        "product_id alert",
        *[("whey", "newly_low"), ("bar", "cured"), ("gel", "still_low")],
    ],
    "check_unique": [
        "column_name key_value occurrences",
        *[("customer_id", "3", 2), ("email", "a@mail.example", 2)],
    ],
    "check_foreign_keys": ["column_name missing_id row_count", ("parent_id", 9, 1)],
    "check_domain": ["violation row_id", ("unknown_status", 3), ("not_positive", 4)],
    "star_sales_by_period": [
        "grain order_count revenue margin margin_pct",
        *((grain, 1, "29.00", "8.00", "40.00") for grain in ("month", "quarter")),
        *((grain, 1, "11.21", "5.21", "46.48") for grain in ("month", "quarter")),
        *((grain, 2, "40.21", "13.21", "42.33") for grain in ("year", "all")),
    ],
    "star_sales_by_category_region": [
        "quarter category region units",
        *[(1, "Bars", "Pest", 3), (2, "Bars", "Heves", 1)],
    ],
    "stored_star_reports": [
        "period week_start is_weekend product_name city order_count revenue",
        *(
            (period, "2024-03-25", True, None, None, 1, "29.00")
            for period in ("all", "2024-Q1")
        ),
        *(
            (period, None, None, None, "Buda", 1, "29.00")
            for period in ("all", "2024-Q1")
        ),
        ("2024-Q1", None, None, "Bar", None, 1, "29.00"),
        ("all", None, None, "Bar", None, 2, "40.21"),
        ("all", "2024-04-01", False, None, None, 1, "11.21"),
        ("all", None, None, None, "Eger", 1, "11.21"),
    ],
    "price_snapshot_audit": [
        "sale_id finding difference_eur",
        (2, "below_list", "-1.00"),
    ],
    "price_change_audit": [
        "changed_on change_pct over_cap days_before days_after units_before revenue_after",
        ("2024-04-01", "12.10", True, 91, None, 3, "11.21"),
    ],
    "payment_reconciliation": [
        "order_id amount_due refunded ignored_count balance finding",
        (1, "29.00", "0.00", 1, "-9.00", "underpaid"),
        (2, "0.00", "11.00", 0, "0.21", "overpaid"),
        (3, "0.00", "0.00", 0, "0.00", "settled"),
        (None, "0.00", "0.00", 0, "5.00", "unknown_order"),
    ],
}

# Expected rows for queries whose output is filtered by a predicate before comparison.
EXPECTED_WHERE = {
    ("check_not_null", "null_count > 0"): [
        "table_name row_count null_count",
        ("shop_categories", 4, 1),
    ],
    ("dim_date", "date_id >= 20241229"): [
        "full_date quarter week is_weekend",
        *[
            ("2024-12-29", 4, 52, True),
            ("2024-12-30", 4, 1, False),
            ("2024-12-31", 4, 1, False),
        ],
    ],
    ("operational_load", "reason IS NOT NULL"): [
        "table_name row_id reason",
        ("shop_categories", 3, "missing_value"),
        ("shop_categories", 4, "bad_reference"),
        ("shop_customers", 2, "duplicate_email"),
        ("shop_customers", 3, "conflicting_key"),
        ("shop_orders", 2, "bad_reference"),
        ("shop_orders", 3, "bad_value"),
        ("shop_order_items", 3, "bad_reference"),
        ("shop_order_items", 4, "bad_value"),
        ("shop_transactions", 3, "bad_reference"),
        ("shop_transactions", 4, "bad_reference"),
        ("shop_transactions", 5, "missing_value"),
    ],
}
CASES = {(name, "true"): case for name, case in EXPECTED.items()} | EXPECTED_WHERE


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    data_dir = write_landed(tmp_path_factory.mktemp("shop"), **INPUT_TABLES)

    def run_query(name, condition):
        return rows(
            NAMED_QUERIES[name](spark, data_dir).filter(condition),
            CASES[name, condition][0],
        )

    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = [item.callspec.params["case"] for item in selected_tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids=lambda case: case[0])
def test_query_returns_expected_rows(results, case):
    assert sorted(results[case].result(), key=str) == sorted(CASES[case][1:], key=str)


def test_top_products_are_ranked_and_matched_to_recommendations_by_price(
    spark, tmp_path
):
    price_and_cost = {"x": ("30", "20"), "y": ("10", "1")}
    lines = [
        (f"{p}{n}", str(n), p, *price_and_cost[p], "1")
        for p in price_and_cost
        for n in range(100)
    ]
    tables = {name: INPUT_TABLES[name] for name in ("price_list", "competitor_offers")}
    data_dir = write_landed(
        tmp_path, sales_order_item=[f"{LINE_COLUMNS} sold_qty", *lines], **tables
    )
    ranking = rows(
        sales.top_products_by_rounded_margin(spark, data_dir),
        "rank_no fk_item impact_score",
    )
    assert ranking == [(1, "x", "999.90"), (2, "y", "900.00")]
    recommendations = NAMED_QUERIES["top_product_price_review"](spark, data_dir)
    assert rows(
        recommendations, "rank_no avg_unit_price product_id recommended_price"
    ) == [
        (1, "30.00", "bar", "10.67"),
        (2, "10.00", "bar", "10.67"),
    ]
