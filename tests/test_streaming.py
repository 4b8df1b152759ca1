"""Tests for streaming jobs, which are restarted between input batches."""

import os
from functools import partial

import pytest

from tests.support import landed, opened_partitions, rows
from tillbook.jobs.keyed_table import create_store
from tillbook.operators.geography import PostalDirectory, enrich_orders
from tillbook.sources.store import Store
from tillbook.streaming import pricing, warehouse

ORDER = "row_no pk_sales_order currency_rate created_at"
LINE_COLUMNS = (
    "row_no pk_sales_order_item fk_sales_order fk_item"
    " product_price_local_currency product_cost_eur sold_qty"
)
OFFER_COLUMNS = "offer_id competitor title product_id price observed_on"


class StreamHarness:
    """Test harness that runs a streaming job from an inbox directory into a table store."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.inbox = f"{base_dir}/inbox"
        self.store_dir = f"{base_dir}/store"

    def deliver(self, table, columns, *records):
        batch_df = landed(self.spark, table, columns, *records).coalesce(1)
        batch_df.write.parquet(f"{self.inbox}/{table}", mode="append")

    def run(self, job, table, columns):
        job(self.spark, self.inbox, self.store_dir).awaitTermination()
        return rows(Store(self.spark, self.store_dir).read(table), columns)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def directory(spark):
    columns = "country_code postal_code place_name"
    gazetteer = landed(spark, "gazetteer", columns, ("HU", "111", "Eger"))
    return PostalDirectory(gazetteer, landed(spark, "geocoder_replies", ""))


def test_stale_order_version_does_not_overwrite_latest(feed):
    run = partial(feed.run, warehouse.keep_current_orders, "orders", "order_id status")
    columns = "order_id status updated_at"
    feed.deliver(
        "shop_orders",
        columns,
        (1, "shipped", "2025-01-02"),
        (2, "pending", "2025-01-01"),
    )
    run()
    feed.deliver(
        "shop_orders", columns, (1, "pending", "2025-01-01"), (2, None, "2025-01-02")
    )
    assert run() == [(1, "shipped"), (2, None)]


def test_file_with_old_modification_time_is_ingested(feed, tmp_path):
    run = partial(feed.run, warehouse.keep_current_orders, "orders", "order_id")
    feed.deliver("shop_orders", "order_id updated_at", (1, "2025-01-01"))
    run()
    feed.deliver("shop_orders", "order_id updated_at", (2, "2025-01-01"))
    for file in (tmp_path / "inbox/shop_orders").iterdir():
        os.utime(file, (0, 0))
    assert run() == [(1,), (2,)]


def test_late_address_change_creates_scd2_version_from_unchanged_row(feed):
    output_columns = "valid_from valid_to city"
    run = partial(
        feed.run, warehouse.keep_address_history, "dim_address", output_columns
    )
    columns = "address_id city updated_at"
    feed.deliver(
        "shop_addresses", columns, (1, "A", "2025-01-01"), (1, "A", "2025-03-01")
    )
    assert run() == [("2025-01-01", None, "A")]
    feed.deliver("shop_addresses", columns, (1, "B", "2025-02-01"))
    assert run() == [
        ("2025-01-01", "2025-02-01", "A"),
        ("2025-02-01", "2025-03-01", "B"),
        ("2025-03-01", None, "A"),
    ]


def test_late_offer_retracts_queued_review(feed):
    run = partial(feed.run, pricing.keep_price_war_reviews, "review_queue", "offer_id")
    write_offers = partial(feed.deliver, "competitor_offers", OFFER_COLUMNS)
    write_offers(
        (1, "a", "whey", None, 100, "2025-04-01"),
        (3, "a", "whey", None, 70, "2025-04-15"),
    )
    assert run() == [(3,)]
    write_offers((2, "a", "whey", None, 85, "2025-04-08"))
    assert run() == []


def test_recommendations_use_latest_quote_without_compounding(spark, feed):
    prices = landed(
        spark, "price_list", "product_id price", ("p", 10), ("q", 10), ("unquoted", 10)
    )
    job = partial(pricing.keep_recommendations, price_list=prices)
    run = partial(feed.run, job, "recommendations", "product_id recommended_price")
    write_offers = partial(feed.deliver, "competitor_offers", OFFER_COLUMNS)
    write_offers((2, "a", "tabs", "p", 20, "2025-04-15"))
    assert run() == [("p", "10.80"), ("q", "10.00"), ("unquoted", "10.00")]
    write_offers(
        (1, "a", "tabs", "p", 5, "2025-04-01"), (3, "a", "caps", "q", 9, "2025-04-15")
    )
    assert run() == [("p", "10.80"), ("q", "9.45"), ("unquoted", "10.00")]


@pytest.mark.parametrize("restart_between", [False, True])
def test_invalid_newer_offer_does_not_replace_quote_regardless_of_batching(
    spark, feed, restart_between
):
    prices = landed(spark, "price_list", "product_id price pack_grams", ("p", 40, 2000))
    job = partial(pricing.keep_recommendations, price_list=prices)
    run = partial(feed.run, job, "recommendations", "competitor_avg")
    feed.deliver(
        "competitor_offers", OFFER_COLUMNS, (1, "a", "whey 1kg", "p", 20, "2025-04-01")
    )
    if restart_between:
        run()
    feed.deliver(
        "competitor_offers",
        OFFER_COLUMNS,
        (2, "a", "whey 0.001g", "p", 99_999_999, "2025-04-08"),
    )
    assert run() == [("40.0000",)]


def test_late_offer_reads_and_rewrites_only_neighboring_week_partitions(spark, feed):
    run = partial(feed.run, pricing.keep_price_war_reviews, "review_queue", "offer_id")
    prices = {
        "01-06": 100,
        "02-03": 50,
        "03-03": 100,
        "04-07": 70,
        "05-05": 100,
        "06-02": 50,
    }
    history = [
        (n, "a", "whey", None, prices[day], f"2025-{day}")
        for n, day in enumerate(prices)
    ]
    feed.deliver("competitor_offers", OFFER_COLUMNS, *history)
    assert run() == [(1,), (3,), (5,)]
    files_before = Store(spark, feed.store_dir).read("review_queue").inputFiles()
    feed.deliver(
        "competitor_offers", OFFER_COLUMNS, (9, "a", "whey", None, 85, "2025-03-19")
    )
    with opened_partitions() as partitions_read:
        assert run() == [(1,), (5,)]
    assert partitions_read["daily_prices"] == {"2025-03-03", "2025-03-17", "2025-04-07"}
    assert set(Store(spark, feed.store_dir).read("review_queue").inputFiles()) < set(
        files_before
    )
