from datetime import date
from decimal import Decimal

import pytest

from tests.support import create_df, landed, rows, stopped_before_publishing
from tillbook.functions.price_rules import PricingPolicy
from tillbook.jobs import offers as offer_load
from tillbook.jobs import repricing
from tillbook.operators import offers, pricing

CYCLE_DATE = date(2025, 6, 2)


def recommendations(spark, *cases, **thresholds):
    """Recommend prices for (price, cost, competitor average) cases, with IDs "00", "01", etc."""
    cases_with_ids = [(f"{n:02d}", *case) for n, case in enumerate(cases)]
    prices_df = landed(
        spark,
        "price_list",
        "product_id price unit_cost",
        *(c[:3] for c in cases_with_ids),
    )
    competitor_averages = [
        (product_id, average) for product_id, _, _, average in cases_with_ids
    ]
    averages_df = create_df(
        spark, "product_id string, competitor_avg decimal(18,4)", *competitor_averages
    )
    return pricing.recommend_prices(prices_df, averages_df, PricingPolicy(**thresholds))


def test_first_matching_rule_sets_price_within_change_cap(spark):
    expected = {
        (10, 8, 5): (1, "10.67", False),
        (10, 9, None): (1, "11.20", True),
        (10, "7.50", None): (4, "10.00", False),
        (18, 9, 16): (2, "16.80", False),
        ("15.95", 9, "12.995"): (2, "14.04", True),
        (11, 5, 10): (4, "11.00", False),
        (9, 5, 10): (4, "9.00", False),
        ("9.99", None, 12): (3, "10.78", False),
        ("0.01", 1, None): (1, "0.01", True),
    }
    result = rows(
        recommendations(spark, *expected), "product_id rule_no recommended_price capped"
    )
    assert [row[1:] for row in result] == list(expected.values())


def test_policy_thresholds_are_applied_and_validated(spark):
    overrides = {"margin_floor": Decimal("0.3"), "max_change": Decimal("0.5")}
    recommendations_df = recommendations(spark, (10, 9, None), **overrides)
    assert rows(recommendations_df, "recommended_price") == [("12.86",)]
    with pytest.raises(TypeError, match="max_change"):
        PricingPolicy(max_change=0.1)
    with pytest.raises(ValueError, match="margin_floor"):
        PricingPolicy(margin_floor=Decimal(25))


def test_repeated_cycles_converge_oscillate_or_reach_cycle_limit(spark):
    recommendations_df = recommendations(
        spark, (10, 5, 10), (10, 9, None), (12, 9, 10), (1, 9999, None)
    )
    columns = "product_id outcome cycles_run lowest_price"
    assert rows(pricing.simulate_price_convergence(recommendations_df), columns) == [
        ("00", "stable", 1, "10.00"),
        ("01", "stable", 3, "10.00"),
        ("02", "oscillating", 3, "10.56"),
        ("03", "unsettled", 52, "1.00"),
    ]


def test_only_non_promo_price_cuts_over_20_percent_are_flagged(spark):
    offers_df = landed(
        spark,
        "competitor_offers",
        "competitor title price is_promo observed_on",
        ("a", "whey", "10.00", False, "2025-04-01"),
        ("a", "whey", "8.00", None, "2025-04-08"),
        ("a", "whey", "1.00", True, "2025-04-15"),
        ("a", "whey", "6.39", False, "2025-05-20"),
    )
    price_cuts_df = offers.detect_sharp_price_cuts(offers.daily_prices(offers_df))
    assert rows(price_cuts_df, "offer_id previous_observed_on drop_pct") == [
        (4, "2025-04-08", "20.13")
    ]


def test_load_offers_deduplicates_redelivered_records(spark, tmp_path, store_dir):
    header = (
        "offer_id,competitor,title,price,is_promo,observed_on,product_id,loaded_on\n"
    )
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def ingest_csv(filename, *records):
        lines = [f"{record},false,2025-05-04,,2025-05-05\n" for record in records]
        (input_dir / filename).write_text(header + "".join(lines))
        return offer_load.load_offers(spark, str(input_dir), store_dir)

    ingest_csv("first.csv", "1,a,whey,", "1,a,whey,", "2,a,  ,5")
    with stopped_before_publishing():
        ingest_csv("second.csv", "3,a,whey,0", "4,a,whey,5")
    store = ingest_csv("third.csv", "4,a,whey,5")
    history = rows(store.read(offer_load.HISTORY), "offer_id week_start")
    assert history == [(1, "2025-04-28"), (4, "2025-04-28")]
    quarantined = rows(store.read(offer_load.QUARANTINE), "offer_id reason")
    assert quarantined == [(2, "blank_title"), (3, "price_not_positive")]


@pytest.fixture(scope="module")
def catalogue(spark):
    return landed(
        spark,
        "price_list",
        "product_id name price unit_cost last_priced_on",
        ("bestseller", "whey", 10, 8, None),
        ("contested", "oat bar", 10, 1, None),
        ("matched", "zinc tabs", 10, 1, None),
        ("priced lately", "gel", 10, 9, "2025-05-30"),
        ("steady", "shaker", 10, 1, None),
    )


@pytest.fixture(scope="module")
def cycles_dir(spark, catalogue, tmp_path_factory):
    """Run two cycles, rerun the first with a new policy and return the output directory."""
    output_dir = str(tmp_path_factory.mktemp("cycles"))
    offers_df = landed(
        spark,
        "competitor_offers",
        "competitor title product_id price observed_on",
        ("a", "bar", "contested", 10, "2025-05-01"),
        ("a", "bar", "contested", 5, "2025-05-08"),
        ("a", "Tabs, ZINC", None, 20, "2025-05-08"),
    )
    lines_df = create_df(
        spark,
        "fk_item string, month string, price_eur int, revenue_eur int, sold_qty int",
        ("bestseller", "2025-01", 10, 1000, 100),
    )
    for cycle_date, top_n in ((CYCLE_DATE, 0), (date(2025, 6, 9), 0), (CYCLE_DATE, 1)):
        policy = PricingPolicy(approval_top=top_n)
        repricing.run_cycle(
            catalogue, offers_df, lines_df, output_dir, cycle_date, policy
        )
    return output_dir


def test_cycle_writes_decisions_and_queues(spark, cycles_dir):
    def read_output(table, columns):
        return rows(
            spark.read.parquet(repricing.get_cycle_path(cycles_dir, table, CYCLE_DATE)),
            columns,
        )

    assert read_output(
        "recommendations", "product_id decision new_price monthly_effect_eur"
    ) == [
        ("bestseller", "approval", "10.00", "67.00"),
        ("contested", "review", "10.00", "0.00"),
        ("matched", "auto", "10.80", "0.00"),
        ("steady", "hold", "10.00", "0.00"),
    ]
    assert read_output("approval_queue", "product_id") == [("bestseller",)]
    assert read_output("review_queue", "product_id offer_id drop_pct") == [
        ("contested", 2, "50.00")
    ]
    assert read_output("low_margin_alerts", "product_id") == [("bestseller",)]


def test_cycle_rerun_overwrites_only_its_own_partition(spark, cycles_dir):
    cycles_df = spark.read.parquet(f"{cycles_dir}/recommendations").filter(
        "product_id = 'bestseller'"
    )
    decisions = dict(rows(cycles_df, "cycle_date decision"))
    assert decisions == {"2025-06-02": "approval", "2025-06-09": "auto"}


def test_approvals_apply_once_and_undecided_products_stay_pending(
    spark, catalogue, cycles_dir, store_dir
):
    def run_approvals(*verdicts):
        columns = "product_id verdict decided_at cycle_date"
        approvals_df = landed(
            spark, "price_approvals", columns, *((*v, CYCLE_DATE) for v in verdicts)
        )
        store = repricing.apply_approvals(
            approvals_df, cycles_dir, store_dir, CYCLE_DATE
        )
        outcomes = rows(store.read(repricing.QUEUE_OUTCOMES), "product_id outcome")
        return dict(outcomes), rows(
            store.read(repricing.PRICE_CHANGES), "product_id new_price"
        )

    repricing.open_price_list(catalogue, store_dir)
    early = [
        ("contested", "approved", "2025-06-03"),
        ("bestseller", "Approved", "2025-06-03"),
    ]
    late = [
        ("bestseller", "refused", "2025-06-04"),
        ("bestseller", "approved", "2025-06-04"),
    ]
    backdated = [
        ("contested", "refused", "2025-06-02"),
        ("steady", "approved", "2025-06-02"),
    ]
    with stopped_before_publishing():
        run_approvals(*early)
    capped_changes = [("contested", "8.80")]
    assert run_approvals(*early) == (
        {"contested": "approved", "bestseller": "pending"},
        capped_changes,
    )
    final_outcomes = {"contested": "approved", "bestseller": "refused"}
    assert run_approvals(*early, *late, *backdated) == (final_outcomes, capped_changes)


def test_decisions_are_applied_exactly_once(spark, catalogue, cycles_dir, store_dir):
    decisions_df = spark.read.parquet(
        repricing.get_cycle_path(cycles_dir, "recommendations", CYCLE_DATE)
    )
    repricing.open_price_list(catalogue, store_dir)
    with stopped_before_publishing():
        repricing.apply_cycle(decisions_df, store_dir, CYCLE_DATE)
    repricing.apply_cycle(decisions_df, store_dir, CYCLE_DATE)
    repricing.open_price_list(catalogue, store_dir)
    approved_df = create_df(
        spark, "product_id string", ("bestseller",), ("bestseller",)
    )
    store = repricing.apply_cycle(decisions_df, store_dir, CYCLE_DATE, approved_df)

    assert rows(
        store.read(repricing.PRICE_LIST), "product_id price last_priced_on"
    ) == [
        ("bestseller", "10.67", "2025-06-02"),
        ("contested", "10.00", None),
        ("matched", "10.80", "2025-06-02"),
        ("priced lately", "10.00", "2025-05-30"),
        ("steady", "10.00", "2025-06-02"),
    ]
    assert rows(store.read(repricing.PRICE_CHANGES)) == [
        ("bestseller", "10.00", "10.67", "2025-06-02"),
        ("matched", "10.00", "10.80", "2025-06-02"),
    ]
