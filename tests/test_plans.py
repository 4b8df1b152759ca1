"""Physical plan checks that guard against query scalability regressions."""

import re

import pytest

from tests.support import NO_BROADCAST_CONF, FULL_PLAN_CONF, settings
from tillbook.plans import loads, matching, pricing, quality, sales, warehouse

UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|collect_list|collect_set"
)


def get_plan_without_broadcast(spark, query, data_dir):
    """Return the physical plan for ``query`` with broadcast joins disabled."""
    with settings(spark, NO_BROADCAST_CONF | FULL_PLAN_CONF):
        return query(spark, data_dir)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        sales.top_cities_by_aov,
        sales.margin_alert_streak,
        quality.input_quality_report,
        quality.check_foreign_keys,
        loads.join_fanout_audit,
        loads.incremental_missed_rows,
        warehouse.star_sales_by_category_region,
        pricing.approval_gate,
        pricing.repricing_convergence,
        matching.nearest_price_match,
        matching.fuzzy_product_match,
        matching.misspelt_product_match,
    ],
)
def test_queries_use_only_equi_joins_and_no_python_udfs(spark, small_dir, query):
    assert not UNSCALABLE_OPERATORS.search(
        get_plan_without_broadcast(spark, query, small_dir)
    )


def test_reports_prune_unused_columns(spark, small_dir):
    plan = get_plan_without_broadcast(spark, sales.order_revenue, small_dir)
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan))
    assert "sold_qty" in read_schemas
    assert not re.search(
        "product_cost_eur|postal_code|created_at|loaded_on", read_schemas
    )


def test_quality_report_shuffles_line_keys_only_to_deduplicate(spark, small_dir):
    plan = get_plan_without_broadcast(spark, quality.input_quality_report, small_dir)
    assert len(re.findall("Exchange hashpartitioning.*pk_sales_order_item", plan)) == 1
    assert len(re.findall("ReadSchema: .*pk_sales_order_item", plan)) == 1


def test_offer_filters_are_pushed_down(spark, small_dir):
    assert "GreaterThan(price,0.00)" in get_plan_without_broadcast(
        spark, pricing.price_war_guard, small_dir
    )


@pytest.mark.parametrize("query", [sales.order_revenue, sales.top_cities_by_aov])
def test_order_value_queries_scan_orders_once_and_salt_skewed_keys(
    spark, awkward_dir, query
):
    plan = get_plan_without_broadcast(spark, query, awkward_dir)
    assert plan.count("/sales_order.parquet") == 1
    assert "_salt" in plan
