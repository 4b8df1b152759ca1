"""Check that each named query with a SQL equivalent matches its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import NO_BROADCAST_CONF, assert_matches_sql, settings
from tillbook.plans.index import NAMED_QUERIES

SURROGATE_KEYS = ("product_key", "geo_key", "first_run_key")


def get_reference_sql(query):
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


QUERIES_WITH_SQL = {
    name: query for name, query in NAMED_QUERIES.items() if get_reference_sql(query)
}


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)

    def compare(query):
        result_df = query(spark, data_dir)
        return assert_matches_sql(
            result_df, data_dir, get_reference_sql(query), SURROGATE_KEYS
        )

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    # Force large-table plans on the edge-case dataset: shuffle joins, with salting for skewed keys.
    conf_overrides = NO_BROADCAST_CONF if request.param == "awkward_dir" else {}
    with settings(spark, conf_overrides), ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(compare, QUERIES_WITH_SQL[name]) for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    assert comparisons[name].result() > 0


def test_only_estimates_and_models_lack_reference_sql():
    assert NAMED_QUERIES.keys() - QUERIES_WITH_SQL.keys() == {
        "demand_based_prices",
        "demand_forecast",
        "learned_product_match",
        "load_growth_estimate",
        "misspelt_product_match",
        "order_value_quantiles",
    }
