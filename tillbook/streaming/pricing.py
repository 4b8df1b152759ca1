"""Streaming pricing jobs that handle late, duplicate and out-of-order competitor offers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.dates import week_start
from tillbook.functions.price_rules import DEFAULT_POLICY, PricingPolicy
from tillbook.jobs.keyed_table import KeyedTable
from tillbook.operators import offers
from tillbook.operators.joins import null_safe_semi_join, null_safe_anti_join
from tillbook.operators.offers import LISTING_KEY
from tillbook.operators.pricing import recommend_prices
from tillbook.session import run_concurrently
from tillbook.sources.store import Transaction, get_partition_values
from tillbook.streaming.runner import UNTIL_CAUGHT_UP, Pace, arriving, maintain

REVIEW_QUEUE = "review_queue"
WEEK = "week_start"
RECOMMENDATIONS = KeyedTable("recommendations", "product_id")

_DAILY_PRICES = "daily_prices"
_LISTING_WEEKS = KeyedTable("listing_weeks", "title")
_LISTING_WEEK_KEY = [*LISTING_KEY, WEEK]
_QUOTES = KeyedTable("quotes", "product_id")


def _with_week_start(readings: DataFrame) -> DataFrame:
    return readings.withColumn(WEEK, week_start(F.col("observed_on")).cast("string"))


def _collect_listing_weeks(listings: DataFrame) -> DataFrame:
    weeks = F.sort_array(F.array_distinct(F.flatten(F.collect_set("weeks"))))
    return listings.groupBy(LISTING_KEY).agg(weeks.alias("weeks"))


def _get_surrounding_weeks(draft: Transaction, readings: DataFrame) -> DataFrame:
    """Return each listing's weeks in ``readings``, plus its previous and next observed weeks.

    A price observation affects its own review and the next one, so its week and the next observed
    week are flagged ``stale``. The previous week is only needed for lookback.
    """
    batch_weeks = readings.select(_LISTING_WEEK_KEY).distinct()
    listing_weeks = _LISTING_WEEKS.merge(
        draft, batch_weeks.withColumn("weeks", F.array(WEEK)), _collect_listing_weeks
    )
    week_at_offset = F.get(
        "weeks", F.array_position("weeks", F.col(WEEK)) - 1 + F.col("step")
    )
    surrounding_weeks = (
        batch_weeks.join(listing_weeks, LISTING_KEY)
        .withColumn("step", F.explode(F.lit([-1, 0, 1])))
        .groupBy(*LISTING_KEY, week_at_offset.alias(WEEK))
        .agg((F.max("step") >= 0).alias("stale"))
    )
    return draft.materialize(surrounding_weeks.dropna(), "weeks")


def _update_reviews(
    draft: Transaction, batch: DataFrame, policy: PricingPolicy
) -> None:
    readings = draft.materialize(
        _with_week_start(offers.daily_prices(batch)), "readings"
    )
    surrounding_weeks, _ = run_concurrently(
        draft.spark,
        partial(_get_surrounding_weeks, draft, readings),
        partial(draft.append, _DAILY_PRICES, readings.hint("rebalance", WEEK), WEEK),
    )
    history = draft.read(_DAILY_PRICES, get_partition_values(surrounding_weeks, WEEK))
    price_cuts = offers.detect_sharp_price_cuts(
        offers.daily_prices(
            null_safe_semi_join(history, surrounding_weeks, LISTING_KEY)
        ),
        policy,
    )
    stale_keys = surrounding_weeks.filter("stale")
    reviews = null_safe_semi_join(
        _with_week_start(price_cuts), stale_keys, _LISTING_WEEK_KEY
    )
    stale_weeks = get_partition_values(stale_keys, WEEK)
    if REVIEW_QUEUE in draft:
        unaffected_reviews = null_safe_anti_join(
            draft.read(REVIEW_QUEUE, stale_weeks), stale_keys, _LISTING_WEEK_KEY
        )
        reviews = reviews.unionByName(unaffected_reviews)
    draft.append(
        REVIEW_QUEUE, reviews.hint("rebalance", WEEK), WEEK, replacing=stale_weeks
    )


def keep_price_war_reviews(
    spark: SparkSession,
    inbox_dir: str,
    store_dir: str,
    policy: PricingPolicy = DEFAULT_POLICY,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Start a streaming query that maintains the ``review_queue`` of sharp competitor price cuts.

    A late offer is merged into its listing's history and may create, update or delete a review.
    The history and the queue are both partitioned by week. Regardless of history size, each
    micro-batch reads only the weeks around its offers and overwrites only the affected queue
    partitions.
    """
    stream = arriving(spark, inbox_dir, "competitor_offers", pace)
    return maintain(stream, store_dir, partial(_update_reviews, policy=policy), pace)


def keep_recommendations(
    spark: SparkSession,
    inbox_dir: str,
    store_dir: str,
    price_list: DataFrame,
    policy: PricingPolicy = DEFAULT_POLICY,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Start a streaming query that maintains the price ``recommendations`` table.

    Recommendations always use the catalogue price as their baseline. The first micro-batch prices
    the whole catalogue; later ones recompute only the products with new quotes.
    """

    def update_recommendations(draft: Transaction, batch: DataFrame) -> None:
        new_quotes = draft.materialize(
            offers.get_latest_competitor_quotes(batch, price_list), "quotes"
        )
        quotes = _QUOTES.merge(draft, new_quotes, offers.latest_quotes)
        products = price_list
        if RECOMMENDATIONS.name in draft:
            products = null_safe_semi_join(price_list, new_quotes, ["product_id"])
        recommendations = recommend_prices(
            products, offers.competitor_average(quotes), policy
        )
        RECOMMENDATIONS.replace_keys(draft, new_quotes, recommendations)

    stream = arriving(spark, inbox_dir, "competitor_offers", pace)
    return maintain(stream, store_dir, update_recommendations, pace)
