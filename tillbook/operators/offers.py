"""Normalize competitor offers to our pack sizes, average them and detect price wars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import AMOUNT_TYPE, percent, safe_divide
from tillbook.functions.price_rules import DEFAULT_POLICY, PricingPolicy
from tillbook.functions.text import pack_grams
from tillbook.operators.dedup import keep_first
from tillbook.operators.joins import lookup, salted_lookup

# A listing is one competitor's page for one product, observed repeatedly over time.
LISTING_KEY = ["competitor", "title"]

_QUOTE_COLUMNS = ["product_id", "competitor", "offer_id", "observed_on"]


def _newest_first() -> list[Column]:
    return [F.desc("observed_on"), F.desc("offer_id")]


def filter_regular_offers(offers: DataFrame) -> DataFrame:
    """Return offers that have a positive price and are not flagged as promotions."""
    return offers.filter((F.col("price") > 0) & ~F.col("is_promo").eqNullSafe(True))


def _with_offer_grams(offers: DataFrame) -> DataFrame:
    return offers.withColumn("offer_grams", pack_grams(F.col("title")))


def _catalogue_pack_weights(price_list: DataFrame) -> DataFrame:
    grams = F.when(F.col("pack_grams") > 0, F.col("pack_grams"))
    return price_list.select(
        "product_id", grams.alias("our_grams"), F.lit(True).alias("is_ours")
    )


def _comparable_price(price: Column) -> Column:
    """Scale an offer's ``price`` to our pack weight, after a join to :func:`_catalogue_pack_weights`.

    The price is unchanged if neither side has a weight. The result is null if only one side has a
    weight or the offer is not mapped to a catalogue product.
    """
    offer_grams = F.col("offer_grams")
    our_grams = F.col("our_grams")
    is_sold_by_unit = F.col("is_ours") & offer_grams.isNull() & our_grams.isNull()
    normalized = F.when(is_sold_by_unit, price).otherwise(
        safe_divide(price * our_grams, offer_grams, AMOUNT_TYPE)
    )
    return normalized.alias("comparable_price")


def normalize_offer_prices(offers: DataFrame, price_list: DataFrame) -> DataFrame:
    """Return each offer's pack weight, price per 100 g and price scaled to our pack weight."""
    with_weights = _with_offer_grams(offers).select(
        "offer_id", "product_id", "price", "offer_grams"
    )
    pack_weights = _catalogue_pack_weights(price_list)
    joined = salted_lookup(
        with_weights.distinct(), pack_weights, ["product_id"], "offer_id", probe=offers
    )
    price = F.when(F.col("price") > 0, F.col("price"))
    per_100g = safe_divide(price * 100, F.col("offer_grams"), AMOUNT_TYPE).alias(
        "price_per_100g"
    )
    return joined.select("offer_id", "offer_grams", per_100g, _comparable_price(price))


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes, keeping the latest per product and competitor.

    Used to merge :func:`get_latest_competitor_quotes` results from multiple batches.
    """
    return keep_first(quotes, ["product_id", "competitor"], *_newest_first())


def get_latest_competitor_quotes(offers: DataFrame, price_list: DataFrame) -> DataFrame:
    """Return the latest regular, comparable price per catalogue product and competitor.

    Promotions and offers without a comparable price are ignored, even if they are more recent.
    """
    mapped = _with_offer_grams(
        filter_regular_offers(offers).filter(F.isnotnull("product_id"))
    )
    pack_weights = _catalogue_pack_weights(price_list)
    joined = salted_lookup(
        mapped, pack_weights, ["product_id"], "offer_id", "inner", probe=offers
    )
    normalized = joined.select(*_QUOTE_COLUMNS, _comparable_price(F.col("price")))
    # Sort null prices last instead of filtering first, so each title's weight is parsed only once.
    is_incomparable = F.isnull("comparable_price")
    latest = keep_first(
        normalized, ["product_id", "competitor"], is_incomparable, *_newest_first()
    )
    return latest.filter(~is_incomparable)


def with_matched_offers(offers: DataFrame, matches: DataFrame) -> DataFrame:
    """Union manually mapped offers with unmapped offers joined to their products in ``matches``.

    Only a listing's latest regular offer can become a quote, so unmapped offers are deduplicated
    before the join fans them out to multiple products.
    """
    unmapped = (
        filter_regular_offers(offers).filter(F.isnull("product_id")).drop("product_id")
    )
    latest = keep_first(unmapped, LISTING_KEY, *_newest_first())
    matched = lookup(
        matches.select(*LISTING_KEY, "product_id"), latest, LISTING_KEY, "inner"
    )
    return offers.filter(F.isnotnull("product_id")).unionByName(matched)


def competitor_average(quotes: DataFrame) -> DataFrame:
    """Return the count, minimum, maximum and mean of each product's quotes."""
    return quotes.groupBy("product_id").agg(
        F.count("*").alias("quote_count"),
        F.min("comparable_price").alias("lowest_quote"),
        F.max("comparable_price").alias("highest_quote"),
        safe_divide(F.sum("comparable_price"), F.count("*"), AMOUNT_TYPE).alias(
            "competitor_avg"
        ),
    )


def compute_price_gaps(
    price_list: DataFrame, quotes: DataFrame, policy: PricingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compare our prices with each competitor's by category. A price index of 100 means parity."""
    our_price = F.col("price")
    competitor_price = F.col("comparable_price")
    joined = lookup(quotes, price_list.filter(our_price > 0), ["product_id"], "inner")
    return joined.groupBy("category", "competitor").agg(
        F.count("*").alias("products_compared"),
        F.count_if(policy.is_overpriced(our_price, competitor_price)).alias(
            "overpriced"
        ),
        F.count_if(policy.is_underpriced(our_price, competitor_price)).alias(
            "underpriced"
        ),
        percent(F.sum(our_price), F.sum(competitor_price)).alias("price_index"),
    )


def daily_prices(offers: DataFrame) -> DataFrame:
    """Return the latest regular offer per listing and observation date."""
    valid_offers = (
        filter_regular_offers(offers).filter(F.isnotnull("title")).drop("loaded_on")
    )
    return keep_first(valid_offers, [*LISTING_KEY, "observed_on"], F.desc("offer_id"))


def detect_sharp_price_cuts(
    daily_offers: DataFrame, policy: PricingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return :func:`daily_prices` rows whose drop from the listing's previous price needs review.

    Each listing's window partition has at most one row per day.
    """
    listing_window = Window.partitionBy(LISTING_KEY).orderBy("observed_on")
    price = F.col("price")
    previous_price = F.col("previous_price")
    with_previous = daily_offers.select(
        "offer_id",
        *LISTING_KEY,
        "product_id",
        "observed_on",
        "price",
        F.lag("observed_on").over(listing_window).alias("previous_observed_on"),
        F.lag("price").over(listing_window).alias("previous_price"),
    )
    price_cuts = with_previous.filter(
        price < previous_price * (1 - policy.price_war_drop)
    )
    return price_cuts.withColumn(
        "drop_pct", percent(previous_price - price, previous_price)
    )


def quarantine_reason() -> Column:
    """Return an offer's quarantine reason, or null. A null price is valid and means "no quote"."""
    has_blank_title = F.isnull("title") | (F.trim("title") == "")
    return F.when(has_blank_title, "blank_title").when(
        F.col("price") <= 0, "price_not_positive"
    )


def summarize_weekly_ingestion(history: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Count accepted and quarantined offers per competitor and week.

    Also counts missing prices and promotions among the accepted offers.
    """
    is_accepted = F.isnull("reason")
    return (
        history.unionByName(quarantine, allowMissingColumns=True)
        .groupBy("competitor", "week_start")
        .agg(
            F.count_if(is_accepted).alias("accepted"),
            F.count("reason").alias("quarantined"),
            F.count_if(is_accepted & F.isnull("price")).alias("missing_price"),
            F.count_if(is_accepted & F.col("is_promo")).alias("promotions"),
        )
    )
