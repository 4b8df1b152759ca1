"""Match competitor titles and unit prices to catalogue products."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import CENTS_TYPE
from tillbook.functions.text import pack_grams, word_set, words
from tillbook.operators.dedup import keep_first
from tillbook.operators.edit_distance import join_within_two_edits
from tillbook.operators.joins import lookup
from tillbook.operators.offers import LISTING_KEY
from tillbook.operators.word_overlap import most_similar
from tillbook.sources.scratch import materialize_all

MIN_SIMILARITY = 0.65

# Catalogue prices have cent precision and are below 10**8 EUR. A width of 1,000 EUR gives at most
# 100,001 bands, each with at most 100,000 distinct prices.
_MAX_PRICE = 10**8
_PRICE_BAND_WIDTH_EUR = 1_000


def unmapped_listings(offers: DataFrame) -> DataFrame:
    """Return the distinct listings that have an offer not mapped to a catalogue product."""
    return (
        offers.filter(F.isnull("product_id") & F.isnotnull("title"))
        .select(LISTING_KEY)
        .distinct()
    )


def fuzzy_product_match(
    price_list: DataFrame, listings: DataFrame, threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Return each product's best listing per competitor that meets the similarity ``threshold``.

    Candidates are ranked by word overlap, then closest pack weight, then title. Similarity ignores
    case, word order and pack weights. A listing may match multiple products.
    """
    title = F.col("title")
    product_words = price_list.select(
        "product_id", "pack_grams", word_set(F.col("name")).alias("words")
    )
    listing_words = listings.withColumns(
        {"offer_grams": pack_grams(title), "words": word_set(title)}
    )
    best_per_pack = most_similar(
        product_words, listing_words, ["competitor", "offer_grams"], "title", threshold
    )
    weight_diff = F.abs(F.col("offer_grams") - F.col("pack_grams"))
    best_matches = keep_first(
        lookup(product_words, best_per_pack, ["words"], "inner"),
        ["product_id", "competitor"],
        F.desc("similarity"),
        weight_diff.asc_nulls_last(),
        "title",
    )
    return best_matches.select("product_id", *LISTING_KEY, "offer_grams", "similarity")


def misspelt_product_match(price_list: DataFrame, listings: DataFrame) -> DataFrame:
    """Return listing-product pairs whose normalized texts have an edit distance of 1 or 2.

    Normalization preserves word order.
    """

    def with_normalized_text(df: DataFrame, column: str) -> DataFrame:
        return df.withColumn(
            "text", F.nullif(F.array_join(words(F.col(column)), " "), F.lit(""))
        )

    product_texts, listing_texts = materialize_all(
        product_texts=with_normalized_text(
            price_list.select("product_id", "name"), "name"
        ),
        listing_texts=with_normalized_text(listings, "title"),
    )
    return (
        join_within_two_edits(listing_texts, product_texts)
        .join(listing_texts.withColumnRenamed("text", "left_text"), "left_text")
        .join(product_texts.withColumnRenamed("text", "right_text"), "right_text")
        .select(*LISTING_KEY, "product_id", "edit_distance")
    )


def _find_price_neighbours(price_points: DataFrame) -> DataFrame:
    """Find the nearest catalogue ``item`` at or below, and at or above, each distinct ``_point``.

    Points are sorted within price bands. Neighbours outside a band come from a summary with one
    row per band, so no single task sorts the whole catalogue.
    """
    banded = price_points.withColumn(
        "band", F.floor(F.col("_point") / _PRICE_BAND_WIDTH_EUR)
    )
    band_bounds = banded.groupBy("band").agg(
        F.min("item").alias("first"), F.max("item").alias("last")
    )
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    band_neighbours = band_bounds.select(
        "band",
        F.max("last").over(preceding_window.orderBy("band")).alias("before"),
        F.min("first").over(preceding_window.orderBy(F.desc("band"))).alias("after"),
    )
    band_window = Window.partitionBy("band").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return banded.join(band_neighbours, "band").select(
        "_point",
        F.coalesce(F.max("item").over(band_window.orderBy("_point")), "before").alias(
            "_below"
        ),
        F.coalesce(
            F.min("item").over(band_window.orderBy(F.desc("_point"))), "after"
        ).alias("_above"),
    )


def nearest_price_match(sales: DataFrame, price_list: DataFrame) -> DataFrame:
    """Match each row to the catalogue product whose price is closest to its ``avg_unit_price``.

    Ties are broken by the lowest ``product_id``. Adds ``product_id``, ``name``, ``price`` and
    ``price_gap``, all null if the row has no unit price or the catalogue has no positive price.
    """
    unit_price = F.col("avg_unit_price")
    clamped_price = F.least(F.greatest(unit_price, F.lit(0)), F.lit(_MAX_PRICE))
    keyed_sales = sales.withColumn(
        "_point", F.when(unit_price.isNotNull(), clamped_price).cast(CENTS_TYPE)
    )
    catalogue_points = price_list.filter(F.col("price") > 0).select(
        F.col("price").cast(CENTS_TYPE).alias("_point"),
        F.struct("price", "product_id", "name").alias("item"),
    )
    price_points = (
        catalogue_points.unionByName(
            keyed_sales.select("_point").dropna(), allowMissingColumns=True
        )
        .groupBy("_point")
        .agg(F.min("item").alias("item"))
    )
    candidates = [
        F.when(
            item.isNotNull(),
            F.struct(
                F.abs(item["price"] - unit_price)
                .try_cast(CENTS_TYPE)
                .alias("price_gap"),
                *(item[name].alias(name) for name in ("product_id", "name", "price")),
            ),
        )
        for item in (F.col("_below"), F.col("_above"))
    ]
    matched = lookup(
        keyed_sales, _find_price_neighbours(price_points), ["_point"]
    ).withColumn("_best", F.least(*candidates))
    return matched.select(
        *sales.columns,
        "_best.product_id",
        "_best.name",
        "_best.price",
        "_best.price_gap",
    )
