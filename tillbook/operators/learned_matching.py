"""Match competitor listings to our products with a model trained on manually labelled offers.

Titles are spell-corrected against the catalogue, and out-of-vocabulary words are dropped. An exact
similarity search, the same for any catalogue size, then selects the most similar products in each
price level as candidates. Ties keep the lowest product id and the closest price. A logistic
regression trained on earlier labelled listings scores candidates by text similarity, pack weight
and price, and the highest score is the match. A listing is treated as a product we do not sell if
all its candidates have less text overlap than nearly all true matches.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.text import pack_grams, words
from tillbook.operators.dedup import keep_first
from tillbook.operators.edit_distance import MAX_EDITS, join_within_two_edits
from tillbook.operators.joins import null_safe_anti_join, lookup, prevent_broadcast
from tillbook.operators.offers import LISTING_KEY
from tillbook.operators.word_overlap import (
    most_similar,
    join_on_rare_words,
    with_families,
)
from tillbook.sources.scratch import materialize, materialize_all

log = logging.getLogger(__name__)

# Minimum fraction of words a candidate must share with its listing. Pack weight counts as one word.
MIN_SIMILARITY = 0.5

# Ratio between consecutive price levels. The full price range spans about 240 levels.
_PRICE_STEP = 1.1

# For training, features are quantized to this many steps between 0 and 1.
_STEPS = 50

_PAIR = ["listing_id", "product_id"]


@dataclass(frozen=True)
class MatchModel:
    """Logistic regression coefficients and the minimum text overlap required for a match."""

    intercept: float
    weights: dict[str, float]
    min_overlap: float

    def score(self) -> Column:
        """Return the predicted match probability for a row of features."""
        logit = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            self.intercept,
        )
        return 1 / (1 + F.exp(-logit))


# Fallback until labels exist: rewards text similarity and penalises pack or price differences.
UNTRAINED = MatchModel(
    intercept=-6.0,
    weights={
        "overlap": 3.0,
        "best_wording": 5.0,
        "other_pack": -2.0,
        "price_gap": -2.0,
    },
    min_overlap=0.6,
)
FEATURES = list(UNTRAINED.weights)


def label_listings(
    offers: DataFrame, price_list: DataFrame, test_from: date
) -> DataFrame:
    """Return one row per listing with its latest label, ``split`` and latest regular price.

    Labelled listings first seen before ``test_from`` are for training; later ones are held out.
    """
    price_observation = F.struct(
        ~F.col("is_promo").eqNullSafe(True), "offer_id", "price"
    )
    mappings = (
        offers.filter(F.isnotnull("title"))
        .groupBy(*LISTING_KEY, "product_id")
        .agg(
            F.max("offer_id").alias("last_offer"),
            F.max(F.when(F.col("price") > 0, price_observation)).alias("reading"),
            F.min("observed_on").alias("first_seen"),
        )
    )
    catalogue_ids = price_list.select("product_id", F.lit(True).alias("is_ours"))
    label = F.max_by("product_id", F.when(F.col("is_ours"), F.col("last_offer")))
    listings = (
        lookup(mappings, catalogue_ids, ["product_id"])
        .groupBy(LISTING_KEY)
        .agg(
            label.alias("label_product_id"),
            F.max("reading")["price"].alias("price"),
            F.min("first_seen").alias("first_seen"),
        )
    )
    split = (
        F.when(F.isnull("label_product_id"), "unlabelled")
        .when(F.col("first_seen") < test_from, "train")
        .otherwise("test")
    )
    return listings.withColumn("split", split).drop("first_seen")


def _with_matching_attributes(df: DataFrame, text: str, grams: Column) -> DataFrame:
    """Add the columns used to find and compare candidates: words, trigrams, weight and price."""
    padded_text = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    trigrams = F.regexp_extract_all(padded_text, F.lit("(?=(.[^ ].))."))
    return df.withColumn("words", words(F.col(text))).withColumns(
        {
            "words": F.sort_array(F.array_distinct("words")),
            "trigrams": F.array_distinct(
                F.transform(trigrams, lambda trigram: F.hash(trigram))
            ),
            "grams": F.when(grams > 0, grams).cast("double"),
            "price": F.when(F.col("price") > 0, F.col("price")).cast("double"),
        }
    )


def _correct_spelling(listings: DataFrame, products: DataFrame) -> DataFrame:
    """Map each listing's ``words`` to catalogue words by exact match or smallest edit distance.

    The edit distance must be less than half the word's length. Ties go to the more frequent word.
    """

    def count_words(df: DataFrame) -> DataFrame:
        return df.select(F.explode("words").alias("text")).groupBy("text").count()

    product_vocab, listing_vocab = materialize_all(
        ours=count_words(products), theirs=count_words(listings)
    )
    unknown_words = null_safe_anti_join(
        listing_vocab.filter(F.length("text") > MAX_EDITS), product_vocab, ["text"]
    )
    fuzzy_matches = (
        join_within_two_edits(unknown_words, product_vocab)
        .filter(2 * F.col("edit_distance") < F.length("left_text"))
        .withColumnRenamed("right_text", "text")
    )
    with_counts = lookup(fuzzy_matches, product_vocab, ["text"])
    corrections = keep_first(
        with_counts, ["left_text"], "edit_distance", F.desc("count"), "text"
    )
    spellings = corrections.select("left_text", "text").union(
        product_vocab.select("text", "text")
    )
    listing_columns = ["listing_id", "grams", "price"]
    listing_words = listings.select(
        *listing_columns, F.explode("words").alias("left_text")
    )
    return (
        lookup(listing_words, spellings, ["left_text"])
        .groupBy(listing_columns)
        .agg(F.collect_set("text").alias("words"))
    )


def _with_pack_token(df: DataFrame) -> DataFrame:
    """Add a pack weight token to distinguish same-name products. Drop rows with no other words."""
    pack_token = F.concat(F.lit("#"), F.col("grams").cast("string"))
    non_empty = df.filter(F.size("words") > 0)
    return non_empty.withColumn(
        "words", F.sort_array(F.array_compact(F.array_append("words", pack_token)))
    )


def _tag_words_with_price_level(df: DataFrame) -> DataFrame:
    """Prefix each word with its row's price ``level`` so that only rows in the same level match."""
    tagged_words = F.transform(
        "words", lambda word: F.format_string("%d#%s", "level", word)
    )
    return df.filter(F.isnotnull("level")).withColumn("words", tagged_words)


def _best_products_per_family(asked: DataFrame, offered: DataFrame) -> DataFrame:
    """Return the products most similar to each listing family's ``words`` in every price level.

    Ties keep the lowest product id (``side`` 0), the cheapest (1) and the most expensive (-1). In
    the listings' own levels, one product is kept per price ``point``, along with the adjacent
    ``lower`` and ``higher`` price points.
    """
    price = F.col("price")
    side = F.col("side")
    similarity = F.col("similarity")
    asked = asked.select(F.col("family").alias("words"), "level").distinct()
    asked = asked.union(_tag_words_with_price_level(asked))

    families = offered.select(
        F.col("family").alias("words"), "level", "product_id", "price"
    )
    by_side = families.withColumn("side", F.explode(F.lit([-1, 0, 1])))
    price_points = _tag_words_with_price_level(families).withColumns(
        {"side": F.lit(1), "point": price}
    )
    item = F.struct((side * price).alias("rank"), "product_id")
    families = by_side.unionByName(price_points, allowMissingColumns=True).withColumn(
        "item", item
    )

    level_window = Window.partitionBy("words", "level")
    best_products = (
        most_similar(
            asked, families, ["level", "side", "point"], "item", MIN_SIMILARITY
        )
        .withColumn("highest", F.max(similarity).over(level_window))
        .filter(similarity == F.col("highest"))
        .select(
            "words",
            "level",
            "side",
            "point",
            "similarity",
            "item.product_id",
            F.lag("point").over(level_window.orderBy("point")).alias("lower"),
            F.lead("point").over(level_window.orderBy("point")).alias("higher"),
        )
    )
    enriched = lookup(
        best_products, offered.select("product_id", "ours"), ["product_id"], "inner"
    )
    return materialize(enriched, "best-of-families")


def _generate_family_candidates(asked: DataFrame, offered: DataFrame) -> DataFrame:
    """Pair each listing with its family's products that may have the lowest id or closest price.

    The closest is the cheapest in a higher price level, the most expensive in a lower level, and
    one of the two adjacent price points in the listing's own level.
    """
    price, side = F.col("theirs.price"), F.col("side")
    members = asked.select(
        "listing_id", "theirs", F.col("family").alias("words"), "level"
    )
    members = members.union(_tag_words_with_price_level(members)).withColumnRenamed(
        "level", "own_level"
    )
    is_relevant_side = (side == 0) | (
        side == F.signum(F.col("level") - F.col("own_level"))
    )
    has_closer_point = (price <= F.col("lower")) | (price >= F.col("higher"))
    is_candidate = F.when(F.isnull("point"), is_relevant_side).otherwise(
        ~has_closer_point.eqNullSafe(True)
    )
    best_products = prevent_broadcast(_best_products_per_family(asked, offered))
    return lookup(members, best_products, ["words"], "inner").filter(is_candidate)


def _compute_pair_metrics(pairs: DataFrame) -> DataFrame:
    """Reduce each pair's trigrams, weights and prices to scalar metrics before the shuffle."""
    product, listing = F.col("ours"), F.col("theirs")
    pack_adjusted_price = listing["price"] * F.coalesce(
        product["grams"] / listing["grams"], F.lit(1.0)
    )
    price_gap = F.coalesce(
        F.abs(F.log(pack_adjusted_price / product["price"])), F.lit(0.25)
    )
    return pairs.select(
        *_PAIR,
        "level",
        "similarity",
        F.abs(F.log(listing["price"] / product["price"])).alias("distance"),
        F.size(F.array_intersect("ours.trigrams", "theirs.trigrams")).alias("shared"),
        F.least(F.size("ours.trigrams"), F.size("theirs.trigrams")).alias("shorter"),
        F.when(product["grams"] != listing["grams"], 1.0)
        .otherwise(0.0)
        .alias("other_pack"),
        F.least(price_gap, F.lit(1.0)).alias("price_gap"),
        (listing["label"] == F.col("product_id")).cast("double").alias("is_match"),
    )


def _candidates(listings: DataFrame, products: DataFrame) -> DataFrame:
    """Return candidate listing-product pairs with metrics from :func:`_compute_pair_metrics`.

    Among the most similar products in each price level, keep the lowest id and the closest price.
    Listings that differ only in rare words, such as brands, share one search on their common words.
    """
    level = F.floor(F.log(_PRICE_STEP, F.col("price"))).alias("level")
    attributes = ["trigrams", "grams", "price"]
    label = F.when(F.col("split") == "train", F.col("label_product_id")).alias("label")
    listing_attributes = listings.select(
        "listing_id", F.struct(*attributes, label).alias("theirs")
    )
    queries = _with_pack_token(_correct_spelling(listings, products))
    queries = materialize(queries.select("listing_id", "words", level), "corrected")
    catalogue = _with_pack_token(products).select(
        "product_id", "words", "price", level, F.struct(attributes).alias("ours")
    )
    queries, catalogue = with_families(
        queries.join(listing_attributes, "listing_id"),
        "listing_id",
        catalogue,
        "product_id",
    )
    rare_word_pairs = join_on_rare_words(
        queries.drop("level"), catalogue, MIN_SIMILARITY
    )
    pairs = _compute_pair_metrics(rare_word_pairs).union(
        _compute_pair_metrics(_generate_family_candidates(queries, catalogue))
    )

    def is_top_ranked(*tiebreakers: str) -> Column:
        level_window = Window.partitionBy("listing_id", "level")
        return (
            F.row_number().over(
                level_window.orderBy(F.desc("similarity"), *tiebreakers)
            )
            == 1
        )

    is_selected = is_top_ranked("product_id") | is_top_ranked("distance", "product_id")
    ranked = pairs.repartition("listing_id").withColumn("chosen", is_selected)
    return (
        ranked.filter("chosen")
        .drop("chosen", "level", "similarity", "distance")
        .distinct()
    )


def _build_features(pairs: DataFrame) -> DataFrame:
    """Return :data:`FEATURES` for each pair, all between 0 and 1, with labels for training pairs.

    ``overlap`` is the fraction of the shorter text's trigrams found in the other, which tolerates
    typos and added or dropped words. ``best_wording`` flags the candidates that share the most
    trigrams with their listing.
    """
    shared_count = F.col("shared")
    max_shared_count = F.max(shared_count).over(Window.partitionBy("listing_id"))
    text_features = {
        "overlap": shared_count / F.col("shorter"),
        "best_wording": (shared_count == max_shared_count).cast("double"),
    }
    return pairs.withColumns(text_features).select(*_PAIR, *FEATURES, "is_match")


def fit(features: DataFrame, overlap_quantile: float) -> MatchModel:
    """Train on the labelled pairs. If either class is missing, warn and return UNTRAINED.

    Pairs are first aggregated by their quantized features. This leaves at most about 20,000
    weighted rows at any scale, and fitting them in a fixed order makes the model reproducible.
    """
    quantized = [
        (F.round(F.col(name) * _STEPS) / _STEPS).alias(name) for name in FEATURES
    ]
    counts = (
        features.filter(F.isnotnull("is_match")).groupBy(*quantized, "is_match").count()
    )
    training_data = materialize(counts, "training-cells").coalesce(1)
    training_data = training_data.sortWithinPartitions(*FEATURES, "is_match")

    match_overlap = F.when(F.col("is_match") == 1, F.col("overlap"))
    num_classes, overlap_threshold = training_data.agg(
        F.count_distinct("is_match"),
        F.percentile(match_overlap, overlap_quantile, F.col("count")),
    ).first()
    if num_classes < 2:
        log.warning(
            "the labels hold no matches or no mismatches: using hand-set weights"
        )
        return UNTRAINED
    examples = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        training_data
    )
    estimator = LogisticRegression(
        labelCol="is_match", weightCol="count", regParam=1e-4, tol=1e-4
    )
    model = estimator.fit(examples)
    weights = dict(zip(FEATURES, map(float, model.coefficients)))
    return MatchModel(
        model.intercept, weights, min_overlap=overlap_threshold - 0.5 / _STEPS
    )


def learned_product_match(
    offers: DataFrame,
    price_list: DataFrame,
    test_from: date,
    overlap_quantile: float = 0.01,
) -> DataFrame:
    """Return each listing's predicted product (null if unmatched) with its label and split.

    ``overlap_quantile`` is the fraction of true matches, those with the lowest text overlap, that
    is rejected in order to detect products we do not sell. At 0, no training match is rejected.
    """
    listing_id = F.unhex(F.md5(F.to_json(F.struct(LISTING_KEY))))
    labelled = label_listings(offers, price_list, test_from).withColumn(
        "listing_id", listing_id
    )
    listings, products = materialize_all(
        listings=_with_matching_attributes(
            labelled, "title", pack_grams(F.col("title"))
        ),
        products=_with_matching_attributes(price_list, "name", F.col("pack_grams")),
    )
    features = materialize(_build_features(_candidates(listings, products)), "features")

    model = fit(features, overlap_quantile)
    eligible = features.filter(F.col("overlap") >= model.min_overlap)
    scored = eligible.withColumn("score", model.score())
    best_matches = keep_first(
        scored, ["listing_id"], F.desc("score"), "product_id"
    ).select("listing_id", F.col("product_id").alias("predicted_product_id"), "score")
    return listings.join(best_matches, "listing_id", "left").select(
        *LISTING_KEY, "split", "label_product_id", "predicted_product_id", "score"
    )
