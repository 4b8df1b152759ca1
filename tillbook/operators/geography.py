"""Geocode each distinct postal code once and join the results back to the orders."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillbook.functions.money import parse_number
from tillbook.functions.postal import (
    clean_postal_code,
    is_valid_postal_code,
    restore_leading_zero,
)
from tillbook.functions.text import strip
from tillbook.operators.dedup import keep_first
from tillbook.operators.joins import null_safe_semi_join, lookup, salted_lookup

POSTAL_KEY = ["postal_code", "country_code"]
LOOKUP_KEY = ["postal_code_clean", "country_code"]
PLACE_COLUMNS = ["city", "region", "latitude", "longitude"]

# Values of the ``source`` column: offline gazetteer, geocoding service, or no match.
SOURCE_GAZETTEER = "pgeocode"
SOURCE_GEOCODER = "nominatim"
SOURCE_NOT_FOUND = "not_found"

# Countries for which the offline gazetteer is trusted.
OFFLINE_COUNTRIES = ("HU",)

# Response address fields that may hold the city name, in priority order.
_SETTLEMENT_FIELDS = ("city", "town", "village", "municipality")
_ADDRESS_FIELDS_DDL = ", ".join(
    f"{name}: string" for name in (*_SETTLEMENT_FIELDS, "state")
)
_GEOCODER_RESULT_SCHEMA = f"lat string, lon string, display_name string, address struct<{_ADDRESS_FIELDS_DDL}>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_coordinate(text: Column) -> Column:
    degrees = parse_number(text, DoubleType())
    return F.when(F.abs(degrees) < float("inf"), degrees)


def parse_geocoder_responses(responses: DataFrame) -> DataFrame:
    """Replace each response's JSON ``body`` with its first result's place columns and a source.

    Malformed or empty responses, and those without a name or coordinates, yield nulls and
    ``not_found``.
    """
    # Spark ignores trailing content after a JSON value. To detect it, parse the body wrapped in an
    # object and again in an array, since no trailing content is valid in both.
    wrapped = F.concat(F.lit('{"results":'), "body", F.lit(',"whole":true}'))
    envelope = F.from_json(
        wrapped, "results array<string>, whole boolean", _STRICT_JSON_OPTIONS
    )
    as_array = F.from_json(
        F.concat(F.lit("["), "body", F.lit("]")), "array<string>", _STRICT_JSON_OPTIONS
    )
    is_single_value = F.col("_envelope.whole") & (F.size(as_array) == 1)
    is_valid = is_single_value & F.col("body").rlike(r"\A\s*\[\s*\{")
    first_result = F.when(is_valid, F.get("_envelope.results", 0))

    result = F.col("_result")
    settlements = [
        F.nullif(result["address"][name], F.lit("")) for name in _SETTLEMENT_FIELDS
    ]
    fallback_city = strip(F.substring_index(result["display_name"], ",", 1))
    place_exprs = {
        "city": F.coalesce(*settlements, fallback_city),
        "region": F.coalesce(result["address"]["state"], F.lit("")),
        "latitude": _parse_coordinate(result["lat"]),
        "longitude": _parse_coordinate(result["lon"]),
    }
    is_found = F.isnotnull("city") & F.isnotnull("latitude") & F.isnotnull("longitude")
    return (
        responses.withColumn("_envelope", envelope)
        .withColumn(
            "_result",
            F.from_json(first_result, _GEOCODER_RESULT_SCHEMA, _STRICT_JSON_OPTIONS),
        )
        .withColumns(place_exprs)
        .select(
            *(name for name in responses.columns if name != "body"),
            *(F.when(is_found, F.col(name)).alias(name) for name in PLACE_COLUMNS),
            F.when(is_found, SOURCE_GEOCODER)
            .otherwise(SOURCE_NOT_FOUND)
            .alias("source"),
        )
    )


def get_gazetteer_places(
    gazetteer: DataFrame, countries: Sequence[str] = OFFLINE_COUNTRIES
) -> DataFrame:
    """Return the gazetteer entries for ``countries`` that have a place name."""
    named = gazetteer.filter(
        F.col("country_code").isin(*countries) & F.isnotnull("place_name")
    )
    places = named.withColumnsRenamed({"place_name": "city", "state_name": "region"})
    return places.withColumn("source", F.lit(SOURCE_GAZETTEER))


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response body for each postal code, even if an older one was better."""
    return keep_first(responses, POSTAL_KEY, F.desc("reply_id")).select(
        *POSTAL_KEY, "body"
    )


@dataclass(frozen=True)
class PostalDirectory:
    """Postal code lookup using an offline gazetteer, with cached geocoder responses as fallback."""

    gazetteer: DataFrame
    replies: DataFrame
    offline_countries: Sequence[str] = OFFLINE_COUNTRIES

    def limited_to(self, codes: DataFrame) -> Self:
        """Return a copy filtered to ``codes``, to avoid parsing unrelated responses."""
        gazetteer, responses = (
            null_safe_semi_join(df, codes, POSTAL_KEY)
            for df in (self.gazetteer, self.replies)
        )
        return replace(self, gazetteer=gazetteer, replies=responses)

    def places(self) -> DataFrame:
        """Return one place and source per code: the first gazetteer entry, else the latest response."""
        offline_places = get_gazetteer_places(self.gazetteer, self.offline_countries)
        candidates = offline_places.unionByName(
            parse_geocoder_responses(self.replies), allowMissingColumns=True
        )
        best = keep_first(
            candidates, POSTAL_KEY, F.asc_nulls_last("place_id"), F.desc("reply_id")
        )
        return best.select(*POSTAL_KEY, *PLACE_COLUMNS, "source")

    def resolve(self, codes: DataFrame) -> DataFrame:
        """Add place and source by ``postal_code`` and ``country_code``, keeping unmatched rows."""
        return lookup(codes, self.places(), POSTAL_KEY).fillna(
            {"source": SOURCE_NOT_FOUND}
        )


def with_clean_postal_code(df: DataFrame) -> DataFrame:
    """Add ``postal_code_clean`` and ``postal_code_valid``, derived from the raw ``postal_code``."""
    cleaned = df.withColumn(
        "postal_code_clean", clean_postal_code(F.col("postal_code"))
    )
    return cleaned.withColumn(
        "postal_code_valid", is_valid_postal_code(F.col("postal_code_clean"))
    )


def _has_valid_lookup_key() -> Column:
    """Check that the cleaned postal code is valid and the country is not null."""
    return F.col("postal_code_valid") & F.isnotnull("country_code")


def directory_postal_code() -> Column:
    """Return the cleaned postal code in directory format, with any leading zero restored."""
    return restore_leading_zero(F.col("postal_code_clean"), F.col("country_code"))


def with_directory_postal_code(df: DataFrame) -> DataFrame:
    """Keep rows with a valid lookup key and convert ``postal_code`` to directory format."""
    # Drop invalid rows by exploding a null. A filter would be pushed down and repeat the cleaning.
    code = F.explode(F.when(_has_valid_lookup_key(), F.array(directory_postal_code())))
    return with_clean_postal_code(df).withColumn("postal_code", code)


def postal_keys(df: DataFrame) -> DataFrame:
    """Return the distinct valid lookup keys, each with the ``postal_code`` to query."""
    return with_directory_postal_code(df).select(*LOOKUP_KEY, "postal_code").distinct()


def build_lookup_table(keys: DataFrame, directory: PostalDirectory) -> DataFrame:
    """Resolve :func:`postal_keys` into a reusable table with one row per key, matched or not."""
    return directory.resolve(keys).select(*LOOKUP_KEY, *PLACE_COLUMNS, "source")


def enrich_orders(orders: DataFrame, places: DataFrame) -> DataFrame:
    """Add the cleaned postal code and its place columns from :meth:`PostalDirectory.places`.

    The row count is preserved. Orders with an invalid code or no country get a null ``source``.
    """
    cleaned = with_clean_postal_code(orders)
    keyed_orders = cleaned.withColumn(
        "_code", F.when(_has_valid_lookup_key(), directory_postal_code())
    )
    keyed_places = places.withColumnRenamed("postal_code", "_code")
    enriched = salted_lookup(
        keyed_orders, keyed_places, ["_code", "country_code"], "row_no"
    )
    source = F.when(F.isnotnull("_code"), F.coalesce("source", F.lit(SOURCE_NOT_FOUND)))
    return enriched.select(*cleaned.columns, *PLACE_COLUMNS, source.alias("source"))
