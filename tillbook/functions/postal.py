"""Normalization of postal codes that were entered manually or stored as floats."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.text import strip


def clean_postal_code(raw: Column) -> Column:
    """Remove a float's trailing ".0", trim whitespace, then remove all spaces and hyphens.

    Null becomes an empty string.
    """
    text = F.regexp_replace(F.coalesce(raw.cast("string"), F.lit("")), r"\.0\z", "")
    return F.translate(strip(text), " -", "")


def is_valid_postal_code(code: Column) -> Column:
    """Check whether a cleaned code consists of three to five ASCII digits."""
    return code.rlike(r"\A[0-9]{3,5}\z")


def is_missing_leading_zero(code: Column, country: Column) -> Column:
    """Check whether a valid code is Slovak and has four digits instead of the required five."""
    return (country == "SK") & (F.length(code) == 4)


def restore_leading_zero(code: Column, country: Column) -> Column:
    """Restore a leading zero lost in a float conversion, so the code matches postal directories."""
    return F.when(
        is_missing_leading_zero(code, country), F.lpad(code, 5, "0")
    ).otherwise(code)
