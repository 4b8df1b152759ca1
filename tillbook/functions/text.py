"""Whitespace trimming, pack weight extraction and tokenization of free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

GRAMS_TYPE = DecimalType(18, 3)

_TRIM_PATTERN = r"(?U)\A\s+|(?<!\s)\s++\z"
_LETTER_OR_DIGIT = r"[\p{L}\p{Nd}]"

# A pack weight such as "500g", "1,5 kg" or "~300G" that is not part of a longer word. Placing the
# lookbehind after the first digit lets the regex engine skip non-digit characters quickly.
_FIRST_DIGIT = rf"[0-9](?<!{_LETTER_OR_DIGIT}.)"
_WEIGHT_PATTERN = (
    rf"{_FIRST_DIGIT}[0-9]*+(?:[.,][0-9]++)? *+[kK]?[gG](?!{_LETTER_OR_DIGIT})"
)


def strip(text: Column) -> Column:
    """Trim surrounding Unicode whitespace. ``trim`` would leave tabs and non-breaking spaces."""
    return F.regexp_replace(text, _TRIM_PATTERN, "")


def pack_grams(title: Column) -> Column:
    """Extract the last weight in ``title``, in grams; null if it is missing, zero or overflows."""
    weight = F.try_element_at(
        F.regexp_extract_all(title, F.lit(_WEIGHT_PATTERN), 0), F.lit(-1)
    )
    # "1,5 KG" becomes "1.5k" and then "1.5e3", so that one cast both scales and rounds it.
    grams_str = F.replace(F.translate(weight, ",K gG", ".k"), F.lit("k"), F.lit("e3"))
    return F.nullif(grams_str.try_cast(GRAMS_TYPE), F.lit(0))


def words(title: Column) -> Column:
    """Tokenize ``title`` into lowercase words, preserving order and excluding pack weights."""
    text = F.lower(F.regexp_replace(title, _WEIGHT_PATTERN, " "))
    return F.regexp_extract_all(text, F.lit(f"{_LETTER_OR_DIGIT}+"), 0)


def word_set(title: Column) -> Column:
    """Return the distinct :func:`words` of ``title`` as a sorted array."""
    return F.sort_array(F.array_distinct(words(title)))
