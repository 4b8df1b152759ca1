"""Exact decimal arithmetic. Ties round away from zero (HALF_UP), and overflow returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

AMOUNT_TYPE = DecimalType(18, 4)
CENTS_TYPE = DecimalType(18, 2)
RATE_TYPE = DecimalType(18, 8)

# A number with "." as decimal separator and optional sign, exponent and surrounding spaces. Spark's
# cast is more lenient: it accepts non-ASCII digits and, for doubles, "NaN", "Infinity" and "1d".
_MANTISSA_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_NUMBER_PATTERN = rf"{_MANTISSA_PATTERN}([eE][+-]?0*[0-9]{{1,4}})? *\z"

# Longer exponents are cast via double, giving 0 or infinity. A decimal cast would expand all zeros.
_EXTREME_NUMBER_PATTERN = rf"{_MANTISSA_PATTERN}[eE][+-]?[0-9]+ *\z"

# Spark rounds the quotient of two operands of this type to six decimal places.
_OPERAND_TYPE = DecimalType(38, 8)
_QUOTIENT_SCALE = 6


def parse_number(text: Column, dtype: DataType = AMOUNT_TYPE) -> Column:
    """Parse a numeric string as ``dtype``; return null on invalid input or overflow."""
    approximate = text.try_cast("double").try_cast(dtype)
    exact = F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(dtype))
    return exact.when(text.rlike(_EXTREME_NUMBER_PATTERN), approximate)


def parse_decimal_or_default(
    text: Column, default: int, dtype: DecimalType = AMOUNT_TYPE
) -> Column:
    """Parse a numeric string as ``dtype``, using ``default`` for null or invalid values."""
    return F.coalesce(parse_number(text, dtype), F.lit(default).cast(dtype))


def safe_divide(
    dividend: Column, divisor: Column, dtype: DecimalType = CENTS_TYPE
) -> Column:
    """Divide and round once, to at most four decimal places; return null if ``divisor`` is zero.

    ``round(a / b, 2)`` rounds twice, first to six places, and so turns 0.1249996 into 0.13.
    Scaling the quotient so that its last required digit is in the sixth place avoids this.
    """
    scale_factor = 10 ** (_QUOTIENT_SCALE - dtype.scale)
    scaled = F.try_divide(
        dividend.cast(_OPERAND_TYPE), divisor.cast(_OPERAND_TYPE) * scale_factor
    )
    return (scaled * scale_factor).try_cast(dtype)


def percent(part: Column, total: Column, dtype: DecimalType = CENTS_TYPE) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return safe_divide(part * 100, total, dtype)


def margin_pct(revenue: Column, cost: Column) -> Column:
    """Return the margin as a percentage of revenue, or null if revenue is zero."""
    return percent(revenue - cost, revenue)


def coalesce_zero(value: Column, dtype: DecimalType = AMOUNT_TYPE) -> Column:
    """Replace null (e.g. from an empty sum) with 0 and round to ``dtype``."""
    return F.zeroifnull(value).try_cast(dtype)
