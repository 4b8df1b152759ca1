"""DuckDB SQL fragments shared by the ``*_sql`` modules. Executed only in tests."""


def divide(dividend: str, divisor: str, scale: int = 2, precision: int = 18) -> str:
    """Divide exactly, rounding half away from zero. DuckDB would divide decimals as doubles."""
    numerator, denominator = (
        f"(({operand})::DECIMAL(32,4) * 10000)::HUGEINT"
        for operand in (dividend, divisor)
    )
    magnitude = f"(2 * abs({numerator}) * {10**scale} + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    unscaled_value = (
        f"(sign({numerator}) * sign({denominator}) * ({magnitude}))::DECIMAL(32,0)"
    )
    return f"try_cast({unscaled_value} * {10**-scale:.{scale}f} AS DECIMAL({precision},{scale}))"


def percent(part: str, total: str, scale: int = 2, precision: int = 18) -> str:
    """Compute ``part`` as a percentage of ``total`` using exact arithmetic."""
    return divide(f"100 * ({part})::DECIMAL(28,4)", total, scale, precision)


def number(text: str, default: int, scale: int = 4) -> str:
    """Parse a string as a decimal, falling back to ``default``."""
    return f"""coalesce(
        CASE WHEN regexp_full_match({text}, ' *[-+]?(\\d+\\.?\\d*|\\.\\d+)([eE][-+]?\\d+)? *')
             THEN try_cast({text} AS DECIMAL(18,{scale})) END,
        {default})::DECIMAL(18,{scale})"""


def multiply(left: str, right: str, scale: int = 4) -> str:
    """Multiply and round to ``scale`` decimal places, returning null on overflow."""
    return f"try_cast(({left})::DECIMAL(20,4) * ({right}) AS DECIMAL(18,{scale}))"


def moment(text: str) -> str:
    """Parse a full date and time as a timestamp, returning null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%'
                    THEN try_cast({text} AS TIMESTAMP) END"""


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    whitespace = r"[\pZ\t-\r\x85]"
    return f"regexp_replace({text}, '^{whitespace}+|{whitespace}+$', '', 'g')"


def clean_postal_code_sql(raw_code: str) -> str:
    """Remove a trailing ``.0``, outer whitespace, spaces and hyphens from a postal code."""
    without_float_suffix = rf"regexp_replace(coalesce({raw_code}, ''), '\.0$', '')"
    return f"regexp_replace({strip_whitespace(without_float_suffix)}, '[ -]', '', 'g')"


def pad_postal_code_sql(code: str) -> str:
    """Restore the leading zero of a cleaned four-character Slovak postal code."""
    return f"if(country_code = 'SK' AND length({code}) = 4, '0' || {code}, {code})"


def as_loaded_before(cutoff_date: str, tables: list[str], query: str) -> str:
    """Wrap ``query`` to read only the rows of ``tables`` loaded before ``cutoff_date``."""
    load_date_columns = {"geocoder_replies": "fetched_on"}
    ctes = ", ".join(
        f"{name} AS (FROM main.{name} WHERE {load_date_columns.get(name, 'loaded_on')} < DATE '{cutoff_date}')"
        for name in tables
    )
    return f"WITH {ctes} FROM ({query})"
