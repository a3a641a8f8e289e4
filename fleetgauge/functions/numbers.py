"""Column expressions for parsing, dividing and formatting numbers from untrusted input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def to_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null."""
    return F.abs(value) < float("inf")


def parse_integer(text: Column | str) -> Column:
    """Parse a 64-bit integer. Returns null for invalid input."""
    text = to_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column | str) -> Column:
    """Parse a decimal string as a double, or null if invalid. Unlike a cast, rejects ``NaN``, ``1d`` and padding."""
    text = to_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return F.call_function("div", to_column(dividend), F.lit(divisor))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(value), F.lit(0))


def round_to_tenth(value: Column) -> Column:
    """Round half up to one decimal place. The epsilon stops floating-point error from rounding a tie down."""
    return F.floor(value * 10 + 0.500001) / 10


def format_double(value: Column) -> Column:
    """Format a double as the shortest string that round-trips, e.g. ``3.0``, ``1.5E7`` or ``NaN``.

    Before Java 19, casting emits extra digits for some very large and very small numbers, so those are reformatted
    at lower precisions.
    """
    cast_str = value.cast("string")
    candidates = [
        F.format_string(f"%.{precision}E", value) for precision in (14, 15, 16)
    ]
    shortest = F.coalesce(
        *[
            F.when(candidate.try_cast("double") == value, candidate)
            for candidate in candidates
        ]
    )
    normalized = F.regexp_replace(shortest, r"(\.[0-9]+?)0*E\+?(-?)0*", "$1E$2")
    return F.when(
        cast_str.contains("E") & (F.length(cast_str) > 18),
        F.coalesce(normalized, cast_str),
    ).otherwise(cast_str)


def format_as_integer(value: Column) -> Column:
    """Truncate a double toward zero and format it as an integer. NaN and infinities are formatted by name."""
    big_decimal_str = F.reflect(F.lit("scala.math.BigDecimal"), F.lit("exact"), value)
    bigint_case = F.when(F.abs(value) < 2.0**63, value.cast("bigint").cast("string"))
    return bigint_case.when(is_finite(value), big_decimal_str).otherwise(
        value.cast("string")
    )
