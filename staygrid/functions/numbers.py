"""Parsing, cleaning and converting numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, try_divide, when

# Magnitudes below this tolerance are floating-point error and are treated as zero.
EPSILON = 1e-9

_STRICT_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]*+)?\z"
_LENIENT_NUMBER_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)


def parse_numeric(text: Column, strict: bool = False) -> Column:
    """Parse a string as a double, returning null if it is not numeric.

    Strict mode accepts an optional minus sign, digits and an optional fraction: '12.' but not '.5'.
    Lenient mode also accepts surrounding whitespace, a plus sign, a bare fraction and an exponent.
    A plain cast is too permissive because it also accepts 'NaN', 'Infinity' and '1d'.
    """
    return when(
        text.rlike(_STRICT_NUMBER_PATTERN if strict else _LENIENT_NUMBER_PATTERN),
        text.try_cast("double"),
    )


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return nanvl(value, lit(None))


def flush_to_zero(value: Column) -> Column:
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def round_mean(mean: Column | str, decimals: int) -> Column:
    """Round half away from zero, allowing for floating-point error from summation order."""
    return F.round(F.round(mean, 9), decimals)


def convert_units(amount: Column, unit: Column, factors: dict[str, float]) -> Column:
    """Multiply the amount by its unit's conversion factor, returning null for unknown units."""
    return coalesce(
        *(when(unit == name, amount * factor) for name, factor in factors.items())
    )


def as_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, or null if the denominator is 0."""
    return try_divide(100.0 * numerator, denominator)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
