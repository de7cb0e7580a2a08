"""Column expressions for rounding and summing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# No double has a significant digit this far from the decimal point, on either side.
_MAX_ROUNDING_SCALE = 400

_MAX_EXACT_POWER_OF_TEN = 22


def round_to_bigint(column: str) -> Column:
    """Round a double to a bigint, with ties away from zero; a plain cast would truncate."""
    value = F.col(column)
    # Spark rounds via BigDecimal, so use a fast path for values that are already integral.
    return (
        F.when(value == F.rint(value), value)
        .otherwise(F.round(value))
        .try_cast("bigint")
    )


def round_to_places(value_column: str, places_column: str) -> Column:
    """Round a double's decimal form to a per-row number of places, with ties away from zero.

    Spark's `round` only takes a constant scale, and floating-point scaling by a power of ten would
    turn 1.005 into 100.49999. Near a tie, the decimal point is shifted in the string form instead.
    The value is unchanged if the number of places is null or exceeds its decimal digits.
    """
    value = F.col(value_column)
    places = F.col(places_column)
    multiplier = F.pow(F.lit(10.0), places)
    scaled = value * multiplier
    can_use_fast_path = (
        places.between(0, _MAX_EXACT_POWER_OF_TEN)
        & F.abs(scaled).between(1, 1e12)
        & (F.abs(scaled - F.rint(scaled)) < 0.499)
    )
    return F.when(can_use_fast_path, F.rint(scaled) / multiplier).otherwise(
        _round_via_string(value, places)
    )


def _round_via_string(value: Column, places: Column) -> Column:
    shift = F.when(
        places <= _MAX_ROUNDING_SCALE, F.greatest(places, F.lit(-_MAX_ROUNDING_SCALE))
    )
    text = value.cast("string")
    exponent = F.coalesce(
        F.split_part(text, F.lit("E"), F.lit(2)).try_cast("int"), F.lit(0)
    )
    shifted = F.concat(F.substring_index(text, "E", 1), F.lit("E"), exponent + shift)
    rounded = F.concat(shifted.try_cast("decimal(38,0)"), F.lit("E"), -shift)
    return F.coalesce(rounded.cast("double"), value)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))
