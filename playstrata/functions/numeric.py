"""Numeric parsing of untrusted text, and arithmetic helpers shared by reports."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    log2,
    regexp_extract,
    rint,
    rtrim,
    shiftrightunsigned,
    trim,
    try_divide,
    when,
    xxhash64,
)

# A cast alone would also accept "NaN", "Infinity", "2d", "1f" and hexadecimal floats.
NUMBER_PATTERN = (
    r"\A *[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)

# Captures the sign, integer digits without leading zeros, fractional digits and exponent.
NUMBER_PARTS_PATTERN = r"\A *([+-]?)0*+([0-9]*+)\.?([0-9]*+)[eE]?([+-]?[0-9]*+)"
BIGINT_DIGITS = 19


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number in ASCII digits, returning null for any other text."""
    value = text.try_cast("double")
    return when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < math.inf), value)


def parse_bigint(text: Column, double_value: Column) -> Column:
    """Parse a number as a bigint, returning null unless it is an integer that fits in 64 bits.

    ``double_value`` is ``parse_double(text)``. The digits are checked directly, since a double
    could round away a fractional part.
    """
    parts = (
        regexp_extract(text, NUMBER_PARTS_PATTERN, group) for group in (1, 2, 3, 4)
    )
    sign, integer, fraction, exponent = parts
    zero = lit("0")
    mantissa = concat(integer, fraction)
    digits = trim(mantissa, zero)
    shift = when(exponent == "", 0).otherwise(exponent.try_cast("double"))
    n_zeros = shift + length(integer) - length(rtrim(mantissa, zero))
    expanded = concat(
        sign, digits, left(lit("0" * BIGINT_DIGITS), n_zeros.try_cast("int"))
    )
    normalized = when(digits == "", zero).when(
        n_zeros.between(0, BIGINT_DIGITS), expanded
    )
    return when(
        double_value.isNotNull(),
        coalesce(text.try_cast("bigint"), normalized.try_cast("bigint")),
    )


def round_half_even(number: Column, decimals: int) -> Column:
    """Apply banker's rounding as NumPy and pandas do: scale, round to an integer, scale back."""
    factor = 10.0**decimals
    return rint(number * factor) / factor


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(100.0 * part, total)


def deterministic_random(salt: str, *keys: Column | str) -> Column:
    """Return a uniform pseudorandom number in (0, 1) derived from a hash of ``keys``.

    The result is stable across runs, partitionings and task retries. Different salts give
    independent numbers.
    """
    return (shiftrightunsigned(xxhash64(lit(salt), *keys), 12) + 0.5) / 2.0**52


def log2_bucket(number: Column) -> Column:
    """Return the bucket ``b`` such that ``2**(b-1) <= number < 2**b``, or 0 for values below 1."""
    # log2 can be off by one bit near a power of two, so compare against the boundary explicitly.
    nearest_exponent = rint(log2(number))
    bucket = nearest_exponent + (number >= F.pow(2.0, nearest_exponent)).cast("int")
    return when(number < 1, 0).otherwise(bucket.try_cast("int"))
