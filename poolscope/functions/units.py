"""Numeric text parsing and binary unit conversion.

Capacity exports carry numbers as text.  ``decimal_text`` recognises a plain
decimal number (optional sign, fraction and exponent) after trimming blanks;
anything else is junk.  Byte values are converted to 1024-based units and
rounded to two decimals with exact ties going to even, the rounding of
Python's ``'{:.2f}'`` formatting of the binary value.  Spark's ``bround``
rounds the shortest decimal text of a double instead, so the rounding is done
here on the remainder below one unit, which a double holds exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Powers of 1024 for each binary unit name.
UNIT_EXPONENTS = {"B": 0, "KB": 1, "MB": 2, "GB": 3, "TB": 4}

# A decimal number: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

MB_PER_TB = 1048576


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c: Column | str) -> Column:
    """Remove leading and trailing blanks (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^[ \t\r\n\f]+|[ \t\r\n\f]+$", "")


def is_decimal_text(c: Column | str) -> Column:
    """True when the trimmed text is a decimal number; NULL for NULL input."""
    return trim_blanks(c).rlike(DECIMAL_PATTERN)


def field_ok(c: Column | str) -> Column:
    """A numeric text field passes when it is NULL, exactly empty, or a decimal number."""
    col = _col(c)
    return col.isNull() | (col == "") | is_decimal_text(col)


def parse_number(c: Column | str) -> Column:
    """The number a text holds, as a double; NULL for NULL, empty or junk text."""
    col = _col(c)
    return F.when(is_decimal_text(col), trim_blanks(col).try_cast("double"))


def unit_exponent(unit: str) -> int:
    try:
        return UNIT_EXPONENTS[unit]
    except KeyError:
        raise ValueError(f"unknown unit {unit!r}; expected one of {sorted(UNIT_EXPONENTS)}") from None


def _hundredths_half_even(value: Column, shift: int) -> Column:
    """round(|value| / 2**shift * 100) with ties to even, as a double.

    Whole units need no rounding, whatever their size.  What remains below one
    unit is exact in a double; its whole bytes and their fraction are scaled
    apart, so that a near tie is not taken for a tie. The result is exact up to
    2**53 hundredths, the last a double holds."""
    size = F.lit(float(1 << shift))
    rest = F.abs(value) % size
    units = (F.abs(value) - rest) / size
    whole = F.floor(rest).cast("double")
    below = F.floor(rest * F.lit(100.0) / size).cast("double")
    past_half = (whole * F.lit(100.0) - below * size - size / F.lit(2.0)) \
        + (rest - whole) * F.lit(100.0)
    rounded = (F.when(past_half > 0, below + 1).when(past_half == 0, below + below % F.lit(2.0))
               .otherwise(below))
    return units * F.lit(100.0) + rounded


def bytes_to_unit(c: Column | str, unit: str = "GB") -> Column:
    """Bytes converted to ``unit`` (powers of 1024), rounded to 2 decimals with
    exact ties to even; NULL stays NULL. ``B`` returns the value unchanged."""
    k = unit_exponent(unit)
    col = _col(c).cast("double")
    if k == 0:
        return col
    rounded = _hundredths_half_even(col, 10 * k) / F.lit(100.0)
    return F.when(col < 0, -rounded).otherwise(rounded)


def format_bytes(c: Column | str, unit: str = "GB") -> Column:
    """Bytes as unit-less text in ``unit``: exactly 2 decimals, ties to even, a
    leading '-' for negative values, no separators. ``B`` gives the plain
    number with one decimal. Amounts beyond what a decimal holds keep the
    digits of the double, then zeros. NULL and infinite values give NULL."""
    k = unit_exponent(unit)
    col = _col(c).cast("double")
    finite = F.abs(col) < F.lit(float("inf"))
    if k == 0:
        return F.when(finite, F.coalesce(col.try_cast("decimal(38,1)").cast("string"), F.format_string("%.1f", col)))
    hundredths = _hundredths_half_even(col, 10 * k)
    exact = hundredths.try_cast("decimal(35,0)") * F.lit(0.01).cast("decimal(2,2)")
    text = F.coalesce(exact.cast("string"), F.format_string("%.2f", F.abs(col) / F.lit(float(1 << 10 * k))))
    return F.when(finite, F.concat(F.when(col < 0, F.lit("-")).otherwise(F.lit("")), text))


def mb_to_tb(c: Column | str, decimals: int = 4) -> Column:
    """Megabytes to terabytes (divided by 1048576), rounded half away from zero."""
    return F.round(_col(c) / F.lit(MB_PER_TB), decimals)


def sum_mb_as_tb(c: Column | str) -> Column:
    """Sum of a megabyte column in TB. The sum is exact (decimal) before the
    single division, so large fact tables cannot overflow a 64-bit total."""
    return F.sum(_col(c).cast("decimal(38,0)")).cast("double") / F.lit(float(MB_PER_TB))


def exact_sum(c: Column | str, scale: int = 4) -> Column:
    """Sum of values that carry at most ``scale`` decimals, added exactly as
    decimals and returned as a double, so the result does not depend on the
    order in which partitions are combined."""
    return F.sum(_col(c).cast(f"decimal(38,{scale})")).cast("double")


def extra_hosts(mem_gb: Column | str, host_gb: Column | str) -> Column:
    """Whole hosts' worth of allocable memory: floor(mem / host memory).
    NULL when either is NULL or the host memory is 0."""
    return F.floor(F.try_divide(_col(mem_gb), _col(host_gb))).cast("bigint")


def stamp_date(as_of, fmt: str) -> Column:
    """The run date as text in a Spark datetime pattern, e.g. 'yyyy-MM-dd'."""
    return F.date_format(F.lit(as_of).cast("date"), fmt)
