"""Numeric column expressions: lenient number parsing, clamping and exact rounding.

All of these are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space allowed around a number: space, tab, newline, carriage return, form feed,
# vertical tab.
_WS = r"[ \t\n\r\f\x0B]*"
# A decimal number: optional sign, digits with optional point and fraction (or point and
# fraction alone), optional exponent.
NUMBER_PATTERN = "^" + _WS + r"([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)" + _WS + "$"
# An infinity: optional sign, 'inf' or 'infinity' in any case.
INFINITY_PATTERN = "(?i)^" + _WS + r"([+-]?)(inf|infinity)" + _WS + "$"


_TRIM = " \t\n\r\f\x0b"
_INFINITIES = ("inf", "+inf", "infinity", "+infinity")
_NEG_INFINITIES = ("-inf", "-infinity")


def parse_number(col: Column | str) -> Column:
    """Text to double; anything that `read_number` doesn't read becomes 0."""
    return F.coalesce(read_number(col), F.lit(0.0))


def read_number(col: Column | str) -> Column:
    """Text to double; null for anything that is not a plain decimal number or infinity.

    Accepted, after trimming ASCII white space: an optional sign, digits with an optional
    decimal point and fraction (or a point and fraction alone), an optional exponent; or
    'inf'/'infinity' in any case with an optional sign (the grammar of NUMBER_PATTERN and
    INFINITY_PATTERN). Null, empty text, NaN, percentages, hex floats, Java type suffixes
    ('12d') and decimal commas all give null, as does any other text.

    A decimal text consisting only of digits, signs, points and e/E parses as a double
    exactly when it follows that grammar, so the check is a character filter plus a cast:
    far cheaper than a regular expression, which matters because later steps reuse the
    cleaned values many times.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.trim(c.cast("string"), F.lit(_TRIM))
    value = text.try_cast("double")
    only_number_chars = F.translate(text, "0123456789+-.eE", "") == F.lit("")
    lowered = F.lower(text)
    return (
        F.when(only_number_chars & value.isNotNull(), value)
        .when(lowered.isin(*_INFINITIES), F.lit(float("inf")))
        .when(lowered.isin(*_NEG_INFINITIES), F.lit(float("-inf")))
    )


def clamp(col: Column, low: float = 0.0, high: float = 100.0) -> Column:
    """Clamp to [low, high] without rescaling."""
    return F.least(F.greatest(col, F.lit(low)), F.lit(high))


def round2(col: Column) -> Column:
    """Round to 2 places: nearest integer of x * 100, halves to even, divided by 100."""
    return F.rint(col * 100.0) / 100.0


def hundredths(col: Column) -> Column:
    """A 2-place value as an exact count of hundredths."""
    return F.rint(col * 100.0).cast("long")


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded to the nearest integer, halves to even, exactly.

    Works on integer columns with integer arithmetic, so the result does not depend on the
    order in which partial sums were added. Null when the denominator is 0 or null.
    """
    n = numerator.cast("long")
    d = denominator.cast("long")
    r = F.pmod(n, d)
    q = (n - r).cast("long") / d
    q = q.cast("long")
    twice = r * 2
    up = (twice > d) | ((twice == d) & (F.pmod(q, F.lit(2)) == 1))
    return F.when(d > 0, q + F.when(up, 1).otherwise(0))


def exact_mean_2places(sum_hundredths: Column, count: Column) -> Column:
    """Mean of values given as a sum of hundredths, rounded to 2 places, halves to even."""
    return rounded_ratio(sum_hundredths, count) / 100.0
