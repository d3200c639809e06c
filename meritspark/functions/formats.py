"""Display formatting: fixed decimal places, correctly rounded from the stored double.

Spark's ``format_number`` and ``format_string`` round the shortest decimal rendering of a
double, so 72.35 (stored as 72.3499999...) becomes '72.4'. Scorecards must show the value
rounded from the stored double ('72.3'). The expressions below split x * 10^p into its
floating-point product and the exact rounding error (Dekker's product) and settle the
half-way cases from the sign of that error, all with native arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2^27 + 1, splits a double into two 26-bit halves


def rounded_scaled(col: Column, places: int) -> Column:
    """round(|x| * 10^places) as a long, halves to even on the exact binary value of x."""
    x = F.abs(col)
    scale = float(10 ** places)
    p = x * scale
    c = x * _SPLITTER
    hi = c - (c - x)
    lo = x - hi
    err = (hi * scale - p) + lo * scale  # x * scale == p + err exactly
    n = F.rint(p)
    d = p - n
    adjust = (F.when((d == 0.5) & (err > 0), 1)
              .when((d == -0.5) & (err < 0), -1)
              .otherwise(0))
    return (n + adjust).cast("long")


def fixed(col: Column, places: int, scaled: Column | None = None) -> Column:
    """Plain decimal text with exactly `places` places, no grouping, '-' for negatives.

    `scaled` may pass `rounded_scaled(col, places)` already computed as a column, so the
    rounding is evaluated once per row.
    """
    n = rounded_scaled(col, places) if scaled is None else scaled
    body = _body(n, places)
    return F.when(col.isNull(), F.lit(None)).when((col < 0) & (n > 0), F.concat(F.lit("-"), body)).otherwise(body)


def signed(col: Column, places: int, scaled: Column | None = None) -> Column:
    """Like `fixed`, with a leading '+' for values >= 0 and '-' otherwise."""
    n = rounded_scaled(col, places) if scaled is None else scaled
    body = _body(n, places)
    return F.when(col.isNull(), F.lit(None)).otherwise(
        F.concat(F.when(col >= 0, F.lit("+")).otherwise(F.lit("-")), body))


def _body(n: Column, places: int) -> Column:
    if places == 0:
        return n.cast("string")
    scale = 10 ** places
    frac = F.pmod(n, F.lit(scale))
    whole = ((n - frac) / F.lit(scale)).cast("long")  # exact: n - frac is a multiple of scale
    return F.concat(whole.cast("string"), F.lit("."), F.lpad(frac.cast("string"), places, "0"))


def percent(value: float) -> str:
    """A weight as a whole percent, such as '40%'."""
    return f"{round(value * 100):d}%"
