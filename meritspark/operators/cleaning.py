"""Metric cleaning: roster text to numbers, as a single projection over the roster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import policy
from ..functions.numbers import clamp, parse_number

CLEANED_COLUMNS = policy.REQUIRED_COLUMNS + ("reward_history_points",)


def clean_metrics(roster: DataFrame) -> DataFrame:
    """Make the seven metrics numeric and clamp them to [0, 100]; history points are not clamped.

    Unusable values (null, empty, NaN, '85%', '12d', '0x1p3', '1,5', 'n/a', ...) count as 0.
    An absent reward_history_points column counts 0 on every row. Other columns pass through
    in place. Cleaning a cleaned roster changes nothing.
    """
    replaced = {c: clamp(parse_number(c)) for c in policy.REQUIRED_COLUMNS}
    if "reward_history_points" in roster.columns:
        replaced["reward_history_points"] = parse_number("reward_history_points")
    else:
        replaced["reward_history_points"] = F.lit(0.0)
    return roster.withColumns(replaced)


def attendance_history(cleaned_or_raw: DataFrame) -> DataFrame:
    """Long-form attendance series: four rows per line, month_no 1-4 (Jan-Apr).

    A month column absent from the table falls back to the line's cleaned attendance_percent.
    Built with `inline` over a 4-element array, so it is a per-row generator with no shuffle.
    """
    df = cleaned_or_raw
    base = clamp(parse_number("attendance_percent"))
    months = []
    for i, (column, month) in enumerate(zip(policy.HISTORY_COLUMNS, policy.HISTORY_MONTHS), start=1):
        value = clamp(parse_number(column)) if column in df.columns else base
        months.append(F.struct(F.lit(i).alias("month_no"), F.lit(month).alias("month"),
                               value.alias("attendance")))
    return df.select("line_no", "employee_id", F.inline(F.array(*months)))
