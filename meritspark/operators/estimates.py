"""Estimates for missing roster metrics, and the reward that counting them as 0 denies.

A metric's estimate is its median among lines of similar level in the other columns. Levels
come in bands of five points, so the medians are a table of some sixty rows, whatever the size
of the roster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import policy
from ..functions.numbers import clamp, read_number
from ..policy import DEFAULT_POLICY, RewardPolicy
from ..sources.roster import require_columns
from .boundary import boundary
from .scoring import with_scores, with_tiers

A, C, FB = policy.FEATURES
BAND_POINTS = 5
#: A band with fewer known values takes the median of all lines.
BAND_LINES = 20
_ALL_LINES = -1


def _mean(*values: Column) -> Column:
    """Mean of the values that aren't null; null if all are."""
    known = sum(v.isNotNull().cast("int") for v in values)
    return F.when(known > 0, sum(F.coalesce(v, F.lit(0.0)) for v in values) / known)


def _levels() -> dict[str, Column]:
    """Per metric, a line's level in its other columns; null where those are missing too."""
    months = _mean(*map(F.col, policy.HISTORY_COLUMNS))
    attendance = F.coalesce(F.col(A), months)
    return {A: F.coalesce(months, _mean(F.col(C), F.col(FB))),
            C: _mean(attendance, F.col(FB)),
            FB: _mean(attendance, F.col(C))}


def _band_estimates(lines: DataFrame) -> DataFrame:
    """One row with a map from metric and band, for every band that occurs, to the estimate."""
    values = F.inline(F.array(*[
        F.struct(F.lit(metric).alias("metric"), band.alias("band"), F.col(metric).alias("value"))
        for metric in policy.FEATURES for band in (F.col(f"band_{metric}"), F.lit(_ALL_LINES))]))
    medians = lines.select(values).groupBy("metric", "band").agg(
        F.percentile_approx("value", 0.5).alias("median"), F.count("value").alias("known"))
    of_all = F.max(F.when(F.col("band") == _ALL_LINES, F.col("median"))).over(Window.partitionBy("metric"))
    estimates = medians.select(F.struct("metric", "band").alias("key"), F.coalesce(
        F.when(F.col("known") >= BAND_LINES, F.col("median")), of_all, F.lit(0.0)).alias("estimate"))
    return estimates.agg(F.map_from_entries(F.collect_list(F.struct("key", "estimate"))))


def missing_metric_estimates(roster: DataFrame, rules: RewardPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every line's estimated metrics, with its score and badge as they are and as they would be.

    A metric is missing where its text is no number. It counts as 0 in `total_score` and
    `badge_earned`, and as its estimate in `fair_score` and `fair_badge`. A metric that no line
    holds is estimated as 0."""
    require_columns(roster)
    # clamp() alone would turn a missing value into a bound.
    lines = boundary(roster.select("line_no", *[
        F.when(read_number(c).isNotNull(), clamp(read_number(c))).alias(c) for c in policy.REQUIRED_COLUMNS]))
    lines = boundary(lines.select("line_no", *policy.FEATURES, *[
        F.coalesce(F.floor(level / BAND_POINTS).cast("int"), F.lit(_ALL_LINES)).alias(f"band_{metric}")
        for metric, level in _levels().items()]))
    estimates = _band_estimates(lines).scalar()
    lines = boundary(lines.withColumns({f"estimated_{metric}": F.element_at(estimates, F.struct(
        F.lit(metric).alias("metric"), F.col(f"band_{metric}").alias("band"))) for metric in policy.FEATURES}))
    missing = sum(F.col(m).isNull().cast("int") for m in policy.FEATURES)
    lines = lines.withColumns({"missing_metrics": missing, "known": F.struct(*policy.FEATURES)})

    def rewarded(rows: DataFrame, fillers: dict[str, Column]) -> DataFrame:
        filled = rows.withColumns({m: F.coalesce(f"known.{m}", filler) for m, filler in fillers.items()})
        return with_tiers(with_scores(filled, rules), rules)

    given = rewarded(lines, {m: F.lit(0.0) for m in policy.FEATURES}).withColumnsRenamed(
        {"total_score": "given_score", "badge_earned": "given_badge"})
    fair = rewarded(given, {m: F.col(f"estimated_{m}") for m in policy.FEATURES})
    return fair.select(
        "line_no", "missing_metrics", F.col(f"estimated_{A}").alias("estimated_attendance"),
        F.col(f"estimated_{C}").alias("estimated_completion"), F.col(f"estimated_{FB}").alias("estimated_feedback"),
        F.col("given_score").alias("total_score"), F.col("given_badge").alias("badge_earned"),
        F.col("total_score").alias("fair_score"), F.col("badge_earned").alias("fair_badge"))
