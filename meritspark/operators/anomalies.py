"""Anomaly detection: population statistics, z-scores, rule flags and outlier flags.

The population statistics are one global aggregate (partial aggregation per partition, a
single tiny final row). They reach every line as scalar subqueries, which Spark merges
into one aggregate and evaluates once, so no window moves the roster into one task and no
join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import policy
from ..policy import DEFAULT_POLICY, RewardPolicy

A, C, FB = policy.FEATURES
STAT_NAMES = {A: "attendance", C: "completion", FB: "feedback"}
Z_COLUMNS = {A: "z_attendance", C: "z_completion", FB: "z_feedback"}
S_COLUMNS = {A: "s_attendance", C: "s_completion", FB: "s_feedback"}


def mean_and_spread(feature: str) -> tuple[Column, Column]:
    """Mean and population standard deviation. Merging partial results leaves rounding noise,
    so a constant feature is recognised by its extremes: its mean is the value, its spread 0."""
    constant = F.min(feature) == F.max(feature)
    return (F.when(constant, F.min(feature)).otherwise(F.avg(feature)),
            F.when(constant, F.lit(0.0)).otherwise(F.stddev_pop(feature)))


def feature_stats(cleaned: DataFrame) -> DataFrame:
    """One row: line count, mean and population standard deviation of A, C and F."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for at, name in enumerate(("mean", "std")):
        aggs += [mean_and_spread(c)[at].alias(f"{name}_{STAT_NAMES[c]}") for c in policy.FEATURES]
    return cleaned.agg(*aggs)


def zscore_columns(cleaned: DataFrame) -> dict[str, Column]:
    """z = (x - mean) / std against the whole of `cleaned`; null when std is 0."""
    stats = feature_stats(cleaned)
    out = {}
    for c in policy.FEATURES:
        mean = stats.select(f"mean_{STAT_NAMES[c]}").scalar()
        std = stats.select(f"std_{STAT_NAMES[c]}").scalar()
        out[Z_COLUMNS[c]] = F.try_divide(F.col(c) - mean, std)
    return out


def with_zscores(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumns(zscore_columns(cleaned))


def with_standardized(with_z: DataFrame) -> DataFrame:
    """Standardized features for peer grouping: the z-score, 0 for a constant feature."""
    return with_z.withColumns({S_COLUMNS[c]: F.coalesce(F.col(Z_COLUMNS[c]), F.lit(0.0))
                               for c in policy.FEATURES})


def technical_issue(a: Column = None, c: Column = None) -> Column:
    a = F.col(A) if a is None else a
    c = F.col(C) if c is None else c
    return F.when((a <= 5) & (c >= 85), F.lit(policy.FLAG_TECHNICAL))


def low_completion(a: Column = None, c: Column = None) -> Column:
    a = F.col(A) if a is None else a
    c = F.col(C) if c is None else c
    return F.when((a >= 90) & (c < 65), F.lit(policy.FLAG_LOW_COMPLETION))


def feedback_mismatch(c: Column = None, f: Column = None) -> Column:
    c = F.col(C) if c is None else c
    f = F.col(FB) if f is None else f
    return F.when((c >= 80) & (f < 55), F.lit(policy.FLAG_FEEDBACK_MISMATCH))


def outlier_flag(threshold: float = policy.OUTLIER_Z) -> Column:
    """'Statistical outlier in <labels>' over the z columns, or null when none is an outlier."""
    hits = [F.when(F.abs(F.col(Z_COLUMNS[c])) >= F.lit(threshold), F.lit(label))
            for c, label in zip(policy.FEATURES, policy.OUTLIER_LABELS)]
    any_hit = None
    for c in policy.FEATURES:
        cond = F.coalesce(F.abs(F.col(Z_COLUMNS[c])) >= F.lit(threshold), F.lit(False))
        any_hit = cond if any_hit is None else (any_hit | cond)
    return F.when(any_hit, F.concat(F.lit(policy.OUTLIER_PREFIX), F.concat_ws(", ", *hits)))


def with_anomaly_flags(with_z: DataFrame, rules: RewardPolicy = DEFAULT_POLICY) -> DataFrame:
    """'; '-joined rule and outlier flags in fixed order, 'Clear' when none fires."""
    joined = F.concat_ws("; ", technical_issue(), low_completion(), feedback_mismatch(),
                         outlier_flag(rules.outlier_z))
    return with_z.withColumns({
        "anomaly_flags": F.coalesce(F.nullif(joined, F.lit("")), F.lit(policy.CLEAR)),
        "needs_manager_review": joined != F.lit(""),
    })
