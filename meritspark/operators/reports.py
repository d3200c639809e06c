"""Manager and transparency reports over an analysed roster.

Every report is a projection or a grouped aggregate with partial (map-side) aggregation,
so a department or badge holding a large share of the lines does not overload one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import policy
from ..functions.numbers import exact_mean_2places, hundredths, rounded_ratio
from ..functions.text import strip_ws
from ..policy import DEFAULT_POLICY, RewardPolicy
from ..session import stage
from .ordering import with_position

A, C, FB = policy.FEATURES


def overview_kpis(analysis: DataFrame) -> DataFrame:
    """Mean score, mean points, Gold count and review count; no row for an empty roster."""
    agg = analysis.agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(hundredths(F.col("total_score"))).alias("_h"),
        F.sum("reward_points").alias("_p"),
        F.count_if(F.col("badge_earned") == policy.GOLD_BADGE).alias("gold_count"),
        F.count_if(F.col("needs_manager_review")).alias("review_count"),
    )
    return agg.where(F.col("_n") > 0).select(
        (F.col("_h") / F.col("_n") / 100.0).alias("average_score"),
        (F.col("_p") / F.col("_n")).alias("average_points"),
        "gold_count", "review_count",
        exact_mean_2places(F.col("_h"), F.col("_n")).alias("average_score_shown"),
        rounded_ratio(F.col("_p"), F.col("_n")).alias("average_points_shown"),
    )


def headline_figures(analysis: DataFrame) -> DataFrame:
    """Lines analysed, unrounded mean score and points, Gold count, review count; no row when empty."""
    agg = analysis.agg(
        F.count(F.lit(1)).alias("employees_analysed"),
        F.sum(hundredths(F.col("total_score"))).alias("_h"),
        F.sum("reward_points").alias("_p"),
        F.count_if(F.col("badge_earned") == policy.GOLD_BADGE).alias("gold_count"),
        F.count_if(F.col("needs_manager_review")).alias("review_count"),
    )
    n = F.col("employees_analysed")
    return agg.where(n > 0).select(
        "employees_analysed", (F.col("_h") / n / 100.0).alias("average_score"),
        (F.col("_p") / n).alias("average_points"), "gold_count", "review_count")


def badge_distribution(analysis: DataFrame) -> DataFrame:
    """Lines per earned badge, most frequent first; ties by badge name."""
    counts = analysis.groupBy(F.col("badge_earned").alias("Badge")).agg(F.count(F.lit(1)).alias("Count"))
    # At most one row per reward tier, so the ranking window is bounded.
    order = Window.orderBy(F.col("Count").desc(), F.col("Badge").asc())
    return counts.withColumn("position", F.row_number().over(order))


def department_ranking(analysis: DataFrame) -> DataFrame:
    """Unrounded mean score per exact department text (null is a group), highest first."""
    agg = analysis.groupBy("department").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(hundredths(F.col("total_score"))).alias("_h"))
    ranked = agg.select("department", (F.col("_h") / F.col("_n") / 100.0).alias("average_score"))
    return with_position(ranked, [F.col("average_score").desc(), F.col("department").asc_nulls_last()]) \
        .withColumn("position", F.col("position").cast("int"))


def department_summary(analysis: DataFrame, by: tuple = ()) -> DataFrame:
    """Per non-null department: employees, 2-place mean score and points, review cases."""
    agg = analysis.where(F.col("department").isNotNull()).groupBy(*by, "department").agg(
        F.count("employee_id").alias("employees"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(hundredths(F.col("total_score"))).alias("_h"),
        F.sum("reward_points").alias("_p"),
        F.count_if(F.col("needs_manager_review")).alias("review_cases"),
    )
    return agg.select(
        *by, "department", "employees",
        exact_mean_2places(F.col("_h"), F.col("_n")).alias("average_score"),
        exact_mean_2places(F.col("_p") * 100, F.col("_n")).alias("average_points"),
        "review_cases",
    ).orderBy(*by, "department")


def run_summary(analysis: DataFrame) -> DataFrame:
    """Rows analysed and review cases; an empty roster gives 0 and 0."""
    return analysis.agg(F.count(F.lit(1)).alias("rows_analysed"),
                        F.count_if(F.col("needs_manager_review")).alias("review_cases"))


def reward_decisions(analysis: DataFrame) -> DataFrame:
    """Every line with its reward decision, positioned by score (best first), id, line."""
    cols = ["line_no", "employee_id", "employee_name", "department", "total_score", "reward_points",
            "badge_earned", "bonus_amount", "fairness_group", "needs_manager_review", "fairness_note"]
    order = [F.col("total_score").desc(), F.col("employee_id").asc_nulls_last(), F.col("line_no").asc()]
    return with_position(analysis.select(*cols), order)


def review_queue(analysis: DataFrame) -> DataFrame:
    """Lines that need manager review, with metrics, flags and fairness note."""
    return analysis.where(F.col("needs_manager_review")).select(
        "line_no", "employee_id", "employee_name", "department", A, C, FB,
        "anomaly_flags", "fairness_note")


def export_preview(analysis: DataFrame) -> DataFrame:
    return analysis.select(
        "line_no", "employee_id", "employee_name", "department", "total_score", "reward_points",
        "badge_earned", "bonus_amount", "fairness_group", "needs_manager_review", "anomaly_flags",
        "motivation_trigger")


def score_breakdown(scored: DataFrame, rules: RewardPolicy = DEFAULT_POLICY) -> DataFrame:
    """Three rows per line: metric, cleaned value, weight and weighted points, under the policy
    that the lines were scored by."""
    parts = []
    for label, feature, component in zip(policy.BREAKDOWN_LABELS, policy.FEATURES,
                                         ("attendance_component", "performance_component",
                                          "feedback_component")):
        parts.append(F.struct(F.lit(label).alias("metric"), F.col(feature).alias("value"),
                              F.lit(float(rules.weights[feature])).alias("weight"),
                              F.col(component).alias("points")))
    return scored.select("line_no", F.inline(F.array(*parts)))


def department_vocabulary_check(roster: DataFrame) -> DataFrame:
    """Department texts outside the known seven (exact match), null included, with line counts."""
    known = F.col("department").isin(*policy.DEPARTMENTS)
    return (roster.where(~F.coalesce(known, F.lit(False)))
            .groupBy("department").agg(F.count(F.lit(1)).alias("lines")))


def approx_score_quantiles(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per exact department text: line count and approximate score deciles/quartiles.

    `percentile_approx` keeps a mergeable quantile summary per group, so the work is split
    across partitions even for a dominant department; rank error is about 1/accuracy.
    """
    probs = [0.10, 0.25, 0.50, 0.75, 0.90]
    agg = scored.groupBy("department").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("total_score", probs, accuracy).alias("_q"))
    return agg.select("department", "lines",
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(["q10", "q25", "q50", "q75", "q90"])])


def duplicate_employee_ids(roster: DataFrame, roster_columns: list[str]) -> DataFrame:
    """Employee ids (upper-cased, unstripped) on two or more lines, with exact-copy counts.

    The few repeated ids are found first, so only their lines are compared in full."""
    version = F.struct(*[F.col(c) for c in roster_columns])
    keyed = roster.where(F.col("employee_id").isNotNull()).withColumn("employee_key", F.upper("employee_id"))
    repeated = keyed.groupBy("employee_key").count().where(F.col("count") >= 2)
    agg = (keyed.join(repeated, "employee_key", "left_semi").groupBy("employee_key")
           .agg(F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line_no"),
                F.count_distinct(version).alias("_versions")))
    return agg.where(F.col("lines") >= 2).select(
        "employee_key", "lines", "first_line_no", (F.col("lines") - F.col("_versions")).alias("exact_copies"))


def badge_movement(scored: DataFrame) -> DataFrame:
    """Per non-null department: lines whose earned badge is above, equal to or below their
    previous badge (badge_history), and lines whose history names no tier."""
    ranks = {t.badge: len(policy.TIERS) - i for i, t in enumerate(policy.TIERS)}
    rank_map = F.create_map(*[x for badge, r in ranks.items() for x in (F.lit(badge), F.lit(r))])
    before = F.element_at(rank_map, F.col("badge_history"))
    after = F.element_at(rank_map, F.col("badge_earned"))
    return (scored.where(F.col("department").isNotNull()).groupBy("department").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(after > before).alias("moved_up"),
        F.count_if(after == before).alias("unchanged"),
        F.count_if(after < before).alias("moved_down"),
        F.count_if(before.isNull()).alias("unranked")))


def flag_rates_by_department(scored: DataFrame) -> DataFrame:
    """Per exact department text (null is a group): lines, lines per anomaly rule and the
    share of lines that need manager review."""
    from .anomalies import feedback_mismatch, low_completion, outlier_flag, technical_issue
    return scored.groupBy("department").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(technical_issue()).alias("technical_issue"),
        F.count(low_completion()).alias("low_completion"),
        F.count(feedback_mismatch()).alias("feedback_mismatch"),
        F.count(outlier_flag()).alias("statistical_outlier"),
        (F.count_if(F.col("needs_manager_review")) / F.count(F.lit(1))).alias("review_rate"))


def attendance_trend(cleaned: DataFrame) -> DataFrame:
    """Least-squares slope of the January-April attendance series, in points per month,
    and whether it is rising, steady or falling."""
    jan, feb, mar, apr = (F.col(c) for c in policy.HISTORY_COLUMNS)
    slope = ((apr - jan) * 1.5 + (mar - feb) * 0.5) / 5.0
    return cleaned.select(
        "line_no", "employee_id", slope.alias("attendance_slope"),
        F.when(slope >= policy.TREND_SLOPE, "rising").when(slope <= -policy.TREND_SLOPE, "falling")
        .otherwise("steady").alias("trend"))


def transparency_release(tiered: DataFrame, k: int = 5) -> DataFrame:
    """How badges fall per department and role, for all staff to read.

    A group is safe to publish if it has at least `k` employees and at least two badges that two or
    more of them hold, so nobody's badge follows from it. Employees of unsafe groups are published
    with the rest of their department, if that is safe, else with everyone left over, else not at
    all. Each employee counts once, with their first line."""
    employee = F.upper(strip_ws("employee_id"))
    left = (tiered.withColumn("_key", employee).where(F.col("_key").isNotNull()).groupBy("_key")
            .agg(F.min_by(F.struct("department", "role", "badge_earned"), "line_no").alias("line"))
            .groupBy("line.department", "line.role", "line.badge_earned").agg(F.count(F.lit(1)).alias("employees")))
    published = []
    for shown in (["department", "role"], ["department"], []):
        group = Window.partitionBy(*[F.col(c) for c in shown]) if shown else Window.partitionBy(F.lit(0))
        badge = Window.partitionBy(*shown, "badge_earned")
        # A badge counts at the first of its rows in the group.
        first = F.row_number().over(badge.orderBy("department", "role")) == 1
        judged = left.withColumns({"_held": F.sum("employees").over(badge), "_first": first})
        safe = (F.sum("employees").over(group) >= k) & (
            F.sum((F.col("_first") & (F.col("_held") >= 2)).cast("int")).over(group) >= 2)
        for column in shown:
            safe = safe & F.col(column).isNotNull()
        judged = stage(judged.withColumn("_safe", safe).drop("_held", "_first"), "release-groups")
        hidden = {c: F.lit(None).cast("string") for c in ("department", "role") if c not in shown}
        published.append(judged.where("_safe").withColumns(hidden)
                         .groupBy("department", "role", "badge_earned").agg(F.sum("employees").alias("employees")))
        left = judged.where("not _safe").drop("_safe")
    return reduce(DataFrame.unionByName, published)
