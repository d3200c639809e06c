"""Weighted reward score, reward tiers, metric extremes and coaching messages.

All row-level rules are native `when` chains and arithmetic: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import policy
from ..functions.numbers import round2
from ..policy import DEFAULT_POLICY, RewardPolicy

A, C, FB = policy.FEATURES


def with_scores(cleaned: DataFrame, rules: RewardPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add the three unrounded components, the 2-place total and the reward points."""
    w = rules.weights
    attendance = F.col(A) * F.lit(float(w[A]))
    performance = F.col(C) * F.lit(float(w[C]))
    feedback = F.col(FB) * F.lit(float(w[FB]))
    total = round2((F.col("attendance_component") + F.col("performance_component"))
                   + F.col("feedback_component"))
    return (cleaned
            .withColumns({"attendance_component": attendance,
                          "performance_component": performance,
                          "feedback_component": feedback})
            .withColumn("total_score", total)
            .withColumn("reward_points", F.rint(F.col("total_score") * 10.0).cast("long")))


def _tier_field(score: Column, tiers, attr: str) -> Column:
    expr = None
    for tier in tiers[:-1]:
        cond = score >= F.lit(float(tier.minimum_score))
        value = F.lit(getattr(tier, attr))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    last = F.lit(getattr(tiers[-1], attr))
    return last if expr is None else expr.otherwise(last)


def with_tiers(scored: DataFrame, rules: RewardPolicy = DEFAULT_POLICY) -> DataFrame:
    """First tier whose minimum the rounded score reaches, else the last tier."""
    score = F.col("total_score")
    return scored.withColumns({
        "badge_earned": _tier_field(score, rules.tiers, "badge"),
        "reward_action": _tier_field(score, rules.tiers, "action"),
        "bonus_amount": _tier_field(score, rules.tiers, "bonus"),
        "badge_asset": _tier_field(score, rules.tiers, "badge_asset"),
        "certificate_asset": _tier_field(score, rules.tiers, "certificate_asset"),
    })


def _extreme(pick) -> Column:
    values = [F.col(c) for c in policy.FEATURES]
    target = pick(*values)
    expr = F.when(values[0] == target, F.lit(policy.COACHING_LABELS[0]))
    expr = expr.when(values[1] == target, F.lit(policy.COACHING_LABELS[1]))
    return expr.otherwise(F.lit(policy.COACHING_LABELS[2]))


def with_metric_extremes(cleaned: DataFrame) -> DataFrame:
    """Labels of the weakest and strongest cleaned metric; ties go to the first in order."""
    return cleaned.withColumns({"weakest": _extreme(F.least), "strongest": _extreme(F.greatest)})


def coaching_message(score: Column, weakest: Column, strongest: Column) -> Column:
    def fill(template: str) -> Column:
        parts = []
        rest = template
        while rest:
            positions = [(rest.find(k), k) for k in ("{weakest}", "{strongest}") if rest.find(k) >= 0]
            if not positions:
                parts.append(F.lit(rest))
                break
            pos, key = min(positions)
            if pos:
                parts.append(F.lit(rest[:pos]))
            parts.append(weakest if key == "{weakest}" else strongest)
            rest = rest[pos + len(key):]
        return F.concat(*parts)

    return (F.when(score >= F.lit(policy.COACHING_MOMENTUM_MIN), fill(policy.COACHING_MOMENTUM))
            .when(score >= F.lit(policy.COACHING_CLOSE_MIN), fill(policy.COACHING_CLOSE))
            .otherwise(fill(policy.COACHING_SUPPORT)))


def with_coaching(scored: DataFrame) -> DataFrame:
    """Coaching message from the score band and the weakest and strongest metric."""
    return scored.withColumn(
        "motivation_trigger",
        coaching_message(F.col("total_score"), _extreme(F.least), _extreme(F.greatest)))
