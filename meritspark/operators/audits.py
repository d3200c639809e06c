"""Audits for HR and administrators: corrected values, other score weights, job history and
refused pages."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import policy
from ..functions.numbers import parse_number, read_number
from ..policy import DEFAULT_POLICY
from .cleaning import CLEANED_COLUMNS, clean_metrics
from .scoring import with_scores, with_tiers
from .snapshots import snapshot_keys

#: Weights of attendance, completion and feedback that HR considers.
WEIGHT_PROPOSALS = {
    "attendance first": (0.5, 0.3, 0.2),
    "completion first": (0.3, 0.5, 0.2),
    "feedback first": (0.3, 0.3, 0.4),
}
OPEN_PAGES = ("/login", "/signup", "/employee/signup", "/logout")
MANAGER_PAGES = ("/manager/dashboard", "/manager/export")
EMPLOYEE_PAGES = ("/employee/dashboard",)


def value_corrections(roster: DataFrame) -> DataFrame:
    """One row per line and metric whose text cleaning replaces or clamps, with the reason."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw_value"))
                                 for c in CLEANED_COLUMNS])).alias("v")
    number = read_number("raw_value")
    clamped = F.col("column_name") != "reward_history_points"
    reason = (F.when(F.coalesce("raw_value", F.lit("")) == "", "missing").when(number.isNull(), "not a number")
              .when(clamped & ~number.between(0, 100), "out of range"))
    used = F.when(clamped, F.least(F.greatest(parse_number("raw_value"), F.lit(0.0)), F.lit(100.0)))
    return (roster.select("line_no", "employee_id", values).select("line_no", "employee_id", "v.*")
            .withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("line_no", "column_name", "employee_id", "raw_value", "reason",
                    used.otherwise(parse_number("raw_value")).alias("used_value")))


def compare_weights(roster: DataFrame, proposals: dict = WEIGHT_PROPOSALS) -> DataFrame:
    """Lines by current and new badge under each proposal, and how many points they gain."""
    def rewarded(lines: DataFrame, rules, badge: str, points: str) -> DataFrame:
        scored = with_tiers(with_scores(lines, rules), rules)
        return scored.select(*policy.FEATURES, *[c for c in ("current_badge", "current_points") if c in lines.columns],
                             F.col("badge_earned").alias(badge), F.col("reward_points").alias(points))

    current = rewarded(clean_metrics(roster), DEFAULT_POLICY, "current_badge", "current_points")
    compared = [
        rewarded(current, replace(DEFAULT_POLICY, weights=dict(zip(policy.FEATURES, weights))), "new_badge", "new_points")
        .groupBy(F.lit(name).alias("policy"), "current_badge", "new_badge")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("new_points") - F.col("current_points")).alias("points_change"))
        for name, weights in proposals.items()]
    return reduce(DataFrame.unionByName, compared)


def job_history(snapshots: DataFrame) -> DataFrame:
    """Periods in which successive deliveries hold an employee in the same department and role."""
    deliveries = snapshots.groupBy("snapshot_id").agg(F.min("delivered_at").alias("delivered"))
    # One row per delivery, so this window and the broadcast stay small.
    in_order = Window.orderBy("snapshot_id")
    calendar = deliveries.select("snapshot_id", "delivered", F.row_number().over(in_order).alias("nth"),
                                 F.lead("delivered").over(in_order).alias("following"))
    jobs = (snapshot_keys(snapshots).groupBy("snapshot_id", "employee_key")
            .agg(F.min_by(F.struct("department", "role"), "line_no").alias("job"))
            .join(F.broadcast(calendar), "snapshot_id"))
    own = Window.partitionBy("employee_key").orderBy("nth")
    same = (F.lag("nth").over(own) == F.col("nth") - 1) & F.lag("job.department").over(own).eqNullSafe(
        F.col("job.department")) & F.lag("job.role").over(own).eqNullSafe(F.col("job.role"))
    period = F.sum(F.when(same, 0).otherwise(1)).over(own)
    return (jobs.withColumn("period", period).groupBy("employee_key", "period")
            .agg(F.min("snapshot_id").alias("first_snapshot"), F.max("snapshot_id").alias("last_snapshot"),
                 F.min_by("delivered", "nth").alias("valid_from"), F.max_by("following", "nth").alias("valid_to"),
                 F.first("job").alias("job"))
            .select("employee_key", "first_snapshot", "last_snapshot", "valid_from", "valid_to", "job.department", "job.role"))


def refused_pages(activity: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per user and reason, the events on pages that the user's role may not open.

    Events are counted per user and kind of page before the roles join. Copies of an event share its
    user and day, and are dropped in one sorted pass over each user's day."""
    page = F.substring_index("route", "?", 1)
    kind = F.when(page.isin(*MANAGER_PAGES), "manager").when(page.isin(*EMPLOYEE_PAGES), "employee").otherwise("other")
    own_day = Window.partitionBy("user_id", "day").orderBy("event_id")
    visits = (activity.filter(~page.isin(*OPEN_PAGES))
              .select("user_id", F.date_trunc("day", "event_ts").alias("day"), kind.alias("kind"), "event_id", "event_ts")
              .withColumn("before", F.lag("event_id").over(own_day))
              .filter(~F.col("event_id").eqNullSafe(F.col("before")))
              .groupBy("user_id", "kind")
              .agg(F.count(F.lit(1)).alias("attempts"), F.min("event_ts").alias("first_attempt"),
                   F.max("event_ts").alias("last_attempt")))
    message = (F.when(F.col("role").isNull(), "Please sign in to continue.")
               .when((F.col("kind") == "manager") & (F.col("role") != "manager"), "Manager access is restricted.")
               .when((F.col("kind") == "employee") & (F.col("role") != "employee"),
                     "Employee dashboard is restricted to employee accounts."))
    roles = accounts.select("user_id", "role").dropDuplicates(["user_id"])
    return (visits.join(roles, "user_id", "left").withColumn("message", message).filter(F.col("message").isNotNull())
            .groupBy("user_id", "message")
            .agg(F.first("role").alias("role"), F.sum("attempts").alias("attempts"),
                 F.min("first_attempt").alias("first_attempt"), F.max("last_attempt").alias("last_attempt")))
