"""Roster snapshots: each delivery analysed as its own population, and changes between them.

Per-snapshot statistics are one grouped aggregate keyed by snapshot_id (one row per
delivery) joined back on that key, so every snapshot is analysed in the same pass. Tables of
one row per delivery are always broadcast: a roster has at most a few thousand deliveries, and
a shuffle by snapshot would put each snapshot's lines into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import policy
from ..functions.numbers import clamp, parse_number, read_number
from ..functions.text import employee_id_key
from ..policy import DEFAULT_POLICY, RewardPolicy
from ..session import stage
from .anomalies import STAT_NAMES, Z_COLUMNS, mean_and_spread, with_anomaly_flags, with_standardized
from .cleaning import clean_metrics
from .scoring import with_coaching, with_scores, with_tiers


def grouped_zscores(cleaned: DataFrame, group: list[str]) -> DataFrame:
    """z-scores of A, C, F against the statistics of each group's own rows."""
    aggs = []
    for c in policy.FEATURES:
        mean, spread = mean_and_spread(c)
        aggs += [mean.alias(f"_mean_{STAT_NAMES[c]}"), spread.alias(f"_std_{STAT_NAMES[c]}")]
    stats = cleaned.groupBy(*group).agg(*aggs)
    joined = cleaned.join(F.broadcast(stats), group)
    for c in policy.FEATURES:
        n = STAT_NAMES[c]
        joined = joined.withColumn(Z_COLUMNS[c], F.try_divide(F.col(c) - F.col(f"_mean_{n}"), F.col(f"_std_{n}")))
    return joined.drop(*[f"_{k}_{STAT_NAMES[c]}" for c in policy.FEATURES for k in ("mean", "std")])


def scored_snapshots(snapshots: DataFrame, rules: RewardPolicy = DEFAULT_POLICY) -> DataFrame:
    """Scores, tiers, coaching and flags for every snapshot line, flags per snapshot."""
    cleaned = clean_metrics(snapshots)
    z = grouped_zscores(cleaned, ["snapshot_id"])
    scored = with_coaching(with_tiers(with_scores(z, rules), rules))
    return with_standardized(with_anomaly_flags(scored, rules))


def tiered_snapshots(snapshots: DataFrame, rules: RewardPolicy = DEFAULT_POLICY) -> DataFrame:
    """Scores and tiers of every snapshot line, which need no statistics of the snapshot."""
    return with_tiers(with_scores(clean_metrics(snapshots), rules), rules)


def snapshot_keys(df: DataFrame) -> DataFrame:
    """Employee key per snapshot line: stripped, upper-cased id; null ids left out."""
    return df.withColumn("employee_key", employee_id_key("employee_id")).where(F.col("employee_key").isNotNull())


def previous_snapshot(snapshots: DataFrame) -> DataFrame:
    """(snapshot_id, previous_id) for every delivered snapshot; the window runs over one row
    per delivery."""
    ids = snapshots.select("snapshot_id").distinct()
    return ids.withColumn("previous_id", F.lag("snapshot_id").over(Window.orderBy("snapshot_id")))


def tier_transitions(scored: DataFrame) -> DataFrame:
    first = (snapshot_keys(scored).groupBy("snapshot_id", "employee_key")
             .agg(F.min_by("badge_earned", "line_no").alias("badge")))
    prev = F.broadcast(previous_snapshot(scored).where(F.col("previous_id").isNotNull()))
    cur = first.join(prev, "snapshot_id")
    before = first.select(F.col("snapshot_id").alias("previous_id"), "employee_key",
                          F.col("badge").alias("from_badge"))
    return (cur.join(before, ["previous_id", "employee_key"])
            .groupBy("snapshot_id", "from_badge", F.col("badge").alias("to_badge"))
            .agg(F.count(F.lit(1)).alias("employees")))


def repeat_review_cases(scored: DataFrame) -> DataFrame:
    flagged = (snapshot_keys(scored).groupBy("employee_key", "snapshot_id")
               .agg(F.max(F.col("needs_manager_review").cast("int")).alias("_f"))
               .where(F.col("_f") == 1))
    return (flagged.groupBy("employee_key")
            .agg(F.count(F.lit(1)).alias("snapshots_flagged"),
                 F.min("snapshot_id").alias("first_flagged"), F.max("snapshot_id").alias("last_flagged"))
            .where(F.col("snapshots_flagged") >= 2))


def headcount_changes(snapshots: DataFrame) -> DataFrame:
    keys = snapshot_keys(snapshots).select("snapshot_id", "employee_key").distinct()
    prev = previous_snapshot(snapshots)
    nxt = F.broadcast(prev.where(F.col("previous_id").isNotNull()).select(
        F.col("previous_id").alias("_p"), F.col("snapshot_id").alias("_s")))
    carried = keys.join(nxt, keys.snapshot_id == nxt._p).select(
        F.col("_s").alias("snapshot_id"), "employee_key", F.lit(True).alias("_before"))
    now = keys.withColumn("_now", F.lit(True))
    both = now.join(carried, ["snapshot_id", "employee_key"], "full")
    counts = both.groupBy("snapshot_id").agg(
        F.count_if(F.col("_now")).alias("employees"),
        F.count_if(F.col("_now") & F.col("_before").isNull()).alias("joiners"),
        F.count_if(F.col("_before") & F.col("_now").isNull()).alias("leavers"))
    return (prev.select("snapshot_id").join(counts, "snapshot_id", "left")
            .select("snapshot_id",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("employees", "joiners", "leavers")]))


def tier_mix(scored: DataFrame) -> DataFrame:
    """Per snapshot, non-null department and earned badge: lines and their share of the
    department's lines in that snapshot."""
    counts = (scored.where(F.col("department").isNotNull())
              .groupBy("snapshot_id", "department", "badge_earned")
              .agg(F.count(F.lit(1)).alias("lines")))
    totals = counts.groupBy("snapshot_id", "department").agg(F.sum("lines").alias("_total"))
    return (counts.join(totals, ["snapshot_id", "department"])
            .select("snapshot_id", "department", "badge_earned", "lines",
                    (F.col("lines") / F.col("_total")).alias("share")))


def points_ledger(scored: DataFrame) -> DataFrame:
    """Per employee and snapshot the metrics, score and badge of the first line, and the points
    released so far. Lines that need a manager's review are `paused`: their points are held back."""
    columns = [*policy.FEATURES, "total_score", "reward_points", "badge_earned", "needs_manager_review"]
    lines = (snapshot_keys(scored).groupBy("employee_key", "snapshot_id")
             .agg(F.min_by(F.struct(*columns), "line_no").alias("line")).select("employee_key", "snapshot_id", "line.*"))
    # One row per snapshot for each employee.
    so_far = Window.partitionBy("employee_key").orderBy("snapshot_id").rowsBetween(Window.unboundedPreceding, 0)
    released = F.when(F.col("needs_manager_review"), 0).otherwise(F.col("reward_points"))
    return lines.withColumn("released_points", F.sum(released).over(so_far)).withColumnRenamed(
        "needs_manager_review", "paused")


def delivery_drift(snapshots: DataFrame) -> DataFrame:
    """How each metric of a snapshot differs from the snapshot before: the shares of unusable
    values, and `drift`, the greatest distance between the two distributions of usable values
    (Kolmogorov and Smirnov's statistic; null if either side has none).

    Lines are counted by value first. Metrics have few different values, so the running totals
    go over short lists, however many lines there are."""
    number = F.when(read_number("text").isNotNull(), clamp(parse_number("text")))
    texts = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("string").alias("text")) for c in policy.REQUIRED_COLUMNS]
    counts = stage(snapshots.select("snapshot_id", F.inline(F.array(*texts)))
                   .groupBy("snapshot_id", "metric", number.alias("value")).agg(F.count(F.lit(1)).alias("lines")),
                   "metric-values")
    pairs = F.broadcast(previous_snapshot(counts).where(F.col("previous_id").isNotNull()))
    now = counts.join(pairs, "snapshot_id").select(
        "snapshot_id", "metric", "value", F.col("lines").alias("now"), F.lit(0).alias("before"))
    before = counts.withColumnRenamed("snapshot_id", "previous_id").join(pairs, "previous_id").select(
        "snapshot_id", "metric", "value", F.lit(0).alias("now"), F.col("lines").alias("before"))
    both = now.unionByName(before).groupBy("snapshot_id", "metric", "value").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before"))

    metric = Window.partitionBy("snapshot_id", "metric")
    up_to = metric.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)

    def share_up_to(lines: str):
        usable = F.when(F.col("value").isNotNull(), F.col(lines))
        return F.try_divide(F.sum(usable).over(up_to), F.sum(usable).over(metric))

    def unusable_share(lines: str):
        return F.sum(F.when(F.col("value").isNull(), F.col(lines)).otherwise(0)) / F.sum(lines)

    return (both.withColumn("apart", F.abs(share_up_to("now") - share_up_to("before")))
            .groupBy("snapshot_id", "metric").agg(
                unusable_share("now").alias("unusable_share"),
                unusable_share("before").alias("previous_unusable_share"), F.max("apart").alias("drift")))
