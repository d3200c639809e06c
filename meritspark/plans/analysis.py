"""The reward analysis: clean, score, tier, coach, flag, group and compare every roster line.

The plan is a chain of projections over one roster scan, plus two tiny aggregates: the
population statistics (one row, as merged scalar subqueries) and the group table (k rows,
broadcast back). Peer groups come either from given centres, which keeps the whole plan
lazy and repeatable, or from a k-means fit on the whole roster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import policy
from ..operators.boundary import boundary
from ..operators.anomalies import Z_COLUMNS, with_anomaly_flags, with_standardized, with_zscores
from ..operators.cleaning import clean_metrics
from ..operators.peers import (PeerModel, assign_centres, cluster_summary, cluster_table,
                               fit_kmeans, single_group, with_peer_comparison)
from ..operators.scoring import with_coaching, with_scores, with_tiers
from ..policy import DEFAULT_POLICY, RewardPolicy
from ..sources.roster import require_columns

ANALYSIS_COLUMNS = (
    "line_no", "employee_id", "employee_name", "department", "role",
    "attendance_percent", "project_completion_rate", "peer_feedback_score",
    "attendance_jan", "attendance_feb", "attendance_mar", "attendance_apr",
    "reward_history_points", "badge_history",
    "attendance_component", "performance_component", "feedback_component",
    "total_score", "reward_points", "badge_earned", "reward_action", "bonus_amount",
    "motivation_trigger", "badge_asset", "certificate_asset",
    "anomaly_flags", "needs_manager_review",
    "fairness_cluster", "fairness_group", "cluster_average_score", "score_vs_peer_group",
    "fairness_note",
)

# The flat BI export: 21 columns in this order.
EXPORT_COLUMNS = (
    "employee_id", "employee_name", "department", "role",
    "attendance_percent", "project_completion_rate", "peer_feedback_score",
    "total_score", "reward_points", "badge_earned", "bonus_amount", "reward_action",
    "fairness_group", "cluster_average_score", "score_vs_peer_group", "needs_manager_review",
    "anomaly_flags", "fairness_note", "motivation_trigger", "badge_asset", "certificate_asset",
)


@dataclass
class RosterAnalysis:
    analysis: DataFrame
    clusters: DataFrame
    model: PeerModel | None
    cached: DataFrame | None = None

    @property
    def summary(self) -> DataFrame:
        return cluster_summary(self.clusters)

    def release(self) -> None:
        """Drop the materialised scored roster once the results have been written."""
        if self.cached is not None:
            self.cached.unpersist()


def scored_roster(roster: DataFrame, rules: RewardPolicy = DEFAULT_POLICY,
                  boundaries: bool = False) -> DataFrame:
    """Everything that does not depend on peer groups, for every line.

    Checks the required columns first (reading no rows), then cleans, scores, assigns tiers
    and coaching messages, and flags anomalies against the statistics of the whole roster.
    Keeps the z_* and s_* columns for later steps. With `boundaries`, cleaned values and
    flags are kept as attributes for the peer-group steps, whose group aggregate would
    otherwise carry every inlined rule expression (see `operators.boundary`).
    """
    require_columns(roster)
    cleaned = clean_metrics(roster)
    for col in ("employee_id", "employee_name", "department", "role", "badge_history"):
        if col not in cleaned.columns:
            cleaned = cleaned.withColumn(col, F.lit(None).cast("string"))
    fence = boundary if boundaries else (lambda df: df)
    cleaned = fence(cleaned)
    with_z = with_zscores(cleaned)
    scored = with_coaching(with_tiers(with_scores(with_z, rules), rules))
    return with_standardized(fence(with_anomaly_flags(scored, rules)))


def _finish(assigned: DataFrame, clusters: DataFrame, rules: RewardPolicy) -> DataFrame:
    compared = with_peer_comparison(assigned, clusters, rules)
    return compared.select(*ANALYSIS_COLUMNS)


def analyse_with_centres(roster: DataFrame, centres=policy.DEFAULT_CENTRES,
                         rules: RewardPolicy = DEFAULT_POLICY) -> RosterAnalysis:
    """Analysis with peer groups from given centres; fully lazy, no driver round trip."""
    scored = scored_roster(roster, rules, boundaries=True)
    assigned = assign_centres(scored, centres)
    clusters = cluster_table(assigned)
    return RosterAnalysis(_finish(assigned, clusters, rules), clusters,
                          PeerModel(tuple(tuple(c) for c in centres)))


def analyse_roster(roster: DataFrame, rules: RewardPolicy = DEFAULT_POLICY) -> RosterAnalysis:
    """Full analysis with peer groups fitted by k-means on the whole roster.

    With fewer than two lines there is no fit: every line is in the single-employee group,
    compared with its own score.

    The scored roster is materialised once (memory, spilling to disk) and shared by the
    statistics, every k-means pass, the group table and the final projection; call
    `release()` after writing the results.
    """
    scored = scored_roster(roster, rules, boundaries=True).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_kmeans(scored, rules)
    if model is None:
        assigned = single_group(scored)
        clusters = cluster_table(assigned).withColumn("fairness_group", F.lit(policy.SINGLE_GROUP_NAME))
        return RosterAnalysis(_finish(assigned.drop("fairness_group"), clusters, rules), clusters, None, scored)
    assigned = assign_centres(scored, model.centres)
    clusters = cluster_table(assigned)
    return RosterAnalysis(_finish(assigned, clusters, rules), clusters, model, scored)


def kmeans_centres_table(spark, model: PeerModel | None) -> DataFrame:
    """The fitted centres as a table: one row per centre with members and total cost."""
    schema = ("fairness_cluster int, center_attendance double, center_completion double, "
              "center_feedback double, members long, cost double")
    if model is None:
        return spark.createDataFrame([], schema)
    rows = [(i, c[0], c[1], c[2], m, model.cost)
            for i, (c, m) in enumerate(zip(model.centres, model.members))]
    return spark.createDataFrame(rows, schema)


__all__ = ["ANALYSIS_COLUMNS", "EXPORT_COLUMNS", "RosterAnalysis", "scored_roster",
           "analyse_with_centres", "analyse_roster", "kmeans_centres_table", "Z_COLUMNS"]
