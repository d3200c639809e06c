"""Every roster query with reference SQL equals that SQL evaluated by DuckDB."""

import pytest

from compare import compare_frames, duckdb_result
from conftest import tables
from meritspark.plans import account_sql as acs
from meritspark.plans import queries as q
from meritspark.plans import roster_sql as rs

CASES = {
    "clean_metrics": (q.clean_metrics, rs.CLEAN_METRICS_SQL, ["line_no"]),
    "score_rows": (q.score_rows, rs.SCORE_ROWS_SQL, ["line_no"]),
    "reward_tiers": (q.reward_tiers, rs.REWARD_TIERS_SQL, ["line_no"]),
    "metric_extremes": (q.metric_extremes, rs.METRIC_EXTREMES_SQL, ["line_no"]),
    "coaching_messages": (q.coaching_messages, rs.COACHING_MESSAGES_SQL, ["line_no"]),
    "attendance_history": (q.attendance_history, rs.ATTENDANCE_HISTORY_SQL, ["line_no", "month_no"]),
    "score_breakdown": (q.score_breakdown, rs.SCORE_BREAKDOWN_SQL, ["line_no", "metric"]),
    "technical_issue_flags": (q.technical_issue_flags, rs.TECHNICAL_ISSUE_FLAGS_SQL, ["line_no"]),
    "low_completion_flags": (q.low_completion_flags, rs.LOW_COMPLETION_FLAGS_SQL, ["line_no"]),
    "feedback_mismatch_flags": (q.feedback_mismatch_flags, rs.FEEDBACK_MISMATCH_FLAGS_SQL, ["line_no"]),
    "feature_stats": (q.feature_stats, rs.FEATURE_STATS_SQL, ["rows"]),
    "feature_zscores": (q.feature_zscores, rs.FEATURE_ZSCORES_SQL, ["line_no"]),
    "statistical_outliers": (q.statistical_outliers, rs.STATISTICAL_OUTLIERS_SQL, ["line_no"]),
    "anomaly_flags": (q.anomaly_flags, rs.ANOMALY_FLAGS_SQL, ["line_no"]),
    "standardized_features": (q.standardized_features, rs.STANDARDIZED_FEATURES_SQL, ["line_no"]),
    "cluster_assignment": (q.cluster_assignment, rs.CLUSTER_ASSIGNMENT_SQL, ["line_no"]),
    "cluster_rank": (q.cluster_rank, rs.CLUSTER_RANK_SQL, ["fairness_cluster"]),
    "peer_group_labels": (q.peer_group_labels, rs.PEER_GROUP_LABELS_SQL, ["line_no"]),
    "peer_average": (q.peer_average, rs.PEER_AVERAGE_SQL, ["line_no"]),
    "peer_comparison": (q.peer_comparison, rs.PEER_COMPARISON_SQL, ["line_no"]),
    "cluster_summary": (q.cluster_summary, rs.CLUSTER_SUMMARY_SQL, ["fairness_cluster"]),
    "reward_decisions": (q.reward_decisions, rs.REWARD_DECISIONS_SQL, ["line_no"]),
    "review_queue": (q.review_queue, rs.REVIEW_QUEUE_SQL, ["line_no"]),
    "export_preview": (q.export_preview, rs.EXPORT_PREVIEW_SQL, ["line_no"]),
    "overview_kpis": (q.overview_kpis, rs.OVERVIEW_KPIS_SQL, ["gold_count"]),
    "badge_distribution": (q.badge_distribution, rs.BADGE_DISTRIBUTION_SQL, ["Badge"]),
    "department_ranking": (q.department_ranking, rs.DEPARTMENT_RANKING_SQL, ["department"]),
    "department_summary": (q.department_summary, rs.DEPARTMENT_SUMMARY_SQL, ["department"]),
    "run_summary": (q.run_summary, rs.RUN_SUMMARY_SQL, ["rows_analysed"]),
    "department_vocabulary_check": (q.department_vocabulary_check, rs.DEPARTMENT_VOCABULARY_CHECK_SQL, ["department"]),
    "duplicate_employee_ids": (q.duplicate_employee_ids, rs.DUPLICATE_EMPLOYEE_IDS_SQL, ["employee_key"]),
    "employee_lookup": (q.employee_lookup, rs.EMPLOYEE_LOOKUP_SQL, ["line_no"]),
    "display_formats": (q.display_formats, rs.DISPLAY_FORMATS_SQL, ["line_no"]),
    "name_initials": (q.name_initials, rs.NAME_INITIALS_SQL, ["line_no"]),
    "accounts_scan": (q.accounts_scan, acs.ACCOUNTS_SCAN_SQL, ["user_id"]),
    "normalize_identity": (q.normalize_identity, acs.NORMALIZE_IDENTITY_SQL, ["user_id"]),
    "account_identity_audit": (q.account_identity_audit, acs.ACCOUNT_IDENTITY_AUDIT_SQL, ["user_id"]),
    "account_lookup": (q.account_lookup, acs.ACCOUNT_LOOKUP_SQL, ["user_id"]),
    "account_rewards": (q.account_rewards, acs.ACCOUNT_REWARDS_SQL, ["user_id"]),
    "accounts_awaiting_data": (q.accounts_awaiting_data, acs.ACCOUNTS_AWAITING_DATA_SQL, ["user_id"]),
    "roster_account_reconciliation": (q.roster_account_reconciliation, acs.ROSTER_ACCOUNT_RECONCILIATION_SQL,
                                      ["line_no"]),
    "role_scoped_rows": (q.role_scoped_rows, acs.ROLE_SCOPED_ROWS_SQL, ["line_no"]),
    "signup_validation": (q.signup_validation, acs.SIGNUP_VALIDATION_SQL, ["request_seq"]),
    "session_route_paths": (q.session_route_paths, acs.SESSION_ROUTE_PATHS_SQL, ["user_id", "session_start", "step"]),
    "activity_sessions": (q.activity_sessions, acs.ACTIVITY_SESSIONS_SQL, ["user_id", "session_start"]),
    "session_summary_by_role": (q.session_summary_by_role, acs.SESSION_SUMMARY_BY_ROLE_SQL, ["role"]),
    "route_daily_usage": (q.route_daily_usage, acs.ROUTE_DAILY_USAGE_SQL, ["day", "route", "event_type"]),
    "late_arrivals": (q.late_arrivals, acs.LATE_ARRIVALS_SQL, ["day"]),
    "snapshot_department_summary": (q.snapshot_department_summary, acs.SNAPSHOT_DEPARTMENT_SUMMARY_SQL,
                                    ["snapshot_id", "department"]),
    "tier_transitions": (q.tier_transitions, acs.TIER_TRANSITIONS_SQL, ["snapshot_id", "from_badge", "to_badge"]),
    "repeat_review_cases": (q.repeat_review_cases, acs.REPEAT_REVIEW_CASES_SQL, ["employee_key"]),
    "badge_movement": (q.badge_movement, rs.BADGE_MOVEMENT_SQL, ["department"]),
    "flag_rates_by_department": (q.flag_rates_by_department, rs.FLAG_RATES_BY_DEPARTMENT_SQL, ["department"]),
    "attendance_trend": (q.attendance_trend, rs.ATTENDANCE_TREND_SQL, ["line_no"]),
    "snapshot_tier_mix": (q.snapshot_tier_mix, acs.SNAPSHOT_TIER_MIX_SQL, ["snapshot_id", "department", "badge_earned"]),
    "snapshot_headcount_changes": (q.snapshot_headcount_changes, acs.SNAPSHOT_HEADCOUNT_CHANGES_SQL,
                                   ["snapshot_id"]),
}


@pytest.mark.parametrize("scale", ["sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, scale):
    fn, sql, keys = CASES[name]
    got = fn(spark, tables(scale)).toPandas()
    expected = duckdb_result(tables(scale), sql)
    assert compare_frames(got, expected, keys) == []
