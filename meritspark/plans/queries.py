"""Named jobs over a deployment folder of Parquet tables.

Each function takes a session and the folder that holds the tables (staff_metrics,
roster_snapshots, accounts, account_requests, activity_log, statement_templates) and returns
the job's result as a DataFrame. Jobs that write tables place them below the session's
output folder (see `meritspark.session`).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import policy
from ..functions.text import initials
from ..operators import accounts as acc
from ..operators import activity, anomalies, audits, cleaning, estimates, peers, people, reports, scoring, snapshots
from ..operators import scorecards as cards
from ..session import checkpoint_dir, new_output_path
from ..sources.accounts import scan_accounts
from ..sources.roster import missing_columns, missing_columns_message
from ..sources.tables import read_table, stream_path
from . import jobs
from .analysis import analyse_roster, analyse_with_centres, kmeans_centres_table, scored_roster

A, C, FB = policy.FEATURES


def _roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staff_metrics")


# ---- cleaning and scoring -------------------------------------------------------------

def required_columns_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of missing required metric columns and the single error text; reads no rows."""
    roster = spark.read.parquet(f"{tables_dir.rstrip('/')}/staff_metrics.parquet")
    missing = missing_columns(roster.columns)
    return spark.createDataFrame([(missing, missing_columns_message(missing))],
                                 "missing_columns array<string>, error string")


def clean_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = cleaning.clean_metrics(_roster(spark, tables_dir))
    return cleaned.select("line_no", *cleaning.CLEANED_COLUMNS)


def score_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = scoring.with_scores(cleaning.clean_metrics(_roster(spark, tables_dir)))
    return scored.select("line_no", "attendance_component", "performance_component",
                         "feedback_component", "total_score", "reward_points")


def reward_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    tiered = scoring.with_tiers(scoring.with_scores(cleaning.clean_metrics(_roster(spark, tables_dir))))
    return tiered.select("line_no", "total_score", "badge_earned", "reward_action", "bonus_amount",
                         "badge_asset", "certificate_asset")


def metric_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.with_metric_extremes(cleaning.clean_metrics(_roster(spark, tables_dir))) \
        .select("line_no", "weakest", "strongest")


def coaching_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    coached = scoring.with_coaching(scoring.with_scores(cleaning.clean_metrics(_roster(spark, tables_dir))))
    return coached.select("line_no", "motivation_trigger")


def attendance_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.attendance_history(_roster(spark, tables_dir))


def score_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.score_breakdown(scoring.with_scores(cleaning.clean_metrics(_roster(spark, tables_dir))))


# ---- anomalies ------------------------------------------------------------------------

def _flag_rows(spark, tables_dir, flag):
    cleaned = cleaning.clean_metrics(_roster(spark, tables_dir))
    return cleaned.select("line_no", flag.alias("flag")).where(F.col("flag").isNotNull())


def technical_issue_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flag_rows(spark, tables_dir, anomalies.technical_issue())


def low_completion_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flag_rows(spark, tables_dir, anomalies.low_completion())


def feedback_mismatch_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flag_rows(spark, tables_dir, anomalies.feedback_mismatch())


def feature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.feature_stats(cleaning.clean_metrics(_roster(spark, tables_dir)))


def feature_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    z = anomalies.with_zscores(cleaning.clean_metrics(_roster(spark, tables_dir)))
    return z.select("line_no", "z_attendance", "z_completion", "z_feedback")


def statistical_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    z = anomalies.with_zscores(cleaning.clean_metrics(_roster(spark, tables_dir)))
    return z.select("line_no", anomalies.outlier_flag().alias("flag")).where(F.col("flag").isNotNull())


def anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    z = anomalies.with_zscores(cleaning.clean_metrics(_roster(spark, tables_dir)))
    return anomalies.with_anomaly_flags(z).select("line_no", "anomaly_flags", "needs_manager_review")


def standardized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    z = anomalies.with_zscores(cleaning.clean_metrics(_roster(spark, tables_dir)))
    return anomalies.with_standardized(z).select("line_no", "s_attendance", "s_completion", "s_feedback")


# ---- peer groups with the default (stored) centres --------------------------------------

def _fixed(spark, tables_dir):
    return analyse_with_centres(_roster(spark, tables_dir))


def cluster_assignment(spark: SparkSession, tables_dir: str, centres=policy.DEFAULT_CENTRES) -> DataFrame:
    z = anomalies.with_standardized(anomalies.with_zscores(cleaning.clean_metrics(_roster(spark, tables_dir))))
    return peers.assign_centres(z, centres).select("line_no", "fairness_cluster", "distance")


def cluster_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fixed(spark, tables_dir).clusters.select("fairness_cluster", "mean_score", "cluster_rank")


def peer_group_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fixed(spark, tables_dir).analysis.select("line_no", "fairness_cluster", "fairness_group")


def peer_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fixed(spark, tables_dir).analysis.select("line_no", "fairness_cluster", "cluster_average_score")


def peer_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fixed(spark, tables_dir).analysis.select(
        "line_no", "cluster_average_score", "score_vs_peer_group", "fairness_note")


def cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fixed(spark, tables_dir).summary


def reward_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reward_decisions(_fixed(spark, tables_dir).analysis)


def review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.review_queue(_fixed(spark, tables_dir).analysis)


def export_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.export_preview(_fixed(spark, tables_dir).analysis)


# ---- reports that do not depend on peer groups ------------------------------------------

def _scored(spark, tables_dir):
    return scored_roster(_roster(spark, tables_dir))


def overview_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.overview_kpis(_scored(spark, tables_dir))


def badge_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.badge_distribution(_scored(spark, tables_dir))


def department_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.department_ranking(_scored(spark, tables_dir))


def department_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.department_summary(_scored(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.run_summary(_scored(spark, tables_dir))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = scoring.with_scores(cleaning.clean_metrics(_roster(spark, tables_dir)))
    return reports.approx_score_quantiles(scored)


def department_vocabulary_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.department_vocabulary_check(_roster(spark, tables_dir))


def duplicate_employee_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    roster = _roster(spark, tables_dir)
    version_cols = [c for c in roster.columns if c != "line_no"]
    return reports.duplicate_employee_ids(roster, version_cols)


# ---- fitted peer groups -----------------------------------------------------------------

def kmeans_fit(spark: SparkSession, tables_dir: str, k: int = 3, starts: int = 10) -> DataFrame:
    rules = replace(policy.DEFAULT_POLICY, n_clusters=k, kmeans_starts=starts)
    return kmeans_centres_table(spark, peers.fit_kmeans(_scored(spark, tables_dir), rules))


def peer_group_count_choice(spark: SparkSession, tables_dir: str, starts: int = 10) -> DataFrame:
    """Fits of two to eight peer groups side by side. `chosen` marks the number of groups that
    separates the lines most clearly, the smallest such number if several do."""
    rules = replace(policy.DEFAULT_POLICY, kmeans_starts=starts)
    models = peers.compare_group_counts(_scored(spark, tables_dir), rules=rules)
    best = max(models, key=lambda k: (models[k][1], -k), default=None)
    rows = [(k, group, *map(float, centre), members, model.cost, separation, k == best)
            for k, (model, separation) in models.items()
            for group, (centre, members) in enumerate(zip(model.centres, model.members))]
    return spark.createDataFrame(
        rows, "k int, fairness_cluster int, center_attendance double, center_completion double, "
              "center_feedback double, members long, cost double, separation double, chosen boolean")


def peer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyse_roster(_roster(spark, tables_dir)).analysis.select(
        "line_no", "fairness_cluster", "fairness_group")


def employee_lookup(spark: SparkSession, tables_dir: str, key: str = "emp00000042") -> DataFrame:
    """The first line (smallest line_no) whose upper-cased id equals the upper-cased key.

    Flags are computed over the whole roster before the match is taken.
    """
    scored = _scored(spark, tables_dir)
    matches = scored.where(F.upper("employee_id") == F.upper(F.lit(key)))
    return (matches.orderBy("line_no").limit(1)
            .select("line_no", "employee_id", "employee_name", "department", "total_score",
                    "reward_points", "badge_earned", "needs_manager_review"))


# ---- accounts ---------------------------------------------------------------------------

DEFAULT_LOOKUP_EMAIL = " Kiosk.FrontDesk@example.com"


def _accounts(spark, tables_dir):
    return read_table(spark, tables_dir, "accounts")


def accounts_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_accounts(_accounts(spark, tables_dir))


def normalize_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.normalize_identity(_accounts(spark, tables_dir))


def account_identity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.identity_audit(_accounts(spark, tables_dir))


def account_lookup(spark: SparkSession, tables_dir: str, email: str = DEFAULT_LOOKUP_EMAIL) -> DataFrame:
    return acc.account_lookup(_accounts(spark, tables_dir), email)


def account_rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.account_rewards(_accounts(spark, tables_dir), _scored(spark, tables_dir)) \
        .select("user_id", "email", "line_no", "employee_id", "total_score", "badge_earned")


def accounts_awaiting_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.accounts_awaiting_data(_accounts(spark, tables_dir), _roster(spark, tables_dir))


def roster_account_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.roster_without_accounts(_roster(spark, tables_dir), _accounts(spark, tables_dir))


def role_scoped_rows(spark: SparkSession, tables_dir: str, viewer_user_id: str | None = None) -> DataFrame:
    """Analysis rows the viewer may see. Without a viewer, the account of the default lookup
    email (the shared front-desk manager account) is the viewer."""
    accounts = _accounts(spark, tables_dir)
    if viewer_user_id is None:
        found = acc.account_lookup(accounts, DEFAULT_LOOKUP_EMAIL).select("user_id").collect()
        viewer_user_id = found[0]["user_id"] if found else ""
    scored = scoring.with_tiers(scoring.with_scores(cleaning.clean_metrics(_roster(spark, tables_dir))))
    rows = scored.select("line_no", "employee_id", "employee_name", "total_score", "badge_earned")
    return acc.role_scoped_rows(accounts, rows, viewer_user_id)


def _requests(spark, tables_dir):
    return read_table(spark, tables_dir, "account_requests")


def signup_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.signup_errors(_requests(spark, tables_dir)).select("request_seq", "errors", "valid")


def account_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    valid = acc.signup_errors(_requests(spark, tables_dir)).where("valid")
    return acc.resolve_signup_conflicts(valid, _accounts(spark, tables_dir))


def append_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    run = jobs.process_signups(_requests(spark, tables_dir), _accounts(spark, tables_dir),
                               new_output_path(spark, "accounts"))
    return run.new_accounts


def account_signup_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    run = jobs.process_signups(_requests(spark, tables_dir), _accounts(spark, tables_dir),
                               new_output_path(spark, "accounts"))
    return run.outcomes


def account_store_seed(spark: SparkSession, tables_dir: str, mode: str = "overwrite",
                       store_path: str | None = None) -> DataFrame:
    """The account store at `store_path`, a new one by default, after writing or seeding it."""
    return jobs.seed_account_store(
        _accounts(spark, tables_dir), store_path or new_output_path(spark, "account_store"), mode)


def person_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which roster lines, accounts and signup requests belong to one person."""
    return people.person_records({
        "staff_metrics": (_roster(spark, tables_dir), "line_no"),
        "accounts": (_accounts(spark, tables_dir), "user_id"),
        "account_requests": (_requests(spark, tables_dir), "request_seq")})


# ---- activity ---------------------------------------------------------------------------

def _activity(spark, tables_dir):
    return read_table(spark, tables_dir, "activity_log")


def activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.activity_sessions(_activity(spark, tables_dir))


def session_route_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The routes visited in each session, in order, to see how people move between pages."""
    return activity.session_routes(_activity(spark, tables_dir), _accounts(spark, tables_dir))


def scorecard_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many employees with each badge have opened their scorecard, to find unseen rewards."""
    return activity.scorecard_reach(account_rewards(spark, tables_dir), _activity(spark, tables_dir))


def peak_concurrent_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users are signed in at once at each day's busiest moment."""
    return activity.peak_concurrent_sessions(activity.activity_sessions(_activity(spark, tables_dir)))


def session_summary_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.session_summary_by_role(activity.activity_sessions(_activity(spark, tables_dir)),
                                            _accounts(spark, tables_dir))


def route_daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.route_daily_usage(_activity(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.late_arrivals(_activity(spark, tables_dir))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.approx_daily_active_users(_activity(spark, tables_dir))


# ---- snapshots --------------------------------------------------------------------------

def _snapshots(spark, tables_dir):
    return read_table(spark, tables_dir, "roster_snapshots")


def snapshot_department_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.department_summary(snapshots.scored_snapshots(_snapshots(spark, tables_dir)),
                                      by=("snapshot_id",))


def tier_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.tier_transitions(snapshots.tiered_snapshots(_snapshots(spark, tables_dir)))


def repeat_review_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.repeat_review_cases(snapshots.scored_snapshots(_snapshots(spark, tables_dir)))


def snapshot_headcount_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.headcount_changes(_snapshots(spark, tables_dir))


def reward_points_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employee's past cycles, with the points released so far."""
    return snapshots.points_ledger(snapshots.scored_snapshots(_snapshots(spark, tables_dir)))


def delivery_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each metric of a roster delivery lies from the one before, to catch a broken feed."""
    return snapshots.delivery_drift(_snapshots(spark, tables_dir))


# ---- display and scorecards ---------------------------------------------------------------

def display_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cards.display_formats(_fixed(spark, tables_dir).analysis)


def name_initials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _roster(spark, tables_dir).select("line_no", initials("employee_name").alias("initials"))


def _written_analysis(spark, tables_dir):
    return jobs.write_reward_analysis(_roster(spark, tables_dir), new_output_path(spark, "reward_analysis"))


def reward_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted analysis of the whole roster, written with its cluster summary, read back."""
    return _written_analysis(spark, tables_dir).analysis


def employee_scorecards(spark: SparkSession, tables_dir: str) -> DataFrame:
    written = _written_analysis(spark, tables_dir)
    out = new_output_path(spark, "scorecards")
    cards.scorecards(_accounts(spark, tables_dir), written.analysis) \
        .select(*cards.SCORECARD_COLUMNS).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def employee_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    written = _written_analysis(spark, tables_dir)
    scorecards = cards.scorecards(_accounts(spark, tables_dir), written.analysis)
    return cards.statements(scorecards, read_table(spark, tables_dir, "statement_templates"))


# ---- batch jobs that write --------------------------------------------------------------

def roster_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.roster_ingest(_roster(spark, tables_dir), new_output_path(spark, "roster"))


def reward_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = jobs.reward_export(_roster(spark, tables_dir), new_output_path(spark, "reward_analysis"),
                             new_output_path(spark, "bi_export"))
    return run.rows


def full_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    written = _written_analysis(spark, tables_dir)
    back = jobs.full_export(written.analysis, new_output_path(spark, "full_export"))
    return back.select("line_no", "employee_id", "employee_name", "department", "total_score",
                       "reward_points", "anomaly_flags", "motivation_trigger")


def manager_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    written = _written_analysis(spark, tables_dir)
    return jobs.manager_report(written.analysis, written.cluster_summary,
                               new_output_path(spark, "manager_report"))


# ---- streaming --------------------------------------------------------------------------

def snapshot_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the snapshot refresh stream over every delivery available now; return the analysis
    of the latest snapshot."""
    from ..streaming.snapshot_refresh import latest_analysis, start_snapshot_refresh
    checkpoint_dir(spark)
    schema = read_table(spark, tables_dir, "roster_snapshots").schema
    out, cp = new_output_path(spark, "snapshot_refresh"), new_output_path(spark, "snapshot_refresh_progress")
    query = start_snapshot_refresh(spark, stream_path(tables_dir, "roster_snapshots"), out, cp, schema)
    query.awaitTermination()
    return latest_analysis(spark, out).select(
        "snapshot_id", "line_no", "employee_id", "total_score", "reward_points", "badge_earned",
        "anomaly_flags", "needs_manager_review", "fairness_group", "score_vs_peer_group", "fairness_note")


def activity_sessions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming sessionisation over the activity log available now; return the
    upserted session table."""
    from ..streaming.activity_sessions import start_activity_sessions, stored_sessions
    checkpoint_dir(spark)
    schema = read_table(spark, tables_dir, "activity_log").schema
    out, cp = new_output_path(spark, "activity_sessions"), new_output_path(spark, "activity_sessions_progress")
    query = start_activity_sessions(spark, stream_path(tables_dir, "activity_log"), out, cp, schema)
    query.awaitTermination()
    return stored_sessions(spark, out)


# ---- further roster reports -------------------------------------------------------------

def badge_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines per department moved up, stayed or moved down from their past badge."""
    return reports.badge_movement(_scored(spark, tables_dir))


def flag_rates_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomaly rule counts and review share per department, to spot team-level tracking issues."""
    return reports.flag_rates_by_department(_scored(spark, tables_dir))


def attendance_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slope of each line's monthly attendance and its direction, for coaching on drops."""
    return reports.attendance_trend(cleaning.clean_metrics(_roster(spark, tables_dir)))


def snapshot_tier_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each reward tier per department in every roster snapshot, to follow tier
    inflation from one delivery to the next."""
    return snapshots.tier_mix(snapshots.tiered_snapshots(_snapshots(spark, tables_dir)))


def reward_transparency_release(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """How badges fall per department and role, without revealing any single employee's."""
    tiered = scoring.with_tiers(scoring.with_scores(cleaning.clean_metrics(_roster(spark, tables_dir))))
    return reports.transparency_release(tiered, k)


# ---- audits -----------------------------------------------------------------------------

def roster_value_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every roster value that cleaning replaces or clamps, so HR can correct it at the source."""
    return audits.value_corrections(_roster(spark, tables_dir))


def missing_metric_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimates for missing metrics, and the reward that counting them as 0 denies."""
    return estimates.missing_metric_estimates(_roster(spark, tables_dir))


def reward_policy_comparison(spark: SparkSession, tables_dir: str,
                             proposals: dict = audits.WEIGHT_PROPOSALS) -> DataFrame:
    """What other score weights would do to badges and points."""
    return audits.compare_weights(_roster(spark, tables_dir), proposals)


def employee_job_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who held which role in which department, from when to when."""
    return audits.job_history(_snapshots(spark, tables_dir))


def route_guard_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who tried pages that their role may not open, how often and when."""
    return audits.refused_pages(read_table(spark, tables_dir, "activity_log"), read_table(spark, tables_dir, "accounts"))
