"""Batch jobs that write tables: ingest, analysis, exports, manager report, signup, store.

Each job takes its input DataFrames and output folders explicitly. Written results are
read back for the caller, so what a job returns is exactly what it stored.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .. import policy
from ..operators import accounts as acc
from ..operators import reports
from ..operators.cleaning import CLEANED_COLUMNS, clean_metrics
from ..policy import DEFAULT_POLICY, RewardPolicy
from ..operators.ordering import with_position
from ..sources.accounts import (PLACED_SCHEMA, PUBLIC_FIELDS, parse_instant, read_account_file, read_account_store,
                                read_live_store, with_store_schema, write_account_store)
from ..sources.exports import read_csv_text, write_csv
from ..sources.roster import read_roster, require_columns
from ..sources.versions import latest_version, publish, version_parts, write_part
from .analysis import ANALYSIS_COLUMNS, EXPORT_COLUMNS, RosterAnalysis, analyse_roster, scored_roster

_log = logging.getLogger(__name__)

INGEST_COLUMNS = ("line_no", "employee_id", "employee_name", "department", "role") + \
    CLEANED_COLUMNS + ("badge_history",)
PLACEHOLDER_COLUMNS = ("certificate_placeholder", "badge_placeholder")


def roster_ingest(roster: DataFrame, out_path: str) -> DataFrame:
    """Check required columns, clean every metric and write a typed roster table (Parquet).

    Nothing is dropped or merged; identity text is copied unchanged; the stale placeholder
    columns are not carried; other extra columns pass through into the written table.
    """
    require_columns(roster)
    cleaned = clean_metrics(roster).drop(*[c for c in PLACEHOLDER_COLUMNS if c in roster.columns])
    for c in ("employee_id", "employee_name", "department", "role", "badge_history"):
        if c not in cleaned.columns:
            cleaned = cleaned.withColumn(c, F.lit(None).cast("string"))
    extra = [c for c in cleaned.columns if c not in INGEST_COLUMNS]
    cleaned.select(*INGEST_COLUMNS, *extra).write.mode("overwrite").parquet(out_path)
    spark = roster.sparkSession
    return spark.read.parquet(out_path).select(*INGEST_COLUMNS)


@dataclass
class WrittenAnalysis:
    analysis: DataFrame
    cluster_summary: DataFrame
    analysis_path: str
    summary_path: str


def write_reward_analysis(roster: DataFrame, out_dir: str,
                          rules: RewardPolicy = DEFAULT_POLICY) -> WrittenAnalysis:
    """Run the fitted analysis once and store it with the cluster summary beside it.

    The stored table is the single source for every report of the run, so reports never
    refit the peer groups.
    """
    result: RosterAnalysis = analyse_roster(roster, rules)
    analysis_path, summary_path = f"{out_dir}/analysis", f"{out_dir}/cluster_summary"
    result.analysis.write.mode("overwrite").parquet(analysis_path)
    result.release()
    spark = roster.sparkSession
    stored = spark.read.parquet(analysis_path)
    from ..operators.peers import cluster_summary, cluster_table
    summary = cluster_summary(cluster_table(stored.select(
        "fairness_cluster", "employee_id", "total_score", *policy.FEATURES, "needs_manager_review")))
    if result.model is None:
        summary = summary.withColumn("fairness_group", F.lit(policy.SINGLE_GROUP_NAME))
    summary.write.mode("overwrite").parquet(summary_path)
    return WrittenAnalysis(stored.select(*ANALYSIS_COLUMNS), spark.read.parquet(summary_path).orderBy("position"),
                           analysis_path, summary_path)


@dataclass
class ExportRun:
    rows: DataFrame
    rows_analysed: int
    review_cases: int
    export_path: str


def reward_export(roster: DataFrame, work_dir: str, export_path: str,
                  rules: RewardPolicy = DEFAULT_POLICY) -> ExportRun:
    """Analyse the roster, replace the 21-column BI export and report the run's counts."""
    written = write_reward_analysis(roster, work_dir, rules)
    export = written.analysis.select(*EXPORT_COLUMNS)
    # The lines are counted as they are written, not in a second pass.
    counts = Observation("export")
    write_csv(export.observe(counts, F.count(F.lit(1)).alias("rows"),
                             F.count_if("needs_manager_review").alias("reviews")), export_path)
    run = ExportRun(export, counts.get["rows"], counts.get["reviews"], export_path)
    _log.info("rows analysed: %d, review cases: %d", run.rows_analysed, run.review_cases)
    return run


def full_export(analysis: DataFrame, export_path: str) -> DataFrame:
    """Write the whole analysis as UTF-8 CSV and return the file read back as text."""
    write_csv(analysis, export_path)
    return read_csv_text(analysis.sparkSession, export_path)


def manager_report(analysis: DataFrame, cluster_summary: DataFrame, out_dir: str) -> DataFrame:
    """Write the dashboard tables and return the headline figures of the analysed roster."""
    tables = {
        "badge_distribution": reports.badge_distribution(analysis),
        "department_ranking": reports.department_ranking(analysis),
        "cluster_summary": cluster_summary,
        "reward_decisions": reports.reward_decisions(analysis),
        "review_queue": reports.review_queue(analysis),
        "department_summary": reports.department_summary(analysis),
    }
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return reports.headline_figures(analysis)


def decide_signups(requests: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate requests and resolve their conflicts in order.

    Returns the outcome of each request and the rows of the new accounts, with `request_seq`."""
    checked = acc.signup_errors(requests).checkpoint()
    valid = checked.where("valid")
    conflicts = acc.resolve_signup_conflicts(valid, accounts)
    accepted = valid.join(conflicts.where(F.col("outcome") == "accepted").select("request_seq"), "request_seq")
    new_rows = acc.new_account_rows(accepted).checkpoint()
    message = (F.when(~F.col("valid"), F.array_join("errors", " "))
               .when(F.col("outcome") == "accepted", F.lit(policy.SIGNUP_OK))
               .otherwise(F.col("outcome")))
    outcomes = (checked.join(conflicts, "request_seq", "left")
                .select("request_seq",
                        (F.col("valid") & (F.col("outcome") == "accepted")).alias("accepted"),
                        message.alias("message")))
    return outcomes, new_rows


@dataclass
class SignupRun:
    outcomes: DataFrame
    new_accounts: DataFrame
    store_path: str


def process_signups(requests: DataFrame, accounts: DataFrame, store_path: str) -> SignupRun:
    """Decide the requests and write existing plus accepted accounts to `store_path`.

    The account table that was read is not modified."""
    outcomes, new_rows = decide_signups(requests, accounts)
    write_account_store(acc.appended_store(accounts, new_rows), store_path, "overwrite")
    return SignupRun(outcomes, new_rows, store_path)


def open_live_store(accounts: DataFrame, store: str) -> None:
    """Start a live store with a copy of `accounts`, in the order in which they were created."""
    order = [parse_instant("created_at").asc_nulls_last(), F.col("user_id").asc()]
    placed = with_position(with_store_schema(accounts), order, "store_position")
    part = write_part(placed.select(*PLACED_SCHEMA.names), store)
    publish(accounts.sparkSession, store, 1, [part])


def sign_up(requests: DataFrame, store: str) -> DataFrame:
    """Decide signup requests against a live store and append the accepted accounts to it.

    The new accounts follow the others in request order. They count from the moment at which the
    new version is published: a run that breaks off before leaves the store as it was, and one that is
    repeated finds its accounts there and adds none. Returns the outcome of each request."""
    spark = requests.sparkSession
    version = latest_version(spark, store)
    accounts = read_live_store(spark, store, version)
    outcomes, new_rows = decide_signups(requests, accounts)
    if not new_rows.isEmpty():
        last = accounts.agg(F.coalesce(F.max("store_position"), F.lit(0))).first()[0]
        placed = with_position(new_rows, [F.col("request_seq").asc()], "place").withColumn(
            "store_position", F.col("place") + last)
        part = write_part(placed.select(*PLACED_SCHEMA.names), store)
        publish(spark, store, version + 1, [*version_parts(spark, store, version), part])
    return outcomes


def import_account_file(spark: SparkSession, path: str, table_path: str) -> DataFrame:
    """Write the accounts of the sign-in application's file as a typed table, without credentials,
    and return it as stored."""
    read_account_file(spark, path).write.mode("overwrite").parquet(table_path)
    return spark.read.schema(PLACED_SCHEMA).parquet(table_path)


def seed_account_store(accounts: DataFrame, store_path: str, mode: str = "overwrite") -> DataFrame:
    """Overwrite the store with `accounts`, or seed it only when none exists; read it back."""
    write_account_store(accounts, store_path, mode)
    return read_account_store(accounts.sparkSession, store_path).select(*PUBLIC_FIELDS)


def analyse_roster_file(spark: SparkSession, path: str) -> DataFrame:
    """Scores, badges and review flags of a plain CSV roster, by the records' position from 1.

    A file without a required column stops the job with an error that names all such columns."""
    roster = require_columns(read_roster(spark, path, "csv"))
    # Lines are counted with the header, records without it.
    return scored_roster(roster).select(
        (F.col("line_no") - 1).alias("record_no"), "employee_id", "employee_name", "department", "total_score",
        "reward_points", "badge_earned", "anomaly_flags", "needs_manager_review")
