"""Writing jobs: what they store and return, on rows built by the tests (people are invented)."""

import csv
import glob

import pytest
from pyspark.sql import functions as F

from meritspark import policy
from meritspark.plans import jobs
from meritspark.plans.analysis import EXPORT_COLUMNS
from meritspark.sources.roster import MissingColumnsError

METRICS = list(policy.REQUIRED_COLUMNS)


def roster(spark, n=12, history=True, extra=False):
    rows = []
    for i in range(n):
        a, c, f = str(50 + 4 * i), str(95 - 3 * i), str(60 + (i * 7) % 35)
        row = [i + 2, f"EMP{i:08d}", f"Person, {i} \"Q\"", "Sales" if i % 2 else "HR", "Analyst",
               a, c, f, a, a, a, a]
        if history:
            row.append(str(100 * i))
        row.append("Progress Badge")
        if extra:
            row.append(f"note {i}")
        rows.append(tuple(row))
    cols = ["line_no", "employee_id", "employee_name", "department", "role"] + METRICS
    cols += (["reward_history_points"] if history else []) + ["badge_history"] + (["site"] if extra else [])
    schema = ", ".join(f"{c} {'long' if c == 'line_no' else 'string'}" for c in cols)
    return spark.createDataFrame(rows, schema)


def test_ingest_defaults_history_and_keeps_extra_columns(spark, scratch_dir):
    out = f"{scratch_dir}/roster"
    got = jobs.roster_ingest(roster(spark, history=False, extra=True), out).collect()
    assert len(got) == 12 and all(r["reward_history_points"] == 0.0 for r in got)
    assert "site" not in got[0].asDict()
    stored = spark.read.parquet(out)
    assert "site" in stored.columns and "certificate_placeholder" not in stored.columns


def test_ingest_stops_on_missing_columns(spark, scratch_dir):
    with pytest.raises(MissingColumnsError):
        jobs.roster_ingest(roster(spark).drop("attendance_apr"), f"{scratch_dir}/roster")


def test_reward_export_writes_21_columns(spark, scratch_dir):
    run = jobs.reward_export(roster(spark), f"{scratch_dir}/work", f"{scratch_dir}/export")
    assert run.rows_analysed == 12
    assert run.review_cases == run.rows.where(F.col("needs_manager_review")).count()
    files = glob.glob(f"{scratch_dir}/export/part-*.csv")
    records = [rec for path in files for rec in csv.reader(open(path, encoding="utf-8", newline=""))]
    header = records[0]
    assert header == list(EXPORT_COLUMNS)
    body = [r for r in records if r != header]
    assert len(body) == 12
    flags = {r[header.index("needs_manager_review")] for r in body}
    assert flags <= {"True", "False"}
    assert {r[header.index("employee_name")] for r in body} == {f'Person, {i} "Q"' for i in range(12)}
    rerun = jobs.reward_export(roster(spark), f"{scratch_dir}/work2", f"{scratch_dir}/export")
    assert rerun.rows_analysed == 12
    again = [rec for path in glob.glob(f"{scratch_dir}/export/part-*.csv")
             for rec in csv.reader(open(path, encoding="utf-8", newline="")) if rec != header]
    assert len(again) == 12


def test_manager_report_writes_dashboard_tables(spark, scratch_dir):
    written = jobs.write_reward_analysis(roster(spark), f"{scratch_dir}/work")
    out = f"{scratch_dir}/report"
    kpis = jobs.manager_report(written.analysis, written.cluster_summary, out).collect()
    assert kpis[0]["employees_analysed"] == 12
    for name in ("badge_distribution", "department_ranking", "cluster_summary", "reward_decisions",
                 "review_queue", "department_summary"):
        rows = spark.read.parquet(f"{out}/{name}").count()
        assert rows == kpis[0]["review_count"] if name == "review_queue" else rows > 0
    assert spark.read.parquet(f"{out}/reward_decisions").count() == 12


def test_signup_batch_outcomes_and_store(spark, scratch_dir):
    # Invented accounts and signup requests.
    accounts = spark.createDataFrame(
        [("u1", "Old One", "EMP-1", "old@example.com", "Sales", "employee", True, False, "2025-01-01T00:00:00+00:00")],
        "user_id string, full_name string, employee_id string, email string, department string, role string, "
        "role_locked boolean, admin_created boolean, created_at string")
    requests = spark.createDataFrame(
        [(1, "A", "EMP-9", "new@example.com", "Sales"),          # invalid name, claims nothing
         (2, "Ann Lee", "EMP-9", "new@example.com", "Sales"),    # accepted
         (3, "Bo Ray", "emp-1", "bo@example.com", "HR"),         # id taken by an account
         (4, " Cy Dee ", "EMP-10", " NEW@example.com", "HR"),    # email taken by request 2
         (5, "Di Fox", "EMP-11", "di@example.com", "Legal")],    # invalid department
        "request_seq long, full_name string, employee_id string, email string, department string")
    run = jobs.process_signups(requests, accounts, f"{scratch_dir}/store")
    got = {r["request_seq"]: (r["accepted"], r["message"]) for r in run.outcomes.collect()}
    assert got[1] == (False, policy.ERROR_NAME)
    assert got[2] == (True, policy.SIGNUP_OK)
    assert got[3] == (False, policy.CONFLICT_ID)
    assert got[4] == (False, policy.CONFLICT_EMAIL)
    assert got[5] == (False, policy.ERROR_DEPARTMENT)
    store = spark.read.json(f"{scratch_dir}/store").collect()
    assert sorted(r["email"] for r in store) == ["new@example.com", "old@example.com"]
    new = [r for r in store if r["email"] == "new@example.com"][0]
    assert new["role"] == "employee" and new["role_locked"] is True and new["admin_created"] is False
    assert new["created_at"].endswith("+00:00") and new["user_id"] != "u1"
    assert accounts.count() == 1
