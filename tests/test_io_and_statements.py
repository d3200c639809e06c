"""Roster CSV reading, statement filling and scorecard texts on rows built by the tests
(names, emails and templates are invented)."""

from pyspark.sql import functions as F

from meritspark.operators.cleaning import clean_metrics
from meritspark.operators.scorecards import statements, template_parts
from meritspark.sources.roster import read_roster


def test_csv_roster_treats_null_tokens_as_missing(spark, scratch_dir):
    path = f"{scratch_dir}/roster.csv"
    header = ("line_no,employee_id,employee_name,department,role,attendance_percent,project_completion_rate,"
              "peer_feedback_score,attendance_jan,attendance_feb,attendance_mar,attendance_apr,"
              "reward_history_points,badge_history\n")
    body = ('2,EMP1,"Doe, Jane",Sales,Analyst,NA, 90 ,n/a,1e2,150,-5,NaN,-3,None\n'
            '3,EMP2,Sam Roe,HR,Lead,85%,12d,70.5,inf,-inf,0x1p3,80,abc,Gold Performance Badge\n')
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(header + body)
    df = clean_metrics(read_roster(spark, path, "csv")).orderBy(F.col("line_no").cast("int")).collect()
    assert df[0]["employee_name"] == "Doe, Jane" and df[0]["badge_history"] is None
    assert [df[0][c] for c in ("attendance_percent", "project_completion_rate", "peer_feedback_score",
                               "attendance_jan", "attendance_feb", "attendance_mar", "attendance_apr",
                               "reward_history_points")] == [0, 90, 0, 100, 100, 0, 0, -3]
    assert [df[1][c] for c in ("attendance_percent", "project_completion_rate", "peer_feedback_score",
                               "attendance_jan", "attendance_feb", "attendance_mar", "attendance_apr",
                               "reward_history_points")] == [0, 0, 70.5, 100, 0, 0, 80, 0]


def test_template_parts_keep_unknown_and_css_braces():
    body = ".card{padding:1px} {employee_name} {Employee_Name} {unknown} {total_score}"
    parts = template_parts(body)
    assert parts == [(False, ".card{padding:1px} "), (True, "employee_name"),
                     (False, " {Employee_Name} {unknown} "), (True, "total_score")]


def test_statements_fill_and_escape(spark):
    cards = spark.createDataFrame(
        [("u1", "Ann <b>&</b>", "91.0", "ann@example.com")],
        "user_id string, employee_name string, total_score_text string, email string")
    templates = spark.createDataFrame(
        [(1, "en", "html", "<p>{employee_name}: {total_score}</p>{literal}"),
         (2, "en", "text", "{employee_name} {email} {{employee_name}}")],
        "template_id long, locale string, channel string, body string")
    got = {r["template_id"]: r["statement"] for r in statements(cards, templates).collect()}
    assert got[1] == "<p>Ann &lt;b&gt;&amp;&lt;/b&gt;: 91.0</p>{literal}"
    assert got[2] == "Ann <b>&</b> ann@example.com {Ann <b>&</b>}"
    assert statements(cards, templates.limit(0)).collect() == []


def test_role_scoped_rows_per_viewer_role(spark):
    from meritspark.operators.accounts import role_scoped_rows

    # Invented accounts and lines.
    accounts = spark.createDataFrame(
        [("m1", "manager", None), ("e1", "employee", "emp01"), ("x1", "Manager", None), ("a1", "auditor", "EMP01"),
         ("e2", "employee", None)],
        "user_id string, role string, employee_id string")
    rows = spark.createDataFrame([(2, "EMP01"), (3, "emp01"), (4, " EMP01"), (5, "EMP02"), (6, None)],
                                 "line_no long, employee_id string")

    def seen(viewer):
        return sorted(r["line_no"] for r in role_scoped_rows(accounts, rows, viewer).collect())

    assert seen("m1") == [2, 3, 4, 5, 6]
    assert seen("e1") == [2, 3]
    assert seen("x1") == [] and seen("a1") == [] and seen("e2") == [] and seen("nobody") == []
