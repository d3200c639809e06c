"""Audits on a few rows made up for the test, with results worked out by hand."""

from datetime import datetime

from pyspark.sql import functions as F

from meritspark.operators import audits
from meritspark.operators.cleaning import CLEANED_COLUMNS


def roster(spark, *lines):
    return spark.createDataFrame([(n, "E", *values) for n, values in enumerate(lines, 2)],
                                 "line_no long, employee_id string, " + ", ".join(f"`{c}` string" for c in CLEANED_COLUMNS))


def test_corrected_values(spark):
    got = audits.value_corrections(roster(spark, (" 12 ", "1e2", "85%", None, "", "-5", "inf", "-7"), ("0",) * 8))
    assert sorted((CLEANED_COLUMNS.index(r.column_name), r.reason, r.used_value) for r in got.collect()) == [
        (2, "not a number", 0.0), (3, "missing", 0.0), (4, "missing", 0.0), (5, "out of range", 0.0),
        (6, "out of range", 100.0)]


def test_standard_weights_change_nothing(spark):
    lines = roster(spark, ("90", "80", "70", *"11111"), ("10", "95", "99", *"11111"), ("10", "95", "99", *"11111"))
    same = audits.compare_weights(lines, {"standard": (0.4, 0.4, 0.2)}).collect()
    assert sum(r.lines for r in same) == 3 and all(r.current_badge == r.new_badge and not r.points_change for r in same)
    # 0.5 * 90 + 0.3 * 80 + 0.2 * 70 = 83 against 82; 53.3 against 61.8, twice.
    changed = audits.compare_weights(lines, {"attendance": (0.5, 0.3, 0.2)}).agg(F.sum("points_change")).first()[0]
    assert changed == 10 - 2 * 85


def test_job_periods(spark):
    day = [datetime(2026, m, 1) for m in range(1, 6)]
    rows = [(1, day[0], 2, " e1", "Ops", None), (2, day[1], 2, "E1", "Ops", None), (2, day[1], 3, "E1", "HR", None),
            (3, day[2], 2, "E2", "HR", "x"), (4, day[3], 2, "E1", "Ops", None)]
    got = audits.job_history(spark.createDataFrame(
        rows, "snapshot_id long, delivered_at timestamp, line_no long, employee_id string, department string, role string"))
    assert sorted((r.employee_key, r.first_snapshot, r.last_snapshot, r.valid_from, r.valid_to) for r in got.collect()
                  if r.employee_key == "E2" or r.last_snapshot < 4) == [("E1", 1, 2, day[0], day[2]), ("E2", 3, 3, day[2], day[3])]
    assert [r.valid_to for r in got.filter("last_snapshot = 4").collect()] == [None]


def test_refused_pages(spark):
    at = [datetime(2026, 1, 1, hour) for hour in range(8)]
    events = [(1, "u1", at[0], "/manager/export?x=1"), (1, "u1", at[0], "/manager/export?x=1"), (2, "u1", at[3], "/manager/dashboard"),
              (3, "u1", at[1], "/employee/dashboard"), (4, None, at[2], "/other"), (5, None, at[2], "/login"),
              (6, "u2", at[4], "/employee/dashboard"), (7, "u2", at[5], "/manager/export")]
    got = audits.refused_pages(
        spark.createDataFrame(events, "event_id long, user_id string, event_ts timestamp, route string"),
        spark.createDataFrame([("u1", "employee"), ("u2", "manager")], "user_id string, role string")).collect()
    assert sorted((str(r.user_id), r.message.split()[0], r.role, r.attempts, r.first_attempt, r.last_attempt) for r in got) == [
        ("None", "Please", None, 1, at[2], at[2]), ("u1", "Manager", "employee", 2, at[0], at[3]),
        ("u2", "Employee", "manager", 1, at[4], at[4])]


def test_scorecard_reach_counts_repeated_views_once(spark):
    from meritspark.operators.activity import scorecard_reach

    # Invented accounts and events.
    rewarded = spark.createDataFrame([("u1", "Gold"), ("u2", "Gold"), ("u3", "None yet")], "user_id string, badge_earned string")
    log = spark.createDataFrame(
        [(1, "u1", "scorecard_view"), (1, "u1", "scorecard_view"), (2, "u1", "scorecard_view"), (3, "u2", "login"),
         (4, None, "scorecard_view")], "event_id long, user_id string, event_type string")
    assert sorted(map(tuple, scorecard_reach(rewarded, log).collect())) == [("Gold", 2, 1, 2), ("None yet", 1, 0, 0)]


def test_routes_of_a_session_across_hours(spark):
    import datetime as dt

    from meritspark.operators.activity import session_routes

    def at(minute):
        return dt.datetime(2026, 2, 1, 8) + dt.timedelta(minutes=minute)

    # Invented visits: one session over three hours, then another after a long pause.
    visits = [(1, "/a", 50), (2, "/a", 65), (3, "/b", 70), (4, "/b", 110), (5, "/b", 130), (6, "/a", 131),
              (6, "/a", 131), (7, "/a", 300), (8, None, 301)]
    log = spark.createDataFrame([(e, "u1", r, at(m)) for e, r, m in visits],
                                "event_id long, user_id string, route string, event_ts timestamp")
    accounts = spark.createDataFrame([("u1", "manager")], "user_id string, role string")
    got = sorted((r.session_start, r.step, r.route, r.entered_at, r.events) for r in session_routes(log, accounts).collect())
    assert got == [(at(50), 1, "/a", at(50), 2), (at(50), 2, "/b", at(70), 3), (at(50), 3, "/a", at(131), 1),
                   (at(300), 1, "/a", at(300), 1), (at(300), 2, None, at(301), 1)]
