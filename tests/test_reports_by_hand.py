"""Reports over snapshots, activity and accounts on a few rows made up for the test, with results
worked out by hand."""

from datetime import date, datetime, timedelta

from meritspark import policy
from meritspark.operators import snapshots
from meritspark.operators.accounts import account_rewards
from meritspark.operators.activity import late_arrivals, route_daily_usage

GOLD, SILVER, BRONZE = (f"{name} Performance Badge" for name in ("Gold", "Silver", "Bronze"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_tier_transitions(spark):
    # Snapshot 3 follows 1. E1 counts by its first line, E3 and E4 are in one snapshot only.
    lines = [(1, 2, " e1", GOLD), (1, 3, "E1", BRONZE), (1, 4, "E2", SILVER), (1, 5, "E3", GOLD), (1, 6, "E5", GOLD),
             (3, 9, "E1", BRONZE), (3, 8, "e1 ", SILVER), (3, 7, "E2", SILVER), (3, 6, "E4", GOLD), (3, 5, "e5", SILVER),
             (3, 4, None, GOLD)]
    df = spark.createDataFrame(lines, "snapshot_id long, line_no long, employee_id string, badge_earned string")
    got = snapshots.tier_transitions(df).select("snapshot_id", "from_badge", "to_badge", "employees")
    assert rows(got) == [(3, GOLD, SILVER, 2), (3, SILVER, SILVER, 1)]


def test_repeat_review_cases(spark):
    lines = [(1, "E1", True), (1, "e1 ", False), (2, "E1", False), (4, " E1", True), (1, "E2", True), (1, "E2", True),
             (2, "E3", True), (3, "E3", True), (4, "E3", True), (1, None, True), (2, None, True)]
    df = spark.createDataFrame(lines, "snapshot_id long, employee_id string, needs_manager_review boolean")
    assert rows(snapshots.repeat_review_cases(df)) == [("E1", 2, 1, 4), ("E3", 3, 2, 4)]


def test_headcount_changes(spark):
    # Snapshot 5 holds no usable id, so everybody left; in 6 one employee is back.
    lines = [(1, "E1"), (1, " e1"), (1, "E2"), (1, None), (3, "E2"), (3, "E3"), (3, "E4"), (5, None), (6, "E2")]
    df = spark.createDataFrame(lines, "snapshot_id long, employee_id string")
    assert rows(snapshots.headcount_changes(df)) == [(1, 2, 2, 0), (3, 3, 2, 1), (5, 0, 0, 3), (6, 1, 1, 0)]


def test_activity_days(spark):
    night = datetime(2026, 3, 1, 23, 59, 59)
    hour = timedelta(hours=1)
    moment = timedelta(microseconds=1)
    events = [(1, "u1", night, night + hour, "/a", "view"), (1, "u1", night, night + hour, "/a", "view"),
              (2, "u1", night, night + hour + moment, "/a", "view"), (3, None, night, night, "/a", "view"),
              (4, "u2", night, night, "/A", "view"), (5, "u2", night + hour, night + 3 * hour, "/a", "view")]
    df = spark.createDataFrame(events, "event_id long, user_id string, event_ts timestamp, received_ts timestamp, "
                                       "route string, event_type string")
    first, second = date(2026, 3, 1), date(2026, 3, 2)
    assert rows(route_daily_usage(df)) == [
        (first, "/A", "view", 1, 1), (first, "/a", "view", 3, 1), (second, "/a", "view", 1, 1)]
    assert rows(late_arrivals(df)) == [(first, 4, 1, 3600.000001), (second, 1, 1, 7200.0)]


def test_account_rewards(spark):
    accounts = spark.createDataFrame(
        [("u1", "a@x", "e1", "employee"), ("u2", "b@x", "E1", "employee"), ("u3", "c@x", "E1", "manager"),
         ("u4", "d@x", None, "employee"), ("u5", "e@x", "E9", "employee"), ("u6", "f@x", "E2", "employee")],
        "user_id string, email string, employee_id string, role string")
    # The id of line 4 has a blank, which counts here.
    lines = [(3, "E1", 70.0, BRONZE), (2, "e1", 91.0, GOLD), (4, "E2 ", 50.0, BRONZE), (5, None, 99.0, GOLD)]
    analysis = spark.createDataFrame(lines, "line_no long, employee_id string, total_score double, badge_earned string")
    got = account_rewards(accounts, analysis).select("user_id", "email", "line_no", "employee_id", "total_score", "badge_earned")
    assert rows(got) == [("u1", "a@x", 2, "e1", 91.0, GOLD), ("u2", "b@x", 2, "e1", 91.0, GOLD)]


def test_badge_names_are_those_of_the_policy():
    assert {GOLD, SILVER, BRONZE} <= {tier.badge for tier in policy.TIERS}
