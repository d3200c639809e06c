"""Edge cases of cleaning, scoring, tiers, flags, notes, initials and formatting on small
rows built by the tests (names and ids are invented)."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from meritspark import policy
from meritspark.functions import formats
from meritspark.functions.numbers import parse_number, rounded_ratio
from meritspark.functions.text import initials, strip_ws
from meritspark.operators.cleaning import clean_metrics
from meritspark.operators.peers import fairness_note
from meritspark.plans.analysis import analyse_roster, scored_roster
from meritspark.sources.roster import MissingColumnsError, require_columns

METRICS = list(policy.REQUIRED_COLUMNS)


def roster(spark, rows):
    """rows: list of (A, C, F) text triples; months copy A; ids are invented."""
    data = []
    for i, (a, c, f) in enumerate(rows, start=2):
        data.append((i, f"EMP{i:08d}", f"Test Person {i}", "Engineering", "Analyst", a, c, f, a, a, a, a,
                     "100", "Progress Badge"))
    schema = ("line_no long, employee_id string, employee_name string, department string, role string, "
              + ", ".join(f"{c} string" for c in METRICS)
              + ", reward_history_points string, badge_history string")
    return spark.createDataFrame(data, schema)


def test_unusable_and_unusual_numbers(spark):
    values = [None, "", "abc", "NaN", "85%", "12d", "12f", "0x1p3", "1,5", "n/a", "NA", "None",
              "  12  ", "\t77\n", "1e2", "-5", "150", "-inf", "inf", "Infinity", ".5", "12."]
    expected = [0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 12, 77, 100, 0, 100, 0, 100, 100, 0.5, 12]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(F.least(F.greatest(parse_number("v"), F.lit(0.0)), F.lit(100.0))).collect()]
    assert got == expected


def test_history_points_are_not_clamped(spark):
    df = spark.createDataFrame([("1500",), ("-3",), ("abc",), ("-inf",)], "v string")
    got = [r[0] for r in df.select(parse_number("v")).collect()]
    assert got == [1500.0, -3.0, 0.0, float("-inf")]


def test_cleaning_is_idempotent(spark):
    df = roster(spark, [("85%", " 90 ", "1e2"), ("NaN", "-5", "150")])
    once = clean_metrics(df)
    twice = clean_metrics(once.select([F.col(c).cast("string").alias(c) if c in METRICS + ["reward_history_points"]
                                       else F.col(c) for c in once.columns]))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_missing_columns_named_in_one_error(spark):
    df = roster(spark, [("90", "90", "90")]).drop("peer_feedback_score", "attendance_jan")
    with pytest.raises(MissingColumnsError) as err:
        require_columns(df)
    assert str(err.value) == "Missing required columns: peer_feedback_score, attendance_jan"


@pytest.mark.parametrize("value,badge", [("90", "Gold"), ("80", "Silver"), ("70", "Bronze"),
                                         ("60", "Progress"), ("59.99", "Coaching"), ("89.996", "Gold")])
def test_tier_edges(spark, value, badge):
    row = scored_roster(roster(spark, [(value, value, value)])).collect()[0]
    assert row["badge_earned"].startswith(badge)


def test_points_round_half_to_even(spark):
    rows = scored_roster(roster(spark, [("72.25", "72.25", "72.25"), ("72.75", "72.75", "72.75")])) \
        .orderBy("line_no").collect()
    assert [r["total_score"] for r in rows] == [72.25, 72.75]
    assert [r["reward_points"] for r in rows] == [722, 728]


def test_metric_tie_goes_to_attendance(spark):
    row = scored_roster(roster(spark, [("80", "80", "80")])).collect()[0]
    assert "your strongest area is attendance." in row["motivation_trigger"]


@pytest.mark.parametrize("a,c,f,flag", [
    ("5", "85", "70", policy.FLAG_TECHNICAL), ("6", "85", "70", None), ("5", "84", "70", None),
    ("90", "64", "70", policy.FLAG_LOW_COMPLETION), ("90", "65", "70", None), ("89", "64", "70", None),
    ("70", "80", "54", policy.FLAG_FEEDBACK_MISMATCH), ("70", "80", "55", None), ("70", "79", "54", None),
])
def test_rule_edges(spark, a, c, f, flag):
    # Two padding rows keep the population statistics away from the rule under test.
    df = roster(spark, [(a, c, f)] + [("70", "70", "70")] * 2)
    row = scored_roster(df).orderBy("line_no").collect()[0]
    rules = [x for x in row["anomaly_flags"].split("; ") if not x.startswith(policy.OUTLIER_PREFIX)]
    if flag:
        assert rules == [flag]
    else:
        assert rules in (["Clear"], [])


def test_two_rules_in_order(spark):
    row = scored_roster(roster(spark, [("0", "90", "40"), ("70", "70", "70"), ("71", "72", "73")])) \
        .orderBy("line_no").collect()[0]
    parts = row["anomaly_flags"].split("; ")
    assert parts[:2] == [policy.FLAG_TECHNICAL, policy.FLAG_FEEDBACK_MISMATCH]
    assert row["needs_manager_review"]


def test_constant_feature_is_never_an_outlier(spark):
    rows = [("80", str(50 + i), str(60 + 2 * i)) for i in range(20)] + [("80", "100", "0")]
    out = scored_roster(roster(spark, rows)).collect()
    assert all(r["z_attendance"] is None and r["s_attendance"] == 0.0 for r in out)
    assert not any("attendance percent" in r["anomaly_flags"] for r in out)


def test_outlier_flag_lists_features_in_order(spark):
    rows = [("80", "80", "80")] * 30 + [("0", "0", "80")]
    out = scored_roster(roster(spark, rows)).orderBy(F.col("line_no").desc()).first()
    assert (policy.OUTLIER_PREFIX + "attendance percent, project completion rate") in out["anomaly_flags"]


@pytest.mark.parametrize("delta,word", [(5.0, "Above"), (4.99, "Aligned"), (-4.99, "Aligned"), (-5.0, "Below")])
def test_note_edges(spark, delta, word):
    df = spark.createDataFrame([(delta, False), (delta, True)], "d double, review boolean")
    notes = [r[0] for r in df.select(fairness_note(F.col("review"), F.col("d"))).collect()]
    assert notes[0].startswith(word)
    assert notes[1] == policy.NOTE_PAUSE


def test_single_line_roster_uses_single_group(spark):
    out = analyse_roster(roster(spark, [("90", "90", "90")])).analysis.collect()
    assert len(out) == 1
    assert out[0]["fairness_group"] == policy.SINGLE_GROUP_NAME
    assert out[0]["cluster_average_score"] == out[0]["total_score"]
    assert out[0]["score_vs_peer_group"] == 0.0


def test_two_distinct_lines_make_two_groups(spark):
    out = analyse_roster(roster(spark, [("90", "90", "90"), ("40", "50", "60")])).analysis.collect()
    assert len({r["fairness_cluster"] for r in out}) == 2


def test_identical_lines_make_one_group(spark):
    out = analyse_roster(roster(spark, [("70", "70", "70")] * 5)).analysis.collect()
    assert len({r["fairness_cluster"] for r in out}) == 1


def test_initials(spark):
    names = ["ab cd ef", "ab", "", "   ", None, "zoë x", " ana\tbo", "émile  zola"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(initials("n")).collect()]
    assert got == ["AC", "A", "U", "", "U", "ZX", "AB", "ÉZ"]


def test_strip_matches_python(spark):
    samples = ["  a b  ", " x ", "\tq\n", "　", "x", None, "\x1cz\x1f"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(strip_ws("s")).collect()]
    assert got == [None if s is None else s.strip() for s in samples]


def test_fixed_places_match_python_formatting(spark):
    rnd = random.Random(7)
    values = [72.35, 0.25, 1234.55, 0.05, 2.675, -0.0, -0.004, 99.995, 100.0, 0.0]
    values += [round(rnd.uniform(0, 100), rnd.choice([1, 2, 3])) for _ in range(3000)]
    values += [rnd.uniform(-100, 100) for _ in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", formats.fixed(F.col("x"), 1).alias("one"), formats.fixed(F.col("x"), 2).alias("two"),
                     formats.signed(F.col("x"), 2).alias("signed")).collect()
    for r in rows:
        x = r["x"]
        py1, py2 = f"{x:.1f}", f"{x:.2f}"
        if x < 0 and py1 == "-0.0":
            py1 = "-0.0"
        assert r["one"] == (py1 if py1 != "-0.0" else "0.0") or r["one"] == py1, x
        assert r["two"] == (py2 if py2 != "-0.00" else "0.00") or r["two"] == py2, x
        sign = "+" if x >= 0 else "-"
        assert r["signed"] == sign + f"{abs(x):.2f}", x


def test_rounded_ratio_is_exact(spark):
    rnd = random.Random(3)
    pairs = [(rnd.randrange(0, 10**12), rnd.randrange(1, 10**6)) for _ in range(2000)]
    pairs += [(5, 2), (7, 2), (15, 10), (25, 10), (0, 3)]
    df = spark.createDataFrame(pairs, "n long, d long")
    for r in df.select("n", "d", rounded_ratio(F.col("n"), F.col("d")).alias("q")).collect():
        assert r["q"] == round(Fraction(r["n"], r["d"])), (r["n"], r["d"])


def test_score_bounds_and_monotonicity(spark):
    rnd = random.Random(9)
    rows = []
    for i in range(400):
        base = [round(rnd.uniform(-20, 120), 1) for _ in range(3)]
        which = rnd.randrange(3)
        raised = list(base)
        raised[which] = round(raised[which] + rnd.uniform(0, 30), 1)
        rows.append((2 * i + 2, *[str(v) for v in base]))
        rows.append((2 * i + 3, *[str(v) for v in raised]))
    df = roster(spark, [(a, c, f) for _, a, c, f in rows])
    scores = [r["total_score"] for r in scored_roster(df).orderBy("line_no").collect()]
    assert all(0.0 <= s <= 100.0 for s in scores)
    assert all(scores[i] <= scores[i + 1] for i in range(0, len(scores), 2))
