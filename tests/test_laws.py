"""Laws of the approximate and fitted jobs, checked against exact brute-force results."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from conftest import tables
from meritspark.plans import queries as q
from meritspark.plans.analysis import analyse_roster, scored_roster
from meritspark.sources.tables import read_table


def test_approx_daily_active_users_within_five_percent(spark):
    d = tables("sf0.01")
    got = {r["day"]: r["active_users"] for r in q.approx_daily_active_users(spark, d).collect()}
    log = spark.read.parquet(f"{d}/activity_log.parquet").where(F.col("user_id").isNotNull()).collect()
    exact = defaultdict(set)
    for r in log:
        exact[r["event_ts"].date()].add(r["user_id"])
    assert set(got) == set(exact)
    for day, users in exact.items():
        assert abs(got[day] - len(users)) <= max(1, round(0.05 * len(users))), day


def test_approx_score_quantiles_rank_error(spark):
    d = tables("sf0.01")
    got = {r["department"]: r for r in q.approx_score_quantiles(spark, d).collect()}
    scores = defaultdict(list)
    for r in q.score_rows(spark, d).join(read_table(spark, d, "staff_metrics").select("line_no", "department"),
                                         "line_no").collect():
        scores[r["department"]].append(r["total_score"])
    assert set(got) == set(scores)
    for dep, values in scores.items():
        values.sort()
        n = len(values)
        assert got[dep]["lines"] == n
        for p, col in [(0.10, "q10"), (0.25, "q25"), (0.50, "q50"), (0.75, "q75"), (0.90, "q90")]:
            v = got[dep][col]
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = math.ceil(p * n)
            assert lo - 0.01 * n - 1e-9 <= target <= hi + 0.01 * n + 1e-9, (dep, col)


def test_fitted_groups_obey_nearest_mean_law(spark):
    roster = read_table(spark, tables("sf0.01"), "staff_metrics")
    result = analyse_roster(roster)
    rows = result.analysis.join(scored_roster(roster).select("line_no", "s_attendance", "s_completion",
                                                             "s_feedback"), "line_no").collect()
    result.release()
    groups = defaultdict(list)
    for r in rows:
        groups[r["fairness_cluster"]].append((r["s_attendance"], r["s_completion"], r["s_feedback"]))
    means = {g: tuple(sum(p[i] for p in pts) / len(pts) for i in range(3)) for g, pts in groups.items()}
    assert len(means) == 3 and sum(len(v) for v in groups.values()) == len(rows)

    def d2(p, c):
        return sum((a - b) ** 2 for a, b in zip(p, c))

    for g, pts in groups.items():
        for p in pts:
            assert d2(p, means[g]) <= min(d2(p, m) for m in means.values()) + 1e-9
    names = {r["fairness_cluster"]: r["fairness_group"] for r in rows}
    mean_score = {g: sum(r["total_score"] for r in rows if r["fairness_cluster"] == g) / len(groups[g])
                  for g in groups}
    ranked = sorted(groups, key=lambda g: -mean_score[g])
    assert [names[g].split()[0] for g in ranked] == ["High", "Consistent", "Growth"]
