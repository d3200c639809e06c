"""Estimates for missing metrics, on rosters small enough to work out by hand."""

from __future__ import annotations

import os

from meritspark import policy
from meritspark.operators.estimates import missing_metric_estimates
from meritspark.plans import queries

A, C, FB = policy.FEATURES


def _roster(spark, lines):
    """Lines of (attendance, completion, feedback, every month's attendance)."""
    rows = [(n, a, c, f, m, m, m, m) for n, (a, c, f, m) in enumerate(lines)]
    return spark.createDataFrame(rows, "line_no long, " + ", ".join(f"{c} string" for c in policy.REQUIRED_COLUMNS))


def _by_line(df):
    return {r.line_no: r for r in df.collect()}


def test_estimate_is_the_median_of_similar_lines(spark):
    strong, weak = ("92", "91", "93", "92"), ("41", "42", "43", "41")
    lines = [strong] * 25 + [weak] * 40 + [("92", None, "93", "92"), ("n/a", "42", "", "41")]
    out = _by_line(missing_metric_estimates(_roster(spark, lines)))
    no_completion, two_missing = out[65], out[66]
    assert (no_completion.missing_metrics, no_completion.estimated_completion) == (1, 91.0)
    # 0.4 * 92 + 0.2 * 93, and with 0.4 * 91 more.
    assert (no_completion.total_score, no_completion.fair_score) == (55.4, 91.8)
    assert no_completion.fair_badge == "Gold Performance Badge" != no_completion.badge_earned
    assert (two_missing.missing_metrics, two_missing.estimated_attendance, two_missing.estimated_feedback) == (2, 41.0, 43.0)
    assert all(out[n].missing_metrics == 0 and out[n].fair_score == out[n].total_score for n in range(65))


def test_few_similar_lines_take_the_median_of_all(spark):
    lines = [("50", "60", "70", "50")] * 3 + [("99", None, "99", "99"), (None, None, None, None)]
    out = _by_line(missing_metric_estimates(_roster(spark, lines)))
    assert out[3].estimated_completion == 60.0
    assert (out[4].estimated_attendance, out[4].estimated_completion, out[4].estimated_feedback) == (50.0, 60.0, 70.0)


def test_metric_without_any_value_is_zero(spark):
    out = _by_line(missing_metric_estimates(_roster(spark, [("50", None, "70", "50"), ("150", "x", "-5", None)])))
    assert [out[n].estimated_completion for n in (0, 1)] == [0.0, 0.0]
    assert out[1].total_score == out[1].fair_score == 40.0
    assert missing_metric_estimates(_roster(spark, [])).count() == 0


def test_estimates_beat_the_median(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    estimated = queries.missing_metric_estimates(spark, folder).toPandas().set_index("line_no")
    cleaned = queries.clean_metrics(spark, folder).toPandas().set_index("line_no")
    corrections = queries.roster_value_corrections(spark, folder).toPandas()
    assert len(estimated) == len(cleaned) and estimated.notna().all().all()
    assert (estimated.fair_score >= estimated.total_score).all()
    absent = corrections[corrections.reason.isin(["missing", "not a number"])]
    for metric, column in zip(policy.FEATURES, ("estimated_attendance", "estimated_completion", "estimated_feedback")):
        known = cleaned[metric].drop(absent.line_no[absent.column_name == metric])
        assert estimated[column].between(0, 100).all()
        error = (estimated[column].reindex(known.index) - known).abs().mean()
        assert error <= 0.7 * (known - known.median()).abs().mean()
