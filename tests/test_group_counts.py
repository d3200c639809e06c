"""Comparing numbers of peer groups, against distances computed in plain Python."""

import math

import pytest
from conftest import tables

from meritspark.operators.peers import S_COLS, compare_group_counts
from meritspark.plans.queries import peer_group_count_choice


def test_fits_and_separation(spark):
    corners = [(0, 0, 0), (9, 0, 0), (0, 9, 0), (0, 0, 9)]
    rows = [tuple(float(v + shift) for v in corner) for corner in corners for shift in (0, 0, 0.5, 1)]
    points = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in S_COLS)).repartition(3)
    models = compare_group_counts(points)
    assert list(models) == list(range(2, 9))
    for k, (model, separation) in models.items():
        found = [sorted((math.dist(row, c), i) for i, c in enumerate(model.centres)) for row in rows]
        assert [sum(d[0][1] == i for d in found) for i in range(k)] == list(model.members)
        assert model.cost == pytest.approx(sum(d[0][0] ** 2 for d in found), abs=1e-9)
        assert separation == pytest.approx(sum(1 - d[0][0] / d[1][0] for d in found) / len(rows))
    costs = [model.cost for model, _ in models.values()]
    assert costs == sorted(costs, reverse=True) and models[4][0].members == (4, 4, 4, 4)
    assert list(compare_group_counts(points.filter(f"{S_COLS[0]} = 9"))) == []
    assert list(compare_group_counts(points.limit(0))) == []


def test_one_number_of_groups_is_chosen(spark):
    rows = peer_group_count_choice(spark, tables("sf0.001"), starts=2).collect()
    separation = {r.k: r.separation for r in rows}
    assert {r.k for r in rows if r.chosen} == {max(separation, key=lambda k: (separation[k], -k))}
    assert len(rows) == sum(range(2, 9)) and len({sum(r.members for r in rows if r.k == k) for k in separation}) == 1
