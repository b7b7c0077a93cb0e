"""Card patterns on small made-up purchases and against reference SQL."""

from __future__ import annotations

import pytest

from duck import assert_same_rows
from txnguard.operators.card_history import add_velocity, fast_travel
from txnguard.plans import card_patterns

CASES = [
    (card_patterns.card_velocity_features, card_patterns.CARD_VELOCITY_FEATURES_SQL),
    (card_patterns.impossible_travel, card_patterns.IMPOSSIBLE_TRAVEL_SQL),
    (card_patterns.common_purchase_points, card_patterns.COMMON_PURCHASE_POINTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_same_rows(job(spark, folder), folder, sql)


def test_velocity_over_midnight(spark):
    day = 86400
    times = [day - 10, day - 10, day - 9, day + 3590, day + 3591, 2 * day - 9, 2 * day - 8, None]
    rows = spark.createDataFrame([("c", t, 1.0 if i else None) for i, t in enumerate(times)], "cc_num string, seconds long, amt double")
    found = sorted((r[1] or 0, *r[3:]) for r in add_velocity(rows).collect())
    assert found == [(0, None, None, None, None), (day - 10, 0, 0.0, 0, 0.0), (day - 10, 0, 0.0, 0, 0.0), (day - 9, 2, 1.0, 2, 1.0),
                     (day + 3590, 3, 2.0, 3, 2.0), (day + 3591, 2, 2.0, 4, 3.0), (2 * day - 9, 0, 0.0, 3, 3.0),
                     (2 * day - 8, 1, 1.0, 3, 3.0)]


def test_travel_between_hours_and_copies(spark):
    # Card a jumps 10 degrees of longitude (1112 km) over an hour's end, back a day later, and at once in one second.
    rows = [(1, "a", 3599, 0.0, 0.0), (1, "a", 3599, 0.0, 0.0), (2, "a", 3700, 0.0, 10.0), (3, "a", 90100, 0.0, 0.0),
            (4, "a", 90100, 0.0, 1.0), (5, "b", 3700, 0.0, 50.0)]
    found = fast_travel(spark.createDataFrame(rows, "row_index long, cc_num string, seconds long, lat double, long double"))
    assert sorted((r.row_index, r.previous_row_index, round(r.km), r.seconds) for r in found.collect()) == [
        (2, 1, 1112, 101), (4, 3, 111, 0)]
