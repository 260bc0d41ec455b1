"""Joins of near rows against comparisons of all pairs, and set sketches against exact counts."""

import random
from collections import Counter
from itertools import product

import pytest

from ridelake.operators.near import one_edit_apart, overlapping
from ridelake.operators.sketches import kept_members, set_sketches


@pytest.mark.parametrize("most", [2, 20_000])
def test_overlapping_ranges_equal_a_comparison_of_all_pairs(spark, most):
    pick = random.Random(1)

    def side(n):
        rows = [("busy", s, s + pick.randrange(40), k) for k in range(n) for s in [pick.randrange(-50, 90)]]
        # Ranges that fit nowhere, one point, and one that spans all others.
        return rows + [("busy", 5, 4, -1), (None, 0, 9, -2), ("busy", None, 3, -3), ("quiet", 7, 7, -4), ("busy", -500, 500, -5)] + rows[:3]

    left, right = side(40), side(30)
    schema = "route string, start int, end int, id int"
    got = overlapping(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), ["route"], 10, most)
    good = [[r for r in rows if None not in r and r[1] <= r[2]] for rows in (left, right)]
    want = Counter((a[3], b[3]) for a, b in product(*good) if a[0] == b[0] and a[1] <= b[2] and b[1] <= a[2])
    assert Counter((r.left.id, r.right.id) for r in got.collect()) == want
    assert "CartesianProduct" not in got._jdf.queryExecution().executedPlan().toString()


def edits(a, b):
    """Edit distance of two texts, row by row."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_codes_one_edit_apart_equal_a_comparison_of_all_pairs(spark):
    pick = random.Random(2)
    codes = {"".join(pick.choice("01é") for _ in range(pick.randrange(5))) for _ in range(60)} | {"MV51", "MV51 ", "VM51", ""}
    rows = spark.createDataFrame([(c,) for c in [*codes, *codes, None]], "c string")
    got = [tuple(r) for r in one_edit_apart(rows, "c").collect()]
    assert sorted(got) == sorted((a, b) for a, b in product(codes, codes) if edits(a, b) == 1)


def test_sketches_count_shared_members_within_their_error(spark):
    # Twenty thousand vehicles in the first month, of which half stay.
    rows = spark.range(30_000).selectExpr("'r' as route", "cast(id as string) as vehicle", "explode(array(0, 1)) as later")
    rows = rows.where("cast(vehicle as int) between later * 10000 and 20000 + later * 10000 - 1")
    rows = rows.selectExpr("route", "vehicle", "add_months(date'2025-01-01', later) as month")
    first, second = kept_members(set_sketches(rows, ["route", "month"], "vehicle"), "route").orderBy("month").collect()
    assert first.kept == 0
    assert abs(first.members - 20_000) < 20_000 * 4 / 64 and abs(second.kept - 10_000) < 10_000 * 4 * 3**0.5 / 64
