"""Tables with history and as-of joins, against brute force and full rebuilds."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ridelake.operators.history import asof_join
from ridelake.operators.replay import fact_versions
from ridelake.operators.trips import peak_vehicles
from ridelake.plans import history
from ridelake.plans.common import raw_rows
from ridelake.sinks.tables import write_clustered
from ridelake.spec import RIDERSHIP
from tests.conftest import data_dir


@pytest.mark.parametrize("parts", [1, 7])
def test_asof_join_equals_brute_force(spark, parts):
    draw = random.Random(4)
    # Made-up rows: one key holds half of them, keys and times are missing or repeat, and parts cut through keys.
    def rows(n):
        return [(k, draw.choice(["hot"] * 5 + ["a", "b", "c", None]), draw.choice([None, *range(60)])) for k in range(n)]

    left, right = rows(400), [r for r in rows(60) if r[1] != "b"]
    old = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = asof_join(spark.createDataFrame(left, "id int, k string, t int"), spark.createDataFrame(right, "id int, k string, t int"), ["k"], "t")
        assert got.columns == ["id", "k", "t", "match"]
        found = {r.id: r.match and tuple(r.match) for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old[0])
        spark.conf.set("spark.sql.adaptive.enabled", old[1])
    assert len(found) == len(left)
    for i, k, t in left:
        earlier = [r for r in right if r[1] == k and r[2] is not None and t is not None and r[2] <= t]
        assert found[i] == max(earlier, key=lambda r: (r[2], r[0]), default=None)


def test_asof_join_with_an_empty_side(spark):
    some, none = spark.createDataFrame([(1, "a")], "t int, k string"), spark.createDataFrame([], "t int, k string")
    assert asof_join(some, none, ["k"], "t").first().match is None
    assert asof_join(none, some, ["k"], "t").count() == 0


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_route_history_grows_with_deliveries_as_if_built_at_once(spark, scratch):
    raw = raw_rows(spark, data_dir("sf0.001"))
    stamp = F.col("_ingestion_timestamp")
    times = [r[0] for r in raw.select(stamp).distinct().orderBy(stamp).collect()]
    cuts = [times[len(times) // 2], times[-1]]
    root = f"{scratch}/route-history"
    history.update_route_history(spark, raw.where(stamp <= cuts[0]), None, root)
    grown = history.update_route_history(spark, raw, raw.where(stamp > cuts[0]), root)
    assert same(grown, history.update_route_history(spark, raw, None, f"{root}-whole"))


def test_fact_history_takes_a_load_without_replaying_others(spark, scratch):
    raw = raw_rows(spark, data_dir("sf0.001"))
    stamp = F.col("_ingestion_timestamp")
    *_, last = [r[0] for r in raw.select(stamp).distinct().orderBy(stamp).collect()]
    path, key = f"{scratch}/fact-history", [RIDERSHIP.date]
    write_clustered(fact_versions(raw.where(stamp < F.lit(last))), path, key, [RIDERSHIP.route])
    for _ in range(2):
        history.add_load_to_history(spark, raw, last, path)
        assert same(history.read_fact_history(spark, path), fact_versions(raw).select(*history.FACT_HISTORY_COLUMNS))


def test_peak_vehicles_by_hand(spark):
    day, url = date(2025, 3, 4), "https://feed.invalid/OP9/X.CSV"
    # Made-up departures: V1 pauses for two hours, V2 runs meanwhile and past midnight, V3 once.
    times = {"V1": [600, 660, 780, 790], "V2": [650, 700, 785, 860, 1441], "V3": [660]}
    rows = [(day, v, t, url) for v, ts in times.items() for t in ts] + [(day, None, 660, url), (day, "V4", None, url), (None, "V4", 5, url)]
    trips = spark.createDataFrame(rows, "DATA date, VEICULO string, departure_min int, _SOURCE_URL string")
    assert [tuple(r) for r in peak_vehicles(trips).collect()] == [("OP9", day, 3, 660, 3, 10)]
