"""Estimates against exact answers, within their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from ridelake.operators import sketches
from ridelake.plans import estimates
from ridelake.plans.common import raw_rows, silver_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def silver(spark):
    return silver_rows(spark, data_dir("sf0.01")).cache()


def test_distinct_vehicles_within_bounds(spark, silver):
    est = estimates.approx_distinct_vehicles_per_route_day(spark, data_dir("sf0.01"))
    exact = silver.groupBy("LINHA", "DATA").agg(F.countDistinct("VEICULO").alias("n"))
    rows = est.join(exact, (est.LINHA == exact.LINHA) & est.DATA.eqNullSafe(exact.DATA), "full").collect()
    assert all(r.est_vehicles is not None and r.n is not None for r in rows)
    small = [r for r in rows if r.n <= 100]
    assert all(r.est_vehicles == r.n for r in small)
    good = sum(1 for r in rows if abs(r.est_vehicles - r.n) <= 0.05 * r.n)
    assert good >= 0.95 * len(rows)


def test_distinct_routes_per_day_within_bounds(spark, silver):
    est = estimates.approx_distinct_routes_per_day(spark, data_dir("sf0.01"))
    exact = silver.groupBy("DATA").agg(F.countDistinct("LINHA").alias("n"))
    rows = est.join(exact, est.DATA.eqNullSafe(exact.DATA), "full").collect()
    good = sum(1 for r in rows if r.n is not None and r.est_routes is not None and abs(r.est_routes - r.n) <= 0.05 * r.n)
    assert good >= 0.95 * len(rows)


def test_quantiles_within_rank_error(spark, silver):
    est = {r.LINHA: r for r in estimates.approx_count_quantiles_per_route(spark, data_dir("sf0.01")).collect()}
    by_route = {}
    for r in silver.select("LINHA", "QTDE_PASSAGEIROS").collect():
        by_route.setdefault(r.LINHA, []).append(r.QTDE_PASSAGEIROS)
    assert set(est) == set(by_route)
    for route, values in by_route.items():
        values.sort()
        n = len(values)
        e = est[route]
        assert e.n_trips == n
        for q, v in ((0.5, e.p50), (0.9, e.p90), (0.99, e.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9, (route, q)


def test_heavy_hitters_find_every_frequent_route(spark, silver):
    est = {r.LINHA: r.est_trips for r in estimates.approx_heavy_hitter_routes(spark, data_dir("sf0.01")).collect()}
    counts = {r.LINHA: r["count"] for r in silver.groupBy("LINHA").count().collect()}
    n = sum(counts.values())
    for route, c in counts.items():
        if c >= 0.05 * n:
            assert route in est
        if c < 0.04 * n:
            assert route not in est
    for route, e in est.items():
        assert abs(e - counts[route]) <= 0.01 * n


def test_heavy_hitters_on_skewed_input(spark):
    # One value holds a third of the rows, spread over many partitions.
    df = spark.range(0, 30000, 1, 12).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.format_string("R%d", F.col("id") % 997)).alias("r")
    )
    est = {r.r: r.est_trips for r in sketches.heavy_hitters(df, "r", 0.05, 0.01).collect()}
    assert set(est) == {"HOT"} and abs(est["HOT"] - 10000) <= 300


def test_sample_is_repeatable_and_within_bounds(spark):
    tables = data_dir("sf0.01")
    a = estimates.sample_raw_rows_by_file(spark, tables)
    b = estimates.sample_raw_rows_by_file(spark, tables)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    raw = raw_rows(spark, tables)
    assert a.exceptAll(raw).count() == 0
    n = {r._source_url: r["count"] for r in raw.groupBy("_source_url").count().collect()}
    k = {r._source_url: r["count"] for r in a.groupBy("_source_url").count().collect()}
    for url, total in n.items():
        assert abs(k.get(url, 0) - 0.01 * total) <= 4 * math.sqrt(0.0099 * total) + 1
