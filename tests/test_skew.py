"""A key, route or group of copies holding a third of all rows: results stay
exact and the plans cut hot groups down before they are shuffled."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from ridelake.operators import quality, reports
from ridelake.operators.cleaning import refine
from ridelake.spec import RIDERSHIP

NOW = datetime(2025, 7, 8, 2, 0, tzinfo=timezone.utc)
N = 30_000


@pytest.fixture(scope="module")
def hot_raw(spark):
    # Made-up trips: every third row repeats one key; its copies differ in load time and line.
    i = F.col("id")
    hot = (i % 3) == 0
    df = spark.range(0, N, 1, 12).select(
        F.when(hot, F.lit("MV51")).otherwise(F.format_string("R%03d", i % 211)).alias("linha"),
        F.when(hot, F.lit("2025-03-01")).otherwise(F.format_string("2025-03-%02d", (i % 28) + 1)).alias("data"),
        F.when(hot, F.lit("07:00")).otherwise(F.format_string("%02d:%02d", (i % 24), (i % 60))).alias("hora"),
        F.when((i % 17) == 0, F.lit("x")).otherwise((i % 90).cast("string")).alias("qtde_passageiros"),
        F.format_string("1%05d", i % 400).alias("veiculo"),
        F.timestamp_seconds(F.lit(1_740_000_000) + (i % 5) * 86400).alias("_ingestion_timestamp"),
        F.format_string("https://feed.invalid/op%03d/f.csv", i % 7).alias("_source_url"),
        i.alias("_line_no"),
    )
    return df.cache()


def brute_survivors(rows):
    best = {}
    for r in rows:
        k = (r.linha, r.data, r.hora)
        o = (r._ingestion_timestamp, r._source_url, r._line_no)
        if k not in best or o > best[k][0]:
            best[k] = (o, r)
    return [v[1] for v in best.values()]


def test_refine_is_exact_with_a_hot_key(spark, hot_raw):
    rows = hot_raw.collect()
    surv = brute_survivors(rows)
    expected = sum(1 for r in surv if r.qtde_passageiros != "x")
    silver = refine(hot_raw, RIDERSHIP, NOW)
    assert silver.count() == expected
    hot = silver.where(F.col("LINHA") == "MV51").collect()
    top = max((r for r in rows if r.linha == "MV51"), key=lambda r: (r._ingestion_timestamp, r._source_url, r._line_no))
    assert len(hot) == 1 and hot[0]._LINE_NO == top._line_no


def test_dedup_limits_rows_before_the_shuffle(spark, hot_raw):
    plan = refine(hot_raw, RIDERSHIP, NOW)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_report_counts_are_exact_with_a_hot_key(spark, hot_raw):
    rep = quality.quality_report(hot_raw, RIDERSHIP).first()
    surv = brute_survivors(hot_raw.collect())
    kept = sum(1 for r in surv if r.qtde_passageiros != "x")
    assert (rep.rows_in, rep.rows_kept) == (N, kept)
    reasons = {r.reason: r.n_rows for r in quality.drop_reasons(hot_raw, RIDERSHIP).collect()}
    assert reasons["duplicate"] == N - len(surv) and sum(reasons.values()) == N
    q = quality.quarantine(hot_raw, RIDERSHIP, chunk_rows=1000)
    assert q.count() == N - kept


def test_percentiles_of_a_hot_route(spark, hot_raw):
    silver = refine(hot_raw.withColumn("hora", F.col("_line_no").cast("string")), RIDERSHIP, NOW)
    got = {r.LINHA: r for r in reports.exact_percentiles(silver, {"median": 0.5, "p90": 0.9}).collect()}
    values = sorted(r.QTDE_PASSAGEIROS for r in silver.where(F.col("LINHA") == "MV51").collect())
    n = len(values)
    assert n > N // 4
    import math

    assert got["MV51"].median == values[math.ceil(0.5 * n) - 1]
    assert got["MV51"].p90 == values[math.ceil(0.9 * n) - 1]


def test_quarantine_shuffles_rows_once(spark, hot_raw):
    plan = quality.quarantine(hot_raw, RIDERSHIP)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    ranked, large = (quality.quarantine(hot_raw, RIDERSHIP, chunk_rows=n) for n in (N, 1))
    assert ranked.exceptAll(large).isEmpty() and large.exceptAll(ranked).isEmpty()
