"""Anomaly flags and forecasts: definitions on hand-built rows, and held-out
accuracy of the forecast against a flat baseline."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from ridelake.operators import forecasting
from ridelake.plans.common import fact_rows
from tests.conftest import data_dir


def test_anomaly_flags_a_spike(spark):
    start = date(2025, 1, 6)
    # Made-up weekly totals with one spike.
    rows = [("R1", start + timedelta(days=7 * i), 100 + (i % 3)) for i in range(10)]
    rows.append(("R1", start + timedelta(days=70), 400))
    fact = spark.createDataFrame(rows, "LINHA string, DATA date, total_passageiros long")
    out = {r.DATA: r for r in forecasting.anomaly_flags(fact).collect()}
    assert out[start + timedelta(days=70)].is_anomaly
    assert not any(r.is_anomaly for d, r in out.items() if d != start + timedelta(days=70))
    assert out[start].n_history == 0 and out[start].expected is None


def test_forecast_beats_flat_baseline_on_held_out_week(spark):
    fact = fact_rows(spark, data_dir("sf0.01")).where(F.col("DATA").isNotNull()).cache()
    last = fact.agg(F.max("DATA")).first()[0]
    cut = last - timedelta(days=7)
    pred = forecasting.seasonal_forecast(fact, horizon=7, after=cut)
    actual = fact.where(F.col("DATA") > F.lit(cut)).select("LINHA", F.col("DATA").alias("forecast_date"), "total_passageiros")
    flat = fact.where(F.col("DATA") <= F.lit(cut)).groupBy("LINHA").agg(F.avg("total_passageiros").alias("flat"))
    j = actual.join(pred, ["LINHA", "forecast_date"]).join(flat, "LINHA")
    err = j.agg(
        F.avg(F.abs(F.col("predicted_passengers") - F.col("total_passageiros"))).alias("model"),
        F.avg(F.abs(F.col("flat") - F.col("total_passageiros"))).alias("flat"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert err.n > 0
    assert err.model <= err.flat
    dates = {r.forecast_date for r in pred.select("forecast_date").distinct().collect()}
    assert dates == {cut + timedelta(days=i) for i in range(1, 8)}
