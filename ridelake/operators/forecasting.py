"""Route-day anomaly flags and daily passenger forecasts from the fact.

Both learn from each route's own history with window functions over its
service days, so every window is bounded by the calendar and no model is
fitted on the driver.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from ridelake.spec import RIDERSHIP, RidershipSpec


def anomaly_flags(fact: DataFrame, history: int = 8, min_history: int = 4, threshold: float = 3.0,
                  spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Flag route-days whose passengers depart from the route's history.

    The expectation of a route-day is the mean of the route's previous
    ``history`` service days on the same weekday; the spread is their
    sample standard deviation.  A day is flagged when it has at least
    ``min_history`` such days and lies more than ``threshold`` deviations
    away (any difference counts when the history is constant)."""
    f = fact.where(F.col(spec.date).isNotNull()).select(spec.route, spec.date, "total_passageiros")
    w = Window.partitionBy(spec.route, F.dayofweek(spec.date)).orderBy(spec.date).rowsBetween(-history, -1)
    x = F.col("total_passageiros").cast("double")
    out = f.select(
        spec.route,
        spec.date,
        "total_passageiros",
        F.avg(x).over(w).alias("expected"),
        F.stddev_samp(x).over(w).alias("stddev"),
        F.count(x).over(w).cast(IntegerType()).alias("n_history"),
    )
    dev = F.col("total_passageiros") - F.col("expected")
    z = F.when(F.col("stddev") > 0, dev / F.col("stddev"))
    flag = (F.col("n_history") >= min_history) & (
        F.when(F.col("stddev") > 0, F.abs(dev / F.col("stddev")) > threshold).otherwise(dev != 0)
    )
    return out.withColumn("z_score", z).withColumn("is_anomaly", F.coalesce(flag, F.lit(False)))


def seasonal_forecast(fact: DataFrame, horizon: int = 7, seasons: int = 4, spec: RidershipSpec = RIDERSHIP,
                      after: date | None = None) -> DataFrame:
    """Passengers per route for the ``horizon`` days after the last service date.

    The forecast of a day is the mean of the route's last ``seasons``
    observations on the same weekday (a seasonal average); a weekday the
    route never ran on falls back to the mean of its last 28 service days.
    ``after`` sets the last observed date (default: the latest date in the
    fact); later rows are ignored, which allows held-out evaluation."""
    f = fact.where(F.col(spec.date).isNotNull()).select(spec.route, spec.date, "total_passageiros")
    if after is not None:
        f = f.where(F.col(spec.date) <= F.lit(after))
    last = f.agg(F.max(spec.date).alias("_last"))
    dow = F.dayofweek(spec.date)
    recent_w = Window.partitionBy(spec.route, dow).orderBy(F.col(spec.date).desc())
    ranked = f.withColumn("_dow", dow).withColumn("_r", F.row_number().over(recent_w))
    by_dow = ranked.where(F.col("_r") <= seasons).groupBy(spec.route, "_dow").agg(
        F.avg("total_passageiros").alias("_season_mean"), F.count(F.lit(1)).alias("_season_n")
    )
    level_w = Window.partitionBy(spec.route).orderBy(F.col(spec.date).desc())
    level = f.withColumn("_r", F.row_number().over(level_w)).where(F.col("_r") <= 28).groupBy(spec.route).agg(
        F.avg("total_passageiros").alias("_level"), F.count(F.lit(1)).alias("n_train")
    )
    end = last.scalar()
    days = level.select(
        spec.route, "_level", "n_train",
        F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, horizon))).alias("forecast_date"),
    ).withColumn("_dow", F.dayofweek("forecast_date"))
    j = days.join(by_dow, [spec.route, "_dow"], "left")
    pred = F.coalesce(F.col("_season_mean"), F.col("_level"))
    return j.select(
        spec.route,
        "forecast_date",
        pred.alias("predicted_passengers"),
        F.when(F.col("_season_mean").isNotNull(), "weekday_mean").otherwise("recent_mean").alias("method"),
        F.col("n_train").cast(LongType()).alias("n_train"),
    )
