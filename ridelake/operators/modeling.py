"""Silver -> gold: the route-by-day fact and the route and date dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ridelake.functions.calendar import calendar_parts
from ridelake.sinks.lineage import cut_lineage
from ridelake.operators.cleaning import audit_time
from ridelake.spec import RIDERSHIP, RidershipSpec

FACT_MEASURES = ("total_passageiros", "total_viagens", "media_passageiros_viagem", "min_passageiros", "max_passageiros")


def group_stats(df: DataFrame, keys: Sequence[str], measure: str, *more: Column) -> DataFrame:
    """Sum, row count, mean, min and max of ``measure`` per key, and ``more`` aggregates.

    One clean row is one trip, so the row count is the number of trips.
    Aggregation is partial on the map side, so hot keys are combined
    before the shuffle.
    """
    m = F.col(measure)
    return df.groupBy(*keys).agg(
        F.sum(m).cast(LongType()).alias("total_passageiros"),
        F.count(F.lit(1)).cast(LongType()).alias("total_viagens"),
        F.avg(m).alias("media_passageiros_viagem"),
        F.min(m).alias("min_passageiros"),
        F.max(m).alias("max_passageiros"),
        *more,
    )


def daily_fact(silver: DataFrame, spec: RidershipSpec = RIDERSHIP, now: datetime | None = None) -> DataFrame:
    """One row per (route, service date) present in silver; a NULL date is
    its own group.  Stamped with ``_aggregated_at``."""
    return group_stats(silver, [spec.route, spec.date], spec.count).withColumn(spec.aggregated_at, audit_time(now))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``; NULL counts as a value."""
    return df.select(*cols).distinct()


def add_ordered_id(df: DataFrame, name: str, order_by: Sequence[Column]) -> DataFrame:
    """Number rows 1..n in ``order_by`` order, without a single-partition sort.

    The rows are range-partitioned, sorted within partitions and materialised
    with a reliable checkpoint; each row's position in its partition plus the
    row count of all earlier partitions gives its id.  Positions and counts
    both read the checkpoint, so they see the same partitions.  The order columns must be unique for
    ids to repeat across runs.  The per-partition counts have one row per
    partition, so broadcasting them is bounded by the partition count, not
    by the data.
    """
    ordered = cut_lineage(df.repartitionByRange(*order_by).sortWithinPartitions(*order_by))
    with_pos = ordered.withColumn("_mid", F.monotonically_increasing_id())
    with_pos = with_pos.withColumn("_pid", F.shiftrightunsigned("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = with_pos.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_offset")
    out = with_pos.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast(LongType())).drop(
        "_mid", "_pid", "_pos", "_offset"
    )


def add_surrogate_key(df: DataFrame, name: str, order_by: Sequence[Column] | None = None) -> DataFrame:
    """Unique 64-bit id per row.  With ``order_by`` the ids are 1..n in that
    order and repeat across runs; without it they follow partitioning."""
    if order_by:
        return add_ordered_id(df, name, order_by)
    return df.withColumn(name, F.monotonically_increasing_id())


def add_calendar_parts(df: DataFrame, col: str) -> DataFrame:
    """Append the seven calendar attributes of date column ``col``."""
    return df.withColumns(calendar_parts(col))


def route_dimension(silver: DataFrame, spec: RidershipSpec = RIDERSHIP, now: datetime | None = None) -> DataFrame:
    """One row per distinct normalised route, numbered 1..n by code point,
    with ``linha_codigo`` a copy of the code."""
    routes = distinct_values(silver, [spec.route])
    ided = add_surrogate_key(routes, "linha_id", [F.col(spec.route).asc_nulls_last()])
    return ided.select(
        spec.route, "linha_id", F.col(spec.route).alias("linha_codigo"), audit_time(now).alias(spec.created_at)
    )


def date_dimension(silver: DataFrame, spec: RidershipSpec = RIDERSHIP, now: datetime | None = None) -> DataFrame:
    """One row per observed service date (NULL included, numbered last) with
    calendar attributes.  Dates with no trips are not filled in."""
    dates = distinct_values(silver, [spec.date])
    ided = add_surrogate_key(dates, "data_id", [F.col(spec.date).asc_nulls_last()])
    dim = add_calendar_parts(ided, spec.date).withColumn(spec.created_at, audit_time(now))
    return dim.select(spec.date, "data_id", *calendar_parts(spec.date).keys(), spec.created_at)


def star_view(fact: DataFrame, dim_route: DataFrame, dim_date: DataFrame, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Each fact row with its route and date dimension attributes.

    Dates match null-safely so undated fact rows keep their dimension row.
    Dimensions have one row per key, so the row count equals the fact's.
    """
    f = fact.alias("f")
    r = dim_route.alias("r")
    d = dim_date.alias("d")
    j = f.join(r, F.col(f"f.{spec.route}") == F.col(f"r.{spec.route}"), "left").join(
        d, F.col(f"f.{spec.date}").eqNullSafe(F.col(f"d.{spec.date}")), "left"
    )
    return j.select(
        F.col(f"f.{spec.route}").alias(spec.route),
        F.col(f"f.{spec.date}").alias(spec.date),
        "r.linha_id",
        "d.data_id",
        "d.ano",
        "d.mes",
        "d.dia_semana",
        "d.nome_dia_semana",
        "d.trimestre",
        "d.semana_ano",
        "f.total_passageiros",
        "f.total_viagens",
    )


def gold_reconciliation(silver: DataFrame, fact: DataFrame, dim_route: DataFrame, dim_date: DataFrame,
                        spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Checks that gold agrees with silver: trip and passenger totals, that
    both dimensions cover every fact row and that surrogate ids are unique."""
    def check(name: str, expected: DataFrame, actual: DataFrame) -> DataFrame:
        # Two one-row aggregates side by side: the second as a scalar subquery.
        return expected.select(
            F.lit(name).alias("check_name"),
            F.col("v").cast(LongType()).alias("expected"),
            actual.scalar().cast(LongType()).alias("actual"),
        )

    def n_rows(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("v"))

    fact_rows = n_rows(fact)
    dd = dim_date.select(F.col(spec.date).alias("_d")).distinct()
    parts = [
        check("trips", n_rows(silver), fact.agg(F.coalesce(F.sum("total_viagens"), F.lit(0)).alias("v"))),
        check("passengers", silver.agg(F.coalesce(F.sum(spec.count), F.lit(0)).alias("v")),
              fact.agg(F.coalesce(F.sum("total_passageiros"), F.lit(0)).alias("v"))),
        check("route_cover", fact_rows, n_rows(fact.join(dim_route.select(spec.route).distinct(), spec.route, "left_semi"))),
        check("date_cover", fact_rows, n_rows(fact.join(dd, F.col(spec.date).eqNullSafe(F.col("_d")), "left_semi"))),
        check("route_ids", n_rows(dim_route), dim_route.agg(F.countDistinct("linha_id").alias("v"))),
        check("date_ids", n_rows(dim_date), dim_date.agg(F.countDistinct("data_id").alias("v"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("ok", F.col("expected") == F.col("actual"))
