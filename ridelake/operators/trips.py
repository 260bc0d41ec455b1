"""Trips and depots: one row per actual bus trip, and the depot a vehicle works from."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators import near
from ridelake.operators.changes import current_raw_rows
from ridelake.operators.cleaning import add_audit_timestamp, normalize_column_names, validate_and_type
from ridelake.operators.graph import min_label_components
from ridelake.sinks.lineage import cut_lineage, stored
from ridelake.spec import RIDERSHIP, RidershipSpec


def minutes_of_day(time: Column) -> Column:
    """``HH:MM`` or ``HH:MM:SS`` as minutes, else NULL; hours past 23 belong to
    the service day's night."""
    fits = time.rlike(r"^[0-9]{2}:[0-9]{2}(:[0-9]{2})?\z")
    return F.when(fits, F.substring(time, 1, 2).cast("int") * 60 + F.substring(time, 4, 2).cast("int"))


def trip_fact(raw: DataFrame, spec: RidershipSpec = RIDERSHIP, now: datetime | None = None) -> DataFrame:
    """One row per trip of the current files.

    A vehicle departs at most once a minute on a route, so records equal in
    route, date, vehicle and minute are one trip.  Where one of these is
    unknown, only records of one file that agree in every delivered column
    are.  A trip has the values of its latest record, and ``n_records`` says
    how many it merges.  Invalid records go before records are merged, so
    they never take a valid one with them.
    """
    rows = validate_and_type(normalize_column_names(current_raw_rows(raw, spec)), spec)
    rows = rows.withColumn("departure_min", minutes_of_day(F.col(spec.time)))
    trip = [spec.route, spec.date, spec.vehicle, "departure_min"]
    known = F.col(spec.date).isNotNull() & F.col("departure_min").isNotNull() & (F.coalesce(spec.vehicle, F.lit("")) != "")
    delivered = [c.upper() for c in spec.raw_text_columns]
    values = [spec.direction, spec.count]
    best = F.max(F.struct(*spec.survivor_order, *values)).alias("_best")
    # Combined before the shuffle: a record repeated many times moves once a task.
    trips = rows.groupBy(*trip, F.when(~known, F.struct(spec.source_url, *delivered)).alias("_record")).agg(
        best, F.count(F.lit(1)).alias("n_records")
    )
    out = trips.select(
        *[spec.route, spec.date, "departure_min", spec.vehicle], *[f"_best.{c}" for c in values], "n_records",
        f"_best.{spec.source_url}", f"_best.{spec.line_no}",
    )
    return add_audit_timestamp(out, spec.aggregated_at, now)


def served_routes(silver: DataFrame, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Trips (``n``) by vehicle, month, folder of the delivery and route; rows
    without a date, vehicle or route are left out."""
    known = F.col(spec.date).isNotNull() & (F.col(spec.vehicle) != "") & (F.col(spec.route) != "")
    return silver.where(known).groupBy(
        spec.vehicle, F.trunc(spec.date, "month").alias("month"), delivery_folder(F.col(spec.source_url)).alias("folder"), spec.route
    ).agg(F.count(F.lit(1)).alias("n"))


def delivery_folder(url: Column) -> Column:
    """The path segment before the file name: the operator that delivered."""
    return F.regexp_extract(url, r"([^/]*)/[^/]*$", 1)


def route_depots(served: DataFrame, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Depot of each route by ``folder`` and ``month``, and how many routes it has.

    Routes that share a vehicle within a folder and month, or are linked by a
    chain of such pairs, form a depot, named by its smallest route."""
    edges = served.select(F.struct("folder", "month", spec.vehicle).alias("by"), F.struct("folder", "month", spec.route).alias("node"))
    depots = min_label_components(edges, "node", "by")
    sizes = depots.groupBy("component").agg(F.count(F.lit(1)).alias("depot_routes"))
    return depots.join(sizes, "component").select(
        "node.folder", "node.month", f"node.{spec.route}", F.col(f"component.{spec.route}").alias("depot"), "depot_routes"
    )


def infer_depots(silver: DataFrame, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """The depot (see :func:`route_depots`) and operator of each vehicle in each month.

    A vehicle's operator is the folder with most of its trips, the smallest
    one among equals; ``folder_ok`` is false if it also ran elsewhere than for
    its operator over all months.
    """
    served = cut_lineage(served_routes(silver, spec))
    depots = route_depots(served, spec).withColumnsRenamed({"folder": "operator", spec.route: "_route"})
    in_folder = served.groupBy(spec.vehicle, "month", "folder").agg(F.sum("n").alias("n"), F.min(spec.route).alias("_route"))
    home = in_folder.groupBy(spec.vehicle, "folder").agg(F.sum("n").alias("n"))
    home = home.groupBy(spec.vehicle).agg(F.min(F.struct(-F.col("n"), "folder")).alias("_h"))
    home = home.select(spec.vehicle, F.col("_h.folder").alias("home_operator"))
    months = in_folder.join(home, spec.vehicle).groupBy(spec.vehicle, "month", "home_operator").agg(
        F.min(F.struct((-F.col("n")).alias("n"), "folder", "_route")).alias("_m"),
        F.sum("n").alias("trips"),
        F.sum(F.when(F.col("folder") != F.col("home_operator"), F.col("n")).otherwise(0)).alias("foreign_trips"),
    )
    months = months.withColumns({"operator": F.col("_m.folder"), "_route": F.col("_m._route")})
    return months.join(depots, ["operator", "month", "_route"]).select(
        spec.vehicle, "month", "operator", "depot", "depot_routes", "trips", "home_operator", "foreign_trips",
        (F.col("foreign_trips") == 0).alias("folder_ok"),
    )


def peak_vehicles(trips: DataFrame, max_gap_min: int = 90, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Most vehicles that each operator had in service in one minute of a day.

    A vehicle's departures less than ``max_gap_min`` minutes apart, or just as
    many, are one shift, and it is in service from a shift's first departure to
    its last.  Starts and ends of shifts are added up by minute before a running
    sum follows them, so a day has as many rows as minutes, however many buses."""
    known = F.col(spec.date).isNotNull() & F.col("departure_min").isNotNull() & (F.col(spec.vehicle) != "")
    day = ["operator", spec.date]
    times = trips.where(known).groupBy(
        delivery_folder(F.col(spec.source_url)).alias("operator"), spec.date, spec.vehicle, "departure_min"
    ).agg(F.count(F.lit(1)).alias("n"))
    of_vehicle = Window.partitionBy(*day, spec.vehicle).orderBy("departure_min")
    pause = F.col("departure_min") - F.lag("departure_min").over(of_vehicle)
    times = times.withColumn("_new", F.coalesce((pause > max_gap_min).cast("int"), F.lit(0)))
    shifts = times.withColumn("_shift", F.sum("_new").over(of_vehicle)).groupBy(*day, spec.vehicle, "_shift").agg(
        F.min("departure_min").alias("_from"), F.max("departure_min").alias("_to"), F.sum("n").alias("n")
    )
    start = F.struct(F.col("_from").alias("at"), F.lit(1).alias("change"), (F.col("_shift") == 0).cast("int").alias("vehicles"), "n")
    end = F.struct((F.col("_to") + 1).alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("vehicles"), F.lit(0).cast("long").alias("n"))
    minutes = shifts.select(*day, F.inline(F.array(start, end))).groupBy(*day, "at").agg(
        *[F.sum(c).alias(c) for c in ("change", "vehicles", "n")]
    )
    minutes = minutes.withColumn("busy", F.sum("change").over(Window.partitionBy(*day).orderBy("at")))
    return minutes.groupBy(*day).agg(
        F.max(F.struct("busy", -F.col("at"))).alias("_peak"), F.sum("vehicles").alias("n_vehicles"), F.sum("n").alias("n_trips")
    ).select(*day, F.col("_peak.busy").alias("peak_vehicles"), (-F.col("_peak.col2")).alias("peak_min"), "n_vehicles", "n_trips")


def bunched_departures(trips: DataFrame, within_min: int = 2, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Pairs of an operator's buses that left on one route and in one direction at
    most ``within_min`` minutes apart: the first bus, and the one behind it.

    Buses that leave in the same minute are in order of their numbers.  Trips
    without a date, time, vehicle or direction are left out."""
    on = ["operator", spec.route, spec.date, spec.direction]
    known = F.col("departure_min").isNotNull() & (F.col(spec.vehicle) != "") & (F.col(spec.direction) != "")
    rows = trips.where(known).select(
        delivery_folder(F.col(spec.source_url)).alias("operator"), *on[1:], spec.vehicle, spec.count, F.col("departure_min").alias("start")
    )
    rows = stored(rows, "departures")  # read from both sides
    pairs = near.overlapping(rows.withColumn("end", F.col("start") + within_min), rows.withColumn("end", F.col("start")), on, width=15)
    place = [F.struct(f"{side}.start", f"{side}.{spec.vehicle}") for side in ("left", "right")]
    behind = (place[0] < place[1]) & (F.col(f"left.{spec.vehicle}") != F.col(f"right.{spec.vehicle}"))
    return pairs.where(behind).select(
        *[f"left.{c}" for c in on],
        F.col("left.start").alias("departure_min"), f"left.{spec.vehicle}", F.col(f"left.{spec.count}").alias("passengers"),
        (F.col("right.start") - F.col("left.start")).alias("minutes_behind"),
        F.col(f"right.{spec.vehicle}").alias("next_vehicle"), F.col(f"right.{spec.count}").alias("next_passengers"),
    )


def mistyped_routes(silver: DataFrame, most_share: float = 0.01, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Route codes that look like typing errors for another code.

    ``LINHA`` is one character away from ``likely_route``, has at most
    ``most_share`` of its trips, and vehicles of that route ran at least half of
    its trips (``same_vehicle_trips``)."""
    served = cut_lineage(silver.where(F.col(spec.route) != "").groupBy(spec.route, spec.vehicle).agg(F.count(F.lit(1)).alias("n")))
    totals = served.groupBy(spec.route).agg(F.sum("n").alias("trips"))
    pairs = near.one_edit_apart(totals, spec.route)
    pairs = pairs.join(totals.withColumnRenamed(spec.route, "code"), "code")
    pairs = pairs.join(totals.select(F.col(spec.route).alias("near"), F.col("trips").alias("likely_trips")), "near")
    rare = pairs.where(F.col("trips") <= most_share * F.col("likely_trips"))
    drove = served.where(F.col(spec.vehicle) != "")
    shared = rare.join(drove.withColumnRenamed(spec.route, "code"), "code")
    shared = shared.join(drove.select(F.col(spec.route).alias("near"), spec.vehicle), ["near", spec.vehicle])
    found = shared.groupBy("code", "near", "trips", "likely_trips").agg(F.sum("n").alias("same_vehicle_trips"))
    return found.where(F.col("same_vehicle_trips") * 2 >= F.col("trips")).select(
        F.col("code").alias(spec.route), "trips", F.col("near").alias("likely_route"), "likely_trips", "same_vehicle_trips"
    )
