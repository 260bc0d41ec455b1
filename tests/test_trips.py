"""Trips and depots on small inputs with results worked out by hand, and withdrawn deliveries."""

import tempfile
from datetime import date, datetime, timezone

from pyspark.sql import functions as F
from ridelake.operators.trips import infer_depots, minutes_of_day, trip_fact
from ridelake.plans import trips
from tests.conftest import data_dir

NOW = datetime(2025, 7, 8, 2, 0, tzinfo=timezone.utc)
RAW = ("linha string, data string, hora string, qtde_passageiros string, veiculo string, sentido string, catraca_ini string, "
       "catraca_fim string, ocorrencia string, _ingestion_timestamp timestamp, _source_url string, _ingestion_date date, _line_no long")


def record(line, hora, count, vehicle, day="2025-03-01"):
    return ("q7", day, hora, count, vehicle, None, None, None, None, NOW, "x/a.csv", NOW.date(), line)


def test_trip_fact_merges_only_records_of_one_departure(spark):
    # Made-up records of one file.
    raw = spark.createDataFrame([
        record(2, "08:00", "5", "v1"), record(3, "08:00:30", "6", "V1"),  # one departure, written twice
        record(4, "08:00", "7", "v2"),  # another vehicle in the same minute
        record(5, "08:01", "oops", "v1"), record(6, "08:01", "9", "v1"),  # the invalid record doesn't take the valid one along
        record(7, "8h", "1", "v1"), record(8, "8h", "1", "v1"), record(9, "8h", "2", "v1"),  # no minute: equal records only
        record(10, "25:10", "3", None), record(11, "25:10", "3", ""),  # no vehicle: NULL and empty differ
    ], RAW)
    got = {(r.departure_min, r._LINE_NO, r.QTDE_PASSAGEIROS, r.n_records) for r in trip_fact(raw, now=NOW).collect()}
    assert got == {(480, 3, 6, 2), (480, 4, 7, 1), (481, 6, 9, 1), (None, 8, 1, 2), (None, 9, 2, 1), (1510, 10, 3, 1), (1510, 11, 3, 1)}


def test_minutes_need_the_whole_text(spark):
    texts = spark.createDataFrame([("07:05",), ("07:05\n",), ("7:05",), ("07:05:1",), (None,)], "t string")
    assert [r[0] for r in texts.select(minutes_of_day(F.col("t"))).collect()] == [425, None, None, None, None]


def test_depots_follow_chains_of_vehicles(spark):
    # Made-up trips: v1 links A and B, v2 links B and C; v3 also ran once for another operator.
    trips = [("v1", "B", "op1"), ("v1", "A", "op1"), ("v2", "B", "op1"), ("v2", "C", "op1"), ("v3", "D", "op1"), ("v3", "D", "op1"),
             ("v3", "A", "op2"), (None, "A", "op1"), ("", "D", "op1")]
    silver = spark.createDataFrame([(v, r, date(2025, 3, 4), f"x/{o}/f.csv") for v, r, o in trips],
                                   "VEICULO string, LINHA string, DATA date, _SOURCE_URL string")
    got = {(r.VEICULO, r.operator, r.depot, r.depot_routes, r.trips, r.foreign_trips, r.folder_ok) for r in infer_depots(silver).collect()}
    assert got == {("v1", "op1", "A", 3, 2, 0, True), ("v2", "op1", "A", 3, 2, 0, True), ("v3", "op1", "D", 1, 3, 1, False)}


def test_both_sides_of_bunched_departures_read_stored_trips(spark):
    pairs = trips.bunched_departures(spark, data_dir("sf0.001"))
    assert pairs.inputFiles() and not any("ridership_raw" in f for f in pairs.inputFiles())
