"""Refinement semantics on small hand-built inputs."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from ridelake.functions.parsing import iso_date, lenient_int
from ridelake.operators import modeling, quality
from ridelake.operators.cleaning import normalize_column_names, refine
from ridelake.spec import RIDERSHIP

NOW = datetime(2024, 2, 1, 3, 0, tzinfo=timezone.utc)
RAW = "row_id long, LINHA string, DATA string, HORA string, QTDE_PASSAGEIROS string"


def step_order_rows(spark):
    # Made-up trips for the test; row_id stands in for the load order: a higher id is
    # a later load and wins the dedup.
    rows = [
        (1, "a1", "2024-01-01", "08:00", "10"),
        (2, " A1 ", "2024-01-01", "08:00", "20"),
        (4, "B2", "2024-01-01", "08:00", "abc"),
        (3, "B2", "2024-01-01", "08:00", "7"),
        (5, "C3", "01/10/2023", "08:00", "5"),
        (7, "D4", "2024-01-01", None, "12.7"),
        (6, "D4", "2024-01-01", None, "3"),
        (8, "E5", "2024-01-01", "08:00", "-0.5"),
        (9, "F6", "2024-01-01", "08:00", "2147483648"),
        (10, "  ", "2024-01-01", "08:00", "0"),
    ]
    df = spark.createDataFrame(rows, RAW)
    return df.withColumnRenamed("row_id", "_INGESTION_TIMESTAMP").withColumns(
        {"_SOURCE_URL": F.lit("u"), "_LINE_NO": F.lit(1).cast("long")}
    )


def test_step_order(spark):
    silver = refine(step_order_rows(spark), RIDERSHIP, NOW)
    got = sorted((r.LINHA, r.DATA, r.QTDE_PASSAGEIROS) for r in silver.collect())
    assert got == [
        ("", date(2024, 1, 1), 0),
        ("A1", date(2024, 1, 1), 10),
        ("A1", date(2024, 1, 1), 20),
        ("C3", None, 5),
        ("D4", date(2024, 1, 1), 12),
        ("E5", date(2024, 1, 1), 0),
    ]
    fact = modeling.daily_fact(silver, RIDERSHIP, NOW)
    assert fact.count() == 5
    assert fact.agg(F.sum("total_passageiros")).first()[0] == 47


def test_drop_report_and_reasons(spark):
    raw = step_order_rows(spark)
    rep = quality.quality_report(raw, RIDERSHIP).first()
    assert (rep.rows_in, rep.rows_kept, rep.rows_dropped) == (10, 6, 4)
    assert rep.drop_pct == pytest.approx(40.0) and rep.alert
    reasons = {r.reason: r.n_rows for r in quality.drop_reasons(raw, RIDERSHIP).collect()}
    assert reasons == {"kept": 6, "duplicate": 2, "bad_count": 2}


def test_alert_is_strictly_above_threshold(spark):
    rows = [(i, f"R{i}", "2024-01-01", "08:00", "1") for i in range(9)] + [(9, "R9", "2024-01-01", "08:00", "x")]
    raw = spark.createDataFrame(rows, RAW).withColumnRenamed("row_id", "_INGESTION_TIMESTAMP").withColumns(
        {"_SOURCE_URL": F.lit("u"), "_LINE_NO": F.lit(1).cast("long")}
    )
    rep = quality.quality_report(raw, RIDERSHIP).first()
    assert rep.drop_pct == 10.0 and not rep.alert
    empty = raw.limit(0)
    rep = quality.quality_report(empty, RIDERSHIP).first()
    assert (rep.rows_in, rep.drop_pct, rep.alert) == (0, 0.0, False)


@pytest.mark.parametrize(
    "text,expected",
    [("15", 15), (" 15 ", 15), ("+3", 3), ("\t7", 7), ("12.7", 12), ("1.234", 1), ("5.", 5), ("-0.5", 0),
     ("abc", None), ("", None), ("1e3", None), ("1,5", None), ("0x10", None), ("1_000", None),
     ("2147483648", None), ("-2147483648", -2147483648), (None, None)],
)
def test_lenient_int(spark, text, expected):
    df = spark.createDataFrame([(text,)], "x string")
    assert df.select(lenient_int("x", df.schema["x"].dataType)).first()[0] == expected


@pytest.mark.parametrize(
    "text,expected",
    [("2023-10-01", date(2023, 10, 1)), ("2023-1-5", None), ("2023-02-30", None), ("01/10/2023", None),
     ("2023/10/01", None), ("2023-10-01 08:00", None), (" 2023-10-01", None), (None, None)],
)
def test_iso_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "x string")
    assert df.select(iso_date("x")).first()[0] == expected


def test_numeric_count_column_is_accepted(spark):
    rows = [("T9", "2025-02-03", "21:40", 11), ("T9", "2025-02-03", "21:50", 0), ("U3", "2025-02-04", "05:15", None)]
    raw = with_lineage(spark.createDataFrame(rows, "LINHA string, DATA string, HORA string, QTDE_PASSAGEIROS long"))
    silver = refine(raw, RIDERSHIP, NOW)
    assert sorted(r.QTDE_PASSAGEIROS for r in silver.collect()) == [0, 11]
    assert dict(silver.dtypes)["QTDE_PASSAGEIROS"] == "int"


def test_calendar_boundaries(spark):
    silver = spark.createDataFrame([(date(2023, 1, 1),), (date(2024, 12, 30),), (None,)], "DATA date")
    dim = {r.DATA: r for r in modeling.date_dimension(silver, RIDERSHIP, NOW).collect()}
    a, b, n = dim[date(2023, 1, 1)], dim[date(2024, 12, 30)], dim[None]
    assert (a.ano, a.mes, a.dia, a.dia_semana, a.nome_dia_semana, a.trimestre, a.semana_ano) == (2023, 1, 1, 1, "Sunday", 1, 52)
    assert (b.ano, b.mes, b.dia, b.dia_semana, b.nome_dia_semana, b.trimestre, b.semana_ano) == (2024, 12, 30, 2, "Monday", 4, 1)
    assert n.data_id == 3 and n.ano is None


def test_ordered_ids_are_dense_and_sorted(spark):
    df = spark.range(0, 5000, 1, 7).select(F.format_string("R%05d", (F.col("id") * 7919) % 5000).alias("LINHA"))
    dim = modeling.route_dimension(df, RIDERSHIP, NOW).orderBy("linha_id").collect()
    assert [r.linha_id for r in dim] == list(range(1, 5001))
    assert [r.LINHA for r in dim] == sorted(r.LINHA for r in dim)


def test_column_names_upper_cased_and_collisions_refused(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "linha int, data int, Qtde_Passageiros int, HORA int")
    assert normalize_column_names(df).columns == ["LINHA", "DATA", "QTDE_PASSAGEIROS", "HORA"]
    with pytest.raises(ValueError):
        normalize_column_names(spark.createDataFrame([(1, 2)], "a int, A int"))


def test_missing_count_column_fails(spark):
    raw = spark.createDataFrame([("mv51", "2025-04-09", "17:40")], "linha string, data string, hora string")
    with pytest.raises(Exception):
        refine(raw.withColumns({"_ingestion_timestamp": F.lit(1), "_source_url": F.lit("u"), "_line_no": F.lit(1)}),
               RIDERSHIP, NOW).collect()


def test_quarantine_keeps_repeats_and_splits_large_copy_groups(spark):
    raw = step_order_rows(spark)
    # Five exact copies of one rejected row and three of a kept row.
    copies = raw.where(F.col("LINHA") == "F6").unionByName(raw.where(F.col("LINHA") == "F6"))
    copies = copies.unionByName(copies).unionByName(raw.where(F.col("LINHA") == "F6"))
    kept3 = raw.where(F.col("LINHA") == "E5")
    kept3 = kept3.unionByName(kept3).unionByName(kept3)
    full = raw.where(~F.col("LINHA").isin("F6", "E5")).unionByName(copies).unionByName(kept3)
    lower = full.toDF(*[c.lower() for c in full.columns])
    q = quality.quarantine(lower, RIDERSHIP, chunk_rows=2)
    reasons = sorted((r.linha, r.reason) for r in q.collect())
    assert reasons.count(("F6", "duplicate")) == 4 and reasons.count(("F6", "bad_count")) == 1
    assert reasons.count(("E5", "duplicate")) == 2 and ("E5", "kept") not in reasons
    kept = refine(lower, RIDERSHIP, NOW).count()
    assert q.count() + kept == lower.count()


def with_lineage(df):
    return df.withColumns({"_ingestion_timestamp": F.lit(1), "_source_url": F.lit("u"), "_line_no": F.monotonically_increasing_id()})


def test_each_rule_drops_its_row_and_the_alert_fires(spark):
    # Made-up trips, one for each rule that drops rows, and three that stay.
    rows = [("k7 ", "2025-05-09", "06:10", " 31", "front door"), ("K7", "2025-05-09", "06:25", "0", None),
            ("M2", "2025-05-31", None, "4.9", "rain"), ("M2", None, "07:00", "12", None), (None, "2025-05-10", "07:30", "3", None),
            ("M2", "2025-05-11", "08:00", "-1", None), ("M2", "2025-05-12", "08:00", "n/a", None)]
    raw = with_lineage(spark.createDataFrame(rows, "LINHA string, DATA string, HORA string, QTDE_PASSAGEIROS string, Nota string"))
    got = sorted((r.LINHA, r.QTDE_PASSAGEIROS, r.NOTA or "") for r in refine(raw, RIDERSHIP, NOW).collect())
    assert got == [("K7", 0, ""), ("K7", 31, "FRONT DOOR"), ("M2", 4, "RAIN")]
    rep = quality.quality_report(raw, RIDERSHIP).first()
    assert (rep.rows_in, rep.rows_kept) == (7, 3) and rep.alert


def test_fact_of_a_route_with_dated_and_undated_trips(spark):
    rows = [("K7", date(2025, 5, 9), 31), ("K7", date(2025, 5, 9), 0), ("K7", date(2025, 5, 9), 8), ("K7", None, 6), ("K7", None, 1)]
    silver = spark.createDataFrame(rows, "LINHA string, DATA date, QTDE_PASSAGEIROS int")
    got = {r.DATA: (r.total_passageiros, r.total_viagens, r.media_passageiros_viagem, r.min_passageiros, r.max_passageiros)
           for r in modeling.daily_fact(silver, RIDERSHIP, NOW).collect()}
    assert got == {date(2025, 5, 9): (39, 3, 13.0, 0, 31), None: (7, 2, 3.5, 1, 6)}


def test_no_time_column_dedups_per_route_and_day(spark):
    rows = [("R1", "2024-01-01", "5"), ("R1", "2024-01-01", "6")]
    raw = with_lineage(spark.createDataFrame(rows, "LINHA string, DATA string, QTDE_PASSAGEIROS string"))
    assert refine(raw, RIDERSHIP, NOW).count() == 1


def test_mixed_case_source_url_is_upper_cased_like_every_string(spark):
    rows = [("R1", "2024-01-01", "08:00", "5")]
    raw = spark.createDataFrame(rows, "LINHA string, DATA string, HORA string, QTDE_PASSAGEIROS string").withColumns(
        {"_ingestion_timestamp": F.lit(1), "_source_url": F.lit("https://Feed.example/A.csv"), "_line_no": F.lit(1)})
    assert refine(raw, RIDERSHIP, NOW).first()._SOURCE_URL == "HTTPS://FEED.EXAMPLE/A.CSV"
