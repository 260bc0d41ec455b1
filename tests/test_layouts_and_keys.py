"""Storage layout for several lookups, keys of records and repaired records."""

import pytest
from ridelake.operators.recovery import repair
from ridelake.plans.common import raw_rows
from ridelake.sinks.tables import write_grid
from tests.conftest import data_dir


def test_a_layout_is_never_written_over_its_source(spark, scratch):
    spark.range(9).write.parquet(f"{scratch}/grid")
    with pytest.raises(ValueError):
        write_grid(spark.read.parquet(f"{scratch}/grid"), f"{scratch}/grid/", ["id"], "id", 3)


def test_repairs_by_hand(spark):
    # Made-up records: date, count, turnstile readings, then what they become.
    cases = [
        ("05/03/2025", "7", "1", "9", "2025-03-05", "7"), (" 2025-3-5 ", "7", None, None, "2025-03-05", "7"),
        ("2025-03-05 00:00:00", "x", "10", "52", "2025-03-05", "42"), ("2025-02-30", "-1", "5", "5", "2025-02-30", "0"),
        ("31/02/2025", None, "9", "5", "31/02/2025", None), ("2025-03-05", "1e3", "1", "9" * 30, "2025-03-05", "1e3"),
        (None, "", " 1", "2", None, ""), ("2025-03-05T00:00", "3.7", "1", "2", "2025-03-05T00:00", "3.7"),
    ]
    raw = spark.createDataFrame([c[:4] for c in cases], "data string, qtde_passageiros string, catraca_ini string, catraca_fim string")
    got = repair(raw).collect()
    assert [(r.data, r.qtde_passageiros) for r in got] == [c[4:] for c in cases]
    for r, c in zip(got, cases):
        assert (r._original and tuple(r._original)) == (None if c[:2] == c[4:] else c[:2])


def test_clean_records_are_left_alone(spark):
    raw = raw_rows(spark, data_dir("sf0.001")).where("data rlike '^2025-0[1-6]-[0-2][1-8]$' and qtde_passageiros rlike '^[0-9]{1,3}$'")
    assert repair(raw).where("_original is not null").isEmpty()
