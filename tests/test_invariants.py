"""Laws the layers must keep, checked on the data sets."""

import pytest
from pyspark.sql import functions as F

from ridelake.operators import modeling
from ridelake.operators.cleaning import refine
from ridelake.plans.common import RUN_TIME, raw_rows
from ridelake.spec import RIDERSHIP
from tests.conftest import data_dir

MEASURES = list(modeling.FACT_MEASURES)


def apply_changes(old, feed, keys):
    """Apply a keyed change feed to a snapshot."""
    gone = feed.where(F.col("_change_type").isin("delete", "update_preimage")).select(*keys)
    cond = None
    for k in keys:
        e = old[k].eqNullSafe(gone[k])
        cond = e if cond is None else cond & e
    kept = old.join(gone, cond, "left_anti")
    added = feed.where(F.col("_change_type").isin("insert", "update_postimage")).drop("_change_type")
    return kept.unionByName(added)


def test_fact_sums_equal_silver(spark):
    silver = refine(raw_rows(spark, data_dir("odd")), RIDERSHIP, RUN_TIME)
    fact = modeling.daily_fact(silver, RIDERSHIP, RUN_TIME)
    s = silver.agg(F.count(F.lit(1)), F.sum("QTDE_PASSAGEIROS")).first()
    f = fact.agg(F.sum("total_viagens"), F.sum("total_passageiros")).first()
    assert tuple(s) == tuple(f)


def test_refinement_ignores_partitioning(spark):
    raw = raw_rows(spark, data_dir("odd"))
    a = refine(raw, RIDERSHIP, RUN_TIME)
    b = refine(raw.repartition(13, "_line_no"), RIDERSHIP, RUN_TIME)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
