"""Drift, alternatives, position-adjusted rates and competitors, against SQL and small cases made up for the test."""

import pytest
from pyspark.accumulators import AccumulatorParam
from pyspark.sql import functions as F

from sparkwright.operators import drift
from sparkwright.operators.drift import column_drift
from sparkwright.plans import search_insights as si
from tests.sqlcheck import rows_equal


class ListParam(AccumulatorParam):
    def zero(self, value):
        return []

    def addInPlace(self, a, b):
        return a + b


CASES = [
    (si.search_log_drift_check, si.SEARCH_LOG_DRIFT_CHECK_SQL),
    (si.hotel_alternatives, si.HOTEL_ALTERNATIVES_SQL),
    (si.hotel_position_adjusted_rates, si.HOTEL_POSITION_ADJUSTED_RATES_SQL),
    (si.competitor_booking_rates, si.COMPETITOR_BOOKING_RATES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, fn, sql, folder):
    rows_equal(fn(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql, digits=9)


def test_drift_of_equal_and_disjoint_columns(spark):
    nan = float("nan")
    kind = "same double, moved double, city int, gone double"
    old = spark.createDataFrame([(1.0, 1.0, 1, 1.0), (2.0, 2.0, 2, None), (nan, 3.0, 2, 2.0), (None, 4.0, 3, 2.0)], kind)
    new = spark.createDataFrame([(2.0, 5.0, 2, None), (1.0, 6.0, 4, nan), (None, 7.0, 2, None), (None, 8.0, 4, None)], kind)
    got = {r["column_name"]: tuple(r)[1:] for r in column_drift(old, new, ["city"]).collect()}
    assert got == {"same": (0.5, 0.5, 0.0, 0.0), "moved": (0.0, 0.0, 1.0, 1.0), "city": (0.0, 0.0, 0.5, 0.5), "gone": (0.25, 1.0, None, None)}
    doubled = {r["column_name"]: tuple(r)[1:] for r in column_drift(old.union(old), new, ["city"]).collect()}
    assert doubled == got


def test_alternatives_by_hand(spark, tmp_path):
    rows = [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 1), (3, 1)]
    clicks = spark.createDataFrame([(*r, 1) for r in rows], "srch_id long, prop_id long, click_bool int")
    clicks.write.parquet(str(tmp_path / "search_log_train.parquet"))
    got = [(r.alternative_id, r.similarity) for r in si.hotel_alternatives(spark, str(tmp_path)).where("prop_id = 1").orderBy("rank").collect()]
    assert got == [(2, 2 / 3), (3, 1 / 3)]


def test_drift_sorts_equal_parts(spark, monkeypatch):
    # Made-up columns: nearly all values belong to one of them, so that it has to be cut into several parts.
    rows = spark.range(40_000).select(F.col("id").cast("double").alias("many"), (F.col("id") % 2).cast("double").alias("few"))
    sizes, add = spark.sparkContext.accumulator([], ListParam()), drift._running_totals

    def sized(batches):
        held = list(batches)
        sizes.add([sum(len(b) for b in held)])
        return add(iter(held))

    monkeypatch.setattr(drift, "_running_totals", sized)
    with_parts = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "200"}
    kept = {k: spark.conf.get(k) for k in with_parts}
    for k, v in with_parts.items():
        spark.conf.set(k, v)
    try:
        got = {r["column_name"]: r["shift"] for r in column_drift(rows, rows.where("many < 10000")).collect()}
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    assert got == {"many": pytest.approx(0.75), "few": 0.0}
    assert sum(sizes.value) == 40_002 and max(sizes.value) < 500
