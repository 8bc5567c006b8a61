"""Small hand-worked cases for operators with unusual semantics, and invariance under repartitioning."""

import math

from pyspark.sql import functions as F
from sparkwright.operators.ordering import exact_quantiles, with_running_total
from sparkwright.plans.search_features import outcome_column
from sparkwright.plans.sms import binary_metrics


def test_row_ranges(spark):
    sizes = spark.createDataFrame([(1, 3), (2, 2), (3, 4)], "g long, size long")
    for df in (sizes, sizes.repartition(3)):
        got = {r["g"]: r["first"] for r in with_running_total(df, ["g"], weight=F.col("size"), out="first", n_ranges=2).collect()}
        assert got == {1: 0, 2: 3, 3: 5}


def test_binary_metrics(spark):
    pairs = [("ham", "ham")] * 3 + [("spam", "spam")] * 2 + [("spam", "ham")] + [("ham", "spam")] * 2
    df = spark.createDataFrame([("v", t, p) for t, p in pairs], "variant string, true_label string, predicted_label string")
    r = binary_metrics(df, "ham").first()
    assert (r["tp"], r["tn"], r["fp"], r["fn"]) == (3, 2, 1, 2)
    assert math.isclose(r["accuracy"], 0.625) and math.isclose(r["sensitivity"], 0.6)
    assert math.isclose(r["precision"], 0.75) and math.isclose(r["f1"], 2 * 3 / (2 * 3 + 1 + 2))


def test_outcome_label(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 0), (1, 1)], "click_bool int, booking_bool int")
    assert [r[0] for r in df.select(outcome_column()).collect()] == [0, -1, -1, 1]


def test_exact_quantiles_survive_repartitioning(spark):
    vals = [(float(v),) for v in [5, 1, 9, 3, 3, 7, 2, 8, 8, 8, 0, 4]]
    df = spark.createDataFrame(vals, "x double")
    a = exact_quantiles(df, "x", [0.25, 0.5, 0.75], n_ranges=3).first()
    b = exact_quantiles(df.repartition(5), "x", [0.25, 0.5, 0.75], n_ranges=3).first()
    import numpy as np

    want = np.quantile([v[0] for v in vals], [0.25, 0.5, 0.75])
    assert np.allclose([a["q25"], a["q50"], a["q75"]], want) and tuple(a) == tuple(b)
