"""The normal distribution's column functions against the standard library."""

import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from sparkwright.functions.normal import normal_log_sf, normal_quantile


def test_log_tail(spark):
    z = [k / 16 for k in range(-600, 600)] + [-3.0000001, 3.0000001, 0.0]
    got = spark.createDataFrame([(v,) for v in z], "z double").select("z", normal_log_sf(F.col("z")).alias("t")).collect()
    for r in got:
        want = math.log(math.erfc(r.z / math.sqrt(2)) / 2) if r.z > -1 else math.log1p(-math.erfc(-r.z / math.sqrt(2)) / 2)
        assert r.t == pytest.approx(want, rel=1e-12, abs=1e-12)
    far = spark.range(1).select(normal_log_sf(F.lit(1000.0)).alias("t")).first().t
    assert far == pytest.approx(-500000 - math.log(1000 * math.sqrt(2 * math.pi)), abs=1e-5)


def test_quantile(spark):
    p = [k / 997 for k in range(1, 997)] + [10.0**-k for k in range(3, 300, 7)] + [1 - 2.0**-k for k in range(5, 50)]
    got = spark.createDataFrame([(v,) for v in p], "p double").select("p", normal_quantile(F.col("p")).alias("x")).collect()
    for r in got:
        assert r.x == pytest.approx(NormalDist().inv_cdf(r.p), rel=1e-12, abs=1e-12)
    outside = spark.createDataFrame([(0.0,), (1.0,), (-1.0,), (None,)], "p double").select(normal_quantile(F.col("p")).alias("x"))
    assert [r.x for r in outside.collect()] == [None] * 4
