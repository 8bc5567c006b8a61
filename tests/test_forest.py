"""Forests on counted rows: hand cases with more rows than a table could hold."""

import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwright.functions.hashing import hash_on


def _many_cells(spark):
    """Made-up cells of four features with labels that no shallow tree can tell apart."""
    rng = np.random.default_rng(5)
    rows = [(k, *(int(v) for v in x), int(n), int(n * p)) for k in (1, 2) for x, n, p in zip(rng.integers(0, 7, (150, 4)), rng.integers(0, 9, 150), rng.random(150))]
    return spark.createDataFrame(rows, "k int, a int, b int, c int, d int, n long, positive long")


def test_hash_goes_on_from_the_columns_before(spark):
    rows = [(i * 7919 - 5, (-1) ** i * i * 10**15, i) for i in range(50)]
    got = spark.createDataFrame(rows, "a int, b long, c int").select("*", F.xxhash64("a").alias("h"), F.xxhash64("a", "b", "c").alias("all")).toPandas()
    assert (hash_on(hash_on(got["h"].to_numpy(), got["b"].to_numpy()), got["c"].to_numpy()) == got["all"]).all()
