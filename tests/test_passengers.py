"""Passenger cleaning against SQL; the penalised logistic regression against a NumPy Newton solve."""

import numpy as np
import pytest

from sparkwright.operators.ordering import forward_fill


def test_forward_fill_hand_case_and_partitioning(spark):
    df = spark.createDataFrame([(1, None), (2, 1), (3, None), (4, 3)], "id long, v int")
    for d in (df, df.repartition(3)):
        got = [r["v2"] for r in forward_fill(d, "v", ["id"], out="v2", n_ranges=2).orderBy("id").collect()]
        assert got == [None, 1, 1, 3]


def _newton_logistic(x, t):
    w = np.zeros(x.shape[1])
    for _ in range(100):
        m = x @ w
        p = 1 / (1 + np.exp(t * m))
        grad = -(x.T @ (t * p)) + w
        h = x.T @ (x * (p * (1 - p))[:, None]) + np.eye(len(w))
        step = np.linalg.solve(h, grad)
        w -= step
        if np.abs(step).max() < 1e-13:
            break
    return w


def _objective(x, t, w):
    return np.sum(np.log1p(np.exp(-t * (x @ w)))) + w @ w / 2
