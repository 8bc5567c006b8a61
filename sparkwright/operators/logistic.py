"""Binary logistic regression with an L2 penalty on every term, intercept included.

Newton's method: each iteration is one Spark aggregate of the gradient and the k x k
Hessian over all rows (k = terms), and the small Newton system is solved on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def linear_score(w: np.ndarray, features: Sequence[str]) -> Column:
    """w[0] + sum w[j] * x_j."""
    expr = F.lit(float(w[0]))
    for c, f in zip(w[1:], features):
        expr = expr + F.lit(float(c)) * F.col(f).cast("double")
    return expr


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: str, c: float = 1.0, max_iter: int = 50, tol: float = 1e-12
) -> tuple[np.ndarray, int]:
    """Minimise sum log(1 + exp(-t (w.x + b))) + (w.w + b^2) / (2C), t = +1 / -1 for label 1 / 0.

    Returns ([b, w...], rows used).
    """
    features = list(features)
    xs = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    k = len(xs)
    data = df.select(*[x.alias(f"x{i}") for i, x in enumerate(xs)], F.col(label).cast("double").alias("y")).cache()
    n = data.count()
    w = np.zeros(k)
    try:
        for _ in range(max_iter):
            m = sum((F.lit(float(w[i])) * F.col(f"x{i}") for i in range(k)), F.lit(0.0))
            p = F.lit(1.0) / (F.lit(1.0) + F.exp(-m))
            aggs = [F.sum((p - F.col("y")) * F.col(f"x{i}")).alias(f"g{i}") for i in range(k)]
            aggs += [
                F.sum(p * (F.lit(1.0) - p) * F.col(f"x{i}") * F.col(f"x{j}")).alias(f"h{i}_{j}")
                for i in range(k) for j in range(i, k)
            ]
            row = data.agg(*aggs).first()
            g = np.array([row[f"g{i}"] for i in range(k)]) + w / c
            h = np.eye(k) / c
            for i in range(k):
                for j in range(i, k):
                    h[i, j] += row[f"h{i}_{j}"]
                    h[j, i] = h[i, j]
            step = np.linalg.solve(h, g)
            w = w - step
            if np.max(np.abs(step)) <= tol * max(1.0, np.max(np.abs(w))):
                break
    finally:
        data.unpersist()
    return w, n
