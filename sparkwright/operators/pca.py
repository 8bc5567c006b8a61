"""Principal components of standardised columns from one covariance aggregate.

The sample covariances come from partition-wise co-moment matrices summed by Spark; the k x k eigen-decomposition happens on the driver; scores are a
projection written as Column expressions, so scoring stays in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def standardise(df: DataFrame, cols: Sequence[str], fill_mean: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """z-scores with mean and population std; a constant column becomes 0. ``fill_mean`` columns get NULLs filled with their mean."""
    if fill_mean:
        means = df.agg(*[F.avg(c).alias(c) for c in fill_mean]).first()
        df = df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(means[c])) for c in fill_mean})
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    zs = []
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        z = F.lit(0.0) if not s else (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
        zs.append(z.alias(f"z_{c}"))
    return df.select("*", *zs), [f"z_{c}" for c in cols]


def covariance(df: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """Sample covariance matrix (divisor n - 1) of ``cols``, from partition-wise co-moments."""
    from sparkwright.operators.profile import covariance_matrix

    return covariance_matrix(df, cols)


def principal_components(cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors as columns, each signed so its largest-magnitude loading is positive."""
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for k in range(vecs.shape[1]):
        j = np.argmax(np.abs(vecs[:, k]))
        if vecs[j, k] < 0:
            vecs[:, k] = -vecs[:, k]
    return vals, vecs


def scores(zcols: Sequence[str], vecs: np.ndarray) -> Column:
    """Array of projections of the z-scores on each component."""
    comps = []
    for k in range(vecs.shape[1]):
        expr = F.lit(0.0)
        for j, c in enumerate(zcols):
            expr = expr + F.lit(float(vecs[j, k])) * F.col(c)
        comps.append(expr)
    return F.array(*comps)
