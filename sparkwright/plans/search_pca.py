"""Principal components of the dense columns of the training search log."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators.pca import covariance, principal_components, scores, standardise
from sparkwright.plans.search_features import DENSE_COLUMNS
from sparkwright.sources.tables import read_search_log


def _fit(spark: SparkSession, data_dir: str):
    train = read_search_log(spark, data_dir, "train").select(*DENSE_COLUMNS)
    z, zcols = standardise(train, DENSE_COLUMNS, fill_mean=("prop_review_score",))
    vals, vecs = principal_components(covariance(z, zcols))
    return z, zcols, vals, vecs


def search_log_pca_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eigenvalue, variance ratio and cumulative ratio of each of the 21 components."""
    _, _, vals, _ = _fit(spark, data_dir)
    total = float(np.sum(vals))
    ratios = vals / total if total > 0 else np.zeros_like(vals)
    cum = np.cumsum(ratios)
    rows = [(k + 1, float(vals[k]), float(ratios[k]), float(cum[k])) for k in range(len(vals))]
    return spark.createDataFrame(rows, "component int, eigenvalue double, variance_ratio double, cumulative_ratio double")


def search_pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every training row (copies kept) on all 21 components."""
    z, zcols, _, vecs = _fit(spark, data_dir)
    return z.select("srch_id", "prop_id", scores(zcols, vecs).alias("scores"))
