"""PCA of the search log against NumPy, and the laws of the scores."""

import numpy as np

from sparkwright.plans import search_pca
from sparkwright.plans.search_features import DENSE_COLUMNS
from tests.sqlcheck import duck


def _numpy_pca(sf_dir):
    _, rows = duck(sf_dir, "SELECT " + ", ".join(f"{c}::DOUBLE" for c in DENSE_COLUMNS) + " FROM search_log_train")
    x = np.array(rows, dtype=float)
    j = DENSE_COLUMNS.index("prop_review_score")
    col = x[:, j]
    col[np.isnan(col)] = np.nanmean(col)
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    return z, np.sort(np.linalg.eigvalsh(np.cov(z, rowvar=False)))[::-1]


def test_eigenvalues_match_numpy(spark, sf_dir):
    _, ref = _numpy_pca(sf_dir)
    got = sorted(search_pca.search_log_pca_job(spark, sf_dir).collect(), key=lambda r: r["component"])
    assert np.allclose([r["eigenvalue"] for r in got], ref, rtol=1e-7, atol=1e-9)
    assert abs(got[-1]["cumulative_ratio"] - 1) < 1e-9


def test_scores_are_uncorrelated_with_eigenvalue_variance(spark, sf_dir):
    s = np.array([r["scores"] for r in search_pca.search_pca_scores(spark, sf_dir).collect()])
    _, ref = _numpy_pca(sf_dir)
    cov = np.cov(s, rowvar=False)
    assert np.allclose(np.diag(cov), ref, rtol=1e-6, atol=1e-8)
    off = cov - np.diag(np.diag(cov))
    assert np.abs(off).max() < 1e-6 * max(1.0, ref.max())
