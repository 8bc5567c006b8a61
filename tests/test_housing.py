"""House-price statistics and models against SQL and NumPy re-computations."""

import math
from statistics import NormalDist

import numpy as np
import pytest

from sparkwright.functions.hashing import unit_hash
from sparkwright.operators.distribution import trend_band
from sparkwright.plans import housing as hs
from tests.sqlcheck import duck, rows_equal

CASES = [
    (hs.housing_price_correlates, hs.HOUSING_PRICE_CORRELATES_SQL),
    (hs.sale_price_normal_fit, hs.SALE_PRICE_NORMAL_FIT_SQL),
    (hs.living_area_trend_line, hs.LIVING_AREA_TREND_LINE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, fn, sql, folder):
    d = f"{data_root}/{folder}"
    rows_equal(fn(spark, d), d, sql)


@pytest.fixture(scope="module")
def prices(sf_dir):
    _, rows = duck(sf_dir, "SELECT SalePrice::DOUBLE FROM housing_sales")
    x = np.array([r[0] for r in rows])
    return {"SalePrice": x, "log1p_SalePrice": np.log1p(x)}


def test_density_histogram(spark, sf_dir, prices):
    out = hs.sale_price_density_histogram(spark, sf_dir).collect()
    for var, x in prices.items():
        rows = sorted([r for r in out if r["variable"] == var], key=lambda r: r["bin"])
        q1, q3 = np.quantile(x, [0.25, 0.75])
        w = 2 * (q3 - q1) * len(x) ** (-1 / 3)
        k = max(1, min(50, math.ceil((x.max() - x.min()) / w)))
        assert len(rows) == k
        assert sum(r["n_in_bin"] for r in rows) == len(x)
        area = sum(r["density"] * (r["upper"] - r["lower"]) for r in rows)
        assert abs(area - 1) < 1e-9


def test_kernel_density(spark, sf_dir, prices):
    out = hs.sale_price_kernel_density(spark, sf_dir).collect()
    for var, x in prices.items():
        rows = sorted([r for r in out if r["variable"] == var], key=lambda r: r["point"])
        h = x.std(ddof=1) * len(x) ** (-0.2)
        grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 100)
        ref = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
        assert len(rows) == 100
        assert np.allclose([r["x"] for r in rows], grid)
        assert np.allclose([r["density"] for r in rows], ref, rtol=1e-9, atol=1e-300)


def test_qq_points(spark, sf_dir, prices):
    out = hs.sale_price_qq_points(spark, sf_dir).collect()
    for var, x in prices.items():
        rows = sorted([r for r in out if r["variable"] == var], key=lambda r: r["i"])
        n = len(x)
        mn = 0.5 ** (1 / n)
        m = [(i - 0.3175) / (n + 0.365) for i in range(1, n + 1)]
        m[-1], m[0] = mn, 1 - mn
        theo = np.array([NormalDist().inv_cdf(p) for p in m])
        assert np.allclose([r["theoretical"] for r in rows], theo)
        assert np.allclose([r["ordered"] for r in rows], np.sort(x))
        slope, intercept = np.polyfit(theo, np.sort(x), 1)
        assert math.isclose(rows[0]["slope"], slope, rel_tol=1e-9)
        assert math.isclose(rows[0]["intercept"], intercept, rel_tol=1e-9, abs_tol=1e-9)


def test_anderson_darling(spark, sf_dir, prices):
    out = sorted(hs.sale_price_anderson_darling(spark, sf_dir).collect(), key=lambda r: -r["significance_percent"])
    x = np.sort(prices["SalePrice"])
    n = len(x)
    z = (x - x.mean()) / x.std(ddof=1)
    cdf = np.array([0.5 * math.erfc(-v / math.sqrt(2)) for v in z])
    sf = np.array([0.5 * math.erfc(v / math.sqrt(2)) for v in z])
    i = np.arange(1, n + 1)
    a2 = -n - np.sum((2 * i - 1) * np.log(cdf) + (2 * (n - i) + 1) * np.log(sf)) / n
    assert math.isclose(out[0]["statistic"], a2, rel_tol=1e-8)
    assert [r["significance_percent"] for r in out] == [15.0, 10.0, 5.0, 2.5, 1.0]
    assert math.isclose(out[2]["critical_value"], 0.787 / (1 + 4 / n - 25 / n**2))


def _design(spark, sf_dir):
    df = hs.model_frame(hs.read_housing(spark, sf_dir)).toPandas()
    tr = df[df["split"] == "train"]
    return df, tr[list(hs.MODEL_FEATURES)].to_numpy(float), tr["y"].to_numpy(float)


def test_linear_models_match_numpy(spark, sf_dir):
    out = {(r["model"], r["term"]): r["coefficient"] for r in hs.housing_linear_models(spark, sf_dir).collect()}
    _, x, y = _design(spark, sf_dir)
    a = np.column_stack([np.ones(len(x)), x])
    ols = np.linalg.lstsq(a, y, rcond=None)[0]
    assert np.allclose([out[("ols", t)] for t in ["intercept", *hs.MODEL_FEATURES]], ols, rtol=1e-7)
    xc = x - x.mean(axis=0)
    norm = np.sqrt((xc**2).sum(axis=0))
    z = xc / norm
    b = np.linalg.solve(z.T @ z + 0.01 * np.eye(3), z.T @ (y - y.mean()))
    assert np.allclose([out[("ridge", t)] for t in hs.MODEL_FEATURES], b / norm, rtol=1e-7)

    def lasso_obj(bz):
        r = y - y.mean() - z @ bz
        return (r @ r) / (2 * len(y)) + 0.001 * np.abs(bz).sum()

    ours = np.array([out[("lasso", t)] for t in hs.MODEL_FEATURES]) * norm
    # No coordinate move improves the objective.
    for j in range(3):
        for d in (1e-4, -1e-4):
            trial = ours.copy()
            trial[j] += d
            assert lasso_obj(ours) <= lasso_obj(trial) + 1e-12


def test_metrics_and_grid(spark, sf_dir):
    m = hs.housing_model_metrics(spark, sf_dir).collect()
    assert {(r["model"], r["split"]) for r in m} == {(a, b) for a in ("ols", "ridge", "lasso") for b in ("train", "test")}
    g = hs.housing_ridge_grid_search(spark, sf_dir).collect()
    assert sorted(r["rank"] for r in g) == list(range(1, 11)) and sum(r["is_best"] for r in g) == 1
    df, _, _ = _design(spark, sf_dir)
    tr = df[df["split"] == "train"].sort_values("Id")
    n = len(tr)
    sizes = [n // 5 + (1 if i < n % 5 else 0) for i in range(5)]
    bounds = np.cumsum([0] + sizes)
    alpha = 1.0
    mses = []
    for f in range(5):
        held = tr.iloc[bounds[f]:bounds[f + 1]]
        fit = tr.drop(tr.index[bounds[f]:bounds[f + 1]])
        x = fit[list(hs.MODEL_FEATURES)].to_numpy(float)
        y = fit["y"].to_numpy(float)
        mu = x.mean(axis=0)
        norm = np.sqrt(((x - mu) ** 2).sum(axis=0))
        z = (x - mu) / norm
        b = np.linalg.solve(z.T @ z + alpha * np.eye(3), z.T @ (y - y.mean()))
        pred = y.mean() + ((held[list(hs.MODEL_FEATURES)].to_numpy(float) - mu) / norm) @ b
        mses.append(np.mean((held["y"].to_numpy(float) - pred) ** 2))
    got = [r for r in g if r["alpha"] == 1.0][0]["mean_neg_mse"]
    assert math.isclose(got, -np.mean(mses), rel_tol=1e-6)


def test_anderson_darling_with_a_far_outlier(spark):
    # Made-up values: one of 4,000 lies over 60 deviations out.
    from sparkwright.operators.distribution import anderson_darling

    x = np.sort(np.append(np.tile([-1.0, 0.0, 1.0], 1333), 1e6))
    got = anderson_darling(spark.createDataFrame([(float(v),) for v in x], "v double"), "v").first()
    n, z = len(x), (x - x.mean()) / x.std(ddof=1)
    assert z[-1] > 60
    # For the outlier, ln(1 - Phi(z)) by the tail's leading terms.
    upper = [math.log(math.erfc(v / math.sqrt(2)) / 2) if v < 30 else -v * v / 2 - math.log(v * math.sqrt(2 * math.pi)) for v in z]
    lower = [math.log(math.erfc(-v / math.sqrt(2)) / 2) for v in z]
    i = np.arange(1, n + 1)
    want = -n - np.sum((2 * i - 1) * lower + (2 * (n - i) + 1) * upper) / n
    assert math.isclose(got["statistic"], want, rel_tol=1e-6)


def test_trend_band_matches_a_plain_bootstrap(spark, sf_dir):
    got = hs.living_area_trend_band(spark, sf_dir).toPandas()
    table = spark.read.parquet(f"{sf_dir}/housing_sales.parquet").select("GrLivArea", "GarageArea", "SalePrice").toPandas()
    y, rng = np.log1p(table["SalePrice"].to_numpy(float)), np.random.default_rng(1)
    for column in ("GrLivArea", "GarageArea"):
        x, band = table[column].to_numpy(float), got[got["x_column"] == column].sort_values("point")
        assert band["point"].tolist() == list(range(100))
        np.testing.assert_allclose(band["x"], np.linspace(x.min(), x.max(), 100))
        np.testing.assert_allclose(band["line"], np.polyval(np.polyfit(x, y, 1), band["x"]), rtol=1e-9)
        lines = [np.polyval(np.polyfit(x[rows], y[rows], 1), band["x"]) for rows in rng.integers(0, len(x), (4000, len(x)))]
        low, high = np.quantile(lines, [0.025, 0.975], axis=0)
        for mine, true in ((band["low"], low), (band["high"], high)):
            assert (np.abs(mine - true) / (high - low)).max() < 0.12


def test_trend_band_ignores_row_order_and_constant_columns(spark):
    rows = spark.range(60).selectExpr("cast(id % 20 as double) x", "cast(id * id % 17 as double) y", "1.0 same")
    a, b = (trend_band(df, "x", "y", draws=200).toPandas().to_numpy() for df in (rows.coalesce(1), rows.orderBy("y").repartition(5)))
    np.testing.assert_allclose(a, b, rtol=1e-9, atol=1e-9)
    assert trend_band(rows, "same", "y").count() == trend_band(rows.where("x < 0"), "x", "y").count() == 0
