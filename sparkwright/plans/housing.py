"""House prices: normality checks of the sale price, correlates, and linear models of log price."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.hashing import unit_hash
from sparkwright.operators import distribution as dist
from sparkwright.operators.linear import (
    collect_moments,
    fit_lasso,
    fit_ols,
    prediction,
    regression_metrics,
    sse_from_moments,
)
from sparkwright.operators.profile import correlation_with, numeric_columns, rank_desc_nulls_last
from sparkwright.operators.split import contiguous_folds
from sparkwright.sources.tables import read_table

TARGET = "SalePrice"
MODEL_FEATURES = ("OverallQual", "GrLivArea", "GarageArea")
TEST_FRACTION = 0.33
RIDGE_ALPHA = 0.01
LASSO_ALPHA = 0.001
RIDGE_GRID = (1e-15, 1e-10, 1e-8, 1e-4, 1e-3, 1e-2, 1.0, 5.0, 10.0, 20.0)


def read_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "housing_sales")


def _variables(df: DataFrame) -> dict[str, DataFrame]:
    """The sale price and its log1p, each as a one-column frame named ``x``."""
    return {
        "SalePrice": df.select(F.col(TARGET).cast("double").alias("x")),
        "log1p_SalePrice": df.select(F.log1p(F.col(TARGET).cast("double")).alias("x")),
    }


def _stack(parts: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in parts.items():
        df = df.select(F.lit(name).alias("variable"), *df.columns)
        out = df if out is None else out.unionByName(df)
    return out


HOUSING_PRICE_CORRELATES_SQL_COLUMNS = (
    "MSSubClass", "LotFrontage", "LotArea", "OverallQual", "OverallCond", "YearBuilt", "MasVnrArea", "TotalBsmtSF",
    "FirstFlrSF", "SecondFlrSF", "GrLivArea", "FullBath", "TotRmsAbvGrd", "GarageCars", "GarageArea", "MoSold", "YrSold",
)

HOUSING_PRICE_CORRELATES_SQL = (
    "WITH p AS (SELECT UNNEST(["
    + ", ".join(
        f"{{'c': '{c}', 'n': REGR_COUNT(SalePrice::DOUBLE, {c}::DOUBLE), 'sxy': REGR_SXY(SalePrice::DOUBLE, {c}::DOUBLE), "
        f"'sxx': REGR_SXX(SalePrice::DOUBLE, {c}::DOUBLE), 'syy': REGR_SYY(SalePrice::DOUBLE, {c}::DOUBLE)}}"
        for c in HOUSING_PRICE_CORRELATES_SQL_COLUMNS
    )
    + "]) AS s FROM housing_sales),\n"
    "r AS (SELECT s.c AS column_name, CASE WHEN s.n >= 2 AND s.sxx > 0 AND s.syy > 0 THEN s.sxy / SQRT(s.sxx * s.syy) END AS r FROM p)\n"
    "SELECT column_name, r, ROW_NUMBER() OVER (ORDER BY r DESC NULLS LAST, column_name)::INTEGER AS rank FROM r"
)


def housing_price_correlates(spark: SparkSession, data_dir: str) -> DataFrame:
    """House features ranked by their correlation with the sale price."""
    df = read_housing(spark, data_dir)
    cols = [c for c in numeric_columns(df) if c not in (TARGET, "Id")]
    r = correlation_with(df, cols, TARGET)
    return rank_desc_nulls_last(r, "r", "column_name").select("column_name", "r", F.col("rank").cast("int"))


SALE_PRICE_NORMAL_FIT_SQL = """
WITH v AS (SELECT 'SalePrice' AS variable, SalePrice::DOUBLE AS x FROM housing_sales
           UNION ALL SELECT 'log1p_SalePrice', LN(1 + SalePrice::DOUBLE) FROM housing_sales),
m AS (SELECT variable, COUNT(x) AS n, AVG(x) AS mu FROM v GROUP BY variable),
c AS (SELECT variable, n, mu, AVG(POWER(x - mu, 2)) AS m2, AVG(POWER(x - mu, 3)) AS m3, AVG(POWER(x - mu, 4)) AS m4
      FROM v JOIN m USING (variable) GROUP BY ALL)
SELECT variable, n, mu, SQRT(m2) AS sigma, CASE WHEN m2 > 0 THEN m3 / POWER(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS excess_kurtosis FROM c
"""


def sale_price_normal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood normal fit, skewness and excess kurtosis of price and log price."""
    parts = {k: dist.normal_fit(v, "x") for k, v in _variables(read_housing(spark, data_dir)).items()}
    return _stack(parts)


def sale_price_density_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freedman-Diaconis unit-area histograms of price and log price (at most 50 bins)."""
    parts = {k: dist.density_histogram(v, "x") for k, v in _variables(read_housing(spark, data_dir)).items()}
    return _stack(parts)


def sale_price_kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of price and log price on a 100-point grid."""
    parts = {k: dist.kernel_density(v, "x") for k, v in _variables(read_housing(spark, data_dir)).items()}
    return _stack(parts)


def sale_price_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal probability plot points of price and log price, with the fitted line."""
    parts = {k: dist.qq_points(v, "x") for k, v in _variables(read_housing(spark, data_dir)).items()}
    return _stack(parts).select("variable", "i", "theoretical", "ordered", "slope", "intercept", "r")


def sale_price_anderson_darling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anderson-Darling statistic of the sale price with critical values at 15, 10, 5, 2.5 and 1 %."""
    return dist.anderson_darling(_variables(read_housing(spark, data_dir))["SalePrice"], "x")


LIVING_AREA_TREND_LINE_SQL = """
WITH d AS (SELECT LN(1 + SalePrice::DOUBLE) AS y, GrLivArea::DOUBLE AS g, GarageArea::DOUBLE AS a FROM housing_sales),
s AS (SELECT 'GrLivArea' AS x_column, REGR_COUNT(y, g) AS n, REGR_SLOPE(y, g) AS slope, REGR_INTERCEPT(y, g) AS intercept,
             REGR_R2(y, g) AS r2, REGR_SXX(y, g) AS sxx, REGR_SYY(y, g) AS syy, REGR_SXY(y, g) AS sxy FROM d
      UNION ALL
      SELECT 'GarageArea', REGR_COUNT(y, a), REGR_SLOPE(y, a), REGR_INTERCEPT(y, a), REGR_R2(y, a), REGR_SXX(y, a),
             REGR_SYY(y, a), REGR_SXY(y, a) FROM d)
SELECT x_column, n::BIGINT AS n, CASE WHEN sxx > 0 THEN slope END AS slope, CASE WHEN sxx > 0 THEN intercept END AS intercept,
       CASE WHEN sxx > 0 THEN r2 END AS r2,
       CASE WHEN n >= 3 AND sxx > 0 THEN SQRT(GREATEST(syy - sxy * sxy / sxx, 0) / (n - 2) / sxx) END AS se_slope
FROM s
"""


def _areas_and_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_housing(spark, data_dir).select(F.log1p(F.col(TARGET).cast("double")).alias("y"), "GrLivArea", "GarageArea")


def living_area_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend lines of log sale price on living area and on garage area."""
    df = _areas_and_price(spark, data_dir)
    parts = []
    for x in ("GrLivArea", "GarageArea"):
        parts.append(dist.trend_line(df.select("y", F.col(x).cast("double").alias("x")), "x", "y").select(
            F.lit(x).alias("x_column"), "*"))
    return parts[0].unionByName(parts[1])


def living_area_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same trend lines as drawn: 100 points each, with the 95 % bootstrap band around the line."""
    df = _areas_and_price(spark, data_dir)
    living, garage = (dist.trend_band(df, x, "y").select(F.lit(x).alias("x_column"), "*") for x in ("GrLivArea", "GarageArea"))
    return living.unionByName(garage)


# --- linear models --------------------------------------------------------------------------------

def model_frame(df: DataFrame) -> DataFrame:
    """y = ln(1 + SalePrice), the three features, and the 67 / 33 split by id hash."""
    return df.select(
        "Id", *[F.col(c).cast("double").alias(c) for c in MODEL_FEATURES],
        F.log1p(F.col(TARGET).cast("double")).alias("y"),
        F.when(unit_hash("Id") < TEST_FRACTION, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    ).where(" AND ".join(f"{c} IS NOT NULL" for c in MODEL_FEATURES))


def fit_models(train: DataFrame) -> dict:
    """OLS, ridge (normalised, penalty 0.01 on the sum of squares) and Lasso (normalised, alpha 0.001)."""
    m = collect_moments(train, MODEL_FEATURES, "y")
    return {
        "ols": fit_ols(m),
        "ridge": fit_ols(m, l2=RIDGE_ALPHA, normalize=True),
        "lasso": fit_lasso(m, LASSO_ALPHA, normalize=True),
    }


def housing_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients (raw feature scale, intercept included) of the three models of log sale price."""
    frame = model_frame(read_housing(spark, data_dir))
    fits = fit_models(frame.where(F.col("split") == "train"))
    rows = []
    for name, fit in fits.items():
        rows.append((name, "intercept", float(fit.intercept)))
        rows += [(name, f, float(c)) for f, c in zip(MODEL_FEATURES, fit.coef)]
    return spark.createDataFrame(rows, "model string, term string, coefficient double")


def housing_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, MAE and R^2 of the three models on training and test rows, in one pass per model."""
    frame = model_frame(read_housing(spark, data_dir)).cache()
    fits = fit_models(frame.where(F.col("split") == "train"))
    out = None
    for name, fit in fits.items():
        part = regression_metrics(frame, "y", prediction(fit, MODEL_FEATURES), ["split"]).select(
            F.lit(name).alias("model"), "split", "n", "mse", "mae", "r2")
        out = part if out is None else out.unionByName(part)
    return out


def housing_ridge_grid_search(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Ridge penalty chosen by five-fold cross-validated MSE over ten candidates.

    One aggregate gives each fold's moments; a fold's fitting moments are the total minus
    its own, and its held-out squared error follows from its own moments, so every candidate
    and fold is solved without another pass over the data.
    """
    frame = model_frame(read_housing(spark, data_dir)).where(F.col("split") == "train")
    folded = contiguous_folds(frame, "Id", k)
    per_fold = collect_moments(folded, MODEL_FEATURES, "y", by="fold")
    total = None
    for m in per_fold.values():
        total = m if total is None else total + m
    rows = []
    for alpha in RIDGE_GRID:
        mses = []
        for f, held in per_fold.items():
            fit = fit_ols(total - held, l2=alpha, normalize=True)
            mses.append(sse_from_moments(held, fit) / held.n)
        rows.append((alpha, -float(np.mean(mses))))
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    order = {a: i + 1 for i, (a, _) in enumerate(ranked)}
    return spark.createDataFrame(
        [(a, s, order[a], order[a] == 1) for a, s in rows], "alpha double, mean_neg_mse double, rank int, is_best boolean"
    )


def housing_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normality checks of the sale price, then the three regressions with train and test metrics.

    Returns one long report: (section, name, key, value) with the normal fits, the
    Anderson-Darling statistic, the coefficients and the metrics.
    """
    fit = sale_price_normal_fit(spark, data_dir)
    ad = sale_price_anderson_darling(spark, data_dir)
    coefs = housing_linear_models(spark, data_dir)
    metrics = housing_model_metrics(spark, data_dir)
    parts = [
        fit.select(F.lit("normal_fit").alias("section"), F.col("variable").alias("name"),
                   F.inline(F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("double").alias("value"))
                                      for c in ("n", "mu", "sigma", "skewness", "excess_kurtosis")]))),
        ad.select(F.lit("anderson_darling").alias("section"), F.format_string("%s%%", F.col("significance_percent").cast("string")).alias("name"),
                  F.inline(F.array(F.struct(F.lit("statistic").alias("key"), F.col("statistic").alias("value")),
                                   F.struct(F.lit("critical_value").alias("key"), F.col("critical_value").alias("value"))))),
        coefs.select(F.lit("coefficient").alias("section"), F.col("model").alias("name"), F.col("term").alias("key"),
                     F.col("coefficient").alias("value")),
        metrics.select(F.lit("metric").alias("section"), F.concat_ws("/", "model", "split").alias("name"),
                       F.inline(F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("double").alias("value"))
                                          for c in ("n", "mse", "mae", "r2")]))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
