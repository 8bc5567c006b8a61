"""Distribution statistics of one numeric column: normal fit, histograms, kernel density, Q-Q points and the Anderson-Darling test."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.functions.normal import normal_log_sf, normal_quantile
from sparkwright.operators.ordering import exact_quantiles, with_position

SQRT_2PI = math.sqrt(2 * math.pi)


def normal_fit(df: DataFrame, value: str) -> DataFrame:
    """n, mean, population std, skewness m3/m2^1.5 and excess kurtosis m4/m2^2 - 3 (NULL when m2 = 0)."""
    x = F.col(value)
    return df.agg(
        F.count(x).alias("n"), F.avg(x).alias("mu"), F.stddev_pop(x).alias("sigma"),
        F.when(F.var_pop(x) > 0, F.skewness(x)).alias("skewness"),
        F.when(F.var_pop(x) > 0, F.kurtosis(x)).alias("excess_kurtosis"),
    )


def density_histogram(df: DataFrame, value: str, max_bins: int = 50) -> DataFrame:
    """Unit-area histogram with the Freedman-Diaconis width 2 IQR n^(-1/3), at most ``max_bins`` bins.

    Bins split [min, max] equally, closed left, the last closed right; every bin is listed.
    """
    v = df.select(F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = v.agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    spark = df.sparkSession
    schema = "bin int, lower double, upper double, n_in_bin long, density double"
    if not n:
        return spark.createDataFrame([], schema)
    q = exact_quantiles(v, "v", [0.25, 0.75], names=["q1", "q3"]).first()
    width = 2 * (q["q3"] - q["q1"]) * n ** (-1.0 / 3.0)
    if width <= 0 or hi == lo:
        k = 1
    else:
        k = max(1, min(max_bins, math.ceil((hi - lo) / width)))
    step = (hi - lo) / k
    if hi == lo:
        b = F.lit(0)
    else:
        b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(step)), F.lit(k - 1)).cast("int")
    counts = v.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n_in_bin"))
    bins = spark.range(k).select(F.col("id").cast("int").alias("bin"))
    lower = F.lit(lo) + F.col("bin") * F.lit(step)
    upper = F.when(F.col("bin") == k - 1, F.lit(hi)).otherwise(F.lit(lo) + (F.col("bin") + 1) * F.lit(step))
    out = bins.join(counts, "bin", "left").select(
        "bin", lower.alias("lower"), upper.alias("upper"), F.coalesce("n_in_bin", F.lit(0)).cast("long").alias("n_in_bin")
    )
    return out.withColumn(
        "density", F.when(F.col("upper") > F.col("lower"), F.col("n_in_bin") / (F.lit(n) * (F.col("upper") - F.col("lower"))))
    )


def kernel_density(df: DataFrame, value: str, points: int = 100) -> DataFrame:
    """Gaussian KDE with h = s n^(-1/5) on ``points`` grid points from min - 3h to max + 3h.

    Values are reduced to (value, count) first; each distinct value adds its weighted kernel
    to every grid point, summed with partial aggregation per point.
    """
    v = df.select(F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    st = v.agg(F.count("v").alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n, s, lo, hi = st["n"], st["s"], st["lo"], st["hi"]
    spark = df.sparkSession
    if not n or not s:
        return spark.createDataFrame([], "point int, x double, density double")
    h = s * n ** (-0.2)
    start, stop = lo - 3 * h, hi + 3 * h
    step = (stop - start) / (points - 1)
    counts = v.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    grid = counts.select("v", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.lit(start) + F.col("point") * F.lit(step)
    contrib = F.col("c") * F.exp(-0.5 * F.pow((x - F.col("v")) / F.lit(h), 2)) / F.lit(SQRT_2PI)
    dens = grid.groupBy("point").agg(F.sum(contrib).alias("_s"))
    return dens.select(F.col("point").cast("int"), (F.lit(start) + F.col("point") * F.lit(step)).alias("x"),
                       (F.col("_s") / F.lit(n * h)).alias("density"))


def _ranked(df: DataFrame, value: str) -> tuple[DataFrame, int]:
    v = df.select(F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    n = v.count()
    return with_position(v, ["v"], out="_pos").withColumn("i", F.col("_pos") + 1).drop("_pos"), n


def qq_points(df: DataFrame, value: str) -> DataFrame:
    """Ordered values against normal quantiles of Filliben's medians, with the least-squares line and r."""
    ranked, n = _ranked(df, value)
    if n == 0:
        return df.sparkSession.createDataFrame([], "i long, theoretical double, ordered double, slope double, intercept double, r double")
    mn = 0.5 ** (1.0 / n)
    m = (F.when(F.col("i") == n, F.lit(mn)).when(F.col("i") == 1, F.lit(1 - mn))
         .otherwise((F.col("i") - F.lit(0.3175)) / F.lit(n + 0.365)))
    theo = F.lit(0.0) if n == 1 else normal_quantile(m)
    pts = ranked.select(F.col("i").cast("long"), theo.alias("theoretical"), F.col("v").alias("ordered"))
    fit = pts.agg(
        F.regr_slope("ordered", "theoretical").alias("slope"), F.regr_intercept("ordered", "theoretical").alias("intercept"),
        F.corr("ordered", "theoretical").alias("r"),
    )
    if n == 1:
        fit = fit.select(*[F.lit(None).cast("double").alias(c) for c in ("slope", "intercept", "r")])
    return pts.join(F.broadcast(fit), how="inner")


#: Anderson-Darling critical values for the normal case at 15, 10, 5, 2.5 and 1 percent,
#: before the small-sample factor 1 / (1 + 4/n - 25/n^2).
AD_LEVELS = (15.0, 10.0, 5.0, 2.5, 1.0)
AD_CRITICAL = (0.576, 0.656, 0.787, 0.918, 1.092)


def anderson_darling(df: DataFrame, value: str) -> DataFrame:
    """A^2 against the normal with estimated mean and sample deviation, and the critical values."""
    ranked, n = _ranked(df, value)
    st = ranked.agg(F.avg("v").alias("m"), F.stddev_samp("v").alias("s")).first()
    z = (F.col("v") - F.lit(st["m"])) / F.lit(st["s"])
    i = F.col("i")
    term = (2 * i - 1) * normal_log_sf(-z) + (2 * (F.lit(n) - i) + 1) * normal_log_sf(z)
    total = ranked.agg(F.sum(term).alias("t")).first()["t"]
    a2 = -n - total / n
    factor = 1 + 4.0 / n - 25.0 / (n * n)
    rows = [(lvl, float(a2), c / factor, bool(a2 > c / factor)) for lvl, c in zip(AD_LEVELS, AD_CRITICAL)]
    return df.sparkSession.createDataFrame(
        rows, "significance_percent double, statistic double, critical_value double, reject boolean"
    )


def trend_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line of y on x: n, slope, intercept, r^2 and the slope's standard error."""
    a = df.agg(
        F.regr_count(y, x).alias("n"), F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r2"), F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"),
    )
    const = F.col("sxx") <= 0
    rss = F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")
    se = F.when((F.col("n") >= 3) & ~const, F.sqrt(F.greatest(rss, F.lit(0.0)) / (F.col("n") - 2) / F.col("sxx")))
    return a.select(
        F.col("n").cast("long"), F.when(~const, F.col("slope")).alias("slope"), F.when(~const, F.col("intercept")).alias("intercept"),
        F.when(~const, F.col("r2")).alias("r2"), se.alias("se_slope"),
    )


#: Columns of the sums that one bootstrap draw keeps: weights, weighted moments, and the range of the x drawn.
DRAW_SUMS = ("w", "wx", "wy", "wxx", "wxy")


def trend_band(df: DataFrame, x: str, y: str, points: int = 100, draws: int = 2000, level: float = 0.95, seed: int = 0) -> DataFrame:
    """The least-squares line of y on x at ``points`` even steps from min x to max x, with its bootstrap band.

    Returns point, x, line, low and high. Every row gets a Poisson weight in each draw, which comes to drawing rows
    with replacement, so one pass serves all draws and only sums leave a task. Equal points are counted first; a point
    that occurs k times gets Poisson(k) weights. Weights follow from the point and the seed, not from the order of rows.
    Draws with a constant x don't count. Rows with a null or NaN are left out; a constant x gives no rows.
    """
    schema = "point int, x double, line double, low double, high double"
    known = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).where("not isnan(x) and not isnan(y) and x is not null and y is not null")
    whole = known.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.avg("x").alias("mx"), F.avg("y").alias("my"), F.regr_slope("y", "x").alias("slope")).first()
    if whole["lo"] == whole["hi"]:  # also when there are no rows
        return df.sparkSession.createDataFrame([], schema)
    mx, my, scale = whole["mx"], whole["my"], whole["hi"] - whole["lo"]

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, least, most = np.zeros((draws, len(DRAW_SUMS))), np.full(draws, np.inf), np.full(draws, -np.inf)
        for batch in batches:
            xs, ys, copies, keys = (column.to_numpy() for column in batch.columns)
            for a in range(0, len(xs), 256):
                u, v = (xs[a : a + 256] - mx) / scale, ys[a : a + 256] - my
                weights = np.array([np.random.Generator(np.random.Philox(key=int(k) & (1 << 64) - 1)).poisson(c, draws) for k, c in zip(keys[a : a + 256], copies[a : a + 256])])
                sums += weights.T @ np.stack([np.ones(len(u)), u, v, u * u, u * v], 1)
                least = np.minimum(least, np.where(weights > 0, u[:, None], np.inf).min(0))
                most = np.maximum(most, np.where(weights > 0, u[:, None], -np.inf).max(0))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(draws)), *map(pa.array, sums.T), pa.array(least), pa.array(most)], ["draw", *DRAW_SUMS, "least", "most"])

    counted = known.groupBy("x", "y").agg(F.count(F.lit(1)).alias("copies")).withColumn("key", F.xxhash64("x", "y", F.lit(seed)))
    sums = counted.mapInArrow(draw, "draw long, " + ", ".join(f"{c} double" for c in (*DRAW_SUMS, "least", "most")))
    drawn = sums.groupBy("draw").agg(*[F.sum(c).alias(c) for c in DRAW_SUMS], F.min("least").alias("least"), F.max("most").alias("most"))
    w, wx, wy, wxx, wxy = (drawn.where("least < most").select(*DRAW_SUMS).toPandas().to_numpy().T)  # a row for each draw
    slopes = (wxy - wx * wy / w) / (wxx - wx * wx / w)
    at = np.linspace(whole["lo"], whole["hi"], points)
    heights = my + (wy / w)[:, None] + slopes[:, None] * ((at - mx) / scale - (wx / w)[:, None])
    low, high = np.quantile(heights, [(1 - level) / 2, (1 + level) / 2], axis=0)
    line = my + whole["slope"] * (at - mx)
    return df.sparkSession.createDataFrame([(i, *map(float, row)) for i, row in enumerate(zip(at, line, low, high))], schema)
