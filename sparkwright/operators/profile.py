"""Table profiling: shape and schema, NULL counts, distribution summaries and correlations.

Every statistic comes back as a DataFrame with one row per column (or column pair), so it
can be joined, filtered and checked like any other result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.operators.ordering import exact_quantiles
from sparkwright.session import run_dir
from sparkwright.sources.files import stored_table

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the int, long and floating columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def type_name(dt: T.DataType) -> str:
    """Lower-case Spark type name: long, int, double, string, timestamp_ntz, ..."""
    if isinstance(dt, T.LongType):
        return "long"
    return dt.simpleString()


def present(df: DataFrame, name: str) -> Column:
    """The column with floating NaN read as NULL."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def table_info(df: DataFrame) -> DataFrame:
    """Per column: ordinal from 1, name, type, non-NULL count, and the table's row count."""
    names = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(present(df, c)).alias(f"_nn{i}") for i, c in enumerate(names)])
    entries = [
        F.struct(F.lit(i + 1).alias("ordinal"), F.lit(c).alias("column_name"),
                 F.lit(type_name(df.schema[c].dataType)).alias("column_type"), F.col(f"_nn{i}").alias("non_null"))
        for i, c in enumerate(names)
    ]
    return row.select(F.inline(F.array(*entries)), F.col("_rows").alias("row_count"))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: NULL count (NaN counted as NULL), whether any is missing, and percent present."""
    info = table_info(df)
    nulls = F.col("row_count") - F.col("non_null")
    return info.select(
        "column_name",
        nulls.alias("null_count"),
        (nulls > 0).alias("has_null"),
        (F.lit(100.0) * (F.lit(1.0) - F.try_divide(nulls, F.col("row_count")))).alias("percent_present"),
    )


def value_counts(df: DataFrame, cols: Sequence[str], label: Column | None = None) -> DataFrame:
    """How often each value occurs in each column: (label, i, value, n), with the column's place ``i`` in ``cols``.

    Values are doubles, NaN counts as NULL. ``label`` is an optional string to count rows apart by. Arrow counts the values
    of a batch before they leave it, so columns of few values send few rows.
    """
    import pyarrow as pa

    def count(batches):
        for b in batches:
            found, labels = [], b["label"].dictionary_encode()
            for i in range(len(cols)):
                t = pa.table({"label": labels.indices, "value": b[f"c{i}"]}).group_by(["label", "value"]).aggregate([([], "count_all")])
                found.append(pa.table({"label": labels.dictionary.take(t["label"]), "i": pa.array([i] * len(t), pa.int32()), "value": t["value"], "n": t["count_all"]}))
            yield from pa.concat_tables(found).combine_chunks().to_batches()

    values = [present(df, c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)]
    label = (F.lit("") if label is None else label).alias("label")
    counts = df.select(label, *values).mapInArrow(count, "label string, i int, value double, n long")
    return counts.groupBy("label", "i", "value").agg(F.sum("n").alias("n"))


def column_summary(
    df: DataFrame, cols: Sequence[str] | None = None, group: Column | None = None, with_quantiles: bool = True
) -> DataFrame:
    """Count, NULL count, mean, sample std, min, linear-interpolation quartiles and max per column.

    ``group`` is an optional array-valued Column: each row contributes to every group label
    in it (e.g. ``array('all', booking)``), so overall and per-class summaries share one pass.

    Each row is read once, to count the values of every column; all else comes from these counts.
    """
    spark, cols = df.sparkSession, list(cols) if cols is not None else numeric_columns(df)
    labels = F.array(F.lit("all")) if group is None else group
    counted = value_counts(df, cols, F.to_json(labels))
    stored = stored_table(spark, run_dir(spark, "value-counts"), lambda: counted)  # several steps below read it
    long = stored.select(F.explode(F.from_json("label", "array<string>")).alias("group_label"), "i", "value", "n")
    keys = ["group_label", "i"]
    rows = F.when(F.col("value").isNotNull(), F.col("n"))
    moments = long.groupBy(*keys).agg(
        F.coalesce(F.sum(rows), F.lit(0)).alias("count"),
        (F.sum("n") - F.coalesce(F.sum(rows), F.lit(0))).alias("null_count"),
        (F.sum(F.col("value") * F.col("n")) / F.sum(rows)).alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    far = F.col("value") - F.when(F.col("min") == F.col("max"), F.col("min")).otherwise(F.col("mean"))  # equal values have exactly no spread
    spread = long.join(F.broadcast(moments.select(*keys, "mean", "count", "min", "max")), keys).groupBy(*keys).agg(
        F.sqrt(F.try_divide(F.sum(far * far * F.col("n")), F.first("count") - 1)).alias("std"))
    types = spark.createDataFrame(
        [(i, c, type_name(df.schema[c].dataType)) for i, c in enumerate(cols)], "i int, column_name string, column_type string"
    )
    out = moments.join(spread, keys).join(F.broadcast(types), "i")
    if with_quantiles:
        q = exact_quantiles(long, "value", [0.25, 0.5, 0.75], keys, ["q1", "median", "q3"], counts="n").drop("n")
        out = out.join(q, keys, "left")
    else:
        out = out.withColumns({"q1": F.lit(None).cast("double"), "median": F.lit(None).cast("double"),
                               "q3": F.lit(None).cast("double")})
    return out.select(
        "group_label", "column_name", "column_type", "null_count", "count", "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min", "q1", "median", "q3", "max",
    )


def _pearson(sxy: Column, sxx: Column, syy: Column, n: Column) -> Column:
    return F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def pairwise_comoments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column pair (i, j): rows with both present and their shifted sums and cross-products.

    Each partition sums masked cross-products of its rows (k x k co-moment matrices, NumPy on
    Arrow batches) and emits them as k^2 long rows; a grouped sum combines the partitions.
    Values are shifted by their column means first so the sums do not lose precision.
    Returns (i, j, n, sa, sb, saa, sbb, sab) over rows where columns i and j are both non-NULL.
    """
    import numpy as np
    import pandas as pd

    cols = list(cols)
    k = len(cols)
    vals = [present(df, c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)]
    data = df.select(*vals)
    means_row = data.agg(*[F.avg(f"c{i}").alias(f"c{i}") for i in range(k)]).first()
    shifts = np.array([means_row[f"c{i}"] if means_row[f"c{i}"] is not None else 0.0 for i in range(k)])
    names = [f"c{i}" for i in range(k)]

    def comoments(batches):
        n = np.zeros((k, k)); sa = np.zeros((k, k)); saa = np.zeros((k, k)); sab = np.zeros((k, k))
        for pdf in batches:
            x = pdf[names].to_numpy(dtype=float, na_value=np.nan)
            m = ~np.isnan(x)
            x0 = np.where(m, x - shifts, 0.0)
            mf = m.astype(float)
            n += mf.T @ mf
            sa += x0.T @ mf
            saa += (x0 * x0).T @ mf
            sab += x0.T @ x0
        ii, jj = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({
            "i": ii.ravel(), "j": jj.ravel(), "n": n.ravel(), "sa": sa.ravel(), "sb": sa.T.ravel(),
            "saa": saa.ravel(), "sbb": saa.T.ravel(), "sab": sab.ravel(),
        })

    schema = "i int, j int, n double, sa double, sb double, saa double, sbb double, sab double"
    return data.mapInPandas(comoments, schema).groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")]
    )


def covariance_matrix(df: DataFrame, cols: Sequence[str]):
    """Sample covariance (divisor n - 1) of every column pair over rows where both are present, as a NumPy array."""
    import numpy as np

    k = len(cols)
    cov = np.zeros((k, k))
    for r in pairwise_comoments(df, cols).collect():
        if r["n"] > 1:
            cov[r["i"], r["j"]] = (r["sab"] - r["sa"] * r["sb"] / r["n"]) / (r["n"] - 1)
    return cov


def correlation_pairs(df: DataFrame, cols: Sequence[str], ordered: bool = True) -> DataFrame:
    """Pearson correlation of every column pair, each over rows where both values are present.

    Built on :func:`pairwise_comoments`. Returns (col_a, col_b, n, r) with r NULL when n < 2
    or either side is constant on the pair's rows.
    """
    cols = list(cols)
    sums = pairwise_comoments(df, cols)
    if not ordered:
        sums = sums.where(F.col("i") <= F.col("j"))
    n = F.col("n")
    sxx = F.col("saa") - F.col("sa") * F.col("sa") / n
    syy = F.col("sbb") - F.col("sb") * F.col("sb") / n
    sxy = F.col("sab") - F.col("sa") * F.col("sb") / n
    # Relative tolerance: a constant column leaves only rounding noise in its centred sum of squares.
    tiny_x = sxx <= F.lit(1e-12) * F.greatest(F.col("saa"), F.lit(1e-300))
    tiny_y = syy <= F.lit(1e-12) * F.greatest(F.col("sbb"), F.lit(1e-300))
    r = F.when((n >= 2) & ~tiny_x & ~tiny_y, sxy / F.sqrt(sxx * syy))
    r = F.when(F.col("i") == F.col("j"), F.when(r.isNotNull(), F.lit(1.0))).otherwise(r)
    # least / greatest skip NULLs, so clamp only defined values.
    r = F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    lookup = F.array(*[F.lit(c) for c in cols])
    return sums.select(
        F.element_at(lookup, F.col("i") + 1).alias("col_a"),
        F.element_at(lookup, F.col("j") + 1).alias("col_b"),
        n.cast("long").alias("n"),
        r.alias("r"),
    )


def correlation_with(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Pearson correlation of each column with ``target`` over rows where both are present.

    Each Arrow batch gives its means and centred sums for all columns at once (NumPy); a grouped sum combines them.
    """
    import numpy as np
    import pyarrow as pa

    cols = list(cols)
    fields = ["i", "n", "mx", "my", "sxx", "syy", "sxy"]

    def moments(batches):
        for b in batches:
            values = [c.to_numpy(zero_copy_only=False) for c in b.columns]
            y_all, out = values[-1], []
            for i, x in enumerate(values[:-1]):
                both = ~(np.isnan(x) | np.isnan(y_all))
                x, y = x[both], y_all[both]
                if not len(x):
                    continue
                dx, dy = x - x[0], y - y[0]  # a constant column has exactly no variance
                ax, ay = dx.mean(), dy.mean()
                dx, dy = dx - ax, dy - ay
                out.append((i, float(len(x)), x[0] + ax, y[0] + ay, dx @ dx, dy @ dy, dx @ dy))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.array(v, np.int32 if k == 0 else float)) for k, v in enumerate(zip(*out))], fields)

    data = df.select(*[present(df, c).cast("double").alias(f"c{i}") for i, c in enumerate([*cols, target])])
    found = data.mapInArrow(moments, "i int, " + ", ".join(f"{f} double" for f in fields[1:]))
    every = Window.partitionBy("i")
    found = found.withColumns({"dx": F.col("mx") - F.min("mx").over(every), "dy": F.col("my") - F.min("my").over(every)})
    n = F.sum("n")
    between = lambda a, b: F.sum(F.col("n") * F.col(a) * F.col(b)) - F.sum(F.col("n") * F.col(a)) * F.sum(F.col("n") * F.col(b)) / n
    sums = found.groupBy("i").agg(n.alias("n"), (F.sum("sxx") + between("dx", "dx")).alias("sxx"),
                                  (F.sum("syy") + between("dy", "dy")).alias("syy"), (F.sum("sxy") + between("dx", "dy")).alias("sxy"))
    names = df.sparkSession.createDataFrame(list(enumerate(cols)), "i int, column_name string")
    r = _pearson(F.col("sxy"), F.col("sxx"), F.col("syy"), F.col("n"))
    return names.join(sums, "i", "left").select("column_name", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), r.alias("r"))


def rank_desc_nulls_last(df: DataFrame, value: str, tie: str, out: str = "rank") -> DataFrame:
    """Rank a small per-column table by descending ``value``, NULL last, ties by ``tie``."""
    w = Window.orderBy(F.col(value).desc_nulls_last(), F.col(tie).asc())
    # The input has one row per column of a table, so a global window is small by construction.
    return df.withColumn(out, F.row_number().over(w))
