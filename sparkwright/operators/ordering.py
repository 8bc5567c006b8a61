"""Order-dependent computations without a single-task window.

A window with no ``partitionBy`` (or a partition key holding a large share of the rows)
runs in one task. The helpers here cut each partition into ranges of the leading order
column at approximate quantiles, run the window inside each range, and shift every
range by the total of the ranges before it, which comes from a small aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGES = 64


def _range_bounds(df: DataFrame, lead: str, keys: Sequence[str], n_ranges: int) -> tuple[DataFrame | None, Column]:
    """Return (bounds table or None, range-number column) for ``lead`` within ``keys``."""
    probs = [i / n_ranges for i in range(1, n_ranges)]
    value = F.col(lead).cast("double")
    if not keys:
        # One row of n_ranges - 1 numbers: inlined as a literal array.
        row = df.agg(F.percentile_approx(value, probs, 10000).alias("b")).first()
        bounds = [b for b in (row["b"] or []) if b is not None]
        if not bounds:
            return None, F.lit(0)
        arr = F.array(*[F.lit(float(b)) for b in bounds])
        return None, F.size(F.filter(arr, lambda b: b < value))
    bounds_df = df.groupBy(*keys).agg(F.percentile_approx(value, probs, 10000).alias("_bounds"))
    return bounds_df, F.coalesce(F.size(F.filter(F.col("_bounds"), lambda b: b < value)), F.lit(0))


def with_running_total(
    df: DataFrame,
    order_cols: Sequence[str],
    keys: Sequence[str] = (),
    weight: Column | None = None,
    out: str = "_before",
    n_ranges: int = DEFAULT_RANGES,
    split: bool = True,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` (default 1) over rows strictly before each row.

    Order is ascending ``order_cols`` (nulls first) within ``keys``; give a total order
    for deterministic results. With ``split=False`` the window runs per key directly,
    which suits many small keys.
    """
    order_cols = list(order_cols)
    keys = list(keys)
    w_expr = F.lit(1).cast("long") if weight is None else weight
    data = df.withColumn("_w", w_expr)
    if not split:
        win = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
        return data.withColumn(out, F.coalesce(F.sum("_w").over(win), F.lit(0))).drop("_w")

    bounds_df, rng = _range_bounds(data, order_cols[0], keys, n_ranges)
    if bounds_df is not None:
        data = data.join(bounds_df, keys, "left")
    data = data.withColumn("_range", rng)
    if bounds_df is not None:
        data = data.drop("_bounds")
    sizes = data.groupBy(*keys, "_range").agg(F.sum("_w").alias("_range_total"))
    offset_win = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_range_total").over(offset_win), F.lit(0))).drop(
        "_range_total"
    )
    inner = Window.partitionBy(*keys, "_range").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    return (
        data.join(offsets, [*keys, "_range"], "left")
        .withColumn(out, F.col("_offset") + F.coalesce(F.sum("_w").over(inner), F.lit(0)))
        .drop("_w", "_range", "_offset")
    )


def with_position(
    df: DataFrame, order_cols: Sequence[str], keys: Sequence[str] = (), out: str = "_pos", **kw
) -> DataFrame:
    """Zero-based row number within ``keys`` in ascending ``order_cols``."""
    return with_running_total(df, order_cols, keys, None, out, **kw)


def forward_fill(
    df: DataFrame, value: str, order_cols: Sequence[str], out: str | None = None, n_ranges: int = DEFAULT_RANGES
) -> DataFrame:
    """Carry the last non-NULL ``value`` forward in ascending ``order_cols``.

    Each range fills itself with a running ``last(ignorenulls)``; the value carried into a
    range is the last non-NULL value of the ranges before it, taken from a per-range table.
    """
    out = out or value
    order_cols = list(order_cols)
    bounds_df, rng = _range_bounds(df, order_cols[0], [], n_ranges)
    data = df.withColumn("_range", rng)
    ordering = F.struct(*[F.col(c) for c in order_cols])
    last_in_range = (
        data.where(F.col(value).isNotNull())
        .groupBy("_range")
        .agg(F.max_by(F.col(value), ordering).alias("_last"))
    )
    carry_win = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range (at most n_ranges rows), so this window is small by construction.
    carries = last_in_range.withColumn("_carry", F.last("_last", ignorenulls=True).over(carry_win))
    all_ranges = data.select("_range").distinct()
    carries = all_ranges.join(carries, "_range", "left")
    carry_win2 = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carries = carries.withColumn(
        "_carry", F.last(F.coalesce("_last", "_carry"), ignorenulls=True).over(carry_win2)
    ).select("_range", "_carry")
    inner = Window.partitionBy("_range").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    return (
        data.join(F.broadcast(carries), "_range", "left")
        .withColumn(out, F.coalesce(F.last(F.col(value), ignorenulls=True).over(inner), F.col("_carry")))
        .drop("_range", "_carry")
    )


def _around_positions(pairs: DataFrame, value: str, probs: Sequence[float], keys: Sequence[str], n_ranges: int) -> DataFrame:
    """Of (value, ``_c``) pairs, those in ranges that hold a quantile's position, with ``_b``: the values before each."""
    bounds, rng = _range_bounds(pairs, value, keys, n_ranges)
    if bounds is not None:
        pairs = pairs.join(F.broadcast(bounds), list(keys))  # one row per key, of which there are few
    pairs = pairs.select(*keys, value, "_c", rng.alias("_range"))
    upto = Window.partitionBy(*keys).orderBy("_range")
    ranges = pairs.groupBy(*keys, "_range").agg(F.sum("_c").alias("_size"))
    ranges = ranges.withColumns({"_end": F.sum("_size").over(upto), "_n": F.sum("_size").over(Window.partitionBy(*keys))})
    start, asked = F.col("_end") - F.col("_size"), F.lit(False)
    for p in probs:
        for position in (F.floor(F.lit(float(p)) * (F.col("_n") - 1)), F.ceil(F.lit(float(p)) * (F.col("_n") - 1))):
            asked = asked | ((start <= position) & (position < F.col("_end")))
    ranges = ranges.where(asked).select(*keys, "_range", start.alias("_start"))
    inner = Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return pairs.join(F.broadcast(ranges), [*keys, "_range"]).withColumn("_b", F.col("_start") + F.coalesce(F.sum("_c").over(inner), F.lit(0)))


def exact_quantiles(
    df: DataFrame, value: str, probs: Sequence[float], keys: Sequence[str] = (), names: Sequence[str] | None = None,
    n_ranges: int = DEFAULT_RANGES, counts: str | None = None,
) -> DataFrame:
    """Exact linear-interpolation quantiles of ``value`` per ``keys``.

    The p-quantile of sorted values x0..x(n-1) lies at position p(n - 1). Values are first
    reduced to (value, count) pairs, then each pair gets the number of values below it with
    a skew-safe running total, and only the pairs covering the needed positions survive.
    ``counts`` names a column that says how often each row counts; such rows, best stored,
    are taken as pairs already, and only ranges with a needed position are sorted.
    Returns keys, ``n`` and one column per probability.
    """
    keys = list(keys)
    names = list(names) if names else [f"q{int(round(p * 100))}" for p in probs]
    known = df.where(F.col(value).isNotNull())
    if counts is None:
        pairs = known.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
        ranked = with_running_total(pairs, [value], keys, F.col("_c"), "_b", n_ranges=n_ranges)
    else:
        pairs = known.select(*keys, value, F.col(counts).alias("_c"))
        ranked = _around_positions(pairs, value, probs, keys, n_ranges)
    if keys:
        totals = pairs.groupBy(*keys).agg(F.sum("_c").alias("_n"))
        ranked = ranked.join(totals, keys)
    else:
        n_total = pairs.agg(F.sum("_c").alias("_n")).first()["_n"] or 0
        ranked = ranked.withColumn("_n", F.lit(n_total).cast("long"))
    aggs = []
    cond = F.lit(False)
    for p, name in zip(probs, names):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        covers_lo = (F.col("_b") <= lo) & (lo < F.col("_b") + F.col("_c"))
        covers_hi = (F.col("_b") <= hi) & (hi < F.col("_b") + F.col("_c"))
        ranked = ranked.withColumn(f"_lo_{name}", F.when(covers_lo, F.col(value).cast("double")))
        ranked = ranked.withColumn(f"_hi_{name}", F.when(covers_hi, F.col(value).cast("double")))
        ranked = ranked.withColumn(f"_fr_{name}", pos - lo)
        cond = cond | covers_lo | covers_hi
    picked = ranked.where(cond)
    for name in names:
        lo_v, hi_v = F.max(f"_lo_{name}"), F.max(f"_hi_{name}")
        aggs.append((lo_v + (hi_v - lo_v) * F.max(f"_fr_{name}")).alias(name))
    out = picked.groupBy(*keys).agg(F.max("_n").alias("n"), *aggs)
    return out
