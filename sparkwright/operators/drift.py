"""How far the columns of a new table have moved from those of an old one."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.operators.profile import value_counts
from sparkwright.session import run_dir
from sparkwright.sources.files import stored_table


def _running_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per column of a sorted part: its first value, the sum of ``apart``, and the least and greatest running total."""
    held: dict[str, tuple[float, float, float, float]] = {}
    for b in batches:
        for name in b["column_name"].unique().to_pylist():
            rows = b.filter(pc.equal(b["column_name"], name))
            first, total, low, high = held.get(name, (rows["v"][0].as_py(), 0.0, math.inf, -math.inf))
            running = total + rows["apart"].to_numpy().cumsum()
            held[name] = first, float(running[-1]), min(low, float(running.min())), max(high, float(running.max()))
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in ([*held], *zip(*held.values()))], ["column_name", "v", "total", "low", "high"])


def column_drift(old: DataFrame, new: DataFrame, ids: Sequence[str] = ()) -> DataFrame:
    """One row per column of ``old``: null_share_old, null_share_new, shift and unseen_share.

    shift is 0 for equal distributions and 1 for disjoint ones. For ``ids``, whose order means nothing, it is half the
    summed difference of the values' shares (total variation); for other columns the largest difference of the two
    cumulative distributions (Kolmogorov-Smirnov). unseen_share is the share of new values that ``old`` never has.
    NaN counts as null. Both are null where a table has no value. All columns must be numeric.

    Both tables are counted by column and value at once; only these counts are sorted, in parts of equal size.
    """

    def values(df: DataFrame, is_new: int) -> DataFrame:
        counts, names = value_counts(df, old.columns), F.array(*[F.lit(c) for c in old.columns])
        return counts.select(F.get(names, "i").alias("column_name"), F.col("value").alias("v"),
                             *[(F.col("n") if is_new == k else F.lit(0).cast("long")).alias(f"n{k}") for k in (0, 1)])

    spark = old.sparkSession
    found = values(old, 0).union(values(new, 1)).groupBy("column_name", "v").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    counts = stored_table(spark, run_dir(spark, "value-counts"), lambda: found)  # several steps below read it
    there = F.col("v").isNotNull()
    totals = counts.groupBy("column_name").agg(
        *[F.sum(f"n{k}").alias(f"rows{k}") for k in (0, 1)],
        *[F.coalesce(F.sum(F.when(there, F.col(f"n{k}"))), F.lit(0)).alias(f"known{k}") for k in (0, 1)])
    shares = counts.where(there).join(F.broadcast(totals.where("known0 > 0 and known1 > 0")), "column_name")  # a row per column
    shares = shares.select("column_name", "v", "n0", (F.col("n1") / F.col("known1")).alias("share"), (F.col("n0") / F.col("known0") - F.col("n1") / F.col("known1")).alias("apart"))
    named = F.col("column_name").isin(*ids)
    unseen = F.coalesce(F.sum(F.when(F.col("n0") == 0, F.col("share"))), F.lit(0.0)).alias("unseen_share")
    # Pairs of column and value are all different, so sorted parts are of equal size, whichever column has many values.
    parts = shares.where(~named).select("column_name", "v", "apart").repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "column_name", "v")
    parts = parts.sortWithinPartitions("column_name", "v")
    parts = parts.mapInArrow(_running_totals, "column_name string, v double, total double, low double, high double")
    earlier = Window.partitionBy("column_name").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)  # one row per column and part
    before = F.coalesce(F.sum("total").over(earlier), F.lit(0.0))
    farthest = parts.select("column_name", F.greatest(F.abs(before + F.col("low")), F.abs(before + F.col("high"))).alias("shift"))
    moved = farthest.groupBy("column_name").agg(F.max("shift").alias("shift")).join(shares.where(~named).groupBy("column_name").agg(unseen), "column_name")
    moved = moved.union(shares.where(named).groupBy("column_name").agg((F.sum(F.abs("apart")) / 2).alias("shift"), unseen))
    null_share = lambda k: F.when(F.col(f"rows{k}") > 0, 1 - F.col(f"known{k}") / F.col(f"rows{k}"))
    return totals.join(moved, "column_name", "left").select(
        "column_name", null_share(0).alias("null_share_old"), null_share(1).alias("null_share_new"), "shift", "unseen_share")
