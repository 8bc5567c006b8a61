"""Reproducible splits: by id hash, by group, and into contiguous (optionally stratified) folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.functions.hashing import unit_hash
from sparkwright.operators.ordering import with_position


def hash_part(id_col: str, fraction: float, low: str, high: str, seed: int = 0) -> Column:
    """``low`` when u(id) < fraction, else ``high``; a function of the id alone."""
    return F.when(unit_hash(id_col, seed) < F.lit(fraction), F.lit(low)).otherwise(F.lit(high))


def positive_groups(df: DataFrame, group: str, label: str) -> DataFrame:
    """Distinct group keys with at least one positive label."""
    return df.where(F.col(label) == 1).select(group).distinct()


def contiguous_folds(
    df: DataFrame, order_col: str, k: int, strata: Sequence[str] = (), out: str = "fold"
) -> DataFrame:
    """Cut rows in ascending ``order_col`` (per stratum) into ``k`` contiguous runs.

    Run sizes differ by at most one, larger runs first; folds are numbered 1..k. Positions
    come from the skew-safe running count, so no single task sees the whole table.
    """
    strata = list(strata)
    pos = with_position(df, [order_col], strata, "_pos")
    if strata:
        sizes = df.groupBy(*strata).agg(F.count(F.lit(1)).alias("_n"))
        pos = pos.join(sizes, strata)
    else:
        n = df.count()
        pos = pos.withColumn("_n", F.lit(n).cast("long"))
    q = F.floor(F.col("_n") / k)
    r = F.col("_n") - q * k
    big = r * (q + 1)
    fold = F.when(F.col("_pos") < big, F.floor(F.col("_pos") / (q + 1))).otherwise(
        r + F.floor((F.col("_pos") - big) / F.greatest(q, F.lit(1)))
    )
    return pos.withColumn(out, (fold + 1).cast("int")).drop("_pos", "_n")
