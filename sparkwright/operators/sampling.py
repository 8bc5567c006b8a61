"""Reproducible sampling and random (hot-deck) imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.functions.hashing import unit_hash


def _row_key(df: DataFrame, seed: int):
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])


def sample_exact(df: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, the same for a seed under any partitioning.

    Rows are ordered by a seeded hash of their content (ties by the columns themselves) and
    the first n kept: a distributed top-n, so only n rows per task reach the final merge.
    Exact copies tie, and taking either copy gives the same output.
    """
    keyed = df.withColumn("_k", _row_key(df, seed))
    return keyed.orderBy("_k", *df.columns).limit(n).drop("_k")


def _occurrence_ids(df: DataFrame, seed: int) -> DataFrame:
    """A per-row identity that separates exact copies: content hash plus the copy's index."""
    cols = df.columns
    keyed = df.withColumn("_k", _row_key(df, seed))
    w = Window.partitionBy("_k").orderBy(*cols)
    return keyed.withColumn("_copy", F.row_number().over(w))


def hot_deck_fill(df: DataFrame, column: str, seed: int = 0, buckets: int = 4096) -> DataFrame:
    """Fill NULLs in ``column`` with draws, with replacement, from its observed values.

    The observed values become (value, count) with a cumulative start; each NULL row draws a
    seeded uniform position in [0, total) and takes the value whose range covers it. The
    lookup is an equi-join on position buckets, so no table of values is broadcast blindly.
    Adds ``was_null``.
    """
    observed = df.where(F.col(column).isNotNull())
    counts = observed.groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
    total = counts.agg(F.sum("_c")).first()[0] or 0
    flagged = df.withColumn("was_null", F.col(column).isNull())
    if total == 0:
        return flagged
    from sparkwright.operators.ordering import with_running_total

    ranges = with_running_total(counts, [column], weight=F.col("_c"), out="_start")
    width = max(1, -(-total // buckets))
    ranges = ranges.withColumn(
        "_bucket", F.explode(F.sequence(F.floor(F.col("_start") / width), F.floor((F.col("_start") + F.col("_c") - 1) / width)))
    ).select(F.col(column).alias("_draw"), "_start", "_c", "_bucket")
    missing = _occurrence_ids(df.where(F.col(column).isNull()), seed)
    u = unit_hash(F.concat_ws(":", F.col("_k").cast("string"), F.col("_copy").cast("string")), seed)
    missing = missing.withColumn("_target", F.floor(u * F.lit(total)).cast("long")).withColumn(
        "_bucket", F.floor(F.col("_target") / width)
    )
    drawn = (
        missing.join(ranges, "_bucket")
        .where((F.col("_start") <= F.col("_target")) & (F.col("_target") < F.col("_start") + F.col("_c")))
        .withColumn(column, F.col("_draw"))
        .withColumn("was_null", F.lit(True))
        .select(*df.columns, "was_null")
    )
    return flagged.where(~F.col("was_null")).unionByName(drawn)
