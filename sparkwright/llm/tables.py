"""Helpers shared by the corpus operators: stored intermediate tables and ranks inside skewed groups."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.session import run_dir
from sparkwright.sources.tables import read_table

#: Parts that a group is dealt into when its rows are numbered. Fixed, so that ranks don't depend on the cluster's settings.
RANK_PARTS = 1024


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it back.

    This computes ``df`` once and cuts its lineage: lost executors cost only the tasks that were running.
    """
    spark = df.sparkSession
    path = os.path.join(run_dir(spark, name), "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def numbered(df: DataFrame, row_id: str, out: str) -> DataFrame:
    """``df`` with a number of its own for each row, in the order of ``row_id``, nulls last.

    Whole-number ids that are all there and differ serve as numbers themselves. Else the rows are sorted and stored;
    rows that share an id are spread over tasks.
    """
    if df.schema[row_id].dataType.typeName() in ("long", "integer"):
        unclear = df.groupBy(F.col(row_id).alias("id")).count().where("id is null or count > 1")
        if unclear.isEmpty():
            return df.withColumn(out, F.col(row_id).cast("long"))
    in_order = df.orderBy(F.asc_nulls_last(row_id), F.rand(0))
    return stored(in_order.withColumn(out, F.monotonically_increasing_id()), "numbered-rows")


def ranked(df: DataFrame, group: str, row: Sequence[str | Column], coarse: str | None = None, out: str = "rank") -> DataFrame:
    """Number the rows of each group from 0, however many rows a group has.

    Rows follow ``coarse`` (a column with few values), then a hash of ``row``, then ``row``. Each group is dealt
    into ``RANK_PARTS`` parts by that hash; only the parts' row counts are summed in order, so no task holds a
    whole group. Rows equal in all of ``row`` are numbered in any order. ``group`` must not be null.
    """
    keys = [group, *([coarse] if coarse else []), "_part"]
    parted = df.withColumn("_part", F.pmod(F.xxhash64(*row), F.lit(RANK_PARTS)).cast("int"))
    before = Window.partitionBy(group).orderBy(*keys[1:]).rowsBetween(Window.unboundedPreceding, -1)
    counts = parted.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*row)) - 1
    return (
        parted.withColumn("_inside", inside)
        .join(starts, keys)
        .withColumn(out, F.col("_start") + F.col("_inside"))
        .drop("_part", "_inside", "_start")
    )
