"""Structured Streaming over search-log files as they arrive in a landing folder.

* :func:`run_append` copies every arriving row into a Parquet table exactly once. The
  file source and the file sink both keep their progress in the checkpoint, so a stopped
  and restarted job continues where it left off, with no loss and no repeat.
* :func:`run_popularity` keeps per-hotel bookings, impressions and booking rate up to
  date. The running sums live in the state store under the checkpoint; each micro-batch
  writes the hotels it changed to its own ``batch_id`` partition of a change table
  (overwritten if the batch is replayed), and :func:`current_popularity` reads the latest
  row per hotel.

Each call processes everything available and stops (``availableNow``), which is how a
scheduled job runs; the same code runs continuously with a processing-time trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.sources.tables import SEARCH_LOG_TRAIN_SCHEMA

PRICE_CAP = 1000.0


def read_arrivals(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of Parquet files with the declared training-log schema."""
    reader = spark.readStream.schema(SEARCH_LOG_TRAIN_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def run_append(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Append every newly arrived row to ``table_dir`` and stop when nothing is left."""
    query = (
        read_arrivals(spark, landing_dir, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_appended(spark: SparkSession, table_dir: str) -> DataFrame:
    """The appended table; only files committed in the sink's log are read."""
    return spark.read.schema(SEARCH_LOG_TRAIN_SCHEMA).parquet(table_dir)


def run_popularity(spark: SparkSession, landing_dir: str, changes_dir: str, checkpoint_dir: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Update per-hotel bookings and impressions (rows priced under 1000) from newly arrived rows."""
    rows = read_arrivals(spark, landing_dir, max_files_per_trigger).where(F.col("price_usd") < PRICE_CAP)
    agg = rows.groupBy("prop_id").agg(
        F.sum("booking_bool").cast("long").alias("booking_count"), F.count(F.lit(1)).alias("occurrence_count")
    )

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(changes_dir, f"batch_id={batch_id}")
        batch.withColumn("booking_rate", F.col("booking_count") / F.col("occurrence_count")).write.mode("overwrite").parquet(target)

    query = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_changes)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_popularity(spark: SparkSession, changes_dir: str) -> DataFrame:
    """Latest state of every hotel: its row from the highest batch that changed it."""
    changes = spark.read.parquet(changes_dir)
    latest = changes.groupBy("prop_id").agg(F.max_by(F.struct("booking_count", "occurrence_count", "booking_rate"), "batch_id").alias("s"))
    return latest.select("prop_id", "s.booking_count", "s.occurrence_count", "s.booking_rate")
