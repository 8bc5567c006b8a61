"""Reading the raw tables.

Every job receives a folder holding one Parquet data set per table, named ``<table>.parquet``.
Columns are read as stored; callers select what they need so that Parquet column pruning
and filter pushdown apply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def _search_log_fields(with_outcomes: bool) -> list[T.StructField]:
    L, I, D = T.LongType(), T.IntegerType(), T.DoubleType()
    fields = [
        ("srch_id", L), ("date_time", T.TimestampNTZType()), ("site_id", I), ("visitor_location_country_id", I),
        ("visitor_hist_starrating", D), ("visitor_hist_adr_usd", D), ("prop_country_id", I), ("prop_id", L),
        ("prop_starrating", I), ("prop_review_score", D), ("prop_brand_bool", I), ("prop_location_score1", D),
        ("prop_location_score2", D), ("prop_log_historical_price", D),
    ]
    if with_outcomes:
        fields.append(("position", I))
    fields += [
        ("price_usd", D), ("promotion_flag", I), ("srch_destination_id", I), ("srch_length_of_stay", I),
        ("srch_booking_window", I), ("srch_adults_count", I), ("srch_children_count", I), ("srch_room_count", I),
        ("srch_saturday_night_bool", I), ("srch_query_affinity_score", D), ("orig_destination_distance", D),
        ("random_bool", I),
    ]
    for k in range(1, 9):
        fields += [(f"comp{k}_rate", D), (f"comp{k}_inv", D), (f"comp{k}_rate_percent_diff", D)]
    if with_outcomes:
        fields += [("click_bool", I), ("gross_bookings_usd", D), ("booking_bool", I)]
    return [T.StructField(n, t, True) for n, t in fields]


#: Declared schema of the labelled search log (54 columns).
SEARCH_LOG_TRAIN_SCHEMA = T.StructType(_search_log_fields(True))
#: Declared schema of the unlabelled search log (50 columns).
SEARCH_LOG_TEST_SCHEMA = T.StructType(_search_log_fields(False))
#: Columns only the labelled log carries.
OUTCOME_COLUMNS = ("position", "click_bool", "gross_bookings_usd", "booking_bool")


def read_search_log(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """The labelled (``train``) or unlabelled (``test``) search log with its declared schema."""
    if split == "train":
        return read_table(spark, data_dir, "search_log_train", SEARCH_LOG_TRAIN_SCHEMA)
    if split == "test":
        return read_table(spark, data_dir, "search_log_test", SEARCH_LOG_TEST_SCHEMA)
    raise ValueError(f"unknown split {split!r}")
