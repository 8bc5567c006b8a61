"""Export of the training log as grouped ranking text, and reading it back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sparkwright.plans.search_features import HOTEL_FEATURES
from sparkwright.session import run_dir
from sparkwright.sources.ranking_text import read_ranking_text, write_ranking_text
from sparkwright.sources.tables import read_search_log

LINE_ORDER = ("srch_id", "prop_id", "position")


def export_training_text(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the training log as ranking text; returns its numbered lines."""
    return write_ranking_text(read_search_log(spark, data_dir, "train"), path, "click_bool", "srch_id", HOTEL_FEATURES, LINE_ORDER)


def ranking_libsvm_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the training log as ranking text (click label, search id, the seven hotel features) and return its lines."""
    out_dir = out_dir or run_dir(spark, "ranking_text")
    return export_training_text(spark, data_dir, os.path.join(out_dir, "ranking_text")).select("line_no", "srch_id", "line")


def ranking_libsvm_read(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the training log, then read the text back into (line_no, label, qid, features)."""
    out_dir = out_dir or run_dir(spark, "ranking_text")
    path = os.path.join(out_dir, "ranking_text")
    export_training_text(spark, data_dir, path)
    return read_ranking_text(spark, path, len(HOTEL_FEATURES))
