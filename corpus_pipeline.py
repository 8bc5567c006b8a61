"""Prepare a training corpus from raw documents, one stored stage after another.

Each stage takes (spark, docs, data_dir) and works on all documents that the stage before it kept. Rows are told
apart by a number of their own, so that ids may repeat or be missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm import line_dedup, mixing, near_dedup, packing, quality
from sparkwright.llm.queries import tokenizer_file
from sparkwright.llm.tables import documents, numbered, stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    score = quality.quality_scorer(docs)
    return docs.where(score(F.col("text")) >= quality.GOOD_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out repeated lines, and documents of which nothing else is left."""
    rows = numbered(docs, "doc_id", "_row").withColumnRenamed("dropped_lines", "_input_dropped_lines")
    cleaned = line_dedup.without_repeated_lines(rows, row_id="_row").where("dropped_lines = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    cleaned = cleaned.drop("dropped_lines").withColumnRenamed("_input_dropped_lines", "dropped_lines")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    rows = numbered(docs, "doc_id", "_row")
    kept = near_dedup.near_duplicates(rows, row_id="_row").where("kept").select("_row")
    return rows.join(kept, "_row", "semi").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for; repeated documents become repeated rows."""
    rows = numbered(docs, "doc_id", "_row")
    sizes = stored(rows.select("_row", "doc_id", "source", mixing.word_count("text").alias("size")), "sizes")
    taken = mixing.mix_sources(sizes).where("copies > 0").select("_row", F.col("copies").alias("_times"))
    return mixing.repeated(rows.join(taken, "_row"), "_times").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in training sequences, one row for each piece of a document."""
    return packing.pack(packing.tokenized(docs, tokenizer_file()))


STAGES = [
    ("quality", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_of_each),
    ("mix sources", mix),
    ("pack", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each stored before the next begins."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
