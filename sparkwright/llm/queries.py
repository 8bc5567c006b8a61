"""The corpus operators applied to whole tables: each function takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm import (
    credentials, embeddings, exact_dedup, hard_negatives, html_text, line_dedup, mixing, near_dedup, packing, quality, toxicity, url_rules, whitening,
)
from sparkwright.llm.tables import documents, stored
from sparkwright.sources.tables import read_table

#: Hosts and paths with their verdicts.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes, against its source's size and target."""
    sized = stored(documents(spark, data_dir).select("doc_id", "source", mixing.word_count("text").alias("size")), "sizes")
    return mixing.mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """The text of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document's token ids lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack(packing.tokenized(documents(spark, data_dir), tokenizer_file()))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of those with equal texts, and the digest of each text."""
    found = exact_dedup.exact_duplicates(documents(spark, data_dir))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their word shingles, and the one of each group that stays."""
    return near_dedup.near_duplicates(documents(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that repeat an earlier line of the corpus."""
    return line_dedup.without_repeated_lines(documents(spark, data_dir)).select("doc_id", "text", "dropped_lines")


def scored_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good text, and whether it is accepted."""
    return quality.score_quality(documents(spark, data_dir).select("doc_id", "text")).drop("text")


def scored_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document is toxic, by a chain of models trained on the labelled documents."""
    texts = documents(spark, data_dir).select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    return toxicity.score_toxicity(texts, toxicity.fit_chain(texts.join(labels, "doc_id"))).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vectors each embedding is linked with, and the one of each linked group that stays."""
    return embeddings.near_vectors(read_table(spark, data_dir, "embeddings"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened principal components of every embedding, one row each, with how well the fit holds."""
    grid = whitening.whole_numbers("embedding", steps=64, shift=1_000_000)
    rows = whitening.whiten(read_table(spark, data_dir, "embeddings").select("vec_id", grid.alias("x")), "x", "vec_id")
    parts = rows.select("vec_id", "n", F.col("deviation").cast("long"), "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part"))
    return parts.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")


def found_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, with their places; each document counts as a repository, its source as the owner."""
    found = credentials.find_credentials(documents(spark, data_dir), "text", "doc_id", "doc_id", "source")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin(*credentials.BASE_KINDS))
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in credentials.BASE_KINDS], F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding and each of its five nearest rows of the same label.

    Every seventh embedding gets the next label, so that near rows of another label exist.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", label.alias("label"), whitening.whole_numbers("embedding", steps=256).alias("x"))
    return hard_negatives.mine(rows, F.col("vec_id") % 50 == 0, "x", "label", "vec_id")
