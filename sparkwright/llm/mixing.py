"""Mix the sources of a corpus to target weights by systematic sampling, in DataFrame operations only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.functions.hashing import unit_hash
from sparkwright.llm.tables import ranked, stored

#: Weights given in turn to the sources, which are ordered by code point, null last.
WEIGHTS = (5.0, 2.0, 1.0)
#: A source is repeated at most so many times.
MOST_REPEATS = 3
#: Expected copies are whole multiples of 2 ** -24, so that prefix sums are exact.
_UNIT = 1 << 24


def word_count(text: Column | str) -> Column:
    """Number of words, runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """One row per source key: its size and the size it should have in the mix.

    Targets share the total size by weight. A target stops at ``most`` times its source's size and what is over
    goes to the other sources by weight: the target is the smaller of that limit and weight x level, with the
    one level at which targets add up to the total. With sources ordered by limit / weight, the level is the
    largest of "what the earlier limits leave, per remaining weight". This step holds one row per source.
    """
    sources = sized.groupBy("_source").agg(F.sum("_size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy("_source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limits = sources.withColumn("_weight", weight).withColumn("_limit", F.col("source_size") * float(most))
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), "_source")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    all_rows = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))
    levels = limits.withColumn("_level", left / F.sum("_weight").over(later))
    level = F.max("_level").over(all_rows)
    return levels.select("_source", "source_size", F.least("_limit", F.col("_weight") * level).alias("target"))


def mix_sources(
    documents: DataFrame, size: str = "size", source: str = "source", row_id: str = "doc_id",
    weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS, seed: int = 0,
) -> DataFrame:
    """Decide how often the mix takes each document.

    Every document of a source has the same expected copies, target / source size. Their running sum, plus one
    random offset per source, is followed through the source, and a document is taken once for each whole number
    that the sum passes. Documents follow each other by size class, so that short and long ones are taken in
    proportion and the source's taken words come near its target. No document is taken more than ``most`` times.

    Returns the input's columns with ``source_size`` and ``target`` (its source's), ``copies`` and ``taken``
    (copies x size); input columns of these names are replaced. Null sources form a source of their own, null
    sizes count as 0, sources of size 0 are not taken, repeated rows count as rows of their own, and an empty
    table gives an empty result. Reruns with the same seed agree.
    """
    sized = documents.drop("source_size", "target", "copies", "taken").withColumns({
        "_source": F.when(F.col(source).isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col(source).cast("string"))),
        "_size": F.coalesce(F.col(size).cast("long"), F.lit(0)),
    })
    sized = sized.withColumn("_class", F.floor(F.log2(F.col("_size") + 1.0) * 8).cast("int"))
    targets = stored(source_targets(sized, weights, most), "source-targets")
    step = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * _UNIT)).otherwise(0).cast("long")
    offset = F.floor(unit_hash("_source", seed) * _UNIT).cast("long")
    passed = lambda n: F.shiftright(offset + step * n, 24)
    return (
        ranked(sized, "_source", [row_id], coarse="_class", out="_rank")
        .join(targets, "_source")
        .withColumn("copies", passed(F.col("_rank") + 1) - passed(F.col("_rank")))
        .withColumn("taken", F.col("copies") * F.col("_size"))
        .drop("_source", "_size", "_class", "_rank")
    )


def repeated(mixed: DataFrame, copies: str = "copies") -> DataFrame:
    """The mix itself: each document as many times as it is taken."""
    once_each = F.explode(F.array_repeat(F.lit(0), F.col(copies).cast("int")))
    return mixed.withColumn("_copy", once_each).drop("_copy")
