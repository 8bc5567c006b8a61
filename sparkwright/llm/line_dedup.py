"""Remove lines that repeat an earlier line of the corpus, word for word or but for one word.

Nearly equal lines are found by a deletion-neighbourhood join: a line's variants are the line itself and the line
without each of its words, and two lines within one word of each other have a variant in common. Two such lines
also agree in their whole first or last half, so only lines that share a half with another line make variants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.llm.tables import stored
from sparkwright.llm.words import inverse, mix, powers, scan

#: Shorter lines always stay: headings, list items and the like repeat by chance.
MIN_WORDS = 5
#: Lines of at least so many words also count as repeated if one word is added, missing or another.
MIN_WORDS_NEAR = 10

_BASE = 0xA24BAED4963EE407
_LINES = T.StructType([
    T.StructField("doc", T.LongType()), T.StructField("line", T.LongType()), T.StructField("n_words", T.LongType()),
    T.StructField("key", T.LongType()), T.StructField("check", T.LongType()), T.StructField("halves", T.ArrayType(T.LongType())),
])
_VARIANTS = T.StructType([
    T.StructField("variant", T.LongType()), T.StructField("role", T.IntegerType()),
    T.StructField("doc", T.LongType()), T.StructField("line", T.LongType()),
])
#: What a variant stands for: the line with one word open, the whole line, the line without a word.
OPEN, WHOLE, WITHOUT = 0, 1, 2


class Spans:
    """Hashes of any run of the words in ``hashes``, each from two prefix sums."""

    def __init__(self, hashes: np.ndarray):
        self.sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * powers(_BASE, len(hashes)), out=self.sums[1:])
        self.back = powers(inverse(_BASE), len(hashes) + 1)

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (self.sums[b] - self.sums[a]) * self.back[a]


def corpus_lines(documents: DataFrame, text: str, row_id: str) -> DataFrame:
    """Every line of at least MIN_WORDS words: where it is, hashes of its words, and of its first and last halves."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in scan(batch.column(1)):
                if not len(words.start):
                    continue
                breaks = np.concatenate([[0], np.cumsum(words.data == 10)])
                line = breaks[words.start]
                row = np.searchsorted(words.bounds, np.arange(len(line)), "right") - 1
                a = np.flatnonzero(np.concatenate([[True], (line[1:] != line[:-1]) | (row[1:] != row[:-1])]))
                b = np.append(a[1:], len(line))
                a, b = a[b - a >= MIN_WORDS], b[b - a >= MIN_WORDS]
                n, spans = b - a, Spans(words.hash)
                halves = []
                for h in (n // 2, (n - 1) // 2):  # one of them is half of the shorter line of any near pair
                    for side, key in enumerate((spans.of(a, a + h), spans.of(b - h, b))):
                        halves.append(mix(key + (h * 2 + side).astype(np.uint64)))
                near, width = n >= MIN_WORDS_NEAR, len(halves)
                halves = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(near * width)]), pa.int32()),
                    pa.array(np.stack(halves, 1)[near].reshape(-1).view(np.int64)))
                other = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.hash + np.uint64(1)))])
                doc = batch.column(0).take(pa.array(words.first + row[a]))
                yield pa.RecordBatch.from_arrays([
                    doc, pa.array(line[a] - breaks[words.offsets[row[a]]]), pa.array(n),
                    pa.array(mix(spans.of(a, b)).view(np.int64)), pa.array((other[b] - other[a]).view(np.int64)), halves], _LINES.names)

    return documents.select(F.col(row_id).cast("long").alias("doc"), F.col(text).cast("string")).mapInArrow(split, _LINES)


def variants(lines: DataFrame) -> DataFrame:
    """The deletion neighbourhood of each line (doc, line, text) as hashed keys."""

    def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in scan(batch.column(2)):
                a, b = words.bounds[:-1], words.bounds[1:]
                n, spans = b - a, Spans(words.hash)
                row = np.repeat(np.arange(len(n)), n)
                at = np.arange(len(words.hash))
                place = (at - a[row]).astype(np.uint64)
                rest = spans.of(a[row], at) + spans.of(at + 1, b[row]) * powers(_BASE, int(n.max(initial=0)) + 1)[at - a[row]]
                size = n[row].astype(np.uint64)
                keys = np.concatenate([
                    mix(mix(rest + size) + place * np.uint64(2) + np.uint64(1)), mix(spans.of(a, b) + n.astype(np.uint64)), mix(rest + size - np.uint64(1))])
                role = np.repeat(np.array([OPEN, WHOLE, WITHOUT], np.int32), [len(row), len(n), len(row)])
                rows = pa.array(words.first + np.concatenate([row, np.arange(len(n)), row]))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(role), batch.column(0).take(rows), batch.column(1).take(rows)], _VARIANTS.names)

    return lines.select("doc", "line", "text").mapInArrow(delete, _VARIANTS)


def one_word_apart(a: list[str], b: list[str]) -> bool:
    """Whether adding, leaving out or changing one word at most turns ``a`` into ``b``."""
    if abs(len(a) - len(b)) > 1:
        return False
    short = min(len(a), len(b))
    first = next((i for i in range(short) if a[i] != b[i]), short)
    last = next((i for i in range(short - first) if a[-1 - i] != b[-1 - i]), short - first)
    return first + last >= max(len(a), len(b)) - 1


@F.pandas_udf(T.BooleanType())
def _near(a: pd.Series, b: pd.Series) -> pd.Series:
    ascii_lower = str.maketrans({c: c + 32 for c in range(65, 91)})
    words = lambda t: t.translate(ascii_lower).replace("\t", " ").replace("\r", " ").replace("\v", " ").replace("\f", " ").split(" ")
    return pd.Series([one_word_apart([w for w in words(x) if w], [w for w in words(y) if w]) for x, y in zip(a, b)], dtype=bool)


@F.pandas_udf(T.StringType())
def _without(text: pd.Series, dropped: pd.Series) -> pd.Series:
    def cut(t, numbers):
        if numbers is None or not len(numbers):
            return t
        gone = set(numbers)
        return "\n".join(x for i, x in enumerate(t.split("\n")) if i not in gone)

    return pd.Series([cut(t, d) for t, d in zip(text, dropped)], dtype=object)


def near_repeats(documents: DataFrame, distinct: DataFrame, text: str, row_id: str) -> DataFrame:
    """Of the ``distinct`` lines, those within one word of an earlier line: (doc, line) of their first occurrence."""
    halves = distinct.select("doc", "line", F.explode(F.array_distinct("halves")).alias("half"))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half")
    wanted = halves.join(shared, "half", "semi").groupBy("doc").agg(F.collect_set("line").alias("lines"))
    texts = documents.select(F.col(row_id).cast("long").alias("doc"), F.split(F.col(text).cast("string"), "\n").alias("all"))
    lines = texts.join(wanted, "doc").select("doc", "all", F.explode("lines").alias("line"))
    lines = stored(lines.select("doc", "line", F.get("all", F.col("line").cast("int")).alias("text")), "similar-lines")
    place, found = F.struct("doc", "line"), variants(lines)
    first = found.groupBy("variant").agg(
        F.count(F.lit(1)).alias("n"), *[F.min(F.when(F.col("role") == r, place)).alias(f"first{r}") for r in (OPEN, WHOLE, WITHOUT)]).where("n > 1")
    earlier = F.when(F.col("role") == OPEN, F.col("first0")).when(F.col("role") == WHOLE, F.col("first2")).otherwise(F.col("first1"))
    pairs = found.join(first, "variant").select("doc", "line", earlier.alias("to")).where(F.col("to") < place).distinct()
    other = lines.select(place.alias("to"), F.col("text").alias("to_text"))
    return pairs.join(lines, ["doc", "line"]).join(other, "to").where(_near("text", "to_text")).select("doc", "line").distinct()


def without_repeated_lines(documents: DataFrame, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """Drop each line that repeats an earlier line of the corpus; the earliest stays.

    Lines are compared as word sequences, A-Z lower-cased. A line of MIN_WORDS words or more is dropped if it equals
    an earlier one, and one of MIN_WORDS_NEAR or more if it is within one word of an earlier one. Earlier means a
    smaller ``row_id``, then a smaller line number; rows that repeat an id count as one document. Returns the
    input's rows and columns, ``text`` without the dropped lines, and dropped_lines, their number (an input column of this name is
    replaced). Null texts stay null, and an empty table gives an empty result.
    """
    documents = documents.drop("dropped_lines")
    lines = stored(corpus_lines(documents, text, row_id), "lines")
    same, place = ["key", "check", "n_words"], F.struct("doc", "line")
    distinct = lines.groupBy(*same).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"), F.any_value("halves").alias("halves"))
    distinct = stored(distinct.select(*same, "n", "halves", "first.*"), "distinct-lines")
    near = stored(near_repeats(documents, distinct, text, row_id), "near-lines").withColumn("near", F.lit(True))
    repeated = distinct.join(near, ["doc", "line"], "left").where("n > 1 or near")
    repeated = repeated.select(*same, place.alias("first"), F.coalesce("near", F.lit(False)).alias("near"))
    dropped = lines.join(repeated, same).where(F.col("near") | (F.col("first") < place))
    dropped = dropped.groupBy(F.col("doc").alias("_doc")).agg(F.collect_set("line").alias("_dropped"))
    marked = documents.join(dropped, F.col(row_id) == F.col("_doc"), "left")
    return marked.withColumns({text: _without(text, "_dropped"), "dropped_lines": F.coalesce(F.size("_dropped"), F.lit(0))}).drop("_doc", "_dropped")
