"""Hard negatives for training embeddings: rows of another label that lie almost as near to an anchor as its positives.

Scores are exact inner products of whole numbers, calculated at the speed of float32: the matrices are multiplied
modulo several small primes, each product small enough to be exact, and the remainders determine the score. Anchors
are taken in blocks of bounded size; for each block all rows are read where they lie, so no vector is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.llm.tables import stored
from sparkwright.llm.whitening import by_width

#: Numbers in the vectors of one block of anchors, about: what every task holds of them.
BLOCK_NUMBERS = 1 << 21
#: Rows and anchors that are multiplied at a time.
TILE = 1024
#: Scores must stay below this, so that a score and a row's place fit in one number.
LARGEST_SCORE = 1 << 50

_FOUND = "query int, id long, row long, score long"
_NONE = np.iinfo(np.int64).min


def primes_for(width: int, bound: int) -> list[int]:
    """Large primes whose products of ``width`` long vectors are exact in float32, enough for scores up to ``bound``."""
    limit = int(2 * (2**24 / width) ** 0.5)
    sieve = np.ones(max(limit, 3), bool)
    sieve[:2] = False
    for p in range(2, int(limit**0.5) + 1):
        if sieve[p]:
            sieve[p * p :: p] = False
    chosen, product = [], 1
    for p in np.flatnonzero(sieve)[::-1].tolist():
        if product > 2 * bound:
            break
        chosen.append(p)
        product *= p
    if product <= 2 * bound or product >= 2**62:
        raise ValueError("vectors are too long or their entries too large for exact scores")
    return chosen


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` with those of ``b``, whole numbers, by their remainders."""
    lengths = [np.sqrt((x.astype(np.float64) ** 2).sum(1).max(initial=0)) for x in (a, b)]
    bound = int(lengths[0] * lengths[1] * 1.0001) + 1
    if bound >= LARGEST_SCORE:
        raise ValueError("entries are too large for exact scores")
    score, product = np.zeros((len(a), len(b)), np.int64), 1
    for p in primes_for(a.shape[1], bound):
        near_zero = [((x + p // 2) % p - p // 2).astype(np.float32) for x in (a, b)]
        rest = np.mod(near_zero[0] @ near_zero[1].T, np.float32(p)).astype(np.int64)
        # the number below product * p with the old remainders and this one
        score += product * ((rest - score) * pow(product, -1, p) % p)
        product *= p
    return np.where(score > product // 2, score - product, score)


class Queries:
    """What to look for, for one block of anchors: for each query, its anchor and the scores it allows."""

    def __init__(self, x: np.ndarray, label: np.ndarray, row: np.ndarray, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool, most: int):
        self.x, self.label, self.row, self.anchor, self.low, self.high, self.same_label, self.most = x, label, row, anchor, low, high, same_label, most

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ``most`` rows of highest score for each query among a task's rows; equal scores by id, then row."""
        n = len(self.anchor)
        score, ids, rows = (np.full((n, self.most), v) for v in (_NONE, np.iinfo(np.int64).max, -1))
        for batch in batches:
            for a in range(0, len(batch), TILE):
                for b, part in by_width(batch.slice(a, TILE)):
                    order = np.lexsort((part["row"].to_numpy(), part["id"].to_numpy()))
                    self._meet(b[order], *(part[c].to_numpy()[order] for c in ("id", "row", "label")), score, ids, rows)
        query, place = np.nonzero(rows >= 0)
        yield pa.RecordBatch.from_arrays([pa.array(query.astype(np.int32)), *(pa.array(v[query, place]) for v in (ids, rows, score))], ["query", "id", "row", "score"])

    def _meet(self, b: np.ndarray, id_: np.ndarray, row: np.ndarray, label: np.ndarray, score: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        last = len(b) - 1
        width = min(self.most, len(b))
        for start in range(0, len(self.x), TILE):
            near = exact_products(self.x[start : start + TILE], b)
            fits = (self.label[start : start + TILE, None] == label) == self.same_label
            fits &= self.row[start : start + TILE, None] != row
            first, end = np.searchsorted(self.anchor, (start, start + TILE))
            for q in range(first, end, TILE):
                some = slice(q, min(q + TILE, end))
                of = self.anchor[some] - start
                s = near[of]
                allowed = fits[of] & (100 * s >= self.low[some, None]) & (100 * s <= self.high[some, None])
                key = np.where(allowed, s * TILE + (last - np.arange(len(b))), _NONE)  # of equal scores the first row is largest
                top = np.argpartition(key, last - width + 1, axis=1)[:, last - width + 1 :]
                found = np.take_along_axis(key, top, 1) != _NONE
                new = np.where(found, np.take_along_axis(s, top, 1), _NONE), np.where(found, id_[top], np.iinfo(np.int64).max), np.where(found, row[top], -1)
                both = [np.concatenate(x, axis=1) for x in zip((score[some], ids[some], rows[some]), new)]
                order = np.lexsort((both[2], both[1], -np.maximum(both[0], _NONE + 1)), axis=-1)[:, : self.most]
                score[some], ids[some], rows[some] = (np.take_along_axis(x, order, 1) for x in both)


def _search(rows: DataFrame, queries: Queries) -> DataFrame:
    """The best rows of each query among all rows, ranked from 1."""
    by_query = Window.partitionBy("query").orderBy(F.desc("score"), "id", "row")
    parts = rows.select("id", "row", "label", "x").mapInArrow(queries.best, _FOUND)
    return parts.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= queries.most)


def mine(
    rows: DataFrame, is_anchor: Column, vector: str = "vector", label: str = "label", row_id: str = "id",
    positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
) -> DataFrame:
    """For each anchor and each of its positives, the nearest rows of another label in a window of scores.

    A row's score is its inner product with the anchor; equal scores go by smaller id. An anchor's positives are its
    first ``positives`` other rows of the same label. A negative's score lies between ``low`` and ``high`` percent of
    the positive's. ``vector`` holds whole numbers, ``label`` is a whole number.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score. Rows with a null
    label, or a null or empty vector, take no part. Vectors are compared with those of their own length. Rows that
    share an id are rows of their own; null ids come last in a tie and are returned as null. Anchors without
    positives, and positives without negatives, give no row; nor does an empty table. Scores of 2 ** 50 or more
    raise an error.
    """
    last = np.iinfo(np.int64).max
    given = rows.select(
        F.coalesce(F.col(row_id).cast("long"), F.lit(last)).alias("id"), F.col(label).cast("long").alias("label"),
        F.col(vector).cast("array<long>").alias("x"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    given = given.where(F.col("label").isNotNull() & (F.size("x") > 0)).withColumn("row", F.monotonically_increasing_id())
    given = stored(given.withColumn("width", F.size("x")), "labelled-vectors")
    found = []
    for size in given.where("anchor").groupBy("width").count().orderBy("width").collect():
        blocks = -(-size["count"] * size["width"] // BLOCK_NUMBERS)
        same = given.where(F.col("width") == size["width"])
        for block in range(blocks):
            anchors = same.where(F.col("anchor") & (F.pmod(F.xxhash64("row"), F.lit(blocks)) == block)).select("id", "row", "label", "x").toArrow()
            if len(anchors):
                found.append(_block(same, anchors, positives, negatives, low, high))
    if not found:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    known = lambda c: F.nullif(F.col(c), F.lit(last)).alias(c)
    return reduce(DataFrame.union, found).select(known("anchor_id"), known("positive_id"), "rank", known("negative_id"), "positive_score", "negative_score")


def _block(rows: DataFrame, anchors: pa.Table, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    """``mine`` for one block of anchors."""
    x = anchors["x"].combine_chunks().flatten().to_numpy().reshape(len(anchors), -1)
    about = x, anchors["label"].to_numpy(), anchors["row"].to_numpy()
    free = np.full(len(x), 100 * LARGEST_SCORE)
    near = _search(rows, Queries(*about, np.arange(len(x)), -free, free, True, positives)).orderBy("query", "rank").toArrow()
    anchor, score = near["query"].to_numpy(), near["score"].to_numpy()
    links = pa.table({"query": pa.array(np.arange(len(near), dtype=np.int32)), "anchor_id": anchors["id"].take(near["query"]), "positive_id": near["id"], "positive_score": near["score"]})
    window = Queries(*about, anchor, low * score, high * score, False, negatives)
    hard = _search(rows, window).join(rows.sparkSession.createDataFrame(links), "query")
    return stored(hard.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "hard-negatives")
