"""A quality classifier for documents that needs no labelled examples.

Heuristic labellers each vote a document good or junk, or abstain. Expectation-maximisation over the counts of
vote patterns estimates how often each labeller votes what on good documents and on junk, and so how likely a
document with given votes is good. These posteriors are the targets of a linear scorer on hashed word shapes,
which also judges documents that the labellers leave open.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.llm.linear import fit_logistic, predict
from sparkwright.llm.words import Words, mix, scan

#: Share of a document's words, by labeller: up to the first bound it votes good, from the second on junk.
LABELLERS = {
    "symbol at the end": (0.05, 0.2),  # other than sentence punctuation
    "no letter or digit": (0.05, 0.2),
    "same as the word before": (0.02, 0.15),
    "capitals only": (0.15, 0.5),
    "over 24 bytes": (0.05, 0.2),
}
GOOD, JUNK, ABSTAIN = 0, 1, 2
#: How often a labeller is believed to take good text for junk, and the weight of this belief against the documents.
RARELY, BELIEF = 0.0005, 20.0
#: Documents that the scorer is trained on, about; all documents count for the labellers' accuracies.
TRAINING_ROWS = 20_000
BUCKETS = 512
#: Documents of at least this score are accepted.
GOOD_SCORE = 0.5

_KIND = np.full(256, 4, np.uint8)  # 0 lower case and bytes of non-ASCII letters, 1 capital, 2 digit, 3 sentence punctuation, 4 symbol
_KIND[97:123], _KIND[128:], _KIND[65:91], _KIND[48:58] = 0, 0, 1, 2
_KIND[[ord(c) for c in ".,;:?!'\"()-"]] = 3


def describe(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each document the labellers' votes and the share of its words in each bucket of hashed shapes."""
    n_docs = len(words.bounds) - 1
    n = np.diff(words.bounds)
    row = np.repeat(np.arange(n_docs), n)
    start, end, size = words.start, words.end, words.end - words.start
    first, last = _KIND[words.data[start]], _KIND[words.data[end - 1]]
    second = _KIND[words.data[np.minimum(start + 1, end - 1)]]
    before_last = _KIND[words.data[np.maximum(end - 2, start)]]
    letters = np.concatenate([[0], np.cumsum(_KIND[words.data] < 3)])
    blank = letters[end] == letters[start]
    same = np.zeros(len(row), bool)
    same[1:] = (words.hash[1:] == words.hash[:-1]) & (row[1:] == row[:-1])
    symbol = (last == 4) | ((last == 3) & (before_last == 3) & ~blank)
    share = lambda mask: np.bincount(row, mask, n_docs) / np.maximum(n, 1)
    signals = [symbol & ~blank, blank, same, (first == 1) & (second == 1) & (size > 1), size > 24]
    votes = np.full((n_docs, len(LABELLERS)), ABSTAIN, np.int8)
    for k, (mask, (good, junk)) in enumerate(zip(signals, LABELLERS.values())):
        s = share(mask)
        votes[s <= good, k], votes[s >= junk, k] = GOOD, JUNK
    votes[n == 0] = ABSTAIN
    shape = ((((first * 5 + second) * 5 + before_last) * 5 + last).astype(np.uint64) * np.uint64(8) + np.minimum(size // 4, 7).astype(np.uint64)) * np.uint64(2) + same
    buckets = np.zeros((n_docs, BUCKETS), np.float32)
    pair = shape.copy()
    pair[1:] += (shape[:-1] + np.uint64(1)) * np.uint64(1 << 20)
    for codes in (shape, pair):
        at = row * BUCKETS + (mix(codes + np.uint64(7)) % np.uint64(BUCKETS)).astype(np.int64)
        buckets += np.bincount(at, minlength=n_docs * BUCKETS).reshape(n_docs, BUCKETS)
    return votes, np.sqrt(buckets / np.maximum(n, 1)[:, None]).astype(np.float32)


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """P(good) of each vote pattern by expectation-maximisation over a good and a junk class.

    Labellers are taken to know only some kinds of junk each, and hardly ever to take good documents for junk: that
    belief weighs BELIEF times as much as the documents, as else the class of good documents would absorb a
    kind of junk that a single labeller knows.
    """
    chance = np.array([[[0.95, RARELY, 0.05 - RARELY]] * patterns.shape[1], [[0.6, 0.3, 0.1]] * patterns.shape[1]])
    prior = np.array([0.8, 0.2])
    for _ in range(rounds):
        logs = np.log(prior) + sum(np.log(chance[:, k, patterns[:, k]]).T for k in range(patterns.shape[1]))
        posterior = np.exp(logs - logs.max(1, keepdims=True))
        posterior /= posterior.sum(1, keepdims=True)
        weight = posterior * counts[:, None]
        prior = (weight.sum(0) + 1) / (counts.sum() + 2)
        total = weight.sum(0)[:, None]
        hits = [((patterns == vote)[:, :, None] * weight[:, None]).sum(0).T + 0.01 for vote in (GOOD, JUNK, ABSTAIN)]
        junk = hits[JUNK] / (total + 0.03)
        junk[GOOD] = (junk[GOOD] + BELIEF * RARELY) / (1 + BELIEF)
        for vote in (GOOD, ABSTAIN):
            chance[:, :, vote] = (1 - junk) * hits[vote] / (hits[GOOD] + hits[ABSTAIN])
        chance[:, :, JUNK] = junk
    return posterior[:, GOOD]


def fit_scorer(documents: DataFrame, text: str = "text", row_id: str = "doc_id", training_rows: int = TRAINING_ROWS) -> np.ndarray | None:
    """Weights of the scorer, or None if no document has a word."""
    votes_type = T.StructType([T.StructField("votes", T.BinaryType())])
    sample_type = T.StructType([*votes_type, T.StructField("shapes", T.BinaryType())])

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in scan(batch.column(0)):
                votes, _ = describe(words)
                yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in votes], pa.binary())], votes_type.names)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in scan(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in x], pa.binary()) for x in describe(words)], sample_type.names)

    texts = documents.select(F.col(text).cast("string"), row_id)
    patterns = texts.select(text).mapInArrow(vote, votes_type).groupBy("votes").count().collect()  # at most 3 ** labellers rows
    if not patterns:
        return None
    table = np.array([list(r["votes"]) for r in patterns])
    counts = np.array([r["count"] for r in patterns], float)
    good = dict(zip((bytes(r["votes"]) for r in patterns), label_model(table, counts * (table != ABSTAIN).any(1))))
    part = min(1.0, training_rows / counts.sum())
    draw = F.xxhash64(row_id, F.when(F.col(row_id).isNull(), F.monotonically_increasing_id()))  # rows without an id are drawn one by one
    chosen = texts.where(F.pmod(draw, F.lit(1 << 30)) < int(part * (1 << 30))).select(text)
    rows = chosen.mapInArrow(sample, sample_type).toArrow()
    if not len(rows):
        return None
    x = np.frombuffer(b"".join(rows["shapes"].to_pylist()), np.float32).reshape(-1, BUCKETS)
    return fit_logistic(x, np.array([good[v] for v in rows["votes"].to_pylist()]), l1=1e-4)


def quality_scorer(documents: DataFrame, text: str = "text", row_id: str = "doc_id", training_rows: int = TRAINING_ROWS) -> Callable[[Column], Column]:
    """A function from a text column to how likely each text is good, fitted to ``documents``.

    Null texts and texts without words score 0.
    """
    weights = fit_scorer(documents, text, row_id, training_rows)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for words in scan(texts) if weights is not None else ():
            n = np.diff(words.bounds)
            scores[words.first : words.first + len(n)] = np.where(n > 0, predict(describe(words)[1], weights), 0)
        return pa.array(scores)

    return score


def score_quality(documents: DataFrame, text: str = "text", row_id: str = "doc_id", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Add quality_score, how likely each document is good, and accepted (a score of at least 0.5).

    Input columns of these names are replaced. Null texts and texts without words score 0. An empty table gives an
    empty result.
    """
    score = quality_scorer(documents, text, row_id, training_rows)
    scored = documents.drop("quality_score", "accepted").withColumn("quality_score", score(F.col(text).cast("string")))
    return scored.withColumn("accepted", F.col("quality_score") >= GOOD_SCORE)
