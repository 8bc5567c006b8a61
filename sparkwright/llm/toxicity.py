"""Toxicity by a classifier chain: one linear model for each category, which also sees the earlier categories' probabilities."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.llm.linear import fit_logistic, predict
from sparkwright.llm.words import Words, scan

#: Labelled documents that the chain is trained on, about.
TRAINING_ROWS = 20_000
#: Words that each model may look at: those that differ most between documents in and out of its category.
MODEL_WORDS = 250
FOLDS = 3
#: Weight of the penalty that keeps the models to few words, and gradient steps.
L1, STEPS = 3e-5, 400
#: Labels say only whether a text is toxic. Everyday abuse in four languages tells which kind a toxic text is of, and
#: having any such word is a feature of its own, which matters where labels are few.
CATEGORIES = {
    "insult": (
        "idiot moron stupid loser clown fool dumb imbecile "
        "dumm trottel versager dummkopf idiotisch crétin stupide imbécile débile idiota estúpido imbécil perdedor tonto").split(),
    "contempt": (
        "worthless pathetic scum trash disgusting garbage vermin "
        "wertlos abschaum müll widerlich erbärmlich minable ordure dégoûtant pathétique nul basura escoria asqueroso patético inútil").split(),
}
_PUNCTUATION = string.punctuation


@dataclass
class Chain:
    """``words``: sorted hashes of the words that the models use; ``weights``: by category, for these words, then for the earlier categories."""

    names: list[str]
    words: np.ndarray
    weights: list[np.ndarray]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        for w in self.weights:
            x = np.column_stack([x, predict(x, w)])
        return x[:, x.shape[1] - len(self.weights) :]

    def presence(self, words: Words) -> np.ndarray:
        """Which of the chain's words each document has."""
        at = np.minimum(np.searchsorted(self.words, words.hash), len(self.words) - 1)
        hit = np.flatnonzero(self.words[at] == words.hash)
        x = np.zeros((len(words.bounds) - 1, len(self.words)), np.float32)
        x[np.searchsorted(words.bounds, hit, "right") - 1, at[hit]] = 1
        return with_abuse(x, self.words)


def abuse(category: str) -> np.ndarray:
    return next(scan(pa.array([" ".join(CATEGORIES[category])]))).hash


def with_abuse(x: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Add for each category whether any of its words is there."""
    return np.column_stack([x, *(x[:, np.isin(words, abuse(c))].max(1) for c in CATEGORIES)])


def letters_only(text: str) -> Column:
    """``text`` with ASCII punctuation as spaces, so that words are compared without it."""
    return F.translate(F.col(text).cast("string"), _PUNCTUATION, " " * len(_PUNCTUATION))


def telling_words(docs: list[np.ndarray], labels: np.ndarray, most: int) -> np.ndarray:
    """The words whose presence differs most, for its spread, between documents in and out of any category."""
    words, counts = np.unique(np.concatenate(docs), return_counts=True)
    words, counts = words[counts > 1], counts[counts > 1]
    found, n = set(), len(docs)
    for y in labels.T:
        inside = np.concatenate([d for d, hit in zip(docs, y) if hit] or [np.zeros(0, np.uint64)])
        inside = inside[np.isin(inside, words)]
        hits = np.bincount(np.searchsorted(words, inside), minlength=len(words))
        expected = counts * y.mean()
        score = (hits - expected) / np.sqrt(expected * (1 - counts / (n + 1)) + 1)
        found.update(words[np.argsort(-score, kind="stable")[:most]].tolist())
    return np.array(sorted(found), np.uint64)


def fit_chain(labelled: DataFrame, text: str = "text", toxic: str = "toxic", row_id: str = "doc_id", training_rows: int = TRAINING_ROWS) -> Chain | None:
    """Train on about ``training_rows`` of the labelled documents; None if they are all of one class.

    The chain is insult, contempt, toxic. In training, each model sees probabilities of the earlier categories that
    come from models fitted on other documents, as they will be for new documents.
    """
    part = min(1.0, training_rows / max(1, labelled.count()))
    rows = labelled.where(F.pmod(F.xxhash64(row_id), F.lit(1 << 30)) < int(part * (1 << 30))).where(F.col(toxic).isNotNull())
    kind = T.StructType([T.StructField("toxic", T.BooleanType()), T.StructField("words", T.BinaryType())])

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in scan(batch.column(1)):
                sets = [np.unique(words.hash[a:b]).tobytes() for a, b in zip(words.bounds[:-1], words.bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.first, len(sets)), pa.array(sets, pa.binary())], kind.names)

    sample = rows.select((F.col(toxic) > 0).alias("toxic"), letters_only(text).alias("text")).mapInArrow(distinct_words, kind).toArrow()
    y = np.array(sample["toxic"].to_pylist(), bool)
    if not len(y) or y.all() or not y.any():
        return None
    docs = [np.frombuffer(w, np.uint64) for w in sample["words"].to_pylist()]
    seeds = [abuse(c) for c in CATEGORIES]
    labels = np.column_stack([*([bool(hit) and np.isin(s, d).any() for d, hit in zip(docs, y)] for s in seeds), y]).astype(float)
    words = np.unique(np.concatenate([telling_words(docs, labels, MODEL_WORDS), *seeds]))
    x = with_abuse(np.stack([np.isin(words, d) for d in docs]).astype(np.float32), words)
    fold, weights = np.arange(len(y)) % FOLDS, []
    for target in labels.T:
        weights.append(fit_logistic(x, target, L1, STEPS))
        if len(weights) == labels.shape[1]:
            break
        unseen = np.zeros(len(y))
        for k in range(FOLDS):
            unseen[fold == k] = predict(x[fold == k], fit_logistic(x[fold != k], target[fold != k], L1, STEPS)) if (fold != k).any() else 0
        x = np.column_stack([x, unseen]).astype(np.float32)
    return Chain([*CATEGORIES, "toxic"], words, weights)


def score_toxicity(documents: DataFrame, chain: Chain | None, text: str = "text") -> DataFrame:
    """Add p_insult, p_contempt and p_toxic, and toxic (whether p_toxic is at least 0.5).

    Input columns of these names are replaced. Null and empty texts aren't toxic, nor is any text without a chain.
    """
    names = [f"p_{n}" for n in (*CATEGORIES, "toxic")]
    documents = documents.drop("toxic", *names)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros((len(batch), len(names)))
            for words in scan(batch.column(batch.num_columns - 1)) if chain else ():
                n = np.diff(words.bounds)
                found[words.first : words.first + len(n)] = chain.probabilities(chain.presence(words)) * (n > 0)[:, None]
            columns = [*batch.columns[:-1], *(pa.array(c.copy()) for c in found.T)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], *names])

    kind = T.StructType([*documents.schema, *(T.StructField(n, T.DoubleType()) for n in names)])
    return documents.withColumn("_letters", letters_only(text).alias("text")).mapInArrow(score, kind).withColumn("toxic", F.col("p_toxic") >= 0.5)
