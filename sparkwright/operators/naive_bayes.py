"""Multinomial naive Bayes over token arrays, as grouped counts and joins.

Fitting is one shuffle on (variant, label, token); prediction joins each document's token
occurrences to the model on (variant, token) and sums per (document, label).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nb_counts(docs: DataFrame) -> DataFrame:
    """docs: (variant, doc_id, label, tokens). Returns per (variant, label, token): n, label_docs, label_tokens, label_distinct."""
    occ = docs.select("variant", "label", F.explode("tokens").alias("token"))
    per_token = occ.groupBy("variant", "label", "token").agg(F.count(F.lit(1)).alias("n"))
    per_label = per_token.groupBy("variant", "label").agg(
        F.sum("n").alias("label_tokens"), F.count(F.lit(1)).alias("label_distinct")
    )
    label_docs = docs.groupBy("variant", "label").agg(F.count(F.lit(1)).alias("label_docs"))
    return per_token.join(per_label, ["variant", "label"]).join(label_docs, ["variant", "label"]).select(
        "variant", "label", "token", "n", "label_docs", F.col("label_tokens").cast("long"), "label_distinct"
    )


def nb_priors(docs: DataFrame) -> DataFrame:
    """Log prior of every label, from the number of its documents."""
    labels = docs.groupBy("variant", "label").agg(F.count(F.lit(1)).alias("_label_docs"))
    totals = labels.groupBy("variant").agg(F.sum("_label_docs").alias("_docs"))
    return labels.join(totals, "variant").select("variant", "label", F.log(F.col("_label_docs") / F.col("_docs")).alias("log_prior"))


def nb_model(docs: DataFrame, counts: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Log prior per label and log likelihood of every vocabulary token under every label.

    Seen under the label: ln(n + a) - ln(N + a D) with N the label's tokens and D its distinct
    tokens; in the vocabulary but unseen under the label: -ln V. The label list is small, so it
    is broadcast against the vocabulary.
    """
    vocab = counts.select("variant", "token").distinct()
    v_size = vocab.groupBy("variant").agg(F.count(F.lit(1)).alias("_V"))
    grid = vocab.join(F.broadcast(nb_priors(docs)), "variant").join(v_size, "variant")
    seen = counts.select("variant", "label", "token", "n", "label_tokens", "label_distinct")
    out = grid.join(seen, ["variant", "label", "token"], "left")
    ll = F.when(
        F.col("n").isNotNull(),
        F.log(F.col("n") + smoothing) - F.log(F.col("label_tokens") + smoothing * F.col("label_distinct")),
    ).otherwise(-F.log(F.col("_V").cast("double")))
    return out.select("variant", "label", "token", "log_prior", ll.alias("log_likelihood"))


def nb_predict(model: DataFrame, priors: DataFrame, docs: DataFrame) -> DataFrame:
    """docs: (variant, doc_id, tokens); priors as from ``nb_priors``. The label maximising log prior + sum of token log likelihoods.

    Tokens outside the vocabulary are skipped; a document without known tokens gets the
    label with the largest prior. Ties go to the label first in byte order.
    """
    occ = docs.select("variant", "doc_id", F.explode("tokens").alias("token"))
    sums = occ.join(model.select("variant", "token", "label", "log_likelihood"), ["variant", "token"]).groupBy(
        "variant", "doc_id", "label"
    ).agg(F.sum("log_likelihood").alias("_ll"))
    every = docs.select("variant", "doc_id").join(F.broadcast(priors), "variant")
    scored = every.join(sums, ["variant", "doc_id", "label"], "left").withColumn(
        "score", F.col("log_prior") + F.coalesce(F.col("_ll"), F.lit(0.0))
    )
    return scored.groupBy("variant", "doc_id").agg(
        F.min_by("label", F.struct((-F.col("score")).alias("s"), F.col("label").alias("l"))).alias("predicted_label")
    )
