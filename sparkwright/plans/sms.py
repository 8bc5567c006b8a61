"""Text-message spam filtering with a word-count naive Bayes classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.hashing import unit_hash
from sparkwright.functions.text import ENGLISH_STOP_WORDS, normalize_text, remove_stop_words, tokenize
from sparkwright.operators.naive_bayes import nb_counts, nb_model, nb_predict, nb_priors
from sparkwright.sources.tables import read_table

TEST_FRACTION = 0.33
POSITIVE = "ham"
VARIANTS = ("all", "no_stop_words")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sms_messages")


def split_column():
    return F.when(unit_hash("msg_id") < TEST_FRACTION, F.lit("test")).otherwise(F.lit("train"))


def token_variants(df: DataFrame) -> DataFrame:
    """(variant, doc_id, label, part, tokens): each message once per token variant."""
    toks = df.select("msg_id", "label", split_column().alias("part"), tokenize("text").alias("tokens"))
    toks = toks.withColumn("tokens_no_stop", remove_stop_words("tokens"))
    return toks.select(
        F.col("msg_id").alias("doc_id"), "label", "part",
        F.inline(F.array(
            F.struct(F.lit("all").alias("variant"), F.col("tokens").alias("tokens")),
            F.struct(F.lit("no_stop_words").alias("variant"), F.col("tokens_no_stop").alias("tokens")),
        )),
    )


# SQL fragments (DuckDB): Unicode white space written out, since RE2's \s is ASCII only.
_TOKENS = r"CASE WHEN text IS NULL THEN []::VARCHAR[] ELSE regexp_extract_all(text, '[^\p{Z}\t\n\x0B\f\r\x{85}]+') END"
_STOP = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"
_SPLIT = "CASE WHEN (('0x' || substr(md5('0:' || CAST(msg_id AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0) < 0.33 THEN 'test' ELSE 'train' END"

SMS_TRAIN_TEST_SPLIT_SQL = f"SELECT msg_id, {_SPLIT} AS part FROM sms_messages"


def sms_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """67 / 33 split of the messages by a hash of the id."""
    return read_messages(spark, data_dir).select("msg_id", split_column().alias("part"))


def sms_normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased text with only Unicode word characters and white space kept."""
    return read_messages(spark, data_dir).select("msg_id", normalize_text("text").alias("normalized"))


SMS_TOKENS_SQL = f"""
WITH t AS (SELECT msg_id, {_TOKENS} AS tokens FROM sms_messages)
SELECT msg_id, tokens, list_filter(tokens, lambda x: NOT list_contains({_STOP}, x)) AS tokens_no_stop FROM t
"""


def sms_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """White-space tokens of each message, with and without English stop words."""
    toks = read_messages(spark, data_dir).select("msg_id", tokenize("text").alias("tokens"))
    return toks.withColumn("tokens_no_stop", remove_stop_words("tokens"))


_DOCS_CTE = f"""
WITH t AS (SELECT msg_id, label, {_SPLIT} AS part, {_TOKENS} AS tokens FROM sms_messages),
d AS (SELECT 'all' AS variant, msg_id AS doc_id, label, part, tokens FROM t
      UNION ALL SELECT 'no_stop_words', msg_id, label, part, list_filter(tokens, lambda x: NOT list_contains({_STOP}, x)) FROM t),
tr AS (SELECT * FROM d WHERE part = 'train'),
tok AS (SELECT variant, label, UNNEST(tokens) AS token FROM tr),
c AS (SELECT variant, label, token, COUNT(*) AS n FROM tok GROUP BY ALL),
pl AS (SELECT variant, label, SUM(n) AS label_tokens, COUNT(*) AS label_distinct FROM c GROUP BY ALL),
ld AS (SELECT variant, label, COUNT(*) AS label_docs FROM tr GROUP BY ALL),
cnt AS (SELECT c.variant, c.label, c.token, c.n, ld.label_docs, pl.label_tokens::BIGINT AS label_tokens, pl.label_distinct
        FROM c JOIN pl USING (variant, label) JOIN ld USING (variant, label)),
nd AS (SELECT variant, COUNT(*) AS docs FROM tr GROUP BY ALL),
voc AS (SELECT DISTINCT variant, token FROM c),
vs AS (SELECT variant, COUNT(*) AS v FROM voc GROUP BY ALL),
model AS (SELECT voc.variant, ld.label, voc.token, LN(ld.label_docs / nd.docs) AS log_prior,
                 CASE WHEN cnt.n IS NOT NULL THEN LN(cnt.n + 1) - LN(cnt.label_tokens + cnt.label_distinct) ELSE -LN(vs.v) END AS log_likelihood
          FROM voc JOIN ld USING (variant) JOIN nd USING (variant) JOIN vs USING (variant)
          LEFT JOIN cnt ON cnt.variant = voc.variant AND cnt.label = ld.label AND cnt.token = voc.token),
te AS (SELECT * FROM d WHERE part = 'test'),
occ AS (SELECT variant, doc_id, UNNEST(tokens) AS token FROM te),
ll AS (SELECT occ.variant, occ.doc_id, m.label, SUM(m.log_likelihood) AS s FROM occ JOIN model m USING (variant, token) GROUP BY ALL),
pr AS (SELECT DISTINCT variant, label, log_prior FROM model),
sc AS (SELECT te.variant, te.doc_id, te.label AS true_label, pr.label, pr.log_prior + COALESCE(ll.s, 0) AS score
       FROM te JOIN pr USING (variant) LEFT JOIN ll ON ll.variant = te.variant AND ll.doc_id = te.doc_id AND ll.label = pr.label),
pred AS (SELECT variant, doc_id AS msg_id, ANY_VALUE(true_label) AS true_label, ARG_MIN(label, (-score, label)) AS predicted_label
         FROM sc GROUP BY variant, doc_id)
"""

SMS_NB_COUNTS_SQL = _DOCS_CTE + "SELECT * FROM cnt"
SMS_NB_MODEL_SQL = _DOCS_CTE + "SELECT variant, label, token, log_prior, log_likelihood FROM model"
SMS_NB_PREDICT_SQL = _DOCS_CTE + "SELECT variant, msg_id, true_label, predicted_label FROM pred"
SMS_SPAM_JOB_SQL = _DOCS_CTE + """,
cm AS (SELECT variant, COUNT(*) FILTER (WHERE true_label = 'ham' AND predicted_label = 'ham') AS tp,
              COUNT(*) FILTER (WHERE true_label IS DISTINCT FROM 'ham' AND predicted_label IS DISTINCT FROM 'ham') AS tn,
              COUNT(*) FILTER (WHERE true_label IS DISTINCT FROM 'ham' AND predicted_label = 'ham') AS fp,
              COUNT(*) FILTER (WHERE true_label = 'ham' AND predicted_label IS DISTINCT FROM 'ham') AS fn FROM pred GROUP BY variant)
SELECT variant, tp, tn, fp, fn,
       CASE WHEN tp + tn + fp + fn > 0 THEN (tp + tn) / (tp + tn + fp + fn) END AS accuracy,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS sensitivity,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1
FROM cm
"""


def _fit(spark: SparkSession, data_dir: str):
    docs = token_variants(read_messages(spark, data_dir))
    train = docs.where(F.col("part") == "train")
    counts = nb_counts(train)
    model = nb_model(train, counts)
    return docs, counts, model


def sms_nb_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and token occurrences per label from the training messages, per token variant."""
    return _fit(spark, data_dir)[1]


def sms_nb_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log priors and smoothed log likelihoods of every vocabulary token under every label."""
    return _fit(spark, data_dir)[2]


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, _, model = _fit(spark, data_dir)
    test = docs.where(F.col("part") == "test")
    pred = nb_predict(model, nb_priors(docs.where(F.col("part") == "train")), test)
    return test.select("variant", "doc_id", F.col("label").alias("true_label")).join(pred, ["variant", "doc_id"]).select(
        "variant", F.col("doc_id").alias("msg_id"), "true_label", "predicted_label"
    )


def sms_nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted label of every test message, in both token variants."""
    return predictions(spark, data_dir)


def binary_metrics(pred: DataFrame, positive: str, by=("variant",)) -> DataFrame:
    """TP, TN, FP, FN, accuracy, sensitivity, precision and F1 with ``positive`` as the positive class."""
    t = F.col("true_label").eqNullSafe(F.lit(positive))
    p = F.col("predicted_label").eqNullSafe(F.lit(positive))
    m = pred.groupBy(*by).agg(
        F.count_if(t & p).alias("tp"), F.count_if(~t & ~p).alias("tn"),
        F.count_if(~t & p).alias("fp"), F.count_if(t & ~p).alias("fn"),
    )
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    return m.select(
        *by, "tp", "tn", "fp", "fn",
        F.try_divide(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        F.try_divide(tp, tp + fn).alias("sensitivity"),
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def sms_spam_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, fit naive Bayes with and without stop words, and report test metrics ('ham' positive)."""
    return binary_metrics(predictions(spark, data_dir), POSITIVE)
