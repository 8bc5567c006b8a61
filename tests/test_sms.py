"""Naive Bayes spam filtering against SQL, plus hand-worked and Unicode cases."""

import math
import re
import unicodedata

import pytest

from sparkwright.functions.text import normalize_text, tokenize
from sparkwright.operators.naive_bayes import nb_counts, nb_model, nb_predict, nb_priors
from sparkwright.plans import sms
from tests.sqlcheck import rows_equal

CASES = [
    (sms.sms_train_test_split, sms.SMS_TRAIN_TEST_SPLIT_SQL),
    (sms.sms_tokens, sms.SMS_TOKENS_SQL),
    (sms.sms_nb_counts, sms.SMS_NB_COUNTS_SQL),
    (sms.sms_nb_model, sms.SMS_NB_MODEL_SQL),
    (sms.sms_nb_predict, sms.SMS_NB_PREDICT_SQL),
    (sms.sms_spam_job, sms.SMS_SPAM_JOB_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, fn, sql, folder):
    d = f"{data_root}/{folder}"
    rows_equal(fn(spark, d), d, sql)


def _expected_normalize(s):
    keep = []
    for ch in s.lower():
        cat = unicodedata.category(ch)
        if ch.isspace() or cat[0] in "LMN" or cat == "Pc":
            keep.append(ch)
    return "".join(keep)


def test_normalize_unicode(spark, sf_dir):
    # Made-up strings covering scripts, marks, emoji, entities and odd spaces.
    texts = ["Hello, Wörld! 你好 😀_x", "Ça va?\tOui… NON", "&lt;#&gt; x_y-z 123", "été", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(normalize_text("t")).collect()]
    assert got == [_expected_normalize(t) for t in texts]
    twice = [r[0] for r in df.select(normalize_text(normalize_text("t"))).collect()]
    assert twice == got


def test_tokenize_unicode_space(spark):
    df = spark.createDataFrame([("  a b\tc\n\nd  ",), (None,), ("   ",)], "t string")
    got = [r[0] for r in df.select(tokenize("t")).collect()]
    assert got == [["a", "b", "c", "d"], [], []]


def test_hand_worked_model(spark):
    docs = spark.createDataFrame(
        [("all", 1, "ham", ["a", "a", "b"]), ("all", 2, "spam", ["b", "c"])], "variant string, doc_id long, label string, tokens array<string>"
    )
    model = {(r["label"], r["token"]): r["log_likelihood"] for r in nb_model(docs, nb_counts(docs)).collect()}
    assert math.isclose(model[("ham", "a")], math.log(3 / 5))
    assert math.isclose(model[("ham", "b")], math.log(2 / 5))
    assert math.isclose(model[("ham", "c")], -math.log(3))
    assert math.isclose(model[("spam", "b")], math.log(1 / 2))
    test = spark.createDataFrame([("all", 9, ["a", "c", "z"])], "variant string, doc_id long, tokens array<string>")
    assert nb_predict(nb_model(docs, nb_counts(docs)), nb_priors(docs), test).first()["predicted_label"] == "ham"
