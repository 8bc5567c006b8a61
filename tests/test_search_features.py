"""Search-log feature steps: SQL comparisons and law checks at sf0.01."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparkwright.plans import search_features as sf
from tests.sqlcheck import duck, rows_equal

CASES = [
    (sf.search_price_order, sf.SEARCH_PRICE_ORDER_SQL),
    (sf.search_group_means, sf.SEARCH_GROUP_MEANS_SQL),
    (sf.search_group_row_ranges, sf.SEARCH_GROUP_ROW_RANGES_SQL),
    (sf.search_feature_scaling, sf.SEARCH_FEATURE_SCALING_SQL),
    (sf.search_indicator_levels, sf.SEARCH_INDICATOR_LEVELS_SQL),
    (sf.hotel_monthly_counts_job, sf.HOTEL_MONTHLY_COUNTS_JOB_SQL),
    (sf.outcome_label_correlations, sf.OUTCOME_LABEL_CORRELATIONS_SQL),
    (sf.search_pair_grid, sf.SEARCH_PAIR_GRID_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, fn, sql):
    rows_equal(fn(spark, sf_dir), sf_dir, sql, digits=6)


def test_ingest_keeps_every_row(spark, sf_dir):
    out = sf.search_log_ingest(spark, sf_dir)
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    _, tr = duck(sf_dir, "SELECT COUNT(*) FROM search_log_train")
    _, te = duck(sf_dir, "SELECT COUNT(*) FROM search_log_test")
    assert counts == {"train": tr[0][0], "test": te[0][0]}
    assert out.where((F.col("split") == "test") & F.col("booking_bool").isNotNull()).count() == 0
    assert len(out.columns) == 55


def test_sample_is_exact_sub_multiset_and_reproducible(spark, sf_dir):
    a = sf.search_sample_rows(spark, sf_dir)
    rows = a.collect()
    assert len(rows) == 5000
    again = sf.search_sample_rows(spark, sf_dir).collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, again))
    source = Counter(map(tuple, spark.read.parquet(f"{sf_dir}/search_log_train.parquet").select(*sf.SAMPLE_COLUMNS).collect()))
    for row, k in Counter(map(tuple, rows)).items():
        assert source[row] >= k


def test_sample_is_independent_of_partitioning(spark, sf_dir):
    from sparkwright.operators.sampling import sample_exact

    df = spark.read.parquet(f"{sf_dir}/search_log_train.parquet").select("srch_id", "prop_id", "price_usd")
    a = Counter(map(tuple, sample_exact(df, 300, 7).collect()))
    b = Counter(map(tuple, sample_exact(df.repartition(13), 300, 7).collect()))
    assert a == b


def test_hot_deck_matches_observed_distribution(spark, sf_dir):
    out = sf.review_score_hot_deck(spark, sf_dir, seed=3)
    filled = [r["prop_review_score"] for r in out.where("was_null").collect()]
    assert filled and all(v is not None for v in filled)
    observed = [r[0] for r in spark.read.parquet(f"{sf_dir}/search_log_train.parquet").where("prop_review_score IS NOT NULL").select("prop_review_score").collect()]
    m, total = len(filled), len(observed)
    fc, oc = Counter(filled), Counter(observed)
    for v in oc:
        assert abs(fc[v] / m - oc[v] / total) <= 4 / math.sqrt(m)
    again = sf.review_score_hot_deck(spark, sf_dir, seed=3)
    assert Counter(map(tuple, out.collect())) == Counter(map(tuple, again.collect()))
    assert out.count() == len(observed) + m


def test_price_quantiles_within_rank_error(spark, sf_dir):
    got = {r["srch_destination_id"]: r for r in sf.price_quantiles_approx(spark, sf_dir).collect()}
    _, rows = duck(sf_dir, "SELECT srch_destination_id, list(price_usd) FROM search_log_train GROUP BY 1")
    for dest, prices in rows:
        g = got[dest]
        n = len(prices)
        assert g["n"] == n
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            v = g[name]
            below = sum(1 for x in prices if x < v)
            at_or_below = sum(1 for x in prices if x <= v)
            assert below <= p * n + 0.01 * n and at_or_below >= p * n - 0.01 * n


def test_distinct_hotels_within_error(spark, sf_dir):
    got = {r["srch_destination_id"]: r["distinct_hotels"] for r in sf.hotel_distinct_approx(spark, sf_dir).collect()}
    _, rows = duck(sf_dir, """SELECT srch_destination_id, COUNT(DISTINCT prop_id) FROM
        (SELECT srch_destination_id, prop_id FROM search_log_train UNION ALL SELECT srch_destination_id, prop_id FROM search_log_test)
        GROUP BY ROLLUP (srch_destination_id)""")
    exact = dict(rows)
    assert abs(got[None] - exact[None]) <= 0.05 * exact[None]
    per = [d for d in exact if d is not None]
    good = sum(1 for d in per if abs(got[d] - exact[d]) <= 0.05 * exact[d] and got[d] >= 1)
    assert good >= 0.99 * len(per)
