"""Search-log reports against their SQL statements at sf0.01."""

import pytest
from pyspark.sql import functions as F

from sparkwright.operators.profile import column_summary
from sparkwright.plans import search_reports as sr
from tests.sqlcheck import rows_equal

CASES = [
    (sr.hotel_popularity, sr.HOTEL_POPULARITY_SQL),
    (sr.hotel_conversion_ranking, sr.HOTEL_CONVERSION_RANKING_SQL),
    (sr.top_booked_hotels, sr.TOP_BOOKED_HOTELS_SQL),
    (sr.monthly_bookings, sr.MONTHLY_BOOKINGS_SQL),
    (sr.bookings_per_search_check, sr.BOOKINGS_PER_SEARCH_CHECK_SQL),
    (sr.booking_country_counts, sr.BOOKING_COUNTRY_COUNTS_SQL),
    (sr.booked_searches_only, sr.BOOKED_SEARCHES_ONLY_SQL),
    (sr.search_group_split, sr.SEARCH_GROUP_SPLIT_SQL),
    (sr.review_score_consistency, sr.REVIEW_SCORE_CONSISTENCY_SQL),
    (sr.search_position_ndcg, sr.SEARCH_POSITION_NDCG_SQL),
    (sr.search_position_bias, sr.SEARCH_POSITION_BIAS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, fn, sql):
    rows_equal(fn(spark, sf_dir), sf_dir, sql)

PROFILE_CASES = [
    (sr.search_describe, sr.SEARCH_DESCRIBE_SQL),
    (sr.search_summary_by_booking, sr.SEARCH_SUMMARY_BY_BOOKING_SQL),
    (sr.search_correlation_matrix, sr.SEARCH_CORRELATION_MATRIX_SQL),
    (sr.booking_correlation_ranking, sr.BOOKING_CORRELATION_RANKING_SQL),
    (sr.search_null_profile, sr.SEARCH_NULL_PROFILE_SQL),
    (sr.search_table_info, sr.SEARCH_TABLE_INFO_SQL),
]


@pytest.mark.parametrize("fn,sql", PROFILE_CASES, ids=[c[0].__name__ for c in PROFILE_CASES])
def test_profiles_match_sql(spark, sf_dir, fn, sql):
    rows_equal(fn(spark, sf_dir), sf_dir, sql, digits=5)


def test_exploration_report(spark, sf_dir):
    out = sr.search_log_exploration(spark, sf_dir).collect()
    sections = {r["section"] for r in out}
    assert {"size", "bookings_per_search", "review_score", "undersampling", "booking_correlation"} <= sections
    size = {r["item"]: r["value"] for r in out if r["section"] == "size"}
    per = sum(r["value"] for r in out if r["section"] == "bookings_per_search")
    assert per == size["searches"]


def test_summary_reads_each_row_once(spark):
    read = spark.sparkContext.accumulator(0)

    def passed_on(x: float) -> float:
        read.add(1)
        return x

    values = spark.range(1000).select(F.udf(passed_on, "double").asNondeterministic()((F.col("id") % 7).cast("double")).alias("x"), (F.col("id") % 2).alias("half"))
    got = {r["group_label"]: r for r in column_summary(values, ["x"], F.array(F.lit("all"), F.col("half").cast("string"))).collect()}
    assert read.value == 1000
    assert [got[g]["count"] for g in ("all", "0", "1")] == [1000, 500, 500]
    assert (got["all"]["q1"], got["all"]["median"], got["all"]["q3"]) == (1.0, 3.0, 5.0)
