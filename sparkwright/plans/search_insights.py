"""Analyses of the hotel search logs that support decisions: drift, alternatives, fair hotel rates and competitors.

Each function takes a session and the folder holding the tables. The SQL statement beside it (DuckDB dialect) states
the same result for tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.operators.drift import column_drift
from sparkwright.plans.search_reports import priced_rows
from sparkwright.sources.tables import SEARCH_LOG_TEST_SCHEMA, read_search_log

#: Columns whose numbers are names; their order means nothing.
ID_COLUMNS = ("site_id", "visitor_location_country_id", "prop_country_id", "prop_id", "srch_destination_id")
DRIFT_COLUMNS = tuple(c for c in SEARCH_LOG_TEST_SCHEMA.names if c not in ("srch_id", "date_time"))
COMPETITORS = range(1, 9)


def _log_values_sql(table: str, log: int) -> str:
    values = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c}::DOUBLE AS v FROM {table}" for c in DRIFT_COLUMNS)
    return f"SELECT column_name, CASE WHEN NOT isnan(v) THEN v END AS v, {log} AS log FROM ({values})"


SEARCH_LOG_DRIFT_CHECK_SQL = f"""
WITH long AS ({_log_values_sql('search_log_train', 0)} UNION ALL {_log_values_sql('search_log_test', 1)}),
totals AS (SELECT column_name, COUNT(*) FILTER (log = 0) AS rows0, COUNT(*) FILTER (log = 1) AS rows1,
                  COUNT(v) FILTER (log = 0) AS n0, COUNT(v) FILTER (log = 1) AS n1 FROM long GROUP BY 1),
counts AS (SELECT column_name, v, COUNT(*) FILTER (log = 0) AS c0, COUNT(*) FILTER (log = 1) AS c1
           FROM long WHERE v IS NOT NULL GROUP BY 1, 2),
shares AS (SELECT column_name, c0, c1 / n1 AS s1, c0 / n0 - c1 / n1 AS d,
                  SUM(c0) OVER w / n0 - SUM(c1) OVER w / n1 AS below
           FROM counts JOIN totals USING (column_name) WHERE n0 > 0 AND n1 > 0
           WINDOW w AS (PARTITION BY column_name ORDER BY v)),
moved AS (SELECT column_name, CASE WHEN column_name IN {ID_COLUMNS} THEN SUM(ABS(d)) / 2 ELSE MAX(ABS(below)) END AS shift,
                 COALESCE(SUM(s1) FILTER (c0 = 0), 0) AS unseen_share FROM shares GROUP BY 1)
SELECT column_name, 1 - n0 / rows0 AS null_share_train, 1 - n1 / rows1 AS null_share_test, shift, unseen_share
FROM totals LEFT JOIN moved USING (column_name)
"""


def search_log_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each column of a new search log has moved from the log that the rankers were trained on.

    Look at it before scoring: a column with a large shift or many unseen ids makes the ranker's scores doubtful.
    """
    train, test = (read_search_log(spark, data_dir, log).select(*DRIFT_COLUMNS) for log in ("train", "test"))
    return column_drift(train, test, ID_COLUMNS).withColumnsRenamed(
        {"null_share_old": "null_share_train", "null_share_new": "null_share_test"})


HOTEL_ALTERNATIVES_SQL = """
WITH clicked AS (SELECT DISTINCT srch_id, prop_id FROM search_log_train WHERE click_bool = 1),
searches AS (SELECT prop_id, COUNT(*) AS n FROM clicked GROUP BY 1),
both_ AS (SELECT a.prop_id, b.prop_id AS alternative_id, COUNT(*) AS n_both
          FROM clicked a JOIN clicked b ON a.srch_id = b.srch_id AND a.prop_id <> b.prop_id GROUP BY 1, 2),
pairs AS (SELECT b.*, s.n + t.n - n_both AS n_either FROM both_ b JOIN searches s USING (prop_id)
          JOIN searches t ON t.prop_id = alternative_id)
SELECT prop_id, ROW_NUMBER() OVER (PARTITION BY prop_id ORDER BY n_both / n_either DESC, alternative_id)::INTEGER AS rank,
       alternative_id, n_both, n_either, n_both / n_either AS similarity
FROM pairs QUALIFY rank <= 10
"""


def hotel_alternatives(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` hotels that travellers most often weigh against each hotel: both clicked in one search.

    A search shows a few dozen hotels at most, so its clicked hotels fit one array and pairs need no join.
    """
    log = read_search_log(spark, data_dir, "train").select("srch_id", "prop_id", "click_bool").where("click_bool = 1")
    clicked = log.groupBy("srch_id").agg(F.collect_set("prop_id").alias("hotels"))
    searches = clicked.select(F.explode("hotels").alias("prop_id")).groupBy("prop_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = clicked.where(F.size("hotels") > 1).select("hotels", F.explode("hotels").alias("prop_id"))
    pairs = pairs.select("prop_id", F.explode("hotels").alias("alternative_id")).where("prop_id <> alternative_id")
    pairs = pairs.groupBy("prop_id", "alternative_id").agg(F.count(F.lit(1)).alias("n_both"))
    pairs = pairs.join(searches.withColumnRenamed("n", "n_own"), "prop_id").join(searches.withColumnRenamed("prop_id", "alternative_id"), "alternative_id")
    pairs = pairs.withColumn("n_either", F.col("n_own") + F.col("n") - F.col("n_both")).withColumn("similarity", F.col("n_both") / F.col("n_either"))
    best = Window.partitionBy("prop_id").orderBy(F.desc("similarity"), "alternative_id")
    ranked = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("prop_id", "rank", "alternative_id", "n_both", "n_either", "similarity")


HOTEL_POSITION_ADJUSTED_RATES_SQL = """
WITH shown AS (SELECT prop_id, click_bool, booking_bool, AVG(click_bool) OVER w AS click, AVG(booking_bool) OVER w AS booking
               FROM search_log_train WHERE price_usd < 1000 WINDOW w AS (PARTITION BY random_bool, position))
SELECT prop_id, COUNT(*) AS impressions, SUM(click_bool)::BIGINT AS clicks, SUM(click) AS expected_clicks,
       CASE WHEN SUM(click) > 0 THEN SUM(click_bool) / SUM(click) END AS click_ratio,
       SUM(booking_bool)::BIGINT AS bookings, SUM(booking) AS expected_bookings,
       CASE WHEN SUM(booking) > 0 THEN SUM(booking_bool) / SUM(booking) END AS booking_ratio
FROM shown GROUP BY prop_id
"""


def hotel_position_adjusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hotel's clicks and bookings against what the positions it was shown at bring on average.

    Rows are counted per hotel and position first; the rates of all positions come from these counts.
    """
    log = read_search_log(spark, data_dir, "train").select("prop_id", "random_bool", "position", "click_bool", "booking_bool", "price_usd")
    place = ["random_bool", "position"]
    shown = priced_rows(log).groupBy("prop_id", *place).agg(
        F.count(F.lit(1)).alias("n"), F.sum("click_bool").alias("clicks"), F.sum("booking_bool").alias("bookings"))
    rates = shown.groupBy(*place).agg(
        (F.sum("clicks") / F.sum("n")).alias("click_rate"), (F.sum("bookings") / F.sum("n")).alias("booking_rate"))
    hotels = shown.join(rates, place).groupBy("prop_id").agg(
        F.sum("n").alias("impressions"),
        F.sum("clicks").alias("clicks"), F.sum(F.col("n") * F.col("click_rate")).alias("expected_clicks"),
        F.sum("bookings").alias("bookings"), F.sum(F.col("n") * F.col("booking_rate")).alias("expected_bookings"))

    def ratio(seen: str, expected: str) -> Column:
        return F.when(F.col(expected) > 0, F.col(seen) / F.col(expected))

    return hotels.select(
        "prop_id", "impressions", "clicks", "expected_clicks", ratio("clicks", "expected_clicks").alias("click_ratio"),
        "bookings", "expected_bookings", ratio("bookings", "expected_bookings").alias("booking_ratio"))


COMPETITOR_BOOKING_RATES_SQL = "WITH long AS (" + " UNION ALL ".join(
    f"""SELECT {k} AS competitor, CASE WHEN NOT isnan(comp{k}_rate) THEN comp{k}_rate END AS rate,
    CASE WHEN NOT isnan(comp{k}_inv) THEN comp{k}_inv END AS inv,
    CASE WHEN NOT isnan(comp{k}_rate_percent_diff) THEN comp{k}_rate_percent_diff END AS diff, click_bool, booking_bool
    FROM search_log_train""" for k in COMPETITORS) + """)
SELECT competitor, rate, inv, COUNT(*) AS impressions, SUM(click_bool)::BIGINT AS clicks, SUM(booking_bool)::BIGINT AS bookings,
       AVG(click_bool) AS click_rate, AVG(booking_bool) AS booking_rate, AVG(diff) AS mean_percent_diff
FROM long GROUP BY 1, 2, 3
"""


def competitor_booking_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and bookings by whether each competitor was cheaper or dearer and had a room. One pass over the log."""
    known = lambda name: F.when(~F.isnan(name), F.col(name))
    offers = F.array(*[F.struct(
        F.lit(k).alias("competitor"), known(f"comp{k}_rate").alias("rate"), known(f"comp{k}_inv").alias("inv"),
        known(f"comp{k}_rate_percent_diff").alias("diff")) for k in COMPETITORS])
    rows = read_search_log(spark, data_dir, "train").select("click_bool", "booking_bool", F.inline(offers))
    return rows.groupBy("competitor", "rate", "inv").agg(
        F.count(F.lit(1)).alias("impressions"), F.sum("click_bool").alias("clicks"), F.sum("booking_bool").alias("bookings"),
        F.avg("click_bool").alias("click_rate"), F.avg("booking_bool").alias("booking_rate"), F.avg("diff").alias("mean_percent_diff"))
