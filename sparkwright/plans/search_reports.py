"""Reports over the hotel search logs: popularity, ranking by conversion, checks and profiles.

Each function takes a session and the folder holding the tables and returns a DataFrame.
Where the result can be stated in SQL, the statement sits beside the function as a constant
(DuckDB dialect, tables as views under their own names) so tests can compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators.features import item_popularity, rank_in_group
from sparkwright.operators.profile import (
    column_summary,
    correlation_pairs,
    correlation_with,
    null_profile,
    numeric_columns,
    rank_desc_nulls_last,
    table_info,
)
from sparkwright.operators.ranking_metrics import group_ranking_quality
from sparkwright.operators.split import hash_part, positive_groups
from sparkwright.sources.tables import read_search_log

PRICE_CAP = 1000.0


def priced_rows(train: DataFrame) -> DataFrame:
    """Training rows with a plausible nightly price (the outlier cut used by the popularity features)."""
    return train.where(F.col("price_usd") < PRICE_CAP)


# --- popularity -------------------------------------------------------------------------------

HOTEL_POPULARITY_SQL = """
SELECT prop_id, SUM(booking_bool)::BIGINT AS booking_count, COUNT(*) AS occurrence_count,
       SUM(booking_bool) / COUNT(*) AS booking_rate
FROM search_log_train WHERE price_usd < 1000 GROUP BY prop_id
"""


def hotel_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings, impressions and booking rate per hotel over rows priced under 1000."""
    train = read_search_log(spark, data_dir, "train").select("prop_id", "booking_bool", "price_usd")
    return item_popularity(priced_rows(train), "prop_id", "booking_bool")


HOTEL_CONVERSION_RANKING_SQL = """
WITH r AS (SELECT * FROM search_log_train WHERE price_usd < 1000),
pop AS (SELECT prop_id, SUM(booking_bool) / COUNT(*) AS booking_rate FROM r GROUP BY prop_id),
pairs AS (SELECT DISTINCT srch_id, prop_id FROM r)
SELECT p.srch_id, p.prop_id, pop.booking_rate,
       ROW_NUMBER() OVER (PARTITION BY p.srch_id ORDER BY pop.booking_rate DESC, p.prop_id)::INTEGER AS rank
FROM pairs p JOIN pop USING (prop_id)
"""


def hotel_conversion_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each search's hotels ranked by the hotel's overall booking rate (best converters first)."""
    rows = priced_rows(read_search_log(spark, data_dir, "train").select("srch_id", "prop_id", "booking_bool", "price_usd"))
    rates = item_popularity(rows, "prop_id", "booking_bool").select("prop_id", "booking_rate")
    # One shuffle by search serves both the de-duplication and the per-search ranking window.
    pairs = rows.select("srch_id", "prop_id").repartition("srch_id").distinct()
    ranked = rank_in_group(
        pairs.join(rates, "prop_id"), "srch_id", [F.col("booking_rate").desc(), F.col("prop_id").asc()]
    )
    return ranked.select("srch_id", "prop_id", "booking_rate", F.col("rank").cast("int"))


TOP_BOOKED_HOTELS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY bookings DESC, prop_id)::INTEGER AS rank, prop_id, bookings
FROM (SELECT prop_id, SUM(booking_bool)::BIGINT AS bookings FROM search_log_train GROUP BY prop_id)
ORDER BY bookings DESC, prop_id LIMIT 10
"""


def top_booked_hotels(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k hotels with the most bookings, ties by ascending id (a distributed top-k)."""
    train = read_search_log(spark, data_dir, "train").select("prop_id", "booking_bool")
    per = train.groupBy("prop_id").agg(F.sum("booking_bool").cast("long").alias("bookings"))
    top = per.orderBy(F.col("bookings").desc(), F.col("prop_id").asc()).limit(k)
    # At most k rows remain, so numbering them in one partition is free.
    from pyspark.sql import Window

    return top.select(
        F.row_number().over(Window.orderBy(F.col("bookings").desc(), F.col("prop_id").asc())).cast("int").alias("rank"),
        "prop_id",
        "bookings",
    )


MONTHLY_BOOKINGS_SQL = """
SELECT strftime(date_time, '%Y-%m') AS month, SUM(booking_bool)::BIGINT AS bookings, COUNT(*) AS rows
FROM search_log_train GROUP BY 1
"""


def monthly_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings and rows per calendar month ('yyyy-MM')."""
    train = read_search_log(spark, data_dir, "train").select("date_time", "booking_bool")
    return train.groupBy(F.date_format("date_time", "yyyy-MM").alias("month")).agg(
        F.sum("booking_bool").cast("long").alias("bookings"), F.count(F.lit(1)).alias("rows")
    )


BOOKINGS_PER_SEARCH_CHECK_SQL = """
SELECT bookings, COUNT(*) AS n_searches FROM
  (SELECT srch_id, SUM(booking_bool)::BIGINT AS bookings FROM search_log_train GROUP BY srch_id)
GROUP BY bookings
"""


def bookings_per_search_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many searches have 0, 1, 2, ... booked rows (the one-booking-per-search rule)."""
    train = read_search_log(spark, data_dir, "train").select("srch_id", "booking_bool")
    per = train.groupBy("srch_id").agg(F.sum("booking_bool").cast("long").alias("bookings"))
    return per.groupBy("bookings").agg(F.count(F.lit(1)).alias("n_searches"))


BOOKING_COUNTRY_COUNTS_SQL = """
SELECT 'booked_by_visitor_country' AS view, visitor_location_country_id AS country_id, COUNT(*) AS n
FROM search_log_train WHERE booking_bool = 1 GROUP BY 2
UNION ALL
SELECT 'booked_by_prop_country', prop_country_id, COUNT(*) FROM search_log_train WHERE booking_bool = 1 GROUP BY 2
UNION ALL
SELECT 'rows_by_prop_country_for_219', prop_country_id, COUNT(*) FROM search_log_train
WHERE visitor_location_country_id = 219 GROUP BY 2
"""


def booking_country_counts(spark: SparkSession, data_dir: str, home_country: int = 219) -> DataFrame:
    """Booking origins and destinations, and where travellers from one country search, in one scan."""
    train = read_search_log(spark, data_dir, "train").select(
        "booking_bool", "visitor_location_country_id", "prop_country_id"
    )
    booked = F.col("booking_bool") == 1
    views = F.array(
        F.when(booked, F.struct(F.lit("booked_by_visitor_country").alias("view"), F.col("visitor_location_country_id").alias("country_id"))),
        F.when(booked, F.struct(F.lit("booked_by_prop_country").alias("view"), F.col("prop_country_id").alias("country_id"))),
        F.when(F.col("visitor_location_country_id") == home_country,
               F.struct(F.lit(f"rows_by_prop_country_for_{home_country}").alias("view"), F.col("prop_country_id").alias("country_id"))),
    )
    exploded = train.select(F.explode(F.filter(views, lambda v: v.isNotNull())).alias("v"))
    return exploded.groupBy(F.col("v.view").alias("view"), F.col("v.country_id").alias("country_id")).agg(
        F.count(F.lit(1)).alias("n")
    )


# --- searches with bookings, and the split by search -------------------------------------------

BOOKED_SEARCHES_ONLY_SQL = """
SELECT * FROM search_log_train WHERE srch_id IN (SELECT srch_id FROM search_log_train WHERE booking_bool = 1)
"""


def booked_searches_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the searches that contain a booking (whole searches kept or dropped)."""
    train = read_search_log(spark, data_dir, "train")
    return train.join(positive_groups(train, "srch_id", "booking_bool"), "srch_id", "left_semi")


SEARCH_GROUP_SPLIT_SQL = """
SELECT srch_id, CASE WHEN (('0x' || substr(md5('0:' || CAST(srch_id AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0) < 0.25
                     THEN 'validation' ELSE 'fit' END AS part
FROM (SELECT DISTINCT srch_id FROM search_log_train WHERE booking_bool = 1)
"""


def search_group_split(spark: SparkSession, data_dir: str, validation_fraction: float = 0.25) -> DataFrame:
    """75 / 25 split of the booked searches by a hash of the search id."""
    train = read_search_log(spark, data_dir, "train").select("srch_id", "booking_bool")
    ids = positive_groups(train, "srch_id", "booking_bool")
    return ids.select("srch_id", hash_part("srch_id", validation_fraction, "validation", "fit").alias("part"))


# --- checks -------------------------------------------------------------------------------------

REVIEW_SCORE_CONSISTENCY_SQL = """
WITH r AS (SELECT * FROM search_log_train WHERE price_usd < 1000),
h AS (SELECT prop_id, AVG(prop_review_score) AS hotel_mean, COUNT(prop_review_score) AS n_review,
             COUNT(prop_location_score2) AS n_loc2 FROM r GROUP BY prop_id)
SELECT COUNT(*) AS rows,
       SUM(CASE WHEN r.prop_review_score IS NOT DISTINCT FROM h.hotel_mean THEN 0 ELSE 1 END)::BIGINT AS mismatch_rows,
       SUM(CASE WHEN r.prop_review_score IS NOT DISTINCT FROM h.hotel_mean THEN 0 ELSE 1 END) = 0 AS columns_equal,
       (SELECT COUNT(*) FROM h) AS hotels,
       (SELECT COUNT(*) FROM h WHERE n_review = 0) AS hotels_all_null_review,
       (SELECT COUNT(*) FROM h WHERE n_loc2 = 0) AS hotels_all_null_location2
FROM r JOIN h USING (prop_id)
"""


def review_score_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every hotel's review score is constant, and hotels with wholly missing scores."""
    rows = priced_rows(read_search_log(spark, data_dir, "train").select(
        "prop_id", "price_usd", "prop_review_score", "prop_location_score2"
    ))
    hotels = rows.groupBy("prop_id").agg(
        F.avg("prop_review_score").alias("hotel_mean"),
        F.count("prop_review_score").alias("n_review"),
        F.count("prop_location_score2").alias("n_loc2"),
    )
    mism = rows.join(hotels.select("prop_id", "hotel_mean"), "prop_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("prop_review_score").eqNullSafe(F.col("hotel_mean"))).alias("mismatch_rows"),
    )
    hot = hotels.agg(
        F.count(F.lit(1)).alias("hotels"),
        F.count_if(F.col("n_review") == 0).alias("hotels_all_null_review"),
        F.count_if(F.col("n_loc2") == 0).alias("hotels_all_null_location2"),
    )
    # Both sides are single-row aggregates.
    return mism.join(hot, how="inner").select(
        "rows", "mismatch_rows", (F.col("mismatch_rows") == 0).alias("columns_equal"),
        "hotels", "hotels_all_null_review", "hotels_all_null_location2",
    )


# --- display-order quality ---------------------------------------------------------------------

SEARCH_POSITION_BIAS_SQL = """
SELECT random_bool, position, COUNT(*) AS impressions, SUM(click_bool)::BIGINT AS clicks, SUM(booking_bool)::BIGINT AS bookings,
       SUM(click_bool) / COUNT(*) AS click_rate, SUM(booking_bool) / COUNT(*) AS booking_rate
FROM search_log_train WHERE price_usd < 1000 GROUP BY random_bool, position
"""


def search_position_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click and booking rates per shown position, for searches in random order and in ranked order.

    In random order, hotels of all qualities take every position, so the rates there show what the position itself brings.
    """
    train = read_search_log(spark, data_dir, "train").select("random_bool", "position", "click_bool", "booking_bool", "price_usd")
    shown = priced_rows(train).groupBy("random_bool", "position").agg(
        F.count(F.lit(1)).alias("impressions"), F.sum("click_bool").cast("long").alias("clicks"),
        F.sum("booking_bool").cast("long").alias("bookings"),
    )
    return shown.withColumn("click_rate", F.col("clicks") / F.col("impressions")).withColumn(
        "booking_rate", F.col("bookings") / F.col("impressions"))


SEARCH_POSITION_NDCG_SQL = """
WITH r AS (SELECT srch_id, click_bool, booking_bool,
                  ROW_NUMBER() OVER (PARTITION BY srch_id ORDER BY position, prop_id) AS rk
           FROM search_log_train),
c AS (SELECT *, SUM(click_bool) OVER (PARTITION BY srch_id ORDER BY rk ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hits FROM r),
g AS (SELECT srch_id, COUNT(*) AS n_rows, SUM(click_bool)::BIGINT AS n_clicks, SUM(booking_bool)::BIGINT AS n_bookings,
             SUM((POWER(2, click_bool) - 1) / LOG2(rk + 1)) AS dcg,
             SUM(CASE WHEN click_bool = 1 THEN hits / rk END) AS ap_sum FROM c GROUP BY srch_id),
i AS (SELECT srch_id, SUM(1 / LOG2(k + 1)) AS idcg FROM g, range(1, n_clicks + 1) t(k) WHERE n_clicks > 0 GROUP BY srch_id)
SELECT g.srch_id, n_rows, n_clicks, n_bookings,
       CASE WHEN n_clicks > 0 THEN dcg / idcg END AS ndcg,
       CASE WHEN n_clicks > 0 THEN ap_sum / n_clicks END AS average_precision
FROM g LEFT JOIN i USING (srch_id)
"""


def search_position_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """NDCG and average precision of the displayed order against clicks, per search."""
    train = read_search_log(spark, data_dir, "train").select("srch_id", "prop_id", "position", "click_bool", "booking_bool")
    q = group_ranking_quality(train, "srch_id", [F.col("position").asc(), F.col("prop_id").asc()], "click_bool")
    books = train.groupBy("srch_id").agg(F.sum("booking_bool").cast("long").alias("n_bookings"))
    return q.join(books, "srch_id").select(
        "srch_id", F.col("_n").alias("n_rows"), F.col("_pos").alias("n_clicks"), "n_bookings", "ndcg", "average_precision"
    )


# --- profiles -----------------------------------------------------------------------------------

def search_table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and, per column, position, type and non-NULL count."""
    return table_info(read_search_log(spark, data_dir, "train"))


def search_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count, any-missing flag and percent present per column."""
    return null_profile(read_search_log(spark, data_dir, "train"))


def search_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of every numeric column."""
    train = read_search_log(spark, data_dir, "train")
    s = column_summary(train, numeric_columns(train))
    return s.select("column_name", "count", "mean", "std", "min", "q1", "median", "q3", "max")


def search_summary_by_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column summaries for all rows and for booked / unbooked rows, with NULL counts, in one pass."""
    train = read_search_log(spark, data_dir, "train")
    groups = F.array(F.lit("all"), F.col("booking_bool").cast("string"))
    return column_summary(train, numeric_columns(train), group=F.filter(groups, lambda g: g.isNotNull()))


def search_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns with pairwise deletion."""
    train = read_search_log(spark, data_dir, "train")
    return correlation_pairs(train, numeric_columns(train))


def booking_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns ranked by their correlation with booking, rows priced under 1000."""
    train = priced_rows(read_search_log(spark, data_dir, "train"))
    cols = [c for c in numeric_columns(train) if c != "booking_bool"]
    r = correlation_with(train, cols, "booking_bool")
    return rank_desc_nulls_last(r, "r", "column_name").select("column_name", "r", F.col("rank").cast("int"))


# --- SQL for the profiles, over the numeric columns of the declared training schema -------------

def _numeric_train_columns() -> list[str]:
    from pyspark.sql import types as T

    from sparkwright.sources.tables import SEARCH_LOG_TRAIN_SCHEMA

    return [f.name for f in SEARCH_LOG_TRAIN_SCHEMA.fields if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType))]


_NUM = _numeric_train_columns()
_AS_DOUBLE = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _NUM)

SEARCH_DESCRIBE_SQL = f"""
WITH d AS (SELECT {_AS_DOUBLE} FROM search_log_train),
v AS (FROM d UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
SELECT column_name, COUNT(value) AS count, AVG(value) AS mean,
       CASE WHEN COUNT(value) >= 2 THEN STDDEV_SAMP(value) END AS std, MIN(value) AS min,
       QUANTILE_CONT(value, 0.25) AS q1, QUANTILE_CONT(value, 0.5) AS median, QUANTILE_CONT(value, 0.75) AS q3,
       MAX(value) AS max
FROM v GROUP BY column_name
"""

SEARCH_SUMMARY_BY_BOOKING_SQL = f"""
WITH t AS (SELECT 'all' AS group_label, {_AS_DOUBLE} FROM search_log_train
           UNION ALL SELECT CAST(booking_bool AS VARCHAR), {_AS_DOUBLE} FROM search_log_train),
v AS (FROM t UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE group_label)))),
types AS (SELECT column_name, CASE data_type WHEN 'BIGINT' THEN 'long' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS column_type
          FROM (DESCRIBE search_log_train) d(column_name, data_type, a, b, c, e))
SELECT group_label, column_name, column_type, (COUNT(*) - COUNT(value))::BIGINT AS null_count, COUNT(value) AS count,
       AVG(value) AS mean, CASE WHEN COUNT(value) >= 2 THEN STDDEV_SAMP(value) END AS std, MIN(value) AS min,
       QUANTILE_CONT(value, 0.25) AS q1, QUANTILE_CONT(value, 0.5) AS median, QUANTILE_CONT(value, 0.75) AS q3,
       MAX(value) AS max
FROM v JOIN types USING (column_name) GROUP BY group_label, column_name, column_type
"""


def _pair_struct(a: str, b: str) -> str:
    return (f"{{'col_a': '{a}', 'col_b': '{b}', 'n': REGR_COUNT({b}, {a}), 'sxy': REGR_SXY({b}, {a}), "
            f"'sxx': REGR_SXX({b}, {a}), 'syy': REGR_SYY({b}, {a})}}")


SEARCH_CORRELATION_MATRIX_SQL = (
    "WITH p AS (SELECT UNNEST(["
    + ", ".join(_pair_struct(a, b) for a in _NUM for b in _NUM)
    + "]) AS s FROM (SELECT " + _AS_DOUBLE + " FROM search_log_train))\n"
    "SELECT s.col_a AS col_a, s.col_b AS col_b, s.n::BIGINT AS n,\n"
    "       CASE WHEN s.n >= 2 AND s.sxx > 0 AND s.syy > 0 THEN s.sxy / SQRT(s.sxx * s.syy) END AS r FROM p"
)

BOOKING_CORRELATION_RANKING_SQL = (
    "WITH p AS (SELECT UNNEST(["
    + ", ".join(_pair_struct(c, "booking_bool") for c in _NUM if c != "booking_bool")
    + "]) AS s FROM (SELECT " + _AS_DOUBLE + " FROM search_log_train WHERE price_usd < 1000)),\n"
    "r AS (SELECT s.col_a AS column_name,\n"
    "       CASE WHEN s.n >= 2 AND s.sxx > 0 AND s.syy > 0 THEN s.sxy / SQRT(s.sxx * s.syy) END AS r FROM p)\n"
    "SELECT column_name, r, ROW_NUMBER() OVER (ORDER BY r DESC NULLS LAST, column_name)::INTEGER AS rank FROM r"
)

SEARCH_NULL_PROFILE_SQL = """
WITH d AS (SELECT COLUMNS(*)::VARCHAR FROM search_log_train),
v AS (FROM d UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
SELECT column_name, (COUNT(*) - COUNT(value))::BIGINT AS null_count, COUNT(*) > COUNT(value) AS has_null,
       100.0 * (1 - (COUNT(*) - COUNT(value)) / COUNT(*)) AS percent_present
FROM v GROUP BY column_name
"""

SEARCH_TABLE_INFO_SQL = """
WITH d AS (SELECT COLUMNS(*)::VARCHAR FROM search_log_train),
v AS (FROM d UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
c AS (SELECT column_name, COUNT(value) AS non_null, COUNT(*) AS row_count FROM v GROUP BY column_name),
t AS (SELECT column_name, column_index::INTEGER AS ordinal,
             CASE data_type WHEN 'BIGINT' THEN 'long' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS column_type
      FROM duckdb_columns() WHERE table_name = 'search_log_train')
SELECT ordinal, column_name, column_type, non_null, row_count FROM t JOIN c USING (column_name)
"""


def search_log_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploratory report on the training log as (section, item, value) rows.

    Sections: size (rows, searches, hotels, hotels under the price cap, bookings and clicks),
    bookings_per_search (searches per booking count), review_score (consistency and wholly
    missing scores), undersampling (rows and searches kept by keeping booked searches only),
    booking_correlation (the five columns most correlated with booking) and
    booked_by_visitor_country (the five largest origins of bookings).
    """
    train = read_search_log(spark, data_dir, "train")
    size = train.agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("srch_id").alias("searches"),
        F.countDistinct("prop_id").alias("hotels"),
        F.countDistinct(F.when(F.col("price_usd") < PRICE_CAP, F.col("prop_id"))).alias("hotels_under_price_cap"),
        F.sum("booking_bool").alias("bookings"), F.sum("click_bool").alias("clicks"),
    )
    parts = [size.select(F.lit("size").alias("section"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value"))
        for c in ("rows", "searches", "hotels", "hotels_under_price_cap", "bookings", "clicks")])))]
    per = bookings_per_search_check(spark, data_dir)
    parts.append(per.select(F.lit("bookings_per_search").alias("section"), F.col("bookings").cast("string").alias("item"),
                            F.col("n_searches").cast("double").alias("value")))
    rs = review_score_consistency(spark, data_dir)
    parts.append(rs.select(F.lit("review_score").alias("section"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value"))
        for c in ("rows", "mismatch_rows", "hotels", "hotels_all_null_review", "hotels_all_null_location2")]))))
    kept = booked_searches_only(spark, data_dir).agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("srch_id").alias("searches"))
    parts.append(kept.select(F.lit("undersampling").alias("section"), F.inline(F.array(
        F.struct(F.lit("rows").alias("item"), F.col("rows").cast("double").alias("value")),
        F.struct(F.lit("searches").alias("item"), F.col("searches").cast("double").alias("value"))))))
    corr = booking_correlation_ranking(spark, data_dir)
    parts.append(corr.select(F.lit("booking_correlation").alias("section"), F.col("column_name").alias("item"), F.col("r").alias("value")))
    origins = booking_country_counts(spark, data_dir).where(F.col("view") == "booked_by_visitor_country")
    parts.append(origins.select(F.lit("booked_by_visitor_country").alias("section"), F.col("country_id").cast("string").alias("item"),
                            F.col("n").cast("double").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
