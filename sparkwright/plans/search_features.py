"""Feature tables and preparation steps over the hotel search logs."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.functions.hashing import unit_hash
from sparkwright.operators.features import (
    apply_standard_scaler,
    fit_indicator_levels,
    fit_standard_scaler,
    group_means,
    monthly_item_counts,
    rank_in_group,
)
from sparkwright.operators.ordering import with_running_total
from sparkwright.operators.profile import correlation_with
from sparkwright.operators.sampling import hot_deck_fill, sample_exact
from sparkwright.plans.search_reports import PRICE_CAP, priced_rows
from sparkwright.session import run_dir
from sparkwright.sources.tables import OUTCOME_COLUMNS, SEARCH_LOG_TRAIN_SCHEMA, read_search_log

log = logging.getLogger(__name__)

#: The seven numeric hotel features shared by group means, scaling and the ranking text export.
HOTEL_FEATURES = (
    "prop_review_score", "prop_location_score1", "prop_location_score2", "prop_log_historical_price",
    "price_usd", "srch_query_affinity_score", "orig_destination_distance",
)

#: Dense columns of the training log (no or few NULLs) used for PCA and outcome correlations.
DENSE_COLUMNS = (
    "srch_id", "site_id", "visitor_location_country_id", "prop_country_id", "prop_id", "prop_starrating",
    "prop_review_score", "prop_brand_bool", "prop_location_score1", "prop_log_historical_price", "position",
    "price_usd", "promotion_flag", "srch_destination_id", "srch_length_of_stay", "srch_booking_window",
    "srch_adults_count", "srch_children_count", "srch_room_count", "srch_saturday_night_bool", "random_bool",
)


SEARCH_PRICE_ORDER_SQL = """
SELECT srch_id, prop_id, price_usd,
       (ROW_NUMBER() OVER (PARTITION BY srch_id ORDER BY price_usd, prop_id) - 1)::INTEGER AS price_order
FROM (SELECT srch_id, prop_id, MIN(price_usd) AS price_usd FROM search_log_train GROUP BY srch_id, prop_id)
"""


def search_price_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based price rank of each hotel within its search (lowest price of a repeated pair)."""
    train = read_search_log(spark, data_dir, "train").select("srch_id", "prop_id", "price_usd")
    # One shuffle by search serves both the per-pair minimum and the per-search ranking window.
    pairs = train.repartition("srch_id").groupBy("srch_id", "prop_id").agg(F.min("price_usd").alias("price_usd"))
    ranked = rank_in_group(pairs, "srch_id", [F.col("price_usd").asc(), F.col("prop_id").asc()], "price_order", True)
    return ranked.select("srch_id", "prop_id", "price_usd", F.col("price_order").cast("int"))


SEARCH_GROUP_MEANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{kind}' AS group_kind, CAST({key} AS BIGINT) AS group_value, '{f}' AS feature, "
    f"COUNT({f}) AS n, AVG({f}) AS mean FROM search_log_train GROUP BY {key}"
    for kind, key in (("srch", "srch_id"), ("prop", "prop_id"), ("dest", "srch_destination_id"))
    for f in HOTEL_FEATURES
)


def search_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and non-NULL count of the seven hotel features per search, per hotel and per destination."""
    train = read_search_log(spark, data_dir, "train").select("srch_id", "prop_id", "srch_destination_id", *HOTEL_FEATURES)
    return group_means(
        train, {"srch": "srch_id", "prop": "prop_id", "dest": "srch_destination_id"}, HOTEL_FEATURES
    ).select("group_kind", "group_value", "feature", "n", "mean")


SEARCH_GROUP_ROW_RANGES_SQL = """
SELECT srch_id, size, (SUM(size) OVER (ORDER BY srch_id) - size)::BIGINT AS first_row,
       (SUM(size) OVER (ORDER BY srch_id) - 1)::BIGINT AS last_row
FROM (SELECT srch_id, COUNT(*) AS size FROM search_log_train GROUP BY srch_id)
"""


def search_group_row_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and first / last row number of each search with rows numbered in search-id order.

    Sizes come from a grouped count; the running total over searches uses the range-split
    helper, so no single task holds every search.
    """
    train = read_search_log(spark, data_dir, "train").select("srch_id")
    sizes = train.groupBy("srch_id").agg(F.count(F.lit(1)).alias("size"))
    ranged = with_running_total(sizes, ["srch_id"], weight=F.col("size"), out="first_row")
    return ranged.select(
        "srch_id", "size", F.col("first_row").cast("long"), (F.col("first_row") + F.col("size") - 1).cast("long").alias("last_row")
    )


def _z_sql(f: str) -> str:
    return (f"CASE WHEN s.s_{f} = 0 THEN l.{f} - s.m_{f} ELSE (l.{f} - s.m_{f}) / s.s_{f} END AS z_{f}")


SEARCH_FEATURE_SCALING_SQL = (
    "WITH s AS (SELECT " + ", ".join(f"AVG({f}) AS m_{f}, STDDEV_POP({f}) AS s_{f}" for f in HOTEL_FEATURES)
    + " FROM search_log_train),\n"
    "l AS (SELECT 'train' AS split, srch_id, prop_id, " + ", ".join(HOTEL_FEATURES) + " FROM search_log_train\n"
    "      UNION ALL SELECT 'test', srch_id, prop_id, " + ", ".join(HOTEL_FEATURES) + " FROM search_log_test)\n"
    "SELECT l.split, l.srch_id, l.prop_id, " + ", ".join(_z_sql(f) for f in HOTEL_FEATURES) + " FROM l, s"
)


def search_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the seven hotel features on both logs, fitted on the training log."""
    train = read_search_log(spark, data_dir, "train")
    test = read_search_log(spark, data_dir, "test")
    params = fit_standard_scaler(train.select(*HOTEL_FEATURES), HOTEL_FEATURES)
    parts = []
    for split, df in (("train", train), ("test", test)):
        parts.append(df.select(F.lit(split).alias("split"), "srch_id", "prop_id", *apply_standard_scaler(df, params)))
    return parts[0].unionByName(parts[1])


SEARCH_INDICATOR_LEVELS_SQL = """
WITH r AS (SELECT * FROM search_log_train WHERE price_usd < 1000),
lv AS (SELECT DISTINCT 'prop_starrating' AS source_column, prop_starrating::DOUBLE AS level,
              'prop_starrating_' || prop_starrating::VARCHAR AS indicator FROM r WHERE prop_starrating IS NOT NULL
       UNION ALL
       SELECT DISTINCT 'prop_review_score', prop_review_score, 'prop_review_score_' || printf('%.1f', prop_review_score)
       FROM r WHERE prop_review_score IS NOT NULL),
n AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY source_column ORDER BY level) AS i FROM lv)
SELECT source_column, level, (i - 1)::INTEGER AS level_index, indicator FROM n WHERE i > 1
"""


def search_indicator_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator levels for star rating and review score, fitted on rows priced under 1000."""
    train = priced_rows(read_search_log(spark, data_dir, "train").select("price_usd", "prop_starrating", "prop_review_score"))
    return fit_indicator_levels(train, ["prop_starrating", "prop_review_score"])


HOTEL_MONTHLY_COUNTS_JOB_SQL = """
WITH t AS (SELECT 'train' AS split, srch_id, prop_id, date_time FROM search_log_train
           UNION ALL SELECT 'test', srch_id, prop_id, date_time FROM search_log_test)
SELECT split, srch_id, prop_id, year(date_time)::INTEGER AS year, month(date_time)::INTEGER AS month,
       COUNT(*) OVER (PARTITION BY split, prop_id, month(date_time)) AS monthly_count
FROM t
"""


def hotel_monthly_counts_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Attach to every row of each log the rows of that log for the same hotel and calendar month.

    Both logs are written with the count attached (Parquet, partitioned by split) and the
    written table is returned.
    """
    out_dir = out_dir or run_dir(spark, "hotel_monthly_counts")
    for split in ("train", "test"):
        log_df = read_search_log(spark, data_dir, split).select("srch_id", "prop_id", "date_time")
        counted = monthly_item_counts(log_df, "prop_id", "date_time")
        counted.select(
            F.lit(split).alias("split"), "srch_id", "prop_id", F.col("year").cast("int"), F.col("month").cast("int"),
            "monthly_count",
        ).write.mode("overwrite").parquet(os.path.join(out_dir, f"split={split}"))
    written = spark.read.parquet(out_dir)
    return written.select("split", "srch_id", "prop_id", "year", "month", "monthly_count")


HOTEL_POPULARITY_BEFORE_SEARCH_SQL = """
WITH l AS (SELECT 'train' AS split, srch_id, prop_id, date_time FROM search_log_train
           UNION ALL SELECT 'test', srch_id, prop_id, date_time FROM search_log_test),
h AS (SELECT prop_id, date_time, booking_bool FROM search_log_train WHERE price_usd < 1000),
m AS (SELECT d.prop_id, d.date_time, COUNT(h.prop_id) AS n, COALESCE(SUM(h.booking_bool), 0)::BIGINT AS b
      FROM (SELECT DISTINCT prop_id, date_time FROM l) d LEFT JOIN h ON h.prop_id = d.prop_id AND h.date_time < d.date_time GROUP BY ALL)
SELECT split, srch_id, prop_id, date_time, n AS prior_impressions, b AS prior_bookings,
       CASE WHEN n > 0 THEN b / n END AS prior_booking_rate
FROM l JOIN m USING (prop_id, date_time)
"""


def hotel_popularity_before_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row of both logs with its hotel's impressions and bookings at strictly earlier moments.

    The history is the training log's rows priced under 1000. Rows are first summed per hotel and moment; totals run
    over the moments of one day and over a hotel's days, so no task holds all rows of a popular hotel.
    """
    columns = ["srch_id", "prop_id", "date_time"]
    train = read_search_log(spark, data_dir, "train")
    test = read_search_log(spark, data_dir, "test").select(F.lit("test").alias("split"), *columns)
    counts = F.when(F.col("price_usd") < PRICE_CAP, F.lit(1)).otherwise(F.lit(0))
    history = train.select("prop_id", "date_time", counts.alias("n"), (counts * F.coalesce("booking_bool", F.lit(0))).alias("b"))
    shown = history.unionByName(test.select("prop_id", "date_time", F.lit(0).alias("n"), F.lit(0).alias("b")))
    moments = shown.groupBy("prop_id", "date_time").agg(F.sum("n").alias("n"), F.sum("b").alias("b"))
    moments = moments.withColumn("day", F.to_date("date_time"))
    days = moments.groupBy("prop_id", "day").agg(F.sum("n").alias("n"), F.sum("b").alias("b"))

    def before(name: str, window) -> "F.Column":
        return F.coalesce(F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    by_day = Window.partitionBy("prop_id").orderBy("day")
    in_day = Window.partitionBy("prop_id", "day").orderBy("date_time")
    days = days.select("prop_id", "day", before("n", by_day).alias("days_n"), before("b", by_day).alias("days_b"))
    prior = moments.select("prop_id", "day", "date_time", before("n", in_day).alias("n"), before("b", in_day).alias("b")).join(
        days, ["prop_id", "day"]).select("prop_id", "date_time", (F.col("days_n") + F.col("n")).alias("prior_impressions"),
                                         (F.col("days_b") + F.col("b")).alias("prior_bookings"))
    rows = train.select(F.lit("train").alias("split"), *columns).unionByName(test)
    return rows.join(prior, ["prop_id", "date_time"]).select(
        "split", *columns, "prior_impressions", "prior_bookings",
        F.try_divide("prior_bookings", "prior_impressions").alias("prior_booking_rate"))


SEARCH_LOG_CLEAN_JOB_SQL = """
WITH d AS (SELECT *, COUNT(*) AS copies FROM search_log_train GROUP BY ALL),
s AS (SELECT srch_id FROM d WHERE booking_bool = 1 GROUP BY srch_id HAVING COUNT(*) > 1)
SELECT *, CASE WHEN srch_id IN (FROM s) THEN 'several bookings' WHEN price_usd < 1000 THEN NULL ELSE 'price' END AS reason FROM d
"""


def search_log_clean_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge re-delivered rows of the training log, and set aside price outliers and searches with several bookings.

    Writes the tables clean, set_aside (with the reason of each row), several_bookings (the ids of such searches) and
    report (rows read, copies dropped, clean rows and rows per reason) below ``out_dir``. Returns the rows of the first
    two; clean rows have no reason.
    """
    out_dir = out_dir or run_dir(spark, "search_log_clean")
    train = read_search_log(spark, data_dir, "train")
    paths = {name: os.path.join(out_dir, name) for name in ("clean", "set_aside", "report")}

    def merged(rows: DataFrame) -> DataFrame:
        """Equal rows as one with their number. Copies share their search, so dealing rows out by search is enough."""
        return rows.repartition("srch_id").groupBy(*train.columns).agg(F.count(F.lit(1)).alias("copies"))

    several = merged(train.where("booking_bool = 1")).groupBy("srch_id").count().where("count > 1").select("srch_id", F.lit(True).alias("several"))
    several.write.parquet(os.path.join(out_dir, "several_bookings"))  # a small table, whose size the joins below can tell
    several = spark.read.parquet(os.path.join(out_dir, "several_bookings"))
    cheap = F.coalesce(F.col("price_usd") < PRICE_CAP, F.lit(False))
    merged(train.where(cheap).join(several, "srch_id", "left_anti").select(*train.columns)).write.parquet(paths["clean"])
    aside = merged(train.join(several, "srch_id", "left").where(F.col("several") | ~cheap).select(*train.columns))
    aside = aside.join(several, "srch_id", "left").select(*aside.columns, F.when(F.col("several"), "several bookings").otherwise("price").alias("reason"))
    aside.write.parquet(paths["set_aside"])
    clean, aside = spark.read.parquet(paths["clean"]), spark.read.parquet(paths["set_aside"])
    out = clean.withColumn("reason", F.lit(None).cast("string")).unionByName(aside)
    per_reason = {r["reason"]: r for r in out.groupBy("reason").agg(F.count(F.lit(1)).alias("n"), F.sum("copies").alias("copies")).collect()}
    read = sum(r["copies"] for r in per_reason.values())
    report = [("rows read", read), ("copies dropped", read - sum(r["n"] for r in per_reason.values())),
              *[(f"set aside: {name}" if name else "clean", r["n"]) for name, r in per_reason.items()]]
    for item, n in report:
        log.info("search_log_clean_job: %s: %d", item, n)
    spark.createDataFrame(report, "item string, n long").coalesce(1).write.parquet(paths["report"])
    return out


def search_log_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load both raw logs with the declared schema into one table partitioned by ``split``.

    Test rows get NULL outcome columns, floating NaN becomes NULL, and nothing else changes.
    Rows read and written per split are logged and checked.
    """
    out_dir = out_dir or run_dir(spark, "search_log_ingest")
    columns = [f.name for f in SEARCH_LOG_TRAIN_SCHEMA.fields]
    frames = []
    read_counts = {}
    for split in ("train", "test"):
        df = read_search_log(spark, data_dir, split)
        for c in OUTCOME_COLUMNS:
            if c not in df.columns:
                df = df.withColumn(c, F.lit(None).cast(SEARCH_LOG_TRAIN_SCHEMA[c].dataType))
        cleaned = [
            (F.when(~F.isnan(F.col(c)), F.col(c)) if isinstance(SEARCH_LOG_TRAIN_SCHEMA[c].dataType, T.DoubleType) else F.col(c)).alias(c)
            for c in columns
        ]
        frames.append(df.select(F.lit(split).alias("split"), *cleaned))
        read_counts[split] = df.count()
    combined = frames[0].unionByName(frames[1])
    combined.write.mode("overwrite").partitionBy("split").parquet(out_dir)
    table = spark.read.parquet(out_dir).select("split", *columns)
    written = {r["split"]: r["n"] for r in table.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    for split, n in read_counts.items():
        log.info("search_log_ingest %s: read %d rows, wrote %d rows", split, n, written.get(split, 0))
        if written.get(split, 0) != n:
            raise RuntimeError(f"{split}: read {n} rows but wrote {written.get(split, 0)}")
    return table


PRICE_QUANTILES_ACCURACY = 10000


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quartiles per destination (rank error about 1 / 10,000 of the group)."""
    train = read_search_log(spark, data_dir, "train").select("srch_destination_id", "price_usd")
    q = F.percentile_approx("price_usd", [0.25, 0.5, 0.75], PRICE_QUANTILES_ACCURACY)
    return train.groupBy("srch_destination_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "srch_destination_id", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


def hotel_distinct_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct hotels per destination and overall (NULL destination row)."""
    cols = ["srch_destination_id", "prop_id"]
    both = read_search_log(spark, data_dir, "train").select(*cols).unionByName(
        read_search_log(spark, data_dir, "test").select(*cols)
    )
    per = both.groupBy("srch_destination_id").agg(F.approx_count_distinct("prop_id", rsd).alias("distinct_hotels"))
    total = both.agg(F.approx_count_distinct("prop_id", rsd).alias("distinct_hotels")).select(
        F.lit(None).cast("int").alias("srch_destination_id"), "distinct_hotels"
    )
    return per.unionByName(total).select("srch_destination_id", F.col("distinct_hotels").cast("long"))


SAMPLE_COLUMNS = ("srch_id", "prop_id", "click_bool", "booking_bool", "price_usd", "prop_review_score",
                  "prop_starrating", "position", "prop_location_score2")


def search_sample_rows(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 0) -> DataFrame:
    """Exactly min(n, rows) training rows without replacement, reproducible under any partitioning."""
    train = read_search_log(spark, data_dir, "train")
    return sample_exact(train, n, seed).select(*SAMPLE_COLUMNS)


def review_score_hot_deck(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Fill missing review scores with seeded draws from the observed scores."""
    train = read_search_log(spark, data_dir, "train")
    filled = hot_deck_fill(train, "prop_review_score", seed)
    return filled.select("srch_id", "prop_id", "was_null", "prop_review_score")


OUTCOME_LABEL_CORRELATIONS_SQL = (
    "WITH m AS (SELECT AVG(prop_review_score) AS m FROM search_log_train),\n"
    "t AS (SELECT CASE WHEN click_bool = 1 AND booking_bool = 1 THEN 1 WHEN click_bool + booking_bool = 1 THEN -1 ELSE 0 END AS outcome, "
    + ", ".join("COALESCE(prop_review_score, m.m) AS prop_review_score" if c == "prop_review_score" else f"CAST({c} AS DOUBLE) AS {c}" for c in DENSE_COLUMNS)
    + " FROM search_log_train, m),\n"
    "p AS (SELECT UNNEST(["
    + ", ".join(f"{{'c': '{c}', 'n': REGR_COUNT(outcome, {c}), 'sxy': REGR_SXY(outcome, {c}), 'sxx': REGR_SXX(outcome, {c}), 'syy': REGR_SYY(outcome, {c})}}" for c in DENSE_COLUMNS)
    + "]) AS s FROM t)\n"
    "SELECT s.c AS column_name, NULL::INTEGER AS outcome, s.n::BIGINT AS n_rows,\n"
    "       CASE WHEN s.n >= 2 AND s.sxx > 0 AND s.syy > 0 THEN s.sxy / SQRT(s.sxx * s.syy) END AS r FROM p\n"
    "UNION ALL SELECT NULL, outcome::INTEGER, COUNT(*), NULL FROM t GROUP BY outcome"
)


def outcome_column() -> "F.Column":
    """1 for clicked and booked, -1 for exactly one of them, else 0."""
    c, b = F.col("click_bool"), F.col("booking_bool")
    return F.when((c == 1) & (b == 1), 1).when((c == 1) | (b == 1), -1).otherwise(0)


def outcome_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the combined click/booking outcome with the dense columns, plus outcome counts."""
    train = read_search_log(spark, data_dir, "train")
    mean_review = train.agg(F.avg("prop_review_score")).first()[0]
    prepared = train.select(
        outcome_column().alias("outcome"),
        *[(F.coalesce(F.col(c), F.lit(mean_review)) if c == "prop_review_score" else F.col(c)).alias(c) for c in DENSE_COLUMNS],
    )
    corr = correlation_with(prepared, DENSE_COLUMNS, "outcome").select(
        "column_name", F.lit(None).cast("int").alias("outcome"), F.col("n").alias("n_rows"), "r"
    )
    counts = prepared.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(None).cast("string").alias("column_name"), F.col("outcome").cast("int"), "n_rows", F.lit(None).cast("double").alias("r")
    )
    return corr.unionByName(counts)


PAIR_GRID_COLUMNS = ("booking_bool", "price_usd", "prop_review_score", "prop_starrating", "position", "prop_location_score2")


def _bin_sql(c: str) -> str:
    return (f"CASE WHEN b.{c}_max = b.{c}_min THEN 0 ELSE LEAST(FLOOR((t.{c} - b.{c}_min) * 10 / (b.{c}_max - b.{c}_min)), 9) END")


SEARCH_PAIR_GRID_SQL = (
    "WITH b AS (SELECT " + ", ".join(f"MIN({c}) AS {c}_min, MAX({c}) AS {c}_max" for c in PAIR_GRID_COLUMNS) + " FROM search_log_train)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, ({_bin_sql(a)})::INTEGER AS bin_a, ({_bin_sql(b)})::INTEGER AS bin_b, COUNT(*) AS n "
        f"FROM search_log_train t, b WHERE t.{a} IS NOT NULL AND t.{b} IS NOT NULL GROUP BY 3, 4"
        for i, a in enumerate(sorted(PAIR_GRID_COLUMNS)) for b in sorted(PAIR_GRID_COLUMNS)[i + 1:]
    )
)


def search_pair_grid(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Two-dimensional binned counts for every pair of six columns, over all rows, in one scan."""
    cols = sorted(PAIR_GRID_COLUMNS)
    train = read_search_log(spark, data_dir, "train").select(*cols)
    ext = train.agg(*[F.min(c).alias(f"{c}_min") for c in cols], *[F.max(c).alias(f"{c}_max") for c in cols]).first()
    binned = {}
    for c in cols:
        lo, hi = ext[f"{c}_min"], ext[f"{c}_max"]
        if lo is None or hi == lo:
            binned[c] = F.when(F.col(c).isNotNull(), F.lit(0))
        else:
            # least() skips NULLs, so keep NULL values out of the last bin explicitly.
            binned[c] = F.when(F.col(c).isNotNull(), F.least(
                F.floor((F.col(c) - F.lit(lo)) * bins / F.lit(float(hi - lo))), F.lit(bins - 1)
            ).cast("int"))
    cells = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            cells.append(F.when(
                binned[a].isNotNull() & binned[b].isNotNull(),
                F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), binned[a].alias("bin_a"), binned[b].alias("bin_b")),
            ))
    exploded = train.select(F.explode(F.filter(F.array(*cells), lambda x: x.isNotNull())).alias("c"))
    return exploded.groupBy("c.col_a", "c.col_b", "c.bin_a", "c.bin_b").agg(F.count(F.lit(1)).alias("n"))
