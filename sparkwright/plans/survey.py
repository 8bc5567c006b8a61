"""Course-survey cleaning, encoding and reports.

Every answer arrives as text. The steps below read numbers, hours and dates, recode the
yes/no style answers, code categories in order of first appearance, and assemble the
numeric feature table the stress models use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.parsing import age_in_years, bedtime_hour, parse_decimal, parse_dotted_date
from sparkwright.operators.clean import exact_median, first_appearance_codes, replace_upper_tail
from sparkwright.operators.ordering import exact_quantiles
from sparkwright.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2026, 1, 1)

#: Recoding of the yes/no style answers (exact, case-sensitive; anything else is NULL).
ANSWER_CODES = {
    "took_ml": {"yes": 1, "no": 0, "unknown": 0},
    "took_ir": {"1": 1, "0": 0, "unknown": 0},
    "took_stats": {"mu": 1, "sigma": 0, "unknown": 0},
    "took_db": {"ja": 1, "nee": 0, "unknown": 0},
    "gender": {"female": 1, "male": 0, "unknown": 0},
    "stood_up": {"yes": 1, "no": 0, "unknown": 0},
}

STRESS_EDGES = (25.0, 50.0)

# Shared SQL fragments (DuckDB) for the statements below.
_NUM = r"CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim({x}) AS DOUBLE) END"


def read_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey with trailing spaces removed from the programme name."""
    df = read_table(spark, data_dir, "survey_responses")
    return df.withColumn("programme", F.rtrim("programme"))


def recode(col: str, mapping: dict[str, int]) -> Column:
    expr = None
    for k, v in mapping.items():
        cond = F.col(col) == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr.cast("int")


def _recode_sql(col: str, mapping: dict[str, int]) -> str:
    return "CASE " + " ".join(f"WHEN {col} = '{k}' THEN {v}" for k, v in mapping.items()) + " END::INTEGER"


# --- single fields ------------------------------------------------------------------------------

SURVEY_BEDTIME_HOUR_SQL = r"""
SELECT response_id, bedtime,
       CASE WHEN instr(bedtime, ':') > 0 THEN COALESCE(
         CASE WHEN regexp_full_match(trim(right(split_part(bedtime, ':', 1), 2)), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(right(split_part(bedtime, ':', 1), 2)) AS INTEGER) END, 0)
       ELSE 0 END AS hour
FROM survey_responses
"""


def survey_bedtime_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour read from the free-text bedtime answer, 0 when it cannot be read."""
    df = read_table(spark, data_dir, "survey_responses").select("response_id", "bedtime")
    return df.select("response_id", "bedtime", bedtime_hour("bedtime").alias("hour"))


_DATE_CTE = r"""
WITH t AS (SELECT response_id, birthday, trim(birthday) AS b FROM survey_responses),
p AS (SELECT *, regexp_full_match(b, '([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})') AS dm,
             regexp_full_match(b, '([0-9]{4})\.([0-9]{1,2})\.([0-9]{1,2})') AS ymd,
             regexp_extract(b, '^([0-9]+)\.([0-9]+)\.([0-9]+)$', 1) AS g1,
             regexp_extract(b, '^([0-9]+)\.([0-9]+)\.([0-9]+)$', 2) AS g2,
             regexp_extract(b, '^([0-9]+)\.([0-9]+)\.([0-9]+)$', 3) AS g3 FROM t),
d AS (SELECT response_id, birthday, COALESCE(
        CASE WHEN dm THEN TRY_CAST(g3 || '-' || lpad(g2, 2, '0') || '-' || lpad(g1, 2, '0') AS DATE) END,
        CASE WHEN dm THEN TRY_CAST(g3 || '-' || lpad(g1, 2, '0') || '-' || lpad(g2, 2, '0') AS DATE) END,
        CASE WHEN ymd THEN TRY_CAST(g1 || '-' || lpad(g2, 2, '0') || '-' || lpad(g3, 2, '0') AS DATE) END) AS birth_date
      FROM p),
a AS (SELECT *, (2026 - year(birth_date) - CASE WHEN 1 < month(birth_date) OR (1 = month(birth_date) AND 1 < day(birth_date))
                                            THEN 1 ELSE 0 END)::INTEGER AS age FROM d)
"""

SURVEY_BIRTHDAY_AGE_SQL = _DATE_CTE + "SELECT response_id, birthday, birth_date, age FROM a"


def survey_birthday_age(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Birth date from three dotted formats and whole-year age on ``as_of``."""
    df = read_table(spark, data_dir, "survey_responses").select("response_id", "birthday")
    born = df.withColumn("birth_date", parse_dotted_date("birthday"))
    return born.select("response_id", "birthday", "birth_date", age_in_years("birth_date", as_of).alias("age"))


def stress_value() -> Column:
    """Stress read as a number and kept only inside 0..100."""
    x = parse_decimal("stress")
    return F.when((x >= 0) & (x <= 100), x)


def stress_band(col: Column) -> Column:
    """0 up to 25, 1 up to 50, 2 above (right-closed)."""
    return F.when(col <= STRESS_EDGES[0], 0).when(col <= STRESS_EDGES[1], 1).when(col.isNotNull(), 2).cast("int")


_STRESS_CTE = (
    "WITH s AS (SELECT response_id, CASE WHEN v BETWEEN 0 AND 100 THEN v END AS stress FROM "
    "(SELECT response_id, " + _NUM.format(x="stress") + " AS v FROM survey_responses)),\n"
    "sm AS (SELECT QUANTILE_CONT(stress, 0.5) AS m FROM s),\n"
    "sb AS (SELECT response_id, stress, COALESCE(stress, m) AS stress_filled,\n"
    "       (CASE WHEN COALESCE(stress, m) <= 25 THEN 0 WHEN COALESCE(stress, m) <= 50 THEN 1\n"
    "             WHEN COALESCE(stress, m) IS NOT NULL THEN 2 END)::INTEGER AS stress_band FROM s, sm)\n"
)

SURVEY_STRESS_BANDS_SQL = _STRESS_CTE + "SELECT response_id, stress, stress_filled, stress_band FROM sb"


def stress_table(df: DataFrame) -> DataFrame:
    """(response_id, stress, stress_filled, stress_band) with the median fill."""
    s = df.select("response_id", stress_value().alias("stress"))
    m = exact_median(s, "stress")
    filled = F.coalesce(F.col("stress"), F.lit(m).cast("double"))
    return s.select("response_id", "stress", filled.alias("stress_filled"), stress_band(filled).alias("stress_band"))


def survey_stress_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid stress, its median fill and the three right-closed stress bands."""
    return stress_table(read_table(spark, data_dir, "survey_responses").select("response_id", "stress"))


SURVEY_RANDOM_NUMBER_TAIL_SQL = (
    "WITH x AS (SELECT response_id, " + _NUM.format(x="random_number") + " AS x FROM survey_responses),\n"
    "o AS (SELECT x, ROW_NUMBER() OVER (ORDER BY x) - 1 AS i, COUNT(*) OVER () AS m FROM x WHERE x IS NOT NULL),\n"
    "th AS (SELECT x AS t FROM o WHERE i = FLOOR(0.9 * m)),\n"
    "md AS (SELECT QUANTILE_CONT(x, 0.5) AS med FROM x)\n"
    "SELECT response_id, CASE WHEN x > t THEN med ELSE x END AS random_number, COALESCE(x > t, false) AS replaced\n"
    "FROM x LEFT JOIN th ON true, md"
)


def random_number_table(df: DataFrame) -> DataFrame:
    x = df.select("response_id", parse_decimal("random_number").alias("_x"))
    return replace_upper_tail(x, "_x", "random_number").select("response_id", "random_number", "replaced")


def survey_random_number_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-number answers with values above the 90 % order statistic replaced by the median."""
    return random_number_table(read_table(spark, data_dir, "survey_responses").select("response_id", "random_number"))


SURVEY_ANSWER_CODES_SQL = (
    "WITH r AS (SELECT response_id, "
    + ", ".join(f"{_recode_sql(c, m)} AS {c}" for c, m in ANSWER_CODES.items())
    + ", " + _NUM.format(x="neighbours") + " AS neighbours, "
    + "CASE WHEN trim(money) = '-' THEN 0.0 ELSE " + _NUM.format(x="money") + " END AS money0 FROM survey_responses),\n"
    "mm AS (SELECT ROUND_EVEN(QUANTILE_CONT(money0, 0.5), 0) AS m FROM r)\n"
    "SELECT response_id, took_ml, took_ir, took_stats, took_db, gender, stood_up, neighbours, COALESCE(money0, m) AS money FROM r, mm"
)


def answer_codes_table(df: DataFrame) -> DataFrame:
    money0 = F.when(F.trim("money") == "-", F.lit(0.0)).otherwise(parse_decimal("money"))
    coded = df.select(
        "response_id", *[recode(c, m).alias(c) for c, m in ANSWER_CODES.items()],
        parse_decimal("neighbours").alias("neighbours"), money0.alias("_money0"),
    )
    m = exact_median(coded, "_money0")
    fill = F.bround(F.lit(m).cast("double"), 0) if m is not None else F.lit(None).cast("double")
    return coded.withColumn("money", F.coalesce(F.col("_money0"), fill)).drop("_money0")


def survey_answer_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yes/no style answers as 0/1, numeric answers read, money filled with its rounded median."""
    return answer_codes_table(read_table(spark, data_dir, "survey_responses"))


# --- categorical codes, stacks and crosstabs -----------------------------------------------------

SURVEY_LABEL_CODES_SQL = r"""
WITH s AS (SELECT response_id, rtrim(programme) AS programme, chocolate, good_day_1, good_day_2 FROM survey_responses),
pc AS (SELECT v, (ROW_NUMBER() OVER (ORDER BY f) - 1)::INTEGER AS code FROM
       (SELECT programme AS v, MIN(response_id) AS f FROM s WHERE programme IS NOT NULL GROUP BY 1)),
cc AS (SELECT v, (ROW_NUMBER() OVER (ORDER BY f) - 1)::INTEGER AS code FROM
       (SELECT chocolate AS v, MIN(response_id) AS f FROM s WHERE chocolate IS NOT NULL GROUP BY 1)),
gc AS (SELECT v, (ROW_NUMBER() OVER (ORDER BY f) - 1)::INTEGER AS code FROM
       (SELECT v, MIN(k) AS f FROM (SELECT good_day_1 AS v, response_id AS k FROM s
                                    UNION ALL SELECT good_day_2, 1000000000000 + response_id FROM s) WHERE v IS NOT NULL GROUP BY 1))
SELECT s.response_id, pc.code AS programme_code, cc.code AS chocolate_code, g1.code AS good_day_1_code, g2.code AS good_day_2_code
FROM s LEFT JOIN pc ON s.programme = pc.v LEFT JOIN cc ON s.chocolate = cc.v
LEFT JOIN gc g1 ON s.good_day_1 = g1.v LEFT JOIN gc g2 ON s.good_day_2 = g2.v
"""


def label_codes_table(df: DataFrame) -> DataFrame:
    """Codes for programme, chocolate and both good-day answers (one shared good-day dictionary)."""
    prog = first_appearance_codes(df, ["programme"], "response_id")
    choc = first_appearance_codes(df, ["chocolate"], "response_id")
    good = first_appearance_codes(df, ["good_day_1", "good_day_2"], "response_id")
    out = df.select("response_id", "programme", "chocolate", "good_day_1", "good_day_2")
    for col, codes, name in (
        ("programme", prog, "programme_code"), ("chocolate", choc, "chocolate_code"),
        ("good_day_1", good, "good_day_1_code"), ("good_day_2", good, "good_day_2_code"),
    ):
        out = out.join(codes.withColumnRenamed("value", col).withColumnRenamed("code", name), col, "left")
    return out.select("response_id", "programme_code", "chocolate_code", "good_day_1_code", "good_day_2_code")


def survey_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based first-appearance codes for the categorical answers."""
    return label_codes_table(read_survey(spark, data_dir))


SURVEY_GOOD_DAY_STACK_SQL = """
SELECT response_id, 1 AS slot, gender, good_day_1 AS answer FROM survey_responses
UNION ALL SELECT response_id, 2, gender, good_day_2 FROM survey_responses
"""


def good_day_stack(df: DataFrame) -> DataFrame:
    return df.select(
        "response_id", "gender",
        F.inline(F.array(
            F.struct(F.lit(1).alias("slot"), F.col("good_day_1").alias("answer")),
            F.struct(F.lit(2).alias("slot"), F.col("good_day_2").alias("answer")),
        )),
    ).select("response_id", "slot", "gender", "answer")


def survey_good_day_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both good-day answers stacked into one column, the respondent's gender beside each."""
    return good_day_stack(read_table(spark, data_dir, "survey_responses"))


CROSSTAB_PAIRS = (
    ("programme", "gender"), ("gender", "took_ml"), ("gender", "took_ir"), ("gender", "took_stats"),
    ("gender", "took_db"), ("gender", "stood_up"), ("gender", "good_day"),
)

SURVEY_CROSSTABS_SQL = (
    "WITH s AS (SELECT rtrim(programme) AS programme, * EXCLUDE (programme) FROM survey_responses),\n"
    "g AS (SELECT gender, good_day_1 AS good_day FROM s UNION ALL SELECT gender, good_day_2 FROM s),\n"
    "obs AS (" + "\nUNION ALL ".join(
        f"SELECT '{a}' AS row_column, {a} AS row_value, '{b}' AS col_column, {b} AS col_value FROM {'g' if b == 'good_day' else 's'}"
        for a, b in CROSSTAB_PAIRS
    ) + "),\n"
    "cnt AS (SELECT row_column, row_value, col_column, col_value, COUNT(*) AS n FROM obs GROUP BY ALL),\n"
    "rv AS (SELECT row_column, col_column, row_value, SUM(n) AS row_total FROM cnt GROUP BY ALL),\n"
    "cv AS (SELECT DISTINCT row_column, col_column, col_value FROM cnt)\n"
    "SELECT rv.row_column, rv.row_value, rv.col_column, cv.col_value, COALESCE(cnt.n, 0) AS n, rv.row_total::BIGINT AS row_total\n"
    "FROM rv JOIN cv USING (row_column, col_column)\n"
    "LEFT JOIN cnt ON cnt.row_column = rv.row_column AND cnt.col_column = rv.col_column\n"
    " AND cnt.row_value IS NOT DISTINCT FROM rv.row_value AND cnt.col_value IS NOT DISTINCT FROM cv.col_value"
)


def survey_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled answer counts by gender and by programme, with row totals.

    Observations of all seven pairs are counted in one aggregate. The zero fill pairs each
    row value with each column value of the same pair; both sides are category lists.
    """
    df = read_survey(spark, data_dir)
    stacked = good_day_stack(df).withColumnRenamed("answer", "good_day")
    obs = None
    for a, b in CROSSTAB_PAIRS:
        src = stacked if b == "good_day" else df
        part = src.select(F.lit(a).alias("row_column"), F.col(a).alias("row_value"),
                          F.lit(b).alias("col_column"), F.col(b).alias("col_value"))
        obs = part if obs is None else obs.unionByName(part)
    keys = ["row_column", "col_column"]
    counts = obs.groupBy(*keys, "row_value", "col_value").agg(F.count(F.lit(1)).alias("n"))
    rows = counts.groupBy(*keys, "row_value").agg(F.sum("n").alias("row_total"))
    cols = counts.select(*keys, "col_value").distinct()
    grid = rows.join(cols, keys).alias("g")
    c = counts.alias("c")
    cond = (
        (F.col("g.row_column") == F.col("c.row_column")) & (F.col("g.col_column") == F.col("c.col_column"))
        & F.col("g.row_value").eqNullSafe(F.col("c.row_value")) & F.col("g.col_value").eqNullSafe(F.col("c.col_value"))
    )
    joined = grid.join(c, cond, "left")
    return joined.select(
        F.col("g.row_column").alias("row_column"), F.col("g.row_value").alias("row_value"),
        F.col("g.col_column").alias("col_column"), F.col("g.col_value").alias("col_value"),
        F.coalesce(F.col("c.n"), F.lit(0)).cast("long").alias("n"), F.col("g.row_total").cast("long").alias("row_total"),
    )


SURVEY_CARDINALITY_PROFILE_SQL = """
WITH s AS (SELECT response_id, rtrim(programme) AS programme, * EXCLUDE (response_id, programme) FROM survey_responses),
v AS (FROM s UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE response_id)))),
d AS (SELECT column_name, value, MIN(response_id) AS f FROM v GROUP BY column_name, value)
SELECT column_name, COUNT(*) AS n_distinct,
       CASE WHEN COUNT(*) < 6 THEN LIST(value ORDER BY f) END AS distinct_values
FROM d GROUP BY column_name
"""


def survey_cardinality_profile(spark: SparkSession, data_dir: str, list_below: int = 6) -> DataFrame:
    """Distinct values per column (NULL counted as a value), listed in first-appearance order when few."""
    df = read_survey(spark, data_dir)
    cols = [c for c in df.columns if c != "response_id"]
    long = df.select("response_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])))
    distinct = long.groupBy("column_name", "value").agg(F.min("response_id").alias("f"))
    counts = distinct.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    small = counts.where(F.col("n_distinct") < list_below).select("column_name")
    # Only columns with fewer than list_below distinct values are gathered into a list.
    listed = distinct.join(small, "column_name", "left_semi").groupBy("column_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("f", "value"))), lambda s: s["value"]).alias("distinct_values")
    )
    return counts.join(listed, "column_name", "left").select("column_name", "n_distinct", "distinct_values")


SURVEY_STRESS_BOX_STATS_SQL = (
    "WITH s AS (SELECT gender, CASE WHEN v BETWEEN 0 AND 100 THEN v END AS x FROM "
    "(SELECT gender, " + _NUM.format(x="stress") + " AS v FROM survey_responses)),\n"
    "q AS (SELECT gender, COUNT(x) AS n, QUANTILE_CONT(x, 0.25) AS q1, QUANTILE_CONT(x, 0.5) AS median,\n"
    "      QUANTILE_CONT(x, 0.75) AS q3 FROM s WHERE x IS NOT NULL GROUP BY gender),\n"
    "w AS (SELECT q.gender, n, q1, median, q3, q3 - q1 AS iqr,\n"
    "      MIN(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,\n"
    "      MAX(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker\n"
    "      FROM q JOIN s ON s.gender IS NOT DISTINCT FROM q.gender WHERE x IS NOT NULL GROUP BY ALL)\n"
    "SELECT w.gender, n, q1, median, q3, iqr, lower_whisker, upper_whisker,\n"
    "  (SELECT COUNT(*) FROM s WHERE s.gender IS NOT DISTINCT FROM w.gender AND (x < lower_whisker OR x > upper_whisker)) AS n_outliers\n"
    "FROM w"
)


def survey_stress_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers at 1.5 IQR and outlier counts of valid stress per gender answer."""
    df = read_table(spark, data_dir, "survey_responses").select("gender", "stress")
    s = df.select(F.col("gender").isNull().alias("_gnull"), F.coalesce("gender", F.lit("")).alias("_g"),
                  stress_value().alias("x")).where(F.col("x").isNotNull())
    keys = ["_gnull", "_g"]
    q = exact_quantiles(s, "x", [0.25, 0.5, 0.75], keys, ["q1", "median", "q3"]).withColumn("iqr", F.col("q3") - F.col("q1"))
    j = s.join(q, keys)
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    w = j.groupBy(*keys).agg(
        F.min(F.when(F.col("x") >= lo_fence, F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= hi_fence, F.col("x"))).alias("upper_whisker"),
    )
    j2 = j.join(w, keys)
    out = j2.groupBy(*keys, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker").agg(
        F.count_if((F.col("x") < F.col("lower_whisker")) | (F.col("x") > F.col("upper_whisker"))).alias("n_outliers")
    )
    return out.select(
        F.when(~F.col("_gnull"), F.col("_g")).alias("gender"), "n", "q1", "median", "q3", "iqr",
        "lower_whisker", "upper_whisker", "n_outliers",
    )


SURVEY_BEDTIME_HISTOGRAM_SQL = (
    "WITH h AS (" + SURVEY_BEDTIME_HOUR_SQL + "),\n"
    "c AS (SELECT hour, COUNT(*) AS n FROM h WHERE hour BETWEEN 0 AND 23 GROUP BY hour),\n"
    "t AS (SELECT SUM(n) AS total FROM c)\n"
    "SELECT r.range::INTEGER AS hour, COALESCE(c.n, 0) AS n, CASE WHEN total > 0 THEN COALESCE(c.n, 0) / total ELSE 0 END AS share\n"
    "FROM range(24) r LEFT JOIN c ON c.hour = r.range, t"
)


def survey_bedtime_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of respondents per bedtime hour 0..23 (all 24 bins present)."""
    df = read_table(spark, data_dir, "survey_responses").select("bedtime")
    hours = df.select(bedtime_hour("bedtime").alias("hour")).where(F.col("hour").between(0, 23))
    counts = hours.groupBy("hour").agg(F.count(F.lit(1)).alias("n"))
    bins = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    joined = bins.join(counts, "hour", "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    from pyspark.sql import Window

    total = F.sum("n").over(Window.partitionBy(F.lit(0)))  # 24 rows
    return joined.select("hour", "n", F.coalesce(F.try_divide(F.col("n"), total), F.lit(0.0)).alias("share"))


# --- the model feature table ----------------------------------------------------------------------

REGRESSION_FEATURES = ("took_ml", "took_ir", "took_stats", "took_db", "gender", "age", "neighbours", "stood_up",
                       "money", "random_number", "bedtime_hour")
CODE_FEATURES = ("programme_code", "chocolate_code", "good_day_1_code", "good_day_2_code")


def model_features(df: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The numeric feature table for the stress models, with the rows each model may use.

    The fill statistics (medians of stress, money, age and the random number, and the count
    of random numbers) come from one keyed exact-quantile pass over a long table.
    """
    from sparkwright.operators.clean import order_statistic

    money0 = F.when(F.trim("money") == "-", F.lit(0.0)).otherwise(parse_decimal("money"))
    base = df.select(
        "response_id", stress_value().alias("_stress"), money0.alias("_money0"),
        age_in_years(parse_dotted_date("birthday"), as_of).cast("double").alias("_age"),
        parse_decimal("random_number").alias("_rnd"), bedtime_hour("bedtime").alias("bedtime_hour"),
        *[recode(c, m).alias(c) for c, m in ANSWER_CODES.items()], parse_decimal("neighbours").alias("neighbours"),
    ).cache()
    long = base.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("name"), F.col(col).alias("value"))
        for name, col in (("stress", "_stress"), ("money", "_money0"), ("age", "_age"), ("random", "_rnd"))
    ])))
    fits = {r["name"]: r for r in exact_quantiles(long, "value", [0.5], ["name"], ["median"]).collect()}

    def med(name):
        return fits[name]["median"] if name in fits else None

    def lit(v):
        return F.lit(v).cast("double")

    stress_filled = F.coalesce(F.col("_stress"), lit(med("stress")))
    money_fill = F.bround(lit(med("money")), 0)
    age_fill = F.bround(lit(med("age")), 0)
    m = fits["random"]["n"] if "random" in fits else 0
    threshold = order_statistic(base, "_rnd", int(0.9 * m)) if m else None
    rnd = F.when(F.col("_rnd") > lit(threshold), lit(med("random"))).otherwise(F.col("_rnd"))
    codes = label_codes_table(df)
    out = base.select(
        "response_id", stress_filled.alias("stress"), stress_band(stress_filled).alias("stress_band"),
        *ANSWER_CODES.keys(), "neighbours", F.coalesce("_money0", money_fill).alias("money"),
        F.coalesce("_age", age_fill).alias("age"), rnd.alias("random_number"), "bedtime_hour",
    ).join(codes, "response_id")
    reg_ok = F.col("stress").isNotNull()
    for c in REGRESSION_FEATURES:
        reg_ok = reg_ok & F.col(c).isNotNull()
    cls_ok = reg_ok
    for c in CODE_FEATURES:
        cls_ok = cls_ok & F.col(c).isNotNull()
    return out.select(
        "response_id", "stress", "stress_band", "took_ml", "took_ir", "took_stats", "took_db", "gender", "age",
        "neighbours", "stood_up", "money", "random_number", "bedtime_hour", *CODE_FEATURES,
        reg_ok.alias("in_regression_set"), cls_ok.alias("in_classification_set"),
    )


def survey_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assembled survey features for the stress models."""
    return model_features(read_survey(spark, data_dir))
