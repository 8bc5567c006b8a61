"""Survey cleaning and reports: SQL comparisons and hand-worked cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkwright.functions.parsing import bedtime_hour, parse_decimal, parse_dotted_date, age_in_years
from sparkwright.plans import survey as sv
from tests.sqlcheck import rows_equal

CASES = [
    (sv.survey_bedtime_hour, sv.SURVEY_BEDTIME_HOUR_SQL),
    (sv.survey_birthday_age, sv.SURVEY_BIRTHDAY_AGE_SQL),
    (sv.survey_stress_bands, sv.SURVEY_STRESS_BANDS_SQL),
    (sv.survey_random_number_tail, sv.SURVEY_RANDOM_NUMBER_TAIL_SQL),
    (sv.survey_answer_codes, sv.SURVEY_ANSWER_CODES_SQL),
    (sv.survey_label_codes, sv.SURVEY_LABEL_CODES_SQL),
    (sv.survey_good_day_stack, sv.SURVEY_GOOD_DAY_STACK_SQL),
    (sv.survey_crosstabs, sv.SURVEY_CROSSTABS_SQL),
    (sv.survey_cardinality_profile, sv.SURVEY_CARDINALITY_PROFILE_SQL),
    (sv.survey_stress_box_stats, sv.SURVEY_STRESS_BOX_STATS_SQL),
    (sv.survey_bedtime_histogram, sv.SURVEY_BEDTIME_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, fn, sql):
    rows_equal(fn(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, fn, sql):
    rows_equal(fn(spark, f"{data_root}/odd"), f"{data_root}/odd", sql)


def test_hand_worked_fields(spark):
    # Made-up answers covering each parsing rule.
    df = spark.createDataFrame(
        [("23:30", "03.04.1995", " 12 "), ("1:05", "12.25.1995", "1e2"), ("at 9:00", "1995.12.25", "x"),
         ("11pm", "soon", "-"), ("ab:00", "31.02.1995", "-3.5")],
        "bed string, bday string, num string",
    )
    rows = df.select(
        bedtime_hour("bed").alias("h"), parse_dotted_date("bday").alias("d"), parse_decimal("num").alias("n")
    ).collect()
    assert [r["h"] for r in rows] == [23, 1, 9, 0, 0]
    assert [r["d"] for r in rows] == [dt.date(1995, 4, 3), dt.date(1995, 12, 25), dt.date(1995, 12, 25), None, None]
    assert [r["n"] for r in rows] == [12.0, 100.0, None, None, -3.5]


def test_age_on_birthday(spark):
    df = spark.createDataFrame([(dt.date(1995, 4, 9),)], "b date")
    assert df.select(age_in_years("b", dt.date(2020, 4, 8))).first()[0] == 24
    assert df.select(age_in_years("b", dt.date(2020, 4, 9))).first()[0] == 25


def test_model_features_sets(spark, sf_dir):
    out = sv.survey_model_features(spark, sf_dir)
    assert out.count() == spark.read.parquet(f"{sf_dir}/survey_responses.parquet").count()
    bad = out.where(F.col("in_classification_set") & ~F.col("in_regression_set")).count()
    assert bad == 0
    assert out.where("in_regression_set").count() > 0
