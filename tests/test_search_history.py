"""Popularity before each search and cleaning of the training log, against SQL and their laws."""

import pytest
from sparkwright.plans import search_features as sf
from tests.sqlcheck import rows_equal


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", [
    (sf.hotel_popularity_before_search, sf.HOTEL_POPULARITY_BEFORE_SEARCH_SQL),
    (sf.search_log_clean_job, sf.SEARCH_LOG_CLEAN_JOB_SQL),
], ids=["popularity", "clean"])
def test_matches_sql(spark, data_root, fn, sql, folder):
    rows_equal(fn(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_clean_job_writes_its_tables(spark, data_root, tmp_path):
    out = sf.search_log_clean_job(spark, f"{data_root}/odd", str(tmp_path / "job"))
    report = {r["item"]: r["n"] for r in spark.read.parquet(str(tmp_path / "job" / "report")).collect()}
    assert report["rows read"] == spark.read.parquet(f"{data_root}/odd/search_log_train.parquet").count()
    assert report["copies dropped"] == report["rows read"] - out.count()
    assert report["clean"] == spark.read.parquet(str(tmp_path / "job" / "clean")).count() == out.where("reason is null").count()
    assert spark.read.parquet(str(tmp_path / "job" / "set_aside")).count() == out.where("reason is not null").count()


def test_clean_job_stores_each_row_once(spark, small_dir, tmp_path):
    out = sf.search_log_clean_job(spark, small_dir, str(tmp_path / "job"))
    tables = [spark.read.parquet(str(folder)) for folder in (tmp_path / "job").iterdir()]
    assert sum(t.count() for t in tables if "price_usd" in t.columns) == out.count()
