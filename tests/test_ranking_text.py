"""Ranking text: number formatting, line content and an exact round trip."""

import numpy as np

from sparkwright.plans import ranking_text as rt
from sparkwright.plans.search_features import HOTEL_FEATURES


def test_round_trip(spark, sf_dir):
    exported = rt.ranking_libsvm_export(spark, sf_dir)
    back = rt.ranking_libsvm_read(spark, sf_dir)
    train = spark.read.parquet(f"{sf_dir}/search_log_train.parquet")
    assert exported.count() == back.count() == train.count()
    ex = {r["line_no"]: r for r in exported.collect()}
    for r in back.collect():
        e = ex[r["line_no"]]
        assert r["qid"] == e["srch_id"]
        parts = e["line"].split(" ")
        assert float(parts[0]) == r["label"]
        dense = [0.0] * len(HOTEL_FEATURES)
        for p in parts[2:]:
            i, v = p.split(":")
            dense[int(i)] = float(v)
        assert np.allclose(r["features"], dense, rtol=0, atol=0)
    # Values come back to 16 significant digits; NULL reads as 0.
    src = train.orderBy("srch_id", "prop_id", "position").select("click_bool", *HOTEL_FEATURES).limit(200).collect()
    got = sorted(back.collect(), key=lambda r: r["line_no"])[:200]
    for s, g in zip(src, got):
        assert s["click_bool"] == g["label"]
        want = [0.0 if s[f] is None else s[f] for f in HOTEL_FEATURES]
        assert np.allclose(g["features"], want, rtol=1e-15)
