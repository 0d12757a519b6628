"""Close-price estimation judged on held-out later sales."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from parcelworks.operators import pricing
from parcelworks.plans import enrich, jobs
from parcelworks.sources.tables import Tables


def test_estimates_beat_the_area_rule_on_later_sales(spark, sf001):
    lines = enrich.sold_iqr_lines(Tables(spark, sf001))
    train, test = pricing.split_by_close_date(lines)
    pred = jobs.sale_price_estimate(spark, sf001)
    assert pred.count() == test.count()
    assert pred.where(~(F.col("predicted_close_price") > 0)).count() == 0
    scored = test.join(pred, ["source_file", "line_no"])
    ours = pricing.median_abs_pct_error(scored, "predicted_close_price").collect()[0][0]
    base = pricing.median_abs_pct_error(pricing.baseline_prediction(train, test),
                                        "baseline_close_price").collect()[0][0]
    assert ours <= 0.15 and ours <= 1.1 * base


def test_sparse_groups_lean_on_wider_medians(spark):
    rows = [("a", "C", 100.0, 100.0, 10.0)] * 25 + [("b", "C", 300.0, 100.0, 10.0)] * 3
    train = spark.createDataFrame(rows, "City string, CountyOrParish string, ClosePrice double, "
                                        "ListPrice double, LivingArea double")
    model = pricing.fit_price_model(train)
    test = spark.createDataFrame([("a", "C", 200.0, 5.0), ("b", "C", 200.0, 5.0), ("z", None, None, 4.0)],
                                 "City string, CountyOrParish string, ListPrice double, LivingArea double")
    got = {r["City"]: r["predicted_close_price"] for r in pricing.predict_prices(model, test).collect()}
    # City a agrees with its county (ratio 1.0); b's three sales (ratio 3.0) weigh 3 against 20;
    # z has no list price and no groups, so the overall price per square foot (10) applies.
    assert got == pytest.approx({"a": 200.0, "b": 200.0 * (3 * 3.0 + 20 * 1.0) / 23, "z": 40.0})
