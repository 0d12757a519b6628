"""Rules of the cleaning, feature, flag and report steps on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parcelworks.functions.expr import dom_bucket, exact_mean, month_key, numeric_text, rnd, strict_date
from parcelworks.operators import clean, outliers, quality, reports

D = dt.date


def test_round_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (2.675,), (-0.125,), (None,)], "x double")
    got = [r[0] for r in df.select(rnd("x", 2)).collect()]
    # 2.675 * 100 is exactly 267.5 in binary, a tie, which goes to the even 268.
    assert got == [0.12, 0.38, 2.68, -0.12, None]


def test_dom_buckets_are_right_closed_and_zero_has_none(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 7.0, 8.0, 30.0, 31.0, 90.0, 91.0, -1.0, None]],
                               "d double")
    got = [r[0] for r in df.select(dom_bucket("d")).collect()]
    assert got == [None, "0-7 days", "8-30 days", "8-30 days", "31-90 days", "31-90 days", "90+ days",
                   None, None]


def test_text_parsing_turns_bad_values_into_null(spark):
    df = spark.createDataFrame([(".",), ("N/A",), ("nan",), ("1,200",), ("12d",), (" 7.5 ",), ("-3",)], "t string")
    assert [r[0] for r in df.select(numeric_text("t")).collect()] == [None, None, None, None, None, 7.5, -3.0]
    dates = spark.createDataFrame([("2024-02-30",), ("2024-02-29",), ("02/03/2024",)], "t string")
    assert [r[0] for r in dates.select(strict_date("t")).collect()] == [None, D(2024, 2, 29), None]


def test_unknown_month_label(spark):
    df = spark.createDataFrame([(D(2024, 3, 9),), (None,)], "d date")
    assert [r[0] for r in df.select(month_key("d")).collect()] == ["2024-03", "NaT"]


def _sales(spark, rows):
    schema = ("source_file string, line_no long, ClosePrice double, ListPrice double, "
              "OriginalListPrice double, LivingArea double, DaysOnMarket double")
    return spark.createDataFrame(rows, schema)


def test_validity_rules_and_funnel_law(spark):
    rows = [
        ("f", 1, 100.0, 100.0, None, None, 0.0),        # kept: NULL area and original price allowed
        ("f", 2, 100.0, 100.0, 100.0, 0.0, 5.0),        # area 0 dropped
        ("f", 3, 100.0, 100.0, 100.0, 20000.0, 5.0),    # area at the limit kept
        ("f", 4, 100.0, 100.0, 100.0, 20001.0, 5.0),    # above the limit dropped
        ("f", 5, 100.0, 100.0, 100.0, 1000.0, None),    # NULL days dropped
        ("f", 6, 100.0, 100.0, 100.0, 1000.0, -1.0),    # negative days dropped
        ("f", 7, None, 100.0, 100.0, 1000.0, 1.0),      # NULL close price dropped
        ("f", 8, 100.0, 0.0, 100.0, 1000.0, 1.0),       # zero list price dropped
        ("f", 9, 100.0, 100.0, 0.0, 1000.0, 1.0),       # zero original price dropped
    ]
    df = _sales(spark, rows)
    kept = sorted(r["line_no"] for r in clean.valid_sold(df).collect())
    assert kept == [1, 3]
    funnel = clean.filter_funnel(df, clean.sold_rules(), "sold").orderBy("step").collect()
    assert [r["rule"] for r in funnel] == ["close_price", "list_price", "original_list_price", "living_area",
                                          "days_on_market"]
    assert [r["removed"] for r in funnel] == [1, 1, 1, 2, 2]
    prev = len(rows)
    for r in funnel:
        assert r["removed"] + r["remaining"] == prev
        prev = r["remaining"]
    assert prev == 2


def test_geo_and_timeline_flags(spark):
    df = spark.createDataFrame([
        (None, 0.0, D(2024, 1, 1), D(2024, 1, 5), D(2024, 1, 10)),
        (34.0, 118.0, D(2024, 1, 20), None, D(2024, 1, 10)),
        (32.5, -124.5, D(2024, 1, 5), D(2024, 1, 1), D(2024, 1, 10)),
        (45.0, -120.0, None, D(2024, 1, 11), D(2024, 1, 10)),
    ], "Latitude double, Longitude double, ListingContractDate date, PurchaseContractDate date, CloseDate date")
    rows = quality.timeline_flags(quality.geo_flags(df)).collect()
    geo = [tuple(r[f] for f in quality.GEO_FLAGS) for r in rows]
    assert geo == [(True, True, False, False), (False, False, True, False),
                   (False, False, False, False), (False, False, False, True)]
    timeline = [tuple(r[f] for f in quality.TIMELINE_FLAGS) for r in rows]
    # Purchase before listing (third row) is not a timeline problem.
    assert timeline == [(False, False, False), (True, False, True), (False, False, False),
                        (False, True, True)]


def test_room_flags_are_never_null(spark):
    df = spark.createDataFrame([(-1.0, 2.0), (None, -1.0), (3.0, None)],
                               "BedroomsTotal double, BathroomsTotalInteger double")
    got = [(r[0], r[1]) for r in quality.negative_room_flags(df).select(*quality.ROOM_FLAGS).collect()]
    assert got == [(True, False), (False, True), (False, False)]


def test_iqr_fences_and_flags(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, 7.0, None]], "v double")
    fences = outliers.iqr_fences(df, ["v"]).collect()[0]
    assert (fences["q1"], fences["q3"], fences["lower_fence"], fences["upper_fence"]) == (2.0, 4.0, -1.0, 7.0)
    flagged = outliers.iqr_flags(df, outliers.iqr_fences(df, ["v"]), ["v"]).collect()
    assert not any(r["v_outlier_flag"] for r in flagged)
    assert all(r["any_outlier_flag"] is False for r in flagged)
    df8 = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, 8.0, None]], "v double")
    flagged8 = outliers.iqr_flags(df8, outliers.iqr_fences(df8, ["v"]), ["v"]).collect()
    assert [r["v"] for r in flagged8 if r["v_outlier_flag"]] == [8.0]
    assert len(outliers.remove_outliers(outliers.iqr_flags(df8, outliers.iqr_fences(df8, ["v"]), ["v"]))
               .collect()) == 5


def test_exact_mean_does_not_depend_on_partitioning(spark):
    vals = [(i * 0.0001 + 0.3333,) for i in range(997)] + [(1.0005,)] * 3
    df = spark.createDataFrame(vals, "x double")
    one = df.coalesce(1).agg(rnd(exact_mean("x", 4), 4)).collect()[0][0]
    many = df.repartition(7).agg(rnd(exact_mean("x", 4), 4)).collect()[0][0]
    assert one == many


def _seller_rows(spark, rows):
    schema = ("source_file string, line_no long, ListAgentFullName string, ListAgentEmail string, "
              "ListOfficeName string, City string, CountyOrParish string, ClosePrice double, "
              "DaysOnMarket double, price_per_sqft double, close_to_original_list_ratio double, "
              "Latitude double, Longitude double")
    return spark.createDataFrame(rows, schema)


def test_agent_office_first_city_mode_and_null_email(spark):
    rows = [
        ("a.csv", 1, "Ann", "ann@x.test", None, "Y", "C", 100.0, 1.0, 1.0, 1.0, 34.0, -118.0),
        ("a.csv", 2, "Ann", "ann@x.test", "B", "X", "C", 200.0, 2.0, 2.0, 1.0, 34.0, -118.0),
        ("a.csv", 3, "Ann", "ann@x.test", "A", None, "C", 300.0, 3.0, 3.0, 1.0, 34.0, -118.0),
        ("a.csv", 0, "Ann", "ann@x.test", "Z", "Y", "D", 300.0, 3.0, 3.0, 1.0, None, -118.0),
        ("a.csv", 4, "Ann", "ann@x.test", "Q", "X", "D", 300.0, 3.0, 3.0, 1.0, 34.0, -118.0),
        ("b.csv", 1, "Bo", None, "B", "X", "C", 900.0, 3.0, 3.0, 1.0, 34.0, -118.0),
    ]
    out = reports.top_listing_agents(_seller_rows(spark, rows)).collect()
    assert len(out) == 1
    ann = out[0]
    # Rows with coordinates come first, then (file, line): the first office is B.
    assert ann["office_name"] == "B"
    # X and Y both appear twice; the smaller wins. C appears 3 times, D twice.
    assert ann["city"] == "X" and ann["county"] == "C"
    assert ann["units_sold"] == 5 and ann["total_sales_volume"] == 1200.0


def test_ranking_ties_keep_the_smaller_key(spark):
    rows = [("f", i, f"Agent {name}", f"{name}@x.test", "O", "X", "C", 100.0, 1.0, 1.0, 1.0, 34.0, -118.0)
            for i, name in enumerate(["b", "a", "c"])]
    out = reports.top_listing_agents(_seller_rows(spark, rows), n=2).collect()
    assert [r["ListAgentFullName"] for r in out] == ["Agent a", "Agent b"]


def test_combined_trends_absorption_gaps(spark):
    trends = spark.createDataFrame([("2024-01", 5), ("2024-02", 3)], "year_month string, closed_sales_count long")
    for c in reports.TREND_COLUMNS:
        if c not in trends.columns:
            trends = trends.withColumn(c, F.lit(1.0))
    listings = spark.createDataFrame([("2024-02", 6, 1.0), ("2024-03", 4, 1.0)],
                                     "year_month string, new_listings_count long, median_list_price double")
    rows = {r["year_month"]: r for r in reports.market_trends_combined(trends, listings).collect()}
    assert rows["2024-01"]["new_listings_count"] == 0 and rows["2024-01"]["absorption_rate"] is None
    assert rows["2024-02"]["absorption_rate"] == 0.5
    assert rows["2024-03"]["closed_sales_count"] == 0 and rows["2024-03"]["absorption_rate"] == 0.0
    assert rows["2024-03"]["median_close_price"] is None


def test_sparse_columns_use_unrounded_percent_and_report_rounded(spark):
    from parcelworks.operators import profile

    n = 100000
    df = spark.range(n).select(
        F.when(F.col("id") < 90000, F.lit(None)).otherwise(F.lit("x")).alias("at_90"),
        F.when(F.col("id") < 90004, F.lit(None)).otherwise(F.lit("x")).alias("at_90_004"),
        F.when(F.col("id") < 95000, F.lit(None)).otherwise(F.lit("x")).alias("at_95"))
    dropped = {r["column_name"] for r in clean.sparse_columns(df, "t").collect()}
    assert dropped == {"at_90_004", "at_95"}
    reported = {r["column_name"] for r in profile.high_missing_columns(profile.missing_value_report(df, "t")).collect()}
    assert reported == {"at_95"}


@pytest.mark.parametrize("months,expected", [(("2025-01", "2025-12"), 1), (None, 2)])
def test_slice_applies_before_aggregating(spark, months, expected):
    df = spark.createDataFrame([("2025-03", "Port Alder"), ("2024-03", "Port Alder"), ("2025-03", "Elsewhere")],
                               "year_month string, City string")
    assert reports.slice_market(df, months=months, city=["Port Alder"]).count() == expected


def test_validity_rules_reach_the_scan(spark, tmp_path):
    path = str(tmp_path / "sales")
    spark.sql("SELECT 1D AS ClosePrice, 1D AS ListPrice, 1D AS OriginalListPrice, 1D AS LivingArea, 1D AS DaysOnMarket").write.parquet(path)
    spark.conf.set("spark.sql.maxMetadataStringLength", 2_000)
    plan = clean.valid_sold(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan.split("PushedFilters: [")[1]
    assert all(f"({c}," in pushed for c in ("ClosePrice", "ListPrice", "LivingArea", "DaysOnMarket"))
