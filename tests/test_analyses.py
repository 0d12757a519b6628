"""The market analyses against SQL on the stored tables, and their rules on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelworks.operators import comparables, market_share, merging, price_index, survival
from parcelworks.plans import analyses, jobs
from parcelworks.plans import analyses_sql as sql

from compare import assert_same_rows


@pytest.mark.parametrize("name", ["comparable_sales", "update_reports_for_new_month", "filterable_market_dashboard",
                                  "time_to_sale_curve", "merged_sale_records", "office_market_share"])
def test_analysis_matches_sql(spark, sf001, name):
    assert_same_rows(getattr(analyses, name)(spark, sf001), sf001, getattr(sql, name.upper()))


def _dense_index(rows: list[tuple], base: str) -> dict[str, float]:
    """The same least squares with a column per month and postal code; months that need not match are left out."""
    months, places = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    x = np.array([[m == r[0] for m in months] + [p == r[1] for p in places] + [np.log(r[2])] for r in rows], float)
    effects = np.linalg.lstsq(x, np.log([r[3] for r in rows]), rcond=None)[0]
    return {m: 100 * np.exp(effects[i] - effects[months.index(base)]) for i, m in enumerate(months)}


SALES = "month string, PostalCode string, LivingArea double, ClosePrice double"


def _index(spark, rows, base="2025-01"):
    sales = spark.createDataFrame(rows, SALES).withColumn("CloseDate", F.to_date(F.concat("month", F.lit("-15"))))
    return {r["year_month"]: r["price_index"] for r in price_index.quality_adjusted_index(sales, base).collect()}


def test_index_equals_a_dense_solution(spark):
    draw = np.random.default_rng(0)
    rows = [(f"2025-{draw.integers(1, 7):02d}", f"{draw.integers(0, 15)}", float(draw.integers(600, 4000)), float(draw.integers(100, 900)) * 1e3)
            for _ in range(400)]
    dense = _dense_index(rows, "2025-01")
    found = _index(spark, rows)
    assert found == pytest.approx(dense, rel=1e-9)
    assert _index(spark, [(m, p, a, 3.7 * price) for m, p, a, price in rows]) == pytest.approx(found, rel=1e-9)
    apart = rows + [("2025-08", "far", 900.0, 5e5), ("2025-09", "far", 1900.0, 7e5)]
    assert {m: v for m, v in _index(spark, apart).items() if v is None} == {"2025-08": None, "2025-09": None}
    assert set(_index(spark, rows, "2024-01").values()) == {None}


def test_index_without_variation_of_area(spark):
    """Areas follow from month and place here, so only months with equal areas can be compared."""
    rows = [("2025-01", "a", 1000.0, 1e5), ("2025-02", "a", 1000.0, 2e5), ("2025-03", "a", 2000.0, 3e5)]
    assert _index(spark, rows) == {"2025-01": pytest.approx(100), "2025-02": pytest.approx(200), "2025-03": None}
    assert _index(spark, []) == {}


def test_nearest_comparable_sales_equal_brute_force(spark):
    draw = np.random.default_rng(1)

    def point(i):  # a dense town, a sparse country, and pairs on the same spot
        spread = 0.01 if i % 3 else 0.6
        return 37 + float(draw.normal(0, spread)), -120 + float(draw.normal(0, spread))

    spots = [point(i) for i in range(300)]
    homes = [(f"h{i}", "House" if i % 5 else None, float(draw.choice([1000, 1500, 2000])), *point(i)) for i in range(60)]
    sales = [("House" if i % 7 else "Condo", float(draw.choice([750, 1250, 1500, 2500])), *spots[i % 300], f"f{i % 2}", i, 1.0 * i) for i in range(600)]

    def km(a, b, c, d):
        a, b, c, d = map(np.radians, (a, b, c, d))
        return 2 * 6371 * np.arcsin(np.sqrt(np.sin((c - a) / 2) ** 2 + np.cos(a) * np.cos(c) * np.sin((d - b) / 2) ** 2))

    expected = set()
    for key, kind, area, lat, lon in homes:
        near = sorted((km(lat, lon, s[2], s[3]), s[4], s[5]) for s in sales if s[0] == kind and 0.75 * area <= s[1] <= 1.25 * area)
        expected |= {(key, rank, f, n) for rank, (d, f, n) in enumerate([x for x in near if x[0] <= 10][:5], 1)}
    found = comparables.comparable_sales(
        spark.createDataFrame(homes, "ListingKey string, PropertySubType string, LivingArea double, Latitude double, Longitude double"),
        spark.createDataFrame(sales, "PropertySubType string, LivingArea double, Latitude double, Longitude double, "
                                     "source_file string, line_no long, price_per_sqft double"))
    assert {(r["ListingKey"], r["comp_rank"], r["source_file"], r["line_no"]) for r in found.collect()} == expected


def test_distance_limit_is_inclusive(spark):
    north = 37 + np.degrees(10 / 6371)
    homes = spark.createDataFrame([("h", "House", 1000.0, 37.0, -120.0)], "ListingKey string, PropertySubType string, LivingArea double, Latitude double, Longitude double")
    sales = [("House", 1000.0, float(north + shift), -120.0, "f", i, 1.0) for i, shift in enumerate((-1e-9, 1e-6))]
    sales = spark.createDataFrame(sales, "PropertySubType string, LivingArea double, Latitude double, Longitude double, source_file string, line_no long, price_per_sqft double")
    assert [r["line_no"] for r in comparables.comparable_sales(homes, sales).collect()] == [0]


def test_updated_report_keeps_untouched_months(spark, sf0001, tmp_path):
    first = analyses.update_reports_for_new_month(spark, sf0001, out_dir=str(tmp_path / "report")).collect()
    files = sorted(p for p in tmp_path.rglob("*") if p.is_file())
    again = analyses.update_reports_for_new_month(spark, sf0001, out_dir=str(tmp_path / "report")).collect()
    assert again == first
    assert sorted(p for p in tmp_path.rglob("*") if p.is_file()) == files
    assert {r["refreshed"] for r in first} == {True, False}


def test_dashboard_without_filters_equals_the_trends(spark, sf001):
    figures = ["year_month", "median_close_price", "mean_dom", "mean_close_to_orig_list_ratio", "closed_sales_count", "new_listings_count"]
    unset = F.lit(True)
    for c in ("City", "CountyOrParish", "PostalCode", "PropertySubType"):
        unset &= F.col(c).isNull()
    found = analyses.filterable_market_dashboard(spark, sf001).where(unset).select(figures).orderBy("year_month").collect()
    assert found == jobs.market_trends_combined(spark, sf001).select(figures).orderBy("year_month").collect()


def test_unsold_share_of_a_worked_example(spark):
    """Ten listings: sales after 3, 3, 5 and 8 days; the others left or were watched for 3, 4, 5, 6, 9 and 9 days."""
    spells = [(2025, d, True) for d in (3, 3, 5, 8)] + [(2025, d, False) for d in (3, 4, 5, 6, 9, 9)] + [(2026, 0, True)]
    rows = survival.unsold_curve(spark.createDataFrame(spells, "listing_year int, days int, sold boolean")).orderBy("listing_year", "day").collect()
    assert [tuple(r)[:4] for r in rows] == [(2025, 3, 10, 2), (2025, 5, 6, 1), (2025, 8, 3, 1), (2026, 0, 1, 1)]
    assert [r["unsold_share"] for r in rows] == pytest.approx([8 / 10, 8 / 10 * 5 / 6, 8 / 10 * 5 / 6 * 2 / 3, 0.0])


def test_merged_versions_do_not_depend_on_their_order(spark):
    rows = [("a", 1, None, "x"), ("a", 3, None, None), ("a", 2, 5.0, "y"), ("b", 1, 1.0, None), ("b", 2, 1.0, None), (None, 1, 9.0, "z")]
    for some in (rows, rows[::-1]):
        lines = spark.createDataFrame(some, "k string, at int, price double, city string").repartition(3)
        merged = {tuple(r) for r in merging.merge_versions(lines, "k", ["at"], ["price", "city"]).collect()}
        assert merged == {("a", 3, 5.0, "y", 3, True), ("b", 2, 1.0, None, 2, False)}


def test_merged_sales_leave_no_line_out(spark, sf0001, tmp_path):
    analyses.merged_sale_records(spark, sf0001, str(tmp_path / "out"))
    lines = spark.read.parquet(f"{sf0001}/sold_records.parquet")
    merged = spark.read.parquet(str(tmp_path / "out/merged_sales"))
    assert set(lines.columns) <= set(merged.columns)
    assert spark.read.parquet(str(tmp_path / "out/sales_without_key")).count() == lines.where("ListingKey IS NULL").count()


def test_shares_of_offices_and_the_quarter_before(spark):
    d = dt.date
    rows = [(d(2025, 2, 1), "c", "A", "B", 100.0), (d(2025, 5, 1), "c", "A", "A", 50.0), (d(2025, 6, 1), "c", "C", None, 100.0),
            (d(2025, 11, 1), "c", "A", None, 10.0), (None, "c", "A", "A", 5.0), (d(2025, 5, 1), None, "A", "A", 5.0)]
    sales = spark.createDataFrame(rows, "CloseDate date, CountyOrParish string, ListOfficeName string, BuyerOfficeName string, ClosePrice double")
    found = {(r["quarter"], r["office_name"]): (r["listing_sides"], r["buyer_sides"], r["volume"], r["market_share"], r["share_rank"], r["previous_share"])
             for r in market_share.office_market_share(sales).collect()}
    assert found == {("2025-Q1", "A"): (1, 0, 100.0, 0.5, 1, None), ("2025-Q1", "B"): (0, 1, 100.0, 0.5, 2, None),
                     ("2025-Q2", "A"): (1, 1, 100.0, 0.5, 1, 0.5), ("2025-Q2", "C"): (1, 0, 100.0, 0.5, 2, 0.0),
                     ("2025-Q4", "A"): (1, 0, 10.0, 1.0, 1, None)}
