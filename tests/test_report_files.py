"""The files that reports write, read back."""

from __future__ import annotations

import pytest

from parcelworks.functions.quantiles import Mean, Total, exact_quantiles
from parcelworks.plans import jobs
from parcelworks.plans.stages import read_csv
from parcelworks.plans.versions import PublishedFolder


@pytest.mark.parametrize("name, files", [("missing_value_report", ["missing_values_sold", "missing_values_listings"]),
                                         ("numeric_summary", ["numeric_summary_sold", "numeric_summary_listings"]),
                                         ("segment_by_county", ["segment_by_county"])])
def test_reports_are_written_with_a_header(spark, sf0001, tmp_path, name, files):
    df = getattr(jobs, name)(spark, sf0001, str(tmp_path))
    written = [r for f in files for r in read_csv(spark, str(tmp_path / f), df.schema).collect()]
    assert written == df.collect() and written
    first = next((tmp_path / files[0]).glob("*.csv")).read_text().splitlines()[0]
    assert first == ",".join(df.columns)
    if name == "segment_by_county":
        assert [r["sales_count"] for r in written] == sorted((r["sales_count"] for r in written), reverse=True)


def test_export_replaces_the_previous_table(spark, sf0001, tmp_path):
    published = PublishedFolder(spark, str(tmp_path / "enriched_sold_flagged"))
    assert published.current() is None
    versions = []
    for _ in range(2):
        rows = jobs.export_flagged_sold(spark, sf0001, str(tmp_path)).count()
        versions.append(published.current())
        assert spark.read.csv(versions[-1], header=True, multiLine=True, escape='"').count() == rows
    assert versions[0] != versions[1]


def test_sums_keep_all_digits(spark):
    """A mean of values with more digits than prices have, and of ones that lose digits when added as doubles."""
    df = spark.createDataFrame([(0.1234567,), (0.1234569,), (1e13,), (-1e13,), (None,)], "v double").repartition(3)
    row = exact_quantiles(df, [], [Mean("v").alias("mean"), Total("v").alias("total")]).first()
    assert (row["mean"], row["total"]) == (0.0617284, 0.2469136)


def test_area_report_sections(spark, sf001):
    rows = jobs.area_report(spark, sf001).collect()
    value = {(r["section"], r["label"], r["metric"]): r["value"] for r in rows}
    months = {label for section, label, _ in value if section == "trends"}
    sold = [value["trends", m, "closed_sales_count"] for m in months]
    assert value["activity", "Port Alder", "closed_sales"] == sum(sold) > 0
    assert value["activity", "Port Alder", "new_listings"] == sum(value["trends", m, "new_listings_count"] for m in months)
    for section in ("top_agents", "top_offices"):
        volumes = [v for (s, _, metric), v in value.items() if s == section and metric == "total_sales_volume"]
        assert 0 < len(volumes) <= 10 and min(volumes) > 0
    assert {r["section"] for r in rows} == {"trends", "pricing", "activity", "top_agents", "top_offices"}


def test_schema_profile_lists_every_column(spark, sf0001):
    stored = spark.read.parquet(f"{sf0001}/sold_records.parquet")
    found = {r["column_name"]: r.asDict() for r in jobs.schema_profile(spark, sf0001).where("table_name = 'sold'").collect()}
    assert set(stored.columns) <= set(found)
