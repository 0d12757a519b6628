"""Market analyses over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

They read the same tables as the queries of ``plans.jobs`` and answer questions
that go beyond one grouped report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.operators import comparables, dashboard, market_share, merging, price_index, quality, survival
from parcelworks.plans import enrich, sales_report
from parcelworks.plans.paths import new_run_folder, write_parquet
from parcelworks.plans.versions import PartedTable
from parcelworks.sources.tables import RESIDENTIAL, Tables


def quality_adjusted_price_index(spark: SparkSession, data_dir: str, base_month: str = "2025-01") -> DataFrame:
    """Monthly price index of outlier-free sales that isn't moved by which sizes and places happen to sell."""
    return price_index.quality_adjusted_index(enrich.sold_iqr_lines(Tables(spark, data_dir)), base_month).orderBy("year_month")


def _without_geo_flags(df: DataFrame) -> DataFrame:
    flagged = quality.geo_flags(df)
    for c in quality.GEO_FLAGS:
        flagged = flagged.where(~F.col(c))
    return flagged


def comparable_sales(spark: SparkSession, data_dir: str, year: int = 2026) -> DataFrame:
    """The five nearest sales of similar homes in ``year`` for every home that is on the market.

    A home is on the market if its latest listing line is active and no sale has its
    key. A sale that was reported more than once counts once, by its first line.
    """
    t = Tables(spark, data_dir)
    state = ["ModificationTimestamp", "source_file", "StandardStatus", "PropertySubType", "LivingArea", "Latitude", "Longitude"]
    latest = (enrich.selected_listings(t).where("ListingKey IS NOT NULL").groupBy("ListingKey").agg(F.max(F.struct(*state)).alias("line"))
              .select("ListingKey", "line.*"))
    homes = latest.where(F.col("StandardStatus") == "Active").join(enrich.selected_sales(t).select("ListingKey"), "ListingKey", "left_anti")
    line = F.struct("source_file", "line_no")
    reported = enrich.featured_sales(t).withColumn("alone", F.when(F.col("ListingKey").isNull(), line))  # without a key a line stands for itself
    columns = ["CloseDate", "PropertySubType", "LivingArea", "Latitude", "Longitude", "source_file", "line_no", "price_per_sqft"]
    sales = reported.groupBy("ListingKey", "alone").agg(F.min_by(F.struct(*columns), line).alias("first")).select("first.*")
    return comparables.comparable_sales(_without_geo_flags(homes), _without_geo_flags(sales.where(F.year("CloseDate") == year)))


def update_reports_for_new_month(spark: SparkSession, data_dir: str, new_file: str = "SoldExtract202612.csv", out_dir: str | None = None) -> DataFrame:
    """The monthly sales report after ``new_file`` has arrived, of which only the months it touches are computed anew.

    The report over all other files is written first, unless ``out_dir`` holds one.
    ``refreshed`` marks the months in which the new file has a clean sale.
    """
    sales = enrich.clean_sales(Tables(spark, data_dir))
    report = PartedTable(spark, out_dir or new_run_folder(spark, "monthly-report"), "year_month")
    if not report.state().number:
        sales_report.write_report(report, sales.where(F.col("source_file") != new_file))
    touched = sales_report.add_file(report, sales, new_file)
    return report.read().withColumn("refreshed", F.col("year_month").isin(touched)).orderBy("year_month")


def filterable_market_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly figures for every setting of the city, county, postal-code and subtype filters."""
    t = Tables(spark, data_dir)
    return dashboard.filterable_trends(enrich.sold_iqr(t), enrich.enriched_listings(t)).select(
        "year_month", *dashboard.FILTERS, "median_close_price", "mean_dom", "mean_close_to_orig_list_ratio", "closed_sales_count", "new_listings_count")


def time_to_sale_curve(spark: SparkSession, data_dir: str, watched_until: str = "2026-12-31") -> DataFrame:
    """The share of each year's listings that is still unsold after so many days, unsold listings included."""
    t = Tables(spark, data_dir)
    return survival.unsold_curve(survival.listing_spells(enrich.selected_listings(t), enrich.selected_sales(t), watched_until)).orderBy("listing_year", "day")


def merged_sale_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All lines reported for a sale merged into one record, corrected copies included.

    Writes ``merged_sales`` with every column, and the lines that have no
    ``ListingKey`` to match by as ``sales_without_key``.
    """
    lines = Tables(spark, data_dir).sold_records
    out = out_dir or new_run_folder(spark, "merged-sales")
    merged = merging.merge_versions(lines, "ListingKey", ["ModificationTimestamp", "source_file", "line_no"], ["ClosePrice", "CloseDate"])
    write_parquet(merged.where(F.col("PropertyType") == RESIDENTIAL), f"{out}/merged_sales")
    write_parquet(lines.where(F.col("ListingKey").isNull()), f"{out}/sales_without_key")
    return spark.read.parquet(f"{out}/merged_sales").select(
        "ListingKey", "lines", "conflicting", "CloseDate", "ClosePrice", "LivingArea", "BedroomsTotal", "City", "CountyOrParish", "PostalCode", "ListAgentEmail")


def office_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every brokerage's share of each county's quarterly sales volume, with its rank and previous share."""
    return market_share.office_market_share(enrich.sold_iqr_lines(Tables(spark, data_dir))).orderBy("CountyOrParish", "quarter", "share_rank")
