"""The monthly sales report, kept up to date file by file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelworks.functions.quantiles import Count, exact_quantiles, median_of
from parcelworks.plans.versions import PartedTable


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Sale lines, median price and median days on market per ``year_month``, exact and unrounded."""
    return exact_quantiles(sales, ["year_month"], [
        Count(F.lit(1)).alias("sales_count"),
        median_of("ClosePrice").alias("median_close_price"),
        median_of("DaysOnMarket").alias("median_dom"),
    ])


def months_of(sales: DataFrame) -> list[str]:
    return sorted(r["year_month"] for r in sales.select("year_month").distinct().collect())  # a row per month


def write_report(report: PartedTable, sales: DataFrame) -> None:
    """Write the report over all ``sales``."""
    report.replace(monthly_sales(sales), months_of(sales), "all")


def add_file(report: PartedTable, sales: DataFrame, file_name: str) -> list[str]:
    """Bring the report up to date with a new extract file, which ``sales`` already include.

    Only months in which the file has a sale are computed anew, over the sales of all
    files; the others stay as written. A file that was applied before changes nothing.
    Returns the months that the file touches.
    """
    applied = report.state().applied
    if file_name not in applied:
        months = months_of(sales.where(F.col("source_file") == file_name))
        report.replace(monthly_sales(sales.where(F.col("year_month").isin(months))), months, file_name)
        return months
    return applied[file_name]
