"""The weekly 30-year fixed mortgage-rate series and its monthly averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.functions.expr import exact_mean, month_key, numeric_text, rnd, strict_date

# Digits kept on a monthly average rate, and the digits of the raw weekly text
# (used for an order-independent exact mean).
MONTHLY_RATE_DIGITS = 4
WEEKLY_RATE_DECIMALS = 6


def read_rate_series(observations: DataFrame, date_col: str = "observation_date",
                     rate_col: str = "rate_text") -> DataFrame:
    """Parse the downloaded weekly series into ``(date, rate_30yr_fixed)``.

    Weeks whose rate is not a plain decimal number (the download writes ``.``
    for a missing week) and unparseable dates are dropped; repeated weeks stay.
    """
    return (observations
            .select(strict_date(date_col).alias("date"),
                    numeric_text(rate_col).alias("rate_30yr_fixed"))
            .where(F.col("date").isNotNull() & F.col("rate_30yr_fixed").isNotNull()))


def read_rate_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a two-column rate CSV as downloaded, binding columns by position."""
    raw = spark.read.csv(path, header=True, inferSchema=False)
    first, second = raw.columns[:2]
    return read_rate_series(raw.select(F.col(f"`{first}`").alias("observation_date"),
                                       F.col(f"`{second}`").alias("rate_text")))


def monthly_rates(weekly: DataFrame) -> DataFrame:
    """One row per calendar month: the unweighted mean of its weekly rates, 4 dp."""
    return (weekly
            .groupBy(month_key("date").alias("year_month"))
            .agg(rnd(exact_mean("rate_30yr_fixed", WEEKLY_RATE_DECIMALS),
                     MONTHLY_RATE_DIGITS).alias("rate_30yr_fixed")))


def rate_series_summary(weekly: DataFrame) -> DataFrame:
    """Observations, date range, rate range and number of months of the series."""
    return weekly.agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min("rate_30yr_fixed").alias("min_rate"),
        F.max("rate_30yr_fixed").alias("max_rate"),
        F.count_distinct(F.date_format("date", "yyyy-MM")).alias("months"),
    )


def latest_months(monthly: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` most recent months, oldest first (a top-k report)."""
    return monthly.orderBy(F.col("year_month").desc()).limit(n).orderBy("year_month")


def attach_rates(df: DataFrame, monthly: DataFrame, date_col: str) -> DataFrame:
    """Many-to-one left join of the monthly rate on the month of ``date_col``.

    The monthly table has one row per calendar month (a few hundred rows for
    decades of data), so it is broadcast and the fact table is not shuffled.
    A month without a rate, and the unknown month, get NULL.
    """
    keyed = df.withColumn("year_month", month_key(date_col))
    rates = monthly.select(F.col("year_month").alias("_rate_month"), "rate_30yr_fixed")
    return (keyed.join(F.broadcast(rates), F.col("year_month") == F.col("_rate_month"), "left")
            .drop("_rate_month"))
