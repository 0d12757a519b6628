"""Close-price estimation from sale attributes, learned on earlier months.

The model is a set of group medians, which Spark learns with ordinary
aggregations and applies with joins:

* the close-to-list ratio (close price over list price) by city; a sale with a
  list price is estimated as list price times that ratio;
* price per square foot by city for a sale without a list price but with a
  living area;
* the overall median close price for a sale with neither.

A city's median counts as much as its number of sales, against that of its
county, and a county's against that of all sales. So a city with few sales leans on
its county without a limit at which that would switch.

Medians are exact and robust to the outliers that survive cleaning. The group
tables have one row per city or county, and the joins are left to Spark and
AQE, which broadcasts them at runtime when they are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.functions.expr import safe_ratio
from parcelworks.functions.quantiles import Count, median_of, with_quantiles

# As many sales as the median of the larger area counts for.
PRIOR_SALES = 20
# First close date of the held-out period.
DEFAULT_SPLIT_DATE = "2026-07-01"


def _group_medians(train: DataFrame, key: str, prefix: str) -> DataFrame:
    """Median close/list ratio and price per square foot of each group, and of how many sales."""
    ratio = safe_ratio("ClosePrice", "ListPrice")
    ppsf = safe_ratio("ClosePrice", "LivingArea")
    return with_quantiles(train.where(F.col(key).isNotNull()), [key], [
        Count(ratio).alias(f"ratio_{prefix}_n"), Count(ppsf).alias(f"ppsf_{prefix}_n"),
        median_of(ratio).alias(f"ratio_{prefix}"), median_of(ppsf).alias(f"ppsf_{prefix}")])


def _weighed(median: str, larger: Column) -> Column:
    """A group's median, drawn towards that of the larger area the more the fewer sales it has."""
    n = F.coalesce(f"{median}_n", F.lit(0))
    return (n * F.coalesce(median, F.lit(0.0)) + PRIOR_SALES * larger) / (n + PRIOR_SALES)


def fit_price_model(train: DataFrame) -> dict[str, DataFrame]:
    """Learn the group medians from training sales (``ClosePrice`` known)."""
    ratio = safe_ratio("ClosePrice", "ListPrice")
    ppsf = safe_ratio("ClosePrice", "LivingArea")
    overall = with_quantiles(train, [], [median_of(ratio).alias("ratio_all"), median_of(ppsf).alias("ppsf_all"),
                                         median_of("ClosePrice").alias("price_all")])
    return {
        "city": _group_medians(train, "City", "city"),
        "county": _group_medians(train, "CountyOrParish", "county"),
        "overall": overall,
    }


def predict_prices(model: dict[str, DataFrame], sales: DataFrame) -> DataFrame:
    """Add ``predicted_close_price`` (always > 0 for a valid sale)."""
    out = sales.join(model["city"], "City", "left").join(model["county"], "CountyOrParish", "left")
    overall = model["overall"].select(F.struct("*").alias("o")).scalar()
    ratio = _weighed("ratio_city", _weighed("ratio_county", overall["ratio_all"]))
    ppsf = _weighed("ppsf_city", _weighed("ppsf_county", overall["ppsf_all"]))
    by_list = F.when(F.col("ListPrice") > 0, F.col("ListPrice") * ratio)
    by_area = F.when(F.col("LivingArea") > 0, F.col("LivingArea") * ppsf)
    pred = F.coalesce(by_list, by_area, overall["price_all"])
    return out.withColumn("predicted_close_price", pred)


def split_by_close_date(sales: DataFrame, split_date: str = DEFAULT_SPLIT_DATE) -> tuple[DataFrame, DataFrame]:
    """Training sales close before ``split_date``; held-out sales on or after it."""
    d = F.to_date(F.lit(split_date))
    return sales.where(F.col("CloseDate") < d), sales.where(F.col("CloseDate") >= d)


def baseline_prediction(train: DataFrame, test: DataFrame) -> DataFrame:
    """Baseline estimate: living area times the training median price per
    square foot of the sale's city (overall median when the city has none;
    the training median close price when the area is missing)."""
    ppsf = safe_ratio("ClosePrice", "LivingArea")
    city = with_quantiles(train.where(F.col("City").isNotNull()), ["City"], [median_of(ppsf).alias("_city_ppsf")])
    overall = with_quantiles(train, [], [median_of(ppsf).alias("p"), median_of("ClosePrice").alias("c")]) \
        .select(F.struct("*").alias("o")).scalar()
    joined = test.join(city, "City", "left")
    rate = F.coalesce("_city_ppsf", overall["p"])
    return joined.withColumn("baseline_close_price",
                             F.coalesce(F.col("LivingArea") * rate, overall["c"]))


def median_abs_pct_error(df: DataFrame, pred_col: str) -> DataFrame:
    """Median of |prediction - ClosePrice| / ClosePrice over rows with both."""
    err = F.abs(F.col(pred_col) - F.col("ClosePrice")) / F.col("ClosePrice")
    return with_quantiles(df.where(F.col("ClosePrice") > 0), [], [median_of(err).alias("median_ape")])
