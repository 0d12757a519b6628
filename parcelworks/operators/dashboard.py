"""Dashboard figures for every setting of a set of filters, from one pass over the rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.functions.quantiles import Count, exact_quantiles
from parcelworks.operators.reports import mean, med

FILTERS = ["City", "CountyOrParish", "PostalCode", "PropertySubType"]
VALUES = ["ClosePrice", "DaysOnMarket", "close_to_original_list_ratio"]


def every_filter_setting(df: DataFrame, filters: list[str]) -> DataFrame:
    """Each row once per subset of ``filters`` that it has values for.

    Columns outside the subset become NULL; ``filter_set`` numbers the subsets.
    """
    def kept(subset: int) -> Column:
        return F.struct(F.lit(subset).alias("filter_set"),
                        *(F.when(F.lit(bool(subset >> i & 1)), F.col(c)).alias(c) for i, c in enumerate(filters)))

    def has_values(subset: int) -> Column:
        return reduce(Column.__and__, (F.col(c).isNotNull() for i, c in enumerate(filters) if subset >> i & 1), F.lit(True))

    settings = F.filter(F.array(*(F.when(has_values(s), kept(s)) for s in range(1 << len(filters)))), lambda s: s.isNotNull())
    others = [c for c in df.columns if c not in filters]
    return df.select(*others, F.inline(settings))


def filterable_trends(sold: DataFrame, listings: DataFrame, filters: list[str] | None = None) -> DataFrame:
    """Monthly prices, days on market, price ratio, sales and new listings for every filter setting.

    One row per month, subset of ``filters`` and combination of their values that a sale
    or listing has. The measures of all settings come from how often each value
    occurs, counted once before the final step.
    """
    filters = filters or FILTERS
    empty = [F.lit(None).cast("double").alias(c) for c in VALUES]
    rows = (sold.select("year_month", *filters, *VALUES, F.lit(None).cast("int").alias("listed"))
            .unionByName(listings.select("year_month", *filters, *empty, F.when(F.col("ListingKey").isNotNull(), 1).alias("listed"))))
    return exact_quantiles(every_filter_setting(rows, filters), ["year_month", "filter_set", *filters], [
        med("ClosePrice", 4).alias("median_close_price"),
        mean("DaysOnMarket", 4).alias("mean_dom"),
        mean("close_to_original_list_ratio", 4).alias("mean_close_to_orig_list_ratio"),
        Count("ClosePrice").alias("closed_sales_count"),
        Count("listed").alias("new_listings_count"),
    ]).drop("filter_set")
