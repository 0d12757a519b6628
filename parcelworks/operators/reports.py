"""Report tables: grouped summaries of the enriched sales and listings.

Every table follows the same recipe, kept in ``grouped_report``: drop rows with
a NULL group key, aggregate with exact medians and order-independent means,
round each measure half to even, then order (and, for rankings, cut with ties
broken by the group keys). Plain aggregates are partial then final, so a hot
key (one office holding a tenth of the rows) is pre-combined map-side; medians
first count rows per (group, value), spread over all reducers, so the final
step of a group handles each distinct value once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.functions.expr import rnd, safe_ratio
from parcelworks.functions.quantiles import (Count, Distinct, First, FirstText, LastText, Mean, Measure, MostFrequent, Quantile, Total,
                                             median_of, with_quantiles)

def med(c: str, digits: int) -> Quantile:
    """Exact median of ``c`` rounded to ``digits`` (see ``functions.quantiles``)."""
    return median_of(c, digits)


def mean(c: str, digits: int | None = None) -> Mean:
    return Mean(c, digits)


def grouped_report(df: DataFrame, keys: list[str], measures: list[Column | Measure],
                   order: list[Column] | None = None, limit: int | None = None) -> DataFrame:
    """Group by ``keys`` (NULL keys dropped), aggregate, then order and cut.

    Medians are computed from per-value counts (``with_quantiles``), so a hot
    group never funnels its rows' values through one task. A ``limit`` is a
    ranking: ``order`` should start with the ranking measure descending; the
    keys ascending break ties at the cut.
    """
    out = with_quantiles(df.dropna(subset=keys), keys, measures)
    if limit is not None:
        tie = [F.col(k).asc() for k in keys]
        return out.orderBy(*(order or []), *tie).limit(limit)
    if order:
        return out.orderBy(*order)
    return out


# ----------------------------------------------------------------- segments

def segment_measures() -> list[Column | Measure]:
    return [
        Count("ClosePrice").alias("sales_count"),
        med("ClosePrice", 2).alias("median_close_price"),
        med("DaysOnMarket", 2).alias("median_dom"),
        med("price_per_sqft", 2).alias("median_price_per_sqft"),
        med("close_to_original_list_ratio", 2).alias("median_close_to_orig"),
        med("list_to_close_ratio", 2).alias("median_list_to_close"),
    ]


def segment_summary(sold: DataFrame, key: str, top: int | None = None) -> DataFrame:
    """Sales count and medians per segment, by sales count descending."""
    if key not in sold.columns:
        raise ValueError(f"segment column {key} is absent")
    order = [F.col("sales_count").desc()]
    if top is None:
        order = order + [F.col(key).asc()]
    return grouped_report(sold, [key], segment_measures(), order, top)


def segment_by_county(sold: DataFrame) -> DataFrame:
    return segment_summary(sold, "CountyOrParish")


def segment_by_subtype(sold: DataFrame) -> DataFrame:
    return segment_summary(sold, "PropertySubType")


def segment_by_list_office(sold: DataFrame, top: int = 50) -> DataFrame:
    return segment_summary(sold, "ListOfficeName", top)


def segment_by_mls_area(sold: DataFrame, top: int = 50) -> DataFrame:
    return segment_summary(sold, "MLSAreaMajor", top)


def segment_by_buyer_office(sold: DataFrame, top: int = 50) -> DataFrame:
    return segment_summary(sold, "BuyerOfficeName", top)


# ------------------------------------------------------------------ market

def monthly_price_vs_rate(sold: DataFrame) -> DataFrame:
    return grouped_report(sold, ["year_month"], [
        med("ClosePrice", 2).alias("median_close_price"),
        med("ListPrice", 2).alias("median_list_price"),
        med("price_per_sqft", 2).alias("median_price_per_sqft"),
        mean("rate_30yr_fixed", 2).alias("avg_rate_30yr"),
        Count("ClosePrice").alias("sales_count"),
    ], [F.col("year_month")])


def monthly_dom_trends(sold: DataFrame) -> DataFrame:
    return grouped_report(sold, ["year_month"], [
        med("DaysOnMarket", 2).alias("median_dom"),
        mean("DaysOnMarket", 2).alias("mean_dom"),
        Count("DaysOnMarket").alias("count"),
    ], [F.col("year_month")])


def monthly_inventory_vs_sales(listings: DataFrame, sold: DataFrame) -> DataFrame:
    """Monthly listing rows beside sale rows; a month missing on one side gets 0.

    Both sides are aggregated to one row per month before the full outer join,
    so only a few hundred rows meet in the join.
    """
    new = listings.groupBy("year_month").agg(F.count(F.lit(1)).alias("new_listings"))
    sales = sold.groupBy("year_month").agg(F.count(F.lit(1)).alias("sales_count"))
    return (new.join(sales, "year_month", "full")
            .select("year_month",
                    F.coalesce("new_listings", F.lit(0)).cast("long").alias("new_listings"),
                    F.coalesce("sales_count", F.lit(0)).cast("long").alias("sales_count"))
            .orderBy("year_month"))


def monthly_absorption_rate(listings: DataFrame, sold: DataFrame) -> DataFrame:
    inv = monthly_inventory_vs_sales(listings, sold)
    return inv.withColumn("absorption_rate", rnd(safe_ratio("sales_count", "new_listings"), 4))


def _place_measures() -> list[Column | Measure]:
    return [
        med("ClosePrice", 2).alias("median_close_price"),
        med("price_per_sqft", 2).alias("median_price_per_sqft"),
        med("DaysOnMarket", 2).alias("median_dom"),
        Count("ClosePrice").alias("sales_count"),
    ]


def price_by_county(sold: DataFrame) -> DataFrame:
    return grouped_report(sold, ["CountyOrParish"], _place_measures(),
                          [F.col("sales_count").desc(), F.col("CountyOrParish")])


def price_by_school_district(sold: DataFrame) -> DataFrame:
    return grouped_report(sold, ["DistrictName"], _place_measures(),
                          [F.col("sales_count").desc(), F.col("DistrictName")])


def dom_distribution_by_county(sold: DataFrame) -> DataFrame:
    return grouped_report(sold, ["CountyOrParish", "dom_bucket"], [F.count(F.lit(1)).alias("count")],
                          [F.col("CountyOrParish"), F.col("dom_bucket")])


def price_per_sqft_monthly(sold: DataFrame) -> DataFrame:
    return grouped_report(sold, ["year_month"], [
        med("price_per_sqft", 2).alias("median_price_per_sqft"),
        mean("price_per_sqft", 2).alias("mean_price_per_sqft"),
        Count("price_per_sqft").alias("count"),
    ], [F.col("year_month")])


def list_to_close_ratio_monthly(sold: DataFrame) -> DataFrame:
    return grouped_report(sold, ["year_month"], [
        mean("list_to_close_ratio", 4).alias("mean_list_to_close"),
        med("list_to_close_ratio", 4).alias("median_list_to_close"),
        Count("list_to_close_ratio").alias("count"),
    ], [F.col("year_month")])


def top_cities_by_sales(sold: DataFrame, n: int = 100) -> DataFrame:
    return grouped_report(sold, ["City"], [
        Count("ClosePrice").alias("sales_count"),
        med("ClosePrice", 2).alias("median_close_price"),
        med("price_per_sqft", 2).alias("median_price_per_sqft"),
        med("DaysOnMarket", 2).alias("median_dom"),
        mean("list_to_close_ratio", 2).alias("avg_list_to_close"),
    ], [F.col("sales_count").desc()], n)


def market_summary(sold: DataFrame) -> DataFrame:
    """One-row headline; the unknown month sorts last as text."""
    return with_quantiles(sold, [], [
        FirstText("year_month").alias("first_month"),
        LastText("year_month").alias("last_month"),
        median_of("ClosePrice").alias("median_close_price"),
        median_of("DaysOnMarket").alias("median_dom"),
        median_of("price_per_sqft").alias("median_price_per_sqft"),
        mean("rate_30yr_fixed").alias("mean_rate"),
    ])


def top_districts(df: DataFrame, table_name: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent non-NULL districts; same names count together."""
    return (grouped_report(df, ["DistrictName"], [F.count(F.lit(1)).alias("rows")],
                           [F.col("rows").desc()], n)
            .select(F.lit(table_name).alias("table_name"), "DistrictName", "rows"))


# --------------------------------------------------------------- dashboard

TREND_COLUMNS = [
    "year_month", "median_close_price", "mean_close_price", "median_list_price",
    "median_original_list_price", "median_dom", "mean_dom", "median_price_per_sqft",
    "mean_close_to_orig_list_ratio", "median_close_to_orig_list_ratio", "avg_rate_30yr_fixed",
    "closed_sales_count",
]


def monthly_market_trends(sold_iqr: DataFrame) -> DataFrame:
    return grouped_report(sold_iqr, ["year_month"], [
        med("ClosePrice", 4).alias("median_close_price"),
        mean("ClosePrice", 4).alias("mean_close_price"),
        med("ListPrice", 4).alias("median_list_price"),
        med("OriginalListPrice", 4).alias("median_original_list_price"),
        med("DaysOnMarket", 4).alias("median_dom"),
        mean("DaysOnMarket", 4).alias("mean_dom"),
        med("price_per_sqft", 4).alias("median_price_per_sqft"),
        mean("close_to_original_list_ratio", 4).alias("mean_close_to_orig_list_ratio"),
        med("close_to_original_list_ratio", 4).alias("median_close_to_orig_list_ratio"),
        mean("rate_30yr_fixed", 4).alias("avg_rate_30yr_fixed"),
        Count("ClosePrice").alias("closed_sales_count"),
    ], [F.col("year_month")])


def monthly_new_listings(listings: DataFrame) -> DataFrame:
    return grouped_report(listings, ["year_month"], [
        Count(F.when(F.col("ListingKey").isNotNull(), 1)).alias("new_listings_count"),
        med("ListPrice", 2).alias("median_list_price"),
    ], [F.col("year_month")])


def market_trends_combined(trends: DataFrame, new_listings: DataFrame) -> DataFrame:
    """Trends full-outer-joined to new listings per month, with absorption.

    Only the two counts are zero-filled; absorption is NULL without listings.
    """
    joined = trends.join(new_listings.select("year_month", "new_listings_count"), "year_month", "full")
    counts = {
        "closed_sales_count": F.coalesce("closed_sales_count", F.lit(0)).cast("long"),
        "new_listings_count": F.coalesce("new_listings_count", F.lit(0)).cast("long"),
    }
    return (joined.withColumns(counts)
            .withColumn("absorption_rate", rnd(safe_ratio("closed_sales_count", "new_listings_count"), 4))
            .select(*TREND_COLUMNS, "new_listings_count", "absorption_rate")
            .orderBy("year_month"))


def _seller_measures() -> list[Column | Measure]:
    return [
        Count("ClosePrice").alias("units_sold"),
        Total("ClosePrice").alias("total_sales_volume"),
        med("ClosePrice", 2).alias("median_close_price"),
        med("DaysOnMarket", 2).alias("median_dom"),
        med("price_per_sqft", 2).alias("median_price_per_sqft"),
        mean("close_to_original_list_ratio", 2).alias("avg_close_to_orig"),
    ]


def first_in_row_order(c: str) -> First:
    """First non-NULL value of ``c`` in row order: rows with both coordinates
    first, then by source file and line."""
    return First(c, order=F.struct((F.col("Latitude").isNull() | F.col("Longitude").isNull()).alias("no_coords"),
                                   F.col("source_file"), F.col("line_no")))


AGENT_KEYS = ["ListAgentFullName", "ListAgentEmail"]


def agent_ranking(sold_iqr: DataFrame, by: str = "total_sales_volume", n: int = 100) -> DataFrame:
    measures = _seller_measures() + [
        first_in_row_order("ListOfficeName").alias("office_name"),
        MostFrequent("CountyOrParish").alias("county"),
        MostFrequent("City").alias("city"),
    ]
    return grouped_report(sold_iqr, AGENT_KEYS, measures, [F.col(by).desc()], n)


def office_ranking(sold_iqr: DataFrame, by: str = "total_sales_volume", n: int = 100) -> DataFrame:
    measures = _seller_measures() + [Distinct("ListAgentFullName").alias("unique_agents")]
    return grouped_report(sold_iqr, ["ListOfficeName"], measures, [F.col(by).desc()], n)


def top_listing_agents(sold_iqr: DataFrame, n: int = 100) -> DataFrame:
    return agent_ranking(sold_iqr, "total_sales_volume", n)


def top_listing_offices(sold_iqr: DataFrame, n: int = 100) -> DataFrame:
    return office_ranking(sold_iqr, "total_sales_volume", n)


def top_agents_by_units(sold_iqr: DataFrame, n: int = 100) -> DataFrame:
    return agent_ranking(sold_iqr, "units_sold", n)


def top_offices_by_units(sold_iqr: DataFrame, n: int = 100) -> DataFrame:
    return office_ranking(sold_iqr, "units_sold", n)


ZIP_KEYS = ["PostalCode", "year_month", "CountyOrParish", "City"]


def zipcode_median_price(sold_iqr: DataFrame) -> DataFrame:
    return grouped_report(sold_iqr, ZIP_KEYS, [
        med("ClosePrice", 2).alias("median_close_price"),
        med("price_per_sqft", 2).alias("median_price_per_sqft"),
        Count("ClosePrice").alias("homes_sold"),
    ], [F.col(k) for k in ZIP_KEYS])


def zipcode_homes_sold(sold_iqr: DataFrame) -> DataFrame:
    return grouped_report(sold_iqr, ZIP_KEYS, [
        Count("ClosePrice").alias("homes_sold"),
        med("ClosePrice", 2).alias("median_close_price"),
        med("DaysOnMarket", 2).alias("median_dom"),
    ], [F.col(k) for k in ZIP_KEYS])


def zipcode_heatmap(sold_iqr: DataFrame) -> DataFrame:
    return grouped_report(sold_iqr, ["PostalCode"], [
        med("ClosePrice", 2).alias("median_close_price"),
        Count("ClosePrice").alias("homes_sold"),
    ], [F.col("PostalCode")])


AGENT_DETAIL_COLUMNS = [
    "year_month", "CloseDate", "ClosePrice", "ListPrice", "OriginalListPrice", "LivingArea",
    "DaysOnMarket", "price_per_sqft", "close_to_original_list_ratio", "ListAgentFullName",
    "ListAgentEmail", "ListOfficeName", "City", "CountyOrParish", "PostalCode", "PropertySubType",
    "BedroomsTotal", "BathroomsTotalInteger", "DistrictName",
]
OFFICE_DETAIL_COLUMNS = [
    "year_month", "CloseDate", "ClosePrice", "ListPrice", "OriginalListPrice", "LivingArea",
    "DaysOnMarket", "price_per_sqft", "close_to_original_list_ratio", "ListOfficeName",
    "ListAgentFullName", "City", "CountyOrParish", "PostalCode", "PropertySubType",
    "BedroomsTotal", "BathroomsTotalInteger", "DistrictName",
]


def detail(sold_iqr: DataFrame, columns: list[str]) -> DataFrame:
    """Row-level projection of the columns that exist, in the given order."""
    return sold_iqr.select(*[c for c in columns if c in sold_iqr.columns])


def agent_detail(sold_iqr: DataFrame) -> DataFrame:
    return detail(sold_iqr, AGENT_DETAIL_COLUMNS)


def office_detail(sold_iqr: DataFrame) -> DataFrame:
    return detail(sold_iqr, OFFICE_DETAIL_COLUMNS)


def slice_market(df: DataFrame, months: tuple[str, str] | None = None, city: list[str] | None = None,
                 county: list[str] | None = None, postal_code: list[str] | None = None,
                 subtype: list[str] | None = None) -> DataFrame:
    """Optional filters applied before any report, since medians cannot be
    re-aggregated from finer groups. ``months`` is an inclusive range."""
    out = df
    if months is not None:
        out = out.where(F.col("year_month").between(months[0], months[1]))
    for c, vals in (("City", city), ("CountyOrParish", county), ("PostalCode", postal_code),
                    ("PropertySubType", subtype)):
        if vals is not None:
            out = out.where(F.col(c).isin(list(vals)))
    return out
