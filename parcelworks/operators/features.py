"""Derived pricing, calendar, timeline and days-on-market features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelworks.functions.expr import dom_bucket, rnd, safe_ratio


def price_per_sqft(price_col: str) -> F.Column:
    return rnd(safe_ratio(price_col, "LivingArea"), 2)


def sale_price_columns() -> dict[str, F.Column]:
    """Per-sale ratios: price per square foot, close/list and close/original list."""
    return {
        "price_per_sqft": price_per_sqft("ClosePrice"),
        "list_to_close_ratio": rnd(safe_ratio("ClosePrice", "ListPrice"), 4),
        "close_to_original_list_ratio": rnd(safe_ratio("ClosePrice", "OriginalListPrice"), 4),
    }


def price_reduction_columns() -> dict[str, F.Column]:
    """Cut from original to current list price, in dollars and percent (negative for a rise).

    The percentage is computed from the rounded dollar amount.
    """
    amount = rnd(F.col("OriginalListPrice") - F.col("ListPrice"), 2)
    return {"price_reduction": amount,
            "price_reduction_pct": rnd(safe_ratio(amount, "OriginalListPrice") * 100.0, 2)}


def calendar_columns(close: bool = True) -> dict[str, F.Column]:
    cols = {}
    if close:
        cols.update({"close_year": F.year("CloseDate"), "close_month": F.month("CloseDate"),
                     "close_quarter": F.quarter("CloseDate")})
    cols.update({"list_year": F.year("ListingContractDate"), "list_month": F.month("ListingContractDate")})
    return cols


def timeline_columns(columns: list[str]) -> dict[str, F.Column]:
    """Whole-day spans listing -> purchase contract -> close; negative allowed.

    Without a purchase-contract column both spans are NULL.
    """
    if "PurchaseContractDate" not in columns:
        return {"listing_to_contract_days": F.lit(None).cast("int"),
                "contract_to_close_days": F.lit(None).cast("int")}
    return {"listing_to_contract_days": F.datediff("PurchaseContractDate", "ListingContractDate"),
            "contract_to_close_days": F.datediff("CloseDate", "PurchaseContractDate")}


def with_dom_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("dom_bucket", dom_bucket("DaysOnMarket"))


def sale_price_features(df: DataFrame) -> DataFrame:
    return df.withColumns(sale_price_columns())


def sold_features(clean_sold: DataFrame) -> DataFrame:
    """All derived columns of a clean sale, added in one projection."""
    return clean_sold.withColumns({
        **sale_price_columns(), **calendar_columns(), **price_reduction_columns(),
        **timeline_columns(clean_sold.columns), "dom_bucket": dom_bucket("DaysOnMarket")})


def listing_features(clean_listings: DataFrame) -> DataFrame:
    """Derived columns of a clean listing: price per square foot of the list price,
    price reduction, calendar and days-on-market bucket."""
    return clean_listings.withColumns({
        "price_per_sqft": price_per_sqft("ListPrice"), **price_reduction_columns(),
        **calendar_columns(close=False), "dom_bucket": dom_bucket("DaysOnMarket")})
