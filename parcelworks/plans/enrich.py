"""The enrichment chain from raw extract lines to the tables every report reads.

    extract lines -> selection -> monthly rate -> validity rules -> features
                  -> school district (point in polygon) -> flags -> outliers

Each function is a lazy ``DataFrame -> DataFrame`` step, so a report is one
plan that Catalyst optimises end to end: the selection and validity filters
reach the Parquet scan, and only the columns a report needs are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelworks.operators import clean, features, outliers, quality, spatial
from parcelworks.sources import boundaries, rates
from parcelworks.sources.tables import Tables, select_lines


def selected_sales(t: Tables) -> DataFrame:
    """Residential sale lines of the plain monthly files (re-filled copies skipped)."""
    return select_lines(t.sold_records)


def selected_listings(t: Tables) -> DataFrame:
    return select_lines(t.listing_records)


def weekly_rates(t: Tables) -> DataFrame:
    return rates.read_rate_series(t.rate_observations)


def monthly_rates(t: Tables) -> DataFrame:
    return rates.monthly_rates(weekly_rates(t))


def sales_with_rates(t: Tables) -> DataFrame:
    return rates.attach_rates(selected_sales(t), monthly_rates(t), "CloseDate")


def listings_with_rates(t: Tables) -> DataFrame:
    return rates.attach_rates(selected_listings(t), monthly_rates(t), "ListingContractDate")


def clean_sales(t: Tables, drop_sparse: bool = False) -> DataFrame:
    """Sales with a rate that pass the validity rules ("clean sales").

    With ``drop_sparse`` the columns more than 90% missing are dropped first,
    which needs one counting job before the plan is built.
    """
    df = sales_with_rates(t)
    if drop_sparse:
        df, _ = clean.drop_sparse_columns(df)
    return clean.valid_sold(df)


def clean_listings(t: Tables, drop_sparse: bool = False) -> DataFrame:
    df = listings_with_rates(t)
    if drop_sparse:
        df, _ = clean.drop_sparse_columns(df)
    return clean.valid_listings(df)


def unified_districts(t: Tables) -> DataFrame:
    """Unified districts with longitude/latitude vertices, ready for the join."""
    return boundaries.select_districts(boundaries.to_wgs84(t.district_boundaries))


def featured_sales(t: Tables, drop_sparse: bool = False) -> DataFrame:
    """Clean sales with every derived feature, before the district join."""
    return features.sold_features(clean_sales(t, drop_sparse))


def enriched_sold(t: Tables, drop_sparse: bool = False) -> DataFrame:
    """Clean sales with rate, features and school district; a sale inside two
    districts appears twice, an unmatched one once with a NULL district."""
    return spatial.attach_district(featured_sales(t, drop_sparse), unified_districts(t))


def featured_listings(t: Tables, drop_sparse: bool = False) -> DataFrame:
    return features.listing_features(clean_listings(t, drop_sparse))


def enriched_listings(t: Tables, drop_sparse: bool = False) -> DataFrame:
    return spatial.attach_district(featured_listings(t, drop_sparse), unified_districts(t))


def flagged_sold(t: Tables) -> DataFrame:
    """Enriched sales with the timeline, coordinate and room-count flags."""
    return quality.all_quality_flags(enriched_sold(t))


def outlier_flagged_sold(enriched: DataFrame) -> DataFrame:
    """Enriched sales with IQR outlier flags from fences computed once over them."""
    return outliers.iqr_flags(enriched, outliers.iqr_fences(enriched))


def sold_iqr(t: Tables) -> DataFrame:
    """Outlier-free enriched sales, which feed the dashboard tables."""
    return outliers.remove_outliers(outlier_flagged_sold(enriched_sold(t)))


def sold_iqr_lines(t: Tables) -> DataFrame:
    """Outlier-free sales, one row per extract line (without district repeats).

    Fences come from the enriched rows, as for ``sold_iqr``; a line's flags do
    not depend on its district, so flagging the lines before the district join
    gives each line once without a shuffle.
    """
    fences = outliers.iqr_fences(enriched_sold(t))
    return outliers.remove_outliers(outliers.iqr_flags(featured_sales(t), fences))
