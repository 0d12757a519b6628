"""Each query against an independent SQL statement of its result, at sf0.01."""

from __future__ import annotations

import pytest

from parcelworks.plans import jobs
from parcelworks.plans import reference_sql as ref

from compare import assert_same_rows

CASES = [
    "monthly_rates", "attach_rates", "clean_sold", "attach_district", "enriched_sold",
    "enriched_listings", "monthly_price_vs_rate", "monthly_dom_trends", "segment_by_county",
    "segment_by_subtype", "segment_by_list_office", "segment_by_mls_area", "segment_by_buyer_office",
    "price_by_county", "price_by_school_district", "dom_distribution_by_county",
    "price_per_sqft_monthly", "list_to_close_ratio_monthly", "top_cities_by_sales",
    "monthly_inventory_vs_sales", "monthly_absorption_rate", "top_districts", "market_summary",
    "iqr_fences", "outlier_free_sold", "monthly_market_trends", "monthly_new_listings",
    "top_listing_agents", "top_agents_by_units", "top_listing_offices", "top_offices_by_units",
    "zipcode_median_price", "zipcode_homes_sold", "sliced_market_trends", "zipcode_heatmap",
    "file_manifest", "rows_per_file", "read_rate_series", "latest_rate_months", "rate_series_summary",
    "timeline_flags", "geo_flags", "negative_room_flags", "listing_quality_flags", "filter_funnel",
    "dom_bucket_distribution", "distinct_property_types", "unified_districts", "read_boundaries",
    "missing_value_report", "profile_extracts", "high_missing_columns", "drop_sparse_columns", "numeric_summary",
    "flag_summary", "feature_summary", "join_coverage", "iqr_outlier_flags", "outlier_detection",
    "outlier_impact", "sold_features", "clean_and_engineer", "combine_monthly_extracts", "combine_all_extracts",
    "enrich_with_rates", "attach_school_districts", "agent_detail", "office_detail", "feature_sample",
    "export_flagged_sold", "boundaries_to_wgs84", "flag_and_segment", "market_analysis", "dashboard_tables",
    "refresh_all_reports", "latest_listing_state", "price_cut_trends",
    "active_inventory_monthly",
]


@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, sf001, getattr(ref, name.upper()))
