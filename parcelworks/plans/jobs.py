"""Named queries over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as Parquet (``sold_records``,
``listing_records``, ``extract_files``, ``rate_observations``,
``district_boundaries``). Every query reads those tables in full and builds
one lazy plan; only the district join and a few profile steps run a small job
on the boundary layer or a one-row aggregate while the plan is built.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelworks.functions.expr import UNKNOWN_MONTH, rnd
from parcelworks.functions.quantiles import Count, median_of, with_quantiles
from parcelworks.operators import clean, features, outliers, profile, quality, reports, spatial
from parcelworks.plans import enrich
from parcelworks.plans.stages import new_run_folder
from parcelworks.sources import boundaries, rates
from parcelworks.sources.tables import Tables, file_manifest as manifest_of, is_skipped_file


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# ------------------------------------------------------------------ sources

def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract files a load reads or skips, with kind and name order."""
    return manifest_of(_t(spark, data_dir).extract_files).orderBy("kind", "file_order")


def rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per selected extract file (before the property-type filter), and a
    total per kind (``source_file`` NULL)."""
    t = _t(spark, data_dir)
    lines = _union([
        t.sold_records.select(F.lit("sold").alias("kind"), "source_file"),
        t.listing_records.select(F.lit("listing").alias("kind"), "source_file"),
    ]).where(~is_skipped_file("source_file"))
    return (lines.rollup("kind", "source_file").agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("kind").isNotNull())
            .orderBy("kind", F.col("source_file").asc_nulls_last()))


def read_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.weekly_rates(_t(spark, data_dir))


def monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.monthly_rates(_t(spark, data_dir)).orderBy("year_month")


def latest_rate_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.latest_months(enrich.monthly_rates(_t(spark, data_dir)), 6)


def rate_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.rate_series_summary(enrich.weekly_rates(_t(spark, data_dir)))


def read_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return boundaries.boundary_shape(_t(spark, data_dir).district_boundaries)


def unified_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.unified_districts(_t(spark, data_dir))


def boundaries_to_wgs84(spark: SparkSession, data_dir: str) -> DataFrame:
    return (boundaries.to_wgs84(_t(spark, data_dir).district_boundaries)
            .select("feature_id", "crs", "coordinates"))


# ------------------------------------------------------------ enrichment

def attach_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.sales_with_rates(_t(spark, data_dir)).select(
        "source_file", "line_no", "year_month", "rate_30yr_fixed")


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns the cleaning step drops as more than 90% missing, per table."""
    t = _t(spark, data_dir)
    return _union([clean.sparse_columns(enrich.sales_with_rates(t), "sold"),
                   clean.sparse_columns(enrich.listings_with_rates(t), "listings")])


def clean_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.clean_sales(_t(spark, data_dir)).select(
        "source_file", "line_no", "ClosePrice", "LivingArea", "DaysOnMarket")


def sold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.featured_sales(_t(spark, data_dir)).select(
        "source_file", "line_no", "close_year", "close_month", "close_quarter", "list_year",
        "list_month", "price_reduction", "price_reduction_pct", "listing_to_contract_days",
        "contract_to_close_days", "dom_bucket")


ENRICHED_SOLD_COLUMNS = ["source_file", "line_no", "year_month", "rate_30yr_fixed", "price_per_sqft",
                         "list_to_close_ratio", "close_to_original_list_ratio", "dom_bucket",
                         "DistrictName"]


def enriched_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.enriched_sold(_t(spark, data_dir)).select(*ENRICHED_SOLD_COLUMNS)


def enriched_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.enriched_listings(_t(spark, data_dir)).select(
        "ListingKey", "year_month", "rate_30yr_fixed", "price_per_sqft", "price_reduction",
        "price_reduction_pct", "dom_bucket", "DistrictName")


def attach_district(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return (spatial.attach_district(enrich.clean_sales(t), enrich.unified_districts(t))
            .select("source_file", "line_no", "DistrictName"))


# -------------------------------------------------------------- quality

def timeline_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.timeline_flags(enrich.clean_sales(_t(spark, data_dir))).select(
        "source_file", "line_no", *quality.TIMELINE_FLAGS)


def geo_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.geo_flags(enrich.clean_sales(_t(spark, data_dir))).select(
        "source_file", "line_no", *quality.GEO_FLAGS)


def negative_room_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.negative_room_flags(enrich.clean_sales(_t(spark, data_dir))).select(
        "source_file", "line_no", *quality.ROOM_FLAGS)


def listing_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate and room-count flags of clean listing lines (before the district join)."""
    df = enrich.clean_listings(_t(spark, data_dir))
    return (df.transform(quality.geo_flags).transform(quality.negative_room_flags)
            .select("ListingKey", "Latitude", "Longitude", *quality.GEO_FLAGS, *quality.ROOM_FLAGS))


def flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.flag_summary(enrich.flagged_sold(_t(spark, data_dir)))


# ------------------------------------------------------------- outliers

def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.iqr_fences(enrich.enriched_sold(_t(spark, data_dir)))


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.approx_fences(enrich.enriched_sold(_t(spark, data_dir)))


OUTLIER_FLAG_COLUMNS = [f"{f}_outlier_flag" for f in outliers.OUTLIER_FIELDS] + ["any_outlier_flag"]


def iqr_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.outlier_flagged_sold(enrich.enriched_sold(_t(spark, data_dir))).select(
        "source_file", "line_no", "DistrictName", *OUTLIER_FLAG_COLUMNS)


def outlier_free_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.sold_iqr(_t(spark, data_dir)).select(
        "source_file", "line_no", "DistrictName", "any_outlier_flag")


def outlier_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.outlier_impact(enrich.outlier_flagged_sold(enrich.enriched_sold(_t(spark, data_dir))))


# -------------------------------------------------------------- profiles

def _combined(t: Tables) -> list[tuple[str, DataFrame]]:
    return [("sold", enrich.selected_sales(t)), ("listings", enrich.selected_listings(t))]


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([profile.schema_profile(spark, df, name) for name, df in _combined(_t(spark, data_dir))])


def distinct_property_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([profile.distinct_values(df, "PropertyType", name)
                   for name, df in _combined(_t(spark, data_dir))])


def _filed(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table as a headed CSV file of that name under ``out_dir``, and return them read back as one."""
    from parcelworks.plans.stages import read_csv, write_csv

    for name, df in tables.items():
        write_csv(df, f"{out_dir}/{name}")
    return _union([read_csv(spark, f"{out_dir}/{name}", df.schema) for name, df in tables.items()])


def _missing_values(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {f"missing_values_{name}": profile.missing_value_report(df, name) for name, df in _combined(_t(spark, data_dir))}


def missing_value_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Missing values per column, also written as ``missing_values_sold`` and ``missing_values_listings``."""
    return _filed(spark, _missing_values(spark, data_dir), out_dir or new_run_folder(spark, "missing-values"))


def high_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.high_missing_columns(_union(list(_missing_values(spark, data_dir).values())))


def numeric_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact summaries of the numeric columns, also written as ``numeric_summary_sold`` and ``numeric_summary_listings``."""
    t = _t(spark, data_dir)
    return _filed(spark, {
        "numeric_summary_sold": profile.numeric_summary(enrich.selected_sales(t), profile.SOLD_NUMERIC, "sold"),
        "numeric_summary_listings": profile.numeric_summary(enrich.selected_listings(t), profile.LISTING_NUMERIC, "listings"),
    }, out_dir or new_run_folder(spark, "numeric-summary"))


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return _union([clean.filter_funnel(enrich.selected_sales(t), clean.sold_rules(), "sold"),
                   clean.filter_funnel(enrich.selected_listings(t), clean.listing_rules(), "listings")])


LINE_FEATURES = ["price_per_sqft", "list_to_close_ratio", "price_reduction", "price_reduction_pct"]
ROW_FEATURES = ["close_to_original_list_ratio", "listing_to_contract_days", "contract_to_close_days"]


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-level features over clean sales; the others over enriched rows."""
    t = _t(spark, data_dir)
    return _union([profile.feature_summary(enrich.featured_sales(t), LINE_FEATURES),
                   profile.feature_summary(enrich.enriched_sold(t), ROW_FEATURES)])


def dom_bucket_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.dom_bucket_distribution(
        features.with_dom_bucket(enrich.clean_sales(_t(spark, data_dir))))


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    has_coords = F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()
    return _union([
        profile.join_coverage(enrich.sales_with_rates(t), "sold", "rate", F.col("rate_30yr_fixed").isNotNull()),
        profile.join_coverage(enrich.listings_with_rates(t), "listings", "rate",
                              F.col("rate_30yr_fixed").isNotNull()),
        profile.join_coverage(enrich.clean_sales(t), "sold", "coordinates", has_coords),
        profile.join_coverage(enrich.clean_listings(t), "listings", "coordinates", has_coords),
        profile.join_coverage(enrich.enriched_sold(t), "sold", "district", F.col("DistrictName").isNotNull()),
        profile.join_coverage(enrich.enriched_listings(t), "listings", "district",
                              F.col("DistrictName").isNotNull()),
    ])


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.market_summary(enrich.enriched_sold(_t(spark, data_dir)))


def feature_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five enriched sales with a listing-to-contract span (a sampling report)."""
    df = quality.timeline_flags(enrich.enriched_sold(_t(spark, data_dir)))
    no_coords = F.col("Latitude").isNull() | F.col("Longitude").isNull()
    return (df.where(F.col("listing_to_contract_days").isNotNull())
            .orderBy(no_coords, "source_file", "line_no")
            .limit(5)
            .select("ListingContractDate", "PurchaseContractDate", "CloseDate",
                    "listing_to_contract_days", "contract_to_close_days", "negative_timeline_flag"))


# -------------------------------------------------------------- segments

def segment_by_county(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sales by county, most sales first, also written as ``segment_by_county``."""
    return _filed(spark, {"segment_by_county": reports.segment_by_county(enrich.enriched_sold(_t(spark, data_dir)))},
                  out_dir or new_run_folder(spark, "segment"))


def segment_by_subtype(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_by_subtype(enrich.enriched_sold(_t(spark, data_dir)))


def segment_by_list_office(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_by_list_office(enrich.enriched_sold(_t(spark, data_dir)))


def segment_by_mls_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_by_mls_area(enrich.enriched_sold(_t(spark, data_dir)))


def segment_by_buyer_office(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_by_buyer_office(enrich.enriched_sold(_t(spark, data_dir)))


def top_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return _union([reports.top_districts(enrich.enriched_sold(t), "sold"),
                   reports.top_districts(enrich.enriched_listings(t), "listings")])


# ---------------------------------------------------------------- market

def monthly_price_vs_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_price_vs_rate(enrich.enriched_sold(_t(spark, data_dir)))


def monthly_dom_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_dom_trends(enrich.enriched_sold(_t(spark, data_dir)))


def monthly_inventory_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return reports.monthly_inventory_vs_sales(enrich.enriched_listings(t), enrich.enriched_sold(t))


def monthly_absorption_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return reports.monthly_absorption_rate(enrich.enriched_listings(t), enrich.enriched_sold(t))


def price_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_by_county(enrich.enriched_sold(_t(spark, data_dir)))


def price_by_school_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_by_school_district(enrich.enriched_sold(_t(spark, data_dir)))


def dom_distribution_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dom_distribution_by_county(enrich.enriched_sold(_t(spark, data_dir)))


def price_per_sqft_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_per_sqft_monthly(enrich.enriched_sold(_t(spark, data_dir)))


def list_to_close_ratio_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.list_to_close_ratio_monthly(enrich.enriched_sold(_t(spark, data_dir)))


def top_cities_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_cities_by_sales(enrich.enriched_sold(_t(spark, data_dir)))


# ------------------------------------------------------------- dashboard

def monthly_market_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_market_trends(enrich.sold_iqr(_t(spark, data_dir)))


def monthly_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_new_listings(enrich.enriched_listings(_t(spark, data_dir)))


def market_trends_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return reports.market_trends_combined(reports.monthly_market_trends(enrich.sold_iqr(t)),
                                          reports.monthly_new_listings(enrich.enriched_listings(t)))


def top_listing_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_listing_agents(enrich.sold_iqr(_t(spark, data_dir)))


def top_listing_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_listing_offices(enrich.sold_iqr(_t(spark, data_dir)))


def top_agents_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_agents_by_units(enrich.sold_iqr(_t(spark, data_dir)))


def top_offices_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_offices_by_units(enrich.sold_iqr(_t(spark, data_dir)))


def zipcode_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zipcode_median_price(enrich.sold_iqr(_t(spark, data_dir)))


def zipcode_homes_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zipcode_homes_sold(enrich.sold_iqr(_t(spark, data_dir)))


def agent_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.agent_detail(enrich.sold_iqr(_t(spark, data_dir)))


def office_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.office_detail(enrich.sold_iqr(_t(spark, data_dir)))


# Default slice of the one-area dashboard: one city over one calendar year.
SLICE_CITY = "Port Alder"
SLICE_MONTHS = ("2025-01", "2025-12")
# Default period of the postal-code heat map.
HEATMAP_MONTHS = ("2026-01", "2026-12")


def sliced_market_trends(spark: SparkSession, data_dir: str, city: str = SLICE_CITY,
                         months: tuple[str, str] = SLICE_MONTHS) -> DataFrame:
    """Monthly trends of one city and period, filtered before aggregating."""
    sliced = reports.slice_market(enrich.sold_iqr(_t(spark, data_dir)), months=months, city=[city])
    return reports.monthly_market_trends(sliced)


def zipcode_heatmap(spark: SparkSession, data_dir: str,
                    months: tuple[str, str] = HEATMAP_MONTHS) -> DataFrame:
    return reports.zipcode_heatmap(reports.slice_market(enrich.sold_iqr(_t(spark, data_dir)), months=months))


def approx_unique_agents_by_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct agents per office from a HyperLogLog sketch (fixed size per office).

    The sketch lists its values one by one while they are few, so small offices
    come out exact; larger ones lie within a few percent.
    """
    df = enrich.sold_iqr(_t(spark, data_dir))
    return reports.grouped_report(
        df, ["ListOfficeName"],
        [F.hll_sketch_estimate(F.hll_sketch_agg("ListAgentFullName", 14)).cast("double").alias("unique_agents_estimate")],
        [F.col("ListOfficeName")])


def approx_median_price_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    df = enrich.sold_iqr(_t(spark, data_dir))
    return reports.grouped_report(df, ["PostalCode"], [
        F.count("ClosePrice").alias("homes_sold"),
        F.percentile_approx("ClosePrice", 0.5, 10000).cast("double").alias("median_close_price_estimate"),
    ], [F.col("PostalCode")])



# ---------------------------------------------------------- stage jobs
# Each runs the pipeline up to its stage in a fresh run folder under the
# session's shared checkpoint folder and returns the stage's main result.

def _pipeline(spark: SparkSession, data_dir: str, name: str, out_dir: str | None = None):
    from parcelworks.plans.stages import Pipeline, new_run_folder

    return Pipeline(spark, _t(spark, data_dir), out_dir or new_run_folder(spark, name))


LINE_COLUMNS = ["source_file", "line_no", "ListingKey", "PropertyType"]


def combine_monthly_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipeline(spark, data_dir, "combine")
    p.combine_monthly_extracts()
    return p.table("combine_monthly_extracts", "combined_sold").select(*LINE_COLUMNS)


def combine_all_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second loader: every matching extract file, re-filled copies included."""
    p = _pipeline(spark, data_dir, "combine-all")
    res = p.combine_monthly_extracts(exclude=None, allow_empty=True)
    if "combined_sold" not in res.tables:
        return spark.createDataFrame([], "source_file string, line_no bigint, ListingKey string, "
                                         "PropertyType string")
    return p.table("combine_monthly_extracts", "combined_sold").select(*LINE_COLUMNS)


def profile_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipeline(spark, data_dir, "profile")
    p.profile_extracts()
    schema = "table_name string, column_name string, missing_count bigint, missing_percent double"
    from parcelworks.plans.stages import read_csv

    res = p.results["profile_extracts"]
    return (read_csv(spark, res.tables["missing_values_sold"], schema)
            .unionByName(read_csv(spark, res.tables["missing_values_listings"], schema)))


def enrich_with_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipeline(spark, data_dir, "rates")
    p.enrich_with_rates()
    return p.table("enrich_with_rates", "sold_with_rates").select(
        "source_file", "line_no", "year_month", "rate_30yr_fixed")


def clean_and_engineer(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipeline(spark, data_dir, "clean")
    p.clean_and_engineer()
    return p.table("clean_and_engineer", "clean_sold").select(
        "source_file", "line_no", "close_year", "close_month", "close_quarter", "price_reduction",
        "price_reduction_pct", "dom_bucket")


def attach_school_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipeline(spark, data_dir, "districts")
    p.attach_school_districts()
    return p.table("attach_school_districts", "sold_with_districts").select(
        "source_file", "line_no", "DistrictName")


SEGMENT_TABLES = ["segment_by_county", "segment_by_subtype", "segment_by_list_office",
                  "segment_by_mls_area", "segment_by_buyer_office"]


def flag_and_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipeline(spark, data_dir, "flags")
    p.flag_and_segment()
    return p.report_counts("flag_and_segment", SEGMENT_TABLES)


def market_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipeline(spark, data_dir, "market")
    p.market_analysis()
    return p.report_counts("market_analysis", p.MARKET_TABLES)


def outlier_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipeline(spark, data_dir, "outliers")
    p.outlier_detection()
    return p.table("outlier_detection", "flagged_sold").select(
        "source_file", "line_no", "DistrictName", "any_outlier_flag")


def dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipeline(spark, data_dir, "dashboard")
    p.dashboard_tables()
    return p.report_counts("dashboard_tables", p.DASHBOARD_TABLES)


def written_reports(p) -> DataFrame:
    """One row per report table of a finished pipeline, with its row count."""
    return (p.report_counts("flag_and_segment", SEGMENT_TABLES)
            .unionByName(p.report_counts("market_analysis", p.MARKET_TABLES))
            .unionByName(p.report_counts("dashboard_tables", p.DASHBOARD_TABLES)))


def refresh_all_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every stage in dependency order; rerun with the same ``out_dir`` to resume."""
    p = _pipeline(spark, data_dir, "refresh", out_dir)
    p.run_all()
    return written_reports(p)


def export_flagged_sold(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the flagged enriched sales as headed CSV and return them read back.

    The written table takes the place of the one that an earlier run left in ``out_dir``.
    """
    from parcelworks.plans.stages import export_flagged_sold as export
    from parcelworks.plans.versions import PublishedFolder

    published = PublishedFolder(spark, f"{out_dir or new_run_folder(spark, 'export')}/enriched_sold_flagged")
    path = published.next_path()
    back = export(spark, quality.all_quality_flags(enrich.enriched_sold(_t(spark, data_dir))), path)
    published.publish(path)
    return back.select("source_file", "line_no", "DistrictName", "CloseDate", "ListingContractDate",
                       "PurchaseContractDate", "ContractStatusChangeDate", "negative_timeline_flag")


# ------------------------------------------------------------ estimation

def sale_price_estimate(spark: SparkSession, data_dir: str,
                        split_date: str = "2026-07-01") -> DataFrame:
    """Estimated close price of each held-out outlier-free sale (closing on or
    after ``split_date``), from group medians learned on earlier sales."""
    from parcelworks.operators import pricing

    lines = enrich.sold_iqr_lines(_t(spark, data_dir)).select(
        "source_file", "line_no", "CloseDate", "ClosePrice", "ListPrice", "LivingArea", "City", "CountyOrParish")
    # The model makes several passes over the sales; a reliable checkpoint in
    # the shared folder computes the outlier-free lines (district join and
    # fences included) once and cuts the lineage.
    lines = lines.checkpoint(eager=True)
    train, test = pricing.split_by_close_date(lines, split_date)
    model = pricing.fit_price_model(train)
    return pricing.predict_prices(model, test).select("source_file", "line_no", "predicted_close_price")


# ------------------------------------------------------------- area report

AREA_CITY = "Port Alder"


def area_report(spark: SparkSession, data_dir: str, city: str = AREA_CITY,
                months: tuple[str, str] | None = None, top: int = 10) -> DataFrame:
    """Figures for a one-area market report, as one long table.

    Both fact tables are sliced to the area (and optional month range) before
    any aggregate. Sections: ``trends`` (monthly prices, days on market, sales,
    new listings and absorption), ``pricing`` and ``activity`` (whole-period
    figures), ``top_agents`` and ``top_offices`` (by sales volume). Each row
    is (section, label, metric, value).
    """
    t = _t(spark, data_dir)
    # Every section reads the slices, so they're computed and written once.
    sold = reports.slice_market(enrich.sold_iqr(t), months=months, city=[city]).checkpoint()
    listings = reports.slice_market(enrich.enriched_listings(t), months=months, city=[city]).checkpoint()
    trends = reports.market_trends_combined(reports.monthly_market_trends(sold),
                                            reports.monthly_new_listings(listings))

    def long(df: DataFrame, section: str, label: F.Column, metrics: list[str]) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                            for m in metrics])
        return df.select(F.lit(section).alias("section"), label.cast("string").alias("label"),
                         F.inline(entries))

    pricing = with_quantiles(sold, [], [
        median_of("ClosePrice").alias("median_close_price"),
        median_of("price_per_sqft").alias("median_price_per_sqft"),
        median_of("list_to_close_ratio").alias("median_list_to_close"),
        median_of("close_to_original_list_ratio").alias("median_close_to_orig"),
        median_of("DaysOnMarket").alias("median_dom")])
    activity_sold = sold.agg(F.count("ClosePrice").alias("closed_sales"),
                             F.count_distinct("ListAgentFullName").alias("active_agents"),
                             F.count_distinct("ListOfficeName").alias("active_offices"))
    activity_list = listings.agg(F.count("ListingKey").alias("new_listings"))
    agents = reports.top_listing_agents(sold, top)
    offices = reports.top_listing_offices(sold, top)
    return _union([
        long(trends, "trends", F.col("year_month"),
             ["median_close_price", "median_price_per_sqft", "median_dom", "closed_sales_count",
              "new_listings_count", "absorption_rate"]),
        long(pricing, "pricing", F.lit(city), ["median_close_price", "median_price_per_sqft",
                                                "median_list_to_close", "median_close_to_orig", "median_dom"]),
        long(activity_sold, "activity", F.lit(city), ["closed_sales", "active_agents", "active_offices"]),
        long(activity_list, "activity", F.lit(city), ["new_listings"]),
        long(agents, "top_agents", F.concat_ws(" ", "ListAgentFullName", F.concat(F.lit("<"), "ListAgentEmail", F.lit(">"))),
             ["units_sold", "total_sales_volume", "median_close_price"]),
        long(offices, "top_offices", F.col("ListOfficeName"),
             ["units_sold", "total_sales_volume", "unique_agents"]),
    ])


# ------------------------------------------------------- listing activity

def latest_listing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent extract line of each listing, and how many lines it has.

    A listing is re-extracted month after month with a new status, price and
    days on market; its state is the line with the latest
    ``ModificationTimestamp``. Ties go to the later file name, then to the
    larger status, price, original price, days on market and listing date
    (NULL lowest), so the choice never depends on row order. One partial and
    final aggregate per key: a listing with very many lines is combined
    map-side, never collected into one task.
    """
    lines = enrich.selected_listings(_t(spark, data_dir)).where(F.col("ListingKey").isNotNull())
    low = {"StandardStatus": F.lit(""), "ListPrice": F.lit(-1.0e308), "OriginalListPrice": F.lit(-1.0e308),
           "DaysOnMarket": F.lit(-1.0e308), "ListingContractDate": F.lit("0001-01-01").cast("date")}
    order = F.struct("ModificationTimestamp", "source_file",
                     *[F.coalesce(F.col(c), v).alias(c) for c, v in low.items()])
    state = F.struct("source_file", "ModificationTimestamp", "StandardStatus", "ListingContractDate",
                     "ListPrice", "OriginalListPrice", "DaysOnMarket")
    return (lines.groupBy("ListingKey")
            .agg(F.max_by(state, order).alias("s"), F.count(F.lit(1)).alias("extract_lines"))
            .select("ListingKey", "s.*", "extract_lines"))


def price_cut_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing month: clean listing lines, how many were cut below their
    original price, the share in percent and the median cut of those."""
    df = enrich.featured_listings(_t(spark, data_dir))
    cut = F.col("price_reduction") > 0
    return reports.grouped_report(df, ["year_month"], [
        Count(F.lit(1)).alias("listings"),
        Count(F.when(cut, 1)).alias("reduced"),
        median_of(F.when(cut, F.col("price_reduction_pct")), 2).alias("median_reduction_pct"),
    ]).select("year_month", "listings", "reduced", rnd(F.try_divide("reduced", "listings") * 100.0, 2).alias("reduced_percent"),
              "median_reduction_pct").orderBy("year_month")


def active_inventory_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active listings per month beside clean sales closed that month.

    A listing keeps the last status it was reported with in a month's extract until a
    later extract reports it again or it is sold. Absorption is clean sale lines closed
    in the month over that inventory, NULL without inventory. Each spell of activity is
    one arrival and one departure, so the running count sees a few rows per month.
    """
    t = _t(spark, data_dir)
    month = F.to_date(F.regexp_extract("source_file", r"(\d{6})", 1), "yyyyMM")
    reported = (enrich.selected_listings(t).where(F.col("ListingKey").isNotNull() & F.col("source_file").rlike(r"\d{6}"))
                .groupBy("ListingKey", month.alias("month"))
                .agg(F.max(F.struct("ModificationTimestamp", "source_file", "StandardStatus"))["StandardStatus"].alias("status")))
    sold = (enrich.selected_sales(t).where("ListingKey IS NOT NULL").groupBy("ListingKey")
            .agg(F.trunc(F.min("CloseDate"), "month").alias("sold_month")))
    again = F.lead("month").over(Window.partitionBy("ListingKey").orderBy("month"))
    spells = (reported.withColumn("again", again).where(F.col("status") == "Active").join(sold, "ListingKey", "left")
              .select("month", F.least("again", "sold_month").alias("until")).where("until IS NULL OR until > month"))
    changes = (spells.select(F.inline(F.array(F.struct("month", F.lit(1).alias("change")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("change")))))
               .withColumn("extract", F.lit(False)).unionByName(reported.select("month", F.lit(0).alias("change"), F.lit(True).alias("extract"))))
    sales = enrich.clean_sales(t).groupBy("year_month").agg(F.count(F.lit(1)).alias("closed_sales"))
    months = (changes.where("month IS NOT NULL").groupBy(F.date_format("month", "yyyy-MM").alias("year_month")).agg(F.sum("change").alias("change"), F.max("extract").alias("extract"))
              .join(sales, "year_month", "full"))
    active = F.coalesce(F.sum("change").over(Window.orderBy("year_month")), F.lit(0))  # over a row per month
    return (months.where(F.col("year_month") != UNKNOWN_MONTH).withColumn("active_listings", active)
            .where("extract OR closed_sales IS NOT NULL")  # a listing's sale may fall in a month without either
            .select("year_month", "active_listings", F.coalesce("closed_sales", F.lit(0)).alias("closed_sales"))
            .withColumn("absorption_rate", rnd(F.try_divide(F.col("closed_sales"), F.col("active_listings")), 4))
            .orderBy("year_month"))
