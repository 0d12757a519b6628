"""The batch pipeline as resumable stages that write their tables once.

    combine -> profile -> rates -> clean -> districts -> flags/segments
            -> market tables -> outliers -> dashboard tables

Every stage reads the Parquet tables of the stages before it, so each stage
cuts the lineage and a lost executor only recomputes the current stage.
A stage writes into a fresh attempt folder and, once all of its tables are
committed, records a small completion marker naming that folder. A rerun
skips completed stages and reads their tables through the markers; an attempt
that stopped half-way is never read, so no row is written twice.

Run folders live under the shared folder the session names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.operators import clean, features, outliers, profile, quality, reports, spatial
from parcelworks.plans.paths import new_run_folder, path_exists, read_text, write_parquet, write_text
from parcelworks.sources import boundaries, rates
from parcelworks.sources.tables import (Tables, file_manifest, lines_in_files, select_lines)

STAGES = ["combine_monthly_extracts", "profile_extracts", "enrich_with_rates", "clean_and_engineer",
          "attach_school_districts", "flag_and_segment", "market_analysis", "outlier_detection",
          "dashboard_tables"]

# Independent tables of a stage are written by concurrent Spark jobs; small
# report tables leave most cores idle when written one after another.
PARALLEL_WRITES = 4

# Columns later stages need; a stage fails naming the first one that is missing.
SOLD_REQUIRED = ["CloseDate", "ListingContractDate", "ClosePrice", "ListPrice", "OriginalListPrice",
                 "LivingArea", "DaysOnMarket", "Latitude", "Longitude", "CountyOrParish", "City",
                 "PostalCode", "ListAgentFullName", "ListAgentEmail", "ListOfficeName"]
LISTING_REQUIRED = ["ListingKey", "ListingContractDate", "ListPrice", "OriginalListPrice", "LivingArea",
                    "DaysOnMarket", "Latitude", "Longitude"]
DATE_COLUMNS = ["CloseDate", "ListingContractDate", "PurchaseContractDate", "ContractStatusChangeDate"]


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Headed CSV with RFC 4180 quoting. Small reports go to one file; large
    tables keep their partitioning."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode("errorifexists")
     .option("header", True).option("escape", '"').option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


@dataclass
class StageResult:
    tables: dict[str, str]          # table name -> committed path
    formats: dict[str, str]         # table name -> "parquet" | "csv"


class Pipeline:
    """Runs the stages into ``out_dir``; completed stages are skipped on rerun."""

    def __init__(self, spark: SparkSession, t: Tables, out_dir: str):
        self.spark = spark
        self.t = t
        self.out_dir = out_dir.rstrip("/")
        self.results: dict[str, StageResult] = {}

    # ---------------------------------------------------------- bookkeeping
    def _marker(self, stage: str) -> str:
        return f"{self.out_dir}/{stage}/_COMPLETED.json"

    def _run(self, stage: str, body: Callable[[str, dict, dict], None]) -> StageResult:
        if stage in self.results:
            return self.results[stage]
        marker = self._marker(stage)
        if path_exists(self.spark, marker):
            info = json.loads(read_text(self.spark, marker))
            res = StageResult(info["tables"], info["formats"])
        else:
            attempt = f"{self.out_dir}/{stage}/attempt-{uuid.uuid4().hex}"
            tables: dict[str, str] = {}
            formats: dict[str, str] = {}
            body(attempt, tables, formats)
            write_text(self.spark, marker, json.dumps({"tables": tables, "formats": formats}))
            res = StageResult(tables, formats)
        self.results[stage] = res
        return res

    def _put(self, attempt: str, tables: dict, formats: dict, name: str, df: DataFrame,
             fmt: str = "parquet", single_file: bool = True) -> None:
        path = f"{attempt}/{name}"
        if fmt == "parquet":
            write_parquet(df, path)
        else:
            write_csv(df, path, single_file)
        tables[name] = path
        formats[name] = fmt

    def _put_all(self, attempt: str, tables: dict, formats: dict,
                 items: list[tuple[str, DataFrame, str, bool]]) -> None:
        """Write independent tables concurrently; each is one Spark job."""
        def one(item):
            name, df, fmt, single = item
            path = f"{attempt}/{name}"
            if fmt == "parquet":
                write_parquet(df, path)
            else:
                write_csv(df, path, single)
            return name, path, fmt

        with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
            for name, path, fmt in pool.map(one, items):
                tables[name] = path
                formats[name] = fmt

    def table(self, stage: str, name: str) -> DataFrame:
        res = self.results[stage]
        path = res.tables[name]
        if res.formats[name] == "parquet":
            return self.spark.read.parquet(path)
        return read_csv(self.spark, path)

    def count(self, stage: str, name: str) -> int:
        return self.table(stage, name).count()

    # ---------------------------------------------------------------- stages
    def combine_monthly_extracts(self, exclude: str | None = "filled",
                                 allow_empty: bool = False) -> StageResult:
        """Select extract files by name, keep residential lines, write both tables.

        ``exclude=None`` is the second loader, which keeps re-filled copies.
        Without any selected file the stage fails, or with ``allow_empty``
        writes nothing.
        """
        def body(a, tables, formats):
            manifest = file_manifest(self.t.extract_files, exclude=exclude)
            chosen = manifest.where("selected").select("kind").distinct().collect()
            if not chosen:
                if allow_empty:
                    return
                raise ValueError("no extract file selected")
            sold = lines_in_files(select_lines(self.t.sold_records, exclude), manifest, "sold")
            listings = lines_in_files(select_lines(self.t.listing_records, exclude), manifest, "listing")
            lines = (self.t.sold_records.select(F.lit("sold").alias("kind"), "source_file")
                     .unionByName(self.t.listing_records.select(F.lit("listing").alias("kind"),
                                                                "source_file")))
            if exclude is not None:
                lines = lines.where(~F.lower("source_file").contains(exclude.lower()))
            per_file = (lines.rollup("kind", "source_file").agg(F.count(F.lit(1)).alias("rows"))
                        .where(F.col("kind").isNotNull()))
            self._put_all(a, tables, formats, [("rows_per_file", per_file, "csv", True),
                                               ("combined_sold", sold, "parquet", True),
                                               ("combined_listings", listings, "parquet", True)])
        return self._run("combine_monthly_extracts", body)

    def profile_extracts(self) -> StageResult:
        self.combine_monthly_extracts()

        def body(a, tables, formats):
            sold = self.table("combine_monthly_extracts", "combined_sold")
            listings = self.table("combine_monthly_extracts", "combined_listings")
            items = []
            for name, df, cols in (("sold", sold, profile.SOLD_NUMERIC),
                                   ("listings", listings, profile.LISTING_NUMERIC)):
                types = profile.distinct_values(df, "PropertyType", name).collect()
                if len(types) > 1:
                    raise ValueError(f"{name}: more than one property type after selection: "
                                     f"{[r['PropertyType'] for r in types]}")
                items += [(f"property_types_{name}", profile.distinct_values(df, "PropertyType", name), "csv", True),
                          (f"missing_values_{name}", profile.missing_value_report(df, name), "csv", True),
                          (f"numeric_summary_{name}", profile.numeric_summary(df, cols, name), "csv", True),
                          (f"schema_{name}", profile.schema_profile(self.spark, df, name), "csv", True)]
            self._put_all(a, tables, formats, items)
            reports_ = (self.table_csv(tables, "missing_values_sold")
                        .unionByName(self.table_csv(tables, "missing_values_listings")))
            self._put(a, tables, formats, "high_missing_columns", profile.high_missing_columns(reports_), "csv")
        return self._run("profile_extracts", body)

    def table_csv(self, tables: dict, name: str) -> DataFrame:
        return read_csv(self.spark, tables[name], "table_name string, column_name string, "
                                                   "missing_count bigint, missing_percent double")

    def enrich_with_rates(self) -> StageResult:
        self.combine_monthly_extracts()

        def body(a, tables, formats):
            monthly = rates.monthly_rates(rates.read_rate_series(self.t.rate_observations))
            self._put(a, tables, formats, "monthly_rates", monthly.orderBy("year_month"), "csv")
            m = read_csv(self.spark, tables["monthly_rates"], "year_month string, rate_30yr_fixed double")
            sold = rates.attach_rates(self.table("combine_monthly_extracts", "combined_sold"), m, "CloseDate")
            listings = rates.attach_rates(self.table("combine_monthly_extracts", "combined_listings"), m,
                                          "ListingContractDate")
            self._put_all(a, tables, formats, [("sold_with_rates", sold, "parquet", True),
                                               ("listings_with_rates", listings, "parquet", True)])
            cover = (profile.join_coverage(self.spark.read.parquet(tables["sold_with_rates"]), "sold", "rate",
                                           F.col("rate_30yr_fixed").isNotNull())
                     .unionByName(profile.join_coverage(self.spark.read.parquet(tables["listings_with_rates"]),
                                                        "listings", "rate", F.col("rate_30yr_fixed").isNotNull())))
            self._put(a, tables, formats, "rate_coverage", cover, "csv")
        return self._run("enrich_with_rates", body)

    def clean_and_engineer(self) -> StageResult:
        self.enrich_with_rates()

        def body(a, tables, formats):
            sold, dropped_s = clean.drop_sparse_columns(self.table("enrich_with_rates", "sold_with_rates"))
            listings, dropped_l = clean.drop_sparse_columns(self.table("enrich_with_rates", "listings_with_rates"))
            clean.require_columns(sold, SOLD_REQUIRED, "clean_and_engineer (sold)")
            clean.require_columns(listings, LISTING_REQUIRED, "clean_and_engineer (listings)")
            dropped = self.spark.createDataFrame(
                [("sold", c) for c in dropped_s] + [("listings", c) for c in dropped_l],
                "table_name string, column_name string")
            self._put(a, tables, formats, "dropped_columns", dropped, "csv")
            funnel = (clean.filter_funnel(sold, clean.sold_rules(), "sold")
                      .unionByName(clean.filter_funnel(listings, clean.listing_rules(), "listings")))
            self._put(a, tables, formats, "filter_funnel", funnel, "csv")
            self._put_all(a, tables, formats, [
                ("clean_sold", features.sold_features(clean.valid_sold(sold)), "parquet", True),
                ("clean_listings", features.listing_features(clean.valid_listings(listings)), "parquet", True)])
            cs = self.spark.read.parquet(tables["clean_sold"])
            summary = profile.feature_summary(cs, ["price_per_sqft", "list_to_close_ratio", "price_reduction",
                                                   "price_reduction_pct"])
            self._put(a, tables, formats, "feature_summary", summary, "csv")
            self._put(a, tables, formats, "dom_bucket_distribution", profile.dom_bucket_distribution(cs), "csv")
        return self._run("clean_and_engineer", body)

    def attach_school_districts(self) -> StageResult:
        self.clean_and_engineer()

        def body(a, tables, formats):
            layer = boundaries.select_districts(boundaries.to_wgs84(self.t.district_boundaries))
            self._put(a, tables, formats, "unified_districts", layer)
            layer = self.spark.read.parquet(tables["unified_districts"])
            sold = spatial.attach_district(self.table("clean_and_engineer", "clean_sold"), layer)
            listings = spatial.attach_district(self.table("clean_and_engineer", "clean_listings"), layer)
            self._put_all(a, tables, formats, [("sold_with_districts", sold, "parquet", True),
                                               ("listings_with_districts", listings, "parquet", True)])
            s = self.spark.read.parquet(tables["sold_with_districts"])
            li = self.spark.read.parquet(tables["listings_with_districts"])
            matched = F.col("DistrictName").isNotNull()
            cover = (profile.join_coverage(s, "sold", "district", matched)
                     .unionByName(profile.join_coverage(li, "listings", "district", matched)))
            self._put(a, tables, formats, "district_coverage", cover, "csv")
            top = reports.top_districts(s, "sold").unionByName(reports.top_districts(li, "listings"))
            self._put(a, tables, formats, "top_districts", top, "csv")
        return self._run("attach_school_districts", body)

    SEGMENT_TABLES = {
        "segment_by_county": reports.segment_by_county,
        "segment_by_subtype": reports.segment_by_subtype,
        "segment_by_list_office": reports.segment_by_list_office,
        "segment_by_mls_area": reports.segment_by_mls_area,
        "segment_by_buyer_office": reports.segment_by_buyer_office,
    }
    SEGMENT_KEYS = {"segment_by_subtype": "PropertySubType", "segment_by_mls_area": "MLSAreaMajor",
                    "segment_by_buyer_office": "BuyerOfficeName", "segment_by_list_office": "ListOfficeName"}

    def flag_and_segment(self) -> StageResult:
        self.attach_school_districts()

        def body(a, tables, formats):
            sold = quality.all_quality_flags(self.table("attach_school_districts", "sold_with_districts"))
            listings = (self.table("attach_school_districts", "listings_with_districts")
                        .transform(quality.geo_flags).transform(quality.negative_room_flags))
            self._put_all(a, tables, formats, [("enriched_sold", sold, "parquet", True),
                                               ("enriched_listings", listings, "parquet", True)])
            s = self.spark.read.parquet(tables["enriched_sold"])
            items = [(name, fn(s), "csv", True) for name, fn in self.SEGMENT_TABLES.items()
                     if self.SEGMENT_KEYS.get(name) is None or self.SEGMENT_KEYS[name] in s.columns]
            items.append(("flag_summary", quality.flag_summary(s), "csv", True))
            self._put_all(a, tables, formats, items)
        return self._run("flag_and_segment", body)

    MARKET_TABLES = ["monthly_price_vs_rate", "monthly_dom_trends", "monthly_inventory_vs_sales",
                     "monthly_absorption_rate", "price_by_county", "price_by_school_district",
                     "dom_distribution_by_county", "price_per_sqft_monthly", "list_to_close_ratio_monthly",
                     "top_cities_by_sales"]

    def market_analysis(self) -> StageResult:
        self.flag_and_segment()

        def body(a, tables, formats):
            s = self.table("flag_and_segment", "enriched_sold")
            li = self.table("flag_and_segment", "enriched_listings")
            items = []
            for name in self.MARKET_TABLES:
                fn = getattr(reports, name)
                df = fn(li, s) if name in ("monthly_inventory_vs_sales", "monthly_absorption_rate") else fn(s)
                items.append((name, df, "csv", True))
            items.append(("market_summary", reports.market_summary(s), "csv", True))
            self._put_all(a, tables, formats, items)
        return self._run("market_analysis", body)

    def outlier_detection(self) -> StageResult:
        self.flag_and_segment()

        def body(a, tables, formats):
            s = self.table("flag_and_segment", "enriched_sold")
            fences = outliers.iqr_fences(s)
            self._put(a, tables, formats, "iqr_fences", fences, "csv")
            f = read_csv(self.spark, tables["iqr_fences"], "field string, q1 double, q3 double, iqr double, "
                                                           "lower_fence double, upper_fence double")
            flagged = outliers.iqr_flags(s, f)
            self._put(a, tables, formats, "flagged_sold", flagged)
            fl = self.spark.read.parquet(tables["flagged_sold"])
            self._put(a, tables, formats, "sold_iqr", outliers.remove_outliers(fl))
            counts = quality.flag_summary(fl, [f"{x}_outlier_flag" for x in outliers.OUTLIER_FIELDS]
                                          + ["any_outlier_flag"])
            self._put_all(a, tables, formats, [("outlier_counts", counts, "csv", True),
                                               ("outlier_impact", outliers.outlier_impact(fl), "csv", True)])
        return self._run("outlier_detection", body)

    DASHBOARD_TABLES = ["monthly_market_trends", "monthly_new_listings", "market_trends_combined",
                        "top_listing_agents", "top_listing_offices", "zipcode_median_price",
                        "zipcode_homes_sold", "agent_detail", "office_detail"]

    def dashboard_tables(self) -> StageResult:
        self.outlier_detection()

        def body(a, tables, formats):
            s = self.table("outlier_detection", "sold_iqr")
            li = self.table("flag_and_segment", "enriched_listings")
            trends = reports.monthly_market_trends(s)
            new = reports.monthly_new_listings(li)
            built = {
                "monthly_market_trends": trends,
                "monthly_new_listings": new,
                "market_trends_combined": reports.market_trends_combined(trends, new),
                "top_listing_agents": reports.top_listing_agents(s),
                "top_listing_offices": reports.top_listing_offices(s),
                "zipcode_median_price": reports.zipcode_median_price(s),
                "zipcode_homes_sold": reports.zipcode_homes_sold(s),
                "agent_detail": reports.agent_detail(s),
                "office_detail": reports.office_detail(s),
            }
            self._put_all(a, tables, formats, [
                (name, built[name], "csv", name not in ("agent_detail", "office_detail"))
                for name in self.DASHBOARD_TABLES])
        return self._run("dashboard_tables", body)

    def run_all(self) -> None:
        """Every stage in dependency order.

        Stages that only share finished inputs run side by side as concurrent
        Spark jobs: the profile beside the enrichment chain, and the market
        tables beside outlier detection and the dashboard tables. Each stage
        still runs once, after everything it reads is committed.
        """
        self.combine_monthly_extracts()
        with ThreadPoolExecutor(max_workers=2) as pool:
            done = [pool.submit(self.profile_extracts), pool.submit(self.flag_and_segment)]
            for f in done:
                f.result()
        with ThreadPoolExecutor(max_workers=2) as pool:
            done = [pool.submit(self.market_analysis), pool.submit(self.dashboard_tables)]
            for f in done:
                f.result()

    def report_counts(self, stage: str, names: list[str]) -> DataFrame:
        """One row per written report table of a stage with its row count."""
        res = self.results[stage]
        present = [n for n in names if n in res.tables]
        with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
            counts = list(pool.map(lambda n: self.count(stage, n), present))
        return self.spark.createDataFrame(list(zip(present, counts)), "table_name string, rows bigint")


def export_flagged_sold(spark: SparkSession, enriched_flagged: DataFrame, path: str) -> DataFrame:
    """Write the flagged enriched sales as one headed CSV table, dates as ISO text,
    and return it read back from the files."""
    out = enriched_flagged.withColumns({c: F.date_format(c, "yyyy-MM-dd")
                                        for c in DATE_COLUMNS if c in enriched_flagged.columns})
    write_csv(out, path, single_file=False)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out.schema.fields)
    return read_csv(spark, path, schema)


