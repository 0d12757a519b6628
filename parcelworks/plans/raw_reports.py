"""All reports from a folder of raw files: monthly extracts, a rate download and a boundary layer."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.plans.jobs import written_reports
from parcelworks.plans.stages import Pipeline, new_run_folder, write_parquet
from parcelworks.sources.boundaries import read_geojson
from parcelworks.sources.csv_extracts import list_extract_files, load_extracts
from parcelworks.sources.tables import LISTING_PREFIX, SOLD_PREFIX


class RawTables:
    """The input tables of the pipeline, read from raw files.

    A sale's place in its file is its ``line_no``. The extracts are parsed once and
    kept as Parquet, as several stages read them.
    """

    def __init__(self, spark: SparkSession, extracts: str, rates: str, boundaries: str):
        self.spark, self.extracts, self.rates, self.boundaries = spark, extracts, rates, boundaries

    def _extracts(self, prefix: str) -> DataFrame:
        path = new_run_folder(self.spark, f"raw-{prefix.lower()}")
        lines = load_extracts(self.spark, self.extracts, prefix).withColumnRenamed("row_no", "line_no")
        write_parquet(lines.select("source_file", "line_no", *(c for c in lines.columns if c not in ("source_file", "line_no"))), path)
        return self.spark.read.parquet(path)

    @cached_property
    def sold_records(self) -> DataFrame:
        return self._extracts(SOLD_PREFIX)

    @cached_property
    def listing_records(self) -> DataFrame:
        return self._extracts(LISTING_PREFIX).drop("line_no")

    @cached_property
    def extract_files(self) -> DataFrame:
        return list_extract_files(self.spark, self.extracts)

    @cached_property
    def rate_observations(self) -> DataFrame:
        """The download's two columns, bound by position."""
        return self.spark.read.csv(self.rates, header=True, inferSchema=False).toDF("observation_date", "rate_text")

    @cached_property
    def district_boundaries(self) -> DataFrame:
        return read_geojson(self.spark, self.boundaries).where(F.col("coordinates").isNotNull())


def reports_from_raw_files(spark: SparkSession, extracts: str, rates: str, boundaries: str, out_dir: str | None = None) -> DataFrame:
    """Write every report table from the files in the folder ``extracts`` and two more, and return each table's row count.

    Fails if the folder has no extract file to read.
    """
    pipeline = Pipeline(spark, RawTables(spark, extracts, rates, boundaries), out_dir or new_run_folder(spark, "reports-from-raw"))
    pipeline.run_all()
    return written_reports(pipeline)
