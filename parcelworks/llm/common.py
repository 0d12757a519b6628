"""Small helpers shared by the corpus operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelworks.llm.scratch import write_and_read
from parcelworks.plans.paths import new_run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the cluster's shared folder and read it back.

    This cuts the lineage: what follows reads the written files, so a lost
    executor never repeats the work before, and several readers share one
    computation.
    """
    return write_and_read(df, new_run_folder(df.sparkSession, name))
