"""Intermediate tables that a job removes as soon as nothing reads them any more."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from parcelworks.plans.paths import new_run_folder


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a session setting another value for a while."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as Parquet to ``path`` and read back.

    What follows reads the written files, so the write's shuffle files are
    removed as soon as it ends, not when the driver next collects garbage.
    """
    with setting(df.sparkSession, SHUFFLE_CLEANUP, "true"):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Writes intermediate results to the cluster's shared folder and removes its own files again.

    A written table cuts the lineage, as a lost executor reads it instead of
    repeating the work before. Only what this object has written is ever removed.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.paths = spark, new_run_folder(spark, name), {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written as Parquet and read back."""
        path = f"{self.folder}/{len(self.paths)}-{name}"
        back = write_and_read(df, path)
        self.paths[id(back)] = path, back  # the reference keeps the id from being used again
        return back

    def drop(self, *tables: DataFrame) -> None:
        """Remove the files of tables that ``write`` returned; whatever reads them must have been written itself."""
        for df in tables:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.paths[id(df)][0])
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
