"""Structured Streaming ingestion of monthly extract files as they land.

Extract files are picked up from a landing folder in modification-time order.
Progress lives in a checkpoint folder, so a query stopped at any point and
started again resumes after the last committed micro-batch: the Parquet sink
commits each batch through its metadata log (no line written twice), and the
running counts keep their state in the state store (no line counted twice).
Counts have no watermark, so a sale reported months late still counts for its
own month; the state holds one row per month, which stays small.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from parcelworks.functions.expr import month_key
from parcelworks.sources.tables import FILLED_MARKER, RESIDENTIAL, select_lines


def landing_stream(spark: SparkSession, landing_dir: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Extract lines of the Parquet files in ``landing_dir``, oldest file first.

    A micro-batch takes all files that have arrived, unless ``max_files_per_trigger`` is given.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_selected_lines(spark: SparkSession, landing_dir: str, schema: StructType, sink_dir: str,
                         checkpoint_dir: str, exclude: str | None = FILLED_MARKER,
                         property_type: str | None = RESIDENTIAL, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Append the selected residential lines of each arriving file to ``sink_dir``."""
    lines = select_lines(landing_stream(spark, landing_dir, schema, max_files_per_trigger),
                         exclude, property_type)
    writer = (lines.writeStream.format("parquet").outputMode("append")
              .option("path", sink_dir).option("checkpointLocation", checkpoint_dir))
    return _start(writer, available_now)


def read_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The committed rows of a streaming Parquet sink (uncommitted files are ignored)."""
    return spark.read.parquet(sink_dir)


def _write_epoch(target_dir: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        # Each epoch holds the complete counts. A replayed epoch (after a stop)
        # writes a new attempt folder beside any earlier one; committed attempts
        # of one epoch hold the same counts, and nothing is overwritten.
        batch.write.mode("errorifexists").parquet(
            f"{target_dir}/epoch={epoch_id:012d}/attempt-{uuid.uuid4().hex}")
    return write


def start_monthly_counts(spark: SparkSession, landing_dir: str, schema: StructType, date_col: str,
                         count_name: str, target_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Running count of selected lines per month of ``date_col`` ('NaT' when NULL)."""
    lines = select_lines(landing_stream(spark, landing_dir, schema, max_files_per_trigger))
    counts = (lines.groupBy(month_key(date_col).alias("year_month"))
              .agg(F.count(F.lit(1)).alias(count_name)))
    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_write_epoch(target_dir)))
    return _start(writer, available_now)


def latest_counts(spark: SparkSession, target_dir: str) -> DataFrame:
    """The counts of the last epoch with a committed attempt (one with ``_SUCCESS``)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def committed(epoch):
        attempts = sorted(a.getPath().getName() for a in fs.listStatus(epoch.getPath())
                          if a.isDirectory()
                          and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS")))
        return attempts[0] if attempts else None

    epochs = sorted((s.getPath().getName(), s) for s in fs.listStatus(path)
                    if s.isDirectory() and s.getPath().getName().startswith("epoch="))
    for name, status in reversed(epochs):
        attempt = committed(status)
        if attempt is not None:
            return spark.read.parquet(f"{target_dir}/{name}/{attempt}")
    raise ValueError(f"no committed counts under {target_dir}")
