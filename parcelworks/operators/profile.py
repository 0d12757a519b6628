"""Profiles of the combined extract tables: schema, missing values, numeric spread.

Each profile is one aggregate over its table (one scan); the per-column
results are turned into rows with ``inline`` on the single result row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.functions.expr import rnd
from parcelworks.operators.clean import missing_percent_columns

# Columns summarised for each table kind.
LISTING_NUMERIC = ["ListPrice", "OriginalListPrice", "LivingArea", "DaysOnMarket"]
SOLD_NUMERIC = ["ClosePrice"] + LISTING_NUMERIC
# Missing-value share (rounded percent) above which a column is reported.
HIGH_MISSING_THRESHOLD = 90.0


def schema_profile(spark: SparkSession, df: DataFrame, table_name: str) -> DataFrame:
    """Row count, column count, and each column's position, name and type."""
    fields = df.schema.fields
    meta = spark.createDataFrame(
        [(table_name, f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "table_name string, column_name string, position int, data_type string")
    rows = df.agg(F.count(F.lit(1))).scalar()
    return meta.select("*", rows.alias("row_count"), F.lit(len(fields)).cast("int").alias("column_count"))


def distinct_values(df: DataFrame, col: str, table_name: str) -> DataFrame:
    return df.select(F.lit(table_name).alias("table_name"), F.col(col)).distinct()


def missing_value_report(df: DataFrame, table_name: str) -> DataFrame:
    """NULL count and rounded percent of every column, by percent descending."""
    return (missing_percent_columns(df)
            .select(F.lit(table_name).alias("table_name"), "column_name", "missing_count",
                    rnd(F.try_divide(F.col("missing_count"), F.col("_rows")) * 100.0, 2)
                    .alias("missing_percent"), "position")
            .orderBy(F.col("missing_percent").desc(), F.col("position"))
            .drop("position"))


def high_missing_columns(report: DataFrame, threshold: float = HIGH_MISSING_THRESHOLD) -> DataFrame:
    """Report rows whose rounded percent is strictly above the threshold."""
    return report.where(F.col("missing_percent") > threshold)


def numeric_summary(df: DataFrame, cols: list[str], table_name: str) -> DataFrame:
    """count, min, p25, median, mean, p75, max per column, exact and unrounded."""
    from parcelworks.functions.quantiles import Count, Highest, Lowest, Mean, Quantile, with_quantiles

    cols = [c for c in cols if c in df.columns]
    aggs = []
    for i, c in enumerate(cols):
        aggs += [Count(c).alias(f"_n{i}"), Lowest(c).alias(f"_lo{i}"),
                 Highest(c).alias(f"_hi{i}"),
                 Quantile(c, percentages=[0.25, 0.5, 0.75]).alias(f"_q{i}"),
                 Mean(c).alias(f"_m{i}")]
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("count"),
                        F.col(f"_lo{i}").alias("min"), F.col(f"_q{i}")[0].alias("p25"),
                        F.col(f"_q{i}")[1].alias("median"), F.col(f"_m{i}").alias("mean"),
                        F.col(f"_q{i}")[2].alias("p75"), F.col(f"_hi{i}").alias("max"))
               for i, c in enumerate(cols)]
    return (with_quantiles(df, [], aggs).select(F.inline(F.array(*entries)))
            .select(F.lit(table_name).alias("table_name"), "*"))


def feature_summary(df: DataFrame, cols: list[str]) -> DataFrame:
    """Non-NULL count, exact median, mean, min and max of derived features."""
    from parcelworks.functions.quantiles import Count, Highest, Lowest, Mean, median_of, with_quantiles

    aggs = []
    for i, c in enumerate(cols):
        aggs += [Count(c).alias(f"_n{i}"), median_of(c).alias(f"_md{i}"),
                 Mean(c).alias(f"_m{i}"),
                 Lowest(c).alias(f"_lo{i}"), Highest(c).alias(f"_hi{i}")]
    entries = [F.struct(F.lit(c).alias("feature"), F.col(f"_n{i}").alias("non_null_count"),
                        F.col(f"_md{i}").alias("median"), F.col(f"_m{i}").alias("mean"),
                        F.col(f"_lo{i}").alias("min"), F.col(f"_hi{i}").alias("max"))
               for i, c in enumerate(cols)]
    return with_quantiles(df, [], aggs).select(F.inline(F.array(*entries)))


def dom_bucket_distribution(df: DataFrame) -> DataFrame:
    """Rows per days-on-market bucket in bucket order; empty buckets show 0."""
    from parcelworks.functions.expr import DOM_BUCKETS

    counts = [F.count_if(F.col("dom_bucket") == label).alias(f"_b{i}")
              for i, (_, _, label) in enumerate(DOM_BUCKETS)]
    entries = [F.struct(F.lit(label).alias("dom_bucket"), F.lit(i + 1).alias("bucket_order"),
                        F.col(f"_b{i}").alias("count")) for i, (_, _, label) in enumerate(DOM_BUCKETS)]
    return df.agg(*counts).select(F.inline(F.array(*entries)))


def join_coverage(df: DataFrame, table_name: str, enrichment: str, matched) -> DataFrame:
    """Rows with and without a match for one enrichment."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(matched).alias("matched")).select(
        F.lit(table_name).alias("table_name"), F.lit(enrichment).alias("enrichment"), "rows", "matched",
        (F.col("rows") - F.col("matched")).alias("unmatched"))
