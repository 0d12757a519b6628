"""Validity rules of the cleaning step, the removal funnel and sparse-column removal."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest living area a valid record may carry, in square feet.
MAX_LIVING_AREA = 20000.0
# Columns with a larger share of missing values (percent, unrounded) are dropped.
SPARSE_THRESHOLD = 90.0


def _rules(include_close: bool) -> list[tuple[str, Column]]:
    """The validity rules in the order the cleaning step applies them.

    A NULL fails every rule that is not explicitly "NULL or ...".
    """
    rules = []
    if include_close:
        rules.append(("close_price", F.col("ClosePrice") > 0))
    rules += [
        ("list_price", F.col("ListPrice") > 0),
        ("original_list_price", F.col("OriginalListPrice").isNull() | (F.col("OriginalListPrice") > 0)),
        ("living_area", F.col("LivingArea").isNull()
         | ((F.col("LivingArea") > 0) & (F.col("LivingArea") <= MAX_LIVING_AREA))),
        ("days_on_market", F.col("DaysOnMarket") >= 0),
    ]
    return rules


def sold_rules() -> list[tuple[str, Column]]:
    return _rules(include_close=True)


def listing_rules() -> list[tuple[str, Column]]:
    return _rules(include_close=False)


def valid_rows(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Rows passing every rule; one conjunctive filter that reaches the scan."""
    return df.where(reduce(and_, [c for _, c in rules]))


def valid_sold(df: DataFrame) -> DataFrame:
    return valid_rows(df, sold_rules())


def valid_listings(df: DataFrame) -> DataFrame:
    return valid_rows(df, listing_rules())


def filter_funnel(df: DataFrame, rules: list[tuple[str, Column]], table_name: str) -> DataFrame:
    """Rows removed by each rule in order and the rows left after it.

    A row is charged to the first rule it fails. All counts come from one
    aggregate over cumulative conjunctions, i.e. one scan.
    """
    aggs = []
    passed = F.lit(True)
    for i, (_, cond) in enumerate(rules):
        prev = passed
        cond = F.coalesce(cond, F.lit(False))  # a NULL is a row removed, and has to be counted
        passed = prev & cond
        aggs.append(F.count_if(prev & ~cond).alias(f"removed_{i}"))
        aggs.append(F.count_if(passed).alias(f"remaining_{i}"))
    counts = df.agg(*aggs)
    rows = [F.struct(F.lit(i + 1).alias("step"), F.lit(name).alias("rule"),
                     F.col(f"removed_{i}").alias("removed"), F.col(f"remaining_{i}").alias("remaining"))
            for i, (name, _) in enumerate(rules)]
    return (counts.select(F.inline(F.array(*rows)))
            .select(F.lit(table_name).alias("table_name"), F.col("step").cast("int"),
                    "rule", "removed", "remaining"))


def missing_percent_columns(df: DataFrame) -> DataFrame:
    """One row per column: NULL count and the unrounded missing percentage.

    A single aggregate computes every column's NULL count in one scan.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"_m{i}") for i, c in enumerate(cols)]
    counts = df.agg(*aggs)
    entries = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                        F.col(f"_m{i}").alias("missing_count")) for i, c in enumerate(cols)]
    return (counts.select("_rows", F.inline(F.array(*entries)))
            .withColumn("missing_percent",
                        F.when(F.col("_rows") > 0, F.col("missing_count") / F.col("_rows") * 100.0)))


def sparse_columns(df: DataFrame, table_name: str, threshold: float = SPARSE_THRESHOLD) -> DataFrame:
    """Columns whose unrounded missing percentage is strictly above ``threshold``."""
    return (missing_percent_columns(df)
            .where(F.col("missing_percent") > threshold)
            .select(F.lit(table_name).alias("table_name"), "column_name", "missing_percent"))


def drop_sparse_columns(df: DataFrame, threshold: float = SPARSE_THRESHOLD) -> tuple[DataFrame, list[str]]:
    """Drop the sparse columns; returns the narrowed frame and the dropped names.

    The decision depends on the data, so it runs one aggregate and brings a
    single row of counts to the driver.
    """
    names = [r["column_name"] for r in sparse_columns(df, "", threshold).collect()]
    return df.drop(*names), names


def require_columns(df: DataFrame, cols: list[str], step: str) -> None:
    """Fail with the missing column's name when a needed column was dropped."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"{step}: required column(s) {', '.join(missing)} missing "
                         f"(dropped as too sparse or absent from the extract)")
