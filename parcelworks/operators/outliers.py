"""Interquartile-range outlier fences and flags.

Fences are computed once over the whole table as a single aggregate, and the
flagging side reads them as one scalar subquery (a one-row struct) rather than
through a join, so the fact table is never shuffled to apply them.

Exact quartiles count rows per (field, value) first, a shuffle spread over all
reducers, and interpolate over those counts, so the single final task of a
whole-table quantile sees each distinct value of a field once (rounded prices,
areas, days and ratios repeat heavily). ``approx_fences`` is the opt-in
alternative with fixed-size sketches for fields with very many distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.functions.expr import any_of, flag, rnd
from parcelworks.functions.quantiles import Count, Quantile, exact_quantiles, median_of, with_quantiles

# Fields checked for outliers, in report order.
OUTLIER_FIELDS = ["ClosePrice", "LivingArea", "DaysOnMarket", "price_per_sqft", "list_to_close_ratio"]
# Fence multiplier on the interquartile range.
IQR_K = 1.5
# Quartiles are snapped to this many digits so that engines agreeing up to the
# last bits give the same fences.
QUARTILE_DIGITS = 6
# Relative rank error accepted by the approximate quartiles.
APPROX_ACCURACY = 10000


def _fence_struct(q1: Column, q3: Column, k: float) -> list[Column]:
    iqr = q3 - q1
    return [q1.alias("q1"), q3.alias("q3"), iqr.alias("iqr"),
            (q1 - F.lit(k) * iqr).alias("lower_fence"), (q3 + F.lit(k) * iqr).alias("upper_fence")]


def _fences(df: DataFrame, fields: list[str], k: float, quartiles, snap: bool) -> DataFrame:
    fields = [f for f in fields if f in df.columns]
    row = quartiles(df, fields)
    entries = []
    for i, f in enumerate(fields):
        q1, q3 = F.col(f"_q{i}")[0], F.col(f"_q{i}")[1]
        if snap:
            q1, q3 = rnd(q1, QUARTILE_DIGITS), rnd(q3, QUARTILE_DIGITS)
        entries.append(F.struct(F.lit(f).alias("field"), *_fence_struct(q1, q3, k)))
    return row.select(F.inline(F.array(*entries)))


def iqr_fences(df: DataFrame, fields: list[str] | None = None, k: float = IQR_K) -> DataFrame:
    """Exact Q1, Q3 (linear interpolation), IQR and fences, one row per field."""
    def quartiles(d: DataFrame, names: list[str]) -> DataFrame:
        return exact_quantiles(d, [], [Quantile(f, percentages=[0.25, 0.75]).alias(f"_q{i}")
                                       for i, f in enumerate(names)])

    return _fences(df, fields or OUTLIER_FIELDS, k, quartiles, snap=True)


def approx_fences(df: DataFrame, fields: list[str] | None = None, k: float = IQR_K,
                  accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Fences from ``percentile_approx`` quartiles (rank error about n/accuracy).

    The sketch has a fixed size per field, so the final merge is bounded
    whatever the number of rows or distinct values. The quartiles are values
    of the field and are used as they are.
    """
    def quartiles(d: DataFrame, names: list[str]) -> DataFrame:
        return d.agg(*[F.percentile_approx(F.col(f), [0.25, 0.75], accuracy).cast("array<double>")
                       .alias(f"_q{i}") for i, f in enumerate(names)])

    return _fences(df, fields or OUTLIER_FIELDS, k, quartiles, snap=False)


def iqr_flags(df: DataFrame, fences: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """``<field>_outlier_flag`` (strictly outside the fences; NULL is not an
    outlier) and ``any_outlier_flag``, using fences computed once."""
    fields = [f for f in (fields or OUTLIER_FIELDS) if f in df.columns]
    bounds = fences.agg(F.map_from_entries(F.collect_list(F.struct(
        "field", F.struct("lower_fence", "upper_fence")))).alias("m")).scalar()
    flags = {}
    for f in fields:
        b = F.element_at(bounds, F.lit(f))
        flags[f"{f}_outlier_flag"] = flag((F.col(f) < b["lower_fence"]) | (F.col(f) > b["upper_fence"]))
    out = df.withColumns(flags)
    return out.withColumn("any_outlier_flag", any_of([F.col(n) for n in flags]))


def remove_outliers(flagged: DataFrame) -> DataFrame:
    """Rows without any outlier flag; the flag columns stay."""
    return flagged.where(~F.col("any_outlier_flag"))


def outlier_impact(flagged: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Rows and each field's median before and after removing outliers, in one scan."""
    fields = [f for f in (fields or OUTLIER_FIELDS) if f in flagged.columns]
    kept = ~F.col("any_outlier_flag")
    aggs = [Count(F.lit(1)).alias("_before"), Count(F.when(kept, 1)).alias("_after")]
    for i, f in enumerate(fields):
        aggs.append(median_of(f).alias(f"_mb{i}"))
        aggs.append(median_of(F.when(kept, F.col(f))).alias(f"_ma{i}"))
    entries = [F.struct(F.lit(f).alias("field"), F.col(f"_mb{i}").alias("median_before"),
                        F.col(f"_ma{i}").alias("median_after")) for i, f in enumerate(fields)]
    return (with_quantiles(flagged, [], aggs)
            .select(F.col("_before").alias("rows_before"), F.col("_after").alias("rows_after"),
                    F.inline(F.array(*entries)))
            .select("field", "rows_before", "rows_after", "median_before", "median_after",
                    (F.col("median_after") - F.col("median_before")).alias("change")))
