"""Exact quantiles from per-value counts equal Spark's percentile on the rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from parcelworks.functions.quantiles import Count, Highest, Lowest, Mean, Quantile, Total, median_of, with_quantiles


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot group holds about a third of the rows; values repeat; some are NULL.
        g = "hot" if rnd.random() < 0.35 else f"g{rnd.randrange(20)}"
        v = None if rnd.random() < 0.05 else float(rnd.randrange(500)) / 4
        w = float(rnd.randrange(7)) if rnd.random() < 0.5 else None
        rows.append((g if rnd.random() > 0.01 else None, v, w))
    return rows


def test_grouped_medians_match_percentile(spark):
    df = spark.createDataFrame(_rows(), "g string, v double, w double").repartition(5)
    got = with_quantiles(df, ["g"], [F.count("v").alias("n"), median_of("v").alias("mv"),
                                     Quantile("w", percentages=[0.25, 0.75]).alias("qw"),
                                     median_of(F.when(F.col("v") > 50, F.col("v")), 2).alias("mv50")])
    want = df.groupBy("g").agg(F.count("v").alias("n"), F.median("v").alias("mv"),
                               F.percentile("w", F.array(F.lit(0.25), F.lit(0.75))).alias("qw"),
                               F.rint(F.median(F.when(F.col("v") > 50, F.col("v"))) * 100.0) / 100.0)
    a = sorted(map(tuple, got.collect()), key=repr)
    b = sorted(map(tuple, want.collect()), key=repr)
    assert a == b
    assert got.columns == ["g", "n", "mv", "qw", "mv50"]


def test_whole_table_quartiles_and_all_null_columns(spark):
    df = spark.createDataFrame(_rows(), "g string, v double, w double")
    got = with_quantiles(df, [], [Quantile("v", percentages=[0.25, 0.5, 0.75]).alias("q"),
                                  median_of(F.lit(None).cast("double")).alias("none"),
                                  F.count(F.lit(1)).alias("rows")]).collect()[0]
    want = df.agg(F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))).collect()[0][0]
    assert got["q"] == want and got["none"] is None and got["rows"] == 3000


def test_measures_of_counts_read_the_rows_once(spark, tmp_path):
    spark.createDataFrame([*_rows(), ("empty", None, None)], "g string, v double, w double").write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    got = with_quantiles(df, ["g"], [Count("v").alias("n"), Total("v").alias("sum"), Mean("v").alias("mean"), median_of("v").alias("mid"),
                                     Lowest("w").alias("low"), Highest("w").alias("high")])
    want = df.groupBy("g").agg(F.count("v"), F.coalesce(F.sum("v"), F.lit(0.0)), F.avg("v"), F.median("v"), F.min("w"), F.max("w"))
    near = [tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in want.collect()]
    assert sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in got.collect()), key=repr) == sorted(near, key=repr)
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
