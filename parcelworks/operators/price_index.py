"""A monthly price index adjusted for the size and place of the homes that happen to sell.

Ordinary least squares over every sale:

    ln(price) = month effect + place effect + b * ln(living area)

The place effects are eliminated exactly before solving. Each place then adds one
small block, from its sales per month, to a system with a row per month. Spark adds
the blocks up, and what reaches one machine is bounded by the calendar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOLERANCE = 1e-9  # below it a difference counts as rounding


def month_system(sales: DataFrame, months: list[str]) -> np.ndarray:
    """The normal equations of months, log area and log price after eliminating the places.

    ``sales`` has ``month``, ``place``, ``x`` (log area) and ``y`` (log price). Rows and
    columns of the result follow ``months``, then ``x`` and ``y``.
    """
    size = len(months)
    cells = sales.groupBy("place", "month").agg(
        F.count("*").cast("double").alias("n"), F.avg("x").alias("x"), F.avg("y").alias("y"),
        F.var_pop("x").alias("xx"), F.covar_pop("x", "y").alias("xy"), F.var_pop("y").alias("yy"))
    # At most one cell per month in a place, however many sales it has.
    places = cells.groupBy("place").agg(F.collect_list(F.struct("month", "n", "x", "y", "xx", "xy", "yy")).alias("cells"))
    index = {m: i for i, m in enumerate(months)}

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 2, size + 2))
        for batch in batches:
            for found in batch["cells"].to_pylist():
                at = [index[c["month"]] for c in found]
                n, x, y, xx, xy, yy = (np.array([c[k] for c in found]) for k in ("n", "x", "y", "xx", "xy", "yy"))
                share = n / n.sum()
                x, y = x - share @ x, y - share @ y
                total[np.ix_(at, at)] += np.diag(n) - np.outer(n, share)
                total[at, size] += n * x
                total[at, size + 1] += n * y
                total[size:, size:] += [[n @ (xx + x * x), n @ (xy + x * y)], [n @ (xy + x * y), n @ (yy + y * y)]]
        i, j = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], ["i", "j", "value"])

    system = np.zeros((size + 2, size + 2))
    for r in places.select("cells").mapInArrow(add_up, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        system[r["i"], r["j"]] = r["value"]
    system[size:, :size] = system[:size, size:].T
    return system


def linked_to(links: np.ndarray, start: int) -> np.ndarray:
    """The months that a chain of shared places links to ``start``."""
    found = np.arange(len(links)) == start
    while True:
        more = found | (links[found].any(axis=0))
        if (more == found).all():
            return found
        found = more


def solve_index(system: np.ndarray, base: int) -> np.ndarray:
    """100 * exp(month effect - base month's effect); NaN where the sales don't determine it.

    Months without a chain of shared places to the base can't be compared. If area
    never varies beyond what month and place explain, its coefficient is open, and only
    months whose areas don't differ from the base's can.
    """
    size = len(system) - 2
    months = system[:size, :size]
    effects = np.linalg.lstsq(months, system[:size, size:], rcond=1e-12)[0]
    left = system[size:, size:] - system[size:, :size] @ effects
    comparable = linked_to(np.abs(months) > TOLERANCE, base)
    area, price = (effects[:, k] - effects[base, k] for k in (0, 1))
    if left[0, 0] > TOLERANCE * max(system[size, size], 1.0):
        log_index = price - left[0, 1] / left[0, 0] * area
    else:
        log_index = price
        comparable &= np.abs(area) <= 1e-6
    return np.where(comparable, 100 * np.exp(log_index), np.nan)


def quality_adjusted_index(sales: DataFrame, base_month: str) -> DataFrame:
    """``year_month``, ``sales_count`` and ``price_index`` (``base_month`` = 100) of every month with a sale.

    Sales need ``CloseDate``, ``PostalCode``, ``LivingArea`` and ``ClosePrice``; the
    others are left out. ``price_index`` is NULL where the sales leave it undetermined,
    which is everywhere if the base month has none.
    """
    rows = (sales.where("CloseDate IS NOT NULL AND PostalCode IS NOT NULL AND LivingArea > 0 AND ClosePrice > 0")
            .select(F.date_format("CloseDate", "yyyy-MM").alias("month"), F.col("PostalCode").alias("place"),
                    F.log("LivingArea").alias("x"), F.log("ClosePrice").alias("y")))
    counts = {r["month"]: r["count"] for r in rows.groupBy("month").count().orderBy("month").collect()}  # a row per month
    months = list(counts)
    index = solve_index(month_system(rows, months), months.index(base_month)) if base_month in counts else np.full(len(months), np.nan)
    return sales.sparkSession.createDataFrame(
        [(m, counts[m], None if np.isnan(v) else float(v)) for m, v in zip(months, index)],
        "year_month string, sales_count bigint, price_index double")
