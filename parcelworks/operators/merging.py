"""Several reported versions of a record merged into one, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_versions(lines: DataFrame, key: str, order: list[str], compare: list[str]) -> DataFrame:
    """One row per ``key``: each column has its last value that isn't NULL, by ``order``.

    ``lines`` counts the versions, and ``conflicting`` tells whether a column of
    ``compare`` has more than one value. One aggregate that is combined before the
    shuffle does it all, so neither the order of the lines nor their number per key
    matters. Lines without a key are left out.
    """
    latest = F.struct(*order)
    merged = [F.max_by(c, F.when(F.col(c).isNotNull(), latest)).alias(c) for c in lines.columns if c != key]
    differ = [F.coalesce(F.min(c) != F.max(c), F.lit(False)) for c in compare]
    conflicting = differ[0]
    for d in differ[1:]:
        conflicting |= d
    rows = lines.where(F.col(key).isNotNull()).groupBy(key).agg(*merged, F.count("*").alias("lines"), conflicting.alias("conflicting"))
    return rows.select(*lines.columns, "lines", "conflicting")
