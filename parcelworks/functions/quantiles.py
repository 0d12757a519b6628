"""Exact measures of groups that scale: count values first, then measure the counts.

Spark's ``percentile`` keeps a value -> count map per group and merges the maps
of every input partition in one task per group. For a whole-table quantile,
or a group holding a large share of the rows, that task receives one map per
partition. Here the values are first counted per (group, column, value), a
shuffle spread over all reducers by value, and each group's final task then
sees each distinct value once. Counts, sums, means and extremes follow from the
same counts, so a report with medians reads its rows once.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.functions.expr import rnd


@dataclass
class Measure:
    """A measure of one numeric column that follows from how often each value occurs.

    ``digits`` rounds the result half to even. Measures that name their column
    as text share its counts.
    """

    column: str | Column
    digits: int | None = None
    name: str | None = None
    is_text = False  # of the column's values
    order = None     # what decides which value comes first, for measures that ask

    def alias(self, name: str) -> Measure:
        return replace(self, name=name)

    def of_counts(self, value: Column, n: Column) -> Column:
        """The measure from values and their counts; both are NULL for other columns' rows."""
        raise NotImplementedError

    def result(self, value: Column, n: Column, first: Column | None = None) -> Column:
        out = self.of_counts(value, n) if self.order is None else self.of_first(value, first)
        return (out if self.digits is None else rnd(out, self.digits)).alias(self.name)


@dataclass
class Quantile(Measure):
    """An exact quantile; ``percentages`` is a float (one value) or a list (an array of values)."""

    percentages: float | list[float] = 0.5

    def of_counts(self, value: Column, n: Column) -> Column:
        p = self.percentages
        pct = F.array(*[F.lit(float(x)) for x in p]) if isinstance(p, list) else F.lit(float(p))
        return F.percentile(value, pct, F.coalesce(n, F.lit(0)))


class Count(Measure):
    """How many values are not NULL."""

    def of_counts(self, value: Column, n: Column) -> Column:
        return F.coalesce(F.sum(F.when(value.isNotNull(), n)), F.lit(0))


class Lowest(Measure):
    def of_counts(self, value: Column, n: Column) -> Column:
        return F.min(value)


class Highest(Measure):
    def of_counts(self, value: Column, n: Column) -> Column:
        return F.max(value)


# Sums are taken of decimals with this many fractional digits, more than any measure
# is stated with, so they are exact and don't depend on the order of the rows.
SUM_DIGITS = 12


def _exact_sum(value: Column, n: Column) -> Column:
    return F.sum(value.cast(f"decimal(27,{SUM_DIGITS})") * n.cast("decimal(10,0)"))


class Total(Measure):
    """Sum of the values; 0 without any."""

    def of_counts(self, value: Column, n: Column) -> Column:
        return F.coalesce(_exact_sum(value, n).cast("double"), F.lit(0.0))


class Mean(Measure):
    def of_counts(self, value: Column, n: Column) -> Column:
        rows = F.sum(F.when(value.isNotNull(), n))
        return (_exact_sum(value, n) / rows.cast("decimal(18,0)")).cast("double")


class Distinct(Measure):
    """How many different texts there are."""

    is_text = True

    def of_counts(self, value: Column, n: Column) -> Column:
        return F.count(value)


class MostFrequent(Measure):
    """The text that occurs most often; ties go to the smaller one in binary order."""

    is_text = True

    def of_counts(self, value: Column, n: Column) -> Column:
        return F.min(F.when(value.isNotNull(), F.struct((-n).alias("n"), value.alias("value"))))["value"]


class FirstText(Distinct):
    """The smallest text in binary order."""

    def of_counts(self, value: Column, n: Column) -> Column:
        return F.min(value)


class LastText(Distinct):
    """The greatest text in binary order."""

    def of_counts(self, value: Column, n: Column) -> Column:
        return F.max(value)


@dataclass
class First(Measure):
    """The first text that isn't NULL in the order of the column ``order``, which the measures of a report share."""

    order: Column | None = None
    is_text = True

    def of_first(self, value: Column, first: Column) -> Column:
        return F.min_by(value, F.when(value.isNotNull(), first))


def median_of(c: str | Column, digits: int | None = None) -> Quantile:
    return Quantile(c, digits)


def exact_quantiles(df: DataFrame, keys: list[str], measures: list[Measure]) -> DataFrame:
    """One row per key group with one column per measure, from one read of ``df``."""
    columns: dict[tuple, Column] = {}
    of: list[int] = []
    for i, m in enumerate(measures):
        label = (m.column if isinstance(m.column, str) else i, m.is_text)
        columns.setdefault(label, F.col(m.column) if isinstance(m.column, str) else m.column)
        of.append(list(columns).index(label))
    texts = any(m.is_text for m in measures)
    order = next((m.order for m in measures if m.order is not None), None)

    def entry(i: int, c: Column, is_text: bool) -> Column:
        fields = [F.lit(i).alias("_m"), (F.lit(None) if is_text else c).cast("double").alias("_v")]
        if texts:
            fields.append((c if is_text else F.lit(None)).cast("string").alias("_t"))
        if order is not None:
            fields.append(F.when(F.lit(is_text), order).alias("_o"))
        return F.struct(*fields)

    pairs = df.select(*[F.col(k) for k in keys], F.inline(F.array(*[entry(i, c, label[1]) for i, (label, c) in enumerate(columns.items())])))
    first = [F.min("_o").alias("_o")] if order is not None else []
    counts = pairs.groupBy(*keys, "_m", "_v", *(["_t"] if texts else [])).agg(F.count(F.lit(1)).alias("_n"), *first)

    def own(i: int, c: str) -> Column:
        return F.when(F.col("_m") == i, F.col(c))

    return counts.groupBy(*keys).agg(*[
        m.result(own(i, "_t" if m.is_text else "_v"), own(i, "_n"), own(i, "_o") if m.order is not None else None) for i, m in zip(of, measures)])


def with_quantiles(df: DataFrame, keys: list[str], measures: list[Column | Measure]) -> DataFrame:
    """Group by ``keys``, with the output columns in the order of ``measures``.

    Every ``Measure`` comes from ``exact_quantiles``. Plain aggregates, such as
    a mode, need a second read; the two one-row-per-group results are joined on
    the keys (a NULL-safe join, so NULL keys are kept when the caller keeps
    them), or read as a scalar subquery when there are no keys.
    """
    counted = [m for m in measures if isinstance(m, Measure)]
    plain = [m for m in measures if not isinstance(m, Measure)]
    if not counted:
        return df.groupBy(*keys).agg(*plain)
    q = exact_quantiles(df, keys, counted)
    if not plain:
        return q
    base = df.groupBy(*keys).agg(*plain)
    if keys:
        qa = q.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], *[F.col(m.name) for m in counted])
        cond = F.lit(True)
        for i, k in enumerate(keys):
            cond &= base[k].eqNullSafe(qa[f"_k{i}"])
        joined = base.join(qa, cond, "left")
    else:
        # One row on each side: the counted measures come in as a scalar subquery.
        qs = q.select(F.struct(*[m.name for m in counted]).alias("_q")).scalar()
        joined = base.select("*", *[qs[m.name].alias(m.name) for m in counted])
    plain_names = iter([c for c in base.columns if c not in keys])
    return joined.select(*keys, *[m.name if isinstance(m, Measure) else next(plain_names) for m in measures])
