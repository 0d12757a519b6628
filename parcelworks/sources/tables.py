"""Reading the stored extract tables and choosing which extract lines a load uses.

The monthly extracts arrive as one table per kind (``sold_records``,
``listing_records``) with the originating file name on every line, plus a
listing of the extract folder (``extract_files``). Loads read Parquet so that
filters and column pruning reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# File-name prefixes of the two monthly extract kinds, and the text that marks
# a re-filled copy of a month (matched case-insensitively).
SOLD_PREFIX = "SoldExtract"
LISTING_PREFIX = "ListingExtract"
FILLED_MARKER = "filled"
# The only property type the analysis keeps (exact, case-sensitive match).
RESIDENTIAL = "Residential"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# Fact tables whose rows carry the per-row work; the others are small lookups.
FACT_TABLES = frozenset({"sold_records", "listing_records"})


@dataclass
class Tables:
    """Lazy handles on the input tables of one data folder.

    With ``partitions`` the fact tables are dealt into that many parts after the
    scan. It helps with a table that is stored as one small file, which a single task
    would read and process; tables of many files don't need it.
    """

    spark: SparkSession
    data_dir: str
    partitions: int | None = None
    _cache: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            df = read_table(self.spark, self.data_dir, name)
            self._cache[name] = df.repartition(self.partitions) if self.partitions and name in FACT_TABLES else df
        return self._cache[name]


def is_skipped_file(file_col: str | Column = "source_file", marker: str = FILLED_MARKER) -> Column:
    """True when the lower-cased file name contains the re-fill marker."""
    c = F.col(file_col) if isinstance(file_col, str) else file_col
    return F.lower(c).contains(marker.lower())


def select_lines(records: DataFrame, exclude: str | None = FILLED_MARKER,
                 property_type: str | None = RESIDENTIAL) -> DataFrame:
    """Extract lines a load keeps: files without the exclude marker, one property type.

    ``exclude=None`` keeps every file (the second loader); ``property_type=None``
    keeps every type. Repeated lines all stay.
    """
    conds = []
    if exclude is not None:
        conds.append(~is_skipped_file("source_file", exclude))
    if property_type is not None:
        conds.append(F.col("PropertyType") == F.lit(property_type))
    if not conds:
        return records
    cond = conds[0] if len(conds) == 1 else conds[0] & conds[1]
    return records.where(cond)


def file_manifest(extract_files: DataFrame,
                  prefixes: dict[str, str] | None = None,
                  exclude: str | None = FILLED_MARKER) -> DataFrame:
    """Extract files a load would read, with their kind, selection and name order.

    A file qualifies when its name starts with one of the prefixes
    (case-sensitive) and ends with ``.csv``. ``selected`` is false when the
    lower-cased name contains ``exclude``. ``file_order`` is the 1-based rank of
    the name within its kind in binary string order. The window is partitioned
    by kind over a folder listing, which is bounded by the file count.
    """
    from pyspark.sql import Window

    prefixes = prefixes or {"sold": SOLD_PREFIX, "listing": LISTING_PREFIX}
    name = F.col("file_name")
    kind = None
    for k, p in prefixes.items():
        cond = name.startswith(p)
        kind = F.when(cond, k) if kind is None else kind.when(cond, k)
    selected = F.lit(True) if exclude is None else ~F.lower(name).contains(exclude.lower())
    files = (extract_files
             .select("file_name")
             .where(name.endswith(".csv"))
             .withColumn("kind", kind)
             .where(F.col("kind").isNotNull())
             .withColumn("selected", selected))
    w = Window.partitionBy("kind").orderBy("file_name")
    return (files
            .withColumn("file_order", F.row_number().over(w).cast("int"))
            .select("file_name", "kind", "selected", "file_order"))


def lines_in_files(records: DataFrame, manifest: DataFrame, kind: str) -> DataFrame:
    """Keep lines whose file is a selected manifest entry of ``kind``.

    The manifest is one row per file of a folder listing, so it is broadcast;
    the fact table is never shuffled for this semi-join.
    """
    chosen = (manifest.where((F.col("kind") == kind) & F.col("selected"))
              .select(F.col("file_name").alias("source_file")))
    return records.join(F.broadcast(chosen), "source_file", "left_semi")
