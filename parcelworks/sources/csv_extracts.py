"""Raw monthly CSV extracts: listing the folder, reading drifting headers, typing.

Extract files may order or add columns freely from month to month, so columns are
bound by the names in each file's own header. Quoted fields may hold line breaks,
and files may be larger than one task should read. They are therefore read as plain
lines in splits. Whether a line break ends a record follows from the number of
quotes before it: each split counts its own, and a small table of these counts tells
every split how it starts. Everything is typed after it was read as text, so values
that can't be parsed become NULL instead of failing.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelworks.functions.expr import numeric_text, strict_date
from parcelworks.plans.paths import new_run_folder, write_parquet
from parcelworks.sources.tables import FILLED_MARKER

# Text read as a missing value if a field is exactly that: the common CSV conventions,
# the same set pandas treats as missing by default.
MISSING_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                  "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

# Declared types of the known extract columns; other columns stay text.
DATE_COLUMNS = ["CloseDate", "ListingContractDate", "PurchaseContractDate", "ContractStatusChangeDate"]
TIMESTAMP_COLUMNS = ["ModificationTimestamp"]
NUMERIC_COLUMNS = ["ClosePrice", "ListPrice", "OriginalListPrice", "LivingArea", "LotSizeAcres", "YearBuilt",
                   "DaysOnMarket", "BedroomsTotal", "BathroomsTotalInteger", "Latitude", "Longitude"]


def list_extract_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Files of an extract folder as ``(file_name, byte_size, modified_at)``.

    Uses the binary-file source with only path, length and modification time
    selected, so file contents are not read.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .load(folder).select("path", "length", "modificationTime"))
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"),
                        F.col("length").alias("byte_size"),
                        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))


def _unique_names(names: list[str]) -> list[str]:
    """Repeated header names become ``a``, ``a.1``, ``a.2``."""
    seen: dict[str, int] = {}
    out = []
    for n in names:
        if n in seen:
            seen[n] += 1
            out.append(f"{n}.{seen[n]}")
        else:
            seen[n] = 0
            out.append(n)
    return out


def numbered_lines(spark: SparkSession, paths: list[str], encoding: str = "UTF-8") -> DataFrame:
    """The lines of the files, with the split they lie in, their place in it, and the quotes up to their end.

    ``paired`` says whether a line's own quotes are even in number, and ``even`` how many
    earlier lines of the split end after an even number of quotes.

    Written once, as another read could cut the files differently.
    """
    lines = (spark.read.option("lineSep", "\n").format("text").load(paths) if encoding.upper() == "UTF-8"
             else spark.read.option("lineSep", "\n").option("encoding", encoding).format("csv").option("sep", "\0").option("quote", "").schema("value string").load(paths))
    placed = lines.select(F.col("_metadata.file_name").alias("source_file"), F.col("_metadata.file_block_start").alias("split"), F.coalesce("value", F.lit("")).alias("line"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, place, quotes, even = None, 0, 0, 0
        for batch in batches:
            counts = pc.count_substring(batch["line"], '"').to_pylist()
            places, sums, evens = [], [], []
            for at, n in zip(zip(batch["source_file"].to_pylist(), batch["split"].to_pylist()), counts):
                if at != here:
                    here, place, quotes, even = at, 0, 0, 0
                evens.append(even)
                place, quotes = place + 1, quotes + n
                even += quotes % 2 == 0
                places.append(place)
                sums.append(quotes)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int64()), pa.array(sums, pa.int64()), pa.array([n % 2 == 0 for n in counts], pa.bool_()), pa.array(evens, pa.int64())],
                                             ["source_file", "split", "line", "place", "quotes", "paired", "even"])

    path = new_run_folder(spark, "raw-lines")
    write_parquet(placed.mapInArrow(number, "source_file string, split long, line string, place long, quotes long, paired boolean, even long"), path)
    return spark.read.parquet(path)


def raw_records(lines: DataFrame) -> DataFrame:
    """``source_file``, ``row_no`` (0 for the header) and ``record`` of every record, whatever splits its lines lie in.

    Only the lines of records with line breaks are shuffled; any other line is a record.
    """
    odd = F.col("quotes") % 2 == 1
    # How many records end in a split depends on whether it starts inside quotes.
    splits = lines.groupBy("source_file", "split").agg(F.max("quotes").alias("all_quotes"), F.count_if(~odd).alias("outside"), F.count_if(odd).alias("inside"))
    before = Window.partitionBy("source_file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)  # a row per split
    splits = splits.withColumn("open", F.coalesce(F.sum("all_quotes").over(before), F.lit(0)) % 2 == 1)
    splits = splits.withColumn("done", F.coalesce(F.sum(F.when(F.col("open"), F.col("inside")).otherwise(F.col("outside"))).over(before), F.lit(0)))
    ends = F.when(F.col("open"), odd).otherwise(~odd)
    earlier = F.when(F.col("open"), F.col("place") - 1 - F.col("even")).otherwise(F.col("even"))  # records that end before the line
    numbered = (lines.join(F.broadcast(splits.select("source_file", "split", "open", "done")), ["source_file", "split"])  # a row per split
                .select("source_file", (F.col("done") + earlier).alias("row_no"), "split", "place", "line", (ends & F.col("paired")).alias("whole")))
    parts = F.array_sort(F.collect_list(F.struct("split", "place", "line")))
    text = F.array_join(F.transform(parts, lambda p: p["line"]), "\n")
    broken = numbered.where("NOT whole").groupBy("source_file", "row_no").agg(text.alias("record"))
    records = numbered.where("whole").select("source_file", "row_no", F.col("line").alias("record")).unionByName(broken)
    return records.withColumn("record", F.regexp_replace("record", "\r$", ""))


def read_monthly_csv(spark: SparkSession, paths: list[str], encoding: str = "UTF-8") -> DataFrame:
    """Many headed CSV files as one text table aligned by column name.

    ``source_file`` holds each line's file name and ``row_no`` its 1-based place among
    the file's data lines; blank lines at the end of a file don't count. Quoted fields
    may contain the delimiter, quotes (doubled) and line breaks. Missing columns are NULL.
    """
    if not paths:
        raise ValueError("no extract files to read")
    records = raw_records(numbered_lines(spark, paths, encoding))
    headers = {r["source_file"]: _unique_names([c.strip() for c in next(csv.reader([r["record"]]), [])])
               for r in records.where("row_no = 0").collect()}  # a row per file
    names = list(dict.fromkeys(c for header in headers.values() for c in header))
    width = max(map(len, headers.values()), default=0)
    fields = F.from_csv("record", ", ".join(f"f{i} string" for i in range(width)), {"escape": '"', "multiLine": "true", "maxColumns": str(max(width, 1) + 1000)})
    places = spark.createDataFrame([(f, [header.index(c) + 1 if c in header else None for c in names]) for f, header in headers.items()],
                                   "source_file string, at array<int>")
    rows = (records.where("row_no > 0 AND record != ''").join(F.broadcast(places), "source_file")  # a row per file
            .select("source_file", "row_no", "at", fields.alias("s")).select("source_file", "row_no", "at", F.array(*(F.col(f"s.f{i}") for i in range(width))).alias("values")))
    return rows.select(*(F.get("values", F.col("at")[i] - 1).alias(c) for i, c in enumerate(names)), "source_file", "row_no")


def missing_to_null(df: DataFrame, tokens: list[str] | None = None) -> DataFrame:
    """Text columns with NULL where the text is exactly one of the missing-value tokens."""
    tokens = tokens or MISSING_TOKENS
    return df.select(*[
        F.when(F.col(f"`{c}`").isin(tokens), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c)
        if t == "string" and c != "source_file" else F.col(f"`{c}`")
        for c, t in df.dtypes])


def type_extract(df: DataFrame, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Declared types for the known columns: numbers, dates and timestamps; bad values are NULL.

    Postal codes and all other columns stay text.
    """
    out = missing_to_null(df)
    typed = {}
    for c in NUMERIC_COLUMNS:
        if c in out.columns:
            typed[c] = numeric_text(c)
    for c in DATE_COLUMNS:
        if c in out.columns:
            typed[c] = strict_date(c, date_format)
    for c in TIMESTAMP_COLUMNS:
        if c in out.columns:
            typed[c] = F.trim(F.col(c)).try_cast("timestamp_ntz")
    return out.withColumns(typed)


def load_extracts(spark: SparkSession, folder: str, prefix: str, exclude: str | None = FILLED_MARKER) -> DataFrame:
    """All extract files of a folder whose name starts with ``prefix``, as one typed table with ``source_file`` and ``row_no``.

    Files whose name contains ``exclude`` in any case are skipped. Fails without any file to read.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", f"{prefix}*.csv").load(folder).select("path").collect()  # a row per file
    chosen = sorted(r["path"] for r in files if not exclude or exclude.lower() not in r["path"].rsplit("/", 1)[-1].lower())
    if not chosen:
        raise ValueError(f"no extract file {prefix}*.csv in {folder}")
    return type_extract(read_monthly_csv(spark, chosen))
