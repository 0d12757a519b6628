"""Streaming ingestion: exactly-once results across stops and restarts."""

from __future__ import annotations

import datetime as dt
import os
import time

from parcelworks.streaming import extracts

SCHEMA = ("source_file string, line_no long, ListingKey string, PropertyType string, CloseDate date")


def _land(spark, landing, name, rows, stamp):
    """Write one extract file's lines to the landing folder with a given modification time."""
    path = os.path.join(landing, "arrival=" + name.replace(".csv", ""))
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (stamp, stamp))


def _files(spark, landing, names):
    base = time.time() - 10000
    rows = {
        "SoldExtract202401.csv": [("SoldExtract202401.csv", 1, "1", "Residential", dt.date(2024, 1, 5)),
                                  ("SoldExtract202401.csv", 2, "2", "Land", dt.date(2024, 1, 6)),
                                  ("SoldExtract202401.csv", 3, "3", "residential", dt.date(2024, 1, 7))],
        "SoldExtract202401_filled.csv": [("SoldExtract202401_filled.csv", 1, "1", "Residential",
                                          dt.date(2024, 1, 5))],
        "SoldExtract202402.csv": [("SoldExtract202402.csv", 1, "4", "Residential", dt.date(2024, 1, 30)),
                                  ("SoldExtract202402.csv", 2, "5", "Residential", None),
                                  ("SoldExtract202402.csv", 3, "5", "Residential", None)],
        "SoldExtract202403.csv": [("SoldExtract202403.csv", 1, "6", "Residential", dt.date(2024, 3, 1))],
    }
    for i, n in enumerate(names):
        _land(spark, landing, n, rows[n], base + i * 60)


def _schema(spark):
    return spark.createDataFrame([], SCHEMA).schema


def test_selected_lines_once_across_restarts(spark, tmp_path):
    landing, sink, ckpt = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    os.makedirs(landing)
    _files(spark, landing, ["SoldExtract202401.csv", "SoldExtract202401_filled.csv"])
    extracts.start_selected_lines(spark, landing, _schema(spark), sink, ckpt, max_files_per_trigger=1) \
        .awaitTermination()
    first = extracts.read_sink(spark, sink).count()
    assert first == 1
    # A restart with nothing new adds nothing.
    extracts.start_selected_lines(spark, landing, _schema(spark), sink, ckpt).awaitTermination()
    assert extracts.read_sink(spark, sink).count() == 1
    # New files that arrive later are picked up after the restart, each line once.
    _files(spark, landing, ["SoldExtract202402.csv", "SoldExtract202403.csv"])
    extracts.start_selected_lines(spark, landing, _schema(spark), sink, ckpt).awaitTermination()
    got = sorted((r["source_file"], r["line_no"]) for r in extracts.read_sink(spark, sink).collect())
    assert got == [("SoldExtract202401.csv", 1), ("SoldExtract202402.csv", 1), ("SoldExtract202402.csv", 2),
                   ("SoldExtract202402.csv", 3), ("SoldExtract202403.csv", 1)]


def test_running_month_counts_survive_restart(spark, tmp_path):
    landing, target, ckpt = str(tmp_path / "landing"), str(tmp_path / "counts"), str(tmp_path / "ckpt")
    os.makedirs(landing)
    _files(spark, landing, ["SoldExtract202401.csv"])
    extracts.start_monthly_counts(spark, landing, _schema(spark), "CloseDate", "sales_lines", target, ckpt) \
        .awaitTermination()
    assert {r["year_month"]: r["sales_lines"] for r in extracts.latest_counts(spark, target).collect()} == \
        {"2024-01": 1}
    _files(spark, landing, ["SoldExtract202402.csv", "SoldExtract202401_filled.csv"])
    extracts.start_monthly_counts(spark, landing, _schema(spark), "CloseDate", "sales_lines", target, ckpt) \
        .awaitTermination()
    # A sale reported in the next month's file still counts for its own month;
    # repeated lines count twice; the re-filled copy never counts.
    counts = {r["year_month"]: r["sales_lines"] for r in extracts.latest_counts(spark, target).collect()}
    assert counts == {"2024-01": 2, "NaT": 2}
