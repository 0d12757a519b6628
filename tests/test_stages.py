"""The staged pipeline: resumable runs, written tables and round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from parcelworks.plans import jobs
from parcelworks.plans.stages import Pipeline, export_flagged_sold, read_csv, write_csv
from parcelworks.sources.tables import Tables


def _run_dir(tmp_path, name):
    return str(tmp_path / name)


def test_resume_skips_completed_stages_and_ignores_partial_attempts(spark, sf0001, tmp_path):
    out = _run_dir(tmp_path, "run")
    first = Pipeline(spark, Tables(spark, sf0001), out)
    first.clean_and_engineer()
    combined = first.results["combine_monthly_extracts"].tables["combined_sold"]
    # A stop in the middle of the next stage leaves an attempt folder without a marker.
    os.makedirs(os.path.join(out, "attach_school_districts", "attempt-stopped", "sold_with_districts"))
    resumed = Pipeline(spark, Tables(spark, sf0001), out)
    resumed.run_all()
    assert resumed.results["combine_monthly_extracts"].tables["combined_sold"] == combined
    districts = resumed.results["attach_school_districts"].tables["sold_with_districts"]
    assert "attempt-stopped" not in districts
    again = Pipeline(spark, Tables(spark, sf0001), out)
    again.run_all()
    assert again.results["dashboard_tables"].tables == resumed.results["dashboard_tables"].tables

    fresh = jobs.refresh_all_reports(spark, sf0001, _run_dir(tmp_path, "fresh"))
    counts = {r["table_name"]: r["rows"] for r in fresh.collect()}
    assert len(counts) == 24
    resumed_counts = {r["table_name"]: r["rows"] for r in
                      jobs.refresh_all_reports(spark, sf0001, out).collect()}
    assert resumed_counts == counts


def test_stage_tables_match_the_query_results(spark, sf0001, tmp_path):
    p = Pipeline(spark, Tables(spark, sf0001), _run_dir(tmp_path, "run"))
    p.dashboard_tables()
    assert p.count("dashboard_tables", "top_listing_agents") == jobs.top_listing_agents(spark, sf0001).count()
    assert p.count("outlier_detection", "sold_iqr") == jobs.outlier_free_sold(spark, sf0001).count()
    assert p.count("flag_and_segment", "enriched_sold") == jobs.enriched_sold(spark, sf0001).count()


def test_missing_needed_column_is_named(spark, sf0001, tmp_path):
    from parcelworks.operators.clean import require_columns

    df = Tables(spark, sf0001).sold_records.drop("ListAgentEmail")
    with pytest.raises(ValueError, match="ListAgentEmail"):
        require_columns(df, ["ClosePrice", "ListAgentEmail"], "dashboard")


def test_csv_round_trip_keeps_quotes_newlines_and_accents(spark, tmp_path):
    # Made-up remarks with the characters that break naive CSV handling.
    rows = [(1, 'He said "sunny", then left', "line one\nline two", "Café"),
            (2, "", None, "naïve, façade"), (3, " padded ", "x ", " y")]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string")
    path = str(tmp_path / "t.csv")
    write_csv(df, path)
    back = read_csv(spark, path, "id long, a string, b string, c string").orderBy("id").collect()
    assert [tuple(r) for r in back] == [(1, 'He said "sunny", then left', "line one\nline two", "Café"),
                                        (2, None, None, "naïve, façade"), (3, " padded ", "x ", " y")]


def test_flagged_export_round_trip(spark, sf0001, tmp_path):
    flagged = jobs.quality.all_quality_flags(jobs.enrich.enriched_sold(Tables(spark, sf0001)))
    back = export_flagged_sold(spark, flagged, str(tmp_path / "flagged"))
    expected = flagged.withColumn("CloseDate", F.date_format("CloseDate", "yyyy-MM-dd"))
    cols = ["source_file", "line_no", "DistrictName", "CloseDate", "negative_timeline_flag", "ClosePrice"]
    assert sorted(map(tuple, back.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, expected.select(*cols).collect()), key=repr)
