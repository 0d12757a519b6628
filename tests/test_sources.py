"""Raw extract sources: folder listing, drifting CSV headers, typing; the file manifest."""

from __future__ import annotations

import datetime as dt

import pytest

from parcelworks.sources import csv_extracts, rates
from parcelworks.sources.tables import file_manifest


def _write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)


def test_drifting_headers_quotes_and_latin1(spark, tmp_path):
    folder = tmp_path / "extracts"
    folder.mkdir()
    # Made-up extract lines: columns reorder and appear between months.
    _write(folder / "SoldExtract202401.csv", 'ListingKey,ClosePrice\n1,"500000"\n2,N/A\n')
    _write(folder / "SoldExtract202402.csv", 'ClosePrice,ListingKey\n600000,3\n')
    _write(folder / "SoldExtract202403.csv",
           'ListingKey,ClosePrice,PublicRemarks\n4,.,"Big ""view"", quiet\nstreet"\n5,12d,""\n')
    paths = sorted(str(p) for p in folder.iterdir())
    df = csv_extracts.type_extract(csv_extracts.read_monthly_csv(spark, paths))
    rows = {r["ListingKey"]: r for r in df.collect()}
    assert rows["1"]["ClosePrice"] == 500000.0 and rows["1"]["source_file"] == "SoldExtract202401.csv"
    assert rows["2"]["ClosePrice"] is None
    assert rows["3"]["ClosePrice"] == 600000.0 and rows["3"]["PublicRemarks"] is None
    assert rows["4"]["ClosePrice"] is None and rows["4"]["PublicRemarks"] == 'Big "view", quiet\nstreet'
    assert rows["5"]["ClosePrice"] is None

    latin = tmp_path / "latin"
    latin.mkdir()
    _write(latin / "SoldExtract202404.csv", "ListingKey,City\n6,Café Heights\n", encoding="latin-1")
    back = csv_extracts.read_monthly_csv(spark, [str(latin / "SoldExtract202404.csv")], encoding="ISO-8859-1")
    assert back.collect()[0]["City"] == "Café Heights"


def test_extract_text_is_stored_once(spark, tmp_path, monkeypatch):
    """Made-up lines, some with line breaks inside quotes, read in splits of a few bytes."""
    records = [(str(i), f'a "b"\n{i}\n' if i % 3 else f"plain {i}") for i in range(40)]
    _write(tmp_path / "SoldExtract202405.csv", "ListingKey,PublicRemarks\r\n" + "".join('{},"{}"\r\n'.format(k, t.replace('"', '""')) for k, t in records))
    write, written = csv_extracts.write_parquet, []
    monkeypatch.setattr(csv_extracts, "write_parquet", lambda df, path: written.append(path) or write(df, path))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        rows = csv_extracts.read_monthly_csv(spark, [str(tmp_path / "SoldExtract202405.csv")]).orderBy("row_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r["row_no"], r["ListingKey"], r["PublicRemarks"]) for r in rows] == [(i + 1, k, t) for i, (k, t) in enumerate(records)]
    assert len(written) == 1


def test_repeated_header_names_are_numbered():
    assert csv_extracts._unique_names(["a", "b", "a", "a"]) == ["a", "b", "a.1", "a.2"]


def test_folder_listing_feeds_the_manifest(spark, tmp_path):
    folder = tmp_path / "drop"
    folder.mkdir()
    for name in ["SoldExtract202401.csv", "SoldExtract202401_FILLED.csv", "SoldExtract202402_unfilled.csv",
                 "ListingExtract202401.csv", "soldextract202401.csv", "SoldExtract202401.csv.bak", "notes.txt"]:
        _write(folder / name, "x\n")
    listing = csv_extracts.list_extract_files(spark, str(folder))
    rows = {r["file_name"]: r for r in file_manifest(listing).collect()}
    assert set(rows) == {"SoldExtract202401.csv", "SoldExtract202401_FILLED.csv",
                         "SoldExtract202402_unfilled.csv", "ListingExtract202401.csv"}
    assert sorted(n for n, r in rows.items() if r["selected"]) == ["ListingExtract202401.csv",
                                                                   "SoldExtract202401.csv"]
    assert rows["SoldExtract202401.csv"]["file_order"] == 1 and rows["SoldExtract202401_FILLED.csv"]["file_order"] == 2
    assert rows["ListingExtract202401.csv"]["kind"] == "listing"
    assert all(r["byte_size"] == 2 for r in listing.collect())


def test_rate_csv_binds_by_position_and_drops_missing_weeks(spark, tmp_path):
    path = tmp_path / "rates.csv"
    # Made-up weekly rates in the download's two-column layout.
    _write(path, "observation_date,MORTGAGE30US\n2024-01-04,6.62\n2024-01-11,.\n2024-01-18, 6.60 \n"
                 "2024-02-30,6.7\n2024-01-25,6.69\n")
    weekly = rates.read_rate_csv(spark, str(path))
    assert sorted((r["date"], r["rate_30yr_fixed"]) for r in weekly.collect()) == [
        (dt.date(2024, 1, 4), 6.62), (dt.date(2024, 1, 18), 6.6), (dt.date(2024, 1, 25), 6.69)]
    monthly = rates.monthly_rates(weekly).collect()
    assert [(r["year_month"], r["rate_30yr_fixed"]) for r in monthly] == [("2024-01", 6.6367)]


def test_row_numbers_survive_line_breaks_and_splits(spark, tmp_path):
    """Made-up remarks with line breaks and quotes, read in splits much shorter than some records."""
    texts = ["plain", 'say ""hi""', "two\nlines", "win\r\ndows", "\n\n", " ", " NA ", "NA", "x" * 300 + "\n" + "y" * 300] * 4
    lines = "".join(f'{i},"{t}"\r\n' for i, t in enumerate(texts, 1))
    _write(tmp_path / "SoldExtract202401.csv", "ListingKey,PublicRemarks\r\n" + lines)
    _write(tmp_path / "SoldExtract202402.csv", "PublicRemarks,ListingKey\nlast without a line end,1")
    _write(tmp_path / "SoldExtract202402_Filled.csv", "PublicRemarks,ListingKey\nx,1\n")
    expected = {("SoldExtract202401.csv", i, str(i), None if t == "NA" else t.replace('""', '"')) for i, t in enumerate(texts, 1)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("70", before):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            rows = csv_extracts.load_extracts(spark, str(tmp_path), "SoldExtract").collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        found = {(r["source_file"], r["row_no"], r["ListingKey"], r["PublicRemarks"]) for r in rows}
        assert found == expected | {("SoldExtract202402.csv", 1, "1", "last without a line end")}
    with pytest.raises(ValueError):
        csv_extracts.load_extracts(spark, str(tmp_path), "ListingExtract")
