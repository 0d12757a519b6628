"""Data-quality flags. They never remove a row and are never NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelworks.functions.expr import any_of, flag

# Bounding box a valid coordinate must fall in (inclusive), in degrees.
STATE_BBOX = {"lat_min": 32.5, "lat_max": 42.0, "lon_min": -124.5, "lon_max": -114.1}

TIMELINE_FLAGS = ["listing_after_close_flag", "purchase_after_close_flag", "negative_timeline_flag"]
GEO_FLAGS = ["missing_coords_flag", "zero_coords_flag", "positive_longitude_flag", "out_of_state_flag"]
ROOM_FLAGS = ["negative_bedrooms_flag", "negative_bathrooms_flag"]
ALL_FLAGS = TIMELINE_FLAGS + GEO_FLAGS + ROOM_FLAGS


def timeline_flags(df: DataFrame) -> DataFrame:
    """Listing or purchase-contract date strictly after the close date."""
    listing_after = flag(F.col("ListingContractDate") > F.col("CloseDate"))
    if "PurchaseContractDate" in df.columns:
        purchase_after = flag(F.col("PurchaseContractDate") > F.col("CloseDate"))
    else:
        purchase_after = F.lit(False)
    return (df.withColumns({"listing_after_close_flag": listing_after,
                            "purchase_after_close_flag": purchase_after})
            .withColumn("negative_timeline_flag",
                        F.col("listing_after_close_flag") | F.col("purchase_after_close_flag")))


def geo_flags(df: DataFrame, bbox: dict | None = None,
              lat_col: str = "Latitude", lon_col: str = "Longitude") -> DataFrame:
    """Missing, zero, sign-flipped and out-of-box coordinates.

    The first three may overlap; out-of-box only applies to rows with none of them.
    """
    b = bbox or STATE_BBOX
    lat, lon = F.col(lat_col), F.col(lon_col)
    missing = lat.isNull() | lon.isNull()
    zero = flag((lat == 0) | (lon == 0))
    positive = flag(lon > 0)
    outside = ((lat < b["lat_min"]) | (lat > b["lat_max"])
               | (lon < b["lon_min"]) | (lon > b["lon_max"]))
    return df.withColumns({
        "missing_coords_flag": missing,
        "zero_coords_flag": zero,
        "positive_longitude_flag": positive,
        "out_of_state_flag": flag(~missing & ~zero & ~positive & outside),
    })


def negative_room_flags(df: DataFrame) -> DataFrame:
    """Negative bedroom or bathroom counts; a flag is omitted if its column is absent."""
    out = df
    if "BedroomsTotal" in df.columns:
        out = out.withColumn("negative_bedrooms_flag", flag(F.col("BedroomsTotal") < 0))
    if "BathroomsTotalInteger" in df.columns:
        out = out.withColumn("negative_bathrooms_flag", flag(F.col("BathroomsTotalInteger") < 0))
    return out


def all_quality_flags(df: DataFrame) -> DataFrame:
    return df.transform(timeline_flags).transform(geo_flags).transform(negative_room_flags)


def flag_summary(df: DataFrame, flags: list[str] | None = None) -> DataFrame:
    """Count and percent of rows carrying each flag, plus any-flag and clean totals.

    One aggregate over the flagged table; percent is rounded half to even.
    """
    from parcelworks.functions.expr import rnd

    flags = [f for f in (flags or ALL_FLAGS) if f in df.columns]
    any_flag = any_of([F.col(f) for f in flags])
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(f)).alias(f"_c{i}") for i, f in enumerate(flags)]
    aggs += [F.count_if(any_flag).alias("_any"), F.count_if(~any_flag).alias("_clean")]
    names = flags + ["any_flag", "clean"]
    cols = [f"_c{i}" for i in range(len(flags))] + ["_any", "_clean"]
    entries = [F.struct(F.lit(n).alias("flag"), F.col(c).alias("flagged_count")) for n, c in zip(names, cols)]
    return (df.agg(*aggs)
            .select("_rows", F.inline(F.array(*entries)))
            .select("flag", "flagged_count",
                    rnd(F.try_divide(F.col("flagged_count"), F.col("_rows")) * 100.0, 2).alias("flagged_percent")))
