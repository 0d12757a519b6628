"""Comparable sales: the nearest recent sales of similar homes.

Homes and sales meet in cells: cubes around points on the globe, the property
subtype and a band of living areas. A first search looks in small cells. Only
homes that don't find enough sales within that distance look in wider ones, so a
dense city never pairs every home with every sale of the town.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371.0
SIZE_RANGE = (0.75, 1.25)  # a sale's living area as a share of the home's, inclusive
AREA_BAND = math.log(SIZE_RANGE[1] / SIZE_RANGE[0])


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere, accurate for near points."""
    a, b = F.radians(lat1), F.radians(lat2)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def _cube(lat: str, lon: str, km: float) -> list[Column]:
    """The cube of edge ``km`` that holds a point; a chord is never longer than the way on the sphere."""
    a, o = F.radians(lat), F.radians(lon)
    return [F.floor(c * EARTH_KM / km) for c in (F.cos(a) * F.cos(o), F.cos(a) * F.sin(o), F.sin(a))]


def _within(homes: DataFrame, sales: DataFrame, km: float, n: int) -> DataFrame:
    """Up to ``n`` nearest comparable sales within ``km`` of each home, with ``comp_rank``."""
    edge = km * (1 + 1e-9)  # a sale at exactly this distance stays in a neighbouring cube
    low, high = (F.floor(F.log(F.col("home_area") * share) / AREA_BAND + slack) for share, slack in zip(SIZE_RANGE, (-1e-9, 1e-9)))
    wanted = homes.withColumn("band", F.explode(F.sequence(low, high)))
    for axis, cube in zip("xyz", _cube("home_lat", "home_lon", edge)):
        wanted = wanted.withColumn(axis, F.explode(F.array(cube - 1, cube, cube + 1)))
    placed = sales.select("*", F.floor(F.log("LivingArea") / AREA_BAND).alias("band"),
                          *(c.alias(axis) for axis, c in zip("xyz", _cube("Latitude", "Longitude", edge))))
    pairs = (wanted.join(placed, ["PropertySubType", "band", "x", "y", "z"])
             .where((F.col("LivingArea") >= SIZE_RANGE[0] * F.col("home_area")) & (F.col("LivingArea") <= SIZE_RANGE[1] * F.col("home_area")))
             .withColumn("distance_km", distance_km(F.col("home_lat"), F.col("home_lon"), F.col("Latitude"), F.col("Longitude")))
             .where(F.col("distance_km") <= km))
    # Spark keeps only the best n of a home in each task before it shuffles them.
    nearest = Window.partitionBy("home").orderBy("distance_km", "source_file", "line_no")
    return (pairs.select("home", "source_file", "line_no", "distance_km", "price_per_sqft", F.row_number().over(nearest).alias("comp_rank"))
            .where(F.col("comp_rank") <= n))


def comparable_sales(homes: DataFrame, sales: DataFrame, n: int = 5, near_km: float = 1.0, max_km: float = 10.0) -> DataFrame:
    """The ``n`` nearest comparable ``sales`` of every home, at most ``max_km`` away; ties go to the smaller (source_file, line_no).

    Both have ``PropertySubType``, ``LivingArea``, ``Latitude`` and ``Longitude``; a NULL
    in any of them matches nothing. Homes also have a unique ``ListingKey``, sales
    ``source_file``, ``line_no`` and ``price_per_sqft``. A home without comparable sales
    has no row.
    """
    known = "PropertySubType IS NOT NULL AND LivingArea > 0 AND Latitude IS NOT NULL AND Longitude IS NOT NULL"
    homes = homes.where(known).select(F.col("ListingKey").alias("home"), "PropertySubType", F.col("LivingArea").alias("home_area"),
                                      F.col("Latitude").alias("home_lat"), F.col("Longitude").alias("home_lon")).checkpoint()
    sales = sales.where(known).select("PropertySubType", "LivingArea", "Latitude", "Longitude", "source_file", "line_no", "price_per_sqft").checkpoint()
    close = _within(homes, sales, near_km, n).checkpoint()
    enough = close.where(F.col("comp_rank") == n).select("home")
    found = close.join(enough, "home", "left_semi").unionByName(_within(homes.join(enough, "home", "left_anti"), sales, max_km, n))
    return found.select(F.col("home").alias("ListingKey"), "comp_rank", "source_file", "line_no", "distance_km", "price_per_sqft")
