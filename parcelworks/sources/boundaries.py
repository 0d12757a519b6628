"""School-district boundary layers: reading, selecting and reprojecting.

Geometry is kept as ``array<array<array<array<double>>>>`` (part, ring,
vertex, x/y). Ring 0 of a part is its shell, later rings are holes. A
``Polygon`` is stored as a one-part multi-polygon so every feature has the same
shape.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Longitude/latitude degrees, and web-mercator metres; the two systems handled.
WGS84 = "EPSG:4326"
WEB_MERCATOR = "EPSG:3857"
# Sphere radius of the web-mercator projection, metres.
MERCATOR_RADIUS = 6378137.0
# District type used for the point-in-polygon join.
UNIFIED = "Unified"

COORDS_TYPE = "array<array<array<array<double>>>>"


def boundary_shape(layer: DataFrame) -> DataFrame:
    """One row per feature with its part, ring and vertex counts."""
    coords = F.col("coordinates")
    rings_per_part = F.transform(coords, lambda part: F.size(part))
    verts_per_part = F.transform(
        coords, lambda part: F.aggregate(part, F.lit(0), lambda acc, ring: acc + F.size(ring)))

    def total(arr):
        return F.aggregate(arr, F.lit(0), lambda acc, n: acc + n)

    return layer.select(
        "feature_id", "DistrictName", "DistrictType", "CountyName",
        F.size(coords).cast("int").alias("part_count"),
        total(rings_per_part).cast("int").alias("ring_count"),
        total(verts_per_part).cast("int").alias("vertex_count"),
    )


def select_districts(layer: DataFrame, district_type: str = UNIFIED) -> DataFrame:
    """Features of one district type, with name, county and geometry."""
    return (layer.where(F.col("DistrictType") == F.lit(district_type))
            .select("feature_id", "DistrictName", "CountyName", "coordinates"))


def to_wgs84(layer: DataFrame) -> DataFrame:
    """Vertices in longitude/latitude degrees, whatever each feature's ``crs``.

    EPSG:4326 is kept; EPSG:3857 is inverted with the spherical mercator
    formulas. Any other system raises an error rather than yielding a row.
    """
    r = F.lit(MERCATOR_RADIUS)

    def unproject(v):
        return F.array(F.degrees(v[0] / r), F.degrees(F.atan(F.sinh(v[1] / r))))

    mercator = F.transform(
        "coordinates",
        lambda part: F.transform(part, lambda ring: F.transform(ring, unproject)))
    crs = F.col("crs")
    coords = (F.when(crs == WGS84, F.col("coordinates"))
              .when(crs == WEB_MERCATOR, mercator)
              .otherwise(F.raise_error(F.concat(F.lit("unsupported coordinate system: "),
                                                F.coalesce(crs, F.lit("NULL"))))))
    return layer.withColumn("coordinates", coords).withColumn("crs", F.lit(WGS84))


def read_geojson(spark: SparkSession, path: str, crs: str = WGS84) -> DataFrame:
    """Read a GeoJSON feature collection as one row per feature.

    Geometry coordinates are read as text and parsed with the depth their type
    implies, so ``Polygon`` and ``MultiPolygon`` features share one schema.
    Feature ids are taken from ``id`` when present, else from the position.
    """
    schema = ("type string, features array<struct<id: long, type: string, "
              "properties: struct<DistrictName: string, DistrictType: string, CountyName: string>, "
              "geometry: struct<type: string, coordinates: string>>>")
    raw = spark.read.schema(schema).json(path, multiLine=True)
    feats = raw.select(F.posexplode("features").alias("pos", "f"))
    gtype = F.col("f.geometry.type")
    text = F.col("f.geometry.coordinates")
    coords = (F.when(gtype == "Polygon", F.array(F.from_json(text, "array<array<array<double>>>")))
              .when(gtype == "MultiPolygon", F.from_json(text, COORDS_TYPE)))
    return feats.select(
        F.coalesce(F.col("f.id"), F.col("pos").cast("long") + 1).alias("feature_id"),
        F.col("f.properties.DistrictName").alias("DistrictName"),
        F.col("f.properties.DistrictType").alias("DistrictType"),
        F.col("f.properties.CountyName").alias("CountyName"),
        gtype.alias("geometry_type"),
        F.lit(crs).alias("crs"),
        coords.alias("coordinates"),
    )


def mercator_forward(lon: float, lat: float) -> tuple[float, float]:
    """Degrees to web-mercator metres; the inverse of the reprojection above."""
    x = math.radians(lon) * MERCATOR_RADIUS
    y = math.log(math.tan(math.pi / 4 + math.radians(lat) / 2)) * MERCATOR_RADIUS
    return x, y
