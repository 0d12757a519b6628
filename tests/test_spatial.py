"""Point-in-polygon join, boundary reading and reprojection on hand-built shapes."""

from __future__ import annotations

import json
import math

import pytest

from parcelworks.operators import spatial
from parcelworks.sources import boundaries


def ring(*pts):
    closed = list(pts) + [pts[0]]
    return [[float(x), float(y)] for x, y in closed]


SHAPES = [
    # id, name, parts (each a list of rings, shell first)
    (1, "Alpha", [[ring((0, 0), (10, 0), (10, 10), (0, 10)), ring((4, 4), (6, 4), (6, 6), (4, 6))]]),
    (2, "Beta", [[ring((8, 0), (12, 0), (12, 10), (8, 10))]]),
    (3, "Gamma", [[ring((20, 0), (22, 0), (22, 2), (20, 2))], [ring((24, 0), (26, 0), (26, 2), (24, 2))]]),
    (4, "Alpha", [[ring((1, 1), (3, 1), (3, 3), (1, 3))]]),
    (5, "Theta", [[ring((30, 0), (40, 0), (30, 10))]]),
]

POINTS = [
    (1, 5.0, 2.0, ["Alpha"]),            # inside the first shell
    (2, 5.0, 5.0, [None]),               # in the hole
    (3, 5.0, 0.0, [None]),               # on the outer edge
    (4, 5.0, 9.0, ["Alpha", "Beta"]),    # in two overlapping districts
    (5, None, None, [None]),             # no coordinates
    (6, 1.0, 25.0, ["Gamma"]),           # in the second part
    (7, 10.0, 10.0, [None]),             # a vertex of one, an edge of the other
    (8, 2.0, 2.0, ["Alpha", "Alpha"]),   # two districts sharing a name stay separate
    (9, 5.0, 4.0, [None]),               # on the hole's edge
    (10, 100.0, 100.0, [None]),          # far away
    (11, 3.99999, 5.0, ["Alpha"]),       # just below the hole
    (12, 6.0, 34.0, [None]),             # on the sloped edge x + y = 40
    (13, 6.0, 33.0, ["Theta"]),          # just inside it
    (14, 5.0, None, [None]),             # only one coordinate
]


@pytest.fixture(scope="module")
def layer(spark):
    return spark.createDataFrame([(i, n, parts) for i, n, parts in SHAPES],
                                 "feature_id long, DistrictName string, "
                                 "coordinates array<array<array<array<double>>>>")


@pytest.fixture(scope="module")
def points(spark):
    return spark.createDataFrame([(i, lat, lon) for i, lat, lon, _ in POINTS],
                                 "pid long, Latitude double, Longitude double")


def _matches(df):
    got: dict[int, list] = {}
    for r in df.collect():
        got.setdefault(r["pid"], []).append(r["DistrictName"])
    return {k: sorted(v, key=lambda x: (x is None, x)) for k, v in got.items()}


@pytest.mark.parametrize("cell,max_entries", [(0.1, 5_000_000), (0.5, 5_000_000), (3.0, 0), (50.0, 5_000_000)])
def test_point_in_polygon_cases(layer, points, cell, max_entries):
    out = spatial.attach_district(points, layer, cell=cell, max_broadcast_entries=max_entries)
    expected = {i: names for i, _, _, names in POINTS}
    assert _matches(out) == expected


def test_grid_size_is_known(layer):
    for cell in (0.5, 3.0):
        grid, entries = spatial.written_grid(layer, cell)
        assert entries == sum(len(r["edges"]) + len(r["whole"]) + 1 for r in grid.collect())


def test_inner_cells_need_no_edge_test(layer):
    cells = {(r["band"], r["cell"]): (set(r["whole"]), len(r["edges"])) for r in spatial.grid_index(layer, 0.7).collect()}
    assert cells[3, 10] == ({1}, 0)          # inside the first shell
    assert (7, 7) not in cells               # inside its hole
    assert cells[3, 13] == ({1, 2}, 0)       # where two districts overlap
    assert cells[2, 2] == ({1, 4}, 0)        # a district within another
    assert cells[0, 0][0] == set() and cells[0, 0][1] > 0


def test_boundary_shape_counts(spark, layer):
    rows = {r["feature_id"]: r for r in boundaries.boundary_shape(
        layer.selectExpr("*", "'Unified' AS DistrictType", "'C' AS CountyName")).collect()}
    assert (rows[1]["part_count"], rows[1]["ring_count"], rows[1]["vertex_count"]) == (1, 2, 10)
    assert (rows[3]["part_count"], rows[3]["ring_count"], rows[3]["vertex_count"]) == (2, 2, 10)


def test_mercator_layer_is_converted_and_other_systems_fail(spark):
    lon, lat = -118.25, 34.05
    x, y = boundaries.mercator_forward(lon, lat)
    df = spark.createDataFrame([(1, "EPSG:3857", [[[[x, y], [x, y]]]]), (2, "EPSG:4326", [[[[lon, lat]]]])],
                               "feature_id long, crs string, coordinates array<array<array<array<double>>>>")
    rows = {r["feature_id"]: r for r in boundaries.to_wgs84(df).collect()}
    back = rows[1]["coordinates"][0][0][0]
    assert math.isclose(back[0], lon, abs_tol=1e-9) and math.isclose(back[1], lat, abs_tol=1e-9)
    assert rows[2]["coordinates"][0][0][0] == [lon, lat] and rows[1]["crs"] == "EPSG:4326"
    bad = spark.createDataFrame([(3, "EPSG:2229", [[[[1.0, 2.0]]]])],
                                "feature_id long, crs string, coordinates array<array<array<array<double>>>>")
    with pytest.raises(Exception, match="unsupported coordinate system"):
        boundaries.to_wgs84(bad).collect()


def test_geojson_reader_makes_polygons_multi_part(spark, tmp_path):
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "id": 7, "properties": {"DistrictName": "P", "DistrictType": "Unified",
                                                    "CountyName": "C"},
         "geometry": {"type": "Polygon", "coordinates": SHAPES[0][2][0]}},
        {"type": "Feature", "properties": {"DistrictName": "M", "DistrictType": "High", "CountyName": "C"},
         "geometry": {"type": "MultiPolygon", "coordinates": SHAPES[2][2]}},
    ]}
    path = tmp_path / "layer.geojson"
    path.write_text(json.dumps(doc))
    rows = boundaries.read_geojson(spark, str(path)).orderBy("DistrictName").collect()
    m, p = rows
    assert p["feature_id"] == 7 and len(p["coordinates"]) == 1 and len(p["coordinates"][0]) == 2
    assert m["feature_id"] == 2 and len(m["coordinates"]) == 2 and m["geometry_type"] == "MultiPolygon"
    assert p["coordinates"][0][1][0] == [4.0, 4.0]
