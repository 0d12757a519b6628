"""Point-in-polygon join of fact rows to district boundaries.

Spark has no spatial predicate, so the join is built from DataFrame pieces:

1. Every ring of every district is cut into edges, which are laid on a grid of
   square cells.
2. A cell that no edge of a district part touches lies wholly inside or outside
   it. Cells inside carry the district's id. Cells on the border carry the edges
   that the part has in their row of the grid.
3. Each fact row is joined to its own cell (an equi-join, many to one). The
   grid's size depends only on the boundary layer. It is written once per layer
   and its size read from there. If it is broadcast, the facts are never shuffled.
4. Most points need no further test. For those in border cells, higher-order
   functions cast a ray towards +x: a point is inside a part when it crosses that
   part's edges an odd number of times (which also handles holes) and lies on none
   of them. A point on an edge or vertex is not inside.
5. ``explode_outer`` of the matching district ids yields one row per
   containing district, and one row with NULL for a point without a match or
   coordinates; names come from a broadcast of the district list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelworks.plans.paths import new_run_folder, path_exists, write_parquet

# Edge of a grid cell in degrees. Smaller cells leave fewer points to test but
# make a larger grid.
DEFAULT_CELL = 0.1
# Most entries (cells, and edges in border cells) the grid may have and still be
# broadcast; beyond it the join shuffles both sides on the cell.
MAX_BROADCAST_ENTRIES = 5_000_000


def district_edges(districts: DataFrame) -> DataFrame:
    """One row per polygon edge: district id, part index and its two end points.

    Rings that are not closed are closed here.
    """
    parts = districts.select("feature_id", F.posexplode("coordinates").alias("part", "rings"))
    rings = parts.select("feature_id", "part", F.explode("rings").alias("ring"))
    closed = F.when(
        (F.size("ring") > 0) & (F.col("ring")[0] != F.element_at("ring", -1)),
        F.concat("ring", F.array(F.col("ring")[0]))).otherwise(F.col("ring"))
    rings = rings.withColumn("ring", closed).where(F.size("ring") >= 2)
    ring = F.col("ring")
    edge_list = F.transform(
        F.sequence(F.lit(0), F.size(ring) - 2),
        lambda i: F.struct(ring[i][0].alias("x1"), ring[i][1].alias("y1"),
                           ring[i + 1][0].alias("x2"), ring[i + 1][1].alias("y2")))
    return rings.select("feature_id", "part", F.inline(edge_list))


def border_rows(districts: DataFrame, cell: float = DEFAULT_CELL) -> DataFrame:
    """One row per district part and grid row: its edges there, and the cells they touch."""
    h = repr(float(cell))
    rows = district_edges(districts).withColumn("band", F.explode(F.sequence(F.floor(F.least("y1", "y2") / F.lit(float(cell))),
                                                                            F.floor(F.greatest("y1", "y2") / F.lit(float(cell))))))
    # Where the edge enters and leaves the grid row; the margin exceeds any rounding.
    at = "CASE WHEN y1 = y2 THEN {x} ELSE x1 + ({y} - y1) * (x2 - x1) / (y2 - y1) END"
    ends = (at.format(x="x1", y=f"greatest(least(y1, y2), band * {h})"), at.format(x="x2", y=f"least(greatest(y1, y2), (band + 1) * {h})"))
    low, high = F.expr(f"floor((least({ends[0]}, {ends[1]}) - 1e-9) / {h})"), F.expr(f"floor((greatest({ends[0]}, {ends[1]}) + 1e-9) / {h})")
    key = F.struct(F.col("feature_id").alias("fid"), F.col("part").alias("part")).alias("key")
    return (rows.select("*", key, low.alias("low"), high.alias("high")).groupBy("key", "band")
            .agg(F.collect_list(F.struct("key", "x1", "y1", "x2", "y2")).alias("edges"), F.min("low").alias("low"), F.max("high").alias("high"),
                 F.array_distinct(F.flatten(F.collect_list(F.sequence("low", "high")))).alias("touched")))


def grid_index(districts: DataFrame, cell: float = DEFAULT_CELL) -> DataFrame:
    """One row per grid cell that a district reaches: the ids of districts it lies wholly inside, and edges of the others."""
    h = repr(float(cell))
    cells = border_rows(districts, cell).withColumn("cell", F.explode(F.sequence("low", "high"))).withColumn("border", F.expr("array_contains(touched, cell)"))
    centre = CROSSING_KEYS.replace("_spans", "edges").format(px=f"((cell + 0.5) * {h})", py=f"((band + 0.5) * {h})")
    to_the_right = f"CASE WHEN border THEN filter(edges, e -> greatest(e.x1, e.x2) >= cell * {h}) END"  # no ray meets the others
    return (cells.where(f"border OR size({centre}) % 2 = 1").groupBy("band", "cell")
            .agg(F.collect_set(F.expr("CASE WHEN NOT border THEN key.fid END")).alias("whole"),
                 F.flatten(F.collect_list(F.expr(to_the_right))).alias("edges")))


# Grids already written by this process and their sizes, keyed by the layer's plan
# and the size and modification time of its input files (so a changed layer is
# laid out again).
_GRIDS: dict[tuple, tuple[str, int]] = {}


def _layer_key(districts: DataFrame, cell: float) -> tuple | None:
    files = districts.inputFiles()
    if not files:
        return None
    spark = districts.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stats = []
    for f in sorted(files):
        p = jvm.org.apache.hadoop.fs.Path(f)
        st = p.getFileSystem(conf).getFileStatus(p)
        stats.append((f, st.getLen(), st.getModificationTime()))
    return districts.semanticHash(), float(cell), tuple(stats)


def written_grid(districts: DataFrame, cell: float = DEFAULT_CELL) -> tuple[DataFrame, int]:
    """The grid of a layer as a table in the shared folder, and how many cells and edges it holds."""
    spark = districts.sparkSession
    key = _layer_key(districts, cell)
    if key is None or key not in _GRIDS or not path_exists(spark, f"{_GRIDS[key][0]}/_SUCCESS"):
        path = new_run_folder(spark, "district-grid")
        write_parquet(grid_index(districts, cell), path)
        entries = int(spark.read.parquet(path).agg(F.sum(F.size("edges") + F.size("whole") + 1)).first()[0] or 0)
        if key is None:
            return spark.read.parquet(path), entries
        _GRIDS[key] = path, entries
    path, entries = _GRIDS[key]
    return spark.read.parquet(path), entries


# The per-point tests, as SQL expressions over a border cell's edges; ``px``
# and ``py`` stand for the point's longitude and latitude columns. Written as
# SQL text so that building the plan is one parse per expression.

# Edges whose y-range covers the point's latitude.
SPAN_EDGES = "filter(edges, e -> (e.y1 <= {py} AND {py} <= e.y2) OR (e.y2 <= {py} AND {py} <= e.y1))"

# Parts having an edge (or vertex) the point lies on exactly.
ON_EDGE_KEYS = ("transform(filter(_spans, e -> (e.x2 - e.x1) * ({py} - e.y1) = (e.y2 - e.y1) * ({px} - e.x1)"
                " AND {px} >= least(e.x1, e.x2) AND {px} <= greatest(e.x1, e.x2)), e -> e.key)")

# One entry per edge a ray from the point towards +x crosses (half-open in y).
CROSSING_KEYS = ("transform(filter(_spans, e -> ((e.y1 > {py}) != (e.y2 > {py}))"
                 " AND {px} < e.x1 + ({py} - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)), e -> e.key)")

# Districts with a part crossed an odd number of times and not touched.
INSIDE_IDS = ("array_distinct(concat(whole, transform(filter(array_distinct(_cross),"
              " k -> size(filter(_cross, c -> c = k)) % 2 = 1 AND NOT array_contains(_on, k)), k -> k.fid)))")


def attach_district(facts: DataFrame, districts: DataFrame,
                    lat_col: str = "Latitude", lon_col: str = "Longitude",
                    cell: float = DEFAULT_CELL,
                    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
                    name_col: str = "DistrictName") -> DataFrame:
    """Left point-in-polygon join adding ``name_col``; rows are never lost.

    ``districts`` must hold ``feature_id``, ``DistrictName`` and lon/lat
    ``coordinates``. A point inside two districts yields two rows.

    The grid is broadcast when it has at most ``max_broadcast_entries``; otherwise
    Spark shuffles both sides on the cell, and AQE splits one that holds many points.
    """
    index, entries = written_grid(districts, cell)
    if entries <= max_broadcast_entries:
        index = F.broadcast(index)
    h = float(cell)
    lat, lon = f"`{lat_col}`", f"`{lon_col}`"
    keyed = facts.withColumns({"_band": F.expr(f"floor({lat} / {h!r})"), "_cell": F.expr(f"floor({lon} / {h!r})")})
    joined = keyed.join(index, (F.col("_band") == F.col("band")) & (F.col("_cell") == F.col("cell")), "left").drop("_band", "_cell", "band", "cell")
    # Each array is computed once in its own projection; Spark does not merge
    # projections that would repeat a non-trivial expression.
    spans = joined.withColumn("_spans", F.expr(SPAN_EDGES.format(px=lon, py=lat))).drop("edges")
    tested = spans.withColumns({"_cross": F.expr(CROSSING_KEYS.format(px=lon, py=lat)),
                                "_on": F.expr(ON_EDGE_KEYS.format(px=lon, py=lat))}).drop("_spans")
    ids = tested.withColumn("_fid", F.explode_outer(F.expr(INSIDE_IDS))).drop("_cross", "_on", "whole")
    # One row per district of the layer: bounded by the layer, not the facts.
    names = F.broadcast(districts.select(F.col("feature_id").alias("_fid"), F.col("DistrictName").alias(name_col)))
    out = ids.drop(name_col) if name_col in facts.columns else ids
    return out.join(names, "_fid", "left").drop("_fid")
