"""Point-in-polygon spatial join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiotrace.functions.geometry import polygon_covers, polygon_edges
from radiotrace.scaling.joins import fits_broadcast, join_lookup

_FINEST_CELL_DEGREES = 2.0**-16
# Each vertex is stored once in its ring and in two edges, replicated to up to four grid cells.
_VERTEX_REPLICATION_FACTOR = 12


def join_points_to_areas(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Join each point (``lon``, ``lat``) to every polygon (``area_id``, ``rings``) that covers it.

    Implemented as an equi-join on grid cells. Each polygon is indexed at the power-of-two
    resolution where its bounding box overlaps at most four cells, which bounds replication for
    polygons of any size. Each point is looked up once per resolution in use, and a bounding box
    filter runs before the exact test. Points in skewed cells are distributed across tasks.
    """
    bounding_boxes = areas.selectExpr(
        "area_id",
        "rings",
        "array_min(transform(flatten(rings), v -> v[0])) AS west",
        "array_max(transform(flatten(rings), v -> v[0])) AS east",
        "array_min(transform(flatten(rings), v -> v[1])) AS south",
        "array_max(transform(flatten(rings), v -> v[1])) AS north",
        f"ceil(log2(greatest(east - west, north - south, {_FINEST_CELL_DEGREES}D))) AS grid",
    )

    def cell_sql(coordinate: str) -> str:
        return f"floor({coordinate} / pow(2, grid))"

    area_cells = (
        bounding_boxes.withColumn("edges", polygon_edges("rings"))
        .selectExpr(
            "*", f"explode(sequence({cell_sql('west')}, {cell_sql('east')})) AS cell_x"
        )
        .selectExpr(
            "*",
            f"explode(sequence({cell_sql('south')}, {cell_sql('north')})) AS cell_y",
        )
    )
    point_cells = (
        points.withColumn("grids", bounding_boxes.agg(F.collect_set("grid")).scalar())
        .selectExpr(*points.columns, "explode(grids) AS grid")
        .selectExpr("*", f"{cell_sql('lon')} AS cell_x", f"{cell_sql('lat')} AS cell_y")
    )
    vertices = areas.selectExpr("explode(flatten(rings)) AS v").selectExpr(
        "v[0]", "v[1]"
    )
    join_keys = ["grid", "cell_x", "cell_y"]
    can_broadcast = fits_broadcast(vertices, _VERTEX_REPLICATION_FACTOR)
    return (
        join_lookup(
            point_cells,
            area_cells,
            join_keys,
            spread_by="lon, lat",
            small=can_broadcast,
        )
        .filter("lon BETWEEN west AND east AND lat BETWEEN south AND north")
        .filter(polygon_covers("edges", "lon", "lat"))
        .select(*points.columns, "area_id")
    )
