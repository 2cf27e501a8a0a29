"""Distances, point-in-polygon tests and convex hulls on WGS84 longitudes and latitudes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = 111_195


def distance_m(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> Column:
    """Return the haversine distance in metres between two points, or null if any input is null.

    The arguments are column names.
    """
    haversine = F.expr(
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a}))"
        f" * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.atan2(F.sqrt(F.abs(haversine)), F.sqrt(F.abs(1 - haversine)))
    )


def is_valid_position(lon: str, lat: str) -> Column:
    """Check that coordinates are in range and not (0, 0), which a GPS reports without a fix."""
    return F.expr(
        f"abs({lon}) <= 180 AND abs({lat}) <= 90 AND ({lon} <> 0 OR {lat} <> 0)"
    )


def to_cartesian(lon: str, lat: str) -> dict[str, Column]:
    """Convert a position to Earth-centred ``x``, ``y`` and ``z`` in metres.

    These coordinates have no discontinuity at the poles or the antimeridian.
    """
    return {
        "x": F.expr(f"{EARTH_RADIUS_M} * cos(radians({lat})) * cos(radians({lon}))"),
        "y": F.expr(f"{EARTH_RADIUS_M} * cos(radians({lat})) * sin(radians({lon}))"),
        "z": F.expr(f"{EARTH_RADIUS_M} * sin(radians({lat}))"),
    }


def polygon_edges(rings: str) -> Column:
    """Return the edges ``(x1, y1, x2, y2)`` of all the closed rings of a polygon."""
    return F.expr(f"""
        flatten(transform({rings}, ring ->
            transform(slice(ring, 2, size(ring)), (vertex, i) -> named_struct(
                'x1', ring[i][0], 'y1', ring[i][1], 'x2', vertex[0], 'y2', vertex[1]))))
    """)


def polygon_covers(edges: str, lon: str, lat: str) -> Column:
    """Check whether a point is on a polygon's boundary or inside it by the even-odd rule.

    Edges are straight in longitude and latitude. Holes and winding order need no special handling.
    """
    cross_product = f"((e.x2 - e.x1) * ({lat} - e.y1) - (e.y2 - e.y1) * ({lon} - e.x1))"
    on_edge = (
        f"{lat} >= least(e.y1, e.y2) AND {lat} <= greatest(e.y1, e.y2) AND "
        f"{lon} >= least(e.x1, e.x2) AND {lon} <= greatest(e.x1, e.x2) AND {cross_product} = 0"
    )
    crosses_ray = (
        f"(e.y1 > {lat}) <> (e.y2 > {lat}) AND ({cross_product} > 0) = (e.y2 > e.y1)"
    )
    return F.expr(
        f"size(filter({edges}, e -> {crosses_ray})) % 2 = 1 OR exists({edges}, e -> {on_edge})"
    )


def convex_hull(points: str) -> Column:
    """Compute the closed, anticlockwise convex hull of an array of ``(lon, lat)`` structs.

    Uses the monotone chain algorithm. Each chain is convex, so the vertices that still make a left
    turn towards the next point form a prefix of it. A single filter can therefore replace the
    usual stack.
    """

    def half_hull_sql(ascending: str) -> str:
        return f"""
            aggregate(sort_array(array_distinct({points}), {ascending}), slice({points}, 1, 0),
                (chain, p) -> concat(
                    filter(chain, (v, i) -> i = 0 OR
                        (v.lon - get(chain, i - 1).lon) * (p.lat - v.lat) >
                        (v.lat - get(chain, i - 1).lat) * (p.lon - v.lon)),
                    array(p)))
        """

    return F.expr(
        f"concat({half_hull_sql('true')}, slice({half_hull_sql('false')}, 2, size({points})))"
    )


def ring_area_hectares(ring: str) -> Column:
    """Compute the area in hectares of a small closed ring of ``(lon, lat)`` structs.

    Uses the shoelace formula on an equirectangular projection at the ring's mid-latitude.
    """
    shoelace_sum = f"""
        aggregate(
            transform(slice({ring}, 2, size({ring})), (v, i) ->
                ({ring}[i].lon - {ring}[0].lon) * (v.lat - {ring}[0].lat) -
                ({ring}[i].lat - {ring}[0].lat) * (v.lon - {ring}[0].lon)),
            0D, (total, part) -> total + part)
    """
    lon_scale = f"cos(radians((array_min({ring}.lat) + array_max({ring}.lat)) / 2))"
    return F.expr(
        f"abs({shoelace_sum}) / 2 * {METRES_PER_DEGREE**2} * {lon_scale} / 10000"
    )
