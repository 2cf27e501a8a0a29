"""Brute-force reference implementations of the library's distributed algorithms."""

import math
from collections import defaultdict

import numpy as np


def haversine_metres(lon_a, lat_a, lon_b, lat_b):
    lon_a, lat_a, lon_b, lat_b = map(np.radians, (lon_a, lat_a, lon_b, lat_b))
    lon_term = np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    lat_term = np.sin((lat_b - lat_a) / 2) ** 2
    return 2 * 6_371_000 * np.arcsin(np.sqrt(np.minimum(lat_term + lon_term, 1)))


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited = set(neighbours)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while frontier:
            frontier = set().union(*(neighbours[v] for v in frontier)) - component
            component = component | frontier
        unvisited -= component
        yield component


def single_linkage_clusters(points, max_distance_m):
    """Cluster ``(lon, lat)`` points by single linkage and return each cluster's set of indexes."""
    lon, lat = np.array(points).T
    adjacency = haversine_metres(lon[:, None], lat[:, None], lon, lat) <= max_distance_m
    return list(components(np.argwhere(adjacency).tolist()))


def convex_hull_hectares(points):
    """Return the convex hull area in hectares, using gift wrapping (Jarvis march)."""
    points = sorted(set(points))
    x0, y0 = vertex = points[0]
    twice_area = 0.0
    for _ in points:
        candidate = vertex
        for p in points:
            cross = (candidate[0] - vertex[0]) * (p[1] - vertex[1])
            cross -= (candidate[1] - vertex[1]) * (p[0] - vertex[0])
            if cross < 0 or (
                cross == 0 and math.dist(vertex, p) > math.dist(vertex, candidate)
            ):
                candidate = p
        twice_area += (vertex[0] - x0) * (candidate[1] - y0) - (vertex[1] - y0) * (
            candidate[0] - x0
        )
        vertex = candidate
        if vertex == points[0]:
            break
    lats = [lat for _, lat in points]
    return (
        twice_area
        / 2
        * 111_195**2
        * math.cos(math.radians((min(lats) + max(lats)) / 2))
        / 1e4
    )


def min_mean_distance(points):
    """Minimise mean distance to the points by a shrinking grid search from the most central ones."""
    lon, lat = np.array(points).T

    def mean_distances(locations):
        return haversine_metres(locations[:, :1], locations[:, 1:], lon, lat).mean(
            axis=1
        )

    offsets = np.array(
        [(x, y) for x in np.linspace(-1, 1, 7) for y in np.linspace(-1, 1, 7)]
    )
    start_points = np.array(points)
    results = []
    for location in start_points[np.argsort(mean_distances(start_points))[:3]]:
        for step_size in 60 * 0.7 ** np.arange(65):
            candidates = np.clip(location + step_size * offsets, [-720, -90], [720, 90])
            location = candidates[np.argmin(mean_distances(candidates))]
        results.append(mean_distances(location[None])[0])
    return min(results)


def is_fix(report):
    lon, lat = report["longitude"], report["latitude"]
    if None in (report["node_id"], lon, lat):
        return False
    return abs(lon) <= 180 and abs(lat) <= 90 and (lon, lat) != (0, 0)
