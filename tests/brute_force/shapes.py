"""Brute-force reference geometry, using exact fractions for orientation tests."""

import math
import statistics
from collections import defaultdict
from datetime import date
from fractions import Fraction
from itertools import combinations

import numpy as np

from tests.brute_force.documents import get_path, load, number, regions, typed_or_none


def cleaned_rings(geometry):
    if get_path(geometry, "type") != "Polygon" or not isinstance(
        get_path(geometry, "coordinates"), list
    ):
        return None
    return [
        [
            [float(value) for value in point if number(value) is not None]
            for point in ring
            if isinstance(point, list)
        ]
        for ring in geometry["coordinates"]
        if isinstance(ring, list)
    ]


def outer_ring(geometry):
    return (cleaned_rings(geometry) or [[]])[0]


def bounding_box(ring):
    xs = [point[0] for point in ring]
    ys = [point[1] for point in ring]
    return min(xs), max(xs), min(ys), max(ys)


def edges(ring):
    return list(zip(ring[-1:] + ring[:-1], ring))


def signed_area(ring):
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in edges(ring)) / 2


def is_planar(ring):
    return bool(ring) and all(len(point) == 2 for point in ring)


def clip(ring, axis, cut, keep_low):
    clipped = []
    for a, b in edges(ring):
        a_inside, b_inside = (
            point[axis] <= cut if keep_low else point[axis] >= cut for point in (a, b)
        )
        if a_inside != b_inside:
            intercept = a[1 - axis] + (cut - a[axis]) / (b[axis] - a[axis]) * (
                b[1 - axis] - a[1 - axis]
            )
            clipped.append([intercept, cut] if axis else [cut, intercept])
        if b_inside:
            clipped.append(b)
    clipped += clipped[:1] if clipped[:1] != clipped[-1:] else []
    return clipped if len(clipped) >= 4 else None


def bisect_ring(ring):
    if not is_planar(ring):
        return None
    min_x, max_x, min_y, max_y = bounding_box(ring)
    axis, cut = (
        (0, (min_x + max_x) / 2)
        if max_x - min_x > max_y - min_y
        else (1, (min_y + max_y) / 2)
    )
    halves = [clip(ring, axis, cut, keep_low) for keep_low in (True, False)]
    return (axis, cut, halves) if all(halves) else None


def _parse_geometries(areas):
    return [(area["area_id"], load(area["geojson"])) for area in areas]


def vertices(areas):
    return [
        (area_id, ring_pos, point_pos, len(point), *[*point, None, None][:2])
        for area_id, geometry in _parse_geometries(areas)
        for ring_pos, ring in enumerate(cleaned_rings(geometry) or [])
        for point_pos, point in enumerate(ring)
    ]


def box_status(geometry):
    ring = outer_ring(geometry)
    if cleaned_rings(geometry) is None:
        return "not_polygon"
    return "empty" if not ring else "short_point" if min(map(len, ring)) < 2 else "ok"


def bounding_boxes(areas):
    return [
        (
            area_id,
            box_status(geometry),
            *(
                bounding_box(outer_ring(geometry))
                if box_status(geometry) == "ok"
                else [None] * 4
            ),
        )
        for area_id, geometry in _parse_geometries(areas)
    ]


def clips(areas):
    return [
        (area_id, "xy"[axis], side, point_pos, *point)
        for area_id, geometry in _parse_geometries(areas)
        if is_planar(ring := outer_ring(geometry))
        for axis in (0, 1)
        for side in ("low", "high")
        for point_pos, point in enumerate(
            clip(ring, axis, ring[0][axis], side == "low") or []
        )
    ]


def bisect_areas(areas):
    return [
        {
            "area_id": area_id,
            "half": side,
            "axis": "xy"[bisection[0]],
            "ring": ring,
            "ring_points": len(ring),
        }
        | dict(zip(("min_x", "max_x", "min_y", "max_y"), bounding_box(ring)))
        for area_id, geometry in _parse_geometries(areas)
        if (bisection := bisect_ring(outer_ring(geometry)))
        for side, ring in enumerate(bisection[2])
    ]


def half_points(areas):
    return [
        half | {"point_pos": point_pos, "x": x, "y": y}
        for half in bisect_areas(areas)
        for point_pos, (x, y) in enumerate(half["ring"])
    ]


def tiles_by_size(areas, max_area=0.0002, max_depth=8):
    def subdivide(path, ring):
        within_limit = abs(signed_area(ring)) <= max_area
        if within_limit or len(path) == max_depth or not bisect_ring(ring):
            outcome = (
                "accepted"
                if within_limit
                else "too_deep" if len(path) == max_depth else "unsplittable"
            )
            return [(path, outcome, len(ring), *bounding_box(ring))]
        return [
            tile
            for side, half in zip("01", bisect_ring(ring)[2])
            for tile in subdivide(path + side, half)
        ]

    valid_rings = [
        (area_id, outer_ring(geometry))
        for area_id, geometry in _parse_geometries(areas)
        if box_status(geometry) == "ok"
    ]
    return [
        (area_id, *tile)
        for area_id, ring in valid_rings
        for tile in subdivide("", ring)
    ]


def member_polygons(geometry):
    """Return the polygons of a well-formed Polygon or MultiPolygon, or None otherwise."""

    def is_list_of(value, min_length, is_valid_item):
        return (
            isinstance(value, list)
            and len(value) >= min_length
            and all(map(is_valid_item, value))
        )

    def is_ring(ring):
        return is_list_of(
            ring,
            3,
            lambda point: is_list_of(point, 2, lambda value: number(value) is not None),
        )

    coordinates = get_path(geometry, "coordinates")
    polygons = {"Polygon": [coordinates], "MultiPolygon": coordinates}.get(
        typed_or_none(get_path(geometry, "type"), str)
    )
    return (
        polygons
        if is_list_of(polygons, 1, lambda polygon: is_list_of(polygon, 1, is_ring))
        else None
    )


def _cross_product(a, b, point):
    (ax, ay), (bx, by), (x, y) = (
        (Fraction(vertex[0]), Fraction(vertex[1])) for vertex in (a, b, point)
    )
    return (bx - ax) * (y - ay) - (by - ay) * (x - ax)


def _classify_point(ring, x, y):
    inside = False
    for a, b in edges(ring):
        if (
            (a[1] < y and b[1] < y)
            or (a[1] > y and b[1] > y)
            or (a[0] < x and b[0] < x)
        ):
            continue
        orientation = _cross_product(a, b, (x, y))
        if orientation == 0 and min(a[0], b[0]) <= x:
            return "on"
        inside ^= (a[1] > y) != (b[1] > y) and (orientation > 0) == (b[1] > a[1])
    return "in" if inside else "out"


def covers(polygon, x, y):
    return _classify_point(polygon[0], x, y) != "out" and all(
        _classify_point(hole, x, y) != "in" for hole in polygon[1:]
    )


def filter_located(points):
    return [
        point
        for point in points
        if all(point[axis] is not None and math.isfinite(point[axis]) for axis in "xy")
    ]


def _find_covered_points(geometries, points):
    """Yield (id, geometry, covered points) for each well-formed geometry."""
    points = filter_located(points)
    xs, ys = (np.array([point[axis] for point in points]) for axis in "xy")
    for geometry_id, geometry in geometries:
        if polygons := member_polygons(geometry):
            covered_indices = set()
            for polygon in polygons:
                min_x, max_x, min_y, max_y = bounding_box(polygon[0])
                candidates = np.flatnonzero(
                    (xs >= min_x) & (xs <= max_x) & (ys >= min_y) & (ys <= max_y)
                )
                covered_indices |= {
                    index
                    for index in candidates
                    if covers(polygon, points[index]["x"], points[index]["y"])
                }
            yield geometry_id, geometry, [points[index] for index in covered_indices]


def sales_in_areas(areas, points):
    return [
        sale | {"area_id": area_id}
        for area_id, _, sales in _find_covered_points(_parse_geometries(areas), points)
        for sale in sales
    ]


def area_summaries(areas, points):
    eligible_sales = [
        p
        for p in points
        if p["valeurfonc"] is not None
        and p["datemut"]
        and p["datemut"] < date(2025, 8, 15)
    ]
    rows = []
    for area_id, _, sales in _find_covered_points(
        _parse_geometries(areas), eligible_sales
    ):
        prices = [sale["valeurfonc"] for sale in sales]
        median = float(statistics.median(prices)) if sales else None
        rows.append(
            (
                area_id,
                len(sales),
                sum(prices),
                median,
                max((sale["datemut"] for sale in sales), default=None),
            )
        )
    return rows


def area_years(areas, points):
    prices = defaultdict(list)
    for sale in sales_in_areas(areas, [point for point in points if point["datemut"]]):
        prices[sale["area_id"], sale["datemut"].year].append(sale["valeurfonc"])
    non_null_prices = {
        key: [price for price in group if price is not None]
        for key, group in prices.items()
    }
    return [
        (
            *key,
            len(prices[key]),
            sum(non_null_prices[key]),
            max(non_null_prices[key], default=None),
        )
        for key in prices
    ]


def region_assignments(files, points):
    regions_by_sale = defaultdict(list)
    for region_id, _, sales in _find_covered_points(
        [(region["region_id"], region["geometry"]) for region in regions(files)], points
    ):
        for sale in sales:
            regions_by_sale[sale["idmutation"]].append(region_id)
    rows = []
    for point in points:
        region_ids = regions_by_sale[point["idmutation"]]
        status = (
            ("outside", "single", "several")[min(len(region_ids), 2)]
            if filter_located([point])
            else "unlocated"
        )
        rows.append(
            (
                point["idmutation"],
                min(region_ids, default=None),
                len(region_ids),
                status,
            )
        )
    return rows


def tiles_by_count(areas, points, max_sales=20, max_depth=12):
    def subdivide(path, ring, coords):
        within_limit = len(coords) <= max_sales
        if within_limit or len(path) == max_depth or not bisect_ring(ring):
            return [
                (
                    path,
                    (
                        "accepted"
                        if within_limit
                        else "too_deep" if len(path) == max_depth else "unsplittable"
                    ),
                    len(coords),
                )
            ]
        axis, cut, (low_ring, high_ring) = bisect_ring(ring)
        low_coords = [coord for coord in coords if coord[axis] <= cut]
        high_coords = [coord for coord in coords if coord[axis] >= cut]
        return subdivide(path + "0", low_ring, low_coords) + subdivide(
            path + "1", high_ring, high_coords
        )

    return [
        (area_id, *tile)
        for area_id, geometry, sales in _find_covered_points(
            _parse_geometries(areas), points
        )
        for tile in subdivide(
            "", outer_ring(geometry), [(sale["x"], sale["y"]) for sale in sales]
        )
    ]


def _boxes_intersect(box_a, box_b):
    return (
        box_a[0] <= box_b[1]
        and box_b[0] <= box_a[1]
        and box_a[2] <= box_b[3]
        and box_b[2] <= box_a[3]
    )


def _iter_edge_crossings(ring_a, ring_b):
    ring_b_box = bounding_box(ring_b)
    for a, b in edges(ring_a):
        edge_box = bounding_box([a, b])
        for c, d in edges(ring_b) if _boxes_intersect(edge_box, ring_b_box) else ():
            if (
                _boxes_intersect(edge_box, bounding_box([c, d]))
                and (cross_a := _cross_product(c, d, a))
                * (cross_b := _cross_product(c, d, b))
                < 0
            ):
                t = cross_a / (cross_a - cross_b)
                yield [
                    Fraction(a[axis]) + t * (Fraction(b[axis]) - Fraction(a[axis]))
                    for axis in (0, 1)
                ]


def _polygons_intersect(polygon_a, polygon_b):
    """Return whether two polygons intersect.

    A non-empty intersection always contains a vertex or a crossing of two of their rings,
    so only those points need checking.
    """
    rings = polygon_a + polygon_b
    boxes = (bounding_box(polygon_a[0]), bounding_box(polygon_b[0]))

    def any_covered_by_both(points):
        candidates = (
            point
            for point in points
            if all(_boxes_intersect(bounding_box([point]), box) for box in boxes)
        )
        return any(
            covers(polygon_a, *point[:2]) and covers(polygon_b, *point[:2])
            for point in candidates
        )

    return any(map(any_covered_by_both, rings)) or any(
        any_covered_by_both(_iter_edge_crossings(*pair))
        for pair in combinations(rings, 2)
    )


def overlaps(areas):
    return _find_intersecting_pairs(_parse_geometries(areas))


def neighbours(files):
    return _find_intersecting_pairs(
        [(region["region_id"], region["geometry"]) for region in regions(files)]
    )


def _find_intersecting_pairs(geometries):
    polygons = [
        (geometry_id, bounding_box(polygon[0]), polygon)
        for geometry_id, geometry in geometries
        for polygon in member_polygons(geometry) or []
    ]
    return list(
        {
            (min(id_a, id_b), max(id_a, id_b))
            for (id_a, box_a, polygon_a), (id_b, box_b, polygon_b) in combinations(
                polygons, 2
            )
            if id_a != id_b
            and _boxes_intersect(box_a, box_b)
            and _polygons_intersect(polygon_a, polygon_b)
        }
    )


def clusters(points, squared_radius=1e-6, min_sales=5):
    points = sorted(filter_located(points), key=lambda point: point["idmutation"])
    xs, ys = (np.array([point[axis] for point in points]) for axis in "xy")
    with np.errstate(over="ignore"):
        neighbourhoods = [
            np.flatnonzero((xs - x) * (xs - x) + (ys - y) * (ys - y) <= squared_radius)
            for x, y in zip(xs, ys)
        ]
    is_core = [len(neighbourhood) >= min_sales for neighbourhood in neighbourhoods]
    labels = {}
    for seed in np.flatnonzero(is_core):
        stack = [] if seed in labels else [seed]
        while stack:
            unvisited_cores = [
                index
                for index in neighbourhoods[stack.pop()]
                if is_core[index] and index not in labels
            ]
            labels |= dict.fromkeys(unvisited_cores, points[seed]["idmutation"])
            stack += unvisited_cores
    rows = []
    for index, point in enumerate(points):
        cluster_id = min(
            (
                labels[neighbour]
                for neighbour in neighbourhoods[index]
                if is_core[neighbour]
            ),
            default=None,
        )
        rows.append(
            (
                point["idmutation"],
                (
                    "core"
                    if is_core[index]
                    else "noise" if cluster_id is None else "border"
                ),
                cluster_id,
            )
        )
    return rows
