"""SQL expressions for point-in-polygon tests and boundary intersections.

In this module a polygon is an array of rings, exterior first, and a ring is an array of edges
``struct<x1, y1, x2, y2>``. Each edge is self-contained, so edges irrelevant to a test can be filtered out first.
"""

from deedflow.functions import json, rings
from deedflow.functions.sql import let, named_struct
from deedflow.functions.values import is_finite

# Rounding error bound of a cross product, relative to its two terms (Shewchuk, 1997). A point within this bound
# is treated as on the edge, so exact contact is always detected.
_CROSS_PRODUCT_ERROR = "4e-16d"

# Maximum distance, in degrees, between a computed intersection point and its two edges: about ten nanometres.
TOLERANCE = "1e-13d"


def well_formed_polygons(geometry: str) -> str:
    """Extract the polygons of a parsed Polygon or MultiPolygon as rings of points.

    The result is null unless every polygon has a ring, every ring has at least three points and every
    point has at least two ordinates, all of them finite numbers.
    """
    polygon_schema = "array<array<array<variant>>>"
    raw_polygons = f"""CASE {json.binary_to_string(json.get_field(geometry, ".type", "binary"))}
        WHEN 'Polygon' THEN array({json.get_field(geometry, ".coordinates", polygon_schema)})
        WHEN 'MultiPolygon' THEN {json.get_field(geometry, ".coordinates", f"array<{polygon_schema}>")} END"""
    numeric_polygons = f"""transform({raw_polygons}, raw_polygon -> transform(raw_polygon, raw_ring ->
        transform(raw_ring, raw_point -> transform(raw_point, ordinate -> {json.number("ordinate")}))))"""
    is_valid = f"""size(members) > 0 AND forall(members, polygon ->
        size(polygon) > 0 AND forall(polygon, outline ->
            size(outline) >= 3 AND forall(outline, vertex ->
                size(vertex) >= 2 AND forall(vertex, ordinate -> {is_finite("ordinate")}))))"""
    return let("members", numeric_polygons, f"if({is_valid}, members, NULL)")


def ring_edges(ring: str) -> str:
    """Convert a ring of points to a ring of edges. An open ring is closed implicitly."""
    return rings.map_edges(
        ring, named_struct(x1="tail[0]", y1="tail[1]", x2="head[0]", y2="head[1]")
    )


def edge_overlaps_interval(edge: str, axis: str, low: str, high: str) -> str:
    """Check whether an edge overlaps the interval from ``low`` to ``high`` on axis ``x`` or ``y``."""
    endpoints = f"{edge}.{axis}1, {edge}.{axis}2"
    return f"(least({endpoints}) - {TOLERANCE} <= {high} AND greatest({endpoints}) + {TOLERANCE} >= {low})"


def within_band(polygon: str, bottom: str, top: str) -> str:
    """Drop the polygon's edges that cannot affect a point with y between ``bottom`` and ``top``."""
    return f"transform({polygon}, outline -> filter(outline, edge -> {edge_overlaps_interval('edge', 'y', bottom, top)}))"


def within_column(polygon: str, left: str, right: str) -> str:
    """Simplify a polygon while preserving its coverage of points with x between ``left`` and ``right``.

    A ray cast to the right never hits edges left of that range, so they are dropped. A chain of edges right of the
    range is crossed an odd number of times if and only if its chord is crossed, so the chord replaces it.
    """
    first_edges = (
        "filter(beyond, (edge, place) -> NOT get(beyond, place - 1).y2 <=> edge.y1)"
    )
    last_edges = (
        "filter(beyond, (edge, place) -> NOT get(beyond, place + 1).y1 <=> edge.y2)"
    )
    chord = named_struct(
        x1="opening.x1", y1="opening.y1", x2="closing.x2", y2="closing.y2"
    )
    chords = let(
        "beyond",
        f"filter(outline, edge -> least(edge.x1, edge.x2) - {TOLERANCE} > {right})",
        f"zip_with({first_edges}, {last_edges}, (opening, closing) -> {chord})",
    )
    overlapping_edges = (
        f"filter(outline, edge -> {edge_overlaps_interval('edge', 'x', left, right)})"
    )
    return f"transform({polygon}, outline -> concat({overlapping_edges}, {chords}))"


def _cross_product_terms(edge: str, x: str, y: str) -> tuple[str, str]:
    """Return the two terms of the cross product, using the point as the origin.

    This makes rounding independent of edge direction and avoids losing precision to a distant endpoint.
    """
    return (
        f"({edge}.x1 - {x}) * ({edge}.y2 - {y})",
        f"({edge}.y1 - {y}) * ({edge}.x2 - {x})",
    )


def _orientation(edge: str, x: str, y: str) -> str:
    """Compute the cross product: positive if the point is left of the edge, negative if it is to the right."""
    return "({} - {})".format(*_cross_product_terms(edge, x, y))


def _is_on_edge(edge: str, x: str, y: str, computed: bool) -> str:
    if computed:
        error_bound = f"{TOLERANCE} * greatest(abs({edge}.x2 - {edge}.x1), abs({edge}.y2 - {edge}.y1))"
    else:
        error_bound = "{} * (abs({}) + abs({}))".format(
            _CROSS_PRODUCT_ERROR, *_cross_product_terms(edge, x, y)
        )
    return f"({edge_overlaps_interval(edge, 'x', x, x)} AND {edge_overlaps_interval(edge, 'y', y, y)} AND abs({_orientation(edge, x, y)}) <= {error_bound})"


def _locate_point_in_ring(ring: str, x: str, y: str, computed: bool) -> str:
    """Locate a point by casting a ray to the right (even-odd rule): 1 inside, 0 on the boundary, -1 outside."""
    return f"""aggregate({ring}, -1, (side, edge) -> CASE
        WHEN NOT {edge_overlaps_interval("edge", "y", y, y)} THEN side
        WHEN {_is_on_edge("edge", x, y, computed)} THEN 0
        WHEN (edge.y1 > {y}) != (edge.y2 > {y}) AND ({_orientation("edge", x, y)} > 0) = (edge.y2 > {y}) THEN -side
        ELSE side END)"""


def covers(polygon: str, x: str, y: str, computed: bool = False) -> str:
    """Check whether the point is inside or on the exterior ring and not strictly inside a hole.

    A ``computed`` point has its own rounding error, so it is treated as on any edge within ``TOLERANCE``.
    """
    location = _locate_point_in_ring("outline", x, y, computed)
    return f"(array_min(transform({polygon}, (outline, place) -> {location} * if(place = 0, 1, -1))) >= 0)"


def _edge_intersections(edge_a: str, edge_b: str) -> str:
    """Return those of the two edges' start points and their crossing point that lie on both edges."""
    start_cross, end_cross = (
        _orientation(edge_b, f"{edge_a}.x{endpoint}", f"{edge_a}.y{endpoint}")
        for endpoint in (1, 2)
    )
    intersection = let(
        "along",
        f"try_divide({start_cross}, {start_cross} - {end_cross})",
        named_struct(
            x=f"{edge_a}.x1 + along * ({edge_a}.x2 - {edge_a}.x1)",
            y=f"{edge_a}.y1 + along * ({edge_a}.y2 - {edge_a}.y1)",
        ),
    )
    start_points = ", ".join(
        named_struct(x=f"{edge}.x1", y=f"{edge}.y1") for edge in (edge_a, edge_b)
    )
    is_on_both_edges = f"forall(array({edge_a}, {edge_b}), edge -> {_is_on_edge('edge', 'spot.x', 'spot.y', computed=True)})"
    return f"filter(array({start_points}, {intersection}), spot -> {is_on_both_edges})"


def intersection_points(edges_a: str, edges_b: str, bbox: str) -> str:
    """Find the points ``struct<x, y>`` within ``bbox`` where two arrays of edges cross or touch.

    The bounding box is searched in horizontal bands to avoid an all-pairs comparison of two long boundaries.
    """
    num_bands = f"ceil(sqrt(least(size({edges_a}), size({edges_b})) + 1) / 6)"
    band_height = f"({bbox}.max_y - {bbox}.min_y) / {num_bands}"
    is_in_band = f"""{edge_overlaps_interval("edge", "y", "band.low", "band.high")}
        AND {edge_overlaps_interval("edge", "x", f"{bbox}.min_x", f"{bbox}.max_x")}"""
    band = named_struct(
        low=f"{bbox}.min_y + (step - 1) * {band_height}",
        high=f"{bbox}.min_y + step * {band_height}",
    )
    edges_by_band = f"""transform(transform(sequence(1, {num_bands}), step -> {band}), band ->
        transform(array({edges_a}, {edges_b}), outline -> filter(outline, edge -> {is_in_band})))"""
    bboxes_overlap = " AND ".join(
        edge_overlaps_interval(
            "other",
            axis,
            f"least(one.{axis}1, one.{axis}2)",
            f"greatest(one.{axis}1, one.{axis}2)",
        )
        for axis in "xy"
    )
    return f"""flatten(transform({edges_by_band}, nearby -> flatten(transform(nearby[0], one -> flatten(
        transform(filter(nearby[1], other -> {bboxes_overlap}), other -> {_edge_intersections("one", "other")}))))))"""
