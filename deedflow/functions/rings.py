"""SQL expressions for measuring, clipping and bisecting polygon rings.

A ring is an ``array<array<double>>`` of points, as in GeoJSON. Axis 0 is x and axis 1 is y.
"""

from deedflow.functions import json
from deedflow.functions.sql import let, named_struct

AXIS_NAMES = "array('x', 'y')"

# A closed ring repeats its first point, so a triangle has four points.
MIN_RING_POINTS = 4


def polygon_rings(geometry: str) -> str:
    """Extract the rings of a parsed GeoJSON Polygon; null for any other document.

    Elements that are not the expected ring, point or number are dropped, shifting later elements forward.
    """
    coordinates = json.get_field(
        geometry, ".coordinates", "array<array<array<variant>>>"
    )
    return f"""if({json.binary_to_string(json.get_field(geometry, ".type", "binary"))} = 'Polygon',
        transform(array_compact({coordinates}), raw_ring ->
            transform(array_compact(raw_ring), raw_point ->
                array_compact(transform(raw_point, ordinate -> {json.number("ordinate")})))),
        NULL)"""


def to_geojson(ring: str) -> str:
    """Serialize a ring as a GeoJSON Polygon whose coordinates round-trip exactly."""
    return f"to_json(named_struct('type', 'Polygon', 'coordinates', array({ring})))"


def is_2d(ring: str) -> str:
    """Check whether the ring is non-empty and every point has exactly two ordinates."""
    return f"(size({ring}) > 0 AND forall({ring}, vertex -> size(vertex) = 2))"


def bounding_box(ring: str) -> str:
    """Compute ``struct<min_x, max_x, min_y, max_y>`` for a ring whose points have at least two ordinates."""
    xs, ys = (f"transform({ring}, vertex -> vertex[{axis}])" for axis in (0, 1))
    return named_struct(
        min_x=f"array_min({xs})",
        max_x=f"array_max({xs})",
        min_y=f"array_min({ys})",
        max_y=f"array_max({ys})",
    )


def map_edges(ring: str, edge_expr: str) -> str:
    """Evaluate ``edge_expr`` for each edge from ``tail`` to ``head``, starting with the last-to-first edge."""
    previous_vertices = f"transform({ring}, (vertex, place) -> element_at({ring}, if(place = 0, -1, place)))"
    return f"zip_with({previous_vertices}, {ring}, (tail, head) -> {edge_expr})"


def ring_area(ring: str) -> str:
    """Compute the absolute shoelace area, summing trapezoids for precision. An open ring is closed implicitly."""
    terms = map_edges(ring, "(tail[0] - head[0]) * (tail[1] + head[1])")
    return f"(abs(aggregate({terms}, 0d, (so_far, term) -> so_far + term)) / 2)"


def clip(ring: str, axis: str, cut: str, keep_low: str) -> str:
    """Clip a 2D ring to one side of an axis-parallel line and close it; null if the result is degenerate.

    This is one pass of Sutherland and Hodgman's "Reentrant Polygon Clipping" (1974). A point on the line
    belongs to both sides, and duplicate points are kept.
    """

    def is_inside(point: str) -> str:
        return f"if({keep_low}, {point}[{axis}] <= {cut}, {point}[{axis}] >= {cut})"

    edge_fraction = f"({cut} - tail[{axis}]) / (head[{axis}] - tail[{axis}])"
    other_ordinate = (
        f"tail[1 - {axis}] + {edge_fraction} * (head[1 - {axis}] - tail[1 - {axis}])"
    )
    intersection = f"if({axis} = 0, array({cut}, {other_ordinate}), array({other_ordinate}, {cut}))"
    output_points = f"""concat(
        if({is_inside("tail")} != {is_inside("head")}, array({intersection}), array()),
        if({is_inside("head")}, array(head), array()))"""
    closed_ring = "if(get(kept, 0) != try_element_at(kept, -1), concat(kept, slice(kept, 1, 1)), kept)"
    candidates = f"transform(array(flatten({map_edges(ring, output_points)})), kept -> {closed_ring})"
    return (
        f"get(filter({candidates}, clipped -> size(clipped) >= {MIN_RING_POINTS}), 0)"
    )


def bisect_ring(ring: str) -> str:
    """Split a ring at the midpoint of its bounding box's longer side, returning ``struct<axis, cut, halves>``.

    ``halves`` holds the low half and then the high half. A square bounding box is split on y. The result is
    null unless the ring is 2D and neither half is degenerate.
    """
    x_split = named_struct(axis="0", cut="(extent.min_x + extent.max_x) / 2")
    y_split = named_struct(axis="1", cut="(extent.min_y + extent.max_y) / 2")
    is_wide = "extent.max_x - extent.min_x > extent.max_y - extent.min_y"
    split_lines = f"transform(array({bounding_box(ring)}), extent -> if({is_wide}, {x_split}, {y_split}))"
    halves = f"transform(array(true, false), low -> {clip(ring, 'line.axis', 'line.cut', 'low')})"
    candidate_split = f"transform({split_lines}, line -> {named_struct(axis='line.axis', cut='line.cut', halves=halves)})[0]"
    validated_split = let(
        "tried",
        candidate_split,
        "if(forall(tried.halves, half -> half IS NOT NULL), tried, NULL)",
    )
    return f"if({is_2d(ring)}, {validated_split}, NULL)"
