"""Per-polygon transformations on a table of areas ``(area_id, geojson)``. None of them requires a shuffle."""

from pyspark.sql import DataFrame

from deedflow.functions import json, rings
from deedflow.functions.sql import with_columns, with_columns_once, first_matching_label


def parse_rings(areas: DataFrame) -> DataFrame:
    """Parse each area into cleaned ``rings`` and its outer ``ring``. Both are null unless it is a Polygon."""
    parsed = with_columns_once(
        json.parse_json_column(areas, "geojson", "geometry"),
        rings=rings.polygon_rings("geometry"),
    )
    return parsed.selectExpr("area_id", "rings", "get(rings, 0) AS ring")


def explode_vertices(polygons: DataFrame) -> DataFrame:
    """Return one row per vertex of every ring, including holes."""
    return (
        polygons.selectExpr("area_id", "posexplode(rings) AS (ring_pos, outline)")
        .selectExpr("area_id", "ring_pos", "posexplode(outline) AS (point_pos, point)")
        .selectExpr(
            "area_id",
            "ring_pos",
            "point_pos",
            "size(point) AS ordinates",
            "get(point, 0) AS x",
            "get(point, 1) AS y",
        )
    )


def with_bounding_boxes(polygons: DataFrame) -> DataFrame:
    """Add the outer ring's bounding ``box`` and a ``verdict``: ``ok``, or the reason the box is null."""
    status = first_matching_label(
        {
            "not_polygon": "rings IS NULL",
            "empty": "coalesce(array_size(ring), 0) = 0",
            "short_point": "exists(ring, point -> size(point) < 2)",
        },
        otherwise="ok",
    )
    return with_columns(
        with_columns(polygons, verdict=status),
        box=f"if(verdict = 'ok', {rings.bounding_box('ring')}, NULL)",
    )


def clip(polygons: DataFrame, axis: str, cut: str, side: str) -> DataFrame:
    """Clip each 2D ``ring`` to one side of an axis-aligned line, dropping degenerate results.

    The arguments are SQL expressions, so the line can vary by row: ``axis`` evaluates to ``'x'`` or ``'y'``,
    ``cut`` to the position on that axis, and ``side`` to ``'low'`` or ``'high'``.
    """
    with_clip_line = with_columns(
        polygons.filter(rings.is_2d("ring")),
        _axis=f"if({axis} = 'x', 0, 1)",
        _cut=cut,
        _low=f"{side} = 'low'",
    )
    clipped = with_columns_once(
        with_clip_line, ring=rings.clip("ring", "_axis", "_cut", "_low")
    )
    return clipped.filter("ring IS NOT NULL").drop("rings", "_axis", "_cut", "_low")


def bisect(polygons: DataFrame) -> DataFrame:
    """Return two rows per splittable polygon, with ``half`` (0 for low, 1 for high), ``axis`` and ``ring``."""
    bisected = with_columns_once(polygons, halved=rings.bisect_ring("ring"))
    return bisected.selectExpr(
        "area_id",
        f"{rings.AXIS_NAMES}[halved.axis] AS axis",
        "posexplode(halved.halves) AS (half, ring)",
    )


def explode_ring_points(polygons: DataFrame) -> DataFrame:
    """Explode the 2D ``ring`` into one row per point, with ``point_pos``, ``x`` and ``y``."""
    points = polygons.selectExpr("*", "posexplode(ring) AS (point_pos, point)")
    return with_columns(points, x="point[0]", y="point[1]").drop("ring", "point")
