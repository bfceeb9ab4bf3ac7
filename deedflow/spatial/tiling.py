"""Recursive bisection of areas before a search, until each tile is within a size or sales count limit.

A leaf tile is ``accepted``, ``too_deep`` (it reached the depth limit) or ``unsplittable``.
"""

from collections.abc import Callable
from math import inf

from pyspark.sql import DataFrame

from deedflow.functions import rings
from deedflow.functions.sql import (
    array,
    with_columns,
    double,
    first_matching_label,
    let,
    aliased_columns,
    named_struct,
    text,
)
from deedflow.scaling.checkpoints import checkpoint, checkpoint_and_count
from deedflow.scaling.joins import broadcast_if_small, join_skewed, union_all
from deedflow.spatial.containment import AreaIndex, parse_shapes
from deedflow.spatial.copies import expand_to_duplicates, deduplicate_areas
from deedflow.spatial.polygons import with_bounding_boxes, parse_rings

# Takes the SQL expression for a ring and returns a SQL predicate.
SizePredicate = Callable[[str], str]

# Bisection levels per pass, which limits the fan-out to 16 tiles per row.
_LEVELS_PER_PASS = 4

# When tiling by count, a tile's box is bounded by its ancestors' splits; the root tile's box is unbounded.
_ROOT_TILE = named_struct(
    path="''",
    ring="ring",
    min_x=double(-inf),
    max_x=double(inf),
    min_y=double(-inf),
    max_y=double(inf),
)
_BOX_BYTES = 128


def larger_than(max_area: float) -> SizePredicate:
    """Return a size predicate that is true for rings larger than ``max_area`` square degrees."""
    return lambda ring: f"{rings.ring_area(ring)} > {double(max_area)}"


def tile_by_size(
    areas: DataFrame, is_too_large: SizePredicate, max_depth: int
) -> DataFrame:
    """Return the leaf tiles ``(area_id, tile_path, outcome, ring)`` of every area that has a bounding box.

    Tiles are rebalanced between passes, so a very large area is not processed by a single task.
    """

    def leaf_expr(outcome: str) -> str:
        return array(
            [
                named_struct(
                    tile_path="tile.tile_path", outcome=text(outcome), ring="tile.ring"
                )
            ]
        )

    child_tile = named_struct(
        tile_path="concat(tile.tile_path, side)", outcome="string(NULL)", ring="piece"
    )
    child_tiles = f"transform({rings.bisect_ring('tile.ring')}.halves, (piece, side) -> {child_tile})"
    step_expr = f"""CASE
        WHEN tile.outcome IS NOT NULL THEN array(tile)
        WHEN NOT ({is_too_large("tile.ring")}) THEN {leaf_expr("accepted")}
        WHEN length(tile.tile_path) >= {max_depth} THEN {leaf_expr("too_deep")}
        ELSE coalesce({child_tiles}, {leaf_expr("unsplittable")}) END"""

    tiles = with_bounding_boxes(parse_rings(areas)).filter("verdict = 'ok'")
    tiles = tiles.selectExpr(
        "area_id", "'' AS tile_path", "string(NULL) AS outcome", "ring"
    )
    for depth in range(0, max(max_depth, 1), _LEVELS_PER_PASS):
        if depth:
            tiles = tiles.hint("rebalance")
        # The last pass runs one extra step, which only assigns an outcome to the deepest tiles.
        num_steps = _LEVELS_PER_PASS + (depth + _LEVELS_PER_PASS >= max_depth)
        tiles = tiles.selectExpr(
            "area_id",
            f"""inline(aggregate(sequence(1, {num_steps}), array(struct(tile_path, outcome, ring)),
                (tiles, step) -> flatten(transform(tiles, tile -> {step_expr}))))""",
        )
    return tiles


def tile_by_count(
    areas: DataFrame, points: DataFrame, max_sales: int, max_depth: int
) -> DataFrame:
    """Return the leaf tiles ``(area_id, tile_path, outcome, sales)`` of every well-formed area.

    A sale on a split line belongs to both children. A tile's split depends only on its ring, so each pass
    generates several levels of descendants for every tile over ``max_sales`` and counts their sales at once.
    Sales are only joined and counted, never collected per area.
    """
    shapes = checkpoint(
        parse_shapes(with_columns(deduplicate_areas(areas), text="geojson"))
    )
    sales = checkpoint(
        AreaIndex(shapes.drop("text"))
        .locate(points.select("x", "y"))
        .selectExpr("*", "'' AS parent")
    )
    tiles = (
        parse_rings(shapes.selectExpr("area_id", "text AS geojson"))
        .join(sales.groupBy("area_id").count(), "area_id", "left")
        .selectExpr(
            "area_id",
            "'' AS parent",
            f"{_ROOT_TILE} AS tile",
            "coalesce(count, 0) AS sales",
        )
    )

    needs_split = f"sales > {max_sales} AND length(tile.path) < {max_depth}"
    leaf_dfs = []
    for depth in range(0, max_depth, _LEVELS_PER_PASS):
        with_descendants = with_columns(
            tiles,
            below=f"if({needs_split}, {_descendant_tiles_expr(max_depth)}, array())",
        )
        with_descendants, split_count = checkpoint_and_count(
            with_descendants, "size(below) > 0"
        )
        tiles = with_descendants.filter("size(below) = 0")
        if not split_count:
            break
        leaf_dfs.append(tiles)
        parents = with_descendants.filter("size(below) > 0")
        if depth:
            reassigned_sales = _assign_sales_to_tiles(
                parents.select("area_id", "parent", "tile"), split_count, sales
            )
            sales = checkpoint(
                reassigned_sales.selectExpr("area_id", "x", "y", "path AS parent")
            )
        candidates = parents.selectExpr(
            "area_id", "tile.path AS parent", "explode(below) AS tile"
        )
        tiles = _select_leaf_tiles(
            parents,
            _assign_sales_to_tiles(
                candidates, split_count << (_LEVELS_PER_PASS + 1), sales
            ),
            max_sales,
        )

    outcome = first_matching_label(
        {
            "accepted": f"sales <= {max_sales}",
            "too_deep": f"length(tile.path) >= {max_depth}",
        },
        otherwise="unsplittable",
    )
    leaf_tiles = union_all([*leaf_dfs, tiles])
    leaf_tiles = leaf_tiles.selectExpr(
        "area_id", "tile.path AS tile_path", f"{outcome} AS outcome", "sales"
    )
    return expand_to_duplicates(leaf_tiles, areas)


def _descendant_tiles_expr(max_depth: int) -> str:
    """Build a SQL expression for all descendants of ``tile`` generated in one pass."""

    def child_bound(bound: str, axis: int, side: int) -> str:
        sql_func = "greatest" if side else "least"
        return f"if(halved.axis = {axis} AND side = {side}, {sql_func}(halved.cut, node.{bound}), node.{bound})"

    child_tile = named_struct(
        path="concat(node.path, side)",
        ring="piece",
        min_x=child_bound("min_x", axis=0, side=1),
        max_x=child_bound("max_x", axis=0, side=0),
        min_y=child_bound("min_y", axis=1, side=1),
        max_y=child_bound("max_y", axis=1, side=0),
    )
    child_tiles = let(
        "halved",
        rings.bisect_ring("node.ring"),
        f"transform(halved.halves, (piece, side) -> {child_tile})",
    )
    depths = f"sequence(length(tile.path), least(length(tile.path) + {_LEVELS_PER_PASS}, {max_depth}) - 1)"
    return f"""aggregate({depths}, array(tile),
        (nodes, depth) -> concat(nodes, flatten(array_compact(
            transform(filter(nodes, node -> length(node.path) = depth), node -> {child_tiles})))),
        nodes -> slice(nodes, 2, size(nodes)))"""


def _assign_sales_to_tiles(
    tiles: DataFrame, max_tiles: int, sales: DataFrame
) -> DataFrame:
    """Join each sale to the ``path`` of every tile under its ``parent`` that contains it."""
    boxes = broadcast_if_small(
        tiles.select("area_id", "parent", "tile.*").drop("ring"), max_tiles * _BOX_BYTES
    )
    in_box = "x >= min_x AND x <= max_x AND y >= min_y AND y <= max_y"
    return join_skewed(sales, boxes, ["area_id", "parent"]).filter(in_box)


def _select_leaf_tiles(
    parents: DataFrame, assigned_sales: DataFrame, max_sales: int
) -> DataFrame:
    """Return the leaves of a pass: children of tiles over ``max_sales``, unless also over it and split further."""
    # The map is small: a parent has one entry per descendant tile, 30 at most.
    counts = (
        assigned_sales.groupBy("area_id", "parent", "path")
        .count()
        .groupBy("area_id", "parent")
        .agg(
            *aliased_columns(
                counts="map_from_entries(collect_list(struct(path, count)))"
            )
        )
    )
    with_counts = with_columns(parents, parent="tile.path", paths="below.path").join(
        counts, ["area_id", "parent"]
    )

    def sales_count(path: str) -> str:
        return (
            f"if({path} = parent, sales, coalesce(try_element_at(counts, {path}), 0))"
        )

    is_leaf = f"""{sales_count("left(node.path, length(node.path) - 1)")} > {max_sales}
        AND NOT ({sales_count("node.path")} > {max_sales} AND array_contains(paths, concat(node.path, '0')))"""
    leaves = f"transform(filter(below, node -> {is_leaf}), node -> {named_struct(tile='node', sales=sales_count('node.path'))})"
    return with_counts.selectExpr("area_id", "parent", f"inline({leaves})")
