"""Spatial self-join to find pairs of areas that intersect, and would therefore fetch the same sales."""

from pyspark.sql import DataFrame

from deedflow.functions import coverage
from deedflow.functions.sql import (
    array,
    with_columns,
    with_columns_once,
    let,
    aliased_columns,
    named_struct,
)
from deedflow.scaling.checkpoints import checkpoint_with_metrics
from deedflow.scaling.joins import join_skewed, materialize_lookup, union_all
from deedflow.spatial import grid
from deedflow.spatial.containment import parse_shapes
from deedflow.spatial.copies import expand_to_duplicates, deduplicate_areas

_BOUND_COLUMNS = ("min_x", "max_x", "min_y", "max_y")

_EDGES_PER_PIECE = 64
_PAIRS_PER_PART = 1_000_000


def find_overlapping_pairs(areas: DataFrame) -> DataFrame:
    """Return ``(area_a, area_b)`` with ``area_a < area_b`` for well-formed areas that cross, contain or touch."""
    pieces = with_columns(
        _subdivide_polygons(_explode_polygons(deduplicate_areas(areas))),
        level=grid.level_for_width(f"{grid.box_extent('box')} / 2"),
    )
    polygons, metrics = checkpoint_with_metrics(pieces, levels="collect_set(level)")
    # Pair each shape with itself so that its duplicates are paired with each other after expansion.
    self_pairs = polygons.selectExpr("shape AS a", "shape AS b")
    shape_pairs = (
        _find_intersecting_shapes(polygons, metrics["levels"])
        .unionByName(self_pairs)
        .distinct()
    )

    pairs = expand_to_duplicates(
        with_columns(shape_pairs, are_copies="a = b"), areas, "a"
    )
    pairs = expand_to_duplicates(
        pairs.repartition(areas.sparkSession.sparkContext.defaultParallelism, "a", "b"),
        areas,
        "b",
    )
    return pairs.filter("a < b OR NOT are_copies").selectExpr(
        "least(a, b) AS area_a", "greatest(a, b) AS area_b"
    )


def _explode_polygons(areas: DataFrame) -> DataFrame:
    """Return one row per non-empty member polygon, with its ``corners``.

    The corners represent every section of the boundary: each ring's first vertex, plus any points where a hole
    intersects another ring. Only points covered by the polygon are kept.
    """
    members = parse_shapes(areas).selectExpr("area_id AS shape", "inline(polygons)")
    first_vertices = (
        f"transform(rings, own -> {named_struct(x='own[0].x1', y='own[0].y1')})"
    )
    intersections = let(
        "earlier",
        "flatten(slice(rings, 1, nth))",
        coverage.intersection_points("own", "earlier", "box"),
    )
    candidates = f"concat({first_vertices}, flatten(transform(rings, (own, nth) -> if(nth = 0, array(), {intersections}))))"
    is_covered = coverage.covers("rings", "corner.x", "corner.y", computed=True)
    with_corners = with_columns_once(
        members, corners=f"filter({candidates}, corner -> {is_covered})"
    )
    return with_corners.filter("size(corners) > 0")


def _subdivide_polygons(polygons: DataFrame) -> DataFrame:
    """Subdivide polygons with many edges into a grid of simpler ones, each valid within its own ``box``.

    Small neighbouring polygons are then tested only against nearby edges.
    """
    pieces = with_columns(
        polygons, across=f"ceil(sqrt(size(flatten(rings)) / {_EDGES_PER_PIECE}))"
    )
    for axis, trim in (("y", coverage.within_band), ("x", coverage.within_column)):
        start, end = f"box.min_{axis}", f"box.max_{axis}"
        strips = with_columns(
            pieces.selectExpr("*", "explode(sequence(1, across)) AS step"),
            low=f"{start} + ({end} - {start}) * (step - 1) / across",
            high=f"if(step = across, {end}, {start} + ({end} - {start}) * step / across)",
        )
        box = {bound: f"box.{bound}" for bound in _BOUND_COLUMNS} | {
            f"min_{axis}": "low",
            f"max_{axis}": "high",
        }
        trimmed = with_columns(
            strips,
            box=named_struct(**box),
            rings=f"if(across = 1, rings, {trim('rings', 'low', 'high')})",
        )
        pieces = trimmed.drop("step", "low", "high")
    return pieces.drop("across")


def _find_intersecting_shapes(polygons: DataFrame, levels: list[int]) -> DataFrame:
    """Return shape IDs ``(a, b)`` with ``a < b`` for each pair of intersecting polygons.

    Each polygon is indexed (as ``host``) at the grid level whose cells are about its size, and probes (as
    ``guest``) that level and all coarser ones. Probes join only to indexed polygons, so the many small polygons
    inside a coarse cell are never compared with each other there. To avoid duplicates, a pair is tested only in
    the cell containing the lower left corner of the intersection of their bounding boxes.
    """

    def explode_cells(df: DataFrame, alias: str) -> DataFrame:
        cell_width = grid.cell_width("grid")
        return (
            df.selectExpr(
                "*",
                f"explode({grid.cells('box.min_y', 'box.max_y', cell_width)}) AS cell_y",
            )
            .selectExpr(
                "*",
                f"explode({grid.cells('box.min_x', 'box.max_x', cell_width)}) AS cell_x",
            )
            .selectExpr(
                "grid",
                "cell_x",
                "cell_y",
                f"struct(shape, level, box, rings, corners) AS {alias}",
            )
        )

    at_all_levels = polygons.selectExpr(
        "*", f"explode({array(sorted(levels), 'int')}) AS grid"
    )
    probes = explode_cells(at_all_levels.filter("grid >= level"), "guest")
    indexed = explode_cells(with_columns(polygons, grid="level"), "host")

    intersection_box = {
        f"{bound}_{axis}": f"{sql_func}(guest.box.{bound}_{axis}, host.box.{bound}_{axis})"
        for bound, sql_func in (("min", "greatest"), ("max", "least"))
        for axis in "xy"
    }
    conditions = [
        "guest.shape != host.shape",
        "(guest.level < host.level OR guest.shape < host.shape)",
    ]
    for axis in "xy":
        low = intersection_box[f"min_{axis}"]
        high = intersection_box[f"max_{axis}"]
        conditions += [
            f"{low} <= {high}",
            f"cell_{axis} = {grid.cell_index(low, grid.cell_width('grid'))}",
        ]
    return (
        _find_candidate_pairs(probes, indexed)
        .filter(
            " AND ".join(
                [
                    *conditions,
                    let("shared", named_struct(**intersection_box), _intersects_expr()),
                ]
            )
        )
        .selectExpr(
            "least(guest.shape, host.shape) AS a",
            "greatest(guest.shape, host.shape) AS b",
        )
    )


def _find_candidate_pairs(probes: DataFrame, indexed: DataFrame) -> DataFrame:
    """Join both sides on grid cell. Pairs grow quadratically with a cell's row count, so skewed cells are salted."""
    join_keys = ["grid", "cell_x", "cell_y"]
    both_sides = union_all(
        [
            probes.selectExpr(*join_keys, "true AS is_guest"),
            indexed.selectExpr(*join_keys, "false AS is_guest"),
        ]
    )
    num_salts = f"ceil(count_if(is_guest) / {_PAIRS_PER_PART} * count_if(NOT is_guest))"
    skewed_cells = materialize_lookup(
        both_sides.groupBy(*join_keys)
        .agg(*aliased_columns(parts=num_salts))
        .filter("parts > 1")
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return with_columns(
            join_skewed(df, skewed_cells, join_keys, "left"), part=salt_expr
        ).drop("parts")

    replicated = add_salt(indexed, "explode(sequence(0, coalesce(parts, 1) - 1))")
    salted = add_salt(probes, "pmod(xxhash64(guest.shape), coalesce(parts, 1))")
    return salted.join(replicated.hint("merge"), [*join_keys, "part"])


def _intersects_expr() -> str:
    """Build a SQL predicate for whether ``guest`` and ``host`` intersect, given their box intersection ``shared``.

    If they do, their intersection includes a corner of one of them or a point where their boundaries meet.
    """

    def any_covered_by_both(points: str) -> str:
        in_box = " AND ".join(
            f"greatest(shared.min_{axis} - point.{axis}, point.{axis} - shared.max_{axis}) <= {coverage.TOLERANCE}"
            for axis in "xy"
        )
        is_covered = coverage.covers("either", "point.x", "point.y", computed=True)
        return f"exists({points}, point -> {in_box} AND forall(pair, either -> {is_covered}))"

    intersections = coverage.intersection_points("sides[0]", "sides[1]", "shared")
    intersections = let(
        "sides", "transform(pair, either -> flatten(either))", intersections
    )
    trimmed = coverage.within_band("either", "shared.min_y", "shared.max_y")
    return let(
        "pair",
        f"transform(array(guest.rings, host.rings), either -> {trimmed})",
        f"{any_covered_by_both('concat(guest.corners, host.corners)')} OR {any_covered_by_both(intersections)}",
    )
