"""Point-in-polygon join. Points on edges and vertices count as inside; points in the interior of a hole do not."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.functions import coverage, json, rings
from deedflow.functions.sql import (
    array,
    with_columns,
    with_columns_once,
    double,
    first_matching_label,
    aliased_columns,
    named_struct,
)
from deedflow.functions.values import is_finite
from deedflow.scaling.checkpoints import checkpoint_with_metrics
from deedflow.scaling.joins import get_broadcast_limit, checkpoint_with_size, union_all
from deedflow.spatial import grid

# An index entry takes about 160 bytes in memory, plus 48 per edge.
_INDEX_BYTES_EXPR = "coalesce(sum(160 + 48L * size(flatten(flatten(_polygons)))), 0)"


def parse_shapes(areas: DataFrame) -> DataFrame:
    """Parse ``geojson`` into ``polygons``, keeping only areas with a well-formed Polygon or MultiPolygon.

    Each polygon has the bounding ``box`` of its exterior ring and its ``rings`` as arrays of edges.
    """
    parsed = json.parse_json_column(areas, "geojson", "geometry")
    shapes = with_columns_once(
        parsed, polygons=coverage.well_formed_polygons("geometry")
    ).filter("polygons IS NOT NULL")
    polygon_expr = named_struct(
        box=rings.bounding_box("outlines[0]"),
        rings=f"transform(outlines, outline -> {coverage.ring_edges('outline')})",
    )
    return with_columns_once(
        shapes, polygons=f"transform(polygons, outlines -> {polygon_expr})"
    ).drop("geojson", "geometry")


class AreaIndex:
    """A multi-resolution grid index of shapes, for batch or streaming joins with any number of points.

    Areas differ in size by orders of magnitude, so each is indexed on the grid where it spans a few cells, and a
    point looks up one cell on every grid in use. A point therefore matches an area at most once and no
    deduplication is needed. Each cell stores only the edges relevant to its own points, so a point is tested
    against a few edges even if the polygon has thousands.

    The index size determines the join strategy. As many grids as fit are broadcast, which avoids shuffling the
    points. The rest use a sort-merge join on the cell, where adaptive execution splits the skewed cells of dense towns.
    """

    def __init__(self, shapes: DataFrame):
        """``shapes`` comes from ``parse_shapes``; ``locate`` adds its non-geometry columns to each matching point."""
        self._labels = [name for name in shapes.columns if name != "polygons"]
        entries, metrics = checkpoint_with_metrics(
            _build_cell_entries(shapes, self._labels),
            widths="collect_set(_width)",
            size=_INDEX_BYTES_EXPR,
        )
        broadcast_limit = get_broadcast_limit(shapes.sparkSession)
        if metrics["size"] <= max(broadcast_limit, 0):
            self._parts = [(entries, metrics["widths"], "broadcast")]
            return
        # Collects one row per grid; about ten grids cover every size from a house to the globe.
        grid_sizes = (
            entries.groupBy("_width")
            .agg(*aliased_columns(size=_INDEX_BYTES_EXPR))
            .orderBy("size")
            .collect()
        )
        broadcast_count = sum(
            total <= broadcast_limit
            for total in accumulate(size for _, size in grid_sizes)
        )
        widths = [width for width, _ in grid_sizes]
        self._parts = [
            (entries.filter(F.col("_width").isin(part_widths)), part_widths, strategy)
            for strategy, part_widths in (
                ("broadcast", widths[:broadcast_count]),
                ("merge", widths[broadcast_count:]),
            )
            if part_widths
        ]

    def locate(self, points: DataFrame, few: bool = False) -> DataFrame:
        """Return one row per point ``(x, y, ...)`` and area that covers it. Non-finite points never match.

        Set ``few`` when the points are small relative to the index, as in a stream, to prune the index to their cells
        before any shuffle.
        """
        valid_points = points.filter(is_finite("x", "y"))
        match_dfs = (
            _join_covering_shapes(valid_points, *part, few) for part in self._parts
        )
        return union_all(df.select(*self._labels, *points.columns) for df in match_dfs)


def assign_regions(points: DataFrame, regions: DataFrame) -> DataFrame:
    """Return for each sale the number of ``regions`` that cover it and the smallest ``region_id`` among them.

    The ``verdict`` column is ``unlocated``, ``outside``, ``single`` or ``several``.
    """
    matches = (
        AreaIndex(parse_shapes(regions.select("region_id", "geojson")))
        .locate(points.select("idmutation", "x", "y"))
        .groupBy("idmutation")
        .agg(*aliased_columns(region_id="min(region_id)", regions="int(count(*))"))
    )
    verdict_expr = first_matching_label(
        {
            "unlocated": f"NOT {is_finite('x', 'y')}",
            "single": "regions = 1",
            "several": "regions > 1",
        },
        otherwise="outside",
    )
    return points.join(matches, "idmutation", "left").selectExpr(
        "idmutation",
        "region_id",
        "coalesce(regions, 0) AS regions",
        f"{verdict_expr} AS verdict",
    )


def _join_covering_shapes(
    points: DataFrame, entries: DataFrame, widths: list[float], strategy: str, few: bool
) -> DataFrame:
    probes = with_columns(
        points.selectExpr(
            "*", f"explode({array(map(double, sorted(widths)), 'double')}) AS _width"
        ),
        _row=grid.cell_index("y", "_width"),
        _column=grid.cell_index("x", "_width"),
    )
    cell_key = ["_width", "_row", "_column"]
    if few and strategy == "merge":
        probed_cells, size_bytes = checkpoint_with_size(
            probes.select(*cell_key).distinct()
        )
        if size_bytes <= get_broadcast_limit(points.sparkSession):
            entries = entries.join(F.broadcast(probed_cells), cell_key, "left_semi")
    is_covered = f"exists(_polygons, polygon -> {coverage.covers('polygon', 'x', 'y')})"
    return probes.join(entries.hint(strategy), cell_key).filter(is_covered)


def _build_cell_entries(shapes: DataFrame, label_cols: list[str]) -> DataFrame:
    """Build one row per shape and cell that intersects one of its bounding boxes, with the edges relevant to that cell."""

    def explode_cell_indices(axis: str) -> str:
        indices = grid.cells(f"part.box.min_{axis}", f"part.box.max_{axis}", "_width")
        return (
            f"explode(array_distinct(flatten(transform(polygons, part -> {indices}))))"
        )

    def clip_polygons(axis: str, clip_expr: str) -> str:
        overlapping = f"filter(polygons, part -> part.box.min_{axis} <= _high AND part.box.max_{axis} >= _low)"
        return f"transform({overlapping}, part -> {clip_expr})"

    # Shapes with many edges get more cells, about one per edge.
    cells_across = "greatest(3, sqrt(size(flatten(flatten(polygons.rings)))) - 2)"
    max_extent = (
        f"array_max(transform(polygons, part -> {grid.box_extent('part.box')}))"
    )
    sized_shapes = with_columns_once(
        shapes,
        _width=grid.cell_width(grid.level_for_width(f"{max_extent} / {cells_across}")),
    )

    grid_rows = with_columns(
        sized_shapes.selectExpr("*", f"{explode_cell_indices('y')} AS _row"),
        _low="_row * _width",
        _high="(_row + 1d) * _width",
    )
    row_polygon = named_struct(
        box="part.box", rings=coverage.within_band("part.rings", "_low", "_high")
    )
    grid_rows = with_columns(grid_rows, polygons=clip_polygons("y", row_polygon))

    cells = grid_rows.selectExpr("*", f"{explode_cell_indices('x')} AS _column")
    cells = with_columns(
        cells, _low="_column * _width", _high="(_column + 1d) * _width"
    )
    cell_polygons = clip_polygons(
        "x", coverage.within_column("part.rings", "_low", "_high")
    )
    return cells.selectExpr(
        *label_cols, "_width", "_row", "_column", f"{cell_polygons} AS _polygons"
    )
