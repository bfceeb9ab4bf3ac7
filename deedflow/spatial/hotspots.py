"""Exact density-based clustering (DBSCAN) of geolocated sales.

This follows the grid method in Gan and Tao, "DBSCAN Revisited" (2015). The plane is divided into cells
small enough that all sales in a cell are neighbours. The core points of a cell then share a cluster, so
clusters are the connected components of a graph of cells, and dense cells never need a pairwise self-join.
"""

from pyspark.sql import DataFrame

from deedflow.functions.sql import (
    with_columns,
    double,
    first_matching_label,
    aliased_columns,
)
from deedflow.functions.values import is_finite
from deedflow.scaling.checkpoints import checkpoint, checkpoint_and_count
from deedflow.scaling.components import connected_components
from deedflow.scaling.joins import join_skewed, union_all
from deedflow.spatial import grid

# At this ratio a cell's diagonal is shorter than the radius, and neighbours are at most two cells away.
_CELL_TO_RADIUS_RATIO = 0.7

# Subdivisions per axis when the connectivity of two dense cells is still unresolved.
_SUBCELLS_PER_SIDE = 8

# "spot" identifies a distinct location by its minimum sale ID; "square" is the key of its grid cell.
_LOCATION_COLUMNS = ("x", "y", "spot", "square")


def find_density_clusters(
    points: DataFrame, radius: float = 0.001, min_sales: int = 5, packed: int = 16
) -> DataFrame:
    """Return the ``kind`` (``core``, ``border`` or ``noise``) and ``cluster_id`` of each geolocated sale.

    A core point has at least ``min_sales`` within ``radius``, itself included. A cluster's ID is its minimum
    core sale ID, and a border point joins the lowest cluster ID within the radius. ``packed`` only affects
    performance: cells with at least this many distinct locations are treated as dense and processed as a unit.
    """
    sales = points.filter(is_finite("x", "y")).select("idmutation", "x", "y")
    cell_width = _CELL_TO_RADIUS_RATIO * radius
    locations = with_columns(
        sales.groupBy("x", "y").agg(
            *aliased_columns(spot="min(idmutation)", sales="count(*)")
        ),
        square=_cell_key(cell_width),
    )
    dense_cells = (
        locations.groupBy("square").count().filter(f"count >= {max(packed, min_sales)}")
    )
    locations = with_columns(
        join_skewed(locations, dense_cells, ["square"], "left"),
        is_packed="count IS NOT NULL",
    ).drop("count")
    locations, dense_count = checkpoint_and_count(locations, "is_packed")

    # Each location has a bounded number of neighbours in sparse cells, so joining those to all locations is linear.
    sparse_locations, dense_locations = (
        locations.filter(condition).select(*_LOCATION_COLUMNS)
        for condition in ("NOT is_packed", "is_packed")
    )
    neighbour_stats = _join_within_radius(
        sparse_locations, locations.select("x", "y", "sales"), radius
    ).groupBy(*_LOCATION_COLUMNS)
    neighbour_stats = neighbour_stats.agg(
        *aliased_columns(
            is_core=f"sum(other.sales) >= {min_sales}", has_company="count(*) > 1"
        )
    )
    candidates = checkpoint(neighbour_stats.filter("is_core OR has_company"))
    core_points = (
        candidates.filter("is_core")
        .select(*_LOCATION_COLUMNS)
        .unionByName(dense_locations)
    )
    # The collected set is bounded: at most 25 cells can have a core point within the radius of a location.
    reachable_cells = checkpoint(
        _join_within_radius(candidates, core_points.drop("spot"), radius)
        .groupBy("x", "y", "square", "is_core")
        .agg(*aliased_columns(reached="collect_set(other.square)"))
    )

    edges = [
        reachable_cells.filter("is_core").selectExpr(
            "square AS a", "explode(reached) AS b"
        )
    ]
    if dense_count:
        edges += _link_dense_cells(dense_locations, cell_width, radius)
    components = connected_components(union_all(edges)).withColumnRenamed(
        "node", "square"
    )
    core_cells = checkpoint(
        union_all([core_points.select("square", "spot"), components])
        .groupBy("square")
        .agg(
            *aliased_columns(
                spot="min(spot)", component="coalesce(min(component), square)"
            )
        )
    )
    cluster_ids = core_cells.groupBy("component").agg(
        *aliased_columns(cluster_id="min(spot)")
    )
    clusters = join_skewed(core_cells, cluster_ids, ["component"]).select(
        "square", "cluster_id"
    )

    memberships = union_all(
        [
            reachable_cells.selectExpr(
                "x",
                "y",
                "is_core",
                "explode(if(is_core, array(square), reached)) AS square",
            ),
            dense_locations.selectExpr("x", "y", "true AS is_core", "square"),
        ]
    )
    labels = (
        join_skewed(memberships, clusters, ["square"])
        .groupBy("x", "y", "is_core")
        .agg(*aliased_columns(cluster_id="min(cluster_id)"))
    )
    kind = first_matching_label(
        {"core": "is_core", "border": "NOT is_core"}, otherwise="noise"
    )
    return join_skewed(sales, labels, ["x", "y"], "left").selectExpr(
        "idmutation", f"{kind} AS kind", "cluster_id"
    )


def _cell_key(cell_width: float, offset_x: str = "0", offset_y: str = "0") -> str:
    column, row = (grid.cell_index(axis, double(cell_width)) for axis in "xy")
    return f"concat({column} + {offset_x}, ':', {row} + {offset_y})"


def _join_within_radius(left: DataFrame, right: DataFrame, radius: float) -> DataFrame:
    """Join each left row to every right row within the radius, exposed as the struct ``other``."""
    radius_expr = double(radius)
    with_cell_x = left.selectExpr(
        "*", f"explode({grid.cells_within_radius('x', radius_expr)}) AS cell_x"
    )
    probes = with_cell_x.selectExpr(
        "*", f"explode({grid.cells_within_radius('y', radius_expr)}) AS cell_y"
    )
    indexed = right.select(
        *aliased_columns(
            cell_x=grid.cell_index("x", f"2 * {radius_expr}"),
            cell_y=grid.cell_index("y", f"2 * {radius_expr}"),
            other="struct(*)",
        )
    )
    return probes.join(indexed, ["cell_x", "cell_y"]).filter(
        f"{grid.squared_distance('x', 'y', 'other.x', 'other.y')} <= {double(radius * radius)}"
    )


def _link_dense_cells(
    locations: DataFrame, cell_width: float, radius: float
) -> list[DataFrame]:
    """Return edges ``(a, b)`` between dense cells that have locations within the radius of each other.

    Each subcell is summarized by its four extreme points. Two subcells are connected if any of those are
    within the radius, and disconnected if even their bounding boxes are not. The few unresolved pairs are
    subdivided and tested again; single-location subcells always resolve.
    """
    radius_squared = double(radius * radius)
    points_within_radius = f"""exists(one.outermost, p -> exists(other.outermost, q ->
        {grid.squared_distance("p.x", "p.y", "q.x", "q.y")} <= {radius_squared}))"""
    gap_x, gap_y = (
        f"greatest(0d, one.min_{axis} - other.max_{axis}, other.min_{axis} - one.max_{axis})"
        for axis in "xy"
    )
    boxes_within_radius = f"{gap_x} * {gap_x} + {gap_y} * {gap_y} <= {radius_squared}"

    subcells = checkpoint(
        _summarize_subcells(with_columns(locations, whole="square"), cell_width)
    )
    offsets = "explode(sequence(-2, 2))"
    unresolved_pairs = (
        subcells.selectExpr(
            "whole AS a", "part.min_x AS x", "part.min_y AS y", f"{offsets} AS shift_x"
        )
        .selectExpr("*", f"{offsets} AS shift_y")
        .selectExpr("a", f"{_cell_key(cell_width, 'shift_x', 'shift_y')} AS b")
        .filter("a < b")
        .selectExpr("a", "b", "a AS part_a", "b AS part_b")
    )
    edges = []
    while True:
        tested_pairs, unresolved_count = checkpoint_and_count(
            unresolved_pairs.join(
                subcells.selectExpr("whole AS part_a", "part AS one"), "part_a"
            )
            .join(subcells.selectExpr("whole AS part_b", "part AS other"), "part_b")
            .filter(boxes_within_radius)
            .selectExpr(
                "a",
                "b",
                "one.name AS part_a",
                "other.name AS part_b",
                f"{points_within_radius} AS linked",
            ),
            "NOT linked",
        )
        edges.append(tested_pairs.filter("linked").select("a", "b").distinct())
        if not unresolved_count:
            return edges
        unresolved_pairs = (
            tested_pairs.filter("NOT linked")
            .drop("linked")
            .join(edges[-1], ["a", "b"], "left_anti")
        )
        unresolved_cells = unresolved_pairs.selectExpr(
            "explode(array(part_a, part_b)) AS whole"
        ).distinct()
        locations = checkpoint(
            join_skewed(
                with_columns(locations, whole=_cell_key(cell_width)),
                unresolved_cells,
                ["whole"],
                "left_semi",
            )
        )
        cell_width /= _SUBCELLS_PER_SIDE
        subcells = checkpoint(_summarize_subcells(locations, cell_width))


def _summarize_subcells(locations: DataFrame, cell_width: float) -> DataFrame:
    """Return one summary struct ``part`` per subcell of the given width within each parent cell ``whole``."""
    extreme_points = ", ".join(
        f"{agg}_by(struct(x, y), {axis})" for axis in "xy" for agg in ("min", "max")
    )
    bounds = ", ".join(
        f"{agg}({axis}) AS {agg}_{axis}" for axis in "xy" for agg in ("min", "max")
    )
    subcells = with_columns(locations, name=_cell_key(cell_width)).groupBy(
        "whole", "name"
    )
    return subcells.agg(
        *aliased_columns(
            part=f"struct(name, array({extreme_points}) AS outermost, {bounds})"
        )
    ).drop("name")
