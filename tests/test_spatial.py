"""Check spatial operations against hand-computed geometry and, for dense or skewed data, brute-force references."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from deedflow.queries import sql_statements
from deedflow.spatial import overlap, polygons, tiling
from deedflow.spatial.comparables import Neighbourhood, find_nearest_comparables
from deedflow.spatial.containment import AreaIndex, parse_shapes
from deedflow.spatial.hotspots import find_density_clusters
from deedflow.spatial.overlap import find_overlapping_pairs
from tests import awkward
from tests.brute_force import shapes
from tests.samples import make_areas, make_polygon, make_rectangle
from tests.support import (
    assert_same_rows,
    column,
    get_final_plan,
    make_df,
    collect_rows,
    run_sql,
)

NOTCHED_RING = [[0, 0], [6, 0], [6, 1], [2, 1], [2, 3], [6, 3], [6, 4], [0, 4], [0, 0]]


def parse_ring(text):
    return [[float(digit) for digit in point] for point in text.split()]


@pytest.mark.parametrize(
    ("outline", "axis", "low", "high"),
    [
        (make_rectangle(0, 0, 4, 2), "x", "00 20 22 02 00", "20 40 42 22 20"),
        (make_rectangle(0, 0, 2, 2), "y", "00 20 21 01 00", "21 22 02 01 21"),
        (parse_ring("00 40 22 00"), "x", "00 20 22 22 00", "20 40 22 22 20"),
        (NOTCHED_RING, "x", "00 30 31 21 23 33 34 04 00", "30 60 61 31 33 63 64 34 30"),
    ],
)
def test_bisect_matches_hand_computed_halves(spark, outline, axis, low, high):
    halves_df = polygons.bisect(
        polygons.parse_rings(
            make_areas(spark, make_polygon(outline, make_rectangle(0, 0, 1, 1)))
        )
    )
    assert_same_rows(
        halves_df.select("half", "axis", "ring"),
        [(0, axis, parse_ring(low)), (1, axis, parse_ring(high))],
    )


def test_bisect_drops_unsplittable_geometries(spark):
    multipolygon = {
        "type": "MultiPolygon",
        "coordinates": [[make_rectangle(0, 0, 1, 1)]],
    }
    unsplittable = [
        multipolygon,
        make_polygon(),
        make_polygon([]),
        make_polygon(parse_ring("001 401 221 001")),
        make_polygon(parse_ring("0 4 2")),
        make_polygon(parse_ring("11 11")),
    ]
    assert polygons.bisect(
        polygons.parse_rings(make_areas(spark, *unsplittable))
    ).isEmpty()


@pytest.mark.parametrize("max_depth", [0, 3, 4, 9])
def test_tiling_preserves_area_at_any_max_depth(spark, max_depth):
    areas_df = make_areas(
        spark, make_polygon(NOTCHED_RING), make_polygon(parse_ring("00 91 37")[::-1])
    )
    tiles_df = tiling.tile_by_size(areas_df, tiling.larger_than(0.07), max_depth)
    expected = shapes.tiles_by_size(collect_rows(areas_df), 0.07, max_depth)
    assert_same_rows(tiles_df.drop("ring"), [row[:3] for row in expected])
    totals = defaultdict(float)
    for tile in collect_rows(tiles_df):
        totals[tile["area_id"]] += shapes.signed_area(tile["ring"])
    assert totals == {0: pytest.approx(16), 1: pytest.approx(-30)}


@pytest.mark.parametrize(("max_sales", "max_depth"), [(3, 6), (40, 0)])
def test_tile_by_count_with_custom_limits(spark, max_sales, max_depth):
    rng = random.Random(5)
    areas_df = make_df(spark, awkward.search_areas(rng, 30), "search_areas")
    points_df = make_df(spark, awkward.sale_points(rng, 400), "sale_points")
    expected = shapes.tiles_by_count(
        collect_rows(areas_df), collect_rows(points_df), max_sales, max_depth
    )
    assert_same_rows(
        tiling.tile_by_count(areas_df, points_df, max_sales, max_depth), expected
    )


def test_containment_includes_boundaries_and_excludes_holes(spark):
    inside = {
        "inside": (1.0, 1.5),
        "vertex": (9.0, 0.0),
        "slanted edge": (4.5, 4.5),
        "edge of the hole": (2.0, 2.5),
        "island": (20.5, 0.5),
    }
    outside = {
        "hole": (2.5, 2.5),
        "level with a vertex": (-1.0, 9.0),
        "just off": (4.5, 4.50000000001),
        "nowhere": (None, 1.0),
    }
    members = [
        [parse_ring("00 90 09"), make_rectangle(2, 2, 3, 3)],
        [make_rectangle(20, 0, 21, 1)],
        [make_rectangle(0, 0, 1, 2)],
    ]
    index = AreaIndex(
        parse_shapes(
            make_areas(spark, {"type": "MultiPolygon", "coordinates": members})
        )
    )
    points_df = make_df(
        spark,
        [(name, *coords) for name, coords in (inside | outside).items()],
        "name string, x double, y double",
    )
    assert column(index.locate(points_df), "name") == sorted(inside)


def test_index_above_broadcast_threshold_still_broadcasts_small_grids(spark, configure):
    configure({"spark.deedflow.broadcastBytes": "60000"})
    rng = random.Random(7)
    areas_df = make_df(spark, awkward.search_areas(rng), "search_areas")
    points_df = make_df(spark, awkward.sale_points(rng), "sale_points")
    matches_df = (
        AreaIndex(parse_shapes(areas_df))
        .locate(points_df)
        .select("area_id", "idmutation")
    )
    assert_same_rows(
        matches_df,
        shapes.sales_in_areas(collect_rows(areas_df), collect_rows(points_df)),
    )
    plan = get_final_plan(matches_df)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan


def test_overlap_includes_touching_polygons_and_excludes_those_in_holes(spark):
    geometries = [
        make_polygon(make_rectangle(0, 0, 10, 10), make_rectangle(2, 2, 8, 8)),
        make_polygon(make_rectangle(4, 4, 5, 5)),
        make_polygon(make_rectangle(10, 10, 11, 11)),
        make_polygon(make_rectangle(0.5, 0.5, 0.501, 0.501)),
        make_polygon(make_rectangle(6, 6, 8, 7)),
        make_polygon(make_rectangle(-5, 9, 15, 9.5)),
        make_polygon([[9, 12], [12, 12], [12, 10.5]]),
    ]
    assert_same_rows(
        find_overlapping_pairs(make_areas(spark, *geometries)),
        [(0, 2), (0, 3), (0, 4), (0, 5), (2, 6)],
    )


@pytest.mark.parametrize("seed", [2, 3])
def test_overlaps_with_edge_case_geometries(spark, seed):
    areas_df = make_df(
        spark, awkward.search_areas(random.Random(seed), 90), "search_areas"
    )
    assert_same_rows(
        find_overlapping_pairs(areas_df), shapes.overlaps(collect_rows(areas_df))
    )


def test_overlaps_with_high_vertex_count_rings(spark):
    def make_wavy_ring(centre_x, base_radius):
        angles = [step * math.tau / 1500 for step in range(1500)]
        radii = [base_radius * (1 + 0.2 * math.sin(9 * angle)) for angle in angles]
        return [
            [centre_x + radius * math.cos(angle), radius * math.sin(angle)]
            for angle, radius in zip(angles, radii)
        ]

    squares = [
        make_polygon(make_rectangle(x, y, x + 0.3, y + 0.3))
        for x in range(-12, 13, 2)
        for y in range(-12, 13, 3)
    ]
    areas_df = make_areas(
        spark,
        make_polygon(make_wavy_ring(0, 10), make_wavy_ring(0, 6)),
        make_polygon(make_wavy_ring(0, 5.99)),
        make_polygon(make_wavy_ring(15, 5)),
        *squares
    )
    expected = shapes.overlaps(collect_rows(areas_df))
    assert (0, 2) in expected and (0, 1) not in expected
    # This square misses the hole's edge only due to rounding error in sin(); the 2e-15 gap counts as touching.
    touching_area_id = 3 + squares.index(make_polygon(make_rectangle(-6, 0, -5.7, 0.3)))
    assert_same_rows(
        find_overlapping_pairs(areas_df), [*expected, (0, touching_area_id)]
    )


def make_skewed_points(seed, count):
    """Generate sale points with a third at one location and the rest around it at widely varying densities."""
    rng = random.Random(seed)
    rows = []
    for key in rng.sample(range(10 * count), count):
        stddev = rng.choice([0, 0, 1e-9, 1e-4, 2e-3, 2e-2])
        sale_date = date(2018, 1, 1) + timedelta(
            days=rng.choice([700, rng.randrange(1600), rng.randrange(1600)])
        )
        rows.append(
            (
                key,
                rng.gauss(-0.007, stddev),
                rng.gauss(44.1, stddev),
                sale_date,
                "Maison",
                Decimal(key + 2),
            )
        )
    return rows


@pytest.mark.parametrize("crowd", [2, 64])
def test_comparables_on_skewed_points_match_brute_force(spark, tmp_path, crowd):
    rows = make_skewed_points(seed=crowd, count=2500)
    expected = run_sql(
        awkward.write_tables(tmp_path, {"sale_points": rows}),
        sql_statements()["nearest_comparable_sales"],
    )
    assert_same_rows(
        find_nearest_comparables(
            make_df(spark, rows, "sale_points"), Neighbourhood(crowd=crowd)
        ),
        expected,
    )


def test_clusters_on_skewed_points_match_brute_force(spark):
    points_df = make_df(spark, make_skewed_points(seed=6, count=3000), "sale_points")
    assert_same_rows(
        find_density_clusters(points_df, packed=5),
        shapes.clusters(collect_rows(points_df)),
    )


@pytest.mark.parametrize(("bridge", "clusters"), [([], 2), ([(0.00032, 0.00032)], 1)])
def test_dense_clusters_merge_only_through_a_pair_within_radius(
    spark, bridge, clusters
):
    line_coords = [(step * 1e-5, 0.0006 - step * 1e-5) for step in range(61)]
    all_coords = (
        line_coords + [(x + 0.00072, y + 0.00072) for x, y in line_coords] + bridge
    )
    points_df = make_df(
        spark,
        [(key, *coords) for key, coords in enumerate(all_coords)],
        "idmutation bigint, x double, y double",
    )
    clusters_df = find_density_clusters(points_df)
    assert len(set(column(clusters_df, "cluster_id"))) == clusters
    assert_same_rows(clusters_df, shapes.clusters(collect_rows(points_df)))


def test_edge_to_distant_vertex_touches_only_polygons_within_tolerance(spark):
    # Near the origin the triangle's lower edge rises above the x-axis by less than 1e-18.
    triangle = make_polygon([[0, 0], [2**63, 1], [0, 1]])
    rectangles = [
        make_polygon(make_rectangle(2 * step + 1, -1, 2 * step + 2, top))
        for step, top in enumerate([1e-11, 0, -1e-11])
    ]
    assert_same_rows(
        find_overlapping_pairs(make_areas(spark, triangle, *rectangles)),
        [(0, 1), (0, 2)],
    )


def test_splitting_dense_cells_preserves_overlapping_pairs(spark, monkeypatch):
    monkeypatch.setattr(overlap, "_PAIRS_PER_PART", 20)
    areas_df = make_df(
        spark, awkward.search_areas(random.Random(2), count=60), "search_areas"
    )
    assert_same_rows(
        find_overlapping_pairs(areas_df), shapes.overlaps(collect_rows(areas_df))
    )
