"""Spatial queries on search polygons, their tiles and geolocated sales."""

from pyspark.sql import DataFrame, SparkSession

from deedflow.analytics import prices
from deedflow.functions import rings
from deedflow.functions.sql import with_columns
from deedflow.operators.boundaries import read_regions
from deedflow.operators.search import request_body
from deedflow.scaling.checkpoints import checkpoint
from deedflow.sources.dataset import read_repartitioned, read_table
from deedflow.spatial import (
    comparables,
    containment,
    hotspots,
    overlap,
    polygons,
    tiling,
)


def polygon_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices of every search polygon, skipping malformed rings, points and coordinates."""
    return polygons.explode_vertices(_read_polygons(spark, data_dir))


def polygon_bounding_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding box of each area's outer ring, or the reason it cannot be computed."""
    return polygons.with_bounding_boxes(_read_polygons(spark, data_dir)).select(
        "area_id", "verdict", "box.*"
    )


def clip_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each outer ring to both sides of the vertical and horizontal lines through its first vertex."""
    clip_inputs = (
        _read_polygons(spark, data_dir)
        .selectExpr(
            "area_id", "ring", f"posexplode({rings.AXIS_NAMES}) AS (ordinate, axis)"
        )
        .selectExpr("*", "explode(array('low', 'high')) AS side")
    )
    clipped = polygons.clip(
        clip_inputs, axis="axis", cut="ring[0][ordinate]", side="side"
    )
    return polygons.explode_ring_points(
        clipped.select("area_id", "axis", "side", "ring")
    )


def bisect_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bisect every polygon across the longer side of its bounding box, and return the vertices of both halves."""
    points = polygons.explode_ring_points(
        polygons.bisect(_read_polygons(spark, data_dir))
    )
    return points.select("area_id", "half", "point_pos", "axis", "x", "y")


def halves_to_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bisect every polygon and build a search request body for each half."""
    halves = with_columns(
        polygons.bisect(_read_polygons(spark, data_dir)),
        request_body=request_body(rings.to_geojson("ring")),
    )
    return _describe_ring(halves, "area_id", "half", "request_body")


def tile_areas_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively bisect the areas, to a maximum depth of 8, until no tile exceeds 0.0002 square degrees."""
    tiles = tiling.tile_by_size(
        _areas(spark, data_dir), tiling.larger_than(0.0002), max_depth=8
    )
    return _describe_ring(tiles, "area_id", "tile_path", "outcome")


def tile_areas_by_sale_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively bisect the areas, to a maximum depth of 12, until no tile contains more than 20 sales."""
    return tiling.tile_by_count(
        _areas(spark, data_dir),
        _read_points(spark, data_dir),
        max_sales=20,
        max_depth=12,
    )


def sales_in_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geolocated sales inside each search area."""
    index = containment.AreaIndex(containment.parse_shapes(_areas(spark, data_dir)))
    return index.locate(_read_points(spark, data_dir)).select(
        "area_id", "idmutation", "datemut", "valeurfonc"
    )


def area_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sales in each area that match the polygon, price cap and cutoff date filters."""
    return prices.area_prices(_areas(spark, data_dir), _read_points(spark, data_dir))


def assign_sales_to_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each geolocated sale to a boundary region, identifying sales that match no region or several."""
    regions = read_regions(read_repartitioned(spark, data_dir, "boundary_files"))
    return containment.assign_regions(_read_points(spark, data_dir), regions)


def overlapping_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of search areas that touch or overlap."""
    return overlap.find_overlapping_pairs(_areas(spark, data_dir))


def neighbouring_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of boundary regions that touch. A sale on a shared border is staged in both shards."""
    regions = read_regions(read_repartitioned(spark, data_dir, "boundary_files"))
    pairs = overlap.find_overlapping_pairs(
        checkpoint(regions.selectExpr("region_id AS area_id", "geojson"))
    )
    return pairs.toDF("region_a", "region_b")


def nearest_comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sale's five nearest sales of the same type within 0.01 degrees and the preceding two years."""
    return comparables.find_nearest_comparables(
        read_table(spark, data_dir, "sale_points")
    )


def price_grid_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and prices per grid cell at three zoom levels."""
    return prices.price_grid(read_table(spark, data_dir, "sale_points"))


def sale_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sales by density to identify local markets, regardless of administrative boundaries."""
    return hotspots.find_density_clusters(read_table(spark, data_dir, "sale_points"))


def _areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "search_areas")


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "sale_points")


def _read_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    return polygons.parse_rings(_areas(spark, data_dir))


def _describe_ring(df: DataFrame, *keep: str) -> DataFrame:
    ring_stats = with_columns(
        df, ring_points="size(ring)", box=rings.bounding_box("ring")
    )
    return ring_stats.select(*keep, "ring_points", "box.*")
