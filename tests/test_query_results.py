"""Check every query with a deterministic result against its SQL statement or a brute-force reference."""

import json
import math
from collections import defaultdict
from datetime import timedelta

import pytest

from deedflow.queries import catalog, sql_statements
from deedflow.scaling import components
from tests.brute_force import documents, jobs, shapes
from tests.support import assert_same_rows, collect_rows, run_sql, stored_rows

QUERIES = catalog()
STATEMENTS = sql_statements()

BRUTE_FORCE = {
    "boundary_file_faults": (documents.file_faults, "boundary_files"),
    "crawl_region_tiles": (jobs.crawl, "boundary_files", "responses"),
    "extract_regions_to_stage": (jobs.extract, "boundary_files", "responses"),
    "extract_curate_publish": (jobs.refresh, "boundary_files", "responses"),
    "refetch_missing_tiles": (
        jobs.repair,
        "boundary_files",
        "responses",
        "later_responses",
    ),
    "flatten_mutations": (documents.mutations, "responses"),
    "flatten_classes": (documents.classes, "responses"),
    "flatten_skipping_faults": (documents.sound_parcels, "responses"),
    "collect_response_rejects": (documents.rejects, "responses"),
    "truncation_loss_by_region": (documents.truncation_loss, "responses"),
    "read_sale_attributes": (documents.sale_attributes, "responses"),
    "explode_dispositions": (documents.dispositions, "responses"),
    "explode_parcel_addresses": (documents.parcel_addresses, "responses"),
    "response_schema_drift": (documents.schema_drift, "responses"),
    "parcel_land_use_before_cutoff": (documents.land_use_before_cutoff, "responses"),
    "stream_flatten_responses": (documents.streamed_parcels, "responses"),
    "sales_delivered_twice": (documents.repeated_deliveries, "responses"),
    "neighbouring_regions": (shapes.neighbours, "boundary_files"),
    "polygon_vertices": (shapes.vertices, "search_areas"),
    "polygon_bounding_boxes": (shapes.bounding_boxes, "search_areas"),
    "clip_polygons": (shapes.clips, "search_areas"),
    "bisect_polygons": (shapes.half_points, "search_areas"),
    "tile_areas_by_size": (shapes.tiles_by_size, "search_areas"),
    "overlapping_areas": (shapes.overlaps, "search_areas"),
    "tile_areas_by_sale_count": (shapes.tiles_by_count, "search_areas", "sale_points"),
    "sales_in_areas": (shapes.sales_in_areas, "search_areas", "sale_points"),
    "area_price_summary": (shapes.area_summaries, "search_areas", "sale_points"),
    "stream_area_sale_counts": (shapes.area_years, "search_areas", "sale_points"),
    "assign_sales_to_regions": (
        shapes.region_assignments,
        "boundary_files",
        "sale_points",
    ),
    "sale_hotspot_clusters": (shapes.clusters, "sale_points"),
    "linked_parcel_groups": (jobs.parcel_groups, "published_mutations"),
    "repeat_sales_index": (jobs.repeat_sales_index, "published_mutations"),
}

# Queries with more than one valid serialization or result are tested below; estimates are in ``test_estimates``.
TESTED_SEPARATELY = {
    "read_boundary_regions",
    "crawl_within_quota",
    "recrawl_and_report_changes",
    "compact_stage",
    "halves_to_request_bodies",
    "missing_tile_polygons",
    "stream_distinct_parcel_sales",
    "approx_price_quantiles",
    "approx_distinct_parcels",
    "approx_heavy_keys",
    "learn_sale_price",
    "learn_property_type",
    "commune_market_segments",
    "forecast_monthly_sales",
}


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql_statement(spark, data_dir, name):
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(data_dir, STATEMENTS[name])
    )


@pytest.mark.parametrize("name", BRUTE_FORCE)
def test_matches_brute_force(spark, data_dir, name):
    reference_fn, *tables = BRUTE_FORCE[name]
    assert_same_rows(
        QUERIES[name](spark, data_dir),
        reference_fn(*(stored_rows(data_dir, table) for table in tables)),
    )


def test_recrawl_reports_all_changes_and_waits_before_retries(spark, data_dir):
    report_df = QUERIES["recrawl_and_report_changes"](spark, data_dir).checkpoint()
    tables = (
        stored_rows(data_dir, name)
        for name in ("boundary_files", "responses", "later_responses")
    )
    assert_same_rows(report_df.drop("shortest_wait"), jobs.recrawl(*tables))
    assert report_df.filter(
        "NOT if(retries = 0, shortest_wait IS NULL, shortest_wait >= 0.2) <=> true"
    ).isEmpty()


def test_compaction_keeps_latest_shard_versions_in_one_file_per_table(spark, data_dir):
    ids, latest_folders = defaultdict(list), {}
    for name in ("classes", "mutations"):
        for row in stored_rows(data_dir, f"staged_{name}"):
            ids[name, row["shard"], row["folder"]].append(row["idg"])
    for _, shard, folder in sorted(key for key in ids if key[0] == "mutations"):
        latest_folders[shard] = folder
    versions = [
        (name, *version)
        for name in ("mutations", "classes")
        for version in latest_folders.items()
    ]

    result_df = QUERIES["compact_stage"](spark, data_dir).checkpoint()
    assert_same_rows(
        result_df.select(result_df.columns[:5]),
        [(*key, len(ids[key]), len(set(ids[key]))) for key in versions],
    )
    for row in collect_rows(result_df.drop(*result_df.columns[1:5]).distinct()):
        assert row["stored_rows"] == sum(
            len(ids[key]) for key in versions if key[0] == row["table_name"]
        )
        assert (
            row["largest_file_rows"] == row["stored_rows"]
            and row["files_after"] == 1 < row["files_before"]
        )


def test_boundary_regions_preserve_geometry(spark, data_dir):
    regions_df = QUERIES["read_boundary_regions"](spark, data_dir)
    expected = documents.regions(stored_rows(data_dir, "boundary_files"))
    assert_same_rows(regions_df.drop("geojson"), expected)
    parsed = {
        row["region_id"]: row["geojson"] and json.loads(row["geojson"])
        for row in collect_rows(regions_df)
    }
    assert parsed == {region["region_id"]: region["geometry"] for region in expected}


def test_request_bodies_round_trip_to_exact_halves(spark, data_dir):
    bodies_df = QUERIES["halves_to_request_bodies"](spark, data_dir)
    expected = shapes.bisect_areas(stored_rows(data_dir, "search_areas"))
    assert_same_rows(bodies_df.drop("request_body"), expected)
    assert {
        (row["area_id"], row["half"]): json.loads(row["request_body"])
        for row in collect_rows(bodies_df)
    } == {
        (half["area_id"], half["half"]): {
            "geojson": {"type": "Polygon", "coordinates": [half["ring"]]}
        }
        for half in expected
    }


def test_missing_tile_polygons_match_tile_paths(spark, data_dir):
    regions = {
        row["region_id"]: row["geometry"]
        for row in documents.regions(stored_rows(data_dir, "boundary_files"))
    }
    tiles_df = QUERIES["missing_tile_polygons"](spark, data_dir)
    assert_same_rows(
        tiles_df.select("region_id", "tile_path"),
        run_sql(data_dir, STATEMENTS["tiles_to_refetch"]),
    )
    for tile in collect_rows(tiles_df):
        geometry = regions.get(tile["region_id"])
        for side in tile["tile_path"]:
            bisection = shapes.bisect_ring(shapes.outer_ring(geometry))
            geometry = bisection and {
                "type": "Polygon",
                "coordinates": [bisection[2][int(side)]],
            }
        ring = shapes.outer_ring(geometry)
        assert (tile["geojson"] and json.loads(tile["geojson"])) == geometry
        assert tile["area"] == (
            pytest.approx(abs(shapes.signed_area(ring)))
            if shapes.is_planar(ring)
            else None
        )


def test_streamed_sales_are_deduplicated_and_keep_a_source_row_id(spark, data_dir):
    deduplicated_df = QUERIES["stream_distinct_parcel_sales"](spark, data_dir)
    key_columns = "idmutation, idpar, datemut, valeur_fonciere"
    assert_same_rows(
        deduplicated_df.drop("idg"),
        run_sql(data_dir, f"SELECT DISTINCT {key_columns} FROM staged_mutations"),
    )
    staged_df = spark.read.parquet(f"{data_dir}/staged_mutations.parquet")
    assert deduplicated_df.join(
        staged_df, deduplicated_df.columns, "left_anti"
    ).isEmpty()


def test_rate_limited_crawl_sends_each_request_once_within_quota(spark, data_dir):
    expected = jobs.requests(
        *(stored_rows(data_dir, table) for table in ("boundary_files", "responses"))
    )
    result_df = QUERIES["crawl_within_quota"](spark, data_dir)
    assert_same_rows(result_df.drop("sent_in_run", "sent_at"), expected)

    log = sorted(collect_rows(result_df), key=lambda row: row["sent_at"])
    quota = math.ceil(len({region for region, *_ in expected}) / 6)
    assert all(
        later["sent_at"] - earlier["sent_at"] >= timedelta(seconds=0.2)
        for earlier, later in zip(log, log[quota:])
    )
    runs = [row["sent_in_run"] for row in log]
    assert runs == sorted(runs) and set(runs) == ({1, 2} if log else set())
    last_attempts = {(row["region_id"], row["tile_path"]): row for row in log}
    for row in log:
        assert (
            last_attempts[row["region_id"], row["tile_path"]]["attempt"]
            >= row["attempt"]
        )
        assert (
            not row["tile_path"]
            or last_attempts[row["region_id"], row["tile_path"][:-1]]["sent_at"]
            <= row["sent_at"]
        )


@pytest.mark.parametrize(
    ("name", "edges"), [("linked_parcel_groups", 20), ("sale_hotspot_clusters", 30)]
)
def test_components_match_brute_force_after_multiple_contraction_passes(
    spark, data_folders, configure, monkeypatch, name, edges
):
    edge_counts = []
    original_checkpoint_and_count = components.checkpoint_and_count

    def record_edge_count(edges):
        checkpointed_df, edge_count = original_checkpoint_and_count(edges)
        edge_counts.append(edge_count)
        return checkpointed_df, edge_count

    monkeypatch.setattr(components, "checkpoint_and_count", record_edge_count)
    configure({components.EDGES_SETTING: str(edges)})
    reference_fn, table = BRUTE_FORCE[name]
    assert_same_rows(
        QUERIES[name](spark, data_folders["sample"]),
        reference_fn(stored_rows(data_folders["sample"], table)),
    )
    assert len(edge_counts) >= 3
