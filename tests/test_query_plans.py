"""Tests for the physical plan properties that queries need in order to scale on a cluster."""

import re

import pytest

from deedflow.operators.checks import load_bundled_suite, run_checks
from deedflow.queries import catalog
from deedflow.sources.dataset import read_published
from tests.support import get_final_plan

QUERIES = catalog()


@pytest.fixture
def plan_of(spark, data_folders, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda name: get_final_plan(QUERIES[name](spark, data_folders["sample"]))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("filter_price_and_date", "LessThan(datemut,2025-08-15)"),
        ("check_minimum_surface", "LessThan(surface,1.00)"),
        ("flatten_skipping_faults", "(status,200)"),
        ("top_sales_per_department", "GreaterThan(valeur_fonciere,1.00)"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    assert pushed in re.search(r"PushedFilters: \[.*?\]", plan_of(name))[0]


@pytest.mark.parametrize(
    "name", ["sale_totals", "market_cube", "check_foreign_key", "conform_column_types"]
)
def test_unused_columns_are_pruned(plan_of, name):
    schemas = re.findall(r"ReadSchema: .*", plan_of(name))
    assert schemas and not any("voie" in schema for schema in schemas)


@pytest.mark.parametrize(
    "name",
    [
        "read_boundary_regions",
        "classify_responses",
        "conform_column_types",
        "check_not_null",
    ],
)
def test_row_level_queries_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "explode_parcel_addresses",
        "response_schema_drift",
        "clip_polygons",
        "bisect_polygons",
        "tile_areas_by_size",
    ],
)
def test_json_is_parsed_once_and_in_the_jvm(plan_of, name):
    plan = plan_of(name)
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name",
    ["top_sales_per_department", "previous_published_sale", "nearest_comparable_sales"],
)
def test_top_n_queries_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


@pytest.fixture
def plans_along_the_way(plans_of, data_folders):
    return lambda name: plans_of(QUERIES[name], data_folders["sample"])


def find_column_scans(column_name, plans):
    return [
        line
        for plan in plans
        for line in plan.splitlines()
        if re.search(rf"ReadSchema: .*\b{column_name}:", line)
    ]


def test_class_id_assignment_does_not_scan_address_columns(plans_along_the_way):
    plans = plans_along_the_way("flatten_classes")
    assert (
        len(find_column_scans("body", plans))
        == len(find_column_scans("land_uses", plans))
        == 1
    )
    assert not find_column_scans("voie", plans)


def test_extract_scans_successful_bodies_and_wide_records_once(plans_along_the_way):
    plans = plans_along_the_way("extract_regions_to_stage")
    assert sorted(
        re.search(r"\(status,(\d+)\)", scan)[1]
        for scan in find_column_scans("body", plans)
    ) == ["200", "403"]
    assert len(find_column_scans("voie", plans)) == 1


def test_price_quartiles_share_one_histogram_and_final_shuffle(plans_along_the_way):
    assert (
        plans_along_the_way("commune_yearly_prices")[-1].count(
            "Exchange hashpartitioning"
        )
        <= 5
    )


def test_curate_shuffles_by_row_id_once(plans_along_the_way):
    plans = plans_along_the_way("curate_staged_folders")
    assert (
        len(
            [
                shuffle
                for plan in plans
                for shuffle in re.findall(r"hashpartitioning\([^)]*idg#", plan)
            ]
        )
        == 1
    )


def test_parcel_id_assignment_does_not_sort_parcels(
    plans_along_the_way, as_on_a_cluster
):
    plans = plans_along_the_way("flatten_mutations")
    assert "ShuffledHashJoin [response_id" in plans[-1]
    assert not re.search(r"(Window|Sort) .*(_pos|ordinal)#", "".join(plans))


def test_published_checks_scan_each_table_once(spark, data_folders):
    tables = read_published(spark, data_folders["sample"])
    assert (
        get_final_plan(
            run_checks(tables._asdict(), load_bundled_suite("published"))
        ).count("FileScan")
        == 2
    )
