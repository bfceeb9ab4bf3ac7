"""Tests for year-partitioned exports: layout preservation, per-partition rewrites and partition pruning in views."""

import re
from datetime import date

import pytest

from deedflow.operators.conform import conform_types
from deedflow.plans.curate import backfill, merge_into, read_quarantine
from deedflow.plans.publish import find_exports, publish_to_catalog
from deedflow.sources.export import Export
from deedflow.sources.folders import Folder
from tests.samples import make_staged_tables, staged_class, staged_row
from tests.support import assert_same_rows, column, get_final_plan, collect_rows

PERIOD = date(2020, 7, 1), date(2023, 1, 1)


def make_sales(spark, sales, **changes):
    """Build staged tables with one mutation and one class per ``(idg, day)``, both labeled with the day."""
    rows = [
        staged_row(
            idg, idpar=str(day), datemut=day and date.fromisoformat(day), **changes
        )
        for idg, day in sales
    ]
    return make_staged_tables(
        spark, rows, [staged_class(idg, libelle=str(day)) for idg, day in sales]
    )


@pytest.fixture
def export(spark, tmp_path):
    sales = [
        (1, "2019-05-01"),
        (2, "2020-06-30"),
        (3, "2020-07-01"),
        (4, "2021-01-01"),
        (1, "2021-02-02"),
        (5, None),
    ]
    export = Export(spark, tmp_path)
    export.overwrite(conform_types(make_sales(spark, sales)), by_year=True)
    return export


def list_year_files(export_dir):
    return {
        (path.parent.name[10:14], path.name)
        for path in export_dir.glob("mutations.parquet/*/part-*")
    }


def join_classes(tables):
    return tables.mutations.join(tables.classes, "idg", "full").select(
        "idpar", "libelle"
    )


EXPECTED_AFTER_BACKFILL = [
    (day, day) for day in ("2019-05-01", "2020-06-30", "None", "2022-12-31")
]
EXPECTED_AFTER_BACKFILL.append(("2019-05-01", "2021-02-02"))


def test_backfill_replaces_period_in_permanent_views_and_is_idempotent(
    spark, export, tmp_path
):
    publish_to_catalog(spark, tmp_path, "yearly")
    batch = make_sales(
        spark,
        [(1, "2022-12-31"), (2, "2023-01-01"), (3, "2022-01-01"), (3, "2015-01-01")],
    )
    files_before = list_year_files(tmp_path)
    for expected_counts in ([(2020, 1, 0), (2021, 2, 0), (2022, 0, 1)], [(2022, 1, 1)]):
        assert_same_rows(
            backfill(Export(spark, tmp_path), batch, *PERIOD), expected_counts
        )
        joined_views = spark.sql(
            "SELECT idpar, libelle FROM yearly.mutations FULL JOIN yearly.classes USING (idg)"
        )
        assert_same_rows(joined_views, EXPECTED_AFTER_BACKFILL)
        assert {year for year, _ in files_before & list_year_files(tmp_path)} == {
            "2019",
            "__HI",
        }
    quarantined = read_quarantine(export)
    assert_same_rows(
        quarantined.mutations.select("idpar", "reason"),
        [("2022-01-01", "duplicate_idg")],
    )
    assert set(column(quarantined.classes, "reason")) == {"no_parent"}


@pytest.mark.parametrize("moves", [0, 1, 4, 6])
def test_backfill_failure_during_partition_swap_does_not_lose_or_duplicate_rows(
    spark, export, monkeypatch, moves
):
    batch = make_sales(spark, [(1, "2022-12-31")])
    original_move_in = Folder.move_in
    remaining_moves = [None] * moves
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            Folder,
            "move_in",
            lambda *args: remaining_moves.pop() or original_move_in(*args),
        )
        backfill(export, batch, *PERIOD)
    assert_same_rows(join_classes(export.read()), EXPECTED_AFTER_BACKFILL)
    backfill(export, batch, *PERIOD)
    assert_same_rows(
        join_classes(find_exports(spark, export.revisions.root.path)),
        EXPECTED_AFTER_BACKFILL,
    )


def test_merge_preserves_layout_and_rewrites_only_affected_partitions(
    spark, export, tmp_path
):
    files_before = list_year_files(tmp_path)
    merge_into(
        Export(spark, tmp_path),
        make_sales(spark, [(4, "2024-04-04"), (5, "2024-05-05")]),
    )
    assert {year for year, _ in files_before & list_year_files(tmp_path)} == {
        "2019",
        "2020",
    }
    expected = [(1, 2019), (2, 2020), (3, 2020), (1, 2021), (4, 2024), (5, 2024)]
    assert_same_rows(
        export.read().mutations.select("idmutation", "sale_year"), expected
    )
    assert export.obsolete() == [f"{tmp_path}/rev-000001"]


def test_column_types_stay_consistent_across_partitions(spark, tmp_path):
    Export(spark, tmp_path).overwrite(
        conform_types(make_sales(spark, [(1, "2019-05-01")]), "int"), by_year=True
    )
    backfill(
        Export(spark, tmp_path),
        make_sales(spark, [(1, "2022-12-31")], idmutation=2**40),
        *PERIOD,
    )
    assert column(
        spark.read.parquet(f"{tmp_path}/mutations.parquet"), "idmutation"
    ) == [1, 2**40]


def test_permanent_view_prunes_partitions_and_survives_layout_changes(
    spark, export, tmp_path, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    publish_to_catalog(spark, tmp_path, "pruned")
    single_year_query = "SELECT idg FROM pruned.mutations WHERE sale_year = 2020"
    assert re.search(
        r"PartitionFilters: \[[^]]*sale_year#\d+ = 2020",
        get_final_plan(spark.sql(single_year_query)),
    )
    assert column(spark.sql(single_year_query), "idg") == [2, 3]
    for sales, by_year in [
        ([], None),
        ([(7, "2020-01-01")], None),
        ([(8, "2020-01-01"), (9, None)], False),
    ]:
        Export(spark, tmp_path).overwrite(
            conform_types(make_sales(spark, sales)), by_year
        )
        assert column(spark.sql(single_year_query), "idg") == [
            idg for idg, day in sales if day
        ]
        assert (
            bool(list_year_files(tmp_path)) == export.is_by_year() == (by_year is None)
        )


def test_date_filters_prune_year_partitions(spark, export, tmp_path, as_on_a_cluster):
    publish_to_catalog(spark, tmp_path, "dated")
    export.replace_years(conform_types(make_sales(spark, [(6, "2022-03-01")])), [2022])
    # Corrupt the partition so that any query that scans it fails.
    for path in tmp_path.glob("mutations.parquet/sale_year=2022/part-*"):
        path.write_bytes(b"not Parquet")
    for condition, expected in {
        "year(datemut) = 2020": [2, 3],
        "datemut BETWEEN '2020-07-01' AND '2021-01-31'": [3, 4],
        "datemut IN (DATE '2020-06-30', DATE '2021-02-02')": [1, 2],
        "trunc(datemut, 'quarter') = '2021-01-01'": [1, 4],
        "datemut IS NULL OR datemut < '2020-01-01'": [1, 5],
        "datemut IS NULL": [5],
        "year(datemut) = 2030": [],
    }.items():
        assert (
            column(spark.table("dated.mutations").filter(condition), "idg") == expected
        )
    with pytest.raises(Exception, match="sale_year=2022"):
        spark.table("dated.mutations").collect()
    for path in tmp_path.glob("mutations.parquet/sale_year=__*/part-*"):
        path.write_bytes(b"not Parquet")
    assert column(
        spark.table("dated.mutations").filter("year(datemut) = 2020"), "idg"
    ) == [2, 3]


def test_permanent_view_returns_each_row_once_for_edge_case_dates(spark, tmp_path):
    edge_dates = [
        "1800-01-01",
        "1969-12-31",
        "1970-01-01",
        "2024-02-29",
        "2099-12-31",
        "2100-01-01",
        "9999-12-31",
        None,
    ]
    tables = conform_types(make_sales(spark, 2 * list(enumerate(edge_dates))))
    Export(spark, tmp_path).overwrite(tables, by_year=True)
    publish_to_catalog(spark, tmp_path, "whole")
    assert_same_rows(
        spark.table("whole.mutations").drop("sale_year"), collect_rows(tables.mutations)
    )
    assert column(
        spark.table("whole.mutations").filter("year(datemut) >= 2099"), "idg"
    ) == [4, 4, 5, 5, 6, 6]
