"""Tests for file listing, staging folder audits and unions of files with different schemas. All corruption is synthetic."""

import math
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from deedflow.operators.convert import convert_to_schema
from deedflow.plans.consolidate import consolidate
from deedflow.plans.curate import read_quarantine
from deedflow.plans.publish import find_exports, publish_to_catalog
from deedflow.plans.recover import recover
from deedflow.schemas import (
    CURATED_CLASSES_SCHEMA,
    CURATED_MUTATIONS_SCHEMA,
    STAGED_CLASSES_SCHEMA,
    STAGED_MUTATIONS_SCHEMA,
)
from deedflow.sources import listing, parquet
from deedflow.sources.export import Export
from deedflow.sources.files import (
    RefusedFilesError,
    read_boundary_files,
    read_shard_folders,
    read_table_files,
)
from tests.samples import staged_class, staged_row
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    column,
    get_final_plan,
    collect_rows,
)


def write_shard_files(folder, shard, *ids):
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(map(staged_row, ids), STAGED_MUTATIONS_SCHEMA),
        folder / f"mutations_{shard}.parquet",
    )
    pq.write_table(
        make_arrow_table(map(staged_class, ids), STAGED_CLASSES_SCHEMA),
        folder / f"classes_{shard}.parquet",
    )


def write_classes(path, ids, id_type, surfaces, surface_type):
    columns = {
        "surface": pa.array(surfaces, surface_type),
        "idg": pa.array(ids, id_type),
    }
    pq.write_table(
        pa.table(
            columns | {"libelle": pa.array(["Sols"] * len(ids)).dictionary_encode()}
        ),
        path,
    )


def test_listing_returns_all_entries_non_recursively(spark, tmp_path):
    (tmp_path / "_sub" / "deep").mkdir(parents=True)
    for name, content in {
        ".hidden": "abc",
        "empty": "",
        "a:b %41+*": "x",
        "_sub/inner": "",
        "_sub/deep/z": "",
    }.items():
        (tmp_path / name).write_text(content)
    root_entries = listing.list_folder(spark, tmp_path)
    expected = [
        (".hidden", False, 3),
        ("empty", False, 0),
        ("a:b %41+*", False, 1),
        ("_sub", True, None),
    ]
    assert_same_rows(root_entries.select("file_path", "is_folder", "size"), expected)
    assert column(listing.list_subfolders(root_entries), "file_path") == [
        "_sub/deep",
        "_sub/inner",
    ]
    with pytest.raises(FileNotFoundError):
        listing.list_folder(spark, tmp_path / "nowhere")


def test_readers_do_not_list_nested_folders(spark, tmp_path, monkeypatch):
    def fail_on_nested_folder(folder, original_entries=listing._entries):
        assert not folder["location"].endswith("mutations_old.parquet")
        return original_entries(folder)

    monkeypatch.setattr(listing, "_entries", fail_on_nested_folder)
    write_shard_files(tmp_path / "load", "a", 1)
    write_shard_files(tmp_path / "load" / "mutations_old.parquet", "a", 2)
    expected_counts = {
        read_boundary_files(spark, tmp_path / "load"): 2,
        read_table_files(
            spark, tmp_path / "load", "mutations", STAGED_MUTATIONS_SCHEMA
        ): 1,
        read_table_files(spark, tmp_path / "load", "classes", STAGED_CLASSES_SCHEMA): 1,
        read_shard_folders(spark, tmp_path).tables.mutations: 1,
    }
    for df, expected_count in expected_counts.items():
        assert df.count() == expected_count and not any(
            "_old" in path for path in df.inputFiles()
        )


def test_recover_loads_hidden_folders_and_rejects_only_corrupt_folders(
    spark, tmp_path, as_on_a_cluster
):
    root = tmp_path / "stage"
    for idg, name in enumerate(
        ["_late", ".dotted", "lone_empty", "emptied", "cut", "narrow", "zeroed"]
    ):
        write_shard_files(root / name, "1", *[idg] * 50)
    write_shard_files(root / "_late", "none")
    (root / "_late/classes_lone.parquet").touch()
    (root / "lone_empty/mutations_2.parquet").touch()
    valid_bytes = (root / "cut/classes_1.parquet").read_bytes()
    for name, corrupt_bytes in {
        "emptied": b"",
        "cut": valid_bytes[:-9],
        "zeroed": valid_bytes[:4] + bytes(40) + valid_bytes[44:],
    }.items():
        (root / name / "classes_1.parquet").write_bytes(corrupt_bytes)
    pq.write_table(pa.table({"idg": [1]}), root / "narrow/mutations_1.parquet")
    mtimes_before = {path: path.stat().st_mtime_ns for path in root.rglob("*")}

    tables, files, faults = recover(spark, root, tmp_path / "saved")
    assert [column(table, "idg") for table in tables] == [[0] * 50 + [1] * 50] * 2
    assert {row["file_path"]: row["fault"] for row in collect_rows(faults)} == {
        "lone_empty/mutations_2.parquet": "zero_bytes",
        "lone_empty/classes_2.parquet": "missing_twin",
        "emptied/classes_1.parquet": "zero_bytes",
        "cut/classes_1.parquet": "unreadable",
        "zeroed/classes_1.parquet": "unreadable",
        "narrow/mutations_1.parquet": "wrong_columns",
    }
    assert column(files, "file_path") == sorted(
        str(path.relative_to(root)) for path in mtimes_before if path.is_file()
    )
    assert_same_rows(
        files.filter("startswith(file_path, '_late/classes')").drop("file_path"),
        [
            ("twin", "sound", 50, True),
            ("twin", "sound", 0, True),
            ("unpaired", None, None, True),
        ],
    )
    assert mtimes_before == {path: path.stat().st_mtime_ns for path in root.rglob("*")}


def test_large_file_is_split_by_row_group_and_columns_are_matched_by_position(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parquet, "_PIECE_BYTES", 4000)
    write_shard_files(tmp_path / "load", "a")
    renamed_table = make_arrow_table(
        map(staged_class, range(1000)), STAGED_CLASSES_SCHEMA
    ).rename_columns(["id", "label", "area.m2"])
    pq.write_table(
        renamed_table, tmp_path / "load/classes_a.parquet", row_group_size=70
    )
    classes = read_shard_folders(spark, tmp_path).tables.classes
    assert_same_rows(classes.drop("file_path"), map(staged_class, range(1000)))
    assert classes.rdd.getNumPartitions() > 1


@pytest.mark.parametrize(
    ("value", "target", "result", "conversion"),
    [
        ("0.1d", "decimal(5,2)", Decimal("0.10"), "exact"),
        ("1.005d", "decimal(5,2)", Decimal("1.00"), "rounded"),
        ("1.005bd", "decimal(5,2)", Decimal("1.01"), "rounded"),
        ("999.996d", "decimal(5,2)", None, "out_of_range"),
        ("double('nan')", "decimal(5,2)", None, "out_of_range"),
        ("double(NULL)", "decimal(5,2)", None, "exact"),
        ("12.30bd", "double", 12.3, "exact"),
        (f"{2**53 + 1}L", "double", 2.0**53, "rounded"),
        ("7.0d", "bigint", 7, "exact"),
        ("7.5d", "bigint", None, "out_of_range"),
        (f"{2**63}bd", "bigint", None, "out_of_range"),
        (f"{2**63}d", "bigint", None, "out_of_range"),
        ("7", "boolean", None, "out_of_range"),
        ("1000", "string", "1000", "exact"),
    ],
)
def test_convert_to_schema_reports_lossy_casts(
    spark, value, target, result, conversion
):
    (row,) = collect_rows(
        convert_to_schema(spark.sql(f"SELECT {value} AS v"), f"v {target}, absent date")
    )
    assert (row["v"], row["absent"], row["conversion"]) == (result, None, conversion)
    assert (row["stored"] is None) == (conversion == "exact")


def test_mixed_schema_files_are_unioned_and_lossy_cast_error_names_file(
    spark, tmp_path
):
    write_classes(
        tmp_path / "classes_u.parquet",
        [2**63 - 1, None],
        pa.uint64(),
        [0.1, 2.0],
        pa.float64(),
    )
    write_classes(
        tmp_path / "classes_n.parquet",
        [-1],
        pa.int32(),
        [Decimal("3.5")],
        pa.decimal128(20, 4),
    )
    write_classes(
        tmp_path / "classes_w.parquet", [2**32 - 1], pa.uint32(), [None], pa.null()
    )
    pq.write_table(
        make_arrow_table([staged_row(1)], STAGED_MUTATIONS_SCHEMA),
        tmp_path / "mutations.parquet",
    )
    mutations, classes = find_exports(spark, tmp_path)
    assert column(mutations, "valeur_fonciere") == [Decimal(100)]
    expected = [
        (2**63 - 1, Decimal("0.1")),
        (None, Decimal(2)),
        (-1, Decimal("3.5")),
        (2**32 - 1, None),
    ]
    assert_same_rows(classes.select("idg", "surface"), expected)
    with pytest.raises(RefusedFilesError, match="consolidate"):
        publish_to_catalog(spark, tmp_path, "mixed")

    write_classes(
        tmp_path / "classes_x.parquet", [5], pa.int64(), [0.125], pa.float64()
    )
    with pytest.raises(
        Exception, match="surface 0.125 in classes_x.parquet would be rounded"
    ):
        find_exports(spark, tmp_path).classes.collect()


def test_same_schema_files_support_filter_pushdown_and_column_pruning(spark, tmp_path):
    write_shard_files(tmp_path, "a", 1)
    write_shard_files(tmp_path, "b c+é", 2)
    result = (
        read_table_files(spark, tmp_path, "classes", STAGED_CLASSES_SCHEMA)
        .filter("idg = 2")
        .select("file_name")
    )
    assert column(result, "file_name") == ["classes_b c+é.parquet"]
    assert "EqualTo(idg,2)], ReadSchema: struct<idg:bigint>" in get_final_plan(result)


def test_consolidate_rounds_quarantines_and_reports_per_file(spark, tmp_path):
    folder = tmp_path / "files"
    export = Export(spark, tmp_path / "export")
    write_shard_files(folder, "none")
    write_classes(
        folder / "classes_a.parquet",
        [1, 1, 2, 3],
        pa.uint64(),
        [1.0, 1.0, 0.125, 1e10],
        pa.float64(),
    )
    write_classes(
        folder / "classes_b.parquet", [4], pa.int16(), [math.inf], pa.float32()
    )
    report = consolidate(spark, folder, export).report
    expected_counts = {
        "classes_a": (4, 1, 1),
        "classes_b": (1, 0, 1),
        "classes_none": (0, 0, 0),
        "mutations_none": (0, 0, 0),
    }
    assert_same_rows(
        report,
        [(f"{name}.parquet", *counts) for name, counts in expected_counts.items()],
    )
    expected_classes = [(1, "Sols", Decimal(1))] * 2 + [(2, "Sols", Decimal("0.13"))]
    assert_same_rows(spark.table("classes"), expected_classes)
    assert (
        spark.table("mutations").dtypes
        == spark.createDataFrame([], CURATED_MUTATIONS_SCHEMA).dtypes
    )
    quarantined_df = read_quarantine(export).classes.select(
        "idg", "file_name", "stored.surface"
    )
    assert_same_rows(
        quarantined_df,
        [(3, "classes_a.parquet", "1.0E10"), (4, "classes_b.parquet", "Infinity")],
    )

    write_classes(
        folder / "classes_c.parquet", [2**63], pa.uint64(), [1.0], pa.float64()
    )
    with pytest.raises(Exception, match=f"idg {2**63} in classes_c.parquet exceeds"):
        consolidate(spark, folder, export)
    assert_same_rows(
        spark.read.schema(CURATED_CLASSES_SCHEMA).parquet(
            export.location("classes").path
        ),
        expected_classes,
    )


def test_file_report_has_fewer_partitions_than_file_read_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "_TASK_BYTES", 1)
    for shard in range(15):
        write_shard_files(tmp_path / "load", shard, shard)
    files = read_shard_folders(spark, tmp_path).files
    assert files.rdd.getNumPartitions() < 15
    assert column(files, "row_count") == [1] * 30
