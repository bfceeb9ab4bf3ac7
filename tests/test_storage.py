"""Tests for the revision store, staging store, exports and file readers."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from deedflow.operators.boundaries import validate_boundary_files, read_regions
from deedflow.operators.conform import conform_types
from deedflow.plans.publish import find_exports, publish_to_catalog
from deedflow.schemas import STAGED_CLASSES_SCHEMA, STAGED_MUTATIONS_SCHEMA
from deedflow.sources import folders
from deedflow.sources.export import Export
from deedflow.sources.files import (
    RefusedFilesError,
    read_boundary_files,
    read_shard_folders,
    read_shard_pairs,
    read_table_files,
)
from deedflow.sources.revisions import RevisionStore
from deedflow.sources.stage import Stage
from tests.samples import (
    make_boundary,
    make_polygon,
    make_rectangle,
    make_staged_tables,
    staged_class,
    staged_row,
)
from tests.support import make_arrow_table, assert_same_rows, column


def test_deltas_accumulate_until_full_revision_replaces_them(spark, tmp_path):
    store = RevisionStore(spark, tmp_path)
    for value, full, expected in [
        (1, False, [1]),
        (2, False, [1, 2]),
        (3, True, [3]),
        (4, False, [3, 4]),
    ]:
        with store.begin(full) as revision:
            revision.write("numbers", spark.range(value, value + 1))
        assert column(store.read("numbers"), "id") == expected
    assert store.obsolete() == [f"{tmp_path}/rev-000001", f"{tmp_path}/rev-000002"]


def test_reader_sees_revisions_committed_by_another_writer(spark, tmp_path):
    reader = RevisionStore(spark, tmp_path)
    for revision_number in (1, 2, 3):
        with RevisionStore(spark, tmp_path).begin():
            assert revision_number not in reader.current()
        assert reader.current()[-1] == revision_number


def test_partially_failed_write_is_not_committed(spark, tmp_path):
    store = RevisionStore(spark, tmp_path)
    with store.begin(full=True) as revision:
        revision.write("good", spark.range(1))
    with pytest.raises(Exception, match="broken on purpose"), store.begin(
        full=True, label="second"
    ) as revision:
        revision.write_all(
            {
                "good": spark.range(5),
                "bad": spark.range(1).selectExpr(
                    "int(raise_error('broken on purpose')) AS id"
                ),
            }
        )
    assert column(store.read("good"), "id") == [0]
    assert not store.has("second")


def test_missing_table_is_empty_with_schema_and_raises_without(spark, tmp_path):
    assert RevisionStore(spark, tmp_path).read("nothing", "id int").isEmpty()
    with pytest.raises(FileNotFoundError):
        RevisionStore(spark, tmp_path).read("nothing")


def test_reloading_shard_replaces_only_its_rows(spark, tmp_path):
    staging_store = Stage(spark, tmp_path)
    rows = [(0, "kept"), (1, "reloaded"), (8, "reloaded")]
    staging_store.write(
        make_staged_tables(
            spark,
            *(
                [make_row(idg, shard=shard) for idg, shard in rows]
                for make_row in (staged_row, staged_class)
            ),
        )
    )
    file_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }

    staging_store.write(make_staged_tables(spark, [staged_row(2, shard="reloaded")]))
    mutations, classes = staging_store.read()
    assert_same_rows(mutations.select("idg", "shard"), [(0, "kept"), (2, "reloaded")])
    assert_same_rows(classes.select("idg", "shard"), [(0, "kept")])
    assert staging_store.next_idg() == 9
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in file_mtimes.items())
    footers = [pq.read_metadata(path) for path in file_mtimes]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"SNAPPY"}


def test_fully_superseded_load_is_pruned_and_reported_obsolete(spark, tmp_path):
    staging_store = Stage(spark, tmp_path)
    for idg, shard in enumerate(["replaced", "kept", "replaced"]):
        staging_store.write(make_staged_tables(spark, [staged_row(idg, shard=shard)]))
    mutations = staging_store.read().mutations
    assert column(mutations, "idg") == [1, 2]
    assert not any("rev-000001" in path for path in mutations.inputFiles())
    assert staging_store.obsolete() == [
        f"{tmp_path}/rev-000001/{table}" for table in ("mutations", "classes")
    ]


def test_export_by_year_overwrites_all_existing_partitions(spark, tmp_path):
    export = Export(spark, tmp_path)
    export.overwrite(
        conform_types(
            make_staged_tables(
                spark, [staged_row(0, datemut=date(2014, 1, 1))], [staged_class(0)]
            )
        ),
        by_year=True,
    )
    rows = [
        staged_row(1, datemut=date(2020, 1, 1)),
        staged_row(2, datemut=date(2021, 1, 1)),
        staged_row(3, datemut=None),
    ]
    export.overwrite(conform_types(make_staged_tables(spark, rows)), by_year=True)
    mutations, classes = export.read()
    assert_same_rows(
        mutations.select("idg", "sale_year"), [(1, 2020), (2, 2021), (3, None)]
    )
    assert classes.isEmpty()
    assert all(
        "sale_year=2021" in path
        for path in column(
            mutations.filter("idg = 2").select("_metadata.file_path"), "file_path"
        )
    )


def load(spark, idg):
    return conform_types(
        make_staged_tables(spark, [staged_row(idg)], [staged_class(idg)])
    )


def collect_ids(tables):
    return [column(table, "idg") for table in tables]


def test_catalog_views_and_file_readers_see_latest_export(spark, tmp_path):
    Export(spark, tmp_path).overwrite(load(spark, 1))
    publish_to_catalog(spark, tmp_path, "standing")
    for idg, by_year in [(2, True), (3, False)]:
        Export(spark, tmp_path).overwrite(load(spark, idg), by_year)
        assert (
            collect_ids(
                spark.table(f"standing.{name}") for name in ("mutations", "classes")
            )
            == [[idg]] * 2
        )
        assert collect_ids(find_exports(spark, tmp_path)) == [[idg]] * 2
    assert {path.parent.name for path in tmp_path.rglob("part-*")} == {
        "mutations.parquet",
        "classes.parquet",
    }


def test_export_from_previous_run_is_archived_not_deleted(spark, tmp_path, monkeypatch):
    Export(spark, tmp_path).overwrite(load(spark, 1))
    monkeypatch.setattr(folders, "_made_by_this_run", {})
    export = Export(spark, tmp_path)
    export.overwrite(load(spark, 2))
    assert export.obsolete() == [f"{tmp_path}/rev-000001"]
    assert pq.read_table(tmp_path / "rev-000001" / "mutations")["idg"].to_pylist() == [
        1
    ]


def test_export_overwrite_preserves_unmanaged_files(spark, tmp_path):
    Export(spark, tmp_path).overwrite(load(spark, 1))
    (tmp_path / "mutations.parquet" / "_notes.txt").write_text("someone else's")
    Export(spark, tmp_path).overwrite(load(spark, 2))
    assert [path.read_text() for path in tmp_path.rglob("_notes.txt")] == [
        "someone else's"
    ]


@pytest.mark.parametrize("moves", range(4))
def test_export_recovers_from_failure_during_directory_swap(
    spark, tmp_path, monkeypatch, moves
):
    Export(spark, tmp_path).overwrite(load(spark, 1))
    original_move_in = folders.Folder.move_in
    remaining_moves = [None] * moves

    def fail_after_n_moves(*args):
        remaining_moves.pop()
        original_move_in(*args)

    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(folders.Folder, "move_in", fail_after_n_moves)
        Export(spark, tmp_path).overwrite(load(spark, 2))
    assert collect_ids(Export(spark, tmp_path).read()) == [[2]] * 2
    Export(spark, tmp_path).settle()
    assert collect_ids(find_exports(spark, tmp_path)) == [[2]] * 2


def test_export_rejects_type_mismatch_and_conflicting_unmanaged_file(spark, tmp_path):
    with pytest.raises(TypeError, match="valeur_fonciere must be decimal"):
        Export(spark, tmp_path).overwrite(make_staged_tables(spark, [staged_row(1)]))
    (tmp_path / "classes.parquet").write_text("someone else's")
    with pytest.raises(FileExistsError):
        Export(spark, tmp_path).overwrite(load(spark, 1))
    assert [path.name for path in tmp_path.iterdir()] == ["classes.parquet"]


def test_boundary_files_are_read_regardless_of_file_name(spark, tmp_path):
    names = ["_b.geojson", ".hidden", "b.gz", "12:30.json", "a._COPYING_", "plain"]
    folder = tmp_path / "year=2020 [50%] + more"
    (folder / "month=1").mkdir(parents=True)
    for name in [*names, "month=1/deeper"]:
        (folder / name).write_text(
            make_boundary(make_polygon(make_rectangle(0, 0, 1, 1)))
        )
    assert column(
        read_regions(read_boundary_files(spark, str(folder))), "source_file"
    ) == sorted(names)


def test_valid_file_exceeding_parser_limit_is_flagged_too_large(spark):
    content_expr = """concat('{"features": [], "note": "', repeat('x', 135000000 + int(id)), '"}')"""
    files = spark.range(1).selectExpr(
        "'huge' AS file_name", f"explode(array({content_expr})) AS content"
    )
    assert column(validate_boundary_files(files), "verdict") == ["too_large"]


def test_boundary_files_are_read_non_recursively(spark, tmp_path):
    content = make_boundary(make_polygon(make_rectangle(0, 0, 1, 1)))
    (tmp_path / "old").mkdir()
    for name in ("01.geojson", "côte d'or [21] +50%", "old/02.geojson"):
        (tmp_path / name).write_text(content.replace(", ", ",\n"))
    (tmp_path / "blank.geojson").touch()
    files = read_boundary_files(spark, str(tmp_path))
    assert column(read_regions(files), "region_id") == [
        "01.geojson_0",
        "côte d'or [21] +50%_0",
    ]
    assert column(
        validate_boundary_files(files).filter("verdict = 'invalid_json'"), "file_name"
    ) == ["blank.geojson"]


def write_unsigned_id_file(path, rows, schema):
    """Write rows to Parquet with int64 columns cast to uint64, simulating a writer that uses unsigned IDs."""
    table = make_arrow_table(rows, schema)
    unsigned_fields = [
        field.with_type(pa.uint64()) if field.type == pa.int64() else field
        for field in table.schema
    ]
    pq.write_table(table.cast(pa.schema(unsigned_fields)), path)


def test_shard_files_are_loaded_in_pairs(spark, tmp_path):
    write_unsigned_id_file(
        tmp_path / "mutations_10.parquet", [staged_row(0)], STAGED_MUTATIONS_SCHEMA
    )
    write_unsigned_id_file(
        tmp_path / "classes_10.parquet", [staged_class(0)], STAGED_CLASSES_SCHEMA
    )
    write_unsigned_id_file(
        tmp_path / "classes_lone.parquet", [staged_class(5)], STAGED_CLASSES_SCHEMA
    )
    write_unsigned_id_file(
        tmp_path / "mutations_11.parquet", [staged_row(1)], STAGED_MUTATIONS_SCHEMA
    )
    with pytest.raises(
        RefusedFilesError, match="such as classes_11.parquet: missing_twin"
    ):
        read_shard_pairs(spark, str(tmp_path))

    write_unsigned_id_file(tmp_path / "classes_11.parquet", [], STAGED_CLASSES_SCHEMA)
    mutations, classes = read_shard_pairs(spark, str(tmp_path))
    assert dict(mutations.dtypes)["idg"] == "bigint"
    assert_same_rows(mutations.select("idg", "shard"), [(0, "10"), (1, "11")])
    assert_same_rows(classes.select("idg", "shard"), [(0, "10")])


def test_shard_folder_load_is_all_or_nothing_with_mixed_id_types(spark, tmp_path):
    for name in ("mixed", "mixed/old", "broken"):
        (tmp_path / name).mkdir()
        write_unsigned_id_file(
            tmp_path / name / "mutations_u.parquet",
            [staged_row(2**63 - 1)],
            STAGED_MUTATIONS_SCHEMA,
        )
        write_unsigned_id_file(
            tmp_path / name / "classes_u.parquet", [], STAGED_CLASSES_SCHEMA
        )
    pq.write_table(
        make_arrow_table([staged_row(-1)], STAGED_MUTATIONS_SCHEMA),
        tmp_path / "mixed/mutations_s.parquet",
    )
    pq.write_table(
        make_arrow_table([staged_class(-1)], STAGED_CLASSES_SCHEMA),
        tmp_path / "mixed/classes_s.parquet",
    )
    for corrupt_path in (
        "mixed/classes_lone.parquet",
        "mixed/mutations_u.parquet.tmp",
        "broken/mutations_x.parquet",
    ):
        (tmp_path / corrupt_path).write_text("not Parquet")
    (tmp_path / "mixed/.mutations_u.parquet.crc").write_text("not a checksum")

    (mutations, classes), _, errors = read_shard_folders(spark, tmp_path)
    expected = [
        ("mixed/mutations_s.parquet", -1),
        ("mixed/mutations_u.parquet", 2**63 - 1),
    ]
    assert_same_rows(mutations.select("file_path", "idg"), expected)
    assert column(classes, "idg") == [-1]
    expected_errors = [
        ("broken/classes_x.parquet", "missing_twin"),
        ("broken/mutations_x.parquet", "unreadable"),
    ]
    assert_same_rows(errors.drop("folder"), expected_errors)


def test_unsigned_id_overflowing_bigint_is_rejected(spark, tmp_path):
    table = make_arrow_table([staged_row(0)], STAGED_MUTATIONS_SCHEMA).set_column(
        0, "idg", pa.array([2**63], pa.uint64())
    )
    pq.write_table(table, tmp_path / "mutations_1.parquet")
    write_unsigned_id_file(tmp_path / "classes_1.parquet", [], STAGED_CLASSES_SCHEMA)
    with pytest.raises(Exception, match=f"idg {2**63} in /mutations_1.parquet exceeds"):
        read_shard_pairs(spark, str(tmp_path)).mutations.collect()


def test_table_files_are_selected_by_file_name_only(spark, tmp_path):
    matching_names = ["mutations.parquet", "mutations_{a}.parquet"]
    ignored_names = [
        "Mutations.parquet",
        "old_mutations.parquet",
        "mutations.parquet.tmp",
        "mutations_x.parquet/mutations.parquet",
    ]
    for name in [*matching_names, *ignored_names, "year=2020/mutations.parquet"]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        pq.write_table(pa.table({"idg": [1]}), tmp_path / name)
    assert_same_rows(
        read_table_files(spark, str(tmp_path), "mutations", "idg bigint"),
        [(1, name) for name in matching_names],
    )
    with pytest.raises(FileNotFoundError):
        read_table_files(spark, str(tmp_path), "classes", "idg bigint")
