"""End-to-end job tests covering outputs, validation failures and reruns."""

from decimal import Decimal

import pytest

from deedflow.functions.sql import with_columns
from deedflow.operators.checks import load_bundled_suite
from deedflow.operators.conform import conform_types
from deedflow.plans.curate import (
    ConstraintError,
    curate,
    load_if_valid,
    merge_into,
    read_quarantine,
    remove_refetched,
)
from deedflow.plans.extract import audit_stage, extract, resume
from deedflow.plans.refresh import StepFailed, refresh
from deedflow.plans.repair import repair
from deedflow.schemas import Tables
from deedflow.sources.export import Export
from deedflow.sources.live import DryRunTransport
from deedflow.sources.revisions import Revision, RevisionStore
from deedflow.sources.stage import Stage
from deedflow.sources.transport import RecordedTransport
from tests.samples import (
    TOO_LARGE_BODY,
    make_body,
    make_body_with_parcels,
    make_boundary,
    make_disposition,
    make_parcel,
    make_polygon,
    make_rectangle,
    make_response,
    make_sale,
    make_staged_tables,
    staged_class,
    staged_row,
)
from tests.support import assert_same_rows, column, make_df


@pytest.fixture
def boundaries(spark):
    square = make_polygon(make_rectangle(0, 0, 1, 1))
    return make_df(
        spark,
        [("r", make_boundary(square, square)), ("cut off", "{")],
        "boundary_files",
    )


@pytest.fixture
def export(spark, tmp_path):
    """Return an export pre-populated with one row, whose id is 99."""
    existing = Export(spark, tmp_path / "export")
    curate(make_staged_tables(spark, [staged_row(99)]), existing)
    return existing


def test_refresh_logs_dropped_data_and_can_be_rerun(spark, tmp_path, boundaries):
    short_postcode_parcel = make_parcel("B", adresses=[{"codepostal": "1000"}])
    response_rows = [
        make_response(1, TOO_LARGE_BODY, status=403),
        make_response(
            2,
            make_body_with_parcels(
                make_parcel("A", 1.005), short_postcode_parcel, make_parcel(None)
            ),
            path="0",
        ),
        make_response(3, '{"features": []}', region="r_1"),
    ]
    transport = RecordedTransport(make_df(spark, response_rows, "responses"))
    for _ in range(2):
        result = refresh(spark, boundaries, transport, tmp_path, retry_delay=0)
        assert_same_rows(
            result.regions, [("r_0", "staged", 1, 2, 1), ("r_1", "empty", 1, 0, 0)]
        )
        published = spark.sql(
            "SELECT idpar, surface FROM mutations LEFT JOIN classes USING (idg)"
        )
        assert_same_rows(published, [("A", Decimal("1.00")), ("B", None)])

    assert not result.validation.passed
    report = RevisionStore(spark, tmp_path / "reports").read("checks")
    assert (report.count(), column(report.filter("NOT passed"), "column_name")) == (
        10,
        ["codepostal"],
    )
    stage = Stage(spark, tmp_path / "stage")
    assert column(stage.log("boundary_faults").filter("revision = 2"), "file_name") == [
        "cut off"
    ]
    assert column(stage.log("dropped_tiles").filter("revision = 2"), "tile_path") == [
        "1"
    ]
    assert column(stage.log("rejects").filter("revision = 2"), "member") == ["idpar"]


def test_refresh_reports_failed_step_and_skips_downstream_steps(
    spark, tmp_path, boundaries
):
    transport = RecordedTransport(
        make_df(
            spark,
            [
                make_response(
                    1, make_body_with_parcels(make_parcel("A"), valeurfonc=1e13)
                )
            ],
            "responses",
        )
    )
    with pytest.raises(StepFailed, match="out_of_range") as exc_info:
        refresh(spark, boundaries, transport, tmp_path, retry_delay=0)
    assert exc_info.value.step == "curate"
    assert [path.name for path in tmp_path.iterdir()] == ["stage"]


def test_extract_resumes_after_failure_between_table_writes(
    spark, tmp_path, monkeypatch
):
    response_rows = [
        make_response(
            1,
            make_body_with_parcels(make_parcel("A", 2), make_parcel("B")),
            region="first",
        ),
        make_response(
            2, make_body_with_parcels(make_parcel("C", 3, 4)), region="second"
        ),
        make_response(3, "<html>", region="without rows"),
    ]
    responses = make_df(spark, response_rows, "responses")
    assert resume(responses.filter("region_id = 'first'"), Stage(spark, tmp_path)) == 1

    original_write = Revision.write

    def fail_on_classes_write(revision, name, *args):
        if name == "classes":
            raise OSError("disk full")
        return original_write(revision, name, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Revision, "write", fail_on_classes_write)
        resume(responses, Stage(spark, tmp_path))

    stage = Stage(spark, tmp_path)
    assert resume(responses, stage) == 3
    assert_same_rows(
        audit_stage(stage), [("first", 1, 2, 1, 1, 0, 0), ("second", 3, 1, 2, 1, 0, 0)]
    )
    files_before = set(tmp_path.rglob("*"))
    assert resume(responses, stage) is None
    assert set(tmp_path.rglob("*")) == files_before


def test_late_arriving_tile_is_staged_by_next_resume(spark, tmp_path):
    response_rows = [
        make_response(1, make_body_with_parcels(make_parcel("A")), path="0"),
        make_response(2, make_body_with_parcels(make_parcel("C")), region="other"),
    ]
    stage = Stage(spark, tmp_path)
    assert resume(make_df(spark, response_rows, "responses"), stage) == 1
    all_responses = make_df(
        spark,
        [
            *response_rows,
            make_response(3, make_body_with_parcels(make_parcel("B")), path="1"),
        ],
        "responses",
    )
    assert (resume(all_responses, stage), resume(all_responses, stage)) == (2, None)
    assert_same_rows(
        stage.read().mutations.select("idpar", "revision"),
        [("A", 2), ("B", 2), ("C", 1)],
    )


def test_second_extract_reports_its_own_outcome_and_logs_retained_shards(
    spark, tmp_path, boundaries
):
    def run_extract(*bodies):
        response_rows = [
            make_response(index, body, region=f"r_{index}")
            for index, body in enumerate(bodies)
        ]
        return extract(
            boundaries,
            RecordedTransport(make_df(spark, response_rows, "responses")),
            stage,
            retry_delay=0,
        )

    stage = Stage(spark, tmp_path)
    run_extract(
        make_body_with_parcels(make_parcel("A")),
        make_body_with_parcels(make_parcel("B")),
    )
    report = run_extract(
        make_body(),
        make_body(make_sale(make_disposition(make_parcel("B")), datemut="2021-02-30")),
    )
    assert_same_rows(report, [("r_0", "empty", 1, 0, 0), ("r_1", "bad_date", 1, 0, 0)])
    assert_same_rows(stage.log("kept_shards"), [("r_0", 1, 2), ("r_1", 1, 2)])


def test_repair_requests_only_missing_tiles_and_is_incremental(
    spark, tmp_path, boundaries
):
    response_rows = [
        make_response(1, TOO_LARGE_BODY, status=403),
        make_response(2, make_body_with_parcels(make_parcel("first")), path="0"),
    ]
    initial_responses = make_df(
        spark,
        [
            *response_rows,
            make_response(
                3, make_body_with_parcels(make_parcel("other")), region="r_1"
            ),
        ],
        "responses",
    )
    stage = Stage(spark, tmp_path / "stage")
    extract(boundaries, RecordedTransport(initial_responses), stage, retry_delay=0)

    def run_repair(archive_name, *new_responses):
        transport = DryRunTransport(
            make_df(spark, new_responses, "responses"), tmp_path / archive_name
        )
        report = repair(
            boundaries, initial_responses, transport, stage, retry_delay=0
        ).filter("region_id = 'r_0'")
        return tuple(report.first())[1:7], column(transport.log(), "tile_path")

    split_responses = [
        make_response(1, TOO_LARGE_BODY, path="1", status=403),
        make_response(2, make_body_with_parcels(make_parcel("second", 2)), path="10"),
    ]
    assert run_repair(
        "a", *split_responses, make_response(3, make_body(), path="0")
    ) == (("restaged", 1, 3, 1, False, 2), ["1", "10", "11"])
    assert run_repair(
        "b", make_response(2, make_body_with_parcels(make_parcel("third")), path="11")
    ) == (("restaged", 1, 1, 1, True, 3), ["11"])
    assert run_repair("c", *split_responses) == (("untouched", 0, 0, 0, True, 3), [])
    assert resume(initial_responses, stage) is None
    assert_same_rows(
        audit_stage(stage), [("r_0", 3, 3, 1, 1, 0, 0), ("r_1", 1, 1, 0, 1, 0, 0)]
    )


def test_audit_detects_id_collisions_and_orphan_classes(spark, tmp_path):
    stage = Stage(spark, tmp_path)
    stage.write(
        make_staged_tables(
            spark,
            [staged_row(1), staged_row(1, shard="t"), staged_row(2)],
            [staged_class(2, shard="t")],
        )
    )
    assert_same_rows(
        audit_stage(stage).select("shard", "colliding_rows", "orphan_classes"),
        [("s", 1, 0), ("t", 1, 1)],
    )


def test_amounts_are_rounded_after_scaling_in_double_precision(spark):
    expected_by_price = {
        1.005: "1.00",
        0.125: "0.13",
        -0.125: "-0.13",
        2.675: "2.68",
        9999999999999.99: "9999999999999.99",
    }
    expected_by_price |= dict.fromkeys(
        [9999999999999.996, -1e13, float("inf"), float("nan")]
    )
    conformed = conform_types(
        make_staged_tables(
            spark,
            [
                staged_row(idg, valeur_fonciere=price)
                for idg, price in enumerate(expected_by_price)
            ],
        )
    )
    expected = [
        (idg, amount and Decimal(amount))
        for idg, amount in enumerate(expected_by_price.values())
    ]
    assert_same_rows(conformed.mutations.select("idg", "valeur_fonciere"), expected)


@pytest.mark.parametrize(
    ("mutations", "classes", "violation"),
    [
        ([staged_row(1, valeur_fonciere=1e13)], [], "out_of_range"),
        ([staged_row(1, idmutation=2**31)], [], "out_of_range"),
        ([staged_row(1)], [staged_class(1, surface=1e10)], "out_of_range"),
        ([staged_row(1, vefa=None)], [], "missing_value"),
        ([staged_row(1), staged_row(1)], [], "duplicate_idg"),
        ([staged_row(1)], [staged_class(2)], "orphan_class"),
    ],
)
def test_constraint_violation_leaves_export_unchanged(
    spark, export, mutations, classes, violation
):
    with pytest.raises(ConstraintError, match=violation):
        curate(make_staged_tables(spark, mutations, classes), export, id_type="int")
    assert column(export.read().mutations, "idg") == [99]


def test_refetched_sales_are_kept_by_default_and_deduplicated_by_natural_key(
    spark, export
):
    rows = [staged_row(idg, idpar="P", idmutation=1) for idg in (4, 3)] + [
        staged_row(5, idpar="P", idmutation=1, valeur_fonciere=7.0)
    ]
    staged_tables = make_staged_tables(
        spark, rows, [staged_class(idg) for idg in (3, 4, 5)]
    )
    curate(staged_tables, export, id_type="int")
    assert [column(table, "idg") for table in export.read()] == [[3, 4, 5]] * 2
    curate(
        staged_tables,
        export,
        step=lambda tables: remove_refetched(remove_refetched(tables)),
    )
    assert [column(table, "idg") for table in export.read()] == [[3, 5]] * 2


def test_custom_step_that_orphans_classes_raises(spark, export):
    def drop_parent_row(tables):
        return Tables(tables.mutations.filter("idg != 1"), tables.classes)

    with pytest.raises(ConstraintError, match="custom step.*orphan_class"):
        curate(
            make_staged_tables(spark, [staged_row(1)], [staged_class(1)]),
            export,
            step=drop_parent_row,
        )
    assert column(export.read().mutations, "idg") == [99]


def make_column_transform(**columns):
    return lambda tables: Tables(
        with_columns(tables.mutations, **columns), tables.classes
    )


def test_custom_step_output_is_cast_to_curated_schema(spark, export):
    curate(
        make_staged_tables(spark, [staged_row(1)]),
        export,
        step=make_column_transform(valeur_fonciere="valeur_fonciere * 1.1d", extra="1"),
    )
    assert column(export.read().mutations, "valeur_fonciere") == [Decimal("110.00")]
    assert (
        spark.read.parquet(export.location("mutations").path).dtypes
        == export.read().mutations.dtypes
    )


@pytest.mark.parametrize(
    "step",
    [
        make_column_transform(valeur_fonciere="9e14"),
        make_column_transform(idmutation="1.5"),
        make_column_transform(vendu="'perhaps'"),
        lambda tables: tables.map(lambda table: table.drop("voie")),
    ],
)
def test_custom_step_that_violates_schema_raises(spark, export, step):
    with pytest.raises(ConstraintError, match="custom step"):
        curate(make_staged_tables(spark, [staged_row(1)]), export, step=step)
    assert column(export.read().mutations, "idg") == [99]


@pytest.mark.parametrize(
    ("parent", "allowed", "stored"), [(1, True, [1]), (2, False, [99])]
)
def test_load_if_valid_writes_only_when_checks_pass(
    spark, export, parent, allowed, stored
):
    conformed = conform_types(
        make_staged_tables(spark, [staged_row(1)], [staged_class(parent)])
    )
    assert (
        column(
            load_if_valid(conformed, load_bundled_suite("constraints"), export),
            "load_allowed",
        )
        == [allowed] * 14
    )
    assert column(export.read().mutations, "idg") == stored


def test_merge_keeps_classes_with_their_parents_and_is_idempotent(spark, tmp_path):
    def make_class_row(idg, label, **overrides):
        return staged_class(idg, libelle=label, **overrides)

    target = Export(spark, tmp_path)
    published = [
        staged_row(1, idpar="old"),
        staged_row(2, idpar="old", idmutation=1),
        staged_row(2, idpar="other"),
    ]
    target.overwrite(
        conform_types(
            make_staged_tables(
                spark,
                published,
                [
                    make_class_row(1, "of old"),
                    make_class_row(2, "shared"),
                    make_class_row(3, "orphan"),
                ],
            )
        )
    )
    staged_tables = make_staged_tables(
        spark,
        [
            staged_row(1, idpar="stale", folder="a"),
            staged_row(1, idpar="revised", folder="b"),
            staged_row(1, idpar="too dear", folder="c", valeur_fonciere=1e13),
            staged_row(7, idpar="new", folder="b"),
            staged_row(8, idpar="new", folder="b", idmutation=7),
        ],
        [
            make_class_row(1, "of stale", folder="a"),
            make_class_row(1, "of revised", folder="b"),
            make_class_row(8, "of a copy", folder="b"),
        ]
        + [make_class_row(7, "too wide", folder="b", surface=1e10)],
    )
    for _ in range(2):
        merge_into(target, staged_tables)
        mutations, classes = target.read()
        assert_same_rows(
            mutations.join(classes, "idg", "full").select("idpar", "libelle"),
            [
                ("revised", "of revised"),
                ("new", None),
                ("other", "shared"),
                (None, "orphan"),
            ],
        )
    quarantined = read_quarantine(target)
    assert (
        column(quarantined.mutations, "idpar"),
        column(quarantined.classes, "libelle"),
    ) == (["too dear"], ["too wide"])
