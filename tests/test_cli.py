"""End-to-end tests for the CLI commands and their exit codes."""

import pyarrow.parquet as pq
import pytest

from deedflow import cli
from deedflow.schemas import (
    CURATED_CLASSES_SCHEMA,
    CURATED_MUTATIONS_SCHEMA,
    STAGED_MUTATIONS_SCHEMA,
)
from tests.samples import (
    make_body_with_parcels,
    make_boundary,
    make_parcel,
    make_polygon,
    make_rectangle,
    make_response,
    staged_row,
)
from tests.support import make_arrow_table


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a temp directory containing boundaries and recorded responses."""
    (tmp_path / "boundaries").mkdir()
    (tmp_path / "boundaries" / "r").write_text(
        make_boundary(make_polygon(make_rectangle(0, 0, 1, 1)))
    )
    responses = [
        make_response(
            1, make_body_with_parcels(make_parcel("A", 2), make_parcel("A", 2))
        )
    ]
    pq.write_table(
        make_arrow_table(responses, "responses"), tmp_path / "responses.parquet"
    )
    return lambda command, *extra_args: cli.main(
        [*(arg.replace("@", str(tmp_path)) for arg in command.split()), *extra_args]
    )


def test_refresh_publishes_views(spark, run):
    assert (
        run(
            "refresh --boundaries @/boundaries --replies @/responses.parquet --output @/out --drop-refetched"
        )
        == 0
    )
    assert spark.table("mutations").count() == 1


def test_permanent_views_reflect_latest_export_across_sessions(spark, run):
    spark.sql("CREATE DATABASE IF NOT EXISTS land")
    command = "refresh --boundaries @/boundaries --replies @/responses.parquet --output @/out --database land"
    for extra_args, expected_count in [([], 2), (["--drop-refetched"], 1)]:
        assert run(command, *extra_args) == 0
        assert spark.newSession().table("land.mutations").count() == expected_count


def test_pipeline_steps_run_individually(run, tmp_path, capsys):
    assert run("fetch --boundaries @/boundaries --replies @/responses.parquet") == 0
    assert (
        run(
            "extract --boundaries @/boundaries --replies @/responses.parquet --stage @/stage"
        )
        == 0
    )
    assert run("resume --replies @/responses.parquet --stage @/stage") == 0
    assert run("curate --stage @/stage --export @/export") == 0
    assert (
        run(
            "publish --export @/export --sql",
            "SELECT concat(count(*), ' parcels') FROM mutations",
        )
        == 0
    )
    assert "2 parcels" in capsys.readouterr().out

    (tmp_path / "suite.toml").write_text('mutations.idpar = ["unique"]')
    assert run("publish --export @/export --suite @/suite.toml") == cli.CHECKS_FAILED


def test_publish_registers_standalone_parquet_files_in_catalog(spark, run, tmp_path):
    pq.write_table(
        make_arrow_table([staged_row(1, valeur_fonciere=9)], CURATED_MUTATIONS_SCHEMA),
        tmp_path / "mutations_1.parquet",
    )
    pq.write_table(
        make_arrow_table([], CURATED_CLASSES_SCHEMA), tmp_path / "classes.parquet"
    )
    assert run("publish --export @ --database loose") == 0
    assert spark.table("loose.mutations").count() == 1


def test_repair_restages_data_missing_from_extract(run, tmp_path, capsys):
    pq.write_table(make_arrow_table([], "responses"), tmp_path / "none.parquet")
    assert (
        run(
            "extract --boundaries @/boundaries --replies @/none.parquet --stage @/stage"
        )
        == 0
    )
    response_args = "--earlier-replies @/none.parquet --replies @/responses.parquet"
    assert run(f"repair --boundaries @/boundaries {response_args} --stage @/stage") == 0
    assert "restaged" in capsys.readouterr().out


def test_recrawl_compact_and_backfill_update_export(spark, run, tmp_path, capsys):
    pq.write_table(
        make_arrow_table(
            [make_response(1, make_body_with_parcels(make_parcel("B", 3)))], "responses"
        ),
        tmp_path / "later.parquet",
    )
    assert (
        run(
            "extract --boundaries @/boundaries --replies @/responses.parquet --stage @/stage"
        )
        == 0
    )
    assert run("curate --stage @/stage --export @/export --by-year") == 0
    assert (
        run(
            "recrawl --boundaries @/boundaries --replies @/later.parquet --stage @/stage"
        )
        == 0
    )
    assert run("compact --stage @/stage") == 0
    assert "rev-000001/mutations" in capsys.readouterr().out
    assert (
        run(
            "backfill --stage @/stage --export @/export --start 2021-01-01 --end 2021-01-01"
        )
        == cli.STEP_FAILED
    )
    assert (
        run(
            "backfill --stage @/stage --export @/export --start 2021-01-01 --end 2021-06-01"
        )
        == 0
    )
    assert pq.read_table(tmp_path / "export/mutations.parquet/sale_year=2021")[
        "idpar"
    ].to_pylist() == ["B"]


def test_recover_and_consolidate_handle_valid_and_corrupt_folders(
    spark, run, tmp_path, capsys
):
    for name in ("sound", "damaged"):
        folder = tmp_path / "folders" / name
        folder.mkdir(parents=True)
        pq.write_table(
            make_arrow_table([staged_row(1)], STAGED_MUTATIONS_SCHEMA),
            folder / "mutations_a.parquet",
        )
        pq.write_table(
            make_arrow_table([], CURATED_CLASSES_SCHEMA), folder / "classes_a.parquet"
        )
    (folder / "classes_a.parquet").write_bytes(b"")
    assert (
        run("recover --folders @/folders --output @/audit --stage @/stage")
        == cli.CHECKS_FAILED
    )
    assert "damaged/classes_a.parquet|zero_bytes" in capsys.readouterr().out
    assert run("curate --stage @/stage --export @/export") == 0
    assert (
        run("consolidate --files @/folders/damaged --export @/export")
        == cli.STEP_FAILED
    )
    assert run("consolidate --files @/folders/sound --export @/export") == 0
    assert spark.table("mutations").count() == 1


def test_missing_input_fails_step(run):
    assert run("curate --stage @/nowhere --export @/export") == cli.STEP_FAILED


def test_invalid_endpoint_is_rejected_without_leaking_api_key(run, tmp_path, capsys):
    # The URL and API key are dummy values.
    (tmp_path / "search.url").write_text("search.example/made-up-key/sales")
    with pytest.raises(SystemExit):
        run(
            "fetch --boundaries @/boundaries --replies @/archive --endpoint-file @/search.url"
        )
    stderr = capsys.readouterr().err
    assert "https://" in stderr and "made-up-key" not in stderr


def test_queries_are_listed_with_descriptions(capsys):
    assert cli.main(["queries"]) == 0
    assert "sale_totals: One row per sale" in capsys.readouterr().out


def test_query_result_is_written_as_parquet(run, tmp_path):
    assert run("query classify_responses --data @ --output @/result") == 0
    assert pq.read_table(tmp_path / "result")["action"].to_pylist() == ["ok"]
