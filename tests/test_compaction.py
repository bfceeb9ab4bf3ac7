"""Tests that compaction rewrites the staging store's files without changing its data."""

import random

import pyarrow.parquet as pq
import pytest

from deedflow.sources.compaction import Packing, TablePart, select_parts_to_compact
from deedflow.sources.revisions import Revision
from deedflow.sources.stage import COMPACTION_INTERVAL, Stage
from tests.samples import make_staged_tables, staged_class, staged_row
from tests.support import assert_same_rows, collect_rows


def load(spark, stage, ids_by_shard, classes=True):
    rows = [(idg, shard) for shard, ids in ids_by_shard.items() for idg in ids]
    tables = (
        [make_row(idg, shard=shard) for idg, shard in rows]
        for make_row in (staged_row, staged_class)[: 1 + classes]
    )
    return stage.write(
        make_staged_tables(spark, *tables).map(lambda df: df.coalesce(1))
    )


def get_input_files(df):
    return {path.removeprefix("file://") for path in df.inputFiles()}


@pytest.mark.parametrize(
    ("parts", "tolerance", "chosen"),
    [
        ([TablePart(1, 2, 150, 0, 100), TablePart(2, 1, 3, 0, 3)], 0, []),
        (
            [TablePart(1, 2, 150, 0, 100), TablePart(2, 1, 3, 0, 3), TablePart(3, 1)],
            0,
            [2, 3],
        ),
        ([TablePart(1, 2, 150, 1, 100), TablePart(2, 1, 3, 0, 3)], 0, [1, 2]),
        ([TablePart(1, 2, 150, 1, 100), TablePart(2, 1, 3, 0, 3)], 0.1, []),
        (
            [
                TablePart(1, 1, 101, 0, 101),
                TablePart(2, 4, 150, 0, 100),
                TablePart(3, 1, 50, 0, 50),
            ],
            0,
            [1, 2],
        ),
    ],
)
def test_selects_only_stale_oversized_or_fragmented_parts(parts, tolerance, chosen):
    assert [
        part.number for part in select_parts_to_compact(parts, Packing(100, tolerance))
    ] == chosen


def test_compaction_preserves_rows_skips_healthy_files_and_is_idempotent(
    spark, tmp_path, as_on_a_cluster
):
    stage = Stage(spark, tmp_path)
    config = Packing(file_rows=20)
    load(spark, stage, {"sound": range(15)})
    load(spark, stage, {"hot": [7] * 200, "reloaded": [900, 901]})
    load(spark, stage, {"reloaded": [30]}, classes=False)
    rows_before = [collect_rows(df) for df in stage.read()]
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }

    assert stage.compact(config) == 4
    for df, rows in zip(stage.read(), rows_before):
        assert_same_rows(df, rows)
        row_counts = [pq.read_metadata(path).num_rows for path in get_input_files(df)]
        assert (
            sum(row_counts) == len(rows)
            and max(row_counts) <= 20
            and len(row_counts) <= 13
        )
        assert {path.split("/")[-3] for path in get_input_files(df)} == {
            "rev-000001",
            "rev-000004",
        }
    assert stage.compact(config) is None and stage.next_idg() == 902
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtimes_before.items()
    )
    assert {path.split("/")[-2] for path in stage.obsolete()} == {
        "rev-000002",
        "rev-000003",
    }

    load(spark, stage, {"hot": [31]}, classes=False)
    for _ in range(2):
        mutations, classes = (
            Stage(spark, tmp_path).read().map(lambda df: df.filter("shard != 'sound'"))
        )
        assert_same_rows(
            mutations.select("shard", "idg", "revision"),
            [("reloaded", 30, 3), ("hot", 31, 5)],
        )
        assert classes.isEmpty()
        stage.compact(config)


def test_failed_compaction_has_no_effect_and_retry_preserves_undeclared_columns(
    spark, tmp_path, monkeypatch
):
    stage = Stage(spark, tmp_path)
    load(spark, stage, {"a": [1], "b": [2]})
    load(spark, stage, {"a": [3]})

    def fail_on_manifest_write(
        revision, name, *args, original_write=Revision.write, **kwargs
    ):
        assert name != "manifest"
        return original_write(revision, name, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(AssertionError):
        patch.setattr(Revision, "write", fail_on_manifest_write)
        stage.compact()
    for expected_file_count in (2, 1):
        mutations = (
            Stage(spark, tmp_path, extra_columns="folder string").read().mutations
        )
        assert_same_rows(
            mutations.select("shard", "idg", "folder"), [("a", 3, "f"), ("b", 2, "f")]
        )
        assert len(get_input_files(mutations)) == expected_file_count
        Stage(spark, tmp_path).compact()


def test_auto_compaction_bounds_revisions_per_read(spark, tmp_path):
    stage = Stage(spark, tmp_path, compact_every=3)
    rng = random.Random(1)
    ids_by_shard = {str(shard): [shard] for shard in range(12)}
    load(spark, stage, ids_by_shard)
    for idg in range(100, 112):
        shard = rng.choice(sorted(ids_by_shard))
        ids_by_shard[shard] = [idg]
        load(spark, stage, {shard: [idg]})
        assert (
            len(
                {
                    path.split("/")[-3]
                    for path in get_input_files(stage.read().classes)
                    | get_input_files(stage.shards())
                }
            )
            <= 3
        )
    for df in stage.read():
        assert_same_rows(
            df.select("shard", "idg"),
            [(shard, idg) for shard, (idg,) in ids_by_shard.items()],
        )


def test_default_compaction_interval_bounds_revisions_after_100_reloads(
    spark, tmp_path
):
    stage = Stage(spark, tmp_path)
    ids_by_shard = {str(shard): [shard] for shard in range(60)}
    load(spark, stage, ids_by_shard)
    for idg, shard in enumerate(
        random.Random(2).choices(sorted(ids_by_shard), k=100), 100
    ):
        ids_by_shard[shard] = [idg]
        load(spark, stage, {shard: [idg]})
    for df in Stage(spark, tmp_path).read():
        assert (
            len(
                {
                    path.split("/")[-3]
                    for path in get_input_files(df) | get_input_files(stage.shards())
                }
            )
            <= COMPACTION_INTERVAL
        )
        assert_same_rows(
            df.select("shard", "idg"),
            [(shard, idg) for shard, (idg,) in ids_by_shard.items()],
        )
