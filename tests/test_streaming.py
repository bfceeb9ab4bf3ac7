"""Tests for streaming restarts, replays, compaction and late data. See ``test_query_results`` for final results."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from deedflow.queries import sql_statements
from deedflow.schemas import DATASET_SCHEMAS
from deedflow.sources.dataset import read_staged
from deedflow.sources.folders import Folder
from deedflow.streaming.backfill import backfill
from deedflow.streaming.ingest import DeduplicateSales, FlattenResponses, JoinClasses
from deedflow.streaming.reports import FolderQuality, RegionProgress
from deedflow.streaming.totals import AreaTotals, FetchSessions, LatestSales
from tests.samples import (
    NOON,
    make_areas,
    make_body_with_parcels,
    make_parcel,
    make_polygon,
    make_rectangle,
    make_response,
    staged_class,
    staged_row,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    column,
    get_final_plan,
    run_sql,
)


class BatchFeeder:
    """Run a streaming job one micro-batch at a time, restarting it for each batch."""

    def __init__(self, spark, folder, job_type, *tables):
        self.spark = spark
        self.folder = folder
        self.job_type = job_type
        self.tables = tables
        for table in tables:
            (folder / table).mkdir()

    def run(self, *batches):
        for table, rows in zip(self.tables, batches):
            input_dir = self.folder / table
            pq.write_table(
                make_arrow_table(rows, table),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
        job = self.job_type(self.spark, f"{self.folder}/job")
        streams = [
            self.spark.readStream.schema(DATASET_SCHEMAS[table]).parquet(
                f"{self.folder}/{table}"
            )
            for table in self.tables
        ]
        job.writer(*streams).trigger(availableNow=True).start().awaitTermination()
        return job


@pytest.mark.parametrize("committed", [False, True])
@pytest.mark.parametrize(
    ("job_type", "measure", "expected"),
    [
        (DeduplicateSales, "idmutation", [1, 2, 3]),
        (LatestSales, "rows_seen", [1, 2, 2]),
        (FolderQuality, "rows_seen", [5]),
    ],
)
def test_batch_is_applied_exactly_once_after_failure_before_or_after_commit(
    spark, tmp_path, monkeypatch, job_type, measure, expected, committed
):
    feeder = BatchFeeder(spark, tmp_path, job_type, "staged_mutations")
    feeder.run([staged_row(1)])
    original_mark = Folder.mark

    def fail_on_commit(folder, name):
        if "delta" not in name or committed:
            original_mark(folder, name)
        if "delta" in name:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Folder, "mark", fail_on_commit)
        feeder.run([staged_row(1), staged_row(2)])
    assert (
        column(feeder.run([staged_row(2), staged_row(3)]).result(), measure) == expected
    )


@pytest.mark.parametrize(
    ("job_type", "inputs", "name"),
    [
        (LatestSales, 1, "stream_upsert_latest_sales"),
        (FolderQuality, 1, "stream_quality_checks"),
    ],
)
def test_compaction_preserves_results(
    spark, tmp_path, data_folders, job_type, inputs, name
):
    job = job_type(spark, str(tmp_path), compact_after=2)
    result = backfill(
        job, *read_staged(spark, data_folders["awkward"])[:inputs], runs=(4,)
    )
    assert job.store.current() == [3, 4]
    assert_same_rows(result, run_sql(data_folders["awkward"], sql_statements()[name]))


def test_class_join_never_compacts_revisions(spark, tmp_path, data_folders):
    job = JoinClasses(spark, str(tmp_path), compact_after=2)
    result = backfill(job, *read_staged(spark, data_folders["awkward"]), runs=(4,))
    assert job.store.current() == [1, 2, 3, 4]
    assert_same_rows(
        result,
        run_sql(
            data_folders["awkward"], sql_statements()["stream_join_staged_classes"]
        ),
    )


def test_late_row_scans_only_its_own_time_buckets(spark, tmp_path, monkeypatch):
    def fields_for_day(day):
        return {"idg": day, "staged_at": NOON + timedelta(days=day)}

    feeder = BatchFeeder(
        spark, tmp_path, JoinClasses, "staged_mutations", "staged_classes"
    )
    feeder.run(
        [staged_row(**fields_for_day(day)) for day in range(30)]
        + [staged_row(99, staged_at=NOON + timedelta(hours=3))],
        [],
    )
    reads = []
    original_arrivals_near = JoinClasses.arrivals_near

    def spy_arrivals_near(job, slots):
        arrivals = original_arrivals_near(job, slots)
        reads.append((len(arrivals.inputFiles()), column(arrivals, "idg")))
        return arrivals

    monkeypatch.setattr(JoinClasses, "arrivals_near", spy_arrivals_near)
    job = feeder.run(
        [], [staged_class(**fields_for_day(0)), staged_class(**fields_for_day(29))]
    )
    assert reads == [(2, [0, 29])]
    assert column(job.result().filter("verdict = 'matched'"), "idg") == [0, 29]


def test_join_state_is_not_duplicated_after_failure_before_commit(
    spark, tmp_path, monkeypatch
):
    feeder = BatchFeeder(
        spark, tmp_path, JoinClasses, "staged_mutations", "staged_classes"
    )
    original_remember = JoinClasses._remember

    def fail_after_state_write(*args):
        original_remember(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(JoinClasses, "_remember", fail_after_state_write)
        feeder.run([staged_row(1)], [])
    assert column(feeder.run([], [staged_class(1)]).result(), "verdict") == ["matched"]


@pytest.mark.parametrize(
    ("job_type", "table", "row"),
    [
        (FolderQuality, "staged_mutations", staged_row(1)),
        (RegionProgress, "responses", make_response(1, "", path="01")),
    ],
)
def test_report_does_not_read_output_of_previous_batches(
    spark, tmp_path, job_type, table, row
):
    feeder = BatchFeeder(spark, tmp_path, job_type, table)
    feeder.run([row])
    for part_file in (tmp_path / "job").rglob("part-*.parquet"):
        part_file.write_text("unreadable")
    assert feeder.run([row]).store.current() == [1, 2]


def test_late_parent_tile_supersedes_its_descendants(spark, tmp_path):
    feeder = BatchFeeder(spark, tmp_path, RegionProgress, "responses")
    for paths in (
        ["000", "001", "10"],
        ["00", "000"],
        ["0", "01", "0011"],
        ["11", "010"],
    ):
        job = feeder.run([make_response(1, "", path=path) for path in paths])
    expected = [
        (1, 3, 0.5, False),
        (2, 2, 0.5, False),
        (3, 2, 0.75, False),
        (4, 3, 1.0, True),
    ]
    assert_same_rows(
        job.changes().select("revision", "tiles_served", "coverage", "is_complete"),
        expected,
    )


def test_skew_join_splits_hot_cell_within_batch(
    spark, tmp_path, monkeypatch, as_on_a_cluster, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    plans, original_add = [], AreaTotals._add

    def spy_add(job, increments, revision):
        plans.append(get_final_plan(increments))
        original_add(job, increments, revision)

    monkeypatch.setattr(AreaTotals, "_add", spy_add)
    points = spark.range(4000, numPartitions=8).selectExpr(
        "0.5d + id / 1e9 AS x",
        "0.5d AS y",
        "DATE '2020-01-01' AS datemut",
        "cast(id AS decimal(15, 2)) AS valeurfonc",
    )
    job = AreaTotals(
        spark,
        str(tmp_path),
        make_areas(spark, make_polygon(make_rectangle(0, 0, 1, 1))),
    )
    assert column(backfill(job, points, runs=(1,)), "sales") == [4000]
    assert "skew=true" in plans[0]


def test_flattened_ids_stay_unique_across_batches(spark, tmp_path):
    feeder = BatchFeeder(spark, tmp_path, FlattenResponses, "responses")
    feeder.run(
        [
            make_response(
                5, make_body_with_parcels(make_parcel("A", 2), make_parcel("B"))
            )
        ]
    )
    feeder.run([make_response(3, "<html>")])
    job = feeder.run([make_response(1, make_body_with_parcels(make_parcel("C", 3)))])
    mutations, classes = job.tables()
    assert_same_rows(mutations.select("idg", "idpar"), [(0, "A"), (1, "B"), (2, "C")])
    assert_same_rows(classes.select("idg", "surface"), [(0, 2.0), (2, 3.0)])
    assert column(job.store.read("rejects"), "response_id") == [3]


def test_late_response_merges_two_sessions(spark, tmp_path):
    def make_response_at(minutes):
        return make_response(
            minutes, None, fetched_at=NOON + timedelta(minutes=minutes)
        )

    feeder = BatchFeeder(spark, tmp_path, FetchSessions, "responses")
    assert column(
        feeder.run(
            [make_response_at(0), make_response_at(10), make_response_at(50_000)]
        ).result(),
        "replies",
    ) == [1, 1, 1]
    assert column(feeder.run([make_response_at(5)]).result(), "replies") == [1, 3]


def test_class_is_unmatched_until_parent_arrives(spark, tmp_path):
    feeder = BatchFeeder(
        spark, tmp_path, JoinClasses, "staged_mutations", "staged_classes"
    )
    classes = [
        staged_class(1, staged_at=NOON + timedelta(minutes=delay)) for delay in (60, 61)
    ]
    assert column(feeder.run([], classes).result(), "verdict") == [
        "no_parent",
        "no_parent",
    ]
    assert column(feeder.run([staged_row(1), staged_row(2)]).result(), "verdict") == [
        "matched",
        "no_class",
        "no_parent",
    ]


def test_progress_is_emitted_on_change_and_completes_only_after_last_tile(
    spark, tmp_path
):
    feeder = BatchFeeder(spark, tmp_path, RegionProgress, "responses")
    deep_tile_responses = [
        make_response(depth, "", region="deep", path="1" * depth + "0")
        for depth in range(70)
    ]
    feeder.run([*deep_tile_responses, make_response(100, "", region="done")])
    job = feeder.run([make_response(101, "", region="deep", path="1" * 70)])
    assert_same_rows(
        job.changes().select("revision", "region_id", "tiles_served", "is_complete"),
        [(1, "deep", 70, False), (1, "done", 1, True), (2, "deep", 71, True)],
    )
