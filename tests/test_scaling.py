"""Tests for the scaling utilities, using skewed inputs where one key holds a third of the rows."""

import random
import tempfile
from collections import defaultdict
from decimal import Decimal
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import TaskContext

from deedflow.scaling.checkpoints import create_scratch_dir, get_checkpoint_dir
from deedflow.scaling.components import connected_components
from deedflow.scaling.joins import (
    join_sparse,
    join_skewed,
    materialize_lookup,
    bloom_prefilter,
)
from deedflow.scaling.ordering import (
    add_position_and_lead,
    number_grouped_rows,
    number_materialized_rows,
    number_rows,
    materialize_row_positions,
)
from deedflow.scaling.quantiles import compute_exact_quantiles
from tests.brute_force import jobs
from tests.support import assert_same_rows, get_final_plan, make_df, count_shuffled_rows


def make_skewed_keys(rng, count):
    return [rng.choice(["hot", None, f"key{rng.randrange(40)}"]) for _ in range(count)]


def test_scratch_dirs_are_created_under_checkpoint_dir(spark):
    first = create_scratch_dir(spark, "test")
    second = create_scratch_dir(spark, "test")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_local_session_defaults_to_temporary_checkpoint_dir(
    spark, tmp_path, monkeypatch
):
    configured_dirs = []
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=configured_dirs.append,
    )
    checkpoint_dir = get_checkpoint_dir(
        SimpleNamespace(sparkContext=context, conf={}, _jvm=spark._jvm, _jsc=spark._jsc)
    )
    assert (
        configured_dirs
        == [checkpoint_dir]
        == [f"file:{path}" for path in tmp_path.iterdir()]
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_hot_key_is_split_when_joined_to_its_own_aggregate(
    spark, as_on_a_cluster, configure
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS load"
    )
    assert "skew=true" in get_final_plan(
        join_skewed(df, df.groupBy("key").count(), ["key"])
    )


@pytest.mark.parametrize(
    ("limit", "strategy"), [(100_000, "BroadcastHashJoin"), (10_000, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_below_threshold(
    spark, configure, limit, strategy
):
    configure({"spark.deedflow.broadcastBytes": str(limit)})
    lookup_df = materialize_lookup(
        spark.range(10).selectExpr("id", "repeat('x', 5000) AS text")
    )
    assert strategy in get_final_plan(join_skewed(spark.range(100), lookup_df, ["id"]))


def test_lookup_table_size_includes_nested_columns(spark, configure):
    configure({"spark.deedflow.broadcastBytes": "10000"})
    lookup_df = materialize_lookup(
        spark.range(2).selectExpr(
            "id", "array_repeat(struct(binary(repeat('x', 500))), 20) AS parts"
        )
    )
    assert "SortMergeJoin" in get_final_plan(
        join_skewed(spark.range(100), lookup_df, ["id"])
    )


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = bloom_prefilter(
        spark.range(200_000), spark.range(0, 2_000_000, 4), "id"
    )
    matches, false_positives = filtered_df.selectExpr(
        "count_if(id % 4 = 0)", "count_if(id % 4 != 0)"
    ).first()
    assert matches == 50_000 and false_positives < 50


@pytest.mark.parametrize("partitions", [1, 5])
def test_row_numbers_are_consecutive_regardless_of_partitioning(
    spark, as_on_a_cluster, partitions
):
    rows = [
        (key or "", index)
        for index, key in enumerate(make_skewed_keys(random.Random(1), 500))
    ]
    numbered_df = number_rows(
        make_df(spark, rows, "key string, place int").repartition(partitions),
        ["key", "place"],
        "n",
        2**40,
    )
    assert_same_rows(
        numbered_df,
        [(*row, number) for number, row in enumerate(sorted(rows), start=2**40)],
    )


def test_row_numbers_are_stable_across_task_retries(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})

    def fail_on_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield batch

    df = spark.range(200, numPartitions=4).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    assert_same_rows(
        number_materialized_rows(materialize_row_positions(df), "n", start=7),
        [(key, key + 7) for key in range(200)],
    )


def test_position_and_lead_span_partition_boundaries(spark, as_on_a_cluster, configure):
    configure({"spark.sql.shuffle.partitions": "23"})
    rows = [
        (key, index)
        for index, key in enumerate(make_skewed_keys(random.Random(2), 400))
    ]
    indices_by_key = defaultdict(list)
    for key, index in rows:
        indices_by_key[key].append(index)
    expected = [
        (key, index, position, next_index)
        for key, indices in indices_by_key.items()
        for position, (index, next_index) in enumerate(
            pairwise([*indices, None]), start=1
        )
    ]
    result_df = add_position_and_lead(
        make_df(spark, rows, "key string, place int"), "key", ["place"], ["place"]
    )
    assert_same_rows(
        result_df.selectExpr("key", "place", "position", "next.place AS following"),
        expected,
    )


def test_exact_quantiles_match_numpy(spark, as_on_a_cluster):
    rng = random.Random(3)
    rows = [
        (
            key,
            rng.choice(
                [None, 0.0, 1000.0, rng.uniform(1000, 1001), rng.uniform(-1e12, 1e12)]
            ),
        )
        for key in make_skewed_keys(rng, 900)
    ] + [("single", 4.0), ("valueless", None)]
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    probabilities = {"least": 0, "low": 0.125, "middle": 0.5, "greatest": 1}
    expected = [
        (
            key,
            len(values),
            max(values),
            *np.quantile(values, list(probabilities.values())).tolist(),
        )
        for key, values in groups.items()
    ]
    df = make_df(spark, rows, "key string, value double")
    result_df = compute_exact_quantiles(
        df, ["key"], "value", probabilities, totals={"top": ("max", "value")}
    )
    assert_same_rows(result_df.select("key", "size", "top", *probabilities), expected)


def test_decimal_median_is_exact(spark):
    df = make_df(
        spark,
        [(1, Decimal("9999999999999.98")), (1, Decimal("9999999999999.99"))],
        "key int, price decimal(15,2)",
    )
    assert compute_exact_quantiles(df, ["key"], "price", {"median": 0.5}).first()[
        "median"
    ] == Decimal("9999999999999.985")


def make_graphs():
    rng = random.Random(4)
    return {
        "shuffled chain": list(pairwise(rng.sample(range(1500), 1500))),
        "interleaved chains": [(node, node + 7) for node in range(1500)],
        "hub and dust": [(700, node) for node in range(500)]
        + [tuple(rng.sample(range(3000), 2)) for _ in range(900)],
        "clique with copies": [(a, b) for a in range(35) for b in range(35) if a != b],
    }


@pytest.mark.parametrize("shape", make_graphs())
def test_connected_components_with_bounded_edges_per_task(spark, shape):
    edges = make_graphs()[shape]
    labels_df = connected_components(
        make_df(spark, edges, "a bigint, b bigint"), edges_per_task=100
    )
    assert_same_rows(labels_df, list(jobs.components(edges).items()))


@pytest.mark.parametrize("how", ["left", "left_anti", "left_semi"])
def test_sparse_join_shuffle_scales_with_right_side_without_broadcast(
    spark, as_on_a_cluster, how
):
    left_df = spark.range(5000).selectExpr(
        "nullif(id DIV 2, 7) AS key", "repeat('text', 5) AS text"
    )
    right_df = (
        spark.range(0, 2800, 7)
        .selectExpr("nullif(id, 7) AS key", "id AS note")
        .filter("note < 350")
    )
    joined_df = join_sparse(left_df, right_df, "key", how)
    assert count_shuffled_rows(joined_df) == 100 + 50 * (1 if how == "left" else 2)
    assert_same_rows(
        joined_df, join_skewed(left_df, right_df, ["key"], how).toArrow().to_pylist()
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_grouped_row_numbers_match_with_and_without_broadcast(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_on_a_cluster")
    rows = [
        (key**5, index)
        for key in range(-40, 40)
        for index in range(300 if key == 3 else key % 4)
    ]
    numbered_df = number_grouped_rows(
        make_df(spark, rows, "key long, place int").repartition(5),
        "key",
        "place",
        "n",
        2**40,
    )
    assert_same_rows(
        numbered_df, [(*row, number) for number, row in enumerate(rows, 2**40)]
    )
