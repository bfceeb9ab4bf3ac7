"""Connected components by iterative graph contraction."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from deedflow.functions.sql import aliased_columns
from deedflow.scaling.checkpoints import checkpoint, checkpoint_and_count
from deedflow.scaling.joins import join_skewed

EDGES_SETTING = "spark.deedflow.edgesPerTask"
EDGES_PER_TASK = 250_000

Batches = Iterator[pa.RecordBatch]


def connected_components(
    edges: DataFrame, edges_per_task: int | None = None
) -> DataFrame:
    """Return ``(node, component)`` for the endpoints of edges ``(a, b)``; a component's ID is its smallest node.

    Each iteration splits the edges into bounded partitions, and each task contracts its local components
    to single nodes. Nodes shared between partitions link these into a smaller graph for the next iteration.
    Edges are range-partitioned by one endpoint, so high-degree nodes span tasks and nearby IDs stay together.
    That endpoint is chosen by a different hash in each iteration, so even a long chain shrinks geometrically.
    """
    edges_per_task = edges_per_task or int(
        edges.sparkSession.conf.get(EDGES_SETTING, str(EDGES_PER_TASK))
    )
    node_type = edges.schema["a"].dataType.simpleString()
    schema = f"node {node_type}, component {node_type}"
    label_history: list[DataFrame] = []
    edges, edge_count = checkpoint_and_count(edges.select("a", "b").filter("a != b"))
    while edge_count > edges_per_task:
        owner_expr = f"if(xxhash64({len(label_history)}, a) < xxhash64({len(label_history)}, b), a, b) AS owner"
        partitioned_edges = edges.selectExpr("a", "b", owner_expr).repartitionByRange(
            math.ceil(edge_count / edges_per_task), "owner", "a", "b"
        )
        local_labels = checkpoint(
            partitioned_edges.drop("owner").mapInArrow(make_contraction_task(), schema)
        )
        min_labels = checkpoint(
            local_labels.groupBy("node").agg(*aliased_columns(home="min(component)"))
        )
        links = join_skewed(local_labels, min_labels, ["node"]).filter(
            "component != home"
        )
        edges, edge_count = checkpoint_and_count(
            links.selectExpr("home AS a", "component AS b").distinct()
        )
        label_history.append(min_labels)

    # The remaining edges fit in a single partition.
    labels = edges.coalesce(1).mapInArrow(make_contraction_task(), schema)
    for min_labels in reversed(label_history):
        propagated = join_skewed(
            min_labels, labels.withColumnRenamed("node", "home"), ["home"], "left"
        )
        labels = propagated.selectExpr("node", "coalesce(component, home) AS component")
    return labels


def make_contraction_task() -> Callable[[Batches], Batches]:
    """Return a function that labels one partition of edges ``(a, b)``, as a closure so it is pickled by value."""

    def label_partition(batches: Batches) -> Batches:
        edge_batches = list(batches)
        if not edge_batches:
            return
        endpoints = pa.chunked_array(
            [batch[column] for column in ("a", "b") for batch in edge_batches]
        )
        nodes = pc.unique(endpoints).sort()
        a, b = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch([nodes, nodes.take(root)], names=["node", "component"])

    return label_partition
