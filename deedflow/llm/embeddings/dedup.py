"""Cluster near-duplicate embeddings by cosine similarity."""

from pyspark.sql import DataFrame

from deedflow.functions.sql import with_columns, aliased_columns
from deedflow.llm.embeddings.index import SearchConfig, count_links
from deedflow.llm.embeddings.vectors import IS_FINITE
from deedflow.scaling.checkpoints import checkpoint, store_with_metrics
from deedflow.scaling.components import connected_components
from deedflow.scaling.joins import join_skewed, materialize_lookup, union_all

MIN_COSINE = 0.9

_IS_FINITE_NONZERO = f"{IS_FINITE} AND coalesce(array_max(embedding) > 0 OR array_min(embedding) < 0, false)"
# 128-bit hash of the vector, used as the join key for results because ids may be null or duplicated.
_VECTOR_KEY = {
    "key_high": "xxhash64(0, embedding)",
    "key_low": "xxhash64(1, embedding)",
}


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = MIN_COSINE,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id)`` for each ``(vec_id, embedding)`` row. Other columns are ignored.

    Two rows are linked if they collide in the lattice index and their double-precision cosine similarity is at least
    ``threshold``. Identical vectors, including duplicate rows, are always linked and are indexed only once. ``n_links``
    is the number of other directly linked rows. ``component_id`` is the smallest ``vec_id`` in the connected component,
    and is null only if all its ids are null. Vectors that are null, empty or zero, or contain a null or non-finite
    element, have no links. Shorter vectors are zero-padded. Empty input returns no rows.
    """
    if not 0 < threshold < 1 or not 0 < search.recall <= 1:
        raise ValueError("The threshold and the recall must lie between 0 and 1.")
    input_df = embeddings.select("vec_id", "embedding")
    deduplicated = (
        input_df.filter(_IS_FINITE_NONZERO)
        .groupBy("embedding")
        .agg(*aliased_columns(copies="count(*)", least="min(vec_id)"))
    )
    vectors, metrics = store_with_metrics(
        with_columns(deduplicated, node="monotonically_increasing_id()", **_VECTOR_KEY),
        free_shuffles=True,
        count="count(*)",
        width="coalesce(max(size(embedding)), 0)",
    )
    links = count_links(vectors, metrics["count"], metrics["width"], threshold, search)
    groups = materialize_lookup(_duplicate_groups(vectors.drop("embedding"), links))
    return join_skewed(
        input_df.select("vec_id", *aliased_columns(**_VECTOR_KEY)),
        groups,
        list(_VECTOR_KEY),
        "left",
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(leader, vec_id) AS component_id",
    )


def _duplicate_groups(vectors: DataFrame, links: DataFrame) -> DataFrame:
    """Return the key, ``n_links`` and ``leader`` of each distinct vector that has a link or an exact duplicate."""
    components = connected_components(links.selectExpr("node AS a", "partner AS b"))
    node_stats = (
        union_all([links, components])
        .groupBy("node")
        .agg(*aliased_columns(links="sum(links)", component="min(component)"))
    )
    linked = vectors.join(node_stats, "node", "left").filter("copies > 1 OR links > 0")
    linked = checkpoint(
        with_columns(
            linked,
            component="coalesce(component, node)",
            n_links="copies - 1 + nvl(links, 0)",
        )
    )
    leaders = linked.groupBy("component").agg(*aliased_columns(leader="min(least)"))
    return join_skewed(linked, leaders, ["component"]).select(
        *_VECTOR_KEY, "n_links", "leader"
    )
