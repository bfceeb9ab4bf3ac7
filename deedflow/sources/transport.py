"""The transport interface for search requests, and a transport that replays recorded responses. See also ``live``.

A request has ``region_id``, ``tile_path``, ``attempt``, a JSON ``request_body``, a map of ``filters`` and a
``retry_delay``. Response bodies stay in the transport's archive; a crawl carries only a small *receipt* per
response, made up of its ``response_id``, ``status`` and ``action``.
"""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from deedflow.functions import replies
from deedflow.functions.sql import with_columns, aliased_columns
from deedflow.scaling.checkpoints import checkpoint_with_metrics, store
from deedflow.scaling.joins import (
    checkpoint_with_size,
    get_repeated_broadcast_limit,
    build_size_aggregate,
)
from deedflow.schemas import RESPONSES_SCHEMA
from deedflow.sources.revisions import RevisionStore

REQUEST_KEY = ["region_id", "tile_path", "attempt"]


class Transport(Protocol):
    """Interface to the search service, used by fetches and crawls."""

    # Whether the transport enforces the retry delay itself. If so, it returns ``retry`` again for a retry that is
    # not yet due, unless the batch contains no other requests.
    retries_itself: bool

    def send(self, requests: DataFrame) -> DataFrame:
        """Return each request with the ``response_id``, ``status`` and ``action`` of its response."""

    def archive(self) -> DataFrame:
        """Return all responses received so far, in ``RESPONSES_SCHEMA``."""


class RecordedTransport:
    """Replays a table of recorded responses without opening a connection.

    If a request has several responses, the lowest ``response_id`` is used; a missing response is a network failure.
    Receipts too large to broadcast with every batch are stored sorted by tile depth. A small batch then selects its
    receipts with a semi-join, and a large one uses a sort-merge join on its depth range, which bounds the data that
    passes through the driver per batch.
    """

    retries_itself = False

    def __init__(self, responses: DataFrame):
        self._responses = responses
        self._limit = get_repeated_broadcast_limit(responses.sparkSession)
        self._receipts, size_bytes = checkpoint_with_size(build_receipts(responses))
        self._is_large = size_bytes > self._limit
        if self._is_large:
            self._receipts = store(
                with_columns(
                    self._receipts, depth="length(tile_path)"
                ).sortWithinPartitions("depth")
            )

    def send(self, requests: DataFrame) -> DataFrame:
        if not self._is_large:
            return join_receipts(requests, self._receipts.hint("broadcast"))
        keys = requests.select(*REQUEST_KEY)
        keys, metrics = checkpoint_with_metrics(
            keys,
            size=build_size_aggregate(keys),
            least="min(length(tile_path))",
            most="max(length(tile_path))",
        )
        candidates = self._receipts.filter(
            f"depth BETWEEN {metrics['least'] or 0} AND {metrics['most'] or 0}"
        ).drop("depth")
        if metrics["size"] > self._limit:
            return join_receipts(requests, candidates.hint("merge"))
        return join_receipts(
            requests,
            candidates.join(keys.hint("broadcast"), REQUEST_KEY, "left_semi").hint(
                "broadcast"
            ),
        )

    def archive(self) -> DataFrame:
        return self._responses


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read stored responses from a live transport's archive or from plain Parquet."""
    return spark.read.schema(RESPONSES_SCHEMA).parquet(
        *RevisionStore(spark, path).paths("responses") or [path]
    )


def build_receipts(responses: DataFrame) -> DataFrame:
    """Build one receipt for each request that has a response. The body is read only for forbidden responses."""
    receipt_expr = f"struct(response_id, status, {replies.ACTION} AS action)"
    forbidden_df = responses.filter(replies.IS_FORBIDDEN)
    other_df = with_columns(
        responses.filter(f"NOT {replies.IS_FORBIDDEN}"), body="string(NULL)"
    )
    return (
        forbidden_df.unionByName(other_df)
        .selectExpr(*REQUEST_KEY, f"explode(array({receipt_expr})) AS receipt")
        .groupBy(*REQUEST_KEY)
        .agg(*aliased_columns(receipt="min(receipt)"))
        .select(*REQUEST_KEY, "receipt.*")
    )


def join_receipts(requests: DataFrame, receipts: DataFrame) -> DataFrame:
    """Left-join requests to their receipts. Unmatched requests get the ``drop`` action, like a network failure."""
    return with_columns(
        requests.join(receipts, REQUEST_KEY, "left"), action="coalesce(action, 'drop')"
    )
