"""Rate-limited transports that send individual requests from the executors and persist responses incrementally."""

import http.client
import math
import time
import urllib.error
import urllib.parse
import urllib.request
from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedflow.functions.replies import QUOTA_EXHAUSTED, IS_THROTTLED
from deedflow.functions.sql import with_columns, aliased_columns
from deedflow.scaling.checkpoints import checkpoint, checkpoint_with_metrics, store
from deedflow.scaling.joins import (
    get_repeated_broadcast_limit,
    union_all,
    build_size_aggregate,
)
from deedflow.scaling.ordering import number_rows
from deedflow.scaling.workers import ship_package
from deedflow.schemas import RESPONSES_SCHEMA
from deedflow.sources.pacing import (
    MICROS_PER_SECOND,
    RequestHandler,
    RequestWorker,
    WorkerLimits,
    AdaptiveRateLimiter,
    now,
)
from deedflow.sources.revisions import RevisionStore
from deedflow.sources.transport import REQUEST_KEY, join_receipts, build_receipts

_LOG_SCHEMA = f"{RESPONSES_SCHEMA}, sent_at timestamp, run int"
_TILE_KEY = ["region_id", "tile_path"]
_IS_QUOTA_EXHAUSTED = f"status <=> {QUOTA_EXHAUSTED}"
_RESPONSES_PER_BATCH = 32
_CHUNKS_PER_WRITER = 16

# Takes a request body and filters, and returns the status and response text. Raises OSError if there is no response.
Sender = Callable[[str, Mapping[str, str]], tuple[int, str]]


class Quota(NamedTuple):
    """At most ``requests`` in any window of ``seconds``, across all workers."""

    requests: int
    seconds: float


@dataclass(frozen=True)
class Limits:
    """Limits on the load that a crawl puts on the service.

    ``in_flight`` includes requests waiting to be retried. Responses are committed after each chunk of ``portion``
    tiles, so an interruption loses at most one chunk. A run raises ``AllowanceSpent`` after ``allowance``
    tiles.
    """

    in_flight: int = 100
    quota: Quota | None = None
    portion: int = 10_000
    allowance: int | None = None


class AllowanceSpent(Exception):
    """Raised when a run has used its tile budget. Its responses are persisted, so another run can resume the crawl."""


class _Queue(NamedTuple):
    requests: DataFrame
    size: int


class _BaseLiveTransport(ABC):
    """Base transport that reads responses back from the archive, so reusing a result never resends requests.

    An archive holds one crawl. Pass ``resume`` to continue an interrupted one without spending quota on requests that
    are already answered. A lost task resends its requests, which is safe for a search. Keep speculative execution
    disabled to stay within the limits.

    Each task is a worker (``lane``) with an equal share of the limits, so no coordination is needed to enforce them.
    Retries never block a chunk or wave: each keeps its slot in its worker, and is sent by whichever job is running
    when it is due.
    """

    retries_itself = True
    # The request columns that a worker needs in addition to the key.
    _details: tuple[str, ...]

    def __init__(
        self, spark: SparkSession, archive_root: str, limits: Limits, resume: bool
    ):
        self._revisions = RevisionStore(spark, archive_root)
        self._limits = limits
        if self._revisions.current() and not resume:
            raise FileExistsError(
                f"{archive_root} already holds a crawl; resume it or choose a new archive"
            )
        cores = spark.sparkContext.defaultParallelism
        quota = limits.quota
        self._lanes = min(limits.in_flight, cores, quota.requests if quota else cores)
        self._lane = f"pmod(hash({', '.join(_TILE_KEY)}), {self._lanes})"
        self._spacing = (
            math.ceil(
                MICROS_PER_SECOND * quota.seconds / (quota.requests // self._lanes)
            )
            if quota
            else 0
        )
        self.control = AdaptiveRateLimiter(self._lanes)
        self._allowance = math.inf if limits.allowance is None else limits.allowance
        resume_state = self.log().selectExpr(
            "coalesce(max(run), 0) + 1", "coalesce(max(unix_micros(fetched_at)), 0)"
        )
        self._run, self._resumed_after = resume_state.first()
        self._from_earlier_runs = checkpoint(build_receipts(self.archive()))
        self._last_wave: list[int] = []
        # Retries that are not due yet, bounded by the in-flight limit.
        self._waiting: _Queue | None = None

    def send(self, requests: DataFrame) -> DataFrame:
        # Some of this wave's retries were already answered during the previous wave.
        previous_revisions, self._last_wave = self._last_wave, []
        projected = requests.select(*REQUEST_KEY, *self._details)
        pending, metrics = checkpoint_with_metrics(
            projected.join(
                self._receipts(previous_revisions), REQUEST_KEY, "left_anti"
            ),
            count="count(*)",
            size=build_size_aggregate(projected),
            retries="count_if(attempt > 1)",
            delay=f"coalesce(ceil(max(retry_delay) * {MICROS_PER_SECOND}), 0)",
        )
        if metrics["retries"]:
            # These retries were still pending when an earlier run stopped, so wait out the rest of their delay.
            time.sleep(
                max(0, self._resumed_after + metrics["delay"] - now())
                / MICROS_PER_SECOND
            )
        allowed_count = min(metrics["count"], self._allowance)
        self._allowance -= allowed_count
        for chunk in self._portions(
            _Queue(pending, metrics["count"]), allowed_count, metrics["size"]
        ):
            while chunk:
                chunk = self._run_job(chunk, metrics["delay"])
        if self._waiting and (allowed_count < metrics["count"] or not allowed_count):
            self._run_job(None, metrics["delay"])
        if allowed_count < metrics["count"]:
            raise AllowanceSpent(
                f"The allowance of {self._limits.allowance} tiles is spent; resume to go on"
            )
        return join_receipts(
            requests, self._receipts(previous_revisions + self._last_wave)
        )

    def archive(self) -> DataFrame:
        return self.log().drop("sent_at", "run")

    def log(self) -> DataFrame:
        """Return the archive with each request's ``sent_at`` and the 1-based number of the ``run`` that sent it."""
        return self._revisions.read("responses", _LOG_SCHEMA)

    def _equip(self, requests: DataFrame, size_bytes: int) -> DataFrame:
        """Enrich requests, totalling at most ``size_bytes``, with any columns a worker needs to get their responses."""
        return requests

    @abstractmethod
    def _exchange(
        self, requests: DataFrame, worker_limits: WorkerLimits, revision: int
    ) -> DataFrame:
        """Return the log rows produced by sending one job's requests."""

    def _receipts(self, revisions: list[int]) -> DataFrame:
        receipts = [
            self._from_earlier_runs,
            build_receipts(self._revisions.read("responses", _LOG_SCHEMA, revisions)),
        ]
        if self._waiting:
            receipts.append(
                self._waiting.requests.selectExpr(*REQUEST_KEY, "'retry' AS action")
            )
        return union_all(receipts)

    def _portions(
        self, pending: _Queue, allowed_count: int, size_bytes: int
    ) -> Iterator[_Queue]:
        """Yield the first ``allowed_count`` requests in chunks.

        Multiple chunks are stored as separate partitions, so that each job reads only its own. Requests are sorted
        before enrichment, while the rows are still narrow. Each chunk's files are split by worker, so that its job
        does not start with a single-task read that leaves the other cores idle.
        """
        chunk_size = self._limits.portion
        if 0 < pending.size <= min(allowed_count, chunk_size):
            yield _Queue(self._equip(pending.requests, size_bytes), pending.size)
        elif allowed_count:
            queue = number_rows(pending.requests, REQUEST_KEY, "turn").where(
                f"turn < {allowed_count}"
            )
            queue = self._equip(
                with_columns(queue, portion=f"turn DIV {chunk_size}").drop("turn"),
                size_bytes,
            )
            num_groups = math.ceil(allowed_count / (chunk_size * _CHUNKS_PER_WRITER))
            partition_id = F.expr(
                f"int(portion % {num_groups} * {self._lanes} + {self._lane})"
            )
            queue = store(
                queue.repartitionById(num_groups * self._lanes, partition_id),
                partition_by=["portion"],
            )
            for offset in range(0, allowed_count, chunk_size):
                yield _Queue(
                    queue.where(f"portion = {offset // chunk_size}").drop("portion"),
                    min(chunk_size, allowed_count - offset),
                )

    def _run_job(self, new_requests: _Queue | None, retry_delay: int) -> _Queue | None:
        """Send new requests and pending retries as far as the worker limits allow, and return the unsent new ones."""
        queues = [self._waiting] if self._waiting else []
        if new_requests:
            queues.append(
                _Queue(
                    with_columns(new_requests.requests, lane=self._lane, due="0L"),
                    new_requests.size,
                )
            )
        requests = union_all(queue.requests for queue in queues)
        worker_limits = self.control.orders(
            self._limits.in_flight // self._lanes,
            self._spacing,
            retry_delay,
            finish=not new_requests,
        )
        observation = Observation()
        metric_exprs = aliased_columns(
            settled=f"count_if(attempt > 1 OR NOT {IS_THROTTLED})",
            refused=f"count_if({_IS_QUOTA_EXHAUSTED})",
        )
        with self._revisions.begin() as revision:
            log = with_columns(
                self._exchange(requests, worker_limits, revision.number),
                run=str(self._run),
            )
            log = revision.write("responses", log.observe(observation, *metric_exprs))
        self._last_wave.append(revision.number)

        if new_requests and retry_delay:
            threshold = self.control.telling_run
            if (
                observation.get["refused"] >= threshold
                and (served_rate := _estimate_quota(log, threshold, retry_delay))
                is not None
            ):
                self.control.exhausted(served_rate)
            elif (
                observation.get["settled"] >= self.control.rate
                or observation.get["refused"]
            ):
                # The few requests left over from a chunk are too small a sample to judge the rate. A job cut short
                # by isolated 402s does count, or they would keep the crawl throttled indefinitely.
                self.control.served()
        self._waiting = None
        if observation.get["settled"] == sum(queue.size for queue in queues):
            return None
        count_exprs = {"owed": "count_if(due > 0)", "new": "count_if(due = 0)"}
        pending, counts = checkpoint_with_metrics(
            _get_pending_requests(requests, log), **count_exprs
        )
        if counts["owed"]:
            self._waiting = _Queue(pending.where("due > 0"), counts["owed"])
        return (
            _Queue(pending.where("due = 0"), counts["new"]) if counts["new"] else None
        )

    def _ask_all(
        self, requests: DataFrame, handler: RequestHandler, worker_limits: WorkerLimits
    ) -> DataFrame:
        schema = to_arrow_schema(StructType.fromDDL(_LOG_SCHEMA))
        ship_package(requests.sparkSession)

        def send_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            queued = (request for batch in batches for request in batch.to_pylist())
            for rows in batched(
                RequestWorker(handler, worker_limits).serve(queued),
                _RESPONSES_PER_BATCH,
            ):
                yield pa.RecordBatch.from_pylist(rows, schema)
            # Drain the iterator, because Spark only reuses a Python worker that has consumed all its input.
            deque(batches, maxlen=0)

        partitioned = requests.repartitionById(
            self._lanes, "lane"
        ).sortWithinPartitions(requests["due"] == 0, "due")
        return partitioned.mapInArrow(send_partition, _LOG_SCHEMA)


class LiveTransport(_BaseLiveTransport):
    """Transport that calls ``sender`` for each request and stores the responses under ``archive_root``."""

    _details = ("retry_delay", "request_body", "filters")

    def __init__(
        self,
        spark: SparkSession,
        sender: Sender,
        archive_root: str,
        limits: Limits = Limits(),
        resume: bool = False,
    ):
        super().__init__(spark, archive_root, limits, resume)
        self._sender, self._is_warm = sender, False

    def _exchange(
        self, requests: DataFrame, worker_limits: WorkerLimits, revision: int
    ) -> DataFrame:
        if not self._is_warm:
            _warm_up(requests.sparkSession, self._lanes)
            self._is_warm = True
        sender = self._sender

        def send_request(request: dict) -> dict:
            try:
                return dict(
                    zip(
                        ("status", "body"),
                        sender(request["request_body"], dict(request["filters"])),
                    )
                )
            except (OSError, http.client.HTTPException):
                return {}

        # Put the revision and partition id in the upper bits to keep ids unique across the archive.
        id_prefix = (
            f"shiftleft({revision}L, 36) + shiftleft(bigint(spark_partition_id()), 24)"
        )
        responses = self._ask_all(requests, send_request, worker_limits)
        return with_columns(
            responses,
            response_id=f"{id_prefix} + (monotonically_increasing_id() & {2**24 - 1})",
        )


class DryRunTransport(_BaseLiveTransport):
    """Replays recorded responses with live rate limiting, retries and storage, to test limits without using quota."""

    _details = ("retry_delay",)

    def __init__(
        self,
        responses: DataFrame,
        archive_root: str,
        limits: Limits = Limits(),
        resume: bool = False,
    ):
        super().__init__(responses.sparkSession, archive_root, limits, resume)
        self._responses = responses

    def _equip(self, requests: DataFrame, size_bytes: int) -> DataFrame:
        strategy = (
            "broadcast"
            if size_bytes <= get_repeated_broadcast_limit(requests.sparkSession)
            else "merge"
        )
        first_response = (
            "min(struct(response_id, status, body)) FILTER (WHERE attempt = {})".format
        )
        recorded = (
            self._responses.where("attempt IN (1, 2)")
            .join(requests.select(*_TILE_KEY).hint(strategy), _TILE_KEY, "left_semi")
            .groupBy(*_TILE_KEY)
            .agg(*aliased_columns(reply_1=first_response(1), reply_2=first_response(2)))
        )
        # Force a sort-merge join: bodies compress so well that Spark would underestimate and broadcast them.
        return requests.join(recorded.hint("merge"), _TILE_KEY, "left")

    def _exchange(
        self, requests: DataFrame, worker_limits: WorkerLimits, revision: int
    ) -> DataFrame:
        return self._ask_all(
            requests, lambda row: row[f"reply_{row['attempt']}"] or {}, worker_limits
        )


def get_retry_delays(log: DataFrame) -> DataFrame:
    """Return ``(region_id, tile_path, wait)`` per retried tile, where ``wait`` is the seconds between its attempts."""
    sent_at = "max(if(attempt = {}, unix_micros(sent_at), NULL))".format
    return (
        log.groupBy(*_TILE_KEY)
        .agg(
            *aliased_columns(
                wait=f"({sent_at(2)} - {sent_at(1)}) / {MICROS_PER_SECOND}"
            )
        )
        .where("wait IS NOT NULL")
    )


def _warm_up(spark: SparkSession, num_workers: int) -> None:
    """Warm up the Python workers and Parquet writer, so a late worker's first burst cannot overlap others' retries.

    Spark opens the first partition's output file before fetching any rows, so a cold writer delays only that worker.
    """
    ship_package(spark)
    store(
        spark.range(num_workers, numPartitions=num_workers).mapInArrow(
            _round_trip_batches, "id bigint"
        )
    )


def _round_trip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (pa.RecordBatch.from_pylist(batch.to_pylist()) for batch in batches)


def _get_pending_requests(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Return a job's unsent requests and outstanding retries. A job's log is bounded, so it is safe to broadcast."""
    last_attempt = f"max(struct(attempt, {IS_THROTTLED} AS throttled, unix_micros(fetched_at) AS moment))"
    joined = requests.join(
        log.groupBy(*_TILE_KEY)
        .agg(*aliased_columns(last=last_attempt))
        .hint("broadcast"),
        _TILE_KEY,
        "left",
    )
    return with_columns(
        joined.where("last IS NULL OR last.attempt = 1 AND last.throttled"),
        attempt="if(last IS NULL, attempt, 2)",
        due=f"coalesce(last.moment + ceil(retry_delay * {MICROS_PER_SECOND}), due)",
    ).drop("last")


def _estimate_quota(log: DataFrame, threshold: int, retry_delay: int) -> int | None:
    """Return the most requests served within ``retry_delay`` before ``threshold`` consecutive 402s in one job.

    Returns ``None`` if the job had no such streak. A rejected tile counts only once: retries cluster at the end of a
    job, so a few tiles rejected twice would form a streak even though the service accepts all the others. A job's log
    is bounded, so it is sorted in a single partition.
    """
    filtered_log = log.where(f"attempt = 1 OR NOT {_IS_QUOTA_EXHAUSTED}").coalesce(1)
    responses = filtered_log.selectExpr(
        "unix_micros(sent_at) AS moment", f"{_IS_QUOTA_EXHAUSTED} AS refused"
    )
    rolling_counts = with_columns(
        responses,
        refusals=f"count_if(refused) OVER (ORDER BY moment ROWS BETWEEN CURRENT ROW AND {threshold - 1} FOLLOWING)",
        served=f"count_if(NOT refused) OVER (ORDER BY moment RANGE BETWEEN {retry_delay} PRECEDING AND CURRENT ROW)",
    )
    return (
        rolling_counts.where(f"refusals = {threshold}")
        .selectExpr("max(served)")
        .first()[0]
    )


def http_sender(
    url: str, headers: Mapping[str, str] | None = None, timeout: float = 120.0
) -> Sender:
    """Build a sender that posts JSON to ``url`` with the filters as query parameters.

    Pass credentials in ``url`` or ``headers``, neither of which is stored or logged.
    """
    # Validate here because urllib's own error message would expose the URL.
    if not url.startswith(("http://", "https://")):
        raise ValueError("The search URL must start with http:// or https://")
    all_headers = {
        "Content-Type": "application/json",
        "Accept": "application/json",
        **(headers or {}),
    }
    separator = "&" if "?" in url else "?"

    def post(body: str, filters: Mapping[str, str]) -> tuple[int, str]:
        request_url = url + separator + urllib.parse.urlencode(filters)
        request = urllib.request.Request(
            request_url, body.encode(), all_headers, method="POST"
        )
        try:
            response = urllib.request.urlopen(request, timeout=timeout)
        except urllib.error.HTTPError as error:
            response = error
        with response:
            return response.status, response.read().decode(errors="replace")

    return post
