"""Request rate limiting, both within the workers of one Spark job and across jobs.

An isolated 402 or 501 delays only its own tile, by one retry delay. Only consecutive 402s indicate that the quota is
exhausted. The workers then stop sending new requests, so that the quota can recover before their retries, and the crawl
continues at half the rate that was served. That rate rises by a fixed step after every successful job that uses it, and
the limit is removed once it exceeds the previous ceiling. This is additive increase, multiplicative decrease (Chiu and
Jain, "Analysis of the Increase and Decrease Algorithms for Congestion Avoidance in Computer Networks", 1989). Only
rejected first attempts halve the rate, so a tile that is rejected again does not count twice.

Timestamps are microseconds since the Unix epoch, and rates are requests per retry delay.
"""

import math
import time
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from dataclasses import dataclass

from deedflow.functions.replies import QUOTA_EXHAUSTED, THROTTLED_STATUSES

MICROS_PER_SECOND = 1_000_000

# Takes a request as a dict and returns the columns of its response.
RequestHandler = Callable[[dict], dict]

_MAX_REJECTIONS_AT_FULL_RATE = 5
_MAX_REJECTIONS_WHEN_THROTTLED = 3
_MIN_WORKER_RATE = 2
_DELAYS_PER_THROTTLED_JOB = 2
# Waiting this long for a retry is cheaper than deferring it to another Spark job.
_SHORT_WAIT = MICROS_PER_SECOND // 2


@dataclass(frozen=True)
class WorkerLimits:
    """Per-worker limits for one job.

    ``slots`` caps the requests in flight or awaiting retry, and ``spacing`` is the minimum interval between requests.
    A worker starts at most ``budget`` new tiles, and none after ``patience`` consecutive 402s. Unless ``finish`` is
    set, it exits when only pending retries remain, and those carry over to the next job.
    """

    slots: int
    spacing: int = 0
    budget: float = math.inf
    patience: float = math.inf
    finish: bool = False


class AdaptiveRateLimiter:
    """Tracks a crawl's rate limit across all workers. The rate is unlimited until the service's quota is exhausted."""

    def __init__(self, lanes: int):
        self._lanes = lanes
        self.rate = self._ceiling = math.inf

    @property
    def is_slowed(self) -> bool:
        """Whether an adaptive rate limit is in effect."""
        return self.rate < math.inf

    @property
    def telling_run(self) -> int:
        """The number of consecutive 402s, across all workers, that indicates an exhausted quota."""
        return (
            min(_MAX_REJECTIONS_WHEN_THROTTLED, self._lanes)
            if self.is_slowed
            else _MAX_REJECTIONS_AT_FULL_RATE
        )

    def orders(
        self, slots: int, spacing: int, retry_delay: int, finish: bool
    ) -> WorkerLimits:
        """Return the worker limits for the next job.

        A throttled job stops at the first 402, and is kept short so that the rate can be raised again quickly.
        """
        if not self.is_slowed:
            return WorkerLimits(
                slots,
                spacing,
                patience=_MAX_REJECTIONS_AT_FULL_RATE if retry_delay else math.inf,
                finish=finish,
            )
        worker_rate = self.rate / self._lanes
        return WorkerLimits(
            slots,
            max(spacing, math.ceil(retry_delay / worker_rate)),
            worker_rate * _DELAYS_PER_THROTTLED_JOB,
            1,
            finish,
        )

    def exhausted(self, served_rate: int) -> None:
        """Halve the current rate or, if unthrottled, the ``served_rate`` observed just before the rejections."""
        self._ceiling = max(
            self.rate if self.is_slowed else served_rate, _MIN_WORKER_RATE * self._lanes
        )
        self.rate = self._ceiling / 2

    def served(self) -> None:
        """Raise the rate by a quarter of the ceiling, or remove the limit if the rate already exceeds the ceiling."""
        self.rate = (
            math.inf if self.rate > self._ceiling else self.rate + self._ceiling / 4
        )


class RequestWorker:
    """Sends one task's share of a job's requests. A single loop schedules them, and threads only wait for responses."""

    def __init__(self, handler: RequestHandler, limits: WorkerLimits):
        self._ask, self._orders = handler, limits
        self._budget, self._refusals = limits.budget, 0
        self._flying: set[Future] = set()
        self._waiting: deque[dict] = deque()
        # Apply the minimum interval to the first request too, so the rate limit holds across jobs and runs.
        self._last_sent = now()
        # Once the quota is exhausted, retries ramp up slowly to avoid exhausting it again.
        self._retry_rate, self._delay = math.inf, 0
        # A rejected retry loses its tile, so cap the retry rate at half the rate this worker was recently served.
        self._retry_ceiling = math.inf
        self._served_at: list[int] = []

    def serve(self, requests: Iterator[dict]) -> Iterator[dict]:
        """Send requests and yield a log row for each. Retries must come first, sorted by their ``due`` time."""
        next_request = next(requests, None)
        while next_request and next_request["due"]:
            self._waiting.append(next_request)
            next_request = next(requests, None)
        with ThreadPoolExecutor(self._orders.slots) as pool:
            while (
                (can_start := next_request and self._budget > 0)
                or self._flying
                or self._stays_for_retries()
            ):
                current_time, retry_at = now(), (
                    self._waiting[0]["due"] if self._waiting else math.inf
                )
                has_capacity = (
                    len(self._flying) + len(self._waiting) < self._orders.slots
                )
                ready_at = max(
                    current_time if can_start and has_capacity else retry_at,
                    self._earliest(),
                )
                if ready_at > current_time:
                    yield from self._replies_within(ready_at - current_time)
                    continue
                if retry_at <= current_time:
                    request = self._waiting.popleft()
                else:
                    request, next_request, self._budget = (
                        next_request,
                        next(requests, None),
                        self._budget - 1,
                    )
                self._last_sent = now()
                self._flying.add(pool.submit(self._exchange, request, self._last_sent))
                yield from self._replies_within(0)

    def _earliest(self) -> float:
        if len(self._flying) == self._orders.slots:
            return math.inf
        return self._last_sent + max(
            self._orders.spacing, self._delay / self._retry_rate
        )

    def _stays_for_retries(self) -> bool:
        must_finish = self._orders.finish or self._retry_rate < math.inf
        return bool(self._waiting) and (
            must_finish or self._waiting[0]["due"] <= now() + _SHORT_WAIT
        )

    def _exchange(self, request: dict, sent_at: int) -> tuple[dict, dict]:
        return request, self._ask(request) | {"sent_at": sent_at, "fetched_at": now()}

    def _replies_within(self, timeout: float) -> Iterator[dict]:
        """Wait up to ``timeout`` microseconds for a response, then update the retry state and yield completed rows."""
        if not self._flying:
            time.sleep(timeout / MICROS_PER_SECOND)
            return
        done, self._flying = wait(
            self._flying,
            timeout / MICROS_PER_SECOND if timeout < math.inf else None,
            FIRST_COMPLETED,
        )
        for request, response in sorted(
            (future.result() for future in done), key=lambda pair: pair[1]["fetched_at"]
        ):
            status, self._delay = response.get("status"), math.ceil(
                request["retry_delay"] * MICROS_PER_SECOND
            )
            if status in THROTTLED_STATUSES and request["attempt"] == 1:
                self._waiting.append(
                    request
                    | {"attempt": 2, "due": response["fetched_at"] + self._delay}
                )
            self._refusals = self._refusals + 1 if status == QUOTA_EXHAUSTED else 0
            if self._refusals >= self._orders.patience:
                self._budget, self._retry_rate = 0, _MIN_WORKER_RATE
                served_rate = sum(
                    sent_at >= response["sent_at"] - self._delay
                    for sent_at in self._served_at
                )
                self._retry_ceiling = max(served_rate / 2, _MIN_WORKER_RATE)
            elif not self._refusals:
                self._served_at.append(response["sent_at"])
                self._retry_rate = min(self._retry_rate + 0.5, self._retry_ceiling)
            yield request | response


def now() -> int:
    """Return the current time in microseconds since the Unix epoch."""
    return time.time_ns() // 1000
