"""Tests for rate limiting and retries when a live crawl is throttled. All services are test stubs."""

import json
import math
import time
from collections import Counter
from itertools import pairwise

import pytest

from deedflow.operators import search
from deedflow.plans.extract import audit_stage, extract
from deedflow.plans.recrawl import recrawl
from deedflow.sources.live import (
    Limits,
    LiveTransport,
    Quota,
    DryRunTransport,
    get_retry_delays,
)
from deedflow.sources.pacing import (
    MICROS_PER_SECOND,
    RequestWorker,
    AdaptiveRateLimiter,
)
from deedflow.sources.stage import Stage
from deedflow.sources.transport import RecordedTransport
from tests.samples import (
    TOO_LARGE_BODY,
    make_body,
    make_boundary,
    make_disposition,
    make_parcel,
    make_polygon,
    make_rectangle,
    make_response,
    make_sale,
)
from tests.support import (
    assert_same_rows,
    column,
    get_final_plan,
    make_df,
    collect_rows,
)
from tests.test_search import (
    TILES_SCHEMA,
    make_numbered_tiles,
    make_rate_limited_sender,
)


def serve(get_status, num_tiles, retry_delay, slots=4, finish=True):
    """Run a single worker with no initial rate limit and return its request log."""
    worker_config = AdaptiveRateLimiter(1).orders(
        slots, 0, int(retry_delay * MICROS_PER_SECOND), finish
    )
    requests = (
        {"tile": tile, "attempt": 1, "due": 0, "retry_delay": retry_delay}
        for tile in range(num_tiles)
    )
    return list(
        RequestWorker(
            lambda request: {"status": get_status(request)}, worker_config
        ).serve(requests)
    )


def test_transient_402_is_retried_after_one_delay_without_blocking_other_requests():
    *first_attempts, retry = serve(
        lambda request: 402 if (request["tile"], request["attempt"]) == (0, 1) else 200,
        600,
        1,
    )
    start = min(row["sent_at"] for row in first_attempts)
    assert len(first_attempts) == 600 and retry["attempt"] == 2
    assert MICROS_PER_SECOND <= retry["sent_at"] - start < 2 * MICROS_PER_SECOND


def test_consecutive_402s_pause_new_tiles_until_retries_complete():
    log = serve(
        lambda request: (
            402 if request["tile"] >= 20 and request["attempt"] == 1 else 200
        ),
        100,
        0.1,
        slots=12,
    )
    attempt_counts = Counter(row["attempt"] for row in log)
    assert 25 <= attempt_counts[1] <= 32 and attempt_counts[2] == attempt_counts[1] - 20


@pytest.mark.parametrize(("served", "rate"), [(0, 2), (5, 2.5)])
def test_retry_rate_after_consecutive_402s_is_capped_by_observed_throughput(
    served, rate
):
    log = serve(
        lambda request: (
            402 if request["tile"] >= served and request["attempt"] == 1 else 200
        ),
        30,
        0.5,
        12,
    )
    retry_times = sorted(row["sent_at"] for row in log if row["attempt"] == 2)
    assert len(retry_times) >= 5
    assert (
        min(later - earlier for earlier, later in pairwise(retry_times))
        >= 0.5 * MICROS_PER_SECOND / rate
    )


def test_rate_limit_is_halved_then_increased_additively_then_removed():
    limiter, rates = AdaptiveRateLimiter(lanes=4), []
    for served_count in [800, None, 1, None, None, None, None, None]:
        limiter.served() if served_count is None else limiter.exhausted(served_count)
        rates.append(limiter.rate)
    assert rates == [400, 600, 300, 450, 600, 750, math.inf, math.inf]


def test_crawl_returns_to_full_rate_after_outage(spark, tmp_path):
    start_marker = tmp_path / "began"

    def send_with_initial_outage(request_body, filters):
        if not start_marker.exists():
            start_marker.touch()
        return (
            (402, "")
            if time.time() < start_marker.stat().st_mtime + 0.3
            else (200, "{}")
        )

    transport = LiveTransport(
        spark, send_with_initial_outage, tmp_path / "archive", Limits(portion=1000)
    )
    tiles = search.crawl(make_numbered_tiles(spark, 3000), transport, retry_delay=0.4)
    assert column(tiles, "outcome") == ["accepted"] * 3000
    assert (
        not transport.control.is_slowed
        and 3 < len(list((tmp_path / "archive").glob("rev-*"))) < 12
    )


def test_a_few_failed_retries_do_not_throttle_crawl(spark, tmp_path):
    recorded = [
        make_response(key, "{}", str(key), status=402 if key < 4 else 200)
        for key in range(40)
    ]
    recorded += [
        make_response(100 + key, "", str(key), attempt=2, status=402)
        for key in range(4)
    ]
    recorded += [make_response(200 + key, "", str(key), status=501) for key in (40, 41)]
    recorded += [
        make_response(300 + key, "", str(key), attempt=2, status=402)
        for key in (40, 41)
    ]
    transport = DryRunTransport(make_df(spark, recorded, "responses"), tmp_path)
    tiles = search.crawl(make_numbered_tiles(spark, 42), transport, retry_delay=0.5)
    assert column(tiles, "outcome") == ["accepted"] * 36 + ["dropped"] * 6
    assert not transport.control.is_slowed


def test_learned_rate_persists_across_chunks_without_dropping_tiles(spark, tmp_path):
    sender = make_rate_limited_sender(tmp_path / "ledger", Quota(120, 2))
    transport = LiveTransport(spark, sender, tmp_path / "archive", Limits(portion=300))
    assert (
        column(
            search.crawl(make_numbered_tiles(spark, 900), transport, retry_delay=2),
            "outcome",
        )
        == ["accepted"] * 900
    )
    assert transport.log().filter("status = 402").count() < 150


@pytest.mark.parametrize(("in_flight", "others_go_first"), [(100, True), (1, False)])
def test_other_regions_are_split_during_retry_delay_if_a_slot_is_free(
    spark, tmp_path, in_flight, others_go_first
):
    recorded = [
        make_response(1, "", "a", status=402),
        make_response(2, "{}", "a", attempt=2),
        make_response(3, TOO_LARGE_BODY, "b", status=403),
    ]
    recorded += [make_response(4, "{}", "b", "0"), make_response(5, "{}", "b", "1")]
    regions = make_df(
        spark,
        [
            (region_id, "", json.dumps(make_polygon(make_rectangle(0, 0, 2, 1))))
            for region_id in "ab"
        ],
        TILES_SCHEMA,
    )
    transport = DryRunTransport(
        make_df(spark, recorded, "responses"), tmp_path, Limits(in_flight, portion=1)
    )
    delay = 20 if others_go_first else 5
    assert column(search.crawl(regions, transport, retry_delay=delay), "outcome") == [
        "accepted"
    ] * 3 + ["split"]
    send_order = [
        row["response_id"] for row in collect_rows(transport.log().orderBy("sent_at"))
    ]
    assert sorted(send_order) == [1, 2, 3, 4, 5] and send_order.index(2) == (
        4 if others_go_first else 1
    )
    assert column(get_retry_delays(transport.log()), "wait")[0] >= delay


def test_each_chunk_reads_only_its_own_partition(spark, tmp_path, monkeypatch):
    transport = LiveTransport(
        spark, lambda body, filters: (200, "{}"), tmp_path, Limits(portion=10)
    )
    chunks = []
    monkeypatch.setattr(
        transport, "_run_job", lambda chunk, delay: chunks.append(chunk.requests)
    )
    search.fetch_tiles(make_numbered_tiles(spark, 25), transport)
    assert [chunk.count() for chunk in chunks] == [10, 10, 5]
    plan = get_final_plan(chunks[1])
    assert "PartitionFilters: [isnotnull(portion" in plan and "Join" not in plan


@pytest.mark.parametrize(("portion", "copies"), [(10, 1), (25, 0)])
def test_recorded_bodies_are_materialized_at_most_once_before_sending(
    spark, tmp_path, plans_of, portion, copies
):
    recorded = make_df(
        spark,
        [make_response(key, f"body {key}", str(key)) for key in range(25)],
        "responses",
    )
    transport = DryRunTransport(recorded, tmp_path, Limits(portion=portion))
    plans = plans_of(
        lambda *_: search.fetch_tiles(make_numbered_tiles(spark, 25), transport), None
    )
    assert (
        sum("reply_1" in plan and "MapInArrow" not in plan for plan in plans) == copies
    )
    assert_same_rows(
        transport.log().select("region_id", "body"),
        [(str(key), f"body {key}") for key in range(25)],
    )


def test_recrawl_logs_added_changed_and_removed_sales(spark, tmp_path):
    def make_transport(*prices_by_region):
        bodies = (
            make_body(
                *(
                    make_sale(
                        make_disposition(
                            make_parcel("A", 2), idmutation=sale_id, valeurfonc=price
                        )
                    )
                    for sale_id, price in prices
                )
            )
            for prices in prices_by_region
        )
        return RecordedTransport(
            make_df(
                spark,
                [
                    make_response(index, body, f"r_{index}")
                    for index, body in enumerate(bodies)
                ],
                "responses",
            )
        )

    boundary_files = make_df(
        spark,
        [("r", make_boundary(*[make_polygon(make_rectangle(0, 0, 1, 1))] * 3))],
        "boundary_files",
    )
    stage = Stage(spark, tmp_path)
    extract(
        boundary_files,
        make_transport([(1, 10), (2, 10), (3, 10)], [(1, 10)], [(5, 10)]),
        stage,
    )
    report = recrawl(
        boundary_files,
        make_transport([(1, 10), (1, 10), (2, 10.001), (4, 10)], []),
        stage,
    )
    expected_report = [
        ("r_0", True, True, 1, 1, 1, 1),
        ("r_1", False, True, 0, 0, 0, 1),
        ("r_2", False, False, 0, 0, 0, 1),
    ]
    assert_same_rows(report, expected_report)
    expected_changes = [
        ("r_0", 2, "changed", 1, 1, 2),
        ("r_0", 3, "removed", 0, 1, 2),
        ("r_0", 4, "added", 1, 0, 2),
    ]
    assert_same_rows(stage.log("sale_changes"), expected_changes)
    assert column(stage.log("dropped_tiles"), "region_id") == ["r_2"]
    assert audit_stage(stage).filter("colliding_rows + orphan_classes > 0").isEmpty()
