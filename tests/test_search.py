"""Tests for fetching and crawling through transports. All services, URLs and credentials are fake."""

import fcntl
import io
import json
import time
import urllib.error
import urllib.request
import uuid
from datetime import date
from pathlib import Path

import pytest

from deedflow.operators import search
from deedflow.sources.live import (
    AllowanceSpent,
    Limits,
    LiveTransport,
    Quota,
    http_sender,
)
from deedflow.sources.transport import RecordedTransport, read_responses
from tests.samples import TOO_LARGE_BODY, make_polygon, make_rectangle, make_response
from tests.support import assert_same_rows, column, get_final_plan, make_df

TILES_SCHEMA = "region_id string, tile_path string, geojson string"


def make_logging_sender(log_dir, handler):
    """Return a sender that logs each request to its own file in ``log_dir``."""
    log_dir.mkdir()

    def send(request_body, filters):
        entry = {
            "geojson": json.loads(request_body)["geojson"],
            "filters": filters,
            "start": time.monotonic(),
        }
        try:
            return handler(entry["geojson"])
        finally:
            Path(log_dir, uuid.uuid4().hex).write_text(
                json.dumps(entry | {"end": time.monotonic()})
            )

    return send


def read_logged_requests(log_dir):
    return [json.loads(path.read_text()) for path in log_dir.iterdir()]


def test_live_crawl_bisects_tiles_rejected_as_too_large(spark, tmp_path):
    error_body = TOO_LARGE_BODY

    def handle_request(geometry):
        if geometry["type"] == "Point":
            raise ConnectionResetError
        if geometry["type"] == "MultiPolygon":
            return 403, error_body
        xs = [point[0] for point in geometry["coordinates"][0]]
        return (
            (403, error_body)
            if max(xs) - min(xs) > 2 and min(xs) == 0
            else (200, '{"features": []}')
        )

    geometries = {
        "wide": make_polygon(
            make_rectangle(0, 0, 8, 1), make_rectangle(1, 0.25, 2, 0.5)
        )
        | {"name": "kept as it is"},
        "islands": {"type": "MultiPolygon", "coordinates": []},
        "offline": {"type": "Point"},
    }
    regions_df = make_df(
        spark,
        [(name, "", json.dumps(geometry)) for name, geometry in geometries.items()],
        TILES_SCHEMA,
    )
    transport = LiveTransport(
        spark,
        make_logging_sender(tmp_path / "sent", handle_request),
        tmp_path / "archive",
    )
    tiles_df = search.crawl(regions_df, transport, retry_delay=0)

    expected = [
        ("wide", "", "split", None),
        ("wide", "0", "split", 5),
        ("wide", "00", "accepted", 5),
        ("wide", "01", "accepted", 5),
        ("wide", "1", "accepted", 5),
        ("islands", "", "unsplittable", None),
        ("offline", "", "dropped", None),
    ]
    assert_same_rows(
        tiles_df.select("region_id", "tile_path", "outcome", "ring_points"), expected
    )
    assert column(tiles_df, "response_id") == sorted(
        set(column(transport.archive(), "response_id"))
    )

    sent = read_logged_requests(tmp_path / "sent")
    assert len(sent) == len(expected)
    assert all(
        geometry in [request["geojson"] for request in sent]
        for geometry in geometries.values()
    )
    filters = {
        "valeurfonc[lte]": "100000000000000000",
        "datemut[lt]": "2025-08-15",
        "buffer": "0",
    }
    assert all(request["filters"] == filters for request in sent)

    replayed_df = search.crawl(
        regions_df,
        RecordedTransport(read_responses(spark, tmp_path / "archive")),
        retry_delay=0,
    )
    assert_same_rows(replayed_df, [tuple(row) for row in tiles_df.collect()])


def test_resumed_fetch_skips_completed_requests(spark, tmp_path):
    sender = make_logging_sender(tmp_path / "sent", lambda geometry: (200, "{}"))
    tiles_df = make_df(
        spark, [(name, "", json.dumps(name)) for name in ("done", "left")], TILES_SCHEMA
    )
    search.fetch_tiles(
        tiles_df.filter("region_id = 'done'"),
        LiveTransport(spark, sender, tmp_path / "archive"),
    )
    with pytest.raises(FileExistsError):
        LiveTransport(spark, sender, tmp_path / "archive")

    fetched_df = search.fetch_tiles(
        tiles_df, LiveTransport(spark, sender, tmp_path / "archive", resume=True)
    )
    assert_same_rows(
        fetched_df.select("region_id", "action"), [("done", "ok"), ("left", "ok")]
    )
    assert sorted(
        request["geojson"] for request in read_logged_requests(tmp_path / "sent")
    ) == ["done", "left"]


def test_in_flight_requests_respect_concurrency_limit(spark, tmp_path):
    def handle_request(geometry):
        time.sleep(0.05)
        return 200, "{}"

    transport = LiveTransport(
        spark,
        make_logging_sender(tmp_path / "sent", handle_request),
        tmp_path / "archive",
        Limits(in_flight=3),
    )
    search.fetch_tiles(
        make_df(
            spark, [(str(key), "", "{}") for key in range(40)], TILES_SCHEMA
        ).repartition(8),
        transport,
    )
    sent = read_logged_requests(tmp_path / "sent")
    assert len(sent) == 40
    assert (
        max(
            sum(other["start"] <= request["start"] < other["end"] for other in sent)
            for request in sent
        )
        <= 3
    )


def make_numbered_tiles(spark, count):
    return make_df(
        spark, [(str(key), "", str(key)) for key in range(count)], TILES_SCHEMA
    )


def make_rate_limited_sender(log_path, quota):
    """Return a sender that enforces ``quota`` over a sliding window across all workers, rejecting excess requests."""

    def send(request_body, filters):
        with open(log_path, "a+") as log_file:
            fcntl.flock(log_file, fcntl.LOCK_EX)
            log_file.seek(0)
            if (
                sum(
                    float(timestamp) > time.monotonic() - quota.seconds
                    for timestamp in log_file
                )
                >= quota.requests
            ):
                return 402, ""
            print(time.monotonic(), file=log_file)
            return 200, "{}"

    return send


@pytest.mark.parametrize("declared", [None, Quota(40, 0.5)])
def test_crawl_larger_than_quota_drops_no_regions(spark, tmp_path, declared):
    sender = make_rate_limited_sender(tmp_path / "ledger", Quota(50, 0.5))
    transport = LiveTransport(
        spark, sender, tmp_path / "archive", Limits(quota=declared)
    )
    assert (
        column(
            search.crawl(make_numbered_tiles(spark, 300), transport, retry_delay=0.5),
            "outcome",
        )
        == ["accepted"] * 300
    )


def test_throttled_request_holds_concurrency_slot_until_retried(spark, tmp_path):
    sender = make_logging_sender(tmp_path / "sent", lambda geometry: (501, ""))
    transport = LiveTransport(spark, sender, tmp_path / "archive", Limits(in_flight=1))
    assert (
        column(
            search.fetch_tiles(
                make_numbered_tiles(spark, 3), transport, retry_delay=0.2
            ),
            "attempt",
        )
        == [2] * 3
    )
    sent = sorted(
        read_logged_requests(tmp_path / "sent"), key=lambda request: request["start"]
    )
    assert len(sent) == 6
    for first, retry in zip(sent[::2], sent[1::2]):
        assert (
            first["geojson"] == retry["geojson"]
            and retry["start"] - first["end"] >= 0.2
        )


def test_resume_after_failure_resends_at_most_one_batch(spark, tmp_path):
    log_dir = tmp_path / "sent"
    tiles_df = make_numbered_tiles(spark, 300)
    limits = Limits(portion=100)

    def fail_in_last_batch(geometry):
        if len(list(log_dir.iterdir())) >= 280:
            raise RuntimeError("power cut")
        return 200, "{}"

    with pytest.raises(Exception, match="power cut"):
        search.crawl(
            tiles_df,
            LiveTransport(
                spark,
                make_logging_sender(log_dir, fail_in_last_batch),
                tmp_path / "archive",
                limits,
            ),
        )
    sender = make_logging_sender(tmp_path / "sent again", lambda geometry: (200, "{}"))
    resumed_df = search.crawl(
        tiles_df,
        LiveTransport(spark, sender, tmp_path / "archive", limits, resume=True),
    )
    assert column(resumed_df, "outcome") == ["accepted"] * 300
    assert len(read_logged_requests(tmp_path / "sent again")) == 100


def test_crawl_raises_when_tile_budget_is_exhausted(spark, tmp_path):
    transport = LiveTransport(
        spark,
        lambda body, filters: (200, "{}"),
        tmp_path,
        Limits(portion=4, allowance=6),
    )
    with pytest.raises(AllowanceSpent):
        search.crawl(make_numbered_tiles(spark, 10), transport)
    assert len(set(column(transport.archive(), "response_id"))) == 6


def test_small_request_set_does_not_shuffle_large_recording(spark, configure):
    configure(
        {
            "spark.deedflow.broadcastBytes": "1000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    recorded_df = make_df(
        spark,
        [make_response(key, "{}", region=str(key)) for key in range(100)],
        "responses",
    )
    responses_df = RecordedTransport(recorded_df).send(
        make_numbered_tiles(spark, 2).selectExpr("*", "1 AS attempt")
    )
    plan = get_final_plan(responses_df)
    assert (
        "Exchange hashpartitioning"
        not in plan[plan.index("LeftSemi") : plan.index("FileScan")]
    )
    assert column(responses_df, "response_id") == [0, 1]


def make_served_responses(spark, count):
    """Return recorded responses for ``count`` numbered regions, each successful on the first attempt."""
    template_df = make_df(spark, [make_response(0, "{}")], "responses").drop(
        "response_id", "region_id"
    )
    return (
        spark.range(count)
        .selectExpr("id AS response_id", "string(id) AS region_id")
        .join(template_df)
        .checkpoint()
    )


def test_large_request_set_broadcasts_neither_keys_nor_recording(spark):
    requests_df = spark.range(80_000).selectExpr(
        "string(id) AS region_id", "'' AS tile_path", "1 AS attempt"
    )
    action_counts_df = (
        RecordedTransport(make_served_responses(spark, 50_000))
        .send(requests_df)
        .groupBy("action")
        .count()
    )
    assert "Broadcast" not in get_final_plan(action_counts_df)
    assert_same_rows(action_counts_df, [("ok", 50_000), ("drop", 30_000)])


def test_only_throttled_tiles_are_retried_once_after_delay(spark, monkeypatch):
    sleep_calls = []
    monkeypatch.setattr(search, "sleep", sleep_calls.append)
    statuses_by_region = {
        "recovers": [402, 200],
        "stays down": [501, 501, 200],
        "fails": [500, 200],
        "silent": [402],
    }
    recorded_rows = [
        make_response(
            10 * key + attempt, "402", region=name, attempt=attempt, status=status
        )
        for key, (name, statuses) in enumerate(statuses_by_region.items())
        for attempt, status in enumerate(statuses, start=1)
    ]
    tiles_df = make_df(
        spark, [(name, "", "{}") for name in statuses_by_region], TILES_SCHEMA
    )
    fetched_df = search.fetch_tiles(
        tiles_df, RecordedTransport(make_df(spark, recorded_rows, "responses"))
    )
    assert_same_rows(
        fetched_df.select("region_id", "attempt", "status", "action"),
        [
            ("recovers", 2, 200, "ok"),
            ("stays down", 2, 501, "drop"),
            ("fails", 1, 500, "drop"),
            ("silent", 2, None, "drop"),
        ],
    )
    assert sleep_calls == [60]


def test_filters_serialize_to_query_parameters():
    parameters = search.SearchFilters(250000.5, date(2020, 1, 2)).parameters()
    assert parameters == {
        "valeurfonc[lte]": "250000.5",
        "datemut[lt]": "2020-01-02",
        "buffer": "0",
    }


@pytest.mark.parametrize("status", [200, 403])
def test_http_sender_returns_status_and_body_for_success_and_error(monkeypatch, status):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        response = urllib.error.HTTPError(
            request.full_url, status, "", {}, io.BytesIO("réponse".encode())
        )
        if status != 200:
            raise response
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    post = http_sender("https://search.example/sales", {"Authorization": "made-up"})
    assert post('{"geojson":{}}', {"datemut[lt]": "2020-01-02"}) == (status, "réponse")
    (request,) = requests
    assert request.full_url == "https://search.example/sales?datemut%5Blt%5D=2020-01-02"
    assert (request.method, request.data, request.headers["Authorization"]) == (
        "POST",
        b'{"geojson":{}}',
        "made-up",
    )
