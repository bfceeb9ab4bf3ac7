"""Tests for extracting from a recording much larger than any request batch. All responses are synthetic."""

import re

from deedflow.plans.extract import extract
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
from tests.support import column, make_df
from tests.test_search import make_served_responses


def test_each_extract_batch_broadcasts_only_its_own_response_metadata(
    spark, tmp_path, plans_of
):
    child_responses = [
        make_response(
            -2 - side,
            make_body(make_sale(make_disposition(make_parcel("A", 2)))),
            "r_0",
            str(side),
        )
        for side in (0, 1)
    ]
    recorded = make_df(
        spark,
        [make_response(-1, TOO_LARGE_BODY, "r_0", status=403), *child_responses],
        "responses",
    )
    transport = RecordedTransport(
        recorded.unionByName(make_served_responses(spark, 50_000))
    )
    boundary_files = make_df(
        spark,
        [("r", make_boundary(make_polygon(make_rectangle(0, 0, 2, 1))))],
        "boundary_files",
    )
    stage = Stage(spark, tmp_path)

    plans = plans_of(lambda *_: extract(boundary_files, transport, stage), None)
    batch_plans = [
        plan
        for plan in plans
        if re.search(r"BroadcastHashJoin .*attempt#.*LeftOuter", plan)
    ]
    assert batch_plans and all("LeftSemi" in plan for plan in batch_plans)
    assert column(stage.read().mutations, "shard") == ["r_0", "r_0"]
