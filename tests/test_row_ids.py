"""Tests for reassigning the IDs of staged rows."""

import re

from deedflow.operators.merge import apply_row_id_mapping, build_row_id_mapping
from deedflow.schemas import Tables
from tests.support import assert_same_rows, get_final_plan, make_df


def test_row_id_mapping_is_applied_without_broadcast(spark):
    staged_rows = [("load", shard, 7) for shard in ("a", "b", "b", None)]
    staged_df = make_df(spark, staged_rows, "folder string, shard string, idg bigint")
    renumbered_df = apply_row_id_mapping(
        staged_df, build_row_id_mapping(Tables(staged_df, staged_df), start=100)
    )
    assert not re.search(r"BroadcastHashJoin .*idg#", get_final_plan(renumbered_df))
    assert_same_rows(
        renumbered_df.select("shard", "idg"),
        [(None, 100), ("a", 101), ("b", 102), ("b", 102)],
    )
