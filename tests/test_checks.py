"""Tests for declarative data quality checks and deduplication."""

import pytest

from deedflow.operators import checks, dedup
from tests.samples import make_staged_tables, staged_class, staged_row
from tests.support import assert_same_rows, column, get_final_plan, make_df


@pytest.mark.parametrize(
    ("rule", "kind", "passing", "failing"),
    [
        (checks.not_null("v"), "string", ["a", ""], [None]),
        (checks.at_least("v"), "double", [1.0, None], [-1.0, 0.0, 0.99]),
        (
            checks.text_length("v", 5),
            "string",
            ["01000", "7500 ", "0100\U0001f3e0", None],
            ["1000", "", "01000 "],
        ),
        (
            checks.matches("v", r"\d{2}|2'A"),
            "string",
            ["01", "2'A", None],
            ["011", "01\n", "０1"],
        ),
        (checks.satisfies("v", "{column} % 2 = 0"), "int", [2, None], [3]),
        (
            checks.int32_range("v"),
            "bigint",
            [-(2**31), 2**31 - 1, None],
            [-(2**31) - 1, 2**31],
        ),
    ],
)
def test_row_rules(spark, rule, kind, passing, failing):
    df = make_df(spark, [(value,) for value in passing + failing], f"v {kind}")
    assert_same_rows(rule.offenders(df, {}), [(value,) for value in failing])


def test_suite_supports_built_in_and_custom_rules(spark):
    suite_toml = """
        [parents]
        id = ["unique", "primary_key", { rule = "below", limit = 2, name = "small" }]
        [children]
        id = [{ rule = "foreign_key", parent = "parents" }, "not_null"]
    """
    suite = checks.parse_suite(
        suite_toml, {"below": lambda name, limit: checks.RowRule(f"{name} >= {limit}")}
    )
    ids_by_table = {"parents": [1, 1, 1, 2, None, None], "children": [1, 9, 9]}
    catalog = {
        name: make_df(spark, [(value,) for value in ids], "id int")
        for name, ids in ids_by_table.items()
    }
    assert_same_rows(
        checks.run_checks(catalog, suite).drop("table_name", "column_name"),
        [
            ("unique", 6, 1, False),
            ("primary_key", 6, 2, False),
            ("small", 6, 1, False),
            ("foreign_key", 3, 2, False),
            ("not_null", 3, 0, True),
        ],
    )


def test_unknown_rule_error_names_rule_and_column():
    with pytest.raises(ValueError, match="'positive' on classes.surface"):
        checks.parse_suite('classes.surface = ["positive"]')


def test_row_rules_scan_table_once(spark, data_folders):
    suite = [
        check
        for check in checks.load_bundled_suite("published")
        if check.table == "classes"
    ]
    classes = spark.read.parquet(f"{data_folders['sample']}/published_classes.parquet")
    assert (
        get_final_plan(checks.run_checks({"classes": classes}, suite)).count("FileScan")
        == 1
    )


def test_large_duplicate_group_is_numbered_consecutively(spark):
    duplicates = dedup.find_duplicate_rows(
        spark.range(25_001).selectExpr("id = 0 AS is_first"), key=["is_first"]
    )
    assert column(duplicates, "copy_number") == list(range(2, 25_001))


def test_remove_duplicates_deletes_by_id_and_keeps_null_ids(spark):
    rows = [
        staged_row(1),
        staged_row(1),
        staged_row(1, idpar="other"),
        staged_row(None),
        staged_row(None),
        staged_row(2),
    ]
    mutations, classes = dedup.remove_duplicates(
        make_staged_tables(spark, rows, [staged_class(idg) for idg in (1, 2, 9, None)])
    )
    assert_same_rows(mutations.select("idg"), [(None,), (None,), (2,)])
    assert_same_rows(classes.select("idg"), [(2,), (9,), (None,)])


def test_classes_are_dropped_only_when_last_parent_is_removed(spark):
    duplicate_key = {"idpar": "P", "idmutation": 1}
    rows = [
        staged_row(idg, voie=str(idg), **duplicate_key) for idg in (None, 3, 1, 2)
    ] + [staged_row(3)]
    mutations, classes = make_staged_tables(
        spark, rows, [staged_class(idg) for idg in (1, 2, 3, 9)]
    )
    deduplicated = dedup.keep_first(mutations)
    assert_same_rows(
        deduplicated.select("idg", "voie", "copies"), [(1, "1", 4), (3, None, 1)]
    )
    assert column(
        dedup.drop_newly_orphaned_classes(classes, mutations, deduplicated), "idg"
    ) == [1, 3, 9]
