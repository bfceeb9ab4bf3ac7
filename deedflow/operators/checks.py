"""Declarative data quality checks. A check returns the failing rows and passes when there are none."""

import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import DataFrame

from deedflow.functions.sql import (
    array,
    with_columns,
    aliased_columns,
    named_struct,
    text,
)
from deedflow.scaling.joins import join_skewed, union_all

Catalog = Mapping[str, DataFrame]


@dataclass(frozen=True)
class RowRule:
    """A row-level rule. ``fails`` is a SQL predicate that is true for failing rows; a null result passes."""

    fails: str

    def offenders(self, df: DataFrame, catalog: Catalog) -> DataFrame:
        """Return the rows that violate the rule."""
        return df.filter(self.fails)


@dataclass(frozen=True)
class TableRule:
    """A rule that spans multiple rows or tables. Each failing row counts as ``weight`` failures."""

    offenders: Callable[[DataFrame, Catalog], DataFrame]
    weight: str = "1"


@dataclass(frozen=True)
class KeyRule:
    """A uniqueness rule on the non-null values of ``column``. Each duplicated value counts as ``weight`` failures."""

    column: str
    weight: str = "1"

    def offenders(self, df: DataFrame, catalog: Catalog) -> DataFrame:
        """Return the duplicated values with their ``occurrences``."""
        grouped = df.filter(f"{self.column} IS NOT NULL").groupBy(self.column)
        return grouped.agg(*aliased_columns(occurrences="count(*)")).filter(
            "occurrences > 1"
        )


Rule = RowRule | TableRule | KeyRule


@dataclass(frozen=True)
class Check:
    """A rule applied to a table column, with the name shown in the report."""

    table: str
    column: str
    name: str
    rule: Rule


def not_null(column: str) -> Rule:
    """Require the column to be non-null. Empty strings pass."""
    return RowRule(f"{column} IS NULL")


def at_least(column: str, minimum: float = 1.0) -> Rule:
    """Require the column to be at least ``minimum``."""
    return RowRule(f"{column} < {minimum}")


def text_length(column: str, length: int) -> Rule:
    """Require the untrimmed string to be exactly ``length`` code points long."""
    return RowRule(f"length({column}) != {length}")


def matches(column: str, pattern: str) -> Rule:
    """Require the entire string to match a Java regular expression."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return RowRule(f"{column} NOT RLIKE {text(anchored_pattern)}")


def satisfies(column: str, condition: str) -> Rule:
    """Require the row to satisfy a SQL condition, in which ``{column}`` is a placeholder for the column name."""
    return RowRule(f"NOT ({condition.replace('{column}', column)})")


def int32_range(column: str) -> Rule:
    """Require the column to fit in a signed 32-bit integer."""
    return RowRule(f"{column} NOT BETWEEN {-(2**31)} AND {2**31 - 1}")


def unique(column: str) -> Rule:
    """Require non-null values to be unique. Duplicated values are reported with their ``occurrences``."""
    return KeyRule(column)


def primary_key(column: str) -> Rule:
    """Like ``unique``, but count every occurrence of a value after the first as a failure."""
    return KeyRule(column, weight="occurrences - 1")


def foreign_key(column: str, parent: str) -> Rule:
    """Require every non-null value to exist in the same column of the ``parent`` table."""

    def find_orphans(df: DataFrame, catalog: Catalog) -> DataFrame:
        parent_keys = catalog[parent].select(column).distinct()
        return join_skewed(
            df.filter(f"{column} IS NOT NULL"), parent_keys, [column], "left_anti"
        )

    return TableRule(find_orphans)


BUILT_IN_RULES: dict[str, Callable[..., Rule]] = {
    rule.__name__: rule
    for rule in (
        not_null,
        at_least,
        text_length,
        matches,
        satisfies,
        int32_range,
        unique,
        primary_key,
        foreign_key,
    )
}


def parse_suite(
    declaration: str, custom_rules: Mapping[str, Callable[..., Rule]] | None = None
) -> list[Check]:
    """Parse a suite from a TOML string with one section per table and one list of checks per column::

        [mutations]
        idg = ["unique", "not_null"]
        codepostal = [{ rule = "text_length", length = 5, name = "five_characters" }]

    A check's ``name`` defaults to its rule name; its other keys are passed to the rule as parameters.
    ``custom_rules`` registers additional rules, each a function that takes a column and parameters and returns a ``Rule``.
    """
    rule_factories = {**BUILT_IN_RULES, **(custom_rules or {})}
    suite = []
    for table_name, columns in tomllib.loads(declaration).items():
        for column, entries in columns.items():
            for entry in entries:
                parameters = {"rule": entry} if isinstance(entry, str) else dict(entry)
                rule_name = parameters.pop("rule")
                check_name = parameters.pop("name", rule_name)
                if rule_name not in rule_factories:
                    raise ValueError(
                        f"Unknown rule {rule_name!r} on {table_name}.{column}; known are {sorted(rule_factories)}"
                    )
                suite.append(
                    Check(
                        table_name,
                        column,
                        check_name,
                        rule_factories[rule_name](column, **parameters),
                    )
                )
    return suite


def load_bundled_suite(
    name: str, custom_rules: Mapping[str, Callable[..., Rule]] | None = None
) -> list[Check]:
    """Load a suite from the package's ``suites`` folder."""
    declaration = (
        resources.files("deedflow")
        .joinpath("suites", f"{name}.toml")
        .read_text(encoding="utf-8")
    )
    return parse_suite(declaration, custom_rules)


def flag_failed_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each row once per row-level check it fails, with ``column_name`` and ``check_name``, in a single scan."""
    flags = array(
        named_struct(
            column_name=text(check.column),
            check_name=text(check.name),
            failed=check.rule.fails,
        )
        for check in checks
    )
    failed_df = df.filter(" OR ".join(f"({check.rule.fails})" for check in checks))
    return failed_df.selectExpr("*", f"inline({flags})").filter("failed").drop("failed")


def run_checks(
    catalog: Catalog, suite: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Run the suite and return one row per check, with ``rows_checked``, ``failures`` and ``passed``.

    A table's row count, row-level checks and first key check share one scan. ``by`` groups the report by the given
    columns, which must exist in the checked tables and in the ``offenders`` output of every non-row-level rule.
    """
    partial_reports, standalone_checks = [], []
    for table_name in dict.fromkeys(check.table for check in suite):
        table_checks = [check for check in suite if check.table == table_name]
        key_rule = next(
            (
                check.rule
                for check in table_checks
                if isinstance(check.rule, KeyRule) and not by
            ),
            None,
        )
        partial_reports.append(
            _count_failures_in_one_scan(catalog[table_name], table_checks, key_rule, by)
        )
        standalone_checks += [
            check
            for check in table_checks
            if not isinstance(check.rule, RowRule) and check.rule != key_rule
        ]
    for check in standalone_checks:
        failed_df = check.rule.offenders(catalog[check.table], catalog)
        partial_reports.append(
            failed_df.select(
                *by,
                *aliased_columns(
                    **_build_check_labels(check),
                    failures=f"bigint({check.rule.weight})",
                ),
            )
        )
    report = union_all(partial_reports)
    if standalone_checks or len(
        {tuple(_build_check_labels(check).values()) for check in suite}
    ) < len(suite):
        report = report.groupBy(*by, "table_name", "column_name", "check_name")
        report = report.agg(
            *aliased_columns(rows_checked="sum(rows_checked)", failures="sum(failures)")
        )
    return with_columns(report, passed="failures = 0")


def _count_failures_in_one_scan(
    df: DataFrame, checks: Sequence[Check], key_rule: KeyRule | None, by: Sequence[str]
) -> DataFrame:
    """Return one row per check, with failure counts for the row rules and ``key_rule``, and 0 for other rules."""
    row_rules = dict.fromkeys(
        check.rule for check in checks if isinstance(check.rule, RowRule)
    )
    row_count_expr, failure_exprs = "count(*)", {
        rule: f"count_if({rule.fails})" for rule in row_rules
    }
    if key_rule:
        per_key_aggs = {
            f"failures_{index}": expr
            for index, expr in enumerate(failure_exprs.values())
        }
        df = df.groupBy(*aliased_columns(value=key_rule.column)).agg(
            *aliased_columns(occurrences=row_count_expr, **per_key_aggs)
        )
        sum_or_zero = "coalesce(sum({}), 0)".format
        row_count_expr, failure_exprs = sum_or_zero("occurrences"), dict(
            zip(row_rules, map(sum_or_zero, per_key_aggs))
        )
        failure_exprs[key_rule] = sum_or_zero(
            f"if(value IS NOT NULL AND occurrences > 1, {key_rule.weight}, 0)"
        )
    counts_expr = array(
        named_struct(
            **_build_check_labels(check),
            rows_checked=row_count_expr,
            failures=failure_exprs.get(check.rule, "0L"),
        )
        for check in checks
    )
    return (
        df.groupBy(*by)
        .agg(*aliased_columns(counts=counts_expr))
        .selectExpr(*by, "inline(counts)")
    )


def _build_check_labels(check: Check) -> dict[str, str]:
    return {
        "table_name": text(check.table),
        "column_name": text(check.column),
        "check_name": text(check.name),
    }
