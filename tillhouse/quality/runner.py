"""Run data quality checks and summarize the results.

A table's row-level and row count rules share one scan without a shuffle, and its foreign key rules
share another. Uniqueness rules shuffle only per-key counts. These jobs run concurrently, and each
returns just one violation count per check to the driver.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from tillhouse.functions.aggregates import concat_distinct
from tillhouse.functions.columns import nan_as_null, quoted
from tillhouse.operators.joins import count_orphans_by_reference
from tillhouse.operators.profiling import duplicate_count
from tillhouse.quality.rules import (
    KeyRule,
    ReferenceRule,
    RowCountRule,
    RowRule,
    Rule,
    SchemaRule,
)
from tillhouse.runtime.literals import literal_frame
from tillhouse.runtime.session import run_concurrently

Reader = Callable[[str], DataFrame]

# Rules keyed by check number.
TableReader = dict[int, Rule]

_REPORT_SCHEMA = (
    "check_no int, table_name string, description string, violations bigint"
)


@dataclass(frozen=True)
class Check:
    """A rule applied to a table, with a number that identifies it in reports and quality gates."""

    number: int
    table: str
    rule: Rule


def run_checks(
    spark: SparkSession, read_table: Reader, checks: Sequence[Check]
) -> DataFrame:
    """Run the checks and return one row per check. A failed check never stops the others.

    ``read_table`` loads a table by name. The report columns are ``check_no``, ``table_name``,
    ``description``, ``violations`` and ``status``.
    """
    get_table = cache(lambda name: nan_as_null(read_table(name)))
    rule_groups = defaultdict(dict)
    for check in checks:
        rule_groups[check.table, _VIOLATION_COUNTERS[type(check.rule)]][
            check.number
        ] = check.rule

    def evaluate_group(
        name: str, count_violations: Callable, rules: TableReader
    ) -> dict[int, int]:
        applicable = {
            number: rule for number, rule in rules.items() if rule.fits(get_table(name))
        }
        return (
            count_violations(get_table(name), applicable, get_table)
            if applicable
            else {}
        )

    jobs = [
        partial(evaluate_group, *group, rules) for group, rules in rule_groups.items()
    ]

    # A check with missing columns cannot be evaluated and keeps this default of one violation.
    violations = {check.number: 1 for check in checks}
    for group_violations in run_concurrently(spark, *jobs):
        violations |= group_violations
    rows = [
        (c.number, c.table, c.rule.description, violations[c.number]) for c in checks
    ]
    status = expr("if(violations = 0, 'PASS', 'FAIL')")
    return literal_frame(spark, rows, _REPORT_SCHEMA).withColumn("status", status)


def summarize(report: DataFrame) -> DataFrame:
    """Return totals and failed check numbers per table, plus a grand total row named ``all``."""
    return (
        report.rollup("table_name")
        .agg(
            expr("count(*) AS checks_run"),
            expr("count_if(violations = 0) AS checks_passed"),
            expr("count_if(violations > 0) AS checks_failed"),
            concat_distinct(expr("if(violations > 0, check_no, NULL)")).alias(
                "failed_check_nos"
            ),
        )
        .fillna({"table_name": "all"})
    )


def get_failed_checks(report: DataFrame) -> list[int]:
    """Return the sorted numbers of the failed checks."""
    return sorted(row.check_no for row in report.where("violations > 0").collect())


def _count_schema_violations(
    frame: DataFrame, rules: TableReader, _: Reader
) -> dict[int, int]:
    return {
        number: int(not rule.holds(dict(frame.dtypes)))
        for number, rule in rules.items()
    }


def _count_row_violations(
    frame: DataFrame, rules: TableReader, table: Reader
) -> dict[int, int]:
    def count_violations(rule: Rule) -> Column:
        if isinstance(rule, RowCountRule):
            return F.abs(F.count("*") - table(rule.other).count())
        return count_if(rule.offends(frame))

    return dict(
        zip(
            rules,
            frame.agg(*map(count_violations, rules.values())).first(),
            strict=True,
        )
    )


def _count_key_violations(
    frame: DataFrame, rules: TableReader, _: Reader
) -> dict[int, int]:
    """Count duplicates, narrowest key first. Supersets of a unique key pass without a shuffle."""
    keys = {
        number: set(rule.columns or frame.columns) for number, rule in rules.items()
    }
    violations = {}
    for number, key in sorted(keys.items(), key=lambda item: len(item[1])):
        is_superkey = any(
            keys[prior] <= key and not count for prior, count in violations.items()
        )
        if is_superkey:
            violations[number] = 0
        else:
            violations[number] = duplicate_count(
                frame, sorted(key), rare_repeats=True
            ).first()[0]
    return violations


def _count_reference_violations(
    frame: DataFrame, rules: TableReader, table: Reader
) -> dict[int, int]:
    references = [
        (*r.columns, table(r.parent).select(quoted(r.key))) for r in rules.values()
    ]
    return dict(
        zip(rules, count_orphans_by_reference(frame, references).first(), strict=True)
    )


_VIOLATION_COUNTERS = {
    SchemaRule: _count_schema_violations,
    RowRule: _count_row_violations,
    RowCountRule: _count_row_violations,
    KeyRule: _count_key_violations,
    ReferenceRule: _count_reference_violations,
}
