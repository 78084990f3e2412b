"""Reference implementations of the queries in plain DuckDB SQL, for comparison in tests.

Each package has one file per query in its ``sql`` directory. A file may reference the raw tables
and the result of any other file by name.
"""

import re
from functools import cache
from pathlib import Path

from tillhouse.quality.suite import RULES, get_checks_for_tables

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def equivalent_sql(name: str) -> str:
    """Build a self-contained query over the raw tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_statements()[dep]})" for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def check_report_sql(name: str) -> str:
    """Return :func:`equivalent_sql` for a check report, joined to the suite's descriptions."""
    descriptions = ", ".join(
        f"({c.number}, $${c.rule.description}$$)" for c in get_checks_for_tables(RULES)
    )
    return (
        "SELECT check_no, table_name, description, violations, status\n"
        f"FROM ({equivalent_sql(name)})\n"
        f"JOIN (VALUES {descriptions}) wording (check_no, description) USING (check_no)"
    )


def _resolve_dependencies(name: str) -> list[str]:
    inputs = [
        table
        for table in _TABLE_REFERENCE_PATTERN.findall(_load_statements()[name])
        if table in _load_statements()
    ]
    return list(
        dict.fromkeys(
            [*(dep for table in inputs for dep in _resolve_dependencies(table)), name]
        )
    )


@cache
def _load_statements() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
