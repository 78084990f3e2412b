"""Data quality rule types and factories. Each rule defines what counts as one violation."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.functions.predicates import all_of, any_null, is_true, precedes
from tillhouse.functions.text import normalize_label


@dataclass(frozen=True)
class Rule:
    """A constraint on a table. It fails automatically if any of its ``columns`` is missing."""

    description: str
    columns: tuple[str, ...]

    def fits(self, df: DataFrame) -> bool:
        """Return whether the DataFrame has all the columns that the rule requires."""
        return set(self.columns) <= set(df.columns)


@dataclass(frozen=True)
class RowRule(Rule):
    """A row-level rule: each row for which the ``offends`` predicate is true is a violation."""

    offends: Callable[[DataFrame], Column]


@dataclass(frozen=True)
class SchemaRule(Rule):
    """A schema rule: one violation if ``holds`` is false for the column-name-to-type mapping."""

    holds: Callable[[dict[str, str]], bool]


@dataclass(frozen=True)
class ReferenceRule(Rule):
    """A foreign key rule: each row with no matching ``key`` in ``parent`` is a violation."""

    parent: str
    key: str


class StructuralRule(Rule):
    """A rule on the grain of a table. In a derived table, a violation suggests a faulty join."""


class KeyRule(StructuralRule):
    """A uniqueness rule: each duplicate on ``columns`` (all columns if empty) is a violation."""


@dataclass(frozen=True)
class RowCountRule(StructuralRule):
    """A row count rule: each extra or missing row relative to table ``other`` is a violation."""

    other: str


def not_null(*columns: str) -> Rule:
    """Require non-null values in the given columns (default: all). Each row counts at most once."""
    description = f"no missing values in {', '.join(columns) or 'any column'}"
    return RowRule(description, columns, lambda df: any_null(columns or df.columns))


def no_duplicate_rows() -> Rule:
    """Require all rows to be distinct."""
    return KeyRule("no repeated rows", ())


def unique(*keys: str) -> Rule:
    """Require the key to be unique. Nulls are treated as equal."""
    return KeyRule(f"one row per {' and '.join(keys)}", keys)


def in_range(
    *columns: str,
    low: float | None = None,
    high: float | None = None,
    strict: bool = False,
    allow_null: bool = False,
) -> Rule:
    """Require values within the bounds (exclusive if ``strict``). Nulls fail unless allowed."""

    def is_valid(name: str) -> Column:
        value = col(name)
        conditions = [value.isNotNull()]
        if low is not None:
            conditions.append(value > low if strict else value >= low)
        if high is not None:
            conditions.append(value < high if strict else value <= high)
        return value.isNull() | all_of(conditions) if allow_null else all_of(conditions)

    terms = [str(term) for term in (low, ", ".join(columns), high) if term is not None]
    description = (" < " if strict else " <= ").join(terms) + (
        " or null" if allow_null else ""
    )
    return RowRule(description, columns, lambda _: ~all_of(map(is_valid, columns)))


def has_length(column: str, length: int) -> Rule:
    """Require strings of exactly ``length`` characters. Nulls fail."""
    description = f"{column} has {length} characters"
    return RowRule(
        description, (column,), lambda _: ~F.length(column).eqNullSafe(length)
    )


def excludes(column: str, values: Sequence[object]) -> Rule:
    """Require the column to contain none of the given values. Nulls pass."""
    description = f"{column} is never {' or '.join(map(repr, values))}"
    return RowRule(description, (column,), lambda _: col(column).isin(*values))


def forbids(
    description: str, condition: Callable[[], Column], columns: Sequence[str] = ()
) -> Rule:
    """Require that no row matches ``condition`` on the given columns. A null result passes."""
    return RowRule(description, tuple(columns), lambda _: condition())


def is_normalized(column: str) -> Rule:
    """Require lowercase strings with no leading or trailing whitespace. Nulls fail."""
    return RowRule(
        f"{column} is stripped and lowercase",
        (column,),
        lambda _: ~is_true(col(column) == normalize_label(column)),
    )


def not_before(later: str, earlier: str) -> Rule:
    """Require timestamp ``later`` to be at or after ``earlier``. Nulls pass."""
    description = f"{later} is not before {earlier}"
    return RowRule(description, (later, earlier), lambda _: precedes(later, earlier))


def has_column(name: str) -> Rule:
    """Require the table to have the given column."""
    return SchemaRule(f"has column {name}", (), lambda dtypes: name in dtypes)


def no_column_like(substring: str) -> Rule:
    """Require that no column name contains ``substring``."""
    description = f"no column name contains {substring!r}"
    return SchemaRule(
        description, (), lambda dtypes: all(substring not in name for name in dtypes)
    )


def has_type(column: str, *data_types: str) -> Rule:
    """Require the column to have one of the given types, as named in ``DataFrame.dtypes``."""
    description = f"{column} has type {' or '.join(data_types)}"
    return SchemaRule(description, (), lambda dtypes: dtypes.get(column) in data_types)


def same_row_count(other_table: str) -> Rule:
    """Require the same row count as ``other_table``. Each extra or missing row is a violation."""
    return RowCountRule(f"as many rows as {other_table}", (), other_table)


def references(column: str, parent: str, key: str | None = None) -> Rule:
    """Require ``column`` to match the parent's ``key`` (default: the same name). Nulls fail."""
    return ReferenceRule(
        f"{column} is found in {parent}", (column,), parent, key or column
    )
