"""Helpers for building column expressions."""

import math
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, inline, lit, stack, struct, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark reads it literally, including dots. Already quoted names are unchanged."""
    return (
        name
        if len(name) > 1 and name[0] == name[-1] == "`"
        else f"`{name.replace('`', '``')}`"
    )


def unquoted(name: str) -> str:
    """Return the column name as it appears in the schema, without backtick quoting."""
    return quoted(name)[1:-1].replace("``", "`")


def is_finite(*columns: ColumnOrName) -> Column:
    """Return true if all values are finite, else false or null. Spark orders NaN above infinity, so one check suffices."""
    return reduce(operator.and_, (F.abs(column) < math.inf for column in columns))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Build a select list from a mapping of aliases to expressions."""
    return [as_column(value).alias(name) for name, value in columns.items()]


def array_to_columns(array: ColumnOrName, names: Sequence[str]) -> list[Column]:
    """Build a select list that extracts each array element into its own column."""
    return [get(array, index).alias(name) for index, name in enumerate(names)]


def stack_rows(names: Sequence[str], rows: Iterable[Sequence[ColumnOrName]]) -> Column:
    """Build a ``stack`` generator that expands every input row into `rows`, each with one expression per name."""
    rows = list(rows)
    return stack(lit(len(rows)), *chain.from_iterable(rows)).alias(*names)


def with_optimizer_barrier(*columns: ColumnOrName) -> Column:
    """Wrap expensive columns in a single-row generator so the optimizer cannot inline them into filters or lambdas."""
    return inline(F.array(struct(*columns)))
