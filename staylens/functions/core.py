"""Helpers shared by the other expression modules."""

import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    lit,
    transform,
    try_element_at,
    when,
)

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def typed_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build an array or map literal of the given SQL type, sent to the JVM as one JSON string."""
    return from_json(lit(json.dumps(value)), data_type)


def translate(key: ColumnOrName, mapping: Mapping[str, Any], data_type: str) -> Column:
    """Look up a string key in a small static mapping, returning null if it is missing."""
    return try_element_at(
        typed_literal(dict(mapping), f"map<string,{data_type}>"), to_column(key)
    )


def first_match(cases: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN from (condition, value) pairs. Null conditions are treated as false."""
    (condition, value), *remaining_cases = cases
    case_expr = when(condition, value)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating the expensive ``value`` only once per row.

    Spark does not eliminate common subexpressions inside array lambdas, so without this a
    tokeniser referenced three times would run three times.
    """
    return transform(array(value), func)[0]
