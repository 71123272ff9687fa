"""Column validation and alignment for tables with schema drift."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from staylens.functions.text import decimal_text

TOPIC_PREFIX = "comment_topic_"


def require_columns(
    df: DataFrame, required_cols: Iterable[str], table_name: str
) -> None:
    """Raise ``ValueError`` naming the table and its missing columns, if there are any."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise ValueError(
            f"Table {table_name!r} lacks the columns {', '.join(missing_cols)}"
        )


def conform_to_schema(df: DataFrame, expected_types: Mapping[str, str]) -> DataFrame:
    """Ensure that a DataFrame has all the expected columns, preserving any extra ones.

    Missing columns are added as typed nulls, numeric columns that arrive as strings are parsed as
    plain decimals, and ``comment`` is accepted as an alias for ``comments``.
    """
    if "comments" in expected_types and "comments" not in df.columns:
        df = df.withColumnRenamed("comment", "comments")
    actual_types, updates = dict(df.dtypes), {}
    for name, dtype in expected_types.items():
        if name not in actual_types:
            updates[name] = lit(None).cast(dtype)
        elif actual_types[name] == "string" and dtype in ("int", "bigint", "double"):
            updates[name] = decimal_text(name).try_cast("double")
    return df.withColumns(updates) if updates else df


def drop_stale_columns(df: DataFrame) -> DataFrame:
    """Drop topic columns from a previous run and deduplicate column names, keeping the first."""
    names = df.columns
    keep_cols = [
        name for name in dict.fromkeys(names) if not name.startswith(TOPIC_PREFIX)
    ]
    if keep_cols == names:
        return df
    positional_df = df.toDF(*[f"_{position}" for position in range(len(names))])
    return positional_df.select(*[f"_{names.index(name)}" for name in keep_cols]).toDF(
        *keep_cols
    )


def stack(source_col: str = "origin", /, **tables: DataFrame) -> DataFrame:
    """Union tables by column name, null-filling missing columns; ``source_col`` names the table."""
    tagged_dfs = [
        df.select(lit(name).alias(source_col), "*") for name, df in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs)


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [expression.alias(name) for name, expression in columns.items()]


def unpivot_fields(
    df: DataFrame, fields: Mapping[str, Column], *id_cols: Column | str
) -> DataFrame:
    """Unpivot ``fields`` to long format: ``id_cols``, ``field_name`` and ``field_value``.

    This lets a report over many columns run with one scan and one shuffle.
    """
    wide_df = df.select(*id_cols, *named(fields))
    return wide_df.unpivot(
        wide_df.columns[: len(id_cols)], list(fields), "field_name", "field_value"
    )
