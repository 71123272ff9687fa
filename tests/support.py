"""Test helpers for building DataFrames, running DuckDB SQL and comparing unordered results."""

import math
import shutil
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staylens.schema import BOOKING_TYPES

RULE_TABLES = ("category_rules", "tag_keywords", "stop_words")
DATA_TABLES = (
    "bookings",
    "incoming_bookings",
    "guest_profiles",
    "db_files",
    "source_files",
    "training_runs",
    "score_requests",
    "model_scores",
    "comment_vectors",
    "sentence_model",
)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_tables(
    output_dir: Path, sample_dir: str, overrides: dict[str, list[dict] | None]
) -> str:
    """Copy the sample tables, applying row overrides and omitting tables set to None."""
    for name in (*RULE_TABLES, *DATA_TABLES):
        source = f"{sample_dir}/{name}.parquet"
        target = output_dir / f"{name}.parquet"
        if name not in overrides:
            shutil.copyfile(source, target)
        elif overrides[name] is not None:
            pq.write_table(
                pa.Table.from_pylist(overrides[name], pq.read_schema(source)), target
            )
    return str(output_dir)


def frame(spark: SparkSession, schema: str, rows: list[tuple | dict]) -> DataFrame:
    """Create a DataFrame from a DDL schema and rows. Dict rows may omit columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    names = arrow_schema.names
    records = [
        r if isinstance(r, dict) else dict(zip(names, r, strict=True)) for r in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def numbered(rows: list[dict], start: int = 1) -> list[dict]:
    """Add a sequential ``row_id`` and a default ``source_db`` to booking rows that lack them."""
    return [
        {"row_id": n, "source_db": "a.db"} | row for n, row in enumerate(rows, start)
    ]


def bookings(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a raw bookings DataFrame, filling unspecified columns with null."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in BOOKING_TYPES.items()
    )
    return frame(spark, schema, numbered(rows))


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as sorted scalars if exactly one column is given."""
    rows = (df.select(*columns) if columns else df).collect()
    sorted_rows = sorted(
        map(tuple, rows), key=lambda row: [(v is not None, v) for v in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def collect_by_key(df: DataFrame, key: str = "row_id") -> dict:
    """Collect rows into a dict indexed by the ``key`` column, which must be unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def f1_gain(pairs: list[tuple]) -> float:
    """Return the weighted F1 of (actual, predicted) pairs minus the majority-class baseline."""
    actual = Counter(t for t, _ in pairs)
    predicted = Counter(p for _, p in pairs)
    correct = Counter(t for t, p in pairs if t == p)
    f1_sum = sum(
        n * 2 * correct[label] / (n + predicted[label]) for label, n in actual.items()
    )
    max_support = max(actual.values())
    return (f1_sum - max_support * 2 * max_support / (max_support + len(pairs))) / len(
        pairs
    )


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point error."""
    assert _columns(actual) == _columns(expected)
    rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    mismatches = [
        pair for pair in zip(rows, expected_rows, strict=False) if not close(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; found and expected: {mismatches[0]}"
    assert len(rows) == len(
        expected_rows
    ), f"{len(rows)} rows instead of {len(expected_rows)}"


def close(one, other) -> bool:
    """Compare nested values, tolerating floating-point error caused by summation order."""
    if one == other:
        return True
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-10)
    if isinstance(one, (list, tuple)) and isinstance(other, (list, tuple)):
        return len(one) == len(other) and all(map(close, one, other))
    return False


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {format_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    non_float_indices = [
        i for i, (_, dtype) in enumerate(_columns(table)) if "double" not in dtype
    ]
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(
        rows, key=lambda row: (repr([row[i] for i in non_float_indices]), repr(row))
    )
