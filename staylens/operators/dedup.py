"""Deterministic deduplication that does not depend on physical row order.

These functions use aggregations rather than windows: partial aggregation keeps one candidate per
group in each task before the shuffle, so a row with millions of duplicates causes no skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by, struct, xxhash64

from staylens.functions.core import ColumnOrName, quoted
from staylens.schema import STAY_KEY


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: ColumnOrName = "row_id",
    columns: Sequence[str] | None = None,
    weight_col: str | None = None,
) -> DataFrame:
    """Keep the row with the smallest ``order_by`` per key, adding the group size as ``copies``.

    Null keys compare equal. Pass ``columns`` to prune the other columns before the shuffle.
    ``weight_col`` optionally names a column holding the number of rows each input row represents.
    """
    columns = list(columns or df.columns)
    value_cols = [quoted(name) for name in columns if name not in keys]
    # Spark uses a sort aggregate here; a leading hash short-circuits nearly every key comparison.
    groups = df.groupBy(xxhash64(*map(quoted, keys)), *map(quoted, keys)).agg(
        min_by(struct(*value_cols), order_by).alias("_first"),
        (F.sum(weight_col) if weight_col else count("*")).alias("copies"),
    )
    output_cols = [
        quoted(name) if name in keys else f"_first.{quoted(name)}" for name in columns
    ]
    return groups.selectExpr(*output_cols, "copies")


def deduplicate_rows(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Deduplicate on all columns but ``id_col``, keeping the smallest ID and adding ``copies``."""
    value_cols = [quoted(name) for name in df.columns if name != id_col]
    return df.groupBy(*value_cols).agg(
        F.min(id_col).alias(id_col), count("*").alias("copies")
    )


def distinct_stays(
    bookings: DataFrame,
    columns: Sequence[str] | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Keep the first loaded row of each stay, optionally ``within`` each file or origin."""
    return keep_first(bookings, (*within, *STAY_KEY), "row_id", columns).drop("copies")


def drop_redeliveries(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Drop redelivered rows, assuming that rows with the same ID are exact duplicates."""
    return df.dropDuplicates([id_col])
