"""Equi-joins that handle skewed join keys.

Typical hot keys are a tour operator's address, a missing address and boilerplate comments.
Adaptive query execution splits skewed partitions for some plans only, and never for a full outer
join, so hot keys are salted here.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    equal_null,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from staylens.functions.numbers import total
from staylens.operators.columns import require_columns
from staylens.operators.sizing import can_broadcast, can_shuffle_hash_join
from staylens.session import task_count
from staylens.sources.store import stage

ROWS_PER_SALT_BUCKET = 10_000
# Bounds the broadcast list of salted keys. Any key beyond the limit is smaller than those listed,
# so it holds less than an eighth of an average task's rows and needs no salting.
HOT_KEYS_PER_TASK = 8


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    id_col: str = "row_id",
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Left-join a lookup table with one row per key. ``id_col`` identifies the rows of ``df``."""
    return skew_aware_join(df, lookup, [key], "left", id_col, counted_on=counted_on)


def semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], id_col: str = "row_id"
) -> DataFrame:
    """Return the left rows whose join key exists in ``right``. Keys may repeat on either side."""
    right_keys = right.select(*keys)
    if can_broadcast(right_keys):
        return left.join(broadcast(right_keys), list(keys), "left_semi").select(
            *left.columns
        )
    return skew_aware_join(left, right_keys.distinct(), keys, "inner", id_col)


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    left_id: str,
    right_id: str | None = None,
    match_nulls: bool = False,
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Perform an 'inner', 'left' or 'full' join of DataFrames that share only the key columns.

    A small enough right side is broadcast, except in a full join. Otherwise the key columns are
    scanned for hot keys. The larger side of each hot key is salted by its ID column, and the
    smaller side is replicated to every salt bucket. Omit ``right_id`` if the right side has one
    row per key. A shuffle hash join is then used if that side fits, which avoids sorting and
    spilling the left rows.

    If the left side is expensive to compute, pass an upstream DataFrame with the same rows as
    ``counted_on`` to scan for hot keys instead.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    equal = equal_null if match_nulls else lambda a, b: col(a) == col(b)
    key_conditions = [equal(key, alias) for key, alias in aliases.items()]
    use_shuffle_hash = right_id is None and can_shuffle_hash_join(right)
    fingerprints = _key_fingerprints(left, right, keys)

    def prepare_right(df: DataFrame) -> DataFrame:
        renamed = df.withColumnsRenamed(aliases)
        return renamed.hint("shuffle_hash") if use_shuffle_hash else renamed

    if how != "full" and can_broadcast(right):
        joined = left.join(
            broadcast(right.withColumnsRenamed(aliases)), key_conditions, how
        )
    elif (
        hot_keys := _find_hot_keys(
            counted_on or left, right if right_id else None, fingerprints
        )
    ) is None:
        joined = left.join(prepare_right(right), key_conditions, how)
    else:
        # Null keys that cannot match need no replication, so both sides are split across buckets.
        unmatchable = (
            lit(False) if match_nulls else reduce(operator.or_, map(isnull, keys))
        )
        split_left = col("_split_left")
        left = _salt_rows(
            left, hot_keys, fingerprints, left_id, split_left | unmatchable, "_left"
        )
        right = _salt_rows(
            right,
            hot_keys,
            fingerprints,
            right_id or keys[0],
            ~split_left | unmatchable,
            "_right",
        )
        salt_condition = col("_left_slice") == col("_right_slice")
        # Drop unmatched replicas: the same row has a match in another salt bucket.
        unmatched_replica = "(_left_copy AND _right_slice IS NULL) OR (_right_copy AND _left_slice IS NULL)"
        joined = (
            left.join(prepare_right(right), [*key_conditions, salt_condition], how)
            .filter(f"NOT ({unmatched_replica})")
            .drop("_left_slice", "_left_copy", "_right_slice", "_right_copy")
        )
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def merge_tables(
    tables: Mapping[str, DataFrame], keys: Sequence[str], row_keys: Mapping[str, str]
) -> DataFrame:
    """Full-outer-join named tables in order, suffixing shared non-key columns with _x and _y.

    The join is null-safe and duplicate keys fan out; use ``merge_fanout`` to check by how much.
    ``row_keys`` maps each table name to a row ID column that exists only in that table.
    """
    for name, table in tables.items():
        require_columns(table, keys, name)
    (first_name, merged), *remaining = tables.items()
    id_cols = [row_keys[first_name]]
    for name, table in remaining:
        shared_cols = set(merged.columns) & set(table.columns) - set(keys)
        left = merged.withColumn("_id", xxhash64(*id_cols)).withColumnsRenamed(
            {column: f"{column}_x" for column in shared_cols}
        )
        right = table.withColumnsRenamed(
            {column: f"{column}_y" for column in shared_cols}
        )
        merged = skew_aware_join(
            left, right, keys, "full", "_id", row_keys[name], match_nulls=True
        )
        id_cols.append(row_keys[name])
    return merged.drop("_id")


def merge_fanout(
    left: DataFrame, right: DataFrame, keys: Sequence[str], per: str
) -> DataFrame:
    """Compute a full outer join's fan-out for each value of ``per``, using only key counts."""
    left_rows = col("left_rows")
    right_rows = col("right_rows")
    return (
        _count_join_keys(left, right, keys)
        .groupBy(per)
        .agg(
            F.sum(left_rows).alias("left_rows"),
            F.sum(right_rows).alias("right_rows"),
            F.sum("joined_rows").alias("merged_rows"),
            total(left_rows, where=right_rows == 0).alias("unmatched_left"),
            total(right_rows, where=left_rows == 0).alias("unmatched_right"),
            count_if((left_rows > 1) & (right_rows > 1)).alias("many_to_many_keys"),
            F.max("joined_rows").alias("largest_key_rows"),
        )
    )


def _count_join_keys(
    left: DataFrame, right: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    tagged_keys = left.select(*keys, lit(True).alias("_on_left"))
    if right is not None:
        tagged_keys = tagged_keys.unionByName(
            right.select(*keys, lit(False).alias("_on_left"))
        )
    counts = tagged_keys.groupBy(*keys).agg(
        expr("count_if(_on_left) AS left_rows"),
        expr("count_if(NOT _on_left) AS right_rows"),
    )
    return counts.selectExpr(
        "*", "greatest(left_rows, 1) * greatest(right_rows, 1) AS joined_rows"
    )


def _key_fingerprints(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> dict[str, Column]:
    """Build key expressions for hot key detection, hashing strings to reduce shuffle size.

    A hash collision with a hot key is harmless: the colliding key is just salted too.
    """
    shared_dtypes = set(left.dtypes) & set(right.dtypes)
    return {
        key: xxhash64(key) if (key, "string") in shared_dtypes else col(key)
        for key in keys
    }


def _find_hot_keys(
    left: DataFrame, right: DataFrame | None, fingerprints: dict[str, Column]
) -> DataFrame | None:
    """Return each hot key's fingerprint, bucket count and side to split, or None if none is hot."""
    num_tasks = task_count(left.sparkSession)
    keys = list(fingerprints)
    hot_keys = stage(
        _count_join_keys(
            left.withColumns(fingerprints),
            right and right.withColumns(fingerprints),
            keys,
        )
        .filter(col("joined_rows") > ROWS_PER_SALT_BUCKET)
        .orderBy(desc("joined_rows"), *keys)
        .limit(HOT_KEYS_PER_TASK * num_tasks)
        .select(
            *[col(key).alias(f"_hot_{key}") for key in keys],
            expr(
                f"least(ceil(joined_rows / {ROWS_PER_SALT_BUCKET}), {4 * num_tasks}) AS _slices"
            ),
            expr("left_rows >= right_rows AS _split_left"),
        )
    )
    return None if hot_keys.isEmpty() else hot_keys


def _salt_rows(
    df: DataFrame,
    hot_keys: DataFrame,
    fingerprints: dict[str, Column],
    id_col: str,
    should_split: Column,
    prefix: str,
) -> DataFrame:
    """Assign each row a salt bucket, or replicate it to all buckets if the other side is split."""
    num_buckets = coalesce("_slices", lit(1))
    is_replica = coalesce(~should_split, lit(False))
    row_salt = array(pmod(xxhash64(id_col), num_buckets))
    salts = when(is_replica, sequence(lit(0), num_buckets - 1)).otherwise(row_salt)
    is_hot = [
        equal_null(fingerprint, f"_hot_{key}")
        for key, fingerprint in fingerprints.items()
    ]
    return (
        df.join(broadcast(hot_keys), is_hot, "left")
        .select(
            "*",
            is_replica.alias(f"{prefix}_copy"),
            explode(salts).alias(f"{prefix}_slice"),
        )
        .drop(*hot_keys.columns)
    )
