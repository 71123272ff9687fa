"""Sort-based exact deduplication in pure Spark SQL.

Normalised texts are range-partitioned using sampled bounds. Each partition is sorted, spilling to
disk if needed, and adjacent texts are compared in full. Bounds end with a hash of the document ID,
so a large duplicate group can span many partitions. These groups are merged afterwards using one
row per partition. Equality is always determined by content, never by a hash.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    equal_null,
    expr,
    first,
    get,
    lag,
    left,
    length,
    lit,
    lpad,
    min_by,
    pmod,
    replace,
    row_number,
    rpad,
    sha2,
    startswith,
    struct,
    substring,
    when,
    xxhash64,
)

from staylens.functions.core import typed_literal
from staylens.operators.sizing import task_count_for_bytes
from staylens.sources.store import stage

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
SAMPLES_PER_RANGE = 32
# The number of ranges scales with input size and is capped to limit the sample and bounds array.
# Past the cap, ranges get larger instead, which only increases sort spill.
BYTES_PER_RANGE = 64 * 2**20
MAX_RANGES = 2**14
# The sort key is a hex string: a content prefix, a content hash to distinguish texts with the same
# prefix, and an ID hash to distinguish duplicates.
PREFIX_BYTES = 12
CONTENT_KEY_LENGTH = 2 * PREFIX_BYTES + 16

Normaliser = Callable[[Column], Column]


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(lambda acc, char: replace(acc, lit(char)), ASCII_WHITESPACE, text)


def find_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = without_white_space
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Among texts that are equal after normalisation, the longest in code points is kept, with ties
    broken by smallest ID (nulls last). Null text is treated as empty. Identical rows also count as
    duplicates, so exactly one row per group is ``kept``. Text is never truncated, other columns
    are ignored, and empty input produces empty output.
    """
    marked = _sort_and_mark_runs(
        docs.select("doc_id", "text"), normalise, sha2("content", 256)
    )
    range_window = Window.partitionBy("range").orderBy("place")
    run_window = Window.partitionBy("range", "run")
    runs = stage(
        marked.withColumn("run", count_if("opens_run").over(range_window)).withColumns(
            {
                "run_id": min_by("doc_id", "place").over(run_window),
                "run_size": count("*").over(run_window),
            }
        )
    )
    group_window = _boundary_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundary_runs = runs.filter("seam_content IS NOT NULL").select(
        "range",
        "run",
        first("doc_id").over(group_window).alias("sewn_id"),
        F.sum("run_size").over(group_window).alias("sewn_size"),
        row_number().over(_boundary_window()).alias("sewn_rank"),
    )
    return runs.join(broadcast(boundary_runs), ["range", "run"], "left").selectExpr(
        "doc_id",
        "coalesce(sewn_id, run_id) AS keep_id",
        "coalesce(sewn_size, run_size) AS group_size",
        "opens_run AND coalesce(sewn_rank, 1) = 1 AS kept",
        "payload AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = without_white_space
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates`` with all columns, using one shuffle."""
    first_rows = stage(
        _sort_and_mark_runs(docs, normalise, col("row")).filter("opens_run")
    )
    duplicates = (
        first_rows.filter("seam_content IS NOT NULL")
        .select(
            "range", "place", row_number().over(_boundary_window()).alias("sewn_rank")
        )
        .filter("sewn_rank > 1")
    )
    return first_rows.join(
        broadcast(duplicates), ["range", "place"], "left_anti"
    ).select("payload.*")


def _dedup_order() -> list[Column]:
    return [desc("length"), asc_nulls_last("doc_id")]


def _boundary_window() -> WindowSpec:
    """Partition boundary runs by content. With two boundaries per range, they can be broadcast."""
    return Window.partitionBy("seam_content").orderBy(*_dedup_order(), "range")


def _sort_and_mark_runs(
    docs: DataFrame, normalise: Normaliser, payload: Column
) -> DataFrame:
    """Sort each range partition and flag the first (highest-ranked) row in each run of duplicates.

    ``payload`` is the expression to retain per row; it can reference ``row`` and ``content``.
    """
    num_ranges = min(task_count_for_bytes(docs, BYTES_PER_RANGE), MAX_RANGES)
    df = docs.select(struct("*").alias("row"))
    text = coalesce("row.text", lit(""))
    content = normalise(text).cast("binary")
    range_window = Window.partitionBy("range").orderBy("content", *_dedup_order())
    return (
        _assign_ranges(df, content, _sample_range_bounds(df, content, num_ranges))
        .repartitionById(num_ranges, "range")
        # Recompute the content here so that only one copy of each text is shuffled.
        .withColumns(
            {"content": content, "length": length(text), "doc_id": col("row.doc_id")}
        )
        .withColumns(
            {
                "place": row_number().over(range_window),
                "opens_run": ~equal_null(lag("content").over(range_window), "content"),
            }
        )
        .select(
            "range",
            "place",
            "opens_run",
            "doc_id",
            "length",
            payload.alias("payload"),
            expr("if(opens_run AND on_seam, content, NULL) AS seam_content"),
        )
    )


def _with_sort_key(df: DataFrame, content: Column) -> DataFrame:
    prefix = rpad(F.hex(substring("content", 1, PREFIX_BYTES)), 2 * PREFIX_BYTES, "0")
    hashes = [
        lpad(F.hex(xxhash64(name)), 16, "0") for name in ("content", "row.doc_id")
    ]
    key = concat(prefix, *hashes).alias("key")
    return df.withColumn("content", content).select("row", key)


def _sample_range_bounds(df: DataFrame, content: Column, num_ranges: int) -> list[str]:
    """Sample up to ``num_ranges - 1`` sort keys that split the rows into roughly equal ranges."""
    sample_size = SAMPLES_PER_RANGE * num_ranges
    modulus = max(df.count() // sample_size, 1)
    sampled = df.filter(pmod(F.hash("row.doc_id"), lit(modulus)) == 0)
    keys = (
        _with_sort_key(sampled, content)
        .select("key")
        .orderBy(F.hash("key"))
        .limit(2 * sample_size)
    )
    sample = sorted(keys.toArrow()["key"].to_pylist())
    return sorted(
        {sample[len(sample) * i // num_ranges] for i in range(1, num_ranges) if sample}
    )


def _assign_ranges(df: DataFrame, content: Column, bounds: list[str]) -> DataFrame:
    """Assign ``range`` by binary search. ``on_seam`` rows may have duplicates in other ranges."""
    bounds_array = typed_literal(bounds, "array<string>")
    key = col("key")
    steps = typed_literal(
        [2**n for n in reversed(range(len(bounds).bit_length()))], "array<int>"
    )

    def advance(index: Column, step: Column) -> Column:
        return when(key >= get(bounds_array, index + step - 1), index + step).otherwise(
            index
        )

    def matches_bound(index: Column) -> Column:
        return startswith(get(bounds_array, index), left(key, lit(CONTENT_KEY_LENGTH)))

    range_id = col("range")
    return (
        _with_sort_key(df, content)
        .withColumn("range", aggregate(steps, lit(0), advance))
        .select(
            "row",
            "range",
            (matches_bound(range_id - 1) | matches_bound(range_id)).alias("on_seam"),
        )
    )
