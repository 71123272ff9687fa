"""Top-k lists, row numbers and exact order statistics that never sort a large group in one task."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
)

from staylens.functions.core import ColumnOrName, quoted, translate
from staylens.operators.sizing import fits_one_task
from staylens.sources.store import stage

HISTOGRAM_BINS = 1024


def top_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` rows overall or ``per`` group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so even a huge group shuffles only
    its top rows. ``order_by`` should break all ties.
    """
    if not per:
        df = df.orderBy(*order_by).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def collect_ranked_list(value_col: str, rank_col: str) -> Column:
    """Aggregate the values of a ``top_rows`` group into an array in rank order."""
    return sort_array(collect_list(struct(rank_col, value_col)))[value_col]


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    rank_col: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Number all rows from 1, overall or ``per`` group; the group columns must not be null.

    A large DataFrame is sorted across the cluster, and the row numbers in each partition are
    offset by the group's row count in the preceding partitions.
    """
    if fits_one_task(df):
        row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
        return df.withColumn(rank_col, row_number.cast("bigint"))
    sorted_df = stage(
        df.orderBy(*per, *order_by).withColumns(
            {"_run": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partitions = sorted_df.groupBy(*per, "_run").agg(
        count("*").alias("_length"), F.max("_place").alias("_last")
    )
    running_count = F.sum("_length").over(Window.partitionBy(*per).orderBy("_run"))
    offsets = partitions.select(
        *per, "_run", (running_count - col("_last")).alias("_shift")
    )
    global_row_number = col("_place") + col("_shift")
    return sorted_df.join(offsets, [*per, "_run"]).select(
        *map(quoted, df.columns), global_row_number.alias(rank_col)
    )


class _RankSearch(NamedTuple):
    """Search state: the target is the ``rank``-th smallest value between ``low`` and ``high``."""

    low: float
    high: float
    rank: int


def compute_order_statistics(
    df: DataFrame, low: float, high: float, get_ranks: Callable[[int], Sequence[int]]
) -> dict[str, list]:
    """Compute exact k-th smallest values for a small number of groups without sorting the rows.

    ``df`` has a string ``group``, a ``value`` between ``low`` and ``high`` and an integer
    frequency ``weight``. ``get_ranks`` maps a group's total weight to the 1-based target ranks.
    Each scan builds a histogram and narrows every search to one of its bins, so a trillion
    uniformly distributed values take four or five scans and only histograms are shuffled.
    """
    searches = {}
    initial_range = {"search": col("group"), "low": lit(low), "high": lit(high)}
    for group, bins in _collect_histograms(df.withColumns(initial_range)).items():
        for position, rank in enumerate(
            get_ranks(sum(bin_row.weight for bin_row in bins))
        ):
            searches[group, position] = _narrow_search(bins, rank)

    dtype = df.schema["value"].dataType.simpleString()
    while pending := [
        key for key, search in searches.items() if search.low < search.high
    ]:
        ranges = defaultdict(list)
        for search_id, key in enumerate(pending):
            ranges[key[0]].append({"search": search_id, **searches[key]._asdict()})
        group_ranges = translate(
            "group", ranges, f"array<struct<search:int,low:{dtype},high:{dtype}>>"
        )
        candidates = df.select("*", inline(group_ranges)).filter(
            "value BETWEEN low AND high"
        )
        for search_id, bins in _collect_histograms(candidates).items():
            searches[pending[search_id]] = _narrow_search(
                bins, searches[pending[search_id]].rank
            )

    values_by_group = defaultdict(list)
    for (group, _), search in sorted(searches.items()):
        values_by_group[group].append(search.low)
    return dict(values_by_group)


def _collect_histograms(df: DataFrame) -> dict[object, list[Row]]:
    bin_index = expr(f"floor((value - low) / (high - low) * {HISTOGRAM_BINS})")
    bins = df.groupBy("search", bin_index).agg(
        F.sum("weight").alias("weight"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    histograms = defaultdict(list)
    for bin_row in sorted(bins.collect()):
        histograms[bin_row.search].append(bin_row)
    return histograms


def _narrow_search(bins: list[Row], rank: int) -> _RankSearch:
    for bin_row in bins:
        if rank == 1:
            return _RankSearch(bin_row.low, bin_row.low, 1)
        if rank == bin_row.weight:
            return _RankSearch(bin_row.high, bin_row.high, 1)
        if rank < bin_row.weight:
            return _RankSearch(bin_row.low, bin_row.high, rank)
        rank -= bin_row.weight
    raise ValueError("A rank lies beyond its group's total weight")
