"""Data quality and distribution reports over all columns of a table at once.

The functions expect the output of ``cleaning.normalise_for_profiling``: normalised text and
finite numbers.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    row_number,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from staylens.functions.core import typed_literal, quoted, translate
from staylens.functions.numbers import array_sum, chi_square_sf, magnitude, percent
from staylens.operators.columns import unpivot_fields
from staylens.operators.ranking import number_rows
from staylens.operators.sizing import limit_partitions
from staylens.schema import ATTRIBUTES, STATUSES, numeric_columns, text_columns
from staylens.sources.rules import CategoryRules

SIGNIFICANCE_LEVEL = 0.05
# 2**14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14


def missing_values(df: DataFrame) -> DataFrame:
    """Return null and 'none' counts and percentages per column, ranked by null count."""
    text_cols = set(text_columns(df))
    counts = _aggregate_per_column(
        df,
        lambda name: {
            "total_rows": "count(*)",
            "null_count": f"count(*) - count({quoted(name)})",
            "none_count": (
                f"count_if({quoted(name)} = 'none')" if name in text_cols else "0L"
            ),
        },
    ).withColumn("missing_count", col("null_count") + col("none_count"))
    kinds = ("null", "none", "missing")
    return counts.select(
        "column_name",
        *[f"{kind}_count" for kind in kinds],
        *[
            percent(f"{kind}_count", "total_rows").alias(f"{kind}_pct")
            for kind in kinds
        ],
        row_number()
        .over(Window.orderBy(desc("null_count"), "column_name"))
        .alias("null_rank"),
    )


def count_remaining_nulls(df: DataFrame) -> DataFrame:
    """Return the null count of each column that contains nulls."""
    counts = _aggregate_per_column(
        df, lambda name: {"null_count": f"count(*) - count({quoted(name)})"}
    )
    return counts.filter("null_count > 0")


def incomplete_rows(df: DataFrame) -> DataFrame:
    """Return a one-row summary counting rows with a null, 'none' or either in any column."""
    text_cols = [quoted(name) for name, dtype in df.dtypes if dtype == "string"]
    any_null = " OR ".join(f"{quoted(name)} IS NULL" for name in df.columns)
    any_none = " OR ".join(f"{name} <=> 'none'" for name in text_cols) or "false"
    counts = df.selectExpr(
        f"{any_null} AS has_null", f"{any_none} AS has_none"
    ).selectExpr(
        "count(*) AS total_rows",
        "count_if(has_null) AS null_rows",
        "count_if(has_none) AS none_rows",
        "count_if(has_null OR has_none) AS either_rows",
    )
    return counts.withColumns(
        {
            f"{kind}_pct": percent(f"{kind}_rows", "total_rows")
            for kind in ("null", "none")
        }
    )


def value_counts(df: DataFrame) -> DataFrame:
    """Count the rows for each distinct value of every column, including null."""

    def count_values(names: list[str], dtype: str, value_col: str) -> DataFrame:
        cast_df = df.selectExpr(
            *[f"{dtype}({quoted(name)}) AS {quoted(name)}" for name in names]
        )
        unpivoted = cast_df.unpivot([], None, "column_name", value_col)
        return unpivoted.groupBy("column_name", value_col).agg(
            count("*").alias("row_count")
        )

    text_counts = count_values(text_columns(df), "string", "text_value")
    numeric_counts = count_values(numeric_columns(df), "double", "number_value")
    return text_counts.unionByName(numeric_counts, allowMissingColumns=True).select(
        "column_name", "text_value", "number_value", "row_count"
    )


def distribution(df: DataFrame, column: str) -> DataFrame:
    """Return the row count and percentage for each value of ``column``."""
    return with_share(df.groupBy(column).agg(count("*").alias("row_count")), df)


def with_share(counts: DataFrame, table: DataFrame) -> DataFrame:
    """Add ``share_pct``: ``row_count`` as a percentage of all rows of the table."""
    return counts.withColumn(
        "share_pct", percent("row_count", table.agg(count("*")).scalar())
    )


def sketch_columns(df: DataFrame) -> DataFrame:
    """Compute counts, ranges, approximate distinct counts and medians, shuffling only sketches."""
    numeric_cols = set(numeric_columns(df))

    def build_aggregates(name: str) -> dict[str, str]:
        column = quoted(name)
        # Hash first so the sketch handles floats and empty strings, which it would otherwise skip.
        hashed = f"if({column} IS NULL, NULL, xxhash64({column}))"
        order_stats = {
            "min_value": f"double(min({column}))",
            "approx_median": f"double(percentile_approx({column}, 0.5, 1000))",
            "max_value": f"double(max({column}))",
        }
        return {
            "value_count": f"count({column})",
            "approx_distinct": f"hll_sketch_estimate(hll_sketch_agg({hashed}, {SKETCH_BITS}))",
            **(
                order_stats
                if name in numeric_cols
                else dict.fromkeys(order_stats, "double(NULL)")
            ),
        }

    return _aggregate_per_column(limit_partitions(df), build_aggregates)


def missingness_tests(df: DataFrame) -> DataFrame:
    """Run chi-square tests of independence between each column's nulls and each text column.

    For a contingency table of value by null/non-null, Pearson's statistic needs only the sum of
    ``null_count**2 / row_count`` over the values. One aggregation by value therefore covers all
    column pairs and no full table is materialised, even though ``comments`` has high cardinality.
    Yates' correction is applied to 2x2 tables; pairs with one value or one outcome are skipped.
    """
    compare_cols = text_columns(df)
    tested_cols = compare_cols + numeric_columns(df)
    flags = [f"_gap{position}" for position in range(len(tested_cols))]
    per_value = (
        df.selectExpr(
            *map(quoted, compare_cols),
            *[
                f"{quoted(n)} IS NULL AS {flag}"
                for n, flag in zip(tested_cols, flags, strict=True)
            ],
        )
        .unpivot(flags, None, "compare_column", "value")
        .filter("value IS NOT NULL")
        .groupBy("compare_column", "value")
        .agg(
            expr("count(*) AS n"),
            *[expr(f"count_if({flag}) AS {flag}") for flag in flags],
        )
    )
    sums = ", ".join(
        f"named_struct('gaps', double(sum({flag})), 'squares', sum({flag} / n * {flag}))"
        for flag in flags
    )
    sums_by_column = map_from_arrays(
        typed_literal(tested_cols, "array<string>"), expr(f"array({sums})")
    )
    pairs = (
        per_value.groupBy("compare_column")
        .agg(
            expr("count(*) - 1 AS dof"),
            expr("double(sum(n)) AS total"),
            expr("double(min(n)) * max(n) AS size_product"),
            sums_by_column.alias("sums"),
        )
        .selectExpr("*", "explode(sums) AS (missing_column, pair)")
        .filter("dof > 0 AND pair.gaps > 0 AND pair.gaps < total")
    )
    row_count = col("total")
    null_count = col("pair.gaps")
    # The sum over all values of (observed nulls - expected nulls)**2 / that value's row count.
    deviation = greatest(
        col("pair.squares") - null_count * null_count / row_count, lit(0.0)
    )
    scale = col("size_product") / row_count
    corrected = greatest(sqrt(deviation * scale) - 0.5, lit(0.0)) ** 2 / scale
    null_variance = null_count * (row_count - null_count) / (row_count * row_count)
    statistic = when(col("dof") == 1, corrected).otherwise(deviation) / null_variance
    return (
        pairs.select(
            "missing_column", "compare_column", "dof", statistic.alias("chi_square")
        )
        .withColumn("p_value", chi_square_sf("chi_square", "dof"))
        .withColumns(
            {
                "p_value": F.round("p_value", 5),
                "non_random": col("p_value") < SIGNIFICANCE_LEVEL,
            }
        )
    )


def quality_summary(
    missing: DataFrame, counts: DataFrame, tests: DataFrame
) -> DataFrame:
    """Summarise ``missing_values``, ``value_counts`` and ``missingness_tests`` per column."""
    distinct_counts = counts.groupBy("column_name").agg(
        expr("count(text_value) + count(number_value) AS distinct_values")
    )
    test_counts = tests.groupBy(col("missing_column").alias("column_name")).agg(
        expr("int(count_if(non_random)) AS non_random_count"),
        expr("int(count_if(NOT non_random)) AS random_count"),
    )
    return (
        missing.select("column_name", "null_count", "none_count", "missing_pct")
        .join(distinct_counts, "column_name", "left")
        .join(test_counts, "column_name", "left")
        .fillna(0, ["distinct_values", "non_random_count", "random_count"])
    )


def density_curves(
    df: DataFrame, columns: Sequence[str], bins: int = 40, sigma: float = 1.5
) -> DataFrame:
    """Build equal-width histograms of numeric columns, with raw and Gaussian-smoothed densities."""
    values = unpivot_fields(
        df, {name: col(name).cast("double") for name in columns}
    ).dropna()
    bounds = values.groupBy("field_name").agg(
        F.min("field_value"), F.max("field_value")
    )
    ranges = {
        name: [low, high] if low < high else [low - 0.5, high + 0.5]
        for name, low, high in bounds.collect()
    }
    field_range = translate("field_name", ranges, "array<double>")
    low = field_range[0]
    span = field_range[1] - field_range[0]
    raw_bin = floor(try_divide((col("field_value") - low) * bins, span))
    histograms = (
        values.groupBy(
            "field_name", least(raw_bin, lit(bins - 1)).cast("int").alias("bin_no")
        )
        .count()
        .groupBy("field_name")
        .agg(
            map_from_entries(collect_list(struct("bin_no", "count"))).alias("counts"),
            F.sum("count").alias("total"),
        )
        .withColumn("bin_no", explode(sequence(lit(0), lit(bins - 1))))
    )

    def count_at(position: Column) -> Column:
        reflected = least(greatest(position, -1 - position), 2 * bins - 1 - position)
        return zeroifnull(try_element_at("counts", reflected))

    radius = round(4 * sigma)
    kernel = [math.exp(-k * k / (2 * sigma**2)) for k in range(-radius, radius + 1)]
    bin_no, width = col("bin_no"), span / bins
    weighted_counts = transform(
        typed_literal(kernel, "array<double>"),
        lambda weight, k: weight * count_at(bin_no + k - radius),
    )
    area = width * col("total")
    return histograms.select(
        col("field_name").alias("column_name"),
        bin_no,
        (low + (bin_no + 0.5) * width).alias("bin_center"),
        count_at(bin_no).alias("row_count"),
        try_divide(count_at(bin_no), area).alias("density"),
        try_divide(array_sum(weighted_counts) / sum(kernel), area).alias(
            "smooth_density"
        ),
    )


def cancellation_rates(bookings: DataFrame, rules: CategoryRules) -> DataFrame:
    """Compute raw bookings' cancellation rate per attribute value, ranked within each attribute."""
    rates = (
        unpivot_fields(
            bookings, _attribute_columns(rules), rules.cancel_flag().alias("flag")
        )
        .groupBy("field_name", "field_value")
        .agg(
            count("*").alias("row_count"),
            count("flag").alias("flagged_rows"),
            avg("flag").alias("cancellation_rate"),
        )
    )
    order_by = [desc_nulls_last("cancellation_rate"), asc_nulls_last("field_value")]
    ranked = number_rows(rates, order_by, "rate_rank", per=["field_name"])
    return ranked.withColumn("rate_rank", col("rate_rank").cast("int"))


def status_counts(bookings: DataFrame, rules: CategoryRules) -> DataFrame:
    """Count cancellations, check-outs, no-shows and other raw bookings per attribute value."""
    status = col("status")
    return (
        unpivot_fields(
            bookings,
            _attribute_columns(rules),
            rules.label("reservation_status").alias("status"),
        )
        .groupBy("field_name", "field_value")
        .agg(
            *[
                count_if(status == name).alias(name.replace("-", "_"))
                for name in STATUSES
            ],
            (count("*") - count_if(status.isin(*STATUSES))).alias("other_status"),
        )
    )


def _attribute_columns(rules: CategoryRules) -> dict[str, Column]:
    year = magnitude("arrival_date_year").cast("string")
    return {field: rules.label(field) for field in ATTRIBUTES} | {
        "arrival_date_year": year
    }


def _aggregate_per_column(
    df: DataFrame, build_aggregates: Callable[[str], Mapping[str, str]]
) -> DataFrame:
    """Evaluate each column's SQL aggregates in a single pass and return one row per column."""
    names = text_columns(df) + numeric_columns(df)
    structs = [
        "struct("
        + ", ".join(
            f"{sql} AS {alias}" for alias, sql in build_aggregates(name).items()
        )
        + ")"
        for name in names
    ]
    stats_by_column = map_from_arrays(typed_literal(names, "array<string>"), "figures")
    return (
        df.selectExpr(f"array({', '.join(structs)}) AS figures")
        .select(explode(stats_by_column).alias("column_name", "figures"))
        .select("column_name", "figures.*")
    )
