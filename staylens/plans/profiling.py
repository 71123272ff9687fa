"""Jobs that profile raw bookings: missing values, value counts, distributions and cancellations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import profiling
from staylens.operators.cleaning import normalise_for_profiling
from staylens.operators.dedup import distinct_stays
from staylens.operators.sizing import repartition_for_parallelism
from staylens.session import run_concurrently
from staylens.sources.store import Store, stage
from staylens.sources.tables import Tables

CURVE_COLUMNS = ("lead_time", "arrival_date_week_number", "days_in_waiting_list", "adr")
PREVIEW_ROWS = 10
GAPPIEST_COLUMNS = 15


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls (including non-finite numbers) and 'none' values per column, ranked by nulls."""
    return profiling.missing_values(
        normalise_for_profiling(Tables(spark, data_dir).bookings)
    )


def incomplete_row_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings with any missing value, to help choose between dropping and imputing."""
    return profiling.incomplete_rows(
        normalise_for_profiling(Tables(spark, data_dir).bookings)
    )


def column_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts and percentages per column, on normalised text and absolute values."""
    bookings = Tables(spark, data_dir).bookings
    return profiling.with_share(
        profiling.value_counts(normalise_for_profiling(bookings)), bookings
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all columns in one scan: counts, ranges, approximate distinct counts and medians."""
    return profiling.sketch_columns(
        normalise_for_profiling(
            repartition_for_parallelism(Tables(spark, data_dir).bookings)
        )
    )


def missingness_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square independence tests between each column's missingness and each text column."""
    return profiling.missingness_tests(
        normalise_for_profiling(
            repartition_for_parallelism(Tables(spark, data_dir).bookings)
        )
    )


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms and smoothed densities of lead time, week, waiting days and daily rate."""
    numeric_df = normalise_for_profiling(
        Tables(spark, data_dir).bookings.select(*CURVE_COLUMNS)
    )
    return profiling.density_curves(numeric_df, CURVE_COLUMNS)


def cancellation_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of six booking attributes and the arrival year by their cancellation rate."""
    tables = Tables(spark, data_dir)
    return profiling.cancellation_rates(tables.bookings, tables.rules)


def status_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate reservation status against six booking attributes and the arrival year."""
    tables = Tables(spark, data_dir)
    return profiling.status_counts(tables.bookings, tables.rules)


def data_quality_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Summarise missing values and missingness tests per column of the deduplicated stays.

    Also saves detailed reports: row counts and schema, a preview, the columns with the most
    nulls, every chi-square test and the number of incomplete rows.
    """
    bookings = Tables(spark, data_dir).bookings
    store = Store.open(spark, work_dir)
    stays = stage(normalise_for_profiling(distinct_stays(bookings)))
    missing_counts, missingness_tests, *_ = run_concurrently(
        spark,
        partial(store.report, "missing_values", profiling.missing_values(stays)),
        partial(store.report, "missingness_tests", profiling.missingness_tests(stays)),
        partial(store.report, "incomplete_rows", profiling.incomplete_rows(stays)),
        partial(
            store.report, "first_rows", stays.orderBy("row_id").limit(PREVIEW_ROWS)
        ),
        lambda: store.report_figures(
            "profiled_table",
            before_deduplication=bookings.count(),
            after_deduplication=stays.count(),
            column_types=dict(bookings.dtypes),
        ),
    )
    store.report(
        "most_nulls",
        missing_counts.filter(missing_counts.null_rank <= GAPPIEST_COLUMNS),
    )
    return profiling.quality_summary(
        missing_counts, profiling.value_counts(stays), missingness_tests
    )
