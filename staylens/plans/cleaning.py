"""Jobs that deduplicate raw bookings, clean their values and encode categorical columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from staylens.operators import cleaning, coding, dedup
from staylens.schema import STAY_KEY
from staylens.sources.store import Store
from staylens.sources.tables import Tables


def drop_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rows that differ only in load order, keeping the first and counting copies."""
    deduplicated = dedup.deduplicate_rows(Tables(spark, data_dir).bookings)
    return deduplicated.select(
        "row_id", "booking_id", "client_email", "source_db", "copies"
    )


def dedup_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stays across booking IDs and files, keeping the first row and counting copies.

    Keys are compared on raw values, so a duplicate spelled differently counts as a separate stay.
    """
    output_columns = (
        "row_id",
        "booking_id",
        "source_db",
        "client_email",
        "hotel",
        "rating",
        "comments",
    )
    return dedup.keep_first(
        Tables(spark, data_dir).bookings, STAY_KEY, columns=output_columns
    )


def clean_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean up case, whitespace, typos, null placeholders and sign errors in every booking."""
    tables = Tables(spark, data_dir)
    bookings = tables.bookings.select(
        "row_id",
        "booking_id",
        "client_email",
        "hotel",
        "arrival_date_month",
        "meal",
        "country",
        "market_segment",
        "distribution_channel",
        "deposit_type",
        "customer_type",
        "reservation_status",
        "agent",
        "company",
        "promo_code",
        "comments",
        "is_canceled",
        "lead_time",
        "adults",
        "children",
        "previous_cancellations",
        "days_in_waiting_list",
        "adr",
        "rating",
    )
    return cleaning.clean(bookings, tables.rules)


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, sign-correctable, missing and out-of-range ratings per source file."""
    return cleaning.audit_ratings(Tables(spark, data_dir).bookings, per=["source_db"])


def drop_incomplete_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Drop bookings with any missing value and report the number of rows dropped."""
    bookings = Tables(spark, data_dir).bookings
    is_complete = cleaning.is_complete(bookings)
    rows_before, rows_after = bookings.agg(count("*"), count_if(is_complete)).first()
    Store.open(spark, work_dir).report_figures(
        "dropped_rows",
        rows_before=rows_before,
        rows_after=rows_after,
        rows_dropped=rows_before - rows_after,
        dropped_pct=(
            100 * (rows_before - rows_after) / rows_before if rows_before else None
        ),
    )
    output_columns = ("row_id", "booking_id", "client_email", "hotel", "adr", "rating")
    return cleaning.normalise(bookings.filter(is_complete).select(*output_columns))


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the seven categorical columns with their fixed codes, using -1 for unknown values."""
    tables = Tables(spark, data_dir)
    return coding.encode(tables.bookings, tables.rules).select(
        "row_id", *coding.CODE_COLUMNS
    )


def repair_category_codes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Clamp unknown codes to each field's range and return row counts with the resulting labels.

    The bookings are saved with their repaired codes as ``repaired_bookings``.
    """
    tables = Tables(spark, data_dir)
    store = Store.open(spark, work_dir)
    encoded = coding.encode(tables.bookings, tables.rules)
    store.write("repaired_bookings", coding.repair_codes(encoded, tables.rules))
    return coding.code_repairs(encoded, tables.rules)


def learn_label_codes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit a label encoding on the observed labels, so values without a rule also get a code.

    Saves the mapping as ``label_codes`` and the encoded bookings as ``coded_bookings``.
    """
    tables = Tables(spark, data_dir)
    store = Store.open(spark, work_dir)
    labelled = coding.with_labels(tables.bookings, tables.rules)
    codes = store.write("label_codes", coding.learn_codes(labelled))
    store.write("coded_bookings", coding.apply_codes(labelled, codes))
    return codes


def unmapped_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spellings with no mapping rule, flagging those found only in incoming bookings."""
    tables = Tables(spark, data_dir)
    incoming = dedup.drop_redeliveries(tables.incoming)
    return cleaning.find_unmapped_spellings(tables.bookings, incoming, tables.rules)
