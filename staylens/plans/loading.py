"""Jobs that ingest bookings and track their source files."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, struct

from staylens.functions.numbers import total
from staylens.operators import ingestion, manifests
from staylens.operators.columns import stack
from staylens.operators.dedup import distinct_stays, keep_first
from staylens.operators.joins import semi_join, merge_fanout, merge_tables
from staylens.schema import STAY_KEY
from staylens.session import run_concurrently
from staylens.sources import sqlite_files
from staylens.sources.files import temporary_scratch
from staylens.sources.keyed_table import KeyedTable
from staylens.sources.sqlite_files import JOIN_KEY
from staylens.sources.state import find_state, new_state
from staylens.sources.store import Store, stage
from staylens.sources.tables import Tables

log = logging.getLogger(__name__)

GUEST_KEY = ("source_db", "client_email")


def list_database_schemas(
    spark: SparkSession, data_dir: str, join_key: str = JOIN_KEY
) -> DataFrame:
    """List the tables and columns of each database file and whether its tables can be joined.

    ``file_status`` is 'ok', 'no_key' (one of several tables lacks the join key),
    'no_tables' or 'unreadable'.
    """
    files = Tables(spark, data_dir).read("db_files")
    return sqlite_files.catalogue(_filter_database_files(files), join_key)


def ingest_database_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    join_key: str = JOIN_KEY,
) -> DataFrame:
    """Ingest the database files into one table with one row per stay, tagged by source file."""
    files = Tables(spark, data_dir).read("db_files")
    return ingest(files, Store.open(spark, work_dir), join_key).select(
        "source_db",
        "booking_id",
        "client_email",
        "hotel",
        "lead_time",
        "adr",
        "rating",
        "comments",
        "loyalty_tier",
    )


def ingest(files: DataFrame, store: Store, join_key: str = JOIN_KEY) -> DataFrame:
    """Join each file's tables on the join key, union the results and deduplicate stays.

    Overwrites the ``ingested_bookings`` table, which has every column found in any file. Invalid
    files do not fail the job; they are listed with a reason in the ``rejected_files`` report. Rows
    with invalid UTF-8 are kept, and the affected cells are counted in the ``damaged_cells`` report.
    """
    with temporary_scratch():
        unpacked = stage(
            sqlite_files.unpack(
                _filter_database_files(files), ingestion.EXPECTED, join_key
            )
        )
        rejected_files = store.report(
            "rejected_files", ingestion.rejected_files(unpacked)
        )
        merged, extra_columns, _ = run_concurrently(
            store.spark,
            partial(ingestion.merge_file_tables, unpacked, rejected_files),
            partial(ingestion.other_names, unpacked, rejected_files),
            partial(store.report, "damaged_cells", ingestion.damaged_cells(unpacked)),
        )
        stays = ingestion.as_columns(
            ingestion.first_of_each_stay(merged), extra_columns, join_key
        )
        ingested = store.write("ingested_bookings", stays)
    raw_count, deduplicated_count = ingested.agg(total("copies"), count("*")).first()
    store.report_figures(
        "ingested_rows",
        before_deduplication=raw_count,
        after_deduplication=deduplicated_count,
    )
    return ingested


def merge_guest_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join bookings and guest profiles on source file and raw email address.

    The join is null-safe on email. An email duplicated on both sides causes many-to-many fan-out.
    """
    tables = Tables(spark, data_dir)
    return _join_guest_profiles(tables.bookings, tables.read("guest_profiles")).select(
        "row_id",
        "profile_id",
        *GUEST_KEY,
        "booking_id",
        "country_x",
        "country_y",
        "loyalty_tier",
    )


def merge_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-file fan-out of joining bookings to profiles, without running the join."""
    tables = Tables(spark, data_dir)
    audit = merge_fanout(
        tables.bookings, tables.read("guest_profiles"), GUEST_KEY, "source_db"
    )
    return audit.withColumnsRenamed(
        {
            "left_rows": "booking_rows",
            "right_rows": "profile_rows",
            "unmatched_left": "unmatched_bookings",
            "unmatched_right": "unmatched_profiles",
        }
    )


def load_training_bookings(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    file_name: str | None = None,
) -> DataFrame:
    """Load the training folder's bookings with their guest profiles, one row per stay.

    The result is cached in the store, keyed by the name and modification time of the folder's
    newest file. Passing ``file_name`` loads only that file and bypasses the cache.
    """
    tables = Tables(spark, data_dir)
    store = Store.open(spark, work_dir)
    files = manifests.databases(tables.listing, manifests.TRAINING_FOLDER)
    if file_name:
        bookings = _load_training_files(
            tables, files.filter(col("file_name") == file_name)
        )
    else:
        cache_key = manifests.training_stamp(tables.listing)
        if cache_key["db_file"] is None:
            log.warning("The training folder has no database files")
        cached_state = find_state(
            store, ["bookings"], cache_key, name="training_bookings"
        )
        if not cached_state:
            with new_state(store, cache_key, name="training_bookings") as cached_state:
                cached_state.write("bookings", _load_training_files(tables, files))
        bookings = cached_state.read("bookings")
    return bookings.select(
        "row_id",
        "profile_id",
        *GUEST_KEY,
        "booking_id",
        "hotel",
        "country_x",
        "country_y",
        "loyalty_tier",
        "rating",
    )


def load_prediction_files(
    spark: SparkSession, data_dir: str, file_name: str | None = None
) -> DataFrame:
    """Load the prediction folder, or only ``file_name`` within it, with one row per stay.

    ``copies`` is the stay's row count before deduplication. Returns an empty result if there are
    no files or all files are empty.
    """
    output_columns = (
        "row_id",
        "booking_id",
        "source_db",
        "client_email",
        "hotel",
        "reservation_status",
        "recorded_at",
    )
    return load_prediction_batch(Tables(spark, data_dir), file_name, output_columns)


def load_prediction_batch(
    tables: Tables, file_name: str | None = None, columns: tuple[str, ...] | None = None
) -> DataFrame:
    """Return deduplicated stays from the database files listed in the prediction folder."""
    files = manifests.databases(tables.listing, manifests.PREDICTION_FOLDER)
    if file_name:
        files = files.filter(col("file_name") == file_name)
    return keep_first(
        manifests.rows_from(tables.incoming, files), STAY_KEY, columns=columns
    )


def union_booking_sources(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Union historical and incoming bookings by name into ``all_bookings``, tagged by origin."""
    tables = Tables(spark, data_dir)
    unioned = stack(history=tables.bookings, incoming=tables.incoming)
    all_bookings = Store.open(spark, work_dir).write("all_bookings", unioned)
    return all_bookings.select(
        "origin",
        "source_db",
        "row_id",
        "booking_id",
        "client_email",
        "agent",
        "company",
        "promo_code",
        "rating",
        "recorded_at",
    )


def union_deduplicated_stays(tables: Tables) -> DataFrame:
    """Union historical and incoming bookings, deduplicate per ``origin`` and stage the result."""
    unioned = stack(history=tables.bookings, incoming=tables.incoming)
    return stage(distinct_stays(unioned, within=["origin"]))


def pick_newest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the latest training and dashboard files and report whether retraining is needed."""
    tables = Tables(spark, data_dir)
    latest_file = manifests.newest_training_file(tables.listing)
    return stack(
        "used_for",
        training=manifests.with_retrain_reason(
            latest_file, tables.read("training_runs")
        ),
        dashboard=manifests.dashboard_file(tables.listing),
    ).select("used_for", "file_path", "modified_at", "candidates", "retrain_reason")


def detect_changed_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Detect training files that are new or changed since their last run and update the manifest.

    Returns the file states before the update. The ``file_manifest`` table stores the run log plus
    the detected files, and is read by later checks that use the same work directory.
    """
    tables = Tables(spark, data_dir)
    store = Store.open(spark, work_dir)
    runs = tables.read("training_runs")
    if store.has("file_manifest"):
        runs = runs.unionByName(store.read("file_manifest")).distinct()
    file_states = manifests.file_states(tables.listing, runs)
    store.write("file_manifest", manifests.updated_manifest(runs, file_states))
    return file_states.drop("last_trained_time")


def merge_run_metadata(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the run log into one metadata record per file, keeping each key's latest value."""
    return record_runs(
        Tables(spark, data_dir).read("training_runs"), Store.open(spark, work_dir)
    )


def record_runs(runs: DataFrame, store: Store) -> DataFrame:
    """Upsert runs into the ``run_metadata`` table and return that table.

    Runs are also upserted by id into ``run_log``, from which the affected files' metadata is
    recomputed. This makes the update idempotent and independent of batching and arrival order.
    """
    run_log = KeyedTable(store.child("run_log"), ["run_id"])
    metadata = KeyedTable(store.child("run_metadata"), ["db_file"])
    run_log.upsert(runs)
    affected_file_runs = semi_join(run_log.read(), runs, ["db_file"], "run_id")
    metadata.upsert(manifests.current_metadata(affected_file_runs))
    return metadata.read()


def _filter_database_files(files: DataFrame) -> DataFrame:
    return files.filter(col("file_name").endswith(manifests.EXTENSION))


def _join_guest_profiles(bookings: DataFrame, profiles: DataFrame) -> DataFrame:
    return merge_tables(
        {"bookings": bookings, "guest_profiles": profiles},
        GUEST_KEY,
        row_keys={"bookings": "row_id", "guest_profiles": "profile_id"},
    )


def _load_training_files(tables: Tables, files: DataFrame) -> DataFrame:
    profiles = manifests.rows_from(tables.read("guest_profiles"), files, "profile_id")
    # Deduplicate early to avoid join fan-out; only each guest's first profile can reach the output.
    first_profiles = keep_first(profiles, GUEST_KEY, "profile_id").drop("copies")
    joined = _join_guest_profiles(
        manifests.rows_from(tables.bookings, files), first_profiles
    )
    dedup_order = struct(isnull("row_id"), "row_id", "profile_id")
    return keep_first(joined, STAY_KEY, dedup_order).drop("copies")
