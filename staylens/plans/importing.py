"""Initialise a Parquet data directory from folders of SQLite files."""

from pyspark.sql import DataFrame, SparkSession

from staylens.operators.ingestion import as_bookings
from staylens.operators.joins import join_lookup
from staylens.operators.manifests import PREDICTION_FOLDER, TRAINING_FOLDER
from staylens.plans.loading import ingest
from staylens.sources import sqlite_files
from staylens.sources.store import Store

BOOKING_TABLES = {TRAINING_FOLDER: "bookings", PREDICTION_FOLDER: "incoming_bookings"}


def import_database_folders(
    spark: SparkSession,
    data_dir: str,
    training_dir: str,
    prediction_dir: str,
    work_dir: str | None = None,
    join_key: str = sqlite_files.JOIN_KEY,
) -> DataFrame:
    """Write ``bookings``, ``incoming_bookings`` and ``source_files`` from two folders of databases.

    Fails if any of these tables already exists. Returns the source file listing.
    To retrain whenever a new file arrives, use ``train_from_folder``.
    """
    store = Store.open(spark, work_dir)
    folders = {TRAINING_FOLDER: training_dir, PREDICTION_FOLDER: prediction_dir}
    for folder, table_name in BOOKING_TABLES.items():
        files = sqlite_files.read_files(spark, folders[folder])
        bookings = as_bookings(ingest(files, store.child(table_name), join_key))
        if folder == PREDICTION_FOLDER:
            file_timestamps = files.selectExpr(
                "file_name AS source_db", "modified_at AS recorded_at"
            )
            bookings = join_lookup(bookings, file_timestamps, "source_db")
        bookings.write.parquet(f"{data_dir}/{table_name}.parquet")
    listing = sqlite_files.list_files(spark, **folders)
    listing.write.parquet(f"{data_dir}/source_files.parquet")
    return listing
