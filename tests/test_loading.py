"""Tests for SQLite ingestion and the jobs that track load state. All files are synthetic."""

import sqlite3
from collections import Counter
from contextlib import closing
from datetime import UTC, datetime, timedelta

import pandas as pd
import pytest

from staylens import cli
from staylens.plans import loading
from staylens.schema import STAY_KEY
from staylens.sources.tables import Tables
from tests.support import frame, read_rows, values

NOON = datetime(2026, 1, 1, 12, tzinfo=UTC)


def make_sqlite_database(script: str) -> bytes:
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.executescript(f"PRAGMA user_version = 1; {script}")
        return connection.serialize()


MULTI_TABLE_DB = make_sqlite_database("""
    CREATE TABLE "the ""stays"" " (booking_id, client_email, lead_time, adr, country, "Odd.Name");
    INSERT INTO "the ""stays"" " VALUES
        (1, 'a', 5, ' 9.50 ', 'sgp', 'x'), (2, 'a', 6, '1e3', 'sgp', 'x'),
        ('3.0', NULL, 7.5, 9e999, 'sgp', 'x'), (4, 'a', 5.0, 1, 'sgp', 'x'),
        (5, 'a', '5', 'free', 'sgp', 'x');
    CREATE TABLE feedback (client_email TEXT, rating, comment TEXT);
    INSERT INTO feedback VALUES ('a', 4.5, 'first'), ('a', 1, 'second'), (NULL, '-2', 'anon');
    CREATE TABLE members (client_email TEXT, country TEXT, loyalty_tier TEXT, HOTEL TEXT);
    INSERT INTO members VALUES ('A', 'mys', 'gold', 'shouted');
    CREATE VIEW shown AS SELECT * FROM members;
    CREATE INDEX by_rating ON feedback (rating, client_email, comment);""")
LARGE_DB = make_sqlite_database("""
    CREATE TABLE stays AS
    WITH RECURSIVE n(i) AS (SELECT 0 UNION ALL SELECT i + 1 FROM n WHERE i < 4999)
    SELECT i AS lead_time, 'guest' || i AS client_email FROM n""")
FILES = {
    "a.db": MULTI_TABLE_DB,
    "b.db": make_sqlite_database(
        "CREATE TABLE t (booking_id, lead_time); INSERT INTO t VALUES (8, 7.5), (9, 1)"
    ),
    "keyless.db": make_sqlite_database(
        "CREATE TABLE a (client_email); CREATE TABLE b (guest VARCHAR(9))"
    ),
    "bare.db": make_sqlite_database(""),
    "null.db": None,
    "empty.db": b"",
    "text.db": b"this is no database" * 20,
    "torn.db": LARGE_DB[:-8192] + bytes(8192),
    "upper.DB": LARGE_DB,
}


@pytest.fixture(scope="module")
def files_dir(make_dir):
    rows = [
        {"file_name": n, "modified_at": NOON, "file_bytes": b} for n, b in FILES.items()
    ]
    return make_dir(db_files=rows)


def test_list_database_schemas_reports_tables_and_file_status(spark, files_dir):
    rows = values(loading.list_database_schemas(spark, files_dir))
    assert {(row[0], row[-1]) for row in rows} == {
        ("a.db", "ok"),
        ("b.db", "ok"),
        ("keyless.db", "no_key"),
        ("bare.db", "no_tables"),
        *[(f"{name}.db", "unreadable") for name in ("null", "empty", "text", "torn")],
    }
    assert {row[1] for row in rows if row[0] == "a.db"} == {
        'the "stays" ',
        "feedback",
        "members",
    }
    assert ("a.db", "feedback", "client_email", 0, "TEXT", 3, 1, "ok") in rows
    assert ("keyless.db", "b", "guest", 0, "VARCHAR(9)", 0, 0, "no_key") in rows
    assert ("bare.db", *[None] * 6, "no_tables") in rows


def test_sample_ingestion_matches_pandas_merge(spark, medium_dir):
    merged = []
    for file in sorted(
        read_rows(medium_dir, "db_files"), key=lambda file: file["file_name"]
    ):
        tables = (
            _read_tables_with_pandas(file["file_bytes"])
            if file["file_name"].endswith(".db")
            else []
        )
        if tables and all("client_email" in table for table in tables):
            pdf = tables[0]
            for table in tables[1:]:
                pdf = pdf.merge(table, "outer", "client_email")
            sort_keys = [f"row{index}" for index in range(len(tables))]
            merged += (
                pdf.sort_values(sort_keys)
                .assign(source_db=file["file_name"])
                .to_dict("records")
            )
    deduplicated = {}
    for row in merged:
        row = {name: value for name, value in row.items() if pd.notna(value)}
        row.setdefault("comments", row.get("comment"))
        deduplicated.setdefault(tuple(map(row.get, STAY_KEY)), row)

    columns = (
        "source_db",
        "booking_id",
        "client_email",
        "lead_time",
        "comments",
        "loyalty_tier",
    )
    actual = values(loading.ingest_database_files(spark, medium_dir), *columns)
    assert Counter(actual) == Counter(
        tuple(map(row.get, columns)) for row in deduplicated.values()
    )


def _read_tables_with_pandas(content: bytes | None) -> list[pd.DataFrame]:
    with closing(sqlite3.connect(":memory:")) as connection:
        try:
            connection.deserialize(content or b"no database")
            table_names = connection.execute(
                "SELECT name FROM sqlite_master WHERE type = 'table'"
            ).fetchall()
        except sqlite3.DatabaseError:
            return []
        return [
            pd.read_sql(f'SELECT *, rowid AS row{index} FROM "{name}"', connection)
            for index, (name,) in enumerate(table_names)
        ]


def test_invalid_utf8_cell_preserves_all_rows_and_ok_file_status(
    spark, make_dir, store
):
    # Deliberately corrupt one email address with a Latin-1 byte.
    corrupted_db = LARGE_DB.replace(b"guest4990", b"gu\xe9st4990")
    file = {"file_name": "a.db", "modified_at": NOON, "file_bytes": corrupted_db}
    data_dir = make_dir(db_files=[file])
    ingested_df = loading.ingest_database_files(spark, data_dir, store.root)
    assert values(ingested_df, "lead_time", "client_email") == [
        (n, "gu\ufffdst4990" if n == 4990 else f"guest{n}") for n in range(5000)
    ]
    assert values(store.read("reports/damaged_cells")) == [("a.db", 0, 1, 4990)]
    assert set(
        values(loading.list_database_schemas(spark, data_dir), "file_status")
    ) == {"ok"}


def test_ingest_preserves_all_columns_of_wide_tables(spark, store):
    def make_wide_file(prefix: str, lead_time: int) -> tuple[str, bytes]:
        columns = ", ".join(f"{n} AS {prefix}{n}" for n in range(1_100))
        return f"{prefix}.db", make_sqlite_database(
            f"CREATE TABLE t AS SELECT {lead_time} lead_time, {columns}"
        )

    files_df = frame(
        spark,
        "file_name string, file_bytes binary",
        [make_wide_file("a", 1), make_wide_file("b", 2)],
    )
    ingested_df = loading.ingest(files_df, store)
    assert len(ingested_df.columns) > 2_200
    assert values(ingested_df, "lead_time", "a1099", "b7") == [
        (1, "1099", None),
        (2, None, "7"),
    ]


def test_ingest_supports_custom_join_key(spark, make_dir, store):
    content = make_sqlite_database("""
        CREATE TABLE stays AS SELECT 7 AS guest_no, 'a' AS client_email UNION SELECT 8, 'b';
        CREATE TABLE feedback AS SELECT 8 AS guest_no, 5 AS rating""")
    file = {"file_name": "a.db", "modified_at": NOON, "file_bytes": content}
    loading.ingest_database_files(
        spark, make_dir(db_files=[file]), store.root, "guest_no"
    )
    df = store.read("ingested_bookings")
    assert values(df, "guest_no", "client_email", "rating") == [
        ("7", "a", None),
        ("8", "b", 5),
    ]


def test_ingest_avoids_many_to_many_join_explosion(spark, store):
    cte = "WITH RECURSIVE n(i) AS (SELECT 1 UNION ALL SELECT i + 1 FROM n WHERE i < 30000)"
    content = make_sqlite_database(
        f"""
        CREATE TABLE reviews AS {cte} SELECT 'a' AS client_email, i AS rating FROM n;
        CREATE TABLE stays AS {cte} SELECT 'a' AS client_email, i AS lead_time FROM n"""
    )
    files_df = frame(spark, "file_name string, file_bytes binary", [("a.db", content)])
    assert values(loading.ingest(files_df, store).groupBy("rating").count()) == [
        (1.0, 30_000)
    ]
    assert (
        store.read_record("reports/ingested_rows")["before_deduplication"] == 30_000**2
    )


def test_cli_imports_database_folders(spark, tmp_path):
    for folder in ("old", "new"):
        (tmp_path / folder).mkdir()
    (tmp_path / "old" / "a b.db").write_bytes(MULTI_TABLE_DB)
    (tmp_path / "old" / "notes.txt").write_text("no database")
    with closing(sqlite3.connect(tmp_path / "new" / "logged.db")) as connection:
        connection.executescript(
            "PRAGMA journal_mode = WAL; CREATE TABLE t AS SELECT 6 AS rating"
        )

    folders = {"data-dir": "data", "training-dir": "old", "prediction-dir": "new"}
    cli.main(
        [
            "import_database_folders",
            *[f"--{o}={tmp_path / f}" for o, f in folders.items()],
        ]
    )
    tables = Tables(spark, tmp_path / "data")
    assert values(
        tables.bookings, "row_id", "booking_id", "country", "rating", "source_db"
    )[1:3] == [
        (2, 2, "sgp", None, "a b.db"),
        (3, 3, "sgp", -2, "a b.db"),
    ]
    assert values(tables.incoming.where("recorded_at IS NOT NULL"), "rating") == [6]
    assert values(tables.listing, "file_name") == ["a b.db", "logged.db", "notes.txt"]

    cli.main(
        [
            "top_bad_clients",
            f"--data-dir={tmp_path / 'data'}",
            f"--output={tmp_path / 'out'}",
        ]
    )
    assert values(spark.read.parquet(str(tmp_path / "out")), "client_email") == ["a"]


def test_training_bookings_are_cached_until_latest_file_changes(
    spark, small_dir, make_dir, store
):
    loaded = values(loading.load_training_bookings(spark, small_dir, store.root))
    empty_tables = {"bookings": [], "guest_profiles": []}
    assert (
        values(
            loading.load_training_bookings(spark, make_dir(**empty_tables), store.root)
        )
        == loaded
    )

    file_name = loaded[0][2]
    file_df = loading.load_training_bookings(
        spark, small_dir, store.root, file_name=file_name
    )
    assert set(values(file_df, "source_db")) == {file_name}
    assert store.version("training_bookings") == 0

    modified_files = [
        file | {"modified_at": file["modified_at"] + timedelta(microseconds=1)}
        for file in read_rows(small_dir, "source_files")
    ]
    modified_dir = make_dir(**empty_tables, source_files=modified_files)
    assert loading.load_training_bookings(spark, modified_dir, store.root).isEmpty()


def test_folders_without_databases_return_empty_results(spark, make_dir, caplog):
    data_dir = make_dir(source_files=[])
    assert loading.load_training_bookings(spark, data_dir).isEmpty()
    assert "no database files" in caplog.text
    assert loading.load_prediction_files(spark, data_dir).isEmpty()
    assert loading.pick_newest_files(spark, data_dir).isEmpty()


def test_loads_single_prediction_file_by_name(spark, medium_dir):
    file_name = loading.load_prediction_files(spark, medium_dir).first().source_db
    loaded_df = loading.load_prediction_files(spark, medium_dir, file_name)
    assert set(values(loaded_df, "source_db")) == {file_name}


@pytest.mark.parametrize(
    ("last_run", "reason"),
    [
        (None, "no_manifest"),
        ({"db_timestamp": NOON}, "file_changed"),
        (
            {"db_file": "a.db", "db_timestamp": NOON + timedelta(microseconds=1)},
            "time_changed",
        ),
        ({"db_file": "a.db", "db_timestamp": NOON}, "unchanged"),
    ],
)
def test_pick_newest_files_reports_retrain_reason(spark, make_dir, last_run, reason):
    listing = [
        {
            "file_path": f"data/{name}",
            "folder": "data",
            "file_name": name,
            "modified_at": NOON,
        }
        for name in ("b.db", "a.db", "A.DB")
    ]
    runs = [{"run_id": 1, "trained_time": NOON} | last_run] if last_run else []
    latest_df = loading.pick_newest_files(
        spark, make_dir(source_files=listing, training_runs=runs)
    )
    assert values(latest_df.drop("modified_at")) == [
        ("dashboard", "data/A.DB", 3, None),
        ("training", "data/a.db", 2, reason),
    ]


def test_change_detection_reports_all_files_unchanged_on_rerun(
    spark, small_dir, make_dir, store
):
    runs = read_rows(small_dir, "training_runs")
    future_dated_runs = [
        run | {"db_timestamp": None, "trained_time": NOON.replace(year=2200)}
        for run in runs
    ]
    data_dir = make_dir(training_runs=future_dated_runs)
    first = values(
        loading.detect_changed_files(spark, data_dir, store.root), "file_state"
    )
    second = values(
        loading.detect_changed_files(spark, data_dir, store.root), "file_state"
    )
    assert "changed" in first
    assert second == ["unchanged"] * len(first)
    assert len(set(values(store.read("file_manifest"), "run_id"))) == len(runs) + len(
        first
    )


def test_record_runs_with_overlapping_batches_matches_full_merge(
    spark, awkward_dir, store
):
    runs_df = Tables(spark, awkward_dir).read("training_runs")
    for batch_filter in ("run_id % 2 = 1", "run_id % 3 = 0", "run_id % 2 = 0"):
        merged_df = loading.record_runs(runs_df.where(batch_filter), store)
    assert values(merged_df) == values(loading.merge_run_metadata(spark, awkward_dir))
