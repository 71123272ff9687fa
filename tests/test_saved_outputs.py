"""Tests for the side outputs that jobs write to the work directory."""

import pytest

from staylens.models.clients import ClientHistory
from staylens.plans import cleaning, clients, profiling
from tests.support import read_rows, values


def test_drop_incomplete_rows_reports_row_counts(spark, small_dir, store):
    rows_after = cleaning.drop_incomplete_rows(spark, small_dir, store.root).count()
    rows_before = len(read_rows(small_dir, "bookings"))
    assert store.read_record("reports/dropped_rows") == {
        "rows_before": rows_before,
        "rows_after": rows_after,
        "rows_dropped": rows_before - rows_after,
        "dropped_pct": pytest.approx(100 - 100 * rows_after / rows_before),
    }


def test_data_quality_report_writes_detail_reports(spark, small_dir, store):
    summary = profiling.data_quality_report(spark, small_dir, store.root).collect()
    profile = store.read_record("reports/profiled_table")
    assert profile["before_deduplication"] > profile["after_deduplication"]
    assert profile["column_types"]["adr"] == "double"
    assert (
        store.read("reports/incomplete_rows").first().total_rows
        == profile["after_deduplication"]
    )
    assert store.read("reports/first_rows").count() == 10
    top_null_counts = sorted(row.null_count for row in summary)[-15:]
    assert values(store.read("reports/most_nulls"), "null_count") == top_null_counts
    expected_test_count = sum(
        row.random_count + row.non_random_count for row in summary
    )
    assert store.read("reports/missingness_tests").count() == expected_test_count


def test_saved_client_history_includes_all_bookings(spark, small_dir, store):
    clients.client_history_index(spark, small_dir, store.root)
    history = ClientHistory.load(store.child("clients"))
    assert sum(values(history.totals, "history_count")) == len(
        read_rows(small_dir, "bookings")
    )
    ranked = values(
        clients.top_bad_clients(spark, small_dir), "client_rank", "client_email"
    )
    assert history.worst == [email for _, email in ranked]
