"""Tests for the general-purpose operators, covering results and physical plans."""

import random

import pytest
from pyspark.sql.functions import desc

from staylens.operators import joins, ranking
from staylens.operators.categories import build_form_options, with_revenue
from staylens.operators.columns import conform_to_schema, drop_stale_columns
from staylens.operators.dedup import distinct_stays, keep_first
from staylens.operators.profiling import density_curves, missingness_tests
from staylens.operators.scoring import prepare_requests
from staylens.sources.tables import Tables
from tests.support import assert_same_rows, bookings, frame, get_physical_plan, values

LEFT = list(
    enumerate(["hot"] * 60 + ["both"] * 4 + [None] * 9 + ["left"] * 20 + ["one"])
)
RIGHT_ROWS = list(
    enumerate(["hot"] * 2 + ["both"] * 30 + [None] * 3 + ["right"] * 20 + ["one"])
)


def test_merge_tables_suffixes_shared_columns(spark):
    tables = {
        "stays": frame(
            spark,
            "s int, key string, note string",
            [(1, "a", "stay"), (2, None, "anon")],
        ),
        "reviews": frame(spark, "r int, key string", [(3, "b"), (4, None)]),
        "members": frame(spark, "m int, key string, note string", [(5, "b", "member")]),
    }
    merged_df = joins.merge_tables(
        tables, ["key"], {"stays": "s", "reviews": "r", "members": "m"}
    )
    assert values(merged_df, "key", "s", "r", "m", "note_x", "note_y") == [
        (None, 2, 4, None, "anon", None),
        ("a", 1, None, None, "stay", None),
        ("b", None, 3, 5, None, "member"),
    ]


def test_merge_tables_reports_table_missing_join_key(spark):
    tables = {
        "stays": frame(spark, "id int, key string", []),
        "members": frame(spark, "n int", []),
    }
    with pytest.raises(ValueError, match="'members' lacks the columns key"):
        joins.merge_tables(tables, ["key"], {"stays": "id", "members": "n"})


def test_with_revenue_reports_all_missing_columns(spark):
    with pytest.raises(ValueError, match="adr, previous_cancellations"):
        with_revenue(bookings(spark, []).drop("adr", "previous_cancellations"))


def test_keep_first_preserves_nulls_in_first_row(spark):
    df = frame(
        spark,
        "row_id int, key string, note string",
        [(7, None, "late"), (3, None, None)],
    )
    assert values(keep_first(df, ["key"])) == [(3, None, None, 2)]


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, small_dir):
    plan = get_physical_plan(distinct_stays(Tables(spark, small_dir).bookings))
    assert "partial_min_by" in plan
    assert plan.count("Exchange") == 1


def test_top_rows_applies_limit_before_shuffle(spark):
    df = spark.range(1000).selectExpr("id", "id % 2 AS kind")
    top_df = ranking.top_rows(df, [desc("id")], 2, "place", per=["kind"])
    assert values(top_df, "kind", "place", "id") == [
        (0, 1, 998),
        (0, 2, 996),
        (1, 1, 999),
        (1, 2, 997),
    ]
    assert "Partial" in get_physical_plan(top_df)


def test_order_statistics_match_full_sort(spark):
    rng = random.Random(1)
    clustered = [0.0, 0.5, 1.0] * 20 + [0.5 + rng.random() * 1e-9 for _ in range(300)]
    rows = [(group, value, rng.randint(1, 4)) for group in "ab" for value in clustered]

    def get_ranks(total: int) -> list[int]:
        return [1, total // 3, total // 2, total]

    order_stats = ranking.compute_order_statistics(
        frame(spark, "group string, value double, weight int", rows),
        0.0,
        1.0,
        get_ranks,
    )
    for group in "ab":
        ordered = sorted(
            v for key, v, weight in rows if key == group for _ in range(weight)
        )
        assert order_stats[group] == [
            ordered[rank - 1] for rank in get_ranks(len(ordered))
        ]


def test_form_options_fall_back_to_rules_without_valid_values(spark, rules):
    df = bookings(spark, [{"hotel": "12.5", "meal": "brunch"}, {"hotel": " NaN"}])
    options_df = build_form_options(df, rules).filter("field_name IN ('hotel', 'meal')")
    assert values(options_df) == [
        ("hotel", "airport hotel", "Airport Hotel", True),
        ("hotel", "city hotel", "City Hotel", True),
        ("meal", "brunch", "Brunch", False),
    ]


def test_chi_square_applies_continuity_correction_to_2x2_tables(spark):
    rows = [("a", "same", None)] * 12 + [("a", "same", 1)] * 8
    rows += [("b", "same", None)] * 5 + [("b", "same", 1)] * 25
    result_df = missingness_tests(
        frame(spark, "kind string, constant string, amount int", rows)
    )
    ((missing_col, compared_col, dof, statistic, p_value, non_random),) = values(
        result_df
    )
    assert (missing_col, compared_col, dof, p_value, non_random) == (
        "amount",
        "kind",
        1,
        0.00418,
        True,
    )
    assert statistic == pytest.approx(
        50 * (12 * 25 - 8 * 5 - 25) ** 2 / (20 * 30 * 17 * 33)
    )


def test_density_curves_handle_constant_and_all_null_columns(spark):
    df = frame(spark, "flat int, absent int", [(3, None)] * 4)
    curve = density_curves(df, ["flat", "absent"]).collect()
    assert [(row.column_name, row.bin_no) for row in curve if row.row_count] == [
        ("flat", 20)
    ]
    assert len(curve) == 40
    assert sum(row.smooth_density for row in curve) / 40 == pytest.approx(1)


def test_prepare_requests_is_idempotent(spark, awkward_dir):
    prepared_df = prepare_requests(Tables(spark, awkward_dir).read("score_requests"))
    assert_same_rows(prepare_requests(prepared_df).toArrow(), prepared_df.toArrow())


def test_prepare_requests_treats_missing_columns_as_null(spark):
    prepared_df = prepare_requests(frame(spark, "request_id int", [(1,)]))
    columns = ("client_email", "hotel", "reservation_status", "is_canceled", "comments")
    assert values(prepared_df, *columns) == [("", "unknown", "unknown", 0.0, "")]


def test_stale_and_duplicate_columns_are_dropped(spark):
    df = spark.range(1).selectExpr("1 AS a", "2 AS comment_topic_0", "3 AS a")
    assert drop_stale_columns(df).first().asDict() == {"a": 1}


def test_conform_to_schema_renames_adds_and_casts_columns(spark):
    df = frame(
        spark, "comment string, adr string, adults string", [("hi", " -9.5", "two")]
    )
    schema = {
        "comments": "string",
        "adr": "double",
        "adults": "bigint",
        "babies": "bigint",
    }
    assert values(conform_to_schema(df, schema), *schema) == [("hi", -9.5, None, None)]
