"""Test reports against hand-calculated results on small synthetic datasets."""

from math import hypot, log

import pytest

from staylens.plans import clients, dashboard, loading, profiling, requests
from staylens.plans.vectors import comment_tfidf, comment_vocabulary
from tests.support import close, numbered, values

CITY, AIRPORT = "city hotel", "airport hotel"
NOISE = "Noise / Disturbance Issue"
FOOD = "Food / Breakfast Issue"
OTHER_TAG = "Other / Acceptable Stay"


def table(columns: str, *rows: tuple) -> list[dict]:
    return numbered([dict(zip(columns.split(), row, strict=True)) for row in rows])


@pytest.fixture(scope="module")
def reviews(make_dir) -> str:
    return make_dir(
        bookings=table(
            "client_email hotel rating reservation_status comments",
            ("ann", CITY, 1, "canceled", "Loud!"),
            (" ANN ", "City Hotel", -2, "check-out", "loud breakfast"),
            ("ann", AIRPORT, 6, "check-out", "loud"),
            ("bo", AIRPORT, 3, "no-show", "breakfast"),
            ("", CITY, 0, None, "loud"),
            ("cy", "moon hotel", 9, "check-out", None),
        )
    )


def test_dashboard_kpis(spark, reviews):
    kpis = {
        row[:2]: row[2:] for row in values(dashboard.dashboard_kpis(spark, reviews))
    }
    assert len(kpis) == 16
    assert kpis["All", "All"] == (6, 2.4, 1, 1, 3)
    assert kpis["All", AIRPORT] == (2, 4.5, 1, 1, 0)
    assert kpis["All", "Unknown"] == (1, None, 0, 0, 0)
    assert kpis["Bad", CITY] == (3, 1.0, 0, 0, 3)
    assert kpis["Good", CITY] == (0, 0.0, 0, 0, 0)


def test_target_distributions(spark, reviews):
    result_df = dashboard.target_distributions(spark, reviews)
    shares = {row[:3]: row[3:] for row in values(result_df)}
    assert [shares["All", "rating", str(n)][0] for n in range(7)] == [
        1,
        1,
        1,
        1,
        0,
        0,
        1,
    ]
    assert shares["All", "rating", "6"] == (1, 20.0)
    assert shares["All", "status", "check-out"] == (3, 50.0)
    assert shares["Unknown", "rating", "0"] == (0, None)
    assert shares[CITY, "status", "Unknown"] == (1, pytest.approx(100 / 3))
    assert (AIRPORT, "status", "canceled") not in shares


def test_dashboard_breakdowns(spark, reviews):
    result_df = dashboard.dashboard_breakdowns(spark, reviews).filter(
        "service_filter = 'Bad'"
    )
    assert [row[1:3] + row[4:] for row in values(result_df) if row[3] == "hotel"] == [
        *[("rating", rating, CITY, 1) for rating in "012"],
        *[
            ("status", status, CITY, 1)
            for status in ("Unknown", "canceled", "check-out")
        ],
    ]
    assert sum(values(result_df, "row_count")) == 3 * 2 * 12


def test_top_clients_by_service(spark, reviews):
    result_df = dashboard.top_clients_by_service(spark, reviews).filter(
        "service_filter = 'All'"
    )
    assert values(result_df.drop("service_filter")) == [
        ("All", 1, "ann", 3),
        ("All", 2, "bo", 1),
        (AIRPORT, 1, "ann", 1),
        (AIRPORT, 2, "bo", 1),
        (CITY, 1, "ann", 2),
    ]


def test_tag_reach(spark, reviews):
    assert values(dashboard.tag_reach(spark, reviews)) == [
        ("All", FOOD, 2, 2),
        ("All", NOISE, 4, 1),
        ("All", OTHER_TAG, 1, 1),
        ("Bad", FOOD, 1, 1),
        ("Bad", NOISE, 3, 1),
        ("Good", NOISE, 1, 1),
        ("Neutral", FOOD, 1, 1),
    ]


def test_dashboard_counts_distinct_clients_across_hotels(spark, reviews):
    hotel_filter = f"{AIRPORT}|{CITY}"
    result_df = dashboard.dashboard_by_hotel_list(
        spark, reviews, [hotel_filter, "nowhere"]
    )
    rows = values(result_df.filter("service_filter = 'All'"))
    metrics = {(row[0], row[2], "".join(row[3:6])): row[6] for row in rows}
    assert metrics[hotel_filter, "kpi", "total"] == 5
    assert metrics[hotel_filter, "tag_clients", NOISE] == 1
    assert metrics[hotel_filter, "top_client", "ann"] == 3
    assert [n for key, n in metrics.items() if key[0] == "nowhere"] == [0] * (5 + 7)


def test_merge_fanout_audit(spark, make_dir):
    stays = table("client_email", ("a",), ("a",), ("A",), (None,), (None,))
    profiles = table(
        "profile_id client_email source_db",
        *[(n, "a", "a.db") for n in range(3)],
        (3, None, "a.db"),
        (4, "z", "a.db"),
        (5, "a", "b.db"),
    )
    result_df = loading.merge_fanout_audit(
        spark, make_dir(bookings=stays, guest_profiles=profiles)
    )
    assert values(result_df) == [
        ("a.db", 5, 5, 10, 1, 1, 1, 6),
        ("b.db", 0, 1, 1, 0, 1, 0, 1),
    ]


def test_lookup_client_bad_rate(spark, make_dir):
    ratings = [("a", 0), ("A ", 5), ("b", -2), *[("b", 4)] * 4, ("c", 9), (None, 0)]
    incoming = table("client_email rating", *ratings)
    request_rows = table(
        "request_id client_email", (1, " A"), (1, " A"), (2, "b"), (3, "c"), (4, "")
    )
    data_dir = make_dir(
        incoming_bookings=incoming + incoming[:1], score_requests=request_rows
    )
    assert values(clients.lookup_client_bad_rate(spark, data_dir)) == [
        (1, "a", 2, 0.5, "high-risk"),
        (2, "b", 5, 0.2, "medium-risk"),
        (3, "c", 0, 0, "low-risk"),
        (4, None, 0, 0, "low-risk"),
    ]


def test_client_risk_reconciles_request_values_with_history(spark, make_dir):
    # Ten clients fill the top bad clients list. The median client bad rate across bookings is 0.8.
    ratings = [(f"worst{n}", 0) for n in range(10)] + [("sour", 1)] * 4 + [("sour", 6)]
    history = table("client_email rating", *ratings, *[("kind", 6)] * 10)
    request_rows = table(
        "request_id client_email client_bad_rate is_top_bad_client",
        (1, "Worst3", 0.0, 0),
        (2, "sour", 0.1, None),
        (3, "kind", 0.6, -1),
        (4, "new", None, 0),
        (5, None, -3.0, 7),
    )
    result_df = requests.request_client_risk(
        spark, make_dir(bookings=history, score_requests=request_rows)
    )
    assert close(
        values(result_df),
        [
            (1, True, 1, 0.0, 0.0, 1.0, 1, 1.0, 3),
            (2, True, 5, 2.0, 0.0, 0.8, 0, 0.24, 4),
            (3, True, 10, 6.0, 0.0, 0.6, 0, 0.18, 5),
            (4, False, 0, None, None, 0.8, 0, 0.24, 4),
            (5, False, 0, None, None, 0.0, 1, 0.7, 3),
        ],
    )


def test_comment_vocabulary_and_tfidf_weights(spark, make_dir):
    texts = ["Bad bed", "bad, bed!", "a bad bed, BAD", "bad wifi", None]
    data_dir = make_dir(
        bookings=table("comments", *zip(texts, strict=True)),
        incoming_bookings=table("comments", ("wifi",), ("bed bad bad",)),
    )
    bad_idf, bed_idf = log(6 / 5) + 1, log(6 / 4) + 1
    assert close(
        values(comment_vocabulary(spark, data_dir)),
        [
            ("bad", 0, 5, 4, bad_idf),
            ("bad bed", 1, 3, 3, bed_idf),
            ("bed", 2, 3, 3, bed_idf),
        ],
    )
    weights = values(comment_tfidf(spark, data_dir))
    l2_norm = hypot(2 * bad_idf, bed_idf)
    assert close(
        weights[9:],
        [
            ("history", 4, "bad", 1, 1.0),
            ("incoming", 2, "bad", 2, 2 * bad_idf / l2_norm),
            ("incoming", 2, "bed", 1, bed_idf / l2_norm),
        ],
    )


def test_value_counts_handle_min_integers_without_overflow(spark, make_dir):
    data_dir = make_dir(bookings=table("rating lead_time", (-(2**31), -(2**63))))
    result_df = profiling.column_value_counts(spark, data_dir).dropna(
        subset="number_value"
    )
    assert values(result_df, "column_name", "number_value") == [
        ("lead_time", 2**63),
        ("rating", 2**31),
    ]
