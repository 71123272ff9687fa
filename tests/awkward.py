"""Edge-case rows to append to the sample data. All rows, including the mojibake, are synthetic."""

import math
from datetime import UTC, datetime, timedelta

from staylens.schema import MEASURES
from tests.support import numbered, read_rows

FIRST_ID = 9_000_000
FUTURE_TIMESTAMP = datetime(2099, 1, 1, tzinfo=UTC)

COMMENTS = [
    None,
    "",
    " \t \n",
    "?!...",
    "a  b",
    "a b c",
    "　NONE ",
    "Cold soupðŸ˜¡ðŸ˜¡ and a DIRTY towel ðŸ‘Ž",
    "Wi-Fi down, check-in slow; extra charge for space",
    "Café très bruyant, 部屋 が 汚い, ΟΔΟΣ İyi",
    "bad bad bad bad customer service, bad bad",
    "it's 100% `quoted` \\ and 'odd' {x}\nsecond_line ²³",
    "filler " * 3000 + "broken sauna",
    "." * 20_000 + "noisy",
]

METADATA = [
    '{"model": "svm", "rows": 7, "columns": ["a", "b"]}',
    '{"model": 3, "note": {"rows": 1}}',
    '{"rows": "12", "columns": []}',
    '{"rows": 1.5, "columns": ["a", 1]}',
    '{"columns": ["a", null], "Model": "x"}',
    '{"model": "cut off", "rows": 1',
    '{"model": "first"} {"model": "second"}',
    '{"model": "stray"}]',
    "{'model': 'quoted'}",
    '[{"model": "listed"}]',
    ' {"model": null, "rows": -4} \n',
    "null",
    "",
    None,
]

SCORES = [
    [900.0] * 7,
    [1e308, -1e308, 0.0, 0.0, 0.0, 0.0, 1e308],
    [-0.0, 0.0, -1.0, -1.0, -1.0, -1.0, -1.0],
    [1.0, 2.0, math.nan, 0.0, 0.0, 0.0, 0.0],
    [1.0, 2.0, -math.inf, 0.0, 0.0, 0.0, 0.0],
    [1.0, None, 0.0, 0.0, 0.0, 0.0, 0.0],
    [0.0] * 8,
    [],
    None,
]


def build_edge_case_tables(sample_dir: str) -> dict[str, list[dict]]:
    """Return the sample rows plus the edge-case rows for each table that has edge cases."""
    sample_bookings = read_rows(sample_dir, "bookings")
    edge_case_bookings = _make_bookings(sample_bookings[0])
    midnight = datetime(2026, 2, 1, tzinfo=UTC)
    timestamps = [
        None,
        midnight,
        midnight - timedelta(microseconds=1),
        datetime(1969, 12, 31, tzinfo=UTC),
    ]
    incoming_bookings = [
        row | {"recorded_at": timestamps[n % len(timestamps)], "adults": n % 3}
        for n, row in enumerate(edge_case_bookings)
    ]
    extra_rows = {
        "bookings": edge_case_bookings,
        "incoming_bookings": incoming_bookings + incoming_bookings[:5],
        "guest_profiles": _make_profiles(sample_bookings[0]),
        "training_runs": _make_runs(),
        "score_requests": _make_requests(),
        "model_scores": _scores(),
        "comment_vectors": _make_vectors(),
    }
    return {
        name: read_rows(sample_dir, name) + rows for name, rows in extra_rows.items()
    }


def _make_bookings(base_row: dict) -> list[dict]:
    base_row = {name: value for name, value in base_row.items() if name != "row_id"}
    rows = [
        base_row | {"comments": text, "rating": -1, "lead_time": n}
        for n, text in enumerate(COMMENTS)
    ]
    rows += [base_row] * 40 + [{}, {}]
    rows += [
        base_row | {"adr": adr, "babies": 9}
        for adr in (math.nan, math.nan, -math.inf, -0.0)
    ]
    rows += [
        base_row | dict.fromkeys(MEASURES, -boundary)
        for boundary in (0, 1, 2, 3, 7, 10, 14, 15, 30, 100, 1000)
    ]
    rows += [
        base_row | {"client_email": email, "rating": rating, "hotel": " CITY HOTEL\t"}
        for email in (" Twin@Example.TEST ", "twin@example.test", "", " ", None)
        for rating in (2, 3, -7, -(2**31))
    ]
    rows += [
        base_row | {"hotel": text, "meal": text, "is_canceled": text}
        for text in ("12.5", "a_b c", " ")
    ]
    return numbered(rows, FIRST_ID)


def _make_profiles(base_row: dict) -> list[dict]:
    emails = (
        [base_row["client_email"]] * 3 + [None] * 2 + ["only-profile@example.test"] * 12
    )
    return [
        {
            "profile_id": FIRST_ID + n,
            "source_db": base_row["source_db"],
            "client_email": email,
        }
        for n, email in enumerate(emails)
    ]


def _make_runs() -> list[dict]:
    """Use each metadata value as a file's only run, and after a valid run with the same timestamp."""
    entries = [(f"alone{n}.db", metadata) for n, metadata in enumerate(METADATA)]
    entries += [
        (f"after{n}.db", value)
        for n, metadata in enumerate(METADATA)
        for value in (METADATA[0], metadata)
    ]
    return [
        {
            "run_id": FIRST_ID + n,
            "db_file": db_file,
            "trained_time": FUTURE_TIMESTAMP,
            "metadata_json": metadata,
        }
        for n, (db_file, metadata) in enumerate(entries)
    ]


def _make_requests() -> list[dict]:
    rows = [{}, {"example_rating": -3}, {"example_rating": 7}]
    rows += [
        {"is_canceled": flag}
        for flag in (" +0.25 ", "-3", "7", "1e0", "yes", ".5", "1\n2")
    ]
    rows += [
        {"reservation_status": s, "is_canceled": "1"}
        for s in (" No Show", "NULL", "held")
    ]
    rows += [
        {
            "client_email": "TWIN@example.test ",
            "client_bad_rate": rate,
            "is_top_bad_client": flag,
        }
        for rate in (math.nan, math.inf, 0.6, 0.8, 7.0, -1.0)
        for flag in (5, -1, None)
    ]
    rows += [
        {"example_rating": rating, "hotel": hotel, "guest_group": "Unknown"}
        for rating in range(7)
        for hotel in ("Unknown", "City Hotel", " city hotel ")
    ]
    rows = [
        {"request_id": FIRST_ID + n, "requested_at": FUTURE_TIMESTAMP} | row
        for n, row in enumerate(rows)
    ]
    return rows + rows[:3]


def _scores() -> list[dict]:
    foreign_keys = [{"row_id": FIRST_ID + n} for n in range(len(COMMENTS))]
    foreign_keys += [{"request_id": FIRST_ID + n} for n in range(20)] + [
        {},
        {"row_id": -1},
    ]
    rows = [
        foreign_key | {"rating_scores": scores, "status_scores": scores and scores[:3]}
        for foreign_key in foreign_keys
        for scores in SCORES
    ]
    return [
        {"score_id": FIRST_ID + n, "model_name": "Odd "} | row
        for n, row in enumerate(rows)
    ]


def _make_vectors() -> list[dict]:
    valid = [math.sin(n) for n in range(384)]
    embeddings = [
        [0.0] * 384,
        [math.nan, *valid[1:]],
        [None, *valid[1:]],
        valid,
        valid[::-1],
    ]
    return [
        {"vector_id": FIRST_ID + 10 * m + n, "comments": text, "embedding": embedding}
        for m, text in enumerate(["A, b... C!", "?!"])
        for n, embedding in enumerate(embeddings)
    ]
