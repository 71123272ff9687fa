"""Edge-case tests for column expressions, using hand-computed expected values."""

import math

import pytest
from pyspark.sql.functions import array, col, lit

from staylens.functions import numbers, ratings, stays, text
from staylens.functions.statuses import (
    valid_outcome,
    standardise_status,
    status_percentages,
)
from staylens.operators.cleaning import clean
from staylens.sources.rules import DEFAULT_TAG, CategoryRules, TagRules
from staylens.sources.tables import Tables
from tests.support import assert_same_rows, bookings, close, frame, values


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates an expression for each input value of column ``x``."""

    def evaluate(expression, data_type, inputs):
        df = frame(spark, f"x {data_type}", [(value,) for value in inputs])
        return [row[0] for row in df.select(expression).collect()]

    return evaluate


def test_normalise_text_trims_unicode_whitespace_and_preserves_inner_spaces(apply):
    padded = [f"{space}A  b{space}" for space in text.WHITESPACE]
    assert set(apply(text.normalise_text("x"), "string", padded)) == {"a  b"}
    assert apply(text.normalise_text("x"), "string", ["​A", "~É ", "", None]) == [
        "​a",
        "~é",
        "",
        None,
    ]


def test_clean_comment_removes_special_characters_and_is_idempotent(apply):
    # The garbled emoji are synthetic test data.
    raw = ["Cold soupðŸ˜¡x, RUDE staff!", " café  wi-fi ", "?!", None]
    cleaned = ["cold soup rude staff", "caf wi fi", "", ""]
    assert apply(text.clean_comment("x"), "string", raw) == cleaned
    assert apply(text.clean_comment("x"), "string", cleaned) == cleaned


def test_is_quotable_requires_five_characters_and_two_ascii_spaces(apply):
    comments = ["a b c", "a  b", " two words ", "one\ttwo\tthree", "😀 😀 😀", None]
    assert apply(text.is_quotable("x"), "string", comments) == [
        True,
        False,
        False,
        False,
        True,
        False,
    ]


def test_terms_extracts_unigrams_and_bigrams_across_punctuation(apply):
    assert apply(text.terms("x"), "string", ["Très bon. A bed_2!", "ok", None]) == [
        ["très", "bon", "bed_2", "très bon", "bon bed_2"],
        ["ok"],
        [],
    ]


def test_phrases_removes_stop_words_before_building_ngrams(apply):
    actual = apply(
        text.phrases("x", {"the", "was"}),
        "string",
        ["the room was very cold", "the end"],
    )
    assert actual == [["room very", "very cold", "room very cold"], []]
    assert apply(text.phrases("x", ()), "string", ["the end"]) == [["the end"]]


def test_caption_converts_labels_to_title_case(apply):
    labels = [
        "offline-ta/to",
        "off_peak_season",
        "BB (Bed & Breakfast)",
        "High (500–1k)",
    ]
    captions = [
        "Offline-Ta/To",
        "Off Peak Season",
        "Bb (Bed & Breakfast)",
        "High (500–1K)",
    ]
    assert apply(text.caption("x"), "string", labels) == captions


def test_decimal_text_accepts_only_plain_decimals(apply):
    texts = [" +1.50\n", "1.", ".5", "1e3", "inf", "١", "1\n2"]
    assert apply(text.decimal_text("x"), "string", texts) == ["+1.50"] + [None] * 6


def test_magnitude_returns_null_for_non_finite_values_and_overflow(apply):
    assert apply(numbers.magnitude("x"), "double", [-1.5, math.nan, -math.inf]) == [
        1.5,
        None,
        None,
    ]
    assert apply(numbers.magnitude("x"), "bigint", [-3, -(2**63), None]) == [
        3,
        None,
        None,
    ]


def test_softmax_is_shift_invariant_and_argmax_returns_first_maximum(apply):
    scores = [[0.0, math.log(3)], [900.0, 900 + math.log(3)], [5.0, 5.0]]
    assert close(
        apply(numbers.softmax("x"), "array<double>", scores),
        [[0.25, 0.75]] * 2 + [[0.5] * 2],
    )
    assert apply(numbers.argmax("x"), "array<double>", scores) == [1, 1, 0]


def test_chi_square_sf_matches_closed_forms(apply):
    statistics = [0.0, 0.5, 3.84, 60.0]
    sf1, sf2 = (
        apply(numbers.chi_square_sf("x", lit(n)), "double", statistics) for n in (1, 2)
    )
    assert close(sf1, [math.erfc(math.sqrt(x / 2)) for x in statistics])
    assert close(sf2, [math.exp(-x / 2) for x in statistics])


def test_valid_rating_accepts_integers_with_absolute_value_up_to_six(apply):
    actual = apply(
        ratings.valid_rating("x"), "double", [-6.0, 0.0, 6.0, 7.0, 2.5, math.nan, None]
    )
    assert actual == [6, 0, 6, None, None, None, None]


def test_review_segment_is_neutral_only_when_mean_is_three(apply):
    segments = apply(ratings.review_segment("x"), "double", [2.0, 2.5, 3.0, 3.1, None])
    assert [name.split()[2] for name in segments] == [
        "bad",
        "good",
        "neutral",
        "good",
        "unknown",
    ]


def test_rating_caps(apply):
    rates = [0.59, 0.6, 0.79, 0.8]
    assert apply(ratings.rating_cap(lit(False), "x"), "double", rates) == [6, 5, 5, 4]
    assert apply(ratings.rating_cap(lit(True), "x"), "double", rates) == [3] * 4


def test_risk_scores_round_half_up_at_each_step(apply):
    probabilities = [[0.25] * 4 + [0.0] * 3]
    assert apply(ratings.sla_risk("x"), "array<double>", probabilities) == [81.3]
    risk_score = ratings.risk_score(lit(1), ratings.sla_risk("x"))
    assert apply(risk_score, "array<double>", probabilities) == [86.5]


def test_known_outcome_overrides_predicted_probabilities(apply):
    percentages = status_percentages(
        lit([0.125, 0.5, 0.375]), valid_outcome(standardise_status("x"))
    )
    actual = apply(
        array(*percentages), "string", ["cancelled", "no show", "held", None]
    )
    assert actual == [[100, 0, 0], [0, 0, 100], [12.5, 50, 37.5], [12.5, 50, 37.5]]


@pytest.mark.parametrize(
    "bands",
    [stays.ADR_BANDS, stays.CANCELLATION_BANDS, stays.WAITING_BANDS, stays.NIGHT_BANDS],
)
def test_band_upper_bound_is_inclusive(apply, bands):
    labels = list(bands)
    bounds = [float(bound) for bound in bands.values()][:-1]
    inputs = bounds + [bound + 0.01 for bound in bounds] + [None]
    assert apply(stays.assign_band(col("x"), bands), "double", inputs) == labels[
        :-1
    ] + labels[1:] + ["Unknown"]


def test_party_columns_derive_size_and_type(spark):
    expected = {
        (1, 0, 0): (1, "Single"),
        (-2, 0, 0): (2, "Couple"),
        (2, 1, 0): (3, "Family"),
        (None, None, 1): (1, "Family"),
        (3, 0, 0): (3, "Group"),
        (2, None, 0): (2, "Unknown"),
        (0, 0, 0): (0, "Unknown"),
    }
    df = frame(spark, "adults int, children int, babies int", list(expected))
    assert {
        row[:3]: row[3:] for row in values(df.withColumns(stays.party_columns()))
    } == expected


def test_revenue_at_risk_is_zero_without_history_and_null_without_adr(spark):
    inputs = [(1, -2, 100.0, 1, 3), (1, 2, 100.0, 0, 0), (0, 0, None, 0, 0)]
    df = bookings(
        spark, [dict(zip(stays.REVENUE_COLUMNS, row, strict=True)) for row in inputs]
    )
    actual = values(
        df.withColumns(stays.revenue_columns()), "row_id", "revenue_at_risk"
    )
    assert actual == [(1, 75.0), (2, 0.0), (3, None)]


def test_tags_are_ordered_by_first_matching_keyword(apply):
    keywords = [
        ("spa", "Spa", 3),
        ("pool", "Spa", 1),
        ("bed", "Bed", 2),
        ("it's", "Odd", 0),
    ]
    actual = apply(
        TagRules(keywords).tags("x"), "string", ["bed space", "bed pool spa", "it s"]
    )
    assert actual == [["Bed", "Spa"], ["Spa", "Bed"], [DEFAULT_TAG]]
    assert apply(TagRules([]).tags("x"), "string", ["bed"]) == [[DEFAULT_TAG]]


def test_category_rules_distinguish_null_mappings_from_unmapped_values(apply):
    rules = CategoryRules(
        [
            ("x", "bb", "B&B", 0, "meals"),
            ("x", "-", None, 1, None),
            ("x", "missing", "gap", 1, None),
        ]
    )
    raw_values = [" BB", "-", "Other", None]
    assert apply(rules.label("x"), "string", raw_values) == ["B&B", None, "other", None]
    assert apply(rules.code("x"), "string", raw_values) == [0, 1, -1, 1]
    assert apply(rules.display("x"), "string", raw_values) == [
        "B&B",
        "gap",
        "Unknown",
        "gap",
    ]
    assert apply(rules.group("x"), "string", raw_values) == ["meals"] + ["others"] * 3


def test_cleaning_bookings_is_idempotent(spark, awkward_dir, rules):
    cleaned_df = clean(Tables(spark, awkward_dir).bookings, rules)
    assert_same_rows(clean(cleaned_df, rules).toArrow(), cleaned_df.toArrow())
