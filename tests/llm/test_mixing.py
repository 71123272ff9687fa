"""Tests for source mixing with Pfair scheduling."""

import heapq
import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from staylens.llm.mixing import (
    first_fit,
    mix_sources,
    schedule_mixture,
    compute_tempered_shares,
)
from tests.llm.corpus import DOCUMENT_SCHEMA
from tests.support import frame, values

SHARES = {"books": 2, "code": 1, "web": 4}


def make_source_documents(spark, sizes: dict):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        {"doc_id": doc_id, "source": source} for doc_id, source in enumerate(sources)
    ]
    return frame(spark, DOCUMENT_SCHEMA, rows)


def simulate_schedule(block_counts: dict[str, int]) -> list[tuple]:
    """Return (slot, source, block, release, deadline) tuples until an exhausted source is due."""
    weights = {
        source: Fraction(share, sum(SHARES.values()))
        for source, share in SHARES.items()
    }
    consumed, schedule = Counter(), []
    while True:
        windows = [
            (math.ceil((consumed[s] + 1) / w), s, consumed[s] // w)
            for s, w in weights.items()
        ]
        deadline, source, release = min(
            window for window in windows if window[2] <= len(schedule)
        )
        if consumed[source] == block_counts[source]:
            return schedule
        schedule.append((len(schedule), source, consumed[source], release, deadline))
        consumed[source] += 1


def get_slots_per_period(shares: list[int]) -> list[list[int]]:
    """Return the slots assigned to each share's blocks over one scheduling period."""
    period, slots = sum(shares), [[] for _ in shares]
    blocks = sorted(
        (-(-(block + 1) * period // share), source_index, block * period // share)
        for source_index, share in enumerate(shares)
        for block in range(share)
    )
    for (_, source_index, _), slot in zip(
        blocks, first_fit(block[2] for block in blocks), strict=True
    ):
        slots[source_index].append(slot)
    return slots


def test_every_prefix_is_within_one_block_of_its_target():
    rng = random.Random(6)
    for _ in range(100):
        shares = [
            rng.choice([1, 2, rng.randint(1, 60)]) for _ in range(rng.randint(1, 9))
        ]
        slots = get_slots_per_period(shares)
        period = sum(shares)
        assert sorted(sum(slots, [])) == list(range(period))
        for share, source_slots in zip(shares, slots, strict=True):
            for time in range(period + 1):
                assert (
                    abs(
                        sum(slot < time for slot in source_slots) * period
                        - share * time
                    )
                    < period
                )


def test_schedule_matches_simulation(spark):
    docs = make_source_documents(
        spark, {"web": 300, "books": 50, "code": 40, "other": 5}
    )
    schedule = schedule_mixture(docs, SHARES | {"absent": 9}, block_documents=3).cache()
    blocks = schedule.filter("selected").select(
        "slot", "source", "block", "release", "deadline"
    )
    assert values(blocks.distinct()) == simulate_schedule(
        {"web": 100, "books": 17, "code": 14}
    )
    assert values(schedule, "doc_id") == list(range(395))
    assert len(set(values(schedule.dropna(), "position"))) == 390
    assert (
        values(schedule.filter("source = 'other'"), "slot", "selected")
        == [(None, False)] * 5
    )


def test_mixture_order_is_independent_of_partitioning(spark):
    docs = make_source_documents(spark, {"web": 90, "books": 50, "code": 40})
    expected = values(
        schedule_mixture(docs, SHARES).filter("selected"), "position", "doc_id"
    )
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 37)
    try:
        mixed = mix_sources(docs.repartition(5), SHARES).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    assert [(row.mix_position, row.doc_id) for row in mixed] == expected


def test_unlisted_and_null_sources_share_one_weight_and_duplicates_get_unique_positions(
    spark,
):
    docs = make_source_documents(spark, {"web": 36, "a": 2, "b": 1, None: 1})
    shares = {"web": 75, None: 25}
    schedule = schedule_mixture(docs.union(docs), shares, block_documents=1)
    assert Counter(values(schedule, "target_weight")) == {0.75: 72, 0.25: 8}
    assert len(set(values(schedule, "position"))) == 80


def test_rare_source_does_not_truncate_mixture(spark):
    docs = make_source_documents(spark, {"web": 2_000, "books": 500, "stray": 1})
    mixed = mix_sources(docs, compute_tempered_shares(docs), block_documents=1)
    counts = dict(values(mixed.groupBy("source").count()))
    assert counts["stray"] == 1 and counts["web"] >= 500
    assert abs(counts["web"] - 2 * counts["books"]) <= 3


@pytest.mark.parametrize("strays", [{None: 40}, {None: 200, "a": 40, "b": 9}])
def test_mixture_stays_balanced_after_small_or_null_sources_are_exhausted(
    spark, strays
):
    sizes = {f"s{n}": 500 for n in range(20)}
    docs = make_source_documents(spark, sizes | strays)
    source_order = [
        row.source for row in mix_sources(docs, compute_tempered_shares(docs)).collect()
    ]
    assert Counter(source_order) == sizes | strays
    running_counts = dict.fromkeys(sizes, 0)
    for source in (source for source in source_order if source in sizes):
        running_counts[source] += 1
        assert max(running_counts.values()) - min(running_counts.values()) <= 4


def test_selects_all_documents_from_many_equal_sized_sources(spark):
    docs = spark.range(200_000).selectExpr(
        "id AS doc_id", "concat('s', id % 5000) AS source"
    )
    schedule = schedule_mixture(docs, compute_tempered_shares(docs))
    assert values(schedule.groupBy("target_weight", "selected").count()) == [
        (1 / 5000, True, 200_000)
    ]


def test_rarest_source_gets_its_own_weight_and_is_selected(spark):
    docs = spark.range(500_001).selectExpr(
        "id AS doc_id", "if(id = 0, 'rare', 'web') AS source"
    )
    (row,) = (
        schedule_mixture(docs, compute_tempered_shares(docs))
        .filter("source = 'rare'")
        .collect()
    )
    assert (row.target_weight, row.release, row.deadline) == (4 / 500_004, 0, 125_001)
    assert row.selected


def test_schedule_of_skewed_sources_matches_earliest_deadline_first_queue(spark):
    rng = random.Random(7)
    sizes = {f"s{n}": rng.choice([1, 2, rng.randint(1, 60)]) for n in range(1_200)}
    sizes |= {"web": 9_000, "books": 2_500, "code": 700}
    docs = make_source_documents(spark, sizes)
    shares_df = compute_tempered_shares(docs)
    shares = dict(values(shares_df, "source", "share"))
    period = sum(shares.values())
    pending = sorted(
        (block * period // share, -(-(block + 1) * period // share), source, block)
        for source, share in shares.items()
        for block in range(sizes[source] + 1)
    )
    queue, expected, slot = [], [], 0
    while pending or queue:
        while pending and pending[0][0] <= slot:
            release, deadline, source, block = heapq.heappop(pending)
            heapq.heappush(queue, (deadline, source, block, release))
        if queue:
            deadline, source, block, release = heapq.heappop(queue)
            assert release <= slot < deadline
            if block < sizes[source]:
                expected.append((slot, source, block, release, deadline))
        slot += 1
    schedule = schedule_mixture(docs, shares_df, block_documents=1)
    assert (
        values(schedule, "slot", "source", "block", "release", "deadline") == expected
    )


@pytest.mark.parametrize("shares", [{"web": -1}, {"web": 10**7}])
def test_rejects_invalid_shares(spark, shares):
    with pytest.raises(ValueError):
        schedule_mixture(make_source_documents(spark, {"web": 1}), shares)


def test_rows_with_duplicate_or_null_ids_each_appear_once(spark):
    rows = [
        (n % 3 or None, "web" if n % 2 else None, f"text {n:02d}") for n in range(24)
    ]
    docs = frame(spark, "doc_id long, source string, text string", rows)
    mixed = mix_sources(docs, compute_tempered_shares(docs)).collect()
    assert Counter(row[:3] for row in mixed) == Counter(rows)
    assert [row.mix_position for row in mixed] == list(range(24))
