"""Tests for benchmark decontamination with spaced seeds. The benchmark items are synthetic."""

import random
import re
from itertools import combinations

import pytest

from staylens.llm import decontamination, jobs
from staylens.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import documents
from tests.support import collect_by_key, frame, read_rows, values

BENCHMARK_WORDS = "which of these rivers flows north into the cold sea after crossing three countries".split()


def benchmark(spark, texts):
    return frame(spark, "item_id long, text string", list(enumerate(texts)))


def brute_force_overlap_positions(text: str, items: list[str]) -> set[int]:
    doc_words = text.split()
    return {
        doc_start + offset
        for item_words in map(str.split, items)
        for item_start in range(len(item_words) - 12)
        for doc_start in range(len(doc_words) - 12)
        if sum(
            doc_words[doc_start + n] != item_words[item_start + n] for n in range(13)
        )
        <= 2
        for offset in range(13)
    }


def test_matches_with_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("x" if n in positions else BENCHMARK_WORDS[n] for n in range(13))
        for positions in substitutions
    ]
    result = find_contamination(
        documents(spark, texts), benchmark(spark, [" ".join(BENCHMARK_WORDS)])
    )
    expected = [
        (doc_id, len(positions) == 2) for doc_id, positions in enumerate(substitutions)
    ]
    assert values(result, "doc_id", "contaminated") == expected


def test_items_of_ten_to_twelve_words_match_with_one_substitution_but_not_two(spark):
    items, texts, expected = [], [], []
    for item_id, length in enumerate((10, 11, 12)):
        words = [f"{word}{length}" for word in BENCHMARK_WORDS[:length]]
        items.append(" ".join(words))
        for positions in [
            *combinations(range(length), 1),
            *combinations(range(length), 2),
        ]:
            edited_words = [
                "x" if n in positions else word for n, word in enumerate(words)
            ]
            for padding in (0, 9):
                texts.append(
                    " ".join(["so"] * padding + edited_words + ["so"] * padding)
                )
                expected.append(
                    [(padding, padding + length, [item_id])]
                    if len(positions) == 1
                    else []
                )
    result = collect_by_key(
        find_contamination(documents(spark, texts), benchmark(spark, items)), "doc_id"
    )
    assert [result[doc_id].overlaps for doc_id in range(len(texts))] == expected
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(tolerant_from=9)


def test_items_too_short_to_search_are_reported(spark, caplog):
    items = benchmark(
        spark, [" ".join(BENCHMARK_WORDS[:7]), " ".join(BENCHMARK_WORDS[:6]), "", None]
    )
    drop_contaminated(documents(spark, ["any text"]), items.union(items))
    assert "3 benchmark items of under 7 words are not searched" in caplog.text
    assert values(decontamination.find_unsearchable_items(items), "item_id") == [
        1,
        2,
        3,
    ]


def test_handles_case_punctuation_short_items_nulls_and_duplicates(spark):
    short_item = "name the eight planets in order please now"
    items = [" ".join(BENCHMARK_WORDS), short_item, "yes or no", None, ""]
    texts = [
        "word " * 100_000 + ",\n".join(BENCHMARK_WORDS).upper() + "?",
        f"so, {short_item}. Thanks",
        short_item.replace("now", "soon"),
        "yes or no",
        None,
        "",
    ]
    docs = documents(spark, texts)
    benchmark_df = benchmark(spark, items)
    result = values(
        find_contamination(docs, benchmark_df.union(benchmark_df)), "doc_id", "overlaps"
    )
    assert [[*map(tuple, spans)] for _, spans in result] == [
        [(100_000, 100_014, [0])],
        [(1, 9, [1])],
        *[[]] * 4,
    ]
    assert values(drop_contaminated(docs.union(docs), benchmark_df), "doc_id") == [
        2,
        2,
        3,
        3,
        4,
        4,
        5,
        5,
    ]


def test_shared_passage_is_deduplicated_and_reports_all_item_ids(spark):
    prefix = [f"step{n}" for n in range(30)]
    items = benchmark(spark, [" ".join([*prefix, f"question{n}"]) for n in range(200)])
    seeds = decontamination._build_benchmark_seeds(items, OverlapRule())
    shared_seeds = seeds.filter("expected NOT LIKE '%question%'")
    assert set(values(shared_seeds.groupBy("seed").count(), "count")) == {1}

    docs = documents(spark, [" ".join(prefix[:13]), " ".join(prefix[:10])])
    result = collect_by_key(find_contamination(docs, items), "doc_id")
    assert (
        result[0].overlaps == [(0, 13, list(range(200)))] and not result[1].contaminated
    )
    assert values(drop_contaminated(docs, items), "doc_id") == [1]


def test_detects_contamination_from_item_with_null_id(spark):
    items = frame(
        spark, "item_id long, text string", [(None, " ".join(BENCHMARK_WORDS))]
    )
    (row,) = find_contamination(
        documents(spark, [" ".join(BENCHMARK_WORDS)]), items
    ).collect()
    assert row.contaminated and row.overlaps == [(0, len(BENCHMARK_WORDS), [])]


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            documents(spark, [" ".join(BENCHMARK_WORDS)]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("111111",))


def test_job_flags_exactly_the_documents_containing_a_benchmark_item(spark, medium_dir):
    def normalise_text(row: dict) -> str:
        return " ".join(re.findall(r"[^\W_]+", row["text"].lower()))

    items = [normalise_text(row) for row in read_rows(medium_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalise_text(row) for row in read_rows(medium_dir, "documents")
    }
    expected_ids = sorted(
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    )
    result = jobs.benchmark_overlaps(spark, medium_dir).filter("contaminated")
    assert expected_ids and values(result, "doc_id") == expected_ids
