"""Tests for SimHash fingerprints, pigeonring filtering and connected components."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from staylens.llm import jobs
from staylens.llm.components import EDGE_SCHEMA, find_connected_components
from staylens.llm.simhash import (
    build_chain_masks,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import documents, generate_text
from tests.support import frame, read_rows, values


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    majority_bits = [
        2 * column.count("1") > len(hashes) for column in zip(*hashes, strict=True)
    ]
    return sum(bit << position for position, bit in enumerate(reversed(majority_bits)))


def components(fingerprints: dict[int, int], max_distance: int = 2) -> dict[int, int]:
    clusters = {node: {node} for node in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            fingerprints[left] ^ fingerprints[right]
        ).bit_count() <= max_distance and right not in clusters[left]:
            clusters[left] |= clusters[right]
            clusters.update(dict.fromkeys(clusters[right], clusters[left]))
    return {node: min(cluster) for node, cluster in clusters.items()}


def brute_force_near_duplicates(texts: dict[int, str | None]) -> list[tuple]:
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    return sorted(
        (n, f"{fingerprints[n]:016x}", c, n == c)
        for n, c in components(fingerprints).items()
    )


def test_edge_case_texts_match_brute_force(spark):
    long_text = generate_text(random.Random(3), 3_000)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one\x0b",
        "É b",
        "é b",
        "a\xa0b c d",
        "a b c d",
        "x y z " * 9,
    ]
    texts += [long_text, long_text.upper() + " and more"]
    docs = documents(spark, texts)
    expected = brute_force_near_duplicates(dict(enumerate(texts)))
    assert values(find_near_duplicates(docs.union(docs))) == sorted(expected * 2)
    assert values(drop_near_duplicates(docs), "doc_id") == [0, 3, 5, 6, 7, 8, 9, 10]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_chain_masks_have_no_false_negatives_within_hamming_distance(distance):
    chains = build_chain_masks(-1, distance)
    for positions in combinations(range(64), distance):
        diff_bits = sum(1 << position for position in positions)
        assert any(
            not diff_bits & ~chain.free
            and all(
                (diff_bits & mask).bit_count() <= n
                for n, mask in enumerate(chain.prefixes, 1)
            )
            for chain in chains
        )


def test_connected_components_of_paths_spanning_multiple_arrow_batches(spark):
    nodes = random.Random(5).sample(range(-20, 40), 60)
    paths = nodes[:40], nodes[40:]
    edges = [
        (max(pair), min(pair))
        for path in paths
        for pair in zip(path, path[1:], strict=False)
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        result = values(find_connected_components(frame(spark, EDGE_SCHEMA, edges)))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert result == sorted(
        (node, min(path)) for path in paths for node in path if node > min(path)
    )


def test_job_matches_brute_force(spark, small_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_dir, "documents")}
    assert values(
        jobs.near_duplicates(spark, small_dir)
    ) == brute_force_near_duplicates(texts)
