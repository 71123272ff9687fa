"""Near-duplicate detection by SimHash fingerprints and pigeonring filtering.

Split the bits into a ring of m segments. If two fingerprints differ in at most d bits, then some
segment starts a chain whose first l segments differ in at most l * d / m bits, for every l (Qin and
Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search").

The head of a chain, where that bound is below one bit, must match exactly and is the bucket key.
Within a bucket, the rest of the chain prunes candidates before the full Hamming distance is
computed. Oversized buckets are not truncated: the bits not yet used in the key form a new ring,
which splits the bucket without losing matches. Fingerprints are deduplicated before the search.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate, batched, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    element_at,
    expr,
    inline_outer,
    lit,
    struct,
)
from xxhash import xxh64_intdigest

from staylens.functions.core import typed_literal
from staylens.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    build_star_edges,
)
from staylens.llm.documents import exclude_ids
from staylens.operators.joins import join_lookup
from staylens.operators.sizing import repartition_for_parallelism
from staylens.sources.store import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 2**14
# A bucket with more distinct fingerprints than this is split further.
LARGE_BUCKET_THRESHOLD = 256


class ChainMasks(NamedTuple):
    """Bit masks, as signed 64-bit integers, for one chain of the ring."""

    free: int
    """The bits outside the head, in which the members of a bucket may differ."""
    prefixes: list[int]
    """The longest prefixes that may differ in 1, 2, ... bits, excluding the full ring."""


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (hex), ``component_id`` and ``kept`` for each row.

    Documents match if their fingerprints differ in at most ``max_distance`` bits. The smallest id
    in each connected component is kept and used as the component id. Null and empty texts have
    fingerprint zero and are matched normally. Duplicate rows get the same result; rows with a null
    id are kept because they cannot be referenced. Texts are never truncated, other columns are
    ignored, and empty input produces an empty result.
    """
    fingerprints = stage(compute_fingerprints(docs, shingle_words))
    nodes = stage(
        fingerprints.dropna().groupBy("bits").agg(expr("bigint(min(doc_id)) AS node"))
    )
    parents = find_connected_components(find_near_duplicate_edges(nodes, max_distance))
    components = nodes.join(parents, "node", "left").selectExpr(
        "bits", "coalesce(parent, node) AS component_id"
    )
    return join_lookup(fingerprints, stage(components), "bits", "doc_id").selectExpr(
        "doc_id",
        "lower(lpad(hex(bits), 16, '0')) AS fingerprint",
        "component_id",
        "coalesce(doc_id = component_id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, preserving all columns."""
    flagged = find_near_duplicates(docs, shingle_words, max_distance)
    return exclude_ids(docs, flagged.filter("NOT kept"))


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and the SimHash ``bits``: those set in over half of the shingle hashes.

    Words are split on ASCII whitespace and only A to Z are lower-cased. A text with too few words
    forms a single shingle. Each shingle is hashed with XXH64 over its space-joined words.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py() or b"", shingle_words) for text in texts], "int64"
        )

    texts = repartition_for_parallelism(docs.select("doc_id", "text"), "doc_id")
    return texts.select("doc_id", simhash(col("text").cast("binary")).alias("bits"))


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges from ``node`` to a smaller ``parent`` spanning each near-duplicate component.

    ``fingerprints`` has one row per distinct ``bits``. Each bucket emits fewer edges than members.
    """
    edge_dfs, free_masks = [], {-1}
    members = fingerprints.select("node", "bits", lit(-1).cast("long").alias("free"))
    while free_masks:
        bucketed = _assign_buckets(members, free_masks, max_distance)
        bucket_sizes = bucketed.groupBy("bucket").agg(count("*").alias("size"))
        large_buckets = stage(bucket_sizes.filter(col("size") > LARGE_BUCKET_THRESHOLD))
        with_sizes = join_lookup(bucketed, large_buckets, "bucket", "node")
        edge_dfs.append(
            _find_bucket_edges(with_sizes.filter("size IS NULL"), max_distance)
        )
        # Safe to collect: masks depend only on the ring layout, so there are few for any input.
        free_masks = {
            row.free for row in large_buckets.select("bucket.free").distinct().collect()
        }
        if free_masks:
            members = with_sizes.filter("size IS NOT NULL").select(
                "node", "bits", "bucket.free"
            )
            members = stage(members.distinct())
    return reduce(DataFrame.union, edge_dfs)


def build_chain_masks(free_mask: int, max_distance: int) -> list[ChainMasks]:
    """Build one chain per starting segment of a ring over the bits set in ``free_mask``.

    With 2d + 1 segments, the head spans two and the distance bound grows by one bit every two.
    """
    positions = [pos for pos in range(64) if free_mask >> pos & 1]
    num_segments = 2 * max_distance + 1
    segments = [
        sum(1 << int(pos) for pos in part)
        for part in np.array_split(positions, num_segments)
    ]
    chains = []
    for start in range(num_segments):
        prefixes = enumerate(accumulate(segments[start:] + segments[:start]), 1)
        longest_prefix = {
            length * max_distance // num_segments: _to_int64(mask)
            for length, mask in prefixes
        }
        chains.append(
            ChainMasks(
                free_mask & ~longest_prefix[0],
                [longest_prefix[bound] for bound in range(1, max_distance)],
            )
        )
    return chains


def _to_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[words[offset:] for offset in range(width)], strict=False)
    )
    votes = np.zeros(64, np.int64)
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return int(np.packbits(votes > 0).view("<i8")[0])


def _assign_buckets(
    members: DataFrame, free_masks: set[int], max_distance: int
) -> DataFrame:
    """Assign each member to one ``bucket`` per chain of the ring over its free bits."""
    chains_by_mask = {
        str(mask): [chain._asdict() for chain in build_chain_masks(mask, max_distance)]
        for mask in free_masks
    }
    lookup = typed_literal(
        chains_by_mask, "map<string,array<struct<free:long,prefixes:array<long>>>>"
    )
    member_chains = inline_outer(element_at(lookup, col("free").cast("string")))
    return members.select("node", "bits", member_chains).selectExpr(
        "node", "bits", "struct(free, prefixes, bits & ~free AS shared) AS bucket"
    )


def _find_bucket_edges(bucketed: DataFrame, max_distance: int) -> DataFrame:
    # A retried task may connect the same members with different edges. Staging stops a later
    # shuffle from mixing two attempts, which could split a component when an executor is lost.
    return stage(
        bucketed.groupBy("bucket")
        .agg(collect_list(struct("node", "bits")).alias("members"))
        .filter("size(members) > 1")
        .select("bucket.prefixes", "members")
        .mapInArrow(
            partial(_compare_bucket_members, max_distance=max_distance), EDGE_SCHEMA
        )
    )


def _compare_bucket_members(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare member pairs at offsets 1, 2, ..., vectorised across all buckets in a batch."""
    for batch in batches:
        nodes, bits = (
            field.to_numpy() for field in batch["members"].flatten().flatten()
        )
        bucket_ids = pc.list_parent_indices(batch["members"]).to_numpy()
        bucket_end = np.searchsorted(bucket_ids, bucket_ids, side="right")
        prefixes = (
            batch["prefixes"]
            .flatten()
            .to_numpy()
            .reshape(len(batch), -1)
            .view(np.uint64)
        )
        bits = bits.view(np.uint64)
        active = np.arange(len(nodes))
        offset = 0
        edges = []
        while len(active):
            offset += 1
            candidates = active = active[active + offset < bucket_end[active]]
            for bound, masks in enumerate(prefixes.T, 1):
                diff_bits = (bits[candidates] ^ bits[candidates + offset]) & masks[
                    bucket_ids[candidates]
                ]
                candidates = candidates[np.bitwise_count(diff_bits) <= bound]
            candidates = candidates[
                np.bitwise_count(bits[candidates] ^ bits[candidates + offset])
                <= max_distance
            ]
            edges.append([nodes[candidates], nodes[candidates + offset]])
        yield build_star_edges(*np.hstack(edges))
