"""Benchmark contamination detection using spaced seeds, in pure Spark SQL.

A mask such as 1110111 hashes the words at its 1 positions and skips those at its 0 positions, so
seeds tolerate word substitutions. Document and benchmark seeds are joined, and each candidate is
verified by comparing the surrounding words. A Bloom filter of benchmark seeds, bounded in size
regardless of the benchmark, discards most non-matching seeds before the shuffle.
"""

import logging
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    bit_or,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    repeat,
    replace,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    stack,
    struct,
    substring,
    trim,
    when,
    xxhash64,
    zip_with,
)

from staylens.functions.core import typed_literal, evaluate_once
from staylens.llm.documents import exclude_ids
from staylens.operators.joins import skew_aware_join
from staylens.operators.sizing import repartition_for_parallelism
from staylens.sources.store import stage

log = logging.getLogger(__name__)

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Maximum number of Bloom filter rows (two longs each). With 20 million benchmark seeds the false
# positive rate is about 1%; the join discards the false positives.
BLOOM_FILTER_BLOCKS = 2**22


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive words with at most ``substitutions`` mismatches.

    Words are sequences of letters and digits, compared case-insensitively. Masks must be lossless:
    for any set of substituted positions, some mask must fit in the window and skip all of them.

    Items shorter than the window are compared in full. Those with at least ``tolerant_from`` words
    may have one substitution, so the masks must also be lossless at that width.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1110111", "110100111")
    tolerant_from: int = 10

    def __post_init__(self):
        self._require_lossless(self.window, self.substitutions)
        # Masks that are lossless at one width are also lossless at any larger width.
        if self.substitutions and self.tolerant_from < self.window:
            self._require_lossless(self.tolerant_from, 1)

    def _require_lossless(self, width: int, substitutions: int) -> None:
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(width - len(mask) + 1)
        ]
        for positions in combinations(range(width), substitutions):
            if not any(placement.isdisjoint(positions) for placement in placements):
                raise ValueError(
                    f"The masks would miss substitutions at words {positions} of {width}"
                )

    @property
    def shortest(self) -> int:
        """Minimum number of words needed to produce a seed."""
        return min(map(len, self.masks))

    @property
    def reach(self) -> int:
        """Maximum offset of a seed from the start of a window containing it, in words."""
        return self.window - self.shortest


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``overlap_words`` and ``overlaps`` for each row.

    ``benchmark`` must have ``item_id`` and ``text``. Each overlap is a word span in the document
    (zero-based ``start_word``, exclusive ``end_word``) with the sorted ``item_ids`` it matches.

    Items shorter than the window must match in full, with one substitution allowed if they have at
    least ``tolerant_from`` words. Items shorter than every mask are skipped and their count is
    logged as a warning; use ``find_unsearchable_items`` to list them.

    Null and empty texts never match, and an empty benchmark produces no matches.
    Duplicate items count once, and rows with the same ID get the same result.
    Rows with a null ID are reported as clean. Text is never truncated, other columns are ignored,
    and empty input produces empty output.
    """
    windows = (
        _find_verified_windows(docs, benchmark, rule)
        .select(
            "doc_id",
            "start_word",
            "end_word",
            explode_outer("item_ids").alias("item_id"),
        )
        .distinct()
    )
    doc_window = Window.partitionBy("doc_id").orderBy(
        "start_word", "end_word", "item_id"
    )
    prev_max_end = F.max("end_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = (
        windows.withColumn("apart", col("start_word") >= coalesce(prev_max_end, lit(0)))
        .withColumn("stretch", count_if("apart").over(doc_window))
        .groupBy("doc_id", "stretch")
        .agg(
            F.min("start_word").alias("start_word"),
            F.max("end_word").alias("end_word"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .groupBy("doc_id")
        .agg(
            expr("sum(end_word - start_word) AS overlap_words"),
            expr(
                "sort_array(collect_list(struct(start_word, end_word, item_ids))) AS overlaps"
            ),
        )
    )
    return (
        docs.select("doc_id")
        .join(overlaps, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "overlaps IS NOT NULL AS contaminated",
            "coalesce(overlap_words, 0) AS overlap_words",
            "coalesce(overlaps, array()) AS overlaps",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the rows that ``find_contamination`` reports as clean, preserving all columns."""
    return exclude_ids(
        docs, _find_verified_windows(docs, benchmark, rule).select("doc_id").distinct()
    )


def find_unsearchable_items(
    benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the ``item_id`` and ``text`` of each distinct item too short to produce a seed."""
    too_short = col("text").isNull() | (size(_words()) < rule.shortest)
    return benchmark.filter(too_short).select("item_id", "text").distinct()


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)


def _find_verified_windows(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return ``doc_id``, ``item_ids``, ``start_word`` and ``end_word`` for each verified match."""
    if skipped := find_unsearchable_items(benchmark, rule).count():
        log.warning(
            "%d benchmark items of under %d words are not searched",
            skipped,
            rule.shortest,
        )
    benchmark_seeds = stage(_build_benchmark_seeds(benchmark, rule))
    seeds = _extract_seeds(
        repartition_for_parallelism(docs.select("doc_id", "text"), "doc_id"),
        "doc_id",
        rule,
    )
    context = _seed_context(rule).alias("found")
    candidates = stage(
        _apply_bloom_filter(seeds, benchmark_seeds).select(
            "seed", "doc_id", "place", context
        )
    )
    pairs = skew_aware_join(
        candidates, benchmark_seeds, ["seed"], "inner", "doc_id", "seed_id"
    )
    return pairs.select("doc_id", "item_ids", inline(_matching_span(rule)))


def _build_benchmark_seeds(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Group benchmark ``item_ids`` by ``seed`` and surrounding context (``expected``).

    A passage shared by many items, such as an instruction, is then verified once per candidate.
    """
    seeds = _extract_seeds(
        benchmark.select("item_id", "text").distinct(), "item_id", rule
    )
    width = least(size("words"), lit(rule.window)).alias("width")
    return (
        seeds.groupBy("seed", width, _seed_context(rule).alias("expected"))
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("seed_id", xxhash64("expected"))
    )


def _extract_seeds(df: DataFrame, id_col: str, rule: OverlapRule) -> DataFrame:
    """Emit one ``seed`` per mask for each position (``place``) in ``words`` where the mask fits."""
    words, position = col("words"), col("place")

    def hash_seed(index: int, mask: str) -> Column:
        tokens = [get(words, position + offset) for offset in _mask_offsets(mask)]
        return when(position + len(mask) <= size(words), xxhash64(lit(index), *tokens))

    seeds = [hash_seed(index, mask) for index, mask in enumerate(rule.masks)]
    return (
        df.select(id_col, _words().alias("words"))
        # An inner explode would make Spark tokenise each text again to check for empty arrays.
        .select("*", posexplode_outer(words).alias("place", "word"))
        .select(id_col, words, position, stack(lit(len(seeds)), *seeds).alias("seed"))
        .filter("seed IS NOT NULL")
    )


def _apply_bloom_filter(seeds: DataFrame, benchmark_seeds: DataFrame) -> DataFrame:
    """Filter seeds with a blocked Bloom filter in which each benchmark seed sets three bits."""
    block = shiftrightunsigned("seed", 32) % BLOOM_FILTER_BLOCKS
    bits = expr(
        " | ".join(f"shiftleft(1L, int((seed >> {n}) & 63))" for n in (0, 6, 12))
    )
    bloom = benchmark_seeds.groupBy(block.alias("block")).agg(
        bit_or(bits).alias("set_bits")
    )
    might_contain = (block == col("block")) & (
        bits.bitwiseAND(bitwise_not("set_bits")) == 0
    )
    return seeds.join(broadcast(bloom), might_contain, "left_semi")


def _seed_context(rule: OverlapRule) -> Column:
    """Space-join the words of all windows around a seed, left-padding at the start of the text."""
    start = col("place") - rule.reach
    padding = greatest(-start, lit(0))
    words = F.slice("words", start + padding + 1, rule.reach + rule.window - padding)
    return concat(repeat(lit(" "), padding), array_join(words, " "))


def _matching_span(rule: OverlapRule) -> Column:
    """Return the span of a candidate's matching windows as a one-element array, or null if none."""
    width = col("width")
    offset = col("place") - rule.reach
    max_mismatches = (
        when(width == rule.window, rule.substitutions)
        .when(width >= rule.tolerant_from, min(rule.substitutions, 1))
        .otherwise(0)
    )

    def compare(actual: Column, expected: Column) -> Column:
        both_present = (actual != "") & (expected != "")
        return when(
            both_present, when(actual == expected, "=").otherwise("x")
        ).otherwise(" ")

    def find_match_starts(alignment: Column) -> Column:
        def is_match(start: Column) -> Column:
            window = trim(substring(alignment, start + 1, width))
            mismatches = length(replace(window, lit("=")))
            return (length(window) == width) & (mismatches <= max_mismatches)

        return F.filter(
            typed_literal(list(range(rule.reach + 1)), "array<int>"), is_match
        )

    def build_span(starts: Column) -> Column:
        start = offset + array_min(starts)
        end = offset + array_max(starts) + width
        span = struct(start.alias("start_word"), end.alias("end_word"))
        return when(size(starts) > 0, array(span))

    alignment = array_join(
        zip_with(split("found", " "), split("expected", " "), compare), ""
    )
    return evaluate_once(evaluate_once(alignment, find_match_starts), build_span)
