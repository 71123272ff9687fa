"""Interleave sources in target proportions using proportionate-fair (Pfair) scheduling.

A source with weight w is split into blocks. Block j (zero-based) is released at slot floor(j / w)
and due before slot ceil((j + 1) / w). Each slot takes the released block with the earliest
deadline. After any t slots, the number of blocks supplied by each non-exhausted source differs from
w * t by less than one (Baruah et al., "Proportionate Progress").

Slots are partitioned into spans that are scheduled in parallel. Only blocks that may cross a span
boundary, at most one per source and span, need to be compared across spans.
"""

import math
from collections import Counter
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    expr,
    least,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from staylens.functions.core import quoted
from staylens.session import task_count
from staylens.sources.store import stage

DOCUMENTS_PER_BLOCK = 4
# A source below this fraction of the documents can be exhausted without ending the mixture.
SMALL_SOURCE_THRESHOLD = 0.01
# Shares are integers so that release times and deadlines are exact.
SHARES_PER_DOCUMENT = 1_000_000
# Maximum sum of shares passed as a mapping; shares passed as a DataFrame have no such limit.
MAX_PERIOD = 1_000_000
# Blocks are generated in batches of this size to distribute a large source across tasks.
BLOCKS_PER_RUN = 1_000
SLOT_SCHEMA = "lane string, share long, block long, release long, deadline long, span long, slot long"
DEADLINE_ORDER = [("deadline", "ascending"), ("lane", "ascending")]
NULL_LANE = "-"

# Either a DataFrame with one row per ``source`` (including null) and its integer ``share``, or a
# mapping in which the key None covers all documents whose source is null or not listed.
Shares = DataFrame | Mapping[str | None, int]


def compute_tempered_shares(
    docs: DataFrame, exponent: float = 0.5, max_boost: float = 4.0
) -> DataFrame:
    """Return each ``source``, its ``documents`` count and a ``share`` based on a power of it.

    This flattens the source distribution, but no source is consumed more than ``max_boost`` times
    as fast as the largest. Documents with a null source are treated as one source.
    """
    by_source = docs.groupBy(col("source").cast("string").alias("source"))
    sizes = stage(by_source.agg(F.count("*").alias("documents")))
    max_size = sizes.agg(F.max("documents")).first()[0]
    boost = least((lit(max_size) / col("documents")) ** (1 - exponent), lit(max_boost))
    return sizes.withColumn(
        "share", ceil(col("documents") * boost * SHARES_PER_DOCUMENT)
    )


def schedule_mixture(
    docs: DataFrame,
    shares: Shares,
    block_documents: int = DOCUMENTS_PER_BLOCK,
    seed: int = 0,
    small_source_threshold: float = SMALL_SOURCE_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``source``, the schedule position and a selection flag for each row.

    Each source is shuffled by a hash of ``doc_id`` and ``seed`` and split into blocks. The columns
    ``block``, ``release``, ``deadline`` and ``slot`` describe the document's block, and
    ``position`` gives the global order. The mixture ends when the first source is exhausted; later
    documents are not ``selected``, since the ``target_weight`` can no longer be maintained.

    Exhausting the null source, or one below ``small_source_threshold`` of the scheduled documents,
    does not end the mixture. Its remaining slots stay empty, so the other sources keep their
    relative proportions. If there are only such sources, all their documents are selected.

    A source's last block may be partial. Shares with no documents are dropped and the remaining
    weights are renormalised. Documents without a share are neither scheduled nor selected. Deadline
    ties are broken by source name, and duplicate rows each get their own position. Text and other
    columns are ignored, and empty input produces an empty result.
    """
    ids = docs.select("doc_id", "source")
    scheduled = _build_schedule(
        ids, shares, block_documents, seed, small_source_threshold
    )
    return scheduled.select("row.*", *scheduled.drop("row").columns)


def mix_sources(
    docs: DataFrame,
    shares: Shares,
    block_documents: int = DOCUMENTS_PER_BLOCK,
    seed: int = 0,
    small_source_threshold: float = SMALL_SOURCE_THRESHOLD,
) -> DataFrame:
    """Return the rows selected by ``schedule_mixture`` in order, with all their columns.

    The order is also stored in ``mix_position``, replacing any existing column of that name.
    Scheduling uses only ids, so full rows are shuffled only for the position join and final sort.
    """
    keyed = docs.select(
        struct("doc_id", "source").alias("key"),
        struct(*map(quoted, docs.drop("mix_position").columns)).alias("row"),
    )
    scheduled = schedule_mixture(
        docs, shares, block_documents, seed, small_source_threshold
    )
    positions = scheduled.filter("selected").selectExpr(
        "struct(doc_id, source) AS key", "position"
    )
    join_keys = ["key"]
    if not keyed.groupBy("key").count().filter("count > 1").isEmpty():
        row_num = row_number().over(Window.partitionBy("key").orderBy("key"))
        keyed = keyed.withColumn("copy", row_num)
        positions = positions.withColumn("copy", row_num)
        join_keys.append("copy")
    mixed = keyed.join(stage(positions).hint("shuffle_hash"), join_keys)
    return mixed.selectExpr("row.*", "position AS mix_position").orderBy("mix_position")


def first_fit(
    starts: Iterable[int], capacity: int = 1, occupied: Mapping[int, int] | None = None
) -> list[int]:
    """Assign each start, in order, to the first slot at or after it with spare ``capacity``.

    ``occupied`` gives the initial occupancy per slot. Passing release times sorted by deadline
    produces the earliest-deadline-first schedule.
    """
    occupancy, assignments = Counter(occupied), []
    next_slot = {
        slot: slot + 1 for slot, count in occupancy.items() if count == capacity
    }
    for slot in starts:
        full_slots = []
        while slot in next_slot:
            full_slots.append(slot)
            slot = next_slot[slot]
        next_slot.update(dict.fromkeys(full_slots, slot))
        assignments.append(slot)
        occupancy[slot] += 1
        if occupancy[slot] == capacity:
            next_slot[slot] = slot + 1
    return assignments


def _build_schedule(
    docs: DataFrame,
    shares: Shares,
    block_documents: int,
    seed: int,
    small_source_threshold: float,
) -> DataFrame:
    """Return each ``row`` with its schedule position. A lane groups the rows under one share."""
    if block_documents < 1:
        raise ValueError("A block needs at least one document")
    rows, lanes = _assign_lanes(docs, shares, seed)
    bucket_counts = stage(rows.groupBy("lane", "pile").count())
    lane_sizes = bucket_counts.groupBy("lane").agg(F.sum("count").alias("documents"))
    lanes = stage(
        lane_sizes.join(lanes.filter("share != 0"), "lane").withColumn(
            "blocks", expr(f"(documents - 1) DIV {block_documents} + 1")
        )
    )
    totals = lanes.agg(
        F.count("*"), *map(F.sum, ["documents", "blocks", "share"]), F.min("share")
    )
    num_lanes, num_docs, num_blocks, period, min_share = (
        total or 0 for total in totals.first()
    )
    if min_share < 0:
        raise ValueError("No share can be negative")

    # This span length keeps the total number of boundary-crossing blocks within one span's size.
    slots = _assign_slots(
        _build_blocks(lanes, period), math.isqrt(num_blocks * num_lanes) + 1
    )
    ends_mixture = (col("lane") != NULL_LANE) & (
        col("documents") >= small_source_threshold * num_docs
    )
    sentinel_blocks = lanes.filter(ends_mixture).selectExpr("lane", "blocks AS block")
    end = slots.join(sentinel_blocks, ["lane", "block"]).agg(F.min("slot")).first()[0]
    selected = "slot IS NOT NULL" if end is None else f"coalesce(slot < {end}, false)"
    return (
        _rank_within_lanes(rows, bucket_counts)
        .withColumn("block", expr(f"rank DIV {block_documents}"))
        .join(slots, ["lane", "block"], "left")
        .selectExpr(
            "row",
            f"share / {max(period, 1)} AS target_weight",
            "if(share > 0, block, NULL) AS block",
            "release",
            "deadline",
            "slot",
            f"slot * {block_documents} + rank % {block_documents} AS position",
            f"{selected} AS selected",
        )
    )


def _assign_lanes(
    docs: DataFrame, shares: Shares, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return rows with a ``lane``, hash (``ticket``) and bucket (``pile``), plus lane shares."""
    rows = docs.select(struct("*").alias("row"), "source")
    source = name = col("source").cast("string")
    if isinstance(shares, Mapping):
        if min(shares.values(), default=0) < 0 or sum(shares.values()) > MAX_PERIOD:
            raise ValueError(
                f"Shares cannot be negative or add up to more than {MAX_PERIOD}"
            )
        names = pa.array(shares, pa.string())
        values = pa.array(shares.values(), pa.int64())
        shares = docs.sparkSession.createDataFrame(
            pa.table({"source": names, "share": values})
        )
        source_lookup = broadcast(shares.selectExpr("source AS named"))
        rows = rows.join(source_lookup, name == col("named"), "left")
        source = col("named")
    sort_key = xxhash64("row.doc_id", lit(seed))
    bucket = shiftright(sort_key, 64 - (4 * task_count(docs.sparkSession)).bit_length())
    return (
        rows.select(
            "row", _lane_key(source), sort_key.alias("ticket"), bucket.alias("pile")
        ),
        shares.select(_lane_key(name), col("share").cast("long")),
    )


def _lane_key(source: Column) -> Column:
    """Build a non-null join key that sorts by source name, with the null source last."""
    return coalesce(concat(lit("+"), source), lit(NULL_LANE)).alias("lane")


def _build_blocks(lanes: DataFrame, period: int) -> DataFrame:
    """Compute ``release`` and ``deadline`` for each lane's blocks and a trailing sentinel block."""
    batches = lanes.withColumn(
        "first", expr(f"explode(sequence(0, blocks, {BLOCKS_PER_RUN}))")
    )
    block_idx = expr(
        f"explode(sequence(first, least(first + {BLOCKS_PER_RUN - 1}, blocks)))"
    )
    return (
        batches.repartition(task_count(lanes.sparkSession), "lane", "first")
        .withColumn("block", block_idx)
        .selectExpr(
            "lane",
            "share",
            "block",
            # Use decimals because these products can overflow a long.
            f"block * {period}BD DIV share AS release",
            f"((block + 1) * {period}BD + share - 1) DIV share AS deadline",
        )
    )


def _assign_slots(blocks: DataFrame, span_length: int) -> DataFrame:
    """Assign a ``slot`` to each block. The result is independent of ``span_length``.

    A first pass tentatively schedules the blocks released in each span and defers any overflow to
    the next span. Blocks due within their span stay there, and the rest fill the remaining capacity
    in deadline order. A final pass then schedules the blocks assigned to each span.
    """

    def schedule_span(span: pa.Table) -> pa.Table:
        span, start = (
            span.sort_by(DEADLINE_ORDER),
            span["span"][0].as_py() * span_length,
        )
        slots = first_fit(
            max(release, start) for release in span["release"].to_pylist()
        )
        return span.append_column("slot", pa.array(slots, pa.int64()))

    def assign_spans(crossing: pa.Table, counts: pa.Table) -> pa.Table:
        crossing = crossing.sort_by(DEADLINE_ORDER)
        occupied = dict(
            zip(counts["span"].to_pylist(), counts["count"].to_pylist(), strict=True)
        )
        spans = first_fit(crossing["span"].to_pylist(), span_length, occupied)
        return crossing.drop_columns("span").append_column(
            "span", pa.array(spans, pa.int64())
        )

    released = blocks.withColumn("span", expr(f"release DIV {span_length}"))
    tentative = stage(released.groupBy("span").applyInArrow(schedule_span, SLOT_SCHEMA))
    due_in_span = expr(f"deadline <= (span + 1) * {span_length}")
    in_span = tentative.filter(due_in_span).drop("slot")
    crossing = tentative.filter(~due_in_span).withColumn(
        "span", expr(f"least(slot DIV {span_length}, span + 1)")
    )
    cogrouped = (
        crossing.drop("slot")
        .groupBy()
        .cogroup(in_span.groupBy("span").count().groupBy())
    )
    assigned = in_span.unionByName(cogrouped.applyInArrow(assign_spans, in_span.schema))
    return stage(assigned.groupBy("span").applyInArrow(schedule_span, SLOT_SCHEMA))


def _rank_within_lanes(rows: DataFrame, bucket_counts: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each lane without moving a whole lane to one partition."""
    running_total = F.sum("count").over(Window.partitionBy("lane").orderBy("pile"))
    offsets = bucket_counts.select(
        "lane", "pile", (running_total - col("count")).alias("offset")
    )
    bucket_window = Window.partitionBy("lane", "pile").orderBy("ticket", "row.doc_id")
    return rows.join(offsets.hint("shuffle_hash"), ["lane", "pile"]).select(
        "row",
        "lane",
        (col("offset") + row_number().over(bucket_window) - 1).alias("rank"),
    )
