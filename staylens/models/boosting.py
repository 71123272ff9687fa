"""Multiclass gradient-boosted trees for sparse features, using histograms aggregated by Spark.

MLlib's boosting is limited to two classes, densifies every row and scans the data once per level of
each tree. Here each round takes one scan for all classes. Tasks sum gradients and Hessians per tree
node and bin, and all splits and leaf values are derived from those sums over the full training set.

Trees from four consecutive rounds are pipelined, each one level ahead of the next. A tree's last
level and leaf values are finalised once all earlier trees are complete. Every split considers all
features.
"""

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, arrow_udf, col, lit, xxhash64

from staylens.models.bundles import Bundles
from staylens.models.sparse import (
    THREADS,
    SparseRows,
    entries,
    pieces,
    sum_over_tasks,
    to_arrays,
    to_matrix,
    unpack_integers,
)
from staylens.models.trees import (
    DEPTH,
    TREE_DEPTH,
    NO_SPLIT,
    NUM_LEAVES,
    add_leaf_values,
    encode_entries,
    find_leaves,
)
from staylens.operators.sizing import task_count_for_rows
from staylens.sources.files import temporary_scratch
from staylens.sources.store import Store, stage

ROUNDS = 300
LEARNING_RATE = 0.05
L2 = 1.0
MIN_LEAF_CURVATURE = 1.0
BINS = 16

# Derivatives are quantised to multiples of this, so their sums are exact in any order.
QUANTUM = 2.0**-16
# Each scan reapplies the trees added since scores were last checkpointed to shared storage.
ROUNDS_PER_SNAPSHOT = 30
ROWS_PER_TASK = (2_500, 1_000_000)
# The unbundled entries of this many rows fit in one core's CPU cache.
ROWS_PER_PASS = 10_000
# This many of the most frequent bins are summed once for all active trees, the rest twice.
SHARED_BINS = 2_048
# Unpacking bundle sums has a fixed cost, so tasks need this many rows to use bundles, and amortise
# the cost over several passes.
BUNDLED_ROWS_PER_TASK = 10_000
PASSES_PER_UNPACKING = 16


@dataclass
class BoostedTrees:
    """An ensemble with one tree per round and class, stored as ``splits`` and leaf ``values``."""

    splits: np.ndarray
    values: np.ndarray

    @classmethod
    def fit(cls, train_df: DataFrame, classes: int, rows: int) -> "BoostedTrees":
        """Minimise the softmax loss, given ``row_id``, ``features``, ``label`` and ``weight``."""
        splits = np.full((ROUNDS, classes, TREE_DEPTH - 1), NO_SPLIT)
        model = cls(splits, np.zeros((ROUNDS, classes, TREE_DEPTH)))
        num_tasks = task_count_for_rows(train_df.sparkSession, rows, *ROWS_PER_TASK)
        edges, counts = _compute_bin_edges(train_df, rows)
        bundles = Bundles.choose(
            edges, counts / rows * (rows >= BUNDLED_ROWS_PER_TASK * num_tasks)
        )
        top_bins = np.setdiff1d(np.argsort(-counts), bundles.bins, assume_unique=True)[
            :SHARED_BINS
        ]
        binned = _bin_features(train_df, edges, bundles, classes, num_tasks)
        with ExitStack() as cleanup:
            df, checkpointed = _checkpoint_and_cache(binned, num_tasks, cleanup), 0
            for scan in range(ROUNDS + DEPTH - 1):
                complete = scan - DEPTH + 1
                if complete - checkpointed == ROUNDS_PER_SNAPSHOT:
                    rescored = _update_scores(
                        df, edges, bundles, model[checkpointed:complete]
                    )
                    df, checkpointed = (
                        _checkpoint_and_cache(rescored, num_tasks, cleanup),
                        complete,
                    )
                active_rounds = [
                    n for n in range(complete, scan + 1) if 0 <= n < ROUNDS
                ]
                levels = {
                    round_idx - checkpointed: scan - round_idx
                    for round_idx in active_rounds
                }
                _grow(
                    model[checkpointed : scan + 1], levels, df, edges, top_bins, bundles
                )
        return model

    def __getitem__(self, rounds: slice) -> "BoostedTrees":
        """Return a view of the given boosting rounds."""
        return BoostedTrees(self.splits[rounds], self.values[rounds])

    def with_scores(self, rows: DataFrame, features: str, output: str) -> DataFrame:
        """Add a column of raw scores, summed over each class's trees."""
        bounds = range(ROUNDS_PER_SNAPSHOT, len(self.splits), ROUNDS_PER_SNAPSHOT)
        parts = list(
            zip(
                np.split(self.splits, bounds),
                np.split(self.values, bounds),
                strict=True,
            )
        )
        num_classes = self.splits.shape[1]

        @arrow_udf("array<double>")
        def predict_scores(vectors: pa.Array) -> pa.Array:
            encoded = encode_entries(SparseRows.from_arrow(vectors))
            scores = np.zeros((num_classes, len(vectors)))
            for splits, values in parts:
                add_leaf_values(
                    scores, find_leaves(len(vectors), *encoded, splits), values
                )
            return to_arrays(scores.T)

        return rows.withColumn(output, predict_scores(entries(features)))

    def save(self, store: Store) -> None:
        """Save the trees to the store."""
        store.write_arrays("trees", **vars(self))

    @classmethod
    def load(cls, store: Store) -> "BoostedTrees":
        """Load a model written by ``save``."""
        return cls(**store.read_arrays("trees"))


def _compute_bin_edges(train_df: DataFrame, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower edge code and row count of each feature's roughly equal-frequency bins.

    A feature gets no bins if its rows cannot reach the minimum leaf Hessian under any scores.
    """

    def count_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_idx, codes = encode_entries(SparseRows.from_arrow(batch["entries"]))
            codes, inverse, counts = np.unique(
                codes, return_inverse=True, return_counts=True
            )
            weights = np.bincount(inverse, batch["weight"].to_numpy()[row_idx]).astype(
                float
            )
            yield pa.record_batch([codes, counts, weights], ["code", "rows", "weight"])

    code_stats = (
        train_df.select(entries("features").alias("entries"), "weight")
        .mapInArrow(count_codes, "code long, rows long, weight double")
        .groupBy("code")
        .sum("rows", "weight")
    )
    codes, counts, weights = (
        c.to_numpy() for c in code_stats.toArrow().sort_by("code").columns
    )
    features = codes >> NUM_LEAVES
    ranks = np.cumsum(counts) - counts
    starts = np.searchsorted(features, features)
    is_edge = (
        np.diff(features * BINS + (ranks - ranks[starts]) * BINS // rows, prepend=-1)
        > 0
    )
    # A feature's first split only tests whether the feature is present.
    edges = np.where(
        starts == np.arange(len(codes)), features << NUM_LEAVES | 1, codes
    )[is_edge]
    # Before quantisation, a row's Hessian is at most a quarter of its weight.
    hessian_bound = np.bincount(features, weights / 4 + counts * QUANTUM)
    is_splittable = hessian_bound[features[is_edge]] >= MIN_LEAF_CURVATURE
    return (
        edges[is_splittable],
        np.diff(ranks[is_edge], append=counts.sum())[is_splittable],
    )


def _bin_features(
    train_df: DataFrame,
    edges: np.ndarray,
    bundles: Bundles,
    classes: int,
    num_tasks: int,
) -> DataFrame:
    """Encode each row's ``bundles`` and unbundled ``bins`` as bytes, with ``scores`` set to zero.

    Rows are repartitioned evenly to avoid stragglers, since every scan waits for its slowest task.
    """

    @arrow_udf("bins binary, bundles binary")
    def pack_bins(vectors: pa.Array) -> pa.Array:
        rows, codes = encode_entries(SparseRows.from_arrow(vectors))
        has_bins = np.isin(codes >> NUM_LEAVES, edges >> NUM_LEAVES)
        rows, codes = rows[has_bins], codes[has_bins]
        bins = (np.searchsorted(edges, codes, side="right") - 1).astype("<i4")
        bundled, mask = bundles.pack(len(vectors), rows, bins)
        unbundled = np.split(
            bins[mask], np.searchsorted(rows[mask], np.arange(1, len(vectors)))
        )
        fields = [
            pa.array([row.tobytes() for row in p], pa.binary())
            for p in (unbundled, bundled)
        ]
        return pa.StructArray.from_arrays(fields, ["bins", "bundles"])

    packed = train_df.withColumn("_packed", pack_bins(entries("features")))
    repartitioned = packed.repartition(num_tasks, xxhash64("row_id"))
    scores = array_repeat(lit(0.0), classes)
    target_cols = col("label").cast("int"), col("weight").cast("double")
    return repartitioned.select("_packed.*", *target_cols, scores.alias("scores"))


def _checkpoint_and_cache(
    rows: DataFrame, num_tasks: int, cleanup: ExitStack
) -> DataFrame:
    """Checkpoint the rows to survive executor loss, cache them, and release the previous copies.

    Rows are cached as serialised Arrow batches to avoid row-by-row conversion on every scan.
    """
    with temporary_scratch() as scratch:
        staged = (
            stage(rows, "zstd")
            .coalesce(num_tasks)
            .mapInArrow(_serialise_batches, "block binary")
        )
        cleanup.close()
        cleanup.push(scratch.pop_all())
    cleanup.callback(staged.unpersist)
    return staged.cache()


def _serialise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def _deserialise_batches(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks:
        for block in batch["block"]:
            yield from pa.ipc.open_stream(block.as_py())


def _bundle_bytes(batch: pa.RecordBatch) -> np.ndarray:
    """Return the batch's bundle bytes, indexed by (bundle, row)."""
    return (
        unpack_integers(batch["bundles"], "u1", np.uint8)[1]
        .reshape(len(batch), -1)
        .T.copy()
    )


def _apply_trees(
    batch: pa.RecordBatch,
    edges: np.ndarray,
    bundled: dict[int, tuple[int, np.ndarray]],
    splits: np.ndarray,
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Apply the trees and return entry counts per row, entry bins, leaf indices and new scores."""
    lengths, bins = unpack_integers(batch["bins"], "<i4")
    rows = np.repeat(np.arange(len(batch)), lengths)
    packed = _bundle_bytes(batch).astype(np.intp) if bundled else None

    def unbundle(feature: int) -> np.ndarray | None:
        if feature not in bundled:
            return None
        bundle, lookup = bundled[feature]
        return lookup.take(packed[bundle], mode="clip")

    leaves = find_leaves(
        len(batch), rows, edges.astype(np.int32).take(bins), splits, unbundle
    )
    scores = to_matrix(batch["scores"], splits.shape[1]).T.copy()
    add_leaf_values(scores, leaves, values)
    return lengths, bins, leaves, scores


def _update_scores(
    table: DataFrame, edges: np.ndarray, bundles: Bundles, new_trees: BoostedTrees
) -> DataFrame:
    predict = partial(
        _apply_trees, edges=edges, bundled=bundles.sizes(edges), **vars(new_trees)
    )

    def rescore_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _deserialise_batches(blocks):
            *_, scores = predict(batch)
            yield batch.drop_columns("scores").append_column(
                "scores", to_arrays(scores.T)
            )

    schema = (
        "bins binary, bundles binary, label int, weight double, scores array<double>"
    )
    return table.mapInArrow(rescore_partition, schema)


def _grow(
    trees: BoostedTrees,
    levels: dict[int, int],
    table: DataFrame,
    edges: np.ndarray,
    fullest: np.ndarray,
    bundles: Bundles,
) -> None:
    """Grow each active tree by one level in a single scan. ``levels`` maps round to level."""
    shape = (trees.splits.shape[1], TREE_DEPTH - 1, 1 + len(edges), 2)
    build_histograms = partial(
        _build_histograms,
        levels=levels,
        edges=edges,
        fullest=fullest,
        bundles=bundles,
        **vars(trees),
    )
    sums = sum_over_tasks(
        table, lambda blocks: build_histograms(_deserialise_batches(blocks)), shape
    )
    sums = sums.view(complex)[..., 0]
    # Split finding copies its histograms several times, so each thread handles one class at a time.
    with ThreadPoolExecutor(THREADS) as pool:
        by_class = list(
            pool.map(partial(_find_best_splits, features=edges >> NUM_LEAVES), sums)
        )
    best_splits, child_sums = map(np.stack, zip(*by_class, strict=True))
    for round_idx, level in levels.items():
        nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
        trees.splits[round_idx, :, nodes] = np.append(NO_SPLIT, edges)[
            best_splits[:, nodes]
        ]
        if level == DEPTH - 1:
            leaf_sums = child_sums[:, nodes].reshape(-1, TREE_DEPTH)
            trees.values[round_idx] = (
                -LEARNING_RATE * leaf_sums.real / (leaf_sums.imag + L2)
            )


def _loss_derivatives(batch: pa.RecordBatch, scores: np.ndarray) -> np.ndarray:
    """Return gradients (real part) and Hessians (imaginary part), so one pass can sum both."""
    exp_scores = np.exp(scores - scores.max(axis=0))
    probs = exp_scores / exp_scores.sum(axis=0)
    one_hot = np.arange(len(scores))[:, None] == batch["label"].to_numpy()
    derivatives = np.empty(scores.shape, complex)
    weights = batch["weight"].to_numpy()
    derivatives.real = (probs - one_hot) * weights
    derivatives.imag = probs * (1 - probs) * weights
    return (np.rint(derivatives.view(float) / QUANTUM) * QUANTUM).view(complex)


class _CellSums:
    """A joint histogram by class, column and *cell*, an index combining nodes of several trees.

    One addition updates all of those trees. Per-tree sums are recovered by marginalising.
    """

    def __init__(self, classes: int, columns: int, levels: dict[int, int]):
        self.levels = levels
        self.columns = columns
        self.count = 1 << sum(levels.values())
        self.sums = np.zeros((classes, columns * self.count), complex)

    def cells(self, leaves: np.ndarray) -> np.ndarray:
        """Return the cell index for each class and row."""
        cells = np.zeros(leaves.shape[1:], np.uint8)
        for round_idx, level in self.levels.items():
            cells = cells << level | leaves[round_idx] >> DEPTH - level
        return cells

    def starts(self, leaves: np.ndarray) -> np.ndarray:
        """Return the offset of the cell's first column for each class and row."""
        return self.cells(leaves).astype(int) * self.columns

    def by_node(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each tree's node slice and its sums, indexed by (class, node, column)."""
        outer_size = 1
        for level in self.levels.values():
            cells = self.sums.reshape(
                len(self.sums), outer_size, 2**level, -1, self.columns
            )
            yield slice(2**level - 1, 2 ** (level + 1) - 1), cells.sum(axis=(1, 3))
            outer_size <<= level


def _build_histograms(
    batches: Iterable[pa.RecordBatch],
    levels: dict[int, int],
    edges: np.ndarray,
    fullest: np.ndarray,
    bundles: Bundles | None = None,
    **trees: np.ndarray,
) -> np.ndarray:
    """Sum gradients and Hessians by class and node: the total in column 0, then one per bin.

    The ``bundles`` and the most frequent bins (``fullest``) are summed once for all active trees. A
    joint histogram over all bins would be too large, so the rest are summed once for the deepest
    level and once for all shallower levels.
    """
    num_classes = trees["splits"].shape[1]
    num_cols = 1 + len(edges)
    shared_cols = np.append(0, 1 + fullest)
    bin_to_col = np.zeros(len(edges), int)
    bin_to_col[fullest] = range(1, len(shared_cols))
    deepest, *shallower = sorted(levels.items())
    shared_hist = _CellSums(num_classes, len(shared_cols), levels)
    rare_hists = [
        _CellSums(num_classes, num_cols, dict(g)) for g in ([deepest], shallower) if g
    ]
    histograms = [
        *[(hist, slice(None)) for hist in rare_hists],
        (shared_hist, shared_cols),
    ]
    bundled = bundles.sizes(edges) if bundles else {}
    if bundles:
        bundle_hist = _CellSums(num_classes, len(bundles.bins), levels)
        histograms.append((bundle_hist, 1 + bundles.bins))

    def accumulate_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        lengths, bins, leaves, scores = _apply_trees(batch, edges, bundled, **trees)
        derivatives = _loss_derivatives(batch, scores)
        col_idx = bin_to_col.take(bins)
        is_rare = col_idx == 0
        num_rare = np.diff(
            np.searchsorted(np.flatnonzero(is_rare), lengths.cumsum()), prepend=0
        )
        num_frequent = lengths - num_rare
        cols_with_totals = np.insert(col_idx[~is_rare], num_frequent.cumsum(), 0)
        _add_entries(
            [shared_hist], num_frequent + 1, cols_with_totals, leaves, derivatives
        )
        _add_entries(rare_hists, num_rare, 1 + bins[is_rare], leaves, derivatives)
        return shared_hist.cells(leaves), derivatives

    chunks = (
        chunk for full_batch in batches for chunk in pieces(full_batch, ROWS_PER_PASS)
    )
    for chunk_group in batched(chunks, PASSES_PER_UNPACKING):
        cells, derivatives = zip(*map(accumulate_batch, chunk_group), strict=True)
        if bundles:
            packed = np.hstack([_bundle_bytes(batch) for batch in chunk_group])
            for k, class_sums in enumerate(bundle_hist.sums):
                cell_idx, values = (
                    np.hstack([arr[k] for arr in p]) for p in (cells, derivatives)
                )
                class_sums += bundles.sums(
                    packed, cell_idx, bundle_hist.count, values
                ).ravel()

    sums = np.zeros((num_classes, TREE_DEPTH - 1, num_cols), complex)
    for hist, columns in histograms:
        for nodes, node_sums in hist.by_node():
            sums[:, nodes, columns] = node_sums
    return sums.view(float).reshape(*sums.shape, 2)


def _add_entries(
    histograms: list[_CellSums],
    lengths: np.ndarray,
    columns: np.ndarray,
    leaves: np.ndarray,
    derivatives: np.ndarray,
) -> None:
    """Scatter-add row derivatives into each histogram. ``lengths`` counts ``columns`` per row."""
    offsets = [hist.starts(leaves) for hist in histograms]
    for k, class_derivatives in enumerate(derivatives):
        values = class_derivatives.repeat(lengths)
        for hist, offset in zip(histograms, offsets, strict=True):
            indices = offset[k].repeat(lengths)
            indices += columns
            np.add.at(hist.sums[k], indices, values)


def _find_best_splits(
    sums: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best histogram column (0 for no split) and its left and right sums."""
    # Most words are too rare to reach the minimum leaf Hessian at any node, so skip them.
    hessian_bound = np.bincount(features, sums.imag.max(axis=0)[1:])
    is_splittable = hessian_bound[features] >= MIN_LEAF_CURVATURE
    columns = np.flatnonzero(np.append(True, is_splittable))
    sums = sums.take(columns, axis=-1)
    features = features[is_splittable]
    totals = sums[..., :1]
    cumulative = sums.cumsum(axis=-1)
    feature_ends = np.searchsorted(features, features, side="right")
    right = np.zeros_like(sums)
    right[..., 1:] = cumulative.take(feature_ends, axis=-1) - cumulative[..., :-1]
    left = totals - right
    gains = sum(child.real**2 / (child.imag + L2) for child in (left, right))
    gains[..., 1:] *= np.minimum(left.imag, right.imag)[..., 1:] >= MIN_LEAF_CURVATURE
    best_idx = gains.argmax(axis=-1)
    best_right = np.take_along_axis(right, best_idx[..., None], axis=-1)
    return columns[best_idx], np.concatenate([totals - best_right, best_right], axis=-1)
