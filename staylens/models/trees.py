"""Feature binning and batch tree traversal for the boosted model.

Each input becomes two features, its positive and its negative part, so the implicit zeros of a
sparse row always go left. A value is quantised to a *code*: the feature index in the high bits and
the magnitude bin, at eight bins per doubling, in the low bits. A split is also a code, and sends a
row right if that feature falls in that bin or a higher one. Each tree is a complete binary tree of
splits in heap layout.
"""

from collections.abc import Callable

import numpy as np

from staylens.models.sparse import SparseRows

DEPTH = 4
TREE_DEPTH = 2**DEPTH  # Number of leaves per tree.
NUM_LEAVES = 11  # Number of low bits in a code that hold the magnitude bin.
# No finite value falls in this bin, so all rows go left.
NO_SPLIT = LARGEST_SIZE = 2**NUM_LEAVES - 1


def encode_entries(vectors: SparseRows) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and code of every non-zero entry."""
    # Positive floats sort like their bit patterns; keep the exponent and top three mantissa bits.
    bins = np.abs(vectors.values).astype(np.float32).view(np.int32) >> 31 - NUM_LEAVES
    codes = (2 * vectors.columns + (vectors.values < 0)) << NUM_LEAVES | bins
    return vectors.rows[bins > 0], codes[bins > 0]


def find_leaves(
    num_rows: int,
    rows: np.ndarray,
    codes: np.ndarray,
    splits: np.ndarray,
    get_dense_bins: Callable[[int], np.ndarray | None] = lambda feature: None,
) -> np.ndarray:
    """Return leaf indices with shape (round, class, row) for trees indexed by (round, class).

    For a feature absent from the sparse entries, ``get_dense_bins`` may supply every row's bin.
    """
    unique_splits, split_indices = np.unique(splits, return_inverse=True)
    features, feature_indices = np.unique(
        unique_splits >> NUM_LEAVES, return_inverse=True
    )
    offsets = np.full(features.max(initial=0) + 2, len(features) * num_rows)
    offsets[features] = np.arange(len(features)) * num_rows
    bins = np.zeros((len(features) + 1, num_rows), np.int16)
    bins.ravel()[offsets.take(codes >> NUM_LEAVES, mode="clip") + rows] = (
        codes & LARGEST_SIZE
    )
    dense_columns = enumerate(map(get_dense_bins, features.tolist()))
    bins = [bins[i] if column is None else column for i, column in dense_columns]

    # Evaluate each distinct split once and bit-pack the results, eight rows per byte.
    conditions = zip(
        feature_indices.tolist(),
        (unique_splits & LARGEST_SIZE).astype(np.int16),
        strict=True,
    )
    goes_right = np.array(
        [np.packbits(bins[i] >= threshold) for i, threshold in conditions]
    )[split_indices]
    leaves = np.zeros((*splits.shape[:2], num_rows), np.uint8)
    decisions = []
    for level in range(DEPTH):
        decision = goes_right[:, :, 2**level - 1 : 2 ** (level + 1) - 1]
        for went_right in reversed(decisions):
            decision = (
                decision[:, :, ::2] & ~went_right | decision[:, :, 1::2] & went_right
            )
        decisions.append(decision)
        leaves += leaves
        leaves += np.unpackbits(decision[:, :, 0], axis=-1, count=num_rows)
    return leaves


def add_leaf_values(scores: np.ndarray, leaves: np.ndarray, values: np.ndarray) -> None:
    """Add each row's leaf values in place to ``scores``, which has shape (class, row)."""
    for round_leaves, round_values in zip(leaves, values, strict=True):
        for k, class_scores in enumerate(scores):
            class_scores += round_values[k].take(round_leaves[k])
