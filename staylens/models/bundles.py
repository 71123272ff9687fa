"""Pack dense features, such as topics and indicators, several to a byte.

Each byte is a *bundle*: a mixed-radix number with one digit per feature, holding the row's bin for
that feature or 0 if it is absent. Aggregating by bundle takes one addition per row for all of them.
"""

from dataclasses import dataclass

import numpy as np

from staylens.models.trees import LARGEST_SIZE, NUM_LEAVES

BYTE_VALUES = 256
# The per-row cost of a bundle is roughly that of this many unbundled entries.
BREAK_EVEN_ENTRIES = 0.3


@dataclass
class Bundles:
    """Bundled ``bins``, each with its ``bundle`` index and a ``hold`` mask of matching bytes."""

    bins: np.ndarray
    bundle: np.ndarray
    hold: np.ndarray

    @classmethod
    def choose(cls, edges: np.ndarray, bin_fractions: np.ndarray) -> "Bundles":
        """Bundle the features dense enough to benefit, given the fraction of rows in each bin."""
        _, starts, counts = np.unique(
            edges >> NUM_LEAVES + 1, return_index=True, return_counts=True
        )
        density = np.add.reduceat(bin_fractions, starts)
        groups, capacity = [], 0
        for feature_idx in np.argsort(-density / np.log2(counts + 1), kind="stable"):
            if counts[feature_idx] >= capacity:
                groups.append([])
                capacity = BYTE_VALUES
            groups[-1].append(feature_idx)
            capacity //= counts[feature_idx] + 1

        bins, bundle, masks = [], [], []
        for idx, group in enumerate(
            g for g in groups if density[g].sum() > BREAK_EVEN_ENTRIES
        ):
            quotient = np.arange(BYTE_VALUES)
            for start, count in zip(starts[group], counts[group], strict=True):
                quotient, digits = np.divmod(quotient, count + 1)
                bins += range(start, start + count)
                bundle += [idx] * count
                masks += [digits == digit for digit in range(1, count + 1)]
        return cls(
            np.array(bins, int),
            np.array(bundle, int),
            np.reshape(masks, (-1, BYTE_VALUES)),
        )

    def __len__(self) -> int:
        return int(self.bundle.max(initial=-1)) + 1

    def pack(
        self, num_rows: int, rows: np.ndarray, bins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pack entries into bytes by (row, bundle), and also return a mask of unbundled entries."""
        bin_to_idx = np.full(self.bins.max(initial=0) + 2, -1)
        bin_to_idx[self.bins] = np.arange(len(self.bins))
        indices = bin_to_idx.take(bins, mode="clip")
        rows = rows[indices >= 0]
        bundled_idx = indices[indices >= 0]
        packed = np.zeros(num_rows * len(self), np.uint8)
        byte_values = self.hold.argmax(axis=1).astype(np.uint8)
        np.add.at(
            packed,
            rows * len(self) + self.bundle[bundled_idx],
            byte_values[bundled_idx],
        )
        return packed.reshape(num_rows, len(self)), indices < 0

    def sizes(self, edges: np.ndarray) -> dict[int, tuple[int, np.ndarray]]:
        """Map each bundled feature to its bundle index and a byte-to-magnitude lookup table."""
        features = edges[self.bins] >> NUM_LEAVES
        magnitudes = edges[self.bins] & LARGEST_SIZE
        starts = np.flatnonzero(np.diff(features, prepend=-1))
        lookups = np.maximum.reduceat(
            self.hold * magnitudes.astype(np.int16)[:, None], starts
        )
        bundle_lookups = zip(self.bundle[starts].tolist(), lookups, strict=True)
        return dict(zip(features[starts].tolist(), bundle_lookups, strict=True))

    def sums(
        self,
        packed: np.ndarray,
        groups: np.ndarray,
        num_groups: int,
        values: np.ndarray,
    ) -> np.ndarray:
        """Sum complex values by (group, bundled bin), given bytes indexed by (bundle, row)."""
        bin_sums = []
        for bundle_idx, column in enumerate(packed):
            byte_sums = np.zeros(BYTE_VALUES * num_groups, complex)
            np.add.at(
                byte_sums,
                (column * np.uint16(num_groups) + groups).astype(np.intp),
                values,
            )
            components = byte_sums.view(float).reshape(BYTE_VALUES, -1)
            bin_sums.append(self.hold[self.bundle == bundle_idx] @ components)
        return np.vstack(bin_sums).view(complex).T
