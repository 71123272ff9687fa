"""Multiplication of sparse ML vectors by small dense matrices, one Arrow batch at a time."""

import math
import operator
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    struct,
    transform,
    unwrap_udt,
)

from staylens.session import task_count

FAN_IN = 8
# More than FAN_IN partial sums are collected to the driver only if they total at most this size.
MAX_COLLECT_BYTES = 768 * 2**20
# Matrices are serialised in chunks of this many values, sized to fit a core's cache.
STRIP_LENGTH = 2**16
# The cluster is idle while the driver merges partial sums, so the merge is multithreaded.
THREADS = 4

TaskMatrixFn = Callable[[Iterable[pa.RecordBatch]], np.ndarray]


def entries(vector_col: str) -> Column:
    """Convert a sparse or dense vector column to a struct of ``indices`` and ``values``."""
    fields = unwrap_udt(col(vector_col))
    indices = coalesce(fields["indices"], transform(fields["values"], lambda _, i: i))
    return struct(indices.alias("indices"), fields["values"].alias("values"))


class SparseRows(NamedTuple):
    """A batch of sparse vectors in coordinate (COO) format, ordered by row."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, vectors: pa.StructArray) -> "SparseRows":
        """Build a batch from an Arrow array of ``entries`` structs."""
        indices = vectors.field("indices")
        values = vectors.field("values")
        rows = np.repeat(np.arange(len(vectors)), indices.value_lengths().to_numpy())
        columns = indices.flatten().to_numpy().astype(np.intp)
        return cls(len(vectors), rows, columns, values.flatten().to_numpy())

    @classmethod
    def from_dense(cls, matrix: np.ndarray) -> "SparseRows":
        """Build a batch from the non-zero entries of a dense matrix."""
        rows, columns = np.nonzero(matrix)
        return cls(len(matrix), rows, columns, matrix[rows, columns])

    def to_arrow(self, width: int) -> pa.StructArray:
        """Convert the batch to an Arrow array of sparse ML vectors of size ``width``."""
        offsets = np.searchsorted(self.rows, np.arange(self.height + 1)).astype(
            np.int32
        )
        fields = [
            np.zeros(self.height, np.int8),
            np.full(self.height, width, np.int32),
            pa.ListArray.from_arrays(offsets, self.columns.astype(np.int32)),
            pa.ListArray.from_arrays(offsets, self.values),
        ]
        return pa.StructArray.from_arrays(fields, ["type", "size", "indices", "values"])

    def narrowed(self, column_mask: np.ndarray) -> "SparseRows":
        """Select the columns where ``column_mask`` is true and reindex them consecutively."""
        entry_mask = column_mask[self.columns]
        columns = np.cumsum(column_mask)[self.columns[entry_mask]] - 1
        return SparseRows(
            self.height, self.rows[entry_mask], columns, self.values[entry_mask]
        )

    def beside(self, other: "SparseRows", width: int) -> "SparseRows":
        """Horizontally concatenate this batch, which has ``width`` columns, with ``other``."""
        rows = np.concatenate([self.rows, other.rows])
        columns = np.concatenate([self.columns, other.columns + width])
        order = np.argsort(rows, kind="stable")
        values = np.concatenate([self.values, other.values])
        return SparseRows(self.height, rows[order], columns[order], values[order])

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix. A row's result does not depend on its batch."""
        sums = [
            np.bincount(self.rows, self.values * factors[self.columns], self.height)
            for factors in np.ascontiguousarray(matrix.T)
        ]
        return np.column_stack(sums).astype(float)

    def transposed(self, width: int) -> "SparseRows":
        """Return the transpose for use in multiplication; ``width`` is the vector size."""
        return SparseRows(width, self.columns, self.rows, self.values)


def pieces[Batch: (pa.Array, pa.RecordBatch)](
    batch: Batch, max_rows: int
) -> Iterator[Batch]:
    """Split a batch into slices of at most ``max_rows``; an empty batch yields one empty slice."""
    return (
        batch.slice(start, max_rows) for start in range(0, max(len(batch), 1), max_rows)
    )


def to_matrix(arrays: pa.ListArray, width: int) -> np.ndarray:
    """Convert a batch of equal-length arrays to a matrix of doubles; null elements become NaN."""
    return (
        arrays.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(float)
        .reshape(len(arrays), width)
    )


def unpack_integers(
    packed: pa.Array, dtype: str, out_dtype: type = int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary rows of packed ``dtype`` integers into per-row counts and a flat array."""
    packed = packed.cast(pa.large_binary())
    _, offset_buffer, data_buffer = packed.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[packed.offset :][: len(packed) + 1]
    values = np.frombuffer(data_buffer[offsets[0] : offsets[-1]], dtype)
    return np.diff(offsets) // values.itemsize, values.astype(out_dtype)


def to_arrays(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    height, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(height + 1, dtype=np.int32) * width, matrix.ravel()
    )


def l2_normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=-1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)


def project(vector_col: str, matrix: np.ndarray) -> Column:
    """Multiply each row's vector by a fixed-size matrix, returning an array column."""

    @arrow_udf("array<double>")
    def project_batch(vectors: pa.Array) -> pa.Array:
        return to_arrays(SparseRows.from_arrow(vectors).times(matrix))

    return project_batch(entries(vector_col))


def sum_matrices(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-shape matrices that ``batch_fn`` returns for each Arrow batch."""
    return sum_over_tasks(
        df, lambda batches: _accumulate_matrices(map(batch_fn, batches), shape), shape
    )


def sum_over_tasks(
    df: DataFrame, task_fn: TaskMatrixFn, shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the fixed-shape matrices that ``task_fn`` computes from each task's batches.

    Each task emits one partial sum. If there are too many to collect, they are tree-reduced first,
    so the data collected to the driver stays bounded regardless of the number of tasks.
    """
    size = math.prod(shape)
    offsets = range(0, size, STRIP_LENGTH)

    def compute_partial_sums(
        input_df: DataFrame, partition_fn: TaskMatrixFn
    ) -> DataFrame:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = np.split(partition_fn(batches).ravel(), offsets[1:])
            compressed = [pa.compress(chunk, "lz4", asbytes=True) for chunk in chunks]
            yield pa.record_batch({"matrix": [compressed]})

        return input_df.mapInArrow(sum_partition, "matrix array<binary>")

    def merge_sums(
        batches: Iterable[pa.RecordBatch | pa.Table], map_fn: Callable = map
    ) -> np.ndarray:
        def accumulate_chunks(acc: np.ndarray, *chunks: pa.Scalar) -> None:
            for chunk in chunks:
                acc += np.frombuffer(
                    pa.decompress(chunk.as_buffer(), acc.nbytes, "lz4")
                )

        total = np.zeros(size)
        for batch in batches:
            list(
                map_fn(
                    accumulate_chunks, np.split(total, offsets[1:]), *batch["matrix"]
                )
            )
        return total.reshape(shape)

    num_tasks = min(max(df.rdd.getNumPartitions(), 1), task_count(df.sparkSession))
    sums_df = compute_partial_sums(df.coalesce(num_tasks), task_fn)
    while num_tasks > FAN_IN and num_tasks * 8 * size > MAX_COLLECT_BYTES:
        num_tasks = math.ceil(num_tasks / FAN_IN)
        sums_df = compute_partial_sums(sums_df.repartition(num_tasks), merge_sums)
    with ThreadPoolExecutor(THREADS) as pool:
        return merge_sums([sums_df.toArrow()], pool.map)


def _accumulate_matrices(
    matrices: Iterable[np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    return reduce(operator.iadd, matrices, np.zeros(shape))
