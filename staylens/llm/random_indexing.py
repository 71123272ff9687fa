"""Build word vectors by random indexing in a single pass over the corpus.

Every token has a fixed, sparse random index vector of +1 and -1 entries. Its context vector is the
sum of its neighbours' index vectors over all occurrences, so tokens used in similar contexts get
similar vectors. Its word vector combines the two, encoding both identity and context.

The sums are integers and so do not depend on how the corpus is partitioned. Tokens are hashed into
an embedding table whose size is independent of the vocabulary.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from staylens.llm.tokens import Tokens, chunk_texts
from staylens.models.sparse import l2_normalise_rows
from staylens.operators.sizing import limit_partitions, repartition_for_parallelism

ROWS, DIMENSIONS = 2**16, 64
POOLED_WIDTH = DIMENSIONS + 1
INDEX_SIGNS = (1, 1, -1, -1)
CONTEXT_RADIUS = 2
# Partial sums are shuffled in blocks of this many rows.
BLOCK_ROWS = 256


def build_index_vectors() -> np.ndarray:
    """Build the random index vector for each row of the embedding table."""
    table = np.zeros((ROWS, DIMENSIONS), np.float32)
    for sign, dimension in zip(INDEX_SIGNS, _index_dimensions(), strict=True):
        table[np.arange(ROWS), dimension] += sign
    return table


def compute_context_vectors(docs: DataFrame) -> np.ndarray:
    """Compute L2-normalised context vectors from all tokens, preserving case and punctuation."""
    texts = repartition_for_parallelism(docs.select("doc_id", "text"), "doc_id")
    blocks = (
        limit_partitions(texts.select(make_valid_utf8("text").alias("text")))
        .mapInArrow(_sum_contexts, "block long, sums binary")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(_merge_and_normalise_blocks, "block long, vectors binary")
    )
    table = np.zeros((ROWS // BLOCK_ROWS, BLOCK_ROWS * DIMENSIONS), np.float32)
    for block_id, vectors in blocks.collect():
        table[block_id] = np.frombuffer(vectors, np.float32)
    return table.reshape(ROWS, DIMENSIONS)


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """Build the embedding table, weighting index and context vectors equally."""
    return l2_normalise_rows(
        l2_normalise_rows(build_index_vectors()) + compute_context_vectors(docs)
    )


def token_row_indices(tokens: Tokens) -> np.ndarray:
    """Hash each token to a row index in the embedding table."""
    return (tokens.hashes(tokens.start, tokens.end) % ROWS).astype(np.int64)


def pooled(texts: list[str], vectors: np.ndarray) -> list[np.ndarray]:
    """Mean-pool each text's word vectors and append the mean dot product of adjacent vectors.

    The dot product captures repetition, which the mean cannot. Texts without tokens return zeros.
    """
    tokens = Tokens(texts, fold_case=False)
    rows_by_text = np.split(
        token_row_indices(tokens),
        np.searchsorted(tokens.text, np.arange(1, len(texts))),
    )
    return [_mean_pool(vectors.take(rows, axis=0)) for rows in rows_by_text]


def _mean_pool(vectors: np.ndarray) -> np.ndarray:
    sums = np.append(
        np.ones(len(vectors), "f4") @ vectors, np.vdot(vectors[1:], vectors[:-1])
    )
    return sums.astype(float) / max(len(vectors), 1)


def _index_dimensions() -> np.ndarray:
    # RandomState is stable across NumPy versions, so every machine draws the same values.
    return np.random.RandomState(0).randint(DIMENSIONS, size=(len(INDEX_SIGNS), ROWS))


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(ROWS * DIMENSIONS, np.int64)
    index_dimensions = _index_dimensions()
    for chunk in chunk_texts(text for batch in batches for text in batch["text"]):
        _add_contexts(sums, Tokens(chunk, fold_case=False), index_dimensions)
    for block_id, block in enumerate(sums.reshape(-1, BLOCK_ROWS * DIMENSIONS)):
        if block.any():
            compressed = pa.compress(block, "zstd", asbytes=True)
            yield pa.record_batch({"block": [block_id], "sums": [compressed]})


def _add_contexts(
    sums: np.ndarray, tokens: Tokens, index_dimensions: np.ndarray
) -> None:
    rows = token_row_indices(tokens)
    row_start = rows * DIMENSIONS
    for sign, dimension in zip(
        INDEX_SIGNS, index_dimensions.take(rows, axis=1), strict=True
    ):
        for offset in range(1, CONTEXT_RADIUS + 1):
            increment = sign * (tokens.text[offset:] == tokens.text[:-offset])
            np.add.at(sums, row_start[offset:] + dimension[:-offset], increment)
            np.add.at(sums, row_start[:-offset] + dimension[offset:], increment)


def _merge_and_normalise_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge and L2-normalise partial sums one block at a time. Input must be sorted by block."""
    block_bytes = BLOCK_ROWS * DIMENSIONS * np.dtype(np.int64).itemsize
    rows = (
        row
        for batch in batches
        for row in zip(batch["block"], batch["sums"], strict=True)
    )
    for block_id, group in groupby(rows, lambda row: row[0].as_py()):
        buffers = (
            pa.decompress(compressed.as_buffer(), block_bytes, "zstd")
            for _, compressed in group
        )
        sums = sum(np.frombuffer(buffer, np.int64) for buffer in buffers).reshape(
            -1, DIMENSIONS
        )
        vectors = l2_normalise_rows(sums).astype(np.float32)
        yield pa.record_batch({"block": [block_id], "vectors": [vectors.tobytes()]})
