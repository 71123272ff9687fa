"""Sentence embeddings for cleaned comments, computed with a pretrained ONNX model."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, desc

from staylens.models.clusters import DIMENSIONS, VECTORS_AT_ONCE
from staylens.models.sparse import pieces, to_arrays, l2_normalise_rows
from staylens.sources import files

MODEL_FILES = ("model.onnx", "tokenizer.json")
# Every task loads the full model into memory.
MAX_MODEL_BYTES = 2**30
TOKENS_PER_CALL = 8_192
# Attention memory is quadratic in the window length, including padding.
TOKEN_PAIRS_PER_CALL = 2**17


@dataclass
class SentenceEncoder:
    """A sentence encoder holding the contents of ``model.onnx`` and ``tokenizer.json``.

    The model's first output must be one embedding per token. ``onnxruntime`` and ``tokenizers``
    must be installed on the executors.
    """

    model: bytes
    tokenizer: bytes

    def __post_init__(self):
        if len(self.model) + len(self.tokenizer) > MAX_MODEL_BYTES:
            raise ValueError(
                f"A sentence model may have at most {MAX_MODEL_BYTES} bytes"
            )

    @classmethod
    def from_folder(cls, spark: SparkSession, model_dir: str) -> "SentenceEncoder":
        """Load an exported model and tokenizer from a directory."""
        return cls(
            *[files.read_bytes(spark, f"{model_dir}/{name}") for name in MODEL_FILES]
        )

    @classmethod
    def from_table(cls, models: DataFrame) -> "SentenceEncoder":
        """Load ``model_onnx`` and ``tokenizer_json`` from the row with the highest ``model_id``."""
        latest = models.orderBy(desc("model_id")).first()
        if latest is None:
            raise ValueError("The table of sentence models is empty")
        return cls(bytes(latest.model_onnx), bytes(latest.tokenizer_json))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a mean-pooled, L2-normalised ``embedding`` of each full text.

        Texts that exceed the tokenizer's length limit, if any, are encoded in multiple windows.
        """
        model_broadcast = df.sparkSession.sparkContext.broadcast(
            (self.model, self.tokenizer)
        )

        @arrow_udf("array<float>")
        def embed_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            session, tokenizer = _load_encoder(*model_broadcast.value)
            for batch in batches:
                for chunk in pieces(batch, VECTORS_AT_ONCE):
                    sums = _sum_token_vectors(session, tokenizer, chunk.to_pylist())
                    yield to_arrays(l2_normalise_rows(sums).astype(np.float32))

        return df.withColumn("embedding", embed_texts("comment_clean"))


def _load_encoder(model: bytes, tokenizer_json: bytes):
    import onnxruntime
    from tokenizers import Tokenizer

    options = onnxruntime.SessionOptions()
    # Spark already runs one task per core.
    options.intra_op_num_threads = 1
    # Memory pattern optimisation would preallocate a block for every new input shape.
    options.enable_mem_pattern = False
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_padding()
    return onnxruntime.InferenceSession(model, options), tokenizer


def _sum_token_vectors(session, tokenizer, texts: list[str]) -> np.ndarray:
    """Sum each text's token embeddings, batching windows of similar length for inference."""
    windows = sorted(
        (len(window.ids), row, window.ids)
        for row, encoding in enumerate(map(tokenizer.encode, texts))
        for window in (encoding, *encoding.overflowing)
        if window.ids
    )
    sums = np.zeros((len(texts), DIMENSIONS))
    while windows:
        max_len = windows[-1][0]
        batch_size = max(
            min(TOKENS_PER_CALL // max_len, TOKEN_PAIRS_PER_CALL // max_len**2), 1
        )
        lengths, rows, token_ids = zip(*windows[-batch_size:], strict=True)
        del windows[-batch_size:]
        mask = (np.arange(max_len) < np.array(lengths)[:, None]).astype(np.int64)
        input_ids = np.zeros_like(mask)
        input_ids[mask == 1] = np.concatenate(token_ids)
        tensors = {
            "input_ids": input_ids,
            "attention_mask": mask,
            "token_type_ids": 0 * mask,
        }
        inputs = {spec.name: tensors[spec.name] for spec in session.get_inputs()}
        for row, length, vectors in zip(
            rows, lengths, session.run(None, inputs)[0], strict=True
        ):
            sums[row] += vectors[:length].sum(axis=0, dtype=float)
    return sums
