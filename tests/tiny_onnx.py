"""A stub sentence embedding model for tests, encoded directly in the ONNX protobuf format."""

import numpy as np

FLOAT, INT64 = 1, 7


def build_lookup_model(token_vectors: np.ndarray) -> bytes:
    """Build a serialized model that maps each ID in ``input_ids`` to its ``token_vectors`` row."""
    vocab_size, dim = token_vectors.shape
    raw_data = token_vectors.astype("<f4").tobytes()
    initializer = _encode_message(
        (1, vocab_size), (1, dim), (2, FLOAT), (8, b"table"), (9, raw_data)
    )
    gather_node = _encode_message(
        (1, b"table"), (1, b"input_ids"), (2, b"tokens"), (4, b"Gather")
    )
    graph = _encode_message(
        (1, gather_node),
        (2, b"lookup"),
        (5, initializer),
        (11, _encode_tensor_info(b"input_ids", INT64)),
        (12, _encode_tensor_info(b"tokens", FLOAT)),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def _encode_tensor_info(name: bytes, elem_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, elem_type)))))
    )


def _encode_message(*fields: tuple[int, int | bytes]) -> bytes:
    return b"".join(
        (
            _encode_varint(field_number << 3) + _encode_varint(value)
            if isinstance(value, int)
            else _encode_varint(field_number << 3 | 2)
            + _encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
