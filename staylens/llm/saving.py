"""Keeping fitted classifiers, so that later batches of a corpus are judged by the same model."""

from typing import NamedTuple

import numpy as np

from staylens.sources.store import Store


def save_model(store: Store, name: str, model: NamedTuple) -> None:
    """Save a toxicity, quality or language model as plain arrays, which no loading can execute."""
    store.write_arrays(name, **_fields(model))


def load_model[Model](store: Store, name: str, kind: type[Model]) -> Model:
    """The model that was last saved under the name; ``kind`` is its class."""
    return _deserialise_model(kind, store.read_arrays(name))


def _fields(model: NamedTuple) -> dict[str, object]:
    found = {}
    for field, value in model._asdict().items():
        found |= _fields(value) if isinstance(value, tuple) else {field: value}
    return found


def _deserialise_model[Model](
    kind: type[Model], arrays: dict[str, np.ndarray]
) -> Model:
    def value(field: str, field_kind: type) -> object:
        if hasattr(field_kind, "_fields"):
            return _deserialise_model(field_kind, arrays)
        if field not in arrays:
            raise ValueError(
                f"The saved model is no {kind.__name__}: it has no {field}"
            )
        return arrays[field] if field_kind is np.ndarray else arrays[field].tolist()

    return kind(*(value(*declared) for declared in kind.__annotations__.items()))
