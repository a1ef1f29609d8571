"""Save and load fitted models so later batches are scored consistently without refitting.

A model is saved as a Parquet table with one row per array, on any file system that Spark can
access. Arrays use NumPy's ``.npy`` format without pickle, so loading runs no code from the file.
"""

from collections.abc import Iterator, Mapping
from dataclasses import fields, is_dataclass
from io import BytesIO
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from skytally.sources.parquet_table import save_table

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Save a toxicity, subword or page model to ``path``, overwriting any existing model."""
    rows = [
        {"name": name, "array": _serialize_array(array)}
        for name, array in _flatten_model(model)
    ]
    save_table(spark.createDataFrame(pa.Table.from_pylist(rows)), path)


def load_model(spark: SparkSession, model_cls: type[Model], path: str) -> Model:
    """Load the model that :func:`save_model` wrote to ``path``, which must be a ``model_cls``."""
    arrays = {
        row.name: np.load(BytesIO(row.array))
        for row in spark.read.parquet(path).collect()
    }
    try:
        return _rebuild_model(model_cls, arrays)
    except KeyError as missing:
        raise ValueError(
            f"{path} holds no {model_cls.__name__}: it lacks {missing}"
        ) from None


def _flatten_model(model: object, prefix: str = "") -> Iterator[tuple[str, np.ndarray]]:
    for field in fields(model):
        name = prefix + field.name
        value = getattr(model, field.name)
        yield from (
            _flatten_model(value, f"{name}.")
            if is_dataclass(value)
            else [(name, value)]
        )


def _rebuild_model(
    model_cls: type[Model], arrays: Mapping[str, np.ndarray], prefix: str = ""
) -> Model:
    def load_field(name: str, field_type: type) -> object:
        return (
            _rebuild_model(field_type, arrays, f"{name}.")
            if is_dataclass(field_type)
            else arrays[name]
        )

    return model_cls(
        *(load_field(prefix + field.name, field.type) for field in fields(model_cls))
    )


def _serialize_array(array: np.ndarray) -> bytes:
    buffer = BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()
