"""Helpers for Python workers: size-bounded chunking and batching, and model broadcasting."""

import pickle
import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

Item = TypeVar("Item")

_WHITESPACE_PATTERN = re.compile(rb"\s")


class TextChunks(NamedTuple):
    """A batch of text chunks concatenated in ``data``."""

    data: bytes
    rows: np.ndarray  # index of each chunk's source text
    offsets: np.ndarray  # byte offset of each chunk in its source text
    lengths: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each chunk in ``data``."""
        return np.cumsum(self.lengths) - self.lengths


def iter_text_chunks(
    texts: Iterable[bytes], width: int, size: int
) -> Iterator[TextChunks]:
    """Yield batches of about ``size`` bytes that cover every ``width``-byte window of every text exactly once."""
    chunks = (
        (text[offset : offset + size + width - 1], row, offset)
        for row, text in enumerate(texts)
        for offset in range(0, len(text) - width + 1, size)
    )
    for batch in batch_by_size(chunks, lambda chunk: len(chunk[0]), size):
        parts, rows, offsets = zip(*batch)
        yield TextChunks(
            b"".join(parts),
            np.array(rows),
            np.array(offsets),
            np.fromiter(map(len, parts), np.int64),
        )


def chunk_at_whitespace(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """Yield the full text in chunks of about ``size`` bytes, splitting only at ASCII whitespace."""
    start = 0
    while boundary := _WHITESPACE_PATTERN.search(text, start + size):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group consecutive items into batches, yielding each as soon as it reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches until each is at most ``max_bytes`` or holds a single row."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            midpoint = batch.num_rows // 2
            yield from split_batches(
                [batch.slice(0, midpoint), batch.slice(midpoint)], max_bytes
            )
        elif batch.num_rows:
            yield batch


def each_value(column: pa.Array) -> Iterator:
    """Lazily convert the column's values to Python objects."""
    return (value.as_py() for value in column)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, with list values as NumPy arrays. Intended for rows that each hold a block of data."""
    for batch in batches:
        for values in zip(*batch.columns):
            yield {
                name: _unwrap_scalar(value)
                for name, value in zip(batch.schema.names, values)
            }


def to_list_array(arrays: list[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array with one list per input array, cast to the NumPy type ``dtype``."""
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate(arrays).astype(dtype, copy=False)
    )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at each ``starts[i]``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its code. Each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickledByValue(cloudpickle.dumps(model)))


class _PickledByValue:
    def __init__(self, pickled: bytes):
        self._pickled = pickled

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _unwrap_scalar(value: pa.Scalar) -> object:
    return (
        value.values.to_numpy()
        if isinstance(value, pa.ListScalar) and value.is_valid
        else value.as_py()
    )
