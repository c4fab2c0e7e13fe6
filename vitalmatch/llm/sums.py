"""Aggregation of a fixed-size array of model statistics across all partitions of a DataFrame."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_SLICE_LENGTH = 1 << 15
_SLICE_SCHEMA = "offset long, numbers binary"


def sum_over_partitions(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum all batches of ``df`` into a zero-initialized array of the given ``shape``.

    Each task computes a partial sum in place with ``accumulate``. The partial sums are reduced
    slice by slice across the cluster, so the driver collects only one array regardless of the
    number of partitions.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        for batch in batches:
            accumulate(partial_sum, batch)
        for offset in range(0, partial_sum.size, _SLICE_LENGTH):
            values = partial_sum.ravel()[offset : offset + _SLICE_LENGTH]
            if values.any():
                yield pa.record_batch(
                    {"offset": [offset], "numbers": [values.tobytes()]}
                )

    def sum_slice(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        values = sum(
            np.frombuffer(part.as_py())
            for batch in batches
            for part in batch["numbers"]
        )
        yield pa.record_batch(
            {"offset": [key[0].as_py()], "numbers": [values.tobytes()]}
        )

    slices = df.mapInArrow(sum_partition, _SLICE_SCHEMA).groupBy("offset")
    total = np.zeros(shape)
    for offset, slice_bytes in slices.applyInArrow(sum_slice, _SLICE_SCHEMA).collect():
        total.ravel()[offset : offset + _SLICE_LENGTH] = np.frombuffer(slice_bytes)
    return total
