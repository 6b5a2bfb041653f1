"""Adding up large fixed-size arrays that tasks fill, without one task or the driver holding them all."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SEGMENTS = 1024
SCHEMA = "segment int, counts binary"


def segment_rows(counts: np.ndarray) -> pa.RecordBatch:
    """A task's array as SEGMENTS rows (segment, counts)."""
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(SEGMENTS, dtype=np.int32)),
         pa.array([row.tobytes() for row in counts.reshape(SEGMENTS, -1)], pa.binary())],
        ["segment", "counts"])


def sum_segments(rows: DataFrame, size: int, dtype: type) -> np.ndarray:
    """The sum of the arrays of all tasks; segments are added apart, so only one array reaches the driver."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                row = np.frombuffer(counts, dtype=dtype)
                sums[segment] = sums[segment] + row if segment in sums else row
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()),
             pa.array([row.tobytes() for row in sums.values()], pa.binary())], ["segment", "counts"])

    found = (rows.select("segment", "counts").repartition("segment").mapInArrow(add, SCHEMA)
             .toArrow().sort_by("segment"))
    if not found.num_rows:
        return np.zeros(size, dtype=dtype)
    return np.frombuffer(b"".join(found["counts"].to_pylist()), dtype=dtype)
