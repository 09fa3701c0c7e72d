"""Shuffle packed numpy columns by ranges of a 64-bit hash.

A task splits its rows by the leading bits of a hash and sends each shard one record
with packed columns, so billions of small entries cross the shuffle without a
Spark row each.  A receiving task reads the shards that adaptive execution gives it,
some tens of MB, as whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SHARDS = 1024


def pack(keys: np.ndarray, columns: dict[str, np.ndarray], shards: int = SHARDS) -> pa.RecordBatch:
    """One row for each shard that ``keys`` reach, with the ``columns`` of its entries as bytes."""
    shard = (keys >> np.uint64(44)) % np.uint64(shards)
    order = np.argsort(shard.astype(np.uint16 if shards <= 1 << 16 else np.int64), kind="stable")
    shard = shard[order].astype(np.int32)
    bounds = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1], [True]])) if len(shard) else np.zeros(1, int)
    packed = {"shard": pa.array(shard[bounds[:-1]], pa.int32())}
    for name, values in columns.items():
        values = np.ascontiguousarray(values[order])
        packed[name] = pa.array([values[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
    return pa.RecordBatch.from_pydict(packed)


def schema(columns: dict[str, type]) -> str:
    """Spark schema of the rows that ``pack`` makes."""
    return ", ".join(["shard int", *(f"{name} binary" for name in columns)])


def dealt(packed: DataFrame) -> DataFrame:
    """The packed rows with every shard in one task."""
    return packed.repartition("shard")


def unpack(batches: Iterator[pa.RecordBatch], columns: dict[str, type]) -> dict[str, np.ndarray]:
    """All entries of a task's shards, as one array for each column."""
    parts = {name: [] for name in columns}
    for batch in batches:
        for name in columns:
            parts[name] += [np.frombuffer(x, columns[name]) for x in batch[name].to_pylist()]
    return {name: np.concatenate(x) if x else np.zeros(0, columns[name]) for name, x in parts.items()}
