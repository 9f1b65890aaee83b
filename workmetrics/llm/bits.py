"""Bloom filters over 64-bit hashes, built by all tasks and merged by segment.

A filter has a fixed number of bits, whatever the size of the input, so the
finished filter is safe to broadcast. Filters only choose which rows are worth
shuffling; callers confirm what passes exactly, so a crowded filter costs
time and never changes a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SEGMENT = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The two bit positions of every hash, as a (2, n) array."""
    low = hashes & np.uint64(bits - 1)
    high = ((hashes * _MIX) >> np.uint64(20)) & np.uint64(bits - 1)
    return np.stack([low, high]).astype(np.int64)


def has(flags: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes a filter may hold: never False for one that it was given."""
    first, second = _places(hashes, len(flags))
    return flags[first] & flags[second]


def _encode(flags: np.ndarray) -> bytes:
    """A segment as packed bits, or as offsets where they are shorter."""
    offsets = np.flatnonzero(flags).astype(np.uint32)
    return offsets.tobytes() if 4 * len(offsets) < SEGMENT // 8 else np.packbits(flags).tobytes()


def _decode(data: bytes) -> np.ndarray:
    if len(data) == SEGMENT // 8:
        return np.unpackbits(np.frombuffer(data, np.uint8)).astype(bool)
    flags = np.zeros(SEGMENT, bool)
    flags[np.frombuffer(data, np.uint32)] = True
    return flags


def seen_filters(
    rows: DataFrame, hashes: Callable[[pa.RecordBatch], Iterable[np.ndarray]], bits: int = 1 << 25
) -> tuple[np.ndarray, np.ndarray]:
    """Two filters over all rows: hashes seen at least once, and at least twice.

    ``hashes`` turns an Arrow batch into arrays of unsigned 64-bit hashes, each
    array without repeats (the hashes of one document, say). Tasks fill both
    filters for their own rows; a bit set once in two tasks moves to the
    second filter when their segments meet. ``bits`` is a power of two of at
    least 2**20; about ten bits for each distinct hash keep false alarms rare.
    """
    segments = max(1, bits // SEGMENT)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(segments * SEGMENT, bool), np.zeros(segments * SEGMENT, bool)
        for batch in batches:
            for found in hashes(batch):
                for places in _places(found, len(once)):
                    places = np.unique(places)
                    twice[places[once[places]]] = True
                for places in _places(found, len(once)):
                    once[places] = True
        used = [k for k in range(segments) if once[k * SEGMENT : (k + 1) * SEGMENT].any()]
        for k in used:
            part = slice(k * SEGMENT, (k + 1) * SEGMENT)
            yield _segment_row(k, once[part], twice[part])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                once, twice = _decode(row["once"]), _decode(row["twice"])
                if row["segment"] in held:
                    first, second = held[row["segment"]]
                    twice, once = twice | second | (once & first), once | first
                held[row["segment"]] = once, twice
        for k, (once, twice) in held.items():
            yield _segment_row(k, once, twice)

    schema = "segment int, once binary, twice binary"
    merged = rows.mapInArrow(fill, schema).repartition(segments, "segment").mapInArrow(fold, schema)
    once, twice = np.zeros(segments * SEGMENT, bool), np.zeros(segments * SEGMENT, bool)
    for row in merged.collect():  # one row for each segment of a filter of fixed size
        part = slice(row["segment"] * SEGMENT, (row["segment"] + 1) * SEGMENT)
        once[part], twice[part] = _decode(bytes(row["once"])), _decode(bytes(row["twice"]))
    return once, twice


def _segment_row(k: int, once: np.ndarray, twice: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([k], pa.int32()), pa.array([_encode(once)], pa.binary()), pa.array([_encode(twice)], pa.binary())],
        ["segment", "once", "twice"],
    )
