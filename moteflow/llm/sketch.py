"""Count-min sketches of keys made from texts, merged over all partitions.

A sketch has ``DEPTH`` rows of ``2**WIDTH_BITS`` counters; a key adds to one
counter in each row, so the least of its counters never falls below its count.
Only whether a counter reached a threshold is published: one bit a counter.
The merged result therefore has the same fixed size for any corpus.  On more
keys than counters, more keys look frequent; none that is frequent is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moteflow.llm.batches import stored
from moteflow.llm.words import mix, text_groups

DEPTH = 2
WIDTH_BITS = 27
# Counters merged at a time, and keys that a task gathers before it passes them on.
SLICE_BITS = 20
HELD_KEYS = 1 << 20


def _cells(keys: np.ndarray, row: int, width_bits: int) -> np.ndarray:
    return (mix(keys, 11 + row) >> np.uint64(64 - width_bits)).astype(np.int64)


class Frequent:
    """Keys that may have reached each of some thresholds."""

    def __init__(self, planes: list[np.ndarray], depth: int, width_bits: int):
        self.planes, self.depth, self.width_bits = planes, depth, width_bits

    def level(self, keys: np.ndarray) -> np.ndarray:
        """How many thresholds the estimated count of each key reaches."""
        out = np.zeros(len(keys), np.int8)
        for plane in self.planes:
            reached = np.ones(len(keys), bool)
            for row in range(self.depth):
                cell = _cells(keys, row, self.width_bits) + (row << max(self.width_bits, SLICE_BITS))
                reached &= (plane[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).view(bool)
            out += reached
        return out


def count_keys(docs: DataFrame, text: str, keys_of: Callable[[pa.Array], np.ndarray], thresholds: tuple = (2,),
               depth: int = DEPTH, width_bits: int = WIDTH_BITS) -> Frequent:
    """Sketch the keys that ``keys_of`` makes of all whole texts."""
    slices = 1 << max(0, width_bits - SLICE_BITS)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            keys = np.concatenate(held) if held else np.zeros(0, np.uint64)
            held.clear()
            numbers, cells = [], []
            for row in range(depth):
                found = np.sort(_cells(keys, row, width_bits))
                edges = np.searchsorted(found, np.arange(slices + 1) << SLICE_BITS)
                for i in np.flatnonzero(np.diff(edges)).tolist():
                    numbers.append(row * slices + i)
                    cells.append((found[edges[i]:edges[i + 1]] & ((1 << SLICE_BITS) - 1)).astype("<u4").tobytes())
            return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(cells, pa.binary())], ["slice", "cells"])

        for batch in batches:
            for _, part in text_groups(batch.column(0)):
                held.append(keys_of(part))
                if sum(map(len, held)) >= HELD_KEYS:
                    yield flush()
        yield flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, counts, held, size = None, None, [], 0

        def add() -> None:
            nonlocal size
            # One count over many cells: each goes through all counters of the slice.
            counts[:] += np.bincount(np.concatenate(held), minlength=1 << SLICE_BITS)
            held.clear()
            size = 0

        def bits() -> pa.RecordBatch:
            if held:
                add()
            planes = [np.packbits(counts >= t, bitorder="little").tobytes() for t in thresholds]
            return pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([planes], pa.list_(pa.binary()))], ["slice", "planes"])

        for batch in batches:
            for number, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                if number != at:
                    if counts is not None:
                        yield bits()
                    at, counts = number, np.zeros(1 << SLICE_BITS, np.int64)
                held.append(np.frombuffer(cells.as_buffer(), "<u4"))
                size += len(held[-1])
                if size >= HELD_KEYS:
                    add()
        if counts is not None:
            yield bits()

    parts = (docs.select(F.col(text).cast("string")).mapInArrow(split, "slice int, cells binary")
             .repartition("slice").sortWithinPartitions("slice").mapInArrow(merge, "slice int, planes array<binary>"))
    size = 1 << SLICE_BITS - 3
    planes = [np.zeros(depth * slices * size, np.uint8) for _ in thresholds]
    for row in stored(parts).toLocalIterator():
        for plane, found in zip(planes, row["planes"]):
            plane[row["slice"] * size:(row["slice"] + 1) * size] = np.frombuffer(found, np.uint8)
    return Frequent(planes, depth, width_bits)
