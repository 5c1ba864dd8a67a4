"""Deal documents into slices that one task can hold, and hash-sorted sets of their windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text bytes of a slice, about.
SLICE_BYTES = 16 << 20


def sliced(docs: DataFrame) -> tuple[DataFrame, int]:
    """``doc_id, text, slice`` of all documents, and the bytes of all texts.

    Slices are drawn by a hash of ``doc_id`` and number as the corpus needs.
    Steps that group by ``slice`` in one query share one shuffle of the texts.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(total // SLICE_BYTES + 1)).cast("int")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", slot.alias("slice")), total


def int_lists(arrays: list[np.ndarray], kind: type = np.int64) -> pa.Array:
    """An Arrow column with a list of integers in each row; unsigned ones keep their bits."""
    ends = np.cumsum([0] + [len(a) for a in arrays], dtype=np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0, kind)
    return pa.ListArray.from_arrays(ends, pa.array(values.view(kind)))


def list_values(column: pa.ChunkedArray, kind: type = np.uint64) -> np.ndarray:
    """All integers of a list column in a row, their bits read as ``kind``."""
    parts = [c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks]
    return np.concatenate(parts).view(kind) if parts else np.zeros(0, kind)


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Positions below ``total`` within ``length`` from one of ``starts``."""
    change = np.zeros(total + length + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change[:total]) > 0


def contains(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value is among ``sorted_values``."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return sorted_values[at] == values
