"""A set of 64-bit keys in a fixed amount of memory."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26      # 8 MB


class KeyFilter:
    """Knows all keys of a column of longs; however many there are, it takes ``bits`` of memory.

    The more keys there are, the more others it takes for known, so it can save
    work but never decides a result.
    """

    def __init__(self, keys: DataFrame, column: str, bits: int = BITS):
        at = F.pmod(column, F.lit(bits))
        one = F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(63).cast("int"))
        slots = keys.groupBy(F.shiftright(at, 6).alias("slot")).agg(F.bit_or(one).alias("bits")).toArrow()     # bits / 64 rows at most
        self.size, self.bits = bits, np.zeros(bits // 64, np.int64)
        self.bits[slots["slot"].to_numpy()] = slots["bits"].to_numpy()

    def holds(self, keys: np.ndarray) -> np.ndarray:
        at = (keys.view(np.uint64) % np.uint64(self.size)).astype(np.int64)
        return (self.bits[at >> 6] >> (at & 63) & 1).astype(bool)


def _picked(rows: DataFrame, column: str, known: KeyFilter, wanted: bool) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(known)    # of fixed size

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(shared.value.holds(batch.column(column).to_numpy()) == wanted))

    return rows.mapInArrow(run, rows.schema)


def with_known_keys(rows: DataFrame, column: str, known: KeyFilter) -> DataFrame:
    """The rows whose key may be known, picked before anything is shuffled."""
    return _picked(rows, column, known, True)


def without_known_keys(rows: DataFrame, column: str, known: KeyFilter) -> DataFrame:
    """All other rows; their keys certainly aren't known."""
    return _picked(rows, column, known, False)
