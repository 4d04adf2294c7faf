"""A filter of bounded size that tells which 64-bit hashes may be in a table."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filing_triage.llm import tokens as T

#: Bits for each hash, and the largest filter as a power of two: 2^28 bits are 32 MB.
#: With more hashes than that allows, more others pass.
BITS_EACH, LARGEST = 16, 28
_SMALLEST = 16


class HashFilter(NamedTuple):
    """A bit for each hash, found by the hash's upper bits."""

    power: int
    bits: np.ndarray

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = (hashes >> T.U64(64 - self.power)).view(np.int64)
        return (self.bits[at >> 6] >> (at & 63)) & 1 == 1


def build_filter(hashes: DataFrame) -> HashFilter:
    """The filter of a stored table with a column ``hash``. Its bits reach the driver, not the hashes."""
    power = min(max((hashes.count() * BITS_EACH).bit_length(), _SMALLEST), LARGEST)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - power}) & 63 as int))")
    found = (hashes.groupBy(F.shiftrightunsigned("hash", 70 - power).alias("at"))
             .agg(F.bit_or(bit).alias("bits")).toArrow())
    bits = np.zeros(1 << (power - 6), np.int64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return HashFilter(power, bits)
