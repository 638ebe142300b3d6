"""Document fingerprints by Order MinHash, which estimate edit similarity.

Each repeat of a k-mer counts as one of its own. For every place of the
fingerprint the k-mers with the smallest hashes are selected, put back in the
order of the text, and hashed as a tuple. Two texts agree in a place if they
share these k-mers in the same order, so moved passages count as edits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of a k-mer, and k-mers of a tuple.
K, TUPLE = 8, 2
PLACES = 64
_MIX, _TURN = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _TURN
    return x ^ (x >> np.uint64(29))


def order_minhash(text: str | None) -> str:
    """``PLACES`` groups of four hex digits; equal texts have equal fingerprints, and null is an empty text.

    One hash orders the k-mers on a ring. Each place starts at a point of its
    own on the ring and selects the first k-mers from there, which gives every
    place an order of its own.
    """
    data = (text or "").encode("utf-8", "surrogatepass") + bytes(K)
    n = len(data) - K + 1
    bits = np.uint64(n.bit_length())
    at = np.arange(n, dtype=np.uint64)
    kmers = np.lib.stride_tricks.as_strided(np.frombuffer(data, np.uint8), (n, K), (1, 1)).copy().view("<u8").ravel()
    # Sorting by k-mer, then place, numbers each k-mer's occurrences.
    found = np.sort((_scramble(kmers * _MIX) >> bits << bits) | at)
    kmer, at = found >> bits, found & ((np.uint64(1) << bits) - np.uint64(1))
    first = np.flatnonzero(np.append(True, kmer[1:] != kmer[:-1]))
    occurrence = np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
    ring = np.sort((_scramble((kmer + occurrence.astype(np.uint64) * _TURN) * _MIX) >> bits << bits) | at)
    starts = np.arange(PLACES, dtype=np.uint64) * np.uint64(2**64 // PLACES)
    chosen = ring[(np.searchsorted(ring, starts)[:, None] + np.arange(TUPLE)) % n]
    places = np.sort(chosen & ((np.uint64(1) << bits) - np.uint64(1)), 1)
    tuples = np.zeros(PLACES, np.uint64)
    for i in range(TUPLE):
        tuples = _scramble(tuples * _MIX + kmers[places[:, i]] + np.uint64(1))
    return (tuples >> np.uint64(48)).astype(">u2").tobytes().hex()


def fingerprint_of(text: str | Column = "text") -> Column:
    """The Order MinHash of each whole text."""

    @F.pandas_udf("string")
    def prints(texts: pd.Series) -> pd.Series:
        return texts.map(order_minhash)

    return prints(F.col(text) if isinstance(text, str) else text)


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of places in which two fingerprints agree, from 0 to 1."""
    a, b = (F.regexp_extract_all(x, F.lit("...."), F.lit(0)) for x in (a, b))
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x) / F.lit(float(PLACES))
