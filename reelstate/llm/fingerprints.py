"""Document fingerprints by one-permutation MinHash, small enough to keep beside every document."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstate.llm.words import shingle_hashes

BINS = 512
BITS = 4
WORDS_PER_SHINGLE = 5
# The order in which an empty bin tries the others, one random order per bin, and each bin's place in it.
ORDER = np.random.default_rng(20_240_917).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)
PLACE = ORDER.argsort(axis=1).astype(np.uint16)
FIRST_TRIES = 12


def borrowed_bins(filled: np.ndarray) -> np.ndarray:
    """For each bin, the first one in its order that is ``filled``; for a filled bin, itself."""
    source = np.arange(BINS)
    has_value = np.zeros(BINS, dtype=bool)
    has_value[filled] = True
    open_bins = np.flatnonzero(~has_value)
    for attempt in range(FIRST_TRIES):
        tried = ORDER[open_bins, attempt]
        found = has_value[tried]
        source[open_bins[found]] = tried[found]
        open_bins = open_bins[~found]
        if not len(open_bins):
            return source
    source[open_bins] = filled[PLACE[np.ix_(open_bins, filled)].argmin(axis=1)]
    return source


def fingerprint_text(text: str | None) -> bytes:
    """The low bits of the least shingle hash in each of ``BINS`` bins, two bins to a byte.

    Each shingle is hashed once, and the top bits of its hash name its bin.  An empty bin takes the
    value of the first filled one in its own random order, so two texts that share their shingles
    agree in it as often as in a filled one.  A text without words has an empty fingerprint.
    """
    hashes = shingle_hashes(text, WORDS_PER_SHINGLE)
    if not len(hashes):
        return b""
    bins = (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    filled = bins[first]
    values = np.zeros(BINS, dtype=np.uint8)
    values[filled] = hashes[first] & np.uint64((1 << BITS) - 1)
    values = values[borrowed_bins(filled)]
    return (values[::2] << BITS | values[1::2]).tobytes()


def fingerprint_likeness(left: bytes | None, right: bytes | None) -> float:
    """Estimated share of common shingles (0 to 1) of the texts behind two fingerprints.

    Unlike values agree in their low bits once in 2**BITS; the estimate allows for that.  Texts
    without words are like each other only.
    """
    if not left or not right:
        return float(not left and not right)
    differing = np.frombuffer(left, np.uint8) ^ np.frombuffer(right, np.uint8)
    agree = (np.count_nonzero(differing & 15 == 0) + np.count_nonzero(differing >> BITS == 0)) / BINS
    chance = 1 / (1 << BITS)
    return max(0.0, (agree - chance) / (1 - chance))


@F.pandas_udf(T.BinaryType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprint of each text; see ``fingerprint_text``."""
    return texts.map(fingerprint_text)


@F.pandas_udf(T.DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Likeness of two fingerprint columns; see ``fingerprint_likeness``."""
    return pd.Series([fingerprint_likeness(a, b) for a, b in zip(left, right, strict=True)], dtype="float64")
