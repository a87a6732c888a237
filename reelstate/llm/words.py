"""Words of a text and their 64-bit hashes, shared by the operators that count or compare words."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd

ASCII_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased; a null text has none."""
    return (text or "").encode("utf-8", "replace").translate(ASCII_LOWER).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, equal in every process."""
    column = np.empty(len(words), dtype=object)
    column[:] = words
    return pd.util.hash_array(column, categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(text: str | None, words_per_shingle: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words_per_shingle`` words.

    A shorter text has its whole sequence as its one shingle; a text without words has none.
    """
    hashes = hash_words(split_words(text))
    if not len(hashes):
        return hashes.astype(np.uint64)
    size = min(words_per_shingle, len(hashes))
    count = len(hashes) - size + 1
    combined = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        combined = mix(combined * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + count])
    return np.unique(combined)
