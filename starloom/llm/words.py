"""Words of a text and their hashes, for all words at once and without a memory of words.

Words are separated by ASCII white space.
"""

from __future__ import annotations

import numpy as np

# A word's hash adds up a random number per byte times one per place.
_BYTES, _PLACES = np.random.default_rng(7).integers(1, 2**63, size=(2, 256), dtype=np.uint64) | np.uint64(1)


def normal(text: str | None) -> bytes:
    """The words of a text, which ASCII white space separates, joined by one space."""
    return b" ".join((text or "").encode().split())


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a normal text starts and ends."""
    if not text:
        return np.zeros(0, int), np.zeros(0, int)
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    return np.append(0, spaces + 1), np.append(spaces, len(text))


def word_hashes(text: bytes, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash per word of a normal text."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(len(text)) - np.repeat(starts, np.diff(starts, append=len(text)))
    held = np.frombuffer(text, np.uint8)
    values = _BYTES[held] * _PLACES[place & 255]
    values[held == 32] = 0
    return np.add.reduceat(values, starts)
