"""Word shingles of a text as 64-bit hashes.

Words lie between ASCII white space (space and 0x09-0x0D), with A-Z in lower case.
"""

from __future__ import annotations

import numpy as np

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BYTES = np.arange(256, dtype=np.uint8)
IS_SPACE = (BYTES == 32) | ((BYTES >= 9) & (BYTES <= 13))


def scrambled(values: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values, so that sums and remainders of them look random."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random value per byte, the same for both cases of A-Z, and none for white space.
BYTE_VALUES = scrambled(np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint64)
                        + MULTIPLIER)
BYTE_VALUES[IS_SPACE] = 0


def word_hashes(text: str | None) -> np.ndarray:
    """A hash per word of a text, in text order."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    space = IS_SPACE[data]
    starts = np.flatnonzero(~space & np.append(True, space[:-1])) if len(data) else data
    if not len(starts):
        return np.empty(0, np.uint64)
    data = data[starts[0]:]
    starts = starts - starts[0]
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), MULTIPLIER), dtype=np.uint64)
    return scrambled(np.add.reduceat(BYTE_VALUES[data] * powers[place], starts))


def ordered_shingles(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` word hashes; a shorter text is one shingle."""
    if not len(words):
        return words
    width = min(size, len(words))
    count = len(words) - width + 1
    out = np.full(count, width, np.uint64)
    for k in range(width):
        out = out * MULTIPLIER + words[k:k + count]
    return scrambled(out)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of a text in ascending order."""
    return np.unique(ordered_shingles(word_hashes(text), size))
