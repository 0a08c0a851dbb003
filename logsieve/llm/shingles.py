"""Word hashes and bags of word shingles, computed on a text's bytes at once.

A word is a run of ASCII letters, digits and underscores and of non-ASCII
characters, in lower case.  A shingle is `size` words in a row; a text with
fewer words has one shingle of all of them, a text without words has none.
"""

from __future__ import annotations

import numpy as np

WORD_BYTE = np.array([chr(b).isalnum() or b == 95 or b > 127 for b in range(256)])
#: Odd multiplier of the byte positions, and its inverse modulo 2**64.
STEP = 0x9E3779B97F4A7C15
STEP_BACK = pow(STEP, -1, 2**64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values, one for each different input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of STEP and of its inverse, up to the longest text so far."""

    def __init__(self):
        self.grow(1 << 14)

    def grow(self, n: int) -> None:
        self.up, self.down = (np.concatenate([np.ones(1, "u8"), np.full(n, base, "u8").cumprod(dtype="u8")])
                              for base in (STEP, STEP_BACK))

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n >= len(self.up):
            self.grow(2 * n)
        return self.up, self.down


POWERS = Powers()


def run_hashes(data: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each run of bytes that are marked as inside, in order."""
    if not len(data):
        return np.empty(0, "u8")
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    first, last = edges[::2], edges[1::2]
    up, down = POWERS.of(len(data))
    sums = np.concatenate([np.zeros(1, "u8"), ((data.astype("u8") + np.uint64(1)) * up[:len(data)]).cumsum(dtype="u8")])
    return mixed((sums[last] - sums[first]) * down[first])


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash for each word, in order."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), "u1")
    return run_hashes(data, WORD_BYTE[data])


def shingled(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash for each shingle of hashed words, in order, repeated ones too."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, "u8")
    for i in range(size):
        total = total * np.uint64(STEP) + words[i:i + len(total)]
    return mixed(total + np.uint64(size))


def shingle_hashes(text: str, size: int) -> np.ndarray:
    """A 64-bit hash for each shingle of a text, in order, repeated ones too."""
    return shingled(word_hashes(text), size)


def bag(text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes, ascending, and how often each occurs."""
    return np.unique(shingle_hashes(text, size), return_counts=True)
