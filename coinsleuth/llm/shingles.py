"""64-bit hashes of words and of runs of words, computed with numpy over whole texts.

Words are runs of bytes other than ASCII white space. Equal words hash alike on every
machine; different ones collide with a chance of 2^-64 a pair.
"""

from __future__ import annotations

import numpy as np

WORDS_PER_SHINGLE = 5

_random = np.random.Generator(np.random.PCG64(20230101))
_letters = _random.integers(1, 2**64, 256, dtype=np.uint64)
_places = _random.integers(1, 2**64, WORDS_PER_SHINGLE, dtype=np.uint64) | np.uint64(1)
_spaces = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_letters[_spaces] = 0
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        size = max(n, 1 << 17)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def word_hashes(data: bytes) -> np.ndarray:
    """The hash of each word of ``data``, in order."""
    letters = np.frombuffer(data, np.uint8)
    space = np.concatenate([[True], _spaces[letters], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = powers(len(letters))
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(_letters[letters] * up, out=sums[1:])
    # The sum over a word, shifted back so that its place in the text does not count.
    return mixed((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """A hash for each run of five words; fewer words make one run, none make none."""
    if not len(words):
        return words
    width = min(WORDS_PER_SHINGLE, len(words))
    runs = len(words) - width + 1
    total = np.full(runs, width, np.uint64)
    for k in range(width):
        total += words[k:k + runs] * _places[k]
    return mixed(total)


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted distinct shingles of a whole text, A-Z taken as a-z."""
    return np.unique(shingle_hashes(word_hashes((text or "").encode().lower())))
