"""Two-stage suffix sorting with numpy, deep enough to find common strings of a given length."""

from __future__ import annotations

import numpy as np


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position of ``text``, as numbers that sort like the bytes."""
    return np.ndarray((max(0, len(text) - 7),), ">u8", text, strides=(1,))


def word_offsets(length: int) -> list[int]:
    """Offsets at which eight-byte words cover ``length`` bytes (8 at least)."""
    return [*range(0, length - 8, 8), length - 8]


def sorted_starts(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """``starts`` in order of the ``length`` bytes there; each word is read only where all before tie."""
    words, starts = words_at(text), starts.copy()
    place, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for at in word_offsets(length):
        if not len(place):
            break
        word = words[starts[place] + at].astype(np.uint64)
        order = np.lexsort((word, group)) if at else np.argsort(word)
        starts[place] = starts[place[order]]
        word, group = word[order], group[order]
        new = np.append(True, (word[1:] != word[:-1]) | (group[1:] != group[:-1]))
        tied = ~(new & np.append(new[1:], True))
        place, group = place[tied], np.cumsum(new)[tied]
    return starts


def suffix_order(text: np.ndarray, wanted: np.ndarray, length: int) -> np.ndarray:
    """Suffixes of ``text`` (bytes) in order of at least their first ``length`` bytes.

    ``wanted`` marks the starts that the caller needs; a few others come along. ``text`` must end
    with ``length`` bytes that are not wanted. Only suffixes smaller than their successor are
    compared; each of the others follows from its successor's place, in one scan of the
    buckets of equal first bytes.
    """
    last = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    rises = np.append(text[last[:-1]] < text[last[:-1] + 1], True)
    smaller = np.repeat(rises, np.diff(last, prepend=-1))
    # A suffix that is not compared needs its successors, up to the next one that is.
    place = np.arange(len(text))
    asked = np.maximum.accumulate(np.where(wanted, place, -1))
    ended = np.maximum.accumulate(np.where(smaller, place, -1))
    needed = wanted.copy()
    needed[1:] |= asked[:-1] > ended[:-1]

    compared = np.flatnonzero(needed & smaller)
    compared = sorted_starts(text, compared[compared <= len(text) - length], length)
    edges = np.searchsorted(text[compared], np.arange(257))
    induced = needed & ~smaller
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]

    def induce(found: np.ndarray) -> None:
        """Put the predecessors of sorted suffixes at the next free places of their buckets."""
        before = found[found > 0] - 1
        before = before[induced[before]]
        first = text[before]
        before = before[np.argsort(first, kind="stable")]
        sizes = np.bincount(first, minlength=256)
        end = np.cumsum(sizes)
        for byte in np.flatnonzero(sizes):
            waiting[byte].append(before[end[byte] - sizes[byte]:end[byte]])

    order = []
    for byte in range(256):
        while waiting[byte]:
            found = np.concatenate(waiting[byte])
            waiting[byte] = []
            order.append(found)
            induce(found)
        found = compared[edges[byte]:edges[byte + 1]]
        if len(found):
            order.append(found)
            induce(found)
    return np.concatenate(order) if order else compared


def equal_to_previous(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix of ``order`` has a common prefix of ``length`` bytes with the one before."""
    words = words_at(text)
    equal = np.ones(max(0, len(order) - 1), bool)
    for at in word_offsets(length):
        there = np.flatnonzero(equal)
        equal[there] = words[order[there + 1] + at] == words[order[there] + at]
    return np.append(np.zeros(min(1, len(order)), bool), equal)
