"""Fingerprints of word sequences in whole texts, from prefix polynomials.

A word's hash is a sum of its bytes' values times powers of one base; a sequence's is the same sum
over its words' hashes. With running sums of either, the hash of any stretch is one difference, so
all sequences of a length cost the same, however long they are.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def scrambled(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number mapped to a random-looking one, different ones to different ones."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    return sums


class Words(NamedTuple):
    """The words of some texts in order: hash, index of the text, stretch without a break, place in ``data``."""

    hashes: np.ndarray
    text: np.ndarray
    stretch: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


class WordScanner:
    """Finds words between ``blanks``; sequences never cross a text's end or one of the ``breaks``.

    A-Z count as a-z. All these characters are bytes below 128, among them the line feed. Scanners
    with different ``variant`` have unrelated hashes.
    """

    def __init__(self, blanks: Iterable[int], breaks: Iterable[int] = (), variant: int = 0):
        self.blank = np.zeros(256, dtype=bool)
        self.breaks = np.zeros(256, dtype=bool)
        self.breaks[list(breaks)] = True
        self.blank[[*blanks, *breaks]] = True
        self.values = scrambled(np.arange(1, 257, dtype=np.uint64) + np.uint64(variant << 32))
        self.values[65:91] = self.values[97:123]

    def scan(self, texts: list[bytes]) -> Words:
        data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
        edges = np.flatnonzero(np.diff(self.blank[data], prepend=True))
        starts, ends = edges[0::2], edges[1::2]
        sums = _prefix_sums(self.values[data])
        hashes = scrambled((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data))[starts])
        text_ends = np.cumsum([len(text) + 1 for text in texts])
        text = np.searchsorted(text_ends, starts, side="right")
        stretch = text
        if self.breaks.any():
            stretch = np.cumsum(self.breaks[data], dtype=np.int64)[starts] + text
        return Words(hashes, text, stretch, starts, ends, data)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on, as far as there are so many."""
    n = max(len(words) - length + 1, 0)
    sums = _prefix_sums(words)
    return scrambled((sums[length:] - sums[:-length])[:n] * _powers(_BASE_INVERSE, n) + np.uint64(length))


def whole_sequences(words: Words, length: int) -> np.ndarray:
    """For each position that ``sequence_hashes`` covers, whether its words lie in one stretch."""
    n = max(len(words.hashes) - length + 1, 0)
    return words.stretch[:n] == words.stretch[length - 1 :]
