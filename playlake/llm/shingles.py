"""Word shingles of whole texts as 64-bit hashes, computed for a batch of texts at a time.

Words are maximal runs of characters other than space and ``\\x09-\\x0D``; A-Z count as a-z. A
text's shingles are its runs of five words; a text with fewer words has one shingle, the whole
word sequence; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Texts are hashed together until they reach this many bytes, which bounds the working memory.
CHUNK_BYTES = 1 << 20

_MIX = np.uint64(0xBF58476D1CE4E5B9)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random-looking value for each byte; upper-case ASCII letters share that of their lower case.
_BYTE = _mixed(np.arange(1, 257, dtype=np.uint64) * _STEP)
_BYTE[65:91] = _BYTE[97:123]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def chunks(texts: Sequence[str | None]) -> Iterator[list[bytes]]:
    """UTF-8 texts (null: empty) in runs of about ``CHUNK_BYTES``; a longer text stands alone."""
    held: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if held and size + len(data) > CHUNK_BYTES:
            yield held
            held, size = [], 0
        held.append(data)
        size += len(data)
    if held:
        yield held


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, index of its text), in order."""
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    ends_of_texts = np.cumsum([len(t) + 1 for t in texts])
    blank = _SPACE[data]
    edge = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edge[0::2], edge[1::2]
    # A word's hash is the sum of its bytes' values times powers of the step, from prefix sums.
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * _powers(_STEP, len(data)), out=sums[1:])
    words = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts]
    return _mixed(words), np.searchsorted(ends_of_texts, starts, side="right")


def shingle_sets(texts: Sequence[str | None], width: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles of ``width`` words."""
    for chunk in chunks(texts):
        words, owner = word_hashes(chunk)
        bounds = np.searchsorted(owner, np.arange(len(chunk) + 1))
        n = max(len(words) - width + 1, 0)
        rolled = np.zeros(n, dtype=np.uint64)
        for k in range(width):
            rolled = rolled * _STEP + words[k : k + n]
        rolled = _mixed(rolled)
        for first, last in zip(bounds[:-1], bounds[1:], strict=True):
            if last - first >= width:
                yield np.unique(rolled[first : last - width + 1])
            elif last > first:
                few = words[first:last] * _powers(_STEP, last - first)
                yield _mixed(np.array([few.sum() ^ _MIX], dtype=np.uint64))
            else:
                yield np.empty(0, dtype=np.uint64)
