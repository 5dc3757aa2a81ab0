"""Hashes of the words of a text, computed with numpy over its UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BYTE = np.arange(256)
#: Bytes of words between ASCII white space.
VISIBLE = ~((_BYTE == 0x20) | ((_BYTE >= 0x09) & (_BYTE <= 0x0D)))
#: Bytes of words of lower-cased letters and digits; every non-ASCII character belongs to a word.
PLAIN = ((_BYTE >= 0x30) & (_BYTE <= 0x39)) | ((_BYTE >= 0x61) & (_BYTE <= 0x7A)) | (_BYTE >= 0x80)

_ODD = 0x9E3779B97F4A7C15
_BLOCK = 1 << 20
_tables: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64."""
    if not _tables or len(_tables[0]) < n:
        size = 1 << max(12, (n - 1).bit_length())
        bases = np.array([_ODD, pow(_ODD, -1, 1 << 64)], np.uint64)
        _tables[:] = [np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, b)]) for b in bases]
    return _tables[0][:n], _tables[1][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(text: str | None, lower: bool = True) -> np.ndarray:
    """The UTF-8 bytes of a text, A-Z in lower case; none for null."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    return np.frombuffer(raw.lower() if lower else raw, np.uint8)


def word_spans(data: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (in bytes) of the runs of bytes that ``inside`` marks."""
    mark = np.zeros(len(data) + 2, bool)
    mark[1:-1] = inside[data]
    edges = np.flatnonzero(mark[1:] != mark[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each word, in order; equal words have equal hashes.

    Hashes come from differences of one running sum, so the cost depends on
    the bytes alone. Long texts go through in blocks of whole words.
    """
    starts, ends = word_spans(data, inside)
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + _BLOCK, "right")))
        part = data[low:ends[j - 1]].astype(np.uint64) + np.uint64(1)
        power, inverse = _powers(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * power[:-1], out=total[1:])
        at = starts[i:j] - low
        out[i:j] = (total[ends[i:j] - low] - total[at]) * inverse[at]
        i = j
    return mixed(out)


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` consecutive words; none if there are fewer."""
    if len(hashes) < n:
        return hashes[:0]
    out = hashes[:len(hashes) - n + 1].copy()
    for k in range(1, n):
        out *= np.uint64(_ODD)
        out += hashes[k:len(hashes) - n + 1 + k]
    return mixed(out)


def hash_texts(texts: list[str | None], inside: np.ndarray) -> Iterator[np.ndarray]:
    """The word hashes of each text, A-Z in lower case.

    Short texts are hashed together, so that a call costs little for each.
    """
    i = 0
    while i < len(texts):
        group, size = [], 0
        while i < len(texts) and (not group or size < _BLOCK):
            group.append((texts[i] or "").encode("utf-8", "surrogatepass"))
            size += len(group[-1]) + 1
            i += 1
        data = np.frombuffer(b"\n".join(group).lower(), np.uint8)
        hashes, (starts, _) = word_hashes(data, inside), word_spans(data, inside)
        begins = np.cumsum([0, *(len(x) + 1 for x in group)])
        cuts = np.searchsorted(starts, begins)
        yield from (hashes[a:b] for a, b in zip(cuts[:-1], cuts[1:]))
