"""Hashed word shingles of UTF-8 texts, computed on whole Arrow columns.

Words are separated by blanks and the control characters 0x09-0x0D, and only
A-Z are lower-cased.  A word hashes to a polynomial over its bytes, a shingle
to a mix of the hashes of its words, both modulo 2**64, so equal word
sequences always have equal hashes and no Python loop runs over words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_CHUNK = 1 << 19  # bytes hashed at a time; bounds memory for long texts
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def _byte_codes() -> np.ndarray:
    codes = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    codes[_SEPARATOR] = 0
    return codes


_CODES = _byte_codes()
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and byte position of every word in ``data`` (uint8)."""
    hashes, places, at = [], [], 0
    while at < len(data):
        stop = min(at + _CHUNK, len(data))
        while stop < len(data) and not _SEPARATOR[data[stop]]:
            more = np.flatnonzero(_SEPARATOR[data[stop:stop + _CHUNK]])
            stop = stop + int(more[0]) if len(more) else min(stop + _CHUNK, len(data))
        part = data[at:stop]
        inside = np.concatenate(([False], ~_SEPARATOR[part], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        up, down = _power_tables(len(part) + 1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_CODES[part] * up[:len(part)], dtype=np.uint64)))
        hashes.append(mix((sums[ends] - sums[starts]) * down[starts]))
        places.append(starts + at)
        at = stop
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(places)


def span_hashes(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each of the neighbouring stretches that ``codes`` is cut into, given where they end."""
    hashes, first, at = [], 0, 0
    while first < len(ends):
        last = max(first + 1, int(np.searchsorted(ends, at + _CHUNK, "right")))
        part, stops = codes[at:int(ends[last - 1])], ends[first:last] - at
        up, down = _power_tables(len(part) + 1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(part * up[:len(part)], dtype=np.uint64)))
        starts = np.concatenate(([0], stops[:-1]))
        hashes.append(mix((sums[stops] - sums[starts]) * down[starts]))
        first, at = last, int(ends[last - 1])
    return np.concatenate(hashes or [np.zeros(0, np.uint64)])


def utf8_rows(column: pa.Array):
    """Each row of a string column as uint8 without copying; null gives an empty row."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for ok, a, b in zip(valid, offsets[:-1], offsets[1:]):
        yield data[a:b] if ok else data[:0]


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` words; a shorter text is one shingle."""
    if not len(words):
        return words
    width = min(width, len(words))
    out = np.full(len(words) - width + 1, np.uint64(width))
    for k in range(width):
        out = mix(out * _BASE + words[k:len(words) - width + 1 + k])
    return out


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One polynomial hash per run of ``width`` words whose codes are random themselves; shorter texts have none."""
    n = max(0, len(words) - width + 1)
    out = words[:n].copy()
    for k in range(1, width):
        out *= _BASE
        out += words[k:k + n]
    return out


def shingle_set(text: np.ndarray, width: int) -> np.ndarray:
    """Distinct shingle hashes of one text, ascending."""
    return np.unique(shingle_hashes(word_hashes(text)[0], width))
