"""Words of whole texts as 64-bit hashes, computed on byte arrays.

A word is a run of bytes other than space and the controls 0x09-0x0D; A-Z count as a-z.
Bytes of UTF-8 letters never equal those separators, so no decoding is needed.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

SEPARATOR = re.compile(rb"[\x20\x09-\x0d]")
_SEED = 20_240_601
_CHUNK = 1 << 19  # bytes hashed at a time; a longer single word is hashed whole

_random = np.random.default_rng(_SEED)
ANY_CASE_BYTES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
EXACT_BYTES = ANY_CASE_BYTES.copy()  # tells upper from lower case
ANY_CASE_BYTES[ord("A"):ord("Z") + 1] = ANY_CASE_BYTES[ord("a"):ord("z") + 1]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(_CHUNK * 4, n + 1)
    if size > _CHUNK * 4 or size not in _powers:
        out = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            out.append(np.cumprod(steps, dtype=np.uint64))
        if size > _CHUNK * 4:
            return tuple(out)
        _powers[size] = tuple(out)
    return _powers[size]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each sequence values[start:end] of 64-bit numbers."""
    powers, inverse = _base_powers(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def segment_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                   values: np.ndarray = ANY_CASE_BYTES) -> np.ndarray:
    """64-bit hash of each byte range raw[start:end]; `values` maps a byte to its number."""
    return range_hashes(values[raw], starts, ends)


def _hash_chunk(data: bytes, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    raw = np.frombuffer(data, np.uint8)
    space = np.concatenate(([True], IS_SPACE[raw], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    return segment_hashes(raw, starts, ends, values), starts, ends


def hash_words(data: bytes,
               values: np.ndarray = ANY_CASE_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start byte and end byte of each word in `data`, in order."""
    parts, at = [], 0
    while at < len(data):
        end = at + _CHUNK
        if end < len(data):
            cut = SEPARATOR.search(data, end)
            end = cut.start() if cut else len(data)
        hashes, starts, ends = _hash_chunk(data[at:end], values)
        parts.append((hashes, starts + at, ends + at))
        at = end
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def hash_texts(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in one array, and where each text's words start in it."""
    data = b"\n".join(t or b"" for t in texts)
    lengths = np.array([len(t or b"") + 1 for t in texts], np.int64)
    hashes, starts, _ = hash_words(data)
    bounds = np.searchsorted(starts, np.concatenate(([0], np.cumsum(lengths))))
    bounds[-1] = len(hashes)
    return hashes, bounds


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, size: int = 5) -> list[np.ndarray]:
    """Each text's distinct shingles of `size` words, sorted.

    A text with fewer words has its whole word sequence as one shingle; one without words
    has none.
    """
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    total = np.zeros(len(hashes), np.uint64)
    with np.errstate(over="ignore"):
        for j in range(size):
            total += padded[j:j + len(hashes)] * np.uint64(pow(_BASE, 2 * j + 1, 2**64))
        total = mix(total)
        sets = []
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            if end - start >= size:
                sets.append(np.unique(total[start:end - size + 1]))
            elif end > start:
                own = sum(int(h) * pow(_BASE, 2 * j + 1, 2**64)
                          for j, h in enumerate(hashes[start:end])) % 2**64
                sets.append(mix(np.array([own], np.uint64)))
            else:
                sets.append(np.zeros(0, np.uint64))
    return sets


class TokenCache:
    """Token ids of byte ranges met before, in sorted arrays: some 30 bytes an entry."""

    def __init__(self, most: int):
        self.most = most
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids, self.used = np.zeros(1024, np.uint32), 0

    def known(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each key is or belongs, and whether it is there."""
        at = np.searchsorted(self.keys, keys)
        there = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        there[inside] = self.keys[at[inside]] == keys[inside]
        return at, there

    def add(self, at: np.ndarray, keys: np.ndarray, found: list[bytes]) -> None:
        """Insert new sorted keys at their places, with ids as little-endian 32-bit integers."""
        ids = np.frombuffer(b"".join(found), "<u4")
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate((self.ids[:self.used], np.zeros(self.used + len(ids), np.uint32)))
        self.ids[self.used:self.used + len(ids)] = ids
        counts = np.array([len(f) // 4 for f in found], np.int32)
        self.keys = np.insert(self.keys, at, keys)
        self.starts = np.insert(self.starts, at, self.used + np.cumsum(counts) - counts)
        self.counts = np.insert(self.counts, at, counts)
        self.used += len(ids)


def mark_cuts(raw: np.ndarray) -> np.ndarray:
    """Positions where an ASCII letter is followed by an ASCII mark other than an apostrophe.

    Split patterns of word tokenizers never take letters and marks into one piece.
    """
    return np.flatnonzero(_LETTER[raw[:-1]] & _MARK[raw[1:]]) + 1


_LETTER = np.isin(np.arange(256), list(range(65, 91)) + list(range(97, 123)))
_MARK = np.isin(np.arange(256), [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "'"])


def cached_tokens(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, cache: TokenCache,
                  encode_new: Callable[[list[bytes]], list[bytes]],
                  values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of the byte ranges raw[start:end], joined, and where each range's ids start.

    `encode_new` gives ids as little-endian 32-bit integers and is called for distinct
    ranges that `cache` does not hold; ranges are told apart by a 64-bit hash over `values`.
    """
    keys, first, which = np.unique(segment_hashes(raw, starts, ends, values),
                                   return_index=True, return_inverse=True)
    if len(cache.keys) > cache.most:
        cache.clear()
    at, there = cache.known(keys)
    if not there.all():
        new = first[~there]
        found = encode_new([raw[s:e].tobytes() for s, e in zip(starts[new], ends[new], strict=True)])
        cache.add(at[~there], keys[~there], found)
        at, _ = cache.known(keys)
    counts = cache.counts[at][which].astype(np.int64)
    out = np.concatenate(([0], np.cumsum(counts)))
    return cache.ids[np.repeat(cache.starts[at][which] - out[:-1], counts) + np.arange(out[-1])], out
