"""Word shingles of whole texts as sorted 64-bit hashes, computed for a batch at once.

Words are the runs of bytes other than space and \\t \\n \\v \\f \\r; ``A-Z`` count as
``a-z``. A text's set holds one hash per distinct run of ``size`` words; a text with
fewer words has its whole word sequence as the only element, one without words an
empty set.

Hashing works on the Arrow buffer of the batch: a running polynomial sum over all
bytes gives each word's hash as a difference of two sums, and each shingle's hash is a
mixed combination of its words' hashes. No Python object is made per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
#: Bytes hashed at a time.
WINDOW = 1 << 20
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse for i < n, modulo 2**64; kept between batches."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((BASE, pow(BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so no collisions are added)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string array in order, and the index of each word's text."""
    text = text.cast(pa.large_string()).fill_null("")
    if len(text) == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    data = np.frombuffer(text.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    ends_of_text = offsets[1:] - offsets[0]
    hashes, begins = [], []
    at = 0
    while at < len(data):
        stop = _window_end(data, ends_of_text, at)
        found, begin = _hash_window(data[at:stop], ends_of_text[(ends_of_text > at) & (ends_of_text < stop)] - at)
        hashes.append(found)
        begins.append(begin + at)
        at = stop
    return np.concatenate(hashes), np.searchsorted(ends_of_text, np.concatenate(begins), side="right")


def _window_end(data: np.ndarray, ends_of_text: np.ndarray, at: int) -> int:
    """Where to stop after about WINDOW bytes without cutting a word: the end of a text or a space."""
    size = WINDOW
    while at + size < len(data):
        spaces = np.flatnonzero(_SPACE[data[at : at + size]])
        last = np.searchsorted(ends_of_text, at + size, side="right")
        stop = max(at + int(spaces[-1]) + 1 if len(spaces) else at, int(ends_of_text[last - 1]) if last else at)
        if stop > at:
            return stop
        size *= 2  # a word longer than the window
    return len(data)


def _hash_window(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and starts of the words of ``data``, in which new texts start at ``breaks``."""
    inside = ~_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[breaks] = inside[breaks]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[breaks - 1] = inside[breaks - 1]
    begin, end = np.flatnonzero(starts), np.flatnonzero(last)
    power, inverse = _powers_to(len(data))
    sums = np.cumsum(_BYTE[data] * power[: len(data)], dtype=np.uint64)
    before = np.where(begin > 0, sums[begin - 1], np.uint64(0))
    return mix((sums[end] - before) * inverse[begin]), begin


def shingle_sets(text: pa.Array, size: int = 5) -> list[np.ndarray]:
    """For each text its sorted array of distinct shingle hashes."""
    words, owner = word_hashes(text)
    bounds = np.searchsorted(owner, np.arange(len(text) + 1))
    odd = [np.uint64(pow(BASE, k + 2, 2**64)) for k in range(size)]
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        runs += words[k : k + len(runs)] * odd[k]
    runs = mix(runs)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a : b - size + 1]))
        elif b > a:
            short = (words[a:b] * np.array(odd[: b - a], np.uint64)).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(mix(np.array([short], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
