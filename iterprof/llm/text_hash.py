"""Hashes of words and word sequences, over whole Arrow columns at a time.

A word is a run of bytes other than blank, tab and line ends; A-Z count as
a-z.  Every word gets a 64-bit hash by array arithmetic, without a Python
object per word, and word sequences are hashed from the hashes of their
words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK = 1 << 20
GAP = np.zeros(256, bool)
GAP[[32, *range(9, 14)]] = True

_seeds = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_seeds[65:91] = _seeds[97:123]
_BASE = 0x9E3779B97F4A7C15
_POWER = np.ones(CHUNK + 1, np.uint64)
_POWER[1:] = _BASE
np.cumprod(_POWER, out=_POWER)
_INVERSE = np.ones(CHUNK + 1, np.uint64)
_INVERSE[1:] = pow(_BASE, -1, 2**64)
np.cumprod(_INVERSE, out=_INVERSE)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _stretches(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(first text, last text + 1, start, end) of at most ``CHUNK`` bytes each.
    A longer text is cut at its gaps, and within a word only if that alone is
    longer than a chunk."""
    text, n = 0, len(offsets) - 1
    while text < n:
        last = int(np.searchsorted(offsets, offsets[text] + CHUNK, "right")) - 1
        if last > text:
            yield text, last, int(offsets[text]), int(offsets[last])
            text = last
            continue
        start, end = int(offsets[text]), int(offsets[text + 1])
        while start < end:
            start += int(np.argmin(GAP[data[start : min(start + CHUNK, end)]]))
            stop = min(start + CHUNK, end)
            if stop < end and len(gaps := np.flatnonzero(GAP[data[start:stop]])):
                stop = start + int(gaps[-1]) + 1
            yield text, text + 1, start, stop
            start = stop
        text += 1


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all ``texts`` in order, and the place of each
    text's first word (one more entry than texts).  Null texts have none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    counts, found = np.zeros(len(texts) + 1, np.int64), []
    unfinished = 0  # bytes so far of a word that goes on in the next stretch
    for first, last, start, end in _stretches(data, offsets):
        part = data[start:end]
        ends = np.clip(offsets[first : last + 1], start, end) - start
        word = ~GAP[part]
        opens, closes = word.copy(), word.copy()
        opens[1:] &= ~word[:-1]
        closes[:-1] &= ~word[1:]
        edges = ends[(ends > 0) & (ends < len(part))]
        opens[edges] = word[edges]
        closes[edges - 1] = word[edges - 1]
        s, e = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_seeds[part] * _POWER[: len(part)], out=sums[1:])
        hashes = (sums[e] - sums[s]) * _INVERSE[s]
        counts[first + 1 : last + 1] += np.diff(np.searchsorted(s, ends))
        size = len(part) if unfinished else 0
        if unfinished:
            whole = int(found[-1][-1]) + int(hashes[0]) * pow(_BASE, unfinished, 2**64)
            found[-1][-1], hashes = whole % 2**64, hashes[1:]
            counts[last] -= 1
        goes_on = end < offsets[last] and word[-1] and not GAP[data[end]]
        unfinished = (unfinished + size or len(part)) if goes_on else 0
        if len(hashes):
            found.append(hashes)
    return mixed(np.concatenate(found)) if found else np.empty(0, np.uint64), np.cumsum(counts)


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of every text's ``width``-word shingles.  A text
    of fewer words is one shingle of all of them; without words it has none."""
    words, at = word_hashes(texts)
    factors = mixed(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    long = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        long += words[k : k + len(long)] * factors[k]
    long = mixed(long)
    sets = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(long[a : b - width + 1]))
        else:
            few = words[a:b]
            sets.append(mixed(np.array([(few * factors[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)] if b > a else [], np.uint64)))
    return sets
