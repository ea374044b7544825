"""Hashes of the words of many texts at once, with numpy over Arrow's text buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_CHUNK = 1 << 20


def _classes(split_symbols: bool) -> np.ndarray:
    """A class for each byte; a word is a run of one class other than 0, white space."""
    kind = np.ones(256, np.uint8)
    kind[[0x20, *range(0x09, 0x0E)]] = 0
    if split_symbols:
        for first, last, k in ((0x21, 0x2F, 2), (0x3A, 0x40, 2), (0x5B, 0x60, 2), (0x7B, 0x7E, 2), (0x30, 0x39, 3)):
            kind[first:last + 1] = k
    return kind


_KINDS = {split: _classes(split) for split in (False, True)}


def _powers(base: int) -> np.ndarray:
    """base ** 0, 1, 2, ... modulo 2 ** 64."""
    factors = np.full(_CHUNK + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_POWERS = _powers(_MULTIPLIER)
_INVERSE = _powers(pow(_MULTIPLIER, -1, 1 << 64))


def mix_bits(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_chunk(data: np.ndarray, breaks: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word of up to _CHUNK bytes. ``breaks``: where words end in any case."""
    kind = kinds[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    edge[breaks] = True
    edges = np.flatnonzero(edge)
    starts, ends = edges[:-1], edges[1:]
    word = kind[starts] > 0
    starts, ends = starts[word], ends[word]
    sums = np.concatenate([np.zeros(1, np.uint64),
                           np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _POWERS[:len(data)])])
    return mix_bits((sums[ends] - sums[starts]) * _INVERSE[starts]), starts


def word_hashes(texts: pa.Array, split_symbols: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (hashes of the words, number of words of each text) for consecutive texts.

    Words are runs of characters other than white space; with ``split_symbols`` letters, digits and
    ASCII symbols each form words of their own. A null text has no word. Texts are taken together up to a
    million bytes; a longer text comes alone and is cut at white space, or, where it has none, after a
    million bytes.
    """
    kinds = _KINDS[split_symbols]
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _CHUNK, side="right")) - 1)
        start, end = int(bounds[at]), int(bounds[to])
        if end - start <= _CHUNK:
            hashes, places = _hash_chunk(data[start:end], bounds[at:to + 1] - start, kinds)
            counts = np.diff(np.searchsorted(places, bounds[at:to + 1] - start))
        else:
            found = []
            while start < end:
                stop = min(end, start + _CHUNK)
                if stop < end:
                    spaces = np.flatnonzero(kinds[data[start:stop]] == 0)
                    stop = start + int(spaces[-1]) + 1 if len(spaces) else stop
                found.append(_hash_chunk(data[start:stop], np.zeros(0, np.int64), kinds)[0])
                start = stop
            hashes = np.concatenate(found)
            counts = np.array([len(hashes)])
        yield hashes, counts
        at = to


def shingles(hashes: np.ndarray, counts: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``words`` words within a text, and their number per text.

    A text with fewer words has one shingle of all its words, one without words none.
    """
    ends = np.cumsum(counts)
    starts = ends - counts
    total = np.zeros(len(hashes), np.uint64)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes))
    for k in range(words):
        inside = place + k < ends[text]
        total[inside] = mix_bits(total[inside] + hashes[place[inside] + k] + np.uint64(k))
    made = np.minimum(np.maximum(counts - words + 1, 1), counts)
    keep = place - starts[text] < made[text]
    return total[keep], made
