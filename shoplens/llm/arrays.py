"""Numpy views of Arrow text columns: words, rolling hashes and local minima, many texts at a time.

Texts are handled as the UTF-8 bytes that Arrow holds, in blocks of whole texts, so a
block costs a few vector operations rather than a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {}


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Table of 256 flags, true within the inclusive ``ranges``."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Words are runs of bytes other than ASCII white space; licence words are runs of
# digits, lower-case letters and non-ASCII bytes.
WORD_BYTES = ~byte_class((0x20, 0x20), (0x09, 0x0D))
TERM_BYTES = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


@dataclass
class Block:
    """Consecutive texts of a batch: rows ``first`` to ``last``, their bytes and byte offsets."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts of about ``most`` bytes; null is empty."""
    texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[
        texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Block(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def powers(n: int, base: np.uint64) -> np.ndarray:
    """``base`` to the 0, 1, ... n-1 modulo 2**64."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, 2 * BLOCK_BYTES), base, np.uint64)
        have[0] = 1
        _powers[int(base)] = np.cumprod(have, out=have)
        if n > 8 * BLOCK_BYTES:  # a very long text shall not stay in memory this way
            return _powers.pop(int(base))
    return have[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


class Rolling:
    """Hashes of any runs of a sequence of 64-bit values, from one running sum."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(len(values), _ODD), out=self.sums[1:])

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal runs of values hash alike, wherever they stand."""
        found = (self.sums[ends] - self.sums[starts]) * powers(len(self.sums), _INVERSE)[starts]
        return mixed(found + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """Hash of ``size`` values from every start that has so many after it."""
        n = len(self.sums) - size
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mixed((self.sums[size:] - self.sums[:n]) * powers(n, _INVERSE) + np.uint64(size))


@dataclass
class Words:
    """Words of a block: byte starts and ends, hashes, and the first word of each text (one more at the end)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def find_words(block: Block, kind: np.ndarray = WORD_BYTES) -> Words:
    """Runs of bytes of ``kind`` that do not cross texts."""
    inside = np.zeros(len(block.data) + 2, bool)
    inside[1:-1] = kind[block.data]
    edges = inside[1:] != inside[:-1]
    # A text that ends within a word ends it, and the next text starts a new one.
    cuts = block.offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(block.data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    edges = np.flatnonzero(edges)
    if len(cuts):
        edges = np.sort(np.concatenate([edges, cuts, cuts]))
    starts, ends = edges[::2], edges[1::2]
    hashes = Rolling(byte_values(block.data)).runs(starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, block.offsets))


def least_of_window(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of ``size`` values from every start that has so many after it."""
    have, out = 1, values
    while have < size:
        step = min(have, size - have)
        if len(out) <= step:
            return out[:0]
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out


@dataclass
class Anchors:
    """Anchored runs of windows: starts ``low`` to ``high`` share the anchor at ``at``."""

    at: np.ndarray
    low: np.ndarray
    high: np.ndarray
    seed: np.ndarray
    context: np.ndarray


def winnow(values: np.ndarray, first: np.ndarray, window: int, gram: int) -> Anchors:
    """Winnowed anchors of texts whose 64-bit ``values`` start at ``first`` (one more at the end).

    Every window of ``window`` values picks its ``gram`` consecutive values of least hash,
    the leftmost of equals; equal windows pick alike, wherever they stand.
    Neighbouring windows with one pick form a run: ``seed`` hashes the picked values,
    ``context`` all values of the run's windows and where the pick lies in them.
    """
    rolling = Rolling(values)
    grams = rolling.windows(gram)
    place = np.uint64((1 << max(1, int(len(grams)).bit_length())) - 1)
    picked = least_of_window((grams & ~place) | np.arange(len(grams), dtype=np.uint64), window - gram + 1) & place
    inside = np.zeros(len(picked) + 1, np.int64)
    np.add.at(inside, np.minimum(first[:-1], len(picked)), 1)
    # From here on a window would cross into the next text.
    np.add.at(inside, np.minimum(np.maximum(first[:-1], first[1:] - window + 1), len(picked)), -1)
    starts = np.flatnonzero(np.cumsum(inside)[:-1] > 0)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Anchors(none, none, none, none.view(np.uint64), none.view(np.uint64))
    at = picked[starts].astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    low, high = starts[new], starts[np.concatenate([new[1:], [len(starts)]]) - 1]
    at = at[new]
    context = rolling.runs(low, high + window)
    return Anchors(at, low, high, grams[at], mixed(context + (at - low).astype(np.uint64)))


def ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers of the inclusive ranges, and which range each comes from."""
    sizes = high - low + 1
    which = np.repeat(np.arange(len(low)), sizes)
    return np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[which], which
