"""Words and word shingles of whole Arrow text columns as 64-bit hashes.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as a-z.  Everything here works
on the bytes of an Arrow column at once, without a Python object per word, and
gives the same hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text hashed at a time; bounds the working arrays (about 40 bytes for each byte of text).
SLICE_BYTES = 1 << 21

_RNG = np.random.Generator(np.random.PCG64(20240607))
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BYTE[_BLANK] = 0
_PLACE = _RNG.integers(1, 2**63, 1 << 12, dtype=np.uint64) | np.uint64(1)
_STEP = _RNG.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mixed(h: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values, so that any of their bits can be used."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes behind a text column and where each row begins (one more entry than rows); nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, starts, data = column.buffers()
    ends = np.frombuffer(starts, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), ends


def word_hashes(data: np.ndarray, ends: np.ndarray, gaps: np.ndarray = _BLANK, longest: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first byte of each word, and the number of the first word of each row (one more entry than rows).

    ``gaps`` says for each byte value whether it parts words.  With ``longest``, words
    of more bytes are parted too, at the first character from each multiple of it on.
    """
    low, high = int(ends[0]), int(ends[-1])
    data, ends = data[low:high], ends - low
    blank = gaps[data]
    first = ~blank
    first[1:] &= blank[:-1]
    heads = ends[:-1][ends[:-1] < ends[1:]]
    first[heads] = ~blank[heads]
    at = np.flatnonzero(first)
    if not len(at):
        return np.zeros(0, np.uint64), at, np.zeros(len(ends), np.int64)
    if longest and (long := np.diff(at, append=len(data)) > longest).any():
        sizes = np.diff(at, append=len(data))[long]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        byte = within + np.repeat(at[long], sizes)
        begins = ~blank[byte] & ((data[byte] & 0xC0) != 0x80)  # characters of long words
        byte, within = byte[begins], within[begins]
        first[byte[1:][(within[1:] // longest != within[:-1] // longest) & (within[1:] > 0)]] = True
        at = np.flatnonzero(first)
    place = np.arange(at[0], len(data), dtype=np.int64)
    place -= np.repeat(at, np.diff(at, append=len(data)))
    far = place >> 12
    value = np.where(gaps, np.uint64(0), _BYTE)[data[at[0] :]]
    value *= _PLACE[place & 4095]
    if far.any():
        value *= mixed(far.astype(np.uint64)) | np.uint64(1)
    return mixed(np.add.reduceat(value, at - at[0])), at + low, np.searchsorted(at, ends)


def runs_of(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` neighbouring words, in order; with fewer words, of the whole sequence as one."""
    n = min(n, len(words))
    if not n:
        return words[:0]
    out = words[: len(words) - n + 1] * _STEP[0]
    for k in range(1, n):
        out += words[k : len(words) - n + 1 + k] * _STEP[k]
    return mixed(out + np.uint64(n))


def rows_of_words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row number, word hashes and first byte (within the row) of each word, for every row of a text column."""
    data, ends = text_bytes(column)
    row = 0
    while row < len(ends) - 1:
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + SLICE_BYTES, "right")) - 1)
        hashes, at, first = word_hashes(data, ends[row : stop + 1])
        for k in range(stop - row):
            a, b = first[k], first[k + 1]
            yield row + k, hashes[a:b], at[a:b] - ends[row + k]
        row = stop
