"""Text columns of Arrow batches as flat numpy byte arrays.

Working on the bytes of many documents at once keeps Python out of the inner
loop.  Slices are bounded, so memory follows the longest single text, not the
number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1024

#: A random 64-bit value for every byte, so that hashes don't follow byte order.
BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, bytes, offsets) of up to SLICE_ROWS consecutive rows of about ``limit`` bytes; NULL is empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        _, starts, raw = texts.buffers()
        offsets = np.frombuffer(starts, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
            last = min(last, first + SLICE_ROWS, len(texts))
            yield (
                batch.slice(first, last - first),
                data[offsets[first] : offsets[last]],
                offsets[first : last + 1] - offsets[first],
            )
            first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values spread evenly by multiplying and shifting."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: np.uint64, count: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    with np.errstate(over="ignore"):
        return np.cumprod(out, dtype=np.uint64)


#: Bytes between words, for each byte value: space and 0x09-0x0D.
WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of the first word of each text.

    Words are runs of bytes other than space and 0x09-0x0D; A-Z count as a-z.
    The second array has one entry more than there are texts.
    """
    hashes, starts, _ = found_words(data, offsets, WHITE_SPACE)
    return hashes, np.searchsorted(starts, offsets) if len(starts) else np.zeros(len(offsets), np.int64)


def found_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word: a longest run within one text of bytes not marked in ``between``.

    A-Z count as a-z.
    """
    blank = between[data]
    starting = ~blank
    starting[1:] &= blank[:-1]
    inner = offsets[1:-1]
    inner = inner[inner < len(data)]
    starting[inner] |= ~blank[inner]
    starts = np.flatnonzero(starting)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts
    values = np.where((data >= 65) & (data <= 90), data + 32, data)
    values = BYTE_VALUES[values]
    values[blank] = 0
    widths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, widths)
    with np.errstate(over="ignore"):
        values[starts[0] :] *= powers(BASE, int(widths.max()))[place]
        hashes = mixed(np.add.reduceat(values, starts))
    return hashes, starts, starts + widths - np.add.reduceat(blank, starts, dtype=np.int64)


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """start, start + 1, ... below end for each pair, one after another."""
    widths = ends - starts
    before = np.cumsum(widths) - widths
    return np.repeat(starts - before, widths) + np.arange(int(widths.sum()))
