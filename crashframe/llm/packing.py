"""Packing tokenised documents into sequences of one length.

Every task packs the documents of its own partition in blocks of bounded size:

1. Documents longer than a window give whole windows and a shorter rest.
2. All ways to fill a window with up to ``DEPTH`` rests are enumerated, with
   lengths rounded up to 1/``UNITS`` of a window.
3. Non-negative least squares finds how often to use each way so that the uses
   come closest to the histogram of lengths; the counts are rounded down.
4. Rests that no way uses fill the remaining gaps greedily and are cut to fit.
   What then is left is carried on to the next block, and at the end of the
   partition it becomes sequences whose lengths are powers of two.

So no sequence needs padding, and most short documents stay whole.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNITS = 32
DEPTH = 4
BLOCK_TOKENS = 4 << 20
#: Words whose ids a Python worker remembers, over all its tasks, before it starts afresh.
KNOWN_WORDS = 400_000
#: Punctuation between a letter and white space.  It is encoded apart from the word before it anyway.
#: Apostrophes begin endings like 's, and <|> enclose special tokens; those stay with their word.
CLOSING = re.compile(r"([!-&(-/:;=?@\[-`{}~](?<=[^\W\d_].)[!-&(-/:;=?@\[-`{}~]*)(?=[ \n])")

PIECE = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def packed(
    docs: DataFrame, tokenizer_file: str, window: int = 4096, end_id: int = 2,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """One row per piece of a document: where it comes from, where it goes, and its ids.

    Columns: doc_id, start (ids of the document before the piece), length,
    ids_crc32, doc_tokens (the document's ids, ``end_id`` included), sequence_id,
    offset in that sequence, and ids as little-endian 32-bit numbers.  ``window``
    is a power of two.  NULL or empty text is one piece with ``end_id`` alone.
    Repeated rows are packed as often as they occur.  Other columns are ignored.
    The tokenizer file is read on the driver and sent to the executors; its
    pre-tokenizer must part texts at spaces and line feeds, and letters from punctuation.
    """
    if window < UNITS or window & (window - 1):
        raise ValueError(f"window must be a power of two of at least {UNITS}")
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(model.value, end_id)
        texts = (pair for b in batches for pair in zip(b.column(0).to_pylist(), b.column(1), strict=True))
        yield from _packed_blocks(((key, encode(t.as_py() or "")) for key, t in texts), window)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(pack, PIECE)


@lru_cache(maxsize=2)
def _encoder(model: str, end_id: int) -> Callable[[str], bytes]:
    """Text to little-endian ids.  Ids of a word don't depend on its neighbours, so frequent ones are looked up."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer, of_normalized = Tokenizer.from_str(model), Tokenizer.from_str(model)
    normalizer = tokenizer.normalizer
    of_normalized.normalizer = None
    end = np.uint32(end_id).tobytes()

    known: dict[str, bytes] = {"": b""}

    def learn(words: list[str]) -> None:
        # Normalizing a word alone costs about as much as encoding it, so all are normalized in one go.
        # Where that alters the number of words, as with a tab in one, each is encoded as it stands.
        normal = normalizer.normalize_str(" ".join(words)).split(" ") if normalizer and words else words
        coder = of_normalized
        if len(normal) != len(words):
            normal, coder = words, tokenizer
        new = list(set(normal).difference(known))
        for word, found in zip(new, coder.encode_batch_fast(new, add_special_tokens=False), strict=True):
            known[word] = array("I", found.ids).tobytes()
        known.update(zip(words, map(known.__getitem__, normal), strict=True))

    def encode(text: str) -> bytes:
        words = CLOSING.sub(r" \1", text).replace("\n", " ").split(" ")
        if len(known) > KNOWN_WORDS:
            known.clear()
            known[""] = b""
        learn(list(set(words).difference(known)))
        return b"".join(map(known.__getitem__, words)) + end

    return encode


def _packed_blocks(docs: Iterator[tuple[int | None, bytes]], window: int) -> Iterator[pa.RecordBatch]:
    partition = TaskContext.get().partitionId() if TaskContext.get() else 0
    number = partition << 36
    rests: list[tuple] = []
    full: list[list[tuple]] = []
    tokens = 0

    def numbered(sequences: list[list[tuple]]) -> pa.RecordBatch:
        nonlocal number
        rows = []
        for pieces in sequences:
            offset = 0
            for key, ids, start, length in pieces:
                part = ids[4 * start : 4 * (start + length)]
                rows.append((key, start, length, zlib.crc32(part), len(ids) // 4, number, offset, part))
                offset += length
            number += 1
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
        columns = list(zip(*rows, strict=True)) or [()] * len(names)
        return pa.record_batch([pa.array(c, pa.int64() if n != "ids" else pa.binary()) for n, c in zip(names, columns, strict=True)], names)

    for key, ids in docs:
        count = len(ids) // 4
        whole = count - count % window
        full += [[(key, ids, start, window)] for start in range(0, whole, window)]
        if count > whole:
            rests.append((key, ids, whole, count - whole))
        tokens += count
        if tokens >= BLOCK_TOKENS:
            sequences, rests = pack_rests(rests, window)
            yield numbered(full + sequences)
            full, tokens = [], 0
    sequences, rests = pack_rests(rests, window)
    yield numbered(full + sequences + _powers_of_two(rests))


def pack_rests(rests: list[tuple], window: int) -> tuple[list[list[tuple]], list[tuple]]:
    """Full sequences of (key, ids, start, length) pieces, and pieces for less than one more."""
    unit = window // UNITS
    ways = fillings(UNITS, DEPTH)
    bins: list[list[tuple]] = [[] for _ in range(UNITS + 1)]
    for piece in rests:
        bins[-(-piece[3] // unit)].append(piece)
    uses = np.floor(nonnegative_least_squares(ways, np.array([len(b) for b in bins[1:]], float)) + 1e-6)
    sequences: list[list[tuple]] = []
    for way, times in zip(ways.T.astype(int), uses.astype(int), strict=True):
        sizes = np.repeat(np.arange(1, UNITS + 1), way)
        for _ in range(times):
            if any(len(bins[s]) < way[s - 1] for s in sizes):
                break
            sequences.append([bins[s].pop() for s in sizes])
    left = deque(sorted((p for b in bins for p in b), key=lambda p: -p[3]))
    room = [window - sum(p[3] for p in s) for s in sequences]
    by_room = deque(sorted(range(len(sequences)), key=lambda i: room[i]))
    done = []
    while by_room:
        i = by_room.popleft()
        while room[i] and (left or by_room):
            if not left:
                # No rest is left over: the emptiest sequence is given up to fill the others.
                left.extend(sequences[by_room.pop()])
            key, ids, start, length = left.popleft()
            taken = min(length, room[i])
            sequences[i].append((key, ids, start, taken))
            room[i] -= taken
            if taken < length:
                left.appendleft((key, ids, start + taken, length - taken))
        if room[i]:
            left.extend(sequences[i])
        else:
            done.append(sequences[i])
    return _chopped(left, window, done)


def _chopped(left: Iterable[tuple], window: int, done: list[list[tuple]]) -> tuple[list[list[tuple]], list[tuple]]:
    """``left`` in order, cut into full windows after ``done``, and what is too short for one."""
    current, room = [], window
    for key, ids, start, length in left:
        while length:
            taken = min(length, room)
            current.append((key, ids, start, taken))
            start, length, room = start + taken, length - taken, room - taken
            if not room:
                done.append(current)
                current, room = [], window
    return done, current


def _powers_of_two(rests: list[tuple]) -> list[list[tuple]]:
    total, sequences = sum(p[3] for p in rests), []
    while rests:
        size = 1 << (total.bit_length() - 1)
        one, rests = _chopped(rests, size, [])
        for extra in one[1:]:
            rests = extra + rests
        sequences.append(one[0])
        total -= size
    return sequences


@lru_cache
def fillings(units: int, depth: int) -> np.ndarray:
    """Every multiset of up to ``depth`` lengths that sums to ``units``, as columns of counts per length."""

    def parts(rest: int, least: int, more: int) -> Iterator[list[int]]:
        if rest >= least:
            yield [rest]
        if more > 1:
            for size in range(least, rest // 2 + 1):
                for others in parts(rest - size, size, more - 1):
                    yield [size, *others]

    return np.array([np.bincount(p, minlength=units + 1)[1:] for p in parts(units, 1, depth)], float).T


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that brings a @ x closest to b, by the active-set method of Lawson and Hanson."""
    x = np.zeros(a.shape[1])
    used = np.zeros(a.shape[1], bool)
    tolerance = 1e-8 * max(1.0, np.abs(b).max(initial=0))
    for _ in range(3 * a.shape[1]):
        gain = a.T @ (b - a @ x)
        gain[used] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= tolerance:
            break
        used[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            below = used & (trial <= tolerance)
            if not below.any():
                break
            step = np.min(x[below] / np.maximum(x[below] - trial[below], 1e-300))
            x += min(step, 1.0) * (trial - x)
            used &= x > tolerance
            x[~used] = 0
        x = trial
    return x
