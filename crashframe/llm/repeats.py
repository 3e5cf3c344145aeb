"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a string of ``LENGTH`` bytes that also starts anywhere
else goes.  Sorting all suffixes of all texts in one place is out of reach for
a large corpus, so equal strings are first brought together:

1. Of the ``GRAM``-byte grams in any string of ``LENGTH`` bytes, the one with
   the smallest hash is an anchor.  Equal strings have equal anchors at equal
   places, and only about one position in 180 is an anchor.
2. The context of an anchor holds all strings of ``LENGTH`` bytes around it.
   Contexts that occur twice are repeated as a whole.
3. Different contexts of one anchor form a small collection, aligned at the
   anchor, whose suffix order is built column by column: each round inserts one
   symbol per context in front of the suffixes so far, and updates their order
   and the common prefixes of neighbours.  Only the order, the prefixes and the
   current column are in use at a time.  A prefix of ``LENGTH`` bytes shared
   with a neighbour marks a repeated string.
4. An anchor with more contexts than fit a collection, such as one at the edge
   of a passage that many texts quote, has its strings counted by hash instead,
   spread over all tasks.  What isn't the only one of its kind is repeated.
   Neighbouring strings have a core in common; where that occurs once, they do
   too, and aren't listed.

All steps are exact but for collisions of 64-bit hashes in pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.llm.textbytes import BASE, BYTE_VALUES, mixed, powers, text_slices
from crashframe.session import stored

LENGTH = 400
GRAM = 32
#: Grams in a string of LENGTH bytes, and where the anchor stands in a full context.
REACH = LENGTH - GRAM + 1
WIDTH = 2 * LENGTH - GRAM
#: Contexts sorted at once; the strings of an anchor with more are counted.
COLLECTION = 8192
#: Contexts whose strings are listed at once, and neighbouring strings with a common core.
SPREAD = 256
BLOCK = 16
END = 256

PLACE = "doc_id long, text_key long, begin long, before int, size int"
ANCHORS = f"anchor long, context long, {PLACE}"
CONTEXTS = f"anchor long, {PLACE}, bytes binary"
STRINGS = "string long, context long, number int"
SPANS = "doc_id long, text_key long, begin long, end long"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept for every row of ``docs``.

    ``kept`` holds the remaining UTF-8 bytes; cuts may fall within a character.
    NULL counts as an empty text.  Repeated rows are documents of their own, so
    each is a repeat of the other.  Strings never cross documents.  Other
    columns are ignored.
    """
    texts = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text")
    )
    anchors = stored(texts.where(F.octet_length("text") >= LENGTH).mapInArrow(_anchors, ANCHORS), "repeat-anchors")
    place = F.struct("doc_id", "text_key", "begin", "before", "size")
    contexts = stored(
        anchors.groupBy("anchor", "context").agg(F.count(F.lit(1)).alias("times"), F.min(place).alias("place")),
        "repeat-contexts",
    )
    twice = contexts.where("times > 1").select("anchor", "context")
    whole = anchors.where(F.col("size") >= LENGTH).join(twice, ["anchor", "context"], "left_semi")

    variants = contexts.groupBy("anchor").agg(F.count(F.lit(1)).alias("variants"))
    few = variants.where(F.col("variants").between(2, COLLECTION))
    wanted = contexts.join(few, "anchor", "left_semi").select("anchor", "place.*")
    partly = (
        _of_same_text(texts, _spots(wanted, "anchor"), "inner")
        .mapInArrow(_contexts, CONTEXTS)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_repeated, SPANS)
    )
    many = variants.where(F.col("variants") > COLLECTION)
    crowded = contexts.join(F.broadcast(many), "anchor", "left_semi").select("context", "place.*").where(F.col("size") >= LENGTH)
    spans = (
        whole.select("doc_id", "text_key", "begin", (F.col("begin") + F.col("size")).alias("end"))
        .union(partly)
        .union(_counted(texts, crowded))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    )
    return _of_same_text(texts, spans, "left").mapInArrow(_cut, RESULT)


def _spots(places: DataFrame, *notes: str) -> DataFrame:
    """The places in each text, with the columns ``notes``."""
    spot = F.struct(*notes, "begin", "before", "size")
    return places.groupBy("doc_id", "text_key").agg(F.collect_list(spot).alias("spots"))


def _counted(texts: DataFrame, crowded: DataFrame) -> DataFrame:
    """Spans of strings that occur in several of the ``crowded`` contexts, at the same distance from the anchor.

    Only strings that occur once are followed back to their context, so no task
    gathers the copies of a frequent one.
    """
    lone = _single(_of_same_text(texts, _spots(crowded, "context"), "inner").mapInArrow(_cores, STRINGS))
    lone = lone.groupBy("context").agg(F.expr("bit_or(shiftleft(1, number))").alias("lone"))
    crowded = crowded.join(lone, "context", "left").withColumn("lone", F.coalesce("lone", F.lit(0)))
    single = _single(_of_same_text(texts, _spots(crowded, "context", "lone"), "inner").mapInArrow(_strings, STRINGS))
    single = single.groupBy("context").agg(F.collect_list("number").alias("single"))
    listed = f"filter(sequence(0, size - {LENGTH}), n -> getbit(lone, int((before - n) div {BLOCK})) = 0)"
    return (
        crowded.join(single, "context", "left")
        .select("doc_id", "text_key", "begin", F.expr(f"array_except({listed}, coalesce(single, array()))").alias("repeated"))
        .where(F.size("repeated") > 0)
        .select(
            "doc_id", "text_key", (F.col("begin") + F.array_min("repeated")).alias("begin"),
            (F.col("begin") + F.array_max("repeated") + LENGTH).alias("end"),
        )
    )


def _single(strings: DataFrame) -> DataFrame:
    """context and number of the strings that occur once."""
    found = strings.groupBy("string").agg(
        F.count(F.lit(1)).alias("times"), F.min("context").alias("context"), F.min("number").alias("number")
    )
    return found.where("times = 1").select("context", "number")


def _of_same_text(texts: DataFrame, notes: DataFrame, how: str) -> DataFrame:
    """Notes on a text joined to it; ids may be NULL or repeat with other texts."""
    notes = notes.withColumnsRenamed({"doc_id": "of_id", "text_key": "of_key"})
    same = texts["doc_id"].eqNullSafe(notes["of_id"]) & (texts["text_key"] == notes["of_key"])
    return texts.join(notes, same, how).drop("of_id", "of_key")


# --- work on Arrow batches -------------------------------------------------


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every run of ``width`` values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[: len(values) - step], values[step:])
        done += step
    return values


def _anchor_places(grams: np.ndarray) -> np.ndarray:
    """Positions that hold the smallest gram hash of some run of REACH grams."""
    short = (grams >> np.uint64(32)).astype(np.uint32)
    lowest = _sliding(short, REACH, np.minimum)
    padding = np.zeros(REACH - 1, np.uint32)
    return np.flatnonzero(_sliding(np.concatenate([padding, lowest, padding]), REACH, np.maximum) == short)


def _summed(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, offsets, sums, down) of text slices; bytes a to b have the hash (sums[b] - sums[a]) * down[a]."""
    inverse = np.uint64(pow(int(BASE), -1, 2**64))
    up = down = np.zeros(0, np.uint64)
    for rows, data, offsets in text_slices(batches):
        if len(up) <= len(data):
            up, down = powers(BASE, len(data) + 1), powers(inverse, len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        with np.errstate(over="ignore"):
            np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
        yield rows, offsets, sums, down


def _anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, offsets, sums, down in _summed(batches):
        with np.errstate(over="ignore"):
            grams = mixed((sums[GRAM:] - sums[:-GRAM]) * down[: len(sums) - GRAM])
        found, owner = [], []
        for i, (begin, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            found.append(begin + _anchor_places(grams[begin : end - GRAM + 1]))
            owner.append(np.full(len(found[-1]), i))
        at, owner = np.concatenate(found), np.concatenate(owner)
        begin = np.maximum(at - REACH + 1, offsets[owner])
        end = np.minimum(at + LENGTH, offsets[owner + 1])
        with np.errstate(over="ignore"):
            # A context is known by its bytes, its length and where its anchor stands.
            shape = ((end - begin) * WIDTH + at - begin).astype(np.uint64)
            context = mixed((sums[end] - sums[begin]) * down[begin] + mixed(shape))
        yield pa.record_batch(
            [
                pa.array(grams[at].view(np.int64)),
                pa.array(context.view(np.int64)),
                rows.column("doc_id").take(pa.array(owner)),
                rows.column("text_key").take(pa.array(owner)),
                pa.array(begin - offsets[owner]),
                pa.array((at - begin).astype(np.int32)),
                pa.array((end - begin).astype(np.int32)),
            ],
            ["anchor", "context", "doc_id", "text_key", "begin", "before", "size"],
        )


def _contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_slices(batches):
        spots = rows.column("spots")
        owner = np.repeat(np.arange(len(spots)), spots.value_lengths().to_numpy())
        anchor, begin, before, size = spots.flatten().flatten()
        starts = begin.to_numpy() + offsets[owner]
        pieces = [data[a : a + n].tobytes() for a, n in zip(starts, size.to_numpy(), strict=True)]
        of = pa.array(owner)
        yield pa.record_batch(
            [anchor, rows.column("doc_id").take(of), rows.column("text_key").take(of), begin, before, size,
             pa.array(pieces, pa.binary())],
            ["anchor", "doc_id", "text_key", "begin", "before", "size", "bytes"],
        )


def _cores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What all strings of a block have in common, for every block of the contexts.

    Blocks are numbered by the distance of their strings' starts from the anchor.
    """
    for context, at, before, size, sums, down in _placed(batches):
        first = (before - size + LENGTH) // BLOCK
        of, block = _counting(before // BLOCK - first + 1)
        block += first[of]
        yield _hashed(sums, down, at[of] - block * BLOCK, LENGTH - BLOCK + 1, block, context[of], block)


def _strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of LENGTH bytes in the contexts, but for blocks whose core is the only one of its kind."""
    for context, at, before, size, sums, down, lone in _placed(batches):
        of, nth = _counting(size - LENGTH + 1)
        listed = lone[of] >> ((before[of] - nth) // BLOCK) & 1 == 0
        of, nth = of[listed], nth[listed]
        distance = before[of] - nth
        yield _hashed(sums, down, at[of] - distance, LENGTH, distance, context[of], nth)


def _placed(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """context, place of the anchor, before, size, sums, down and any notes, for up to SPREAD contexts."""
    for rows, offsets, sums, down in _summed(batches):
        spots = rows.column("spots")
        owner = np.repeat(np.arange(len(spots)), spots.value_lengths().to_numpy())
        context, *notes, begin, before, size = (c.to_numpy().astype(np.int64) for c in spots.flatten().flatten())
        at = begin + before + offsets[owner]
        for low in range(0, len(at), SPREAD):
            part = slice(low, low + SPREAD)
            yield context[part], at[part], before[part], size[part], sums, down, *(n[part] for n in notes)


def _counting(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """0 to count - 1 for every count, and before it which count that is."""
    of = np.repeat(np.arange(len(counts)), counts)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)


def _hashed(
    sums: np.ndarray, down: np.ndarray, start: np.ndarray, length: int, distance: np.ndarray, context: np.ndarray, number: np.ndarray
) -> pa.RecordBatch:
    """Rows of STRINGS.  An anchor may stand twice in a string; by its distance, each string counts once per anchor."""
    with np.errstate(over="ignore"):
        string = mixed((sums[start + length] - sums[start]) * down[start] + mixed(distance.astype(np.uint64)))
    return pa.record_batch(
        [pa.array(string.view(np.int64)), pa.array(context), pa.array(number.astype(np.int32))], ["string", "context", "number"]
    )


def _repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of strings that different contexts of one anchor share."""
    for block in _whole_groups(batches, "anchor", COLLECTION):
        before, size = block.column("before").to_numpy(), block.column("size").to_numpy()
        first, last = shared_strings(block.column("bytes"), REACH - 1 - before, size)
        hit = np.flatnonzero(last >= 0)
        offset = block.column("begin").to_numpy()[hit] - (REACH - 1 - before[hit])
        of = pa.array(hit)
        yield pa.record_batch(
            [block.column("doc_id").take(of), block.column("text_key").take(of),
             pa.array(offset + first[hit]), pa.array(offset + last[hit] + LENGTH)],
            ["doc_id", "text_key", "begin", "end"],
        )


def _whole_groups(batches: Iterable[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.RecordBatch]:
    """Sorted rows in blocks of about ``rows`` that never part equal keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while batch.num_rows:
            have = sum(map(len, held))
            keys = batch.column(key).to_numpy()
            # The first change of key at or after the wanted size ends the block.
            start = max(rows - have, 0)
            previous = held[-1].column(key)[-1].as_py() if held else None
            changes = np.flatnonzero(np.concatenate([[previous is not None and keys[0] != previous], keys[1:] != keys[:-1]]))
            changes = changes[changes >= start]
            if not len(changes):
                held.append(batch)
                break
            held.append(batch.slice(0, changes[0]))
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, batch = [], batch.slice(changes[0])
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def shared_strings(texts: pa.Array, shift: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last column at which each text starts a string of LENGTH bytes found in another, or -1.

    Text i begins in column ``shift[i]``.  Columns are inserted from the right.
    ``order`` sorts the suffixes that start in the current column, and
    ``common`` holds how many bytes each shares with the one before it.
    """
    count = len(texts)
    symbols = np.full((WIDTH, count), END, np.uint16)
    for i, text in enumerate(texts):
        symbols[shift[i] : shift[i] + size[i], i] = np.frombuffer(text.as_buffer(), np.uint8)
    order, common = np.arange(count), np.zeros(count, np.int16)
    first, last = np.full(count, -1), np.full(count, -1)
    for column in range(WIDTH - 1, -1, -1):
        front = symbols[column, order]
        moved = np.argsort(front, kind="stable")
        front = front[moved]
        common = _least_between(common, moved) + np.int16(1)
        common[1:][(front[1:] != front[:-1]) | (front[1:] == END)] = 0
        common[:1] = 0
        order = order[moved]
        if column < REACH:
            found = common >= LENGTH
            found[:-1] |= found[1:].copy()
            found = order[found]
            first[found] = column
            last[found] = np.maximum(last[found], column)
    return first, last


def _least_between(common: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """For neighbours in the new order, the least common prefix between their old places."""
    low, high = np.roll(moved, 1) + 1, moved + 1
    width = np.maximum(high - low, 1)
    level = np.frexp(width)[1] - 1
    low = np.minimum(low, len(common) - 1)
    tables, out = common, np.empty_like(common)
    for k in range(int(level.max()) + 1):
        at = np.flatnonzero(level == k)
        if len(at):
            out[at] = np.minimum(tables[np.minimum(low[at], len(tables) - 1)], tables[np.maximum(high[at] - (1 << k), 0)])
        tables = np.minimum(tables[: -(1 << k)], tables[1 << k :]) if len(tables) > 1 << k else tables
    return out


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_slices(batches):
        out = []
        for begin, end, spans in zip(offsets[:-1], offsets[1:], rows.column("spans"), strict=True):
            text = data[begin:end]
            edges = np.zeros(len(text) + 1, np.int64)
            if spans.is_valid:
                starts, ends = spans.values.flatten()
                np.add.at(edges, starts.to_numpy(), 1)
                np.add.at(edges, ends.to_numpy(), -1)
            gone = np.cumsum(edges)[:-1] > 0
            kept = text[~gone].tobytes()
            runs = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
            out.append((len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*out, strict=True))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.record_batch(
            [rows.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )
