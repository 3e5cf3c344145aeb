"""Phrases whose words belong together, such as names and set expressions.

A phrase is judged by how much more often its words meet than their own counts
suggest.  That needs the count of every frequent phrase, which comes from sorting
suffixes, the word sequences that begin at each place of the texts:

1. Words are counted over the whole corpus.  Two bitmaps of fixed size mark the
   frequent and the very frequent ones for all tasks.  A mark may be set
   wrongly, which costs work but changes no count.
2. Every task cuts suffixes short at the longest phrase asked for and at the first
   rare word, since no frequent phrase holds one, and merges equal ones.
3. Suffixes are routed by their leading word, so that one task has all that
   begin with it.  Those of a very frequent word are dealt out by all their words.
4. A multikey three-way quicksort parts pointers to suffixes by their first word,
   those with equal ones by the second, and so on.  A part of equal beginnings is a
   phrase and its size the count; parts that are too small are abandoned unsorted.
5. Joins of the frequent phrases find the counts of their parts.

Languages are counted apart.  Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashframe.llm.similarity import runs
from crashframe.llm.textbytes import found_words, mixed, ranges, text_slices
from crashframe.session import stored

#: Bytes that part words, and those that also end a piece of text that phrases don't cross.
BETWEEN_WORDS = np.isin(np.arange(256), [*b" \t.,;:!?", *range(10, 14)])
ENDING = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
#: Bits of each bitmap of words.
MARKS = 1 << 24
#: Words merged at a time, suffixes on one route, and places of a word from which its suffixes are dealt out.
BLOCK_WORDS = 1 << 21
ROUTE_WORDS = 1 << 20
HOT_WORDS = 1 << 20
#: Parts of at most this many pointers are sorted at once.
SMALL = 1 << 12


def collocations(
    docs: DataFrame, longest: int = 3, least: int = 10, inside_percent: int = 50, most: int = 2000,
    text: str = "text", lang: str = "lang",
) -> DataFrame:
    """The ``most`` best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` is the count of a phrase of 2 to ``longest`` words that occurs at least ``least``
    times; ``l`` and ``r`` are the counts of its two parts, cut where
    floor(1000000 * a * a / (l * r)), the score, is lowest, the shorter first part
    winning ties; ``n`` counts the language's words.  A phrase is dropped if a longer one
    around it has at least ``inside_percent`` of its count.  Ties rank by count, then by
    the phrase's bytes.  A-Z count as a-z.  NULL text is empty, NULL language
    'und'.  Repeated rows count each time; other columns are ignored.
    """
    language = F.coalesce(lang, F.lit("und"))
    texts = docs.select(language.alias("lang"), F.xxhash64(language).alias("seed"), F.col(text).alias("text"))
    words = stored(
        texts.mapInArrow(_word_counts, "lang string, word string, key long, times long")
        .groupBy("key").agg(F.first("lang").alias("lang"), F.first("word").alias("word"), F.sum("times").alias("times")),
        "word-counts",
    )
    totals = words.groupBy("lang").agg(F.sum("times").alias("n"))
    frequent = words.where(F.col("times") >= least)
    n_words = words.agg(F.sum("times")).first()[0] or 0
    routes = 1 + n_words // ROUTE_WORDS
    hot = min(HOT_WORDS, 1 + n_words // 1024)
    marks = docs.sparkSession.sparkContext.broadcast((_marked(frequent), _marked(words.where(F.col("times") > hot))))

    def suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _suffixes(batches, *marks.value, longest, routes)

    def phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _phrases(batches, marks.value[1], longest, least)

    # Suffixes of a very frequent word are counted in several tasks, so the counts of shorter phrases are summed up.
    found = stored(
        texts.mapInArrow(suffixes, "route long, suffixes binary, times binary")
        .repartition("route").sortWithinPartitions("route")
        .mapInArrow(phrases, "words array<long>, a long")
        .groupBy("words").agg(F.sum("a").alias("a")).where(F.col("a") >= least),
        "phrase-counts",
    )
    inner = (
        found.where(F.size("words") > 2)
        .select("a", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size"))
        .select("a", F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1), lambda k: F.slice("words", k, F.col("size")))).alias("words"))
        .groupBy("words").agg(F.max("a").alias("around"))
    )
    wanted = found.join(inner, "words", "left").where(
        F.col("around").isNull() | (100 * F.col("around") < inside_percent * F.col("a"))
    )
    counts = found.union(frequent.select(F.array("key"), "times"))
    cut = (
        wanted.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
        .withColumn("left", F.slice("words", 1, F.col("k")))
        .withColumn("right", F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")))
    )
    scored = (
        cut.join(counts.toDF("left", "l"), "left").join(counts.toDF("right", "r"), "right")
        # Products of counts may pass 64 bits.
        .withColumn("score", F.expr("(1000000BD * a * a) div (CAST(l AS DECIMAL(19, 0)) * r)"))
        .groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    return _named(scored.select("words", "a", "cut.l", "cut.r", "cut.score"), frequent.select("key", "lang", "word"), totals, most)


def _named(scored: DataFrame, words: DataFrame, totals: DataFrame, most: int) -> DataFrame:
    """The best phrases of each language with their words; only those that may be among them are spelled out."""
    first = words.select(F.col("key").alias("first"), "lang")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    near = (
        scored.withColumn("first", F.col("words")[0]).join(first, "first")
        .withColumn("place", F.rank().over(order)).where(F.col("place") <= most)
        .select("lang", "words", "a", "l", "r", "score")
    )
    spelled = (
        near.select("words", F.posexplode("words").alias("at", "key")).join(words.select("key", "word"), "key")
        .groupBy("words").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
        .select("words", F.array_join("spelled.word", " ").alias("phrase"))
    )
    order = order.orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        near.join(spelled, "words").withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
        .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def _marked(words: DataFrame) -> np.ndarray:
    """Whether a word's hash has each of MARKS possible remainders."""
    slot = F.pmod("key", F.lit(MARKS))
    bits = (
        words.groupBy((slot / 64).cast("int").alias("place"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, CAST(pmod(key, {MARKS}) % 64 AS INT))")).alias("bits")).toArrow()
    )
    marks = np.zeros(MARKS // 64, np.int64)
    marks[bits.column("place").to_numpy()] = bits.column("bits").to_numpy()
    return marks


# --- work on Arrow batches -------------------------------------------------


def _is_marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys.view(np.int64) % (64 * len(marks))
    return (marks[slot // 64] >> (slot % 64)) & 1 == 1


def _keys(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Key of each word in its language, and its row, start and end."""
    hashes, starts, ends = found_words(data, offsets, BETWEEN_WORDS)
    row = np.searchsorted(offsets, starts, "right") - 1
    seeds = mixed(rows.column("seed").to_numpy().view(np.uint64))
    return mixed(hashes ^ seeds[row]), row, starts, ends


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_slices(batches):
        keys, row, starts, ends = _keys(rows, data, offsets)
        keys, first, times = np.unique(keys, return_index=True, return_counts=True)
        spelling = data[ranges(starts[first], ends[first])]
        spelling = np.where((spelling >= 65) & (spelling <= 90), spelling + 32, spelling).astype(np.uint8)
        places = np.concatenate([[0], np.cumsum(ends[first] - starts[first])]).astype(np.int32)
        words = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(places), pa.py_buffer(spelling)])
        yield pa.record_batch(
            [rows.column("lang").take(pa.array(row[first])), words, pa.array(keys.view(np.int64)), pa.array(times)],
            ["lang", "word", "key", "times"],
        )


def _suffixes(
    batches: Iterable[pa.RecordBatch], frequent: np.ndarray, hot: np.ndarray, longest: int, routes: int
) -> Iterator[pa.RecordBatch]:
    """Different suffixes of at least two frequent words with their counts, one row per route and block of texts."""
    held, size = [], 0
    for rows, data, offsets in text_slices(batches):
        keys, row, starts, _ = _keys(rows, data, offsets)
        piece = np.cumsum(ENDING[data])[starts] + row
        keys[~_is_marked(frequent, keys)] = 0
        suffixes = np.zeros((len(keys), longest), np.uint64)
        suffixes[:, 0] = keys
        for k in range(1, longest):
            # A suffix ends with its piece of text, or before a rare word.
            goes_on = (piece[k:] == piece[:-k]) & (suffixes[: len(keys) - k, k - 1] != 0)
            suffixes[: len(keys) - k, k] = np.where(goes_on, keys[k:], 0)
        held.append(suffixes[suffixes[:, 1] != 0] if longest > 1 else suffixes[:0])
        size += len(held[-1])
        if size >= BLOCK_WORDS:
            yield _routed(np.concatenate(held), hot, routes)
            held, size = [], 0
    if size:
        yield _routed(np.concatenate(held), hot, routes)


def _whole(suffixes: np.ndarray) -> np.ndarray:
    """A hash of all words of each suffix."""
    value = suffixes[:, 0]
    for k in range(1, suffixes.shape[1]):
        value = mixed(value) ^ suffixes[:, k]
    return mixed(value)


def _routed(suffixes: np.ndarray, hot: np.ndarray, routes: int) -> pa.RecordBatch:
    whole, first, times = np.unique(_whole(suffixes), return_index=True, return_counts=True)
    suffixes = suffixes[first]
    route = np.where(_is_marked(hot, suffixes[:, 0]), whole, mixed(suffixes[:, 0])) % np.uint64(routes)
    order = np.argsort(route, kind="stable")
    used, starts = np.unique(route[order], return_index=True)
    ends = [*starts[1:], len(order)]
    suffixes, times = suffixes[order], times[order].astype(np.int64)
    return pa.record_batch(
        [
            pa.array(used.view(np.int64)),
            pa.array([suffixes[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
            pa.array([times[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
        ],
        ["route", "suffixes", "times"],
    )


def _phrases(batches: Iterable[pa.RecordBatch], hot: np.ndarray, longest: int, least: int) -> Iterator[pa.RecordBatch]:
    for block in runs(batches, ["route"]):
        suffixes = np.frombuffer(b"".join(block.column("suffixes").to_pylist()), np.uint64).reshape(-1, longest)
        times = np.frombuffer(b"".join(block.column("times").to_pylist()), np.int64)
        dealt = _is_marked(hot, suffixes[:, 0])
        # Of a word whose suffixes are dealt out, only equal ones of full length are surely all here.
        for pointers, enough in ((np.flatnonzero(~dealt), least), (np.flatnonzero(dealt), 1)):
            for one, depth, count in equal_beginnings(suffixes, times, pointers, enough):
                good = (count >= least) | (depth < longest)
                one, depth, count = one[good], depth[good], count[good]
                words = suffixes[one].view(np.int64)[np.arange(longest) < depth[:, None]]
                ends = np.concatenate([[0], np.cumsum(depth)]).astype(np.int32)
                yield pa.record_batch([pa.ListArray.from_arrays(pa.array(ends), pa.array(words)), pa.array(count)], ["words", "a"])


def equal_beginnings(
    suffixes: np.ndarray, times: np.ndarray, pointers: np.ndarray, least: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """A pointer, the number of words and the count of every beginning of two or more words that occurs ``least`` times.

    Multikey three-way quicksort: ``pointers`` to rows of ``suffixes`` are parted by one word at a
    time, and only those equal in it go on to the next.  0 ends a suffix.
    """
    parts = [(pointers, 0)]
    while parts:
        pointers, depth = parts.pop()
        if times[pointers].sum() < least:
            continue
        if len(pointers) <= SMALL:
            yield _sorted_at_once(suffixes, times, pointers, depth, least)
            continue
        column = suffixes[pointers, depth]
        sample = np.sort(column[:: 1 + len(column) // 64])
        pivot = sample[len(sample) // 2]
        parts += [(pointers[column < pivot], depth), (pointers[column > pivot], depth)]
        equal = pointers[column == pivot]
        count = times[equal].sum()
        if pivot and count >= least:
            if depth:
                yield equal[:1], np.array([depth + 1]), np.array([count])
            if depth + 1 < suffixes.shape[1]:
                parts.append((equal, depth + 1))


def _sorted_at_once(
    suffixes: np.ndarray, times: np.ndarray, pointers: np.ndarray, depth: int, least: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Frequent beginnings longer than ``depth`` words among suffixes that agree in these."""
    rows = suffixes[pointers]
    order = np.lexsort(rows.T[depth:][::-1])
    rows, pointers = rows[order], pointers[order]
    new = np.zeros(len(rows), bool)
    new[:1] = True
    ones, depths, counts = [], [], []
    for k in range(depth, rows.shape[1]):
        new[1:] |= rows[1:, k] != rows[:-1, k]
        starts = np.flatnonzero(new)
        count = np.add.reduceat(times[pointers], starts)
        good = (count >= least) & (rows[starts, k] != 0) & (k > 0)
        ones.append(pointers[starts[good]])
        counts.append(count[good])
        depths.append(np.full(len(counts[-1]), k + 1))
    return np.concatenate(ones), np.concatenate(depths), np.concatenate(counts)
