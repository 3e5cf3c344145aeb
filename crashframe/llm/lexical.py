"""Exact ranked full-text search for many queries at once.

A document scores high when it holds a query's rare terms often for its length.
The score is a sum of impacts, one per term and document, so the best
documents are found without scoring all of them:

1. One pass over the texts stores, per document, how often it holds each term
   of the queries.  Document frequencies come from these vectors.
2. Every task turns its vectors into impact lists, one per term, which begin with
   the documents that gain most from it.
3. The Best Position Algorithm reads a query's lists from the top.  A document
   met in one list is looked up in all others at once, and its places there count as
   seen.  The impacts at the first unseen places bound the score of every
   document not met so far.  As lookups fill gaps further down, this bound falls
   faster than one by the last places read.  Reading stops when the bound is
   strictly below the k-th best score, so that ties are kept.
4. The best documents of all tasks are merged.

Queries are handed to all tasks in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from crashframe.llm.textbytes import found_words, ranges, text_slices
from crashframe.session import stored

#: Bytes that part terms: all of ASCII except letters and digits.
BETWEEN_TERMS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Bytes of query texts that are searched for in one pass over the documents.
BLOCK_BYTES = 16 << 20
#: Documents and their terms that one set of impact lists covers.
LIST_ROWS = 1 << 16
LIST_TERMS = 1 << 22
#: Places read from each list at first; the number doubles from round to round.
FIRST_PLACES = 16

VECTOR = "doc_id long, n_terms long, terms binary, times binary"


def ranked_documents(
    docs: DataFrame, queries: DataFrame, most: int = 10, doc_id: str = "doc_id", text: str = "text",
    query_id: str = "item_id", query_text: str = "text",
) -> DataFrame:
    """The ``most`` best documents of each query: item_id, rank, doc_id, score.

    Every row of ``docs`` is a document, also a repeated one; every different row of ``queries`` is
    a query.  Ranks count from 1; equal scores rank by document id, NULL first.
    Documents without a term of the query don't appear, and a NULL or empty text has no
    terms.  Other columns are ignored.  A block of queries passes the driver;
    a table of more than BLOCK_BYTES is dealt out in blocks.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    asked = queries.select(F.col(query_id).cast("long").alias("item_id"), F.col(query_text).alias("text")).distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_best_of_block(texts, asked.where(block == b).collect(), most) for b in range(blocks)]
    return reduce(DataFrame.union, found)


def _best_of_block(texts: DataFrame, queries: list[Row], most: int) -> DataFrame:
    context = texts.sparkSession.sparkContext
    raw = [(q.text or "").encode() for q in queries]
    offsets = np.cumsum([0, *map(len, raw)])
    hashes, starts, _ = found_words(np.frombuffer(b"".join(raw), np.uint8), offsets, BETWEEN_TERMS)
    known, terms = np.unique(hashes, return_inverse=True)
    wanted = [np.unique(part, return_counts=True) for part in np.split(terms, np.searchsorted(starts, offsets[1:-1]))]
    sent = context.broadcast(known)

    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _vectors(batches, sent.value)

    held = stored(texts.mapInArrow(vectors, VECTOR), "term-vectors")
    n_docs, n_terms = held.where("n_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # One row per term of the queries, whose number is bounded by their bytes.
    frequencies = held.mapInArrow(_term_frequencies, "term int, docs long").groupBy("term").agg(F.sum("docs")).collect()
    weights = np.zeros(len(known), np.int64)
    for term, frequency in frequencies:
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency + 1)))
    task = context.broadcast(([q.item_id for q in queries], wanted, weights, n_docs, n_terms))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _best_of_task(batches, *task.value, most)

    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    best = held.mapInArrow(search, "query int, item_id long, doc_id long, score long")
    return (
        best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        .select("item_id", "rank", "doc_id", "score")
    )


# --- work on Arrow batches -------------------------------------------------


def _vectors(batches: Iterable[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often each document holds each term of ``known``, and its number of terms of any kind."""
    for rows, data, offsets in text_slices(batches):
        hashes, starts, _ = found_words(data, offsets, BETWEEN_TERMS)
        first = np.searchsorted(starts, offsets)
        place = np.searchsorted(known, hashes)
        place[place == len(known)] = 0
        hits = np.flatnonzero(known[place] == hashes) if len(known) else place[:0]
        row = np.searchsorted(first, hits, "right") - 1
        pairs, times = np.unique(row * max(1, len(known)) + place[hits], return_counts=True)
        row, term = np.divmod(pairs, max(1, len(known)))
        ends = 4 * np.searchsorted(row, np.arange(len(offsets)))
        yield pa.record_batch(
            [rows.column("doc_id"), pa.array(np.diff(first)), *(_binary(v, ends) for v in (term, times))],
            ["doc_id", "n_terms", "terms", "times"],
        )


def _binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """32-bit numbers as one binary value per row."""
    return pa.Array.from_buffers(
        pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values.astype(np.int32))]
    )


def _numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All 32-bit numbers of a binary column, and how many each row has."""
    values = np.frombuffer(b"".join(column.to_pylist()), np.int32)
    return values, pa.compute.binary_length(column).to_numpy() // 4


def _term_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, docs = np.unique(_numbers(batch.column("terms"))[0], return_counts=True)
        yield pa.record_batch([pa.array(terms), pa.array(docs)], ["term", "docs"])


def _best_of_task(
    batches: Iterable[pa.RecordBatch], items: list[int | None], wanted: list[tuple[np.ndarray, np.ndarray]],
    weights: np.ndarray, n_docs: int, n_terms: int, most: int,
) -> Iterator[pa.RecordBatch]:
    """The best documents of this task for each query, kept from one set of lists to the next."""
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(wanted)
    no_id = np.iinfo(np.int64).min  # ranks first, as NULL does
    for block in _blocks(batches):
        terms, held = _numbers(block.column("terms"))
        times = _numbers(block.column("times"))[0].astype(np.int64)
        # In Python numbers, as the product may pass 64 bits in a very large corpus.
        length = 25 + (75 * block.column("n_terms").to_numpy().astype(object) * n_docs) // max(1, n_terms)
        length = np.repeat(length.astype(np.int64), held)
        impacts = weights[terms] * (10**9 * times // (1000 * times + 8 * length))
        lists = ImpactLists(held, terms, impacts, len(weights))
        ids = block.column("doc_id").fill_null(no_id).to_numpy()
        for number, (query, repeats) in enumerate(wanted):
            best[number] = lists.search(query, repeats, ids, best[number], most)
    number = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
    ids, scores = (np.concatenate([b[k] for b in best] or [np.zeros(0, np.int64)]) for k in (0, 1))
    yield pa.record_batch(
        [
            pa.array(number, pa.int32()), pa.array([items[n] for n in number], pa.int64()),
            pa.array(ids, mask=ids == no_id), pa.array(scores),
        ],
        ["query", "item_id", "doc_id", "score"],
    )


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive documents with at least one term of the queries, of bounded number and terms."""
    held: list[pa.RecordBatch] = []
    rows = size = 0
    for batch in batches:
        batch = batch.filter(pa.compute.greater(pa.compute.binary_length(batch.column("terms")), 0))
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
            size += batch.column("terms").nbytes // 4
        if rows >= LIST_ROWS or size >= LIST_TERMS:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, rows, size = [], 0, 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


class ImpactLists:
    """One list per term, by falling impact, and direct access from a document to its place in each list."""

    def __init__(self, held: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int) -> None:
        """``held`` terms of each document, one document after another, with their ``impacts``."""
        self.docs = np.concatenate([[0], np.cumsum(held)])
        self.terms, self.impacts = terms, impacts
        order = np.lexsort((-impacts, terms))
        self.places = np.empty_like(order)
        self.places[order] = np.arange(len(order))
        self.doc_at = np.repeat(np.arange(len(held)), held)[order]
        self.impact_at = impacts[order]
        self.lists = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.repeats = np.zeros(n_terms, np.int64)

    def search(
        self, terms: np.ndarray, repeats: np.ndarray, ids: np.ndarray, best: tuple[np.ndarray, np.ndarray], most: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``most`` best documents among these and the ``best`` so far, best first."""
        filled = self.lists[terms] < self.lists[terms + 1]
        terms, repeats = terms[filled], repeats[filled]
        unseen, ends = self.lists[terms].copy(), self.lists[terms + 1]
        read = unseen.copy()
        self.repeats[terms] = repeats
        met, seen = np.zeros(len(ids), bool), np.zeros(len(self.terms), bool)
        places = FIRST_PLACES
        while (unseen < ends).any():
            upto = np.minimum(read + places, ends)
            docs = np.unique(self.doc_at[ranges(np.minimum(np.maximum(read, unseen), upto), upto)])
            read, places = upto, 2 * places
            docs = docs[~met[docs]]
            if len(docs):
                met[docs] = True
                held = ranges(self.docs[docs], self.docs[docs + 1])
                counted = self.repeats[self.terms[held]]
                seen[self.places[held[counted > 0]]] = True
                widths = self.docs[docs + 1] - self.docs[docs]
                scores = np.add.reduceat(counted * self.impacts[held], np.cumsum(widths) - widths)
                best = _merged(best, ids[docs], scores, most)
            for n, (place, end) in enumerate(zip(unseen, ends, strict=True)):
                if place < end and seen[place]:
                    gap = int(np.argmin(seen[place:end]))
                    unseen[n] = place + gap if gap else end
            left = unseen < ends
            bound = (repeats[left] * self.impact_at[unseen[left]]).sum()
            if not bound or (len(best[1]) == most and bound < best[1][-1]):
                break
        self.repeats[terms] = 0
        return best


def _merged(
    best: tuple[np.ndarray, np.ndarray], ids: np.ndarray, scores: np.ndarray, most: int
) -> tuple[np.ndarray, np.ndarray]:
    least = max(1, best[1][-1] if len(best[1]) == most else 1)
    good = scores >= least
    ids, scores = np.concatenate([best[0], ids[good]]), np.concatenate([best[1], scores[good]])
    order = np.lexsort((ids, -scores))[:most]
    return ids[order], scores[order]
