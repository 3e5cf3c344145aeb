"""Sampling a corpus so that sources, languages and topics get their target shares of tokens.

Tokens are summed per cell, a combination of source, language and topic.
Iterative proportional fitting rakes the cells to each target in turn until all
hold.  The ratio of fitted to present tokens is a cell's weight, and documents
are drawn with probabilities in proportion to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashframe.llm.textbytes import text_slices, word_hashes
from crashframe.session import stored

#: Share of the corpus' tokens to keep.
KEEP = 0.5
#: Targets are present shares to this power, evened out between 1 (as they are) and 0 (equal).
TEMPER = 0.7
TOPICS = 8
FEATURES = 1024
#: Length of a vector of word usage in whole numbers.
UNIT = 65535
#: Most rounds of moving the topics' centres, and the gain in likeness to them below which they stay.
ROUNDS = 20
SETTLED = 1e-4
#: Cells of source, language and topic whose weights are sent to every task; beyond that they are joined.
BROADCAST_CELLS = 200_000


def mixed_corpus(
    docs: DataFrame, keep: float = KEEP, temper: float = TEMPER, targets: dict[str, dict[str, float]] | None = None,
    doc_id: str = "doc_id", text: str = "text", source: str = "source", lang: str = "lang", whole: bool = False,
) -> DataFrame:
    """doc_id, source, lang, topic, n_tokens, weight, probability, sampled for every row of ``docs``.

    With ``whole``, a struct ``document`` with all columns of the row comes last, so that sampled
    documents needn't be looked up again.

    ``targets`` may give shares per value of source, lang or topic; a dimension
    without targets gets tempered shares.  Tokens are words.  NULL is a source or
    language of its own.  A document without words has weight 0 and isn't
    sampled.  The draw hashes id and text, so it repeats, and repeated rows are
    drawn together.  Other columns are ignored.
    """
    dimensions = ["source", "lang", "topic"]
    named = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(source).alias("source"), F.col(lang).alias("lang"),
        (F.pmod(F.xxhash64(doc_id, text), F.lit(1 << 40)) / (1 << 40)).alias("draw"),
        F.struct(*[c for c in docs.columns if c != text]).alias("others"),
    )
    rows = named.withColumn("words", _word_use(topic_centres(named))("text")).select("*", "words.topic", "words.n_tokens")
    cells = rows.groupBy(*dimensions).agg(F.sum("n_tokens").alias("tokens")).toPandas()
    weights = cell_probabilities(cells, dimensions, keep, temper, targets or {})
    table = docs.sparkSession.createDataFrame(
        weights, "source string, lang string, topic string, weight double, probability double"
    ).toDF("_source", "_lang", "_topic", "weight", "probability")
    same = [F.col(d).eqNullSafe(F.col(f"_{d}")) for d in dimensions]
    if len(weights) <= BROADCAST_CELLS:
        table = F.broadcast(table)
    document = F.struct(*[F.col("text").alias(c) if c == text else F.col("others")[c].alias(c) for c in docs.columns])
    return rows.join(table, same, "left").select(
        "doc_id", *dimensions, "n_tokens", "weight", "probability",
        ((F.col("draw") < F.col("probability")) & (F.col("n_tokens") > 0)).alias("sampled"),
        *[document.alias("document")] * whole,
    )


def _word_use(centres: np.ndarray) -> Callable[[str], Column]:
    """Topic and number of words of a text.  Only the text goes to Python, and it doesn't come back."""

    @F.arrow_udf("topic string, n_tokens long")
    def measure(texts: pa.Array) -> pa.Array:
        topics, tokens = [np.zeros(0, int)], [np.zeros(0, int)]
        for _, counts, words in _word_counts([pa.record_batch([texts], ["text"])]):
            topics.append((counts @ centres.T).argmax(1))
            tokens.append(words)
        names = pa.array([f"topic{t}" for t in np.concatenate(topics)], pa.string())
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate(tokens), pa.int64())], ["topic", "n_tokens"])

    # A deterministic function would run once per use of its result.
    return measure.asNondeterministic()


def cell_probabilities(
    cells: pd.DataFrame, dimensions: list[str], keep: float, temper: float, targets: dict[str, dict[str, float]]
) -> list[tuple]:
    """Each cell's labels, weight and probability of being drawn."""
    present = cells["tokens"].to_numpy(float)
    total = present.sum()
    if not total:
        return [(*labels, 0.0, 0.0) for labels in cells[dimensions].itertuples(index=False)]
    margins = []
    for dimension in dimensions:
        codes, values = pd.factorize(cells[dimension], use_na_sentinel=False)
        shares = np.bincount(codes, present, len(values)) / total
        wanted = shares**temper if dimension not in targets else np.array([targets[dimension].get(v, 0.0) for v in values])
        wanted = np.where(shares > 0, wanted, 0)
        margins.append((codes, total * wanted / wanted.sum()))
    weight = raked(present, margins) / np.maximum(present, 1)
    probability = calibrated(weight, present, keep * total)
    labels = cells[dimensions].astype(object).where(cells[dimensions].notna(), None)
    return [(*row, float(w), float(p)) for row, w, p in zip(labels.itertuples(index=False), weight, probability, strict=True)]


def raked(tokens: np.ndarray, margins: list[tuple[np.ndarray, np.ndarray]], sweeps: int = 1000) -> np.ndarray:
    """Iterative proportional fitting: cell totals whose sums per margin meet the wanted ones."""
    fitted = tokens.astype(float)
    for _ in range(sweeps):
        before = fitted
        for codes, wanted in margins:
            sums = np.bincount(codes, fitted, len(wanted))
            fitted = fitted * np.divide(wanted, sums, out=np.zeros_like(wanted), where=sums > 0)[codes]
        if np.allclose(fitted, before, rtol=1e-9, atol=0):
            break
    return fitted


def calibrated(weight: np.ndarray, tokens: np.ndarray, wanted: float) -> np.ndarray:
    """Probabilities in proportion to weights, at most 1, that keep ``wanted`` tokens on average."""
    sure = np.zeros(len(weight), bool)
    while True:
        rest = (weight * tokens)[~sure].sum()
        scale = max(0.0, wanted - tokens[sure].sum()) / rest if rest else 0.0
        more = ~sure & (weight * scale > 1)
        if not more.any():
            return np.where(sure, 1.0, np.minimum(1.0, weight * scale))
        sure |= more


def topic_centres(texts: DataFrame, topics: int = TOPICS) -> np.ndarray:
    """Centres of the word usage of all texts, found by k-means.

    Each different word usage counts once.  Usage and centres are whole numbers here, so that
    sums are the same in whatever order rows come.
    """
    uses = texts.select("text").mapInArrow(_packed_uses, "use binary").distinct()
    uses = stored(uses.withColumn("draw", (F.pmod(F.xxhash64("use"), F.lit(1 << 40)) + 0.5) / (1 << 40)), "word-use")
    centres = np.zeros((0, FEATURES))
    while len(centres) < topics:
        best = uses.mapInArrow(_next_centre(centres), "place double, use binary").agg(F.min(F.struct("place", "use")).alias("best")).first().best
        if best is None:
            break
        centres = np.vstack([centres, _unpacked(pa.array([best.use], pa.binary()))])
    if not len(centres):
        return np.zeros((1, FEATURES), np.float32)
    fit = 0.0
    for _ in range(ROUNDS):
        totals = uses.mapInArrow(_summed(centres), "feature int, total long").groupBy("feature").agg(F.sum("total").alias("total")).toPandas()
        sums = np.zeros(centres.size)
        sums[totals.feature] = totals.total
        sums = sums.reshape(centres.shape)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, np.rint(sums / np.maximum(lengths, 1) * UNIT), centres)
        # The sums' lengths add up to the likeness of all texts to their centres, which only grows.
        before, fit = fit, lengths.sum()
        if fit <= before * (1 + SETTLED):
            break
    return (centres / UNIT).astype(np.float32)


def _packed_uses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word usage of texts with words: each feature that occurs and its part of the unit vector, 16 bits each."""
    for _, counts, words in _word_counts(batches):
        whole = np.rint(counts[words > 0] * UNIT).astype(np.uint32)
        rows, features = np.nonzero(whole)
        ends = np.searchsorted(rows, np.arange(len(whole) + 1)).astype(np.int32) * 4
        entries = (features.astype(np.uint32) << 16) | whole[rows, features]
        buffers = [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(entries.tobytes())]
        yield pa.record_batch([pa.Array.from_buffers(pa.binary(), len(whole), buffers)], ["use"])


def _unpacked(uses: pa.Array) -> np.ndarray:
    """A row of FEATURES whole numbers for each word usage."""
    _, ends, data = uses.buffers()
    ends = np.frombuffer(ends, np.int32)[uses.offset : uses.offset + len(uses) + 1] // 4
    entries = np.frombuffer(data, np.uint32)[ends[0] : ends[-1]]
    whole = np.zeros(len(uses) * FEATURES)
    whole[np.repeat(np.arange(len(uses)) * FEATURES, np.diff(ends)) + (entries >> 16)] = entries & 0xFFFF
    return whole.reshape(-1, FEATURES)


def _slices(batches: Iterable[pa.RecordBatch], rows: int = 128) -> Iterator[pa.RecordBatch]:
    """Few rows at a time, whose unpacked form stays in the processor's cache."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def _next_centre(centres: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The next centre of each slice: drawn with odds that grow with the squared distance from those there are."""

    def drawn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            near = (_unpacked(batch["use"]) @ centres.T).max(1, initial=0) / UNIT**2
            # Lengths are rounded, so a centre's distance from itself is only about 0.
            far = np.where(near < 1 - 1e-4, 1 - near, 0)
            places = np.divide(-np.log(batch["draw"].to_numpy()), far, out=np.full(len(far), np.inf), where=far > 0)
            best = int(places.argmin())
            if far[best] > 0:
                yield pa.record_batch([pa.array(places[best : best + 1]), batch["use"].slice(best, 1)], ["place", "use"])

    return drawn


def _summed(centres: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums of word usage by nearest centre: one row for each feature of each centre."""

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(centres.shape)
        for batch in _slices(batches):
            whole = _unpacked(batch["use"])
            nearest = (whole @ centres.T).argmax(1)
            totals += (nearest == np.arange(len(centres))[:, None]).astype(float) @ whole
        features = np.flatnonzero(totals)
        yield pa.record_batch(
            [pa.array(features, pa.int32()), pa.array(totals.ravel()[features].astype(np.int64))], ["feature", "total"]
        )

    return sums


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows, unit vectors of hashed word counts, and numbers of words."""
    for rows, data, offsets in text_slices(batches):
        hashes, first = word_hashes(data, offsets)
        places = (hashes >> np.uint64(54)).astype(np.int64)
        counts = np.array([np.bincount(places[a:b], minlength=FEATURES) for a, b in zip(first[:-1], first[1:], strict=True)])
        counts = np.sqrt(counts).astype(np.float32)
        yield rows, counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9), np.diff(first)
