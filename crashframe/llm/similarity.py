"""Near-duplicate documents by the Jaccard similarity of their word shingles.

A document is the set of its distinct five-word shingles; two documents link
when they share at least three quarters of their united sets.  The join finds
every linked pair without comparing all pairs:

1. Documents with equal sets fall into one class, and one of them stands for it.
2. A document is filed under its ``KEYS`` smallest shingle hashes.  At the
   asked similarity two documents have no key in common with a probability of
   0.25 ** KEYS, far below the odds that two 64-bit hashes collide.
3. Shingles are hashed into groups, and the counts per group make a document a
   point.  The summed minima of two points' coordinates bound the overlap of
   their sets from above.  Larger sets have more groups, a power of two, so that
   the bound stays sharp; points fold to fewer groups where they are compared.
4. Documents under one key are first held against one of them, which joins dense
   groups of copies without looking at all their pairs: the one whose keys most
   documents share, as an original's are, then others drawn by lot.  What is
   still apart is indexed in an R-tree of points, whose pages are skipped when
   their bound is too low.  A pair is taken up only under the first key that its
   documents share.
5. Surviving pairs are verified on the whole sets, and links settle into
   components.  A pair belongs to one cell of at most ``CELL`` left and right documents
   under a key, so a set is sent once per cell instead of once per pair.

A key that more than ``PART`` documents share says little, such as a shingle of a
licence line.  Documents with at least ``RARE`` rarer keys aren't filed under it.
Such a document could lose a link only if all its rarer keys were shingles that the
other one lacks.  For a quarter of shingles of its own, as in a template with a third more
text, the odds of that are those of drawing at least RARE of its KEYS smallest shingles from
this quarter: about 1 in 10 ** 11.  Where a frequent key has to stay, as for a text with
thousands of near copies, its documents are dealt out in parts of ``PART``, so no
task holds more than two parts.  Parts of the key's largest group meet only the
documents outside that group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashframe.llm.textbytes import BASE, mixed, powers, text_slices, word_hashes
from crashframe.operators.components import linked_components
from crashframe.session import stored

WORDS = 5
KEYS = 24
#: Groups of the smallest sets and of tree pages, and shingles per group, at most, in larger sets.
GROUPS = 64
GROUP_SHINGLES = 1
PART = 2048
#: Documents on either side of the pairs that are verified in one cell.
CELL = 128
RARE = 22
PAGE = 32
DRAWS = 2

SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>, counts binary"
PAIR = "cell long, left_id long, right_id long"


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles, component_id for every row of ``docs``.

    component_id is the smallest id reachable over links, the document's own
    included.  A text of fewer than five words is one shingle; a text without
    words, or NULL, has none and links with nothing.  Rows that share an id
    count as one document as far as links go.  A row without an id gets the
    component of its copies, or NULL.  Other columns are ignored.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = stored(texts.mapInArrow(_sketches, SKETCH), "shingle-sketches")
    same = ["set_a", "set_b", "n_shingles"]
    classes = sketches.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("member"))
    first = classes.withColumnRenamed("member", "doc_id")
    members = stored(
        sketches.join(first, ["doc_id", *same], "left_semi").select("doc_id", "n_shingles", "keys", "counts"), "shingle-classes"
    )

    each = members.select("doc_id", F.size("keys").alias("held"), F.explode("keys").alias("key"))
    shared = each.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    keyed = stored(
        each.join(shared, "key").groupBy("doc_id", "held")
        .agg(F.sum("size").alias("sharing"), F.collect_list(F.struct("key", "size")).alias("keys"))
        .select("doc_id", "sharing", _telling_keys().alias("keys")),
        "shingle-keys",
    )
    filed = keyed.select("doc_id", "sharing", F.inline("keys"))
    points = members.select("doc_id", "n_shingles", "counts")

    links, labels = None, None
    for draw in range(DRAWS):
        found = _verified(_bounded(_with_drawn(_grouped(filed, labels), draw), points), texts)
        links = found if links is None else links.union(found)
        labels = linked_components(links, "left_id", "right_id", labels)
    apart = _still_apart(_grouped(filed, labels), points, keyed.select("doc_id", F.col("keys.key").alias("keys")))
    links = links.union(_verified(apart.mapInArrow(_tree_pairs, PAIR), texts))
    labels = linked_components(links, "left_id", "right_id", labels)

    named = classes.join(labels, classes["member"] == labels["node"], "left").select(
        *same, F.coalesce("component_id", "member").alias("component_id")
    )
    return sketches.join(named, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _telling_keys() -> Column:
    """The shared keys of a document without frequent ones, unless it has too few others."""
    rare = F.col("held") - F.size(F.filter("keys", lambda k: k["size"] > PART))
    return F.filter("keys", lambda k: (k["size"] <= PART) | (rare < RARE))


def _part(size: str, most: int) -> Column:
    """In which part this document is when ``size`` documents are dealt out in parts of ``most``."""
    return F.pmod(F.xxhash64("doc_id"), F.ceil(F.col(size) / most)).cast("int")


def _grouped(filed: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Adds the group that each document has been linked to so far."""
    if labels is None:
        return filed.withColumn("group", F.col("doc_id"))
    named = labels.toDF("doc_id", "group")
    return filed.join(named, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))


def _with_drawn(grouped: DataFrame, draw: int) -> DataFrame:
    """Pairs of each key's most sharing or drawn document with those of other groups, each pair once."""
    lot = F.xxhash64("doc_id", F.lit(draw)) if draw else -F.col("sharing")
    drawn = grouped.groupBy("key").agg(F.min(F.struct(lot, "doc_id", "group")).alias("drawn"))
    return (
        grouped.join(drawn, "key")
        .where(F.col("group") != F.col("drawn.group"))
        .select(
            F.xxhash64("drawn.doc_id", _part("size", CELL)).alias("cell"),
            F.least("doc_id", "drawn.doc_id").alias("left_id"), F.greatest("doc_id", "drawn.doc_id").alias("right_id"),
        )
        .groupBy("left_id", "right_id")
        .agg(F.min("cell").alias("cell"))
    )


def _bounded(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """Pairs whose group counts allow the overlap that a link needs."""
    left = points.toDF("left_id", "left_size", "left_counts")
    right = points.toDF("right_id", "right_size", "right_counts")
    return pairs.join(right, "right_id").join(left, "left_id").mapInArrow(_bounded_pairs, PAIR)


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs that link, by the whole shingle sets of the documents they name."""
    pairs = stored(pairs, "shingle-pairs")
    named = stored(pairs.select(F.explode(F.array("left_id", "right_id")).alias("doc_id")).distinct(), "shingle-suspects")
    sets = stored(
        texts.join(named, "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles binary"), "shingle-sets"
    )
    wanted = pairs.select("cell", F.explode(F.array("left_id", "right_id")).alias("doc_id")).distinct()
    sent = wanted.join(sets, "doc_id").select("cell", "doc_id", F.lit(None).cast("long").alias("other_id"), "shingles")
    asked = pairs.select("cell", "left_id", "right_id", F.lit(None).cast("binary"))
    return stored(
        sent.union(asked).repartition("cell").sortWithinPartitions("cell", F.col("other_id").asc_nulls_first())
        .mapInArrow(_linked_pairs, "left_id long, right_id long"),
        "shingle-links",
    )


def _still_apart(placed: DataFrame, points: DataFrame, keys: DataFrame) -> DataFrame:
    """Points under each key whose documents are in several groups, dealt out in pairs of parts.

    Parts of the largest group count from 0 up, those of the rest from -1 down.
    """
    groups = placed.groupBy("key", "group").agg(F.count(F.lit(1)).alias("members"))
    split = (
        groups.groupBy("key").agg(F.max(F.struct("members", "group")).alias("main"), F.sum("members").alias("all"))
        .select("key", F.col("main.group").alias("main"), F.col("main.members").alias("inside"), (F.col("all") - F.col("main.members")).alias("outside"))
        .where("outside > 0")
    )
    inside = F.col("group") == F.col("main")
    last = F.when(inside, -1).otherwise(F.ceil(F.col("inside") / PART) - 1).cast("int")
    others = F.sequence(-F.ceil(F.col("outside") / PART).cast("int"), last)
    return (
        placed.join(split, "key")
        .withColumn("part", F.when(inside, _part("inside", PART)).otherwise(-1 - _part("outside", PART)))
        .withColumn("other", F.explode(others))
        .join(points, "doc_id")
        .join(keys, "doc_id")
        .select(
            "key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
            "part", "doc_id", "group", "n_shingles", "counts", "keys",
        )
        .repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high")
    )


# --- work on Arrow batches -------------------------------------------------


def _shingles(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, first = word_hashes(data, offsets)
    scale = powers(BASE, WORDS)
    rolled = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(WORDS):
            rolled += words[k : k + len(rolled)] * scale[k]
        rolled = mixed(rolled)
        for begin, end in zip(first[:-1], first[1:], strict=True):
            if end - begin >= WORDS:
                yield np.unique(rolled[begin : end - WORDS + 1])
            else:
                few = (words[begin:end] * scale[: end - begin]).sum(dtype=np.uint64, keepdims=True)
                yield mixed(few + np.uint64(end - begin)) if end > begin else few[:0]


def _sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_slices(batches):
        sizes, a, b, keys, counts = [], [], [], [], []
        for found in _shingles(data, offsets):
            sizes.append(len(found))
            a.append(found.sum(dtype=np.uint64))
            b.append(mixed(found).sum(dtype=np.uint64))
            keys.append(found[:KEYS])
            counts.append(_point(found))
        ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
        yield pa.record_batch(
            [
                rows.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(np.array(a, np.uint64).view(np.int64)),
                pa.array(np.array(b, np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys).view(np.int64))),
                pa.array(counts, pa.binary()),
            ],
            ["doc_id", "n_shingles", "set_a", "set_b", "keys", "counts"],
        )


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_slices(batches):
        sets = [found.tobytes() for found in _shingles(data, offsets)]
        yield pa.record_batch([rows.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])


def _point(shingles: np.ndarray) -> bytes:
    """Counts per group.  There are more groups than shingles in large sets, so a count fits a byte."""
    groups = max(GROUPS, 1 << (len(shingles) // GROUP_SHINGLES).bit_length())
    counts = np.bincount((mixed(shingles) & np.uint64(groups - 1)).astype(np.int64), minlength=groups)
    return counts.astype(np.uint8).tobytes()


def _counts(point: pa.Scalar) -> np.ndarray:
    return np.frombuffer(point.as_buffer(), np.uint8)


def _folded(counts: np.ndarray, groups: int) -> np.ndarray:
    """The same counts over at most as many groups."""
    return counts.reshape(-1, groups).sum(0, dtype=np.int32)


def _most_shared(left: np.ndarray, right: np.ndarray) -> int:
    """Bound of the overlap of two sets by the finest groups that both have."""
    groups = min(len(left), len(right))
    return int(np.minimum(_folded(left, groups), _folded(right, groups)).sum())


def _enough(overlap: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether 100 * overlap >= 75 * union, for the summed sizes of both sets."""
    return 7 * overlap >= 3 * sizes


def _bounded_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            points = (map(_counts, batch.column(c)) for c in ("left_counts", "right_counts"))
            overlap = np.array([_most_shared(a, b) for a, b in zip(*points, strict=True)])
            sizes = batch.column("left_size").to_numpy() + batch.column("right_size").to_numpy()
            yield batch.filter(pa.array(_enough(overlap, sizes))).select(["cell", "left_id", "right_id"])


def _linked_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among the pairs of each cell; the sets of a cell come before its pairs."""
    cell, sets = None, {}
    for batch in batches:
        left, right = [], []
        for here, one, other, shingles in zip(*batch.columns, strict=True):
            if here != cell:
                cell, sets = here, {}
            if shingles.is_valid:
                sets[one.as_py()] = np.frombuffer(shingles.as_py(), np.uint64)
                continue
            a, b = sets[one.as_py()], sets[other.as_py()]
            if _enough(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)):
                left.append(one.as_py())
                right.append(other.as_py())
        yield pa.record_batch([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["left_id", "right_id"])


class CountTree:
    """Packed R-tree over count vectors: each page keeps its largest coordinates and smallest set."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray) -> None:
        # Pages hold sets of like size; within a slab, those alike in the widest coordinate.
        slab = np.argsort(np.argsort(sizes, kind="stable")) // (PAGE * 8)
        self.order = np.lexsort((points[:, np.argmax(points.var(axis=0))], slab))
        self.points, self.sizes = points[self.order], sizes[self.order]
        self.levels = [(self.points, self.sizes)]
        while len(self.levels[-1][0]) > PAGE:
            tops, least = self.levels[-1]
            pages = np.arange(0, len(tops), PAGE)
            self.levels.append((np.maximum.reduceat(tops, pages), np.minimum.reduceat(least, pages)))

    def join(self) -> Iterator[np.ndarray]:
        """For every point as given, the numbers of the points it may link with."""
        points, sizes = np.empty_like(self.points), np.empty_like(self.sizes)
        points[self.order], sizes[self.order] = self.points, self.sizes
        if len(points) <= PAGE:
            shared = np.minimum(points[:, None], points).sum(2)
            yield from map(np.flatnonzero, _enough(shared, sizes[:, None] + sizes))
        else:
            yield from map(self.search, points, sizes)

    def search(self, point: np.ndarray, size: int) -> np.ndarray:
        """Numbers of the points whose summed minima with ``point`` allow a link."""
        found = np.arange(len(self.levels[-1][0]))
        for level in range(len(self.levels) - 1, -1, -1):
            tops, least = self.levels[level]
            found = found[_enough(np.minimum(tops[found], point).sum(1), least[found] + size)]
            if level:
                found = (found[:, None] * PAGE + np.arange(PAGE)).ravel()
                found = found[found < len(self.levels[level - 1][0])]
        return self.order[found]


def _tree_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of documents of different groups that the tree of each (key, low, high) lets through."""
    for block in runs(batches, ["key", "low", "high"]):
        ids, group, part = (block.column(c).to_numpy() for c in ("doc_id", "group", "part"))
        fine, sizes = list(map(_counts, block.column("counts"))), block.column("n_shingles").to_numpy()
        key, low, high = (block.column(c)[0].as_py() for c in ("key", "low", "high"))
        # Keys of each document before this one, padded with the key itself.
        before = np.full((len(ids), KEYS), key)
        for i, keys in enumerate(block.column("keys")):
            earlier = keys.values.to_numpy()
            earlier = earlier[earlier < key]
            before[i, : len(earlier)] = earlier
        tree = CountTree(np.array([_folded(f, GROUPS) for f in fine]), sizes)
        left, right, cells = [], [], []
        for i, near in enumerate(tree.join()):
            near = near[(ids[near] > ids[i]) & (group[near] != group[i])]
            if low != high:
                near = near[part[near] != part[i]]
            if len(near):
                near = near[~np.isin(before[near], before[i][before[i] < key]).any(1)]
            for j in near:
                if _enough(_most_shared(fine[i], fine[j]), sizes[i] + sizes[j]):
                    left.append(ids[i])
                    right.append(ids[j])
                    cells.append(i // CELL << 32 | j // CELL)
        if left:
            under = mixed(np.array([key], np.int64).view(np.uint64) + np.uint64((low << 32 ^ high) & (1 << 64) - 1))
            yield pa.record_batch(
                [pa.array(mixed(np.array(cells, np.uint64) ^ under).view(np.int64)), pa.array(left, pa.int64()), pa.array(right, pa.int64())],
                ["cell", "left_id", "right_id"],
            )


def runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with equal keys, joined across batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        changes = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for begin, end in zip([0, *changes], [*changes, batch.num_rows], strict=True):
            key = tuple(c[begin] for c in columns)
            if held and key != last:
                yield _joined(held)
                held = []
            last = key
            held.append(batch.slice(begin, end - begin))
    if held:
        yield _joined(held)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    if len(batches) == 1:
        return batches[0]
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
