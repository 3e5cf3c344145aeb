"""Language identification in two steps: the family first, then its closely related languages.

Texts are unit vectors of hashed three-byte grams.  Linear support vector
machines, one per family against the rest, choose the family; within it, every
two languages have a machine of their own, and most votes win.  The machines
learn from a bounded sample of labelled texts; every text is then judged whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashframe.llm.textbytes import text_slices

FEATURES = 4096
#: Texts per language, on average, that the machines learn from.
SAMPLE = 500
UNDETERMINED = "und"
#: How much less likely than in the language's usual texts the grams of a text may be, as a mean logarithm.
UNUSUAL = 2.5

#: Families of widespread languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "pl", "ru", "sk", "uk"),
}

LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """Weights of the machines: one column per family, and per pair of languages of a family."""

    languages: list[str]
    family_of: np.ndarray
    family_weights: np.ndarray
    pairs: np.ndarray
    pair_weights: np.ndarray
    #: Logarithms of gram shares, one column per language, and their mean in the median text of that language.
    gram_logs: np.ndarray
    usual: np.ndarray

    def fits(self, vectors: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Whether texts look like the chosen language at all; garbled text and unknown languages don't."""
        found = (vectors**2 @ self.gram_logs)[np.arange(len(vectors)), chosen]
        return found >= self.usual[chosen] - UNUSUAL

    def predict(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the language, and how sure the closest decision on the way was, from 0 to 1."""
        rows = np.arange(len(vectors))
        margins = vectors @ self.family_weights
        family = margins.argmax(1)
        sure = margins[rows, family]
        decisions = vectors @ self.pair_weights
        votes = np.where(self.family_of == family[:, None], 0.5, -1.0)
        closest = np.full(votes.shape, np.inf)
        for k, (a, b) in enumerate(self.pairs):
            votes[:, a] += decisions[:, k] > 0
            votes[:, b] += decisions[:, k] <= 0
            closest[:, a] = np.minimum(closest[:, a], decisions[:, k])
            closest[:, b] = np.minimum(closest[:, b], -decisions[:, k])
        votes[self.family_of != family[:, None]] = -1
        chosen = votes.argmax(1)
        return chosen, 1 / (1 + np.exp(-4 * np.minimum(sure, closest[rows, chosen])))


def learn_languages(labelled: DataFrame, sample: int = SAMPLE, text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """Machines learnt from about ``sample`` texts of each language, chosen by a hash of the text.

    Rows without a language or letters teach nothing; None if no row does.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null")
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    table = rows.where("text is not null").where(draw < shares[F.col("lang")]).mapInArrow(_sample_vectors, "lang string, vector binary").toPandas()
    if table.empty:
        return None
    vectors = np.frombuffer(b"".join(table["vector"]), np.float32).reshape(-1, FEATURES)
    languages = sorted(set(table["lang"]))
    label = table["lang"].map(languages.index).to_numpy()
    name = {code: family for family, codes in FAMILIES.items() for code in codes}
    families = [name.get(code, code) for code in languages]
    distinct = sorted(set(families))
    family_of = np.array([distinct.index(f) for f in families])
    of_row = family_of[label]
    pairs = [(a, b) for a, b in combinations(range(len(languages)), 2) if family_of[a] == family_of[b]]
    within = [_separate(vectors[chosen], label[chosen] == a) for a, b in pairs if len(chosen := np.flatnonzero((label == a) | (label == b)))]
    shares = np.array([(vectors[label == k] ** 2).mean(0) for k in range(len(languages))])
    gram_logs = np.log(0.9 * shares + 0.1 / FEATURES).astype(np.float32).T
    usual = np.array([np.median(vectors[label == k] ** 2 @ gram_logs[:, k]) for k in range(len(languages))])
    return LanguageModel(
        languages, family_of,
        np.array([_separate(vectors, of_row == f) for f in range(len(distinct))], np.float32).T,
        np.array(pairs, int).reshape(-1, 2),
        np.array(within, np.float32).reshape(-1, FEATURES).T,
        gram_logs, usual,
    )


def language_of(model: LanguageModel | None, text: str | Column = "text") -> Column:
    """Struct of lang_pred, score and fits for a text column.

    ``und`` with score 0 if the text is NULL or has no letter, or if there is no model.
    The score only compares the languages known; ``fits`` is false for texts unlike all of them.
    """

    @F.pandas_udf("lang_pred string, score double, fits boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        fits = np.zeros(len(texts), bool)
        known = np.array([t is not None and LETTER.search(t) is not None for t in texts], bool)
        if model is not None and known.any():
            batch = pa.record_batch([pa.array(texts[known], pa.large_string())], ["text"])
            found = []
            for _, data, offsets in text_slices([batch]):
                vectors = _vectors(data, offsets)
                chosen, sure = model.predict(vectors)
                found.append((chosen, sure, model.fits(vectors, chosen)))
            names[known] = np.array(model.languages, object)[np.concatenate([f[0] for f in found])]
            scores[known] = np.concatenate([f[1] for f in found])
            fits[known] = np.concatenate([f[2] for f in found])
        return pd.DataFrame({"lang_pred": names, "score": scores, "fits": fits})

    # A deterministic function would run once per use of its result, each time in workers of its own.
    return predict.asNondeterministic()(text)


def _sample_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_slices(batches):
        vectors = [v.tobytes() for v in _vectors(data, offsets)]
        taught = pa.array([LETTER.search(t) is not None for t in rows.column("text").to_pylist()])
        yield pa.record_batch([rows.column("lang"), pa.array(vectors, pa.binary())], ["lang", "vector"]).filter(taught)


def _vectors(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One unit vector per text: square roots of gram counts.  Only letters and bytes beyond ASCII count."""
    folded = np.where((data >= 65) & (data <= 90), data + 32, data)
    folded = np.where((folded >= 97) & (folded <= 122) | (folded >= 128), folded, 32).astype(np.uint32)
    grams = (folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]) if len(folded) > 2 else folded[:0]
    places = (grams * np.uint32(2654435761) >> np.uint32(20)).astype(np.int64)
    places[grams == 0x202020] = FEATURES
    out = np.empty((len(offsets) - 1, FEATURES), np.float32)
    for i, (begin, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        counts = np.bincount(places[begin : max(begin, end - 2)], minlength=FEATURES + 1)[:FEATURES]
        if end - begin in (1, 2):
            counts[int(folded[begin:end].sum()) % FEATURES] += 1
        out[i] = np.sqrt(counts)
    norms = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.maximum(norms, 1e-9)


def _separate(vectors: np.ndarray, positive: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, both classes weighing the same; accelerated descent."""
    target = np.where(positive, 1, -1).astype(np.float32)
    if positive.all() or not positive.any():
        return vectors.mean(0) * target[0]
    weight = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum()).astype(np.float32)
    here = ahead = np.zeros(vectors.shape[1], np.float32)
    for step in range(steps):
        short = np.maximum(0, 1 - target * (vectors @ ahead))
        slope = np.float32(penalty) * ahead - 2 * ((weight * target * short) @ vectors)
        new = ahead - np.float32(0.45) * slope
        ahead = new + np.float32(step / (step + 3)) * (new - here)
        here = new
    return here
