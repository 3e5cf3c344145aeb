"""Ranked search, token counts and phrases against plain Python, on small rows that include odd ones."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from crashframe.llm import collocations, lexical, token_counts

# Columns beyond those used bear names that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, n_terms int, key string, a string, words int, n_bytes int"


def lowered(text):
    return re.sub(r"[A-Z]+", lambda m: m.group().lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: few frequent words and many rare ones, set phrases, copies and odd rows."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(300)]
    weights = [1 / (n + 1) for n in range(300)]

    def text(size):
        parts = [rng.choices(words, weights)[0] if rng.random() < 0.9 else "New York City" for _ in range(size)]
        return "".join(p + rng.choice([" ", " ", " ", "  ", ", ", ".\n", "\t"]) for p in parts)

    out = [text(rng.randint(1, 120)) for _ in range(150)]
    out += [out[0], out[0].upper(), text(4000), "a " * 3000, None, "", " \t\n", "...", "x", "<|endoftext|> a<|ENDOFTEXT|>", "é" * 900]
    return [(i, t, ["en", "de", None, "und"][i % 4]) for i, t in enumerate(out)]


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, "k", "a", 2, 3) for r in rows], SCHEMA)


@pytest.mark.parametrize("block", [lexical.BLOCK_BYTES, 400])
def test_search_finds_the_best_of_all_documents(spark, rows, monkeypatch, block):
    monkeypatch.setattr(lexical, "BLOCK_BYTES", block)
    asked = [(n, " ".join((rows[n * 7][1] or "").split()[:12])) for n in range(12)]
    asked += [(50, "a a a zzz"), (51, None), (52, ""), (53, "nowhere"), (50, "a a a zzz")]
    queries = spark.createDataFrame([(*q, 5) for q in asked], "item_id long, text string, doc_id int")
    got = [tuple(r) for r in lexical.ranked_documents(frame(spark, rows), queries).collect()]

    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = {i: Counter(term.findall(lowered(t))) for i, t, _ in rows}
    counts = {i: c for i, c in counts.items() if c}
    held, total = Counter(t for c in counts.values() for t in c), sum(sum(c.values()) for c in counts.values())
    want = []
    for item, text in set(asked):
        scores = Counter()
        for i, c in counts.items():
            length = 25 + 75 * sum(c.values()) * len(counts) // total
            for t in term.findall(lowered(text)):
                weight = math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[t] + 1)))
                scores[i] += weight * (10**9 * c[t] // (1000 * c[t] + 8 * length))
        best = sorted((-s, i) for i, s in scores.items() if s)[:10]
        want += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(got) == sorted(want) and len(want) > 100


@pytest.mark.parametrize("places", [1, 16])
def test_best_documents_are_kept_from_one_set_of_lists_to_the_next(monkeypatch, places):
    monkeypatch.setattr(lexical, "FIRST_PLACES", places)
    rng = np.random.default_rng(3)
    query, repeats = np.arange(0, 30, 2), rng.integers(1, 3, 15)
    best, scores = (np.zeros(0, np.int64), np.zeros(0, np.int64)), {}
    for block in range(5):
        ids = rng.permutation(200) * 5 + block
        held = rng.integers(1, 6, 200)
        terms = np.concatenate([np.sort(rng.choice(30, n, replace=False)) for n in held])
        impacts = rng.integers(0, 9, len(terms))
        best = lexical.ImpactLists(held, terms, impacts, 30).search(query, repeats, ids, best, 7)
        times = np.zeros(30, np.int64)
        times[query] = repeats
        scores |= dict(zip(ids.tolist(), np.add.reduceat(times[terms] * impacts, np.cumsum(held) - held).tolist(), strict=True))
        want = sorted((-s, i) for i, s in scores.items() if s)[:7]
        assert [(-s, i) for i, s in zip(*best, strict=True)] == want


def test_search_reads_only_the_tops_of_long_lists(monkeypatch):
    # One document holds the rare term; the list of the frequent one has 50,000 places.
    held = np.full(50_000, 1)
    held[9] = 2
    terms = np.zeros(50_001, np.int64)
    terms[10] = 1
    impacts = np.where(terms == 1, 1000, 1)
    impacts[:9] = range(20, 11, -1)
    read = []
    places = lexical.ranges
    monkeypatch.setattr(lexical, "ranges", lambda a, b: read.append(int((b - a).sum())) or places(a, b))
    none = (np.zeros(0, np.int64), np.zeros(0, np.int64))
    lists = lexical.ImpactLists(held, terms, impacts, 2)
    ids, scores = lists.search(np.array([0, 1]), np.array([1, 2]), np.arange(50_000), none, 5)
    assert list(ids) == [9, 0, 1, 2, 3] and list(scores) == [2001, 20, 19, 18, 17]
    assert sum(read) < 100


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
@pytest.mark.parametrize("batch", [token_counts.BATCH_CHARS, 50])
def test_token_counts_equal_those_of_whole_texts(spark, rows, name, batch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    # Made up: unusual white space, accents on their own, endings, runs of punctuation.
    odd = ["a\tb  c", "  a", "é éx ́y", "ΣΑΣ ΟΔΟΣ. İ.x", "don't. DON'T, 's", "a...b., c.' d?!", " a b\r\n c\n\n\n d",
           "x\x1cy z", "x.\x1c.", "a\0b", "x²; 12. 3", "a\n b", "a \nb \n"]
    if name.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = lambda t: len(model.encode(t))
    else:
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(path)
        count = lambda t: len(model.encode(t, add_special_tokens=False).ids)
    rows = rows + [(1000 + i, t, "en") for i, t in enumerate(odd)] + [(None, "a", "en"), (1, "a b", None)]
    got = token_counts.token_counts(frame(spark, rows), path, limit=100, batch_chars=batch).collect()
    want = [(i, len((t or "").encode()), count(t or ""), count(t or "") > 100) for i, t, _ in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("small", [collocations.SMALL, 3])
def test_equal_beginnings_are_counted(monkeypatch, small):
    monkeypatch.setattr(collocations, "SMALL", small)
    rng = np.random.default_rng(1)
    suffixes = np.minimum(rng.geometric(0.2, (900, 3)), 12).astype(np.uint64)
    suffixes[rng.random(900) < 0.2, 2] = 0
    times = rng.integers(1, 4, 900)
    counts = Counter()
    for row, n in zip(suffixes.tolist(), times.tolist(), strict=True):
        counts[tuple(row[:2])] += n
        counts[tuple(row)] += n if row[2] else 0
    found = collocations.equal_beginnings(suffixes, times, np.arange(900), 10)
    got = [(tuple(suffixes[p, :d].tolist()), n) for part in found for p, d, n in zip(*part, strict=True)]
    assert sorted(got) == sorted((p, n) for p, n in counts.items() if n >= 10)


@pytest.mark.parametrize("bounds", [{}, {"HOT_WORDS": 20, "ROUTE_WORDS": 500, "MARKS": 64}])
@pytest.mark.parametrize("longest", [3, 4])
def test_phrases_equal_counts_of_all_phrases(spark, rows, monkeypatch, bounds, longest):
    for name, value in bounds.items():
        monkeypatch.setattr(collocations, name, value)
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    want = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        around = Counter()
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for k in range(len(p) - size + 1):
                    around[p[k : k + size]] = max(around[p[k : k + size]], a)
        kept = []
        for p, a in frequent.items():
            if not around[p] or 100 * around[p] < 50 * a:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        want += [(lang, n, p.decode(), -a, l, r, total[lang], -s) for n, (s, a, p, l, r) in enumerate(sorted(kept)[:25], 1)]
    got = collocations.collocations(frame(spark, rows), longest=longest, most=25).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert any("new york city" in w[2] for w in want)


def test_empty_tables(spark, rows):
    docs = frame(spark, rows[:3])
    queries = docs.select("doc_id", "text").toDF("item_id", "text")
    assert lexical.ranked_documents(docs.limit(0), queries).collect() == []
    assert lexical.ranked_documents(docs, queries.limit(0)).collect() == []
    assert token_counts.token_counts(docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).collect() == []
    assert collocations.collocations(docs.limit(0)).collect() == []
    assert lexical.ranked_documents(docs.withColumn("doc_id", docs.doc_id * None), queries).where("doc_id IS NOT NULL").collect() == []
