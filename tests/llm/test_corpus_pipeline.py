"""All stages of the corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CARD = "4111 1111 1111 1111"


@pytest.fixture(scope="module")
def corpus(spark, data_root, tmp_path_factory):
    """Clean labelled texts, copies of them, a card number (made up for the test), other scripts and odd rows."""
    table = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    clean = table.where("lang is not null and length(text) between 400 and 3000").orderBy("doc_id").limit(60).collect()
    rows = [(i, r.text, r.lang, r.source) for i, r in enumerate(clean)]
    rows += [(1000 + i, f"{text} end", lang, source) for i, text, lang, source in rows[:10]]
    rows += [(2000, f"{rows[0][1][::-1]}", "en", "web"), (2001, None, None, None), (2002, "", "en", None), (2003, "12 34", None, "web")]
    rows += [(3000 + i, f"{rows[i][1]} My card is {CARD}. {' '.join(random.Random(i).choices(rows[i + 20][1].split(), k=600))}", "en", "web") for i in range(5)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    frame.withColumn("n_chars", F.length("text").cast("long")).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_each_stage_acts_on_what_the_last_one_kept(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, corpus), "stage-test")
        assert docs.columns == columns
        kept[name] = {r.doc_id: r for r in docs.collect()}
    language, single, private, mixed = kept.values()
    assert not {2001, 2002, 2003} & set(language) and len(set(language) & set(range(60))) >= 58
    assert not set(range(1000, 1010)) & set(single)
    assert set(private) == set(single) and all(CARD not in r.text for r in private.values())
    assert any(CARD in r.text for r in single.values())
    assert all(r.n_chars == len(r.text) for r in private.values())
    assert 0 < len(mixed) < len(private) and all(private[i] == r for i, r in mixed.items())


def test_run_packs_whole_documents_without_gaps(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus).collect()
    of_document, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        of_document[p.doc_id].append((p.start, p.length, p.doc_tokens))
        of_sequence[p.sequence_id].append((p.offset, p.length))
    assert of_document
    for parts in of_document.values():
        assert sum(length for _, length, _ in parts) == parts[0][2]
    for parts in of_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096 and end & (end - 1) == 0
