"""The operators of this package, applied to stored tables: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.llm import (
    chat, collocations, language, lexical, mixing, nearest, packing, pseudonyms, repeats, similarity, token_counts, urls,
)

#: Spark setting with the secret key for pseudonyms.
KEY_SETTING = "spark.crashframe.pseudonymKey"

#: Sites whose pages are wanted or not, by host and start of the path.
SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def pseudonym_key(spark: SparkSession) -> str:
    """The key from KEY_SETTING; without one, a random key that nobody keeps, so nothing can be restored."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def tokenizer_file(folder: str | None = None) -> str:
    """The vocabulary for packing, in ``folder`` or that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.learn_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.language_of(model).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near duplicates that each document belongs to."""
    return similarity.near_duplicates(_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the long strings that occur elsewhere too.

    In ``text``, a character that a cut runs through is U+FFFD.
    """
    left = repeats.without_repeats(_table(spark, tables_dir, "documents"))
    return left.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with pseudonyms for personal data, and their number."""
    found = pseudonyms.pseudonymized("text", pseudonym_key(spark))
    return _table(spark, tables_dir, "documents").select("doc_id", found.alias("new")).select("doc_id", "new.text", "new.n_values")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight and draw of each document in a corpus with evened-out sources, languages and topics."""
    return mixing.mixed_corpus(_table(spark, tables_dir, "documents"))


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation, rendered once for each participant as the assistant."""
    return chat.perspectives(_table(spark, tables_dir, "conversations"))


def highest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return nearest.top_products(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.packed(_table(spark, tables_dir, "documents"), tokenizer_file()).drop("ids")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep by their URL."""
    rules = [urls.site_rule(*rule) for rule in SITE_RULES]
    return urls.judged_urls(_table(spark, tables_dir, "pages"), rules + urls.page_rules())


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find leaked test questions."""
    return lexical.ranked_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of each document, and whether it passes a context of 2,048."""
    return token_counts.token_counts(_table(spark, tables_dir, "documents"), tokenizer_file())


def language_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 most telling phrases of two or three words in each language."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))
