"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
stored as Parquet and read again as the next stage's docs.  All but the last
return the columns of documents: doc_id, text, lang, source, n_chars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.llm import language, mixing, packing, pseudonyms, similarity
from crashframe.llm.queries import pseudonym_key, tokenizer_file
from crashframe.session import stored

#: Documents whose language is less sure than this go; clean texts score well above it.
LEAST_SURE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sets lang to the language found, and drops documents that look like none of those labelled."""
    model = language.learn_languages(docs)
    found = docs.withColumn("lang", language.language_of(model)).where(
        (F.col("lang.lang_pred") != language.UNDETERMINED) & (F.col("lang.score") >= LEAST_SURE) & F.col("lang.fits")
    )
    return found.withColumn("lang", F.col("lang.lang_pred"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: that with the smallest id."""
    groups = similarity.near_duplicates(docs)
    dropped = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def pseudonymize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data by pseudonyms of the same format."""
    text = pseudonyms.pseudonymized("text", pseudonym_key(spark))["text"]
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Samples documents so that sources, languages and topics get evened-out shares."""
    return mixing.mixed_corpus(docs, whole=True).where("sampled").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    return packing.packed(docs, tokenizer_file())


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("personal data", pseudonymize),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order, starting from the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
