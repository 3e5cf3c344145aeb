"""SimHash fingerprints of texts, and the search for fingerprints within a Hamming radius.

The terms of a text are its pairs of neighbouring words.  Every occurrence of a
term votes with the bits of its 64-bit hash, so a term weighs as much as it is
frequent; a fingerprint holds the majority at each bit.  Everything runs in
Spark's own expressions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashframe.session import stored

BITS = 64
HALF = BITS // 2
#: Bits i and i + 32 of a hash are counted in the halves of one sum.
BOTH = (1 << HALF) | 1
#: Fingerprints under one key that a task compares with the others of the key.
SHARE = 2048


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and the bigint ``fingerprint`` of the text, one row per distinct key.

    Equal texts have equal fingerprints, and rows repeated under one key change
    nothing.  NULL counts as an empty text, case and white space don't count.  A
    key may hold up to four billion words.
    """
    words = F.split(F.lower(F.trim(F.coalesce(text, F.lit("")))), r"\s+")
    following = F.slice(words, F.lit(2), F.size(words))
    terms = F.zip_with(words, following, lambda a, b: F.xxhash64(a, b))
    votes = [F.sum(F.shiftrightunsigned("_term", i).bitwiseAND(F.lit(BOTH))).alias(f"_bit{i}") for i in range(HALF)]
    counted = (
        texts.select(*keys, F.explode(terms).alias("_term")).groupBy(*keys).agg(F.count(F.lit(1)).alias("_terms"), *votes)
    )
    bits = F.lit(0).cast("long")
    for i in range(HALF):
        low, high = F.col(f"_bit{i}").bitwiseAND(F.lit((1 << HALF) - 1)), F.shiftrightunsigned(f"_bit{i}", HALF)
        for place, count in ((i, low), (i + HALF, high)):
            bits = bits.bitwiseOR(F.when(count * 2 > F.col("_terms"), F.lit(_signed(1 << place))).otherwise(F.lit(0)))
    return counted.select(*keys, bits.alias("fingerprint"))


def likeness(left: str | Column, right: str | Column) -> Column:
    """Share of equal bits of two fingerprints: 1 for equal texts, about a half for unrelated ones."""
    left, right = (F.col(c) if isinstance(c, str) else c for c in (left, right))
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def within_radius(
    prints: DataFrame, radius: int = 3, blocks: int = 6, fingerprint: str = "fingerprint", share: int = SHARE,
) -> DataFrame:
    """left, right, distance for all pairs of different fingerprints at most ``radius`` bits apart.

    Fingerprints are cut into ``blocks`` blocks.  Two within the radius differ
    in at most ``radius`` blocks, so in one of the tables, each keyed by another
    choice of the remaining blocks, they stand under the same key.  A key with more
    than ``share`` fingerprints is parted, and each part meets all of the key
    on its own.  Equal fingerprints count once, NULL is left out.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError("blocks must be more than radius, and at most 64")
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    tables = [_signed(sum(chosen)) for chosen in combinations(masks, blocks - radius)]
    each = prints.select(F.col(fingerprint).alias("print")).where("print is not null").distinct()
    keyed = each.select(
        "print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(mask)) for mask in tables])).alias("table", "key")
    )
    # Most fingerprints are alone under their keys and go no further.
    crowds = keyed.groupBy("table", "key").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1")
    met = keyed.join(crowds.withColumn("parts", F.ceil(F.col("crowd") / share)), ["table", "key"])
    left = met.select("table", "key", F.pmod(F.xxhash64("print"), "parts").alias("part"), F.col("print").alias("left"))
    right = met.select("table", "key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("print").alias("right"))
    distance = F.bit_count(F.col("left").bitwiseXOR(F.col("right")))
    return (
        left.join(right, ["table", "key", "part"])
        .where(F.col("left") < F.col("right"))
        .select("left", "right", distance.alias("distance"))
        .where(F.col("distance") <= radius)
        .distinct()
    )


def near_counts(prints: DataFrame, radius: int = 3) -> DataFrame:
    """near_print, n_near: how many other fingerprints lie within ``radius`` of each that has any."""
    return (
        within_radius(prints, radius)
        .select(F.explode(F.array("left", "right")).alias("near_print"))
        .groupBy("near_print")
        .agg(F.count(F.lit(1)).alias("n_near"))
    )


def edit_report(versions: DataFrame) -> DataFrame:
    """How much a fingerprint keeps when its text is edited, and how it compares with another document.

    ``versions`` holds doc_id, next_id (the document to compare with), text and
    edited_text.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next and n_near, the number of other
    documents' fingerprints at most three bits away (equal ones don't count).  NULL
    is an id like any other; a next_id that no document has gives a NULL near_next.
    """
    both = versions.select(
        "doc_id", "next_id", F.length("text").cast("long").alias("n_chars"),
        F.unhex(F.sha2("edited_text", 256)).alias("edited_sha"),
        F.posexplode(F.array("text", "edited_text")).alias("edited", "text"),
    )
    found = stored(fingerprints(both, ["doc_id", "next_id", "n_chars", "edited_sha", "edited"]), "fingerprints")
    original = found.where("edited = 0")
    edited = found.where("edited = 1").select(F.col("doc_id").alias("edited_id"), F.col("fingerprint").alias("edited_print"))
    following = original.select(F.col("doc_id").alias("following_id"), F.col("fingerprint").alias("next_print"))
    return (
        original.join(edited, F.col("doc_id").eqNullSafe(F.col("edited_id")))
        .join(following, F.col("next_id").eqNullSafe(F.col("following_id")), "left")
        .join(near_counts(original), F.col("fingerprint") == F.col("near_print"), "left")
        .select(
            "doc_id", "n_chars", F.lower(F.hex("edited_sha")).alias("edited_sha256"),
            F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
            F.lpad(F.lower(F.hex("edited_print")), 16, "0").alias("edited_fingerprint"),
            likeness("fingerprint", "edited_print").alias("near_edited"),
            likeness("fingerprint", "next_print").alias("near_next"), F.coalesce("n_near", F.lit(0)).alias("n_near"),
        )
    )


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits
