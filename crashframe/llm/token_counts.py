"""Counts of tokens, without keeping any token.

Texts are taken in batches of about equal size, so that memory and time per
batch don't depend on how long single documents are.  They are cut into pieces
where no token can cross, such as before white space; a longer text than a
batch simply gives more pieces.  The new pieces of a batch are encoded
together, only their lengths are kept, and a text has as many tokens as its
pieces.  Lengths of frequent pieces are remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_CHARS = 1 << 20
#: Characters of pieces that a Python worker remembers before it starts afresh.
KNOWN_CHARS = 4 << 20
#: White space and what follows it.  Python counts 0x1C-0x1F as white space, tokenizers don't.
PIECES = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: Punctuation after a letter.  Not apostrophes, which begin endings like 's, and <|>, which enclose special tokens;
#: in lower case, the letter before the last one excluded here ends with an accent that joins what follows.
CLOSING = re.compile(r"([!-&(-/:;=?@\[-`{}~](?<=[^\W\d_].)(?<!\u0130.))")
#: Sentencepiece gives every piece a space in front, so the one between two pieces goes.
SPACES = re.compile(r"(?<=\S) (?=\S)")


def token_counts(
    docs: DataFrame, tokenizer_file: str, limit: int = 2048, doc_id: str = "doc_id", text: str = "text",
    batch_chars: int = BATCH_CHARS,
) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) for every row of ``docs``.

    ``tokenizer_file`` is a file of the tokenizers library (.json) or of
    sentencepiece (.model) that the driver can read; Spark hands it to the
    executors.  Its tokens may begin with white space but not hold it further on, and
    letters and punctuation are in different tokens.  No
    special tokens are added, and their strings inside a text are handled as
    the library does by default.  NULL counts as empty.  Repeated rows are counted
    each; other columns are ignored.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, lengths = _tokenizer(SparkFiles.get(name))
        known: dict[str, int] = {}
        for batch in batches:
            counts = np.zeros(batch.num_rows, np.int64)
            for rows, pieces in _balanced(batch.column("text"), cut, batch_chars):
                new = list(set().union(*pieces).difference(known))
                known.update(zip(new, lengths(new), strict=True))
                for row, found in zip(rows, pieces, strict=True):
                    counts[row] += sum(map(known.__getitem__, found))
                if sum(map(len, known)) > KNOWN_CHARS:
                    known.clear()
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts), pa.array(counts > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), n_bytes.alias("n_bytes"), F.col(text).alias("text")).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )


def _balanced(texts: pa.Array, cut: Callable[[str], list[str]], most: int) -> Iterator[tuple[list[int], list[list[str]]]]:
    """Rows and pieces of texts, in batches of about ``most`` characters; long texts go on in the next batch."""
    rows, pieces, room = [], [], most
    for row, text in enumerate(texts):
        found = cut(text.as_py() or "")
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        start = 0
        while start < len(found):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + room, "right")))
            rows.append(row)
            pieces.append(found[start:end])
            room -= int(ends[end - 1] - before)
            start = end
            if start < len(found) or room <= 0:
                yield rows, pieces
                rows, pieces, room = [], [], most
    yield rows, pieces


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> tuple[Callable[[str], list[str]], Callable[[list[str]], list[int]]]:
    """How to cut a text into pieces, and the numbers of tokens of several pieces."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        return SPACES.split, lambda pieces: [len(ids) for ids in model.encode(pieces, num_threads=1)]
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer, of_normalized = Tokenizer.from_file(path), Tokenizer.from_file(path)
    of_normalized.normalizer = None
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    if any(re.search(r"\s", s) or CLOSING.search(s) for s in special):
        raise ValueError(f"{path} has special tokens that pieces of text could part")

    def lengths(pieces: list[str]) -> list[int]:
        # Normalizing a piece alone costs more than encoding it, so all are normalized in one go.
        joined = "\0".join(pieces)
        normal = tokenizer.normalizer.normalize_str(joined) if tokenizer.normalizer else joined
        coder, texts = of_normalized, normal.split("\0")
        if len(texts) != len(pieces) or any(s in normal for s in special):
            coder, texts = tokenizer, pieces
        different = list(set(texts))
        found = {t: len(e) for t, e in zip(different, coder.encode_batch_fast(different, add_special_tokens=False), strict=True)}
        return [found[t] for t in texts]

    if len(tokenizer.encode(" \n \n", add_special_tokens=False)):
        return PIECES.findall, lengths
    # White space gives no tokens, so that pieces needn't keep it.
    return lambda text: CLOSING.sub(r" \1", text).replace("\n", " ").split(" "), lengths
