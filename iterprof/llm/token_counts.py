"""Token counts of whole texts, without keeping any token.

Texts go to the tokenizer in Arrow batches.  Each text is cut at safe
boundaries -- before white space that follows other characters, where no
token of a byte-level vocabulary can reach across -- and equal pieces of a
batch are encoded once.  Pieces go to the tokenizer in calls of about equal
bytes, so neither a very long text nor many short ones changes the memory a
task needs.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iterprof.sources.tables import table_path

CONTEXT_TOKENS = 1024
CALL_CHARS = 1 << 20
# Lengths of pieces that a task keeps for later batches.
KEPT_PIECES = 1 << 20

# Unicode white space, as the tokenizer's own pattern understands it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
BOUNDARY = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")


def segments(text: str, size: int) -> Iterator[str]:
    """``text`` in parts of at least ``size`` characters (the last may be
    shorter), cut at safe boundaries only."""
    start = 0
    while len(text) - start > size and (cut := BOUNDARY.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def even_calls(texts: Iterable[str], size: int = CALL_CHARS) -> Iterator[tuple[list[int], list[str]]]:
    """(row numbers, segments) of about ``size`` characters a call."""
    rows: list[int] = []
    parts: list[str] = []
    chars = 0
    for row, text in enumerate(texts):
        for part in segments(text, size):
            rows.append(row)
            parts.append(part)
            chars += len(part)
            if chars >= size:
                yield rows, parts
                rows, parts, chars = [], [], 0
    if parts:
        yield rows, parts


class PieceLengths(dict):
    """Number of tokens by piece, filled in by calls of bounded size."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def count(self, parts: list[str]) -> list[int]:
        """Tokens of each part; every new piece is encoded once."""
        pieces = [PIECE.findall(part) for part in parts]
        new = list(set().union(*pieces).difference(self))
        found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.update(zip(new, map(len, found)))
        counts = [sum(map(self.__getitem__, p)) for p in pieces]
        if len(self) > KEPT_PIECES:
            self.clear()
        return counts


def _count_batches(batches: Iterator[pa.RecordBatch], tokenizer_file: str) -> Iterator[pa.RecordBatch]:
    lengths = PieceLengths(tokenizer_file)
    for batch in batches:
        counts = np.zeros(batch.num_rows, np.int64)
        for rows, parts in even_calls(text.as_py() for text in batch.column("text")):
            np.add.at(counts, rows, lengths.count(parts))
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), batch.column("n_bytes"), pa.array(counts)], ["key", "n_bytes", "n_tokens"]
        )


def count_tokens(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every row's whole text: key, n_bytes (UTF-8), n_tokens.

    ``tokenizer_file`` is a byte-level tokenizer in JSON form that every
    executor can read.  No begin, end or padding tokens are counted; control
    strings inside texts count as the tokenizer reads them by default.  Null
    texts count as empty, repeated and null keys are kept, further columns
    are left out, and an empty table gives no rows.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.select("key", F.octet_length("text").cast("long").alias("n_bytes"), "text")
    kind = rows.schema["key"].dataType.simpleString()
    counted = rows.mapInArrow(
        lambda batches: _count_batches(batches, tokenizer_file), f"key {kind}, n_bytes bigint, n_tokens bigint"
    )
    return counted.withColumnRenamed("key", key)


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the
    context of ``CONTEXT_TOKENS`` tokens.  ``tokenizers`` is the folder with
    ``byte_bpe_50k.json``, by default the one TOKENIZER_DIR names."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(table_path(root, "documents"))
    counted = count_tokens(docs, f"{folder}/byte_bpe_50k.json")
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
