"""Byte-level BPE encoding and decoding with one global dictionary of words.

1. Every text is split into words by the tokenizer's pattern.  A stretch of
   documents (a *section*) lists its distinct words once and keeps each text
   as positions in that list.
2. The lists meet by word hash: each distinct word of the whole corpus is
   encoded once, and its token ids go back to every section that holds it.
3. Each section's texts are put together again from the ids, by position.

Only distinct words cross the network.  Sections are written to shared
scratch before their words are dealt out, so a task that runs again finds the
same sections.  Decoding looks up the bytes of each token id.
"""

from __future__ import annotations

import base64
import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iterprof.llm.packing import packed, unpacked
from iterprof.llm.token_counts import segments
from iterprof.sources.report_writer import scratch_dir
from iterprof.sources.tables import table_path

# The vocabulary's split pattern; its matches are encoded one by one.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SECTION_CHARS = 1 << 25
SECTION_WORDS = 1 << 20
PART_CHARS = 1 << 20
# Rows are handed to Spark in batches of about so many bytes.
BATCH_BYTES = 1 << 22
# Distinct words encoded by one task, on average.
BUCKET_WORDS = 1 << 20

Batches = Iterator[pa.RecordBatch]
SECTIONS = "key {key}, section long, positions binary, bucket long, words binary, sizes binary, places binary"


@lru_cache(maxsize=2)
def token_bytes(ranks_file: str) -> list[bytes]:
    """Bytes of every token, by id, from a file of base64 tokens and ranks."""
    with open(ranks_file, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


@lru_cache(maxsize=2)
def _encoder(ranks_file: str):
    import tiktoken

    ranks = {token: i for i, token in enumerate(token_bytes(ranks_file))}
    return tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _split(batches: Batches, schema: pa.Schema, buckets: int) -> Batches:
    """A row per text with its word positions, and per section and bucket a
    row with the words that belong there: their bytes in one piece, their sizes
    and their places in the section."""
    import regex

    find = regex.compile(PATTERN).findall
    section, places, chars = uuid.uuid4().int >> 65, {}, 0

    def words() -> pa.RecordBatch:
        bucket = np.fromiter((zlib.crc32(w.encode()) % buckets for w in places), np.int64, len(places))
        order = np.argsort(bucket, kind="stable")
        ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
        full = np.flatnonzero(np.diff(ends))
        listed = pa.array(places, pa.string()).take(pa.array(order))
        at = np.frombuffer(listed.buffers()[1], np.int32)[: len(listed) + 1]
        data = memoryview(listed.buffers()[2] or b"")
        parts = [(at[ends[b] : ends[b + 1] + 1], order[ends[b] : ends[b + 1]]) for b in full]
        return pa.RecordBatch.from_arrays([
            pa.nulls(len(full), schema.field("key").type), pa.array([section] * len(full), pa.int64()), pa.nulls(len(full), pa.binary()),
            pa.array(full, pa.int64()), pa.array([data[a[0] : a[-1]].tobytes() for a, _ in parts], pa.binary()),
            pa.array([packed(np.diff(a)) for a, _ in parts], pa.binary()), pa.array([packed(o) for _, o in parts], pa.binary()),
        ], names=schema.names)

    def texts() -> pa.RecordBatch:
        keys = pa.concat_arrays(waiting_keys)
        return pa.RecordBatch.from_arrays([
            keys, pa.array([section] * len(keys), pa.int64()), pa.array(waiting, pa.binary()),
            *(pa.nulls(len(keys), schema.field(c).type) for c in ("bucket", "words", "sizes", "places")),
        ], names=schema.names)

    waiting, waiting_keys, held = [], [], 0
    for batch in batches:
        for at, text in enumerate(batch.column("text")):
            codes = [
                np.fromiter((places.setdefault(w, len(places)) for w in find(part)), np.int64)
                for part in segments(text.as_py(), PART_CHARS)
            ]
            chars += len(text.as_py())
            waiting.append(packed(np.concatenate(codes)))
            waiting_keys.append(batch.column("key").slice(at, 1))
            held += len(waiting[-1])
            full = chars > SECTION_CHARS or len(places) > SECTION_WORDS
            if full or held > BATCH_BYTES:
                yield texts()
                waiting, waiting_keys, held = [], [], 0
            if full:
                if places:
                    yield words()
                section, places, chars = uuid.uuid4().int >> 65, {}, 0
    if waiting:
        yield texts()
    if places:
        yield words()


def _encode_words(table: pa.Table, ranks_file: str) -> pa.Table:
    """Ids of the words of one bucket, each distinct word encoded once; a row
    per section with its places, the ids of each and how many they are."""
    lengths = [unpacked(v) for v in table.column("sizes").to_pylist()]
    at = np.cumsum(np.concatenate([[0], *lengths]), dtype=np.int64)
    data = b"".join(table.column("words").to_pylist())
    coded = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(data)).dictionary_encode()
    encode = _encoder(ranks_file).encode_ordinary
    ids = [encode(w) for w in coded.dictionary.to_pylist()]
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    every = np.concatenate([np.array(i, np.int64) for i in ids])
    which = coded.indices.to_numpy()
    starts = np.cumsum(sizes) - sizes
    rows = np.cumsum([0, *map(len, lengths)])
    counts, values = [], []
    for a, b in zip(rows[:-1], rows[1:]):
        counts.append(packed(sizes[which[a:b]]))
        values.append(packed(every[_ranges(starts[which[a:b]], sizes[which[a:b]])]))
    return pa.table({"section": table.column("section"), "places": table.column("places"), "counts": pa.array(counts, pa.binary()), "ids": pa.array(values, pa.binary())})


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for ``size`` numbers each, one after another."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


class SectionIds:
    """Token ids of a section's words, by place in its list."""

    def __init__(self, folder: str, section: int):
        import pyarrow.parquet as pq
        from pyarrow import fs

        store, path = fs.FileSystem.from_uri(f"{folder}/section={section}")
        files = [f.path for f in store.get_file_info(fs.FileSelector(path)) if f.path.endswith(".parquet")]
        rows = pa.concat_tables([pq.ParquetFile(f, filesystem=store).read() for f in files])
        column = lambda name: np.concatenate([unpacked(v) for v in rows.column(name).to_pylist()]).astype(np.int64)
        places, counts, self.ids = column("places"), column("counts"), column("ids")
        self.starts, self.counts = np.empty(len(places), np.int64), np.empty(len(places), np.int64)
        self.starts[places], self.counts[places] = np.cumsum(counts) - counts, counts

    def of(self, positions: np.ndarray) -> np.ndarray:
        return self.ids[_ranges(self.starts[positions], self.counts[positions])]


def _assemble(batches: Batches, folder: str) -> Batches:
    known, words = None, None
    for batch in batches:
        found, first, size = [], 0, 0

        def rows(last: int) -> pa.RecordBatch:
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).astype(np.int32)))
            return pa.RecordBatch.from_arrays([batch.column("key").slice(first, last - first), ids], ["key", "ids"])

        for at, (section, packed) in enumerate(zip(batch.column("section").to_pylist(), batch.column("positions").to_pylist())):
            if packed and section != known:
                known, words = section, SectionIds(folder, section)
            found.append(words.of(unpacked(packed)) if packed else np.empty(0, np.int64))
            size += 4 * len(found[-1])
            if size > BATCH_BYTES:
                yield rows(at + 1)
                found, first, size = [], at + 1, 0
        if found:
            yield rows(batch.num_rows)


def encode_texts(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every row's whole text: key, ids (array of int).

    ``ranks_file`` holds base64 tokens with their ranks and must be readable
    by every executor.  Control strings in texts are ordinary text.  Null and
    empty texts give an empty array; null and repeated keys are kept; other
    columns are left out.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = texts.schema["key"].dataType.simpleString()
    spark = docs.sparkSession
    declared = SECTIONS.format(key=kind)
    arrow = to_arrow_schema(spark.createDataFrame([], declared).schema)
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    # Words repeat less than once in eight characters; see BUCKET_WORDS.
    buckets = 1 + chars // (8 * BUCKET_WORDS)
    path = scratch_dir(spark, "bpe_sections")
    texts.mapInArrow(lambda b: _split(b, arrow, buckets), declared).write.option("compression", "zstd").parquet(path)
    sections = spark.read.parquet(path)

    lists = sections.where("bucket is not null").select("section", "bucket", "words", "sizes", "places")
    coded = lists.groupBy("bucket").applyInArrow(
        lambda table: _encode_words(table, ranks_file), "section long, places binary, counts binary, ids binary"
    )
    folder = scratch_dir(spark, "bpe_words")
    coded.repartition("section").write.partitionBy("section").option("compression", "zstd").parquet(folder)
    rows = sections.where("positions is not null").select("key", "section", "positions")
    return rows.mapInArrow(lambda b: _assemble(b, folder), f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def _digest(batches: Batches, ranks_file: str) -> Batches:
    tokens = token_bytes(ranks_file)
    numbers = [str(i) for i in range(len(tokens))]
    sha = lambda data: hashlib.sha256(data).hexdigest()
    for batch in batches:
        n, ids, texts = [], [], []
        for row in batch.column("ids"):
            found = row.values.to_pylist()
            n.append(len(found))
            ids.append(sha(" ".join(map(numbers.__getitem__, found)).encode()))
            texts.append(sha(b"".join(map(tokens.__getitem__, found))))
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())],
            ["key", "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def _decode(batches: Batches, ranks_file: str) -> Batches:
    tokens = token_bytes(ranks_file)
    for batch in batches:
        texts = [b"".join(map(tokens.__getitem__, row.values.to_pylist())) for row in batch.column("ids")]
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(texts, pa.binary())], ["key", "bytes"])


def decode_ids(encoded: DataFrame, ranks_file: str, key: str = "doc_id") -> DataFrame:
    """Bytes of every row's token ids: key, bytes.  Null ids count as none."""
    return _by_row(encoded, key, lambda b: _decode(b, ranks_file), "bytes binary")


def _by_row(encoded: DataFrame, key: str, body, columns: str) -> DataFrame:
    rows = encoded.select(F.col(key).alias("key"), F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(body, f"key {kind}, {columns}").withColumnRenamed("key", key)


def document_token_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return doc_id, n_tokens
    and SHA-256 digests of the ids (decimal, joined by blanks) and of the
    decoded bytes.  ``tokenizers`` is the folder with
    ``byte_bpe_50k.tiktoken``, by default the one TOKENIZER_DIR names."""
    ranks = f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    encoded = encode_texts(spark.read.parquet(table_path(root, "documents")), ranks)
    return _by_row(encoded, "doc_id", lambda b: _digest(b, ranks), "n_tokens long, ids_sha256 string, decoded_sha256 string")
