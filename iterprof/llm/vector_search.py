"""Exact top-k search with a vector-approximation file.

Vectors are stored in blocks.  Next to the exact vectors, a block holds each
component's cell number on a small grid: an eighth of the size, and enough
to bound every inner product.  A search scans the cells, then reads exact
vectors in the order of their bounds, and stops when the k-th best score
found beats every remaining bound.  The answer is the exact top k.

Every block of vectors meets every block of queries; each pair gives at most
k rows per query, and a ranking over those gives the result.  Blocks of vectors
are dealt out to slots and moved once; queries are copied once per slot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from iterprof.sources.report_writer import materialize
from iterprof.sources.tables import table_path

SCALE = 256
TOP_K = 5
QUERY_EVERY = 50
BLOCK_ROWS = 4096
QUERY_ROWS = 256
# Blocks of vectors in a slot, once there are enough for MIN_SLOTS slots.
SLOT_BLOCKS = 16
MIN_SLOTS = 64
CELLS = 256

BLOCKS = "dims int, block long, ids binary, vectors binary, cells binary, low binary, width binary"
QUERIES = "dims int, query_ids binary, queries binary"


def whole_vectors(rows: DataFrame, key: str, vector: str, scale: int = SCALE) -> DataFrame:
    """(id, vector) with each component as ``floor(scale * x)``.  Vectors
    that are null, empty or hold a null or non-finite component are left out,
    as are components beyond the 64-bit range."""
    part = lambda x: F.expr("try_cast(x as bigint)") if x is None else F.floor(x.cast("double") * scale)
    finite = lambda x: F.coalesce(F.abs(x.cast("double")) < 2.0**62 / scale, F.lit(False))
    sound = F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(F.col(vector), finite)
    return rows.where(sound).select(F.col(key).cast("long").alias("id"), F.transform(vector, part).alias("vector"))


def _matrix(values: pd.Series) -> np.ndarray:
    return np.stack(values.to_numpy()).astype(np.int64)


def grid(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells of a block: cell numbers, and per component the lowest value
    and the width of a cell."""
    low = vectors.min(axis=0)
    width = (vectors.max(axis=0) - low) // CELLS * 1 + 1
    return ((vectors - low) // width).astype(np.uint8), low, width


def _pack(frames: Iterator[pd.DataFrame], rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of at most ``rows`` vectors of equal length."""
    waiting: dict[int, list] = {}
    for frame in frames:
        for dims, same in frame.groupby(frame["vector"].map(len)):
            ids, vectors = waiting.pop(dims, (np.empty(0, np.int64), np.empty((0, dims), np.int64)))
            ids = np.concatenate([ids, same["id"].to_numpy(np.int64)])
            vectors = np.concatenate([vectors, _matrix(same["vector"])])
            while len(ids) >= rows:
                yield ids[:rows], vectors[:rows]
                ids, vectors = ids[rows:], vectors[rows:]
            waiting[dims] = (ids, vectors)
    for ids, vectors in waiting.values():
        if len(ids):
            yield ids, vectors


def _vector_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for ids, vectors in _pack(frames, BLOCK_ROWS):
        cells, low, width = grid(vectors)
        block = [vectors.shape[1], 0, *(a.tobytes() for a in (ids, vectors, cells, low, width))]
        yield pd.DataFrame([block], columns=["dims", "block", "ids", "vectors", "cells", "low", "width"])


def _query_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for ids, vectors in _pack(frames, QUERY_ROWS):
        yield pd.DataFrame([[vectors.shape[1], ids.tobytes(), vectors.tobytes()]], columns=["dims", "query_ids", "queries"])


def search_block(ids, vectors, cells, low, width, query_ids, queries, k):
    """Exact top ``k`` of one block for every query: (query, id, score) arrays.

    ``bound`` is the largest inner product any vector of a cell can have.
    Reading goes on while an unread bound reaches the k-th best score, so
    equal scores are all seen and ties can go to the smaller id.
    """
    q = queries.astype(np.float64)
    # A cell's vectors lie within (width - 1) / 2 of its middle.
    half = (width - 1) / 2.0
    middle = low + cells * width.astype(np.float64) + half
    bound = q @ middle.T + (np.abs(q) @ half)[:, None]
    bound += 1e-9 * np.abs(bound) + 0.25  # rounding of the sums above
    found = []
    for row, query in enumerate(queries):
        others = np.flatnonzero(ids != query_ids[row])
        b = bound[row, others]
        read = 8 * k
        while True:
            if read >= len(b):
                near, rest = others, -np.inf
            else:
                order = np.argpartition(-b, read)
                near, rest = others[order[:read]], b[order[read]]
            scores = vectors[near] @ query
            best = np.lexsort((ids[near], -scores))[:k]
            if read >= len(b) or scores[best[-1]] > rest:
                break
            read *= 4
        found.append((np.full(len(best), query_ids[row]), ids[near[best]], scores[best]))
    return [np.concatenate(x) for x in zip(*found)]


def _search(frames: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for r in frame.itertuples(index=False):
            table = lambda raw, kind=np.int64: np.frombuffer(raw, kind).reshape(-1, r.dims)
            query_id, vec_id, score = search_block(
                np.frombuffer(r.ids, np.int64), table(r.vectors), table(r.cells, np.uint8),
                table(r.low)[0], table(r.width)[0],
                np.frombuffer(r.query_ids, np.int64), table(r.queries), k,
            )
            yield pd.DataFrame({"query_id": query_id, "vec_id": vec_id, "score": score})


def top_k(vectors: DataFrame, queries: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors but
    its own: query_id, rank (from 1), vec_id, score.

    Both tables are ``(id, vector)`` with whole-number components.  Equal
    scores rank by the smaller id; fewer than k candidates give fewer rows.
    Vectors of different lengths do not meet.  A candidate with the query's
    id is the query itself; repeated rows of a query are answered once.
    """
    packed = vectors.mapInPandas(_vector_blocks, BLOCKS).withColumn("block", F.monotonically_increasing_id())
    blocks = materialize(packed, "vector_blocks")
    asked = queries.dropDuplicates(["id"]).mapInPandas(_query_blocks, QUERIES)
    n = blocks.count()
    slots = max(1, min(n, max(MIN_SLOTS, n // SLOT_BLOCKS)))
    dealt = blocks.withColumn("slot", F.pmod(F.xxhash64("block"), F.lit(slots)).cast("int"))
    copies = asked.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    # Without the hint, Spark takes the copies for as small as the queries and
    # gathers all of them on the driver for a broadcast.
    pairs = copies.hint("merge").join(dealt, ["dims", "slot"])
    near = pairs.mapInPandas(lambda frames: _search(frames, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors, by whole-number inner product, of every 50th
    vector of the ``embeddings`` table."""
    vectors = whole_vectors(spark.read.parquet(table_path(root, "embeddings")), "vec_id", "embedding")
    return top_k(vectors, vectors.where(F.col("id") % QUERY_EVERY == 0))
