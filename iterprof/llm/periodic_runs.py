"""Repetitions that fill a stretch of text: word loops, repeated menus, stuck
generators.

A *run* is a stretch of words with period ``q``: words ``q`` apart are equal.
It has at least two periods and ``MIN_WORDS`` words, and cannot be made longer.
Runs are found by seed and extend, for all texts of a batch at once:

1. In a run of period ``q`` at least ``q`` neighbouring words equal those ``q``
   further on.  So for periods from ``2b`` to ``4b`` any run holds a word
   sequence of length ``b`` that starts at a multiple of ``b`` and occurs again
   one period later.  Sequences of every power of two are numbered, equal
   ones of a text alike; those that occur once are not looked at again.
2. Each such seed is paired with its other occurrences in reach.  There are
   ``n / b`` seeds with ``2b`` places each: at most ``2n`` pairs per length,
   however repetitive the text.
3. Pairs of one lag lie on a diagonal.  A seed that begins where the one
   before it on the same lag ended is covered already.  Only the two ends
   of such a chain are extended, by halving steps.

Work and memory grow with the words of a text times the logarithm of their
number.  A text is handled whole by one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iterprof.llm.words import split_words

Batches = Iterator[pa.RecordBatch]

MIN_WORDS = 12
# Text handled at once, unless a single text is longer.
CHUNK = 1 << 22


def _numbered(keys: np.ndarray, places: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Number equal keys alike: (number of each of ``n`` places, or -1 where
    the key occurs once; the other places)."""
    _, number, count = np.unique(keys, return_inverse=True, return_counts=True)
    again = count[number] > 1
    out = np.full(n, -1, np.int32)
    out[places[again]] = number[again]
    return out, places[again]


def find_runs(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs as (start, end, period), by start, then period.

    ``words`` numbers the words of several texts in a row, ``texts`` says which
    text each belongs to.  No run crosses from one text into the next.
    """
    n = len(words)
    number, places = _numbered(texts.astype(np.int64) * (int(words.max(initial=0)) + 1) + words, np.arange(n), n)
    levels, b, found = [number], 1, [np.empty((3, 0), np.int64)]
    while len(places):
        # Sequences twice as long: two neighbours that both occur again.
        places = places[places + b < n]
        places = places[levels[-1][places + b] >= 0]
        keys = levels[-1][places].astype(np.int64) * n + levels[-1][places + b]
        number, places = _numbered(keys, places, n)
        levels.append(number)
        b *= 2
        found.append(_extended(levels, *_seed_pairs(number, places, 1 if b == 2 else 2 * b, 4 * b), b))
    start, end, period = np.concatenate(found, axis=1)
    long = end - start >= np.maximum(MIN_WORDS, 2 * period)
    start, end, period = start[long], end[long], period[long]
    # A stretch also has the multiples of its period; the smallest counts.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[first], end[first], period[first]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _seed_pairs(number: np.ndarray, places: np.ndarray, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(seed, lag) for all seeds and their occurrences ``least`` to ``most``
    (exclusive) words further on."""
    n, width = len(number), most // 4
    seeds = places[places % width == 0]
    index = np.sort(number[places].astype(np.int64) * n + places)
    base = number[seeds].astype(np.int64) * n
    first = np.searchsorted(index, base + np.minimum(seeds + least, n))
    count = np.searchsorted(index, base + np.minimum(seeds + most, n)) - first
    at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    seed = np.repeat(seeds, count)
    return seed, index[at] % n - seed


def _extended(levels: list[np.ndarray], seed: np.ndarray, lag: np.ndarray, width: int) -> np.ndarray:
    """The longest stretch around each chain of seeds on one lag, as rows
    start, end and period."""
    order = np.lexsort((seed, lag))
    seed, lag = seed[order], lag[order]
    head = np.ones(len(seed), bool)
    head[1:] = (lag[1:] != lag[:-1]) | (seed[1:] != seed[:-1] + width)
    tail = np.append(head[1:], True)[: len(head)]
    start, end, lag = seed[head], seed[tail] + width, lag[head]
    last = len(levels[0]) - 1
    for number in reversed(levels[:-1]):
        width //= 2
        before = np.maximum(start - width, 0)
        same = (start >= width) & (number[before] >= 0) & (number[before] == number[before + lag])
        start = np.where(same, before, start)
        after = np.minimum(end + lag, last)
        same = (end + lag <= last) & (number[after] >= 0) & (number[after - lag] == number[after])
        end = np.where(same, end + width, end)
    return np.stack([start, end + lag, lag])


def _describe(batches: Batches) -> Batches:
    for batch in batches:
        texts = batch.column("text").cast(pa.large_string()).fill_null("")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        row = 0
        while row < len(texts):
            done = int(sizes[row - 1]) if row else 0
            last = max(row + 1, int(np.searchsorted(sizes, done + CHUNK, "right")))
            yield _described(batch.column("key")[row:last], texts[row:last])
            row = last


def _described(keys: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    words, ends = split_words(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(ends))
    start, end, period = find_runs(words.dictionary_encode().indices.to_numpy(), text)

    surplus = np.zeros(len(words) + 1, np.int64)
    np.add.at(surplus, start + period, 1)
    np.add.at(surplus, end, -1)
    kept = np.cumsum(surplus)[:-1] == 0
    lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(kept))[ends].astype(np.int32), words.filter(pa.array(kept)))
    runs = pa.StructArray.from_arrays([pa.array(v) for v in (start - ends[text[start]], end - start, period)], ["start", "length", "period"])
    runs = pa.ListArray.from_arrays(np.searchsorted(start, ends).astype(np.int32), runs)
    collapsed = pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())
    return pa.RecordBatch.from_arrays([keys, runs, collapsed], ["key", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, ``runs`` as an array of (start,
    length, period) in words from 0, by start and then period, and
    ``collapsed``, the text with only the first period of every run, its words
    joined by single blanks.

    Words are what lies between blanks, tabs and line ends, compared exactly.
    Null and empty texts have no runs and collapse to an empty text.  ``key`` is
    a whole number; null and repeated keys are kept.
    """
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    found = texts.mapInArrow(_describe, "key long, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    return found.select(F.col("key").alias(key), "runs", "collapsed")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the longest of them (``start``,
    ``length``, ``period`` and how often the period fits, in thousandths), and
    digests of all runs and of the collapsed text, to compare two results by.
    Ties go to the earlier start, then to the smaller period."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = periodic_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.less")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("-1000 * longest.less div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
