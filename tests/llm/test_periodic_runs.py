"""Repetitions against a comparison of every text with itself at every lag."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa

from iterprof.llm import periodic_runs

DOCS = "doc_id long, text string, runs int, words string"


def expected(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs."""
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        i = 0
        while i + period < n:
            start = i
            while i + period < n and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(12, 2 * period):
                found.setdefault((start, i + period), period)
            i += 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(rng: random.Random) -> list[str]:
    """Random words, often with a repetition that may have a flaw."""
    n = rng.choice([0, 1, 12, 40, 150])
    words = [f"w{rng.randrange(rng.choice([1, 2, 3, 60]))}" for _ in range(n)]
    if n > 12 and rng.random() < 0.7:
        a, period = rng.randrange(n), rng.randint(1, n // 3)
        words = [words[i if i < a else min(n - 1, a + (i - a) % period)] for i in range(n)]
        if rng.random() < 0.5:
            words[rng.randrange(n)] = "flaw"
    return words


def test_runs_equal_every_lag_compared():
    rng = random.Random(7)
    for _ in range(400):
        texts = [made_up_words(rng) for _ in range(rng.randint(1, 4))]
        flat = [w for t in texts for w in t]
        numbers = np.unique(flat, return_inverse=True)[1].astype(np.int32) if flat else np.empty(0, np.int32)
        start, end, period = periodic_runs.find_runs(numbers, np.repeat(np.arange(len(texts)), [len(t) for t in texts]))
        first = np.cumsum([0] + [len(t) for t in texts])
        want = [(s + f, n, p) for f, t in zip(first, texts) for s, n, p in expected(t)]
        assert list(zip(start, end - start, period)) == want


def test_texts_collapse_and_read_back(spark):
    rng = random.Random(8)
    texts = [" \t".join(made_up_words(rng)) + "\n" for _ in range(60)] + ["a B " * 30 + "a b", "é\x85\xa0 " * 20, " ", "", None, "x " * 300_000]
    rows = [(i if i % 9 else None, t, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS).coalesce(1)
    for (key, text, *_), r in zip(rows, periodic_runs.periodic_runs(docs).collect()):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = expected(words) if len(words) < 1000 else [(0, 300_000, 1)]
        surplus = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert (r.doc_id, [tuple(x) for x in r.runs]) == (key, runs)
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in surplus)
    assert periodic_runs.periodic_runs(docs.limit(0)).isEmpty()


def test_digests(spark):
    text = "q " + "a b c " * 5 + "z " * 15
    first, none = periodic_runs.run_digests(spark.createDataFrame([(1, text, 1, "x"), (2, None, 1, "x")], DOCS)).orderBy("doc_id").collect()
    # Both runs have 15 words; the earlier one is the longest by the rule on ties.
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 1, 15, 3, 5000)
    assert first.runs_sha256 == hashlib.sha256(b"1,15,3\n16,15,1\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"q a b c z").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(none) == (2, 0, None, None, None, None, nothing, nothing)


def test_texts_may_be_handled_in_small_chunks(monkeypatch):
    rng = random.Random(5)
    texts = [" ".join(made_up_words(rng)) for _ in range(40)] + [None, ""]
    batch = pa.record_batch({"key": list(range(42)), "text": texts})
    whole = pa.Table.from_batches(periodic_runs._describe([batch])).to_pylist()
    monkeypatch.setattr(periodic_runs, "CHUNK", 100)
    assert pa.Table.from_batches(periodic_runs._describe([batch])).to_pylist() == whole
