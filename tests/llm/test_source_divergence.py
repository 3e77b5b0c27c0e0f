"""Distances between sources against a sum over every term."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from iterprof.llm import source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
DOCS = "text string, lang string, source string, terms int, `index` int"


def expected(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    out, docs = set(), [(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), g or "", s or "") for t, g, s in rows]
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    for lang in {g for _, g, _ in docs}:
        spread = Counter(w for t, g, _ in docs if g == lang for w in set(t))
        kept = [w for w, n in spread.items() if n >= min_docs]

        def shares(count: Counter) -> dict:
            total = sum(count[w] for w in kept)
            return {w: 1 + 10**9 * (count[w] + 2) // (total + 2 * len(kept)) for w in kept}

        counts = {s: Counter(w for t, g, x in docs if (g, x) == (lang, s) for w in t) for _, g, s in docs if g == lang}
        usual = shares(sum(counts.values(), Counter()))
        own = {s: shares(c) for s, c in counts.items()}
        for s, p in own.items():
            pairs = [(o, sum(apart(p[w], q[w]) for w in kept)) for o, q in own.items() if o != s]
            terms = [(w, apart(p[w], usual[w])) for w in kept if counts[s][w] and p[w] > usual[w]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, i, v, n + 1) for n, (i, v) in enumerate(items) if part == "pair" or n < top}
    return out


def test_distances_equal_a_sum_over_all_terms(spark):
    rng = random.Random(3)
    word = lambda s: rng.choice(["Common", "ÄÖ", "der\x85x", f"own{s}", f"t{chr(97 + rng.randrange(26))}", "a_b", "\U0001f600"])
    rows = [(" ".join(word(s) for _ in range(rng.randint(0, 30))), rng.choice(["en", "de", None, "", "x\0y"]), s) for s in ("s1", "s2", "S2", None) for _ in range(60)]
    rows += [(None, "en", "silent"), ("rare words", "fr", "a"), ("rare", "fr", "b"), (None, None, None)]
    docs = spark.createDataFrame([(*r, 1, 1) for r in rows], DOCS)
    found = [tuple(r) for r in source_divergence.source_divergence(docs, min_docs=4, top=3).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows, 4, 3)


def test_no_term_in_enough_documents(spark):
    docs = spark.createDataFrame([("a b", "en", "x", 1, 1), ("a", "en", "y", 1, 1)], DOCS)
    assert {tuple(r) for r in source_divergence.source_divergence(docs).collect()} == {("en", "x", "pair", "y", 0, 1), ("en", "y", "pair", "x", 0, 1)}
    assert source_divergence.source_divergence(docs.where(F.lit(False))).isEmpty()


def test_texts_may_be_split_in_small_batches(monkeypatch):
    texts = ["Ab c-d", None, "", "é f", "g"] * 3
    batch = pa.record_batch({"text": texts, "lang": ["en", None, "de"] * 5, "source": ["s"] * 15})
    whole = pa.Table.from_batches(source_divergence._terms([batch])).to_pylist()
    monkeypatch.setattr(source_divergence, "BATCH_TEXTS", 2)
    assert pa.Table.from_batches(source_divergence._terms([batch])).to_pylist() == whole
    assert whole[0]["terms"] == ["en\0ab", "en\0c", "en\0d"]
