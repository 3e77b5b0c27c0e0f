"""Finding secrets in texts with a trigram index.

Secrets are rare, so most rules should look at few texts.  Every rule is a
regular expression, and most contain words that each match must hold.

1. From each expression follows a condition on trigrams (three bytes, A-Z as
   a-z): ``token *=`` needs ``tok``, ``oke`` and ``ken``.
2. The texts are indexed by these trigrams.  A segment of the index maps each
   trigram to the texts that hold it.
3. Intersecting and joining these lists as the condition says gives a rule's
   candidates; only they are searched with the expression itself.
4. A rule whose matches need no trigram, as for long hexadecimal numbers,
   searches all texts.

Texts go by a 64-bit hash in the index.  Should two share one, both become
candidates and the search still decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from iterprof.sources.report_writer import materialize
from iterprof.sources.tables import table_path

Batches = Iterator[pa.RecordBatch]
# One alternative needs all its trigrams; a clause needs one alternative; a
# condition needs all its clauses.
Clause = frozenset[frozenset[int]]

# Strings followed at once while an expression is read, and bytes indexed at once.
MAX_STRINGS = 64
CHUNK = 1 << 22
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has at least ``least``
    characters.  Only ASCII letters match in the other case."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Published forms of common credentials.
RULES = BASE_RULES + (
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    SecretRule("repository_token", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("payment_key", r"sk_live_[A-Za-z0-9]{24,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def _clause(strings: set[str]) -> list[Clause]:
    """What a text holding one of ``strings`` must contain."""
    folded = [FOLD[np.frombuffer(s.encode(), np.uint8)].tobytes() for s in strings]
    needs = {frozenset(int.from_bytes(s[i : i + 3]) for i in range(len(s) - 2)) for s in folded}
    return [] if frozenset() in needs else [frozenset(n for n in needs if not any(m < n for m in needs))]


def _read(items) -> tuple[set[str] | None, list[Clause]]:
    """Of a parsed expression: all strings it can match, if they are few, and
    the clauses that hold for every match."""
    whole, strings, clauses = True, {""}, []
    for code, value in items:
        own, needs = _read_item(code, value)
        if own is None or len(own) * len(strings) > MAX_STRINGS:
            clauses += _clause(strings) + needs
            whole, strings = False, own or {""}
            if own:
                clauses += _clause(own)
        else:
            strings = {s + o for s in strings for o in own}
    return (strings, []) if whole else (None, clauses + _clause(strings))


def _read_item(code, value) -> tuple[set[str] | None, list[Clause]]:
    if code is op.LITERAL:
        return {chr(value)}, []
    if code is op.IN and all(c is op.LITERAL for c, _ in value) and len(value) <= MAX_STRINGS:
        return {chr(v) for _, v in value}, []
    if code in (op.AT, op.ASSERT, op.ASSERT_NOT):
        return {""}, []
    if code in (op.SUBPATTERN, op.ATOMIC_GROUP):
        return _read(value[-1] if code is op.SUBPATTERN else value)
    if code is op.BRANCH:
        ways = [_read(v) for v in value[1]]
        if all(own is not None for own, _ in ways):
            return set().union(*(own for own, _ in ways)), []
        needs = [_clause(own) if own is not None else clauses for own, clauses in ways]
        return None, [frozenset().union(*(min(n, key=len) for n in needs))] if all(needs) else []
    if code in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
        least, most, inner = value
        own, needs = _read(inner)
        if own is not None and most == 1:
            return own | {""} if least == 0 else own, []
        if least == 0:
            return None, []
        return None, needs if own is None else _clause(own)
    return None, []


def trigram_condition(pattern: str) -> list[Clause]:
    """Trigrams that every text with a match of ``pattern`` contains; empty
    where nothing can be said."""
    strings, clauses = _read(_parser.parse(pattern))
    return list(dict.fromkeys(clauses if strings is None else _clause(strings)))


def _trigrams(conditions: Sequence[list[Clause]]) -> list[int]:
    return sorted({t for clauses in conditions for clause in clauses for way in clause for t in way})


def _segment(texts: pa.Array, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the trigram, place of the text) of all trigrams found."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    pairs = [np.empty(0, np.int64)]
    for start in range(int(offsets[0]), int(offsets[-1]), CHUNK):
        part = FOLD[data[start : min(start + CHUNK + 2, offsets[-1])]].astype(np.int32)
        number = numbers[(part[:-2] << 16) | (part[1:-1] << 8) | part[2:]]
        found = np.flatnonzero(number)
        text = np.searchsorted(offsets, found + start, "right") - 1
        inside = found + start + 2 < offsets[text + 1]
        pairs.append(np.unique(number[found[inside]].astype(np.int64) * len(texts) + text[inside]))
    return np.divmod(np.unique(np.concatenate(pairs)), max(1, len(texts)))


def _index(batches: Batches, trigrams: list[int]) -> Batches:
    numbers = np.zeros(1 << 24, np.uint16)
    numbers[trigrams] = np.arange(1, len(trigrams) + 1)
    for batch in batches:
        number, text = _segment(batch.column("text"), numbers)
        starts = np.flatnonzero(np.diff(number, prepend=0))
        names = batch.column("text_id").take(pa.array(text))
        lists = pa.ListArray.from_arrays(pa.array([*starts, len(text)], pa.int32()), names)
        keys = pa.array(np.array(trigrams, np.int32)[number[starts] - 1])
        yield pa.RecordBatch.from_arrays([pa.MapArray.from_arrays(pa.array([0, len(starts)], pa.int32()), keys, lists)], ["postings"])


def index_texts(texts: DataFrame, trigrams: list[int]) -> DataFrame:
    """Index of ``texts (text_id, text)`` by the given trigrams: a row per
    segment, whose ``postings`` map a trigram to the texts that hold it."""
    light = texts.select("text_id", "text")
    return light.mapInArrow(lambda b: _index(b, trigrams), "postings map<int, array<long>>")


def candidate_texts(index: DataFrame, conditions: dict[int, list[Clause]]) -> DataFrame:
    """(text_id, rules): the texts that meet conditions, and whose."""
    holding = lambda t: F.coalesce(F.try_element_at("postings", F.lit(t)), F.array().cast("array<long>"))
    every = lambda way: reduce(F.array_intersect, map(holding, sorted(way)))

    def meeting(clauses: list[Clause]) -> Column:
        return reduce(F.array_intersect, [reduce(F.array_union, map(every, sorted(c, key=sorted))) for c in clauses])

    lists = [F.struct(F.lit(rule).alias("rule"), meeting(c).alias("texts")) for rule, c in conditions.items()]
    met = index.select(F.explode(F.array(*lists)).alias("m")).select("m.rule", F.explode("m.texts").alias("text_id"))
    return met.groupBy("text_id").agg(F.collect_set("rule").alias("rules"))


SPANS = "key long, text_id long, rule int, start long, end long"


def _search(batches: Batches, rules: Sequence[SecretRule], everywhere: list[int] | None) -> Batches:
    found = [re.compile(r.pattern, re.ASCII) for r in rules]
    for batch in batches:
        rows = []
        chosen = [everywhere] * batch.num_rows if everywhere is not None else batch.column("rules").to_pylist()
        for at, (text, numbers) in enumerate(zip(batch.column("text"), chosen)):
            text = text.as_py() or ""
            for n in numbers:
                spans = [m.span() for m in found[n].finditer(text) if len(m[rules[n].group]) >= rules[n].least]
                rows += [(at, n, *s) for s in spans]
        at, *columns = (pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 4))
        names = [batch.column(c).take(at) for c in ("key", "text_id")]
        yield pa.RecordBatch.from_arrays([*names, columns[0].cast(pa.int32()), *columns[1:]], ["key", "text_id", "rule", "start", "end"])


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every match of ``rules`` in every whole text: one row per row of
    ``docs`` with its key and ``spans``, an array of (kind, start, end) in
    characters, end exclusive, by start and then by the order of the rules.

    Matches of one rule do not overlap; those of different rules may.  Null
    and empty texts have no spans.  ``key`` is a whole number; null and
    repeated keys are fine.
    """
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_id"))
    conditions = {i: trigram_condition(r.pattern) for i, r in enumerate(rules)}
    everywhere = [i for i, c in conditions.items() if not c]
    conditions = {i: c for i, c in conditions.items() if c}
    spans = texts.mapInArrow(lambda b: _search(b, rules, everywhere), SPANS)
    if conditions:
        index = materialize(index_texts(texts, _trigrams(list(conditions.values()))), "trigram_index")
        # Written first: where they are few, Spark leaves the texts in place.
        chosen = materialize(candidate_texts(index, conditions), "secret_candidates")
        checked = texts.join(chosen, "text_id").select("key", "text_id", "text", "rules")
        spans = spans.unionByName(checked.mapInArrow(lambda b: _search(b, rules, None), SPANS))
    # Equal rows find equal spans, which count once for each row.
    span = F.struct("start", "rule", "end")
    grouped = materialize(spans.groupBy("key", "text_id").agg(F.array_sort(F.collect_set(span)).alias("found")), "secret_spans")
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    shown = F.transform("found", lambda s: F.struct(F.get(kinds, s["rule"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    rows, other = texts.select("key", "text_id").alias("t"), grouped.alias("s")
    same = F.col("t.key").eqNullSafe(F.col("s.key")) & (F.col("t.text_id") == F.col("s.text_id"))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return rows.join(other, same, "left").select(F.col("t.key").alias(key), F.coalesce(shown, none).alias("spans"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document of the ``documents`` table: the number of
    each base kind, a digest of the base spans to compare two scans by, and
    all spans as ``kind:start:end`` joined by commas."""
    found = find_secrets(spark.read.parquet(table_path(root, "documents")))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = [r.kind for r in BASE_RULES]
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(of, base),
        F.sha2(text(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        text("spans").alias("spans"),
    )
