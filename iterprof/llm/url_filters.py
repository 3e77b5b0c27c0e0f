"""URL filtering: host-and-path rules first, then an exact block list.

Rules are few and become one conditional expression, longest rule first.
The block list may be long.  It is stored as a *Bloom filter cascade*: the
first filter holds the listed keys, the second the unlisted keys of the
corpus that the first one lets through by mistake, the third the listed keys
that the second one holds by mistake, and so on until no mistake is left.
Built over every key the corpus has, the cascade answers exactly, and a row
is judged by bit tests alone, without a join.

Everything is built-in functions.  The filters of one shard take at most
``MAX_FILTER_BITS`` bits each; a longer list is split into shards by key
hash, and every shard judges its own rows with its own filters.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from iterprof.sources.report_writer import materialize
from iterprof.sources.tables import table_path

BITS_PER_KEY = 10
HASHES = 4
# 2^26 bits are 8 MiB of filter, sent to every task that judges rows.
MAX_FILTER_BITS = 1 << 26
MAX_LEVELS = 64

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for ``host`` and all its subdomains where the URL's path
    starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

# Words in host names that put a host on the block list, after the usual
# categories of public block lists: adult, gambling, pharmacy spam, tracking.
BLOCKED_WORDS = (
    "adult", "ads", "adserver", "bet", "bets", "casino", "clickbait", "gambling",
    "malware", "phishing", "pills", "poker", "porn", "spam", "track", "tracker",
    "viagra", "warez", "xxx",
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    A-Z in lower case; empty for null and for text without ``://``."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.translate(host, UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; may be empty."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, url.substr(at + F.lit(3), F.length(url))).otherwise(F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule], pick) -> Column:
    """``pick(rule)`` of the longest rule that fits, else null."""
    out = F.when(F.lit(False), F.lit(pick(Rule("", "", ""))))
    for r in sorted(rules, key=lambda r: (-len(r.text), r.text)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        out = out.when(fits, F.lit(pick(r)))
    return out


def _bit(key: Column, level: int, i: int, n_bits: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(n_bits).cast("long"))


def _filter_words(keys: DataFrame, level: int, n_bits: int) -> DataFrame:
    """One row ``(level, words)``: the Bloom filter of ``keys`` as 64-bit
    words.  Bits of equal words are merged before the shuffle."""
    bits = keys.select(
        F.explode(F.array(*[_bit(F.col("key"), level, i, n_bits) for i in range(HASHES)])).alias("b")
    )
    words = bits.groupBy(F.expr("b div 64").alias("id")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(b % 64 as int))")).alias("word")
    )
    every = keys.sparkSession.range(n_bits // 64)
    dense = every.join(words, "id", "left").select("id", F.coalesce("word", F.lit(0).cast("long")).alias("word"))
    packed = dense.agg(F.sort_array(F.collect_list(F.struct("id", "word"))).alias("w"))
    return packed.select(F.lit(level).alias("level"), F.transform("w", lambda x: x["word"]).alias("words"))


@dataclass(frozen=True)
class Cascade:
    """Filters of one shard, in order; ``levels`` holds (words table, bits)."""

    levels: tuple[tuple[DataFrame, int], ...]

    def listed(self, key: Column) -> Column:
        """Whether ``key`` is listed; exact for every key of the universe the
        cascade was built over."""
        verdict = F.lit(len(self.levels) % 2 == 1)
        for level in range(len(self.levels), 0, -1):
            verdict = F.when(~self.holds(key, level), F.lit(level % 2 == 0)).otherwise(verdict)
        return verdict

    def holds(self, key: Column, level: int) -> Column:
        table, n_bits = self.levels[level - 1]
        words = table.select("words").scalar()
        tests = []
        for i in range(HASHES):
            b = _bit(key, level, i, n_bits)
            word = F.get(words, F.floor(b / F.lit(64)).cast("int"))
            tests.append(F.getbit(word, F.pmod(b, F.lit(64)).cast("int")) == 1)
        return reduce(lambda a, b: a & b, tests)


def build_cascade(keys: DataFrame) -> Cascade:
    """Cascade over ``keys (key, listed)``: the distinct keys of the corpus,
    each with its exact membership.  Every level is a small table in the
    shared checkpoint folder."""
    cascade = Cascade(())
    while len(cascade.levels) < MAX_LEVELS:
        level = len(cascade.levels) + 1
        # Keys this level must hold: of the side whose turn it is, those
        # that every filter so far holds.
        members = keys.where(F.col("listed") == F.lit(level % 2 == 1))
        for done in range(1, level):
            members = members.where(cascade.holds(F.col("key"), done))
        n = members.count()
        if n == 0:
            return cascade
        n_bits = 64 * math.ceil(n * BITS_PER_KEY / 64)
        words = materialize(_filter_words(members, level, n_bits), "bloom_level")
        cascade = Cascade((*cascade.levels, (words, n_bits)))
    raise RuntimeError(f"no exact cascade within {MAX_LEVELS} levels")


def mark_listed(rows: DataFrame, key: str, listed: DataFrame, out: str = "listed") -> DataFrame:
    """``rows`` with a boolean column ``out``: whether column ``key`` is among
    the keys of ``listed`` (one column).

    Null keys are not listed.  Repeated rows and keys are fine; an empty list
    or an empty table gives no listed rows.
    """
    listed = listed.toDF("key").where(F.col("key").isNotNull()).distinct().withColumn("listed", F.lit(True))
    universe = rows.select(F.col(key).alias("key")).where(F.col("key").isNotNull()).distinct()
    keys = materialize(
        universe.join(listed, "key", "left").select("key", F.coalesce("listed", F.lit(False)).alias("listed")),
        "url_keys",
    )
    n = keys.where("listed").count()
    shards = max(1, math.ceil(n * BITS_PER_KEY / MAX_FILTER_BITS))
    shard_of = lambda c: F.pmod(F.xxhash64(c, F.lit("shard")), F.lit(shards))
    parts = []
    for s in range(shards):
        mine = F.lit(True) if shards == 1 else F.coalesce(shard_of(F.col(key)), F.lit(0)) == s
        cascade = build_cascade(keys if shards == 1 else keys.where(shard_of(F.col("key")) == s))
        verdict = F.coalesce(F.col(key).isNotNull() & cascade.listed(F.col(key)), F.lit(False))
        parts.append(rows.where(mine).withColumn(out, verdict))
    return reduce(DataFrame.unionByName, parts)


def blocked_hosts(hosts: DataFrame, words: Sequence[str] = BLOCKED_WORDS) -> DataFrame:
    """Of the hosts in column ``host``, those with a blocked word between
    dots and hyphens of their name."""
    parts = F.split("host", "[.-]")
    return hosts.where(F.arrays_overlap(parts, F.array(*[F.lit(w) for w in words])))


def filter_urls(pages: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, blocked: DataFrame | None = None) -> DataFrame:
    """Judge every row of ``pages (page_id, url)``.

    Returns page_id, host, path, rule (the text of the longest fitting rule,
    else null) and verdict: the rule's, or else ``block`` for hosts on the
    block list and ``allow`` for the rest.  ``blocked`` is a one-column table
    of hosts; by default it is drawn from the pages' own hosts by
    :func:`blocked_hosts`.  Null URLs and text without ``://`` have an empty
    host and path and are allowed unless a rule or the list says otherwise.
    Other columns of ``pages`` play no part.
    """
    parsed = pages.select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    )
    if blocked is None:
        blocked = blocked_hosts(parsed.select("host").distinct())
    judged = mark_listed(parsed, "host", blocked)
    host, path = F.col("host"), F.col("path")
    by_list = F.when(F.col("listed"), "block").otherwise("allow")
    return judged.select(
        "page_id",
        "host",
        "path",
        matching_rule(host, path, rules, lambda r: r.text).alias("rule"),
        F.coalesce(matching_rule(host, path, rules, lambda r: r.verdict), by_list).alias("verdict"),
        "listed",
    )


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every URL of the ``pages`` table."""
    return filter_urls(spark.read.parquet(table_path(root, "pages")))
