"""Quality rules learned as a decision list.

Sequential covering learns one rule after another from labelled documents: a
rule grows, threshold by threshold, until it holds hardly any good document,
and is then pruned on documents it has not seen.  What a rule covers is set
aside and the next rule is learned from the rest.  A rule reads like ``symbols
per word > 0.8 and words > 55: reject``; the list becomes one conditional
expression.

All counting is done by Spark over every labelled document; the driver sees
only counts per threshold, a few hundred numbers whatever the input.
Everything is built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from iterprof.sources.report_writer import materialize
from iterprof.sources.tables import table_path

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
WINDOW = 3

# Ratios that rules may test, from the statistics of `text_statistics`.
MEASURES = {
    "symbols_per_word": "n_symbols / n_words",
    "marks_per_word": "n_marks / n_words",
    "chars_per_word": "word_chars / n_words",
    "repeated_words": "n_repeat_words / n_words",
    "distinct_words": "n_distinct_words / n_words",
    "dup_lines": "n_dup_lines / n_lines",
}
BINS = 32
# A rule must be right this often on documents held back from its growth.
MIN_PRECISION = 0.9
MIN_COVERED = 5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once per row."""
    return F.transform(F.array(value), body)[0]


def count_chars(text: Column, chars: str) -> Column:
    """How often any of ``chars`` occurs in ``text``."""
    total = F.lit(0)
    for c in chars:
        total = total + F.length(text) - F.length(F.replace(text, F.lit(c), F.lit("")))
    return total


def repeated_words(words: Column, width: int = WINDOW) -> Column:
    """Words that lie in a window of ``width`` words found twice or more.

    Windows are compared by a 64-bit hash.  Equal hashes meet by sorting, so
    a text of n words takes n log n steps.
    """
    starts = F.size(words) - width

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), starts), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))

    def covered(hashes: Column) -> Column:
        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            same = lambda i, j: F.coalesce(F.get(s, i)["h"] == F.get(s, j)["h"], F.lit(False))
            found = F.filter(s, lambda x, i: same(i, i - 1) | same(i, i + 1))
            return F.array_sort(F.transform(found, lambda x: x["i"]))

        def total(at: Column) -> Column:
            # Each window adds what the next one does not cover.
            gaps = F.transform(at, lambda p, k: F.least(F.lit(width), F.coalesce(F.get(at, k + 1) - p, F.lit(width))))
            return F.aggregate(gaps, F.lit(0), lambda a, g: a + g)

        return let(let(pairs, repeated), total)

    several = lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))
    return F.when(starts < 1, F.lit(0)).otherwise(let(windows(words), several))


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Statistics of every whole text, one row per row of ``docs``: ``key``,
    text_id (a hash of the text), n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_marks,
    n_lines and n_distinct_words.

    Words are runs of anything but blanks, tabs and line ends.  Null texts
    have no words and all zeros.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key), F.xxhash64(text).alias("text_id"), t.alias("t"), F.btrim(t, F.lit(SPACE)).alias("core"))
    words = F.when(F.col("core") == "", F.array().cast("array<string>")).otherwise(F.split("core", "[ \\x09-\\x0D]+"))
    lines = F.filter(F.split("t", "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    # Every word but the last is followed by white space.
    counts = lambda w, l: F.struct(
        F.size(w).alias("n_words"),
        repeated_words(w).alias("n_repeat_words"),
        F.size(F.array_distinct(w)).alias("n_distinct_words"),
        F.size(l).alias("n_lines"),
        (F.size(l) - F.size(F.array_distinct(l))).alias("n_dup_lines"),
    )
    s = rows.select(
        key,
        "text_id",
        let(words, lambda w: let(lines, lambda l: counts(w, l))).alias("s"),
        F.length(F.translate("core", SPACE, "")).alias("word_chars"),
        count_chars(F.col("core"), SYMBOLS).alias("n_symbols"),
        count_chars(F.col("core"), "!").alias("n_marks"),
    )
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_lines", "n_distinct_words")
    own = {"word_chars", "n_symbols", "n_marks"}
    return s.select(key, "text_id", *[F.col(n if n in own else f"s.{n}").cast("long").alias(n) for n in names])


def base_failed() -> Column:
    """Too short, or more than half of the words lie in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def measure(name: str) -> Column:
    """A ratio of :data:`MEASURES`; zero where its divisor is zero."""
    over, _, under = MEASURES[name].partition(" / ")
    return F.when(F.col(under) > 0, F.col(over) / F.col(under)).otherwise(F.lit(0.0))


@dataclass(frozen=True)
class Threshold:
    """``measure > limit``, or ``<=`` where ``above`` is false."""

    measure: str
    above: bool
    limit: float

    @property
    def text(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.limit:.4g}"

    def column(self) -> Column:
        return measure(self.measure) > self.limit if self.above else measure(self.measure) <= self.limit


@dataclass(frozen=True)
class Rule:
    """A conjunction of tests; documents that pass all of them are rejected."""

    tests: tuple[Threshold, ...]

    @property
    def text(self) -> str:
        return " and ".join(t.text for t in self.tests)

    def column(self) -> Column:
        out = F.lit(True)
        for t in self.tests:
            out = out & t.column()
        return out


def rejected_by(rules: Sequence[Rule]) -> Column:
    """Text of the first rule that rejects a document, else null."""
    out = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        out = out.when(rule.column(), F.lit(rule.text))
    return out


def _limits(rows: DataFrame) -> dict[str, list[float]]:
    """Candidate limits of each measure: its quantiles, each value once."""
    shares = [i / BINS for i in range(1, BINS)]
    found = rows.agg(*[F.percentile_approx(measure(m), shares, 10_000).alias(m) for m in MEASURES]).first()
    return {m: sorted(set(found[m] or [])) for m in MEASURES}


def _counts(rows: DataFrame, limits: dict[str, list[float]]) -> dict[str, list[tuple[int, int]]]:
    """Good and bad documents per measure and bin, bins counted upwards."""

    def place(m: str) -> Column:
        below = F.filter(F.array(*map(F.lit, limits[m])), lambda limit: limit < measure(m))
        return F.struct(F.lit(m).alias("m"), F.size(below).alias("bin"))

    bins = [place(m) for m in MEASURES if limits[m]]
    if not bins:
        return {}
    each = rows.select("good", F.explode(F.array(*bins)).alias("b"))
    found = each.groupBy("b.m", "b.bin").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    out = {m: [(0, 0)] * (len(limits[m]) + 1) for m in MEASURES if limits[m]}
    for r in found.collect():
        out[r["m"]][r["bin"]] = (r["good"], r["bad"])
    return out


def _best_test(counts: dict[str, list[tuple[int, int]]], limits: dict[str, list[float]]) -> tuple[Threshold | None, int]:
    """The test that gains most: bad documents kept times the growth of their
    share in bits.  Also how many good documents it still covers."""
    from math import log2

    best, best_gain, left = None, 1e-9, 0
    for m, bins in counts.items():
        good, bad = (sum(x) for x in zip(*bins))
        if not bad:
            continue
        below_good = below_bad = 0
        for limit, (g, b) in zip(limits[m], bins):
            below_good, below_bad = below_good + g, below_bad + b
            for above, g2, b2 in ((False, below_good, below_bad), (True, good - below_good, bad - below_bad)):
                if b2 and (gain := b2 * (log2(b2 / (b2 + g2)) - log2(bad / (good + bad)))) > best_gain:
                    best, best_gain, left = Threshold(m, above, limit), gain, g2
    return best, left


def _centred(test: Threshold, rows: DataFrame) -> Threshold:
    """``test`` with its limit halfway between the values it leaves out and
    the nearest bad document it covers, so that good documents a little
    beyond the ones seen stay."""
    value = measure(test.measure)
    bad = F.when(~F.col("good") & test.column(), value)
    outside = F.when(~test.column(), value)
    near, last = (F.min(bad), F.max(outside)) if test.above else (F.max(bad), F.min(outside))
    found = rows.agg(near.alias("near"), last.alias("last")).first()
    if found["near"] is None or found["last"] is None:
        return test
    return Threshold(test.measure, test.above, (found["near"] + found["last"]) / 2)


def _pruned(tests: Sequence[Threshold], held: DataFrame) -> Rule | None:
    """The beginning of ``tests`` that does best on held-back documents, if
    it is precise enough."""
    prefixes = [Rule(tuple(tests[: i + 1])) for i in range(len(tests))]
    sums = []
    for i, r in enumerate(prefixes):
        sums += [F.count_if(r.column() & F.col("good")).alias(f"g{i}"), F.count_if(r.column() & ~F.col("good")).alias(f"b{i}")]
    found = held.agg(*sums).first()
    scored = []
    for i, r in enumerate(prefixes):
        good, bad = found[f"g{i}"], found[f"b{i}"]
        if good + bad >= MIN_COVERED and bad >= MIN_PRECISION * (good + bad):
            scored.append(((bad - good) / (bad + good), bad, -i, r))
    return max(scored, key=lambda s: s[:3])[3] if scored else None


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Learn a decision list from ``labelled``: statistics of documents with a
    boolean ``good`` and a number ``fold`` from 0 to 2; fold 0 is held back.

    Learning ends when no further rule is precise enough.  Every rule covers
    documents that are then set aside, so it always ends; without labels of
    both kinds the list is empty.
    """
    limits = _limits(labelled)
    rules: list[Rule] = []
    while True:
        rest = labelled.where(rejected_by(rules).isNull())
        grown, tests, good = rest.where("fold != 0"), [], 1
        while good:
            test, good = _best_test(_counts(grown, limits), limits)
            if test is None:
                break
            test = _centred(test, grown)
            tests.append(test)
            grown = grown.where(test.column())
        rule = _pruned(tests, rest.where("fold = 0")) if tests else None
        if rule is None:
            return rules
        rules.append(rule)


def _learned(stats: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules learned from the labelled documents among ``stats``: statistics by
    doc_id, with base_failed."""
    known = labels.where("quality is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(3)).alias("fold")
    return learn_rules(materialize(stats.where("not base_failed").join(known, "doc_id").select("*", fold), "labelled_statistics"))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every row of ``docs (doc_id, text)``.

    Adds to :func:`text_statistics`: base_failed, rule (text of the rule that
    rejects the document, else null) and kept.  Rules are learned from
    ``labels (doc_id, quality)``, where quality 1 is good, over the documents
    that pass the base test; null labels are left out, and a document with
    repeated labels counts for each.
    """
    stats = materialize(text_statistics(docs).withColumn("base_failed", base_failed()), "text_statistics")
    rule = rejected_by(_learned(stats, labels))
    judged = stats.withColumn("rule", F.when(~F.col("base_failed"), rule))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Keep or reject every document of the ``documents`` table by rules
    learned from the ``labels`` table."""
    read = lambda name: spark.read.parquet(table_path(root, name))
    return judge_documents(read("documents"), read("labels"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the rules reject, all columns
    unchanged.  The verdict hangs on the text alone: of two texts with one id
    only the poor one goes.

    Once the rules are known, every row is judged where it lies.  That takes the
    statistics twice, but no text is ever shuffled or written."""
    stats = materialize(text_statistics(docs).withColumn("base_failed", base_failed()), "text_statistics")
    rule = rejected_by(_learned(stats, labels))
    rows = text_statistics(docs.select(F.struct("*").alias("row"), "text"), "row")
    # Through an array, so that Spark does not work them out anew for every test.
    measured = rows.select("row", F.inline(F.array(F.struct(*[c for c in rows.columns if c != "row"]))))
    return measured.where(~base_failed() & rule.isNull()).select("row.*")
