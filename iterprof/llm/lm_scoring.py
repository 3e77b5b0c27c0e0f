"""Cross-entropy difference: how much more a document looks like the wanted
texts than like the corpus as a whole.

Two bigram models are trained alike, one on the wanted (target) texts, one on
every text (background), over the words of all texts.  A document's score is
the mean over its words of the target model's loss minus the background
model's; the lower, the better.

The models know every word and every pair of neighbours, so they grow with the
corpus and are never held in one place.  Documents are dealt into *blocks* by
key, n-grams into *parts* by hash.  A block sends each part the distinct
n-grams it has with its own counts; the part adds up what all blocks sent and
returns the totals in the same order.  So an n-gram of every document costs one
entry a block, and no row per occurrence is ever shuffled.

A document's own n-grams do not count when it is scored.  Otherwise each word
pair that only one wanted document has would speak for that document, and
against every other one with pairs of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iterprof.llm.text_hash import mixed, word_hashes
from iterprof.sources.tables import table_path

# Words of a block, and n-gram occurrences of a part, on average.
BLOCK_WORDS = 1_500_000
# Counts that the unigram model adds to every context, and to every word.
CONTEXT_PRIOR, WORD_PRIOR = 200.0, 0.5
# Stands before the first word of a text.
START = np.uint64(0x5851F42D4C957F2D)

MESSAGE = "part long, block long, n long, counts binary"


def _slices(batches, rows: int = 2000):
    for batch in batches:
        yield from (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def _distinct_words(batches):
    """Words of stretches of bounded length, each once."""
    waiting: list[np.ndarray] = []
    for part in _slices(batches):
        waiting.append(word_hashes(part.column("text"))[0])
        if sum(map(len, waiting)) > 8_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(waiting)).view(np.int64))], ["word"])
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(waiting)).view(np.int64))], ["word"])


def _lengths(batches):
    for part in _slices(batches):
        yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(np.diff(word_hashes(part.column("text"))[1]))], ["key", "words"])


def _pack(*columns: np.ndarray) -> bytes:
    """Whole numbers as runs of bytes, lowest first; high bytes are nearly
    always zero and compress to nothing."""
    data = np.concatenate([np.ascontiguousarray(c.astype("<u8").view(np.uint8).reshape(-1, 8).T).ravel() for c in columns])
    return pa.compress(data, codec="zstd", asbytes=True)


def _unpack(data: bytes, columns: int, n: int) -> np.ndarray:
    found = np.frombuffer(pa.decompress(data, decompressed_size=8 * n * columns, codec="zstd"), np.uint8)
    return np.ascontiguousarray(found.reshape(columns, 8, n).transpose(0, 2, 1)).view("<u8")[:, :, 0]


@dataclass(frozen=True)
class Sizes:
    """Of the background and the target texts: words, and texts with words.
    ``vocabulary`` counts the distinct words of all texts."""

    words: tuple[int, int]
    texts: tuple[int, int]
    vocabulary: int

    @property
    def blocks(self) -> int:
        return 1 + self.words[0] // BLOCK_WORDS


class Block:
    """The n-grams of some texts.  ``grams`` has the distinct ones in order of
    their hashes, whatever the order of the texts; ``word`` and ``pair`` have
    the place in it of every word, and of every word with the one before."""

    def __init__(self, texts: pa.Table) -> None:
        found = [word_hashes(part.column("text")) for part in _slices(texts.to_batches())]
        words = np.concatenate([np.empty(0, np.uint64), *(w for w, _ in found)])
        self.n = np.concatenate([np.empty(0, np.int64), *(np.diff(at) for _, at in found)])
        self.at = np.concatenate([[0], np.cumsum(self.n)])
        self.first = self.at[:-1][self.n > 0]
        before = np.roll(words, 1)
        before[self.first] = START
        pairs = mixed(before * np.uint64(0x9E3779B97F4A7C15) + words)
        self.grams, places = np.unique(np.concatenate([words, pairs]), return_inverse=True)
        self.word, self.pair = places[: len(words)], places[len(words) :]

    def counts(self, keep: np.ndarray) -> np.ndarray:
        """Occurrences of each n-gram in the texts to ``keep``."""
        of = np.repeat(keep, self.n)
        return np.bincount(self.word[of], minlength=len(self.grams)) + np.bincount(self.pair[of], minlength=len(self.grams))

    def own(self, grams: np.ndarray) -> np.ndarray:
        """For every word, how often its text has its n-gram."""
        text = np.repeat(np.arange(len(self.n)), self.n)
        _, at, n = np.unique(text * len(self.grams) + grams, return_inverse=True, return_counts=True)
        return n[at]


def _wanted(texts: pa.Table, keys: pa.Table) -> np.ndarray:
    return pc.is_in(texts.column("key"), value_set=keys.column("wanted").drop_null()).to_numpy()


def _send(texts: pa.Table, keys: pa.Table, parts: int) -> pa.Table:
    """Counts of a block's n-grams, for all and for wanted texts, by part."""
    block = Block(texts)
    counts = block.counts(np.ones(len(block.n), bool)), block.counts(_wanted(texts, keys))
    starts = np.array([(p << 64) // parts for p in range(parts)], np.uint64)
    cuts = [*np.searchsorted(block.grams, starts).tolist(), len(block.grams)]
    rows = []
    for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b > a:
            steps = np.diff(block.grams[a:b], prepend=np.uint64(0))
            rows.append((part, b - a, _pack(steps, *(c[a:b] for c in counts))))
    part, n, data = zip(*rows) if rows else ((), (), ())
    number = texts.column("block")[0].as_py() if len(texts) else 0
    return pa.table({"part": pa.array(part, pa.int64()), "block": pa.array([number] * len(part), pa.int64()), "n": pa.array(n, pa.int64()), "counts": pa.array(data, pa.binary())})


def _add_up(messages: pa.Table) -> pa.Table:
    """Answer every block's message with the totals over all blocks."""
    sizes = messages.column("n").to_pylist()
    sent = [_unpack(m.as_py(), 3, n) for m, n in zip(messages.column("counts"), sizes)]
    grams, at = np.unique(np.concatenate([np.cumsum(s[0], dtype=np.uint64) for s in sent]), return_inverse=True)
    totals = [np.bincount(at, np.concatenate([s[k] for s in sent]), len(grams)).astype(np.uint64) for k in (1, 2)]
    answers = [_pack(*(t[own] for t in totals)) for own in np.split(at, np.cumsum(sizes)[:-1])]
    return messages.set_column(messages.schema.get_field_index("counts"), "counts", pa.array(answers, pa.binary()))


def _score(texts: pa.Table, answers: pa.Table, sizes: Sizes) -> pa.Table:
    """Losses of a block's texts.  ``answers`` has the totals of its n-grams
    and, in rows of their own, the wanted keys."""
    block, wanted = Block(texts), _wanted(texts, answers)
    told = answers.filter(pc.is_valid(answers.column("part"))).sort_by("part")
    found = [_unpack(m.as_py(), 2, n) for m, n in zip(told.column("counts"), told.column("n").to_pylist())]
    totals = np.concatenate([np.empty((2, 0), np.uint64), *found], axis=1).astype(float)
    own_word, own_pair, means = block.own(block.word), block.own(block.pair), []
    for total, words, texts_in, mine in zip(totals, sizes.words, sizes.texts, (np.ones(len(wanted), bool), wanted)):
        less = np.repeat(mine, block.n)
        word = total[block.word] - less * own_word
        pair = total[block.pair] - less * own_pair
        context = np.roll(word, 1)
        context[block.first] = texts_in - less[block.first]
        share = (word + WORD_PRIOR) / (words - np.repeat(mine * block.n, block.n) + WORD_PRIOR * sizes.vocabulary)
        losses = -np.log((pair + CONTEXT_PRIOR * share) / (context + CONTEXT_PRIOR))
        sums = np.concatenate([[0.0], np.cumsum(losses)])
        means.append(np.where(block.n > 0, (sums[block.at[1:]] - sums[block.at[:-1]]) / np.maximum(block.n, 1), np.nan))
    columns = [pa.array(m, from_pandas=True) for m in (means[1], means[0], means[1] - means[0])]
    return pa.table([texts.column("key"), pa.array(block.n), *columns], ["key", "n_words", "target_loss", "background_loss", "difference"])


def measure(texts: DataFrame, wanted: DataFrame) -> Sizes:
    """Sizes of both models' texts; only sums reach the driver."""
    kind = texts.schema["key"].dataType.simpleString()
    lengths = texts.mapInArrow(_lengths, f"key {kind}, words long").where("words > 0")
    # Wanted keys grow with the corpus, so the join never counts on their
    # fitting into every task.
    tagged = lengths.join(wanted.distinct().hint("merge"), F.col("key") == F.col("wanted"), "left")
    sums = tagged.selectExpr("sum(words)", "sum(if(wanted is null, 0, words))", "count(*)", "count(wanted)").first()
    words, wanted_words, n, n_wanted = (int(x or 0) for x in sums)
    vocabulary = texts.select("text").mapInArrow(_distinct_words, "word long").distinct().count()
    return Sizes((words, wanted_words), (n, n_wanted), vocabulary)


def score_documents(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every row of ``docs``: key, n_words, target_loss,
    background_loss and difference (target minus background), as means per
    word in nats.

    ``target`` is a table of the keys of wanted documents; repeated and
    unknown keys change nothing.  Without any, the target model knows only
    its priors.  Texts without words, null ones included, have null losses.
    Rows of the same key are scored in the same task.

    After a word, what the chances of all words lack to one is the chance
    that the text ends there.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = texts.schema["key"].dataType.simpleString()
    wanted = target.toDF("wanted").select(F.col("wanted").try_cast(kind).alias("wanted")).where("wanted is not null")
    sizes = measure(texts, wanted)
    block = lambda column: F.pmod(F.xxhash64(column), F.lit(sizes.blocks)).alias("block")
    # Both uses of the texts by block read one shuffle.
    by_block = texts.select("key", "text", block("key")).groupBy("block")
    keys = wanted.select("wanted", block("wanted"))
    sent = by_block.cogroup(keys.groupBy("block")).applyInArrow(lambda t, k: _send(t, k, sizes.blocks), MESSAGE)
    answers = sent.groupBy("part").applyInArrow(_add_up, MESSAGE).unionByName(keys, allowMissingColumns=True)
    schema = f"key {kind}, n_words long, target_loss double, background_loss double, difference double"
    scored = by_block.cogroup(answers.groupBy("block")).applyInArrow(lambda t, a: _score(t, a, sizes), schema)
    return scored.withColumnRenamed("key", key)


def good_labels(labels: DataFrame) -> DataFrame:
    """Keys of documents labelled as good and not toxic."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def document_lm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score the ``documents`` against those that ``labels`` call good."""
    read = lambda name: spark.read.parquet(table_path(root, name))
    return score_documents(read("documents"), good_labels(read("labels")))
