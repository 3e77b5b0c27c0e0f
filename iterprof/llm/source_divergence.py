"""How much the sources of a language differ in their words.

A source that hardly resembles the others of its language is either valuable
or broken; the words it uses far more than the language as a whole tell which.

1. A count vectorizer turns every document into an exact sparse vector over the
   terms found in at least ``MIN_DOCS`` documents of its language.  Terms
   carry their language, so one pass builds all vocabularies.
2. The vectors are added up per source and per language.
3. Two sources differ by the sum over all terms of ``(p - q)^2 / (p + q)``, p and q
   being the term's smoothed shares.  Most terms are missing in most sources
   and share one value there, so only terms that occur are looked at: each
   source by its counts alone, then the terms two sources have in common.

Shares are whole numbers of :data:`UNIT` parts and all sums are exact.  The
vocabulary passes through Spark's driver, as the vectorizer works that way; it grows
with the number of terms in use, not with the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from iterprof.llm.words import split_words
from iterprof.sources.report_writer import materialize, scratch_dir
from iterprof.sources.tables import table_path

UNIT = 1_000_000_000
MIN_DOCS = 10
TOP_TERMS = 10
# Bytes of a text as terms have them: A-Z as a-z, and a blank for all else in
# ASCII.  Characters beyond ASCII are letters.
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[65:91] += 32
LETTERS[[*range(65), *range(91, 97), *range(123, 128)]] = 32
# Texts split at once; their words take several times the space of the texts.
BATCH_TEXTS = 1000
# Parts a term from its language; no term contains it.
MARK = "\0"
GROUP = ["lang", "source"]
VECTORS = "lang string, source string, counts struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_TEXTS):
            yield _terms_of(batch.slice(start, BATCH_TEXTS))


def _terms_of(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts, lang, source = (batch.column(c).cast(pa.large_string()).fill_null("") for c in ("text", "lang", "source"))
    places = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[places[0] : places[-1]]
    folded = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(places - places[0]), pa.py_buffer(LETTERS[data]))
    words, starts = split_words(folded)
    of = pa.array(np.repeat(np.arange(len(texts)), np.diff(starts)))
    named = pc.binary_join_element_wise(lang.take(of), words, pa.scalar(MARK, pa.large_string()))
    terms = pa.ListArray.from_arrays(starts.astype(np.int32), named.cast(pa.string()))
    return pa.RecordBatch.from_arrays([lang.cast(pa.string()), source.cast(pa.string()), terms], [*GROUP, "terms"])


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the vectors of each (lang, source) within a batch."""
    for batch in batches:
        lang, source = (batch.column(c).dictionary_encode() for c in GROUP)
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        index = batch.column("indices").flatten().to_numpy()
        width = int(index.max(initial=0)) + 1
        keys = np.repeat(group, batch.column("indices").value_lengths().to_numpy()) * width + index
        found, place = np.unique(keys, return_inverse=True)
        total = np.bincount(place, batch.column("values").flatten().to_numpy(), len(found)).astype(np.int64)
        group, index = np.divmod(found, width)
        of = np.divmod(group, max(1, len(source.dictionary)))
        names = [c.dictionary.take(pa.array(at)) for c, at in zip((lang, source), of)]
        yield pa.RecordBatch.from_arrays([*names, pa.array(index.astype(np.int32)), pa.array(total)], [*GROUP, "index", "n"])


def document_vectors(docs: DataFrame, min_docs: int = MIN_DOCS) -> tuple[DataFrame, DataFrame]:
    """Sparse term counts of every row of ``docs (text, lang, source)``, as
    (lang, source, indices, values), and the vocabulary as (index, lang, term)."""
    spark = docs.sparkSession
    tokens = docs.select("text", "lang", "source").mapInArrow(_terms, "lang string, source string, terms array<string>")
    # Read twice: to find the vocabulary and to count.
    tokens = materialize(tokens, "document_terms")
    # A vocabulary may not be empty: a term without a language is always in it.
    filler = spark.range(min_docs).select(F.array(F.lit("")).alias("terms"))
    vectorizer = CountVectorizer(inputCol="terms", outputCol="counts", minDF=min_docs, vocabSize=2**31 - 1)
    model = vectorizer.fit(tokens.select("terms").unionByName(filler))
    path = scratch_dir(spark, "term_vectors")
    model.transform(tokens).select(*GROUP, "counts").write.parquet(path)
    vectors = spark.read.schema(VECTORS).parquet(path).select(*GROUP, "counts.indices", "counts.values")
    known = spark.createDataFrame(list(enumerate(model.vocabulary)), "index int, name string").where("name != ''")
    at = F.length("name") - F.length(F.substring_index("name", MARK, -1))
    vocabulary = known.select("index", F.substring("name", F.lit(1), at - 1).alias("lang"), F.substring_index("name", MARK, -1).alias("term"))
    return vectors, materialize(vocabulary, "vocabulary")


def _share(count: Column | str, total: str = "total", terms: str = "terms") -> Column:
    """Smoothed share of a term; the product can pass 64 bits."""
    return F.expr(f"1 + (cast({UNIT} as decimal(20, 0)) * ({count} + 2)) div ({total} + 2 * {terms})")


def _apart(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})"


def _with_shares(counts: DataFrame, groups: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """``groups`` with their totals and the share of a missing term, and
    ``counts`` with the share of each term."""
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("used"))
    groups = groups.join(totals, keys, "left").withColumns({"total": F.coalesce("total", F.lit(0)), "used": F.coalesce("used", F.lit(0))})
    groups = materialize(groups.withColumn("rest", F.when(F.col("terms") > 0, _share("0"))), "term_totals")
    return groups, counts.join(groups.drop("used"), keys).withColumn("p", _share("n"))


def _pair_values(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """(lang, source, item, value) for each two sources of a language."""
    other = groups.select("lang", F.col("source").alias("item"), F.col("rest").alias("other_rest"), F.col("used").alias("other_used"))
    pairs = groups.join(other, "lang").where("source != item")
    # Each source against the share that the other gives to a missing term;
    # terms of one count weigh the same.
    sizes = counts.groupBy(*GROUP, "p").agg(F.count(F.lit(1)).alias("same"))
    alone = sizes.join(other, "lang").where("source != item")
    alone = alone.groupBy("lang", "source", "item").agg(F.sum(F.expr(f"same * ({_apart('p', 'other_rest')})")).alias("value"))
    both_ways = alone.unionByName(alone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    # Terms that both have were counted against missing ones twice.
    mine = counts.select("lang", "index", "source", "p", "rest")
    theirs = counts.select("lang", "index", F.col("source").alias("item"), F.col("p").alias("q"), F.col("rest").alias("other_rest"))
    change = f"{_apart('p', 'q')} - {_apart('p', 'other_rest')} - {_apart('rest', 'q')} + {_apart('rest', 'other_rest')}"
    shared = mine.join(theirs, ["lang", "index"]).where("source < item").groupBy("lang", "source", "item").agg(F.sum(F.expr(change)).alias("value"))
    shared = shared.unionByName(shared.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    missing = pairs.select("lang", "source", "item", F.expr(f"coalesce((terms - used - other_used) * ({_apart('rest', 'other_rest')}), 0)").alias("value"))
    return missing.unionByName(both_ways).unionByName(shared).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Per source of each language in ``docs (text, lang, source)``: its
    distance from every other source of the language (part ``pair``), and the
    ``top`` terms by which it stands out from the language (part ``term``).

    Returns lang, source, part, item (the other source or the term), value
    and rank, the largest value first and ties by item.  Null texts, languages
    and sources count as empty ones.  A language without terms in enough
    documents has distances of 0 and no terms.
    """
    vectors, vocabulary = document_vectors(docs, min_docs)
    partial = vectors.mapInArrow(_sums, "lang string, source string, index int, n long")
    counts = materialize(partial.groupBy(*GROUP, "index").agg(F.sum("n").alias("n")), "source_terms")
    groups = vectors.select(*GROUP).distinct().join(vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left")
    groups = materialize(groups.withColumn("terms", F.coalesce("terms", F.lit(0))), "sources")
    sized, shares = _with_shares(counts, groups, GROUP)
    whole = counts.groupBy("lang", "index").agg(F.sum("n").alias("n"))
    _, usual = _with_shares(whole, groups.select("lang", "terms").distinct(), ["lang"])
    shares = materialize(shares, "source_shares")

    pairs = _pair_values(sized, shares)
    above = shares.join(usual.select("lang", "index", F.col("p").alias("q")), ["lang", "index"]).where("p > q")
    terms = above.join(vocabulary, ["lang", "index"]).select(*GROUP, F.col("term").alias("item"), F.expr(_apart("p", "q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))
    ranked = lambda rows, part: rows.select(*GROUP, F.lit(part).alias("part"), "item", F.col("value").cast("long").alias("value"), rank.alias("rank"))
    return ranked(pairs, "pair").unionByName(ranked(terms, "term").where(F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Differences between the sources of the ``documents`` table."""
    return source_divergence(spark.read.parquet(table_path(root, "documents")).select("text", "lang", "source"))
