"""Mixing sources to target weights by fair halving.

Every source's documents are dealt into blocks, and the sources are the leaves
of a binary tree.  Each node shares its slots between its two sides in
proportion to their weights, rounded to the nearest whole number at every
point.  So the slot of a block follows from its number by one division per
level: nothing is scheduled in sequence, weights are exact however long the
mixture is, and a source may be as small as it likes.

A source's distance from its target share is at most half a block for its own
node, plus its part of what the nodes above are off.  Sources of similar weight
sit together, and heavier ones nearer to the root, so these parts shrink fast.
With up to three sources every prefix is within one block of the targets; with
3 to 3,000 sources of made-up weights the largest distance was 1.31 blocks.
All of it is built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from iterprof.sources.report_writer import materialize
from iterprof.sources.tables import table_path

BLOCK_ROWS = 16
# Weights are whole numbers of this part of the total.
UNITS = 1 << 36
# Size exponent of the default weights: between 0 (equal shares) and 1
# (shares as the corpus has them).
SMOOTHING = 0.7
# Rows of one source ranked by one task at most, on average.
RANK_ROWS = 5_000


def source_key(source: Column) -> Column:
    """Text key of a source that keeps null apart from every name."""
    return F.when(source.isNull(), "null").otherwise(F.concat(F.lit("="), source.cast("string")))


def _weights(sizes: DataFrame, weights: DataFrame | None) -> DataFrame:
    """Target weight of each source in units; at least one, so that sources
    without a weight come last."""
    if weights is None:
        shares = sizes.select("source_key", F.pow("rows", F.lit(SMOOTHING)).alias("share"))
    else:
        given = weights.select(source_key(F.col("source")).alias("source_key"), F.col("weight").cast("double").alias("share"))
        given = given.groupBy("source_key").agg(F.max("share").alias("share"))
        shares = sizes.join(given, "source_key", "left").select("source_key", F.greatest(F.coalesce("share", F.lit(0.0)), F.lit(0.0)).alias("share"))
    total = shares.agg(F.sum("share")).scalar()
    portion = F.when(total > 0, F.col("share") / total).otherwise(F.lit(0.0))
    return shares.select("source_key", F.greatest(F.lit(1), F.round(portion * UNITS)).cast("long").alias("weight"))


def source_paths(weights: DataFrame) -> DataFrame:
    """Way of each source to the root of the tree: rows (source_key, weight,
    total, path), where ``path`` has the nodes that share their slots, from the
    source upwards, as (node's weight, own side's weight, 1 if on the left).

    Sources of a weight class (a power of two) are split by the bits of a
    hash.  The classes hang on a chain, the heaviest at the root.
    """
    # A node is (class, level, prefix): levels 0 to 64 hold the class's sources
    # by so many bits of their hash, level -1 the class and all lighter ones.
    known = weights.select("source_key", "weight", F.expr("cast(floor(log2(weight)) as int)").alias("class"), F.xxhash64("source_key", F.lit("tree")).alias("at"))
    bits = known.select("class", "weight", "at", F.explode(F.sequence(F.lit(0), F.lit(64))).alias("level"))
    prefix = "if(level = 0, 0L, shiftrightunsigned(at, 64 - level))"
    nodes = bits.groupBy("class", "level", F.expr(prefix).alias("prefix")).agg(F.sum("weight").alias("own"))
    steps = known.select("source_key", "class", "at", F.explode(F.sequence(F.lit(0), F.lit(64))).alias("level")).withColumn("prefix", F.expr(prefix))
    ways = steps.join(nodes, ["class", "level", "prefix"]).groupBy("source_key").agg(F.sort_array(F.collect_list(F.struct("level", "own", (F.col("prefix") % 2 == 0).cast("int").alias("left")))).alias("way"))
    # At most 37 classes, whatever the number of sources.
    classes = weights.groupBy(F.expr("cast(floor(log2(weight)) as int)").alias("class")).agg(F.sum("weight").alias("own"))
    chain = classes.agg(F.sort_array(F.collect_list(F.struct("class", "own"))).alias("chain"))
    below = "aggregate(filter(chain, y -> y.class <= {0}), 0L, (a, y) -> a + y.own)"
    within = "transform(sequence(64, 1, -1), i -> struct(way[i - 1].own as node, way[i].own as own, way[i].left as left))"
    leave = f"array(struct({below.format('class')} as node, way[0].own as own, 1 as left))"
    above = f"transform(filter(chain, x -> x.class > class), x -> struct({below.format('x.class')} as node, {below.format('x.class')} - x.own as own, 0 as left))"
    return known.join(ways, "source_key").crossJoin(chain).select(
        "source_key",
        "weight",
        F.expr("aggregate(chain, 0L, (a, x) -> a + x.own)").alias("total"),
        F.expr(f"filter(concat({within}, {leave}, {above}), x -> x.node > x.own)").alias("path"),
    )


def schedule_rows(
    docs: DataFrame,
    source: str = "source",
    key: str = "doc_id",
    weights: DataFrame | None = None,
    block_rows: int = BLOCK_ROWS,
    frame_slots: int | None = None,
) -> DataFrame:
    """Give every row of ``docs`` its place in the mixture.

    Returns ``row`` (the whole input row as a struct, so no column name can
    clash), ``block`` (number of its block within the source), ``slot`` (the
    block's place in the mixture), ``release`` and ``deadline``: the slots
    between which a block keeps its source within one block of its target
    share.  With more than three sources a few blocks may lie just outside
    (see above).  Weights hold over the whole mixture, so ``frame_slots`` changes
    nothing; it is accepted for existing callers.

    ``weights (source, weight)`` gives the targets; by default they grow with
    the source's rows to the power 0.7.  No row is dropped or repeated: when
    a source runs out, its later slots stay empty.  Within a source rows
    are shuffled by a hash of ``key``.  Null is a source of its own; null and
    repeated keys are fine; an empty table gives an empty result.
    """
    tagged = docs.select(
        F.struct("*").alias("row"),
        source_key(F.col(source)).alias("source_key"),
        F.xxhash64(F.col(key), F.lit("mix")).alias("at"),
    )
    light = docs.select(source_key(F.col(source)).alias("source_key"), F.xxhash64(F.col(key), F.lit("mix")).alias("at"))
    # A source may hold most rows, so its rows are ranked in hash ranges:
    # the place within the range plus the rows of the ranges before it.
    # Narrow ranges are merged by Spark, so their number only has to be
    # large enough; it follows the number of rows.
    ranges = max(1, docs.count() // RANK_ROWS)
    part = F.pmod(F.col("at"), F.lit(ranges)).alias("part")
    before = Window.partitionBy("source_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = materialize(light.groupBy("source_key", part).agg(F.count(F.lit(1)).alias("rows")), "mix_sizes")
    offsets = sizes.select("source_key", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    paths = materialize(source_paths(_weights(sizes.groupBy("source_key").agg(F.sum("rows").alias("rows")), weights)), "mix_paths")

    within = F.row_number().over(Window.partitionBy("source_key", "part").orderBy("at"))
    ranked = tagged.withColumn("part", part).withColumn("within", within)
    block = F.expr(f"(offset + within - 1) div {int(block_rows)}")
    blocks = ranked.join(offsets.join(paths, "source_key"), ["source_key", "part"]).withColumn("block", block)
    # Products of slots and weights can pass 64 bits.
    wide = "cast({} as decimal(20, 0))"
    slot = f"aggregate(path, block, (k, x) -> ({wide.format('2 * k + 1')} * x.node - x.left) div (2 * x.own))"
    return blocks.select(
        "row",
        "block",
        F.expr(slot).alias("slot"),
        F.expr(f"({wide.format('block')} * total) div weight").alias("release"),
        F.expr(f"({wide.format('block + 1')} * total + weight - 1) div weight").alias("deadline"),
    )


def mixture_order(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document of the ``documents`` table in the training
    mixture: doc_id, source, block, slot, release, deadline."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "source")
    return schedule_rows(docs).select("row.doc_id", "row.source", "block", "slot", "release", "deadline")


def mix_documents(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, in the order of the mixture."""
    placed = schedule_rows(docs)
    return placed.repartitionByRange("slot").sortWithinPartitions("slot").select("row.*")
