"""Chat formatting of reply trees.

A reply tree holds messages that answer one another; every path from the
root to a leaf is one possible conversation.  Paths are enumerated by
iterative self-joins that double their reach each time, so a path of a
thousand replies takes ten joins.  Branches are ranked by score and each
chosen path is written as one training text with its loss mask.  Everything
is built-in functions.

Template: every turn is ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Inside
roles and texts, control strings are broken by a word joiner (U+2060) after
their first character, and word joiners of the text are doubled, so every
text can be restored exactly and no text can fake a turn.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from iterprof.sources.report_writer import materialize

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that chat templates and tokenizers in common use read as control.
CONTROL = (
    START, SEP, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
)
BREAK = "\u2060"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Text in which no control string is left; see the module notes."""
    openings = "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL)
    return F.regexp_replace(F.replace(text, F.lit(BREAK), F.lit(BREAK * 2)), f"({openings})", f"$1{BREAK}")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, f"{BREAK}({BREAK}?)", "$1")


def reply_chains(turns: DataFrame) -> DataFrame:
    """Conversations ``(conv_id, turn, role, text)`` as reply trees: each row
    answers the row before it.

    Rows are ordered by turn, then role, then text, so repeated turns stay in
    as replies of their own.  ``tree`` wraps conv_id, so that null is an id
    like any other.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    n = F.row_number().over(order).cast("long")
    rows = turns.select(F.struct("conv_id").alias("tree"), n.alias("node"), "role", "text")
    parent = F.when(F.col("node") > 1, F.col("node") - 1)
    return rows.select("tree", "node", parent.alias("parent"), "role", "text", F.length("text").alias("score"))


def leaf_paths(replies: DataFrame) -> DataFrame:
    """Every root-to-leaf path of ``replies (tree, node, parent)`` as rows
    (tree, leaf, node, steps), ``steps`` counting from the leaf upwards.

    A parent that does not exist or is not earlier than its reply (a smaller
    node) makes the reply a root; thus no path can run in a circle.
    """
    known = replies.select("tree", F.col("node").alias("parent"))
    links = replies.where("parent < node").select("tree", "node", "parent").join(known, ["tree", "parent"], "left_semi")
    jumps = materialize(links.select("tree", "node", F.col("parent").alias("up")), "reply_jumps")
    inner = jumps.select("tree", F.col("up").alias("node"))
    leaves = replies.select("tree", "node").join(inner, ["tree", "node"], "left_anti")
    paths = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("steps"))
    reach = 1
    while not jumps.isEmpty():
        # paths reach up to `reach` replies above each leaf; jumps lead
        # exactly `reach` replies up.
        further = paths.join(jumps, ["tree", "node"]).select(
            "tree", "leaf", F.col("up").alias("node"), (F.col("steps") + reach).alias("steps")
        )
        paths = materialize(paths.unionByName(further), "reply_paths")
        second = jumps.select("tree", F.col("node").alias("up"), F.col("up").alias("top"))
        jumps = materialize(
            jumps.join(second, ["tree", "up"]).select("tree", "node", F.col("top").alias("up")), "reply_jumps"
        )
        reach *= 2
    return paths


def format_trees(replies: DataFrame, branches: int = 1) -> DataFrame:
    """Format the best ``branches`` paths of every reply tree.

    ``replies`` has tree, node, parent, role, text and score; a branch scores
    the sum over its messages, ties go to the smaller leaf.  Returns tree,
    leaf, rank, n_turns, formatted and loss_spans: the [start, end) character
    ranges of the assistant's texts in ``formatted``, the only text a model
    should learn from.

    Null roles and texts count as empty, null scores as zero.  Rows that
    repeat a (tree, node) pair count once.  An empty table gives no rows.
    """
    replies = materialize(replies.dropDuplicates(["tree", "node"]), "replies")
    paths = leaf_paths(replies)
    nodes = paths.join(replies.drop("parent"), ["tree", "node"])
    # Where every tree has a single path there is nothing to rank.
    if paths.where("steps = 0").groupBy("tree").count().where("count > 1").isEmpty():
        ranked = nodes.withColumn("rank", F.lit(1))
    else:
        scores = nodes.groupBy("tree", "leaf").agg(F.sum(F.coalesce("score", F.lit(0))).alias("total"))
        best = Window.partitionBy("tree").orderBy(F.desc("total"), "leaf")
        chosen = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
        ranked = nodes.join(chosen.drop("total"), ["tree", "leaf"])
    blank = lambda c: F.coalesce(F.col(c), F.lit(""))
    head = F.concat(F.lit(START), escape(blank("role")), F.lit(SEP))
    turns = ranked.select(
        "tree", "leaf", "rank", "steps", head.alias("head"), escape(blank("text")).alias("body"),
        (F.col("role") == LEARNED_ROLE).alias("learned"),
    )
    size = F.length("head") + F.length("body") + len(END)
    before = Window.partitionBy("tree", "leaf", "rank").orderBy(F.desc("steps")).rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head"))
    turn = F.struct((-F.col("steps")).alias("at"), F.concat("head", "body", F.lit(END)).alias("turn"))
    span = F.when(F.col("learned"), F.struct("start", (F.col("start") + F.length("body")).alias("end")))
    grouped = placed.groupBy("tree", "leaf", "rank").agg(
        F.count(F.lit(1)).alias("n_turns"),
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"),
    )
    text = F.array_join(F.transform("turns", lambda t: t["turn"]), "")
    return grouped.select("tree", "leaf", "rank", "n_turns", text.alias("formatted"), "loss_spans")


def read_turns(formatted: Column) -> Column:
    """Turns of a formatted text as an array of (role, text), restored."""
    pieces = F.split(formatted, re.escape(END))
    turns = F.slice(pieces, F.lit(1), F.size(pieces) - 1)

    def parse(turn: Column) -> Column:
        at = F.instr(turn, SEP)
        role = turn.substr(F.lit(len(START) + 1), at - len(START) - 1)
        return F.struct(unescape(role).alias("role"), unescape(turn.substr(at + len(SEP), F.length(turn))).alias("text"))

    return F.transform(turns, parse)


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, restored, with nothing in between."""
    part = lambda s: unescape(formatted.substr((s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))
    return F.array_join(F.transform(spans, part), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation of ``turns (conv_id, turn, role, text)`` and
    describe each from the formatted text alone.

    Returns conv_id, n_turns, turns_sha256 (over role, newline, text, newline
    of every turn), loss_chars and loss_sha256 (over the text under the loss
    mask) and formatted_chars.  Two loads with equal digests train a model on
    the same conversations.
    """
    chats = format_trees(reply_chains(turns))
    read = chats.select("tree", "formatted", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "tree.conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
