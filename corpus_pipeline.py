"""Preparing the ``documents`` table for language-model training.

Each stage reads what the stage before it kept, written as Parquet, so a
stopped run loses one stage at most.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iterprof.llm import bpe_codec, mixing, near_copies, quality_rules
from iterprof.sources.report_writer import materialize
from iterprof.sources.tables import table_path


def reject_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the learned quality rules reject."""
    return quality_rules.keep_good(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order that mixes the sources by weight."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn every text into token ids: doc_id, part, row, ids.

    The mixture is the order in which the stage before wrote its files, which
    Spark does not keep when it reads them.  ``part`` and ``row`` hold each
    document's place: sorted by both, the result is the mixture."""
    part = F.regexp_extract("_metadata.file_name", r"^part-([0-9]+)", 1).cast("int")
    place = F.struct("doc_id", part, "_metadata.row_index").cast("struct<doc_id:bigint,part:int,row:bigint>")
    placed = docs.select(place.alias("place"), "text")
    encoded = bpe_codec.encode_texts(placed, os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken", key="place")
    return encoded.select("place.*", "ids")


STAGES = [
    ("quality rules", reject_poor),
    ("near copies", drop_copies),
    ("source mixing", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of the table folder ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
