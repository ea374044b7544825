"""From raw documents to packed training sequences, stage by stage.

Each stage works on all rows that the one before kept. Its result is written as Parquet and read again, so a
stage can be repeated alone and a lost executor costs only its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.llm import exact_dedup, mixing, near_dedup, packing, quality
from claimflow.llm.encoding import tokenizer_file
from claimflow.llm.tables import read, stored


def select_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that read like those labelled good."""
    return quality.keep_selected(docs, read(spark, root, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of each group of similar texts."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lay documents out in training order, each as often as its source's weight asks for."""
    return mixing.curriculum(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents, with their places in sequences of 1024 tokens."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2, with_ids=True)


STAGES = [
    ("quality classifier", select_quality),
    ("exact dedup", drop_copies),
    ("near-duplicate join", drop_near_copies),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
