"""Exact duplicates by progressive refinement, with built-in functions only.

Texts are grouped by length and a hash of their first characters, which takes one pass and
a few bytes a row. Only the texts of groups that still hold several rows are hashed in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.tables import read, stored

PREFIX_CHARS = 256


def _text(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def _with_group_keys(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"_length": F.octet_length("_text"),
                             "_prefix": F.xxhash64(F.left("_text", F.lit(PREFIX_CHARS)))})


def _suspects(rows: DataFrame) -> DataFrame:
    """(length, prefix hash) groups of several rows: the only ones that can hold copies.

    They are stored, so that the join with them can split a group that holds many rows.
    """
    return stored(_with_group_keys(rows).groupBy("_length", "_prefix").count()
                  .filter("count > 1").drop("count"), "copy-suspects")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text that several rows share: ``text_sha256``, ``keep_id``, ``group_size``.

    ``keep_id`` is the largest id of the group. A null text counts as empty; null ids never
    win against others. Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_col).alias("_id"), _text(text_col).alias("_text"))
    survivors = _with_group_keys(rows).join(_suspects(rows), ["_length", "_prefix"], "left_semi")
    return (survivors.groupBy(F.sha2("_text", 256).alias("text_sha256"))
            .agg(F.max("_id").alias("keep_id"), F.count("*").alias("group_size"))
            .filter("group_size > 1"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document: which row of its equal texts stays, and how many there are.

    Returns the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Rows that
    repeat both id and text come back once but count in ``group_size``. An empty table
    gives an empty result.
    """
    # Stored, as Spark would otherwise hash the texts in full before the refinement; and so a common text can be split.
    groups = stored(copy_groups(docs, id_col, text_col), "copies")
    rows = (docs.select(F.col(id_col).alias(id_col), F.sha2(_text(text_col), 256).alias("text_sha256"))
            .groupBy(id_col, "text_sha256").agg(F.count("*").alias("_rows")))
    keep = F.when(F.col("group_size").isNull(), F.col(id_col)).otherwise(F.col("keep_id"))
    return (rows.join(groups, "text_sha256", "left")
            .select(F.col(id_col), keep.alias("keep_id"),
                    F.coalesce("group_size", "_rows").alias("group_size"),
                    F.col(id_col).eqNullSafe(keep).alias("kept"), "text_sha256"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without copies: of equal texts exactly one row, with the largest id.

    All columns are kept as they are. Rows outside every suspect group pass straight through.
    """
    rows = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id"),
                       _text(text_col).alias("_text"))
    suspects = _suspects(rows.select("_text")).withColumn("_hit", F.lit(True))
    marked = _with_group_keys(rows).join(suspects, ["_length", "_prefix"], "left")
    alone = marked.filter("_hit is null").select("_row.*")
    one_each = (marked.filter("_hit").groupBy(F.sha2("_text", 256))
                .agg(F.max_by("_row", F.struct("_id", F.xxhash64("_row"))).alias("_row"))
                .select("_row.*"))
    return alone.unionAll(one_each)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(read(spark, root, "documents"))
