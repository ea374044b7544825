"""Landed tables kept as Parquet: raw policy and claim rows, the file manifest and history.

A landing folder holds one Parquet table per name:

* ``polizas`` / ``siniestros``: one row per CSV data line, every field as its exact text,
  plus ``archivo``, the path of the file the line came from.
* ``archivos``: one row per landed file (path, table, arrival time, header, encoding,
  count of malformed lines).
* ``resumen_historico`` / ``auditoria_historica``: the summary and audit tables as they
  stood before this data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import contracts as C
from claimflow.functions import batch_date


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a landing folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def raw_policies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, C.POLICY_TABLE)


def raw_claims(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, C.CLAIM_TABLE)


def raw_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return read_table(spark, root, table)


def manifest(spark: SparkSession, root: str) -> DataFrame:
    """The landed-file manifest with each file's batch date as ``fecha_proceso``."""
    return with_batch_date(read_table(spark, root, "archivos"), "ruta")


def summary_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "resumen_historico")


def audit_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "auditoria_historica")


def with_batch_date(df: DataFrame, path_col: str = "archivo") -> DataFrame:
    """Add ``fecha_proceso``, the batch date named by each row's file path."""
    return df.withColumn("fecha_proceso", batch_date(path_col))


@dataclass(frozen=True)
class Landing:
    """The three inputs every quality and summary job reads."""

    policies: DataFrame
    claims: DataFrame
    files: DataFrame

    def raw(self, table: str) -> DataFrame:
        return self.policies if table == C.POLICY_TABLE else self.claims


def landing(spark: SparkSession, root: str) -> Landing:
    """Raw policy and claim rows (with ``fecha_proceso``) and the file manifest."""
    return Landing(
        policies=with_batch_date(raw_policies(spark, root)),
        claims=with_batch_date(raw_claims(spark, root)),
        files=manifest(spark, root),
    )


def present_columns(df: DataFrame, table: str) -> list[str]:
    """The contract data columns a raw table actually has, in contract order."""
    have = set(df.columns)
    return [c for c in C.DATA_COLUMNS[table] if c in have]


def ensure_columns(df: DataFrame, table: str) -> DataFrame:
    """Add any contract data column the raw table lacks, as null text."""
    missing = [c for c in C.DATA_COLUMNS[table] if c not in df.columns]
    if not missing:
        return df
    return df.withColumns({c: F.lit(None).cast("string") for c in missing})


def on_dates(land: Landing, dates: DataFrame | None) -> Landing:
    """The landing limited to some batch dates, reading only those dates' files.

    The manifest names the files of the dates (two per date), so the row scans filter on
    ``archivo`` with a literal list that reaches the Parquet reader, which skips row
    groups of other files instead of reading the whole history for one day.
    """
    if dates is None:
        return land
    # ``dates`` holds one row per batch date: bounded by the calendar, not by data volume.
    d = F.broadcast(dates.select("fecha_proceso").distinct())
    files = land.files.join(d, "fecha_proceso", "left_semi")
    paths = [r.ruta for r in files.select("ruta").collect()]
    wanted = F.col("archivo").isin(paths)
    return Landing(policies=land.policies.where(wanted).join(d, "fecha_proceso", "left_semi"),
                   claims=land.claims.where(wanted).join(d, "fecha_proceso", "left_semi"),
                   files=files)
