"""Operators over the landed-file manifest (one row per file; small, no row scans)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow import contracts as C


def _required_array(tabla: F.Column) -> F.Column:
    return (F.when(tabla == C.POLICY_TABLE, F.array(*[F.lit(c) for c in C.POLICY_REQUIRED]))
            .when(tabla == C.CLAIM_TABLE, F.array(*[F.lit(c) for c in C.CLAIM_REQUIRED])))


def missing_columns(files: DataFrame) -> DataFrame:
    """Every required column missing from each file's header, with its contract position.

    Matching is exact and case-sensitive; order and extra columns do not matter, and a
    file with an empty header misses them all.
    """
    exploded = files.select(
        F.col("ruta").alias("archivo"), "tabla", "fecha_proceso", "encabezado",
        F.posexplode(_required_array(F.col("tabla"))).alias("pos", "columna"),
    )
    return exploded.where(~F.coalesce(F.array_contains("encabezado", F.col("columna")),
                                      F.lit(False))).select(
        "archivo", "tabla", "fecha_proceso", "columna",
        (F.col("pos") + 1).cast("int").alias("posicion"),
    )


def header_variants(files: DataFrame) -> DataFrame:
    """Schema drift: each distinct ordered header per table, its file count and date span."""
    return files.groupBy("tabla", "encabezado").agg(
        F.count(F.lit(1)).alias("archivos"),
        F.min("fecha_proceso").alias("primera_fecha"),
        F.max("fecha_proceso").alias("ultima_fecha"),
    )


def due_time_micros(batch_date: F.Column) -> F.Column:
    """Microseconds since the epoch of the run due at 02:00 UTC on the day after the batch."""
    day = F.unix_date(F.date_add(batch_date, 1)).cast("long")
    return (day * F.lit(86400) + F.lit(C.RUN_HOUR_UTC * 3600)) * F.lit(1_000_000)


def late_files(files: DataFrame) -> DataFrame:
    """Files that arrived after their batch's scheduled run, with whole minutes of delay."""
    delay = F.unix_micros("llegada") - due_time_micros(F.col("fecha_proceso"))
    return files.where(delay > 0).select(
        "ruta", "tabla", "fecha_proceso", "llegada",
        F.floor(delay / F.lit(60_000_000)).cast("long").alias("retraso_min"),
    )


def batch_manifest(files: DataFrame) -> DataFrame:
    """One row per batch date: its policy and claim files and whether both can be judged."""
    has_header = F.coalesce(F.size("encabezado") > 0, F.lit(False))
    pol = F.col("tabla") == C.POLICY_TABLE
    cla = F.col("tabla") == C.CLAIM_TABLE
    return files.groupBy("fecha_proceso").agg(
        F.min(F.when(pol, F.col("ruta"))).alias("archivo_polizas"),
        F.min(F.when(cla, F.col("ruta"))).alias("archivo_siniestros"),
        (F.coalesce(F.bool_or(pol & has_header), F.lit(False))
         & F.coalesce(F.bool_or(cla & has_header), F.lit(False))).alias("completo"),
        F.max("llegada").alias("ultima_llegada"),
    )


def file_checks(files: DataFrame) -> DataFrame:
    """Per batch date, the checks that need only the manifest.

    ``falta_archivo``: a policy or claim file is absent or has an empty header.
    ``falta_columna``: some header lacks a required column.
    ``ilegible``: some file has malformed lines or an encoding other than UTF-8.
    """
    has_header = F.coalesce(F.size("encabezado") > 0, F.lit(False))
    required = _required_array(F.col("tabla"))
    lacks = F.coalesce(F.size(F.array_except(required, F.coalesce(
        "encabezado", F.array().cast("array<string>")))) > 0, F.lit(False))
    bad_parse = (F.coalesce(F.col("lineas_malformadas"), F.lit(0)) > 0) | \
        (F.coalesce(F.col("codificacion"), F.lit("")) != C.EXPECTED_ENCODING)
    pol = F.col("tabla") == C.POLICY_TABLE
    cla = F.col("tabla") == C.CLAIM_TABLE
    return files.groupBy("fecha_proceso").agg(
        (~(F.coalesce(F.bool_or(pol & has_header), F.lit(False))
           & F.coalesce(F.bool_or(cla & has_header), F.lit(False)))).alias("falta_archivo"),
        F.coalesce(F.bool_or(lacks), F.lit(False)).alias("falta_columna"),
        F.coalesce(F.bool_or(bad_parse), F.lit(False)).alias("ilegible"),
    )
