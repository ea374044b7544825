"""Report jobs over all landed batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import contracts as C
from claimflow.operators import ingest as I
from claimflow.operators import quality as Q
from claimflow.operators import reports as R
from claimflow.session import fresh_dir
from claimflow.sources.tables import (
    audit_history,
    landing,
    manifest,
    raw_claims,
    raw_policies,
    summary_history,
    with_batch_date,
)


def ingest_policy_batches(spark: SparkSession, root: str) -> DataFrame:
    """All policy rows typed and tagged with their batch date; blanks become null."""
    return I.typed_policies(raw_policies(spark, root))


def ingest_claim_batches(spark: SparkSession, root: str) -> DataFrame:
    """All claim rows typed and tagged with their batch date; blanks become null."""
    return I.typed_claims(raw_claims(spark, root))


def orphan_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Whether each orphan claim's policy was sent on an earlier or later date, or never."""
    land = landing(spark, root)
    # Stored, as they are read three times; their size also tells Spark whether to broadcast them.
    path = fresh_dir(spark, "orphans")
    Q.orphan_claims(land.policies, land.claims).write.parquet(path)
    orphans = spark.read.parquet(path)
    asked = orphans.select("poliza_id").distinct()
    return R.orphan_resolution(orphans, land.policies.join(asked, "poliza_id", "left_semi"))


def claims_before_policy_start(spark: SparkSession, root: str) -> DataFrame:
    """Claims whose loss date precedes their policy's start, in the same batch."""
    land = landing(spark, root)
    return R.claims_before_policy_start(land.policies, land.claims)


def claim_status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Claims per batch date, type and status, with their total amount."""
    return R.claim_status_breakdown(ingest_claim_batches(spark, root))


def reporting_lag_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Days from loss to reporting batch, per claim type."""
    return R.reporting_lag(ingest_claim_batches(spark, root))


def policy_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Policies whose product or client disagrees across rows and batches."""
    return R.policy_conflicts(landing(spark, root).policies)


def approx_distinct_clients(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct clients per product over all policy rows."""
    return R.approx_distinct_clients(raw_policies(spark, root))


def approx_claim_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated p50, p90 and p99 of claimed amounts per claim type."""
    return R.approx_amount_quantiles(ingest_claim_batches(spark, root))


def row_sample(raw: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Rows kept independently with probability ``fraction``, reproducibly.

    ``raw`` must be a Parquet scan. The draw hashes the seed with each row's stored file
    name and position in it, so the same seed selects the same rows however the data is
    partitioned, and repeated lines are drawn independently.
    """
    h = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    u = (F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53)))
    return raw.where(u < F.lit(fraction))


def sampled_error_rate(spark: SparkSession, root: str, fraction: float = 0.1,
                       seed: int = 42) -> DataFrame:
    """Each batch's error rate estimated from a row sample.

    The orphan check still compares a sampled claim with all policy rows of its batch.
    """
    land = landing(spark, root)
    pol = with_batch_date(row_sample(raw_policies(spark, root), fraction, seed))
    cla = with_batch_date(row_sample(raw_claims(spark, root), fraction, seed))
    profile = Q.violation_profile(pol, cla, key_policies=land.policies)
    measured = Q.pattern_measures(Q.with_header(profile, land.files))
    agg = measured.groupBy("fecha_proceso").agg(
        F.sum("filas").cast("long").alias("filas_muestra"),
        (F.sum("nulos") + F.sum("no_positivos") + F.sum("huerfanos")).alias("_e"))
    dates = land.policies.select("fecha_proceso").union(land.claims.select("fecha_proceso")).distinct()
    out = dates.join(agg, "fecha_proceso", "left")
    return out.select(
        "fecha_proceso", F.coalesce(F.col("filas_muestra"), F.lit(0)).cast("long").alias("filas_muestra"),
        F.coalesce(F.try_divide(F.col("_e").cast("double"), F.col("filas_muestra").cast("double")),
                   F.lit(0.0)).alias("tasa_estimada"))


def audit_run_history(spark: SparkSession, root: str) -> DataFrame:
    """Runs per batch date in the audit log: finished, stopped, files seen and verdicts."""
    return R.audit_run_history(audit_history(spark, root))


def warehouse_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per date: landed files, runs and summary rows, and whether they fit together.

    One accepted run is enough for a summary, whatever other runs of the date say.
    """
    files = manifest(spark, root).groupBy(F.col("fecha_proceso").alias("fecha")).agg(F.count(F.lit(1)).alias("archivos"))
    runs = audit_history(spark, root).groupBy(F.col("fecha_proceso").alias("fecha")).agg(
        F.countDistinct("proceso_id").alias("ejecuciones"),
        F.coalesce(F.bool_or(F.col("estado_final") == C.VALID), F.lit(False)).alias("_valido"),
        F.coalesce(F.bool_or(F.col("estado_final") == C.CORRUPT), F.lit(False)).alias("_corrupto"))
    loaded = summary_history(spark, root).groupBy(F.col("fecha_carga").alias("fecha")).agg(
        F.count(F.lit(1)).alias("filas_resumen"))
    every = files.join(runs, "fecha", "full").join(loaded, "fecha", "full").na.fill(
        0, ["archivos", "ejecuciones", "filas_resumen"]).na.fill(False, ["_valido", "_corrupto"])
    has_rows = F.col("filas_resumen") > 0
    state = (F.when(F.col("_valido") & has_rows, "correcto").when(F.col("_valido"), "falta_resumen")
             .when(has_rows, "resumen_sin_aceptar").when(F.col("_corrupto"), "correcto")
             .when(F.col("ejecuciones") > 0, "sin_terminar").otherwise("sin_ejecutar"))
    return every.select("fecha", "archivos", "ejecuciones", "filas_resumen", state.alias("situacion"))
