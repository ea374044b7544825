"""Analytic reports over raw and typed rows: lags, conflicts, orphan follow-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions import blank_to_null, is_blank, iso_date


def orphan_resolution(orphans: DataFrame, policies: DataFrame) -> DataFrame:
    """For each orphan claim, the nearest earlier and later dates its policy was sent.

    ``orphans``: (fecha_proceso, siniestro_id, poliza_id) rows; ``policies``: raw policy
    rows with fecha_proceso. Dates sent and dates asked for are put in order per policy, one
    row for each date, so a policy sent every day costs no pairs of dates.
    """
    sent = policies.where(~is_blank("poliza_id")).select(
        "poliza_id", "fecha_proceso", F.col("fecha_proceso").alias("_enviada"), F.lit(False).alias("_pedida"))
    asked = orphans.where(~is_blank("poliza_id")).select(
        "poliza_id", "fecha_proceso", F.lit(None).cast("date").alias("_enviada"), F.lit(True).alias("_pedida"))
    dates = sent.unionAll(asked).groupBy("poliza_id", "fecha_proceso").agg(
        F.max("_enviada").alias("_enviada"), F.max("_pedida").alias("_pedida"))
    policy, others = Window.partitionBy("poliza_id"), (Window.unboundedPreceding, -1)
    found = dates.withColumns({
        "fecha_anterior": F.max("_enviada").over(policy.orderBy("fecha_proceso").rowsBetween(*others)),
        "fecha_siguiente": F.min("_enviada").over(policy.orderBy(F.desc("fecha_proceso")).rowsBetween(*others)),
    }).where("_pedida").drop("_enviada", "_pedida")
    rows = orphans.where(~is_blank("poliza_id")).select("fecha_proceso", "siniestro_id", "poliza_id")
    out = rows.join(found, ["fecha_proceso", "poliza_id"], "left")
    situacion = (F.when(F.col("fecha_anterior").isNotNull(), F.lit("previa"))
                 .when(F.col("fecha_siguiente").isNotNull(), F.lit("tardia"))
                 .otherwise(F.lit("nunca")))
    return out.select("fecha_proceso", "siniestro_id", "poliza_id", "fecha_anterior",
                      "fecha_siguiente", situacion.alias("situacion"))


def claims_before_policy_start(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Claims whose loss date precedes the start of their policy, in the same batch.

    Both sides are first reduced to their distinct (date, policy, dates) tuples.
    """
    pol = policies.where(~is_blank("poliza_id")).select(
        "fecha_proceso", "poliza_id", iso_date("fecha_inicio").alias("fecha_inicio")
    ).where(F.col("fecha_inicio").isNotNull()).distinct()
    cla = claims.where(~is_blank("poliza_id")).select(
        "fecha_proceso", blank_to_null("siniestro_id").alias("siniestro_id"), "poliza_id",
        iso_date("fecha_siniestro").alias("fecha_siniestro"),
    ).where(F.col("fecha_siniestro").isNotNull()).distinct()
    paired = cla.join(pol, ["fecha_proceso", "poliza_id"]).where(
        F.col("fecha_siniestro") < F.col("fecha_inicio"))
    return paired.select("fecha_proceso", "siniestro_id", "poliza_id", "fecha_siniestro", "fecha_inicio",
                         F.datediff("fecha_inicio", "fecha_siniestro").cast("int").alias("dias"))


def claim_status_breakdown(typed_claims: DataFrame) -> DataFrame:
    """Claims per batch date, type and status, with their total amount."""
    return typed_claims.groupBy("fecha_proceso", "tipo_siniestro", "estado").agg(
        F.count(F.lit(1)).alias("filas"), F.sum("monto_reclamado").alias("monto_total"))


def reporting_lag(typed_claims: DataFrame) -> DataFrame:
    """Days from loss to the reporting batch, per claim type."""
    dias = F.datediff("fecha_proceso", "fecha_siniestro")
    return typed_claims.where(F.col("fecha_siniestro").isNotNull()).groupBy("tipo_siniestro").agg(
        F.count(F.lit(1)).alias("filas"), F.avg(dias).alias("dias_medio"),
        F.min(dias).cast("int").alias("dias_min"), F.max(dias).cast("int").alias("dias_max"))


def policy_conflicts(policies: DataFrame) -> DataFrame:
    """Policies with several distinct products or clients across rows and batches.

    The few distinct values of a policy are gathered in one pass; counting three columns
    separately would shuffle every row three times.
    """
    rows = policies.where(~is_blank("poliza_id")).select(
        "poliza_id", "fecha_proceso",
        blank_to_null("producto").alias("producto"), blank_to_null("cliente_id").alias("cliente_id"))
    agg = rows.groupBy("poliza_id").agg(
        F.size(F.collect_set("producto")).cast("long").alias("productos"),
        F.size(F.collect_set("cliente_id")).cast("long").alias("clientes"),
        F.size(F.collect_set("fecha_proceso")).cast("long").alias("fechas"))
    return agg.where((F.col("productos") > 1) | (F.col("clientes") > 1))


def approx_distinct_clients(policies: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct clients per product (HyperLogLog++, relative error ``rsd``)."""
    rows = policies.where(~is_blank("producto") & ~is_blank("cliente_id"))
    return rows.groupBy("producto").agg(
        F.approx_count_distinct("cliente_id", rsd).cast("long").alias("clientes"))


def approx_amount_quantiles(typed_claims: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of claimed amounts per claim type.

    Rank error is at most 1 / ``accuracy``; ``filas`` is exact.
    """
    rows = typed_claims.where(F.col("monto_reclamado").isNotNull())
    q = F.percentile_approx("monto_reclamado", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("tipo_siniestro").agg(F.count(F.lit(1)).alias("filas"), q.alias("_q"))
    return agg.select("tipo_siniestro", "filas", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def audit_run_history(audit: DataFrame) -> DataFrame:
    """Per batch date of an audit log: runs, finished and stopped runs, files and verdicts.

    A run (``proceso_id``) is finished for a date when one of its rows carries a final
    status; a date with no finished run is still pending and would be run again on resume.
    """
    per_run = audit.groupBy("fecha_proceso", "proceso_id").agg(
        F.bool_or(F.col("estado_final").isNotNull()).alias("_fin"))
    runs = per_run.groupBy("fecha_proceso").agg(
        F.count(F.lit(1)).alias("ejecuciones"), F.count_if("_fin").cast("long").alias("terminadas"))
    files = audit.groupBy("fecha_proceso").agg(
        F.count_distinct("nombre_archivo").alias("archivos"),
        F.array_sort(F.collect_set("estado_final")).alias("estados"))
    return runs.join(files, "fecha_proceso").select(
        "fecha_proceso", "ejecuciones", "terminadas",
        (F.col("ejecuciones") - F.col("terminadas")).alias("interrumpidas"),
        "archivos", "estados", (F.col("terminadas") == 0).alias("pendiente"))
