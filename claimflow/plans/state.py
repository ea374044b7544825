"""Current-state, history and portfolio jobs over accepted batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.operators import ingest as I
from claimflow.operators import state as ST
from claimflow.plans.summary import accepted_dates
from claimflow.sources.tables import landing


def accepted_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Typed policy and claim rows of VALIDO batch dates, and those dates."""
    land = landing(spark, root)
    dates = accepted_dates(land)
    # One row per accepted batch date: bounded by the calendar.
    d = F.broadcast(dates)
    pol = I.typed_policies(land.policies.drop("fecha_proceso")).join(d, "fecha_proceso", "left_semi")
    cla = I.typed_claims(land.claims.drop("fecha_proceso")).join(d, "fecha_proceso", "left_semi")
    return pol, cla, dates


def _policy_state(spark: SparkSession, root: str) -> DataFrame:
    pol, _, _ = accepted_rows(spark, root)
    return ST.latest_per_key(pol, "poliza_id", ST.POLICY_VALUES)


def _claim_state(spark: SparkSession, root: str) -> DataFrame:
    _, cla, _ = accepted_rows(spark, root)
    return ST.latest_per_key(cla, "siniestro_id", ST.CLAIM_VALUES)


def policy_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Current policy table keyed by poliza_id, latest accepted batch winning."""
    return _policy_state(spark, root).select(*ST.POLICY_STATE_COLUMNS)


def claim_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Current claim table keyed by siniestro_id, status updates replacing earlier ones."""
    return _claim_state(spark, root).select(*ST.CLAIM_STATE_COLUMNS)


def policy_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of each policy across accepted batches."""
    pol, _, _ = accepted_rows(spark, root)
    daily = ST.per_key_and_date(pol, "poliza_id", ST.POLICY_VALUES)
    return ST.versions(daily, "poliza_id", ST.POLICY_HISTORY_VALUES)


def claim_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How claim statuses change between successive accepted batches."""
    _, cla, _ = accepted_rows(spark, root)
    daily = ST.per_key_and_date(cla, "siniestro_id", ST.CLAIM_VALUES)
    return ST.transitions(daily, "siniestro_id", "estado")


def client_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Per client: current policies, active ones, total cover and premium."""
    state = _policy_state(spark, root).where(F.col("cliente_id").isNotNull())
    return state.groupBy("cliente_id").agg(
        F.count(F.lit(1)).alias("polizas"),
        F.count_if(F.col("estado") == "ACTIVA").cast("long").alias("activas"),
        F.sum("suma_asegurada").alias("suma_total"),
        F.sum("prima_mensual").alias("prima_total"),
    )


def product_mix_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Current policies and cover per sales channel and product."""
    return _policy_state(spark, root).groupBy("canal", "producto").agg(
        F.count(F.lit(1)).alias("polizas"), F.sum("suma_asegurada").alias("suma_total"))


def cancelled_policy_claims(spark: SparkSession, root: str) -> DataFrame:
    """Claims made against policies whose current status is cancelled, per product."""
    pol, cla, _ = accepted_rows(spark, root)
    policies = ST.latest_per_key(pol, "poliza_id", ST.POLICY_VALUES).where(
        F.col("estado") == "CANCELADA").select("poliza_id", "producto")
    claims = ST.latest_per_key(cla, "siniestro_id", ST.CLAIM_VALUES).where(F.col("poliza_id").isNotNull())
    # Claims are totalled per policy before the join, so a fleet policy is one row.
    per_policy = claims.groupBy("poliza_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("monto_reclamado").alias("_s"))
    return policies.join(per_policy, "poliza_id").groupBy("producto").agg(
        F.count(F.lit(1)).alias("polizas"),
        F.sum("_n").cast("long").alias("siniestros"),
        F.sum("_s").alias("monto_total"),
    )


def top_claimed_policies(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` policies with the largest current claimed amounts (a top-k report)."""
    claims = _claim_state(spark, root).where(F.col("poliza_id").isNotNull())
    per_policy = claims.groupBy("poliza_id").agg(
        F.count(F.lit(1)).alias("siniestros"), F.sum("monto_reclamado").alias("monto_total"))
    order = [F.col("monto_total").desc_nulls_last(), F.col("poliza_id").asc()]
    best = per_policy.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rango"),
                       "poliza_id", "siniestros", "monto_total")


def pending_claims_aging(spark: SparkSession, root: str) -> DataFrame:
    """Pending claims aged from their first accepted report to the latest accepted date."""
    _, cla, dates = accepted_rows(spark, root)
    latest = dates.agg(F.max("fecha_proceso")).first()[0]
    state = ST.latest_per_key(cla, "siniestro_id", ST.CLAIM_VALUES).where(F.col("estado") == "PENDIENTE")
    dias = F.datediff(F.lit(latest), F.col("primera"))
    tramo = F.when(dias <= 7, F.lit("0-7")).when(dias <= 30, F.lit("8-30")).otherwise(F.lit("31+"))
    return state.groupBy(tramo.alias("tramo")).agg(
        F.count(F.lit(1)).alias("siniestros"), F.sum("monto_reclamado").alias("monto_total"))


def repeated_losses(spark: SparkSession, root: str) -> DataFrame:
    """Losses claimed under several claim ids: same policy, date and type (but for case and outer spaces)."""
    claims = _claim_state(spark, root).withColumn("tipo", F.upper(F.trim("tipo_siniestro")))
    loss = ["poliza_id", "fecha_siniestro", "tipo"]
    return claims.dropna(subset=loss).groupBy(loss).agg(
        F.count(F.lit(1)).alias("siniestros"), F.count_if(F.col("estado") == "APROBADO").alias("aprobados"),
        F.sum("monto_reclamado").alias("monto_total"), F.array_sort(F.collect_list("siniestro_id")).alias("ids"),
    ).where("siniestros > 1")


def claims_development_triangle(spark: SparkSession, root: str) -> DataFrame:
    """Claims by month of loss and months until first reported, with running totals per month of loss."""
    claims = _claim_state(spark, root).where(F.col("fecha_siniestro").isNotNull())
    month = F.trunc("fecha_siniestro", "month")
    lag = F.months_between(F.trunc("primera", "month"), month).cast("int")
    cells = claims.groupBy(month.alias("mes_siniestro"), lag.alias("desarrollo")).agg(
        F.count(F.lit(1)).alias("siniestros"), F.sum("monto_reclamado").alias("monto_total"))
    so_far = Window.partitionBy("mes_siniestro").orderBy("desarrollo")
    return cells.withColumns({"siniestros_acum": F.sum("siniestros").over(so_far),
                              "monto_acum": F.sum("monto_total").over(so_far)})


def claim_frequency_by_product(spark: SparkSession, root: str) -> DataFrame:
    """First reported claims per thousand current policies, per month and product.

    A policy's values at the end of a month hold until the next month that sends it, so each policy has one row
    per month that names it, and months in between are only counted.
    """
    pol, cla, dates = accepted_rows(spark, root)
    month = F.trunc("fecha_proceso", "month")
    monthly = (pol.where(F.col("poliza_id").isNotNull()).groupBy("poliza_id", month.alias("desde"))
               .agg(F.max(F.struct("fecha_proceso", *ST.POLICY_VALUES))["producto"].alias("producto")))
    until = F.lead("desde").over(Window.partitionBy("poliza_id").orderBy("desde"))
    spans = monthly.withColumn("hasta", until).where(F.col("producto").isNotNull())
    # Changes per product and month: a few rows, added up over the months with accepted dates.
    changes = spans.select("producto", F.explode(F.array(
        F.struct(F.col("desde").alias("mes"), F.lit(1).alias("n")),
        F.struct(F.col("hasta").alias("mes"), F.lit(-1).alias("n")))).alias("c")).where("c.mes is not null").groupBy(
        "producto", "c.mes").agg(F.sum("c.n").alias("n"))
    months = F.array(*[F.lit(r[0]) for r in dates.select(month).distinct().collect()]).cast("array<date>")
    current = changes.select("producto", "n", F.explode(F.filter(months, lambda m: m >= F.col("mes"))).alias("mes")).groupBy(
        "mes", "producto").agg(F.sum("n").alias("polizas")).where("polizas > 0")
    # Claims are counted per policy and month first, so a fleet policy is one row a month.
    claims = (ST.latest_per_key(cla, "siniestro_id", ST.CLAIM_VALUES).where(F.col("poliza_id").isNotNull())
              .groupBy("poliza_id", F.trunc("primera", "month").alias("mes")).agg(F.count(F.lit(1)).alias("n")))
    held = (F.col("mes") >= F.col("desde")) & (F.col("hasta").isNull() | (F.col("mes") < F.col("hasta")))
    reported = claims.join(spans, "poliza_id").where(held).groupBy("mes", "producto").agg(F.sum("n").alias("siniestros"))
    return current.join(reported, ["mes", "producto"], "left").select(
        "mes", "producto", "polizas", F.coalesce("siniestros", F.lit(0)).alias("siniestros"),
        (F.lit(1000.0) * F.coalesce("siniestros", F.lit(0)) / F.col("polizas")).alias("frecuencia"))
