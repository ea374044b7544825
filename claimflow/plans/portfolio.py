"""Jobs that follow the portfolio and its claims over accepted batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.functions import is_blank, to_number
from claimflow.operators import state as ST
from claimflow.plans.state import accepted_rows, claim_current_state, policy_current_state
from claimflow.plans.summary import accepted_dates
from claimflow.sources.tables import landing

ACTIVE = "ACTIVA"


def claims_over_cover(spark: SparkSession, root: str) -> DataFrame:
    """Policies whose approved and pending claims together exceed the sum insured, with the excess."""
    claims = claim_current_state(spark, root).where(F.col("estado").isin("APROBADO", "PENDIENTE"))

    def total(status: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("estado") == status, F.col("monto_reclamado"))), F.lit(0.0))
    per_policy = claims.groupBy("poliza_id").agg(
        F.count(F.lit(1)).alias("siniestros"), total("APROBADO").alias("monto_aprobado"), total("PENDIENTE").alias("monto_pendiente"))
    policies = policy_current_state(spark, root).where("suma_asegurada > 0").select("poliza_id", "producto", "suma_asegurada")
    excess = F.col("monto_aprobado") + F.col("monto_pendiente") - F.col("suma_asegurada")
    return policies.join(per_policy, "poliza_id").withColumn("exceso", excess).where("exceso > 0")


def portfolio_movement(spark: SparkSession, root: str) -> DataFrame:
    """Active policies per accepted batch date and product: opening count, new, reactivated, ended and closing count.

    A policy changes hands between these only when a new version of it begins, so versions are counted on their first
    date and running totals give the rest; no policy is repeated for each date.
    """
    rows, _, dates = accepted_rows(spark, root)
    daily = ST.per_key_and_date(rows, "poliza_id", ST.POLICY_VALUES)
    history = ST.versions(daily, "poliza_id", ST.POLICY_HISTORY_VALUES)
    product = ST.latest_per_key(rows, "poliza_id", ST.POLICY_VALUES).where("producto is not null").select("poliza_id", "producto")
    versions = Window.partitionBy("poliza_id").orderBy("valido_desde")
    now = F.coalesce(F.col("estado") == ACTIVE, F.lit(False))
    premium = F.when(now, F.col("prima_mensual").cast("decimal(30,4)"))
    steps = history.select("poliza_id", F.col("valido_desde").alias("fecha_proceso"), now.alias("_activa"), premium.alias("_prima"),
                           F.lag(now).over(versions).alias("_antes"), F.lag(premium).over(versions).alias("_prima_antes"))
    zero = F.lit(0).cast("decimal(30,4)")
    moved = steps.join(product, "poliza_id").groupBy("fecha_proceso", "producto").agg(
        F.count_if(F.col("_activa") & F.col("_antes").isNull()).alias("altas"),
        F.count_if(F.col("_activa") & ~F.col("_antes")).alias("reactivadas"),
        F.count_if(~F.col("_activa") & F.col("_antes")).alias("bajas"),
        F.sum(F.coalesce("_prima", zero) - F.coalesce("_prima_antes", zero)).alias("_prima"),
        (F.count("_prima") - F.count("_prima_antes")).alias("_primas"))
    # A row per date and product: bounded by the calendar.
    all_dates = dates.agg(F.collect_set("fecha_proceso").alias("fechas"))
    grid = product.select("producto").distinct().join(F.broadcast(all_dates)).select("producto", F.explode("fechas").alias("fecha_proceso"))
    filled = grid.join(moved, ["fecha_proceso", "producto"], "left").na.fill(0)
    so_far = Window.partitionBy("producto").orderBy("fecha_proceso")
    end = F.sum(F.col("altas") + F.col("reactivadas") - F.col("bajas")).over(so_far)
    total = F.when(F.sum("_primas").over(so_far) > 0, F.sum("_prima").over(so_far).cast("double"))
    filled = filled.withColumns({"fin": end, "prima_fin": total})
    return filled.select("fecha_proceso", "producto", (F.col("fin") - F.col("altas") - F.col("reactivadas") + F.col("bajas")).alias("inicio"),
                         "altas", "reactivadas", "bajas", "fin", "prima_fin")


def summary_claims_bridge(spark: SparkSession, root: str) -> DataFrame:
    """What the product summary makes of each accepted date's claims: left out and why, counted once, or several times."""
    land = landing(spark, root)
    dates = F.broadcast(accepted_dates(land))  # one row per date
    keys = ["fecha_proceso", "poliza_id"]
    policies = land.policies.where(~is_blank("poliza_id")).join(dates, "fecha_proceso", "left_semi").groupBy(*keys).agg(
        F.count_if(~is_blank("producto")).alias("_veces"))
    # Claims are added up per policy before the join, so that a fleet policy is one row.
    claims = land.claims.join(dates, "fecha_proceso", "left_semi").groupBy(
        *keys, (is_blank("siniestro_id") | is_blank("poliza_id")).alias("_sin_clave")).agg(
        F.count(F.lit(1)).alias("filas"), F.sum(to_number("monto_reclamado")).alias("monto"))
    target = (F.when(F.col("_sin_clave"), "sin_clave").when(F.col("_veces").isNull(), "sin_poliza")
              .when(F.col("_veces") == 0, "sin_producto").when(F.col("_veces") == 1, "una_vez").otherwise("varias_veces"))
    times = F.when(~F.col("_sin_clave") & (F.col("_veces") > 0), F.col("_veces"))
    return claims.join(policies, keys, "left").groupBy("fecha_proceso", target.alias("destino")).agg(
        F.sum("filas").alias("filas"), F.sum("monto").alias("monto"),
        F.coalesce(F.sum(F.col("filas") * times), F.lit(0)).alias("filas_resumen"), F.sum(F.col("monto") * times).alias("monto_resumen"))
