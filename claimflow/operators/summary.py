"""Product summaries of policies and their claims.

The summary pairs each clean policy row with every clean claim row of its batch and
policy, then aggregates by product. A policy therefore counts once per claim in the
*joined* grain, as the original transformation does; the *policy* grain totals claims per
policy first, so counts and cover are not inflated.

Both grains are computed without materialising the fan-out: claims are aggregated per
(batch date, policy) and policy rows per (batch date, policy, group keys) before the
join, so each side holds one row per key. A fleet policy with a large share of all claims
is reduced map-side to a single row before it is shuffled, and the join never sees a hot
key. Multiplying by the claim count reproduces the joined grain exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions import blank_to_null, is_blank, to_cents, to_number

MEASURES = ["numero_polizas", "total_suma_asegurada", "total_prima_mensual",
            "numero_siniestros", "total_monto_reclamado"]
JOINED = "joined"
POLICY = "policy"


READ_MONEY = {"double": to_number, "decimal": to_cents}


def clean_policies(raw: DataFrame, extra: tuple[str, ...] = (), money: str = "double") -> DataFrame:
    """Policy rows with key and product present and amounts cast to numbers.

    ``raw`` holds raw text with ``fecha_proceso``. Keys and product stay raw text;
    amounts are the number their text spells, else null (negatives kept). ``extra`` raw
    columns are carried along with blanks as null. ``money='decimal'`` reads amounts to the cent.
    """
    amount = READ_MONEY[money]
    return raw.where(~is_blank("poliza_id") & ~is_blank("producto")).select(
        "fecha_proceso", "poliza_id", "producto",
        amount("suma_asegurada").alias("suma_asegurada"),
        amount("prima_mensual").alias("prima_mensual"),
        *[blank_to_null(c).alias(c) for c in extra],
    )


def clean_claims(raw: DataFrame, money: str = "double") -> DataFrame:
    """Claim rows with claim and policy keys present and the amount cast to a number."""
    return raw.where(~is_blank("siniestro_id") & ~is_blank("poliza_id")).select(
        "fecha_proceso", "siniestro_id", "poliza_id",
        READ_MONEY[money]("monto_reclamado").alias("monto_reclamado"),
        blank_to_null("estado").alias("estado"),
    )


def policy_claims_join(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Each clean policy row paired with every clean claim row of its batch and policy.

    Policies without claims appear once with null claim columns; unmatched claims drop.
    Written as an inner join plus an anti join rather than one outer join, so that
    adaptive execution may split a skewed key on either side of the inner join.
    """
    keys = ["fecha_proceso", "poliza_id"]
    pol = policies.select(*keys, "producto", "suma_asegurada", "prima_mensual")
    cla = claims.select(*keys, "siniestro_id", "monto_reclamado")
    matched = pol.join(cla, keys, "inner")
    claimed = cla.select(*keys).distinct()
    unmatched = pol.join(claimed, keys, "left_anti").select(
        *pol.columns, F.lit(None).cast("string").alias("siniestro_id"),
        F.lit(None).cast("double").alias("monto_reclamado"))
    return matched.select(*pol.columns, "siniestro_id", "monto_reclamado").unionByName(unmatched)


def claim_totals(claims: DataFrame, money: str = "double") -> DataFrame:
    """Claims per (batch date, policy): row count and amount sum (null when none)."""
    amount = _money(F.col("monto_reclamado"), money)
    return claims.groupBy("fecha_proceso", "poliza_id").agg(
        F.count(F.lit(1)).alias("_k"),
        F.sum(amount).alias("_s"),
    )


def _money(c: F.Column, money: str) -> F.Column:
    """An amount as summed: a double, or an exact decimal to the cent."""
    return c if money == "double" else c.cast("decimal(38,2)")


def product_summary(policies: DataFrame, claims: DataFrame, by: tuple[str, ...] = ("producto",),
                    grain: str = JOINED, money: str = "double") -> DataFrame:
    """Summary per batch date and ``by`` keys, with the five measures.

    ``grain='joined'`` counts a policy row once per matching claim (at least once);
    ``grain='policy'`` counts it once. Claim counts and claim amounts are the same in both.
    Repeated rows count each time. ``money='decimal'`` takes amounts read to the cent and
    sums them exactly as DECIMAL(38,2). The batch date is returned as ``fecha_carga``.
    """
    keys = ["fecha_proceso", "poliza_id"]
    pol = policies.groupBy(*keys, *by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(_money(F.col("suma_asegurada"), money)).alias("_ss"),
        F.sum(_money(F.col("prima_mensual"), money)).alias("_sp"),
    )
    paired = pol.join(claim_totals(claims, money), keys, "left")
    k = F.coalesce(F.col("_k"), F.lit(0)).cast("long")
    n = F.col("_n").cast("long")
    times = F.greatest(k, F.lit(1)) if grain == JOINED else F.lit(1)
    if money == "double":
        cover, premium = F.col("_ss") * times.cast("double"), F.col("_sp") * times.cast("double")
        claimed = F.col("_s") * n.cast("double")
    else:
        cover, premium = F.col("_ss") * times, F.col("_sp") * times
        claimed = F.col("_s") * n
    out = paired.groupBy("fecha_proceso", *by).agg(
        F.sum(n * times).cast("long").alias("numero_polizas"),
        F.sum(cover).alias("total_suma_asegurada"),
        F.sum(premium).alias("total_prima_mensual"),
        F.sum(n * k).cast("long").alias("numero_siniestros"),
        F.sum(claimed).alias("total_monto_reclamado"),
    )
    if money != "double":
        out = out.withColumns({c: F.col(c).cast("decimal(18,2)") for c in
                               ["total_suma_asegurada", "total_prima_mensual", "total_monto_reclamado"]})
    return out.select(*by, *MEASURES, F.col("fecha_proceso").alias("fecha_carga"))


def summary_columns(df: DataFrame) -> DataFrame:
    """Summary rows in the warehouse column order."""
    return df.select("producto", *MEASURES, "fecha_carga")


def monthly_rollup(daily: DataFrame) -> DataFrame:
    """Daily product summaries rolled up to calendar months (first day of the month)."""
    return daily.groupBy(F.trunc("fecha_carga", "month").alias("mes"), "producto").agg(
        F.count(F.lit(1)).alias("dias"),
        F.sum("numero_polizas").cast("long").alias("numero_polizas"),
        F.sum("total_suma_asegurada").alias("total_suma_asegurada"),
        F.sum("total_prima_mensual").alias("total_prima_mensual"),
        F.sum("numero_siniestros").cast("long").alias("numero_siniestros"),
        F.sum("total_monto_reclamado").alias("total_monto_reclamado"),
    )


def fan_out(joined: DataFrame, policy: DataFrame) -> DataFrame:
    """How much the joined grain inflates policy counts per batch date and product."""
    j = joined.select("fecha_carga", "producto", F.col("numero_polizas").alias("filas_unidas"))
    p = policy.select("fecha_carga", "producto", F.col("numero_polizas").alias("filas_poliza"))
    return j.join(p, ["fecha_carga", "producto"], "left").select(
        F.col("fecha_carga").alias("fecha_proceso"), "producto", "filas_unidas", "filas_poliza",
        (F.col("filas_unidas") / F.col("filas_poliza")).alias("factor"))


def loss_ratio(policy_grain: DataFrame) -> DataFrame:
    """Claimed amount over premium per product, pooled over the given daily rows."""
    agg = policy_grain.groupBy("producto").agg(
        F.sum("total_prima_mensual").alias("prima_total"),
        F.sum("total_monto_reclamado").alias("monto_total"),
    )
    return agg.withColumn("siniestralidad", F.when(
        F.col("prima_total") != 0, F.col("monto_total") / F.col("prima_total")))
